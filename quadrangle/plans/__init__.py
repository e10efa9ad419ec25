"""Spark jobs: loads, intake checks, audits, dashboard reports, analyses and models.

Every job has an entry point of the form ``job(spark, folder, ...) -> DataFrame``. A job that
modifies stored tables writes to the warehouse given as ``location``. Without one, it does a dry run
on a private clone of the folder's tables and shows what would happen.
"""
