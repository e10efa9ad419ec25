"""Scalar and aggregate expressions. All use only Spark built-ins and run in the JVM."""
