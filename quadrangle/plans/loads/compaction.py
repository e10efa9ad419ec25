"""Compact small files and reclaim the storage used by replaced and deleted rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.reshape import union_all
from quadrangle.plans.loads.instalments import load_in_instalments
from quadrangle.plans.loads.maintenance import cascade_delete, create_warehouse
from quadrangle.schema import SCORECARD_FEED, TABLES, TableSpec
from quadrangle.session import run_concurrently
from quadrangle.sources.staged import read_staged
from quadrangle.sources.warehouse import Warehouse, output_folder


def compact_tables(warehouse: Warehouse, retain: int = 0) -> list[str]:
    """Compact the five tables and expire all but the latest ``retain`` previous snapshots.

    Table contents are unchanged, even if the job is interrupted. DataFrames and clones that
    reference an expired snapshot become unreadable. Expired files written by this run are deleted.
    Returns the paths of expired files from earlier runs, which can be deleted at any time.
    """
    warehouse.require(*TABLES)

    def compact_and_expire(spec: TableSpec) -> list[str]:
        table = warehouse.table(spec)
        table.compact()
        return table.expire(retain)

    expired_paths = run_concurrently(
        warehouse.spark, [partial(compact_and_expire, spec) for spec in TABLES]
    )
    return [path for paths in expired_paths for path in paths]


def get_storage_usage(warehouse: Warehouse) -> DataFrame:
    """Count live rows, physically stored rows and data files per table and year."""
    rows = union_all(
        df.withColumn("table_name", F.lit(spec.name))
        for spec in TABLES
        for df in (
            warehouse.read(spec).select("year"),
            warehouse.table(spec).rows_on_storage(),
        )
    )
    return rows.groupBy("table_name", "year").agg(
        F.count_if(F.isnull("file")).alias("row_count"),
        F.count("file").alias("rows_on_storage"),
        F.count_distinct("file").alias("files"),
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Run a retention drill: load in instalments, delete, compact and report storage usage."""
    warehouse = output_folder(spark, None)
    create_warehouse(spark, data_dir, warehouse.location)
    staged_df = read_staged(spark, SCORECARD_FEED, data_dir)
    load_in_instalments(warehouse, SCORECARD_FEED, staged_df, "drill", instalments)
    cascade_delete(spark, data_dir, warehouse.location)
    compact_tables(warehouse)
    return get_storage_usage(warehouse)
