"""Warehouse-wide maintenance: creation, full rebuilds and cascading deletes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.joins import join_dimension
from quadrangle.operators.merge import MAX_BROADCAST_KEYS, ORDER_COLUMNS
from quadrangle.operators.reshape import union_all
from quadrangle.operators.sizing import is_broadcastable, without_broadcast
from quadrangle.plans.loads.core import load_rows
from quadrangle.schema import DIRECTORY, FACT_TABLES, FEEDS, TABLES, TableSpec
from quadrangle.session import run_concurrently
from quadrangle.sources.staged import read_removals, read_staged
from quadrangle.sources.warehouse import (
    Warehouse,
    output_folder,
    read_table,
    target_warehouse,
)


def create_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    replace: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Create the five tables, populate them from the exports in ``data_dir`` and profile them.

    Fails if tables already exist at ``location``, unless ``replace`` is set.
    """
    warehouse = output_folder(spark, location)
    exports = {spec: read_table(spark, spec, data_dir) for spec in TABLES}
    warehouse.create(replace, buckets)
    run_concurrently(
        spark, [partial(warehouse.table(s).overwrite, exports[s]) for s in TABLES]
    )
    return describe_warehouse(spark, warehouse.location)


def describe_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per table column with its schema definition, row count and null count."""
    return union_all(
        _describe(read_table(spark, spec, location), spec) for spec in TABLES
    )


def _describe(df: DataFrame, spec: TableSpec) -> DataFrame:
    dtypes = dict(df.dtypes)
    stack_args = ", ".join(
        f"'{c.name}', {position}, '{dtypes[c.name]}', {c.name in spec.key}, {c.required}, "
        f"row_count, row_count - {c.name}"
        for position, c in enumerate(spec.columns, 1)
    )
    counts_df = df.selectExpr(
        "count(*) AS row_count", *(f"count({n}) AS {n}" for n in spec.names)
    )
    return counts_df.selectExpr(
        f"'{spec.name}' AS table_name",
        f"stack({len(spec.columns)}, {stack_args}) "
        "AS (column_name, position, data_type, is_key, required, row_count, null_count)",
    )


def _all_keys(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name", "unitid", "year"
        )
        for spec in TABLES
    )


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Truncate the five tables, reload all staged history and count rows per year and state."""
    warehouse = output_folder(spark, location)
    staged_by_feed = {feed: read_staged(spark, feed, data_dir) for feed in FEEDS}
    warehouse.create(replace=True, buckets=buckets)
    for feed, staged_df in staged_by_feed.items():
        load_rows(warehouse, feed, staged_df)
    with_state_df = join_dimension(
        _all_keys(warehouse), warehouse.read(DIRECTORY), state="stabbr"
    )
    return with_state_df.groupBy("table_name", "year", "state").agg(
        F.count("*").alias("row_count")
    )


def delete_institutions(warehouse: Warehouse, ids_df: DataFrame) -> DataFrame:
    """Delete the institutions in ``ids_df`` from all five tables and return row counts per year.

    Facts are deleted first, so an interruption leaves no orphaned fact rows. Year partitions that
    contain none of the ids are not rewritten.
    """
    warehouse.require(*TABLES)
    # Use outer joins, because Spark optimizes away the deduplication under a semi or anti join.
    ids_df = (
        ids_df.select("unitid").dropna().distinct().withColumn("removed", F.lit(True))
    )
    ids_df = (
        ids_df
        if is_broadcastable(ids_df, MAX_BROADCAST_KEYS)
        else without_broadcast(ids_df)
    )
    before_df = _all_keys(warehouse)
    matches_by_table = before_df.join(ids_df, "unitid").groupBy("table_name")
    affected_years = dict(matches_by_table.agg(F.collect_set("year")).collect())

    def get_remaining_rows(spec: TableSpec) -> DataFrame:
        existing_df = warehouse.table(spec).read(**ORDER_COLUMNS)
        return (
            existing_df.join(ids_df, "unitid", "left")
            .filter("removed IS NULL")
            .drop("removed")
        )

    def delete_facts(spec: TableSpec) -> None:
        remaining_df = get_remaining_rows(spec).filter(
            F.col("year").isin(affected_years[spec.name])
        )
        warehouse.table(spec).overwrite_years(remaining_df, affected_years[spec.name])

    run_concurrently(
        warehouse.spark,
        [partial(delete_facts, s) for s in FACT_TABLES if s.name in affected_years],
    )
    if DIRECTORY.name in affected_years:
        warehouse.table(DIRECTORY).overwrite(get_remaining_rows(DIRECTORY))

    after_df = _all_keys(warehouse).withColumn("after", F.lit(True))
    rows_after = F.count("after")
    rows_before = F.count("*") - rows_after
    return (
        union_all([before_df, after_df])
        .groupBy("table_name", "year")
        .agg(
            rows_before.alias("rows_before"),
            (rows_before - rows_after).alias("rows_deleted"),
            rows_after.alias("rows_after"),
        )
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply the removal requests and return deleted row counts per table and year."""
    warehouse = target_warehouse(spark, data_dir, location)
    return delete_institutions(warehouse, read_removals(spark, data_dir))
