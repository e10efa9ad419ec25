"""Read-only previews of how loading the staged feeds would change the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.joins import join_dimension
from quadrangle.operators.merge import join_stored_rows, keep_latest_per_key
from quadrangle.operators.reshape import union_all
from quadrangle.operators.validation import is_valid, validate_rows, get_valid_rows
from quadrangle.schema import (
    DIRECTORY,
    DIRECTORY_FEED,
    FACT_KEY,
    FACT_TABLES,
    METRIC_TABLES,
    INFO,
    SCORECARD_FEED,
    TableSpec,
)
from quadrangle.sources.staged import read_staged
from quadrangle.sources.warehouse import read_table


def _find_changed_metrics(
    latest: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', double(stored.{name}), double({name})" for name in spec.cells
    )
    return (
        join_stored_rows(latest, stored, spec.key, "inner")
        .selectExpr(
            f"'{spec.name}' AS table_name",
            *FACT_KEY,
            "load_seq",
            f"stack({len(spec.cells)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values of stored metrics the scorecard feed would fill, clear or revise."""
    feed = SCORECARD_FEED.only(*METRIC_TABLES)
    staged = read_staged(spark, feed, data_dir)

    def get_latest_valid_rows(spec: TableSpec) -> DataFrame:
        valid = get_valid_rows(staged.select(*spec.names, "load_seq"), feed.only(spec))
        return keep_latest_per_key(valid, spec.key)

    changes = union_all(
        _find_changed_metrics(
            get_latest_valid_rows(spec), read_table(spark, spec, data_dir), spec
        )
        for spec in feed.tables
    )
    return join_dimension(changes, read_table(spark, DIRECTORY, data_dir)).selectExpr(
        *("table_name", "unitid", "year", "column_name"),
        "CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared' "
        "ELSE 'revised' END AS change",
        *("old_value", "new_value", "load_seq"),
    )


def rows_missing_from_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts that a reload of their year would not overwrite.

    An upsert leaves them unchanged because the feed has no matching row (``absent``) or only
    invalid ones (``rejected``).
    """
    staged = read_staged(spark, SCORECARD_FEED, data_dir)
    reloaded_years = staged.agg(F.collect_set("year")).first()[0]
    replaced = [F.when(F.bool_or(is_valid(spec)), spec.name) for spec in FACT_TABLES]
    feed_keys = (
        validate_rows(staged, SCORECARD_FEED)
        .groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("feed_rows"),
            F.array_compact(F.array(*replaced)).alias("replaced"),
        )
    )
    stored = union_all(
        read_table(spark, spec, data_dir).selectExpr(
            f"'{spec.name}' AS table_name", *FACT_KEY
        )
        for spec in FACT_TABLES
    )
    return (
        stored.filter(F.col("year").isin(reloaded_years))
        .join(feed_keys, FACT_KEY, "left")
        .filter("replaced IS NULL OR NOT array_contains(replaced, table_name)")
        .selectExpr(
            "table_name",
            *FACT_KEY,
            "IF(feed_rows IS NULL, 'absent', 'rejected') AS cause",
            "coalesce(feed_rows, 0) AS feed_rows",
        )
    )


def stale_directory_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find institutions whose directory row would be loaded from an older year than their latest.

    A load deduplicates by arrival order (``load_seq``), not by year.
    """
    columns = ["unitid", "year", "stabbr", "ccbasic"]
    staged = get_valid_rows(
        read_staged(spark, DIRECTORY_FEED, data_dir), DIRECTORY_FEED
    )
    stored = read_table(spark, DIRECTORY, data_dir).filter("year IS NOT NULL")
    entries = union_all(
        [staged.select(*columns, "file_name", "load_seq"), stored.select(*columns)]
    )
    # Structs compare field by field, nulls first, so within a year the stored row sorts lowest.
    fields = F.struct("year", "load_seq", "stabbr", "ccbasic", "file_name")
    return (
        entries.groupBy("unitid")
        .agg(
            F.max_by(fields, "load_seq").alias("loaded"), F.max(fields).alias("newest")
        )
        .filter("loaded.year < newest.year")
        .selectExpr(
            "unitid",
            "loaded.file_name AS file_name",
            *(
                f"{version}.{field} AS {version}_{name}"
                for name, field in (
                    ("year", "year"),
                    ("state", "stabbr"),
                    ("class", "ccbasic"),
                )
                for version in ("loaded", "newest")
            ),
        )
    )


def restated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how staged directory rows would restate institution counts per state and year."""
    staged = get_valid_rows(
        read_staged(spark, DIRECTORY_FEED, data_dir), DIRECTORY_FEED
    )
    latest = keep_latest_per_key(
        staged.selectExpr("unitid", "stabbr AS loaded", "load_seq"), ["unitid"]
    )
    directory = read_table(spark, DIRECTORY, data_dir).join(latest, "unitid", "left")
    facts = read_table(spark, INFO, data_dir).filter("control IS NOT NULL")
    transitions = (
        join_dimension(
            facts, directory, old="stabbr", new="IF(load_seq IS NULL, stabbr, loaded)"
        )
        .groupBy("year", "old", "new")
        .count()
        .selectExpr("*", "IF(old <=> new, 0, count) AS moved")
    )
    count_cols = ["count_before", "count_after", "moved_in", "moved_out"]
    stack_args = "old, count, 0L, 0L, moved, new, 0L, count, moved, 0L"
    return (
        transitions.selectExpr(
            "year", f"stack(2, {stack_args}) AS (state, {', '.join(count_cols)})"
        )
        .filter("state IS NOT NULL")
        .groupBy("state", "year")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
