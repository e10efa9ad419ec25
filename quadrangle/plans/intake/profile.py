"""Profile staged data: column values, ids and duplicate keys.

The scorecard feed can be heavily skewed toward one id, so these jobs count per id before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.cells import (
    clean_code,
    is_missing,
    is_number,
    normalize_nulls,
    normalize_nulls_array,
    to_number,
)
from quadrangle.operators.joins import flag_in_directory
from quadrangle.operators.sizing import spread
from quadrangle.operators.validation import get_valid_rows
from quadrangle.schema import (
    CARNEGIE_CLASSES,
    DIRECTORY,
    DIRECTORY_FEED,
    FACT_KEY,
    SCORECARD_FEED,
)
from quadrangle.sources.staged import read_staged, with_file_year
from quadrangle.sources.warehouse import read_table


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each scorecard column by year: missing, numeric and other counts, min and max."""
    staged = spread(read_staged(spark, SCORECARD_FEED, data_dir), "load_seq")
    cells = staged.unpivot("year", SCORECARD_FEED.cells, "column_name", "cell")
    classified = (
        cells.selectExpr("year", "column_name", f"{normalize_nulls('cell')} AS cell")
        .selectExpr("*", f"{to_number('cell')} AS number")
        .selectExpr("*", "IF(number IS NULL, cell, NULL) AS other")
    )
    return classified.groupBy("year", "column_name").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count("cell")).alias("missing_cells"),
        F.count("number").alias("number_cells"),
        F.count("other").alias("other_cells"),
        F.count_distinct("other").alias("distinct_other"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def clean_class_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw Carnegie class code with its cleaning outcome, clean value and row count."""
    staged = read_staged(spark, DIRECTORY_FEED, data_dir)
    codes = staged.groupBy(F.col("ccbasic").alias("raw_code")).count()
    cleaned = clean_code("raw_code", *CARNEGIE_CLASSES)
    outcome = f"""
        CASE WHEN {is_missing("raw_code")} THEN 'missing'
             WHEN NOT {is_number("raw_code")} THEN 'not_a_number'
             WHEN {cleaned} IS NULL THEN 'out_of_range'
             ELSE 'kept' END"""
    return codes.selectExpr(
        "raw_code",
        f"{outcome} AS outcome",
        f"{cleaned} AS carnegie_class",
        "count AS row_count",
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read per scorecard file, and those kept or dropped by the directory lookup."""
    staged = read_staged(spark, SCORECARD_FEED, data_dir)
    counts = (
        flag_in_directory(staged, read_table(spark, DIRECTORY, data_dir))
        .groupBy("file_name")
        .agg(F.count("*").alias("rows_read"), F.count_if("listed").alias("rows_kept"))
    )
    return with_file_year(counts, SCORECARD_FEED).selectExpr(
        "file_name",
        "year",
        "rows_read",
        "rows_kept",
        "rows_read - rows_kept AS rows_dropped",
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate institution-year keys in the scorecard feed.

    ``versions`` counts the distinct sets of values per key: 1 means exact duplicates. Rows are
    compared by a SHA-256 digest to avoid shuffling the values themselves.
    """
    cells = normalize_nulls_array(SCORECARD_FEED.cells)
    staged = read_staged(spark, SCORECARD_FEED, data_dir).dropna(subset=FACT_KEY)
    return (
        spread(staged, "load_seq")
        .withColumn("version", F.expr(f"unhex(sha2(to_json({cells}), 256))"))
        .groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_name").alias("files"),
            F.count_distinct("version").alias("versions"),
            F.max("load_seq").alias("last_load_seq"),
        )
        .filter("row_count > 1")
    )


def orphan_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scorecard ids not in the directory. ``pending`` flags those with a valid staged entry."""
    id_counts = (
        read_staged(spark, SCORECARD_FEED, data_dir)
        .filter("unitid IS NOT NULL")
        .groupBy("unitid")
        .agg(
            F.count("*").alias("row_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    directory = read_table(spark, DIRECTORY, data_dir).selectExpr(
        "unitid", "true AS listed"
    )
    staged_directory = get_valid_rows(
        read_staged(spark, DIRECTORY_FEED, data_dir), DIRECTORY_FEED
    )
    pending_ids = (
        staged_directory.select("unitid").distinct().withColumn("pending", F.lit(True))
    )
    # Spark would push an anti join below the aggregation, shuffling the hot key's rows to one task.
    orphans = (
        id_counts.join(directory, "unitid", "left")
        .filter("listed IS NULL")
        .drop("listed")
    )
    return orphans.join(pending_ids, "unitid", "left").fillna(False, "pending")
