"""Audit the data lost when the staged feeds are committed in batches of 500 rows.

Use these jobs to find the rows missing from a database loaded that way, so they can be backfilled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.batches import BATCH_SIZE, batch_outcome, with_batch_numbers
from quadrangle.operators.joins import join_dimension, filter_in_directory
from quadrangle.operators.merge import upsert
from quadrangle.operators.validation import is_valid, validate_rows, violations
from quadrangle.plans.dashboard.reports import compute_trend_from_facts
from quadrangle.schema import (
    DIRECTORY,
    DIRECTORY_FEED,
    FACT_KEY,
    FACT_TABLES,
    FINANCIAL,
    SCORECARD_FEED,
    FeedSpec,
)
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.staged import read_staged
from quadrangle.sources.warehouse import output_folder, read_table


def _load_batched_rows(
    spark: SparkSession, feed: FeedSpec, data_dir: str, size: int, *extra_columns: str
) -> DataFrame:
    """Validate and batch staged rows that have a year and, if required, a directory entry.

    Batch numbering scans them twice, so the validation results and ``extra_columns`` are
    materialized first.
    """
    df = validate_rows(
        read_staged(spark, feed, data_dir).filter("year IS NOT NULL"), feed
    )
    if feed.needs_listing:
        df = filter_in_directory(df, read_table(spark, DIRECTORY, data_dir))
    projected = df.select(
        "load_seq",
        "file_name",
        *FACT_KEY,
        *map(violations, feed.tables),
        *extra_columns,
    )
    return with_batch_numbers(Scratch(spark, "batches").store(projected), size)


def batch_outcomes(
    spark: SparkSession, data_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Return each scorecard row's batch and per-table outcome: committed, culprit or skipped."""
    outcomes = [
        batch_outcome(spec).alias(f"{spec.subject}_outcome") for spec in FACT_TABLES
    ]
    batched = _load_batched_rows(spark, SCORECARD_FEED, data_dir, size)
    return batched.select("load_seq", "file_name", "unitid", "batch_no", *outcomes)


def failed_batch_log(
    spark: SparkSession,
    data_dir: str,
    size: int = BATCH_SIZE,
    output: str | None = None,
) -> DataFrame:
    """Report each failed directory batch with its first invalid row and the rows skipped after it.

    Entries are logged to ``batch_errors`` under ``output`` with a timestamp and table name. They
    replace all earlier entries for the files that were read; entries for other files are kept.
    """
    batched = _load_batched_rows(spark, DIRECTORY_FEED, data_dir, size)
    is_culprit = F.col("outcome") == "culprit"
    is_skipped = F.col("outcome") == "skipped"
    failures = (
        batched.withColumn("outcome", batch_outcome(DIRECTORY))
        .groupBy("batch_no", "file_name")
        .agg(
            F.min("row_no").alias("batch_start"),
            (F.max("row_no") + 1).alias("batch_end"),
            F.max(F.when(is_culprit, F.col("row_no"))).alias("culprit_row_no"),
            F.max(F.when(is_culprit, F.col("unitid"))).alias("culprit_unitid"),
            F.count_if(is_skipped & is_valid(DIRECTORY)).alias("valid_rows_lost"),
            F.count_if(is_skipped & ~is_valid(DIRECTORY)).alias("invalid_rows_unseen"),
        )
        .filter("culprit_row_no IS NOT NULL")
        .drop("batch_no")
    )
    error_table = output_folder(spark, output).side_table("batch_errors")
    audit_columns = {
        "logged_at": F.current_timestamp(),
        "table_name": F.lit(DIRECTORY.name),
    }
    entries = failures.withColumns(audit_columns)
    files = read_staged(spark, DIRECTORY_FEED, data_dir).groupBy("file_name").count()
    if error_table.exists():
        retained_entries = (
            error_table.read()
            .join(files, "file_name", "left")
            .filter("count IS NULL")
            .drop("count")
        )
        entries = entries.unionByName(retained_entries)
    error_table.overwrite(entries)
    return error_table.read().join(files, "file_name").select(*failures.columns)


def batch_loss_audit(
    spark: SparkSession, data_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Find the financial table keys whose latest valid row is skipped.

    A key is ``lost`` if none of its rows is committed, and ``stale`` if an earlier one is.
    """
    batched = _load_batched_rows(spark, SCORECARD_FEED.only(FINANCIAL), data_dir, size)
    committed_seq = F.when(F.col("outcome") == "committed", F.col("load_seq"))
    return (
        batched.withColumn("outcome", batch_outcome(FINANCIAL))
        .filter(is_valid(FINANCIAL))
        .groupBy(*FACT_KEY)
        .agg(F.max("load_seq").alias("wanted"), F.max(committed_seq).alias("committed"))
        .filter("NOT wanted <=> committed")
        .selectExpr(
            *FACT_KEY,
            "IF(committed IS NULL, 'lost', 'stale') AS effect",
            "wanted AS wanted_load_seq",
            "committed AS committed_load_seq",
        )
    )


def tuition_trend_after_batch_load(
    spark: SparkSession, data_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Compute the tuition and repayment trend after upserting only the committed rows.

    This reproduces the figures published from a batch-loaded database, including its gaps.
    """
    batched = _load_batched_rows(
        spark, SCORECARD_FEED.only(FINANCIAL), data_dir, size, *FINANCIAL.cells
    )
    committed = batched.withColumn("outcome", batch_outcome(FINANCIAL)).filter(
        "outcome = 'committed'"
    )
    existing = read_table(spark, FINANCIAL, data_dir).selectExpr(
        "*", "bigint(NULL) AS load_seq"
    )
    merged = upsert(existing, committed.select(*existing.columns), FACT_KEY)
    directory = read_table(spark, DIRECTORY, data_dir)
    return compute_trend_from_facts(
        join_dimension(merged, directory, carnegie_class="ccbasic")
    )
