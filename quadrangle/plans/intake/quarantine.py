"""Find and quarantine incoming rows that fail validation, without loading any data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.ranking import with_row_numbers
from quadrangle.operators.reshape import union_all
from quadrangle.operators.validation import validate_rows, get_rejected_rows
from quadrangle.plans.loads.core import validate_and_look_up
from quadrangle.schema import DIRECTORY_FEED, FEEDS, SCORECARD_FEED, FeedSpec
from quadrangle.session import run_concurrently
from quadrangle.sources.csv_files import read_feed
from quadrangle.sources.inbox import restore_archive
from quadrangle.sources.rejects import write_rejects
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.staged import read_staged
from quadrangle.sources.warehouse import Warehouse, output_folder

REJECT_COLUMNS = ["load_seq", "file_name", "row_no", "unitid", "violations"]


def _quarantine(
    spark: SparkSession, feed: FeedSpec, data_dir: str, output: str | None
) -> DataFrame:
    """Record and return the feed's invalid rows. Earlier rejects do not affect the result."""
    scratch = Scratch(spark, "quarantine")
    warehouse = Warehouse(spark, data_dir)
    validated = validate_and_look_up(
        read_staged(spark, feed, data_dir), feed, warehouse, scratch
    )
    retained = with_row_numbers(validated).filter("kept")
    rejects = scratch.store(
        get_rejected_rows(retained, feed, "load_seq", "file_name", "row_no", "unitid")
    )
    write_rejects(output_folder(spark, output), rejects)
    return rejects


def quarantine_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine staged directory rows that fail validation, with all their violations.

    The rows are appended to the ``rejects`` table under ``output``, skipping any already recorded.
    """
    return _quarantine(spark, DIRECTORY_FEED, data_dir, output).select(*REJECT_COLUMNS)


def quarantine_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine staged scorecard rows that fail validation, per fact table.

    Rows with no directory match are dropped rather than rejected, but still count in ``row_no``.
    """
    rejects = _quarantine(spark, SCORECARD_FEED, data_dir, output)
    return rejects.select("table_name", *REJECT_COLUMNS)


def quarantine_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine archived CSV records that a load would reject, for reporting to the provider.

    ``row_no`` is the zero-based data record index within a file. All tables reject overlong records.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = output_folder(spark, output)

    def find_rejects(feed: FeedSpec, scratch: Scratch) -> DataFrame:
        deliveries = restore_archive(spark, feed, data_dir, scratch.path("inbox"))
        rows = read_feed(spark, feed, deliveries, scratch).rows
        validated = validate_and_look_up(rows, feed, warehouse, scratch)
        return get_rejected_rows(
            validated.filter("kept"), feed, "file_name", "row_no", "unitid"
        )

    with Scratch(spark, "inbox") as scratch:
        reject_dfs = run_concurrently(
            spark, [partial(find_rejects, feed, scratch) for feed in FEEDS]
        )
        rejects = Scratch(spark, "quarantine").store(union_all(reject_dfs))
    write_rejects(folder, rejects)
    return rejects.select("table_name", "file_name", "row_no", "unitid", "violations")


def rule_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations and affected institutions and files per rule in the staged feeds."""
    rejects = union_all(
        get_rejected_rows(
            validate_rows(read_staged(spark, feed, data_dir), feed),
            feed,
            "load_seq",
            "file_name",
            "unitid",
        )
        for feed in FEEDS
    )
    violations = rejects.withColumn("broken", F.explode(F.split("violations", ",")))
    return violations.groupBy(
        "table_name",
        F.substring_index("broken", ":", 1).alias("column_name"),
        F.substring_index("broken", ":", -1).alias("rule"),
    ).agg(
        F.count("*").alias("violations"),
        F.count_distinct("unitid").alias("institutions"),
        F.count_distinct("file_name").alias("files"),
        F.min("load_seq").alias("first_load_seq"),
    )
