"""CSV ingestion and the annual refresh that loads the inbox and publishes the reports."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadrangle.operators.joins import join_facts
from quadrangle.operators.reshape import sort_report
from quadrangle.plans.dashboard.publish import publish_dashboard
from quadrangle.plans.loads.core import LoadSummary, prepare_load
from quadrangle.schema import (
    DIRECTORY,
    DIRECTORY_FEED,
    FACT_TABLES,
    FEEDS,
    SCORECARD_FEED,
    FeedSpec,
)
from quadrangle.session import run_concurrently
from quadrangle.sources.csv_files import (
    Delivery,
    FeedFiles,
    FileIndex,
    FileList,
    read_feed,
)
from quadrangle.sources.inbox import list_inbox, restore_archive
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.warehouse import Warehouse

REFUSAL_KEY = ["file_name", "status"]


def _load(warehouse: Warehouse, feed: FeedSpec, files: FeedFiles) -> LoadSummary:
    rejected_files_df = files.refusals.selectExpr(
        "*", "current_timestamp() AS refused_at"
    )
    write_rejected_files = partial(
        warehouse.side_table("refused_files").append_new, rejected_files_df, REFUSAL_KEY
    )
    with prepare_load(warehouse, feed, files.rows) as load:
        load.commit(also=[write_rejected_files] if files.refused else [])
        return replace(load.summary, refused=files.refused)


def load_files(
    spark: SparkSession,
    feed: FeedSpec,
    paths: Iterable[str | Delivery] | FileList,
    location: str,
) -> LoadSummary:
    """Load CSV files, in the given order, into the warehouse at ``location``.

    A file with no year, a missing required column or an unterminated quote is rejected before
    anything is written. Invalid rows go to the rejects table and the rest of their file still
    loads. Duplicate keys resolve to the last valid row, even if it comes from an older year's
    file. Reloading the same files is idempotent.
    """
    warehouse = Warehouse(spark, location)
    warehouse.require(*feed.tables)
    with Scratch(spark, "files") as scratch:
        return _load(warehouse, feed, read_feed(spark, feed, paths, scratch))


def refresh_from_inbox(
    spark: SparkSession, inbox: str, location: str
) -> dict[str, LoadSummary]:
    """Run the annual refresh: load the directory files, then the scorecard files, then publish.

    Each file is either loaded into the feed matching its header or reported as rejected. The
    directory loads first so that facts for new institutions are not dropped. Reports are written
    to ``<location>/reports``. Rerunning after an interruption produces the same tables.
    """
    warehouse = Warehouse(spark, location)
    warehouse.require(DIRECTORY, *FACT_TABLES)
    with Scratch(spark, "files") as scratch:
        index = FileIndex(list_inbox(spark, inbox, scratch), scratch)
        summaries = {
            feed.name: _load(warehouse, feed, index.read(feed)) for feed in FEEDS
        }
    publish_dashboard(spark, location, f"{location}/reports")
    return summaries


def _load_archived_files(warehouse: Warehouse, feed: FeedSpec, data_dir: str) -> None:
    spark = warehouse.spark
    with Scratch(spark, "inbox") as scratch:
        deliveries = restore_archive(spark, feed, data_dir, scratch.path("inbox"))
        load_files(spark, feed, deliveries, warehouse.location)


def load_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived directory files into a clone and return the resulting directory."""
    warehouse = Warehouse(spark, data_dir).clone(DIRECTORY)
    _load_archived_files(warehouse, DIRECTORY_FEED, data_dir)
    return warehouse.read(DIRECTORY)


def load_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived scorecard files into a clone and return the four fact tables joined."""
    warehouse = Warehouse(spark, data_dir).clone()
    _load_archived_files(warehouse, SCORECARD_FEED, data_dir)
    flag_cols = [f"in_{spec.subject}" for spec in FACT_TABLES]
    fact_dfs = [
        warehouse.read(spec).selectExpr("*", f"true AS in_{spec.subject}")
        for spec in FACT_TABLES
    ]
    joined_df = join_facts(*fact_dfs).fillna(False, flag_cols)
    return joined_df.selectExpr("unitid", "year", *flag_cols, *SCORECARD_FEED.cells)


def annual_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a clone from all archived files and return the published tuition report."""
    warehouse = Warehouse(spark, data_dir).clone()
    with Scratch(spark, "inbox") as scratch:
        inbox = scratch.path("inbox").uri
        run_concurrently(
            spark,
            [partial(restore_archive, spark, feed, data_dir, inbox) for feed in FEEDS],
        )
        refresh_from_inbox(spark, inbox, warehouse.location)
    report_df = warehouse.side_table("reports/tuition_by_state_and_class").read()
    return sort_report(report_df, "state", "carnegie_class", "year")
