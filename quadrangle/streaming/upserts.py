"""Streaming upserts of staged rows into the core tables, and an incrementally updated report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadrangle.operators.joins import join_dimension
from quadrangle.operators.reshape import union_all
from quadrangle.plans.dashboard.reports import (
    TREND_GROUP_COLUMNS,
    aggregate_sums,
    to_signed_sums,
    compute_trend_from_sums,
)
from quadrangle.plans.loads.core import load_rows, prepare_load
from quadrangle.schema import (
    DIRECTORY,
    DIRECTORY_FEED,
    FACT_KEY,
    FINANCIAL,
    SCORECARD_FEED,
    FeedSpec,
)
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.table import Step, Table
from quadrangle.sources.warehouse import Warehouse
from quadrangle.streaming.landing import replay, start_foreach_batch


def start_load(
    warehouse: Warehouse,
    feed: FeedSpec,
    stream: DataFrame,
    checkpoint: str,
    interval: str | None = None,
    retain: int | None = None,
) -> StreamingQuery:
    """Validate each micro-batch, upsert it into the feed's tables and append its rejected rows.

    Tables store each row's load order, so a late-arriving row never overwrites a newer one. A batch
    that is small relative to the tables rewrites none of their files. If ``retain`` is set, the
    query keeps only that many previous versions of each table and deletes older files it wrote.
    """

    def upsert_batch(batch_df: DataFrame, step: Step) -> None:
        load_rows(warehouse, feed, batch_df, in_sequence=True, step=step)
        if retain is not None:
            for spec in feed.tables:
                warehouse.table(spec).expire(retain)

    return start_foreach_batch(stream, upsert_batch, checkpoint, interval)


def live_trend_table(warehouse: Warehouse) -> Table:
    """Return the report table maintained by ``start_tuition_report``."""
    return warehouse.side_table("live_tuition_trend")


def start_tuition_report(
    warehouse: Warehouse,
    stream: DataFrame,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch into the financial table and incrementally update the trend report.

    The sums and counts behind the averages are stored as state. Each batch retracts the previous
    rows for its keys and adds the current ones. A full recompute happens only if the tables were
    modified outside this query or the query was interrupted between two writes.
    """
    warehouse.require(DIRECTORY, FINANCIAL)
    trend_table = live_trend_table(warehouse)
    sums_table = warehouse.side_table("live_tuition_sums")
    feed = SCORECARD_FEED.only(FINANCIAL)

    def get_source_step() -> Step:
        tables = warehouse.table(DIRECTORY), warehouse.table(FINANCIAL)
        return Step("tables", sum(table.version().number for table in tables))

    def build_sums(
        facts_df: DataFrame, keys_df: DataFrame | None = None, sign: int = 1
    ) -> DataFrame:
        directory_df = warehouse.read(DIRECTORY)
        if keys_df is not None:
            facts_df = facts_df.join(keys_df, FACT_KEY, "left_semi")
            directory_df = directory_df.join(keys_df, "unitid", "left_semi")
        enriched_df = join_dimension(facts_df, directory_df, carnegie_class="ccbasic")
        return to_signed_sums(enriched_df, *TREND_GROUP_COLUMNS, sign=sign)

    def publish_report(sums_df: DataFrame) -> None:
        sums_table.overwrite(
            aggregate_sums(sums_df, *TREND_GROUP_COLUMNS), get_source_step()
        )
        trend_table.overwrite(compute_trend_from_sums(sums_table.read()))

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        is_current = sums_table.has_done(get_source_step())
        before_df = warehouse.read(FINANCIAL)
        with (
            prepare_load(warehouse, feed, batch_df, in_sequence=True) as load,
            Scratch(warehouse.spark, "trend") as scratch,
        ):
            load.commit(step)
            after_df = warehouse.read(FINANCIAL)
            if not is_current:
                return publish_report(build_sums(after_df))
            keys_df = scratch.store(
                load.accepted(FINANCIAL).select(*FACT_KEY).distinct()
            )
            publish_report(
                union_all(
                    [
                        sums_table.read(),
                        build_sums(before_df, keys_df, sign=-1),
                        build_sums(after_df, keys_df),
                    ]
                )
            )

    if not trend_table.exists():
        publish_report(build_sums(warehouse.read(FINANCIAL)))
    return start_foreach_batch(stream, process_batch, checkpoint, interval)


def stream_directory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the directory feed into a clone of the directory table and return the result."""
    warehouse = Warehouse(spark, data_dir).clone(DIRECTORY)
    replay(
        spark,
        data_dir,
        [DIRECTORY_FEED],
        partial(start_load, warehouse, DIRECTORY_FEED),
    )
    return warehouse.read(DIRECTORY)


def stream_scorecard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scorecard feed into clones of all four fact tables; return the financial table."""
    warehouse = Warehouse(spark, data_dir).clone()
    replay(
        spark,
        data_dir,
        [SCORECARD_FEED],
        partial(start_load, warehouse, SCORECARD_FEED),
    )
    return warehouse.read(FINANCIAL)


def stream_tuition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scorecard feed and return the live tuition and repayment trend."""
    warehouse = Warehouse(spark, data_dir).clone(DIRECTORY, FINANCIAL)
    feeds = [SCORECARD_FEED.only(FINANCIAL)]
    replay(spark, data_dir, feeds, partial(start_tuition_report, warehouse))
    return live_trend_table(warehouse).read()
