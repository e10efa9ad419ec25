"""Ingestion metrics for the scorecard stream: counts of received and loadable rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrangle.operators.joins import flag_in_directory
from quadrangle.operators.validation import is_valid, validate_rows
from quadrangle.schema import DIRECTORY, FACT_TABLES, SCORECARD_FEED
from quadrangle.sources.table import Step, Table
from quadrangle.sources.warehouse import Warehouse
from quadrangle.streaming.landing import replay, start_foreach_batch

GROUP_COLUMNS = {"received_day": "date", "file_name": "string"}
COUNT_CONDITIONS = {
    "rows_read": "true",
    "rows_dropped": "NOT listed",
    "rows_faulty": "listed AND NOT clean",
    "rows_clean": "listed AND clean",
}


def intake_counts(warehouse: Warehouse) -> Table:
    """Return the metrics table maintained by ``start_intake_monitor``."""
    return warehouse.side_table("intake_counts")


def start_intake_monitor(
    warehouse: Warehouse,
    stream: DataFrame,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count orphan (not in the directory), invalid and valid rows by arrival date and source file.

    Each batch's counts are added to the totals in the same commit that records the batch. A query
    with a new checkpoint reprocesses all rows, so it resets the totals.
    """
    table = intake_counts(warehouse)

    def update_counts(batch_df: DataFrame, step: Step) -> None:
        if table.has_done(step):
            return
        df = validate_rows(batch_df, SCORECARD_FEED).withColumn(
            "clean", is_valid(*FACT_TABLES)
        )
        counts_df = flag_in_directory(df, warehouse.read(DIRECTORY)).selectExpr(
            "date(received_at) AS received_day",
            "file_name",
            *(
                f"bigint({condition}) AS {name}"
                for name, condition in COUNT_CONDITIONS.items()
            ),
        )
        if step.number > 0:
            counts_df = counts_df.unionByName(table.read())
        table.overwrite(
            counts_df.groupBy(*GROUP_COLUMNS).agg(
                *(F.sum(c).alias(c) for c in COUNT_CONDITIONS)
            ),
            step,
        )

    table.create_if_absent(
        {**GROUP_COLUMNS, **dict.fromkeys(COUNT_CONDITIONS, "bigint")}
    )
    return start_foreach_batch(stream, update_counts, checkpoint, interval)


def stream_intake_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged scorecard feed through the monitor and return its counts."""
    warehouse = Warehouse(spark, data_dir).clone(DIRECTORY)
    replay(spark, data_dir, [SCORECARD_FEED], partial(start_intake_monitor, warehouse))
    return intake_counts(warehouse).read()
