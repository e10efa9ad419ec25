"""Helpers for streaming staged rows from a landing folder and running queries on them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrangle.operators.sizing import spread
from quadrangle.schema import FeedSpec, to_ddl
from quadrangle.session import run_concurrently
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.staged import read_staged, staged_columns, with_file_year
from quadrangle.sources.storage import StoragePath
from quadrangle.sources.table import Step

REPLAY_BATCHES = 3


def read_landing(
    spark: SparkSession,
    feed: FeedSpec,
    landing_dir: object,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a feed's staged rows from Parquet files at any depth under ``landing_dir``."""
    reader = spark.readStream.schema(to_ddl(staged_columns(feed))).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    df = reader.option("maxFileAge", "36500d").parquet(str(landing_dir))
    return with_file_year(df, feed)


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Step], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch, with a step that is stable across retries.

    The query processes all available data and stops, or keeps running if ``interval`` is set.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs are only unique per checkpoint, so use the checkpoint's query ID as the job name.
        query_id = (
            StoragePath(batch_df.sparkSession, checkpoint) / "metadata"
        ).read_json()["id"]
        batch_handler(batch_df, Step(query_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def _write_landing_batches(rows: DataFrame, folder: StoragePath, drops: int) -> None:
    """Split staged rows into ``drops`` equal arrival-time ranges and write each to its own folder.

    Each range is written directly from a scan. ``partitionBy`` would make every task sort its rows
    first, and their string columns take about twenty times as much space in memory as on disk.
    """
    arrival_us = F.unix_micros(F.col("received_at").cast("timestamp"))
    min_us, max_us = rows.agg(F.min(arrival_us), F.max(arrival_us)).first()
    window_us = ((max_us or 0) - (min_us or 0)) // drops + 1
    batch_col = F.least(
        F.floor((arrival_us - (min_us or 0)) / window_us), F.lit(drops - 1)
    )
    landing_df = spread(rows.drop("year"), "load_seq")
    for batch_id in rows.agg(F.collect_set(batch_col)).first()[0]:
        landing_df.filter(batch_col == batch_id).write.parquet(
            (folder / f"drop={batch_id}").uri
        )


def replay(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[FeedSpec],
    start_query: Callable[..., StreamingQuery],
    drops: int = REPLAY_BATCHES,
) -> None:
    """Replay staged feeds through a streaming job in arrival order.

    The rows are delivered in ``drops`` batches. After each, ``start_query`` is called with one
    stream per feed and the checkpoint path, and the query runs until it has caught up. Every run
    after the first therefore resumes from the checkpoint.
    """
    with Scratch(spark, "replay") as scratch:
        pending_dirs = {feed: scratch.path(f"pending/{feed.name}") for feed in feeds}
        landing_dirs = {feed: scratch.path(f"landing/{feed.name}") for feed in feeds}
        dfs = {feed: read_staged(spark, feed, data_dir) for feed in feeds}
        run_concurrently(
            spark,
            [
                partial(_write_landing_batches, dfs[f], pending_dirs[f], drops)
                for f in feeds
            ],
        )
        for folder in landing_dirs.values():
            folder.make_folder()
        streams = [read_landing(spark, feed, landing_dirs[feed]) for feed in feeds]
        for batch_id in range(drops):
            for feed in feeds:
                if (batch_dir := pending_dirs[feed] / f"drop={batch_id}").exists():
                    batch_dir.rename(landing_dirs[feed] / str(batch_id))
            start_query(*streams, scratch.path("checkpoint").uri).awaitTermination()
