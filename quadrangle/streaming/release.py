"""Buffer orphan scorecard rows until their institution arrives on the directory stream.

Buffered rows never expire, and one skewed ID can account for a third of them. A stream-stream join
would keep all of that ID's rows in one state partition indefinitely, so a table is used instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrangle.operators.joins import (
    flag_in_directory,
    filter_in_directory,
    filter_not_in_directory,
    skew_aware_join,
)
from quadrangle.operators.reshape import union_all
from quadrangle.operators.validation import get_valid_rows
from quadrangle.schema import DIRECTORY, DIRECTORY_FEED, SCORECARD_FEED
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.staged import staged_columns
from quadrangle.sources.table import MergeSpec, Step
from quadrangle.sources.warehouse import Warehouse
from quadrangle.streaming.landing import replay, start_foreach_batch


def _get_earliest_arrivals(df: DataFrame) -> DataFrame:
    return df.groupBy("unitid").agg(F.min("listed_at").alias("listed_at"))


def _merge_waiting_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Append new rows from ``changes``, then drop all rows of IDs with an ``arrived`` tombstone."""
    df = stored.unionByName(changes.filter("arrived IS NULL"))
    return filter_not_in_directory(
        df, changes.filter("arrived").select("unitid").distinct()
    )


class OrphanRelease:
    """A streaming query that buffers and releases orphan rows, and its three state tables.

    ``arrivals`` stores the arrival time of each institution's earliest valid directory row.
    ``waiting`` and ``released`` store complete scorecard rows, ready to load. The tables are tied
    to one checkpoint: a query with a new checkpoint would buffer duplicates. Each batch writes
    only its changes.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.arrivals = warehouse.side_table(
            "directory_arrivals",
            merge=MergeSpec(
                lambda old, new: _get_earliest_arrivals(old.unionByName(new))
            ),
        )
        self.waiting = warehouse.side_table(
            "waiting_scorecard_rows",
            merge=MergeSpec(_merge_waiting_rows, {"arrived": "boolean"}),
        )
        self.released = warehouse.side_table("released_scorecard_rows")

    def start(
        self,
        scorecard_df: DataFrame,
        directory_df: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a single query over both streams so that they share a checkpoint."""
        self.arrivals.create_if_absent(
            {"unitid": "bigint", "listed_at": "timestamp_ntz"}
        )
        for table in (self.waiting, self.released):
            table.create_if_absent(
                {**staged_columns(SCORECARD_FEED), "year": "smallint"}
            )
        valid_df = get_valid_rows(directory_df, DIRECTORY_FEED)
        arrivals_df = valid_df.selectExpr(
            "load_seq", "unitid", "received_at AS listed_at"
        )
        return start_foreach_batch(
            union_all([scorecard_df, arrivals_df]), self._take, checkpoint, interval
        )

    def _take(self, batch_df: DataFrame, step: Step) -> None:
        """Process a micro-batch. Commit ``waiting`` last so a retry sees the same buffered rows."""
        if self.waiting.has_done(step):
            return
        flagged_df = flag_in_directory(
            batch_df.filter("unitid IS NOT NULL"), self._warehouse.read(DIRECTORY)
        )
        is_arrival = F.col("listed_at").isNotNull()
        with Scratch(batch_df.sparkSession, "orphans") as scratch:
            df = scratch.store(
                flagged_df.filter(is_arrival | ~F.col("listed")).drop("listed")
            )
            new_arrivals_df = _get_earliest_arrivals(df.filter(is_arrival))
            if not self.arrivals.has_done(step):
                self.arrivals.merge(new_arrivals_df, step)
            orphans_df = df.filter(~is_arrival).drop("listed_at")
            arrivals_df = self.arrivals.read()
            max_load_seq = orphans_df.agg(F.max("load_seq")).first()[0]
            self._warehouse.load_order(SCORECARD_FEED).note_staged(max_load_seq)
            if not self.released.has_done(step):
                matched_dfs = filter_in_directory(
                    self.waiting.read(), new_arrivals_df
                ), filter_in_directory(orphans_df, arrivals_df)
                self.released.merge(scratch.store(union_all(matched_dfs)), step)
            tombstones_df = new_arrivals_df.selectExpr("unitid", "true AS arrived")
            self.waiting.merge(
                union_all(
                    [filter_not_in_directory(orphans_df, arrivals_df), tombstones_df]
                ),
                step,
            )

    def status(self) -> DataFrame:
        """Return each orphan row's status (``waiting`` or ``released``) and, if released, its wait.

        The wait time is computed at read time because an earlier directory row may arrive late.
        """
        released_df = skew_aware_join(
            self.released.read(), self.arrivals.read(), "unitid", "load_seq", "inner"
        )
        return union_all([released_df, self.waiting.read()]).selectExpr(
            *("load_seq", "unitid", "year"),
            "IF(listed_at IS NULL, 'waiting', 'released') AS status",
            "IF(listed_at < received_at, 0, bigint(listed_at - received_at)) AS wait_seconds",
        )


def stream_orphan_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both staged feeds and return the status of every orphan scorecard row."""
    job = OrphanRelease(Warehouse(spark, data_dir).clone(DIRECTORY))
    replay(spark, data_dir, [SCORECARD_FEED, DIRECTORY_FEED], job.start)
    return job.status()
