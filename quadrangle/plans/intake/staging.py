"""Ingest CSV files into the archive and staging tables used by checks and streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.cells import to_exact_numeric
from quadrangle.operators.joins import skew_aware_join
from quadrangle.schema import DIRECTORY_FEED, FEEDS, FeedSpec
from quadrangle.session import run_concurrently
from quadrangle.sources.csv_files import (
    MAX_NAMED_FILES,
    ROWS_PER_FILE,
    FileIndex,
    RejectedFile,
)
from quadrangle.sources.inbox import list_inbox
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.staged import read_input
from quadrangle.sources.storage import StoragePath


@dataclass(frozen=True)
class StagingSummary:
    """Truncated lists of rejected files (archived only) and previously staged file names."""

    refused: list[RejectedFile]
    already_staged: list[str]


def _append_new_files(
    rows: DataFrame, data_dir: str, name: str, scratch: Scratch
) -> list[str]:
    """Append new files after the existing ones and return a truncated list of skipped files."""
    path = StoragePath(rows.sparkSession, data_dir) / f"{name}.parquet"
    skipped = []
    if path.exists():
        existing = read_input(
            rows.sparkSession, data_dir, name, "load_seq bigint, file_name string"
        )
        files = scratch.store(
            existing.groupBy("file_name").agg(F.max("load_seq").alias("last"))
        )
        seq_offset = (
            (files.agg(F.max("last")).first()[0] or 0) // ROWS_PER_FILE + 1
        ) * ROWS_PER_FILE
        rows = scratch.store(
            rows.withColumn("load_seq", F.col("load_seq") + seq_offset)
        )
        duplicates = (
            rows.select("file_name")
            .distinct()
            .join(files, "file_name")
            .orderBy("file_name")
        )
        skipped = [file.file_name for file in duplicates.take(MAX_NAMED_FILES)]
        rows = skew_aware_join(
            rows, files, "file_name", "load_seq", "left_anti"
        ).select(*rows.columns)
    rows.write.parquet(path.uri, mode="append")
    return skipped


def stage_inbox(
    spark: SparkSession, inbox: str, data_dir: str
) -> dict[str, StagingSummary]:
    """Archive and stage a file, or all files under a folder, in ``data_dir``.

    The feed is detected from each file's header. Every record of every file is archived, without a
    byte-order mark and with a line terminator. Staging excludes rejected files and overlong
    records, and sets unparseable ids to null. Files are deduplicated by name: a file already in a
    table is reported and skipped, so an interrupted run can safely be retried.
    """

    def stage_feed(feed: FeedSpec) -> tuple[str, StagingSummary]:
        link_cols = ["newid"] if feed is DIRECTORY_FEED else []
        files = index.read(feed, optional=[name.upper() for name in link_cols])
        unitid, *link_cols = (
            f"{to_exact_numeric(name, 'bigint')} AS {name}"
            for name in ["unitid", *link_cols]
        )
        lineage_cols = "load_seq", "file_name", "localtimestamp() AS received_at"
        staged = files.rows.filter("defect IS NULL").selectExpr(
            *lineage_cols, unitid, *feed.cells, *link_cols
        )
        _append_new_files(staged, data_dir, f"{feed.name}_feed", scratch)
        skipped = _append_new_files(
            index.raw_records(feed), data_dir, f"{feed.name}_csv", scratch
        )
        return feed.name, StagingSummary(files.refused, skipped)

    with Scratch(spark, "staging") as scratch:
        index = FileIndex(list_inbox(spark, inbox, scratch), scratch)
        return dict(
            run_concurrently(spark, [partial(stage_feed, feed) for feed in FEEDS])
        )
