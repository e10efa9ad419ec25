"""Streaming jobs match the batch result regardless of arrival order, batching and restarts."""

from __future__ import annotations

import shutil
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quadrangle.operators.merge import ORDER_COLUMNS
from quadrangle.operators.sizing import estimated_bytes
from quadrangle.plans.loads.core import load_rows
from quadrangle.plans.loads.maintenance import delete_institutions
from quadrangle.schema import FEEDS, FINANCIAL, SCORECARD_FEED
from quadrangle.sources.staged import read_staged
from quadrangle.sources.warehouse import Warehouse
from quadrangle.streaming.landing import read_landing, replay, start_foreach_batch
from quadrangle.streaming.upserts import (
    live_trend_table,
    start_load,
    start_tuition_report,
)
from tests.support import snapshot_warehouse, physical_plan, scorecard_file, values


@pytest.fixture
def clone(spark, awkward_dir) -> Warehouse:
    return Warehouse(spark, awkward_dir).clone()


@pytest.fixture
def stream_backwards(spark, awkward_dir, tmp_path, stop_before_commit):
    """Stream each feed's later half first, then its earlier half with a crash and restart."""

    def run(feeds, start_query, failing_table: str) -> list:
        def write_to_landing(half: int) -> None:
            for feed in feeds:
                rows = pq.read_table(f"{awkward_dir}/{feed.name}_feed.parquet").sort_by(
                    "load_seq"
                )
                halves = rows[: len(rows) // 2], rows[len(rows) // 2 :]
                (tmp_path / feed.name).mkdir(exist_ok=True)
                pq.write_table(halves[half], tmp_path / feed.name / f"{half}.parquet")

        def process_available() -> None:
            start_query(*streams, str(tmp_path / "checkpoint")).awaitTermination()

        write_to_landing(1)
        streams = [read_landing(spark, feed, tmp_path / feed.name) for feed in feeds]
        process_available()
        write_to_landing(0)
        stop_before_commit(failing_table)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            process_available()
        process_available()
        return streams

    return run


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_late_data_does_not_overwrite_newer_rows(
    spark, awkward_dir, clone, stream_backwards, feed
):
    stream_backwards([feed], partial(start_load, clone, feed), feed.tables[-1].name)
    batch_warehouse = Warehouse(spark, awkward_dir).clone()
    load_rows(batch_warehouse, feed, read_staged(spark, feed, awkward_dir))
    assert snapshot_warehouse(clone) == snapshot_warehouse(batch_warehouse)


def test_large_batches_are_merged_in_order_without_broadcast(
    spark, warehouse, configure
):
    def make_facts(start: int, end: int, load_seq: int):
        exprs = {
            "unitid": "id",
            "year": 2020,
            "tuitfte": load_seq,
            "load_seq": load_seq,
        }
        exprs["cdr3"] = "rand(1)"
        columns = {**FINANCIAL.types, **ORDER_COLUMNS}.items()
        casts = (
            f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in columns
        )
        return spark.range(start, end).selectExpr(*casts)

    table = warehouse.table(FINANCIAL)
    table.overwrite(make_facts(0, 300_000, load_seq=1))
    configure(
        "spark.sql.autoBroadcastJoinThreshold", estimated_bytes(table.read()) // 2
    )
    table.merge(make_facts(200_000, 350_000, load_seq=3))
    table.merge(make_facts(190_000, 210_000, load_seq=2))
    assert "Broadcast" not in physical_plan(table.read())
    rows_per_batch = dict(values(table.read().groupBy("tuitfte").count()))
    assert rows_per_batch == {1: 190_000, 2: 10_000, 3: 150_000}


def test_replay_delivers_each_row_exactly_once_without_sorting(
    spark, awkward_dir, monkeypatch
):
    def start_query(stream, checkpoint):
        return start_foreach_batch(
            stream, lambda df, _: batches.append(values(df)), checkpoint
        )

    batches = []
    staged_df = read_staged(spark, SCORECARD_FEED, awkward_dir)
    # Disallow partitioned writes, which sort each task's rows in memory.
    monkeypatch.delattr(type(staged_df.write), "partitionBy")
    replay(spark, awkward_dir, [SCORECARD_FEED], start_query)
    assert len(batches) > 1 and all(batches)
    assert Counter(row for batch in batches for row in batch) == Counter(
        values(staged_df)
    )


def test_report_reflects_correction_and_deletion_between_batches(
    spark, tables, tmp_path
):
    data_dir = tables(
        directory=[{"unitid": n, "instnm": "A"} for n in (1, 2)],
        financial=[
            {"unitid": n, "year": 2020, "tuitionfee_in": 100 * n} for n in (1, 2)
        ],
        scorecard_feed=[
            {"file_name": scorecard_file(2020), "unitid": 1, "tuitionfee_in": "400"}
        ],
    )
    warehouse = Warehouse(spark, data_dir).clone()
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_batch_and_read_report(file_name: str) -> list[tuple]:
        shutil.copy(f"{data_dir}/scorecard_feed.parquet", landing_dir / file_name)
        stream = read_landing(spark, SCORECARD_FEED, landing_dir)
        start_tuition_report(
            warehouse, stream, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return values(
            live_trend_table(warehouse).read(), "institutions", "avg_tuition_in"
        )

    assert run_batch_and_read_report("first") == [(2, 300.0)]
    delete_institutions(warehouse, spark.range(2, 3).toDF("unitid"))
    assert run_batch_and_read_report("second") == [(1, 400.0)]
