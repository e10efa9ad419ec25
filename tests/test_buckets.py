"""Tests for bucketed tables, which hold the same rows as unbucketed ones but join without a shuffle."""

from __future__ import annotations

import re

import pytest

from quadrangle.plans.analysis.outcomes import accreditor_outcomes
from quadrangle.plans.loads.core import load_rows
from quadrangle.plans.loads.maintenance import cascade_delete, create_warehouse
from quadrangle.schema import DIRECTORY, DIRECTORY_FEED, FINANCIAL, SCORECARD_FEED
from quadrangle.sources.staged import read_staged
from quadrangle.sources.warehouse import Warehouse
from quadrangle.streaming.landing import replay
from quadrangle.streaming.upserts import start_load
from tests.support import snapshot_warehouse


def create_bucketed_warehouse(spark, data_dir: str, base_dir) -> Warehouse:
    warehouse = Warehouse(spark, base_dir / "in buckets [4] 5%")
    create_warehouse(spark, data_dir, warehouse.location, buckets=4)
    # Simulate a new session, which sees the files but not the writer session's catalog entries.
    for table in spark.catalog.listTables(pattern="quadrangle_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return warehouse


@pytest.fixture(scope="module")
def location(spark, awkward_dir, tmp_path_factory) -> str:
    return create_bucketed_warehouse(
        spark, awkward_dir, tmp_path_factory.mktemp("warehouse")
    ).location


def test_bucketed_matches_unbucketed_after_stream_load_and_delete(
    spark, awkward_dir, tmp_path
):
    def apply_changes(warehouse: Warehouse) -> dict:
        def start_query(stream_df, checkpoint):
            return start_load(warehouse, DIRECTORY_FEED, stream_df, checkpoint)

        replay(spark, awkward_dir, [DIRECTORY_FEED], start_query, drops=2)
        feed = SCORECARD_FEED.only(FINANCIAL)
        load_rows(warehouse, feed, read_staged(spark, feed, awkward_dir))
        cascade_delete(spark, awkward_dir, warehouse.location)
        return snapshot_warehouse(warehouse)

    unbucketed = Warehouse(spark, awkward_dir).clone()
    assert apply_changes(
        create_bucketed_warehouse(spark, awkward_dir, tmp_path)
    ) == apply_changes(unbucketed)


def test_replace_preserves_bucket_count_unless_overridden(warehouse):
    for requested, expected in [(4, 4), (None, 4), (0, None)]:
        warehouse.create(replace=True, buckets=requested)
        assert warehouse.table(FINANCIAL).version().buckets == expected


def test_empty_tables_can_be_bucketed(spark, empty_dir, tmp_path):
    assert (
        create_bucketed_warehouse(spark, empty_dir, tmp_path).read(DIRECTORY).isEmpty()
    )
