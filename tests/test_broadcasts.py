"""Tests that tables that are small on disk but have many rows are shuffled, not broadcast."""

from __future__ import annotations

import pytest

from quadrangle.operators.joins import flag_in_directory
from quadrangle.operators.merge import upsert
from quadrangle.operators.sizing import estimated_bytes, fits_broadcast
from quadrangle.sources.scratch import Scratch
from tests.support import physical_plan, values


@pytest.fixture
def written(spark):
    """Yield a helper that writes columns derived from an ``id`` range and reads them back."""
    with Scratch(spark) as scratch:
        yield lambda ids, *columns: scratch.store(
            spark.range(ids.start, ids.stop).selectExpr(*columns)
        )


@pytest.mark.parametrize("in_sequence", [False, True])
def test_large_upsert_does_not_broadcast_keys(written, configure, in_sequence):
    target_df = written(
        range(300_000), "id AS unitid", "'old' AS name", "0L AS load_seq"
    )
    source_df = written(
        range(200_000, 350_000), "id AS unitid", "'new' AS name", "id AS load_seq"
    )
    configure(
        "spark.sql.autoBroadcastJoinThreshold",
        estimated_bytes(source_df.select("unitid")),
    )
    assert not fits_broadcast(target_df)
    merged_df = upsert(target_df, source_df, ["unitid"], in_sequence)
    assert "Broadcast" not in physical_plan(merged_df)
    assert dict(values(merged_df.groupBy("name").count())) == {
        "old": 200_000,
        "new": 150_000,
    }


def test_high_cardinality_directory_is_not_broadcast(written):
    directory_df = written(range(1_100_000), "id AS unitid", "'A' AS instnm")
    feed_df = written(
        range(100_000, 1_200_000), "id AS load_seq", "id - id % 1000 AS unitid"
    )
    assert fits_broadcast(directory_df) and fits_broadcast(feed_df)
    flagged_df = flag_in_directory(feed_df, directory_df)
    assert "Broadcast" not in physical_plan(flagged_df)
    assert dict(values(flagged_df.groupBy("listed").count())) == {
        True: 1_000_000,
        False: 100_000,
    }
