"""Test repayment peer ranks for edge cases, repeated scans, broadcasts and partition skew."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quadrangle.plans.analysis.outcomes import MAX_BROADCAST_RANKS, repayment_peer_ranks
from quadrangle.sources.scratch import Scratch
from tests.support import assert_matches_sql, physical_plan, values


@pytest.fixture
def rated(tables):
    """Return a factory that writes an institution per default rate in one year, state and class."""
    return lambda rates: tables(
        directory=[
            {"unitid": n, "stabbr": "PA", "ccbasic": "15"} for n in range(len(rates))
        ],
        financial=[
            {"unitid": n, "year": 2020, "cdr3": rate} for n, rate in enumerate(rates)
        ],
    )


def test_facts_and_directory_are_joined_once(
    spark, awkward_dir, no_broadcast, monkeypatch
):
    def spy_store(scratch, rows):
        files.extend(rows.inputFiles())
        return original_store(scratch, rows)

    files, original_store = [], Scratch.store
    monkeypatch.setattr(Scratch, "store", spy_store)
    files.extend(repayment_peer_ranks(spark, awkward_dir).inputFiles())
    assert sorted(file.rpartition("/")[2] for file in files if awkward_dir in file) == [
        "institution_financial.parquet",
        "institution_ipeds_info.parquet",
    ]


@pytest.mark.parametrize("limit", ["10m", -1], ids=["broadcast", "shuffled"])
def test_ranks_match_reference_sql_on_edge_cases(spark, tables, configure, limit):
    # Synthetic data: null, empty and duplicate keys, an orphan ID, ties and signed zeros.
    directory_rows = [
        (1, "PA", "15"),
        (1, "NY", "15"),
        (2, "PA", None),
        (3, None, None),
        (4, "", ""),
    ]
    directory_rows += [(5, None, "PA"), (6, "pa", "15"), (None, "PA", "15")]
    rates = [
        (1, 0.5),
        (1, 0.5),
        (1, 0.1),
        (2, 0.0),
        (3, -0.0),
        (4, 0.5),
        (5, 1.0),
        (6, None),
    ]
    rates += [(9, 0.25), (None, 0.25)]
    data_dir = tables(
        directory=[
            dict(zip(("unitid", "stabbr", "ccbasic"), row)) for row in directory_rows
        ],
        financial=[
            {"unitid": unitid, "year": year, "cdr3": rate}
            for year, offset in ((2020, 0), (None, 2))
            for unitid, rate in rates[offset:]
        ],
    )
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    assert_matches_sql(
        repayment_peer_ranks(spark, data_dir), "repayment_peer_ranks", data_dir
    )


def test_many_tied_rates_do_not_skew_partitions(spark, rated, no_broadcast, configure):
    configure("spark.sql.adaptive.enabled", False)
    ranked_df = repayment_peer_ranks(
        spark, rated([n / 9_000 if n % 3 else 0.5 for n in range(9_000)])
    )
    rows_per_partition = Counter(values(ranked_df.select(F.spark_partition_id())))
    assert max(rows_per_partition.values()) < 1.5 * 9_000 / 8


def test_high_cardinality_ranks_are_not_broadcast(spark, rated):
    count = MAX_BROADCAST_RANKS + 1
    ranked_df = repayment_peer_ranks(spark, rated([n / count for n in range(count)]))
    assert "Broadcast" not in physical_plan(ranked_df)
    in_order = "overall_rank = unitid + 1 AND state_rank = unitid + 1 AND class_rank = unitid + 1"
    assert ranked_df.filter(in_order).count() == count
