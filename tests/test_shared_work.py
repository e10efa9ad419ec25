"""Inputs shared by several steps of the yearly pipeline are read only once."""

from __future__ import annotations

import re

import pytest

from quadrangle.operators.merge import MAX_BROADCAST_KEYS, upsert
from quadrangle.operators.sizing import estimated_bytes, fits_broadcast
from quadrangle.plans.dashboard import reports
from quadrangle.plans.dashboard.publish import publish_dashboard
from quadrangle.plans.loads.core import prepare_load
from quadrangle.schema import DIRECTORY, DIRECTORY_FEED, FACT_TABLES, SCORECARD_FEED
from quadrangle.sources.csv_files import read_feed
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.staged import read_staged
from quadrangle.sources.table import Table
from quadrangle.sources.warehouse import Warehouse
from tests.support import (
    create_dataframe,
    physical_plan,
    scorecard_file,
    values,
    write_csv,
)


def test_published_repayment_reports_read_from_cache(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def spy_overwrite(table, rows):
        plans[table.path.name] = physical_plan(rows)
        original_overwrite(table, rows)

    plans, original_overwrite = {}, Table.overwrite
    monkeypatch.setattr(Table, "overwrite", spy_overwrite)
    publish_dashboard(spark, awkward_dir, str(tmp_path))
    for name in ("best_repayment", "worst_repayment"):
        assert re.search(r"\w+Scan", plans[name])[0] == "InMemoryTableScan"
    assert "InMemoryTableScan" not in physical_plan(
        reports.best_repayment(spark, awkward_dir)
    )


def test_repayment_reports_share_one_column_pruned_scan(
    spark, awkward_dir, no_broadcast
):
    ranked_df = reports.rank_by_default_rate(spark, awkward_dir, year=None)
    assert {row.end for row in ranked_df.collect()} == {"best", "worst"}
    final_plan = physical_plan(ranked_df).partition("== Initial Plan ==")[0]
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", final_plan)) == [
        "unitid:bigint,instnm:string",
        "unitid:bigint,year:smallint,cdr3:float",
    ]


@pytest.mark.parametrize(
    "compression", [1, 1_000_000], ids=["small directory", "large directory"]
)
def test_repayment_reports_handle_edge_cases(
    spark, tables, tmp_path, configure, compression
):
    # Synthetic data: null IDs, names, years and rates, an orphan ID and a duplicate fact row.
    names = [(1, "A"), (2, ""), (3, "C"), (4, None), (None, "E")]
    facts = [
        (1, 2020, 0.5),
        (1, 2020, 0.5),
        (2, 2020, 0.25),
        (3, 2020, 0.25),
        (4, 2020, 0.0),
    ]
    facts += [(None, 2020, 0.0), (9, 2020, 1.0), (1, 2021, None), (3, None, 0.75)]
    data_dir = tables(
        directory=[dict(zip(("unitid", "instnm"), row)) for row in names],
        financial=[dict(zip(("unitid", "year", "cdr3"), row)) for row in facts],
    )
    configure("spark.sql.sources.fileCompressionFactor", compression)
    published = publish_dashboard(spark, data_dir, str(tmp_path / "reports"))
    assert values(published["best_repayment"]) == [
        (2020, 1, 2, "", 0.75),
        (2020, 2, 3, "C", 0.75),
        (2020, 3, 1, "A", 0.5),
        (2020, 4, 1, "A", 0.5),
        (None, 1, 3, "C", 0.25),
    ]
    assert values(published["worst_repayment"]) == [
        (2020, 1, 1, "A", 0.5),
        (2020, 2, 1, "A", 0.5),
        (2020, 3, 2, "", 0.75),
        (2020, 4, 3, "C", 0.75),
        (None, 1, 3, "C", 0.25),
    ]


def test_load_does_not_recount_rows(spark, awkward_dir, configure, monkeypatch):
    warehouse = Warehouse(spark, awkward_dir).clone(DIRECTORY)
    staged_df = read_staged(spark, DIRECTORY_FEED, awkward_dir)
    with prepare_load(warehouse, DIRECTORY_FEED, staged_df) as load:
        stored_df = warehouse.read(DIRECTORY)
        configure(
            "spark.sql.autoBroadcastJoinThreshold", estimated_bytes(stored_df) // 2
        )
        assert fits_broadcast(load.accepted(DIRECTORY).select("unitid"))
        monkeypatch.setattr(
            type(staged_df), "count", lambda df: pytest.fail("counted again")
        )
        load.write_table(DIRECTORY)
        latest_rows = set(values(load.winners(DIRECTORY), *DIRECTORY.names))
    assert latest_rows and latest_rows <= set(values(warehouse.read(DIRECTORY)))


def test_load_summary_counts_accepted_rows_per_table(spark, tables, tmp_path):
    # Synthetic data: duplicate, null and orphan IDs, an invalid rate and a row with extra fields.
    rows = [
        {"unitid": 1},
        {"unitid": 1},
        {"control": 1},
        {"unitid": 9},
        {"unitid": 1, "cdr3": 7},
    ]
    path = write_csv(
        tmp_path / scorecard_file(2020), SCORECARD_FEED, [*rows, "9" + ",1" * 99]
    )
    warehouse = Warehouse(
        spark, tables(directory=[{"unitid": 1, "instnm": "A"}])
    ).clone()
    with Scratch(spark) as scratch:
        feed_df = read_feed(spark, SCORECARD_FEED, [path], scratch).rows
        with prepare_load(warehouse, SCORECARD_FEED, feed_df) as load:
            assert load.summary.rows_overlong == 1
            assert [load.accepted(spec).count() for spec in FACT_TABLES] == [3, 2, 3, 3]
            assert [load.summary.rows_accepted(spec) for spec in FACT_TABLES] == [
                3,
                2,
                3,
                3,
            ]


@pytest.mark.parametrize(
    ("count", "broadcast"), [(1, True), (MAX_BROADCAST_KEYS + 1, False)]
)
def test_broadcast_key_limit_applies_to_precomputed_count(
    spark, configure, count, broadcast
):
    stored_df = create_dataframe(
        spark, "unitid bigint, load_seq bigint", [(1, 1), (2, 2)]
    )
    incoming_df = create_dataframe(spark, "unitid bigint, load_seq bigint", [(1, 3)])
    configure(
        "spark.sql.autoBroadcastJoinThreshold",
        estimated_bytes(incoming_df.select("unitid")),
    )
    merged_df = upsert(stored_df, incoming_df, ["unitid"], incoming_count=count)
    assert ("Broadcast" in physical_plan(merged_df)) == broadcast
    assert sorted(values(merged_df)) == [(1, 3), (2, 2)]
