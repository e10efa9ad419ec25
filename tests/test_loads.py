from __future__ import annotations

import pytest

from quadrangle.plans.dashboard.publish import refresh_changed_years
from quadrangle.plans.loads.backfill import apply_corrections, backfill_scorecard
from quadrangle.plans.loads.core import load_rows
from quadrangle.plans.loads.files import load_files
from quadrangle.plans.loads.instalments import StopPoint, load_in_instalments
from quadrangle.plans.loads.maintenance import (
    cascade_delete,
    create_warehouse,
    rebuild_warehouse,
)
from quadrangle.plans.loads.orphans import holding_table, replay_orphans
from quadrangle.schema import (
    COMPLETION,
    DIRECTORY,
    DIRECTORY_FEED,
    FACT_TABLES,
    FINANCIAL,
    SCORECARD_FEED,
)
from quadrangle.sources.rejects import rejects_table
from quadrangle.sources.staged import read_staged
from quadrangle.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    snapshot_warehouse,
    scorecard_file,
    values,
    write_csv,
)


@pytest.fixture
def clone(spark, awkward_dir) -> Warehouse:
    return Warehouse(spark, awkward_dir).clone()


def test_last_load_wins_regardless_of_file_year(spark, warehouse, tmp_path):
    newer_rows = [
        {"unitid": n, "instnm": "New", "stabbr": "PA", "city": "Erie"}
        for n in (1, 2, 3)
    ]
    older_rows = [
        {"unitid": "1.0", "instnm": "Old", "stabbr": "OH"},
        {"unitid": 2, "instnm": "Old", "stabbr": "Ohio"},
        "3,Old" + "," * 14,
    ]
    for name, rows in (("hd2020.csv", newer_rows), ("hd2019.csv", older_rows)):
        paths = [
            write_csv(tmp_path / file, DIRECTORY_FEED, rows)
            for file in (name, "hd.csv")
        ]
        summary = load_files(spark, DIRECTORY_FEED, paths, warehouse.location)
    assert sorted(
        values(warehouse.read(DIRECTORY), "unitid", "stabbr", "city", "year")
    ) == [
        (1, "OH", None, 2019),
        (2, "PA", "Erie", 2020),
        (3, "PA", "Erie", 2020),
    ]
    assert [rejected_file.status for rejected_file in summary.refused] == ["no_year"]
    assert sorted(values(rejects_table(warehouse).read(), "row_no", "violations")) == [
        (1, "stabbr:length"),
        (2, "record:overlong"),
    ]


def test_backfill_is_idempotent(spark, awkward_dir, clone):
    backfill_scorecard(spark, awkward_dir, clone.location)
    snapshot = snapshot_warehouse(clone)
    summary_df = backfill_scorecard(spark, awkward_dir, clone.location)
    assert values(summary_df, "sum(inserted + updated)", "sum(unchanged) > 0") == [
        (0, True)
    ]
    assert snapshot_warehouse(clone) == snapshot


@pytest.mark.parametrize("job", [apply_corrections, refresh_changed_years])
def test_partitions_without_incoming_rows_are_not_rewritten(
    spark, tables, tmp_path, job
):
    data_dir = tables(
        directory=[{"unitid": 1, "instnm": "A"}],
        completion=[
            {"unitid": 1, "year": year, "c150_4": 0.5} for year in (2019, 2020)
        ],
        scorecard_feed=[
            {"file_name": scorecard_file(2020), "unitid": 1, "c150_4": "0.25"},
            {"file_name": scorecard_file(2019), "unitid": 1, "c150_4": "spoiled"},
        ],
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    create_warehouse(spark, data_dir, warehouse.location)
    job(spark, data_dir, warehouse.location)
    rates = dict(values(warehouse.read(COMPLETION), "year", "c150_4"))
    assert rates == {2019: 0.5, 2020: 0.25} and warehouse.read(COMPLETION).count() == 2
    for table in (
        warehouse.table(COMPLETION),
        warehouse.side_table("completion_report"),
    ):
        replaced_partitions = [
            path.rpartition("/")[2] for path in table.unused_folders()
        ]
        assert replaced_partitions == (["year=2020"] if table.exists() else [])


def test_instalment_load_resumes_after_interruptions(
    spark, awkward_dir, clone, stop_before_commit
):
    staged_df = read_staged(spark, SCORECARD_FEED, awkward_dir)
    uninterrupted = Warehouse(spark, awkward_dir).clone()
    load_rows(uninterrupted, SCORECARD_FEED, staged_df)

    def run_load(instalments: int, stop: StopPoint | None = None) -> list[int]:
        restarted = Warehouse(spark, clone.location)
        return load_in_instalments(
            restarted, SCORECARD_FEED, staged_df, "job", instalments, stop
        )

    assert run_load(3, StopPoint(0, FINANCIAL)) == [0]
    assert [spec for spec in FACT_TABLES if clone.table(spec).version().progress] == [
        FINANCIAL
    ]
    stop_before_commit("rejects", 2)
    with pytest.raises(Stopped):
        run_load(3)
    assert run_load(instalments=9) == [1, 2]
    assert run_load(3) == []
    assert snapshot_warehouse(clone) == snapshot_warehouse(uninterrupted)
    with pytest.raises(ValueError, match="begun on other rows"):
        load_in_instalments(
            clone, SCORECARD_FEED, staged_df.filter("load_seq < 0"), "job", 3
        )


def test_interrupted_cascade_delete_leaves_no_orphans(
    spark, tables, stop_before_commit
):
    data_dir = tables(
        directory=[{"unitid": 1, "instnm": "A"}, {"unitid": 2, "instnm": "B"}],
        financial=[{"unitid": 1, "year": 2019}, {"unitid": 2, "year": 2020}],
        completion=[{"unitid": 1, "year": 2020}],
        institution_removals=[{"unitid": 1}],
    )
    warehouse = Warehouse(spark, data_dir).clone()
    stop_before_commit(COMPLETION.name)
    with pytest.raises(Stopped):
        cascade_delete(spark, data_dir, warehouse.location)
    assert warehouse.read(DIRECTORY).count() == 2

    for expected_deleted in (2, 0):
        counts_df = cascade_delete(spark, data_dir, warehouse.location)
        assert values(counts_df, "sum(rows_deleted)", "sum(rows_after)") == [
            (expected_deleted, 2)
        ]
    assert values(warehouse.read(FINANCIAL), "unitid", "year") == [(2, 2020)]


def test_orphan_replay_retains_unmatched_rows_and_is_idempotent(
    spark, awkward_dir, clone
):
    replay_orphans(spark, awkward_dir, clone.location)
    snapshot = snapshot_warehouse(clone)
    orphans = values(holding_table(clone).read(), "unitid", "load_seq")
    assert 999 in dict(orphans)
    assert not set(dict(orphans)) & {
        row.unitid for row in clone.read(DIRECTORY).collect()
    }

    assert replay_orphans(spark, awkward_dir, clone.location).isEmpty()
    assert snapshot_warehouse(clone) == snapshot
    assert sorted(values(holding_table(clone).read(), "unitid", "load_seq")) == sorted(
        orphans
    )
