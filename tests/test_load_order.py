"""Last-write-wins ordering across file, staged, held, streamed and replayed rows."""

from __future__ import annotations

import pytest

from quadrangle.plans.loads.core import load_rows
from quadrangle.plans.loads.files import load_files
from quadrangle.plans.loads.maintenance import delete_institutions
from quadrangle.plans.loads.orphans import hold_unlisted, release_listed
from quadrangle.plans.loads.recovery import replay_open_rejects, replay_rejects
from quadrangle.schema import DIRECTORY_FEED, FINANCIAL, INFO, SCORECARD_FEED
from quadrangle.sources.rejects import rejects_table
from quadrangle.sources.staged import read_staged
from quadrangle.sources.warehouse import Warehouse
from tests.support import create_dataframe, scorecard_file, values, write_csv

FEED = SCORECARD_FEED.only(FINANCIAL)


def staged(unitid: int, tuition: str, **fields: str) -> dict:
    return {
        "file_name": scorecard_file(2020),
        "unitid": unitid,
        "tuitionfee_in": tuition,
        **fields,
    }


def read_tuitions(warehouse: Warehouse) -> dict:
    return dict(values(warehouse.read(FINANCIAL), "unitid", "tuitionfee_in"))


@pytest.fixture
def load_file(spark, tmp_path):
    def load(warehouse: Warehouse, *rows: dict) -> None:
        path = write_csv(tmp_path / "MERGED2019_20_PP.csv", FEED, list(rows))
        load_files(spark, FEED, [path], warehouse.location)

    return load


def test_released_orphan_does_not_overwrite_later_file_load(
    spark, warehouse, tables, tmp_path, load_file
):
    data_dir = tables(scorecard_feed=[staged(1, "100"), staged(2, "100")])
    hold_unlisted(warehouse, read_staged(spark, SCORECARD_FEED, data_dir))
    directory_rows = [{"unitid": n, "instnm": "A"} for n in (1, 2)]
    directory_path = write_csv(tmp_path / "hd2020.csv", DIRECTORY_FEED, directory_rows)
    load_files(spark, DIRECTORY_FEED, [directory_path], warehouse.location)
    load_file(warehouse, staged(1, "200"))
    release_listed(warehouse)
    assert read_tuitions(warehouse) == {1: 200, 2: 100}


def test_file_load_is_ordered_between_late_arriving_and_newer_rows(
    spark, tables, load_file
):
    data_dir = tables(
        directory=[{"unitid": n, "instnm": "A"} for n in (1, 2, 3)],
        scorecard_feed=[staged(1, "100"), staged(2, "100"), staged(3, "300")],
    )
    warehouse = Warehouse(spark, data_dir).clone()
    staged_df = read_staged(spark, FEED, data_dir)
    load_rows(warehouse, FEED, staged_df.filter("unitid = 2"), in_sequence=True)
    load_file(warehouse, staged(1, "200"), staged(3, "200"))
    warehouse = warehouse.clone()
    load_rows(warehouse, FEED, staged_df.filter("unitid != 2"), in_sequence=True)
    assert read_tuitions(warehouse) == {1: 200, 2: 100, 3: 300}


def test_replay_preserves_load_order_and_closes_recovered_rejects(spark, tables):
    data_dir = tables(
        directory=[{"unitid": n, "instnm": "A"} for n in range(1, 6)],
        financial=[{"unitid": 2, "year": 2020, "tuitionfee_in": 1}],
        scorecard_feed=[
            staged(1, "10", cdr3="Suppressed"),
            staged(2, "withheld"),
            staged(3, "30", cdr3="Suppressed"),
            staged(3, "31"),
            staged(4, "40", cdr2="Suppressed", cdr3="suppressed"),
            staged(5, "50", control="withheld", region="withheld"),
        ],
    )
    warehouse = Warehouse(spark, data_dir).clone()
    outcomes_df = replay_rejects(spark, data_dir, warehouse.location)
    assert sorted(values(outcomes_df, "unitid", "outcome", "values_written")) == [
        (1, "inserted", 1),
        (2, "replaced", 0),
        (3, "superseded", None),
        (4, "still_invalid", None),
        (5, "inserted", 1),
    ]
    assert values(replay_open_rejects(warehouse), "unitid", "outcome") == [
        (4, "still_invalid")
    ]
    assert read_tuitions(warehouse) == {1: 10, 2: None, 3: 31, 5: 50}
    assert values(warehouse.read(INFO).filter("unitid = 5"), "region") == [
        ("withheld",)
    ]
    rejects_df = rejects_table(warehouse).read()
    assert values(rejects_df.filter("is_open"), "violations") == [("cdr3:type",)]
    assert rejects_df.count() == 5


def test_replay_recovers_file_rejects_except_for_deleted_institutions(
    spark, tables, load_file
):
    data_dir = tables(directory=[{"unitid": n, "instnm": "A"} for n in (1, 2, 3)])
    warehouse = Warehouse(spark, data_dir).clone()
    load_file(
        warehouse, staged(1, "5"), *(staged(n, "10", cdr3="hidden") for n in (1, 2, 3))
    )
    load_file(warehouse, staged(2, "20"))
    delete_institutions(warehouse, create_dataframe(spark, "unitid bigint", [(3,)]))
    outcomes = dict(
        values(replay_open_rejects(warehouse, ["hidden"]), "unitid", "outcome")
    )
    assert outcomes == {1: "replaced", 2: "superseded", 3: "still_invalid"}
    assert read_tuitions(warehouse) == {1: 10, 2: 20}
