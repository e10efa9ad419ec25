"""Small updates do not rewrite existing files, and compaction removes obsolete files."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from quadrangle.plans.loads.compaction import compact_tables, compact_warehouse
from quadrangle.plans.loads.core import load_rows
from quadrangle.plans.loads.maintenance import delete_institutions
from quadrangle.schema import DIRECTORY, DIRECTORY_FEED, FINANCIAL
from quadrangle.sources import table as table_module
from quadrangle.sources.staged import read_staged
from quadrangle.sources.storage import StoragePath
from quadrangle.sources.table import Table
from quadrangle.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    directory_file,
    create_dataframe,
    physical_plan,
    values,
)


@pytest.fixture
def facts(spark):
    return lambda *keys: create_dataframe(spark, "unitid bigint, year smallint", keys)


def list_files_recursively(root: object) -> set[Path]:
    return {path for path in Path(str(root)).rglob("*") if path.is_file()}


def test_single_row_batch_writes_only_one_row(spark, warehouse, tables):
    directory = warehouse.table(DIRECTORY)
    directory.overwrite(
        spark.range(1_000).selectExpr("id AS unitid", "'Old' AS instnm")
    )
    files_before = set(directory.read().inputFiles())
    row = {"file_name": directory_file(2020), "unitid": 7, "instnm": "New"}
    batch_df = read_staged(spark, DIRECTORY_FEED, tables(directory_feed=[row]))
    load_rows(warehouse, DIRECTORY_FEED, batch_df, in_sequence=True)
    assert files_before < set(directory.read().inputFiles())
    assert directory.rows_on_storage().count() == 1_001
    assert dict(values(directory.read().groupBy("instnm").count())) == {
        "Old": 999,
        "New": 1,
    }


def test_merge_limits_patch_count_and_compacts_large_patches(
    spark, facts, tmp_path, monkeypatch
):
    table = Table(StoragePath(spark, tmp_path), by_year=True)
    for unitid in range(7):
        table.merge(facts((unitid, 2020)))
    assert sorted(table.version().patches.values()) == [2, 4]
    monkeypatch.setattr(table_module, "MIN_FOLDED_BYTES", 0)
    table.merge(facts((7, 2021)))
    assert not table.version().patches
    assert sorted(values(table.read(), "unitid")) == [(n,) for n in range(8)]


def test_large_delete_does_not_broadcast_keys(spark, warehouse, facts, monkeypatch):
    def spy_write(table, rows):
        plans.append(physical_plan(rows))
        return original_write(table, rows)

    plans, original_write = [], Table._write
    for spec in (DIRECTORY, FINANCIAL):
        warehouse.table(spec).overwrite(facts((1, 2020), (200_000, 2020)))
    monkeypatch.setattr(Table, "_write", spy_write)
    delete_institutions(warehouse, spark.range(150_000).toDF("unitid"))
    assert len(plans) == 2 and "Broadcast" not in "".join(plans)
    for spec in (DIRECTORY, FINANCIAL):
        assert values(warehouse.read(spec), "unitid") == [(200_000,)]


def test_compaction_keeps_retained_versions_and_recovers_from_interruption(
    warehouse, facts, stop_before_commit
):
    table = warehouse.table(FINANCIAL)
    table.overwrite(facts((1, 2019), (2, 2020)))
    table.overwrite_years(facts((3, 2020), (4, 2020)).repartition(2), [2020])
    snapshot_df = table.read()
    expected = [(1, 2019), (3, 2020), (4, 2020)]
    stop_before_commit(FINANCIAL.name)
    with pytest.raises(Stopped):
        compact_tables(warehouse)
    assert compact_tables(warehouse, retain=1) == []
    assert sorted(values(snapshot_df, "unitid", "year")) == expected
    assert table.rows_on_storage().count() == 6

    assert compact_tables(warehouse) == []
    assert sorted(values(table.read(), "unitid", "year")) == expected
    assert values(table.rows_on_storage(), "count(*)", "count(DISTINCT file)") == [
        (3, 2)
    ]
    files = list_files_recursively(warehouse.path)
    assert (
        compact_tables(warehouse) == []
        and list_files_recursively(warehouse.path) == files
    )


def test_expired_files_from_previous_runs_are_listed_not_deleted(
    spark, warehouse, facts, tmp_path
):
    warehouse.table(FINANCIAL).overwrite(facts((1, 2019)))
    warehouse_copy = Warehouse(
        spark, shutil.copytree(warehouse.location, tmp_path / "inherited")
    )
    files_before = list_files_recursively(warehouse_copy.path)
    expired = compact_tables(warehouse_copy)
    assert files_before < list_files_recursively(warehouse_copy.path)
    assert sorted(Path(path).parent.name for path in expired) == [
        "data",
        "versions",
        "versions",
    ]
    active_files = warehouse_copy.read(FINANCIAL).inputFiles()
    assert not any(path in file for path in expired for file in active_files)
