from __future__ import annotations

from pathlib import Path

import pytest

from quadrangle.schema import DIRECTORY, FINANCIAL, TABLES
from quadrangle.sources.scratch import SHARED_FOLDER_SETTING, Scratch, new_folder
from quadrangle.sources.storage import StoragePath
from quadrangle.sources.table import Step, Table
from quadrangle.sources.warehouse import Warehouse
from tests.support import Stopped, create_dataframe, values


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_dataframe(spark, "year smallint, label string", pairs)


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    labels_table = Table(
        StoragePath(spark, tmp_path / "odd [name] 5%" / "labels"), by_year=True
    )
    labels_table.overwrite(rows((2019, "a"), (2020, "b"), (2021, "c")))
    return labels_table


def test_overwrite_years_replaces_or_clears_only_target_partitions(table, rows):
    original_df = table.read()
    table.overwrite_years(rows((2020, "new")), [2020, 2021])
    assert sorted(values(table.read())) == [(2019, "a"), (2020, "new")]
    assert table.read().dtypes == [("year", "smallint"), ("label", "string")]
    assert original_df.count() == 3
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "year=2020",
        "year=2021",
    ]


def test_overwrite_years_raises_on_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside the years"):
        table.overwrite_years(rows((2019, "twice")), [2020])
    assert table.read().count() == 3


def test_interrupted_write_commits_neither_rows_nor_progress(
    table, rows, stop_before_commit
):
    step = Step("job", 4)
    stop_before_commit("labels")
    with pytest.raises(Stopped):
        table.append(rows((2022, "d")), step)
    assert (table.read().count(), table.has_done(step)) == (3, False)

    table.append(rows((2022, "d")), step)
    assert table.read().count() == 4
    steps = [Step("job", 3), step, Step("job", 5), Step("other", 0)]
    assert [table.has_done(s) for s in steps] == [True, True, False, False]


def test_commit_from_stale_version_fails(table, rows):
    stale_version = table.version()
    table.append(rows((2022, "d")))
    with pytest.raises(FileExistsError):
        table._commit(stale_version)


def test_create_applies_schemas_and_replaces_tables_only_on_request(spark, warehouse):
    for spec in TABLES:
        assert warehouse.read(spec).dtypes == [
            (c.name, c.data_type) for c in spec.columns
        ]
    constraints = warehouse.table(FINANCIAL).version().constraints
    assert (constraints["key"], constraints["parent"]) == (
        ["unitid", "year"],
        DIRECTORY.name,
    )
    assert constraints["columns"][-1] == {
        "name": "cdr3",
        "data_type": "float",
        "bounds": [0, 1],
    }

    warehouse.table(DIRECTORY).append(create_dataframe(spark, "unitid bigint", [(1,)]))
    with pytest.raises(FileExistsError):
        warehouse.create()
    assert warehouse.read(DIRECTORY).count() == 1
    warehouse.create(replace=True)
    assert warehouse.read(DIRECTORY).isEmpty()


def test_writing_to_clone_does_not_modify_source(spark, tables):
    source = Warehouse(
        spark, tables(financial=[{"unitid": 1, "year": y} for y in (2019, 2020)])
    )
    clone = source.clone(FINANCIAL)
    correction_df = create_dataframe(spark, "unitid bigint, year smallint", [(2, 2020)])
    clone.table(FINANCIAL).overwrite_years(correction_df, [2020])
    assert sorted(values(clone.read(FINANCIAL), "unitid", "year")) == [
        (1, 2019),
        (2, 2020),
    ]
    assert sorted(values(source.read(FINANCIAL), "unitid", "year")) == [
        (1, 2019),
        (1, 2020),
    ]


def test_clone_is_isolated_from_later_source_writes(spark, warehouse):
    warehouse.table(DIRECTORY).append(create_dataframe(spark, "unitid bigint", [(1,)]))
    clone = warehouse.clone()
    warehouse.table(DIRECTORY).append(create_dataframe(spark, "unitid bigint", [(2,)]))
    assert values(clone.read(DIRECTORY), "unitid") == [(1,)]


def test_scratch_cleanup_deletes_only_its_own_folder(spark):
    other_df = Scratch(spark).store(spark.range(2))
    with Scratch(spark) as scratch:
        (file,) = scratch.store(spark.range(3, numPartitions=1)).inputFiles()
        assert StoragePath(spark, file).exists()
    assert not StoragePath(spark, file).exists()
    assert other_df.count() == 2


def test_scratch_uses_shared_folder_and_requires_it_on_cluster(spark, monkeypatch):
    settings = {SHARED_FOLDER_SETTING: "hdfs://shared/work"}
    monkeypatch.setattr(spark.conf, "get", settings.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert new_folder(spark, "load").uri.startswith("hdfs://shared/work/load-")
    settings.clear()
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_folder(spark, "load")
