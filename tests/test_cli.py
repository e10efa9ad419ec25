from __future__ import annotations

import json
import shutil

import pytest

from quadrangle.cli import main
from quadrangle.schema import DIRECTORY
from quadrangle.sources.warehouse import read_table
from tests.support import directory_file, values, write_tables
from tests.worked_example import write_inbox


def test_create_load_and_delete(spark, tmp_path, capsys):
    inbox = write_inbox(tmp_path / "inbox")
    location = str(tmp_path / "warehouse")
    main(["create", location])
    main(
        [
            "load",
            "directory",
            location,
            f"{inbox}/hd2020.csv",
            "--also-missing",
            "Gamma",
        ]
    )
    assert json.loads(capsys.readouterr().out)["rejected"] == {DIRECTORY.name: 3}
    main(["delete", location, "1", "2"])
    assert sorted(values(read_table(spark, DIRECTORY, location), "unitid")) == [
        (4,),
        (5,),
        (7,),
    ]


def test_follow_ingests_landing_dir_with_configured_batch_size(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    checkpoint_dir = tmp_path / "checkpoint"
    landing_dir.mkdir()
    for unitid in (1, 2):
        row = {"file_name": directory_file(2020), "unitid": unitid, "instnm": "A"}
        staging_dir = write_tables(tmp_path / str(unitid), directory_feed=[row])
        shutil.copy(
            f"{staging_dir}/directory_feed.parquet", landing_dir / f"{unitid}.parquet"
        )
    paths = [warehouse.location, str(landing_dir), str(checkpoint_dir)]
    main(["follow", "directory", *paths, "--batch-bytes", "100", "--retain", "0"])
    assert sorted(values(warehouse.read(DIRECTORY), "unitid")) == [(1,), (2,)]
    assert list(warehouse.table(DIRECTORY).version().progress.values()) == [1]
    assert warehouse.table(DIRECTORY).rows_on_storage().count() == 2


def test_runs_job_by_name_with_options(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "best")
    main(
        ["run", "best_repayment", awkward_dir, "year=2020", "k=2", "--save", output_dir]
    )
    assert sorted(values(spark.read.parquet(output_dir), "year", "rank")) == [
        (2020, 1),
        (2020, 2),
    ]


def test_labels_flag_prints_column_labels(spark, awkward_dir, capsys):
    main(["run", "act_series", awkward_dir, "--labels"])
    headers = capsys.readouterr().out.splitlines()[1].replace("|", " ").split()
    assert headers == ["Year", "State", "MetricType", "Value"]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("load directory {} hd2020.csv", "create it first"),
        ("delete {} 1", "create it first"),
        ("run best_repayment {}", "Path does not exist"),
        ("run best_repayment {} yeer=2020", "no option 'yeer'"),
        ("run best_repayment {} year=last", "written as JSON"),
    ],
)
def test_invalid_command_exits_with_error_and_writes_nothing(
    spark, tmp_path, arguments, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        main([argument.format(tmp_path) for argument in arguments.split()])
    assert not list(tmp_path.iterdir())


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert "Mean in-state and out-of-state tuition" in capsys.readouterr().out
