"""Tests for ingesting synthetic CSV files and for data quality checks, including reruns."""

from __future__ import annotations

from collections import Counter

import pytest

from quadrangle.plans.analysis.institutions import (
    directory_history,
    institution_year_panel,
)
from quadrangle.plans.audits.batch_losses import failed_batch_log
from quadrangle.plans.intake.quarantine import (
    quarantine_directory,
    quarantine_scorecard,
)
from quadrangle.plans.loads.backfill import backfill_directory
from quadrangle.plans.loads.files import refresh_from_inbox
from quadrangle.schema import DIRECTORY, DIRECTORY_FEED, SCORECARD_FEED
from quadrangle.sources.rejects import rejects_table
from quadrangle.sources.warehouse import Warehouse
from tests.support import directory_file, values, write_csv, write_tables


def entries(year: int, *names: str | None) -> list[dict]:
    return [
        {"file_name": directory_file(year), "unitid": 1, "instnm": name}
        for name in names
    ]


def test_every_inbox_file_is_loaded_or_reported_as_rejected(spark, warehouse, tmp_path):
    inbox = tmp_path / "in box [1] 5% +"
    for path, ids in [
        ("z", [1, 2]),
        ("9/rev_hd2021.csv", [2, 3]),
        ("10/hd2020.csv", [3]),
    ]:
        write_csv(
            inbox / path, DIRECTORY_FEED, [{"unitid": n, "instnm": path} for n in ids]
        )
    scorecard_rows = [{"unitid": 1}, {"unitid": 9}, "9" + "," * 40]
    write_csv(inbox / "fix2019_20_PP.csv", SCORECARD_FEED, scorecard_rows)
    write_csv(inbox / "hd2022.csv", SCORECARD_FEED, [])
    (inbox / "notes.txt").write_text("not a delivery")
    (inbox / "_packing_list").mkdir()
    manifest_entry = '{"file_no": 5, "file_name": "hd2018.csv", "path": "z"}'
    (inbox / "_packing_list" / "directory.json").write_text(manifest_entry)

    directory_report, scorecard_report = refresh_from_inbox(
        spark, str(inbox), warehouse.location
    ).values()
    assert sorted(values(warehouse.read(DIRECTORY), "unitid", "instnm", "year")) == [
        (1, "z", 2018),
        (2, "9/rev_hd2021.csv", 2021),
        (3, "10/hd2020.csv", 2020),
    ]
    expected_rejected = [
        (f"{inbox}/hd2022.csv", "no_year"),
        (f"{inbox}/notes.txt", "no_year"),
    ]
    assert [
        (r.file_name, r.status)
        for r in (*scorecard_report.refused, *directory_report.refused)
    ] == expected_rejected
    rejected_files_df = warehouse.side_table("refused_files").read()
    assert sorted(values(rejected_files_df, "file_name", "status")) == expected_rejected
    assert (
        scorecard_report.rows_kept,
        scorecard_report.rows_dropped,
        scorecard_report.rows_overlong,
    ) == (1, 1, 1)


def test_quarantine_after_load_returns_only_current_rejects_with_row_numbers(
    spark, warehouse, tmp_path
):
    old_dir = write_tables(
        tmp_path / "old", directory_feed=entries(2020, "A", None, None)
    )
    backfill_directory(spark, old_dir, warehouse.location)
    new_dir = write_tables(
        tmp_path / "new", directory_feed=entries(2020, "A", None, "B")
    )
    rejects_df = quarantine_directory(spark, new_dir, warehouse.location)
    assert values(rejects_df, "load_seq", "row_no") == [(11, 1)]
    backfill_directory(spark, old_dir, warehouse.location)
    stored_rejects_df = rejects_table(warehouse).read()
    assert sorted(values(stored_rejects_df, "load_seq", "row_no")) == [
        (11, 1),
        (21, None),
    ]


def test_batch_log_is_updated_when_file_changes(spark, tmp_path):
    log_warehouse = Warehouse(spark, tmp_path / "log")
    initial_rows = [
        *entries(2020, "A", None, *"AA"),
        *entries(2019, None),
        *entries(2018, None),
    ]
    updated_rows = [*entries(2020, "A", None, *"A" * 8), *entries(2019, "mended")]
    for name, rows in (("first", initial_rows), ("second", updated_rows)):
        data_dir = write_tables(tmp_path / name, directory_feed=rows)
        failures_df = failed_batch_log(spark, data_dir, output=log_warehouse.location)
    assert values(failures_df, "batch_end", "valid_rows_lost") == [(10, 8)]
    logged_rows = values(
        log_warehouse.side_table("batch_errors").read(), "file_name", "batch_end"
    )
    assert sorted(logged_rows) == [
        (directory_file(2018), 1),
        (directory_file(2020), 10),
    ]


@pytest.mark.parametrize("job", [directory_history, institution_year_panel])
def test_analysis_tables_can_be_read_from_output_path(
    spark, awkward_dir, tmp_path, job
):
    returned_rows = values(job(spark, awkward_dir, output=str(tmp_path)))
    written_rows = values(Warehouse(spark, tmp_path).side_table(job.__name__).read())
    assert returned_rows and Counter(written_rows) == Counter(returned_rows)
