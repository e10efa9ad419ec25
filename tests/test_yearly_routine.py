"""End-to-end tests from two CSV files to published reports, using hand-calculated results."""

from __future__ import annotations

from pathlib import Path

import pytest

from quadrangle.plans.dashboard import charts, reports
from quadrangle.plans.dashboard.publish import export_charts, export_year
from quadrangle.plans.loads.files import refresh_from_inbox
from quadrangle.schema import ADMISSIONS, DIRECTORY
from quadrangle.sources.rejects import rejects_table
from quadrangle.sources.warehouse import Warehouse
from tests.support import Stopped, assert_same_rows, snapshot_warehouse, values
from tests.worked_example import write_inbox


@pytest.fixture(scope="module")
def inbox(tmp_path_factory) -> str:
    return write_inbox(tmp_path_factory.mktemp("inbox"))


@pytest.fixture(scope="module")
def routine(spark, inbox, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    warehouse.create()
    return warehouse, refresh_from_inbox(spark, inbox, warehouse.location)


@pytest.fixture
def location(routine) -> str:
    return routine[0].location


def test_directory_rows_are_cleaned_and_deduplicated_keeping_last(routine):
    directory_df = routine[0].read(DIRECTORY).orderBy("unitid")
    assert values(
        directory_df, "unitid", "instnm", "stabbr", "ccbasic", "zip", "year"
    ) == [
        (1, "Collège Alpha", "PA", "15", "01234", 2020),
        (2, 'Beta, "B"', "PA", "15", None, 2020),
        (3, "Gamma", "NY", None, None, 2020),
        (4, "Delta", None, "2", None, 2020),
        (5, "Epsilon", "NY", "33", None, 2020),
        (7, "Eta", "NY", None, None, 2020),
    ]


def test_load_reports_row_counts_and_rejected_row_numbers(routine):
    warehouse, summaries = routine
    summary = summaries["scorecard"]
    assert (summary.rows_read, summary.rows_kept, summary.rows_dropped) == (6, 5, 1)
    assert {name: n for name, n in summary.rejected.items() if n} == {
        ADMISSIONS.name: 1
    }
    rejects_df = rejects_table(warehouse).read()
    assert sorted(
        values(rejects_df, "unitid", "table_name", "row_no", "violations")
    ) == [
        (5, ADMISSIONS.name, 4, "satvr25:range"),
        (6, DIRECTORY.name, 6, "instnm:required"),
        (8, DIRECTORY.name, 8, "cbsatype:allowed,stabbr:length"),
    ]


@pytest.mark.parametrize(
    ("report", "columns", "expected"),
    [
        (
            reports.institution_counts,
            "institution_type state institutions",
            [("Private / Nonprofit", "NY", 1), ("Public", "PA", 2)],
        ),
        (
            reports.tuition_by_state_and_class,
            "*",
            [("15", "PA", 10000.01, 20000.0, 2020)],
        ),
        (
            reports.best_repayment,
            "unitid repayment_rate",
            [(2, 0.95), (3, 0.95), (1, 0.9), (5, 0.0)],
        ),
        (
            reports.worst_repayment,
            "unitid repayment_rate",
            [(5, 0.0), (1, 0.9), (2, 0.95), (3, 0.95)],
        ),
        (
            reports.tuition_repayment_trend,
            "carnegie_class avg_repayment_rate",
            [("15", 0.92), ("2", None), ("33", 0.0), (None, 0.95)],
        ),
        (
            reports.completion_by_state,
            "state overall_completion_rate",
            [("NY", 0.88), ("PA", 0.63), (None, None)],
        ),
        (
            reports.sat_by_state,
            "state sat_verbal_25th_pct sat_math_75th_pct",
            [("NY", None, None), ("PA", 501.0, 706.0), (None, 400.0, 600.0)],
        ),
        (
            reports.act_by_state,
            "state act_25th_pct",
            [("NY", None), ("PA", 21.0), (None, 1.0)],
        ),
    ],
)
def test_report_values_order_and_publication(
    spark, routine, location, report, columns, expected
):
    assert_same_rows(
        values(report(spark, location), *columns.split()), expected, ordered=True
    )
    published_df = routine[0].side_table(f"reports/{report.__name__}").read()
    assert_same_rows(values(published_df, *columns.split()), expected)


def test_legacy_flag_reproduces_sat_column_mapping_bug(spark, location):
    report_df = reports.sat_by_state(spark, location, legacy_math_75th=True)
    assert values(report_df, "sat_math_75th_pct") == [(None,), (501.0,), (400.0,)]


def test_chart_series_apply_selected_filters(spark, location):
    repayment_df = charts.trend_series(
        spark, location, "avg_repayment_rate", ["33", None]
    )
    assert values(repayment_df, "carnegie_class", "value") == [
        ("33", 0.0),
        (None, 0.95),
    ]
    sat_df = charts.sat_series(
        spark, location, "PA", ["sat_math_75th_pct", "sat_verbal_25th_pct"]
    )
    assert values(sat_df, "value") == [(501.0,), (706.0,)]
    assert charts.trend_series(spark, location, classes=[]).isEmpty()
    assert charts.act_series(spark, location, "PA", []).isEmpty()


def test_empty_chart_logs_warning(spark, location, caplog):
    charts_df = charts.opening_charts(spark, location, classes=[], act_state="PA")
    assert sorted(set(values(charts_df, "chart", "choice"))) == [
        ("act", "PA"),
        ("sat", "NY"),
    ]
    assert [record.args for record in caplog.records] == [("trend",), ("sat",)]


def test_export_year_writes_sorted_rows_with_display_labels(spark, location, tmp_path):
    folders = export_year(spark, location, str(tmp_path), 2020)
    (file,) = Path(folders["worst_repayment"]).glob("*.csv")
    assert file.read_text(encoding="utf-8").splitlines() == [
        "Institution Name,3 Year Loan Repayment Rate",
        "Epsilon,0.0",
        "Collège Alpha,0.9",
        '"Beta, ""B""",0.95',
        "Gamma,0.95",
    ]


def test_export_charts_uses_display_labels_and_lists_empty_charts(
    spark, location, tmp_path
):
    export_charts(spark, location, str(tmp_path))
    report_df, trend_df, sat_df, empty_charts_df = (
        Warehouse(spark, tmp_path).side_table(name).read()
        for name in ("trend_report", "trend_chart", "sat_chart", "empty_charts")
    )
    repayment_label = "Average 3 Year Loan Repayment Rate"
    assert report_df.columns[:3] == ["Carnegie Classification", "Year", repayment_label]
    assert trend_df.columns[:4] == [
        "Year",
        "MetricType",
        "Carnegie Classification",
        "Value",
    ]
    assert (repayment_label, "33", 0.0) in [row[1:4] for row in values(trend_df)]
    assert sat_df.columns[:4] == ["Year", "State", "MetricType", "Value"]
    titles = {("PA", "Average SAT Score Trends Over Time in PA"), (None, None)}
    assert set(values(sat_df, "State", "title")) == titles
    assert sorted(values(empty_charts_df)) == [("act", "NY"), ("sat", "NY")]


def test_interrupted_refresh_recovers_on_rerun(
    spark, routine, inbox, warehouse, stop_before_commit
):
    for table in ("rejects", ADMISSIONS.name, "best_repayment"):
        stop_before_commit(table)
        with pytest.raises(Stopped, match=table):
            refresh_from_inbox(spark, inbox, warehouse.location)
    refresh_from_inbox(spark, inbox, warehouse.location)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(routine[0])
