from __future__ import annotations

import json

import pytest

from quadrangle.operators.validation import validate_rows, get_rejected_rows, violations
from quadrangle.plans.audits.batch_losses import batch_outcomes, failed_batch_log
from quadrangle.plans.audits.stored import audit_warehouse
from quadrangle.plans.intake.quarantine import (
    quarantine_directory,
    quarantine_scorecard,
)
from quadrangle.schema import (
    DIRECTORY,
    DIRECTORY_FEED,
    FACT_TABLES,
    FINANCIAL,
    SCORECARD_FEED,
)
from quadrangle.sources.staged import read_staged
from tests.support import directory_file, scorecard_file, values


def boundary_cases(spec):
    """Yield (column name, raw value, violated rule or None) at and just past each rule's limits."""
    for column in spec.columns:
        if column.name not in spec.cells:
            continue
        yield column.name, "NULL", "required" if column.required else None
        if column.data_type != "string":
            yield from (
                (column.name, value, "type") for value in ("withheld", " ", "1e40")
            )
        if column.max_length:
            yield column.name, "é" * column.max_length + "   ", None
            yield column.name, " " + "x" * column.max_length, "length"
        if column.bounds:
            low, high = column.bounds
            yield from (
                (column.name, str(value), None) for value in (low, high, high + 1e-9)
            )
            yield from (
                (column.name, str(value), "range")
                for value in (low - 0.001, high + 0.001)
            )
        if column.allowed:
            yield from ((column.name, f"{code}.4", None) for code in column.allowed)
            yield from ((column.name, value, "allowed") for value in ("0", "3.5"))


@pytest.mark.parametrize(
    "spec", [DIRECTORY, *FACT_TABLES], ids=lambda spec: spec.subject
)
def test_validation_rules_on_boundary_values(spark, tables, spec):
    if spec is DIRECTORY:
        feed, base = DIRECTORY_FEED, {"file_name": directory_file(2020), "instnm": "A"}
    else:
        feed, base = SCORECARD_FEED.only(spec), {"file_name": scorecard_file(2020)}
    cases = list(boundary_cases(spec))
    folder = tables(
        **{f"{feed.name}_feed": [{**base, "unitid": 1, n: v} for n, v, _ in cases]}
    )
    df = validate_rows(read_staged(spark, feed, folder), feed).orderBy("load_seq")
    assert values(df, violations(spec)) == [
        (f"{n}:{r}" if r else "",) for n, _, r in cases
    ]


def test_rejected_row_includes_all_violations_and_raw_values(spark, tables):
    row = {"file_name": "hd.csv", "instnm": "NA", "cbsa": "123456", "cbsatype": " 3"}
    df = read_staged(spark, DIRECTORY_FEED, tables(directory_feed=[row]))
    (reject,) = get_rejected_rows(
        validate_rows(df, DIRECTORY_FEED), DIRECTORY_FEED
    ).collect()
    assert reject.violations == (
        "cbsa:length,cbsatype:allowed,instnm:required,unitid:required,year:required"
    )
    assert json.loads(reject.cells) == {
        "instnm": "NA",
        "cbsa": "123456",
        "cbsatype": " 3",
    }


def test_custom_missing_value_markers_are_parsed_as_null(spark, tables):
    row = {
        "file_name": scorecard_file(2020),
        "unitid": 1,
        "cdr3": "withheld",
        "tuitfte": "-999",
    }
    feed = SCORECARD_FEED.only(FINANCIAL).also_missing("withheld", "-999")
    df = validate_rows(read_staged(spark, feed, tables(scorecard_feed=[row])), feed)
    assert values(df, "cdr3", "tuitfte", violations(FINANCIAL)) == [(None, None, "")]


def test_invalid_row_skips_rest_of_batch_only_in_affected_table(spark, tables):
    rows = [{"file_name": scorecard_file(2020), "unitid": 1} for _ in range(1200)]
    rows[700]["cdr3"] = "1.5"
    rows.insert(3, {"file_name": scorecard_file(2020), "unitid": 2, "cdr3": "unlisted"})
    outcomes_df = batch_outcomes(
        spark, tables(directory=[{"unitid": 1}], scorecard_feed=rows)
    )
    assert sorted(
        values(outcomes_df.groupBy("financial_outcome", "info_outcome").count())
    ) == [
        ("committed", "committed", 900),
        ("culprit", "committed", 1),
        ("skipped", "committed", 299),
    ]


def test_audit_detects_every_constraint_violation_type(spark, tables):
    folder = tables(
        directory=[
            {"unitid": 1, "stabbr": "NYC"},
            {"unitid": 1, "instnm": "A", "cbsatype": 5},
        ],
        financial=[
            {"unitid": 1, "year": 2020, "cdr3": 2.0},
            {"unitid": 2, "year": 2020},
        ],
    )
    violations_df = audit_warehouse(spark, folder).filter("violations > 0")
    assert sorted(
        values(violations_df, "rule", "column_name", "rows_checked", "violations")
    ) == [
        ("allowed", "cbsatype", 1, 1),
        ("length", "stabbr", 1, 1),
        ("listed", "unitid", 2, 1),
        ("range", "cdr3", 1, 1),
        ("required", "instnm", 2, 1),
        ("unique", "unitid", 2, 2),
    ]
