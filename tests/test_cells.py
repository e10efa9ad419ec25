from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadrangle.functions import cells
from quadrangle.functions.file_names import file_year
from quadrangle.functions.measures import (
    institution_type,
    mean_measure,
    mean_money,
    repayment_rate,
)
from quadrangle.schema import DIRECTORY_FEED, MISSING_MARKERS, MONEY, SCORECARD_FEED
from tests.support import create_dataframe, values

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})? *"
NUMBER_LIKE_STRINGS = st.text("019+-. d", max_size=6)


def evaluate(spark, expression: str, inputs) -> dict:
    df = create_dataframe(spark, "cell string", [(text,) for text in inputs])
    return dict(values(df, "cell", expression))


def test_null_markers_require_exact_match(spark):
    expected = {
        **dict.fromkeys([None, *MISSING_MARKERS]),
        " NA": " NA",
        "Null": "Null",
        " ": " ",
    }
    assert evaluate(spark, cells.normalize_nulls("cell"), expected) == expected


def test_null_markers_support_quotes_and_backslashes(spark):
    expected = {"it's": None, "\\N": None, "N": "N"}
    assert (
        evaluate(spark, cells.normalize_nulls("cell", ["it's", "\\N"]), expected)
        == expected
    )


def test_number_parsing_is_stricter_than_cast(spark):
    invalid = [
        "15d",
        "2f",
        "inf",
        "NaN",
        "0x1p3",
        "1,5",
        "７",
        "7\n",
        "\t7",
        ".",
        "1e",
        "",
        None,
    ]
    expected = {" +7. ": 7.0, ".25": 0.25, "-5E-2": -0.05, **dict.fromkeys(invalid)}
    assert evaluate(spark, cells.to_number("cell"), expected) == expected


def test_money_rounds_to_cents_and_overflows_to_null(spark):
    expected = {
        "10250.005": Decimal("10250.01"),
        "-0.005": Decimal("-0.01"),
        "0.00499999999999999999999999999999999999999999": Decimal(0),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "1e99999999999": None,
        "0e99": Decimal(0),
        "1e-99999999": Decimal(0),
    }
    assert evaluate(spark, cells.to_exact_numeric("cell", MONEY), expected) == expected


def test_integer_parsing_is_exact_within_bigint_range(spark):
    expected = {
        "100123.0": 100123,
        "-2.5": -3,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert (
        evaluate(spark, cells.to_exact_numeric("cell", "bigint"), expected) == expected
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.sets(
        st.from_regex(NUMBER_PATTERN, fullmatch=True) | NUMBER_LIKE_STRINGS, min_size=40
    )
)
def test_money_parsing_matches_python_decimal(spark, texts):
    def parse_money(text: str) -> Decimal | None:
        if not re.fullmatch(NUMBER_PATTERN, text):
            return None
        amount = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=1000)
        )
        return amount if abs(amount) < 10**8 else None

    assert evaluate(spark, cells.to_exact_numeric("cell", MONEY), texts) == {
        t: parse_money(t) for t in texts
    }


def test_class_codes_are_range_checked_before_truncating(spark):
    expected = {"15.7": "15", " 07": "7", "1e1": "10", "-0": "0", "33": "33"}
    expected |= {
        "14.99999999999999999": "14",
        "9.99999999999999999e0": "9",
        "1e-400": "0",
    }
    expected |= {
        "20.000000000000000001": "20",
        "32.99999999999999999": "32",
        "330e-1": "33",
    }
    expected |= dict.fromkeys(["33.00000000000000001", "-1e-400"])
    expected |= dict.fromkeys(["33.5", "-0.5", "-2", "15d", "1e400", "x", None])
    assert evaluate(spark, cells.clean_code("cell", 0, 33), expected) == expected


@pytest.mark.parametrize(
    ("feed", "expected"),
    [
        (
            DIRECTORY_FEED,
            {"a/hd2020.csv": 2020, "0007.csv": 7, "hd2024_rv.csv": None, "2020": None},
        ),
        (
            SCORECARD_FEED,
            {"MERGED2019_20_PP.csv": 2020, "9999_00_PP.csv": 10000, "M2024.csv": None},
        ),
    ],
)
def test_year_is_parsed_from_fixed_position_in_file_name(spark, feed, expected):
    names_df = create_dataframe(spark, "name string", [(name,) for name in expected])
    assert dict(values(names_df.select("name", file_year("name", feed)))) == expected


def test_money_mean_is_rounded_only_once(spark):
    amounts_df = spark.range(10_001).selectExpr(
        f"CAST(IF(id = 0, 50, 0) AS {MONEY}) AS amount"
    )
    assert amounts_df.agg(mean_money("amount")).first()[0] == 0.0


def test_rate_mean_uses_stored_floats_and_rounds_half_away_from_zero(spark):
    rows = [
        (1, 0.5),
        (1, 0.75),
        (1, None),
        (2, 0.285),
        (3, -0.125),
        (4, None),
        (5, 2.0**120),
    ]
    means_df = (
        create_dataframe(spark, "key int, rate float", rows)
        .groupBy("key")
        .agg(mean_measure("rate", 2))
    )
    assert dict(values(means_df)) == {1: 0.63, 2: 0.28, 3: -0.13, 4: None, 5: 2.0**120}


def test_repayment_rate_recovers_source_decimal(spark):
    rates_df = spark.range(10_001).selectExpr(
        "id / 10000 AS exact", "float(id / 10000) AS stored"
    )
    assert rates_df.filter(repayment_rate("stored") != 1 - F.col("exact")).isEmpty()


def test_unknown_ownership_codes_are_cast_to_string(spark):
    expected = {
        1: "Public",
        2: "Private / Nonprofit",
        3: "Proprietary",
        -4: "-4",
        None: None,
    }
    codes_df = create_dataframe(
        spark, "control smallint", [(code,) for code in expected]
    )
    assert dict(values(codes_df.select("control", institution_type()))) == expected
