"""Tests comparing sketches with exact counts and the tuition index with a dense least-squares fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quadrangle.plans.analysis.tuition import (
    approx_tuition_quantiles,
    like_for_like_tuition_index,
)
from quadrangle.plans.intake.sketches import (
    SKETCH_TABLE,
    approx_distinct_institutions,
    approx_frequent_ids,
    institutions_between,
)
from quadrangle.sources.warehouse import Warehouse
from tests.support import assert_same_rows, connect_duckdb, scorecard_file, values

TUITIONS_SQL = """
    SELECT stabbr AS state, facts.year, unitid, tuitionfee_in::DOUBLE AS tuition
    FROM institution_financial AS facts JOIN institution_ipeds_info USING (unitid)
    WHERE tuitionfee_in IS NOT NULL"""


@pytest.fixture
def large_group_dir(tables) -> str:
    amounts = np.random.default_rng(1).integers(-100, 5_000, 30_000)
    return tables(
        directory=[{"unitid": n} for n in range(len(amounts))],
        financial=[
            {"unitid": n, "year": 2020, "tuitionfee_in": a}
            for n, a in enumerate(amounts)
        ],
    )


@pytest.mark.parametrize("data_set", ["awkward_dir", "large_group_dir", "empty_dir"])
def test_quantiles_are_input_values_within_rank_tolerance(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    groups = connect_duckdb(data_dir).sql(
        f"SELECT state, year, list(tuition) FROM ({TUITIONS_SQL}) GROUP BY ALL"
    )
    tuitions_by_group = {
        (state, year): np.array(amounts) for state, year, amounts in groups.fetchall()
    }
    rows = approx_tuition_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(tuitions_by_group)
    for row in rows:
        group = tuitions_by_group[row.state, row.year]
        tuition = float(row.tuition)
        assert row.institutions == len(group) and tuition in group
        assert (group < tuition).sum() <= (row.percentile + 0.2) / 100 * len(group) + 1
        assert (group <= tuition).sum() >= (row.percentile - 0.2) / 100 * len(group) - 1


def test_approx_distinct_counts_are_within_tolerance_for_any_year_range(
    spark, tables, tmp_path
):
    ids = {
        2019: range(20_000),
        2020: [*range(10_000, 40_000), *[7] * 9_000],
        2021: [1, 1, None],
    }
    feed_rows = [
        {"file_name": scorecard_file(y), "unitid": n} for y in ids for n in ids[y]
    ]
    output_dir = str(tmp_path / "output")
    estimates_df = approx_distinct_institutions(
        spark, tables(scorecard_feed=feed_rows), output_dir
    )
    assert sorted(values(estimates_df)) == [
        (
            2019,
            20_000,
            pytest.approx(20_000, rel=0.03),
            pytest.approx(20_000, rel=0.03),
        ),
        (
            2020,
            39_000,
            pytest.approx(30_001, rel=0.03),
            pytest.approx(40_000, rel=0.03),
        ),
        (2021, 2, 1, pytest.approx(40_000, rel=0.03)),
    ]
    sketches_df = Warehouse(spark, output_dir).side_table(SKETCH_TABLE).read()
    assert institutions_between(sketches_df, 2020, 2021) == pytest.approx(
        30_002, rel=0.03
    )
    assert institutions_between(sketches_df, 1990, 1999) == 0


def test_approx_frequent_ids_finds_heavy_hitters(spark, tables):
    ids = [*[-1] * 3_000, *[-2] * 200, *[-3] * 99, *range(6_701), *[None] * 5_000]
    np.random.default_rng(2).shuffle(ids)
    data_dir = tables(scorecard_feed=[{"file_name": "any", "unitid": n} for n in ids])
    actual = sorted(values(approx_frequent_ids(spark, data_dir)))
    assert actual == [(-2, 200, 10_000), (-1, 3_000, 10_000)]


@pytest.mark.parametrize(
    "job",
    [approx_frequent_ids, approx_distinct_institutions, like_for_like_tuition_index],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def dense_index(pdf: pd.DataFrame) -> list[tuple]:
    years = sorted(set(pdf.year))
    design_matrix = np.hstack(
        [pd.get_dummies(pdf.year), pd.get_dummies(pdf.unitid)]
    ).astype(float)
    effects = np.linalg.lstsq(design_matrix, np.log(pdf.tuition))[0]
    connected_years = {years[0]}
    for _ in years:
        connected_years |= set(
            pdf.year[pdf.unitid.isin(pdf.unitid[pdf.year.isin(connected_years)])]
        )
    index = {
        y: float(100 * np.exp(effects[years.index(y)] - effects[0]))
        for y in connected_years
    }
    return [(y, int((pdf.year == y).sum()), years[0], index.get(y)) for y in years]


@pytest.mark.parametrize("data_set", ["sample_dir", "awkward_dir"])
def test_tuition_index_matches_dense_fixed_effects_fit(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    tuitions_pdf = (
        connect_duckdb(data_dir).sql(f"{TUITIONS_SQL} AND tuitionfee_in > 0").df()
    )
    expected = [
        (state_pdf.state.iloc[0], *row)
        for _, state_pdf in tuitions_pdf.groupby("state", dropna=False)
        for row in dense_index(state_pdf)
    ]
    assert_same_rows(values(like_for_like_tuition_index(spark, data_dir)), expected)


def test_tuition_index_controls_for_new_institutions_and_is_null_for_disconnected_years(
    spark, tables
):
    tuition_rows = [(1, 2018, 100), (1, 2020, 110), (2, 2020, 9000), (2, 2019, 4500)]
    tuition_rows += [(3, 2021, 50), (3, 2022, 60), (4, 2018, 7)]
    data_dir = tables(
        directory=[{"unitid": n} for n in range(1, 5)],
        financial=[
            dict(zip(["unitid", "year", "tuitionfee_in"], row)) for row in tuition_rows
        ],
    )
    assert_same_rows(
        values(like_for_like_tuition_index(spark, data_dir), "year", "tuition_index"),
        [(2018, 100.0), (2019, 55.0), (2020, 110.0), (2021, None), (2022, None)],
    )
