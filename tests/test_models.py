"""Evaluate the ML jobs on held-out years and injected errors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quadrangle.plans.models.anomalies import flag_unusual_reports
from quadrangle.plans.models.linear import LinearModel
from quadrangle.plans.models.peers import cluster_peer_groups
from quadrangle.plans.models.predictions import (
    COMPLETION_FEATURES,
    predict_completion,
    predict_default_risk,
)
from quadrangle.sources.warehouse import Warehouse
from tests.support import connect_duckdb, scorecard_file, values


def test_completion_model_is_no_worse_than_ols_baseline(spark, sample_dir, tmp_path):
    pdf = connect_duckdb(sample_dir).sql("""
        FROM institution_completion
        LEFT JOIN institution_admissions USING (unitid, year)
        LEFT JOIN institution_financial USING (unitid, year)
        ORDER BY unitid""").df()
    is_latest = pdf.year == pdf.year.max()
    is_valid = pdf.c150_4.between(0, 1)
    features = pdf[list(COMPLETION_FEATURES)].astype(float)
    design = features.fillna(features[is_valid & ~is_latest].mean()).assign(one=1.0)
    weights = np.linalg.lstsq(
        design[is_valid & ~is_latest], pdf.c150_4[is_valid & ~is_latest]
    )[0]
    baseline_mse = ((design @ weights - pdf.c150_4)[is_valid & is_latest] ** 2).mean()

    scored = (
        predict_completion(spark, sample_dir, str(tmp_path))
        .orderBy("unitid")
        .toPandas()
    )
    assert list(scored.unitid) == list(pdf.unitid[is_latest])
    assert scored.predicted.between(0, 1).all()
    labelled = scored[scored.actual.between(0, 1)]
    mse = ((labelled.predicted - labelled.actual) ** 2).mean()
    assert mse <= 1.001 * baseline_mse < labelled.actual.var()
    saved_model = LinearModel.load(
        Warehouse(spark, tmp_path).path / "completion_model" / "1.json"
    )
    assert list(saved_model.weights.values()) == pytest.approx(weights[:-1], rel=0.01)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_default_risk_meets_baseline_auc_and_is_calibrated(spark, sample_dir):
    scored = predict_default_risk(spark, sample_dir).toPandas()
    prior_year_rates = connect_duckdb(sample_dir).sql(
        "SELECT unitid, year + 1 AS year, cdr3 FROM institution_financial"
    )
    pdf = scored.merge(prior_year_rates.df().dropna(), on=["unitid", "year"])
    assert len(pdf) == len(scored) and pdf.risk.between(0, 1).all()
    baseline_auc = area_under_curve(pdf.cdr3, pdf.high_default)
    assert area_under_curve(pdf.risk, pdf.high_default) >= baseline_auc - 0.01
    assert pdf.risk.mean() == pytest.approx(pdf.high_default.mean(), abs=0.03)


def test_predictions_have_no_target_leakage_from_latest_year(spark, tables):
    def remap_key(key: dict) -> dict:
        """Give the completion model disjoint IDs, since the default rate is one of its features."""
        return {**key, "unitid": -key["unitid"] - 1}

    def get_predictions(flip_labels: bool) -> list:
        def make_rate(unitid: int, year: int) -> float:
            return abs(
                (flip_labels and year == 2021) * 0.5
                - (unitid * year % 11 + unitid) / 80
            )

        keys = [
            {"unitid": n, "year": year}
            for n in range(30)
            for year in (2019, 2020, 2021)
        ]
        data_dir = tables(
            financial=[{**key, "cdr3": make_rate(**key)} for key in keys],
            admissions=[
                {**remap_key(key), "adm_rate": key["unitid"] / 30} for key in keys
            ],
            completion=[{**remap_key(key), "c150_4": make_rate(**key)} for key in keys],
        )
        results = [
            job(spark, data_dir) for job in (predict_completion, predict_default_risk)
        ]
        return [row[-1] for result in results for row in sorted(values(result))]

    baseline = get_predictions(False)
    assert len(set(baseline)) > 40
    assert get_predictions(True) == pytest.approx(baseline)


def test_models_handle_empty_and_single_class_training_sets(spark, tables):
    data_dir = tables(
        financial=[
            {"unitid": 1, "year": year, "cdr3": year / 10**5}
            for year in range(2017, 2021)
        ],
        completion=[
            {"unitid": 1, "year": 2019, "c150_4": 1.5},
            {"unitid": 1, "year": 2020},
        ],
    )
    assert values(predict_completion(spark, data_dir)) == [(1, 2020, None, None)]
    assert values(predict_default_risk(spark, data_dir)) == [(1, 2020, False, 0.0)]


@pytest.mark.parametrize(
    "job",
    [
        predict_completion,
        predict_default_risk,
        cluster_peer_groups,
        flag_unusual_reports,
    ],
)
def test_models_handle_empty_and_edge_case_tables(spark, empty_dir, awkward_dir, job):
    assert job(spark, empty_dir).collect() == []
    scores = [row[-1] for row in job(spark, awkward_dir).collect()]
    assert all(np.isfinite(score) and score >= 0 for score in scores)


def test_peer_groups_converge_to_compact_clusters(spark, sample_dir, tmp_path):
    pdf = connect_duckdb(sample_dir).sql("""
        SELECT unitid, year, ln(tuitionfee_in), ln(avgfacsal), cdr3::DOUBLE, c150_4::DOUBLE
        FROM institution_financial JOIN institution_completion USING (unitid, year)
        WHERE tuitionfee_in > 0 AND avgfacsal > 0 AND cdr3 IS NOT NULL AND c150_4 IS NOT NULL
        QUALIFY year = max(year) OVER (PARTITION BY unitid)
        ORDER BY unitid""").df()
    features = pdf.iloc[:, 2:].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    clustered_df = cluster_peer_groups(spark, sample_dir, output=str(tmp_path))
    actual = clustered_df.orderBy("unitid").toPandas()
    assert actual[["unitid", "year"]].equals(pdf[["unitid", "year"]])
    centroids = np.array(
        [points[actual.peer_group == group].mean(axis=0) for group in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(actual.distance) == pytest.approx(
        distances[actual.index, actual.peer_group]
    )
    assert (distances.argmin(axis=1) == actual.peer_group).mean() >= 0.98
    bands = np.array_split(points[np.argsort(features[:, 0], kind="stable")], 8)
    assert (actual.distance**2).sum() < sum(
        len(band) * band.var(axis=0).sum() for band in bands
    )
    groups_df = Warehouse(spark, tmp_path).side_table("peer_groups").read()
    group_sizes = dict(values(groups_df, "peer_group", "institutions"))
    assert group_sizes == dict(actual.peer_group.value_counts())


def test_identical_points_share_a_peer_group(spark, tables):
    keys = [{"unitid": n, "year": 2020} for n in range(3)]
    data_dir = tables(
        financial=[
            {**key, "tuitionfee_in": 7, "avgfacsal": 3, "cdr3": 0.1} for key in keys
        ],
        completion=[{**key, "c150_4": 0.3} for key in keys],
    )
    assert (
        values(cluster_peer_groups(spark, data_dir), "peer_group", "distance")
        == [(0, 0.0)] * 3
    )


def test_anomaly_detection_flags_only_injected_errors(spark, tables):
    rng = np.random.default_rng(3)
    base_tuitions = rng.uniform(15_000, 25_000, 200)

    def make_financials(unitid: int, year: int) -> dict:
        tuition = (
            base_tuitions[unitid] * 1.03 ** (year - 2018) * rng.uniform(0.98, 1.02)
        )
        return {"tuitionfee_in": int(tuition), "cdr3": 0.1 + rng.uniform(-0.02, 0.02)}

    years = range(2018, 2022)
    history = [
        {"unitid": n, "year": y, **make_financials(n, y)}
        for n in range(190)
        for y in years
    ]
    for row in history[100:700:100]:
        row["tuitionfee_in"] *= 10
    incoming = [make_financials(unitid, 2022) for unitid in range(200)]
    # Synthetic errors: decimal shifts, a sign flip, and one in a row that fails validation anyway.
    for unitid, factor in [(1, 10), (2, 0.1), (3, -1), (5, 10), (195, 10)]:
        incoming[unitid]["tuitionfee_in"] *= factor
    incoming[4]["cdr3"], incoming[5]["cdr3"] = 0.9, 1.5
    data_dir = tables(
        directory=[{"unitid": n, "instnm": "A"} for n in range(200)],
        financial=history,
        scorecard_feed=[
            {
                "file_name": scorecard_file(2022),
                "unitid": n,
                **{c: str(v) for c, v in row.items()},
            }
            for n, row in enumerate(incoming)
        ],
    )
    flagged_df = flag_unusual_reports(spark, data_dir)
    assert sorted(values(flagged_df, "unitid", "column_name", "basis")) == [
        (1, "tuitionfee_in", "history"),
        (2, "tuitionfee_in", "history"),
        (3, "tuitionfee_in", "history"),
        (4, "cdr3", "history"),
        (195, "tuitionfee_in", "peers"),
    ]


def test_anomaly_detection_handles_historical_errors_small_classes_and_shared_ids(
    spark, tables
):
    def get_tuition(unitid: int, year: int) -> int:
        return 15_000 + 200 * unitid + 500 * (year - 2019)

    # Synthetic errors: IDs 1 to 3 each have a 10x value in 3, 2 and 1 stored years respectively.
    years = {n: range(2019, 2022) for n in range(50)} | {2: [2019, 2020], 3: [2019]}
    factors = {(n, 2019): 10 for n in (1, 2, 3)}
    history = [
        {
            "unitid": n,
            "year": y,
            "tuitionfee_in": get_tuition(n, y) * factors.get((n, y), 1),
        }
        for n in years
        for y in years[n]
    ]
    incoming = [
        (n, factor * get_tuition(n, 2022)) for n in (1, 2, 3) for factor in (1, 10)
    ]
    incoming += [
        (50, 20_000),
        (50, 20_000_000),
        *((0, get_tuition(n, 2022)) for n in range(50)),
    ]
    data_dir = tables(
        directory=[
            {"unitid": n, "instnm": "A", "ccbasic": str(n // 50)} for n in range(51)
        ],
        financial=history,
        scorecard_feed=[
            {
                "file_name": scorecard_file(2022),
                "unitid": n,
                "tuitionfee_in": str(amount),
            }
            for n, amount in incoming
        ],
    )
    assert sorted(
        values(flag_unusual_reports(spark, data_dir), "unitid", "value", "basis")
    ) == [
        (1, 167_000, "history"),
        (2, 169_000, "history"),
        (3, 171_000, "peers"),
        (50, 20_000_000, "peers"),
    ]


def test_id_shared_by_branches_has_low_anomaly_rate(spark, sample_dir):
    query = "SELECT unitid, count(*) FROM scorecard_feed GROUP BY 1 ORDER BY 2 DESC"
    shared_id, row_count = connect_duckdb(sample_dir).sql(query).fetchall()[0]
    flagged_df = flag_unusual_reports(spark, sample_dir).where(f"unitid = {shared_id}")
    assert flagged_df.select("load_seq").distinct().count() <= 0.04 * row_count
