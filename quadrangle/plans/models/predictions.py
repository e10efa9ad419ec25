"""Predict completion rates and loan default risk, and impute missing SAT averages.

The predictive models train on earlier years and score the latest year as a holdout set. Each model
is saved in a folder under ``output`` and reloaded for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.joins import with_fact_columns
from quadrangle.plans.models.linear import LinearModel, fit
from quadrangle.schema import (
    ADMISSIONS,
    COMPLETION,
    FACT_KEY,
    FINANCIAL,
    INFO,
    RATE,
    SAT_TOTAL,
)
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.storage import StoragePath
from quadrangle.sources.warehouse import output_folder, read_table

COMPLETION_FEATURES = ("adm_rate", "sat_avg", "tuitionfee_in", "avgfacsal", "cdr3")
DEFAULT_FEATURES = (
    "cdr3",
    "tuitionfee_in",
    "avgfacsal",
    "public",
    "proprietary",
    "c150_4",
)
HIGH_DEFAULT_RATE = 0.25


def _clip(value: Column, bounds: tuple[int, int]) -> Column:
    low, high = bounds
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def _train_and_score(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    logistic: bool,
    model_dir: StoragePath,
) -> DataFrame:
    """Train on labelled rows from earlier years and return the latest year with a ``score``."""
    examples = Scratch(model_dir.spark, "examples").store(examples)
    latest_year = F.lit(examples.agg(F.max("year")).first()[0])
    train_df = examples.filter((F.col("year") < latest_year) & F.col(label).isNotNull())
    model_path = model_dir / f"{len(model_dir.names()) + 1}.json"
    fit(train_df, features, label, logistic).save(model_path)
    scored_df = examples.withColumn("score", LinearModel.load(model_path).predict())
    return scored_df.filter(F.col("year") == latest_year)


def predict_completion(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Predict the latest year's completion rates from admissions and financial features."""
    completion, admissions, financial = (
        read_table(spark, spec, location)
        for spec in (COMPLETION, ADMISSIONS, FINANCIAL)
    )
    examples = with_fact_columns(completion, admissions, financial).selectExpr(
        *FACT_KEY,
        *COMPLETION_FEATURES,
        "c150_4 AS actual",
        "IF(c150_4 BETWEEN 0 AND 1, c150_4, NULL) AS label",
    )
    model_dir = output_folder(spark, output).path / "completion_model"
    scored_df = _train_and_score(
        examples, COMPLETION_FEATURES, "label", False, model_dir
    )
    return scored_df.select(
        *FACT_KEY, "actual", _clip(F.col("score"), RATE).alias("predicted")
    )


def predict_default_risk(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Predict the risk of a high default rate in the latest year from prior-year features."""
    financial, info, completion = (
        read_table(spark, spec, location) for spec in (FINANCIAL, INFO, COMPLETION)
    )
    default_rates = financial.filter("cdr3 IS NOT NULL")
    labels = default_rates.selectExpr(
        "unitid",
        "smallint(year - 1) AS year",
        f"cdr3 >= {HIGH_DEFAULT_RATE} AS high_default",
    )
    examples = (
        with_fact_columns(default_rates.join(labels, FACT_KEY), info, completion)
        .selectExpr(
            "*", "int(control = 1) AS public", "int(control = 3) AS proprietary"
        )
        .selectExpr(
            "unitid", "smallint(year + 1) AS year", "high_default", *DEFAULT_FEATURES
        )
    )
    model_dir = output_folder(spark, output).path / "default_risk_model"
    scored_df = _train_and_score(
        examples, DEFAULT_FEATURES, "high_default", True, model_dir
    )
    return scored_df.selectExpr(*FACT_KEY, "high_default", "score AS risk")


def impute_sat_from_act(spark: SparkSession, location: str) -> DataFrame:
    """Impute missing SAT averages using a per-year linear regression on ACT midpoints."""
    scores = read_table(spark, ADMISSIONS, location)
    regressions = (
        scores.dropna(subset=["sat_avg", "actcmmid"])
        .groupBy("year")
        .agg(
            F.count("*").alias("training_rows"),
            (F.min("actcmmid") < F.max("actcmmid")).alias("has_line"),
            F.regr_slope("sat_avg", "actcmmid").alias("slope"),
            F.regr_intercept("sat_avg", "actcmmid").alias("intercept"),
        )
    )
    is_reported = F.col("sat_avg").isNotNull()
    has_fit = F.col("has_line")
    predicted_sat = _clip(F.expr("intercept + slope * actcmmid"), SAT_TOTAL)
    # Safe to broadcast: one row per year, and the year range constraint allows at most 121.
    df = scores.join(F.broadcast(regressions), "year", "left")
    df = df.filter("sat_avg IS NOT NULL OR actcmmid IS NOT NULL")
    return df.select(
        *FACT_KEY,
        F.when(is_reported, "reported")
        .when(has_fit, "imputed")
        .otherwise("none")
        .alias("source"),
        F.coalesce("sat_avg", F.when(has_fit, predicted_sat)).alias("sat_filled"),
        F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
    )
