"""Data for the dashboard's three charts and its selectors.

A selection of ``None`` matches all values, and an empty list matches none.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.operators.reshape import (
    filter_selection,
    is_selected,
    to_long,
    union_all,
    value_range,
)
from quadrangle.plans.dashboard import reports
from quadrangle.plans.dashboard.reports import ACT_MEASURES, SAT_MEASURES
from quadrangle.schema import ADMISSIONS, DIRECTORY, FINANCIAL
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.warehouse import Warehouse, read_table

log = logging.getLogger(__name__)

CHARTS = ("trend", "sat", "act")
TREND_METRICS = ("avg_tuition_in", "avg_tuition_out", "avg_repayment_rate")


def _build_series(
    report: DataFrame, group_col: str, metrics: Collection[str], **selections
) -> DataFrame:
    """Unpivot and filter a report, then sort by metric (in the given order), year and group."""
    series = filter_selection(
        to_long(report, ["year", group_col], list(metrics)), **selections
    )
    metric_order = F.array_position(F.lit(list(metrics)), F.col("metric"))
    return series.orderBy(metric_order, "year", F.asc_nulls_last(group_col))


def trend_series(
    spark: SparkSession,
    location: str,
    metric: str | None = None,
    classes: Collection[str | None] | None = None,
) -> DataFrame:
    """Return yearly tuition and loan repayment series per metric and Carnegie class."""
    report = reports.tuition_repayment_trend(spark, location)
    return _build_series(
        report, "carnegie_class", TREND_METRICS, metric=metric, carnegie_class=classes
    )


def sat_series(
    spark: SparkSession,
    location: str,
    state: str | None = None,
    metrics: Collection[str] | None = None,
) -> DataFrame:
    """Return yearly mean SAT scores per state and metric."""
    report = reports.sat_by_state(spark, location)
    return _build_series(report, "state", SAT_MEASURES, state=state, metric=metrics)


def act_series(
    spark: SparkSession,
    location: str,
    state: str | None = None,
    metrics: Collection[str] | None = None,
) -> DataFrame:
    """Return yearly mean ACT scores per state and metric."""
    report = reports.act_by_state(spark, location)
    return _build_series(report, "state", ACT_MEASURES, state=state, metric=metrics)


def report_years(spark: SparkSession, location: str) -> DataFrame:
    """Return the selectable years, taken from the tuition report. The first is the default."""
    report = reports.tuition_by_state_and_class(spark, location)
    years = report.agg(F.sort_array(F.collect_set("year")).alias("years"))
    indexed_years = years.select(F.posexplode("years").alias("index", "year"))
    return indexed_years.selectExpr("year", "index + 1 AS position")


def selector_options(spark: SparkSession, location: str) -> DataFrame:
    """Return the class and state options for the chart selectors, sorted as strings, nulls last."""
    directory = read_table(spark, DIRECTORY, location)
    selectors = {
        "carnegie_class": ("ccbasic", FINANCIAL),
        "state": ("stabbr", ADMISSIONS),
    }
    choices = union_all(
        directory.join(
            read_table(spark, spec, location).select("unitid"), "unitid", "left_semi"
        ).selectExpr(f"'{selector}' AS selector", f"{column} AS choice")
        for selector, (column, spec) in selectors.items()
    ).distinct()
    selector_window = Window.partitionBy("selector").orderBy(F.asc_nulls_last("choice"))
    return choices.select(
        "selector", F.row_number().over(selector_window).alias("position"), "choice"
    )


def chart_points(warehouse: Warehouse) -> DataFrame:
    """Return all chart points. ``choice`` is the selector value and ``line`` identifies the series.

    Both test-score charts come from a single scan of the admissions table.
    """
    spark = warehouse.spark
    location = warehouse.location
    trend = trend_series(spark, location).selectExpr(
        "'trend' AS chart",
        "metric AS choice",
        "carnegie_class AS line",
        "year",
        "value",
    )
    means = reports.score_means(spark, location, year=None)
    chart = F.when(F.col("line").isin(list(SAT_MEASURES)), "sat").otherwise("act")
    scores = to_long(
        means, ["state AS choice", "year"], [*SAT_MEASURES, *ACT_MEASURES], "line"
    )
    return trend.unionByName(scores.withColumn("chart", chart))


def chart_axis_ranges(spark: SparkSession, location: str) -> DataFrame:
    """Return the axis bounds for each chart and choice, and whether there is any data to plot."""
    return value_range(chart_points(Warehouse(spark, location)), "chart", "choice")


def opening_charts(
    spark: SparkSession,
    location: str,
    metric: str = TREND_METRICS[0],
    classes: Collection[str | None] | None = None,
    sat_state: str | None = None,
    sat_metrics: Collection[str] | None = None,
    act_state: str | None = None,
    act_metrics: Collection[str] | None = None,
) -> DataFrame:
    """Return the selected points of the three charts, defaulting to the dashboard's initial view.

    The defaults are in-state tuition for all classes, and all test scores for the first state. A
    warning is logged for each chart whose selection has no values.
    """
    selections = {
        "trend": (metric, classes),
        "sat": (sat_state, sat_metrics),
        "act": (act_state, act_metrics),
    }
    predicate = F.lit(False)
    for chart, (choice, lines) in selections.items():
        matches_choice = F.col("choice") == (
            F.col("first_choice") if choice is None else choice
        )
        predicate |= (
            (F.col("chart") == chart) & matches_choice & is_selected("line", lines)
        )
    first_choice = F.min("choice").over(Window.partitionBy("chart"))
    points = chart_points(Warehouse(spark, location)).withColumn(
        "first_choice", first_choice
    )
    selected_points = Scratch(spark, "charts").store(
        points.filter(predicate).drop("first_choice")
    )

    charts_with_data = (
        selected_points.filter("value IS NOT NULL")
        .agg(F.collect_set("chart"))
        .first()[0]
    )
    for chart in CHARTS:
        if chart not in charts_with_data:
            log.warning("the selection for the %s chart has no values", chart)
    return selected_points
