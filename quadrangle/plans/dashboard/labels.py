"""Display labels and chart titles for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps result columns to display labels. Unmapped columns keep their original names.
DISPLAY_LABELS = {
    "year": "Year",
    "institution_type": "Institution Type",
    "state": "State Abbreviation",
    "institutions": "Number of Institutions",
    "carnegie_class": "Carnegie Classification",
    "avg_tuition_in": "Average In-State Tuition and Fees ($)",
    "avg_tuition_out": "Average Out-of-State Tuition and Fees ($)",
    "avg_repayment_rate": "Average 3 Year Loan Repayment Rate",
    "institution_name": "Institution Name",
    "repayment_rate": "3 Year Loan Repayment Rate",
}
SERIES_LABELS = {"state": "State", "metric": "MetricType", "value": "Value"}


def metric_label(metric_col: str) -> Column:
    """Map the metric names in ``metric_col`` to display labels, falling back to the name."""
    labels = (
        F.when(F.col(metric_col) == name, label)
        for name, label in DISPLAY_LABELS.items()
    )
    return F.coalesce(*labels, F.col(metric_col))


def with_display_labels(df: DataFrame) -> DataFrame:
    """Apply display labels to a report or chart series."""
    if "metric" not in df.columns:
        return df.withColumnsRenamed(DISPLAY_LABELS)
    series = df.withColumn("metric", metric_label("metric"))
    return series.withColumnsRenamed(DISPLAY_LABELS | SERIES_LABELS)


def with_titles(points: DataFrame) -> DataFrame:
    """Add ``title`` and ``axis_title`` to chart points, and label the trend chart's ``choice``."""
    is_trend = F.col("chart") == "trend"
    exam = F.upper("chart")
    metric = metric_label("choice")
    trend_title = F.concat(metric, F.lit(" Over Time by Carnegie Classification Score"))
    score_title = F.concat(
        F.lit("Average "), exam, F.lit(" Score Trends Over Time in "), "choice"
    )
    return points.withColumns(
        {
            "choice": F.when(is_trend, metric).otherwise(F.col("choice")),
            "title": F.when(is_trend, trend_title).otherwise(score_title),
            "axis_title": F.when(is_trend, metric).otherwise(
                F.concat(exam, F.lit(" Score"))
            ),
        }
    )
