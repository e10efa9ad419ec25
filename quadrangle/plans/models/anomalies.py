"""Detect incoming values that pass validation but look anomalous, such as a tenfold tuition.

Two baselines are computed from historical data for each metric:

* each institution's median, and the typical deviation of values from their institution's median;
* the quartiles of each Carnegie class, falling back to all classes when a class is small.

A value is compared with its institution's median. It is compared with peers instead if there is no
history, if the history is a single year that is itself an outlier, or if many branches share the
id. All baselines are quantiles, so they are robust to errors in the historical data.
Monetary values are compared on a log scale, where a misplaced digit has the same effect at any
magnitude.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.cells import sql_string_array
from quadrangle.operators.joins import skew_aware_join
from quadrangle.operators.validation import is_valid, validate_rows
from quadrangle.schema import (
    DIRECTORY,
    FACT_TABLES,
    METRIC_TABLES,
    MONEY,
    SCORECARD_FEED,
)
from quadrangle.session import run_concurrently
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.staged import read_staged
from quadrangle.sources.warehouse import publish, read_table

METRIC_COLUMNS = [name for spec in METRIC_TABLES for name in spec.cells]
MONEY_COLUMNS = [
    c.name for spec in METRIC_TABLES for c in spec.columns if c.data_type == MONEY
]

# Flag values more than this many baseline spreads outside their expected range.
ANOMALY_THRESHOLD = 3.0
# The historical spread is the width of the band around the median covering this fraction of values.
STABLE_FRACTION = 0.9
MIN_SPREAD = 0.01
# Classes with fewer institutions than this fall back to the baseline for all classes.
MIN_CLASS_SIZE = 10
# An id with more rows than this in one file is treated as shared by branches rather than revised.
MAX_REVISIONS = 5

_IS_MONEY_METRIC = f"figure IN ({', '.join(str(METRIC_COLUMNS.index(name)) for name in MONEY_COLUMNS)})"


def _log_scale_if_money(value: str) -> str:
    """Build SQL that log-scales monetary metrics only. Signed log1p handles zero and negatives."""
    return f"IF({_IS_MONEY_METRIC}, sign({value}) * log1p(abs({value})), {value})"


def _distance(value: str, other: str) -> str:
    return f"abs({_log_scale_if_money(value)} - {_log_scale_if_money(other)})"


def _read_metric_histories(spark: SparkSession, location: str) -> DataFrame:
    """Return each directory institution's class and ``histories`` (sorted values per metric)."""
    directory_df = read_table(spark, DIRECTORY, location)
    institutions_df = directory_df.selectExpr("unitid", "ccbasic AS carnegie_class")
    history_exprs = []
    for spec in METRIC_TABLES:
        yearly_values = F.collect_list(_to_double_array(spec.cells)).alias(spec.subject)
        history_df = (
            read_table(spark, spec, location).groupBy("unitid").agg(yearly_values)
        )
        institutions_df = institutions_df.join(history_df, "unitid", "left")
        sorted_values = (
            f"sort_array(array_compact(transform({spec.subject}, year -> year[n])))"
        )
        history_exprs.append(
            f"transform(sequence(0, {len(spec.cells) - 1}), n -> {sorted_values})"
        )
    all_histories = f"concat({', '.join(history_exprs)}) AS histories"
    return institutions_df.selectExpr("unitid", "carnegie_class", all_histories)


def _to_double_array(columns: list[str]) -> Column:
    return F.expr(f"array({', '.join(f'double({name})' for name in columns)})")


def _compute_baselines(institutions_df: DataFrame) -> DataFrame:
    """Compute each metric's historical spread and quartiles, per class and for ``all_classes``."""
    histories_df = (
        institutions_df.selectExpr(
            "carnegie_class", "posexplode(histories) AS (figure, history)"
        )
        .filter("size(history) > 0")
        .selectExpr("*", "int((size(history) - 1) DIV 2) AS middle")
        .selectExpr("*", "history[middle] AS median")
    )
    values_df = histories_df.selectExpr("*", "posexplode(history) AS (place, value)")
    non_median_df = values_df.filter("place != middle")
    deviation = _distance("value", "median")
    spread = F.expr(
        f"2 * approx_percentile({deviation}, {STABLE_FRACTION}, 1000) AS own_spread"
    )
    group_cols = ["figure", "carnegie_class"]
    peer_stats_df = histories_df.groupingSets(
        [group_cols, group_cols[:1]], *group_cols
    ).agg(
        F.expr("grouping(carnegie_class) = 1 AS all_classes"),
        F.count("*").alias("institutions"),
        F.expr("approx_percentile(median, array(0.25, 0.5, 0.75), 1000) AS quartiles"),
    )
    return peer_stats_df.join(
        non_median_df.groupBy("figure").agg(spread), "figure", "left"
    )


def _with_baselines(metrics_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Add ``quartiles`` and ``own_spread`` by broadcast join (at most 34 metrics x 36 groups)."""
    large_classes_df = baselines_df.filter(
        f"NOT all_classes AND institutions >= {MIN_CLASS_SIZE}"
    )
    per_class_df = large_classes_df.selectExpr(
        "struct(figure, carnegie_class) AS peers", "quartiles AS in_class"
    )
    overall_df = baselines_df.filter("all_classes").select(
        "figure", "quartiles", "own_spread"
    )
    return (
        metrics_df.withColumn("peers", F.struct("figure", "carnegie_class"))
        .join(F.broadcast(per_class_df), "peers", "left")
        .join(F.broadcast(overall_df), "figure", "left")
        .withColumn("quartiles", F.coalesce("in_class", "quartiles"))
    )


def _peer_score(value: str) -> str:
    value, q1, q3 = map(_log_scale_if_money, (value, "quartiles[0]", "quartiles[2]"))
    return f"greatest({q1} - {value}, {value} - {q3}) / greatest({q3} - {q1}, {MIN_SPREAD})"


def _score_metrics(
    df: DataFrame, institutions_df: DataFrame, baselines_df: DataFrame
) -> DataFrame:
    """Return one row per non-null element of ``values``, with its expected range and ``score``.

    The score is the distance outside that range in baseline spreads, or null without a baseline.
    """
    frequent_ids_df = (
        df.groupBy("unitid", "file_name").count().filter(f"count > {MAX_REVISIONS}")
    )
    shared_ids_df = frequent_ids_df.selectExpr("unitid", "true AS shared").distinct()
    metrics_df = (
        skew_aware_join(
            df,
            institutions_df.join(shared_ids_df, "unitid", "left"),
            "unitid",
            "load_seq",
            "inner",
        )
        .selectExpr("*", "posexplode(values) AS (figure, value)")
        .filter("value IS NOT NULL")
        .selectExpr("*", "IF(shared, NULL, histories[figure]) AS history")
    )
    # Of two middle values, use the one closer to the peer median, as it is less likely an error.
    lower, upper = (
        f"get(history, int((size(history) - {offset}) DIV 2))" for offset in (1, 0)
    )
    lower_dist, upper_dist = (
        _distance(middle, "quartiles[1]") for middle in (lower, upper)
    )
    is_history_reliable = (
        f"size(history) > 1 OR {_peer_score('median')} <= {ANOMALY_THRESHOLD}"
    )
    history_score = (
        f"{_distance('value', 'median')} / greatest(own_spread, {MIN_SPREAD})"
    )
    return (
        _with_baselines(metrics_df, baselines_df)
        .selectExpr(
            "*", f"IF({lower_dist} <= {upper_dist}, {lower}, {upper}) AS median"
        )
        .selectExpr(
            "*", f"own_spread IS NOT NULL AND ({is_history_reliable}) AS has_history"
        )
        .selectExpr(
            "*",
            "IF(has_history, 'history', IF(quartiles IS NULL, 'unseen', 'peers')) AS basis",
            "IF(has_history, median, quartiles[0]) AS usual_low",
            "IF(has_history, median, quartiles[2]) AS usual_high",
            f"IF(has_history, {history_score}, {_peer_score('value')}) AS score",
        )
    )


def flag_unusual_reports(
    spark: SparkSession,
    data_dir: str,
    threshold: float = ANOMALY_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Return anomalous values from staged scorecard rows that would load into all four tables.

    ``basis`` indicates whether a value was compared with the institution's own ``history`` or its
    ``peers``. Metrics with no historical data cannot be scored and are reported as ``unseen``. The
    baselines are written to the ``figure_norms`` table under ``output``.
    """
    scratch = Scratch(spark, "anomalies")
    validated_df = validate_rows(
        read_staged(spark, SCORECARD_FEED, data_dir), SCORECARD_FEED
    )
    values = F.when(is_valid(*FACT_TABLES), _to_double_array(METRIC_COLUMNS)).alias(
        "values"
    )
    incoming_df = validated_df.select("load_seq", "file_name", "unitid", "year", values)

    def build_reference_data() -> tuple[DataFrame, DataFrame]:
        institutions_df = scratch.store(_read_metric_histories(spark, data_dir))
        return institutions_df, publish(
            _compute_baselines(institutions_df), "figure_norms", output
        )

    materialized_df, reference_dfs = run_concurrently(
        spark, [partial(scratch.store, incoming_df), build_reference_data]
    )
    anomalies_df = _score_metrics(materialized_df, *reference_dfs).filter(
        f"score > {threshold} OR basis = 'unseen'"
    )
    return anomalies_df.selectExpr(
        *("load_seq", "file_name", "unitid", "year"),
        f"{sql_string_array(METRIC_COLUMNS)}[figure] AS column_name",
        *("value", "usual_low", "usual_high", "basis", "score"),
    )
