"""Cluster institutions into peer groups by tuition, faculty pay, loan default and completion."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.merge import keep_latest_per_key
from quadrangle.schema import COMPLETION, FACT_KEY, FINANCIAL
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.warehouse import publish, read_table

PEER_GROUPS = 8
FEATURE_EXPRESSIONS = {
    "log_tuition": "ln(tuitionfee_in)",
    "log_faculty_pay": "ln(avgfacsal)",
    "default_rate": "double(cdr3)",
    "completion_rate": "double(c150_4)",
}


def _get_latest_features(spark: SparkSession, location: str) -> DataFrame:
    metrics_df = read_table(spark, FINANCIAL, location).join(
        read_table(spark, COMPLETION, location), FACT_KEY
    )
    positive_df = metrics_df.filter("tuitionfee_in > 0 AND avgfacsal > 0")
    complete_df = positive_df.dropna(subset=["cdr3", "c150_4"])
    features_df = complete_df.selectExpr(
        *FACT_KEY, *(f"{expr} AS {name}" for name, expr in FEATURE_EXPRESSIONS.items())
    )
    return keep_latest_per_key(features_df, ["unitid"], "year")


def _compute_scaling_stats(features_df: DataFrame) -> dict[str, tuple[float, float]]:
    """Return the mean and standard deviation of each non-constant feature."""
    stats_row = features_df.selectExpr(
        *(
            f"IF(min({c}) < max({c}), array(avg({c}), stddev_pop({c})), NULL)"
            for c in FEATURE_EXPRESSIONS
        )
    ).first()
    return {
        name: tuple(stats)
        for name, stats in zip(FEATURE_EXPRESSIONS, stats_row)
        if stats
    }


def cluster_peer_groups(
    spark: SparkSession,
    location: str,
    groups: int = PEER_GROUPS,
    output: str | None = None,
) -> DataFrame:
    """Standardize each institution's latest complete features and cluster them with k-means.

    ``distance`` is the Euclidean distance from an institution to its cluster centroid. Cluster
    sizes and centroids are written to the ``peer_groups`` table under ``output``.
    """
    features_df = Scratch(spark, "peers").store(_get_latest_features(spark, location))
    scaled_cols = {
        c: (F.col(c) - mean) / stddev
        for c, (mean, stddev) in _compute_scaling_stats(features_df).items()
    }
    scaled_df = features_df.withColumns(
        dict.fromkeys(FEATURE_EXPRESSIONS, F.lit(0.0)) | scaled_cols
    )
    if scaled_cols:
        assembled_df = VectorAssembler(
            inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"
        ).transform(scaled_df)
        kmeans = KMeans(
            k=groups, predictionCol="peer_group", maxIter=100, tol=0.01, seed=1
        )
        clustered_df = kmeans.fit(assembled_df).transform(assembled_df)
    else:
        clustered_df = scaled_df.withColumn("peer_group", F.lit(0))

    centroids_df = clustered_df.groupBy("peer_group").agg(
        F.count("*").alias("institutions"),
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURE_EXPRESSIONS),
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in FEATURE_EXPRESSIONS
    )
    broadcast_centroids_df = F.broadcast(publish(centroids_df, "peer_groups", output))
    return clustered_df.join(broadcast_centroids_df, "peer_group").selectExpr(
        *FACT_KEY, "peer_group", f"sqrt({squared_distance}) AS distance"
    )
