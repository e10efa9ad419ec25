"""Fixed-size sketches of scorecard feed ids, for when exact counts per id are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.operators.joins import find_frequent_values
from quadrangle.schema import FACT_KEY, SCORECARD_FEED
from quadrangle.sources.staged import read_staged
from quadrangle.sources.warehouse import publish

# 2**14 HyperLogLog registers: 8 KB per year, for a standard error of 0.8 percent.
SKETCH_BITS = 14
SKETCH_TABLE = "institution_sketches"


def approx_distinct_institutions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct institution count in the scorecard feed, per year and cumulatively.

    The yearly sketches are saved to the ``institution_sketches`` table under ``output``, so
    ``institutions_between`` can estimate any year range without rereading the feed.
    """
    staged = read_staged(spark, SCORECARD_FEED, data_dir).dropna(subset=FACT_KEY)
    sketches = staged.groupBy("year").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("unitid", SKETCH_BITS).alias("sketch"),
    )
    # An unpartitioned window is safe here: there is only one small row per year.
    cumulative = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return publish(sketches, SKETCH_TABLE, output).select(
        "year",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("institutions"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative)).alias(
            "institutions_so_far"
        ),
    )


def institutions_between(sketches: DataFrame, first_year: int, last_year: int) -> int:
    """Estimate the number of distinct institutions in an inclusive year range."""
    in_range = sketches.filter(F.col("year").between(first_year, last_year))
    return in_range.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0]


def approx_frequent_ids(
    spark: SparkSession, data_dir: str, share: float = 0.015
) -> DataFrame:
    """Find ids with at least ``share`` of the scorecard rows; a load keeps one per id and year.

    A heavy-hitter sketch yields at most ``2 / share`` candidates, and a second pass counts only
    those, so neither pass shuffles the ids.
    """
    ids = read_staged(spark, SCORECARD_FEED, data_dir).select("unitid").dropna()
    candidate = F.when(
        F.col("unitid").isin(find_frequent_values(ids, "unitid", share / 2)), ids.unitid
    )
    return (
        ids.groupBy(candidate.alias("unitid"))
        .agg(F.count("*").alias("estimated_rows"))
        # One row per candidate, and one for all other ids.
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .filter(F.col("estimated_rows") >= share * F.col("total_rows"))
        .dropna()
    )
