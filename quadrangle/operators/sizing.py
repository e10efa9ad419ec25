"""Broadcast and repartitioning decisions based on planner size estimates and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Minimum parallelism multiplier and bytes per task for a repartition to be worth the shuffle.
MIN_PARALLELISM_GAIN = 4
MIN_TASK_BYTES = 2**19


def estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def is_broadcastable(
    df: DataFrame, max_rows: int, row_count: int | None = None
) -> bool:
    """Return whether ``df`` fits the broadcast threshold and has at most ``max_rows`` rows.

    Spark estimates a projection as a proportional share of the file's compressed size. That can be
    2 bytes for a key that needs 70 in a hash table, so only a row count bounds memory use. Pass
    ``row_count``, if known, to avoid a scan.
    """
    return (
        fits_broadcast(df)
        and (df.count() if row_count is None else row_count) <= max_rows
    )


def without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark would broadcast ``df`` based on its size estimate."""
    return df.hint("merge") if fits_broadcast(df) else df


def spread(df: DataFrame, row_id_col: str) -> DataFrame:
    """Repartition a file scan that would leave most cores idle during expensive per-row work.

    This happens when a Parquet file has few row groups, since a row group cannot be split. Inputs
    large enough to keep the cores busy are returned unchanged.
    """
    if df.isStreaming or not df.inputFiles():
        return df
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    num_cores = spark.sparkContext.defaultParallelism
    target_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
    if (
        target_partitions < MIN_PARALLELISM_GAIN
        or size_bytes * MIN_PARALLELISM_GAIN
        > num_cores * spark._jconf.filesMaxPartitionBytes()
    ):
        return df
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(target_partitions, row_id_col)
        if non_empty_partitions * MIN_PARALLELISM_GAIN <= target_partitions
        else df
    )
