"""Helpers for deduplicating, sampling and sorting rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrangle.sources.chunks import natural_sort_key


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row whose content sorts first for each id.

    Only the ids are shuffled unless there are duplicates.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    if valid_df.groupBy(key).count().filter("count > 1").isEmpty():
        return valid_df
    sort_keys = F.asc_nulls_last(content_col), F.struct("*").cast("string")
    rank_col = f"place_{uuid.uuid4().hex}"
    ranked_df = valid_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*sort_keys))
    )
    return ranked_df.filter(F.col(rank_col) == 1).drop(rank_col)


def sample_ids(ids: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct ``doc_id`` values, few enough to broadcast."""
    distinct_ids = ids.select("doc_id").dropna().distinct()
    return distinct_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def sort_by_file_order(df: DataFrame) -> DataFrame:
    """Sort the rows of a file scan into file order, since Spark reads the largest files first."""
    file_key = F.expr(natural_sort_key("input_file_name()"))
    block_start = F.input_file_block_start()
    sort_col = f"place_{uuid.uuid4().hex}"
    keyed_df = df.withColumn(
        sort_col, F.struct(file_key, block_start, F.monotonically_increasing_id())
    )
    return keyed_df.orderBy(sort_col).drop(sort_col)
