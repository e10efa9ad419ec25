"""Row numbers, ranks and medians within groups that are too large for one task.

A single file or year can hold a third of all rows, so a window over the whole group does not
scale. Instead, each group is range-partitioned into blocks that are aggregated independently, and
only the block totals are summed across the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrangle.sources.scratch import Scratch

# Block widths. Regardless of distribution, a 64-bit sequence gives windows of at most 2**16
# rows and 2**24 totals, and a decimal(10,2) has at most 102,400 values in each of 195,314 blocks.
SEQUENCE_BLOCK_WIDTHS = (2**16, 2**24)
RATE_BLOCK_WIDTHS = (2**-16,)
MONEY_BLOCK_WIDTH = 2**10


def block_index(value_col: str, width: float) -> Column:
    """Return the index of the block containing each value. Indices preserve value order."""
    return F.floor(F.col(value_col).cast("double") / width)


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_col: str,
    widths: Sequence[float],
    with_total: bool = False,
) -> DataFrame:
    """Add ``before``: the sum of ``weight_col`` over the group's rows with a smaller ``order_col``.

    ``order_col`` must be numeric, non-null and unique within a group. ``widths`` gives the block
    width at each level: first in units of ``order_col``, then in blocks of the previous level. The
    sum of all preceding blocks is prepended to each block as an offset row, which avoids a join.
    If ``with_total`` is set, that row also supplies the group's ``total``.
    """

    def build_prefix_sum_columns(
        partition_cols: Sequence[str], total: Column
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.asc_nulls_first(order_col)
        )
        running_sum = F.sum(weight_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {"before": running_sum - F.col(weight_col)}
        return {**columns, "total": total.over(full_window)} if with_total else columns

    if not widths:
        return df.withColumns(build_prefix_sum_columns(group_cols, F.sum(weight_col)))

    block_col = f"_block{len(widths)}"
    with_blocks = df.withColumn(block_col, block_index(order_col, widths[0]))
    block_totals = with_blocks.groupBy(*group_cols, block_col).agg(
        F.sum(weight_col).alias(weight_col)
    )
    block_offsets = with_exclusive_prefix_sum(
        block_totals, group_cols, block_col, weight_col, widths[1:], with_total
    )
    offset_rows = block_offsets.drop(weight_col).withColumnRenamed("before", weight_col)
    with_offsets = with_blocks.unionByName(offset_rows, allowMissingColumns=True)
    prefix_sums = with_offsets.withColumns(
        build_prefix_sum_columns([block_col, *group_cols], F.max("total"))
    )
    return prefix_sums.filter(F.col(order_col).isNotNull()).drop(block_col)


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``row_no``, numbering the input rows from 0 within each file in ``load_seq`` order."""
    weighted = df.withColumn("_rows", F.lit(1).cast("bigint"))
    numbered = with_exclusive_prefix_sum(
        weighted, ["file_name"], "load_seq", "_rows", SEQUENCE_BLOCK_WIDTHS
    )
    return numbered.withColumnRenamed("before", "row_no").drop("_rows")


def rank_values(
    counts: DataFrame, group_col: str, value_col: str, widths: Sequence[float]
) -> DataFrame:
    """Rank values within each group, where each input row represents ``count`` equal values.

    Returns one row per group and non-null value with its ``count``, the number of smaller values
    (``before``), and the group's ``total``. To group by multiple columns or by a nullable column,
    make ``group_col`` a struct.
    """
    non_null_counts = counts.filter(F.col(value_col).isNotNull())
    histogram = non_null_counts.groupBy(group_col, value_col).agg(
        F.sum("count").alias("count")
    )
    return with_exclusive_prefix_sum(
        histogram, [group_col], value_col, "count", widths, with_total=True
    )


def exact_medians(
    df: DataFrame,
    block_counts: DataFrame,
    group_col: str,
    value_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values for even counts.

    ``df`` must have each value's ``block``, and ``block_counts`` the ``count`` of values per group
    and block. The counts locate the one or two blocks holding the median, so only those are sorted.
    """

    def count_preceding(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    contains_median = "2 * before <= total AND 2 * (before + count) >= total"
    total = F.sum("count").over(Window.partitionBy(group_col))
    median_blocks = scratch.store(
        block_counts.filter("count > 0")
        .withColumns({"before": count_preceding([group_col], "block"), "total": total})
        .filter(contains_median)
        .select(group_col, "block", "before", "total")
    )
    return (
        df.join(median_blocks, [group_col, "block"])
        .groupBy(*median_blocks.columns, value_col)
        .count()
        .withColumn(
            "before", F.col("before") + count_preceding([group_col, "block"], value_col)
        )
        .filter(contains_median)
        .groupBy(group_col)
        .agg(F.avg(value_col).cast("double").alias("median"))
    )


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so at most ``k`` rows per task and
    group are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= k)
