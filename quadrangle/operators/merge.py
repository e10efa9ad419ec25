"""Deduplicate by key and upsert incoming rows into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.operators.reshape import union_all
from quadrangle.operators.sizing import fits_broadcast, is_broadcastable

MIN_SEQUENCE = -(2**63)
# Load-order metadata stored with each row. The last two are set only for rows loaded from files.
ORDER_COLUMNS = {"load_seq": "bigint", "after_seq": "bigint", "load_no": "bigint"}
# Maximum number of incoming keys to broadcast. Each concurrently written table gets its own copy.
MAX_BROADCAST_KEYS = 100_000


def load_order_key(df: DataFrame) -> Column:
    """Return the sort key for load order. Rows not written by a load sort first."""
    if "load_no" not in df.columns:
        return F.coalesce("load_seq", F.lit(MIN_SEQUENCE))
    staged_seq = F.coalesce("after_seq", "load_seq", F.lit(MIN_SEQUENCE))
    return F.struct(staged_seq.alias("staged"), "load_no", "load_seq")


def keep_latest_per_key(
    df: DataFrame, key: Sequence[str], order_col: str = "load_seq"
) -> DataFrame:
    """Keep each key's row with the highest ``order_col``, which must be unique within the key.

    Uses an aggregation instead of a window: partial aggregation reduces each task to one row per
    key, so a hot key shuffles only one row per task. Rows with a null ``order_col`` are never
    selected, and a key that has only such rows gets nulls in its other columns.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest_sql = ", ".join(
        f"max_by({name}, {order_col}) AS {name}" for name in value_cols
    )
    return (
        df.groupBy(*key)
        .agg(F.expr(f"struct({latest_sql}) AS _last"))
        .select(*key, "_last.*")
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    in_sequence: bool = False,
    incoming_count: int | None = None,
) -> DataFrame:
    """Insert rows with new keys and fully overwrite rows with existing keys, even with nulls.

    For each key, the incoming row with the highest ``load_seq`` is kept. With ``in_sequence``, the
    row with the highest ``load_order_key`` is kept, which may be the stored row. Unmatched stored
    rows are unchanged.

    A small update to a large table is broadcast, so unaffected stored rows are not shuffled.
    Otherwise all rows go through one aggregation: an anti join would send every row of a hot key
    to one task, because Spark optimises away a ``distinct`` on its right side. Pass
    ``incoming_count``, if known, to avoid scanning ``incoming`` just to choose the strategy.
    """
    keys = incoming.select(*key)
    unchanged_dfs = []
    if not fits_broadcast(stored) and is_broadcastable(
        keys, MAX_BROADCAST_KEYS, incoming_count
    ):
        unchanged_dfs.append(stored.join(keys, list(key), "left_anti"))
        matched = stored.join(keys, list(key), "left_semi")
        stored = matched if in_sequence else stored.filter("false")
    stored_rank, incoming_rank = (
        [load_order_key(stored)] * 2
        if in_sequence
        else (F.lit(MIN_SEQUENCE), F.col("load_seq"))
    )
    candidates = stored.withColumn("_rank", stored_rank).unionByName(
        incoming.withColumn("_rank", incoming_rank)
    )
    # Pack the row into a struct so the aggregation tracks one rank per row, not one per column.
    row_struct = F.struct(*(name for name in stored.columns if name not in key)).alias(
        "_row"
    )
    latest = keep_latest_per_key(
        candidates.select(*key, row_struct, "_rank"), key, "_rank"
    )
    return union_all([*unchanged_dfs, latest.select(*key, "_row.*")])


def join_stored_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join each incoming row to the stored row with the same key, as the struct ``stored``."""
    return incoming.join(
        stored.select(*key, F.struct("*").alias("stored")), list(key), how
    )


def changed_columns(columns: Sequence[str]) -> Column:
    """Return the sorted, comma-separated names of the ``columns`` that differ from ``stored``."""
    diff_exprs = (
        f"IF({name} <=> stored.{name}, NULL, '{name}')" for name in sorted(columns)
    )
    return F.expr(f"concat_ws(',', {', '.join(diff_exprs)})")


def classify_upsert_actions(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Classify each incoming row by the action an upsert would take.

    ``action`` is ``inserted``, ``updated`` or ``unchanged``, based on ``compare_cols``.
    For updates, ``changed_columns`` lists the columns that differ.
    """
    joined = join_stored_rows(incoming, stored, key, "left")
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("_changed") == "", "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("_changed", changed_columns(compare_cols)).select(
        *key,
        action.alias("action"),
        F.when(action == "updated", F.col("_changed")).alias("changed_columns"),
        "load_seq",
    )
