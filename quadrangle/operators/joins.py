"""Joins to the institution directory and between fact tables.

The directory grows with the data, so nothing here forces a broadcast. Spark broadcasts it while
it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles beyond that. Feed joins also avoid
broadcasting a directory that is small on disk but has more than ``MAX_BROADCAST_IDS`` ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.operators.reshape import union_all
from quadrangle.operators.sizing import (
    fits_broadcast,
    is_broadcastable,
    without_broadcast,
)
from quadrangle.schema import FACT_KEY

# Keys above this fraction of the rows are salted. Adaptive query execution handles milder skew.
HOT_KEY_FRACTION = 0.002
MIN_SALTS = 128
# A hash table of this many ids takes about 70 MB per process.
MAX_BROADCAST_IDS = 1_000_000


def join_dimension(
    facts: DataFrame, directory: DataFrame, **attributes: str
) -> DataFrame:
    """Enrich facts with the directory columns in ``attributes``, given as ``alias=source_column``.

    The join key is ``unitid`` alone: the directory's year only identifies the file that last wrote
    the row. Facts with no matching institution are dropped. Stored facts have one row per id and
    year, so there are no hot keys.
    """
    columns = [f"{source_col} AS {alias}" for alias, source_col in attributes.items()]
    return facts.join(directory.selectExpr("unitid", *columns), "unitid")


def find_frequent_values(df: DataFrame, column: str, support: float) -> list:
    """Return up to ``1 / support`` values, including all whose frequency exceeds ``support``."""
    return df.select(column).dropna().freqItems([column], support).first()[0]


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id_col: str,
    how: str,
    hot_keys: DataFrame | None = None,
    allow_broadcast: bool = True,
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a lookup table with unique keys.

    If the lookup table is too large to broadcast, one scan of the key column detects the hot keys.
    Rows with a hot or null key are salted across all tasks by a hash of ``row_id_col``, and only
    the lookup rows for those keys are replicated for each salt.

    Pass precomputed ``hot_keys`` (keys with more than ``HOT_KEY_FRACTION`` of the rows) to skip
    that scan. If ``allow_broadcast`` is false, both sides are always shuffled.
    """
    if not allow_broadcast:
        lookup_df = lookup_df.hint("merge")
    elif fits_broadcast(lookup_df):
        return df.join(lookup_df, key, how)
    return _salted_join(df, lookup_df, key, row_id_col, how, hot_keys)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id_col: str,
    how: str,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    keys = df if hot_keys is None else hot_keys
    hot_hashes = find_frequent_values(
        keys.select(F.xxhash64(key).alias("hash")), "hash", HOT_KEY_FRACTION
    )
    is_hot = F.expr(
        f"xxhash64({key}) IN ({', '.join(f'{n}L' for n in [0, *hot_hashes])})"
    )
    is_hot |= F.col(key).isNull()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(is_hot, max(num_partitions, MIN_SALTS)).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(row_id_col), num_salts))
    # Regenerate the key with each salt. If it were passed through from a table already partitioned
    # by that key, Spark could reuse the partitioning and ignore the salt.
    salted_keys = F.transform(
        F.sequence(F.lit(0), num_salts - 1),
        lambda salt: F.struct(key, salt.alias("_salt")),
    )
    replicated = lookup_df.select(
        *(name for name in lookup_df.columns if name != key), F.inline(salted_keys)
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _directory_ids(directory: DataFrame) -> DataFrame:
    return directory.selectExpr("unitid", "true AS listed")


def is_small_directory(directory: DataFrame) -> bool:
    """Return whether ``flag_in_directory`` broadcasts the directory ids and scans its input once."""
    return is_broadcastable(_directory_ids(directory), MAX_BROADCAST_IDS)


def _join_directory_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on ``unitid``. If only ``df`` is small, prefilter ``ids`` to avoid shuffling them."""
    if is_broadcastable(ids, MAX_BROADCAST_IDS):
        return df.join(ids, "unitid", how)
    if is_broadcastable(df, MAX_BROADCAST_IDS):
        return df.join(
            ids.join(df.select("unitid"), "unitid", "left_semi"), "unitid", how
        )
    return _salted_join(df, without_broadcast(ids), "unitid", "load_seq", how)


def filter_in_directory(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the feed rows whose institution is in the directory.

    Uses an inner join on unique ids, because Spark would push a semi join below the type casts and
    shuffle all the raw strings.
    """
    return _join_directory_ids(df, directory.select("unitid"), "inner")


def filter_not_in_directory(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the feed rows with a non-null ``unitid`` that is missing from the directory."""
    non_null_df = df.filter("unitid IS NOT NULL")
    return _join_directory_ids(non_null_df, directory.select("unitid"), "left_anti")


def flag_in_directory(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``listed``, indicating whether each feed row's institution is in the directory."""
    return _join_directory_ids(df, _directory_ids(directory), "left").fillna(
        False, "listed"
    )


def with_fact_columns(df: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left join the fact tables on institution and year, leaving nulls where there is no match.

    Each id has few years, so the year predicate is written to stay out of the equi-join key. This
    avoids reshuffling rows already partitioned by id through bucketing or a directory join.
    """

    def join_fact_table(joined: DataFrame, table: DataFrame) -> DataFrame:
        renamed = table.withColumnsRenamed({"unitid": "_unitid", "year": "_year"})
        join_condition = F.expr("unitid = _unitid AND int(year) - _year = 0")
        return joined.join(renamed, join_condition, "left").drop("_unitid", "_year")

    return reduce(join_fact_table, tables, df)


def join_facts(*tables: DataFrame) -> DataFrame:
    """Combine the fact tables into one wide row per institution and year found in any of them.

    A chain of full outer joins would reshuffle the growing result for every table. Left joins
    from the set of all keys shuffle each table once.
    """
    keys = union_all(table.select(*FACT_KEY) for table in tables).distinct()
    return reduce(
        lambda joined, table: joined.join(table, FACT_KEY, "left"), tables, keys
    )
