"""Filter, sort and reshape report output."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_by_year(rows: DataFrame, year: int | None) -> DataFrame:
    """Return the rows for ``year``, or all rows if it is ``None``."""
    return rows if year is None else rows.filter(F.col("year") == year)


def is_selected(column: str, selection: str | Collection | None) -> Column:
    """Build a predicate that checks whether a column's value is in ``selection``.

    ``None`` matches everything, a string matches that value, and a collection matches its members.
    An empty collection matches nothing, and ``None`` in a collection matches nulls.
    """
    if selection is None:
        return F.lit(True)
    values = [selection] if isinstance(selection, str) else list(selection)
    predicate = F.col(column).isin([value for value in values if value is not None])
    return predicate | F.col(column).isNull() if None in values else predicate


def filter_selection(
    rows: DataFrame, **selections: str | Collection | None
) -> DataFrame:
    """Return the rows that match the selection for every given column."""
    for column, selection in selections.items():
        rows = rows.filter(is_selected(column, selection))
    return rows


def sort_report(rows: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending with nulls last, instead of Spark's default of nulls first."""
    return rows.orderBy(*map(F.asc_nulls_last, columns))


def to_long(
    rows: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str],
    variable_col: str = "metric",
) -> DataFrame:
    """Unpivot ``measures`` into ``variable_col`` and ``value`` columns, keeping null values."""
    cast_df = rows.selectExpr(
        *id_cols, *(f"CAST({m} AS double) AS {m}" for m in measures)
    )
    return cast_df.unpivot(
        cast_df.columns[: len(id_cols)], list(measures), variable_col, "value"
    )


def value_range(series: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's non-null value count, ``has_values`` flag, minimum and maximum."""
    return series.groupBy(*group_cols).agg(
        F.count("value").alias("points"),
        (F.count("value") > 0).alias("has_values"),
        F.min("value").alias("y_min"),
        F.max("value").alias("y_max"),
    )
