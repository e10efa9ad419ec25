"""Cast a feed's string columns and validate them against the rules of their target tables.

All work is done in two projections, and an invalid row never fails a job.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.cells import cast_cell, is_cast_failure
from quadrangle.operators.sizing import spread
from quadrangle.schema import YEAR, ColumnSpec, FeedSpec, TableSpec

# Evaluates to a comma. The lambda excludes the rules from whole-stage code generation, which would
# compile them into one method that is too large for the JVM to optimize and runs a third slower.
_COMMA = "get(transform(array(','), same -> same), 0)"


def rule_violation_conditions(
    column: ColumnSpec, value: str, text: str | None = None
) -> dict[str, str]:
    """Map each declared rule of a column to the SQL condition that detects a violation.

    Rules apply to the typed ``value``, except that length is checked on the raw ``text`` if given.
    """
    conditions = {}
    if column.required:
        conditions["required"] = f"{value} IS NULL"
    if column.max_length:
        conditions["length"] = f"length(rtrim({text or value})) > {column.max_length}"
    if column.bounds:
        low, high = column.bounds
        conditions["range"] = f"{value} < {low} OR {value} > {high}"
    if column.allowed:
        conditions["allowed"] = (
            f"{value} NOT IN ({', '.join(map(str, column.allowed))})"
        )
    return conditions


def _incoming_columns(table: TableSpec) -> list[ColumnSpec]:
    """Return the column specs for incoming rows, which unlike stored rows must have a year."""
    return [YEAR if column.name == YEAR.name else column for column in table.columns]


def _raw_column_name(name: str) -> str:
    """Return the name of the column that holds the raw string once ``name`` has been cast.

    The raw column is renamed before validation, rather than the typed column afterwards: Spark's
    constraint propagation doubles its work for each column of an expression that is renamed later.
    """
    return f"_{name}"


def _cast_columns(
    df: DataFrame, string_columns: list[ColumnSpec], feed: FeedSpec
) -> DataFrame:
    """Cast string columns to their types. Columns with the same cast share one ``transform``."""
    names_by_cast = defaultdict(list)
    for column in string_columns:
        names_by_cast[cast_cell("cell", column, feed.missing_markers)].append(
            column.name
        )
    transforms, typed_exprs = [], {}
    for i, (cast_expr, names) in enumerate(names_by_cast.items()):
        transforms.append(
            f"transform(array({', '.join(names)}), cell -> {cast_expr}) AS _values{i}"
        )
        typed_exprs |= {
            name: f"_values{i}[{j}] AS {name}" for j, name in enumerate(names)
        }
    return df.selectExpr("*", *transforms).selectExpr(
        *(typed_exprs.get(name, name) for name in df.columns),
        *(f"{name} AS {_raw_column_name(name)}" for name in typed_exprs),
    )


def _violation_sql(column: ColumnSpec, is_string: bool, feed: FeedSpec) -> str | None:
    """Build SQL that reports the first violation as ``'column:rule'``; None if no rules apply."""
    name = column.name
    raw_name = _raw_column_name(column.name)
    conditions = rule_violation_conditions(
        column, name, f"IF({name} IS NULL, NULL, {raw_name})"
    )
    if is_string and column.data_type != "string":
        conditions = {
            "type": is_cast_failure(raw_name, name, column, feed.missing_markers),
            **conditions,
        }
    cases = " ".join(
        f"WHEN {condition} THEN '{name}:{rule}'"
        for rule, condition in conditions.items()
    )
    return f"CASE {cases} END" if cases else None


def validate_rows(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Cast the feed columns of ``df`` and validate them separately for each target table.

    Cast columns keep their names, and other columns pass through. Each table adds two columns:

    * ``<subject>_violations`` lists the violated rules as sorted, comma-separated ``column:rule``
      pairs. It is empty for a valid row.
    * ``<subject>_cells`` holds the table's raw values as JSON, for invalid rows only.

    Rows read from files may have a ``defect``, which alone makes them invalid.
    """
    dtypes = dict(df.dtypes)
    from_files = "defect" in dtypes
    df = df if from_files else spread(df, "load_seq")
    columns = dict.fromkeys(
        c for table in feed.tables for c in _incoming_columns(table)
    )
    string_columns = [column for column in columns if dtypes[column.name] == "string"]

    validation_exprs = []
    for table in feed.tables:
        table_columns = sorted(
            _incoming_columns(table), key=lambda column: f"{column.name}:"
        )
        checks = filter(
            None,
            (
                _violation_sql(column, column in string_columns, feed)
                for column in table_columns
            ),
        )
        violations_expr = f"concat_ws({_COMMA}, {', '.join(checks)})"
        if from_files:
            violations_expr = f"coalesce(defect, {violations_expr})"
        raw_fields = ", ".join(
            f"'{c.name}', {_raw_column_name(c.name)}"
            for c in table_columns
            if c in string_columns
        )
        cells_expr = (
            f"IF({violations_expr} = '', NULL, to_json(named_struct({raw_fields})))"
        )
        validation_exprs += [
            f"{violations_expr} AS {violations(table)}",
            f"{cells_expr} AS {table.subject}_cells",
        ]
    return _cast_columns(df, string_columns, feed).selectExpr(
        *dtypes, *validation_exprs
    )


def violations(table: TableSpec) -> str:
    """Return the name of the violations column that ``validate_rows`` adds for ``table``."""
    return f"{table.subject}_violations"


def is_valid(*tables: TableSpec) -> Column:
    """Return a predicate that matches validated rows with no violations for any of ``tables``."""
    return F.expr(" AND ".join(f"{violations(table)} = ''" for table in tables))


def get_valid_rows(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return the rows that are valid for every table of the feed, cast to their declared types."""
    # A plain filter would be pushed down below the casts, parsing each value once per use.
    valid_flag = F.explode(F.array(is_valid(*feed.tables)))
    return (
        validate_rows(df, feed)
        .withColumn("_valid", valid_flag)
        .filter("_valid")
        .selectExpr(*df.columns)
    )


def get_rejected_rows(
    validated_df: DataFrame, feed: FeedSpec, *columns: str
) -> DataFrame:
    """Return one row for each validated row and each table that rejects it.

    The result has ``columns`` followed by ``table_name``, ``violations`` and the raw ``cells``.
    """
    stack_args = ", ".join(
        f"'{t.name}', {violations(t)}, {t.subject}_cells" for t in feed.tables
    )
    stack_expr = (
        f"stack({len(feed.tables)}, {stack_args}) AS (table_name, violations, cells)"
    )
    return validated_df.selectExpr(*columns, stack_expr).filter("violations != ''")
