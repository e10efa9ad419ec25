"""Recover scorecard rows rejected only because of suppression markers in numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.cells import normalize_nulls
from quadrangle.operators.joins import flag_in_directory, with_fact_columns
from quadrangle.operators.merge import (
    ORDER_COLUMNS,
    keep_latest_per_key,
    load_order_key,
)
from quadrangle.operators.reshape import union_all
from quadrangle.operators.validation import validate_rows, violations
from quadrangle.plans.loads.core import load_rows
from quadrangle.schema import (
    DIRECTORY,
    FACT_KEY,
    FACT_TABLES,
    SCORECARD_FEED,
    TableSpec,
)
from quadrangle.session import run_concurrently
from quadrangle.sources.csv_files import OVERLONG
from quadrangle.sources.rejects import HIDDEN_COLUMNS, rejects_table, upsert_rejects
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.staged import read_staged, with_file_year
from quadrangle.sources.warehouse import Warehouse, target_warehouse

SUPPRESSION_MARKERS = ("Suppressed", "withheld")


def _revalidate_rejects(warehouse: Warehouse, markers: Sequence[str]) -> DataFrame:
    """Revalidate open fact table rejects, returning typed rows with the reject record in ``entry``.

    ``reasons`` is empty if the row is now valid for the table that rejected it.
    """
    rejects_df = rejects_table(warehouse).read(**HIDDEN_COLUMNS)
    rejects_df = rejects_df.filter("is_open").filter(
        F.col("table_name") != DIRECTORY.name
    )
    column_exprs = {
        column.name: (
            normalize_nulls(f"delivered['{column.name}']", ["", *markers])
            if column.data_type != "string"
            else f"delivered['{column.name}']"
        )
        for spec in FACT_TABLES
        for column in spec.columns
        if column.name in spec.cells
    }
    parsed_df = rejects_df.selectExpr(
        *("struct(*) AS entry", "file_name", "unitid", "after_seq", "load_no"),
        "coalesce(load_seq, file_seq) AS load_seq",
        f"IF(violations = '{OVERLONG}', violations, NULL) AS defect",
        "from_json(cells, 'map<string, string>') AS delivered",
    ).selectExpr("*", *(f"{expr} AS {name}" for name, expr in column_exprs.items()))
    # Rows from files that were validated but never loaded have no load order position.
    loaded_df = with_file_year(
        parsed_df.filter("load_seq IS NOT NULL").drop("delivered"), SCORECARD_FEED
    )
    validated_df = flag_in_directory(
        validate_rows(loaded_df, SCORECARD_FEED), warehouse.read(DIRECTORY)
    )
    violations_expr = " ".join(
        f"WHEN '{spec.name}' THEN {violations(spec)}" for spec in FACT_TABLES
    )
    violations_expr = f"CASE entry.table_name {violations_expr} END"
    reasons_expr = (
        f"IF(listed OR defect IS NOT NULL, {violations_expr}, 'unitid:unlisted')"
    )
    return validated_df.selectExpr(
        "entry", *FACT_KEY, *column_exprs, *ORDER_COLUMNS, f"{reasons_expr} AS reasons"
    )


def _merge_recovered_rows(
    warehouse: Warehouse, judged: DataFrame, spec: TableSpec
) -> DataFrame:
    """Merge recovered rows into a table and return the outcome of each row that was applied."""
    table = warehouse.table(spec)
    valid_df = judged.filter(f"entry.table_name = '{spec.name}' AND reasons = ''")
    ranked_df = valid_df.select(
        "entry.reject_id", *FACT_KEY, load_order_key(valid_df).alias("rank")
    )
    before_df = table.read().selectExpr(*FACT_KEY, "true AS existed")
    if not valid_df.isEmpty():
        table.merge(valid_df)
    after_df = table.read(**ORDER_COLUMNS)
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in spec.cells)
    after_df = after_df.select(
        *FACT_KEY,
        load_order_key(after_df).alias("won"),
        F.expr(f"{non_null_count} AS filled"),
    )
    applied_df = with_fact_columns(
        keep_latest_per_key(ranked_df, FACT_KEY, "rank"), before_df, after_df
    ).filter("rank = won")
    outcome_expr = "IF(existed, 'replaced', 'inserted') AS outcome"
    return applied_df.selectExpr("reject_id", outcome_expr, "filled AS values_written")


def replay_open_rejects(
    warehouse: Warehouse, markers: Sequence[str] = SUPPRESSION_MARKERS
) -> DataFrame:
    """Revalidate open scorecard rejects, treating ``markers`` as null in numeric columns.

    A row that is now valid is merged at its original load order position, so it never overwrites a
    newer row, and its reject is closed. Other rejects stay open with their remaining violations,
    including those whose institution has since been deleted. Returns each reject's ``outcome``
    (``still_invalid``, ``superseded``, ``inserted`` or ``replaced``) and the number of non-null
    values in each written row.
    """
    warehouse.require(*FACT_TABLES)
    validated_df = Scratch(warehouse.spark, "replay").store(
        _revalidate_rejects(warehouse, markers)
    )
    merge_tasks = [
        partial(_merge_recovered_rows, warehouse, validated_df, spec)
        for spec in FACT_TABLES
    ]
    outcome_dfs = run_concurrently(warehouse.spark, merge_tasks)
    updated_violations = F.expr("IF(reasons = '', violations, reasons)")
    rejects_df = validated_df.select("entry.*", "year", "reasons")
    updated_df = rejects_df.withColumns(
        {"is_open": F.col("reasons") != "", "violations": updated_violations}
    )
    upsert_rejects(warehouse, updated_df)
    return updated_df.join(union_all(outcome_dfs), "reject_id", "left").selectExpr(
        *("table_name", "load_seq", "unitid", "year"),
        "IF(is_open, 'still_invalid', coalesce(outcome, 'superseded')) AS outcome",
        "values_written",
    )


def replay_rejects(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    markers: Sequence[str] = SUPPRESSION_MARKERS,
) -> DataFrame:
    """Load the staged scorecard rows, then recover those rejected only for suppression markers."""
    warehouse = target_warehouse(spark, data_dir, location)
    load_rows(warehouse, SCORECARD_FEED, read_staged(spark, SCORECARD_FEED, data_dir))
    return replay_open_rejects(warehouse, markers)
