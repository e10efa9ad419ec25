"""Backfill multiple years of staged rows in one merge and report the row outcomes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.merge import classify_upsert_actions
from quadrangle.operators.reshape import union_all
from quadrangle.operators.validation import violations
from quadrangle.plans.loads.core import Load, prepare_load
from quadrangle.schema import (
    COMPLETION,
    DIRECTORY,
    DIRECTORY_FEED,
    FACT_KEY,
    FACT_TABLES,
    SCORECARD_FEED,
    TableSpec,
)
from quadrangle.sources.staged import read_staged
from quadrangle.sources.warehouse import target_warehouse

ACTIONS = ("inserted", "updated", "unchanged")


def backfill_directory(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the staged directory rows and return the directory with each row's merge action.

    ``action`` is ``inserted``, ``updated``, ``unchanged`` or, without a valid staged row, ``kept``.
    The actions are also written to the ``directory_changes`` table.
    """
    warehouse = target_warehouse(spark, data_dir, location, DIRECTORY)
    changes = warehouse.side_table("directory_changes")
    staged = read_staged(spark, DIRECTORY_FEED, data_dir)
    with prepare_load(warehouse, DIRECTORY_FEED, staged) as load:
        load.commit(
            also=[partial(changes.overwrite, _get_merge_actions(load, DIRECTORY))]
        )
    return (
        warehouse.read(DIRECTORY)
        .join(changes.read(), "unitid", "left")
        .fillna("kept", "action")
    )


def _get_merge_actions(load: Load, spec: TableSpec) -> DataFrame:
    return classify_upsert_actions(
        load.winners(spec), load.warehouse.read(spec), spec.key, spec.cells
    )


def _count_row_outcomes(load: Load) -> DataFrame:
    """Count rows per table, year and outcome (``fate``), before the load is committed."""
    stack_args = ", ".join(
        f"'{spec.name}', {violations(spec)} = ''" for spec in load.feed.tables
    )
    validation_outcomes = load.judged.selectExpr(
        "year",
        "kept",
        f"stack({len(load.feed.tables)}, {stack_args}) AS (table_name, valid)",
    ).selectExpr(
        "table_name",
        "year",
        "CASE WHEN NOT kept THEN 'dropped' WHEN valid THEN 'accepted' ELSE 'rejected' END AS fate",
    )
    merge_outcomes = [
        _get_merge_actions(load, spec).selectExpr(
            f"'{spec.name}' AS table_name", "year", "action AS fate"
        )
        for spec in load.feed.tables
    ]
    return (
        union_all([validation_outcomes, *merge_outcomes])
        .groupBy("table_name", "year", "fate")
        .count()
    )


def backfill_scorecard(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the staged scorecard rows and return outcome counts per table and year.

    Each row is dropped (not in the directory), rejected (invalid), superseded (by a later valid
    row), inserted, updated or unchanged. ``rows_after`` is counted from the written table.
    """
    warehouse = target_warehouse(spark, data_dir, location)
    changes = warehouse.side_table("scorecard_changes")
    staged = read_staged(spark, SCORECARD_FEED, data_dir)
    with prepare_load(warehouse, SCORECARD_FEED, staged) as load:
        load.commit(also=[partial(changes.overwrite, _count_row_outcomes(load))])

    stored = union_all(
        warehouse.read(spec).selectExpr(f"'{spec.name}' AS table_name", "year")
        for spec in FACT_TABLES
    ).selectExpr("*", "'stored' AS fate", "1L AS count")
    totals = [
        F.expr(f"sum(IF(fate = '{outcome}', count, 0)) AS {outcome}")
        for outcome in ("dropped", "rejected", "accepted", *ACTIONS, "stored")
    ]
    return (
        union_all([changes.read(), stored])
        .groupBy("table_name", "year")
        .agg(*totals)
        .selectExpr(
            "table_name",
            "year",
            "dropped + rejected + accepted AS rows_read",
            "dropped",
            "rejected",
            "accepted - inserted - updated - unchanged AS superseded",
            *ACTIONS,
            "stored AS rows_after",
        )
        .filter("rows_read > 0")
    )


def apply_corrections(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    spec: TableSpec = COMPLETION,
) -> DataFrame:
    """Upsert staged rows into a fact table's existing years and return the updated table.

    Rows for new years are skipped. ``reloaded`` flags the rows written by a correction.
    """
    warehouse = target_warehouse(spark, data_dir, location, DIRECTORY, spec)
    feed = SCORECARD_FEED.only(spec)
    stored_years = warehouse.read(spec).agg(F.collect_set("year")).first()[0]
    corrections = read_staged(spark, feed, data_dir).filter(
        F.col("year").isin(stored_years)
    )
    audit_table = warehouse.side_table(f"{spec.subject}_corrections")
    with prepare_load(warehouse, feed, corrections) as load:
        keys = load.winners(spec).selectExpr(*FACT_KEY, "true AS reloaded")
        load.commit(also=[partial(audit_table.overwrite, keys)])
    return (
        warehouse.read(spec)
        .join(audit_table.read(), FACT_KEY, "left")
        .fillna(False, "reloaded")
    )
