"""The rejects table: rows rejected from warehouse tables, with their violations and input values.

There is one entry per ``reject_id``, no matter how often the row is rejected. ``is_open`` is set to
false once a replay recovers the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.sources.table import MergeSpec, Step, Table
from quadrangle.sources.warehouse import Warehouse

# Internal columns: the load position of a file-sourced row, and the revision that wrote the entry.
HIDDEN_COLUMNS = dict.fromkeys(
    ["file_seq", "after_seq", "load_no", "revision"], "bigint"
)


def _merge_reject_revisions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep each reject's latest revision, earliest ``rejected_at`` and last non-null ``row_no``."""
    agg_exprs = {
        name: f"max_by({name}, revision)"
        for name in stored.columns
        if name != "reject_id"
    }
    agg_exprs["rejected_at"] = "min(rejected_at)"
    agg_exprs["row_no"] = "max_by(row_no, IF(row_no IS NULL, NULL, revision))"
    grouped = stored.unionByName(changes).groupBy("reject_id")
    return grouped.agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))


def rejects_table(warehouse: Warehouse) -> Table:
    return warehouse.side_table(
        "rejects", merge=MergeSpec(_merge_reject_revisions, HIDDEN_COLUMNS)
    )


def upsert_rejects(
    warehouse: Warehouse, entries: DataFrame, step: Step | None = None
) -> None:
    """Upsert entries by ``reject_id`` without reading the existing entries."""
    table = rejects_table(warehouse)
    revision = version.number if (version := table.version()) else 0
    table.merge(entries.withColumn("revision", F.lit(revision).cast("bigint")), step)


def write_rejects(
    warehouse: Warehouse, rejects: DataFrame, step: Step | None = None
) -> None:
    """Write the output of ``get_rejected_rows`` as open rejects with the current timestamp.

    Staged rows are located by ``load_seq`` and file rows by ``row_no``; position columns missing
    from ``rejects`` are stored as null. ``reject_id`` also hashes the row content, so a file
    redelivered under the same name with a new error adds a new entry.
    """

    def columns_or_null(*names: str) -> list[str]:
        return [
            name if name in rejects.columns else f"bigint(NULL) AS {name}"
            for name in names
        ]

    position_column = "load_seq" if "load_seq" in rejects.columns else "row_no"
    key_expr = (
        f"struct(table_name, file_name, {position_column}, unitid, violations, cells)"
    )
    entries = rejects.selectExpr(
        f"sha2(to_json({key_expr}), 256) AS reject_id",
        "current_timestamp() AS rejected_at",
        *("table_name", "file_name", *columns_or_null("load_seq", "row_no")),
        *("unitid", "violations", "cells", "true AS is_open"),
        *columns_or_null(*HIDDEN_COLUMNS),
    )
    upsert_rejects(warehouse, entries, step)
