"""Shared load steps: validate, drop ids missing from the directory, quarantine and upsert.

Validation and the directory lookup run once, and the result is materialized. The tables and the
rejects are then written from it concurrently, each reading only the columns it needs. Validation
runs before deduplication, so a later invalid row never replaces an earlier valid one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from quadrangle.operators.joins import flag_in_directory, is_small_directory
from quadrangle.operators.merge import ORDER_COLUMNS, keep_latest_per_key, upsert
from quadrangle.operators.validation import (
    is_valid,
    validate_rows,
    get_rejected_rows,
    violations,
)
from quadrangle.schema import DIRECTORY, FeedSpec, TableSpec
from quadrangle.session import run_concurrently
from quadrangle.sources.csv_files import RejectedFile
from quadrangle.sources.rejects import rejects_table, write_rejects
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.table import Step
from quadrangle.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ORIGIN_COLUMNS = ("load_seq", "file_name", "row_no", "defect")


@dataclass(frozen=True)
class LoadSummary:
    """Load statistics. Each row read counts as kept, dropped (id not in directory) or overlong.

    ``rejected`` and ``years`` (the years with a valid row) are keyed by table name. ``refused``
    holds only the first rejected files; the warehouse's ``refused_files`` table has the full list.
    """

    rows_read: int
    rows_kept: int
    rows_dropped: int
    rows_overlong: int
    rejected: dict[str, int]
    years: dict[str, list[int]]
    refused: Sequence[RejectedFile] = ()

    def rows_accepted(self, spec: TableSpec) -> int:
        """Return a table's accepted row count. Overlong rows are included in ``rejected``."""
        return self.rows_read - self.rows_dropped - self.rejected[spec.name]


class Load:
    """A validated batch ready to be written to a warehouse. Created by ``prepare_load``.

    Each stored row records the load order position of the delivery that wrote it. By default,
    incoming rows always overwrite existing ones. With ``in_sequence``, only rows with a later
    position do, so rows can arrive out of order and a small load rewrites no existing rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feed: FeedSpec,
        validated_df: DataFrame,
        in_sequence: bool,
    ):
        self.warehouse = warehouse
        self.feed = feed
        self.judged = validated_df
        self._in_sequence = in_sequence
        self._from_files = "row_no" in validated_df.columns
        self.summary, last_seq = self._summarize()
        if self._from_files:
            position = warehouse.load_order(feed).place_files()
            self._place = (
                f"{position.after_seq}L AS after_seq",
                f"{position.load_no}L AS load_no",
            )
        else:
            warehouse.load_order(feed).note_staged(last_seq)
            self._place = "bigint(NULL) AS after_seq", "bigint(NULL) AS load_no"

    def accepted(self, spec: TableSpec) -> DataFrame:
        """Return a table's columns and ``load_seq`` for rows that pass validation and lookup."""
        return (
            self.judged.filter("kept")
            .filter(is_valid(spec))
            .selectExpr(*spec.names, "load_seq")
        )

    def winners(self, spec: TableSpec) -> DataFrame:
        """Return the latest accepted row for each key."""
        return keep_latest_per_key(self.accepted(spec), spec.key)

    def write_table(self, spec: TableSpec, step: Step | None = None) -> None:
        """Upsert into one table, rewriting at most the year partitions with accepted rows."""
        table = self.warehouse.table(spec)
        years = self.summary.years[spec.name]
        if table.has_done(step):
            return
        if not years:
            table.record(step)
            return
        incoming_df = self.accepted(spec).selectExpr("*", *self._place)
        if self._in_sequence:
            table.merge(incoming_df, step)
            return
        existing_df = table.read(**ORDER_COLUMNS)
        if spec.by_year:
            existing_df = existing_df.filter(existing_df.year.isin(years))
        merged_df = upsert(
            existing_df,
            incoming_df,
            spec.key,
            incoming_count=self.summary.rows_accepted(spec),
        )
        if spec.by_year:
            table.overwrite_years(merged_df, years, step)
        else:
            table.overwrite(merged_df, step)

    def write_rejects(self, step: Step | None = None) -> None:
        table = rejects_table(self.warehouse)
        if table.has_done(step):
            return
        if table.exists() and not any(self.summary.rejected.values()):
            table.record(step)
            return
        position_cols = (
            ["row_no", "load_seq AS file_seq"] if self._from_files else ["load_seq"]
        )
        invalid_df = self.judged.filter("kept").filter(~is_valid(*self.feed.tables))
        rejects_df = get_rejected_rows(
            invalid_df, self.feed, "file_name", *position_cols, *self._place, "unitid"
        )
        write_rejects(self.warehouse, rejects_df, step)

    def commit(
        self, step: Step | None = None, also: Sequence[Callable[[], object]] = ()
    ) -> None:
        """Write all tables and the rejects, running the tasks in ``also`` concurrently.

        Each write is atomic and idempotent, so an interrupted load can simply be rerun. Writes
        that have already recorded ``step`` are skipped.
        """
        table_writes = [
            partial(self.write_table, spec, step) for spec in self.feed.tables
        ]
        run_concurrently(
            self.judged.sparkSession,
            [*table_writes, partial(self.write_rejects, step), *also],
        )
        log.info(
            "loaded %s rows into %s: %s",
            self.feed.name,
            self.warehouse.path,
            self.summary,
        )

    def _summarize(self) -> tuple[LoadSummary, int | None]:
        """Return the load summary and the maximum ``load_seq``."""
        agg_exprs = [
            "count(*) AS rows_read",
            "count_if(kept) AS kept",
            "max(load_seq) AS last_seq",
        ]
        agg_exprs.append(
            f"count({'defect' if self._from_files else 'NULL'}) AS overlong"
        )
        for spec in self.feed.tables:
            valid_expr = f"{violations(spec)} = ''"
            agg_exprs.append(
                f"count_if(kept AND NOT {valid_expr}) AS rejected_{spec.name}"
            )
            agg_exprs.append(
                f"collect_set(IF(kept AND {valid_expr}, year, NULL)) AS years_{spec.name}"
            )
        row = self.judged.selectExpr(*agg_exprs).first()
        summary = LoadSummary(
            rows_read=row.rows_read,
            rows_kept=row.kept - row.overlong,
            rows_dropped=row.rows_read - row.kept,
            rows_overlong=row.overlong,
            rejected={
                spec.name: row[f"rejected_{spec.name}"] for spec in self.feed.tables
            },
            years={
                spec.name: sorted(row[f"years_{spec.name}"])
                for spec in self.feed.tables
            },
        )
        return summary, row.last_seq


def validate_and_look_up(
    rows: DataFrame, feed: FeedSpec, warehouse: Warehouse, scratch: Scratch
) -> DataFrame:
    """Validate and materialize rows, setting ``kept`` to false where the directory lookup fails.

    A malformed record's fields may have shifted, so it is kept and rejected regardless of its id.
    """
    origin_cols = [name for name in ORIGIN_COLUMNS if name in rows.columns]
    validated_df = validate_rows(
        rows.selectExpr(*origin_cols, "unitid", "year", *feed.cells), feed
    )
    if not feed.needs_listing:
        return scratch.store(validated_df.selectExpr("*", "true AS kept"))
    directory_df = warehouse.read(DIRECTORY)
    # A lookup in a large directory scans the rows twice, so materialize them to avoid reparsing.
    if not is_small_directory(directory_df):
        validated_df = scratch.store(validated_df)
    keep_expr = "listed OR defect IS NOT NULL" if "defect" in origin_cols else "listed"
    flagged_df = flag_in_directory(validated_df, directory_df)
    return scratch.store(
        flagged_df.selectExpr(*validated_df.columns, f"{keep_expr} AS kept")
    )


@contextmanager
def prepare_load(
    warehouse: Warehouse, feed: FeedSpec, rows: DataFrame, in_sequence: bool = False
) -> Iterator[Load]:
    """Validate ``rows`` for the tables of ``feed``. No table changes until the load commits."""
    warehouse.require(*feed.tables)
    with Scratch(rows.sparkSession, "load") as scratch:
        yield Load(
            warehouse,
            feed,
            validate_and_look_up(rows, feed, warehouse, scratch),
            in_sequence,
        )


def load_rows(
    warehouse: Warehouse,
    feed: FeedSpec,
    rows: DataFrame,
    in_sequence: bool = False,
    step: Step | None = None,
) -> LoadSummary:
    """Load a feed's raw text rows into a warehouse."""
    with prepare_load(warehouse, feed, rows, in_sequence) as load:
        load.commit(step)
        return load.summary
