"""Load a large feed in checkpointed instalments, so a failure repeats at most one instalment.

Instalment boundaries are persisted in the warehouse on the first run, and each table records its
last completed instalment in the same commit as the rows. No other state is needed to resume.
"""

from __future__ import annotations

import logging
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.plans.loads.core import prepare_load
from quadrangle.schema import ADMISSIONS, FINANCIAL, SCORECARD_FEED, FeedSpec, TableSpec
from quadrangle.sources.rejects import rejects_table
from quadrangle.sources.staged import read_staged
from quadrangle.sources.table import Step
from quadrangle.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StopPoint(NamedTuple):
    """A simulated failure in ``instalment`` (zero-based), after only ``table`` is written."""

    instalment: int
    table: TableSpec


def _get_instalment_boundaries(
    warehouse: Warehouse, rows: DataFrame, job: str, instalments: int
) -> list[int]:
    """Return the exclusive starting ``load_seq`` and each instalment's end, fixed once per job."""
    plan_path = warehouse.path / "instalments" / f"{job}.json"
    fractions = [index / instalments for index in range(1, instalments + 1)]
    min_seq, max_seq, quantiles = rows.agg(
        F.min("load_seq"),
        F.max("load_seq"),
        F.percentile_approx("load_seq", fractions, 1000),
    ).first()
    if min_seq is None:
        return []
    if not plan_path.exists():
        plan_path.write_json([min_seq - 1, *sorted({*quantiles[:-1], max_seq})])
    boundaries = plan_path.read_json()
    if (boundaries[0], boundaries[-1]) != (min_seq - 1, max_seq):
        raise ValueError(
            f"the load {job!r} was begun on other rows; give these a new name"
        )
    return boundaries


def load_in_instalments(
    warehouse: Warehouse,
    feed: FeedSpec,
    rows: DataFrame,
    job: str,
    instalments: int,
    stop_point: StopPoint | None = None,
) -> list[int]:
    """Load staged rows in roughly equal instalments and return the indices of those processed.

    ``job`` identifies this load and its input. Rerunning the same job skips completed writes.
    """
    tables = [*map(warehouse.table, feed.tables), rejects_table(warehouse)]
    processed = []
    for index, (after_seq, end_seq) in enumerate(
        pairwise(_get_instalment_boundaries(warehouse, rows, job, instalments))
    ):
        step = Step(job, index)
        if all(table.has_done(step) for table in tables):
            log.info("instalment %d of %s is already loaded", index, job)
            continue
        processed.append(index)
        instalment_df = rows.filter(F.col("load_seq").between(after_seq + 1, end_seq))
        if stop_point and stop_point.instalment == index:
            with prepare_load(
                warehouse, feed.only(stop_point.table), instalment_df
            ) as load:
                load.write_table(stop_point.table, step)
            break
        with prepare_load(warehouse, feed, instalment_df) as load:
            load.commit(step)
    return processed


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Run a recovery drill: interrupt a scorecard load between table writes, then resume it.

    The first run stops in its last instalment with only the financial table written. The second
    resumes from persisted state alone. Returns the resulting admissions table.
    """
    warehouse = Warehouse(spark, data_dir).clone()
    staged_df = read_staged(spark, SCORECARD_FEED, data_dir)
    for stop_point in (StopPoint(instalments - 1, FINANCIAL), None):
        load_in_instalments(
            warehouse, SCORECARD_FEED, staged_df, "drill", instalments, stop_point
        )
    return warehouse.read(ADMISSIONS)
