"""Mix data sources to target weights, in curriculum order.

A source's weight sets how many words it contributes, and its schedule sets when. Integrating the
schedule yields the source's cumulative demand over the run. A document is scheduled when that
demand reaches its offset within the source, and its position is the total demand at that time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.common.rows import deduplicate_by_id
from quadrangle.llm.common.text import WORD_PATTERN
from quadrangle.operators.joins import skew_aware_join
from quadrangle.operators.ranking import with_exclusive_prefix_sum
from quadrangle.sources.scratch import Scratch

# A source's prefix sum is computed over 8,192 blocks of its shuffled order.
SHUFFLE_BLOCK_WIDTHS = (2**51,)
SOURCE_BLOCK_WIDTHS = (2**20,)


@dataclass(frozen=True)
class SourceShare:
    """A source's ``weight`` in the overall mix, and its sampling schedule over the run.

    ``schedule`` gives relative rates at evenly spaced points from start to end, linearly
    interpolated: ``(1, 3)`` triples the rate, ``(0, 0, 1)`` samples only in the second half.
    """

    weight: float
    schedule: Sequence[float] = (1, 1)

    def __post_init__(self):
        if (
            len(self.schedule) < 2
            or min(self.weight, *self.schedule) < 0
            or not any(self.schedule)
        ):
            raise ValueError(
                "a share needs two or more rates, not all zero, and nothing negative"
            )


SourceShares = Mapping[str | None, SourceShare] | Sequence[SourceShare]


def _with_shares(
    sources: DataFrame, shares: SourceShares, scratch: Scratch
) -> tuple[DataFrame, list]:
    """Add each source's ``weight`` and ``schedule`` index. Also return the distinct schedules."""
    is_mapping = isinstance(shares, Mapping)
    share_list = list(shares.values() if is_mapping else shares)
    schedule_to_id = {}
    schedule_ids = [
        schedule_to_id.setdefault(tuple(share.schedule), len(schedule_to_id))
        for share in share_list
    ]
    columns = {
        "name": pa.array(shares, pa.string()) if is_mapping else range(len(share_list)),
        "weight": pa.array([share.weight for share in share_list], pa.float64()),
        "schedule": pa.array(schedule_ids, pa.int32()),
    }
    if not is_mapping:
        sorted_sources = sources.orderBy(F.asc_nulls_last("source"))
        indexed = sorted_sources.selectExpr(
            "*", "monotonically_increasing_id() AS order", "1L AS one"
        )
        sources = with_exclusive_prefix_sum(
            scratch.store(indexed), [], "order", "one", SOURCE_BLOCK_WIDTHS
        )
    join_key = "source" if is_mapping else f"before % {len(share_list)}"
    share_lookup = sources.sparkSession.createDataFrame(pa.table(columns))
    weighted = sources.join(
        share_lookup, F.expr(f"name <=> {join_key}"), "left"
    ).fillna(0)
    return weighted.select("source", "source_size", "weight", "schedule"), list(
        schedule_to_id
    )


def words_per_weight(sources: DataFrame, budget: float, max_repeats: int) -> float:
    """Return the words allocated per unit of weight, redistributing capped sources' excess."""
    allocation = 0.0
    cap = max_repeats * F.col("source_size")
    while True:
        is_capped = F.col("weight") * allocation > cap
        remaining_words = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        allocation_df = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        )
        if (
            next_allocation := allocation_df.first()[0]
        ) is None or next_allocation <= allocation:
            return allocation
        allocation = next_allocation


def _demand_curves(schedules: list[tuple]) -> np.ndarray:
    """Integrate each schedule into ``(base, slope, quadratic)`` coefficients per run segment.

    At fraction ``x`` of a segment, the cumulative fraction of the target is
    ``base + slope * x + quadratic * x**2``.
    """
    schedule_knots = [np.linspace(0, 1, len(schedule)) for schedule in schedules]
    knots = np.unique(np.concatenate(schedule_knots).round(12))
    rates = np.array(
        [np.interp(knots, *points) for points in zip(schedule_knots, schedules)]
    )
    slope = rates[:, :-1] * np.diff(knots)
    quadratic = np.diff(rates) * np.diff(knots) / 2
    cumulative = np.cumsum(slope + quadratic, axis=1)
    return (
        np.stack([cumulative - (slope + quadratic), slope, quadratic], axis=2)
        / cumulative[:, -1:, None]
    )


def _schedule_position(
    progress: Column, curves: np.ndarray, total_curve: np.ndarray
) -> Column:
    """Return the total demand of all sources when one source's demand reaches ``progress``."""
    coefficients = [
        F.lit(curves[:, :, term].tolist())[F.col("schedule")] for term in range(3)
    ]
    segment = F.size(F.filter(coefficients[0], lambda base: base < progress)) - 1
    base, slope, quadratic = (terms[segment] for terms in coefficients)
    sqrt_discriminant = F.sqrt(
        F.greatest(slope * slope + 4 * quadratic * (progress - base), F.lit(0.0))
    )
    x = 2 * (progress - base) / (slope + sqrt_discriminant)
    base, slope, quadratic = (
        F.lit(total_curve[:, term].tolist())[segment] for term in range(3)
    )
    return base + slope * x + quadratic * x * x


def plan_mix(
    docs: DataFrame,
    shares: SourceShares,
    budget: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is trained on, without shuffling the text column.

    ``shares`` is either a mapping from source to share, where omitted sources contribute nothing,
    or a list assigned round-robin to the sources in code point order, nulls last. The mix has
    ``budget`` times the corpus word count, with each source capped at ``max_repeats`` epochs.
    Whole documents are sampled epoch by epoch in a shuffled order determined by ``seed``, so a
    source misses its target by at most half a document.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the
    words ``taken``, and ``positions``: the word offset of each occurrence's midpoint in the mix.

    A null source forms its own group. Text that is null or has no words has size 0 and is never
    sampled. Rows with a null id are dropped, the rest are deduplicated by id, and other columns are
    ignored.
    """
    if not shares or max_repeats < 1:
        raise ValueError(
            "a mix needs at least one share, and max_repeats of at least 1"
        )
    scratch = Scratch(docs.sparkSession, "mix")
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    columns = (
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        word_count.alias("size"),
    )
    doc_sizes = scratch.store(deduplicate_by_id(docs).select(*columns))

    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, schedules = _with_shares(source_sizes, shares, scratch)
    sources = scratch.store(sources)
    uncapped_target = F.col("weight") * words_per_weight(sources, budget, max_repeats)
    sources = sources.withColumn(
        "target", F.least(uncapped_target, max_repeats * F.col("source_size"))
    )
    curves = _demand_curves(schedules)
    targets = np.zeros(len(schedules))
    for schedule_id, target in (
        sources.groupBy("schedule").agg(F.sum(F.round("target"))).collect()
    ):
        targets[schedule_id] = target
    total_curve = np.tensordot(targets, curves, 1)

    shuffled = doc_sizes.withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
    doc_offsets = with_exclusive_prefix_sum(
        shuffled, ["source"], "order", "size", SHUFFLE_BLOCK_WIDTHS
    )
    doc_offsets, sources = (
        df.withColumn("key", F.struct("source")) for df in (doc_offsets, sources)
    )
    midpoints = F.expr(f"""filter(
            transform(sequence(0, {max_repeats} - 1), n -> n * source_size + before + size / 2),
            middle -> size > 0 AND middle <= target)""")
    positions = F.transform(
        midpoints,
        lambda midpoint: _schedule_position(
            midpoint / F.col("target"), curves, total_curve
        ),
    )
    return (
        skew_aware_join(doc_offsets, sources.drop("source"), "key", "doc_id", "inner")
        .withColumns(
            {"taken": F.col("size") * F.size(midpoints), "positions": positions}
        )
        .select(
            "doc_id", "source", "size", "source_size", "target", "taken", "positions"
        )
    )


def mix_sources(docs: DataFrame, shares: SourceShares, **options) -> DataFrame:
    """Return the training sequence: one ``docs`` row per occurrence, range-sorted by ``position``.

    See ``plan_mix`` for the arguments and edge cases. Ties are broken by ``doc_id``.
    """
    id_col, positions_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("id", "positions")
    )
    plan = plan_mix(docs, shares, **options).select("doc_id", "positions")
    plan = plan.toDF(id_col, positions_col)
    joined = (
        deduplicate_by_id(docs)
        .drop("position")
        .join(plan, F.col("doc_id") == F.col(id_col))
    )
    occurrences = joined.withColumn("position", F.explode(positions_col)).drop(
        id_col, positions_col
    )
    return occurrences.orderBy("position", "doc_id")
