"""Split the pairwise comparisons within arbitrarily large cells into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.common.tasks import ship_package
from quadrangle.operators.joins import skew_aware_join
from quadrangle.sources.scratch import Scratch

TileComparator = Callable[[pa.Table, slice, slice], pa.Table]


def compare_in_tiles(
    df: DataFrame,
    compare: TileComparator,
    schema: str,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Compare each pair of rows in a ``cell`` exactly once, if at least one is ``resident``.

    ``df`` needs ``cell``, ``id`` and a ``resident`` flag, which is false for rows replicated from
    other cells. Resident and replicated rows are hashed into separate blocks of about
    ``block_rows`` rows. A tile pairs a resident block with one other block, so a skewed cell is
    spread over many tasks. ``compare`` receives a tile's rows and the slices of its two blocks,
    resident block first. The slices are equal when a block is compared with itself.
    """
    ship_package(df.sparkSession)
    block_counts = df.groupBy("cell").agg(
        F.ceil(F.count_if("resident") / block_rows).alias("resident_blocks"),
        F.ceil(F.count_if(~F.col("resident")) / block_rows).alias("visitor_blocks"),
    )
    skewed_cells = scratch.store(
        block_counts.filter("resident_blocks > 1 OR visitor_blocks > 1")
    )
    with_block_counts = skew_aware_join(df, skewed_cells, "cell", "id", "left").fillna(
        1, block_counts.columns[1:]
    )
    block_expr = """if(resident, pmod(xxhash64(id), resident_blocks),
        resident_blocks + pmod(xxhash64(id), visitor_blocks))"""
    partners_expr = "sequence(0, resident_blocks + if(resident, visitor_blocks, 0) - 1)"
    tiled = (
        with_block_counts.filter("resident_blocks > 0")
        .selectExpr(
            *df.columns,
            f"{block_expr} AS block",
            f"explode({partners_expr}) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        low, high = tile["low"][0], tile["high"][0]
        left = slice(0, pc.sum(pc.equal(tile["block"], low)).as_py())
        right = left if low == high else slice(left.stop, len(tile))
        return compare(
            tile.sort_by([("block", "ascending"), ("id", "ascending")]), left, right
        )

    return (
        tiled.drop("partner")
        .groupBy("cell", "low", "high")
        .applyInArrow(compare_tile, schema)
    )
