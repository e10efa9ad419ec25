"""Hold orphaned scorecard rows until their institution appears in the directory.

A normal load drops these rows, which would lose data when the directory row is late-arriving.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadrangle.operators.joins import join_dimension, filter_not_in_directory
from quadrangle.operators.reshape import union_all
from quadrangle.plans.loads.core import load_rows, prepare_load
from quadrangle.schema import (
    DIRECTORY,
    DIRECTORY_FEED,
    FACT_KEY,
    FACT_TABLES,
    FINANCIAL,
    SCORECARD_FEED,
)
from quadrangle.sources.staged import read_staged
from quadrangle.sources.table import Table
from quadrangle.sources.warehouse import Warehouse, target_warehouse


def holding_table(warehouse: Warehouse) -> Table:
    return warehouse.side_table("held_scorecard_rows")


def hold_unlisted(warehouse: Warehouse, staged_df: DataFrame) -> None:
    """Append staged scorecard rows with no directory match to the holding table."""
    warehouse.load_order(SCORECARD_FEED).note_staged(
        staged_df.selectExpr("max(load_seq)").first()[0]
    )
    orphans_df = filter_not_in_directory(staged_df, warehouse.read(DIRECTORY))
    holding_table(warehouse).append_new(orphans_df, ["load_seq"])


def release_listed(warehouse: Warehouse) -> DataFrame:
    """Load held rows that now have a directory match and return the keys written per table.

    A held row never overwrites a newer row loaded in the meantime. Rows are removed from the
    holding table only after they are loaded, so an interruption loses no data.
    """
    held_table = holding_table(warehouse)
    released_table = warehouse.side_table("released_keys")
    with prepare_load(
        warehouse, SCORECARD_FEED, held_table.read(), in_sequence=True
    ) as load:
        keys_df = union_all(
            load.accepted(spec).selectExpr(f"'{spec.name}' AS table_name", *FACT_KEY)
            for spec in FACT_TABLES
        )
        load.commit(also=[partial(released_table.overwrite, keys_df.distinct())])
    held_table.overwrite(
        filter_not_in_directory(held_table.read(), warehouse.read(DIRECTORY))
    )
    return released_table.read()


def replay_orphans(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Hold orphaned scorecard rows, load the staged directory, then replay rows that now match.

    Returns the recovered financial rows with the institution name.
    """
    warehouse = target_warehouse(spark, data_dir, location)
    hold_unlisted(warehouse, read_staged(spark, SCORECARD_FEED, data_dir))
    load_rows(warehouse, DIRECTORY_FEED, read_staged(spark, DIRECTORY_FEED, data_dir))
    keys_df = release_listed(warehouse).filter(f"table_name = '{FINANCIAL.name}'")
    recovered_df = warehouse.read(FINANCIAL).join(keys_df, FACT_KEY, "left_semi")
    enriched_df = join_dimension(
        recovered_df, warehouse.read(DIRECTORY), instnm="instnm"
    )
    return enriched_df.select(*FACT_KEY, "instnm", *FINANCIAL.cells)
