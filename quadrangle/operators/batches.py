"""Simulate a loader that commits in batches and aborts each batch at its first error.

Such a loader commits the rows before the invalid one and skips the rest, silently dropping valid
rows. This library's loads do not; these transformations identify the rows it would have dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrangle.operators.ranking import with_row_numbers
from quadrangle.operators.validation import is_valid
from quadrangle.schema import TableSpec

BATCH_SIZE = 500


def with_batch_numbers(df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add ``row_no`` and ``batch_no``, splitting each file's rows into batches in load order."""
    return with_row_numbers(df).withColumn(
        "batch_no", F.expr(f"row_no DIV {batch_size}")
    )


def batch_outcome(spec: TableSpec) -> Column:
    """Return each row's load outcome for the given table, based on its validation result.

    A batch's first invalid row is the ``culprit``. Earlier rows are ``committed``, and later rows
    are ``skipped`` whether or not they are valid.
    """
    batch_window = Window.partitionBy("batch_no", "file_name")
    first_invalid_row_no = F.min(F.when(~is_valid(spec), F.col("row_no"))).over(
        batch_window
    )
    return (
        F.when(F.col("row_no") == first_invalid_row_no, "culprit")
        .when(F.col("row_no") > first_invalid_row_no, "skipped")
        .otherwise("committed")
    )
