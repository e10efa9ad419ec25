"""Column expressions for reports: exact means, repayment rates and code labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrangle.schema import OWNERSHIP


def divide_to_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to the cent (half away from zero), or null if count is 0."""
    return F.round(F.try_divide(total.cast("decimal(22,2)"), count), 2)


def mean_money(amount_col: str, data_type: str = "double") -> Column:
    """Return the exact mean of a money column, rounded to the cent and ignoring nulls.

    ``avg`` of a decimal is already rounded to six places, and double rounding can be off by a
    cent. Dividing the sum by the count preserves eighteen places.
    """
    return divide_to_cents(F.sum(amount_col), F.count(amount_col)).cast(data_type)


def mean_measure(measure_col: str, scale: int) -> Column:
    """Average a float column, ignoring nulls, and round half away from zero to ``scale`` places."""
    return F.expr(f"round(avg({measure_col}), {scale})")


def mean_tuitions() -> list[Column]:
    """Return mean in-state and out-of-state tuition, with the aliases all tuition reports use."""
    return [
        mean_money("tuitionfee_in").alias("avg_tuition_in"),
        mean_money("tuitionfee_out").alias("avg_tuition_out"),
    ]


def repayment_rate(default_rate_col: str) -> Column:
    """Return one minus the stored default rate.

    The float is cast to double via string, so that 0.1 gives 0.9 rather than 0.8999999985.
    """
    return 1 - F.col(default_rate_col).cast("string").cast("double")


def recode(code_col: str, labels: Mapping[int, str]) -> Column:
    """Map codes to labels. Unmapped codes are cast to string, and nulls are preserved."""
    cases = [F.when(F.col(code_col) == code, label) for code, label in labels.items()]
    return F.coalesce(*cases, F.col(code_col).cast("string"))


def institution_type(control_col: str = "control") -> Column:
    return recode(control_col, OWNERSHIP).alias("institution_type")
