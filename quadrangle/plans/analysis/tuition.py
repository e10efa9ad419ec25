"""Analyses of tuition distributions and trends."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.functions.measures import mean_tuitions, divide_to_cents
from quadrangle.operators.merge import keep_latest_per_key
from quadrangle.operators.ranking import MONEY_BLOCK_WIDTH, block_index, exact_medians
from quadrangle.operators.reshape import union_all
from quadrangle.operators.validation import get_valid_rows
from quadrangle.plans.dashboard.reports import read_enriched_facts
from quadrangle.schema import DIRECTORY, DIRECTORY_FEED, FACT_KEY, FINANCIAL
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.staged import read_staged
from quadrangle.sources.warehouse import read_table

PERCENTILES = (10, 25, 50, 75, 90)
# The sketch's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1000


def tuition_yearly_change(spark: SparkSession, location: str) -> DataFrame:
    """Compute each institution's annual in-state tuition growth since its last positive amount.

    ``yearly_factor`` is compounded over skipped years, and 1 means no change. ``class_factor`` is
    its mean over the institution's Carnegie class in that year.
    """
    institution_window = Window.partitionBy("unitid").orderBy("year")
    lag_columns = {
        "previous_year": F.lag("year").over(institution_window),
        "previous_tuition": F.lag("tuitionfee_in").over(institution_window),
    }
    changes = (
        read_enriched_facts(spark, FINANCIAL, location)
        .filter("tuitionfee_in > 0")
        .withColumns(lag_columns)
        .filter("previous_year IS NOT NULL")
        .selectExpr(
            *(*FACT_KEY, "carnegie_class", *lag_columns),
            "tuitionfee_in AS tuition",
            "pow(double(tuitionfee_in) / previous_tuition, 1 / (year - previous_year))"
            " AS yearly_factor",
        )
        .withColumn("peers", F.struct("year", "carnegie_class"))
    )
    class_factors = changes.groupBy("peers").agg(
        F.avg("yearly_factor").alias("class_factor")
    )
    # Safe to broadcast: the rules allow 35 classes (including null) x 121 years = 4,235 rows.
    return changes.join(F.broadcast(class_factors), "peers").drop("peers")


def _expand_rollup_levels(df: DataFrame, *columns: str) -> DataFrame:
    """Emit each row once for each of the four rollup levels, with that level's ``group`` key."""
    levels_expr = """stack(4,
        'state_class', state, carnegie_class, 'state', state, NULL,
        'class', NULL, carnegie_class, 'total', NULL, NULL) AS (level, state, carnegie_class)"""
    group_expr = "struct(year, level, state, carnegie_class) AS group"
    return df.selectExpr("year", levels_expr, *columns).selectExpr(group_expr, *columns)


def tuition_subtotals(spark: SparkSession, location: str) -> DataFrame:
    """Compute yearly mean and exact median tuition by state and class, by each alone, and overall.

    The first pass aggregates facts into blocks about $1,000 wide, which yields the means and the
    block containing each median. The second pass searches only those blocks.
    """
    facts = read_enriched_facts(spark, FINANCIAL, location)
    facts = facts.withColumn("block", block_index("tuitionfee_in", MONEY_BLOCK_WIDTH))
    agg_exprs = {
        "institutions": F.count("*"),
        "count": F.count("tuitionfee_in"),
        "sum": F.sum("tuitionfee_in"),
        "count_out": F.count("tuitionfee_out"),
        "sum_out": F.sum("tuitionfee_out"),
    }
    base_totals = facts.groupBy("year", "state", "carnegie_class", "block").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    scratch = Scratch(spark, "subtotals")
    block_totals = scratch.store(
        _expand_rollup_levels(base_totals, "block", *agg_exprs)
        .groupBy("group", "block")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )
    totals = block_totals.groupBy("group").agg(
        F.sum("institutions").alias("institutions"),
        divide_to_cents(F.sum("sum"), F.sum("count"))
        .cast("double")
        .alias("avg_tuition_in"),
        divide_to_cents(F.sum("sum_out"), F.sum("count_out"))
        .cast("double")
        .alias("avg_tuition_out"),
    )
    amounts = _expand_rollup_levels(facts, "block", "tuitionfee_in")
    medians = exact_medians(amounts, block_totals, "group", "tuitionfee_in", scratch)
    return totals.join(medians, "group", "left").selectExpr(
        "group.*", *totals.columns[1:], "median AS median_tuition_in"
    )


def tuition_as_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tuition report using each institution's state and class as of each year.

    These come from the latest staged directory row up to that year, falling back to the stored
    directory. The as-of join is implemented by unioning directory entries and facts into one
    timeline per institution and forward-filling the entries.
    """
    entry_expr = "struct(ccbasic AS carnegie_class, stabbr AS state) AS entry"
    staged = get_valid_rows(
        read_staged(spark, DIRECTORY_FEED, data_dir), DIRECTORY_FEED
    )
    facts = read_table(spark, FINANCIAL, data_dir)
    timeline = union_all(
        [
            read_table(spark, DIRECTORY, data_dir).selectExpr("unitid", entry_expr),
            keep_latest_per_key(
                staged.selectExpr(*FACT_KEY, entry_expr, "load_seq"), FACT_KEY
            ).drop("load_seq"),
            facts.selectExpr(
                *FACT_KEY, "tuitionfee_in", "tuitionfee_out", "true AS is_fact"
            ),
        ]
    )
    # Nulls sort first: the stored entry precedes all years, and a year's entry precedes its fact.
    as_of_window = Window.partitionBy("unitid").orderBy("year", "is_fact")
    effective_entry = F.last("entry", ignorenulls=True).over(as_of_window)
    return (
        timeline.withColumn("entry", effective_entry)
        .filter("is_fact")
        .groupBy("entry.carnegie_class", "entry.state", "year")
        .agg(F.count("*").alias("institutions"), *mean_tuitions())
        .dropna()
    )


def approx_tuition_quantiles(
    spark: SparkSession, location: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate in-state tuition percentiles per state and year using a mergeable sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        read_enriched_facts(spark, FINANCIAL, location)
        .filter("tuitionfee_in IS NOT NULL")
        .groupBy("state", "year")
        .agg(
            F.count("*").alias("institutions"),
            F.percentile_approx(
                "tuitionfee_in", probabilities, QUANTILE_ACCURACY
            ).alias("amounts"),
        )
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "amounts"))
    return quantiles.select("*", pairs.alias("percentile", "tuition")).select(
        "state", "year", "percentile", "institutions", "tuition"
    )


def _build_normal_equations(facts: DataFrame) -> DataFrame:
    """Build each state's normal equations for year effects, absorbing institution fixed effects.

    An institution with ``n`` years adds ``[year = other] - 1/n`` to each ``weight``, and its
    deviations from its own mean to the right-hand side, held in the diagonal rows (``year`` equals
    ``other``). Institutions with the same set of years are aggregated before expanding the matrix.
    """
    institution_window = Window.partitionBy("unitid")
    log_tuition = F.log("tuitionfee_in")
    year_patterns = (
        facts.select(
            "state",
            "year",
            F.sort_array(F.collect_list("year").over(institution_window)).alias(
                "years"
            ),
            (log_tuition - F.avg(log_tuition).over(institution_window)).alias(
                "deviation"
            ),
        )
        .groupBy("state", "year", "years")
        .agg(F.count("*").alias("n"), F.sum("deviation").alias("deviation"))
    )
    return (
        year_patterns.withColumn("other", F.explode("years"))
        .groupBy("state", "year", "other")
        .agg(
            F.sum("n").alias("institutions"),
            F.expr("sum(n * (int(year = other) - 1 / size(years)))").alias("weight"),
            F.sum("deviation").alias("deviation"),
        )
    )


def _make_index_solver() -> Callable[[pa.Table], pa.Table]:
    """Return the solver as a closure, pickled by value so executors do not need this package."""

    def solve(equations: pa.Table) -> pa.Table:
        equations = equations.sort_by([("year", "ascending"), ("other", "ascending")])
        years, row_idx = np.unique(equations["year"].to_numpy(), return_inverse=True)
        col_idx = np.searchsorted(years, equations["other"].to_numpy())
        weights = np.zeros((len(years), len(years)))
        weights[row_idx, col_idx] = equations["weight"].to_numpy()
        diagonal = equations.filter(row_idx == col_idx)

        connected = years == years[0]
        for _ in years:
            connected |= weights[connected].any(axis=0)
        free_idx = np.flatnonzero(connected)[1:]
        effects = np.zeros(len(years))
        deviations = diagonal["deviation"].to_numpy()
        effects[free_idx] = np.linalg.solve(
            weights[np.ix_(free_idx, free_idx)], deviations[free_idx]
        )
        return (
            diagonal.select(["state", "year", "institutions"])
            .append_column("base_year", pa.array(np.full(len(years), years[0])))
            .append_column(
                "tuition_index", pa.array(100 * np.exp(effects), mask=~connected)
            )
        )

    return solve


def like_for_like_tuition_index(spark: SparkSession, location: str) -> DataFrame:
    """Compute a tuition index per state (first year = 100), adjusted for which institutions report.

    Log tuition is fitted with institution and year fixed effects. Spark reduces the model to a
    years-by-years linear system per state, which is solved exactly. The index is null for years
    that are not connected to the first year through a chain of shared institutions.
    """
    facts = read_enriched_facts(spark, FINANCIAL, location).filter("tuitionfee_in > 0")
    schema = "state string, year short, institutions long, base_year short, tuition_index double"
    return (
        _build_normal_equations(facts)
        .groupBy("state")
        .applyInArrow(_make_index_solver(), schema)
    )
