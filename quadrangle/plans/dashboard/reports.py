"""The eight dashboard reports.

Each joins one fact table to the directory, so an institution's current state and class apply to
all its years. ``location`` is a warehouse or a folder of Parquet exports. Reports cover all years
by default; if ``year`` is given, only that year's files are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.measures import (
    institution_type,
    mean_measure,
    repayment_rate,
    divide_to_cents,
)
from quadrangle.operators.joins import join_dimension
from quadrangle.operators.ranking import top_k
from quadrangle.operators.reshape import filter_by_year, sort_report, union_all
from quadrangle.operators.sizing import broadcast_limit, fits_broadcast
from quadrangle.schema import (
    ADMISSIONS,
    COMPLETION,
    DIRECTORY,
    FINANCIAL,
    INFO,
    TableSpec,
)
from quadrangle.sources.warehouse import read_table

# Maps each report column to the source column it averages.
COMPLETION_MEASURES = {
    "overall_completion_rate": "c150_4",
    "completion_rate_white": "c150_4_white",
    "completion_rate_black": "c150_4_black",
    "completion_rate_hispanic": "c150_4_hisp",
    "completion_rate_asian": "c150_4_asian",
    "completion_rate_american_indian_alaska_native": "c150_4_aian",
    "completion_rate_native_hawaiian_pacific_islander": "c150_4_nhpi",
    "completion_rate_two_or_more_races": "c150_4_2mor",
    "completion_rate_nonresident_alien": "c150_4_nra",
    "completion_rate_unknown": "c150_4_unkn",
}
SAT_MEASURES = {
    "sat_avg": "sat_avg",
    "sat_verbal_25th_pct": "satvr25",
    "sat_verbal_50th_pct": "satvrmid",
    "sat_verbal_75th_pct": "satvr75",
    "sat_math_25th_pct": "satmt25",
    "sat_math_50th_pct": "satmtmid",
    "sat_math_75th_pct": "satmt75",
}
ACT_MEASURES = {
    "act_25th_pct": "actcm25",
    "act_50th_pct": "actcmmid",
    "act_75th_pct": "actcm75",
    "act_english_25th_pct": "acten25",
    "act_english_50th_pct": "actenmid",
    "act_english_75th_pct": "acten75",
    "act_math_25th_pct": "actmt25",
    "act_math_50th_pct": "actmtmid",
    "act_math_75th_pct": "actmt75",
}
TOP_INSTITUTIONS = 10
# Maximum size in bytes of one top-k row for each of the 121 possible years.
TOP_K_ROW_BYTES = 121 * 64

# Financial columns averaged by the reports, mapped to the data types of their sums.
SUM_COLUMN_TYPES = {
    "tuitionfee_in": "decimal(22,2)",
    "tuitionfee_out": "decimal(22,2)",
    "cdr3": "double",
}
TREND_GROUP_COLUMNS = ("carnegie_class", "year")


def read_enriched_facts(
    spark: SparkSession, spec: TableSpec, location: str, year: int | None = None
) -> DataFrame:
    """Read a fact table joined with each institution's ``state``, ``carnegie_class`` and name."""
    return join_dimension(
        filter_by_year(read_table(spark, spec, location), year),
        read_table(spark, DIRECTORY, location),
        state="stabbr",
        carnegie_class="ccbasic",
        institution_name="instnm",
    )


def to_signed_sums(facts: DataFrame, *group_cols: str, sign: int = 1) -> DataFrame:
    """Convert financial facts to deltas for ``aggregate_sums``. ``sign=-1`` retracts the facts."""
    return facts.selectExpr(
        *group_cols,
        f"{sign}L AS institutions",
        *(
            f"{sign}L * int({name} IS NOT NULL) AS count_{name}"
            for name in SUM_COLUMN_TYPES
        ),
        *(
            f"{'-' if sign < 0 else ''}{name} AS sum_{name}"
            for name in SUM_COLUMN_TYPES
        ),
    )


def aggregate_sums(sums: DataFrame, *group_cols: str) -> DataFrame:
    """Total the sums and counts for the financial means by group. Results can be re-aggregated."""
    types = {"institutions": "bigint"} | {
        f"count_{name}": "bigint" for name in SUM_COLUMN_TYPES
    }
    types |= {f"sum_{name}": dtype for name, dtype in SUM_COLUMN_TYPES.items()}
    totals = (
        F.expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
        for name, dtype in types.items()
    )
    return sums.groupBy(*group_cols).agg(*totals)


def financial_sums(spark: SparkSession, location: str, year: int | None) -> DataFrame:
    """Compute the sums per class, state and year shared by the tuition and trend reports."""
    group_cols = "carnegie_class", "state", "year"
    return aggregate_sums(
        to_signed_sums(
            read_enriched_facts(spark, FINANCIAL, location, year), *group_cols
        ),
        *group_cols,
    )


def _tuition_means() -> list[Column]:
    return [
        divide_to_cents(
            F.col(f"sum_tuitionfee_{residency}"), F.col(f"count_tuitionfee_{residency}")
        )
        .cast("double")
        .alias(f"avg_tuition_{residency}")
        for residency in ("in", "out")
    ]


def institution_counts(
    spark: SparkSession, location: str, year: int | None = None
) -> DataFrame:
    """Count institutions per ownership type, state and year, excluding null types and states."""
    facts = read_enriched_facts(spark, INFO, location, year).dropna(
        subset=["control", "state"]
    )
    counts = facts.groupBy("control", "state", "year").agg(
        F.count("*").alias("institutions")
    )
    sorted_counts = sort_report(counts, "year", "state", "control")
    return sorted_counts.select(institution_type(), "state", "institutions", "year")


def tuition_by_state_and_class(
    spark: SparkSession, location: str, year: int | None = None
) -> DataFrame:
    """Mean in-state and out-of-state tuition per Carnegie class, state and year.

    A group is left out if its class, its state or either mean is unknown.
    """
    sums = financial_sums(spark, location, year)
    means = sums.select("carnegie_class", "state", *_tuition_means(), "year").dropna()
    return sort_report(means, "state", "carnegie_class", "year")


def rank_by_default_rate(
    spark: SparkSession, location: str, year: int | None, k: int = TOP_INSTITUTIONS
) -> DataFrame:
    """Return each year's ``k`` best and worst institutions by default rate, labelled in ``end``.

    Both rankings reuse the join's shuffle or broadcast. Spark computes only the rankings in use.
    """

    def rank_best_and_worst(facts: DataFrame) -> DataFrame:
        return union_all(
            top_k(facts, ["year"], [rate_order, F.asc("unitid")], k).withColumn(
                "end", F.lit(ranking)
            )
            for ranking, rate_order in (
                ("best", F.asc("cdr3")),
                ("worst", F.desc("cdr3")),
            )
        )

    rates = filter_by_year(read_table(spark, FINANCIAL, location), year).filter(
        "cdr3 IS NOT NULL"
    )
    rates = rates.select("unitid", "year", "cdr3")
    names = read_table(spark, DIRECTORY, location).select("unitid", "instnm").dropna()
    if fits_broadcast(names) or broadcast_limit(spark) < k * TOP_K_ROW_BYTES:
        return rank_best_and_worst(
            join_dimension(rates, names, institution_name="instnm")
        )
    # Join names after ranking to keep them out of the shuffle (at most k rows per year and ranking).
    ranked = rank_best_and_worst(join_dimension(rates, names))
    return join_dimension(F.broadcast(ranked), names, institution_name="instnm")


def _build_repayment_report(
    spark: SparkSession, location: str, year: int | None, ranking: str, k: int
) -> DataFrame:
    ranked = rank_by_default_rate(spark, location, year, k).filter(
        F.col("end") == ranking
    )
    rate = repayment_rate("cdr3").alias("repayment_rate")
    report = ranked.select("year", "rank", "unitid", "institution_name", rate)
    return sort_report(report, "year", "rank")


def best_repayment(
    spark: SparkSession,
    location: str,
    year: int | None = None,
    k: int = TOP_INSTITUTIONS,
) -> DataFrame:
    """Return each year's top ``k`` institutions by lowest three-year default rate, then by id."""
    return _build_repayment_report(spark, location, year, "best", k)


def worst_repayment(
    spark: SparkSession,
    location: str,
    year: int | None = None,
    k: int = TOP_INSTITUTIONS,
) -> DataFrame:
    """Return each year's top ``k`` institutions by highest three-year default rate, then by id."""
    return _build_repayment_report(spark, location, year, "worst", k)


def compute_trend_from_sums(sums: DataFrame) -> DataFrame:
    """Compute the tuition and repayment trend from partial sums, including institution counts.

    The mean default rate is rounded first, then subtracted from 1.
    """
    repayment = F.expr(
        "1 - round(try_divide(sum_cdr3, count_cdr3), 2) AS avg_repayment_rate"
    )
    totals = aggregate_sums(sums, *TREND_GROUP_COLUMNS)
    return totals.select(
        *TREND_GROUP_COLUMNS, "institutions", repayment, *_tuition_means()
    )


def tuition_repayment_trend(spark: SparkSession, location: str) -> DataFrame:
    """Average repayment and tuition per Carnegie class and year, keeping null classes and means."""
    means = compute_trend_from_sums(financial_sums(spark, location, year=None)).drop(
        "institutions"
    )
    return sort_report(means, "year", "carnegie_class")


def compute_trend_from_facts(facts: DataFrame) -> DataFrame:
    """Compute the trend from the given financial facts, including institution counts."""
    return compute_trend_from_sums(to_signed_sums(facts, *TREND_GROUP_COLUMNS))


def _means_by_state(
    facts: DataFrame, measures: Mapping[str, str], scale: int
) -> DataFrame:
    """Compute unweighted means per state and year, keeping null states and means."""
    means = [
        mean_measure(source_col, scale).alias(name)
        for name, source_col in measures.items()
    ]
    return facts.groupBy("state", "year").agg(*means)


def _state_report(means: DataFrame, measures: Iterable[str]) -> DataFrame:
    return sort_report(means.selectExpr("state", *measures, "year"), "year", "state")


def completion_by_state(
    spark: SparkSession, location: str, year: int | None = None
) -> DataFrame:
    """Compute mean completion rates per state and year, overall and for nine student groups."""
    facts = read_enriched_facts(spark, COMPLETION, location, year)
    return _state_report(
        _means_by_state(facts, COMPLETION_MEASURES, 2), COMPLETION_MEASURES
    )


def score_means(spark: SparkSession, location: str, year: int | None) -> DataFrame:
    """Compute the means shared by the SAT and ACT reports. Spark prunes unused columns."""
    facts = read_enriched_facts(spark, ADMISSIONS, location, year)
    return _means_by_state(facts, SAT_MEASURES | ACT_MEASURES, 0)


def sat_by_state(
    spark: SparkSession,
    location: str,
    year: int | None = None,
    legacy_math_75th: bool = False,
) -> DataFrame:
    """Average SAT scores per state and year (means of the reported percentiles, not quantiles).

    Older publications showed the verbal 25th percentile in the math 75th column by mistake.
    ``legacy_math_75th`` reproduces that bug for comparison.
    """
    means = score_means(spark, location, year)
    if legacy_math_75th:
        means = means.withColumn("sat_math_75th_pct", F.col("sat_verbal_25th_pct"))
    return _state_report(means, SAT_MEASURES)


def legacy_sat_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Reproduce the SAT report exactly as older publications showed it, for reconciliation."""
    return sat_by_state(spark, location, legacy_math_75th=True)


def act_by_state(
    spark: SparkSession, location: str, year: int | None = None
) -> DataFrame:
    """Average ACT scores per state and year (means of the reported percentiles, not quantiles)."""
    return _state_report(score_means(spark, location, year), ACT_MEASURES)
