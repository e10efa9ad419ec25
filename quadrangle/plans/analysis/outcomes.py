"""Compare loan repayment and completion across peers, student groups and accreditors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions.measures import mean_money, repayment_rate
from quadrangle.operators.joins import (
    HOT_KEY_FRACTION,
    skew_aware_join,
    with_fact_columns,
)
from quadrangle.operators.ranking import RATE_BLOCK_WIDTHS, rank_values
from quadrangle.plans.dashboard.reports import read_enriched_facts
from quadrangle.schema import (
    ADMISSIONS,
    COMPLETION,
    FACT_KEY,
    FINANCIAL,
    INFO,
    MONEY,
    STUDENT_GROUPS,
)
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.warehouse import read_table

PROPRIETARY = 3
SELECTIVITY_BANDS = 10
# The columns that define an institution's peer group in each scope.
PEER_SCOPES = {
    "overall": ["year"],
    "state": ["year", "state"],
    "class": ["year", "carnegie_class"],
}
# A rank table grows with the number of distinct rates, and is far larger in memory than on disk.
MAX_BROADCAST_RANKS = 100_000


def _rate_ranks(counts: DataFrame, scope: str) -> DataFrame:
    """Return the ``count``, rank and peer group size for each peer group and default rate."""
    grouped = counts.withColumn("peers", F.struct(*PEER_SCOPES[scope]))
    return rank_values(grouped, "peers", "cdr3", RATE_BLOCK_WIDTHS).selectExpr(
        "peers.*",
        "cdr3",
        "count",
        f"before + 1 AS {scope}_rank",
        f"total AS {scope}_peers",
    )


def _with_join_key(df: DataFrame, scope: str) -> DataFrame:
    """Move the peer group and rate columns into the struct ``key``, a null-safe join key."""
    key_columns = *PEER_SCOPES[scope], "cdr3"
    return df.withColumn("key", F.struct(*key_columns)).drop(*key_columns)


def _with_ranks(df: DataFrame, ranks: DataFrame, scope: str) -> DataFrame:
    """Join ``ranks`` to ``df`` on peer group and rate, using the counts to identify hot keys."""
    num_ranks, total_rows = ranks.selectExpr(
        "count(*)", "ifnull(sum(count), 0)"
    ).first()
    df = _with_join_key(df, scope)
    ranks = _with_join_key(ranks, scope)
    hot_keys = ranks.filter(F.col("count") > HOT_KEY_FRACTION * total_rows)
    can_broadcast = num_ranks <= MAX_BROADCAST_RANKS
    ranked = skew_aware_join(
        df, ranks.drop("count"), "key", "unitid", "inner", hot_keys, can_broadcast
    )
    return ranked.select("*", "key.*").drop("key")


def repayment_peer_ranks(spark: SparkSession, location: str) -> DataFrame:
    """Rank institutions by repayment rate per year: overall, within state and within class.

    Rank 1 has the lowest default rate, and ties share a rank. Ranks are computed from the counts
    per distinct rate and joined back to the rows, so no year is ever sorted in a single task.
    """
    facts = read_enriched_facts(spark, FINANCIAL, location).filter("cdr3 IS NOT NULL")
    scratch = Scratch(spark, "ranks")
    rates = scratch.store(facts.select(*FACT_KEY, "state", "carnegie_class", "cdr3"))
    counts = rates.withColumn("count", F.lit(1))
    state_ranks = scratch.store(_rate_ranks(counts, "state"))
    # State counts roll up to the yearly counts. Attach the overall ranks to the class ranks to
    # avoid a third join against the fact rows.
    overall_ranks = _with_join_key(_rate_ranks(state_ranks, "overall"), "overall").drop(
        "count"
    )
    class_ranks = _with_join_key(_rate_ranks(counts, "class"), "overall").join(
        overall_ranks.hint("merge"), "key"
    )
    class_ranks = scratch.store(class_ranks.select("*", "key.*").drop("key"))

    ranked = _with_ranks(_with_ranks(rates, state_ranks, "state"), class_ranks, "class")
    rate = repayment_rate("cdr3").alias("repayment_rate")
    rank_columns = [
        f"{scope}_{name}" for scope in PEER_SCOPES for name in ("rank", "peers")
    ]
    return ranked.select(*FACT_KEY, "state", "carnegie_class", rate, *rank_columns)


def completion_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Compare each student group's completion rate to the overall rate at the same institutions."""
    stack_args = ", ".join(
        f"'{group}', double(c150_4_{group})" for group in STUDENT_GROUPS
    )
    group_rate = F.col("rate")
    overall_rate = F.col("overall")
    return (
        read_enriched_facts(spark, COMPLETION, location)
        .filter("c150_4 IS NOT NULL")
        .selectExpr(
            "state",
            "year",
            "double(c150_4) AS overall",
            f"stack({len(STUDENT_GROUPS)}, {stack_args}) AS (student_group, rate)",
        )
        .filter(group_rate.isNotNull())
        .groupBy("state", "year", "student_group")
        .agg(
            F.count("*").alias("institutions"),
            F.count_if(group_rate < overall_rate).alias("institutions_below"),
            F.avg(group_rate).alias("avg_group_rate"),
            F.avg(overall_rate).alias("avg_overall_rate"),
            F.avg(group_rate - overall_rate).alias("avg_gap"),
        )
    )


def _with_outcomes(df: DataFrame, location: str) -> DataFrame:
    spark = df.sparkSession
    financial = read_table(spark, FINANCIAL, location).select(
        *FACT_KEY, "tuitionfee_in", "cdr3"
    )
    completion = read_table(spark, COMPLETION, location).select(*FACT_KEY, "c150_4")
    return with_fact_columns(df, financial, completion)


def accreditor_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Summarize coverage, tuition, default rate and completion rate per accreditor and year."""
    return (
        _with_outcomes(read_enriched_facts(spark, INFO, location), location)
        .groupBy("accredagency", "year")
        .agg(
            F.count("*").alias("institutions"),
            F.count_if(F.col("control") == PROPRIETARY).alias("proprietary"),
            F.count_distinct("state").alias("states"),
            mean_money("tuitionfee_in", MONEY).alias("avg_tuition_in"),
            F.avg("cdr3").alias("avg_default_rate"),
            F.avg("c150_4").alias("avg_completion_rate"),
        )
    )


def selectivity_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Average test scores, tuition, default and completion rates by year and admission rate decile.

    Band 1 is the most selective, and equal rates share a band. Metrics are pre-aggregated per
    distinct rate, so ranking runs on distinct rates rather than on institutions.
    """
    metrics = {
        "avg_sat": "sat_avg",
        "avg_tuition_in": "tuitionfee_in",
        "avg_default_rate": "cdr3",
        "avg_completion_rate": "c150_4",
    }
    admissions = read_table(spark, ADMISSIONS, location).filter("adm_rate IS NOT NULL")
    totals_by_rate = (
        _with_outcomes(admissions, location)
        .groupBy("year", "adm_rate")
        .agg(
            *(
                F.expr(f"{f}({c}) AS {f}_{c}")
                for c in metrics.values()
                for f in ("sum", "count")
            )
        )
    )
    ranks = rank_values(
        admissions.withColumn("count", F.lit(1)), "year", "adm_rate", RATE_BLOCK_WIDTHS
    )
    band = F.expr(f"int(1 + {SELECTIVITY_BANDS} * before DIV total)").alias("band")
    return (
        totals_by_rate.join(ranks, ["year", "adm_rate"])
        .groupBy("year", band)
        .agg(
            F.sum("count").alias("institutions"),
            F.min("adm_rate").alias("min_adm_rate"),
            F.max("adm_rate").alias("max_adm_rate"),
            *(
                F.expr(f"try_divide(double(sum(sum_{c})), sum(count_{c})) AS {name}")
                for name, c in metrics.items()
            ),
        )
    )
