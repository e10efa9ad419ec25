"""Institution analyses: yearly metrics, directory history, turnover, mergers and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrangle.functions.measures import institution_type, repayment_rate
from quadrangle.operators.graphs import connected_components, resolve_link_chains
from quadrangle.operators.joins import join_dimension, join_facts, skew_aware_join
from quadrangle.operators.merge import keep_latest_per_key
from quadrangle.operators.validation import get_valid_rows
from quadrangle.plans.dashboard.reports import read_enriched_facts
from quadrangle.schema import DIRECTORY, DIRECTORY_FEED, FACT_KEY, FACT_TABLES, INFO
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.staged import read_mergers, read_staged
from quadrangle.sources.warehouse import publish, read_table

TRACKED_COLUMNS = ("instnm", "stabbr", "ccbasic")
# Two records are treated as the same institution if they match on both columns of any pair.
MATCH_COLUMN_PAIRS = (("instnm", "stabbr"), ("addr", "zip"))


def institution_year_panel(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build a panel of key metrics per institution and year, and write it under ``output``."""
    facts = join_facts(*(read_table(spark, spec, location) for spec in FACT_TABLES))
    directory = read_table(spark, DIRECTORY, location)
    panel = join_dimension(
        facts, directory, **{name: name for name in TRACKED_COLUMNS}
    ).select(
        *FACT_KEY,
        *TRACKED_COLUMNS,
        institution_type(),
        *("accredagency", "preddeg", "tuitionfee_in", "tuitionfee_out", "avgfacsal"),
        repayment_rate("cdr3").alias("repayment_rate"),
        *("adm_rate", "sat_avg", "actcmmid", "c150_4"),
    )
    return publish(panel, "institution_year_panel", output)


def directory_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each institution's name, state and class.

    Loads overwrite these columns in the directory. A version is valid through the year before the
    next one begins. The history is written as a table under ``output``.
    """
    staged = get_valid_rows(
        read_staged(spark, DIRECTORY_FEED, data_dir), DIRECTORY_FEED
    )
    entries = staged.select(
        *FACT_KEY, F.struct(*TRACKED_COLUMNS).alias("entry"), "load_seq"
    )
    institution_window = Window.partitionBy("unitid").orderBy("year")
    history = (
        keep_latest_per_key(entries, FACT_KEY)
        .withColumn("previous", F.lag("entry").over(institution_window))
        .filter("NOT entry <=> previous")
        .select(
            "unitid",
            F.row_number().over(institution_window).alias("version"),
            F.col("year").alias("from_year"),
            (F.lead("year").over(institution_window) - 1)
            .cast("smallint")
            .alias("to_year"),
            "entry.*",
        )
    )
    return publish(history, "directory_history", output)


def institution_turnover(spark: SparkSession, location: str) -> DataFrame:
    """Count institutions that enter, stay, return, change control or exit, per state and year."""
    institution_window = Window.partitionBy("unitid").orderBy("year")
    institution_years = read_enriched_facts(spark, INFO, location).withColumns(
        {
            "gap": F.col("year") - F.lag("year").over(institution_window),
            "previous_control": F.lag("control").over(institution_window),
            "next_year": F.lead("year").over(institution_window),
        }
    )
    conditions = {
        "institutions": "true",
        "first_seen": "gap IS NULL",
        "continued": "gap = 1",
        "returned": "gap > 1",
        "changed_control": "gap = 1 AND control != previous_control",
        "last_seen": "next_year IS NULL",
    }
    agg_exprs = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return institution_years.groupBy("state", "year").agg(*agg_exprs)


def resolve_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged institution to the final successor in its merger chain.

    Only the latest merger record per institution is used. Chains that lead into a cycle are
    flagged ``endless`` and have no final successor.
    """
    scratch = Scratch(spark, "successors")
    mergers = scratch.store(
        keep_latest_per_key(read_mergers(spark, data_dir), ["unitid"])
    )
    paths = resolve_link_chains(
        mergers.selectExpr("unitid AS node", "newid AS target"), scratch
    )
    final_successors = paths.selectExpr(
        "node AS unitid",
        "IF(ended, target, NULL) AS final_unitid",
        "IF(ended, hops, NULL) AS hops",
        "NOT ended AS endless",
    )
    directory = read_table(spark, DIRECTORY, data_dir)
    directory_ids = directory.selectExpr("unitid AS final_unitid", "true AS found")
    return (
        skew_aware_join(
            final_successors, directory_ids, "final_unitid", "unitid", "left"
        )
        .join(mergers, "unitid")
        .selectExpr(
            *("unitid", "newid AS successor", "final_unitid", "hops"),
            "IF(endless, NULL, found IS NOT NULL) AS final_listed",
            "endless",
        )
    )


def _match_key(pair_index: int, pair: tuple[str, str]) -> Column:
    """Build a normalized match key from a column pair; null if either column is blank."""
    first, second = (
        F.regexp_replace(F.trim(F.lower(name)), " {2,}", " ") for name in pair
    )
    # Normalized values have no outer or repeated spaces, so two spaces are a safe delimiter.
    key = F.concat_ws("  ", F.lit(str(pair_index)), first, second)
    return F.when((F.trim(pair[0]) != "") & (F.trim(pair[1]) != ""), key)


def link_duplicate_institutions(spark: SparkSession, location: str) -> DataFrame:
    """Group records that match, directly or transitively, on name and state or address and ZIP.

    Matching ignores case and extra spaces. To avoid pairwise comparison, each record is linked to
    the smallest id with the same match key, and the groups are the resulting connected components.
    """
    scratch = Scratch(spark, "duplicates")
    directory = read_table(spark, DIRECTORY, location)
    match_keys = F.array(
        *(_match_key(*indexed_pair) for indexed_pair in enumerate(MATCH_COLUMN_PAIRS))
    )
    keyed = directory.select("unitid", F.explode(match_keys).alias("key")).dropna()
    duplicate_keys = scratch.store(
        keyed.groupBy("key")
        .agg(F.min("unitid").alias("first"), F.count("*").alias("entries"))
        .filter("entries > 1")
    )
    edges = skew_aware_join(keyed, duplicate_keys, "key", "unitid", "inner").selectExpr(
        "unitid AS a", "first AS b"
    )

    components = connected_components(edges, scratch)
    group_sizes = scratch.store(
        components.groupBy("root").agg((F.count("*") + 1).alias("size"))
    )
    grouped = skew_aware_join(
        components, group_sizes, "root", "node", "inner"
    ).unionByName(group_sizes.withColumn("node", F.col("root")))
    return directory.join(
        grouped.withColumnRenamed("node", "unitid"), "unitid", "left"
    ).selectExpr(
        "unitid",
        "coalesce(root, unitid) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
