"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import statistics
from collections import Counter
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from quadrangle.operators.graphs import connected_components, resolve_link_chains
from quadrangle.operators.joins import skew_aware_join
from quadrangle.operators.merge import (
    keep_latest_per_key,
    classify_upsert_actions,
    upsert,
)
from quadrangle.operators.ranking import (
    MONEY_BLOCK_WIDTH,
    block_index,
    exact_medians,
    with_row_numbers,
)
from quadrangle.operators.sizing import MIN_PARALLELISM_GAIN, estimated_bytes, spread
from quadrangle.sources.scratch import Scratch
from tests.support import assert_same_rows, create_dataframe, physical_plan, values

ROWS_SCHEMA = "unitid bigint, name string, load_seq bigint"


def test_deduplication_keeps_latest_row_including_nulls(spark):
    df = create_dataframe(
        spark,
        ROWS_SCHEMA,
        [(1, "old", 1), (1, None, 9), (1, "between", 5), (2, "only", -3)],
    )
    assert_same_rows(
        values(keep_latest_per_key(df, ["unitid"])), [(1, None, 9), (2, "only", -3)]
    )


@pytest.mark.parametrize("small_correction", [False, True])
def test_upsert_updates_inserts_and_preserves_rows(spark, configure, small_correction):
    stored_df = create_dataframe(
        spark, ROWS_SCHEMA, [(1, "a", 7), (2, "b", 7), (3, "c", None), (5, "e", 7)]
    )
    incoming_df = create_dataframe(
        spark, ROWS_SCHEMA, [(1, None, 8), (2, "late", 6), (3, "c", -9), (4, "d", 1)]
    )
    threshold = (
        estimated_bytes(incoming_df.select("unitid")) if small_correction else -1
    )
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert (
        "Join" in physical_plan(upsert(stored_df, incoming_df, ["unitid"]))
    ) == small_correction

    common_rows = [(1, None, 8), (3, "c", -9), (4, "d", 1), (5, "e", 7)]
    assert_same_rows(
        values(upsert(stored_df, incoming_df, ["unitid"])),
        [*common_rows, (2, "late", 6)],
    )
    in_sequence_df = upsert(stored_df, incoming_df, ["unitid"], in_sequence=True)
    assert_same_rows(values(in_sequence_df), [*common_rows, (2, "b", 7)])
    actions_df = classify_upsert_actions(
        incoming_df, stored_df, ["unitid"], ["name"]
    ).orderBy("unitid")
    assert values(actions_df, "action", "changed_columns") == [
        ("updated", "name"),
        ("updated", "name"),
        ("unchanged", None),
        ("inserted", None),
    ]


@pytest.fixture
def flooded(spark):
    """Return a skewed DataFrame: a third of the rows share one ID and a third have a null ID."""
    unitid_expr = "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS unitid"
    return spark.range(9_000).selectExpr("id", unitid_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, flooded, no_broadcast, how):
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS unitid", "-id AS found")
    salted_df = skew_aware_join(flooded, lookup_df, "unitid", "id", how)
    assert Counter(values(salted_df)) == Counter(
        values(flooded.join(lookup_df, "unitid", how))
    )


@pytest.mark.parametrize("by_id", [False, True], ids=["plain", "partitioned by id"])
def test_salted_join_distributes_hot_and_null_keys(
    spark, flooded, no_broadcast, configure, by_id
):
    configure("spark.sql.adaptive.enabled", False)
    lookup_df = spark.range(9_000).toDF("unitid")
    lookup_df = lookup_df.repartition(8, "unitid") if by_id else lookup_df
    joined_df = skew_aware_join(flooded, lookup_df, "unitid", "id", "left")
    rows_per_partition = Counter(values(joined_df.select(F.spark_partition_id())))
    assert max(rows_per_partition.values()) < 1.5 * 9_000 / 8


def test_small_table_is_broadcast_without_salting(spark, flooded):
    plan = physical_plan(
        skew_aware_join(flooded, spark.range(9).toDF("unitid"), "unitid", "id", "left")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize(("files", "shuffled"), [(1, True), (8, False)])
def test_scan_is_repartitioned_only_when_parallelism_is_low(
    spark, tmp_path, files, shuffled
):
    if spark.sparkContext.defaultParallelism < MIN_PARALLELISM_GAIN:
        pytest.skip("too few cores for spreading to pay")
    path = str(tmp_path / "rows")
    spark.range(400_000, numPartitions=files).selectExpr(
        "xxhash64(id) AS id"
    ).write.parquet(path)
    df = spread(spark.read.parquet(path), "id")
    assert ("Exchange" in physical_plan(df), df.count()) == (shuffled, 400_000)


def test_row_numbers_are_correct_for_any_load_seq_distribution(spark):
    rng = Random(1)
    load_seqs = {
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        *range(2**16 - 20, 2**16 + 20),
        *range(-5, 5),
    }
    load_seqs |= {
        rng.randrange(-(2**bits), 2**bits) for bits in (20, 42, 62) for _ in range(100)
    }
    rows = [(rng.choice("aab"), load_seq) for load_seq in sorted(load_seqs)]
    expected = [
        (*row, [name for name, _ in rows[:n]].count(row[0]))
        for n, row in enumerate(rows)
    ]
    shuffled_df = create_dataframe(
        spark, "file_name string, load_seq bigint", rng.sample(rows, len(rows))
    )
    assert_same_rows(values(with_row_numbers(shuffled_df)), expected)


def test_medians_are_exact(spark):
    rng = Random(2)
    rows = [
        (group, Decimal(rng.randint(-span, span)) / 100)
        for group in range(40)
        for span in rng.choices([2, 10**5, 10**9], k=group + 1)
    ]
    expected = [
        (n, float(statistics.median(v for g, v in rows if g == n))) for n in range(40)
    ]
    amounts_df = create_dataframe(
        spark, "group int, value decimal(10,2)", [*rows, (3, None), (99, None)]
    )
    amounts_df = amounts_df.withColumn("block", block_index("value", MONEY_BLOCK_WIDTH))
    block_counts_df = amounts_df.groupBy("group", "block").agg(
        F.count("value").alias("count")
    )
    assert_same_rows(
        values(
            exact_medians(amounts_df, block_counts_df, "group", "value", Scratch(spark))
        ),
        expected,
    )


def test_link_resolution_handles_long_chains_and_cycles(spark, no_broadcast):
    links = {node: node + 1 for node in range(70)}
    links |= {100: 100, 101: 102, 102: 103, 103: 101, 104: 101, 105: 104}
    links |= dict.fromkeys(range(200, 300), 35)

    def follow_links(node: int) -> tuple:
        current, hops = node, 0
        while current in links and hops <= len(links):
            current, hops = links[current], hops + 1
        return (node, None, None) if current in links else (node, current, hops)

    with Scratch(spark) as scratch:
        paths_df = resolve_link_chains(
            create_dataframe(spark, "node bigint, target bigint", links.items()),
            scratch,
        )
        actual = values(
            paths_df, "node", "IF(ended, target, NULL)", "IF(ended, hops, NULL)"
        )
    assert_same_rows(actual, list(map(follow_links, links)))


def test_connected_components_handles_paths_stars_and_self_loops(spark):
    rng = Random(3)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
        (7, 7),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )

    with Scratch(spark) as scratch:
        actual = values(
            connected_components(
                create_dataframe(spark, "a bigint, b bigint", edges), scratch
            )
        )
    assert_same_rows(
        actual, [(n, min(nodes)) for n, nodes in components.items() if n != min(nodes)]
    )
