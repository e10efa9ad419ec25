"""Tests for SimHash and embedding near-duplicate detection against an all-pairs reference."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrangle.llm import queries, simhash_dedup
from quadrangle.llm.common.components import component_roots
from quadrangle.llm.common.tiles import compare_in_tiles
from quadrangle.llm.embedding_dedup import embedding_components
from quadrangle.llm.simhash_dedup import simhash_components, with_fingerprints
from quadrangle.sources.scratch import Scratch
from tests.llm import brute_force
from tests.llm.corpora import (
    by_id,
    with_clashing_columns,
    documents,
    generate_text,
    table,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_connected_components_on_chain_star_and_random_graphs(spark):
    random = Random(1)
    chain = random.sample(range(-300, 0), 300)
    edges = [*zip(chain, chain[1:]), *((0, n) for n in range(500)), (7, 0), (7, 0)]
    edges += [
        (random.randrange(1000, 1400), random.randrange(1000, 1400)) for _ in range(250)
    ]
    roots_df = component_roots(table(spark, "a long, b long", edges), Scratch(spark))
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert by_id(roots_df, "root", key="id") == {
        n: root for n, root in expected.items() if n != root
    }


def test_splits_skewed_cell_into_bounded_tiles_covering_each_pair_once(spark):
    def compute_tile_stats(tile, left, right):
        n_left = len(tile[left])
        n_right = len(tile[right])
        n_pairs = n_left * (n_left - 1) // 2 if left == right else n_left * n_right
        return tile.from_pydict({"rows": [len(tile)], "pairs": [n_pairs]})

    skewed_df = spark.range(3_000).selectExpr(
        "id", "0 AS cell", "id < 2000 AS resident"
    )
    tiles = compare_in_tiles(
        skewed_df, compute_tile_stats, "rows long, pairs long", 200, Scratch(spark)
    ).collect()
    assert sum(tile.pairs for tile in tiles) == 2_000 * 1_999 // 2 + 2_000 * 1_000
    assert max(tile.rows for tile in tiles) < 500


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [None, "", " \t\n", "One", "ÉCOLE Two\x0bthree", "a b c d e", "x\xa0y " * 9]
    texts.append(generate_text(Random(1), 180_000))
    actual = by_id(
        with_fingerprints(with_clashing_columns(documents(spark, enumerate(texts)))),
        "fingerprint",
    )
    assert [actual[n] % 2**64 for n in range(len(texts))] == list(
        map(brute_force.simhash, texts)
    )


@pytest.mark.parametrize(("max_distance", "segments"), [(4, 3), (4, 2), (7, 3)])
def test_simhash_index_matches_brute_force_hamming_search(
    spark, monkeypatch, no_broadcast, max_distance, segments
):
    random = Random(segments)
    fingerprints = [0, 2**64 - 1, *[5] * 300]
    for _ in range(200):
        fingerprints.append(random.getrandbits(random.choice([20, 64])))
        for distance in (max_distance, max_distance + 1):
            flip_mask = sum(1 << bit for bit in random.sample(range(64), distance))
            fingerprints.append(fingerprints[-1] ^ flip_mask)

    def cast_text_to_fingerprint(df, _):
        return df.withColumn("fingerprint", F.col("text").cast("long"))

    monkeypatch.setattr(simhash_dedup, "with_fingerprints", cast_text_to_fingerprint)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64)
    docs_df = documents(spark, enumerate(map(str, signed_fingerprints)))
    result_df = simhash_components(
        docs_df, max_distance=max_distance, segments=segments, block_rows=150
    )
    expected = brute_force.hamming_components(
        dict(enumerate(fingerprints)), max_distance
    )
    assert by_id(result_df, "component_id") == expected


def test_simhash_query_matches_reference_on_sample(spark, sample_dir, sample_corpus):
    fingerprints = {i: brute_force.simhash(text) for i, text in sample_corpus.items()}
    result_df = queries.simhash_near_duplicates(spark, sample_dir)
    assert by_id(result_df, "fingerprint", "component_id") == {
        i: (f"{fingerprints[i]:016x}", root)
        for i, root in brute_force.hamming_components(fingerprints).items()
    }


@pytest.mark.parametrize(("dimensions", "noise"), [(4, 0.3), (64, 0.22)])
def test_edges_across_cell_boundaries_are_counted_once(spark, dimensions, noise):
    random = np.random.default_rng(dimensions)
    centroids = random.normal(size=(60, dimensions))[random.zipf(1.5, 500) % 60]
    points = (centroids + noise * random.normal(size=centroids.shape)).tolist()
    vectors = dict(enumerate([*points, *[points[9]] * 100, [3 * x for x in points[0]]]))
    vectors_df = table(spark, VECTORS_SCHEMA, vectors.items())
    result_df = embedding_components(vectors_df, cell_rows=25, block_rows=40)
    expected = brute_force.cosine_links(vectors, 0.95)
    assert by_id(result_df, "n_links", "component_id", key="vec_id") == expected


def test_handles_edge_case_vectors_and_similarity_at_threshold(spark, no_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    unit_vector = [1.0, 0, 0, 0, 0]
    at_threshold = [19.0, 6, 1, 1, 1]
    below_threshold = [19.0, -6, -1, -1, -1 - 1e-9]
    rows = [
        (1, unit_vector),
        (1, unit_vector),
        (None, unit_vector),
        (2, at_threshold),
        (3, below_threshold),
        (4, [1.0]),
    ]
    rows += [(5, [1e300, 1e299]), (6, [1e-300, 0.0]), *enumerate(invalid_vectors, 10)]
    result_df = embedding_components(
        with_clashing_columns(table(spark, VECTORS_SCHEMA, rows))
    )
    singletons = {n: (0, n, True) for n in [3, 4, *range(10, 22)]}
    near_duplicates = {
        1: (1, 1, True),
        2: (1, 1, False),
        5: (1, 5, True),
        6: (1, 5, False),
    }
    assert (
        by_id(result_df, "n_links", "component_id", "kept", key="vec_id")
        == singletons | near_duplicates
    )


def test_embedding_components_handles_empty_input(spark):
    assert embedding_components(table(spark, VECTORS_SCHEMA, [])).collect() == []


def test_embedding_query_matches_reference_on_sample(spark, sample_dir, sample_table):
    vectors = {row["vec_id"]: row["embedding"] for row in sample_table("embeddings")}
    result_df = queries.embedding_near_duplicates(spark, sample_dir)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    expected = brute_force.cosine_links(vectors, 0.95)
    assert by_id(result_df, "n_links", "component_id", key="vec_id") == expected
