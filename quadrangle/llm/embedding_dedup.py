"""Find near-duplicate embeddings with an exact similarity join on the unit sphere.

Vectors are partitioned into Voronoi cells by their nearest pivot. The segment between two vectors
in different cells crosses the hyperplane that separates those cells, so by the triangle inequality
one vector of any matching pair lies within half the match radius of that hyperplane. Such vectors
are replicated to the other cell, and each cell is then joined independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.common.arrays import lengths_to_offsets
from quadrangle.llm.common.components import component_roots, union_edges
from quadrangle.llm.common.rows import deduplicate_by_id
from quadrangle.llm.common.tasks import with_computed_columns
from quadrangle.llm.common.tiles import compare_in_tiles
from quadrangle.operators.joins import skew_aware_join
from quadrangle.sources.scratch import Scratch

MIN_PIVOTS = 8
SCORE_BATCH_SIZE = 2**19
# Widens the cell boundaries by more than any double-precision rounding error.
BOUNDARY_TOLERANCE = 1e-7


def _vector_digest() -> Column:
    """Hash the embedding to identify exact duplicates. Null for zero or invalid vectors."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    return F.when(is_valid, F.sha2(F.col("embedding").cast("string"), 256))


def _iter_matrices_by_dimension(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and float64 matrix.

    Each vector is scaled by a power of two, which preserves cosine similarity and keeps its
    squared components within floating-point range.
    """
    dims = pc.list_value_length(column).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        values = (
            pc.list_flatten(column.take(rows)).to_numpy().reshape(-1, dim).astype(float)
        )
        yield rows, np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _choose_pivots(
    distinct_vectors: DataFrame, num_pivots: int, threshold: float
) -> np.ndarray:
    """Sample up to ``num_pivots`` unit vectors, no two of which are near-duplicates."""
    sample = (
        distinct_vectors.orderBy("content")
        .limit(num_pivots)
        .select("embedding")
        .toArrow()["embedding"]
    )
    pivots = np.zeros((len(sample), pc.max(pc.list_value_length(sample)).as_py() or 0))
    for rows, vectors in _iter_matrices_by_dimension(sample):
        pivots[rows, : vectors.shape[1]] = _l2_normalize(vectors)
    max_similarity = min(threshold, 1 - BOUNDARY_TOLERANCE)
    return pivots[
        [
            n
            for n, pivot in enumerate(pivots)
            if not (pivots[:n] @ pivot >= max_similarity).any()
        ]
    ]


def _place(column: pa.Array, shared: Broadcast, radius: float) -> list:
    """Return each vector's home cell and the other cells with a boundary within half the radius."""
    pivots = shared.value
    similarities = np.zeros((len(column), len(pivots)))
    for rows, vectors in _iter_matrices_by_dimension(column):
        common_dim = min(vectors.shape[1], pivots.shape[1])
        similarities[rows] = (
            _l2_normalize(vectors)[:, :common_dim] @ pivots[:, :common_dim].T
        )
    home_cells = similarities.argmax(axis=1)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0))
    margins = similarities.max(axis=1, keepdims=True) - similarities
    near_boundary = margins <= pivot_distances * radius / 2 + BOUNDARY_TOLERANCE
    near_boundary[np.arange(len(column)), home_cells] = False
    return [
        home_cells,
        pa.ListArray.from_arrays(
            lengths_to_offsets(near_boundary.sum(axis=1)), np.nonzero(near_boundary)[1]
        ),
    ]


def _find_similar_pairs(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (left < right) whose cosine similarity is at least ``threshold``.

    Scores are computed in float32. Pairs within rounding error of the threshold are rechecked in
    float64.
    """
    unit_vectors = _l2_normalize(vectors).astype(np.float32)
    norms = np.linalg.norm(vectors, axis=1)
    error_bound = (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
    left_matrix = unit_vectors[left].T.copy()
    batch_size = max(1, SCORE_BATCH_SIZE // len(left))
    for batch_start in range(0, len(right), batch_size):
        scores = (
            unit_vectors[right[batch_start : batch_start + batch_size]] @ left_matrix
        ).ravel()
        candidates = np.flatnonzero(scores >= threshold - error_bound)
        a = left[candidates % len(left)]
        b = right[batch_start + candidates // len(left)]
        is_match = a < b
        borderline = np.flatnonzero(
            is_match & (scores[candidates] < threshold + error_bound)
        )
        for chunk in np.array_split(
            borderline, 1 + len(borderline) * vectors.shape[1] // SCORE_BATCH_SIZE
        ):
            dot_products = (vectors[a[chunk]] * vectors[b[chunk]]).sum(axis=1)
            is_match[chunk] = (
                dot_products / (norms[a[chunk]] * norms[b[chunk]]) >= threshold
            )
        yield a[is_match], b[is_match]


def _join_tile(
    tile: pa.Table, residents: slice, others: slice, threshold: float
) -> pa.Table:
    """Return each matched vector's link count and connected component root within one tile."""
    ids, copy_counts, home_cells = (
        tile[name].to_numpy() for name in ("id", "copies", "home")
    )
    cell = tile["cell"][0].as_py()
    # Two vectors replicated to each other's cells are compared twice. Count them in the lower cell.
    replica_lists = tile["visits"][residents]
    replica_rows = pc.list_parent_indices(replica_lists).to_numpy()
    replica_cells = pc.list_flatten(replica_lists).to_numpy()
    counted_elsewhere = np.zeros((residents.stop, cell + 1), bool)
    counted_elsewhere[
        replica_rows[replica_cells < cell], replica_cells[replica_cells < cell]
    ] = True

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, vectors in _iter_matrices_by_dimension(tile["embedding"]):
        left = np.flatnonzero(rows < residents.stop)
        right = np.flatnonzero(rows >= others.start)
        for a, b in (
            _find_similar_pairs(vectors, left, right, threshold) if len(left) else ()
        ):
            is_new = ~counted_elsewhere[rows[a], np.minimum(home_cells[rows[b]], cell)]
            a, b = rows[a[is_new]], rows[b[is_new]]
            np.add.at(link_counts, a, copy_counts[b])
            np.add.at(link_counts, b, copy_counts[a])
            union_edges(roots, a, b)
    return pa.table({"a": ids, "b": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.95,
    cell_rows: int = 4_096,
    max_pivots: int = 4_096,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find connected components of embeddings with float64 cosine similarity >= ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of matching vectors),
    ``component_id`` (the smallest id in its component) and ``kept`` (true for that smallest id).
    The other arguments only affect partitioning: there is one pivot per ``cell_rows`` distinct
    vectors, and ``max_pivots`` caps the broadcast size. Exact duplicates are compared only once,
    and pair lists never leave a task.

    An ``embedding`` that is null, empty or zero, or has a null or non-finite element, matches
    nothing. Vectors of different dimensions never match. Rows with a null id are dropped, duplicate
    ids count once, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    spark = vectors.sparkSession
    scratch = Scratch(spark, "embeddings")
    embeddings = vectors.selectExpr("CAST(vec_id AS long)", "embedding")
    hashed = deduplicate_by_id(embeddings, "vec_id", "embedding").withColumn(
        "content", _vector_digest()
    )
    digests = scratch.store(hashed.drop("embedding"))
    by_digest = hashed.filter("content IS NOT NULL").groupBy("content")
    agg_exprs = (
        "min(vec_id) AS id",
        "count(*) AS copies",
        "first(embedding) AS embedding",
    )
    distinct_vectors = scratch.store(by_digest.agg(*map(F.expr, agg_exprs)))

    num_pivots = min(max_pivots, max(MIN_PIVOTS, distinct_vectors.count() // cell_rows))
    pivots = spark.sparkContext.broadcast(
        _choose_pivots(distinct_vectors, num_pivots, threshold)
    )
    assign_cells = partial(_place, shared=pivots, radius=math.sqrt(2 - 2 * threshold))
    assigned = with_computed_columns(
        distinct_vectors, "home int, visits array<int>", assign_cells, "embedding"
    )
    replicated = assigned.withColumn(
        "cell", F.explode(F.array_prepend("visits", F.col("home")))
    )
    membership_exprs = (
        "cell = home AS resident",
        "if(cell = home, visits, array()) AS visits",
    )
    replicated = replicated.selectExpr(
        "cell", "id", "copies", "embedding", "home", *membership_exprs
    )
    compare = partial(_join_tile, threshold=threshold)
    schema = "a long, b long, links long"
    edges = scratch.store(
        compare_in_tiles(replicated, compare, schema, block_rows, scratch)
    )

    degrees = edges.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    roots = component_roots(edges, scratch)
    components = distinct_vectors.join(degrees, "id", "left").join(roots, "id", "left")
    return skew_aware_join(
        digests, components.drop("embedding"), "content", "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(root, id, vec_id) AS component_id",
        "coalesce(root, id, vec_id) = vec_id AS kept",
    )
