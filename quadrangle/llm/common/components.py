"""Connected components over an edge list, with few shuffles and no skew from high-degree nodes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.common.arrays import factorize
from quadrangle.llm.common.tasks import ship_package
from quadrangle.sources.scratch import Scratch

EDGES_PER_PARTITION = 250_000


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Apply union-find to the edges between node indices ``a`` and ``b``.

    ``roots`` maps each node to the smallest index in its component and is updated in place.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(links: pa.Table) -> pa.Table:
    """Contract the edges incident to one partition of ids into trees of depth two.

    Each id points to its component's smallest id in the same partition, which in turn points to
    the overall smallest. Even the root of a huge component thus has only one edge to each other
    partition.
    """
    endpoints = np.concatenate([links["a"], links["b"]])
    ids, first_indices, endpoints = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    partition_ids = np.concatenate([links["part_a"], links["part_b"]])[first_indices]
    a, b = endpoints.reshape(2, -1)
    indices = np.arange(len(ids))
    roots = np.arange(len(ids))
    union_edges(roots, a, b)
    subtree_ids, local_roots = factorize(
        roots * (int(partition_ids.max()) + 1) + partition_ids
    )
    parents = np.where(
        local_roots[subtree_ids] == indices, roots, local_roots[subtree_ids]
    )
    trees = {
        "a": ids,
        "b": ids[parents],
        "root": ids[roots],
        "own": partition_ids == links["part"][0].as_py(),
        "changed": np.full(
            len(ids), (parents[np.maximum(a, b)] != np.minimum(a, b)).any()
        ),
    }
    return pa.table(trees).filter(parents != indices)


def component_roots(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``id`` to ``root``, its component's minimum id.

    Roots themselves are omitted. Ids are hash-partitioned, and in each iteration every partition
    contracts its incident edges, until convergence. Each iteration is checkpointed to the shared
    scratch directory, so losing an executor costs at most one iteration.
    """
    spark = links.sparkSession
    ship_package(spark)
    with Scratch(spark, "components") as checkpoints:
        canonical_df = links.filter("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        links = checkpoints.store(canonical_df)
        num_partitions = max(
            spark.sparkContext.defaultParallelism, links.count() // EDGES_PER_PARTITION
        )
        partition_cols = {
            f"part_{col}": F.pmod(F.xxhash64(col), F.lit(num_partitions))
            for col in "ab"
        }

        def contract(links: DataFrame, *routing_cols: str) -> DataFrame:
            keyed_df = links.select("a", "b").withColumns(partition_cols)
            routed_df = keyed_df.withColumn(
                "part", F.explode(F.array_distinct(F.array(*routing_cols)))
            )
            schema = "a long, b long, root long, own boolean, changed boolean"
            return routed_df.groupBy("part").applyInArrow(_contract_edges, schema)

        # Input edges may all point to one id, so first route only by the larger id to avoid skew.
        links = contract(links, "part_a")
        while True:
            links = checkpoints.store(contract(links, "part_a", "part_b"))
            if links.filter("changed").isEmpty():
                return scratch.store(links.filter("own").selectExpr("a AS id", "root"))
