"""Graph traversal in a number of iterations that is logarithmic in the path length.

Each iteration is a join checkpointed to the shared scratch folder, so query plans stay short and a
lost executor costs at most one iteration. High in-degree nodes are salted by ``skew_aware_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.operators.joins import skew_aware_join
from quadrangle.sources.scratch import Scratch


def resolve_link_chains(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve ``links`` (one ``target`` per ``node``) to the first id with no outgoing link.

    ``target`` becomes that id, ``hops`` counts the links followed, and ``ended`` is false for
    chains that reach a cycle. Uses pointer jumping: each iteration advances a node to its target's
    current target. A terminating chain has nodes at every distance from its end, so if an iteration
    resolves no new nodes, all remaining chains lead to cycles.
    """
    paths = links.selectExpr("node", "target", "1L AS hops", "false AS ended")
    unresolved_count = None
    while True:
        next_hops = paths.selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        extended_paths = skew_aware_join(
            paths.filter("NOT ended"), next_hops, "target", "node", "left"
        ).selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        paths = scratch.store(paths.filter("ended").unionByName(extended_paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT ended").count()
        if unresolved_count in (0, previous_count):
            return paths


def _relabel(
    df: DataFrame, column: str, row_id_col: str, roots: DataFrame
) -> DataFrame:
    """Replace each id in ``column`` with its root, if it has one."""
    root_lookup = roots.selectExpr(f"node AS {column}", "root AS _root")
    joined = skew_aware_join(df, root_lookup, column, row_id_col, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to its component's smallest id, ``root``.

    Root nodes are omitted from the result. Each iteration links every node to its smallest
    neighbour, if that has a smaller id, and contracts the resulting trees until no edges remain.
    """
    roots = edges.selectExpr("a AS node", "b AS root").filter("false")
    while True:
        canonical_edges = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges = scratch.store(canonical_edges.distinct())
        if edges.isEmpty():
            return roots
        parent_links = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("target")
        )
        tree_roots = resolve_link_chains(parent_links, scratch).selectExpr(
            "node", "target AS root"
        )
        roots = scratch.store(
            _relabel(roots, "root", "node", tree_roots).unionByName(tree_roots)
        )
        edges = edges.withColumn("edge", F.xxhash64("a", "b"))
        edges = _relabel(
            _relabel(edges, "a", "edge", tree_roots), "b", "edge", tree_roots
        )
