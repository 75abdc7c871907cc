"""Graph algorithms using iterative joins. Each iteration is written to shared storage to survive executor loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.sinks.workspace import materialize


def find_roots(forest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each `node`'s `root` and the number of `hops` to it by following `parent` links.

    `forest` must be acyclic, with one row per key and node and a null parent for roots. Pointer jumping
    advances each unresolved node to its ancestor's ancestor, so a chain of length n takes log2(n) iterations.
    Resolved nodes are read in later iterations but never rewritten.
    """
    current = materialize(
        forest.selectExpr(
            *keys,
            "node",
            "coalesce(parent, node) AS root",
            "int(parent IS NOT NULL) AS hops",
            "parent IS NULL AS done",
        )
    )
    resolved = current.filter("done")
    while not (unresolved := current.filter("NOT done")).isEmpty():
        ancestors = resolved.unionByName(unresolved).selectExpr(
            *keys,
            "node AS root",
            "root AS next_root",
            "hops AS next_hops",
            "done AS next_done",
        )
        current = materialize(
            unresolved.join(ancestors, [*keys, "root"]).selectExpr(
                *keys,
                "node",
                "next_root AS root",
                "hops + next_hops AS hops",
                "next_done AS done",
            )
        )
        resolved = resolved.unionByName(current.filter("done"))
    return resolved.drop("done")


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the smallest node of its `component`.

    Each iteration hooks every node to its minimum neighbour, if smaller than itself, and contracts the
    resulting trees to their roots, keeping only edges between trees. A node left unmerged by one iteration
    is merged in the next, so the number of iterations is logarithmic.
    """
    directed_edges = materialize(
        edges.selectExpr(*keys, "stack(2, a, b, b, a) AS (node, neighbour)")
    )
    roots = labels = _hook_to_min_neighbour(directed_edges, keys)
    while not (
        directed_edges := _contract_edges(directed_edges, roots, keys)
    ).isEmpty():
        roots = _hook_to_min_neighbour(directed_edges, keys)
        label_updates = labels.join(
            roots.selectExpr(*keys, "node AS root", "root AS next_root"),
            [*keys, "root"],
            "left",
        )
        labels = materialize(
            label_updates.selectExpr(*keys, "node", "coalesce(next_root, root) AS root")
        )
    return labels.withColumnRenamed("root", "component")


def _hook_to_min_neighbour(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    forest = edges.groupBy(*keys, "node").agg(
        F.expr("min(neighbour) FILTER (WHERE neighbour < node) AS parent")
    )
    return find_roots(forest, keys).drop("hops")


def _contract_edges(
    edges: DataFrame, roots: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each edge's endpoints with their roots, dropping self-loops and duplicates."""
    neighbour_roots = roots.selectExpr(*keys, "node AS neighbour", "root AS far_root")
    return materialize(
        edges.join(roots, [*keys, "node"])
        .join(neighbour_roots, [*keys, "neighbour"])
        .filter("root != far_root")
        .selectExpr(*keys, "root AS node", "far_root AS neighbour")
        .distinct()
    )
