"""Graph traversal to any depth. The number of iterations is logarithmic in the length of the longest path.

Each iteration is materialized to shared storage, so losing an executor costs at most part of one iteration.
Skew grows as nodes merge, so each iteration re-profiles its materialized input and salts hot keys in its joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators.joins import HotKeys, profile_hot_keys, lookup_join
from chronomart.sources.scratch import materialize, materialize_with_metrics


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Follow each `node`'s single `target` pointer transitively to a key with no outgoing pointer.

    Returns `node`, that `root` and the number of `hops`; both are null if the path leads into a cycle.
    Uses pointer jumping: in each iteration a node adopts its target's pointer, doubling the distance covered.
    If an iteration resolves no node, no longer path can reach a root either.
    """
    pending = materialize(
        pointers.selectExpr("node", "target", "1L AS hops", "false AS arrived")
    )
    resolved = pending.limit(0)
    while True:
        next_hops = pending.unionByName(resolved).selectExpr(
            "node AS target", "struct(target, hops, arrived) AS next"
        )
        updated, counts = materialize_with_metrics(
            lookup_join(
                pending,
                next_hops,
                ["target"],
                "left",
                *profile_hot_keys(pending, ["target"]),
            ).selectExpr(
                "node",
                "coalesce(next.target, target) AS target",
                "hops + coalesce(next.hops, 0) AS hops",
                "coalesce(next.arrived, true) AS arrived",
            ),
            arrived=F.count_if("arrived"),
            total=F.count("*"),
        )
        pending = updated.where("NOT arrived")
        resolved = resolved.unionByName(updated.where("arrived"))
        if counts["arrived"] in (0, counts["total"]):
            roots = resolved.selectExpr("node", "target AS root", "hops")
            return roots.unionByName(pending.select("node"), allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with its `component`, identified by one of its nodes.

    Uses randomized contraction: each iteration maps every node to the lowest-hash node among itself and its
    neighbours, then drops self-loops. Rehashing shrinks any graph by a constant factor per iteration
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions: list[tuple[DataFrame, HotKeys]] = []
    edges = materialize(edges.select("a", "b"))
    while True:
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = F.min_by(
            "neighbour", F.xxhash64(F.lit(len(contractions)), "neighbour")
        )
        mapping = materialize(
            candidates.groupBy("node").agg(representative.alias("component"))
        )
        # Only neighbours can merge into a node, so only high-degree nodes form large components in this iteration.
        [hot_keys] = profile_hot_keys(
            edges.selectExpr("stack(2, a, b) AS node"), ["node"]
        )
        contractions.append((mapping, hot_keys))
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                "inner",
                hot_keys,
            )
        remaining_edges = edges.where("new_a != new_b").selectExpr(
            "least(new_a, new_b) a", "greatest(new_a, new_b) b"
        )
        edges, counts = materialize_with_metrics(
            remaining_edges.distinct(), total=F.count("*")
        )
        if not counts["total"]:
            break

    labels, _ = contractions.pop()
    for mapping, hot_keys in reversed(contractions):
        joined = lookup_join(
            mapping, labels.toDF("component", "later"), ["component"], "left", hot_keys
        )
        labels = joined.selectExpr("node", "coalesce(later, component) AS component")
    return labels
