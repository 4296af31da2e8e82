"""Test graph operators against iterative Python reference implementations."""

from __future__ import annotations

import random

from chronomart.operators.graphs import connected_components, resolve_roots
from tests.support import to_multiset, create_df, get_physical_plan


def test_resolve_roots_matches_traversal_and_returns_null_for_cycles(spark):
    rng = random.Random(4)
    targets = {node: rng.randrange(330) for node in range(300)}
    targets |= {node: node + 1 for node in range(1000, 1130)} | {
        2000: 2001,
        2001: 2000,
        2002: 2000,
    }
    expected = []
    for node in targets:
        path = [node]
        while path[-1] in targets and len(path) <= len(targets):
            path.append(targets[path[-1]])
        expected.append(
            (node, None, None)
            if path[-1] in targets
            else (node, path[-1], len(path) - 1)
        )
    assert to_multiset(
        resolve_roots(create_df(spark, "node bigint, target bigint", targets.items()))
    ) == to_multiset(expected)


def test_connected_components_match_iterative_set_union(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    edges += (
        [(node, node + 1) for node in range(1000, 1040)]
        + [(-1, node) for node in range(2000, 2080)]
        + [(7, 7)]
    )
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    labels = dict(
        connected_components(create_df(spark, "a bigint, b bigint", edges)).collect()
    )
    assert {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    } == component_by_node


def test_high_degree_node_is_salted_without_splitting_its_component(spark):
    star_edges = [(-1, node) for node in range(400)]
    path_edges = [
        (start + offset, start + offset + 1)
        for start in range(1000, 2000, 5)
        for offset in range(4)
    ]
    labels_df = connected_components(
        create_df(spark, "a bigint, b bigint", star_edges + path_edges)
    )
    assert "_salt" in get_physical_plan(labels_df)
    assert to_multiset(
        labels_df.groupBy("component").count().select("count")
    ) == to_multiset([(401,), *[(5,)] * 200])


def test_resolve_roots_handles_high_degree_intermediate_node(spark):
    edges_df = create_df(
        spark,
        "node bigint, target bigint",
        [(0, -1), *((node, 0) for node in range(1, 400))],
    )
    assert to_multiset(resolve_roots(edges_df)) == to_multiset(
        [(0, -1, 1), *((node, -1, 2) for node in range(1, 400))]
    )
