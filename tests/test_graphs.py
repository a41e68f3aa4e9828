"""Test the in-task and iterative-join graph algorithms against brute-force results."""

import random
import re
from collections import defaultdict

import pytest
from loadwright.graphs import components, levels
from loadwright.graphs.components import (
    strongly_connected_components,
    with_subgraph_ids,
)
from loadwright.graphs.levels import topological_levels
from tests.package_model import compute_distances
from tests.support import assert_rows, create_df

EDGES = "graph int, src int, dst int"


def random_edges(seed, graphs=6, num_nodes=9):
    rng = random.Random(seed)
    return [
        (graph, rng.randrange(num_nodes), rng.randrange(num_nodes))
        for graph in range(graphs)
        for _ in range(2 + 3 * graph)
    ]


def reach(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return {
        node: compute_distances(adjacency, adjacency[node])
        for edge in edges
        for node in edge
    }


def group_by_label(labels_df):
    groups = defaultdict(set)
    for node, label in labels_df.collect():
        groups[label].add(node)
    return {frozenset(group) for group in groups.values()}


def test_topological_levels_of_deep_graph(spark):
    chain_df = spark.range(300).selectExpr(
        "id AS src", "if(id < 299, id + 1, 298) AS dst"
    )
    expected = [(node, node + 1 if node < 298 else None) for node in range(300)]
    assert_rows(topological_levels(chain_df), expected)


def track_calls(monkeypatch, module, func_name: str) -> list:
    calls, original = [], getattr(module, func_name)
    monkeypatch.setattr(
        module, func_name, lambda *a, **k: calls.append(1) or original(*a, **k)
    )
    return calls


@pytest.mark.parametrize("width", [1, 2])
def test_ten_thousand_levels_with_side_inputs_take_few_passes(
    spark, monkeypatch, width
):
    passes = track_calls(monkeypatch, levels, "_bypass")
    num_nodes = 10_000 * width
    parents_expr = f"sequence(id - id % {width} - {width}, id - id % {width} - 1)"
    edges_df = spark.range(num_nodes).selectExpr(
        f"explode(array(-9 - id) || {parents_expr}) src", "id dst"
    )
    levels_df = topological_levels(edges_df)
    assert levels_df.count() == 2 * num_nodes + width
    assert levels_df.filter(
        f"NOT level <=> if(node < 0, 1, node DIV {width} + 2)"
    ).isEmpty()
    assert len(passes) <= 15


def test_detects_cycle_at_end_of_long_chain_in_few_joins(spark, monkeypatch):
    joins = track_calls(monkeypatch, components, "balanced_join")
    chain_df = spark.range(6_000).selectExpr(
        "id AS src", "if(id < 5999, id + 1, 5998) AS dst"
    )
    assert {
        scc
        for scc in group_by_label(strongly_connected_components(chain_df))
        if len(scc) > 1
    } == {frozenset({5998, 5999})}
    assert len(joins) < 120


def estate(num_projects: int) -> list[tuple[int, int]]:
    """Return the edges of cyclic project graphs that share source node -1 and sink node -2."""
    edges = [edge for seed in range(num_projects) for edge in project(seed)]
    return edges + [
        edge for n in range(num_projects) for edge in ((-1, 100 * n), (100 * n + 1, -2))
    ]


def project(project_id: int) -> list[tuple[int, int]]:
    edges = [(0, 0, 2), (0, 2, 1), *random_edges(project_id, graphs=3)]
    return [(100 * project_id + src, 100 * project_id + dst) for _, src, dst in edges]


def find_reachable_nodes(edges) -> dict:
    distances = reach(edges)
    return {
        a: {b: hops for b, hops in targets.items() if b != a}
        for a, targets in distances.items()
    }


def expected_reachability_counts(edges) -> list[tuple]:
    return [
        (
            node,
            len(targets),
            len({target % 5 for target in targets}),
            max(targets.values()),
        )
        for node, targets in find_reachable_nodes(edges).items()
        if targets
    ]


@pytest.mark.parametrize("split_origins", [False, True])
def test_every_path_lies_within_one_subgraph(spark, split_origins):
    edges = sorted({*estate(5), (-1, -2), (-3, -2)})
    rows = with_subgraph_ids(
        create_df(spark, "src int, dst int", edges), split_origins
    ).collect()
    subgraph_ids = {(src, dst): subgraph_id for src, dst, subgraph_id in rows}
    assert len(rows) == len(edges) and sorted(subgraph_ids) == edges
    assert all(
        subgraph_ids[a] == subgraph_ids[b] for a in edges for b in edges if a[1] == b[0]
    )
    assert len({subgraph_ids[edge] for edge in edges if edge[0] == -1}) == (
        6 if split_origins else 1
    )
    assert list(subgraph_ids.values()).count(subgraph_ids[-3, -2]) == 1
