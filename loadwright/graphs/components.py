"""Weakly and strongly connected components."""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from loadwright.graphs.scopes import fits_task, solve_in_tasks, split_by_size
from loadwright.operators.columns import union_all
from loadwright.operators.joins import HotKeys, balanced_join
from loadwright.storage.scratch import Stored, materialize, store

# Propagation steps run as one query before the state is materialized and checked for convergence.
STEPS_PER_PASS = 4

# Trimming continues while an iteration retains at most this fraction of the edges.
TRIM_RATIO_THRESHOLD = 0.8


def with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `src_label` and `dst_label` to edges, from a two-column table of node and label."""
    labelled = edges
    for endpoint in ("src", "dst"):
        lookup = labels.toDF(endpoint, f"{endpoint}_label")
        labelled = balanced_join(
            labelled, lookup, [endpoint], "left", hot=HotKeys(edges, [endpoint])
        )
    return labelled


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` with its connected `component`, ignoring edge direction.

    Each pass merges every node into the neighbour with the lowest hash, which contracts the graph
    by a constant fraction regardless of topology (Boegeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Once the remaining graph fits in a single task it is
    solved there, and the labels are propagated back through the merges in reverse order.
    """
    merges = []
    graph = store(edges.select("src", "dst").distinct())
    for seed in itertools.count():
        representative = F.expr(
            f"min(least({_hash_rank_sql('src', seed)}, {_hash_rank_sql('dst', seed)})).id"
        )
        representatives = (
            _bidirectional_edges(graph.rows).groupBy("src").agg(representative)
        )
        merges.append(materialize(representatives.toDF("node", "component")))
        cross_edges = with_endpoint_labels(graph.rows, merges[-1]).filter(
            "src_label != dst_label"
        )
        endpoints = (
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
        graph = graph.replaced_by(
            cross_edges.selectExpr(*endpoints).distinct(), edges="count(*)"
        )
        if fits_task(2 * graph.measures["edges"]):
            break

    components = materialize(_scc_of_small_graphs(_bidirectional_edges(graph.rows)))
    for merge in reversed(merges):
        joined = balanced_join(
            merge, components.toDF("component", "last"), ["component"], "left"
        )
        components = materialize(
            joined.selectExpr("node", "nvl(last, component) AS component")
        )
    return components


def with_subgraph_ids(edges: DataFrame, split_origins: bool) -> DataFrame:
    """Assign each edge a subgraph ID, `_piece`, such that every path lies within one subgraph.

    No path passes through a sink node, so a log table written by all projects does not merge their
    subgraphs. With `split_origins`, the same applies to source nodes, such as a shared lookup
    table; paths from one source may then lie in different subgraphs.
    """
    non_sinks = edges.selectExpr("src AS dst", "true AS _goes_on").distinct()
    flagged = balanced_join(edges, non_sinks, ["dst"], "left")
    if split_origins:
        non_sources = edges.selectExpr("dst AS src", "true AS _holds").distinct()
        flagged = balanced_join(
            flagged, non_sources, ["src"], "left", hot=HotKeys(edges, ["src"])
        )
    else:
        flagged = flagged.withColumn("_holds", F.lit(True))
    internal_endpoint = F.expr("if(_goes_on AND _holds IS NULL, dst, src)")
    flagged = materialize(flagged.withColumn("node", internal_endpoint))
    components = connected_components(flagged.filter("_holds AND _goes_on"))
    labelled = balanced_join(flagged, components, ["node"], "left")
    # A hash collision is harmless: the two subgraphs are just searched together.
    return labelled.select(
        *edges.columns, F.expr("xxhash64(nvl(component, node)) AS _piece")
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` with its strongly connected component (SCC) in `unit`.

    Each SCC is identified by one of its nodes. Single-node SCCs may be omitted.

    After sources and sinks are trimmed, each node is labelled with its lowest-hashed upstream and
    downstream nodes. If both are the same node, it identifies the SCC. Nodes with different label
    pairs cannot share a cycle, so the rest splits into subgraphs. Only large ones need another pass.
    """
    results = []
    remaining = edges.filter("src != dst")
    for seed in itertools.count():
        graph = _trim_sources_and_sinks(remaining.select("src", "dst").distinct())
        if fits_task(graph.measures["edges"]):
            return union_all([*results, _scc_of_small_graphs(graph.rows)])
        labels = _propagate_min_labels(graph.rows, seed)
        results.append(
            labels.filter("pair.up = pair.down").selectExpr("node", "pair.up AS unit")
        )
        unresolved = "src_label = dst_label AND src_label.up != src_label.down"
        subgraphs = (
            with_endpoint_labels(graph.rows, labels)
            .filter(unresolved)
            .select("src_label.*", "src", "dst")
        )
        small_graphs, remaining = split_by_size(materialize(subgraphs), ["up", "down"])
        results.append(_scc_of_small_graphs(small_graphs, ["up", "down"]))
        if remaining is None:
            return union_all(results)


def _bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, along)"
    )


def _hash_rank_sql(node: str, seed: int) -> str:
    """Return SQL for a pseudorandom node sort key that varies by seed but is stable on retry."""
    return f"struct(xxhash64({seed}, {node}) AS rank, {node} AS id)"


def _trim_sources_and_sinks(edges: DataFrame) -> Stored:
    """Drop source and sink nodes, since they cannot be part of a cycle."""
    graph = store(edges, edges="count(*)")
    while True:
        trimmed = graph.rows
        prev_count = graph.measures["edges"]
        directions = (
            _bidirectional_edges(trimmed)
            .groupBy("src")
            .agg(F.expr("min(along) != max(along) AS both"))
        )
        internal_nodes = directions.filter("both").drop("both")
        for endpoint in ("src", "dst"):
            hot_keys = HotKeys(graph.rows, [endpoint])
            trimmed = balanced_join(
                trimmed,
                internal_nodes.toDF(endpoint),
                [endpoint],
                "left_semi",
                hot=hot_keys,
            )
        graph = graph.replaced_by(trimmed, edges="count(*)")
        if (
            fits_task(graph.measures["edges"])
            or graph.measures["edges"] > TRIM_RATIO_THRESHOLD * prev_count
        ):
            return graph


def _propagate_min_labels(graph: DataFrame, seed: int) -> DataFrame:
    """Propagate the lowest-hashed label forward and backward along the edges until convergence.

    Each pass starts with pointer jumping (taking the label's own label) to shortcut long chains.
    """
    # Add a self-loop to each node to carry over its label from the previous step.
    self_loops_sql = "stack(3, src, dst, src, src, dst, dst) AS (node, dst)"
    edges = materialize(
        _bidirectional_edges(graph).selectExpr("along", self_loops_sql).distinct()
    )
    keys = ["along", "node"]
    hot_keys = HotKeys(edges, keys)
    aggs = F.expr("min(lowest)"), F.expr(
        "min(lowest) < min(if(node = dst, lowest, NULL))"
    )
    initial = edges.filter("node = dst").selectExpr(
        *keys, f"{_hash_rank_sql('node', seed)} AS lowest"
    )
    state = store(initial, changes="count(*)")
    while state.measures["changes"]:
        lookup = state.rows.selectExpr("along", "node AS id", "lowest AS theirs")
        joined = balanced_join(
            state.rows.select(*keys, "lowest.id"), lookup, ["along", "id"]
        )
        labels = joined.selectExpr(*keys, "theirs AS lowest")
        for _ in range(STEPS_PER_PASS):
            messages = balanced_join(edges, labels, keys, hot=hot_keys)
            labels = (
                messages.groupBy("along", "dst")
                .agg(*aggs)
                .toDF(*keys, "lowest", "changed")
            )
        state = state.replaced_by(labels, changes="count_if(changed)")
    pair_sql = "struct(min(if(along, lowest.id, NULL)) up, min(if(along, NULL, lowest.id)) down)"
    return materialize(state.rows.groupBy("node").agg(F.expr(f"{pair_sql} AS pair")))


def _scc_of_small_graphs(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    result_fields = [
        StructField(name, edges.schema["src"].dataType) for name in ("node", "unit")
    ]
    return solve_in_tasks(edges, scope, result_fields, _scc_in_task).drop(*scope)


def _scc_in_task(edges: list[dict]) -> Iterable[tuple]:
    """Run Kosaraju's algorithm: order nodes by DFS finish time, then traverse the reverse graph."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for edge in edges:
        successors[edge["src"]].append(edge["dst"])
        predecessors[edge["dst"]].append(edge["src"])

    postorder, visited = [], set()
    stack = [(node, False) for node in successors]
    while stack:
        node, is_done = stack.pop()
        if is_done:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack += [
                (node, True),
                *((successor, False) for successor in successors[node]),
            ]

    components = {}
    reverse_stack = [(node, node) for node in postorder]
    while reverse_stack:
        node, root = reverse_stack.pop()
        if node not in components:
            components[node] = root
            reverse_stack += [(predecessor, root) for predecessor in predecessors[node]]
    return components.items()
