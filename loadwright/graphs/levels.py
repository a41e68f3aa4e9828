"""Assign topological levels so that each node comes after all of its ancestors."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from loadwright.graphs.scopes import fits_task, solve_by_scope, solve_in_tasks
from loadwright.operators.joins import balanced_join
from loadwright.storage.scratch import store

# Nodes up to this in-degree are bypassed, as long as that adds few edges.
NARROW = 4

# Distances around a cycle double indefinitely, so they are capped at this value.
_INFINITE_LEVEL = 2**40


def topological_levels(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per `node` in `edges`, with its topological `level`.

    The level is 1 for source nodes and otherwise the maximum predecessor level plus one. It is null
    in or downstream of a cycle. The `scope` columns partition the edges into independent graphs.
    """
    edges = edges.select(*scope, "src", "dst")
    if not scope:
        graph = store(edges.distinct(), edges="count(*)")
        if fits_task(graph.measures["edges"]):
            return solve_in_tasks(
                graph.rows, [], _result_fields(edges), _levels_in_task
            )
        return _levels_by_joins(graph.rows)
    return solve_by_scope(
        edges, scope, _result_fields(edges), _levels_in_task, _levels_by_joins
    )


def _result_fields(edges: DataFrame) -> list[StructField]:
    return [
        StructField("node", edges.schema["dst"].dataType),
        StructField("level", IntegerType()),
    ]


def _levels_in_task(edges: list[dict]) -> Iterable[tuple]:
    successors = defaultdict(list)
    for edge in edges:
        successors[edge["src"]].append(edge["dst"])
    in_degree = Counter(edge["dst"] for edge in edges)
    levels = dict.fromkeys([*successors, *in_degree])
    queue = [(node, 1) for node in levels if not in_degree[node]]
    for node, level in queue:
        levels[node] = level
        for successor in successors[node]:
            in_degree[successor] -= 1
            if not in_degree[successor]:
                queue.append((successor, level + 1))
    return levels.items()


def _levels_by_joins(edges: DataFrame) -> DataFrame:
    """Compute levels by contracting the graph until no more nodes can be resolved.

    Each link places `dst` at least `gap` levels above `node`, where null is a virtual root. Each
    pass replaces links from low in-degree nodes with links from their predecessors, summing the
    gaps. A chain or similarly narrow graph therefore takes O(log n) passes. A node is resolved once
    its only incoming link is from the root, so any graph advances at least one level per pass.
    """
    links = edges.selectExpr(
        "stack(3, src, dst, NULL, src, NULL, dst) AS (node, dst)", "1L AS gap"
    )
    graph = store(links.distinct(), links="count(*)")
    resolved_count = 0
    max_links = 2 * graph.measures["links"]
    while True:
        in_degrees = graph.rows.groupBy("dst").agg(
            F.expr("count(node) fan"), F.expr("max(gap) gap")
        )
        nodes = store(in_degrees, settled="count_if(fan = 0)", total="count(*)")
        if nodes.measures["settled"] in (resolved_count, nodes.measures["total"]):
            return nodes.rows.selectExpr(
                "dst AS node", "int(if(fan = 0, gap, NULL)) AS level"
            )
        resolved_count = nodes.measures["settled"]
        # Bypassing a node with one predecessor never adds a link.
        max_in_degree = NARROW if graph.measures["links"] <= max_links else 1
        nodes_to_bypass = nodes.rows.filter(f"fan <= {max_in_degree}").select("dst")
        graph = graph.replaced_by(
            _bypass(graph.rows, nodes_to_bypass), links="count(*)"
        )
        nodes.folder.remove()


def _bypass(links: DataFrame, nodes: DataFrame) -> DataFrame:
    incoming = balanced_join(links, nodes, ["dst"], "left_semi").toDF(
        "far", "node", "more"
    )
    bypassed = balanced_join(
        links.filter("node IS NOT NULL"), incoming, ["node"], "left"
    ).selectExpr(
        "nvl2(more, far, node) AS node",
        "dst",
        f"least(gap + nvl(more, 0), {_INFINITE_LEVEL}) AS gap",
    )
    grouped = bypassed.union(links.filter("node IS NULL")).groupBy("node", "dst")
    return grouped.agg(F.expr("max(gap) AS gap"))
