"""Solving many separate graphs, such as one per data flow, that share a table of edges.

Iterating joins over all of them would shuffle the whole table once per level of the deepest. A
graph known to be small is instead solved inside a task, after one shuffle. Sizes are counted
first, and any graph above the bound is solved by joins, with the same result.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loadwright.functions.identifiers import listed, quoted
from loadwright.operators.joins import balanced_join
from loadwright.operators.python_rows import flat_map_rows
from loadwright.storage.scratch import materialize

MAX_EDGES_IN_TASK = 5_000

_NODE_COLUMNS = ("src", "dst", "node", "unit")


def solve_by_scope(
    edges: DataFrame,
    scope: Sequence[str],
    result: Sequence[StructField],
    in_task: Callable[[list[dict]], Iterable[tuple]],
    by_joins: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Solve the graph of each value of the `scope` columns, which must not be null.

    `in_task` takes one graph's edges as dicts, sorted by the order of their columns, and yields
    tuples of the `result` fields. `by_joins` gives the same for a DataFrame of edges.
    """
    small, large = split_by_size(edges, scope)
    solved = solve_in_tasks(small, scope, result, in_task)
    if large is None:
        return solved
    return solved.unionByName(_solve_as_one_graph(large, scope, by_joins))


def fits_task(edge_count: int) -> bool:
    return edge_count <= MAX_EDGES_IN_TASK


def split_by_size(
    edges: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Separate the edges of graphs that fit a task from those of larger ones, if there are any."""
    large = (
        edges.groupBy(*scope)
        .count()
        .filter(f"count > {MAX_EDGES_IN_TASK}")
        .drop("count")
    )
    if not large.count():
        return edges, None
    large = materialize(large)
    small_edges = balanced_join(edges, large, scope, "left_anti")
    return small_edges, balanced_join(edges, large, scope, "left_semi")


def solve_in_tasks(
    edges: DataFrame,
    scope: Sequence[str],
    result: Sequence[StructField],
    solve: Callable,
) -> DataFrame:
    """Gather and solve each graph, for edges whose graphs have been counted and found small."""

    def expand(graph: list[dict], *scope_values) -> Iterable[tuple]:
        for edge in graph:
            edge["src"], edge["dst"] = _to_hashable(edge["src"]), _to_hashable(
                edge["dst"]
            )
        return (scope_values + row for row in solve(graph))

    edge = listed(name for name in edges.columns if name not in scope)
    graphs = edges.groupBy(*scope).agg(
        F.expr(f"sort_array(collect_list(struct({edge}))) _edges")
    )
    schema = StructType([*(edges.schema[name] for name in scope), *result])
    return flat_map_rows(graphs.select("_edges", *scope), expand, schema)


def _to_hashable(node):
    """A struct reaches Python as a dict, and can go back as a tuple."""
    return tuple(map(_to_hashable, node.values())) if isinstance(node, dict) else node


def _solve_as_one_graph(
    edges: DataFrame, scope: Sequence[str], solve: Callable
) -> DataFrame:
    qualified = {
        end: F.expr(f"struct({listed(scope)}, {end} AS _id)") for end in ("src", "dst")
    }
    solved = solve(edges.withColumns(qualified))
    nodes = [name for name in solved.columns if name in _NODE_COLUMNS]
    return solved.selectExpr(
        *(f"{nodes[0]}.{quoted(name)}" for name in scope),
        *(
            f"{name}._id AS {name}" if name in nodes else name
            for name in solved.columns
        ),
    )
