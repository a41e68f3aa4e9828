"""Dependency analysis for packages, tasks and components."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.estate import packages
from loadwright.estate.package_format import ParseDepth
from loadwright.estate.packages import CONSTRAINT_DEFAULTS, IS_PACKAGE
from loadwright.functions.scalars import first_matching_name
from loadwright.graphs.levels import topological_levels
from loadwright.graphs.paths import shortest_paths
from loadwright.operators.columns import union_all
from loadwright.operators.grouping import smallest_per_key
from loadwright.operators.joins import balanced_join
from loadwright.operators.lookups import lookup, find_unmatched_rows
from loadwright.session import run_together
from loadwright.sources.tables import read_table
from loadwright.storage.scratch import materialize
from loadwright.storage.warehouse import Warehouse

NODE_COUNTS = {
    "package": "package_nodes",
    "executable": "executable_nodes",
    "data_flow": "flow_nodes",
    "component": "component_nodes",
}
EDGE_COUNTS = {
    "contains": "contains_edges",
    "control_flow": "control_flow_edges",
    "data_flow": "data_flow_edges",
    "package_dependency": "package_edges",
}

_NODE_KEYS = ["file_id", "node_type", "ref_id"]
_TARGET_NODE_KEYS = ["to_file_id", "to_node_type", "to_ref_id"]


class Graph(NamedTuple):
    nodes: DataFrame
    edges: DataFrame


def build_dependency_table(parsed: DataFrame) -> DataFrame:
    """Return all constraints, paths and calls, including duplicates and dangling references."""
    paths = packages.flows(parsed).selectExpr(
        "file_id", "flow_ref AS owner_ref", "inline(paths) AS (from_ref, to_ref)"
    )
    calls = packages.package_calls(parsed).selectExpr(
        "file_id", "ref_id AS owner_ref", "ref_id AS from_ref", "called_name AS to_ref"
    )
    constraints = packages.constraints(parsed)
    edges_by_type = {
        "control_flow": constraints,
        "data_flow": paths,
        "package_dependency": calls,
    }
    edges = union_all(
        df.withColumn("edge_type", F.lit(kind)) for kind, df in edges_by_type.items()
    )
    ref_cols = ["owner_ref", "from_ref", "to_ref"]
    return edges.select("file_id", "edge_type", *ref_cols, *CONSTRAINT_DEFAULTS).fillna(
        "", ref_cols
    )


def build_graph(parsed: DataFrame) -> Graph:
    """Build a graph of distinct packages, tasks, flows and components, without dangling edges."""
    files = parsed.filter(IS_PACKAGE)
    tasks = packages.tasks(parsed)
    flows = packages.flows(parsed)
    components = packages.components(parsed)

    def build_nodes(df: DataFrame, kind: str, ref: str, label: str) -> DataFrame:
        projected = df.selectExpr(
            "project_id", "file_id", f"'{kind}'", f"nvl({ref}, '')", label
        )
        return projected.toDF("project_id", *_NODE_KEYS, "label")

    def build_edges(
        df: DataFrame, kind: str, start: tuple, end: tuple, to_file_col="file_id"
    ) -> DataFrame:
        source, target = (
            [f"'{node_type}'", f"nvl({ref}, '')"] for node_type, ref in (start, end)
        )
        projected = df.selectExpr(
            "project_id", "file_id", *source, f"'{kind}'", to_file_col, *target
        )
        return projected.toDF(
            "project_id", *_NODE_KEYS, "edge_type", *_TARGET_NODE_KEYS
        )

    constraints = packages.constraints(parsed)
    for ref_col in ("from_ref", "to_ref"):
        task_refs = tasks.selectExpr("file_id", f"ref_id AS {ref_col}")
        constraints = constraints.join(task_refs, ["file_id", ref_col], "left_semi")
    callees = files.selectExpr(
        "project_id", "file_name AS called_name", "file_id AS callee"
    )
    calls = balanced_join(
        packages.package_calls(parsed), callees, ["project_id", "called_name"]
    )
    links = packages.component_links(parsed).dropna(subset=["start", "end"])

    all_nodes = [
        build_nodes(files, "package", "''", "file_name"),
        build_nodes(tasks, "executable", "ref_id", "task_name"),
        build_nodes(flows, "data_flow", "flow_ref", "flow_name"),
        build_nodes(components, "component", "ref_id", "component_name"),
    ]
    all_edges = [
        build_edges(tasks, "contains", ("package", "''"), ("executable", "ref_id")),
        build_edges(
            components, "contains", ("data_flow", "flow_ref"), ("component", "ref_id")
        ),
        build_edges(
            constraints,
            "control_flow",
            ("executable", "from_ref"),
            ("executable", "to_ref"),
        ),
        build_edges(
            links,
            "data_flow",
            ("component", "start.ref_id"),
            ("component", "end.ref_id"),
        ),
        build_edges(
            calls,
            "package_dependency",
            ("executable", "ref_id"),
            ("package", "''"),
            "callee",
        ),
    ]
    return Graph(
        smallest_per_key(union_all(all_nodes), _NODE_KEYS),
        union_all(all_edges).distinct(),
    )


def graph_statistics(projects: DataFrame, graph: Graph) -> DataFrame:
    """Count nodes and edges by type for each `project_id` in `projects`, even if it has none."""
    input_dfs = [
        projects.select("project_id"),
        graph.nodes.select("project_id", "node_type"),
        graph.edges.select("project_id", "edge_type"),
    ]
    agg_exprs = [
        *(
            f"count_if(node_type = '{kind}') AS {name}"
            for kind, name in NODE_COUNTS.items()
        ),
        "count(node_type) AS total_nodes",
        *(
            f"count_if(edge_type = '{kind}') AS {name}"
            for kind, name in EDGE_COUNTS.items()
        ),
        "count(edge_type) AS total_edges",
    ]
    return union_all(input_dfs).groupBy("project_id").agg(*map(F.expr, agg_exprs))


def dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the control flow, data flow and call dependencies in `package_files`."""
    return build_dependency_table(
        materialize(packages.read_files(spark, data_dir, ParseDepth.COMPONENTS))
    )


def dependency_graph(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the node and edge tables, and return the nodes left-joined to their outgoing edges."""
    graph = build_graph(
        materialize(packages.read_files(spark, data_dir, ParseDepth.COMPONENTS))
    )
    target = Warehouse(spark, warehouse)
    nodes, edges = run_together(
        spark,
        [
            lambda: target.table("graph_nodes").replace(graph.nodes),
            lambda: target.table("graph_edges").replace(graph.edges),
        ],
    )
    return nodes.drop("label").join(edges, ["project_id", *_NODE_KEYS], "left")


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes and edges in each project's dependency graph."""
    parsed = materialize(packages.read_files(spark, data_dir, ParseDepth.COMPONENTS))
    return graph_statistics(
        read_table(spark, data_dir, "package_files"), build_graph(parsed)
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List references to missing tasks, ports or packages, which are excluded from the graph."""
    parsed = materialize(packages.read_files(spark, data_dir, ParseDepth.COMPONENTS))
    file_keys = "project_id", "file_id"
    task_refs = packages.tasks(parsed).selectExpr("file_id", "ref_id AS missing_ref")
    package_names = parsed.filter(IS_PACKAGE).selectExpr(
        "project_id", "file_name AS missing_ref"
    )
    constraint_refs = packages.constraints(parsed).selectExpr(
        *file_keys, "owner_ref", "explode(array(from_ref, to_ref)) AS missing_ref"
    )
    call_refs = packages.package_calls(parsed).selectExpr(
        *file_keys, "ref_id owner_ref", "called_name missing_ref"
    )
    port_refs = packages.component_links(parsed).selectExpr(
        *file_keys,
        "flow_ref owner_ref",
        "stack(2, start_id, start, end_id, end) AS (missing_ref, port)",
    )
    unmatched_by_type = {
        "control_flow": find_unmatched_rows(
            constraint_refs, task_refs, task_refs.columns, null_safe=False
        ),
        "data_flow": port_refs.filter("port IS NULL").drop("port"),
        "package_dependency": find_unmatched_rows(
            call_refs, package_names, package_names.columns
        ),
    }
    dangling = union_all(
        df.withColumn("edge_type", F.lit(kind))
        for kind, df in unmatched_by_type.items()
    )
    return (
        dangling.select(*file_keys, "edge_type", "owner_ref", "missing_ref")
        .fillna("")
        .distinct()
    )


def package_call_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of package calls, with the status of each called file."""
    parsed = materialize(packages.read_files(spark, data_dir, ParseDepth.TASKS))
    # Traversal starts at a file id and continues by name, so a package in a cycle reaches itself.
    edges = packages.package_calls(parsed).selectExpr(
        "project_id",
        "explode(array('file:' || file_id, 'name:' || file_name)) AS src",
        "'name:' || called_name AS dst",
    )
    reachable = shortest_paths(
        edges, ["project_id"], starts="startswith(src, 'file:')"
    ).selectExpr(
        "project_id",
        "bigint(substr(src, 6)) AS file_id",
        "substr(dst, 6) AS called_name",
        "hops",
    )
    callees = parsed.filter(IS_PACKAGE).selectExpr(
        "project_id", "file_name AS called_name", "NOT malformed AS usable"
    )
    status = first_matching_name(
        {"ok": "usable", "malformed": "NOT usable"}, default="missing"
    )
    resolved = lookup(reachable, callees, ["project_id", "called_name"])
    return resolved.withColumn("called_status", status).drop("usable")


def task_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's topological level in its container; null in or downstream of a cycle."""
    parsed = materialize(packages.read_files(spark, data_dir, ParseDepth.TASKS))
    tasks = materialize(packages.distinct_tasks(parsed))
    container_keys = ["file_id", "parent_ref_id"]
    levels = topological_levels(
        packages.sibling_constraints(parsed, tasks), container_keys
    )
    task_levels = levels.selectExpr(
        "file_id", "node AS task_no", "level", "true AS linked"
    )
    return tasks.join(task_levels, ["file_id", "task_no"], "left").selectExpr(
        "file_id", "ref_id", "parent_ref_id", "if(linked, level, 1) AS run_step"
    )
