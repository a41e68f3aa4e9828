"""Component and column lineage for the data flows in the `flow_components` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.estate import classes
from loadwright.functions.names import table_name
from loadwright.graphs.paths import shortest_paths
from loadwright.operators.grouping import smallest_per_key
from loadwright.operators.joins import balanced_join
from loadwright.sources.tables import read_table
from loadwright.storage.scratch import materialize

# Lineage ids are 32-bit, so these sentinel node ids cannot collide with a real one.
_COLUMN_WITHOUT_ID = 2**32
_ALL_DESTINATIONS = 2**32 + 1


def upstream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each component's transitive upstream components with the minimum hop count."""
    components = read_table(spark, data_dir, "flow_components")
    edges = components.selectExpr(
        "flow_id", "component_no AS src", "explode(upstream_nos) AS dst"
    )
    nodes = components.selectExpr("flow_id", "component_no AS dst").distinct()
    edges = balanced_join(edges, nodes, ["flow_id", "dst"], "left_semi")
    paths = shortest_paths(materialize(edges), ["flow_id"])
    return paths.toDF("flow_id", "component_no", "upstream_no", "hops")


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each destination column to its source columns, with the transformation rules applied.

    Uses the shortest path, breaking ties by input order. A destination column with no source
    still produces one row.
    """
    columns = _columns(read_table(spark, data_dir, "flow_components"))
    step = "struct(input_no, rule, derives)"
    paths = shortest_paths(
        _column_lineage_edges(columns), ["flow_id"], starts="is_destination", step=step
    )
    sources = columns.filter("is_source").selectExpr(
        "flow_id",
        "node AS dst",
        "lineage_id AS source_lineage_id",
        "column_name AS source_column",
    )
    targets = columns.filter("is_destination").selectExpr(
        "flow_id",
        "node AS src",
        "lineage_id AS target_lineage_id",
        "column_name AS target_column",
    )
    source_paths = paths.join(sources, ["flow_id", "dst"])
    rules_sql = "array_compact(reverse(route.rule))"
    return targets.join(source_paths, ["flow_id", "src"], "left").selectExpr(
        "flow_id",
        "target_lineage_id",
        "target_column",
        "source_lineage_id",
        "source_column",
        "hops",
        f"if(size({rules_sql}) > 0, array_join({rules_sql}, ' | '), NULL) AS transformation_rule",
        "array_contains(route.derives, true) AS is_derived",
    )


def unused_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source columns that no destination column depends on, directly or transitively."""
    columns = _columns(read_table(spark, data_dir, "flow_components"))
    # Link a virtual root to every destination column so that each flow needs only one traversal.
    root_edges = columns.filter("is_destination")
    root_edges = root_edges.selectExpr(
        "flow_id", f"{_ALL_DESTINATIONS} AS src", "node AS dst"
    )
    edges = _column_lineage_edges(columns).select(*root_edges.columns).union(root_edges)
    reachable = shortest_paths(edges, ["flow_id"], starts=f"src = {_ALL_DESTINATIONS}")
    sources = columns.filter("is_source").withColumnRenamed("node", "dst")
    unused = sources.join(reachable, ["flow_id", "dst"], "left_anti")
    return unused.select("flow_id", "component_no", "lineage_id", "column_name")


def _columns(components: DataFrame) -> DataFrame:
    """Return columns deduplicated by flow and lineage id (`node`), keeping the first occurrence."""
    exploded = components.withColumn(
        "table_name", table_name("open_rowset", "sql_command")
    )
    exploded = exploded.selectExpr("*", "posexplode(column_list) AS (place, column)")
    rule = classes.describe_transformation(
        exploded.column.expr_text, exploded.column.data_type, exploded.table_name
    )
    columns = exploded.select(
        "flow_id",
        F.expr(f"coalesce(column.lineage_id, {_COLUMN_WITHOUT_ID}) AS node"),
        "component_no",
        "component_id",
        "place",
        "column.lineage_id",
        "column.column_name",
        "column.input_ids",
        rule.alias("rule"),
        F.expr(f"{classes.IS_SOURCE} AS is_source"),
        F.expr(f"{classes.IS_DESTINATION} AS is_destination"),
        F.expr(f"{classes.IS_DERIVATION} IS TRUE AS derives"),
    )
    order_by = ["component_no", "component_id", "place"]
    return materialize(smallest_per_key(columns, ["flow_id", "node"], order_by))


def _column_lineage_edges(columns: DataFrame) -> DataFrame:
    """Return edges from each column to its input columns."""
    return columns.selectExpr(
        "*", "node AS src", "posexplode(input_ids) AS (input_no, dst)"
    )
