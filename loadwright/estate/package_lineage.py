"""Column lineage extracted directly from package files.

Within a flow, a column is identified by the lineage id of the output that creates it. It depends
on the columns referenced in its properties, the inputs that a union or merge maps to it and, if it
is copied by a lookup, the lookup's join keys. Every join here is scoped to a single flow, whose
size is bounded by the size of its file.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.estate import classes, packages
from loadwright.estate.package_format import ParseDepth
from loadwright.estate.sheets import as_mapping_sheet
from loadwright.functions.data_types import target_type
from loadwright.functions.names import target_or_default
from loadwright.functions.scalars import empty_to_null, first_matching_name
from loadwright.graphs.levels import topological_levels
from loadwright.graphs.paths import shortest_paths
from loadwright.operators.grouping import smallest_per_key
from loadwright.session import run_together
from loadwright.storage.scratch import materialize

STEP_NAMES = {
    "Derived Column": classes.IS_DERIVATION,
    "Data Conversion": classes.IS_CONVERSION,
    "Lookup": classes.IS_LOOKUP,
}

_FLOW_KEYS = ["file_id", "task_no"]


def package_column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each destination column to its upstream source columns, or to null if it has none."""
    columns = materialize(
        _port_columns(packages.read_files(spark, data_dir, ParseDepth.COLUMNS))
    )
    targets = _target_columns(columns)
    target_ids = targets.selectExpr(*_FLOW_KEYS, "written AS src").distinct()
    upstream = _reached_from(target_ids, _column_lineage_edges(columns)).toDF(
        *_FLOW_KEYS, "written", "origin"
    )
    lineage = _join_within_flow(
        targets,
        _join_within_flow(upstream, _source_columns(columns), "origin"),
        "written",
        how="left",
    )
    return lineage[
        "file_id", "destination_ref", "target_column", "source_ref", "source_column"
    ]


def trace_package_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full mapping sheet, with every rule between a destination column and its origin.

    Returns one row per destination column and origin, where an origin is a source column or a
    column with no inputs, such as a constant. The rules are the expressions, conversions and
    lookups that create columns on any path between the two, plus any in-place updates applied to
    those columns before they are read on that path. Rules are listed in execution order.
    """
    parsed_with_columns, parsed = packages.parse_and_materialize(
        packages.read_file_table(spark, data_dir)
    )
    dfs = _port_columns(parsed_with_columns), packages.component_links(parsed)
    columns, links = run_together(spark, (partial(materialize, df) for df in dfs))
    links = links.selectExpr(
        *_FLOW_KEYS, "start.no AS src", "end.no AS dst", "start.is_error"
    ).dropna()

    targets = _target_columns(columns)
    edges = materialize(_column_lineage_edges(columns).distinct())
    target_ids = targets.selectExpr(*_FLOW_KEYS, "written AS src").intersect(
        _output_lineage_ids(columns)
    )
    upstream = materialize(_reached_from(target_ids, edges))
    # Traverse upstream from the target columns to find their origins, then downstream from those.
    origin_ids = upstream.selectExpr(*_FLOW_KEYS, "dst AS src").subtract(
        edges.select(*_FLOW_KEYS, "src")
    )
    downstream = _reached_from(
        origin_ids, edges.selectExpr(*_FLOW_KEYS, "dst AS src", "src AS dst")
    )
    origins = materialize(
        downstream.selectExpr(*_FLOW_KEYS, "dst AS lineage_id", "src AS origin")
    )
    column_reads = materialize(
        _join_within_flow(
            _upstream_column_reads(targets, upstream, edges), origins, "lineage_id"
        )
    )

    lineage = _join_within_flow(
        targets, origins.toDF(*_FLOW_KEYS, "written", "origin"), "written", how="left"
    )
    lineage = _join_within_flow(lineage, _source_columns(columns), "origin", how="left")
    rules = _rules_in_order(columns, links, column_reads)
    lineage = _join_within_flow(
        lineage, rules, "destination_no", "written", "origin", how="left"
    )
    key_columns = "file_id", "flow_ref", "destination_ref", "ordinal", "source_ref"
    return as_mapping_sheet(lineage, *key_columns)


def _join_within_flow(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    return left.join(right, [*_FLOW_KEYS, *keys], how)


def _port_columns(parsed: DataFrame) -> DataFrame:
    """Return one row per component input or output column, with its lineage references and rule.

    An input column takes the name and data type of the target column it is mapped to, if any.
    """
    join_keys_sql = (
        "filter(taken, c -> array_contains(c.properties.name, 'JoinToReferenceColumn'))"
    )
    components = packages.components(parsed).withColumns(
        {
            "table_name": packages.component_table_name(),
            "file_name": packages.component_file_path(),
            "targets": packages.destination_columns(),
            "taken": F.flatten("inputs.columns"),
        }
    )
    port_columns_sql = """
        inline(concat(
            transform(targets, (c, place) -> struct(
                false AS is_output, place, c.lineage_id, c.name, c.data_type,
                taken[place].properties
            )),
            transform(flatten(outputs.columns), (c, place) -> struct(
                true AS is_output, place, c.lineage_id, c.name, c.data_type, c.properties
            ))
        ))
    """
    with_join_keys = components.drop("properties").withColumn(
        "join_keys", F.expr(f"{join_keys_sql}.lineage_id")
    )
    columns = with_join_keys.selectExpr("*", port_columns_sql)

    lookup_inputs_sql = "if(array_contains(properties.name, 'CopyFromReferenceColumn'), join_keys, array())"
    assignments_sql = "filter(properties, each -> each.name = 'OutputColumnLineageID')"
    creation_rule = classes.describe_transformation(
        _expression(), columns.data_type, columns.table_name
    )
    update_rule = F.when(F.expr(classes.IS_DERIVATION), _expression())
    return columns.select(
        *(*_FLOW_KEYS, "flow_ref", "flow_name"),
        *("component_no", "ref_id", "class_id", "table_name", "file_name"),
        *("is_output", "place", "lineage_id", "name", "data_type"),
        F.array_union(
            _referenced_lineage_ids("properties"), F.expr(lookup_inputs_sql)
        ).alias("made_from"),
        _referenced_lineage_ids(assignments_sql).alias("assigned_to"),
        F.when(columns.is_output, creation_rule).otherwise(update_rule).alias("rule"),
    )


def _referenced_lineage_ids(properties: str) -> Column:
    combined_text = F.array_join(F.expr(f"{properties}.text"), " ")
    return F.regexp_extract_all(combined_text, F.lit(r"#\{([^}]*)\}"))


def _expression() -> Column:
    """Return a column's expression, preferring the friendly form (names instead of lineage ids)."""
    friendly_expr = packages.expression_text("properties", "friendlyexpression")
    return F.coalesce(
        empty_to_null(friendly_expr), packages.expression_text("properties")
    )


def _target_columns(columns: DataFrame) -> DataFrame:
    """Return one row per destination column, with its input's lineage id as `written`."""
    return columns.filter(f"{classes.IS_DESTINATION} AND NOT is_output").select(
        *_FLOW_KEYS,
        "flow_ref",
        F.expr("component_no AS destination_no"),
        F.expr("ref_id AS destination_ref"),
        F.expr("place + 1 AS ordinal"),
        target_or_default("table_name", "flow_name").alias("target_table"),
        F.expr("name AS target_column"),
        target_type("data_type").alias("data_type"),
        F.expr("lineage_id AS written"),
    )


def _source_columns(columns: DataFrame) -> DataFrame:
    """Return one row per source output column, with its lineage id as `origin`."""
    order_by = ["component_no", "place"]
    sources = columns.filter(f"{classes.IS_SOURCE} AND is_output").selectExpr(
        *_FLOW_KEYS,
        *order_by,
        "lineage_id AS origin",
        "ref_id AS source_ref",
        "table_name AS source_table",
        "file_name AS source_file",
        "name AS source_column",
    )
    return smallest_per_key(sources, [*_FLOW_KEYS, "origin"], order_by).drop(*order_by)


def _output_lineage_ids(columns: DataFrame) -> DataFrame:
    return columns.filter("is_output").selectExpr(*_FLOW_KEYS, "lineage_id AS src")


def _column_lineage_edges(columns: DataFrame) -> DataFrame:
    """Return edges from each column (`src`) to its inputs (`dst`), read by component `reader`."""
    component_keys = *_FLOW_KEYS, "component_no AS reader"
    outputs = columns.filter("is_output")
    inputs = columns.filter("NOT is_output")
    derived_edges = outputs.selectExpr(
        *component_keys, "lineage_id AS src", "explode(made_from) AS dst"
    )
    assigned_edges = inputs.selectExpr(
        *component_keys, "explode(assigned_to) AS src", "lineage_id AS dst"
    )
    return derived_edges.unionByName(
        _join_within_flow(
            assigned_edges, _output_lineage_ids(columns), "src", how="left_semi"
        )
    )


def _reached_from(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair each distinct `src` in `starts` with itself and every column reachable from it."""
    flagged_edges = materialize(
        _join_within_flow(
            edges, starts.withColumn("wanted", F.lit(True)), "src", how="left"
        )
    )
    paths = shortest_paths(flagged_edges, _FLOW_KEYS, starts="wanted").drop("hops")
    return paths.union(starts.select(*_FLOW_KEYS, "src", "src"))


def _upstream_column_reads(
    targets: DataFrame, upstream: DataFrame, edges: DataFrame
) -> DataFrame:
    """List every read of a `lineage_id` by a `reader` on the paths to each target column."""
    writes = targets.select(*_FLOW_KEYS, "destination_no", "written").distinct()
    dependencies = _join_within_flow(
        writes, upstream.toDF(*_FLOW_KEYS, "written", "src"), "written"
    )
    upstream_reads = _join_within_flow(dependencies, edges, "src").selectExpr(
        *writes.columns, "reader", "dst lineage_id"
    )
    destination_reads = writes.selectExpr(
        "*", "destination_no AS reader", "written AS lineage_id"
    )
    return upstream_reads.unionByName(destination_reads)


def _rules_in_order(
    columns: DataFrame, links: DataFrame, column_reads: DataFrame
) -> DataFrame:
    """Collect the rules that created or updated the columns read, per target column and origin."""
    steps = columns.filter("rule IS NOT NULL").select(
        *_FLOW_KEYS,
        *("is_output", "lineage_id", "rule"),
        F.expr("component_no AS step_no"),
        first_matching_name(STEP_NAMES).alias("step_name"),
    )
    creation_steps = _join_within_flow(
        column_reads, steps.filter("is_output"), "lineage_id"
    )
    visible_updates = _join_within_flow(
        steps.filter("NOT is_output"), _downstream_components(links), "step_no"
    )
    update_steps = _join_within_flow(
        column_reads, visible_updates, "lineage_id", "reader"
    )

    levels = topological_levels(links, _FLOW_KEYS).withColumnRenamed("node", "step_no")
    applied_steps = _join_within_flow(
        creation_steps.unionByName(update_steps), levels, "step_no", how="left"
    )
    step = "struct(isnull(level), level, step_no, lineage_id, rule, step_name)"
    group_keys = [*_FLOW_KEYS, "destination_no", "written", "origin"]
    sorted_steps = applied_steps.groupBy(*group_keys).agg(
        F.expr(f"sort_array(collect_set({step})) AS steps")
    )
    return sorted_steps.selectExpr(
        *group_keys,
        "array_join(steps.rule, ' | ') AS transformation_rule",
        "array_join(steps.step_name, ' | ') AS transformation_name",
        "array_contains(steps.step_name, 'Derived Column') AS is_derived",
    )


def _downstream_components(links: DataFrame) -> DataFrame:
    """Pair each component (`step_no`) with every `reader` that receives its transformed rows."""
    # Rows sent to an error output are not transformed, so each traversal starts from a virtual
    # copy of the component that has a negative id and only the non-error outputs.
    start_edges = links.filter("NOT is_error").withColumn("src", F.bitwise_not("src"))
    downstream = shortest_paths(links.union(start_edges), _FLOW_KEYS, starts="src < 0")
    return downstream.selectExpr(*_FLOW_KEYS, "~src AS step_no", "dst AS reader")
