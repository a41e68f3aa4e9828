"""Flat catalog tables of package tasks, components, columns, connections and parameters.

Missing string values default to ''. Malformed files are treated as empty and do not fail the job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.estate import classes, packages
from loadwright.estate.package_format import ParseDepth
from loadwright.estate.packages import IS_CONNECTION_FILE, IS_PACKAGE, IS_PARAMETER_FILE
from loadwright.functions.names import connection_setting, jdbc_url
from loadwright.functions.parsing import parse_integer
from loadwright.functions.scalars import first_matching_name, trim_white_space
from loadwright.operators.grouping import latest_per_key
from loadwright.operators.joins import balanced_join
from loadwright.storage.scratch import materialize
from loadwright.storage.warehouse import Warehouse

_TASK_STRING_COLUMNS = (
    "task_name",
    "creation_name",
    "executable_type",
    "description",
    "dts_id",
)
_CONNECTION_TYPES = {
    "jdbc": "contains(creation_name, 'OLEDB')",
    "file": "contains(creation_name, 'EXCEL')",
}
_USAGE_CONDITIONS = {
    "reads": classes.IS_SOURCE,
    "lookups": classes.IS_LOOKUP,
    "writes": classes.IS_DESTINATION,
}


def build_task_table(parsed: DataFrame) -> DataFrame:
    """Return one row per task at any depth; a package without tasks gets null task columns."""

    def string_field_expr(field: str, alias: str | None = None) -> str:
        return f"nvl2(task, coalesce(task.{field}, ''), NULL) AS {alias or field}"

    tasks = parsed.filter(IS_PACKAGE).withColumn("task", F.explode_outer("tasks"))
    return tasks.selectExpr(
        "project_id",
        "file_id",
        "left(file_name, length(file_name) - length('.dtsx')) AS package_name",
        "malformed",
        string_field_expr("ref_id"),
        string_field_expr("parent", "parent_ref_id"),
        "task.depth",
        *map(string_field_expr, _TASK_STRING_COLUMNS),
        "nvl2(task, task.disabled <=> 'True', NULL) AS disabled",
    )


def build_component_table(parsed: DataFrame) -> DataFrame:
    """Return one row per data flow component, with its role, port counts and `properties` map."""
    names = "array_distinct(array_compact(properties.name))"
    last_value = "element_at(filter(properties, each -> each.name = name), -1).text"
    components = packages.components(parsed).select(
        "file_id",
        "flow_ref",
        "ref_id",
        "component_name",
        "class_id",
        classes.role().alias("role"),
        packages.property_text("OpenRowset").alias("open_rowset"),
        packages.property_text("SqlCommand").alias("sql_command"),
        "connection_ref",
        F.expr("size(inputs) AS input_count"),
        F.expr("size(outputs) AS output_count"),
        F.expr(
            "size(filter(outputs, port -> port.is_error = 'true')) AS error_output_count"
        ),
        F.expr(
            f"map_from_arrays({names}, transform({names}, name -> {last_value})) AS properties"
        ),
    )
    return components.fillna("")


def build_column_table(parsed: DataFrame) -> DataFrame:
    """Return one row per component input or output column, with its ordinal within the port."""
    common_fields = "c.name, c.data_type, c.length, c.precision, c.scale, c.lineage_id, c.properties"

    def ports_expr(direction: str, is_error: str) -> str:
        columns = f"transform(port.columns, c -> struct({common_fields})) AS columns"
        port_fields = f"port.ref_id AS port_ref, '{direction}' AS direction, {is_error} AS is_error"
        return f"transform({direction}s, port -> struct({port_fields}, {columns}))"

    port_arrays = ports_expr("input", "false"), ports_expr(
        "output", "port.is_error <=> 'true'"
    )
    ports = packages.components(parsed).selectExpr(
        "file_id",
        "ref_id AS component_ref",
        f"inline(concat({', '.join(port_arrays)}))",
    )
    port_columns = ports.selectExpr(
        "*", "posexplode(columns) AS (place, column)"
    ).select(
        *ports.drop("columns").columns,
        F.expr("place + 1 AS ordinal"),
        F.expr("column.name AS column_name"),
        "column.data_type",
        parse_integer(F.col("column.length")).alias("max_length"),
        parse_integer(F.col("column.precision")).alias("num_precision"),
        parse_integer(F.col("column.scale")).alias("num_scale"),
        "column.lineage_id",
        packages.expression_text("column.properties").alias("expr_text"),
    )
    return port_columns.fillna("")


def build_connection_table(parsed: DataFrame) -> DataFrame:
    """Resolve each project's database and spreadsheet connections to one location per name.

    The last definition takes precedence. Project files sort after packages, with ties broken by
    file name and position within the file.
    """
    files = parsed.filter(f"{IS_PACKAGE} OR {IS_CONNECTION_FILE}")
    connections_expr = f"if({IS_PACKAGE}, connections, root_as_connection)"
    connections = files.selectExpr(
        "*", f"posexplode({connections_expr}) AS (place, connection)"
    )
    connections = connections.select(
        "project_id", "file_id", "file_name", "place", "connection.*"
    )
    classified = connections.withColumn(
        "connection_type", first_matching_name(_CONNECTION_TYPES)
    )
    workbook_path = trim_white_space(
        connection_setting("connection_string", "Data Source")
    )
    location = F.when(
        classified.connection_type == "jdbc", jdbc_url("connection_string")
    )
    supported = classified.filter("connection_type IS NOT NULL")
    supported = supported.withColumn("location", location.otherwise(workbook_path))

    normalized_name = F.expr(
        "replace(lower(coalesce(name, '')), ' ', '_') AS connection_name"
    )
    definition = "struct(connection_type, location, file_name AS defined_in)"
    priority = f"struct({IS_CONNECTION_FILE}, file_name, file_id, place)"
    resolved = supported.groupBy("project_id", normalized_name).agg(
        F.expr(f"max_by({definition}, {priority}) AS winner"),
        F.expr("count(*) AS definitions"),
    )
    projects_with_packages = parsed.filter(IS_PACKAGE).select("project_id").distinct()
    matched = balanced_join(
        resolved, projects_with_packages, ["project_id"], "left_semi"
    )
    return matched.select("project_id", "connection_name", "winner.*", "definitions")


def build_parameter_table(parsed: DataFrame) -> DataFrame:
    """Return each package's effective parameters; project parameters override its variables."""

    def extract_definitions(file_filter: str, array_col: str) -> DataFrame:
        exploded = parsed.filter(file_filter).selectExpr(
            "*", f"posexplode({array_col}) AS (place, definition)"
        )
        priority = f"struct({IS_PARAMETER_FILE} AS overrides, file_name, file_id, place) AS priority"
        return exploded.selectExpr(
            "project_id", "file_id", "definition.*", priority
        ).filter("name != ''")

    project_params = extract_definitions(IS_PARAMETER_FILE, "parameters").drop(
        "file_id"
    )
    project_params = latest_per_key(
        project_params, ["project_id", "name"], ["priority"]
    )
    package_ids = parsed.filter(IS_PACKAGE).select("project_id", "file_id")
    inherited_params = balanced_join(package_ids, project_params, ["project_id"])
    package_vars = extract_definitions(IS_PACKAGE, "variables").withColumn(
        "value", trim_white_space("value")
    )
    candidates = package_vars.unionByName(inherited_params)
    effective_params = latest_per_key(
        candidates, ["file_id", "name"], ["priority"]
    ).select(
        "project_id",
        "file_id",
        F.expr("name AS parameter_name"),
        F.expr("if(priority.overrides, 'project', 'package') AS origin"),
        "data_type",
        F.expr("value AS parameter_value"),
        "description",
    )
    return effective_params.fillna("")


def catalog_tasks(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the task table for `package_files`."""
    parsed = packages.read_files(spark, data_dir, ParseDepth.TASKS)
    return Warehouse(spark, warehouse).table("tasks").replace(build_task_table(parsed))


def catalog_components(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the component table for `package_files` and return it without the property map."""
    parsed = packages.read_files(spark, data_dir, ParseDepth.COMPONENTS)
    components = (
        Warehouse(spark, warehouse)
        .table("components")
        .replace(build_component_table(parsed))
    )
    return components.drop("properties")


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column table for `package_files`."""
    return build_column_table(packages.read_files(spark, data_dir, ParseDepth.COLUMNS))


def catalog_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connection table for `package_files`."""
    return build_connection_table(_read_settings(spark, data_dir))


def catalog_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameter table for `package_files`."""
    return build_parameter_table(_read_settings(spark, data_dir))


def package_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source, lookup and destination components per package and table or file."""
    components = packages.components(
        packages.read_files(spark, data_dir, ParseDepth.COMPONENTS)
    )
    dataset_name = F.coalesce(
        packages.component_file_path(), packages.component_table_name()
    )
    usages = components.filter(" OR ".join(_USAGE_CONDITIONS.values())).withColumn(
        "table_name", F.lower(dataset_name)
    )
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _USAGE_CONDITIONS.items()
    )
    resolved_usages = usages.filter("table_name != ''")
    return resolved_usages.groupBy("project_id", "file_id", "table_name").agg(*counts)


def _read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(packages.read_files(spark, data_dir, ParseDepth.SETTINGS))
