"""Parse the XML files of ETL projects into nested rows and extract their tasks and components.

A file table has `project_id`, `file_id`, `file_name` and `file_text`. A *package* (.dtsx) contains
*tasks*, which can be nested in containers to any depth. A *flow* is a task containing *components*
connected by *paths*, and a *call* is a task that runs another package in the same project.
Project-level connections (.conmgr) and parameters (.params) can also be defined in separate files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.estate.classes import OPENS_FILE
from loadwright.estate.package_format import ParseDepth, file_fields
from loadwright.functions.names import (
    data_source_file,
    file_location,
    table_name,
    path_basename,
)
from loadwright.functions.scalars import empty_to_null, null_to_empty, trim_white_space
from loadwright.operators.grouping import smallest_per_key
from loadwright.operators.python_rows import repartition_if_small
from loadwright.sources.tables import read_table
from loadwright.sources.xml import read_documents
from loadwright.storage.scratch import read_parquet, store

IS_PACKAGE = "endswith(file_name, '.dtsx')"
IS_CONNECTION_FILE = "endswith(file_name, '.conmgr')"
IS_PARAMETER_FILE = "endswith(file_name, '.params')"
IS_FLOW = "contains(creation_name, 'Pipeline')"

# Default values for attributes omitted from a precedence constraint.
CONSTRAINT_DEFAULTS = {
    "logical_and": "True",
    "constraint_value": "Success",
    "eval_op": "Constraint",
    "expr_text": "",
}


def parse_files(files: DataFrame, detail: ParseDepth) -> DataFrame:
    """Parse each package, connection and parameter file into a row with its contents as arrays."""
    supported_files = files.filter(
        f"{IS_PACKAGE} OR {IS_CONNECTION_FILE} OR {IS_PARAMETER_FILE}"
    )
    documents = supported_files.select(
        "project_id", "file_id", "file_name", "file_text"
    )
    return read_documents(documents, "file_text", file_fields(detail))


def parse_and_materialize(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse and materialize files, returning them with and without component column metadata.

    Column metadata is most of the stored data; the pruned schema lets scans skip it.
    """
    stored = store(parse_files(files, ParseDepth.COLUMNS))
    pruned_schema = parse_files(files, ParseDepth.COMPONENTS).schema
    return stored.rows, read_parquet(
        files.sparkSession, pruned_schema, stored.folder.path
    )


def read_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "package_files"))


def read_files(spark: SparkSession, data_dir: str, detail: ParseDepth) -> DataFrame:
    """Read and parse the `package_files` table."""
    return parse_files(read_file_table(spark, data_dir), detail)


def filter_by_package(files: DataFrame, name: str | None) -> DataFrame:
    """If `name` is given, with or without its file extension, filter out all other packages."""
    if name is None:
        return files
    return files.filter(
        ~F.expr(IS_PACKAGE) | files.file_name.isin(name, f"{name}.dtsx")
    )


def malformed_files(parsed: DataFrame) -> DataFrame:
    return parsed.filter("malformed").select("project_id", "file_id", "file_name")


def tasks(parsed: DataFrame) -> DataFrame:
    """Return one row per task, with its file's columns and its position in the file (`task_no`)."""
    exploded = parsed.filter(IS_PACKAGE).selectExpr(
        "*", "posexplode(tasks) AS (task_no, task)"
    )
    return exploded.selectExpr("* EXCEPT (tasks, task)", "task.*")


def package_calls(parsed: DataFrame) -> DataFrame:
    """Return one row per task that runs another package, whose name is in `called_name`."""
    caller_columns = "project_id", "file_id", "file_name", "ref_id"
    return (
        tasks(parsed)
        .select(*caller_columns, _called_name())
        .dropna(subset="called_name")
    )


def _called_name() -> Column:
    names = "called_package", "called_connection"
    return F.coalesce(*(empty_to_null(trim_white_space(n)) for n in names)).alias(
        "called_name"
    )


def distinct_tasks(parsed: DataFrame) -> DataFrame:
    """Deduplicate tasks by `ref_id`, the key constraints reference, keeping the first per file."""
    all_tasks = tasks(parsed).select(
        *("project_id", "file_id", "task_no", "depth", _called_name()),
        null_to_empty("ref_id").alias("ref_id"),
        null_to_empty("parent").alias("parent_ref_id"),
        F.expr("disabled <=> 'True' AS is_disabled"),
    )
    return smallest_per_key(all_tasks, ["file_id", "ref_id"], ["task_no"])


def sibling_constraints(parsed: DataFrame, known: DataFrame) -> DataFrame:
    """Return constraints between sibling `distinct_tasks`, from task number `src` to `dst`."""
    container_keys = ["file_id", "parent_ref_id"]
    predecessors = known.selectExpr(
        *container_keys, "ref_id AS from_ref", "task_no AS src"
    )
    successors = known.selectExpr(*container_keys, "ref_id AS to_ref", "task_no AS dst")
    with_predecessors = constraints(parsed).join(predecessors, ["file_id", "from_ref"])
    return with_predecessors.join(successors, [*container_keys, "to_ref"]).select(
        *container_keys, "src", "dst"
    )


def constraints(parsed: DataFrame) -> DataFrame:
    """Return one row per precedence constraint, with its package or container as `owner_ref`."""
    root_sql = "array(struct(root_ref AS owner_ref, root_constraints AS constraints))"
    containers_sql = (
        "transform(tasks, task -> struct(task.ref_id AS owner_ref, task.constraints))"
    )
    owners = parsed.filter(IS_PACKAGE).selectExpr(
        "project_id", "file_id", f"inline(concat({root_sql}, {containers_sql}))"
    )
    exploded = owners.selectExpr("* EXCEPT (constraints)", "inline(constraints)")
    return exploded.fillna(CONSTRAINT_DEFAULTS)


def flows(parsed: DataFrame) -> DataFrame:
    """Return one row per flow, keyed by `file_id` and `task_no`."""
    pipelines = tasks(parsed).filter(IS_FLOW)
    return pipelines.withColumnsRenamed(
        {"ref_id": "flow_ref", "task_name": "flow_name"}
    )


def components(parsed: DataFrame) -> DataFrame:
    """Return one row per component, with its flow's columns and its position (`component_no`)."""
    exploded = flows(parsed).selectExpr(
        "*", "posexplode(components) AS (component_no, component)"
    )
    return exploded.selectExpr("* EXCEPT (components, component)", "component.*")


def component_links(parsed: DataFrame) -> DataFrame:
    """Return one row per path, with its `start` and `end` components (null if unresolved).

    Each endpoint has its component's `no` and `ref_id`; `start.is_error` marks an error output.
    """

    def collect_endpoints(port_field: str, is_error: str) -> Column:
        endpoint_sql = f"struct(port.ref_id AS port_ref, no, component.ref_id, {is_error} AS is_error)"
        component_lambda = f"(component, no) -> transform(component.{port_field}, port -> {endpoint_sql})"
        return F.expr(f"flatten(transform(components, {component_lambda}))")

    endpoints = {
        "starts": collect_endpoints("outputs", "port.is_error <=> 'true'"),
        "ends": collect_endpoints("inputs", "false"),
    }
    paths = flows(parsed).withColumns(endpoints).selectExpr("*", "inline(paths)")
    return paths.selectExpr(
        *("project_id", "file_id", "task_no", "flow_ref", "start_id", "end_id"),
        "get(filter(starts, port -> port.port_ref = start_id), 0) AS start",
        "get(filter(ends, port -> port.port_ref = end_id), 0) AS end",
    )


def property_text(name: str, properties: str = "properties") -> Column:
    """Return the trimmed text of the last property called `name`, or '' if there is none."""
    last_match = F.expr(
        f"try_element_at(filter({properties}, each -> each.name = '{name}'), -1).text"
    )
    return null_to_empty(trim_white_space(last_match))


def component_table_name(properties: str = "properties") -> Column:
    """Return the name of the table that a component reads or writes, or null."""
    names = "OpenRowset", "SqlCommand"
    return table_name(*(property_text(name, properties) for name in names))


def connection_data_source(connection_ref: str = "connection_ref") -> Column:
    """Return the 'Data Source' of a component's connection, if defined in the same package."""
    return data_source_file(_find_connection(connection_ref).connection_string)


def component_file_path() -> Column:
    """Return the name of the file a component reads or writes; null for database components."""
    connection = _find_connection("connection_ref")
    is_database = connection.creation_name.rlike("OLEDB|ODBC|ADO").eqNullSafe(True)
    file_name = path_basename(file_location(connection.connection_string))
    return F.when(F.expr(OPENS_FILE) & ~is_database, empty_to_null(file_name))


def _find_connection(connection_ref: str) -> Column:
    return F.expr(
        f"get(filter(connections, each -> each.ref_id = {connection_ref}), 0)"
    )


def expression_text(properties: str, name: str = "expression") -> Column:
    """Return the trimmed text of a column's first `name` property (case-insensitive), or null."""
    first_match = F.expr(
        f"get(filter({properties}, each -> lower(each.name) = '{name}'), 0).text"
    )
    return trim_white_space(first_match)


def destination_columns(inputs: str = "inputs") -> Column:
    """Return each destination input's `lineage_id` with its target column's name and data type."""
    target_sql = "get(filter(port.external, each -> each.ref_id = c.external_id), 0)"
    mapping_sql = f"struct(c.lineage_id, {target_sql}.name AS name, {target_sql}.data_type AS data_type)"
    return F.expr(
        f"flatten(transform({inputs}, port -> transform(port.columns, c -> {mapping_sql})))"
    )
