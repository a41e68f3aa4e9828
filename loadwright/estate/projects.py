"""End-to-end analysis of a folder of projects, producing the catalog, mappings and graph."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.estate import catalog, packages, validation
from loadwright.estate.dependencies import build_graph
from loadwright.estate.drafts import build_draft_mappings
from loadwright.estate.packages import IS_CONNECTION_FILE, IS_PACKAGE
from loadwright.estate.sheets import as_mapping_sheet
from loadwright.session import run_together
from loadwright.sources.exports import write_csv, write_json, write_parquet
from loadwright.sources.files import PATH, FileSet
from loadwright.storage import filesystem
from loadwright.storage.scratch import materialize, read_parquet
from loadwright.storage.warehouse import Warehouse

_MAPPING_KEYS = ("project_id", "file_id", "flow_ref", "destination_ref", "ordinal")


def read_project_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder containing one subfolder per project into a file table.

    `project_id` is the subfolder name ('' for top-level files); `file_id` is the relative path.
    """
    relative_path = F.regexp_replace(
        PATH, rf"\A(/[^/]+){{{filesystem.depth(spark, folder)}}}/", ""
    )
    files = FileSet.of(spark, folder).contents().withColumn("file_id", relative_path)
    return files.selectExpr(
        "regexp_extract(file_id, '^([^/]*)/') AS project_id",
        "file_id",
        "substring_index(file_id, '/', -1) AS file_name",
        "content AS file_text",
    )


def summarize_projects(
    files: DataFrame, parsed: DataFrame, mappings: DataFrame, findings: DataFrame
) -> DataFrame:
    """Return summary counts per project. Shared connection files count once per package."""
    flow_count_sql = (
        "size(filter(tasks, task -> contains(task.creation_name, 'Pipeline')))"
    )
    valid_package_filter = f"FILTER (WHERE {IS_PACKAGE} AND NOT malformed)"
    content_counts = parsed.groupBy("project_id").agg(
        F.expr(f"count_if({IS_PACKAGE}) AS packages"),
        F.expr(f"count_if({IS_PACKAGE} AND malformed) AS malformed_packages"),
        F.expr(f"sum(size(tasks)) {valid_package_filter} AS tasks"),
        F.expr(f"sum({flow_count_sql}) {valid_package_filter} AS flows"),
        F.expr(f"sum(size(connections)) {valid_package_filter} AS own_connections"),
        F.expr(
            f"count_if({IS_CONNECTION_FILE} AND NOT malformed) AS shared_connections"
        ),
    )
    mapping_counts = mappings.groupBy("project_id").agg(F.expr("count(*) AS mappings"))
    review_count = F.expr("count_if(requires_review) AS mappings_to_review")
    summary = files.select("project_id").distinct()
    for counts in (
        content_counts,
        mapping_counts,
        findings.groupBy("project_id").agg(review_count),
    ):
        summary = summary.join(counts, "project_id", "left")
    return summary.fillna(0).selectExpr(
        "project_id",
        "if(packages > 0, 'ok', 'no_packages') AS status",
        "packages",
        "malformed_packages",
        "tasks",
        "flows",
        "own_connections + packages * shared_connections AS connections",
        "mappings",
        "mappings_to_review",
    )


def analyze_projects(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    package: str | None = None,
    validate: bool = True,
) -> DataFrame:
    """Analyze every project under `folder`, optionally limited to packages named `package`.

    Each result is exported under `output`, overwriting any previous run. Malformed files and
    validation findings are reported but do not fail the job; if `validate` is false, there are no
    findings. Returns the summary, with one row per project.
    """
    files = read_project_folders(spark, folder)
    parsed_with_columns, parsed = packages.parse_and_materialize(
        packages.filter_by_package(files, package)
    )
    mappings = materialize(
        as_mapping_sheet(build_draft_mappings(parsed_with_columns), *_MAPPING_KEYS)
    )
    findings = validation.filter_flagged(
        validation.with_findings(mappings.filter(F.lit(validate)))
    )
    graph = build_graph(parsed)
    summary = summarize_projects(files, parsed, mappings, findings)
    exports = {
        "summary": (summary, write_parquet),
        "tasks": (catalog.build_task_table(parsed), write_parquet),
        "components": (catalog.build_component_table(parsed), write_parquet),
        "connections": (catalog.build_connection_table(parsed), write_parquet),
        "parameters": (catalog.build_parameter_table(parsed), write_parquet),
        "mappings": (mappings, write_csv),
        "findings": (findings, write_json),
        "graph_nodes": (graph.nodes, write_json),
        "graph_edges": (graph.edges, write_json),
        "malformed_files": (packages.malformed_files(parsed), write_csv),
    }
    warehouse = Warehouse(spark, output)
    jobs = (
        partial(warehouse.export(name).replace, *args) for name, args in exports.items()
    )
    summary_folder, *_ = run_together(spark, jobs)
    return read_parquet(spark, summary.schema, summary_folder)
