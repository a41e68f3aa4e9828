"""Generate draft mapping sheets by pairing source and destination columns by position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.estate import packages
from loadwright.estate.classes import IS_DESTINATION, IS_SOURCE
from loadwright.estate.package_format import ParseDepth
from loadwright.estate.packages import IS_PACKAGE
from loadwright.estate.sheets import as_mapping_sheet
from loadwright.functions.data_types import target_type
from loadwright.functions.names import data_source_file, table_name, target_or_default
from loadwright.operators.columns import union_all
from loadwright.operators.grouping import smallest_per_key
from loadwright.operators.joins import balanced_join
from loadwright.operators.lookups import find_unmatched_rows
from loadwright.session import run_together
from loadwright.sources.exports import write_csv, write_json
from loadwright.sources.tables import read_table
from loadwright.storage.scratch import materialize
from loadwright.storage.warehouse import Warehouse

SHEET_WRITERS = {"csv": write_csv, "json": write_json}


def derive_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive draft mappings from the `flow_components` table, using each flow's first source.

    Target columns default to the source columns if a destination lists no columns or the flow has
    no destination.
    """
    components = read_table(spark, data_dir, "flow_components")
    columns = F.expr(
        "transform(column_list, c -> struct(c.column_name AS name, c.data_type))"
    )
    table = table_name("open_rowset", "sql_command")
    sources = components.filter(IS_SOURCE).select(
        "flow_id",
        "component_no",
        "component_id",
        "flow_name",
        table.alias("source_table"),
        data_source_file("connection_string").alias("source_file"),
        columns.alias("source_columns"),
    )
    first_sources = smallest_per_key(
        sources, ["flow_id"], ["component_no", "component_id"]
    )
    first_sources = materialize(first_sources.filter("size(source_columns) > 0"))
    destinations = components.filter(IS_DESTINATION).select(
        "flow_id",
        F.expr("component_no AS destination_no"),
        table.alias("target_table"),
        columns.alias("listed"),
    )
    flows = union_all(
        [
            balanced_join(destinations, first_sources, ["flow_id"]),
            find_unmatched_rows(first_sources, destinations, ["flow_id"]),
        ]
    )
    target_columns = F.expr(
        "if(size(listed) > 0, listed, source_columns) AS target_columns"
    )
    return _pair_by_position(
        flows.select("*", target_columns), "flow_id", "destination_no"
    )


def build_draft_mappings(parsed: DataFrame) -> DataFrame:
    """Build draft mappings from parsed packages, processing flows row-wise to avoid a shuffle."""
    flows = packages.flows(parsed).withColumns(
        {
            "source": F.expr(
                "get(filter(components, c -> endswith(c.class_id, 'Source')), 0)"
            ),
            "destinations": F.expr(
                "filter(components, c -> endswith(c.class_id, 'Destination'))"
            ),
        }
    )
    output_port = "get(filter(source.outputs, port -> NOT port.is_error <=> 'true'), 0)"
    columns = f"transform({output_port}.columns, c -> struct(c.lineage_id, c.name, c.data_type))"
    with_source = flows.withColumns(
        {
            "source_table": packages.component_table_name("source.properties"),
            "source_file": packages.connection_data_source("source.connection_ref"),
            "source_columns": F.expr(columns),
        }
    ).filter("size(source_columns) > 0")
    paired = with_source.withColumn(
        "destination", F.explode_outer("destinations")
    ).withColumns(
        {
            "flow_ref": F.expr("coalesce(flow_ref, '')"),
            "destination_ref": F.expr("coalesce(destination.ref_id, '')"),
            "target_table": packages.component_table_name("destination.properties"),
            "target_columns": F.coalesce(
                packages.destination_columns("destination.inputs"), "source_columns"
            ),
        }
    )
    return _pair_by_position(
        paired, "project_id", "file_id", "flow_ref", "destination_ref"
    )


def extract_package_mappings(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    package: str | None = None,
    output_format: str = "csv",
) -> DataFrame:
    """Write a draft mapping sheet for `package_files`, optionally filtered by package name."""
    files = packages.filter_by_package(
        packages.read_file_table(spark, data_dir), package
    )
    return write_draft_sheet(files, Warehouse(spark, warehouse), output_format)


def write_draft_sheet(
    files: DataFrame, output: Warehouse, output_format: str
) -> DataFrame:
    """Export `mappings` and `malformed_files` as 'csv' or 'json', and return the mappings."""
    if output_format not in SHEET_WRITERS:
        raise ValueError(f"output_format must be one of {list(SHEET_WRITERS)}")
    writer = SHEET_WRITERS[output_format]
    package_files = files.filter(IS_PACKAGE)

    def write_mappings() -> DataFrame:
        parsed = packages.parse_files(package_files, ParseDepth.COLUMNS)
        mappings = materialize(build_draft_mappings(parsed).drop("project_id"))
        output.export("mappings").replace(as_mapping_sheet(mappings), writer)
        return mappings

    def write_malformed_report() -> None:
        # Re-parsing to validate the files is cheaper than materializing all their columns.
        validated = packages.parse_files(package_files, ParseDepth.NOTHING)
        output.export("malformed_files").replace(
            packages.malformed_files(validated), writer
        )

    return run_together(output.spark, [write_mappings, write_malformed_report])[0]


def _pair_by_position(flows: DataFrame, *key_cols: str) -> DataFrame:
    """Map each target column to a source column by position, falling back to the first one."""
    exploded = flows.selectExpr("*", "posexplode(target_columns) AS (place, target)")
    return exploded.select(
        *key_cols,
        F.expr("place + 1 AS ordinal"),
        "source_table",
        "source_file",
        F.expr(
            "source_columns[if(place < size(source_columns), place, 0)].name AS source_column"
        ),
        target_or_default("target_table", "flow_name").alias("target_table"),
        F.expr("target.name AS target_column"),
        target_type("target.data_type").alias("data_type"),
    )
