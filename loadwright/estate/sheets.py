"""Source listing and conflict detection for the mapping sheets in the `mapping_rows` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.functions.names import MAPPING_SOURCE, file_format
from loadwright.operators.columns import conform_to_schema
from loadwright.sources.tables import read_table

MAPPING_FIELDS = """
    source_table string, source_file string, source_column string,
    target_table string, target_column string, data_type string,
    transformation_rule string, validation_name string, transformation_name string,
    is_derived boolean
"""


def as_mapping_sheet(mappings: DataFrame, *key_columns: str) -> DataFrame:
    """Select `key_columns` and the `MAPPING_FIELDS`, defaulting missing fields to null or false."""
    schema = StructType(
        [*mappings.select(*key_columns).schema, *StructType.fromDDL(MAPPING_FIELDS)]
    )
    return conform_to_schema(mappings, schema).fillna({"is_derived": False})


def list_bronze_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and tables to ingest for each project, with their bronze table names."""
    sources = read_table(
        spark,
        data_dir,
        "mapping_rows",
        "project_id",
        "if(source_file != '', 'file', 'table') AS source_type",
        f"{MAPPING_SOURCE} AS source_name",
    ).filter("source_name IS NOT NULL")
    source_counts = sources.groupBy(*sources.columns).count()
    return source_counts.select(
        *sources.columns,
        F.when(source_counts.source_type == "file", file_format("source_name")).alias(
            "file_format"
        ),
        F.expr(
            "'bronze_' || translate(lower(source_name), '.-', '__') AS bronze_table"
        ),
        F.expr("count AS mapping_count"),
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target columns with multiple data types or conflicting mappings from the same source."""
    target_keys = ["target_table", "target_column"]
    mappings = read_table(
        spark,
        data_dir,
        "mapping_rows",
        *(f"lower({name}) AS {name}" for name in target_keys),
        "lower(nullif(data_type, '')) AS data_type",
        f"lower({MAPPING_SOURCE}) AS source",
        "struct(lower(nvl(source_column, '')), nvl(transformation_rule, '')) AS feed",
    ).filter("target_table != '' AND target_column != ''")
    type_counts = mappings.groupBy(*target_keys).agg(
        F.expr("count(*) AS mappings"),
        F.expr("count(DISTINCT data_type) AS type_count"),
    )
    sources = mappings.groupBy(*target_keys, "source").agg(
        F.expr("min(feed) != max(feed) AS ambiguous")
    )
    ambiguous_counts = sources.groupBy(*target_keys).agg(
        F.expr("count_if(ambiguous) AS ambiguous_sources")
    )
    return type_counts.join(ambiguous_counts, target_keys).filter(
        "type_count > 1 OR ambiguous_sources > 0"
    )
