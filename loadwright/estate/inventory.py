"""Reports on the names, data types and component classes used in the `flow_components` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.estate import classes
from loadwright.functions.data_types import safe_type, target_type
from loadwright.functions.names import data_source_file, table_name
from loadwright.operators.columns import union_all
from loadwright.sources.tables import read_table


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract table and file names from each component's rowset or SQL command and connection."""
    return read_table(spark, data_dir, "flow_components").select(
        "component_id",
        table_name("open_rowset", "sql_command").alias("table_name"),
        data_source_file("connection_string").alias("file_name"),
    )


def map_data_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column type in use to a target type, with a safer alternative if that is lossy."""
    types_sql = "explode(column_list.data_type) AS data_type"
    type_counts = (
        read_table(spark, data_dir, "flow_components", types_sql)
        .groupBy("data_type")
        .count()
    )
    return type_counts.select(
        "data_type",
        target_type("data_type").alias("target_type"),
        safe_type("data_type").alias("safe_type"),
        F.expr("count AS column_count"),
    )


def component_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each component class's uses and the flows where it is the only migration blocker."""
    components = read_table(spark, data_dir, "flow_components")
    is_supported = classes.role() != classes.OTHER_ROLE
    usage_counts = components.groupBy("flow_id", "class_id").agg(
        F.expr("count(*) AS components")
    )
    blockers = (
        usage_counts.filter(~is_supported)
        .groupBy("flow_id")
        .agg(
            F.expr("max(class_id) AS class_id"), F.expr("count(*) = 1 AS blocks_alone")
        )
    )
    by_class = union_all([usage_counts, blockers]).groupBy(
        "class_id", is_supported.alias("supported")
    )
    return by_class.agg(
        F.expr("sum(components) AS components"),
        F.expr("count(components) AS flows"),
        (F.sum("components") / components.count()).alias("share"),
        F.expr("count_if(blocks_alone) AS sole_blocker_flows"),
    )
