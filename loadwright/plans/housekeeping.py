"""Compact small files in incrementally loaded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.storage.compaction import compact
from loadwright.storage.warehouse import Warehouse

MAX_FILE_ROWS = 5_000_000


def compact_table(
    spark: SparkSession,
    warehouse: str,
    name: str,
    max_rows: int = MAX_FILE_ROWS,
    vacuum: bool = True,
) -> DataFrame:
    """Compact a load table, report file and row counts, and return it with a `data_file` column.

    `vacuum` deletes superseded directories written by this application, so disable it while earlier
    queries are still reading them. Directories from other runs are reported as `removable`.
    """
    target = Warehouse(spark, warehouse)
    table = target.load_table(name)
    counts = compact(table, max_rows)
    if vacuum:
        table.remove_own_superseded()
    target.report(f"{name} compaction", counts | {"removable": table.superseded()})
    return table.read().withColumn("data_file", F.input_file_name())
