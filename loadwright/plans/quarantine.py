"""Quarantine invalid records so that the rest of a nightly load can proceed."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.operators.columns import conform_to_schema, union_all
from loadwright.session import run_together
from loadwright.storage.scratch import materialize
from loadwright.storage.warehouse import Warehouse

# `content` is the raw malformed line or the row as JSON. It is null for file-level errors.
SCHEMA = """
    load_date date, stage string, staging_table string, file_id bigint, source_file string,
    fault string, content string
"""


class Quarantine:
    """The `quarantine` table. A rerun overwrites the rows for the same load date and stage."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.load_table("quarantine")
        self._warehouse = warehouse

    def take_faulty(
        self, load_date: date, stage: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Quarantine rows with a non-null `fault` and return each table's valid rows."""
        jobs = (partial(materialize, df) for df in tables.values())
        tables = dict(zip(tables, run_together(self.table.spark, jobs)))
        invalid_df = union_all(
            _to_quarantine_records(df, stage, name) for name, df in tables.items()
        )
        metrics = self.table.put(
            invalid_df, f"{load_date} {stage}", row_count="count(*)"
        )
        self._warehouse.report(f"quarantine {load_date} {stage}", metrics)
        return {
            name: df.filter("fault IS NULL").drop("source_file", "content")
            for name, df in tables.items()
        }


def _to_quarantine_records(df: DataFrame, stage: str, table_name: str) -> DataFrame:
    quarantine_cols = {"stage": F.lit(stage), "staging_table": F.lit(table_name)}
    if "content" not in df.columns:
        data_cols = df.drop("file_id", "load_date", "fault").columns
        quarantine_cols["content"] = F.to_json(F.struct(*data_cols))
    invalid_df = df.filter("fault IS NOT NULL").withColumns(quarantine_cols)
    return conform_to_schema(invalid_df, StructType.fromDDL(SCHEMA))
