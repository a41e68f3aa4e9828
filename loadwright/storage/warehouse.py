"""Warehouse root directory containing tables, the reject log and job reports."""

import logging
from collections.abc import Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.grouping import summarize_loads
from loadwright.storage.keyed import KeyedTable
from loadwright.storage.records import RecordLog
from loadwright.storage.scratch import materialize, new_scratch_folder
from loadwright.storage.tables import Export, LoadTable, SnapshotTable

log = logging.getLogger(__name__)


class Warehouse:
    """Tables stored under `folder`. If omitted, they persist only until the application ends."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_folder(spark, "warehouse").path
        self.reports = RecordLog(spark, self.path("reports"))
        self.reject_log = self.load_table("reject_log")

    def path(self, name: str) -> str:
        """Return a table's path. Names may come from a mapping sheet, so separators are escaped."""
        return f"{self.folder}/{quote(name, safe='')}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), partition_by)

    def load_table(self, name: str) -> LoadTable:
        return LoadTable(self.spark, self.path(name))

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys)

    def export(self, name: str) -> Export:
        return Export(self.spark, self.path(name))

    def report(self, subject: str, details: dict, level: int = logging.INFO) -> None:
        """Log a job report and persist it for `reports.latest(subject)`."""
        log.log(level, "%s: %s", subject, details)
        self.reports.append(subject, details)

    def log_rejects(
        self, rejected_df: DataFrame, replaced_loads: Sequence[str] = ()
    ) -> None:
        """Append to the reject log. Retrying a package's load overwrites that load's records."""
        load_id = F.expr("date(error_date) || ' ' || error_package")
        self.reject_log.put_each(rejected_df, load_id, replaced_loads)

    def reload_latest_clean(
        self,
        name: str,
        validated_df: DataFrame,
        columns: Sequence[str],
        where: str = "true",
        delivered: Sequence[date] = (),
    ) -> DataFrame:
        """Reload a table from the latest `load_date` in `validated_df` that has no `fault`.

        Invalid loads are reported and never written. Returns all rows with a `load_ok` flag.
        A `delivered` date with no rows counts as an empty load, which truncates the table.
        """
        validated_df = materialize(validated_df)
        load_stats = summarize_loads(
            validated_df, "load_date", faults="count(fault)", example="min(fault)"
        )
        rejected_loads = {
            str(day): stats for day, stats in load_stats.items() if stats["faults"]
        }
        load_dates = sorted({*load_stats, *delivered}, key=lambda day: day or date.min)
        valid_dates = [day for day in load_dates if str(day) not in rejected_loads]
        if rejected_loads:
            self.report(f"{name} refused loads", rejected_loads, logging.WARNING)
        if valid_dates:
            latest_df = validated_df.filter(
                F.col("load_date") == valid_dates[-1]
            ).filter(where)
            self.table(name).reload(latest_df.select(*columns), str(valid_dates[-1]))
        return validated_df.withColumn("load_ok", F.col("load_date").isin(valid_dates))
