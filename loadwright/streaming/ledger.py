"""Audit log of all landed files, with detection of duplicate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.columns import empty_dataframe
from loadwright.operators.joins import balanced_join
from loadwright.sources.landing import parse_delivery_path
from loadwright.sources.listing import hash_files
from loadwright.streaming.landed import LandedFilesJob

SCHEMA = """
    file_id bigint, load_date date, site string, feed string, file_name string,
    size_bytes bigint, content_sha256 string, path string, _ingestion_time timestamp_ntz
"""

_DELIVERY_DEDUP_KEYS = ["site", "feed", "content_sha256"]


class LandingLedger(LandedFilesJob):
    """Records each landed file once, even if it is empty, corrupt or matches no feed."""

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        if load_id in self.table.loads:
            return
        entries_df = hash_files(batch_df, self.source).select(
            *parse_delivery_path(self.spark, "path"),
            F.col("size").alias("size_bytes"),
            F.col("sha256").alias("content_sha256"),
            "path",
            F.localtimestamp().alias("_ingestion_time"),
        )
        metrics = self.table.put(
            entries_df, load_id, gone="count_if(size_bytes IS NULL)"
        )
        self._report_gone(load_id, metrics["gone"])

    def read(self) -> DataFrame:
        """Return all entries, linking duplicates to originals via `repeat_of` and `original_path`.

        Among files with the same site, feed and content, the original has the earliest date, then
        the lowest ID. It may arrive last, so it is resolved on read and entries stay immutable.
        """
        entries_df = (
            self.table.read() if self.exists() else empty_dataframe(self.spark, SCHEMA)
        )
        earliest_file = F.expr("min(struct(load_date, file_id, path)) AS original")
        originals_df = (
            entries_df.filter("size_bytes IS NOT NULL")
            .groupBy(*_DELIVERY_DEDUP_KEYS)
            .agg(earliest_file)
        )
        joined_df = balanced_join(
            entries_df, originals_df, _DELIVERY_DEDUP_KEYS, "left", null_safe=True
        )
        return joined_df.selectExpr(
            *entries_df.drop("path", "_ingestion_time").columns,
            "if(original.path != path, original.file_id, NULL) AS repeat_of",
            "_ingestion_time",
            "path",
            "nullif(original.path, path) AS original_path",
        )
