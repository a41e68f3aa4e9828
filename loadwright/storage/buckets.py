"""Parquet folders bucketed by key to avoid shuffles in joins and windows on that key.

Spark only reads bucketing metadata from the catalog, so each write and scan registers a temporary
external table for planning and then drops it. Dropping the table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.functions.identifiers import listed, quoted, text_literal
from loadwright.operators.python_rows import SMALLEST_SPLIT
from loadwright.storage.filesystem import escape_glob, qualify_path

BUCKET_BYTES = 128 * 2**20


class Buckets(NamedTuple):
    """A bucket spec that hashes rows into `count` buckets by the `keys` columns."""

    keys: Sequence[str]
    count: int

    @classmethod
    def fitting(cls, spark: SparkSession, keys: Sequence[str], size: int) -> "Buckets":
        """Return a bucket spec for `size` bytes, capped at the shuffle partition count."""
        parallelism = min(spark.sparkContext.defaultParallelism, size // SMALLEST_SPLIT)
        # Target at least two buckets: Spark does not treat a single partition as bucketed.
        num_buckets = max(parallelism, size // BUCKET_BYTES, 2)
        return cls(
            list(keys),
            min(num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        )

    @property
    def lacks_key(self) -> str:
        """A SQL predicate matching rows with a null in any key column."""
        return f"({' OR '.join(f'{quoted(key)} IS NULL' for key in self.keys)})"

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by bucket. Spark skips the shuffle if the partitioning already matches."""
        return rows.repartition(self.count, *map(quoted, self.keys))

    def save(self, bucketed_df: DataFrame, path: str) -> None:
        """Write rows already partitioned by bucket to a new folder, one sorted file per bucket."""
        writer = bucketed_df.write.bucketBy(self.count, *self.keys).sortBy(*self.keys)
        with _temporary_table(bucketed_df.sparkSession) as table:
            writer.saveAsTable(table, "parquet", path=path, __globPaths__=False)

    def scan(
        self,
        spark: SparkSession,
        schema: StructType,
        parent: str,
        folders: Sequence[str],
    ) -> DataFrame:
        """Read `folders` under `parent` as a single table with one partition per bucket."""
        location = f"{escape_glob(qualify_path(spark, parent))}/{{{','.join(folders)}}}"
        with _temporary_table(spark) as table:
            spark.sql(
                f"""CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({listed(self.keys)}) INTO {self.count} BUCKETS
                LOCATION {text_literal(location)}"""
            )
            return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table = f"loadwright_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
