"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Writing a result there cuts its lineage in a way that outlives any executor. It also gives the
planner the true size of the result, which a chain of joins would otherwise only estimate.
"""

import tempfile
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.storage.filesystem import OwnedFolder, escape_glob

ROWS_PER_FILE = 100_000

_application_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadwright-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Allocate a unique scratch folder path that is cleaned up when the application exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = OwnedFolder(spark, get_shared_folder(spark), "loadwright")
        folder.remove_on_exit()
        _application_folders[app_id] = folder.path
    return OwnedFolder(spark, _application_folders[app_id], prefix)


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def observe_write(
    rows: DataFrame, measures: dict[str, str], write: Callable[[DataFrame], None]
) -> dict:
    """Call `write` on `rows` and return named SQL aggregates computed in the same pass."""
    if not measures:
        write(rows)
        return {}
    observation = Observation()
    metric_cols = [F.expr(expr).alias(name) for name, expr in measures.items()]
    write(rows.observe(observation, *metric_cols))
    return observation.get


def write_with_metrics(
    rows: DataFrame,
    path: str,
    measures: dict[str, str],
    partition_by: Sequence[str] = (),
) -> dict:
    """Write Parquet to a new folder and return the observed metrics."""

    def write(observed_df: DataFrame) -> None:
        observed_df.write.partitionBy(*partition_by).parquet(path)

    return observe_write(rows, measures, write)


@dataclass(frozen=True)
class Stored:
    """A materialized intermediate result and its write metrics."""

    rows: DataFrame
    measures: dict
    folder: OwnedFolder

    def replaced_by(self, rows: DataFrame, **measures: str) -> "Stored":
        """Materialize the next iteration's result, then delete this result's files."""
        next_result = store(rows, **measures)
        self.folder.remove()
        return next_result


def store(rows: DataFrame, partition_by: Sequence[str] = (), **measures: str) -> Stored:
    """Write `rows` to scratch storage, collecting metrics in the same pass."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "rows")
    metrics = write_with_metrics(rows, folder.path, measures, partition_by)
    return Stored(read_parquet(spark, rows.schema, folder.path), metrics, folder)


def materialize_partitioned(rows: DataFrame, column: str) -> Stored:
    """Write `rows` to scratch storage partitioned by `column`, for reading one value at a time.

    Filtering the input would require a full scan per value or, if the data is clustered, skew the
    work onto a few tasks. Instead, each value gets its own partition folder, with files small
    enough to be read in parallel by many tasks.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "rows")
    rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(column).parquet(
        folder.path
    )
    return Stored(read_parquet(spark, rows.schema, folder.path), {}, folder)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute `rows` once, for results that are read several times or must not change."""
    return store(rows, partition_by).rows
