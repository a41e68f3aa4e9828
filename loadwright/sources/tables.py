"""Readers for input tables stored as `<name>.parquet` in a data folder or in a catalog database."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.functions.identifiers import quoted
from loadwright.storage import filesystem

# A `data_dir` such as 'catalog:sales' refers to a database instead of a folder.
CATALOG_PREFIX = "catalog:"

# By default, a file stream ignores files over a week older than the latest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def table_address(data_dir: str, name: str) -> str:
    if data_dir.startswith(CATALOG_PREFIX):
        return f"{data_dir}.{quoted(name)}"
    return f"{data_dir}/{name}.parquet"


def table_exists(spark: SparkSession, location: str) -> bool:
    if location.startswith(CATALOG_PREFIX):
        return spark.catalog.tableExists(location.removeprefix(CATALOG_PREFIX))
    return filesystem.exists(spark, location)


def read_table_at(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(filesystem.escape_glob(location))


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table, optionally selecting only the given columns or SQL expressions."""
    df = read_table_at(spark, table_address(data_dir, name))
    return df.selectExpr(*columns) if columns else df


def read_table_stream(spark: SparkSession, location: str) -> DataFrame:
    """Return a streaming DataFrame of the rows appended to a table."""
    if location.startswith(CATALOG_PREFIX):
        return spark.readStream.table(location.removeprefix(CATALOG_PREFIX))
    path = filesystem.escape_glob(location)
    schema = spark.read.parquet(path).schema
    if filesystem.is_file(spark, location):
        # A file stream requires a folder or a glob, so wrap a single file's name in a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(path)
    )
