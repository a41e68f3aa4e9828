"""Test helpers for comparing results and building small input datasets."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    values = pa.array(list(rows), pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(values), spark_schema)


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Return the rows as a multiset, with doubles rounded to ten significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(normalize(tuple(row)) for row in rows)


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:3]}\n"
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def query(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the Parquet tables in `data_dir`; return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    columns, rows = query(data_dir, sql)
    assert actual.columns == columns
    assert_rows(actual, rows)


def read_table_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_tables(output_dir: Path, reference_dir: str, **tables: list[dict]) -> str:
    """Write each table as Parquet, using the schema of the same table in `reference_dir`."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = pq.ParquetDataset(f"{reference_dir}/{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_file(path: Path, content: str | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)
