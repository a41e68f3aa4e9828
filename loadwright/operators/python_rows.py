"""Row-level Python transforms for the few operations that have no built-in Spark function."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import loadwright
from loadwright.operators.joins import estimate_size_bytes

Batches = Iterator[pa.RecordBatch]

# Spark's minimum file split size, in bytes.
SMALLEST_SPLIT = 4 * 2**20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to use all cores, to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * SMALLEST_SPLIT
        else df
    )


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Run `mapInArrow`, pickling this package by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(loadwright)
    return df.mapInArrow(transform, schema.toNullable())


def map_row_stream(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: StructType,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Pass each partition to `transform` as tuples and stream its output in Arrow batches."""
    row_type = pa.struct(to_arrow_schema(schema.toNullable()))

    def process_partition(batches: Batches) -> Batches:
        arrow_rows = (row for batch in batches for row in zip(*batch.columns))
        results = transform(tuple(value.as_py() for value in row) for row in arrow_rows)
        while chunk := list(itertools.islice(results, batch_rows)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return map_batches(df, process_partition, schema)


def flat_map_rows(
    df: DataFrame,
    transform: Callable[..., Iterable[tuple]],
    schema: StructType,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Call `transform` with each row's values and emit one row per tuple it yields."""

    def flat_map_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return itertools.chain.from_iterable(itertools.starmap(transform, rows))

    return map_row_stream(df, flat_map_partition, schema, batch_rows)
