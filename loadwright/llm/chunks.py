"""Running array code in Spark tasks, on chunks of rows small enough to bound its memory."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.llm.arrays import changes, lengths_to_offsets

CHUNK_BYTES = 2**20
TRANSFER_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Divide texts into runs of about `chunk_bytes`. No text is ever cut."""
    starts = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    cuts = [*np.flatnonzero(changes(starts // chunk_bytes)).tolist(), len(values)]
    return [slice(start, stop) for start, stop in zip(cuts, cuts[1:])]


def iter_chunks(
    batches: Batches, column: str, chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    for batch in batches:
        for rows in chunk_slices(batch[column], chunk_bytes):
            yield batch[rows]


def map_partitions(
    rows: DataFrame, transform: Callable[[Batches], Iterator[Sequence]], schema: str
) -> DataFrame:
    """`mapInArrow` for a function that yields its columns as any fitting arrays or lists."""
    fields = StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Batches) -> Batches:
        for columns in transform(filter(len, batches)):
            arrays = [
                pa.array(column, field.type) for column, field in zip(columns, arrow)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    run.__name__ = transform.__name__
    _prepare(rows.sparkSession)
    return rows.mapInArrow(run, fields)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    combine: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Call `combine` on the rows of each `key` that both sides have, which must be few enough."""
    fields = StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(first, second):
        if not len(first) or not len(second):
            return arrow.empty_table()
        return pa.Table.from_arrays(list(combine(first, second)), schema=arrow)

    run.__name__ = combine.__name__
    _prepare(left.sparkSession)
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(run, fields)


def chunked_text_udf(
    compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that calls `compute` on chunks, sized by its first argument."""

    def run(*columns):
        parts = chunk_slices(columns[0]) or [slice(0, 0)]
        return pa.concat_arrays(
            [compute(*(column[rows] for column in columns)) for rows in parts]
        )

    run.__name__ = compute.__name__
    _prepare(SparkSession.active())
    return F.arrow_udf(run, returns)


def _prepare(spark: SparkSession) -> None:
    """Send code along with tasks, and have the session hand over rows a few megabytes at a time."""
    cloudpickle.register_pickle_by_value(sys.modules["loadwright"])
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, TRANSFER_BYTES)
