"""Distributed sorting and row numbering that avoid a single-partition bottleneck."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import listed, quoted
from loadwright.operators.columns import union_all
from loadwright.operators.joins import balanced_join
from loadwright.storage.scratch import materialize

KEY_BUCKETS = 4096

_DIRECTIONS = {"asc": F.asc_nulls_last, "desc": F.desc_nulls_last}

# The low 33 bits of monotonically_increasing_id() hold the row's index within its partition.
ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def _sort_order(sort_keys: Mapping[str, str]) -> list[Column]:
    return [_DIRECTIONS[direction](name) for name, direction in sort_keys.items()]


def sort_rows(
    df: DataFrame,
    sort_keys: Mapping[str, str],
    position: str | None = None,
    start_after: int = 0,
) -> DataFrame:
    """Sort by `sort_keys`, each 'asc' or 'desc', with nulls last in either direction.

    If `position` is set, the order is instead recorded in a new first column of that name, with
    consecutive row numbers starting at `start_after` + 1.
    """
    sort_order = _sort_order(sort_keys)
    if position is None:
        return df.orderBy(*sort_order)

    # Break ties by input partition ID so that a hot sort key can span several range partitions.
    partitioned_df = df.withColumn("_origin", F.spark_partition_id())
    partitioned_df = partitioned_df.repartitionByRange(
        *sort_order, "_origin"
    ).sortWithinPartitions(*sort_order)
    # Range boundaries are resampled on every action, so materialize to keep them stable.
    columns = [quoted(name) for name in df.columns]
    index_exprs = (
        "spark_partition_id() AS _range",
        f"{ROW_INDEX_IN_PARTITION} AS _place",
    )
    indexed_df = materialize(partitioned_df.selectExpr(*columns, *index_exprs))
    partition_sizes = dict(indexed_df.groupBy("_range").count().collect())
    counts = (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0)))
    offsets = ", ".join(
        f"{n}L" for n in itertools.accumulate(counts, initial=start_after + 1)
    )
    return indexed_df.selectExpr(
        f"array({offsets})[_range] + _place AS {quoted(position)}", *columns
    )


def add_group_row_number(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Mapping[str, str],
    output_column: str,
) -> DataFrame:
    """Number rows from 1 within each group, ordered by `sort_keys`. Null is a valid group key.

    Unlike a window function, this distributes a large group across many tasks.
    """
    numbered_df = sort_rows(
        df, {quoted(key): "asc" for key in group_keys} | dict(sort_keys), output_column
    )
    offsets_df = numbered_df.groupBy(*map(quoted, group_keys)).agg(
        F.min(quoted(output_column)).alias("_first")
    )
    joined_df = balanced_join(numbered_df, offsets_df, group_keys, null_safe=True)
    row_number = F.expr(f"{quoted(output_column)} - _first + 1").alias(output_column)
    return joined_df.select(*map(quoted, df.columns), row_number)


def union_sorted(
    dfs: Sequence[DataFrame], sort_keys: Mapping[str, str], position: str | None = None
) -> DataFrame:
    """Union the inputs and sort the result, without joining or deduplicating rows."""
    return sort_rows(union_all(dfs), sort_keys, position)


def generate_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], key_column: str, start_after: int
) -> DataFrame:
    """Assign surrogate keys above `start_after` to rows unique by `natural_key`, in one shuffle.

    Rows are hashed into buckets, and each bucket assigns keys with a stride of `KEY_BUCKETS`. Keys
    depend only on the data, so they are deterministic across task retries, but have small gaps.
    Use `sort_rows` for gapless numbering, at the cost of a sort and a second pass.
    """
    bucket = f"pmod(xxhash64({listed(natural_key)}), {KEY_BUCKETS})"
    row_index = (
        f"row_number() OVER (PARTITION BY {bucket} ORDER BY {listed(natural_key)}) - 1L"
    )
    return df.withColumn(
        key_column,
        F.expr(f"{start_after + 1}L + ({row_index}) * {KEY_BUCKETS} + {bucket}"),
    )


def fill_null_surrogate_keys(
    df: DataFrame, key_column: str, start_after: int, num_partitions: int
) -> DataFrame:
    """Fill nulls in `key_column` with unique keys above `start_after`, without a shuffle.

    The input must be sorted within at most `num_partitions` partitions. Each partition assigns
    keys from its own disjoint sequence, so they are deterministic across task retries.
    """
    new_key = f"{start_after + 1}L + ({ROW_INDEX_IN_PARTITION}) * {num_partitions} + spark_partition_id()"
    return df.withColumn(
        key_column, F.expr(f"coalesce({quoted(key_column)}, {new_key})")
    )
