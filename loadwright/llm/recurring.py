"""Find all occurrences of duplicate keys in a very large collection of hashed keys.

A corpus has hundreds of shingles or anchors per document, and most are unique. They are shuffled
as arrays, one per chunk and bucket, and only duplicate keys are expanded into rows. Each chunk
sends at most two occurrences of a key to that key's bucket. Any others are known duplicates and
are salted evenly across the buckets, so hot keys cause little skew.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadwright.llm.arrays import changes, argsort_hashes, positions_in_runs, shifted
from loadwright.llm.chunks import Batches, map_partitions
from loadwright.llm.frames import shuffle_partitions

OCCURRENCES_PER_BUCKET = 1_000_000


class Occurrences(NamedTuple):
    """Unsigned hash keys, their integer payload arrays and a mask of known duplicates."""

    keys: np.ndarray
    details: Sequence[np.ndarray]
    known: np.ndarray | bool = False


def find_duplicate_keys(
    df: DataFrame,
    extract_keys: Callable[[Batches], Iterator[Occurrences]],
    columns: Sequence[str],
    estimated_count: int,
) -> DataFrame:
    """Return one row per occurrence of each duplicate key.

    `columns` names the key column, then the payload columns. `estimated_count` is the approximate
    total number of occurrences and only affects the number of partitions.
    """
    n_buckets = max(
        shuffle_partitions(df.sparkSession), estimated_count // OCCURRENCES_PER_BUCKET
    )

    def bucket_occurrences(batches: Batches) -> Iterator[tuple]:
        for keys, payload, known_duplicates in extract_keys(batches):
            key_order = argsort_hashes(keys)
            excess_indices = key_order[positions_in_runs(changes(keys[key_order])) >= 2]
            is_duplicate = np.zeros(len(keys), bool) | known_duplicates
            is_duplicate[excess_indices] = True
            bucket_ids = keys.copy()
            bucket_ids[excess_indices] += np.arange(
                len(excess_indices), dtype=np.uint64
            )
            bucket_ids = (bucket_ids % n_buckets).astype(np.min_scalar_type(n_buckets))

            order = np.argsort(bucket_ids, kind="stable")
            starts = np.flatnonzero(changes(bucket_ids[order]))
            offsets = np.append(starts, len(keys)).astype(np.int32)
            values = (
                is_duplicate,
                keys.view(np.int64),
                *(arr.astype(np.int64) for arr in payload),
            )
            lists = (
                pa.ListArray.from_arrays(offsets, column[order]) for column in values
            )
            yield bucket_ids[order[starts]], *lists

    def drop_unique_keys(batches: Batches) -> Iterator[list]:
        flat_batches = [
            [lists.flatten() for lists in batch.columns] for batch in batches
        ]
        if not flat_batches:
            return
        known_duplicates, keys, *payload = map(pa.chunked_array, zip(*flat_batches))
        hashes = keys.to_numpy().view(np.uint64)
        order = argsort_hashes(hashes)
        equals_previous = ~changes(hashes[order])
        is_duplicate = known_duplicates.to_numpy().copy()
        is_duplicate[order[equals_previous | shifted(equals_previous, -1)]] = True
        yield [column.to_numpy()[is_duplicate] for column in (keys, *payload)]

    array_ddl = ", ".join(f"{name} array<long>" for name in columns)
    bucketed = map_partitions(
        df, bucket_occurrences, f"bucket int, known array<boolean>, {array_ddl}"
    )
    shuffled = bucketed.repartitionById(n_buckets, "bucket").drop("bucket")
    return map_partitions(
        shuffled, drop_unique_keys, ", ".join(f"{n} long" for n in columns)
    )
