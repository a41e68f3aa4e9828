"""Prune candidate pairs in large buckets of sets that share a signature, such as templated text.

Each token flips one bit of its set's bitmap. The Hamming distance between two bitmaps is then a
lower bound on the number of differing tokens, which prunes most pairs with no false negatives
(Sandes et al., "Bitmap filter: speeding up exact set similarity joins with bitwise operations",
2020). Each bucket is hash-partitioned into blocks, each task compares two blocks, and only the
pairs that pass the filter are emitted as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    to_binary_array,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    parent_indices,
)
from loadwright.llm.chunks import Batches, iter_chunks, map_partitions
from loadwright.llm.frames import keep, bloom_filter_by_key
from loadwright.llm.words import shingle_sets

BLOCK_SETS = 512

# A bitmap has 8 to 16 bits per token, capped at this many 64-bit words.
MAX_WORDS = 64


def filter_candidate_pairs(
    members: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return candidate (`src`, `dst`) pairs from different components that share a signature.

    `members` has one row per set and signature, with the signature's set count (`sets`), its
    `largest` component and the number of sets outside that component (`outsiders`). Each pair
    includes at least one set from outside the largest component.
    """
    bitmaps = keep(
        _build_bitmaps(bloom_filter_by_key(texts, members, "doc_id"), width)
    ).rows
    member_sql = "struct(doc_id, size, reach, component, component != largest AS is_outsider, bitmap)"

    def build_block_exprs(count_column: str) -> tuple[str, str]:
        num_blocks = f"ceil({count_column} / {BLOCK_SETS})"
        return (
            f"pmod(xxhash64(doc_id), {num_blocks})",
            f"explode(sequence(0, {num_blocks} - 1))",
        )

    (row_block, all_row_blocks), (col_block, all_col_blocks) = build_block_exprs(
        "outsiders"
    ), build_block_exprs("sets")
    with_bitmaps = members.join(bitmaps, "doc_id").withColumn(
        "member", F.expr(member_sql)
    )
    outside_largest = with_bitmaps.filter("member.is_outsider")
    left_df = outside_largest.selectExpr(
        "signature", row_block, all_col_blocks, "member", "NULL"
    )
    right_df = with_bitmaps.selectExpr(
        "signature", all_row_blocks, col_block, "NULL", "member"
    )
    grouped = (
        left_df.union(right_df)
        .toDF("signature", "i", "j", "a", "b")
        .groupBy("signature", "i", "j")
    )
    block_pairs = grouped.agg(
        F.collect_list("a").alias("a"), F.collect_list("b").alias("b")
    )

    def compare_blocks(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                if len(a) and len(b):
                    yield _candidate_pairs(a.values, b.values, percent)

    return map_partitions(
        block_pairs.select("a", "b"), compare_blocks, "src long, dst long"
    )


def _build_bitmaps(texts: DataFrame, width: int) -> DataFrame:
    def compute_bitmaps(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches, "text"):
            hashes, sizes = shingle_sets(chunk["text"], width)
            num_words = np.clip(
                2 ** np.frexp(sizes)[1].astype(np.int64) // 8, 1, MAX_WORDS
            )
            offsets = lengths_to_offsets(num_words)
            doc_idx = parent_indices(sizes)
            mixed_hashes = mix64(hashes)
            bitmaps = np.zeros(offsets[-1], np.uint64)
            word_idx = (
                offsets[doc_idx]
                + (mixed_hashes >> 6).view(np.int64) % num_words[doc_idx]
            )
            np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (mixed_hashes & 63))
            yield chunk["doc_id"], to_binary_array(bitmaps, offsets)

    return map_partitions(texts, compute_bitmaps, "doc_id long, bitmap binary")


def _candidate_pairs(
    left_block: pa.StructArray, right_block: pa.StructArray, percent: int
) -> tuple:
    fields = "doc_id", "size", "reach", "component", "is_outsider"
    a = {name: np.asarray(left_block.field(name))[:, None] for name in fields}
    b = {name: np.asarray(right_block.field(name)) for name in fields}
    size_sums = a["size"] + b["size"]
    is_candidate = (a["component"] != b["component"]) & (
        ~b["is_outsider"] | (a["doc_id"] < b["doc_id"])
    )
    is_candidate &= (
        np.minimum(a["reach"], b["reach"]) * (100 + percent) >= size_sums * percent
    )
    if is_candidate.any():
        bitmaps = [
            flat_bytes(block.field("bitmap")) for block in (left_block, right_block)
        ]
        num_words = min(np.diff(offsets).min() for _, offsets in bitmaps) // 8
        hamming_distances = np.zeros(is_candidate.shape, np.int32)
        for left, right in zip(
            *(_fold_bitmaps(*buffers, num_words) for buffers in bitmaps)
        ):
            hamming_distances += np.bitwise_count(left[:, None] ^ right)
        is_candidate &= hamming_distances * (100 + percent) <= size_sums * (
            100 - percent
        )
    i, j = np.nonzero(is_candidate)
    endpoints = a["doc_id"][i, 0], b["doc_id"][j]
    return np.maximum(*endpoints), np.minimum(*endpoints)


def _fold_bitmaps(data: np.ndarray, offsets: np.ndarray, num_words: int) -> np.ndarray:
    """XOR-fold each bitmap to `num_words` words and return an array with one row per word."""
    segments = np.frombuffer(data.tobytes(), np.uint64).reshape(-1, num_words)
    return np.bitwise_xor.reduceat(segments, offsets[:-1] // (8 * num_words)).T.copy()
