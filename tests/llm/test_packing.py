import itertools
import math
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadwright.llm import jobs
from loadwright.llm.packing import assemble_sequences, best_two_fit, pack_documents
from loadwright.llm.vocabularies import read_vocabulary, tokenizer_file
from tests.llm.samples import documents, generate_text
from tests.support import assert_rows, read_table_rows


def pack_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        free_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= free_capacity
        ]
        if pairs and len(current_bin) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            for length in best_pair:
                remaining.remove(length)
            remaining, current_bin = sorted(
                [*remaining, current_bin[-1]], reverse=True
            ), [*current_bin[:-1], *best_pair]
        bins.append(current_bin)
    return bins


def get_planned_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [chunk_lengths for chunk_lengths, repeats in plan for _ in range(repeats)]


def expected_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.TOKENIZER_FILE))
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [
            0,
            *range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity),
        ]
        for chunk_index, (start, stop) in enumerate(itertools.pairwise(boundaries)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    zlib.crc32(token_ids[start:stop]),
                )
            )
    return chunks


def validate_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Assert that sequences are contiguous and within capacity, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_swaps_smallest_chunk_for_pair_to_reduce_sequence_count():
    assert get_planned_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 20), st.integers(1, 9)), max_size=8))
def test_histogram_plan_matches_sequential_packing(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    assert get_planned_bins(lengths, 20) == pack_sequentially(lengths, 20)


def test_packs_all_edge_case_rows(spark):
    vocabulary = read_vocabulary(tokenizer_file(jobs.TOKENIZER_FILE))
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(1, 900)),
    ]
    rows += [(10 + count, " a" * count) for count in (14, 15, 16, 31, 32)]
    packed_df = pack_documents(documents(spark, rows), vocabulary, 2, capacity=16)
    chunks_df = packed_df.selectExpr("doc_id", "piece", "start", "length", "crc32(ids)")
    assert_rows(chunks_df, expected_chunks(rows, 16))
    assembled_lengths = [
        len(row.ids) // 4 for row in assemble_sequences(packed_df).collect()
    ]
    assert sorted(assembled_lengths) == sorted(
        validate_sequence_lengths(packed_df.collect(), 16)
    )
    assert pack_documents(documents(spark, []), vocabulary, 2).collect() == []


def test_job_sequence_count_is_near_lower_bound(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    packed_rows = jobs.pack_sequences(spark, data_dir).collect()
    assert_rows([row[:5] for row in packed_rows], expected_chunks(rows, 1024))
    lengths = validate_sequence_lengths(packed_rows, 1024)
    lower_bound = max(
        math.ceil(sum(lengths) / 1024), sum(row.length > 512 for row in packed_rows)
    )
    assert len(lengths) <= 1.005 * lower_bound + 1
