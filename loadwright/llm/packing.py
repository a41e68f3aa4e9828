"""Best-two-fit packing of documents into training sequences, splitting only oversized documents.

Packing depends only on the histogram of piece lengths. The histogram has fewer entries than a
sequence has tokens, so a single plan is computed from it for the whole corpus: a list of packing
patterns, each with a repeat count. Each piece then derives its sequence and offset from its rank.
The result is as dense as packing all pieces sequentially on one machine.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import to_binary_array, lengths_to_offsets, parent_indices
from loadwright.llm.bpe import Encoder
from loadwright.llm.chunks import Batches, iter_chunks, map_partitions
from loadwright.llm.frames import LIGHTWEIGHT_WRITE_CONF, keep, settings
from loadwright.llm.pretokenizer import pretokenizer
from loadwright.llm.vocabularies import Vocabulary
from loadwright.operators.ordering import sort_rows

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, eos_token_id: int, capacity: int = 1024
) -> DataFrame:
    """Pack documents, returning one row per `piece` with its `ids`, `sequence_id` and `offset`.

    Each document is tokenized and terminated with `eos_token_id`, so null or empty text yields
    only that token. Only documents longer than `capacity` are split; the first piece may be short
    and the rest are full. `start` is the piece's token offset within its document. Every row is
    packed, even if its `doc_id` is null or duplicated. Other columns are ignored. Sequence ids are
    unique but not consecutive.
    """
    pieces_df = _split_documents(
        docs, Encoder(vocabulary, pretokenizer()), eos_token_id, capacity
    )
    return pack_pieces(pieces_df, capacity)


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign pieces (`doc_id`, `piece`, and a `length` from 1 to `capacity`) to sequences."""
    columns = pieces_df.columns
    pieces_df = keep(
        pieces_df.withColumn("_serial", F.monotonically_increasing_id())
    ).rows
    short_df = pieces_df.filter(f"length < {capacity}")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in short_df.groupBy("length").count().collect():
        histogram[length] = count

    # Safe to broadcast: at most one row per distinct length per pattern, regardless of piece count.
    slots_df = F.broadcast(
        pieces_df.sparkSession.createDataFrame(_plan_slots(histogram))
    )
    sort_order = dict.fromkeys(["length", "doc_id", "_serial"], "asc")
    with settings(pieces_df.sparkSession, LIGHTWEIGHT_WRITE_CONF):
        ranked_df = sort_rows(short_df, sort_order, "_rank", start_after=-1)
    assigned_df = ranked_df.join(slots_df, "length").filter(
        "_rank BETWEEN first_rank AND last_rank"
    )
    packed_df = assigned_df.selectExpr(
        *columns,
        "first_sequence + (_rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (_rank - first_rank) % per_sequence * length AS offset",
    )
    full_df = pieces_df.filter(f"length = {capacity}")
    return packed_df.union(
        full_df.selectExpr(*columns, f"{histogram.sum()}L + _serial", "0L")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its pieces' start `offsets`."""
    parts = F.expr("sort_array(collect_list(struct(offset, ids))) AS parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.offset AS offsets",
        )
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern's piece lengths and the number of consecutive sequences using it.

    `histogram[n]` counts the pieces of length n; its last index is the capacity. Each sequence is
    filled greedily with the longest piece that fits. Its shortest piece is then replaced with two
    others if that leaves less unused space.
    """
    histogram = histogram.copy()
    while histogram.any():
        remaining = histogram.copy()
        lengths = []
        free_space = len(histogram) - 1
        while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
            longest = int(candidates[-1])
            count = min(int(remaining[longest]), free_space // longest)
            lengths += [longest] * count
            remaining[longest] -= count
            free_space -= count * longest

        reserved = np.zeros_like(histogram)
        pair = (
            _best_fit_pair(remaining, free_space + lengths[-1])
            if len(lengths) > 1
            else []
        )
        if sum(pair) > lengths[-1]:
            # The pattern repeats only while a piece of the replaced length is still available.
            reserved[lengths[-1]] = 1
            lengths[-1:] = pair
        used = np.bincount(lengths, minlength=len(histogram))
        repeats = int(((histogram - reserved)[lengths] // used[lengths]).min())
        histogram -= repeats * used
        yield lengths, repeats


def _best_fit_pair(histogram: np.ndarray, free_space: int) -> list[int]:
    """Return the two available lengths with the largest sum that fits `free_space`, or []."""
    lengths = np.repeat(np.arange(free_space), np.minimum(histogram[:free_space], 2))
    candidate_counts = np.searchsorted(lengths, free_space - lengths, side="right")
    pair_indices = np.minimum(candidate_counts, np.arange(len(lengths))) - 1
    totals = np.where(pair_indices >= 0, lengths + lengths[pair_indices], 0)
    if not totals.any():
        return []
    best_index = totals.argmax()
    return [int(lengths[best_index]), int(lengths[pair_indices[best_index]])]


def _plan_slots(histogram: np.ndarray) -> pa.Table:
    """Build the packing plan as a table of rank ranges, with pieces ranked by ascending length."""
    rows = []
    next_rank = lengths_to_offsets(histogram)
    sequence_id = 0
    for lengths, repeats in best_two_fit(histogram):
        offset = 0
        for length, count in Counter(lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            rows.append(
                (length, first_rank, next_rank[length] - 1, count, sequence_id, offset)
            )
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def _split_documents(
    docs: DataFrame, encoder: Encoder, eos_token_id: int, capacity: int
) -> DataFrame:
    def tokenize_and_split(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches, "text"):
            token_ids, offsets = encoder.encode(chunk["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_index = parent_indices(piece_counts)
            piece_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
            )
            stop = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(stop, capacity)
            pieces = to_binary_array(
                np.insert(token_ids, offsets[1:], eos_token_id),
                lengths_to_offsets(length),
            )
            yield chunk["doc_id"].take(
                doc_index
            ), piece_index, stop - length, length, pieces

    text_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return map_partitions(text_df, tokenize_and_split, _PIECE_SCHEMA)
