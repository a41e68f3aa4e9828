"""Byte-level BPE encoding and decoding.

Token ids and offsets are stored as packed little-endian unsigned 32-bit integers, which a training
loader can memory-map without parsing. Special tokens are never inserted. One that appears in the
text gets its id if the vocabulary lists it as an added token (JSON files do; rank files do not).
"""

import heapq
import itertools
import re
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from loadwright.llm.chunks import chunked_text_udf
from loadwright.llm.pretokenizer import Pretokenizer, pretokenizer
from loadwright.llm.vocabularies import Vocabulary

PACKED_DTYPE = np.dtype("<u4")

CACHED_PIECES = 400_000

# Longer pieces are rare, so they are merged individually with a heap and are not cached.
SHORT_PIECE_LENGTH = 96

_NO_MERGE = np.iinfo(np.int64).max
_ID_MASK = 2**32 - 1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text`, adding `ids` and `offsets` (the starting byte offset of each token).

    Rows are encoded independently, without a shuffle. Null or empty text produces no tokens, and
    invalid UTF-8 is read as U+FFFD. Existing `ids` and `offsets` columns are overwritten.
    """
    encoder = Encoder(vocabulary, pretokenizer())

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids, row_offsets = encoder.encode(texts)
        columns = to_binary_array(ids, row_offsets), _token_starts(
            vocabulary.tokens, ids, row_offsets
        )
        return pa.StructArray.from_arrays(columns, ["ids", "offsets"])

    tokens = chunked_text_udf(encode_texts, "ids binary, offsets binary")(
        F.make_valid_utf8("text")
    )
    return docs.withColumns({"ids": tokens["ids"], "offsets": tokens["offsets"]})


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column. Null ids decode to empty bytes.

    If a row has `offsets`, they are validated against the decoded token positions. A mismatch or
    an unknown id means the ids came from a different vocabulary, and fails the job.
    """
    tokens = vocabulary.tokens

    def decode_ids(packed_ids: pa.Array, offsets: pa.Array) -> pa.Array:
        data, row_offsets = flat_bytes(packed_ids)
        ids = data.view(PACKED_DTYPE)
        row_offsets = row_offsets // PACKED_DTYPE.itemsize
        token_bytes = tokens.take(ids)
        has_mismatch = pc.any(
            pc.not_equal(offsets, _token_starts(tokens, ids, row_offsets))
        ).as_py()
        if token_bytes.null_count or has_mismatch:
            raise ValueError("these ids were not made with this vocabulary")
        text, starts = flat_bytes(token_bytes)
        return to_binary_array(text, starts[row_offsets])

    offsets = (
        F.col("offsets") if "offsets" in rows.columns else F.lit(None).cast("binary")
    )
    return rows.withColumn(
        "decoded", chunked_text_udf(decode_ids, "binary")("ids", offsets)
    )


def _token_starts(
    tokens: pa.Array, ids: np.ndarray, row_offsets: np.ndarray
) -> pa.Array:
    starts = lengths_to_offsets(pc.binary_length(tokens).fill_null(0).to_numpy()[ids])
    relative_starts = starts[:-1] - np.repeat(
        starts[row_offsets[:-1]], np.diff(row_offsets)
    )
    return to_binary_array(relative_starts.astype(PACKED_DTYPE), row_offsets)


class Encoder:
    """Encodes chunks of texts within one task, merging each distinct piece only once."""

    def __init__(self, vocabulary: Vocabulary, splitter: Pretokenizer):
        self._vocabulary = vocabulary
        self._splitter = splitter
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = flat_bytes(texts)
        piece_offsets = self._piece_offsets(texts)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids, id_offsets = flat_bytes(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        first_pieces = np.searchsorted(piece_offsets, text_offsets)
        return ids.view(PACKED_DTYPE), id_offsets[first_pieces] // PACKED_DTYPE.itemsize

    def _piece_offsets(self, texts: pa.Array) -> np.ndarray:
        """Return piece offsets, keeping added tokens whole and pretokenizing each side separately."""
        added_tokens = sorted(self._vocabulary.added, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, added_tokens)))
        data, offsets = flat_bytes(texts)
        if not added_tokens or not pattern.search(data):
            return self._splitter.piece_offsets(texts)
        text_spans = itertools.pairwise(offsets.tolist())
        token_spans = [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ]
        starts, stops = np.array(token_spans, np.int64).reshape(-1, 2).T
        segments = to_binary_array(
            data, np.unique(np.concatenate([offsets, starts, stops]))
        )
        boundaries = self._splitter.piece_offsets(segments.cast(pa.string()))
        return np.setdiff1d(boundaries, concat_ranges(starts + 1, stops - starts - 1))

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        keys = pieces.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._cache.get, keys.tolist()), object, len(keys))
        is_short = pc.binary_length(pieces).to_numpy() <= SHORT_PIECE_LENGTH
        cache_misses = np.flatnonzero(is_short & ~packed_ids.astype(bool))
        packed_ids[cache_misses] = self._merge_short(
            pieces.take(cache_misses)
        ).to_numpy(zero_copy_only=False)
        if len(self._cache) > CACHED_PIECES:
            self._cache.clear()
        self._cache.update(
            zip(keys[cache_misses].tolist(), packed_ids[cache_misses].tolist())
        )
        for i in np.flatnonzero(~is_short):
            packed_ids[i] = self._merge_long(keys[i])
        added_tokens = self._vocabulary.added
        for i in np.flatnonzero(
            pc.is_in(pieces, pa.array(list(added_tokens), pieces.type))
        ):
            packed_ids[i] = np.array(added_tokens[keys[i]], PACKED_DTYPE).tobytes()

        merged_ids = pa.array(packed_ids, pa.binary())
        if not self._vocabulary.whole_pieces:
            return merged_ids
        vocab_ids = pc.index_in(pieces, self._vocabulary.tokens)
        whole_piece_ids = to_binary_array(
            vocab_ids.fill_null(0).to_numpy().astype(PACKED_DTYPE),
            np.arange(len(keys) + 1),
        )
        return pc.if_else(vocab_ids.is_valid(), whole_piece_ids, merged_ids)

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        all_bytes = to_binary_array(np.arange(256, dtype=np.uint8), np.arange(257))
        return (
            pc.index_in(all_bytes, self._vocabulary.tokens).to_numpy().astype(np.int64)
        )

    @cached_property
    def _pair_table(self) -> tuple[pd.Index, np.ndarray]:
        """Token pairs and their packed merges: rank in the high 32 bits, merged id in the low 32."""
        left, right, rank, merged = self._vocabulary.merges.astype(np.int64).T
        return pd.Index(left << 32 | right), np.append(rank << 32 | merged, _NO_MERGE)

    @cached_property
    def _pair_dict(self) -> dict[int, int]:
        pairs, merges = self._pair_table
        return dict(zip(pairs.tolist(), merges.tolist()))

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, merges = self._pair_table
        return merges[pairs.get_indexer((left << 32 | right).ravel())].reshape(
            left.shape
        )

    def _merge_short(self, pieces: pa.Array) -> pa.Array:
        """Apply vectorised merges, each step using a matrix of pieces with `width` tokens left."""
        data, offsets = flat_bytes(pieces)
        ids = self._byte_ids[data]
        counts = np.diff(offsets)
        lengths = counts.copy()
        max_width = counts.max(initial=1)
        rows = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int64)
        merges = np.empty((0, max_width - 1), np.int64)
        for width in range(max_width, 1, -1):
            columns = np.arange(width)
            new_rows = np.flatnonzero(lengths == width)
            new_tokens = ids[offsets[new_rows, None] + columns]
            rows = np.concatenate([rows, new_rows])
            tokens = np.concatenate([tokens, new_tokens])
            merges = np.concatenate(
                [merges, self._merges(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            best_pos = merges.argmin(axis=1)
            best_merge = merges[np.arange(len(rows)), best_pos]
            done = best_merge == _NO_MERGE
            ids[offsets[rows[done], None] + columns], counts[rows[done]] = (
                tokens[done],
                width,
            )
            state = rows, tokens, merges, best_pos, best_merge
            rows, tokens, merges, best_pos, best_merge = (
                array.compress(~done, axis=0) for array in state
            )

            tokens = np.where(
                columns[:-1] <= best_pos[:, None], tokens[:, :-1], tokens[:, 1:]
            )
            tokens[np.arange(len(rows)), best_pos] = best_merge & _ID_MASK
            merges = np.where(
                columns[:-2] < best_pos[:, None], merges[:, :-1], merges[:, 1:]
            )
            for pair_pos in (best_pos - 1, best_pos):
                row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                left = pair_pos[row]
                merges[row, left] = self._merges(
                    tokens[row, left], tokens[row, left + 1]
                )
        ids[offsets[rows]], counts[rows] = tokens[:, 0], 1
        return to_binary_array(
            ids[concat_ranges(offsets[:-1], counts)].astype(PACKED_DTYPE),
            lengths_to_offsets(counts),
        )

    def _merge_long(self, piece: bytes) -> bytes:
        """Apply merges to one piece in O(n log n), using a heap and a linked list of tokens."""
        tokens = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        end = len(tokens)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def get_merge(pair_pos: int) -> int | None:
            if pair_pos < 0 or tokens[pair_pos] is None or next_pos[pair_pos] == end:
                return None
            return self._pair_dict.get(
                tokens[pair_pos] << 32 | tokens[next_pos[pair_pos]]
            )

        heap = sorted(
            (merge, pos) for pos in range(end) if (merge := get_merge(pos)) is not None
        )
        while heap:
            merge, pos = heapq.heappop(heap)
            if get_merge(pos) != merge:
                continue
            tokens[pos], tokens[next_pos[pos]] = merge & _ID_MASK, None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for pair_pos in (prev_pos[pos], pos):
                if (merge := get_merge(pair_pos)) is not None:
                    heapq.heappush(heap, (merge, pair_pos))
        return np.array(
            [token for token in tokens if token is not None], PACKED_DTYPE
        ).tobytes()
