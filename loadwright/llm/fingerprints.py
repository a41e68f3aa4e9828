"""Lempel-Ziv phrase fingerprints that approximate compression-based text similarity.

A text is parsed from left to right into the shortest byte strings not yet in its dictionary. The
fingerprint is a bottom-k sketch of that set of phrases, and two fingerprints estimate the
Jaccard similarity of the sets (Raff and Nicholas, "An alternative to NCD for large sequences,
Lempel-Ziv Jaccard distance", 2017).
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from loadwright.functions.identifiers import quoted
from loadwright.llm.arrays import (
    ODD_MULTIPLIER,
    to_binary_array,
    changes,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
)
from loadwright.llm.chunks import chunked_text_udf

SIGNATURE_SIZE = 256

_HASH_DTYPE = np.dtype("<i4")


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the `size` smallest 31-bit phrase hashes of a text, sorted, four bytes each.

    The result depends only on the text, so equal texts have equal fingerprints. A text with fewer
    phrases keeps all its hashes, and a null or empty text has an empty fingerprint.
    """
    return fingerprints({"only": text}, size)["only"]


def fingerprints(
    texts: Mapping[str, Column | str], size: int = SIGNATURE_SIZE
) -> Column:
    """Return a struct of each named text's `fingerprint`, parsing duplicates once per chunk."""
    names = list(texts)

    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        encoded = (
            pa.concat_arrays(columns)
            .cast(pa.binary())
            .fill_null(b"")
            .dictionary_encode()
        )
        distinct_texts = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes_by_text = _phrase_hashes(
            [_parse_lz78(content) for content in distinct_texts]
        )
        sketches = [
            np.empty(0, np.int32),
            *(_bottom_k(hashes, size) for hashes in hashes_by_text),
        ]
        offsets = np.cumsum([len(sketch) for sketch in sketches])
        signatures = to_binary_array(
            np.concatenate(sketches).astype(_HASH_DTYPE), offsets
        )
        by_column = np.split(encoded.indices.to_numpy(), len(names))
        return pa.StructArray.from_arrays(
            [signatures.take(rows) for rows in by_column], names
        )

    schema = ", ".join(f"{quoted(name)} binary" for name in names)
    return chunked_text_udf(compute_fingerprints, schema)(*texts.values())


def estimate_jaccard(
    left_col: Column, right_col: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1. Two empty texts have a similarity of 1.

    The smallest hashes of the union are a uniform sample of it; the estimate is the fraction of
    them found in both fingerprints. It is exact when the union has at most `size` phrases.
    """

    def compare_fingerprints(left: pa.Array, right: pa.Array) -> pa.Array:
        # Each side is already sorted, so a stable sort only has to merge the two.
        merged = np.sort(
            np.concatenate([_row_prefixed_hashes(left), _row_prefixed_hashes(right)]),
            kind="stable",
        )
        offsets = np.searchsorted(merged, np.arange(len(left) + 1) << 32)
        match_indices = np.flatnonzero(merged[1:] == merged[:-1])
        rows = merged[match_indices] >> 32
        rank_in_union = match_indices - offsets[rows] - positions_in_runs(changes(rows))
        n_shared = np.bincount(rows[rank_in_union < size], minlength=len(left))
        n_sampled = np.minimum(
            np.diff(offsets) - np.bincount(rows, minlength=len(left)), size
        )
        return pa.array(
            np.divide(n_shared, n_sampled, out=np.ones(len(left)), where=n_sampled > 0)
        )

    return chunked_text_udf(compare_fingerprints, "double")(left_col, right_col)


def _row_prefixed_hashes(signatures: pa.Array) -> np.ndarray:
    """Flatten the hashes into one array, with each hash's row index in the upper 32 bits."""
    data, offsets = flat_bytes(signatures)
    return parent_indices(np.diff(offsets) // _HASH_DTYPE.itemsize) << 32 | data.view(
        _HASH_DTYPE
    )


def _parse_lz78(content: bytes) -> np.ndarray:
    """Return the LZ78 phrases in order, each encoded as 256 * prefix index + last byte.

    Indices start at 1; 0 is the empty phrase. A trailing phrase that was already seen is ignored.
    """
    dictionary = {}
    lookup = dictionary.get
    phrase_code = 0
    last_code = 0
    for byte in content:
        key = phrase_code + byte
        phrase_code = lookup(key, 0)
        if not phrase_code:
            dictionary[key] = last_code = last_code + 256
    return np.fromiter(dictionary, np.int64, len(dictionary))


def _phrase_hashes(dictionaries: list[np.ndarray]) -> list[np.ndarray]:
    """Hash the bytes of every phrase, using pointer doubling along its chain of prefixes."""
    if not dictionaries:
        return []
    counts = np.array([len(phrases) for phrases in dictionaries])
    phrases = np.concatenate(dictionaries)
    offsets = lengths_to_offsets(counts)
    ancestors = np.where(
        phrases >= 256, (phrases >> 8) - 1 + np.repeat(offsets[:-1], counts), -1
    )
    hashes = mix64(np.arange(1, 257, dtype=np.uint64))[phrases & 255]
    pending = np.flatnonzero(ancestors >= 0)
    multiplier = np.array([ODD_MULTIPLIER])
    while len(pending):
        prefixes = ancestors[pending]
        hashes[pending] += hashes[prefixes] * multiplier
        ancestors[pending] = prefixes = ancestors[prefixes]
        pending = pending[prefixes >= 0]
        multiplier = multiplier * multiplier
    return np.split((mix64(hashes) >> 33).astype(np.int32), offsets[1:-1])


def _bottom_k(hashes: np.ndarray, k: int) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[np.diff(sorted_hashes, prepend=-1) > 0][:k]
