"""Vectorized CRC-32 hashing of the word n-grams in a chunk of texts.

The texts are joined into one string, so that a single regular expression call finds all words.
Each distinct word is hashed once, and the checksum of an n-gram is derived from those of its words.
"""

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Matches runs of digits, a to z and non-ASCII bytes.
WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# End-of-text marker, tokenized as a separate word. This byte never occurs in valid UTF-8.
_SENTINEL = b" \xff "


class Ngrams(NamedTuple):
    """The text index and checksum of each n-gram, and the word count of each text."""

    texts: np.ndarray
    checksums: np.ndarray
    word_counts: np.ndarray


def hashed_ngrams(texts: pa.Array, max_n: int) -> Ngrams:
    """Hash all n-grams of 1 to `max_n` words, joined by single spaces. Texts must be valid UTF-8.

    ASCII letters are lowercased, and a null text has no words.
    """
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    joined = _SENTINEL.join([*parts, b""]).lower()
    encoded = pa.array(
        WORD_PATTERN.findall(joined), pa.large_binary()
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)

    positions = np.arange(len(word_ids))
    text_ends = np.flatnonzero(word_ids == word_ids[-1])
    text_indices = np.searchsorted(text_ends, positions)
    words_left = text_ends[text_indices] - positions

    space_crc = zlib.crc32(b" ")
    word_crcs = np.fromiter(map(zlib.crc32, vocab), np.uint32)
    suffix_crcs = np.fromiter(
        (zlib.crc32(word, space_crc) for word in vocab), np.uint32
    )
    lengths, table_ids = np.unique(
        pc.binary_length(encoded.dictionary), return_inverse=True
    )
    tables = _shift_tables(lengths + 1)

    ngrams, checksums = [], word_crcs[word_ids]
    for n in range(1, max_n + 1):
        if n > 1:
            last_ids = word_ids[n - 1 :]
            checksums = (
                _shift(checksums[:-1], tables, table_ids[last_ids])
                ^ suffix_crcs[last_ids]
            )
        valid_starts = np.flatnonzero(words_left >= n)
        ngrams.append((text_indices[valid_starts], checksums[valid_starts]))
    return Ngrams(
        *map(np.concatenate, zip(*ngrams)), np.diff(text_ends, prepend=-1) - 1
    )


def _shift_tables(lengths: np.ndarray) -> np.ndarray:
    """Build per-byte lookup tables that shift a checksum past a suffix of each given length.

    CRC-32 is linear: crc(a + b) is crc(b) xor a function of only crc(a) and the length of b.
    """
    tables = np.zeros((len(lengths), 4, 1), np.uint32)
    paddings = map(bytes, lengths.tolist())
    basis = [
        [zlib.crc32(z, 1 << bit) ^ zlib.crc32(z) for bit in range(32)] for z in paddings
    ]
    for shifted_bit in np.array(basis, np.uint32).reshape(-1, 4, 8).transpose(2, 0, 1):
        tables = np.concatenate([tables, tables ^ shifted_bit[..., None]], axis=2)
    return tables


def _shift(
    checksums: np.ndarray, tables: np.ndarray, table_ids: np.ndarray
) -> np.ndarray:
    shifted = np.zeros_like(checksums)
    for byte in range(4):
        shifted ^= tables[:, byte].ravel()[
            table_ids * 256 + (checksums >> 8 * byte & 255)
        ]
    return shifted
