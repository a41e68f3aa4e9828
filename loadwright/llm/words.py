"""Word tokenization and shingling for a chunk of texts. Words are split on ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadwright.llm.arrays import (
    ODD_MULTIPLIER,
    changes,
    argsort_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `places` indexes into `distinct`; `counts` is words per text."""

    distinct: pa.Array
    places: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.places
        ]


def split_words(texts: pa.Array) -> TokenizedTexts:
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
    )
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], counts
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct `width`-word shingles, and their count per text.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, or none
    if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes ^= padded[shift : shift + len(window_hashes)]
        window_hashes *= ODD_MULTIPLIER
        window_hashes ^= window_hashes >> 32

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = window_hashes[concat_ranges(offsets[:-1], counts)]
    text_idx = parent_indices(counts)
    order = argsort_hashes(hashes)
    duplicates = order[~changes(hashes[order], text_idx[order])]
    return np.delete(hashes, duplicates), counts - np.bincount(
        text_idx[duplicates], minlength=len(texts)
    )
