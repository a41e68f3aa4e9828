"""Vectorized alphabetic tokenization and character n-gram hashing for a chunk of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadwright.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from loadwright.llm.characters import code_points
from loadwright.llm.words import TokenizedTexts, split_words

# N-gram lengths include the padding space on each side of a word, so short words are also n-grams.
SHORTEST, LONGEST = 3, 10


def split_alphabetic_words(texts: pa.Array) -> TokenizedTexts:
    """Split on every non-letter character, so words joined by punctuation are still found."""
    tokens = split_words(texts)
    parts = split_words(pc.replace_substring_regex(tokens.distinct, r"\PL+", " "))
    counts = parts.counts[tokens.places]
    word_idx = parts.places[
        concat_ranges(lengths_to_offsets(parts.counts)[tokens.places], counts)
    ]
    return TokenizedTexts(
        parts.distinct,
        word_idx,
        np.diff(lengths_to_offsets(counts)[lengths_to_offsets(tokens.counts)]),
    )


def ngram_hashes(vocab: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the word index and 32-bit hash of every n-gram."""
    codepoints, offsets = code_points(pc.binary_join_element_wise("", vocab, "", " "))
    word_idx = parent_indices(np.diff(offsets))
    last_pos = np.arange(len(codepoints))
    hashes = mix64(codepoints.astype(np.uint64))
    for length in range(2, LONGEST + 1):
        extendable = np.flatnonzero(last_pos + 1 < offsets[word_idx + 1])
        word_idx = word_idx[extendable]
        last_pos = last_pos[extendable] + 1
        hashes = mix64(hashes[extendable] + codepoints[last_pos])
        if length >= SHORTEST:
            yield word_idx, (hashes >> 32).view(np.int64)


def hashes_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs in sorted order."""
    words = split_alphabetic_words(texts)
    word_idx, hashes = _distinct_pairs(
        *map(np.concatenate, zip(*ngram_hashes(words.distinct)))
    )
    counts = np.bincount(word_idx, minlength=len(words.distinct))
    text_idx, text_word_idx = _distinct_pairs(
        parent_indices(words.counts), words.places
    )
    text_hashes = hashes[
        concat_ranges(lengths_to_offsets(counts)[text_word_idx], counts[text_word_idx])
    ]
    return _distinct_pairs(np.repeat(text_idx, counts[text_word_idx]), text_hashes)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[changes(pairs)]
    return pairs >> 32, pairs & (2**32 - 1)
