"""Text metrics used by the quality rules, vectorized over a chunk of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadwright.llm.arrays import lengths_to_offsets, parent_indices, shifted
from loadwright.llm.words import TokenizedTexts, split_words

# Words are split on ASCII whitespace and lines on line feeds. Blank lines are not counted.
TEXT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_letter_words": "words that hold a letter",
    "n_capital_words": "words of several characters whose letters are all capitals",
    "n_garbled_words": "words that hold a control or replacement character",
    "n_top_word": "occurrences of the most frequent word",
    "n_repeat_words": "words in runs of three that occur more than once, the first time included",
    "n_lines": "lines",
    "n_dup_lines": "lines that equal an earlier one",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}

SYMBOLS = "#*$%&|<>"
REPETITION_NGRAM_SIZE = 3


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all `TEXT_METRICS` for each valid UTF-8 text. All metrics are zero for null text."""
    words = split_words(texts)
    return _spelling_metrics(words) | _repetition_metrics(words) | _line_metrics(texts)


def _spelling_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute metrics once per distinct word, then sum over the occurrences in each text."""
    vocab = words.distinct
    lengths = pc.utf8_length(words.distinct)
    per_word = {
        "word_chars": lengths,
        "n_symbols": pc.count_substring_regex(vocab, f"[{SYMBOLS}]"),
        "n_letter_words": pc.match_substring_regex(vocab, r"\pL"),
        "n_capital_words": pc.and_(pc.utf8_is_upper(vocab), pc.greater(lengths, 1)),
        "n_garbled_words": pc.match_substring_regex(vocab, r"[\p{Cc}\x{FFFD}]"),
    }
    return {"n_words": words.counts} | {
        name: _segment_sums(np.asarray(values)[words.places], words.counts)
        for name, values in per_word.items()
    }


def _repetition_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute each text's top word frequency and the number of words in repeated trigrams."""
    text_idx = parent_indices(words.counts)
    vocab_size = len(words.distinct)
    ngram_ids = _factorize(text_idx * vocab_size + words.places)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, text_idx, np.bincount(ngram_ids)[ngram_ids])

    for step in range(1, REPETITION_NGRAM_SIZE):
        ngram_ids = _factorize(ngram_ids * vocab_size + shifted(words.places, -step))
    in_bounds = (
        np.arange(len(text_idx)) + REPETITION_NGRAM_SIZE
        <= lengths_to_offsets(words.counts)[text_idx + 1]
    )
    is_repeated = in_bounds & (
        np.bincount(ngram_ids[in_bounds], minlength=len(ngram_ids))[ngram_ids] > 1
    )
    covered = is_repeated.copy()
    for step in range(1, REPETITION_NGRAM_SIZE):
        covered |= shifted(is_repeated, step)
    return {
        "n_top_word": top_word_counts,
        "n_repeat_words": _segment_sums(covered, words.counts),
    }


def _line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    counts = lines_by_text.value_lengths().to_numpy()
    trimmed = pc.ascii_trim_whitespace(lines)
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    line_keys = (
        parent_indices(counts) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = has_word.copy()
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    per_line = {
        "n_lines": has_word,
        "n_dup_lines": is_duplicate,
        "n_bullet_lines": pc.match_substring_regex(trimmed, "^([•‣◦▪●]|[-*] )"),
        "n_ellipsis_lines": pc.or_(
            pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…")
        ),
    }
    return {
        name: _segment_sums(np.asarray(flags), counts)
        for name, flags in per_line.items()
    }


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(counts)])
