"""Run-length Burrows-Wheeler (BWT) index of byte strings, with suffix samples at run boundaries.

The index stores one entry per run of equal symbols in the BWT, so duplicate strings add almost
nothing to its size (Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text
searching in BWT-runs bounded space", 2020). Positions are offsets into the concatenated strings,
with one terminator after each string.
"""

import numpy as np

from loadwright.llm.arrays import changes, sliding_uint64, lengths_to_offsets

# Three values of this bit width must fit in a 64-bit sort key.
MAX_POSITIONS = 2**21


class RunLengthIndex:
    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        """Index one or more strings. They must not contain 0xFF, which never occurs in UTF-8."""
        text = np.insert(data + 1, offsets[1:], 0)
        if len(text) > MAX_POSITIONS:
            raise ValueError(f"an index holds at most {MAX_POSITIONS} positions")
        self._lengths = np.diff(offsets)
        terminators = lengths_to_offsets(self._lengths + 1)[1:] - 1
        suffix_lengths = np.repeat(terminators, self._lengths + 1) - np.arange(
            len(text)
        )
        words = sliding_uint64(text)
        suffix_array = _sort_suffixes(words, suffix_lengths)

        bwt = text[suffix_array - 1]
        is_run_start = changes(bwt) | (bwt == 0)
        self._first_rows = np.flatnonzero(is_run_start)
        run_lengths = np.diff(self._first_rows, append=len(text))
        first_samples = suffix_array[self._first_rows]
        last_samples = suffix_array[self._first_rows + run_lengths - 1]

        # The LF mapping moves each run as a contiguous block and orders the runs by symbol.
        symbol_order = np.argsort(bwt[self._first_rows], kind="stable")
        self._shifts = -self._first_rows
        self._shifts[symbol_order] += lengths_to_offsets(run_lengths[symbol_order])[:-1]
        # After mapping, a run's first suffix follows the previous run's last suffix in that order.
        self._new_sources = np.empty_like(first_samples)
        self._new_sources[symbol_order] = np.roll(last_samples[symbol_order], 1) - 1
        self._new_sources[symbol_order[: len(terminators) + 1]] = terminators[-1]
        self._new_lengths = _common_prefix_lengths(
            words, suffix_lengths, first_samples - 1, self._new_sources
        )

        padded = np.append(is_run_start, np.zeros(-len(text) % 64, bool))
        self._run_bits = np.packbits(padded, bitorder="little").view("<u8")
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._run_bits)) - 1

    @property
    def runs(self) -> int:
        return len(self._first_rows)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per position, the LCP length with the preceding sorted suffix and its position.

        All strings are traversed backwards through the index in lockstep. Within a run, the longest
        common prefix (LCP) grows by one byte; at a run boundary, it is reset from a sample.
        """
        ends = lengths_to_offsets(self._lengths + 1)[1:] - 1
        lengths, sources = np.zeros((2, ends[-1] + 1), np.int64)
        rows = np.argsort(-self._lengths, kind="stable")
        positions = ends[rows]
        length = np.zeros_like(rows)
        source = ends[rows - 1]
        active_counts = len(rows) - np.cumsum(np.bincount(self._lengths))[:-1]
        for n_active in active_counts.tolist():
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            run_ids = self._run_of(rows)
            is_run_start = rows == self._first_rows[run_ids]
            length = np.where(
                is_run_start, self._new_lengths[run_ids], length[:n_active] + 1
            )
            source = np.where(
                is_run_start, self._new_sources[run_ids], source[:n_active] - 1
            )
            lengths[positions], sources[positions] = length, source
            rows = rows + self._shifts[run_ids]
        return lengths, sources

    def repeats(self, min_bytes: int) -> np.ndarray:
        """Return a mask of positions whose next `min_bytes` bytes also occur at an earlier one."""
        lengths, sources = self.matching_statistics()
        positions = np.arange(len(lengths))
        matched = np.flatnonzero(lengths >= min_bytes)
        # Long matches link all occurrences of a substring. Find each root by pointer jumping.
        roots = positions.copy()
        ancestors = sources[matched]
        while (roots[matched] != ancestors).any():
            roots[matched] = ancestors
            ancestors = roots[ancestors]
        earliest = positions.copy()
        np.minimum.at(earliest, ancestors, matched)
        return earliest[roots] < positions

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        prefix_bits = self._run_bits[word_idx] << (~rows & 63).view(np.uint64)
        return self._runs_before[word_idx] + np.bitwise_count(prefix_bits)


def _sort_suffixes(words: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array by sorting on progressively longer prefixes.

    Suffixes that are equal up to their terminators are ordered by position.
    """
    size = len(words)
    bits = max((size - 1).bit_length(), 16)
    prefix_length = (64 - bits) // 8
    ranks_per_key = 64 // bits - 1
    padding_bits = (8 * np.maximum(prefix_length - suffix_lengths, 0)).view(np.uint64)
    keys = words.byteswap() >> (64 - 8 * prefix_length) >> padding_bits << padding_bits
    positions = np.arange(size, dtype=np.uint64)
    is_complete = suffix_lengths < prefix_length
    ranks = np.zeros(size + ranks_per_key * suffix_lengths.max(), np.uint64)
    while True:
        keys = keys << bits | positions
        keys.sort()
        suffix_array = (keys & ((1 << bits) - 1)).view(np.int64)
        is_new_rank = changes(keys >> bits) | is_complete[suffix_array]
        if is_new_rank.all():
            return suffix_array
        ranks[suffix_array] = np.cumsum(is_new_rank, dtype=np.uint64) - 1
        keys = ranks[:size]
        for part in range(1, ranks_per_key):
            keys = keys << bits | ranks[part * prefix_length :][:size]
        prefix_length *= ranks_per_key


def _common_prefix_lengths(
    words: np.ndarray, suffix_lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes for each pair of positions, up to the end of either string."""
    limits = np.minimum(suffix_lengths[left], suffix_lengths[right])
    lengths = np.zeros_like(limits)
    pending = np.flatnonzero(limits)
    offset = 0
    while len(pending):
        diff_bits = words[left[pending] + offset] ^ words[right[pending] + offset]
        lengths[pending] += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        offset += 8
        pending = pending[(diff_bits == 0) & (limits[pending] > offset)]
    return np.minimum(lengths, limits)
