"""Text deobfuscation: '1d10t', 'i d i o t' and 'idiooot' are all normalised to 'idiot'.

Uses a noisy channel model. Each character has a lattice arc for each candidate output: itself, a
lookalike letter, or epsilon (deletion). Viterbi decoding finds the path that minimises the channel
cost plus the cost under a character language model trained on the corpus.
"""

import functools
import itertools
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    to_binary_array,
    changes,
    flat_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    shifted,
)
from loadwright.llm.characters import LETTER, character_classes, code_points
from loadwright.llm.chunks import Batches, iter_chunks, map_partitions, chunked_text_udf

# A 4-gram model whose alphabet is a word boundary (0), a to z, and five buckets of other letters.
SYMBOLS, ORDER = 32, 4
NUM_CONTEXTS = SYMBOLS ** (ORDER - 1)

# Common leetspeak substitutions: the letters that each digit or symbol can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Channel costs, as negative natural logarithms.
LETTER_SUBSTITUTION_COST = 1.0
SYMBOL_BEFORE_LETTER_COST = 5.0
SYMBOL_AFTER_LETTER_COST = 2.0
LONG_RUN_DELETION_COST = 0.2
DOUBLE_LETTER_DELETION_COST = 8.0
SPACING_DELETION_COST = 0.2
INNER_PUNCTUATION_DELETION_COST = 2.0

# Segments up to this length are decoded as a vectorised batch; longer ones individually.
SIDE_BY_SIDE = 64

_EPSILON = -1
_ARC_DTYPE = np.dtype([("symbol", np.int8), ("cost", float)])


class Lattice(NamedTuple):
    """Weighted arcs that emit a code point or epsilon. Position i's arcs start at `offsets[i]`."""

    offsets: np.ndarray
    outputs: np.ndarray
    costs: np.ndarray


@dataclass(frozen=True)
class Deobfuscator:
    """A decoder holding the model symbol for each code point and the cost of each n-gram."""

    symbols: np.ndarray
    costs: np.ndarray

    def column(self, text: Column | str) -> Column:
        return chunked_text_udf(self.restore, "string")(F.make_valid_utf8(text))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely original texts in lower case, treating null as empty."""
        padded = pc.binary_join_element_wise(
            pc.utf8_lower(texts.fill_null("")), "", "  "
        )
        chars, offsets = code_points(padded)
        is_delimiter = (chars <= ord(" ")) & ~_find_letter_spacing(
            self._can_spell(chars)
        )
        segment_offsets = np.append(0, np.flatnonzero(is_delimiter) + 1)
        segments = to_binary_array(chars, segment_offsets).dictionary_encode()
        data, bounds = flat_bytes(
            self._decode(segments.dictionary).take(segments.indices)
        )
        restored = str(data, "utf-32-le")
        bounds = (bounds[np.searchsorted(segment_offsets, offsets)] // 4).tolist()
        return pa.array(
            [restored[a : b - 2] for a, b in zip(bounds, bounds[1:])], pa.string()
        )

    def _can_spell(self, chars: np.ndarray) -> np.ndarray:
        return (self.symbols[chars] > 0) | _is_one_of(chars, "".join(LOOKALIKES))

    def _decode(self, segments: pa.Array) -> pa.Array:
        """Run Viterbi decoding on the context window around each ambiguous position."""
        data, offsets = flat_bytes(segments)
        chars = data.view("<i4").copy()
        offsets = offsets // 4
        lattice = self._lattice(chars, offsets)
        is_ambiguous = np.diff(lattice.offsets) > 1
        in_window = is_ambiguous
        for _ in range(ORDER - 1):
            in_window = in_window | shifted(in_window, 1) | shifted(in_window, -1)
        is_start = changes(in_window)
        is_start[offsets[:-1]] = True
        bounds = np.append(np.flatnonzero(is_start), len(chars))
        needs_decoding = np.diff(lengths_to_offsets(is_ambiguous)[bounds]) > 0
        starts = bounds[:-1][needs_decoding]
        lengths = np.diff(bounds)[needs_decoding]

        is_short = lengths <= SIDE_BY_SIDE
        for positions, arcs in self._best_paths(
            lattice, starts[is_short], lengths[is_short]
        ):
            chars[positions] = lattice.outputs[arcs]
        for start, stop in zip(starts[~is_short], (starts + lengths)[~is_short]):
            chars[start:stop] = lattice.outputs[
                self._best_long_path(lattice, start, stop)
            ]
        is_emitted = chars != _EPSILON
        return to_binary_array(
            chars[is_emitted], lengths_to_offsets(is_emitted)[offsets]
        )

    def _lattice(self, chars: np.ndarray, offsets: np.ndarray) -> Lattice:
        is_last = np.zeros(len(chars), bool)
        is_last[offsets[1:] - 1] = True

        def lag(mask: np.ndarray) -> np.ndarray:
            return shifted(mask & ~is_last, 1)

        def lead(mask: np.ndarray) -> np.ndarray:
            return shifted(mask, -1) & ~is_last

        is_letter = self.symbols[chars] > 0
        is_letter_like = self._can_spell(chars)
        is_spacing = (chars <= ord(" ")) & ~is_last | _find_letter_spacing(
            is_letter_like
        ) & ~is_last
        # Substitute a symbol only near a letter, and punctuation only if a letter follows it.
        before_letter = lead(is_letter)
        after_letter = lag(is_letter)
        for _ in range(3):
            before_letter |= lead(before_letter & (is_letter_like | is_spacing))
            after_letter |= lag(after_letter & (is_letter_like | is_spacing))
        after_letter &= ~_is_one_of(chars, "!*+|")
        candidates = np.flatnonzero(
            is_letter_like & ~is_letter & (before_letter | after_letter)
        )
        literal_costs = np.zeros(len(chars))
        literal_costs[candidates] = np.where(
            before_letter[candidates],
            SYMBOL_BEFORE_LETTER_COST,
            SYMBOL_AFTER_LETTER_COST,
        )

        arcs = [(np.arange(len(chars)), chars, literal_costs)]
        for lookalike, letters in LOOKALIKES.items():
            positions = candidates[chars[candidates] == ord(lookalike)]
            arcs += [
                (positions, ord(letter), LETTER_SUBSTITUTION_COST) for letter in letters
            ]
        is_repeat = (chars == shifted(chars, 1)) & lag(is_letter | (literal_costs > 0))
        in_long_run = lag(is_repeat) | lead(is_repeat)
        is_inner_punct = (
            _is_one_of(chars, "*-._~") & lag(is_letter_like) & lead(is_letter_like)
        )
        for is_deletable, cost in (
            (is_repeat & in_long_run, LONG_RUN_DELETION_COST),
            (is_repeat & ~in_long_run, DOUBLE_LETTER_DELETION_COST),
            (is_spacing, SPACING_DELETION_COST),
            (
                is_inner_punct & ~is_spacing & (before_letter | after_letter),
                INNER_PUNCTUATION_DELETION_COST,
            ),
        ):
            arcs.append((np.flatnonzero(is_deletable), _EPSILON, cost))
        positions, outputs, costs = map(
            np.concatenate, zip(*(np.broadcast_arrays(*a) for a in arcs))
        )
        order = np.argsort(positions, kind="stable")
        return Lattice(
            lengths_to_offsets(np.bincount(positions)), outputs[order], costs[order]
        )

    def _best_paths(
        self, lattice: Lattice, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run Viterbi on a batch of segments, yielding positions and their best-path arcs."""
        segment = np.arange(len(starts))
        context = np.zeros(len(starts), np.int64)
        path_cost = np.zeros(len(starts))
        active = segment
        backpointers = []
        for step in range(lengths.max(initial=0)):
            pos = starts[segment[active]] + step
            counts = lattice.offsets[pos + 1] - lattice.offsets[pos]
            parent = active[parent_indices(counts)]
            arc = concat_ranges(lattice.offsets[pos], counts)
            segment = segment[parent]
            context = context[parent]
            output = lattice.outputs[arc]
            emits = output != _EPSILON
            symbol = self.symbols[output]
            ngram = context * SYMBOLS + symbol
            path_cost = (
                path_cost[parent] + lattice.costs[arc] + emits * self.costs[ngram]
            )
            is_last = lengths[segment] == step + 1
            context = (
                np.where(emits, ngram % NUM_CONTEXTS * (symbol > 0), context) * ~is_last
            )

            state = segment * NUM_CONTEXTS + context
            order = np.argsort(state, kind="stable")
            is_group_start = changes(state[order])
            min_costs = np.minimum.reduceat(
                path_cost[order], np.flatnonzero(is_group_start)
            )
            order = order[path_cost[order] == min_costs[np.cumsum(is_group_start) - 1]]
            best = order[changes(state[order])]
            segment = segment[best]
            context = context[best]
            path_cost = path_cost[best]
            is_last = is_last[best]
            active = np.flatnonzero(~is_last)
            backpointers.append(
                (
                    starts[segment] + step,
                    arc[best],
                    parent[best],
                    np.flatnonzero(is_last),
                )
            )

        selected = np.empty(0, np.int64)
        for positions, arcs, parents, finished in reversed(backpointers):
            selected = np.concatenate([selected, finished])
            yield positions[selected], arcs[selected]
            selected = parents[selected]

    def _best_long_path(self, lattice: Lattice, start: int, stop: int) -> np.ndarray:
        """Run Viterbi on one segment. Costs are relative to the best state so steps can be cached."""

        @functools.lru_cache(maxsize=2**16)
        def advance(states: tuple, arc_bytes: bytes) -> tuple[tuple, bytes]:
            best = {}
            arcs = np.frombuffer(arc_bytes, _ARC_DTYPE).tolist()
            for parent, (context, path_cost) in enumerate(states):
                for arc, (symbol, cost) in enumerate(arcs):
                    next_context = context
                    if symbol != _EPSILON:
                        ngram = context * SYMBOLS + symbol
                        next_context, cost = ngram % NUM_CONTEXTS * (
                            symbol > 0
                        ), cost + self.costs.item(ngram)
                    if (
                        next_context not in best
                        or path_cost + cost < best[next_context][0]
                    ):
                        best[next_context] = path_cost + cost, next_context, parent, arc
            ranked = sorted(best.values())
            next_states = tuple(
                (next_context, round(cost - ranked[0][0], 6))
                for cost, next_context, *_ in ranked
            )
            return (
                next_states,
                np.array([path[2:] for path in ranked], np.uint16).tobytes(),
            )

        bounds = lattice.offsets[start : stop + 1]
        outputs, costs = (column[bounds[0] : bounds[-1]] for column in lattice[1:])
        symbols = np.where(outputs == _EPSILON, outputs, self.symbols[outputs])
        packed_arcs = np.rec.fromarrays([symbols, costs], _ARC_DTYPE).tobytes()
        states, backpointers = ((0, 0.0),), []
        for first, last in itertools.pairwise(
            memoryview((bounds - bounds[0]) * _ARC_DTYPE.itemsize)
        ):
            states, step_pointers = advance(states, packed_arcs[first:last])
            backpointers.append(step_pointers)

        state, selected = 0, bytearray()
        for step_pointers in reversed(backpointers):
            state, arc = struct.unpack_from("HH", step_pointers, 4 * state)
            selected.append(arc)
        return bounds[:-1] + np.frombuffer(selected, np.uint8)[::-1]


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit a smoothed language model from the corpus's within-word character 4-gram counts."""
    symbols = _symbol_table()

    def count_character_ngrams(batches: Batches) -> Iterator[tuple]:
        counts = np.zeros(NUM_CONTEXTS * SYMBOLS, np.int64)
        for chunk in iter_chunks(batches, "text"):
            chars, _ = code_points(pc.binary_join_element_wise(chunk["text"], "", " "))
            ngrams = unigrams = symbols[chars].astype(np.int32)
            for _ in range(ORDER - 1):
                ngrams = shifted(ngrams * (unigrams > 0), 1) * SYMBOLS + unigrams
            counts += np.bincount(ngrams, minlength=len(counts))
        yield np.flatnonzero(counts), counts[counts > 0]

    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    partial_counts = map_partitions(
        texts, count_character_ngrams, "gram int, count long"
    )
    # Safe to collect: at most one row per possible 4-gram, regardless of corpus size.
    ngrams, totals = partial_counts.groupBy("gram").sum("count").toArrow().columns
    counts = np.zeros(NUM_CONTEXTS * SYMBOLS)
    counts[ngrams.to_numpy()] = totals.to_numpy()
    return Deobfuscator(symbols, _smoothed_costs(counts))


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute n-gram costs with Witten-Bell interpolation. Repeated word boundaries cost zero."""
    counts = np.append(0, counts[1:]).reshape([SYMBOLS] * ORDER)
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(ORDER - order)))
        backoff_weight = 1 + np.count_nonzero(order_counts, axis=-1, keepdims=True)
        probs = (order_counts + backoff_weight * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + backoff_weight
        )
    return np.append(0, -np.log(probs.ravel()[1:])).astype(np.float32)


@functools.cache
def _symbol_table() -> np.ndarray:
    letters = np.flatnonzero(character_classes() == LETTER)
    lower = np.array([ord(chr(codepoint).lower()[0]) for codepoint in letters.tolist()])
    symbols = np.zeros_like(character_classes())
    symbols[letters] = np.where(lower < 128, lower - ord("a") + 1, 27 + lower % 5)
    return symbols


def _is_one_of(chars: np.ndarray, ascii_chars: str) -> np.ndarray:
    lookup = np.zeros(129, bool)
    lookup[list(ascii_chars.encode())] = True
    return lookup.take(chars, mode="clip")


def _find_letter_spacing(is_letter_like: np.ndarray) -> np.ndarray:
    """Return a mask of the separators within runs of three or more isolated characters."""
    is_isolated = (
        is_letter_like & ~shifted(is_letter_like, 1) & ~shifted(is_letter_like, -1)
    )
    is_separator = shifted(is_isolated, 1) & shifted(is_isolated, -1)
    return is_separator & (shifted(is_separator, 2) | shifted(is_separator, -2))
