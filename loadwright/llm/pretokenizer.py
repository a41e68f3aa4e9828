r"""Vectorized, regex-free pre-tokenization for byte-level BPE.

Produces the same pre-tokens as the standard split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, refined by lookahead. Each class defines a state
transition function of a small DFA. Function composition is associative, so the state at every
position can be computed with a vectorized prefix scan instead of a loop over the text.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loadwright.llm.arrays import flat_bytes, shifted
from loadwright.llm.characters import (
    BLANK,
    LETTER,
    NUMBER,
    OTHER,
    character_classes,
    code_points,
)

# Lookahead classes: a space or other whitespace followed by a non-whitespace character, and an
# apostrophe followed by a one- or two-letter contraction suffix.
LAST_SPACE, LAST_BLANK, QUOTE_ONE, QUOTE_TWO = range(4, 8)
NUM_CHAR_CLASSES = 8

# States 0-3 mean "inside a run of the corresponding character class".
BETWEEN, AFTER_SPACE, OWES_ONE, OWES_TWO = range(4, 8)
NUM_STATES = 8

_CONTRACTIONS = {QUOTE_ONE: ("s", "t", "m", "d"), QUOTE_TWO: ("re", "ve", "ll")}


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new pre-token."""
    if state in (OWES_ONE, OWES_TWO):
        return OWES_ONE if state == OWES_TWO else BETWEEN, False
    if char_class in (QUOTE_ONE, QUOTE_TWO):
        if state in (OTHER, AFTER_SPACE):
            return OTHER, False
        return OWES_ONE if char_class == QUOTE_ONE else OWES_TWO, True
    if char_class in (LETTER, NUMBER, OTHER, BLANK):
        return char_class, state not in (char_class, AFTER_SPACE)
    return AFTER_SPACE if char_class == LAST_SPACE else BETWEEN, True


@dataclass(frozen=True)
class Pretokenizer:
    """Table-driven DFA that finds pre-token boundaries.

    An input symbol is a character class, offset by `NUM_CHAR_CLASSES` at the start of a text.
    """

    classes: np.ndarray
    function_of_symbol: np.ndarray
    composed: np.ndarray
    outcome: np.ndarray
    opens_piece: np.ndarray

    def piece_offsets(self, texts: pa.Array) -> np.ndarray:
        """Return each pre-token's byte offset in the concatenated texts, then the total length."""
        data, _ = flat_bytes(texts)
        symbols = self._symbols(*code_points(texts))
        states = self.outcome.take(self._scan(self.function_of_symbol.take(symbols)))
        is_boundary = self.opens_piece.take(symbols * NUM_STATES + shifted(states, 1))
        start_mask = data & 0xC0 != 0x80
        start_mask[start_mask.copy()] = is_boundary
        return np.append(np.flatnonzero(start_mask), len(data))

    def _symbols(self, codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_text_start = np.zeros(len(codepoints) + 1, bool)
        is_text_start[offsets] = True
        symbols = self.classes.take(codepoints)
        is_whitespace = symbols == BLANK
        run_ends = np.flatnonzero(
            is_whitespace & ~shifted(is_whitespace, -1) & ~is_text_start[1:]
        )
        symbols[run_ends] = np.where(
            codepoints[run_ends] == ord(" "), LAST_SPACE, LAST_BLANK
        )

        apostrophes = np.flatnonzero(codepoints == ord("'"))
        for char_class, suffixes in _CONTRACTIONS.items():
            for suffix in suffixes:
                candidates = apostrophes
                for step, letter in enumerate(suffix, 1):
                    candidates = candidates[~is_text_start[candidates + step]]
                    candidates = candidates[
                        codepoints[candidates + step] == ord(letter)
                    ]
                symbols[candidates] = char_class
        symbols[is_text_start[:-1]] += NUM_CHAR_CLASSES
        return symbols

    def _scan(self, func_ids: np.ndarray) -> np.ndarray:
        """Compose transition functions by prefix scan, with O(n) work in O(log n) array steps."""
        if len(func_ids) < 2:
            return func_ids
        n_funcs = len(self.outcome)
        prefixes = func_ids.copy()
        prefixes[1::2] = self._scan(
            self.composed.take(func_ids[:-1:2] * n_funcs + func_ids[1::2])
        )
        prefixes[2::2] = self.composed.take(prefixes[1:-1:2] * n_funcs + func_ids[2::2])
        return prefixes


@functools.cache
def pretokenizer() -> Pretokenizer:
    """Build the DFA tables by enumerating all transition functions and their compositions."""
    transitions = [
        [
            _transition(BETWEEN if is_text_start else state, char_class)
            for state in range(NUM_STATES)
        ]
        for is_text_start in (False, True)
        for char_class in range(NUM_CHAR_CLASSES)
    ]
    symbol_funcs = [tuple(state for state, _ in row) for row in transitions]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    funcs = list(dict.fromkeys(symbol_funcs))
    for func in funcs:
        funcs += sorted(
            {compose(func, symbol_func) for symbol_func in symbol_funcs} - set(funcs)
        )
    func_to_id = {func: index for index, func in enumerate(funcs)}
    return Pretokenizer(
        classes=character_classes(),
        function_of_symbol=np.array(
            [func_to_id[symbol_func] for symbol_func in symbol_funcs], np.uint16
        ),
        composed=np.array(
            [func_to_id[compose(f, g)] for f in funcs for g in funcs], np.uint16
        ),
        outcome=np.array([func[BETWEEN] for func in funcs], np.uint8),
        opens_piece=np.array(
            [is_boundary for row in transitions for _, is_boundary in row]
        ),
    )
