"""Conversion of text to code point arrays, and Unicode character classification."""

import functools
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadwright.llm.arrays import flat_bytes, lengths_to_offsets

LETTER, NUMBER, OTHER, BLANK = range(4)

# Code points with the Unicode property White_Space.
_WHITESPACE_RANGES = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"

# Letters and numbers added in Unicode 16, which tokenizers support but Python 3.13 does not.
_NEW_LETTER_RANGES = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389
    1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C
    18CFF 1E5D0-1E5ED 1E5F0
"""
_NEW_NUMBER_RANGES = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"


@functools.cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to `LETTER`, `NUMBER`, `BLANK` or `OTHER`."""
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    major = np.frombuffer(categories[::2].encode(), "S1")
    classes = np.select([major == b"L", major == b"N"], [LETTER, NUMBER], OTHER).astype(
        np.uint8
    )
    for char_class, ranges in (
        (LETTER, _NEW_LETTER_RANGES),
        (NUMBER, _NEW_NUMBER_RANGES),
        (BLANK, _WHITESPACE_RANGES),
    ):
        for first, _, last in (span.partition("-") for span in ranges.split()):
            classes[int(first, 16) : int(last or first, 16) + 1] = char_class
    return classes


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of valid UTF-8 strings, treating null as empty."""
    codepoints = np.frombuffer(
        str(flat_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return codepoints, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
