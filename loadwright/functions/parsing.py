"""Strict string parsers. Each returns null unless the input exactly matches the expected format.

Spark's casts are too lenient for a load: they accept '2020' as a date and 'NaN' as a number, and
drop a fifth decimal place. The format is therefore validated first. Surrounding spaces are ignored.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_FORMAT = "d/M/yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"

_DATE_FIELDS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}
_TIME_OF_DAY = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A *{pattern} *\z"


def _split_format(date_format: str) -> tuple[list[str], str]:
    """Split a date format into its three fields and their separator."""
    separator = date_format.lstrip("yMd")[:1] or "/"
    fields = date_format.split(separator)
    if not set(fields) <= set(_DATE_FIELDS) or sorted(
        field[0] for field in fields
    ) != list("Mdy"):
        raise ValueError(
            f"a date format joins yyyy, M or MM, and d or dd: {date_format!r}"
        )
    return fields, separator


def _date_pattern(date_format: str) -> str:
    fields, separator = _split_format(date_format)
    return re.escape(separator).join(_DATE_FIELDS[field] for field in fields)


def _to_year_first(text: Column, date_format: str) -> Column:
    """Reorder a date to year-month-day for a cast, which unlike `to_date` needs no time zone."""
    if date_format == ISO_DATE_FORMAT:
        return text
    fields, separator = _split_format(date_format)
    trimmed = F.trim(text)
    parts = (
        F.substring_index(trimmed, separator, 1),
        F.substring_index(F.substring_index(trimmed, separator, 2), separator, -1),
        F.substring_index(trimmed, separator, -1),
    )
    parts_by_field = {field[0]: part for field, part in zip(fields, parts)}
    return F.concat_ws(
        "-", parts_by_field["y"], parts_by_field["M"], parts_by_field["d"]
    )


def parse_date(
    text: Column, formats: Sequence[str] = (DAY_FIRST_FORMAT, ISO_DATE_FORMAT)
) -> Column:
    """Parse a date using the first of `formats` that yields a valid calendar date."""
    candidates = (
        F.when(
            text.rlike(_anchor_pattern(_date_pattern(fmt))),
            _to_year_first(text, fmt).try_cast("date"),
        )
        for fmt in formats
    )
    return F.coalesce(*candidates)


def parse_iso_date(text: Column) -> Column:
    return parse_date(text, [ISO_DATE_FORMAT])


def parse_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-dd, optionally followed by a space and HH:mm:ss."""
    pattern = _anchor_pattern(f"{_date_pattern(ISO_DATE_FORMAT)}( {_TIME_OF_DAY})?")
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_integer(text: Column, signs: str = "+-") -> Column:
    """Parse a 32-bit integer, optionally prefixed with one of `signs`."""
    return F.when(
        text.rlike(_anchor_pattern(f"[{re.escape(signs)}]?[0-9]+")),
        text.try_cast("int"),
    )


def parse_decimal(
    text: Column, precision: int = 10, scale: int = 4, mark: str = "."
) -> Column:
    """Parse a decimal losslessly, with an optional minus and `mark` as the decimal separator."""
    integer_part = f"0*[0-9]{{1,{precision - scale}}}" if precision > scale else "0+"
    fractional_part = f"({re.escape(mark)}[0-9]{{1,{scale}}})?" if scale else ""
    number = F.replace(text, F.lit(mark), F.lit(".")).try_cast(
        f"decimal({precision},{scale})"
    )
    return F.when(
        text.rlike(_anchor_pattern(f"-?{integer_part}{fractional_part}")), number
    )


def parse_double(text: Column) -> Column:
    """Parse a double with an optional sign, decimal point and exponent."""
    pattern = _anchor_pattern(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    return F.when(text.rlike(pattern), text.try_cast("double"))
