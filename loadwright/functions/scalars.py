"""Scalar column expressions shared across loads."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def as_column(expression: Column | str) -> Column:
    """Convert a Spark SQL string to a Column, or return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def trim_white_space(text: Column | str) -> Column:
    """Trim all whitespace, including tabs and line breaks; Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def delete_characters(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def time_literal(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal, which is unaffected by time zone settings."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def first_matching_name(
    conditions: Mapping[str, Column | str], default: str | None = None
) -> Column:
    """Return the name of the first true condition, or `default`. Null is treated as false."""
    names = [
        F.when(as_column(condition), name) for name, condition in conditions.items()
    ]
    return F.coalesce(*names, F.lit(default).cast("string"))


def all_matching_names(conditions: Mapping[str, Column | str]) -> Column:
    """Return the names of all true conditions in order, or an empty array if there are none."""
    # Dropping nulls with `array_compact` would disable codegen for all the conditions.
    names = [
        F.when(as_column(condition), name).otherwise("")
        for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(F.lit(""), *names), "")
