"""Converting text columns, with a choice of what a bad value does: reject, fail or become null."""

import functools
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import quoted
from loadwright.functions.scalars import first_matching_name
from loadwright.storage.scratch import store


@dataclass(frozen=True)
class Conversion:
    """How to read one text column. `label` and `expected` word the error for a bad value."""

    column: str
    label: str
    parse: Callable[[Column], Column]
    expected: str

    def fails(self) -> Column:
        """Whether the column holds text that does not convert. Null is no failure."""
        text = F.col(quoted(self.column))
        return text.isNotNull() & self.parse(text).isNull()


class RowValidationError(ValueError):
    """Some rows failed a check that all must pass. `example` describes the smallest failure."""

    def __init__(self, failures: int, example):
        super().__init__(f"{failures} row(s) refused, such as {example}")
        self.failures = failures
        self.example = example


class ConversionResult(NamedTuple):
    good: DataFrame
    rejected: DataFrame


def is_rejected(conversions: Sequence[Conversion]) -> Column:
    """Whether any of the conversions fails on a row."""
    return functools.reduce(operator.or_, (each.fails() for each in conversions))


def convert_or_null(rows: DataFrame, conversions: Sequence[Conversion]) -> DataFrame:
    """Convert each column on its own; a bad value becomes null."""
    return rows.withColumns(
        {each.column: each.parse(rows[each.column]) for each in conversions}
    )


def convert_and_tag(rows: DataFrame, conversions: Sequence[Conversion]) -> DataFrame:
    """Convert in order and keep every row.

    Null converts to null. A row with a bad value gets `error_column` and `error_message` for its
    first failure, and null in all the converted columns.
    """
    values = {
        each.column: F.expr(
            f"if(error_column IS NULL, {_parsed_value_sql(each)}, NULL)"
        )
        for each in conversions
    }
    tagged = _try_convert(rows, conversions).withColumns(values)
    return tagged.selectExpr(
        *map(quoted, rows.columns), "error_column", "error_message"
    )


def convert_or_reject(
    rows: DataFrame, conversions: Sequence[Conversion]
) -> ConversionResult:
    """Like `convert_and_tag`, in two outputs. Rejected rows keep their input text."""
    attempted = _try_convert(rows, conversions)
    columns = [quoted(name) for name in rows.columns]
    values = {each.column: F.expr(_parsed_value_sql(each)) for each in conversions}
    good = attempted.filter("error_column IS NULL").withColumns(values)
    rejected = attempted.filter("error_column IS NOT NULL")
    return ConversionResult(
        good.selectExpr(*columns),
        rejected.selectExpr(*columns, "error_column", "error_message"),
    )


def convert_strict(
    rows: DataFrame,
    conversions: Sequence[Conversion],
    failure: Column | None = None,
    repeatable: bool = False,
) -> DataFrame:
    """Convert all rows at once, and raise `RowsRefused` if any value is bad.

    `failure` describes a bad row in the caller's terms, from the columns of `convert_and_tag`. It
    may also refuse rows for other reasons, which are then found in the same pass.

    The result is a stored copy of what was checked. Rows that are `repeatable`, the same whenever
    they are read, need none: their check reads only the columns that it uses, and writes nothing.
    """
    if failure is None:
        failure = F.expr("error_column || ': ' || error_message")
    tagged = convert_and_tag(rows, conversions)
    return _raise_on_failures(tagged, failure, repeatable).drop(
        "error_column", "error_message"
    )


def first_oversized_column(widths: Mapping[str, int]) -> Column:
    """The name of the first column with more characters than its width, or null."""
    return first_matching_name(
        {name: f"length({quoted(name)}) > {width}" for name, width in widths.items()}
    )


def enforce_widths(rows: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Check all rows at once, and raise if any text is wider than its column. Nothing is cut."""
    return _raise_on_failures(
        rows, F.concat(first_oversized_column(widths), F.lit(" is too wide"))
    )


def to_reject_records(
    tagged: DataFrame, package: str, task: str, error_date: Column
) -> DataFrame:
    """Shape the failed rows of a conversion for the reject log."""
    return tagged.filter("error_column IS NOT NULL").select(
        error_date.cast("timestamp_ntz").alias("error_date"),
        F.lit(package).alias("error_package"),
        F.lit(task).alias("error_task"),
        "error_column",
        "error_message",
    )


def _parsed_value_sql(conversion: Conversion) -> str:
    return f"_values.{quoted(conversion.column)}"


def _try_convert(rows: DataFrame, conversions: Sequence[Conversion]) -> DataFrame:
    values = F.struct(
        *(each.parse(rows[each.column]).alias(each.column) for each in conversions)
    )
    # Filters cannot move below a generator. Without one, a filter on the outcome would take its
    # own copy of every conversion, and each value would be parsed twice.
    parsed = rows.withColumn("_values", F.explode_outer(F.array(values)))
    failures, messages = {}, []
    for each in conversions:
        failed = F.expr(
            f"{quoted(each.column)} IS NOT NULL AND {_parsed_value_sql(each)} IS NULL"
        )
        words = (
            F.lit("The value "),
            quoted(each.column),
            F.lit(f" is not a {each.expected}"),
        )
        failures[each.label] = failed
        messages.append(F.when(failed, F.concat(*words)))
    return parsed.withColumns(
        {
            "error_column": first_matching_name(failures),
            "error_message": F.coalesce(*messages),
        }
    )


def _raise_on_failures(
    rows: DataFrame, failure: Column, repeatable: bool = False
) -> DataFrame:
    # A check left in a lazy plan could be pruned, or see only the rows that a later join keeps.
    checked = rows.withColumn("_failure", failure)
    measures = {"failures": "count(_failure)", "example": "min(_failure)"}
    if repeatable:
        failures, example = checked.selectExpr(*measures.values()).first()
        if failures:
            raise RowValidationError(failures, example)
        return rows
    stored = store(checked, **measures)
    if stored.measures["failures"]:
        stored.folder.remove()
        raise RowValidationError(**stored.measures)
    return stored.rows.drop("_failure")
