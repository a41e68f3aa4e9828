"""Source-to-target column mappings and transformation rules for a single load.

A mapping sheet is configuration with one row per column, compiled into select lists. Rules are
Spark SQL expressions that run with the job's privileges, so review sheets as carefully as code.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import quoted
from loadwright.functions.names import MAPPING_SOURCE
from loadwright.functions.parsing import parse_double, parse_integer, parse_timestamp
from loadwright.operators.columns import union_all

MAX_MAPPINGS = 100_000

# Columns whose names contain any of these substrings must not be null.
KEY_WORDS = ("id", "key")

# Maps each declared data type to its check's name suffix and parser.
TYPE_CHECKS = {
    "integer": ("is_integer", parse_integer),
    "double": ("is_numeric", parse_double),
    "decimal": ("is_numeric", parse_double),
    "timestamp": ("is_timestamp", parse_timestamp),
}


class MappingSheetError(ValueError):
    """Raised when a mapping sheet cannot be applied, before any data is written."""


@dataclass(frozen=True)
class ColumnMapping:
    mapping_id: int
    source: str | None
    is_file: bool
    source_column: str
    target: str
    target_column: str
    data_type: str
    rule: str | None

    @property
    def value(self) -> Column:
        return F.expr(self.rule or quoted(self.source_column)).cast("string")


class MappingSheet:
    def __init__(self, mappings: DataFrame):
        """Collect the rows of a mapping table, sorted by `mapping_id`."""
        rows = mappings.selectExpr(
            "mapping_id",
            MAPPING_SOURCE,
            "nullif(source_file, '') IS NOT NULL",
            "source_column",
            "target_table",
            "target_column",
            "data_type",
            "transformation_rule",
        ).take(MAX_MAPPINGS + 1)
        if not 0 < len(rows) <= MAX_MAPPINGS:
            raise MappingSheetError(
                f"the sheet of one load needs 1 to {MAX_MAPPINGS} mappings"
            )
        self.mappings = [
            ColumnMapping(*row) for row in sorted(rows, key=lambda row: row[0])
        ]

    @property
    def targets(self) -> list[str]:
        return list(dict.fromkeys(mapping.target for mapping in self.mappings))

    @property
    def sources(self) -> dict[str, bool]:
        """Map each source name to whether the source is a file."""
        return {mapping.source: mapping.is_file for mapping in self.mappings}

    def problems(self, sources: Mapping[str, DataFrame]) -> list[str]:
        """Validate mappings against the source schemas and return any errors. No data is read."""
        errors = [
            f"targets clash: {name}"
            for name in find_duplicate_names(map(plain_name, self.targets))
        ]
        source_names = (plain_name(name) for name in self.sources if name)
        errors += [
            f"sources clash: {name}" for name in find_duplicate_names(source_names)
        ]
        for target in self.targets:
            columns = map(
                str.lower, {mapping.target_column for mapping in self._of(target)}
            )
            errors += [
                f"columns of {target} clash: {name}"
                for name in find_duplicate_names(columns)
            ]
        for mapping in self.mappings:
            if error := _find_mapping_error(mapping, sources.get(mapping.source)):
                errors.append(f"mapping {mapping.mapping_id}: {error}")
        return errors

    def check(self, sources: Mapping[str, DataFrame]) -> None:
        if errors := self.problems(sources):
            raise MappingSheetError("; ".join(errors))

    def apply(
        self, target: str, sources: Mapping[str, DataFrame], carry: Sequence[str] = ()
    ) -> DataFrame:
        """Map each source of `target` to string columns and union the results.

        If a source maps to the same target column more than once, the first mapping is used.
        Source columns in `carry` pass through unchanged, with their names prefixed by '_'.
        """
        mappings_by_source = {}
        passthrough_columns = [f"_{name}" for name in carry]
        for mapping in self._of(target):
            mappings_by_source.setdefault(mapping.source, {}).setdefault(
                mapping.target_column, mapping
            )
        mapped = union_all(
            sources[source]
            .select(
                *(column_mapping.value for column_mapping in columns.values()), *carry
            )
            .toDF(*columns, *passthrough_columns)
            for source, columns in mappings_by_source.items()
        )
        ordered_columns = dict.fromkeys(
            quoted(mapping.target_column) for mapping in self._of(target)
        )
        return mapped.selectExpr(*ordered_columns, *passthrough_columns)

    def expectations(self, target: str) -> dict[str, Column]:
        """Derive data quality rules from the target's column names and declared types."""
        rules = {}
        for mapping in self._of(target):
            name, column = mapping.target_column, F.col(quoted(mapping.target_column))
            if any(word in name.lower() for word in KEY_WORDS):
                rules[f"{name}_not_null"] = column.isNotNull()
            if type_check := TYPE_CHECKS.get(mapping.data_type.lower()):
                suffix, parse = type_check
                rules[f"{name}_{suffix}"] = parse(column).isNotNull()
        return rules

    def fingerprint(self, target: str) -> str:
        """Return a hash of the target's mappings for change detection."""
        return hashlib.sha256(repr(self._of(target)).encode()).hexdigest()

    def sources_of(self, target: str) -> list[str]:
        return list(dict.fromkeys(mapping.source for mapping in self._of(target)))

    def _of(self, target: str) -> list[ColumnMapping]:
        return [mapping for mapping in self.mappings if mapping.target == target]


def plain_name(name: str) -> str:
    """Normalize a source or target name for use in table names."""
    return name.lower().replace(".", "_").replace("-", "_")


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    return sorted(name for name, count in Counter(names).items() if count > 1)


def _find_mapping_error(mapping: ColumnMapping, source: DataFrame | None) -> str | None:
    if source is None:
        return f"unknown source {mapping.source!r}"
    if not mapping.rule and mapping.source_column.lower() not in map(
        str.lower, source.columns
    ):
        return f"{mapping.source} has no column {mapping.source_column!r}"
    if mapping.rule:
        try:
            # Unlike a select, a filter also rejects aggregate, window and generator expressions.
            source.filter(mapping.value.isNull())
        except AnalysisException as error:
            return f"unusable rule {mapping.rule!r} ({error.getCondition()})"
    return None
