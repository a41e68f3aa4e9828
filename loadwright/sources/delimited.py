"""Readers for delimited text that map fields by position in a declared layout or by header name.

Both readers split large files across tasks, even if fields contain line breaks, and process all
lines in the JVM.
"""

import csv
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadwright.functions.identifiers import quoted
from loadwright.functions.scalars import first_matching_name
from loadwright.operators.columns import union_all
from loadwright.sources.files import FAULT, FileSet, decoded_path
from loadwright.sources.quoted_records import Records, ends_in_quotes, assemble_records
from loadwright.storage.scratch import materialize, store

MAX_HEADERS = 10_000

_IN_FIRST_SPLIT = "_metadata.file_block_start = 0"

# Quotes inside a quoted field are escaped by doubling; there is no other escape character.
_DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


@dataclass(frozen=True)
class Layout:
    """Layout of unquoted text in a single-byte code page, with a header and fixed columns."""

    columns: tuple[str, ...]
    separator: str
    max_width: int = 50
    code_page: str = "cp1252"
    line_end: str = "\r\n"


def read_by_position(
    files: FileSet, layout: Layout, evidence: str | None = None
) -> DataFrame:
    """Return one row per non-empty line after each file's header. Empty fields are read as ''.

    A line with the wrong number of fields gets the fault 'field_count', and one with an oversized
    field gets 'too_long'. Its columns are set to null rather than truncated or padded. Spark's CSV
    reader would hide both faults, so the lines are split here. If given, `evidence` names an extra
    column containing the raw text of invalid lines.
    """
    body = files.lines(layout.line_end).filter(
        "(split > 0 OR line_no > 0) AND length(line) > 0"
    )
    fields = F.split(_decode("line", layout.code_page), re.escape(layout.separator))
    indices = range(len(layout.columns))
    fault_conditions = {
        "field_count": f"size(fields) != {len(indices)}",
        "too_long": " OR ".join(
            f"length(get(fields, {i})) > {layout.max_width}" for i in indices
        ),
    }
    validated = body.select("_uri", fields.alias("fields")).withColumn(
        FAULT, first_matching_name(fault_conditions)
    )
    values = (
        F.expr(f"if({FAULT} IS NULL, fields[{index}], NULL)") for index in indices
    )
    data_cols = (value.alias(name) for value, name in zip(values, layout.columns))
    raw_line = F.when(F.isnotnull(FAULT), F.array_join("fields", layout.separator))
    evidence_cols = [raw_line.alias(evidence)] if evidence else []
    return validated.select(decoded_path(), *data_cols, FAULT, *evidence_cols)


def read_by_header(
    files: FileSet, separator: str = ",", quoting: bool = True, mend_bytes: bool = False
) -> DataFrame:
    """Read UTF-8 files whose headers may differ, returning the union of their columns as strings.

    Empty fields and columns missing from a file are null. With `quoting`, fields may be enclosed
    in double quotes. A file with an unclosed quote yields one row with the fault 'unreadable'.
    So does a file that is not valid UTF-8, unless `mend_bytes` replaces invalid bytes with U+FFFD.
    """
    inspected = store(
        _inspect_files(files, separator, quoting, mend_bytes),
        spanning="count_if(_spans_lines)",
    )
    layouts, records = inspected.rows, None
    if inspected.measures["spanning"]:
        lines = files.lines("\n").join(
            layouts.filter("_spans_lines"), "_uri", "left_semi"
        )
        records = assemble_records(lines, separator)
        layouts = materialize(_inspect_multiline_records(layouts, records))
    readable = layouts.filter("_readable")
    header_hashes = readable.groupBy("_header").agg(F.xxhash64("_header"))
    header_rows = header_hashes.take(MAX_HEADERS + 1)
    if len(header_rows) > MAX_HEADERS:
        raise ValueError(
            f"over {MAX_HEADERS} different first lines: do these files have headers?"
        )
    headers = {
        key: _parse_header(line, separator, quoting) for line, key in header_rows
    }

    field_names = _field_names(headers.values())
    schema = StructType([StructField(name, StringType()) for name in field_names])
    options = {"sep": separator, **(_DOUBLED_QUOTES if quoting else {"quote": ""})}
    # One narrow row per file, with a known size: Spark broadcasts it if small, else AQE splits it.
    layout_lookup = readable.selectExpr(
        "_uri", "xxhash64(_header) AS _layout", "_spans_lines"
    )
    csv_df = files.scan("csv", schema, header=True, **options)
    fields_df = csv_df.join(layout_lookup.filter("NOT _spans_lines"), "_uri")
    if records:
        parsed_fields = F.from_csv("record", schema.toDDL(), options).alias("_fields")
        multiline_df = records.rows.filter("NOT is_header").select(
            "_uri", parsed_fields
        )
        fields_df = fields_df.unionByName(
            multiline_df.select("_uri", "_fields.*").join(layout_lookup, "_uri")
        )
    valid_df = fields_df.select(decoded_path(), *_bind_columns(headers, field_names))
    unreadable = layouts.filter("NOT _readable")
    return union_all(
        [valid_df, unreadable.select(decoded_path(), F.lit("unreadable").alias(FAULT))]
    )


def read_declared(files: FileSet, schema: StructType) -> DataFrame:
    """Read quoted CSV whose header must match `schema`. Fields may contain line breaks."""
    options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        **_DOUBLED_QUOTES,
    }
    return files.scan("csv", schema, **options).drop("_uri")


def _inspect_files(
    files: FileSet, separator: str, quoting: bool, mend_bytes: bool
) -> DataFrame:
    """Return each file's header, whether it is UTF-8, and whether a quoted field spans lines."""
    position = F.expr(f"if({_IN_FIRST_SPLIT}, monotonically_increasing_id(), NULL)")
    lines = files.scan("text").withColumn("place", position).filter("trim(value) != ''")
    return lines.groupBy("_uri").agg(
        F.expr("make_valid_utf8(min_by(value, place)) AS _header"),
        F.expr(f"bool_and({mend_bytes} OR is_valid_utf8(value)) AS _readable"),
        F.bool_or(F.lit(quoting) & ends_in_quotes(lines.value, separator)).alias(
            "_spans_lines"
        ),
    )


def _inspect_multiline_records(layouts: DataFrame, records: Records) -> DataFrame:
    """Take headers from the assembled records and mark files with an unclosed quote unreadable."""
    headers = records.rows.filter("is_header").select("_uri", "record")
    unclosed = records.unclosed.withColumn("_unclosed", F.lit(True))
    return layouts.join(union_all([headers, unclosed]), "_uri", "left").selectExpr(
        *("_uri", "_spans_lines", "nvl(record, _header) AS _header"),
        "_readable AND _unclosed IS NULL AS _readable",
    )


def _parse_header(header: str, separator: str, quoting: bool) -> list[str]:
    mode = csv.QUOTE_MINIMAL if quoting else csv.QUOTE_NONE
    return next(
        csv.reader([header.removeprefix("\ufeff")], delimiter=separator, quoting=mode)
    )


def _field_names(headers: Iterable[list[str]]) -> list[str]:
    """Use the widest header's names if possible, as Spark warns on every header mismatch."""
    widest = max(headers, key=len, default=[""])
    usable = {name.lower() for name in widest if name and not name.startswith("_")}
    return (
        widest
        if len(usable) == len(widest)
        else [f"_{index}" for index in range(len(widest))]
    )


def _bind_columns(
    headers: dict[int, list[str]], field_names: Sequence[str]
) -> list[Column]:
    """Build a CASE expression per column that selects its field based on the row's `_layout`."""
    canonical_names, cases = {}, {}
    for layout_hash, names in sorted(
        headers.items(), key=lambda item: (len(item[1]), item[1])
    ):
        for name, field in zip(names, field_names):
            if name:
                canonical_name = canonical_names.setdefault(name.lower(), name)
                cases.setdefault(canonical_name, []).append(
                    f"WHEN {layout_hash}L THEN {quoted(field)}"
                )
    return [
        F.expr(f"CASE _layout {' '.join(c)} END AS {quoted(n)}")
        for n, c in cases.items()
    ]


def _decode(binary_col: str, code_page: str) -> Column:
    """Decode a single-byte code page. Spark supports only Latin-1, so differences are remapped."""
    latin1 = F.decode(binary_col, "ISO-8859-1")
    char_map = {
        chr(byte): bytes([byte]).decode(code_page, "ignore") for byte in range(256)
    }
    replacements = {old: new for old, new in char_map.items() if new and new != old}
    return F.translate(latin1, "".join(replacements), "".join(replacements.values()))
