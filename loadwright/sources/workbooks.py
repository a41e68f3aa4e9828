"""Readers for .xlsx workbooks, parsed on the executors with every cell as a string.

The format limits a sheet to about a million rows, so a workbook always fits in a single task.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.functions.identifiers import quoted
from loadwright.operators.python_rows import flat_map_rows
from loadwright.sources.files import FAULT, PATH

MAX_COLUMNS = 16_384
ROWS_PER_CHUNK = 1_000

_CHUNK_SCHEMA = (
    f"{PATH} string, {FAULT} string, header array<string>, rows array<array<string>>"
)
_IS_ROW = f"cells IS NOT NULL OR {FAULT} IS NOT NULL"
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)


def read_sheet(contents: DataFrame, sheet_name: str) -> DataFrame:
    """Return each non-empty row after the header row, as the arrays `header` and `cells`.

    `contents` comes from `FileSet.contents`. Missing cells are null and numbers keep their stored
    digits. A workbook yields one row with the fault 'unreadable' if it cannot be opened, or
    'no_sheet' if the sheet is missing. A sheet with no data yields its header with null `cells`.
    """

    def parse_workbook(path: str, content: bytes) -> Iterator[tuple]:
        try:
            rows = _parse_sheet_rows(content, sheet_name)
        except _CORRUPT_WORKBOOK_ERRORS:
            yield path, "unreadable", None, [None]
            return
        if rows is None:
            yield path, "no_sheet", None, [None]
            return
        data_rows = [cells for cells in rows[1:] if cells]
        for start in range(0, len(data_rows) or 1, ROWS_PER_CHUNK):
            yield path, None, rows[0] if rows else [], data_rows[
                start : start + ROWS_PER_CHUNK
            ]

    files = contents.select(PATH, "content")
    chunks = flat_map_rows(
        files, parse_workbook, StructType.fromDDL(_CHUNK_SCHEMA), batch_rows=16
    )
    return chunks.selectExpr(PATH, FAULT, "header", "explode_outer(rows) AS cells")


def cells_by_position(
    sheet_df: DataFrame,
    columns: Sequence[str],
    max_width: int,
    evidence: str | None = None,
) -> DataFrame:
    """Map the leading cells of each row to `columns` by position.

    If any of them exceeds `max_width`, the row gets the fault 'too_long' and null values. If
    given, `evidence` names an extra column containing the cells of such rows as JSON.
    """
    too_long = (
        f"exists(slice(cells, 1, {len(columns)}), cell -> length(cell) > {max_width})"
    )
    validated = sheet_df.withColumn(
        FAULT, F.expr(f"if({too_long}, 'too_long', {FAULT})")
    )
    values = (
        f"if({FAULT} IS NULL, get(cells, {index}), NULL) AS {quoted(name)}"
        for index, name in enumerate(columns)
    )
    evidence_cols = (
        [f"nvl2({FAULT}, to_json(cells), NULL) AS {quoted(evidence)}"]
        if evidence
        else []
    )
    return validated.filter(_IS_ROW).selectExpr(PATH, *values, FAULT, *evidence_cols)


def cells_by_name(
    sheet_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select cells by header name. Inferring `columns`, if not given, takes an extra pass."""
    if columns is None:
        names = sheet_df.selectExpr("posexplode(header) AS (place, name)").filter(
            "name != ''"
        )
        ordered = (
            names.groupBy(F.lower("name"))
            .agg(F.min("place"), F.min("name"))
            .orderBy(2, 3)
        )
        columns = [row[2] for row in ordered.take(MAX_COLUMNS + 1)]
        if len(columns) > MAX_COLUMNS:
            raise ValueError(
                f"over {MAX_COLUMNS} column names: do these sheets have headers?"
            )
    df = sheet_df.filter(_IS_ROW).withColumn(
        "header", F.expr("transform(header, h -> lower(h))")
    )
    indices = {
        name: F.array_position("header", F.lower(F.lit(name))) - 1 for name in columns
    }
    values = (
        F.get("cells", index.cast("int")).alias(name) for name, index in indices.items()
    )
    return df.select(PATH, *values, FAULT)


def _parse_sheet_rows(content: bytes, sheet_name: str) -> list[list[str | None]] | None:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _find_parts(archive, sheet_name)
        if sheet_part is None:
            return None
        shared_strings = (
            list(map(_text, _iter_elements(archive, strings_part, "si")))
            if strings_part
            else []
        )
        return [
            _parse_row_cells(row, shared_strings)
            for row in _iter_elements(archive, sheet_part, "row")
        ]


def _find_parts(
    archive: zipfile.ZipFile, sheet_name: str
) -> tuple[str | None, str | None]:
    """Locate the named sheet and the shared strings inside the archive."""
    parts = {}
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = part
    for entry in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {_local_name(name): value for name, value in entry.items()}
        if attributes["name"] == sheet_name:
            return parts[attributes["id"]], parts.get("sharedStrings")
    return None, None


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> list[str | None]:
    """Return a row's values in column order, up to the last non-null cell."""
    values, column = {}, 0
    for cell in row:
        letters = cell.get("r", "").rstrip("0123456789")
        column = _column_number(letters) if letters else column + 1
        if (value := _parse_cell_value(cell, shared_strings)) is not None:
            values[column] = value
    return [values.get(number) for number in range(1, max(values, default=0) + 1)]


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t")
    for child in cell:
        if child.tag.endswith("}is"):
            return _text(child)
        if child.tag.endswith("}v") and child.text:
            return shared_strings[int(child.text)] if cell_type == "s" else child.text
    return "" if cell_type == "str" else None


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"no sheet has a column {letters}")
    return number


def _text(item: ElementTree.Element) -> str:
    """Concatenate a string item's text runs, excluding phonetic hints."""
    parts = (
        part for run in item if not run.tag.endswith("}rPh") for part in run.iter()
    )
    return "".join(part.text or "" for part in parts if part.tag.endswith("}t"))


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
