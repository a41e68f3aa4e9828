"""Read top-level records from XML files of any size, splitting large files across tasks.

Files are split into fragments at the record closing tag. Each task prepends the file's prolog to
its chunk of consecutive fragments, parses it, and reports whether the chunk ended at a record
boundary, at the end of the document, or neither. A file is well-formed if its chunks form a
complete document. A split inside a comment or nested element makes this check inconclusive, in
which case the file is reparsed as a single chunk.
"""

import itertools
from collections.abc import Iterator, Mapping
from contextlib import suppress
from xml.etree.ElementTree import Element, ParseError, XMLPullParser
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.operators.columns import union_all
from loadwright.operators.joins import balanced_join
from loadwright.operators.python_rows import flat_map_rows, map_row_stream
from loadwright.sources.files import PATH, FileSet, decoded_path
from loadwright.sources.xml import ElementArray, Field, drop_namespaces
from loadwright.storage.scratch import materialize, store

_FRAGMENT_COLUMNS = ("_uri", "size", "split", "line_no", "line")
_RUN_SCHEMA = (
    "struct<split: long, line_no: long, ending: string, bytes: long, size: long>"
)

# Spark's line reader drops a byte-order mark.
_BOM_BYTES = 3


def read_records(files: FileSet, tag: str, fields: Mapping[str, Field]) -> DataFrame:
    """Return one row per `tag` element directly under the root of each UTF-8 file.

    The output columns are `_path`, `malformed` and those in `fields`. A file that is not
    well-formed produces a single `malformed` row, even if it starts with valid records.
    Include any namespace prefix in `tag`; otherwise the files cannot be split.
    """
    fragments = files.lines(f"</{tag}>")
    headers = files.lines(f"</{tag}>", of_split_files=True).filter(
        "split = 0 AND line_no = 0"
    )
    schema = StructType.fromDDL("_uri string, prolog binary")
    prologs = materialize(
        flat_map_rows(headers.select("_uri", "line"), _prolog, schema)
    )
    parsed = _parse(balanced_join(fragments, prologs, ["_uri"], "left"), tag, fields)
    validation = store(_verdicts(parsed), undecided="count_if(is_sound IS NULL)")
    attempts = [(parsed, validation.rows)]

    if validation.measures["undecided"]:
        inconclusive_df = validation.rows.filter("is_sound IS NULL")
        retry_df = balanced_join(fragments, inconclusive_df, ["_uri"], "left_semi")
        index_sql = "row_number() OVER (PARTITION BY _uri ORDER BY split, line_no) - 1L"
        single_chunk_cols = {
            "split": F.lit(0),
            "line_no": F.expr(index_sql),
            "prolog": F.lit(b""),
        }
        parsed = _parse(retry_df.withColumns(single_chunk_cols), tag, fields)
        attempts.append((parsed, materialize(_verdicts(parsed))))

    malformed_df, records = files.addresses(), []
    for parsed, validation_df in attempts:
        valid_df = validation_df.filter("is_sound").select("_uri")
        malformed_df = malformed_df.join(valid_df, "_uri", "left_anti")
        records.append(
            balanced_join(parsed.filter("run IS NULL"), valid_df, ["_uri"], "left_semi")
        )
    result_df = union_all([*records, malformed_df]).withColumn(PATH, decoded_path())
    return result_df.selectExpr(PATH, "record IS NULL AS malformed", "record.*")


def _prolog(uri: str, first_piece: bytes) -> Iterator[tuple]:
    """Extract everything before the root's first child, including namespaces and entities."""
    parser = expat.ParserCreate("utf-8")
    start_offsets = []
    parser.StartElementHandler = lambda *_: start_offsets.append(
        parser.CurrentByteIndex
    )
    with suppress(expat.ExpatError):
        parser.Parse(first_piece)
    if len(start_offsets) > 1:
        yield uri, first_piece[: start_offsets[1]]


def _parse(df: DataFrame, tag: str, fields: Mapping[str, Field]) -> DataFrame:
    """Parse fragments into one row per `record`, plus one `run` summary row per chunk."""
    end_tag = f"</{tag}>".encode()
    name = tag.rpartition(":")[2]
    record = ElementArray("", fields)

    def chunk_key(indexed_row: tuple) -> tuple:
        index, (uri, size, split, line_no, _, prolog) = indexed_row
        return uri, size, split, line_no - index, prolog

    def parse_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (uri, size, split, _, prolog), chunk in itertools.groupby(
            enumerate(rows), chunk_key
        ):
            _, (*_, line_no, first, _) = next(chunk)
            parser = _ChunkParser(b"" if split == line_no == 0 else prolog)
            for element in parser.children(
                first, (row[-2] for _, row in chunk), end_tag
            ):
                drop_namespaces(element)
                if element.tag == name:
                    yield uri, *record.read(element), None
            yield uri, None, (split, line_no, parser.ending, parser.bytes, size)

    schema = (
        StructType().add("_uri", "string").add("record", record.data_type().elementType)
    )
    schema.add("run", StructType.fromDDL(_RUN_SCHEMA))
    return materialize(
        map_row_stream(df.select(*_FRAGMENT_COLUMNS, "prolog"), parse_chunks, schema)
    )


def _verdicts(parsed: DataFrame) -> DataFrame:
    """Return whether each file is well-formed as `is_sound`.

    The value is null if any chunk before the last did not end at a record boundary.
    """
    file_stats = (
        parsed.filter("run IS NOT NULL")
        .groupBy("_uri")
        .agg(
            F.expr("max(run) AS last"),
            F.expr("count_if(run.ending != 'record') AS other_endings"),
            F.expr("sum(run.bytes) AS bytes"),
        )
    )
    is_complete = f"last.ending = 'document' AND last.size - bytes IN (0, {_BOM_BYTES})"
    is_conclusive = "other_endings = int(last.ending != 'record')"
    return file_stats.selectExpr(
        "_uri", f"if({is_conclusive}, {is_complete}, NULL) AS is_sound"
    )


class _ChunkParser:
    """Incremental parser for consecutive fragments that tracks their byte count and end state."""

    def __init__(self, prolog: bytes | None):
        self.bytes, self.ending = 0, "neither"
        self._prolog = prolog
        self._parser = XMLPullParser(("start", "end"))
        self._open = []

    def children(
        self, first: bytes, rest: Iterator[bytes], end_tag: bytes
    ) -> Iterator[Element]:
        if self._prolog is None:
            return
        with suppress(ParseError, UnicodeDecodeError):
            self.bytes = -len(self._prolog)
            yield from self._feed(self._prolog + first)
            for fragment in rest:
                yield from self._feed(end_tag + fragment)
            if self._open and (completed := self._feed(end_tag)):
                self.ending = "record"
                yield from completed
            else:
                self._parser.close()
                self.ending = "document"

    def _feed(self, text: bytes) -> list[Element]:
        """Feed `text` to the parser, then detach and return the root's completed children."""
        self.bytes += len(text)
        self._parser.feed(text.decode())
        self._parser.flush()
        children = []
        for event, element in self._parser.read_events():
            if event == "start":
                self._open.append(element)
                continue
            self._open.pop()
            if len(self._open) == 1:
                self._open[0].remove(element)
                children.append(element)
        return children
