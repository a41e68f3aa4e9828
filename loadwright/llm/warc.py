"""Build WARC record headers, and read and write WARC files.

A record consists of a `head` (the raw bytes of its WARC header and any following HTTP header) and
a `payload`. Concatenating the two gives the record as stored in a file.
"""

import gzip
import io
import itertools
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.chunks import CHUNK_BYTES, Batches, map_partitions
from loadwright.storage.filesystem import escape_glob, list_names, rename

MAX_FILE_BYTES = 128 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:page:"
_LINE_END = "\r\n"
_RECORD_END = b"\r\n\r\n"

_CONTENT_LENGTH = re.compile(rb"^Content-Length:[ \t]*(\d+)", re.I | re.M)
_HTTP_CONTENT_TYPE = re.compile(rb"^Content-Type:[ \t]*application/http", re.I | re.M)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def payload_digest(payload_col: str) -> Column:
    """Return the Base32-encoded SHA-1 digest of a column, as used in WARC headers."""
    groups = (
        f"lpad(conv(substr(hex, {start}, 10), 16, 32), 8, '0')"
        for start in (1, 11, 21, 31)
    )
    digits = F.expr(
        f"transform(array(sha1({payload_col})), hex -> concat({', '.join(groups)}))[0]"
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def build_page_header(fetched_at: datetime) -> Column:
    """Build a page record's `head` from `page_id`, `url`, `size`, `sha1` and `refers_to`.

    A page that refers to another becomes a revisit record, which ends after its HTTP header. The
    record id includes the digest, so different pages that share a page id do not collide.
    """
    is_revisit = F.col("refers_to").isNotNull()
    page_urn = F.expr(
        f"'{_PAGE_URN}' || nvl(string(page_id), 'unnamed') || ':' || sha1"
    )
    target_uri = F.expr("nullif(url, '')")
    for char in " \t\r\n":
        target_uri = F.replace(target_uri, F.lit(char), F.lit(f"%{ord(char):02X}"))

    http_header = _header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<"), page_urn, F.lit(">")),
        "WARC-Date": F.lit(f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(target_uri, page_urn),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.expr(f"'<{_PAGE_URN}' || refers_to || ':' || sha1 || '>'"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(_header("WARC/1.1", fields), http_header).cast("binary")


def header_field(name: str) -> Column:
    """Extract a WARC header field from `head`, or null if the field is missing."""
    header = F.substring_index(F.col("head").cast("string"), 2 * _LINE_END, 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def extract_page_id(name: str) -> Column:
    """Extract the page id from a record id field written by `build_page_header`, else null."""
    return F.regexp_extract(header_field(name), rf"^<{_PAGE_URN}(-?\d+):", 1).try_cast(
        "long"
    )


def write_warc(
    df: DataFrame,
    directory: str,
    compression: str = "gzip",
    file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write records to a new directory as WARC files of up to roughly `file_bytes` each.

    `compression` is 'gzip' or 'none'. With 'gzip', each record starts a new gzip member so that
    tools can seek to it. Spark's text writer passes the bytes through and commits files only for
    successful tasks. It always appends a line separator, so each row's last byte, which is
    constant, is stripped and used as the separator.
    """
    encode, last_byte, extension = {
        "gzip": (_gzip_member, "\0", "warc.gz"),
        "none": (lambda record: record + _RECORD_END, "\n", "warc"),
    }[compression]
    row_bytes = min(CHUNK_BYTES, file_bytes)

    def encode_records(batches: Batches) -> Iterator[list]:
        buffer = bytearray()
        for record in itertools.chain.from_iterable(
            batch[0].to_pylist() for batch in batches
        ):
            if len(buffer) + len(encoded := encode(record)) > row_bytes and buffer:
                yield [[bytes(buffer[:-1])]]
                buffer.clear()
            buffer += encoded
        if buffer:
            yield [[bytes(buffer[:-1])]]

    encoded_df = map_partitions(
        df.select(F.concat("head", "payload")), encode_records, "row binary"
    )
    options = {"maxRecordsPerFile": file_bytes // row_bytes, "lineSep": last_byte}
    encoded_df.selectExpr("string(row)").write.options(**options).text(
        directory, "none"
    )
    for name in list_names(df.sparkSession, directory, "part-*.txt"):
        rename(
            df.sparkSession,
            f"{directory}/{name}",
            f"{directory}/{name[:-3]}{extension}",
        )


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read the `head` and `payload` of every record in a directory of gzipped or plain WARC files.

    Each file is read by a single task. Files ending in `.gz` are streamed in chunks delimited by
    blank lines and may be any size; others must be under 2 GB. A corrupt record fails the job.
    """

    def parse_records(batches: Batches) -> Iterator[list]:
        rows = itertools.chain.from_iterable(
            zip(*b.to_pydict().values()) for b in batches
        )
        for path, file_rows in itertools.groupby(rows, lambda row: row[0]):
            stream = io.BufferedReader(
                _ReassembledStream(chunk for _, chunk in file_rows)
            )
            records, size = [], 0
            for record in _parse_records(
                gzip.open(stream) if _is_gzip(stream) else stream, path
            ):
                records.append(record)
                if (size := size + sum(map(len, record))) > CHUNK_BYTES:
                    yield list(zip(*records))
                    records, size = [], 0
            if records:
                yield list(zip(*records))

    def read_chunks(condition: str, **options) -> DataFrame:
        chunks_df = spark.read.text(escape_glob(directory), **options).filter(condition)
        return chunks_df.selectExpr("_metadata.file_path", "binary(value) AS piece")

    is_gzipped = "endswith(_metadata.file_name, '.gz')"
    chunks_df = read_chunks(is_gzipped, lineSep=2 * _LINE_END).union(
        read_chunks(f"NOT {is_gzipped}", wholetext=True)
    )
    return map_partitions(chunks_df, parse_records, "head binary, payload binary")


def _gzip_member(record: bytes) -> bytes:
    """Gzip a record and its terminator so that the output always ends in a zero byte.

    A gzip member ends with its uncompressed size, whose last byte is zero below 16 MB. Larger
    records get a second member holding only the terminator.
    """
    if len(record) + len(_RECORD_END) < 2**24:
        return gzip.compress(record + _RECORD_END, 6, mtime=0)
    return gzip.compress(record, 6, mtime=0) + _gzip_member(b"")


def _is_gzip(stream: io.BufferedReader) -> bool:
    return stream.peek(2)[:2] == b"\x1f\x8b"


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on blank lines."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._rest = memoryview(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if not self._rest and (chunk := next(self._pieces, None)) is not None:
            self._rest = memoryview(_RECORD_END + chunk)
        num_bytes = min(len(buffer), len(self._rest))
        buffer[:num_bytes], self._rest = self._rest[:num_bytes], self._rest[num_bytes:]
        return num_bytes


def _header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    for first_line in filter(bytes.strip, stream):
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{path} holds something other than a WARC record")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(f"{path} ends inside a record")
        http_header_end = _HTTP_CONTENT_TYPE.search(header) and _BLANK_LINE.search(
            block
        )
        payload_start = http_header_end.end() if http_header_end else 0
        yield header + block[:payload_start], block[payload_start:]
