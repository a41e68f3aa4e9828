import base64
import gzip
import hashlib
import random
import zlib

import pytest

from loadwright.llm import content_archive, jobs
from loadwright.llm.content_archive import ContentArchive
from loadwright.llm.warc import read_warc, write_warc
from loadwright.storage.warehouse import Warehouse
from tests.support import (
    assert_rows,
    create_df,
    read_table_rows,
    write_file,
    write_tables,
)

RECORDS = "head binary, payload binary"


def record(
    record_id: int,
    payload: bytes,
    http_header: bytes = b"HTTP/1.0 200 OK\r\nX:  \xff\r\n\r\n",
) -> bytes:
    """Build a synthetic WARC record with the irregular spacing and casing seen in real data."""
    content_type = b"application/http" if http_header else b"text/plain"
    warc_header = b"WARC/1.0\r\nWARC-Record-ID:<urn:n:%d>\r\ncontent-type: %b\r\n" % (
        record_id,
        content_type,
    )
    return (
        warc_header
        + b"content-length:  %d\r\n\r\n" % len(http_header + payload)
        + http_header
        + payload
    )


def expected_page_metadata(
    page_id: int | None, html: str, refers_to: int | None = None
) -> tuple:
    digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    record_type = "response" if refers_to is None else "revisit"
    return page_id, len(html.encode()), digest, record_type, refers_to


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip_preserves_bytes_and_deduplicates_payloads(
    spark, tmp_path, compression
):
    binary = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    first_load = [
        record(1, binary),
        record(2, binary),
        record(3, b""),
        record(4, b"a\r\n\r\nb", b""),
    ]
    second_load = [record(5, binary), record(6, b"x" * 3_000_000), record(5, binary)]
    write_file(
        tmp_path / "1/a.warc.gz",
        b"".join(gzip.compress(r + b"\r\n\r\n") for r in first_load),
    )
    write_file(tmp_path / "2/b.warc", b"".join(r + b"\r\n\r\n" for r in second_load))
    archive = ContentArchive(Warehouse(spark), "crawl")
    for load_id in "121":
        archive.add_records(read_warc(spark, str(tmp_path / load_id)), load_id)
    assert archive.payloads.read().count() == 3

    write_warc(archive.records(), str(tmp_path / "out"), compression)
    exported_df = read_warc(spark, str(tmp_path / "out")).selectExpr(
        "concat(head, payload)"
    )
    assert_rows(exported_df, [(raw_record,) for raw_record in first_load + second_load])


def test_raises_on_corruption_and_hash_collisions(spark, tmp_path, monkeypatch):
    write_file(tmp_path / "cut.warc", record(1, b"deliberately cut off")[:-3])
    with pytest.raises(Exception, match="ends inside a record"):
        read_warc(spark, str(tmp_path)).collect()

    records_df = create_df(
        spark, RECORDS, [(b"a", b"one"), (b"b", b"other"), (None, None)]
    )
    archive = ContentArchive(Warehouse(spark), "crawl")
    archive.add_records(records_df, "1")
    corrupt_df = archive.payloads.read().selectExpr("address", "X'00' AS payload")
    archive.payloads.put(corrupt_df, *archive.payloads.loads)
    with pytest.raises(Exception, match="lost the payload"):
        archive.records().collect()

    monkeypatch.setattr(content_archive, "_ADDRESS", "substr(payload, 1, 1)")
    with pytest.raises(Exception, match="different payloads"):
        ContentArchive(Warehouse(spark), "crawl").add_records(records_df, "1")


def test_archive_pages_returns_no_records_for_empty_input(spark, data_dir, tmp_path):
    assert (
        jobs.archive_pages(spark, write_tables(tmp_path, data_dir, pages=[])).collect()
        == []
    )


def test_archive_pages_matches_brute_force_with_duplicate_html_and_ids(
    spark, data_dir, tmp_path
):
    rng = random.Random(0)
    htmls = [page["html"] for page in read_table_rows(data_dir, "pages")]
    rows = {(rng.randrange(300), rng.choice(htmls[:60] + [""])) for _ in range(400)}
    min_ids = {html: page_id for page_id, html in sorted(rows, reverse=True)}
    pages = [{"page_id": page_id, "html": html} for page_id, html in rows]
    assert_rows(
        jobs.archive_pages(spark, write_tables(tmp_path, data_dir, pages=pages)),
        [
            expected_page_metadata(
                i, html, min_ids[html] if min_ids[html] < i else None
            )
            for i, html in rows
        ],
    )


def test_overwriting_one_load_keeps_other_loads_readable(spark):
    archive = ContentArchive(Warehouse(spark), "crawl")
    conflicting_cols = (
        f"'x' AS {name}" for name in ("payload", "address", "size", "sha1", "head")
    )
    page_df = spark.range(1).selectExpr(
        "id AS page_id", "'u' AS url", *conflicting_cols
    )
    for load_id, html in (("1", "A"), ("2", "A"), ("1", "B")):
        archive.add_pages(page_df.selectExpr("*", f"'{html}' AS html"), load_id)
    assert_rows(archive.records().select("payload"), [(b"A",), (b"B",)])


def test_writes_one_gzip_member_per_record_within_file_size_limit(spark, tmp_path):
    records = [
        record(record_id, random.Random(record_id).randbytes(900))
        for record_id in range(40)
    ]
    records_df = create_df(
        spark, RECORDS, [(raw_record, b"") for raw_record in records]
    ).coalesce(1)
    write_warc(records_df, str(tmp_path / "out"), file_bytes=5_000)
    members = []
    for path in tmp_path.glob("out/part-*.warc.gz"):
        assert len(remaining := path.read_bytes()) <= 5_000
        while remaining:
            members.append(
                (decompressor := zlib.decompressobj(31)).decompress(remaining)
            )
            remaining = decompressor.unused_data
    assert sorted(members) == sorted(raw_record + b"\r\n\r\n" for raw_record in records)


def test_round_trips_record_larger_than_16_mb(spark, tmp_path):
    records = [(record(1, bytes(2**24)), b""), (record(2, b"after"), b"")]
    write_warc(create_df(spark, RECORDS, records).coalesce(1), str(tmp_path / "out"))
    sizes_df = read_warc(spark, str(tmp_path / "out")).selectExpr("length(payload)")
    assert_rows(sizes_df, [(2**24,), (5,)])
