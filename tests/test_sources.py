"""Tests for file readers and writers. All corrupt files used here are synthetic."""

import csv
import io
import json
import random
import re
from datetime import date, datetime
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from loadwright.plans import extracts
from loadwright.sources import xml_records
from loadwright.sources.by_extension import read_by_extension
from loadwright.sources.delimited import (
    Layout,
    read_by_header,
    read_by_position,
    read_declared,
)
from loadwright.sources.exports import write_csv, write_json
from loadwright.sources.files import FAULT, PATH, FileSet
from loadwright.sources.landing import Landing, source_file, with_delivery_columns
from loadwright.sources.workbooks import cells_by_position, read_sheet
from loadwright.sources.xml import Attribute, Text
from loadwright.sources.xml_records import read_records
from loadwright.storage.warehouse import Warehouse
from tests.sample_files import to_parquet_bytes, make_workbook
from tests.support import assert_rows, create_df, get_physical_plan, setting, write_file

PAIRS = Layout(("left", "right"), "|", max_width=5)


@pytest.fixture
def folder_of(spark, tmp_path):
    def make_file_set(files: dict) -> FileSet:
        for name, content in files.items():
            write_file(tmp_path / "in box+[1]%20" / name, content)
        return FileSet.under(spark, str(tmp_path / "in box+[1]%20"))

    return make_file_set


def test_read_by_position_preserves_text_and_flags_malformed_lines(folder_of):
    lines = ["a|b", ' €œš |"NA', "", "|", "a|b", "one", "  ", "1|2|3", "12345|123456"]
    lines.append("x\ny|\x00\r")
    files = folder_of(
        {"full.txt": "\r\n".join(lines).encode("cp1252"), "header.txt": "a|b\r\n"}
    )
    assert_rows(
        read_by_position(files, PAIRS).drop(PATH),
        [
            *(
                (" €œš ", '"NA', None),
                ("", "", None),
                ("a", "b", None),
                ("x\ny", "\x00\r", None),
            ),
            *[(None, None, "field_count")] * 3,
            (None, None, "too_long"),
        ],
    )


def test_read_by_header_matches_columns_by_name(folder_of):
    files = folder_of(
        {
            "first.csv": '\ufeffId,City\n1," a, ""b"" "\n\n2,\n',
            "second.csv": 'Tax,city,Id\r\n7,"two\nlines",3\r\n8,back\\slash',
            "latin.csv": "Id,City\n4,Málaga\n".encode("latin-1"),
        }
    )
    assert_rows(
        read_by_header(files).select("Id", "City", "Tax", FAULT),
        [
            ("1", ' a, "b" ', None, None),
            ("2", None, None, None),
            ("3", "two\nlines", "7", None),
            (None, "back\\slash", "8", None),
            (None, None, None, "unreadable"),
        ],
    )


def test_blank_and_duplicate_headers_are_ignored(folder_of):
    df = read_by_header(folder_of({"odd.csv": "a.b,,A.B,`c`\n1,2,3,4\n"}))
    assert df.drop(PATH, FAULT).first().asDict() == {"a.b": "1", "`c`": "4"}


def test_all_cell_types_are_read_as_strings(folder_of):
    shared_strings = "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    sheet_xml = """
        <row><c r="A1" t="s"><v>0</v></c></row>
        <row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c><v>52000</v></c></row>
        <row/><row><c r="A4" s="3"/></row>
        <row><c r="C5" t="str"><f>A1</f><v> NA </v></c></row>
    """
    wide_rows = [["header"], ["x" * 9], ["x" * 10]]
    files = folder_of(
        {
            "kinds.xlsx": make_workbook(
                {"Notes": [["skip"], ["me"]], "Data": sheet_xml}, shared_strings
            ),
            "wide.xlsx": make_workbook({"Data": wide_rows}),
            "renamed.xlsx": make_workbook({"data": wide_rows}),
            "cut.xlsx": make_workbook({"Data": wide_rows})[:200],
            "empty.xlsx": b"",
        }
    )
    df = cells_by_position(
        read_sheet(files.contents(), "Data"), ["a", "b", "c"], max_width=9
    )
    assert_rows(
        df.drop(PATH),
        [
            ("rich text", "", "52000", None),
            (None, None, " NA ", None),
            ("x" * 9, None, None, None),
            *(
                (None, None, None, f)
                for f in ("too_long", "no_sheet", "unreadable", "unreadable")
            ),
        ],
    )


def test_record_is_read_identically_across_formats(spark, folder_of):
    record = {"CustomerCity": ' "Old" Town, 1', "SubTotal": "", "OrderNumber": "007"}
    corrupt_parquet = bytearray(to_parquet_bytes([record]))
    corrupt_parquet[4:40] = bytes(36)
    files = folder_of(
        {
            "a.CSV": 'OrderNumber,CustomerCity,SubTotal\n007," ""Old"" Town, 1",""\n',
            "a.dat": "|".join(record) + "\r\n" + "|".join(record.values()),
            "a.parquet": to_parquet_bytes([record]),
            "a.XLSX": make_workbook({"Sheet1": [list(record), list(record.values())]}),
            "cut.parquet": to_parquet_bytes([record])[:-9],
            "inside.parquet": bytes(corrupt_parquet),
            "old.xls": b"\xd0\xcf\x11\xe0",
        }
    )
    warehouse = Warehouse(spark)
    assert_rows(
        extracts.read_order_files(files, warehouse).drop("file_id", "load_date"),
        [
            (file_format, "007", None, None, ' "Old" Town, 1', None)
            for file_format in ("csv", "delimited", "parquet", "excel")
        ],
    )
    skipped_rows = warehouse.table("skipped_order_files").read().collect()
    skipped_names = {row.source_file.split("/")[-1] for row in skipped_rows}
    assert skipped_names == {"cut.parquet", "inside.parquet", "old.xls"}


def test_folder_with_only_corrupt_parquet_returns_error_rows(folder_of):
    df = read_by_extension(folder_of({"cut.parquet": b"PAR1 and no more"}), ["a"])
    assert_rows(df.drop(PATH), [(None, "unreadable_or_empty")])


def test_missing_folder_returns_no_rows(spark, tmp_path):
    files = FileSet.under(spark, str(tmp_path / "absent"))
    assert read_by_position(files, PAIRS).isEmpty()
    assert read_by_extension(files, ["a"]).isEmpty()
    assert extracts.read_xml_orders(files).isEmpty()


def test_xml_orders_are_read_only_from_well_formed_files(folder_of):
    order = """
        <Order number="A&amp;B"><OrderDate>2024-02-29</OrderDate><SubTotal>-1.5</SubTotal>
        <Customer account=" C1"><City>\n  Køge\n</City></Customer></Order>
    """
    invalid_order = '<Order number=""><OrderDate>2023-02-29</OrderDate><SubTotal>1e3</SubTotal></Order>'
    files = folder_of(
        {
            "whole.xml": f"<Orders>{order}{invalid_order}<!-- {order} --></Orders>",
            "none.xml": "<Orders/>",
            "cut.xml": f"<Orders>{order}",
            "trailing.xml": f"<Orders>{order}</Orders>>",
            "empty.xml": "",
        }
    )
    assert_rows(
        extracts.read_xml_orders(files).drop("file_id", "load_date"),
        [
            (False, "A&B", date(2024, 2, 29), " C1", "Køge", Decimal("-1.5")),
            (False, *[None] * 5),
            *[(True, *[None] * 5)] * 3,
        ],
    )


def test_extract_overwrites_rows_and_schema(spark, folder_of):
    warehouse = Warehouse(spark)
    path = "2024-02-01/a site/Book.xlsx"
    for rows in ([["Old"], ["gone"]], [["B", "A"], ["", 2], [None, 10]]):
        files = folder_of(
            {path: make_workbook({"S": rows}), "2024-02-01/b/Bad.xlsx": b"?"}
        )
        summary_df = extracts.extract_sheets(
            {"feed": (files, "S")}, warehouse, datetime(2024, 3, 1)
        )
    assert_rows(
        summary_df.drop("feed"),
        [
            ("B", 2, 1, "", ""),
            ("A", 2, 2, "10", "2"),
            ("_source_file", 2, 2, path, path),
            ("_sheet_name", 2, 2, "S", "S"),
        ],
    )
    assert_rows(
        warehouse.table("skipped_feed").read(),
        [("2024-02-01/b/Bad.xlsx", "unreadable")],
    )


def test_delivery_columns_are_parsed_from_path(spark):
    paths = ["/in/2024-02-01/17/a.csv", "/in/2024-02-01/site 1/42/a b.csv", "/a.csv"]
    df = create_df(spark, f"{PATH} string", [(path,) for path in paths])
    assert_rows(
        with_delivery_columns(df.withColumn("source", source_file())),
        [
            (None, date(2024, 2, 1), "2024-02-01/17/a.csv"),
            (42, date(2024, 2, 1), "2024-02-01/site 1/a b.csv"),
            (None, None, "/a.csv"),
        ],
    )


def test_feeds_are_discovered_by_file_name_or_feed_folder(spark, tmp_path):
    for path in (
        "2024-02-01/s/Sales.csv",
        "2024-02-01/s/orders.xml",
        "xml/2024-02-02/s/any.xml",
    ):
        write_file(tmp_path / path, "x")
    landing = Landing(spark, str(tmp_path))
    for feed, expected in (
        ("sales", "2024-02-01/s/Sales.csv"),
        ("xml", "2024-02-02/s/any.xml"),
    ):
        assert_rows(landing.files(feed).contents().select(source_file()), [(expected,)])
    assert landing.nights("xml") == [date(2024, 2, 2)]


EDGE_CASE_TEXT = st.none() | st.text(" ,;\"'\\\r\n\t#\x00é😀a", max_size=8)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=60, max_size=120))
def test_exports_round_trip_without_data_loss(spark, tmp_path_factory, text_pairs):
    folder = tmp_path_factory.mktemp("export")
    rows = [(2**62 + i, *pair) for i, pair in enumerate(text_pairs)]
    df = create_df(spark, "id long, a string, b string", rows)

    write_csv(df, str(folder / "csv"))
    csv_df = read_declared(FileSet.under(spark, str(folder / "csv")), df.schema)
    assert_rows(csv_df, [[value or None for value in row] for row in rows])
    stdlib_rows = []
    for part in (folder / "csv").glob("part-*"):
        with part.open(newline="") as csv_file:
            stdlib_rows += [row.values() for row in csv.DictReader(csv_file)]
    assert_rows(stdlib_rows, [[str(value or "") for value in row] for row in rows])

    write_json(df, str(folder / "json"))
    parts = (folder / "json").glob("part-*")
    records = [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]
    assert_rows((record.values() for record in records), rows)


def test_export_overwrites_same_path_only_on_success(spark, tmp_path):
    export = Warehouse(spark, str(tmp_path)).export("numbers")
    folder = tmp_path / "numbers"
    export.replace(spark.range(1), write_json)
    with pytest.raises(PySparkException):
        export.replace(
            spark.range(1).selectExpr("string(raise_error('lost'))"), write_json
        )
    assert_rows(spark.read.json(str(folder)), [(0,)])

    write_file(folder / "_notes", "someone else's")
    assert export.replace(spark.range(5, 7), write_json) == str(folder)
    assert_rows(spark.read.json(str(folder)), [(5,), (6,)])
    assert (folder / "_notes").read_text() == "someone else's"


def test_export_does_not_overwrite_externally_written_data(spark, tmp_path):
    spark.range(1).write.json(str(tmp_path / "numbers"))
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).export("numbers").replace(
            spark.range(2), write_json
        )


def test_hidden_files_are_read_with_original_paths(folder_of, tmp_path, caplog):
    names = ["_hq/a.csv", "site/.b c%.csv", "_x=1/c.csv", "_d.csv", "plain.csv"]
    names += ["_exports/f.csv", "_published/g.csv", "_temporary/h.csv", "_metadata.csv"]
    ignored = dict.fromkeys(["_SUCCESS", "_temporary/0/e.csv"], "name\nignored")
    files = folder_of({name: f"name\n{name}" for name in names} | ignored)
    expected = [(f"{tmp_path}/in box+[1]%20/{name}", name, None) for name in names]
    assert_rows(read_by_extension(files), expected)
    assert "_temporary/0/e.csv" in caplog.text


def test_unclosed_quote_rejects_file_and_keeps_other_files_splittable(spark, folder_of):
    bulk_rows = [(str(i), "x", None) for i in range(2_000)]
    files = folder_of(
        {
            "open.csv": 'Id,City\na,"Oslo\nb,Rome\nc,Bern\n',
            "inches.csv": 'Id,City\nd,5" nail\ne,"two\n""lines"""\n',
            "large.csv": "Id,City\n"
            + "\n".join(f"{row_id},x" for row_id, *_ in bulk_rows),
        }
    )
    edge_cases = [
        (None, None, "unreadable"),
        ("d", '5" nail', None),
        ("e", 'two\n"lines"', None),
    ]
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        df = read_by_header(files)
        assert_rows(df.drop(PATH), bulk_rows + edge_cases)
        partition_ids_df = (
            df.filter("City = 'x'").selectExpr("spark_partition_id()").distinct()
        )
        assert partition_ids_df.count() > 5


def test_workbook_headers_are_case_insensitive_and_include_header_only_sheets(
    spark, folder_of
):
    sheets = (
        [["OrderNumber"], ["1"]],
        [["ORDERNUMBER"], ["2"]],
        [["ordernumber", "Unused"]],
    )
    files = folder_of(
        {f"{n}.xlsx": make_workbook({"Sheet1": rows}) for n, rows in enumerate(sheets)}
    )
    assert_rows(
        read_by_extension(files, ["OrderNumber"]).drop(PATH), [("1", None), ("2", None)]
    )
    summary_df = extracts.extract_sheets(
        {"f": (files, "Sheet1")}, Warehouse(spark), datetime(2024, 3, 1)
    )
    counts_df = summary_df.filter("NOT startswith(column_name, '_')")[
        "column_name", "row_count", "value_count"
    ]
    assert_rows(counts_df, [("ORDERNUMBER", 2, 2), ("Unused", 2, 0)])


def test_small_file_headers_are_skipped_without_python_udf_or_shuffle(spark, folder_of):
    contents = {f"{i}.txt": f"a|b\r\n{i}|x" for i in range(40)}
    df = read_by_position(folder_of(contents | {"blank first.txt": "\r\na|b"}), PAIRS)
    assert_rows(df.select("left"), [("a",), *((str(i),) for i in range(40))])
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(df))
    assert df.sparkSession is spark and df.rdd.getNumPartitions() < 10


@pytest.mark.parametrize("split_bytes", ["173", "1000000"])
def test_multiline_fields_match_stdlib_csv_across_splits(spark, folder_of, split_bytes):
    rng, contents = random.Random(8), {}

    def random_field() -> str:
        inner = "".join(
            rng.choices(['""', ",", "\n", "\n", "\r\n", "é", "xy", " "], k=5)
        )
        return rng.choice([f'"{inner}"', f'"{inner}"', '5" nail', "plain", ""])

    for name, line_end in (
        ("lf", "\n"),
        ("crlf", "\r\n"),
        ("cr", "\r"),
        ("blank", "\n\n"),
    ):
        records = [f"{name}{i},{random_field()},{random_field()}" for i in range(60)]
        contents[name] = line_end.join(['Id,"Two\nlines",Last', *records])
    contents["long"] = contents["lf"] + '\nlong,"' + "no quote here\n" * 60 + '",end\n'
    parsed = (
        list(csv.reader(io.StringIO(text, newline="")))[1:]
        for text in contents.values()
    )
    expected = [
        [*(value or None for value in row), None]
        for rows in parsed
        for row in rows
        if row
    ]
    files = folder_of(contents | {"open": contents["lf"] + '\nopen,"never\nclosed\n'})
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        df = read_by_header(files).drop(PATH)
        assert df.columns == ["Id", "Two\nlines", "Last", FAULT]
        assert_rows(df, [*expected, (None, None, None, "unreadable")])
        split_count = files.lines("\n").select("_uri", "split").distinct().count()
    assert split_count > 40 if split_bytes == "173" else split_count == 6


def orders_xml(count: int, inner_xml: str = "") -> str:
    return "\n".join(
        f'<Order n="{n}">{inner_xml}<City>Kø{n}</City></Order>' for n in range(count)
    )


def assert_matches_full_parse(spark, files: FileSet, documents: dict[str, str]) -> None:
    expected = []
    for name, document in documents.items():
        try:
            orders = ElementTree.fromstring(document.encode()).findall("{*}Order")
            expected += [
                (name, False, o.get("n"), o.findtext("{*}City")) for o in orders
            ]
        except ElementTree.ParseError:
            expected.append((name, True, None, None))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "301"):
        df = read_records(files, "Order", {"n": Attribute("n"), "city": Text("City")})
    name = f"substring_index({PATH}, '/', -1)"
    assert_rows(df.selectExpr(name, "malformed", "n", "city"), expected)


def test_large_xml_files_are_parsed_once_in_chunks(spark, folder_of, monkeypatch):
    prolog = '\ufeff<?xml version="1.0"?><!DOCTYPE Orders [<!ENTITY e "Bern">]>'
    namespaced_orders = orders_xml(40, '<City x:nil="no">&e;</City>')
    documents = {
        "plain": f"<Orders>{orders_xml(40)}<Order/><Other/></Orders>\n",
        "declared": f'{prolog}<Orders xmlns="urn:a" xmlns:x="urn:x">{namespaced_orders}</Orders>',
        "cut in a record": f"<Orders>{orders_xml(40)}"[:-12],
        "cut after a record": f"<Orders>{orders_xml(40)}",
        "closed too often": f"<Orders>{orders_xml(40)}</Orders></Order>",
        "wrong root": f"<Orders>{orders_xml(40)}</Sales>",
    }
    chunk_counts = []
    original_verdicts = xml_records._verdicts

    def spy_verdicts(parsed_df):
        chunk_counts.append(parsed_df.filter("run IS NOT NULL").count())
        return original_verdicts(parsed_df)

    monkeypatch.setattr(xml_records, "_verdicts", spy_verdicts)
    assert_matches_full_parse(spark, folder_of(documents), documents)
    assert len(chunk_counts) == 1 and chunk_counts[0] > 4 * len(documents)
