import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadwright.functions import data_types, names, parsing, scalars
from loadwright.functions.identifiers import text_literal
from loadwright.plans.model import parse_amount, parse_salary
from tests.support import create_df, setting


def parse_texts(spark, parse_fn, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", parse_fn(df.text)).collect())


@pytest.mark.parametrize(
    ("parse", "valid", "invalid"),
    [
        (
            parsing.parse_date,
            {
                " 3/2/2020 ": date(2020, 2, 3),
                "2024-02-29": date(2024, 2, 29),
                "1/1/0001": date.min,
            },
            [
                "2020",
                "29/2/2023",
                "2023-9-4",
                "5/6/23",
                "1/1/0000",
                "1/1/2020\n",
                "١/١/٢٠٢٠",
            ],
        ),
        (
            parse_amount,
            {"-999999,9999": Decimal("-999999.9999"), " 00000075,5": Decimal("75.5")},
            [
                "1000000",
                "1,23456",
                "1.5",
                "+1",
                ",5",
                "5,",
                "1e3",
                "NaN",
                "\t1",
                "1 234",
            ],
        ),
        (
            parse_salary,
            {
                "$2,147,483,647": 2**31 - 1,
                " -$1,200 ": -1200,
                "$ 7": 7,
                "-2147483648": -(2**31),
            },
            ["$", "$2,147,483,648", "+5", "52000.0", "61k", "4 500"],
        ),
        (parsing.parse_integer, {"+5": 5, "-0": 0}, ["5.0", "0x10", "9" * 30]),
        (
            parsing.parse_double,
            {"-1.5E3": -1500.0, "+7": 7.0},
            ["NaN", "Infinity", "1d", ".", "1,5"],
        ),
        (
            parsing.parse_timestamp,
            {
                "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
                " 2024-01-01": datetime(2024, 1, 1),
            },
            [
                "2024-01-01T00:00:00",
                "2024-01-01 24:00:00",
                "2024-02-30",
                "2024",
                "10:00:00",
            ],
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_accept_only_exact_formats(spark, ansi, parse, valid, invalid):
    expected = valid | dict.fromkeys([*invalid, "", " ", None])
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert parse_texts(spark, parse, expected) == expected


DATE_LIKE = st.from_regex(
    r" ?[0-3]?[0-9]/[01]?[0-9]/(15|19|20)?[0-9]{2}", fullmatch=True
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(DATE_LIKE, min_size=80))
def test_parse_date_matches_python_reference(spark, texts):
    def parse_in_python(text):
        day, month, year = re.findall("[0-9]+", text)
        try:
            return date(int(year), int(month), int(day)) if len(year) == 4 else None
        except ValueError:
            return None

    assert parse_texts(spark, parsing.parse_date, texts) == {
        text: parse_in_python(text) for text in texts
    }


def test_date_formats_are_tried_in_order(spark):
    def parse(text):
        return parsing.parse_date(text, ["M.d.yyyy", "d.M.yyyy"])

    expected = {
        "1.2.2020": date(2020, 1, 2),
        "13.2.2020": date(2020, 2, 13),
        "1x2x2020": None,
    }
    assert parse_texts(spark, parse, expected) == expected
    with pytest.raises(ValueError, match="date format"):
        parsing.parse_date(F.lit(""), ["dd/MM/yy"])


def test_normalizes_table_names(spark):
    expected = {
        " [dbo].[Sales] ": "dbo.Sales",
        'select *\nFROM\r\n\t"sta"."A", b': "sta.A",
        "SELECT ValidFrom x FROM t": "x",
        "exec refresh": "exec refresh",
        "": None,
    }
    assert (
        parse_texts(spark, lambda text: names.table_name(F.lit(""), text), expected)
        == expected
    )


def test_strips_directories_from_file_names(spark):
    expected = {
        r"Data Source= C:\in/out\a/b.xls ;HDR=YES": "a/b.xls",
        "Data Source=;Data Source=/srv/b.csv": "b.csv",
        "data source=c.csv": None,
    }
    assert parse_texts(spark, names.data_source_file, expected) == expected


def test_maps_types_by_exact_name_then_substring(spark):
    common = {" I8 ": "Long", "DT_WSTR": "String", "DT_UI4": "Integer"}
    common |= dict.fromkeys(["guid", None], "String")
    lossy = {"ui1": "Byte", "ui2": "Short", "dbDate": "String"}
    safe = {"ui1": "Short", "ui2": "Integer", "dbDate": "Date"}
    assert parse_texts(spark, data_types.target_type, common | lossy) == common | lossy
    assert parse_texts(spark, data_types.safe_type, common | safe) == common | safe


def test_literals_escape_special_characters_and_ignore_session_time_zone(spark):
    timestamp = datetime(2024, 3, 31, 2, 30)
    text = "it's a \\d `x`"
    with setting(spark, "spark.sql.session.timeZone", "Europe/Paris"):
        literals = scalars.time_literal(timestamp), F.expr(text_literal(text))
        row = spark.range(1).select(*literals).first()
    assert tuple(row) == (timestamp, text)
