from datetime import date, datetime

import pytest

from loadwright.estate.sheets import MAPPING_FIELDS
from loadwright.plans import medallion
from loadwright.plans.mapping_sheet import MappingSheetError
from loadwright.storage.warehouse import Warehouse
from tests.sample_files import to_parquet_bytes
from tests.support import assert_rows, create_df, query, write_file

NOW = datetime(2024, 3, 1, 6)
SHEET = [
    ("shop", None, "number", "Fact-Orders", "order_id", "Integer", "trim(number)"),
    ("shop", None, "number", "Fact-Orders", "order_id", "String", "'ignored'"),
    ("shop", None, "number", "Fact-Orders", "channel", "String", "'shop'"),
    ("unused", "web.csv", "Number", "Fact-Orders", "order_id", "String", ""),
    ("shop", "", "city", "CityDIM", "name", "String", None),
]


def sheet(spark, rows):
    numbered_rows = [
        (mapping_id, *row, None, None, False) for mapping_id, row in enumerate(rows)
    ]
    return create_df(
        spark, f"mapping_id long, {MAPPING_FIELDS}", reversed(numbered_rows)
    )


@pytest.fixture
def locations(spark, tmp_path):
    shop_rows = [{"number": " 1 ", "city": "Oslo"}] * 2 + [
        {"number": None, "city": None}
    ]
    write_file(
        tmp_path / "data/shop.parquet/first.parquet", to_parquet_bytes(shop_rows)
    )
    write_file(tmp_path / "landing/2024-02-01/a/web.csv", "Number\nW2\n")
    return medallion.SourceLocations(
        spark, str(tmp_path / "data"), str(tmp_path / "landing")
    )


def test_each_source_row_is_loaded_exactly_once(spark, locations, tmp_path):
    warehouse = Warehouse(spark)
    for _ in range(2):
        assert_rows(
            medallion.load_medallion(sheet(spark, SHEET), locations, warehouse, NOW),
            [
                ("bronze", "bronze_shop", "table", 3, None, None),
                ("bronze", "bronze_web_csv", "file", 1, None, None),
                ("silver", "silver_fact_orders", "fact", 4, 3, 2),
                ("silver", "silver_citydim", "dimension", 3, 2, 0),
                ("gold", "gold_fact_orders", "fact", 4, None, None),
                ("gold", "gold_citydim", "dimension", 3, None, None),
            ],
        )
    assert warehouse.table("gold_citydim").superseded() == []
    report = warehouse.reports.latest("silver_fact_orders expectations")
    assert report["failed_by_rule"] == {
        "order_id_not_null": 1,
        "order_id_is_integer": 2,
    }

    new_rows = [{"number": "3", "city": "Rome"}]
    write_file(
        tmp_path / "data/shop.parquet/second.parquet", to_parquet_bytes(new_rows)
    )
    write_file(tmp_path / "landing/2024-02-02/a/web.csv", "Via,Number\napp,4\n")
    extended_sheet = [
        *SHEET,
        (None, "web.csv", "Via", "Fact-Orders", "channel", "String", None),
    ]
    medallion.load_medallion(sheet(spark, extended_sheet), locations, warehouse, NOW)
    orders = [(number, "shop") for number in ("1", "1", None, "3")] + [
        ("W2", None),
        ("4", "app"),
    ]
    expected = [(*order, NOW, date(2024, 3, 1), NOW) for order in orders]
    assert_rows(warehouse.table("gold_fact_orders").read(), expected)


def test_rule_change_rebuilds_only_affected_target(spark, locations):
    warehouse = Warehouse(spark)
    rows = [SHEET[0], SHEET[-1]]
    medallion.load_medallion(sheet(spark, rows), locations, warehouse, NOW)
    rows[-1] = (*rows[-1][:-1], "upper(city)")
    medallion.load_medallion(sheet(spark, rows), locations, warehouse, NOW)
    names_df = warehouse.table("gold_citydim").read().select("name")
    assert_rows(names_df, [("OSLO",), ("OSLO",), (None,)])
    assert warehouse.table("gold_fact_orders").superseded() == []


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        (("mall", None, "a", "t", "c", "String", None), "unknown source 'mall'"),
        (
            (None, "mall.csv", "a", "t", "c", "String", None),
            "unknown source 'mall.csv'",
        ),
        ((None, "", "a", "t", "c", "String", None), "unknown source None"),
        (("shop", None, "price", "t", "c", "String", None), "no column 'price'"),
        ((None, "web.csv", "price", "t", "c", "String", None), "no column 'price'"),
        (("shop", None, "city", "t", "c", "String", "upper(town)"), "unusable rule"),
        (("shop", None, "city", "t", "c", "String", "upper(city"), "unusable rule"),
        (("shop", None, "city", "t", "c", "String", "max(city)"), "unusable rule"),
        (
            ("shop", None, "city", "t", "c", "String", "explode(array(1, 2))"),
            "unusable rule",
        ),
        (("shop", None, "city", "fact.orders", "c", "String", None), "targets clash"),
        (
            ("shop", None, "city", "CityDIM", "NAME", "String", None),
            "columns of CityDIM clash",
        ),
    ],
)
def test_invalid_sheet_is_rejected_before_any_write(
    spark, locations, tmp_path, row, complaint
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(MappingSheetError, match=complaint):
        medallion.load_medallion(sheet(spark, [*SHEET, row]), locations, warehouse, NOW)
    assert not (tmp_path / "warehouse").exists()


def test_expectations_are_inferred_from_column_names_and_types(spark, locations):
    assert_rows(
        medallion.check_expectations(sheet(spark, SHEET), locations),
        [
            ("Fact-Orders", "order_id_not_null", 4, 1),
            ("Fact-Orders", "order_id_is_integer", 4, 2),
        ],
    )


def test_gold_dimension_applies_mapping_rules_and_assigns_unique_keys(spark, data_dir):
    _, expressions = query(
        data_dir,
        """
        SELECT coalesce(nullif(transformation_rule, ''), source_column) FROM load_mappings
        WHERE target_table = 'DimStaff' ORDER BY mapping_id
        """,
    )
    select_list = ", ".join(rule for (rule,) in expressions)
    _, rows = query(data_dir, f"SELECT {select_list} FROM stg_employees")
    gold_df = medallion.publish_gold_dimension(spark, data_dir)
    assert_rows(
        gold_df.drop("surrogate_key"), [(*row, NOW, NOW, None, True) for row in rows]
    )
    assert gold_df.selectExpr("count(DISTINCT surrogate_key)").first()[0] == len(rows)


def test_sources_can_be_catalog_tables(spark, tmp_path):
    spark.sql(f"CREATE DATABASE stores LOCATION '{tmp_path}/stores'")
    locations = medallion.SourceLocations(spark, "catalog:stores")
    warehouse = Warehouse(spark)
    for city in ("Oslo", "Rome"):
        create_df(spark, "city string", [(city,)]).write.mode("append").saveAsTable(
            "stores.shop"
        )
        medallion.load_medallion(sheet(spark, SHEET[-1:]), locations, warehouse, NOW)
    assert_rows(
        warehouse.table("gold_citydim").read().select("name"), [("Oslo",), ("Rome",)]
    )


def test_incremental_load_appends_rows_and_preserves_surrogate_keys(
    spark, locations, tmp_path
):
    warehouse = Warehouse(spark)
    mappings_df = sheet(spark, SHEET[-1:])
    medallion.load_medallion(mappings_df, locations, warehouse, NOW)
    gold_table = warehouse.table("gold_citydim")
    old_rows = gold_table.read().collect()
    old_files = set(gold_table.read().inputFiles())

    write_file(
        tmp_path / "data/shop.parquet/2.parquet",
        to_parquet_bytes([{"number": "3", "city": "Rome"}]),
    )
    report_df = medallion.load_medallion(
        mappings_df, locations, warehouse, datetime(2024, 4, 1)
    )
    assert_rows(
        report_df.select("row_count", "distinct_count"), [(4, None), (4, 3), (4, None)]
    )
    assert old_files < set(gold_table.read().inputFiles())
    assert warehouse.table("silver_citydim").superseded() == []
    (new_row,) = set(gold_table.read().collect()) - set(old_rows)
    assert new_row.name == "Rome" and new_row.surrogate_key > max(
        row.surrogate_key for row in old_rows
    )


def test_invalid_byte_is_replaced_and_unreadable_file_is_rejected(
    spark, locations, tmp_path
):
    def publish():
        mappings_df = sheet(spark, SHEET[3:4])
        return medallion.publish_target(
            mappings_df, "Fact-Orders", locations, Warehouse(spark), NOW
        )

    # Both files are deliberately malformed: one has invalid UTF-8, the other an unclosed quote.
    write_file(tmp_path / "landing/2024-02-01/b/web.csv", b"Number\nW\xe93\nW4\n")
    assert_rows(publish().select("order_id"), [("W2",), ("W\ufffd3",), ("W4",)])
    write_file(tmp_path / "landing/2024-02-01/c/web.csv", 'Number\n"W5\nW6\n')
    with pytest.raises(MappingSheetError, match="c/web.csv"):
        publish()
