"""Tests for the outputs that jobs write to the warehouse and how reruns affect them."""

import re
from datetime import date
from decimal import Decimal

import pytest

from loadwright.plans import cleansing, facts, outputs
from loadwright.plans.dimensions import repair_employee_history
from loadwright.reports import monitoring
from loadwright.sources.tables import read_table
from loadwright.storage.warehouse import Warehouse
from tests.support import assert_rows, write_tables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def staged(data_dir, tmp_path_factory):
    def stage_sales(*sales: tuple) -> str:
        columns = "row_id", "load_date", "order_number", "sub_total"
        rows = [dict(zip(columns, values)) for values in sales]
        empty_tables = dict.fromkeys(
            ["dim_customer", "dim_employee", "stg_employees"], []
        )
        return write_tables(
            tmp_path_factory.mktemp("staged"), data_dir, stg_sales=rows, **empty_tables
        )

    return stage_sales


@pytest.mark.parametrize(
    ("job", "table", "loadable"),
    [
        (cleansing.cleanse_customers, "ods_customers", "load_ok"),
        (
            cleansing.cleanse_employees,
            "ods_employees",
            "load_ok AND error_column IS NULL",
        ),
        (cleansing.cleanse_sales, "ods_sales", "error_column IS NULL"),
    ],
)
def test_stores_only_valid_rows_from_latest_load(
    spark, data_dir, warehouse, job, table, loadable
):
    valid_df = job(spark, data_dir, warehouse.folder).filter(loadable)
    latest_df = valid_df.filter(
        valid_df.load_date == valid_df.selectExpr("max(load_date)").first()[0]
    )
    stored_df = warehouse.table(table).read()
    assert not stored_df.isEmpty()
    assert_rows(stored_df, latest_df.select(*stored_df.columns))


def test_reject_log_keeps_earlier_loads_and_is_idempotent(spark, staged, warehouse):
    january_dir = staged((1, JANUARY, "A", "bad"), (2, JANUARY, "A", "bad"))
    february_dir = staged((3, FEBRUARY, "B", "worse"))
    for input_dir in (january_dir, february_dir, february_dir):
        reject_log_df = cleansing.append_reject_log(spark, input_dir, warehouse.folder)
    assert_rows(reject_log_df.selectExpr("month(error_date)"), [(1,), (1,), (2,)])


def test_fact_load_overwrites_only_its_load_date_and_reports_missing_keys(
    spark, staged, warehouse
):
    initial_dir = staged((1, JANUARY, "A", "1"), (2, FEBRUARY, "B", "2"))
    facts.load_fact_sales(spark, initial_dir, warehouse.folder)
    stored_df = facts.load_fact_sales(
        spark, staged((3, FEBRUARY, "C", "3")), warehouse.folder
    )
    assert_rows(stored_df.select("order_number"), [("A",), ("C",)])
    unresolved = warehouse.reports.latest("fact_sales unresolved keys")["2024-02-01"]
    assert unresolved == {"row_count": 1, "without_customer": 1, "without_employee": 1}


def test_upserting_older_load_does_not_overwrite_correction(spark, staged, warehouse):
    newer_dir = staged(
        (2, FEBRUARY, "A", "7"), (3, FEBRUARY, "A", None), (4, FEBRUARY, "B", "bad")
    )
    facts.upsert_resent_orders(spark, newer_dir, warehouse.folder)
    older_dir = staged((8, JANUARY, "A", "5"), (9, JANUARY, "B", "6"))
    for _ in range(2):
        orders_df = facts.upsert_resent_orders(spark, older_dir, warehouse.folder)
        assert_rows(
            orders_df.select(
                "order_number", "sub_total", "first_load_date", "last_load_date"
            ),
            [("A", None, JANUARY, FEBRUARY), ("B", Decimal(6), JANUARY, JANUARY)],
        )


def test_conditional_split_partitions_full_rows_by_route(
    spark, staged, warehouse, tmp_path
):
    input_dir = staged((1, JANUARY, "A", "-1"), (2, JANUARY, "B", None))
    outputs.conditional_split(spark, input_dir, warehouse.folder)
    (credit_dir,) = tmp_path.glob("warehouse/routed_sales/*/route=credit")
    assert_rows(
        spark.read.parquet(str(credit_dir)).select("order_number", "sub_total"),
        [("A", "-1")],
    )


def test_violations_are_reported_per_rule(spark, staged, warehouse):
    input_dir = staged(
        (1, JANUARY, "A", "-1"), (2, JANUARY, None, "2"), (3, JANUARY, "C", None)
    )
    rules = {"isn't a credit": "sub_total >= 0", "numbered": "order_number IS NOT NULL"}
    monitoring.expect_all(spark, input_dir, warehouse.folder, rules)
    report = warehouse.reports.latest("stg_sales expectations")
    assert report["failed_by_rule"] == {"isn't a credit": 2, "numbered": 1}


def test_row_guids_are_unique_and_audit_columns_are_stable_across_reads(
    spark, data_dir
):
    result_df = outputs.stamp_row_identity(spark, data_dir)
    rows = result_df.collect()
    assert_rows(result_df.repartition(3), rows)
    staged_df = read_table(spark, data_dir, "stg_employees")
    assert len({row.row_guid for row in rows}) == staged_df.count()
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", r.row_guid)
        for r in rows
    )
    (audit_values,) = {(row.loaded_by, row.stamped_at) for row in rows}
    assert all(audit_values)


def test_exports_overwrite_previous_output_and_return_mapping_rows(
    spark, spoiled_dir, warehouse
):
    mappings_df = read_table(spark, spoiled_dir, "mapping_rows")
    for _ in range(2):
        json_df = outputs.export_json_lines(spark, spoiled_dir, warehouse.folder)
        csv_df = outputs.export_delimited(spark, spoiled_dir, warehouse.folder)
    assert_rows(json_df, mappings_df)
    assert_rows(csv_df, mappings_df.replace("", None))


def test_upserting_new_orders_does_not_rewrite_existing_files(spark, staged, warehouse):
    first_df = facts.upsert_resent_orders(
        spark, staged((1, JANUARY, "A", "1")), warehouse.folder
    )
    second_df = facts.upsert_resent_orders(
        spark, staged((2, FEBRUARY, "B", "2")), warehouse.folder
    )
    assert set(first_df.inputFiles()) < set(second_df.inputFiles())


def test_split_version_gets_surrogate_key_per_interval(spark, data_dir, tmp_path):
    columns = "employee_key", "employee_id", "current_flag", "start_date", "end_date"
    versions = [
        (1, "E", 1, JANUARY, None),
        (2, "E", 0, FEBRUARY, FEBRUARY),
        (7, None, 1, JANUARY, None),
    ]
    input_dir = write_tables(
        tmp_path, data_dir, dim_employee=[dict(zip(columns, v)) for v in versions]
    )
    assert_rows(
        repair_employee_history(spark, input_dir).select(
            "employee_key", "opening_key", "start_date"
        ),
        [(1, 1, JANUARY), (2, 2, FEBRUARY), (8, 1, date(2024, 2, 2)), (7, 7, JANUARY)],
    )
