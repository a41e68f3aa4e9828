"""Tests for load guarantees: atomicity, stable surrogate keys, and parity with a legacy load."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from loadwright.operators.comparison import diff_tables
from loadwright.plans import strict
from loadwright.plans.gold_history import merge_gold_dimension
from loadwright.plans.mapping_sheet import MappingSheetError
from loadwright.plans.strict import load_sales_strict
from loadwright.reports.migration import reconcile_parallel_run
from loadwright.storage import scratch
from loadwright.storage.warehouse import Warehouse
from tests.support import assert_rows, create_df, read_table_rows, write_tables

DAYS = [date(2024, 1, day) for day in range(1, 5)]


def named(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def test_rejected_load_leaves_table_unchanged(spark, data_dir, tmp_path):
    sales = [
        (1, 0, "??", "bad"),
        (2, 0, "XA", "1,5"),
        (3, 1, "XA", "bad"),
        (4, 1, "XA", "2", "x" * 51),
    ]
    sales.append((5, 2, "XA", "bad"))
    columns = "row_id load_date customer_country sub_total customer_city"
    input_dir = write_tables(
        tmp_path,
        data_dir,
        stg_sales=named(
            columns, [(row_id, DAYS[day], *rest) for row_id, day, *rest in sales]
        ),
        stg_geography=named("country_code country_name", [("XA", "Atlantis")]),
    )
    empty_state = (None, 0, 0, 0)
    loaded_state = (DAYS[0], 1, 1, Decimal("1.5"))
    warehouse = Warehouse(spark)
    assert_rows(
        load_sales_strict(spark, input_dir, warehouse.folder),
        [
            (DAYS[0], 1, "refused", 2, 1, 1, "unknown_country", *empty_state),
            (DAYS[0], 2, "accepted", 1, 0, None, None, *loaded_state),
            (DAYS[1], 1, "refused", 2, 2, 3, "invalid_value", *loaded_state),
            (DAYS[1], 2, "refused", 1, 1, 4, "too_wide", *loaded_state),
            (DAYS[2], 1, "refused", 1, 1, 5, "invalid_value", *loaded_state),
            (DAYS[2], 2, "accepted", 0, 0, None, None, *empty_state),
        ],
    )
    (error,) = warehouse.reports.latest("strict_sales refused loads").values()
    assert all(part in error for part in ("row_id=5", "SubTotal", "bad"))


def write_staged_amounts(
    output_dir, data_dir: str, amounts: list[tuple[date, str]]
) -> str:
    sales = [
        (row_id, day, "XA", amount) for row_id, (day, amount) in enumerate(amounts)
    ]
    return write_tables(
        output_dir,
        data_dir,
        stg_sales=named("row_id load_date customer_country sub_total", sales),
        stg_geography=named("country_code country_name", [("XA", "Atlantis")]),
    )


def test_each_strict_load_reads_separate_files_in_parallel(
    spark, data_dir, tmp_path, monkeypatch
):
    original_typed_sales = strict.typed_sales
    scans = []

    def spy_typed_sales(df, geography, **options):
        layout_df = df.selectExpr(
            "spark_partition_id() AS task", "input_file_name() AS file"
        )
        if rows := layout_df.collect():
            scans.append(({row.task for row in rows}, {row.file for row in rows}))
        return original_typed_sales(df, geography, **options)

    monkeypatch.setattr(scratch, "ROWS_PER_FILE", 10)
    monkeypatch.setattr(strict, "typed_sales", spy_typed_sales)
    amounts = [(day, "1") for day in DAYS[:2] for _ in range(30)]
    load_sales_strict(spark, write_staged_amounts(tmp_path, data_dir, amounts))
    (first_tasks, first_files), (second_tasks, second_files) = scans
    assert len(first_tasks) > 1 and len(second_tasks) > 1
    assert first_files.isdisjoint(second_files)


def test_typed_sales_are_written_once_and_only_if_accepted(
    spark, data_dir, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    written_ids = []

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        df = spark.read.schema("row_id long, country string").parquet(path)
        written_ids.extend(
            row.row_id for row in df.filter("country IS NOT NULL").collect()
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    amounts = [(DAYS[0], "1"), (DAYS[1], "bad"), (DAYS[1], "2,5")]
    warehouse = Warehouse(spark)
    load_sales_strict(
        spark, write_staged_amounts(tmp_path, data_dir, amounts), warehouse.folder
    )
    assert written_ids == [0, 2]
    assert_rows(
        warehouse.table("strict_sales")
        .read()
        .select("row_id", "load_date", "sub_total"),
        [(2, DAYS[1], Decimal("2.5"))],
    )


def test_empty_staging_produces_no_load_attempts(spark, data_dir, tmp_path):
    assert_rows(
        load_sales_strict(spark, write_staged_amounts(tmp_path, data_dir, [])), []
    )


def test_gold_history_grows_without_changing_published_keys(spark, data_dir, tmp_path):
    staff = [
        (0, "A", "Old"),
        (0, "A", "Ann"),
        (0, "B", None),
        (0, None, "?"),
        (1, "A", "Anna"),
    ]
    staff += [(1, "B", None), (2, "A", "Ann")]
    staff = [
        (row_id, DAYS[day], key, name, "X")
        for row_id, (day, key, name) in enumerate(staff)
    ]
    warehouse_dir = str(tmp_path / "warehouse")
    snapshots = []
    for count in (4, 7, 7):
        rows = named("row_id load_date employee_id first_name last_name", staff[:count])
        mappings = read_table_rows(data_dir, "load_mappings")
        input_dir = write_tables(
            tmp_path / f"{len(snapshots)}",
            data_dir,
            stg_employees=rows,
            load_mappings=mappings,
        )
        gold_df = merge_gold_dimension(spark, input_dir, warehouse_dir)
        snapshots.append(
            set(
                gold_df.select(
                    "surrogate_key", "employee_id", "effective_start_date"
                ).collect()
            )
        )
    day_exprs = "day(effective_start_date)", "day(effective_end_date)"
    assert_rows(
        gold_df.selectExpr("employee_id", *day_exprs, "is_current"),
        [
            ("A", 1, 2, False),
            ("A", 2, 3, False),
            ("A", 3, None, True),
            ("B", 1, None, True),
        ],
    )
    assert snapshots[0] < snapshots[1] == snapshots[2]
    assert [start.day for *_, start in sorted(snapshots[2])] == [1, 1, 2, 3]
    with pytest.raises(MappingSheetError, match="business key"):
        merge_gold_dimension(spark, input_dir, business_key="badge")


def test_reconciliation_detects_reverted_values_missed_by_legacy_load(
    spark, data_dir, tmp_path
):
    initial_rows = named(
        "employee_key employee_id city current_flag start_date",
        [(1, "E", "A", 1, DAYS[0])],
    )
    city_changes = [("E", "B", datetime(2024, 1, 2)), ("E", "A", datetime(2024, 1, 4))]
    batches = named("employee_id city loaded_at", city_changes)
    input_dir = write_tables(
        tmp_path, data_dir, dim_employee=initial_rows, ods_employees=batches
    )
    assert_rows(
        reconcile_parallel_run(spark, input_dir),
        [
            (None, "E", DAYS[1], "different", ["current_flag", "end_date"]),
            (None, "E", DAYS[3], "only_migrated", []),
        ],
    )


def test_diff_handles_duplicate_keys_without_fan_out(spark):
    schema = "key int, value string, noise int"
    first_df = create_df(
        spark, schema, [(1, "a", 1)] * 3 + [(None, None, 1), (2, "x", 1), (2, "y", 1)]
    )
    second_df = create_df(
        spark, schema, [(1, "a", 2), (None, "", 2), (2, "y", 2), (2, "X", 2)]
    )
    assert_rows(
        diff_tables(first_df, second_df, ["key"], ["noise"]),
        [(1, "only_first", [], ("a",), None)] * 2
        + [(None, "different", ["value"], (None,), ("",))]
        + [(2, "different", ["value"], ("x",), ("X",))],
    )


@pytest.mark.parametrize("arrivals", [(0, 2, 3, 1), (3, 1, 0, 2)])
def test_late_arriving_gold_load_is_merged_by_effective_date(
    spark, data_dir, tmp_path, arrivals
):
    daily_names = {"A": "xyxx", "B": "xyyz", "C": "-x-y", "D": "xxxx"}
    mappings = read_table_rows(data_dir, "load_mappings")
    published_versions = set()
    for day in arrivals:
        staff = [
            (0, DAYS[day], key, names[day], "")
            for key, names in daily_names.items()
            if names[day] != "-"
        ]
        rows = named("row_id load_date employee_id first_name last_name", staff)
        tables = {"stg_employees": rows, "load_mappings": mappings}
        input_dir = write_tables(tmp_path / str(day), data_dir, **tables)
        gold_rows = merge_gold_dimension(
            spark, input_dir, str(tmp_path / "warehouse")
        ).collect()
        versions = {
            (row.surrogate_key, row.full_name, row.effective_start_date)
            for row in gold_rows
        }
        assert published_versions <= versions and len(
            {key for key, *_ in versions}
        ) == len(gold_rows)
        published_versions = versions

    effective_names = {key: [""] * 4 for key in daily_names}
    for row in gold_rows:
        start = row.effective_start_date.day
        end = (row.effective_end_date or date.max).day
        assert start < end and row.is_current == (row.effective_end_date is None)
        for day in range(start, min(end, 5)):
            effective_names[row.employee_id][day - 1] += row.full_name.strip().lower()
    assert effective_names == {
        key: list(names) for key, names in daily_names.items()
    } | {"C": ["", "x", "x", "y"]}
