from datetime import date

import pytest

from loadwright.plans import nightly, staging
from loadwright.sources.landing import Landing
from loadwright.storage.records import RecordLog
from loadwright.storage.warehouse import Warehouse
from tests.sample_files import employee, write_nightly_files, make_sales_line
from tests.support import assert_rows, to_multiset, write_file

FAILED = [None] * 5
REPORT = [
    (date(2024, 2, 1), "ok", 2, 1, 1, 1, 2, 2, 1),
    (date(2024, 2, 2), "staging_failed", *FAILED, 2, 1),
    (date(2024, 2, 3), "cleansing_failed", *FAILED, 2, 1),
    (date(2024, 2, 5), "ok", 2, 0, 1, 0, 2, 3, 2),
]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    invalid_sale = make_sales_line(customer_account_number="C2", sub_total="n/a")
    initial_employees = [
        employee(city="Oslo"),
        employee(employee_id="E2", salary="lots"),
    ]
    write_nightly_files(
        folder,
        "2024-02-01",
        [make_sales_line(), make_sales_line(), invalid_sale],
        initial_employees,
    )
    write_nightly_files(
        folder,
        "2024-02-02",
        [make_sales_line(customer_city="Lost"), "short;line"],
        [employee()],
    )
    invalid_employee = employee(country_code="??", birth_date="never")
    write_nightly_files(
        folder,
        "2024-02-03",
        [make_sales_line(customer_account_number="C9")],
        [invalid_employee],
    )
    write_file(folder / "2024-02-04" / "north site" / "orders.xml", "<Orders/>")
    latest_sales = [
        make_sales_line(customer_city="Cœur"),
        make_sales_line(customer_account_number="C3"),
    ]
    write_nightly_files(folder, "2024-02-05", latest_sales, [employee(city="Rome")])
    return Landing(spark, str(folder))


@pytest.fixture(scope="module")
def loaded(spark, landing):
    warehouse = Warehouse(spark)
    report_df = nightly.refresh_warehouse(
        spark, landing.folder, warehouse.folder, date(2024, 2, 2)
    )
    assert_rows(report_df, REPORT[:2])
    report_df = nightly.refresh_warehouse(
        spark, landing.folder, warehouse.folder, date(2024, 3, 1)
    )
    assert_rows(report_df, REPORT)
    return warehouse


def contents(warehouse):
    tables = [
        *map(warehouse.table, ["dim_customer", "dim_employee"]),
        warehouse.reject_log,
    ]
    return [to_multiset(table.read()) for table in tables]


def test_only_successful_loads_update_dimensions(loaded):
    assert_rows(
        loaded.table("dim_customer")
        .read()
        .select("customer_account_number", "city", "continent"),
        [("C1", "Cœur", "Ocean"), ("C2", "", "Ocean"), ("C3", "", "Ocean")],
    )
    assert_rows(
        loaded.table("dim_employee")
        .read()
        .select("city", "salary", "start_date", "end_date"),
        [
            ("Oslo", 52000, date(2024, 2, 1), date(2024, 2, 4)),
            ("Rome", 52000, date(2024, 2, 5), None),
        ],
    )
    assert_rows(
        loaded.reject_log.read().selectExpr("day(error_date)", "error_column"),
        [(1, "SubTotal"), (1, "Salary"), (3, "BirthDate")],
    )
    assert "2024-02-02" in loaded.reports.latest("stg_sales refused loads")
    assert "fault" not in loaded.table("stg_sales").read().columns


def test_load_recovers_from_interruption_before_stage_commit(
    spark, landing, loaded, monkeypatch
):
    original_append = RecordLog.append
    stages = "staging", "cleansing", "customer dimension", "employee dimension"
    stages_to_fail = {
        *(f"2024-02-01 {stage}" for stage in stages),
        "2024-02-05 customer dimension",
    }

    def fail_on_first_attempt(log, label, record):
        stage = f"{label} {record.get('stages', ['none'])[-1]}"
        if stage in stages_to_fail:
            stages_to_fail.remove(stage)
            raise InterruptedError
        original_append(log, label, record)

    monkeypatch.setattr(RecordLog, "append", fail_on_first_attempt)
    warehouse = Warehouse(spark)
    for _ in range(5):
        with pytest.raises(InterruptedError):
            nightly.NightlyLoad(landing, warehouse).run()
    resumed_stages = []
    report_df = nightly.NightlyLoad(
        landing, warehouse, lambda _, stage: resumed_stages.append(stage)
    ).run()
    assert resumed_stages == ["customer dimension", "employee dimension"]
    assert_rows(report_df, REPORT)
    assert contents(warehouse) == contents(loaded)


def test_failed_load_can_be_retried_and_late_load_keeps_newer_data(spark, tmp_path):
    load = nightly.NightlyLoad(Landing(spark, str(tmp_path)), Warehouse(spark))
    write_nightly_files(tmp_path, "2024-02-02", ["short;line"], [])
    assert_rows(load.run().select("status"), [("staging_failed",)])
    write_nightly_files(
        tmp_path, "2024-02-02", [make_sales_line(customer_city="New")], []
    )
    assert_rows(load.run().select("status"), [("staging_failed",)])
    assert_rows(load.run(retry_failed=True).select("status"), [("ok",)])

    late_sales = [
        make_sales_line(customer_city="Old"),
        make_sales_line(customer_account_number="C2", sub_total="n/a"),
    ]
    write_nightly_files(tmp_path, "2024-02-01", late_sales, [])
    assert_rows(load.run().select("status", "rejected_sales"), [("ok", 1), ("ok", 0)])
    assert_rows(
        load.members().select("business_key", "city"), [("C1", "New"), ("C2", "")]
    )
    assert load.warehouse.reject_log.read().count() == 1


def test_preflight_predicts_status_of_each_load(landing):
    expected = [
        (load_date, status, int(status != "ok")) for load_date, status, *_ in REPORT
    ]
    assert_rows(nightly.preflight(landing), expected)


def test_staging_keeps_latest_valid_load(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    warehouse = Warehouse(spark)
    for day, lines in enumerate(
        [[], [], [make_sales_line(customer_addr="x" * 51)]], start=1
    ):
        write_nightly_files(
            tmp_path,
            f"2024-02-0{day}",
            [make_sales_line(order_number=str(day)), *lines],
            [],
        )
    staged_df = staging.stage_feed(staging.SALES, landing, warehouse)
    assert_rows(
        staged_df.select("order_number", "fault", "load_ok"),
        [
            ("1", None, True),
            ("2", None, True),
            ("3", None, False),
            (None, "too_long", False),
        ],
    )
    assert_rows(warehouse.table("stg_sales").read().select("order_number"), [("2",)])
    assert list(warehouse.reports.latest("stg_sales refused loads")) == ["2024-02-03"]


def test_empty_load_is_accepted_and_underscore_prefixed_site_is_validated(
    spark, tmp_path
):
    landing = Landing(spark, str(tmp_path))
    warehouse = Warehouse(spark)
    for day, sales in enumerate(
        [[make_sales_line()], [], [make_sales_line()]], start=1
    ):
        write_nightly_files(tmp_path, f"2024-02-0{day}", sales, [])
    write_file(tmp_path / "2024-02-03/_hq/Sales.csv", "header\r\nshort;line")
    staged_df = staging.stage_feed(staging.SALES, landing, warehouse)
    assert_rows(
        staged_df.selectExpr("day(load_date)", "load_ok"),
        [(1, True), (3, False), (3, False)],
    )
    assert warehouse.table("stg_sales").read().isEmpty()
    status_df = nightly.preflight(landing).selectExpr("day(load_date)", "status")
    assert_rows(status_df, [(1, "ok"), (2, "ok"), (3, "staging_failed")])


@pytest.mark.parametrize("order", [(3, 2, 3), (2, 3)])
def test_repaired_loads_are_backfilled_by_date_and_preserve_surrogate_keys(
    spark, tmp_path, order
):
    def make_employees(first_city, second_city):
        return [employee(city=first_city), employee(employee_id="E2", city=second_city)]

    def make_sale(account, city, **overrides):
        return make_sales_line(
            customer_account_number=account, customer_city=city, **overrides
        )

    invalid_employee = employee(employee_id="E3", country_code="??", salary="lots")
    third_sales = [
        make_sale("C2", "Third", sub_total="n/a"),
        make_sale("C" * 11, "Wide"),
    ]
    write_nightly_files(
        tmp_path,
        "2024-02-01",
        [make_sale("C1", "Old"), make_sale("C4", "Old")],
        make_employees("A", "A"),
    )
    second_sales = [make_sale(account, "Second") for account in ("C1", "C2", "C4")]
    write_nightly_files(
        tmp_path, "2024-02-02", [*second_sales, "short;line"], make_employees("B", "B")
    )
    write_file(
        tmp_path / "2024-02-02/south/Employees.xlsx",
        b"made up for the test: no workbook",
    )
    write_nightly_files(
        tmp_path,
        "2024-02-03",
        third_sales,
        [*make_employees("B", "C"), invalid_employee],
    )
    write_nightly_files(
        tmp_path, "2024-02-04", [make_sale("C1", "Old")], make_employees("A", "B")
    )
    load = nightly.NightlyLoad(Landing(spark, str(tmp_path)), Warehouse(spark))
    load.run()
    key_exprs = "business_key", "day(start_date)", "surrogate_key"
    published_keys = load.members().selectExpr(*key_exprs).collect()

    for day in order:
        nightly.repair_nightly_load(
            spark, str(tmp_path), load.warehouse.folder, date(2024, 2, day)
        )
    members_df = load.members()
    assert_rows(
        members_df.filter("NOT backfilled").selectExpr(*key_exprs), published_keys
    )
    assert_rows(
        members_df.selectExpr(
            "business_key", "city", "day(start_date)", "day(end_date)"
        ),
        [
            ("C1", "Old", None, None),
            ("C2", "Third", None, None),
            ("C4", "Second", None, None),
        ]
        + [("E1", "A", 1, 1), ("E1", "B", 2, 3), ("E1", "A", 4, None)]
        + [
            ("E2", "A", 1, 1),
            ("E2", "B", 2, 2),
            ("E2", "C", 3, 3),
            ("E2", "B", 4, None),
        ],
    )
    report_df = load.run().select(
        "status", "good_sales", "rejected_sales", "good_employees"
    )
    assert_rows(
        report_df, [("ok", 2, 0, 2), ("ok", 3, 0, 2), ("ok", 0, 1, 2), ("ok", 1, 0, 2)]
    )
    assert load.employees.row_count() == 7
    assert_rows(
        load.warehouse.reject_log.read().select("error_column"), [("SubTotal",)]
    )
    snippet_expr = "regexp_extract(content, 'short;line|Wide|lots', 0)"
    assert_rows(
        load.quarantine.table.read().selectExpr(
            "day(load_date)", "fault", snippet_expr
        ),
        [(2, "field_count", "short;line"), (2, "unreadable", None)]
        + [(3, "too_wide", "Wide"), (3, "unknown_country", "lots")],
    )
    with pytest.raises(FileNotFoundError):
        load.mend(date(2024, 2, 9))
