"""Tests for streaming jobs, including restarts between files and batch replay after a crash."""

import os
import random
from datetime import date, datetime
from functools import partial
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loadwright.plain_sql import load_statement
from loadwright.plans.model import CUSTOMER, EMPLOYEE
from loadwright.sources.tables import read_table
from loadwright.storage.records import RecordLog
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming import landed, orders
from loadwright.streaming.bronze import TableBronze, snake_case
from loadwright.streaming.dimensions import CustomerDimension, EmployeeHistory
from loadwright.streaming.ledger import LandingLedger
from loadwright.streaming.sales import SalesCleansing, SalesQualityMetrics
from tests import dimension_model as by_hand
from tests.sample_files import to_parquet_bytes
from tests.support import assert_matches_sql, assert_rows, read_table_rows, write_file


def fail_before_checkpoint_commit(job):
    """Fail the job between writing a batch and committing its checkpoint, forcing a replay."""
    original_apply = job.apply

    def apply_and_fail(batch_df, load_id):
        original_apply(batch_df, load_id)
        raise InterruptedError("stopped by the test")

    job.apply = apply_and_fail
    with pytest.raises(Exception, match="stopped by the test"):
        job.catch_up()


def await_triggers(query, count):
    def get_last_batch_id():
        return query.lastProgress["batchId"] if query.lastProgress else -1

    target_batch_id = get_last_batch_id() + count
    while get_last_batch_id() < target_batch_id:
        assert not query.awaitTermination(0.1)


@pytest.fixture
def stream(spark, spoiled_dir, tmp_path):
    def run(table: str, make_job):
        rows = pq.read_table(f"{spoiled_dir}/{table}.parquet")
        shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
        new_job = partial(make_job, Warehouse(spark), "result", str(tmp_path))
        for step in range(3):
            pq.write_table(
                rows.take(shuffled_indices[step::3]), tmp_path / f"{step}.parquet"
            )
            if step == 1 and hasattr(job := new_job(), "apply"):
                fail_before_checkpoint_commit(job)
            new_job().catch_up()
        rows_before_rerun = new_job().read().collect()
        new_job().catch_up()
        assert_rows(new_job().read(), rows_before_rerun)
        return new_job()

    return run


def test_bronze_ingests_each_row_exactly_once(stream, spoiled_dir):
    bronze_df = stream("stg_sales", TableBronze).read()
    assert_matches_sql(bronze_df.drop("_ingestion_time"), spoiled_dir, "FROM stg_sales")
    assert bronze_df.selectExpr("count(DISTINCT _ingestion_time)").first()[0] == 3


def test_each_sale_is_routed_to_one_output_exactly_once(stream, spoiled_dir):
    job = stream("stg_sales", SalesCleansing)
    assert_matches_sql(
        job.read(), spoiled_dir, load_statement("streaming.routed_sales")
    )
    assert (
        job.rejected.read()
        .filter("error_column = 'SubTotal' AND sub_total IS NULL")
        .isEmpty()
    )


def test_metrics_detect_duplicates_across_batches(stream, spoiled_dir):
    metrics_df = stream("stg_sales", SalesQualityMetrics).read()
    assert_matches_sql(
        metrics_df, spoiled_dir, load_statement("streaming.quality_metrics")
    )


def test_keeps_latest_customer_record_regardless_of_arrival_order(
    spark, stream, spoiled_dir
):
    make_job = partial(
        CustomerDimension, opening=read_table(spark, spoiled_dir, "dim_customer")
    )
    dim_df = stream("ods_customers", make_job).read()
    initial, updates = (
        read_table_rows(spoiled_dir, t) for t in ("dim_customer", "ods_customers")
    )
    expected = by_hand.build_streaming_dimension(initial, updates, CUSTOMER)
    by_hand.assert_valid_surrogate_keys(dim_df, CUSTOMER)
    assert_rows(
        dim_df.drop("customer_key"),
        by_hand.select_columns(expected, dim_df.columns[1:]),
    )


def test_late_arriving_rows_are_merged_into_history(stream, spoiled_dir):
    history_df = stream("ods_employees", EmployeeHistory).read()
    expected = by_hand.build_streaming_history(
        read_table_rows(spoiled_dir, "ods_employees"), EMPLOYEE
    )
    assert_rows(history_df, by_hand.select_columns(expected, history_df.columns))


def test_batch_retried_after_partial_write_is_counted_once(
    spark, data_dir, monkeypatch
):
    job = SalesQualityMetrics(Warehouse(spark), "metrics", "unused")
    sales_df = read_table(spark, data_dir, "stg_sales")
    job.apply(sales_df.filter("hash(row_id) < 0"), "first")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(RecordLog, "append", None)
        job.apply(sales_df.filter("hash(row_id) >= 0"), "second")
    job.apply(sales_df.filter("hash(row_id) >= 0"), "second")
    assert_matches_sql(
        job.read(), data_dir, load_statement("streaming.quality_metrics")
    )


def test_schema_evolution_adds_columns_without_data_loss(spark, tmp_path: Path):
    new_job = partial(orders.web_orders, Warehouse(spark), "web", str(tmp_path))
    first_csv = "OrderNo,OrderDate,Tax\n001,2024-02-01,\n002,2024-02-01,\n003,soon,\n"
    write_file(tmp_path / "2024-02-01/a site/web.csv", first_csv)
    new_job().catch_up()
    assert "tax" not in new_job().read().columns

    write_file(
        tmp_path / "2024-02-02/a site/web.csv", "Tax,OrderNo\n1.5,004\n2,005\nn/a,006"
    )
    write_file(
        late_path := tmp_path / "2024-02-02/b/web.csv",
        'OrderNo,GiftNote\n007," hi, you"\n',
    )
    os.utime(late_path, (0, datetime(2001, 1, 1).timestamp()))
    fail_before_checkpoint_commit(new_job())
    new_job().catch_up()
    bronze_df = new_job().read()
    assert_rows(
        bronze_df.selectExpr(
            "order_no", "order_date", "tax", "gift_note", "map_values(_unconverted)"
        ),
        [
            ("001", date(2024, 2, 1), None, None, []),
            ("002", date(2024, 2, 1), None, None, []),
            ("003", None, None, None, ["soon"]),
            ("004", None, 1.5, None, []),
            ("005", None, 2.0, None, []),
            ("006", None, None, None, ["n/a"]),
            ("007", None, None, " hi, you", []),
        ],
    )
    assert (
        bronze_df.filter("order_no = '004'").first()._source_file
        == "2024-02-02/a site/web.csv"
    )


def test_dealer_orders_ingests_supported_formats_and_reports_corrupt_files(
    spark, tmp_path: Path
):
    warehouse = Warehouse(spark)
    job = orders.dealer_orders(warehouse, "dealer", str(tmp_path))
    write_file(
        tmp_path / "2024-02-01/a/orders.XLSX", b"left to the spreadsheet extract"
    )
    job.catch_up()
    assert job.read().isEmpty()

    write_file(
        tmp_path / "2024-02-02/a/100% [new].dat", "SubTotal|OrderNumber\r\n1.5|A\r\n"
    )
    write_file(
        tmp_path / "2024-02-02/b/orders.parquet",
        to_parquet_bytes([{"OrderNumber": "B"}]),
    )
    write_file(
        tmp_path / "2024-02-02/c/orders.parquet", b"made up for the test: not Parquet"
    )
    job.catch_up()
    assert_rows(
        job.read().select("order_number", "sub_total", "_source_file"),
        [
            ("A", 1.5, "2024-02-02/a/100% [new].dat"),
            ("B", None, "2024-02-02/b/orders.parquet"),
        ],
    )
    ((skipped_path,),) = warehouse.reports.latest("dealer skipped files").values()
    assert skipped_path.endswith("c/orders.parquet")


def test_running_job_ingests_new_columns_and_hidden_files_without_restart(
    spark, tmp_path: Path
):
    (landing_dir := tmp_path / "inbox").mkdir()
    job = orders.web_orders(Warehouse(spark), "web", str(landing_dir))
    query = job.start("100 milliseconds")
    try:
        for name, text in (("first.csv", "A\nx\n"), ("_second.csv", "B,A\ny,z\n")):
            write_file(tmp_path / "uploading", text)
            (tmp_path / "uploading").rename(landing_dir / name)
            await_triggers(query, 3)
    finally:
        query.stop()
    assert_rows(job.read().select("a", "b"), [("x", None), ("z", "y")])


def test_headers_are_converted_to_snake_case():
    headers = ["SubTotal", "VATAmount2", "order no.", "as_it_is"]
    assert list(map(snake_case, headers)) == [
        "sub_total",
        "vat_amount2",
        "order_no",
        "as_it_is",
    ]


@pytest.mark.parametrize("together", [False, True])
def test_inferred_types_do_not_depend_on_file_batching(spark, tmp_path: Path, together):
    job = orders.web_orders(Warehouse(spark), "web", str(tmp_path))
    write_file(tmp_path / "2024-02-01/_hq/web.csv", "OrderDate,SubTotal\nsoon,10\n")
    if not together:
        job.catch_up()
    second_csv = "OrderDate,SubTotal\n2024,NaN\n" + "2024-02-02,1.5\n" * 3
    write_file(tmp_path / "2024-02-02/a/web.csv", second_csv)
    job.catch_up()
    expected = [
        (None, 10.0, "_hq"),
        (None, None, "a"),
        *[(date(2024, 2, 2), 1.5, "a")] * 3,
    ]
    site_expr = "split(_source_file, '/')[1]"
    assert_rows(job.read().selectExpr("order_date", "sub_total", site_expr), expected)


@pytest.mark.parametrize(
    ("make_job", "table"),
    [(CustomerDimension, "ods_customers"), (EmployeeHistory, "ods_employees")],
)
def test_incremental_update_writes_only_rows_for_changed_keys(
    spark, data_dir, make_job, table
):
    job = make_job(Warehouse(spark), "result", "unused")
    df = read_table(spark, data_dir, table)
    job.apply(df, "first")
    initial_files = set(job.read().inputFiles())
    row_count = job.read().count()
    key = df.columns[0]
    loaded_at_expr = "TIMESTAMP_NTZ '2025-01-01' AS loaded_at"
    resent_df = df.filter(f"pmod(xxhash64({key}), 50) = 0 AND {key} IS NOT NULL")
    job.apply(
        resent_df.selectExpr(
            "* EXCEPT (city, loaded_at)", "'Moved' AS city", loaded_at_expr
        ),
        "second",
    )
    assert initial_files < set(job.read().inputFiles())
    rows_written = job.table.measures["rows_written"]
    assert (
        0
        < rows_written
        == job.read().join(resent_df, key, "left_semi").count()
        < 0.06 * row_count
    )


def test_unchanged_rows_do_not_trigger_history_rebuild(spark, data_dir, monkeypatch):
    def spy_rebuild(affected_df, first_day):
        rebuilt_ids.extend(row.employee_id for row in affected_df.collect())
        return original_rebuild(affected_df, first_day)

    job = EmployeeHistory(Warehouse(spark), "result", "unused")
    rebuilt_ids = []
    job.apply(read_table(spark, data_dir, "ods_employees"), "first")
    original_rebuild = job._reworked
    changed_id = job.read().first().employee_id
    monkeypatch.setattr(job, "_reworked", spy_rebuild)
    loaded_at_expr = (
        "CAST(nvl(end_date, DATE '2025-01-01') AS timestamp_ntz) AS loaded_at"
    )
    city_expr = f"if(employee_id = '{changed_id}', 'Moved', city) AS city"
    job.apply(
        job.read().selectExpr("* EXCEPT (city)", city_expr, loaded_at_expr), "second"
    )
    assert rebuilt_ids == [changed_id]


def test_ledger_records_all_files_and_links_duplicate_to_late_original(
    spark, tmp_path: Path
):
    new_job = partial(LandingLedger, Warehouse(spark), "ledger", str(tmp_path))
    files = {
        "2024-02-02/_hq/7/Sales.csv": (7, 2, "_hq", "sales", "Sales.csv", b"same", 9),
        "2024-02-02/東 100%/8/Sales.csv": (
            8,
            2,
            "東 100%",
            "sales",
            "Sales.csv",
            b"same",
            None,
        ),
        "web/2024-02-03/_temporary/1/.a b": (
            1,
            3,
            "_temporary",
            "web",
            ".a b",
            b"",
            None,
        ),
        "web/2024-02-03/_temporary/2/_SUCCESS": (
            2,
            3,
            "_temporary",
            "web",
            "_SUCCESS",
            b"",
            1,
        ),
        "stray": (None, None, None, None, "stray", bytes(range(256)) * 5_000, None),
        "2024-02-01/_hq/9/Sales.csv": (
            9,
            1,
            "_hq",
            "sales",
            "Sales.csv",
            b"same",
            None,
        ),
    }
    new_job().catch_up()
    assert new_job().read().isEmpty()
    *early_paths, late_path = files
    for path in early_paths:
        write_file(tmp_path / path, files[path][5])
    fail_before_checkpoint_commit(new_job())
    ingestion_times = set(new_job().read().select("path", "_ingestion_time").collect())
    write_file(tmp_path / late_path, files[late_path][5])
    for _ in range(2):
        new_job().catch_up()

    ledger_df = new_job().read()
    assert ingestion_times < set(ledger_df.select("path", "_ingestion_time").collect())
    assert_rows(
        ledger_df.selectExpr("file_id", "day(load_date)", *ledger_df.columns[2:8]),
        [
            (*f, len(data), sha256(data).hexdigest(), original_id)
            for *f, data, original_id in files.values()
        ],
    )


def test_backlog_is_processed_in_batches_and_manifest_is_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed, "BATCH_FILES", 5)
    monkeypatch.setattr(landed, "MANIFEST_FOLDERS", 2)
    job = LandingLedger(Warehouse(spark), "ledger", str(tmp_path))
    for file_count in (20, 21):
        for i in range(file_count):
            write_file(tmp_path / f"2024-02-01/site {i}/Sales.csv", "x")
        job.take_new_files()
        assert_rows(
            job.read().select("site"), [(f"site {i}",) for i in range(file_count)]
        )
    assert len(job.manifest.loads) > 3 and len(set(job.manifest.folders.values())) == 2
