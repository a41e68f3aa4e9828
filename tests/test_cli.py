import pytest

from loadwright import cli
from loadwright.plain_sql import load_statement
from loadwright.sources.exports import write_csv
from loadwright.sources.tables import read_table
from loadwright.storage.warehouse import Warehouse
from tests import sample_packages
from tests.sample_files import employee, write_nightly_files, make_sales_line
from tests.support import assert_matches_sql, assert_rows, write_file


def run(*args) -> None:
    cli.main([str(arg) for arg in args])


def test_runs_job_by_name_and_writes_result(spark, data_dir, tmp_path):
    run(
        "run-job",
        "reports.sales.aggregate_sales",
        data_dir,
        "--result",
        tmp_path / "result",
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result_df, data_dir, load_statement("reports.aggregate_sales"))


@pytest.mark.parametrize(
    "job", ["reports.sales.nothing", "nowhere.job", "session.run_together"]
)
def test_rejects_invalid_job_names(spark, data_dir, job):
    with pytest.raises(SystemExit, match=job):
        run("run-job", job, data_dir)


def test_nightly_load_stops_at_run_date(spark, tmp_path, capsys):
    for load_date in ("2024-02-01", "2024-02-02"):
        write_nightly_files(
            tmp_path / "in", load_date, [make_sales_line()], [employee()]
        )
    run(
        "refresh-warehouse",
        tmp_path / "in",
        tmp_path / "out",
        "--run-date",
        "2024-02-01",
    )
    stdout = capsys.readouterr().out
    assert "2024-02-01|ok" in stdout and "2024-02-02" not in stdout


def test_validates_sheets_from_csv(spark, spoiled_dir, tmp_path):
    write_csv(read_table(spark, spoiled_dir, "mapping_rows"), str(tmp_path / "sheets"))
    run("validate-sheets", tmp_path / "sheets", tmp_path / "report")
    report = Warehouse(spark, str(tmp_path / "report"))
    summary_df, findings_df = (
        report.table(name).read() for name in ("summary", "findings")
    )
    typed_df = summary_df.withColumn("project_id", summary_df.project_id.cast("bigint"))
    assert_matches_sql(
        typed_df, spoiled_dir, load_statement("estate.validation_summary")
    )
    assert (
        findings_df.count()
        == summary_df.selectExpr("sum(mappings_with_findings)").first()[0]
    )


def test_validates_drafted_sheet(spark, tmp_path):
    write_file(tmp_path / "in/Step.dtsx", sample_packages.TEXTS[1, "Step 100%.dtsx"])
    run("draft-mappings", tmp_path / "in", tmp_path / "out")
    run("validate-sheets", tmp_path / "out/mappings", tmp_path / "report")
    summary = Warehouse(spark, str(tmp_path / "report")).table("summary").read().first()
    assert (summary.mappings, summary.mappings_to_review) == (1, 1)


def test_analysis_sheets_preserve_project_names(spark, tmp_path, capsys):
    write_file(
        tmp_path / "in/Payroll/Step.dtsx", sample_packages.TEXTS[1, "Step 100%.dtsx"]
    )
    run("analyze-projects", tmp_path / "in", tmp_path / "out")
    capsys.readouterr()
    run("validate-sheets", tmp_path / "out/mappings", tmp_path / "report")
    assert "Payroll" in capsys.readouterr().out


def test_follow_command_ingests_feed_or_table(spark, data_dir, tmp_path):
    write_nightly_files(tmp_path / "in", "2024-02-01", [make_sales_line()], [])
    write_file(tmp_path / "in/2024-02-01/shop/web_orders.csv", "OrderNumber\nW1\n")
    run("follow", "bronze_web_orders", tmp_path / "in", tmp_path / "out")
    run(
        "follow",
        "live_customers",
        f"{data_dir}/ods_customers.parquet",
        tmp_path / "out",
    )

    warehouse = Warehouse(spark, str(tmp_path / "out"))
    key_column = "customer_account_number"
    assert_rows(
        warehouse.load_table("bronze_web_orders").read().select("order_number"),
        [("W1",)],
    )
    expected_df = (
        read_table(spark, data_dir, "ods_customers", key_column).dropna().distinct()
    )
    assert_rows(
        warehouse.table("live_customers").read().select(key_column), expected_df
    )
