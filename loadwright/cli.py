"""The command line: `python -m loadwright <command> ...`, or the same through spark-submit."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loadwright.estate import drafts, packages, projects, validation
from loadwright.plans import gold_history, housekeeping, medallion, nightly
from loadwright.session import start_session
from loadwright.sources.landing import Landing
from loadwright.sources.tables import read_table
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming import orders
from loadwright.streaming.bronze import TableBronze
from loadwright.streaming.dimensions import CustomerDimension, EmployeeHistory
from loadwright.streaming.ledger import LandingLedger
from loadwright.streaming.sales import SalesCleansing, SalesQualityMetrics

# Streaming jobs by the table that each keeps: those that follow a whole table or folder, and those
# that follow one feed of the landing folder.
SOURCE_STREAMS = {
    "landing_ledger": LandingLedger,
    "bronze_sales": TableBronze,
    "clean_sales": SalesCleansing,
    "sales_metrics": SalesQualityMetrics,
    "live_customers": CustomerDimension,
    "live_employee_history": EmployeeHistory,
}
FEED_STREAMS = {
    "bronze_dealer_orders": ("dealer", orders.dealer_orders),
    "bronze_web_orders": ("web", orders.web_orders),
}


def refresh_warehouse(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Load the landed nights through staging and cleansing into both dimensions."""
    load = nightly.NightlyLoad(
        Landing(spark, given.landing), Warehouse(spark, given.warehouse)
    )
    if given.opening:
        names = "dim_customer", "dim_employee"
        load.open_dimensions(
            *(read_table(spark, given.opening, name) for name in names)
        )
    return load.run(given.run_date, given.retry_failed)


def mend_night(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Quarantine what made a night fail, and load the rest of it by its own date."""
    return nightly.repair_nightly_load(
        spark, given.landing, given.warehouse, given.night
    )


def compact(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Rewrite the small files of a table that is kept load by load, and list its files."""
    rows = housekeeping.compact_table(
        spark, given.warehouse, given.table, given.max_rows
    )
    return rows.groupBy("data_file").count()


def preflight(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Tell how each landed night would end, without loading any."""
    return nightly.preflight(Landing(spark, given.landing))


def load_medallion(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Build the bronze, silver and gold tables that a mapping sheet describes."""
    mappings = read_table(spark, given.data_dir, given.sheet)
    locations = medallion.SourceLocations(spark, given.data_dir, given.landing)
    warehouse = Warehouse(spark, given.warehouse)
    return medallion.load_medallion(mappings, locations, warehouse, given.run_time)


def merge_dimension(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Merge the staged loads into the type 2 history of a mapping sheet's dimension."""
    mappings = read_table(spark, given.data_dir, given.sheet)
    places = medallion.SourceLocations(spark, given.data_dir), Warehouse(
        spark, given.warehouse
    )
    return gold_history.merge_target(
        mappings, given.target, given.key, *places, given.run_time
    )


def follow(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Bring a table up to date from a growing source table or a landing folder."""
    warehouse = Warehouse(spark, given.warehouse)
    if given.table in FEED_STREAMS:
        feed, make_job = FEED_STREAMS[given.table]
        job = make_job(
            warehouse, given.table, *Landing(spark, given.source).locate(feed)
        )
    else:
        job = SOURCE_STREAMS[given.table](warehouse, given.table, given.source)
    job.start(given.every).awaitTermination()
    return job.read()


def analyze_projects(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Catalog a folder of ETL projects, draft and validate mappings, and build their graph."""
    validate = not given.skip_validation
    return projects.analyze_projects(
        spark, given.projects, given.output, given.package, validate
    )


def draft_mappings(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Write only the draft mapping sheet of a folder of ETL projects."""
    files = projects.read_project_folders(spark, given.projects)
    chosen = packages.filter_by_package(files, given.package)
    return drafts.write_draft_sheet(
        chosen, Warehouse(spark, given.output), given.format
    )


def validate_sheets(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Validate a folder of CSV mapping sheets."""
    return validation.validate_sheets(spark, given.sheets, given.report)


def run_job(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a job over a folder of tables, named like reports.sales.aggregate_sales."""
    module, _, name = given.job.rpartition(".")
    try:
        job = getattr(importlib.import_module(f"loadwright.{module}"), name)
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(f"there is no job {given.job}") from None
    parameters = inspect.signature(job).parameters
    if "data_dir" not in parameters:
        raise SystemExit(f"{given.job} does not run over a folder of tables")
    if given.warehouse and "warehouse" not in parameters:
        raise SystemExit(f"{given.job} stores no tables; use --result to keep its rows")
    options = {"warehouse": given.warehouse} if given.warehouse else {}
    return job(spark, given.data_dir, **options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadwright")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *arguments: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for argument in arguments:
            options.add_argument(argument)
        options.add_argument(
            "--result", help="a new folder for the result; else it is shown"
        )
        return options

    options = command(refresh_warehouse, "landing", "warehouse")
    options.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    options.add_argument(
        "--opening", help="a data folder with the dimensions to start from"
    )
    options.add_argument(
        "--retry-failed", action="store_true", help="try failed nights again"
    )

    command(mend_night, "landing", "warehouse").add_argument(
        "night", type=date.fromisoformat
    )

    command(preflight, "landing")

    options = command(compact, "warehouse", "table")
    options.add_argument("--max-rows", type=int, default=housekeeping.MAX_FILE_ROWS)

    options = command(load_medallion, "data_dir", "warehouse")
    options.add_argument(
        "--landing", help="the folder that holds the sheet's file sources"
    )
    options.add_argument(
        "--sheet", default="load_mappings", help="the sheet's table in data_dir"
    )
    options.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now()
    )

    options = command(merge_dimension, "data_dir", "warehouse", "target", "key")
    options.add_argument(
        "--sheet", default="load_mappings", help="the sheet's table in data_dir"
    )
    options.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now()
    )

    options = command(follow)
    options.add_argument("table", choices=[*SOURCE_STREAMS, *FEED_STREAMS])
    options.add_argument("source")
    options.add_argument("warehouse")
    options.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )

    options = command(analyze_projects, "projects", "output")
    options.add_argument("--package", help="look only at packages of this name")
    options.add_argument("--skip-validation", action="store_true")

    options = command(draft_mappings, "projects", "output")
    options.add_argument("--package", help="look only at packages of this name")
    options.add_argument("--format", choices=list(drafts.SHEET_WRITERS), default="csv")

    command(validate_sheets, "sheets", "report")

    options = command(run_job, "job", "data_dir")
    options.add_argument("--warehouse", help="where the job keeps its tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    given = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("loadwright").setLevel(logging.INFO)
    result = given.action(start_session(), given)
    if given.result:
        result.write.parquet(given.result)
    else:
        result.show(truncate=False)
