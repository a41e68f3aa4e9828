"""Load each nightly batch into staging as strings, provided the whole batch is well-formed."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from loadwright.plans.model import (
    EMPLOYEE_FIELDS,
    GEOGRAPHY_FIELDS,
    SALES_FIELDS,
    STAGING_WIDTH,
)
from loadwright.sources.delimited import Layout, read_by_position
from loadwright.sources.files import FAULT, FileSet
from loadwright.sources.landing import (
    Landing,
    delivery_dates,
    source_file,
    with_delivery_columns,
)
from loadwright.sources.workbooks import cells_by_position, read_sheet
from loadwright.storage.warehouse import Warehouse

EMPLOYEE_SHEET = "Employees"


@dataclass(frozen=True)
class StagedFeed:
    name: str
    table: str
    reader: Callable[..., DataFrame]

    def read(self, files: FileSet, include_diagnostics: bool = False) -> DataFrame:
        """Read the feed's files, adding `file_id`, `load_date` and `fault` columns.

        `include_diagnostics` also adds `source_file` and, for invalid rows, the full raw `content`.
        """
        df = self.reader(files, evidence="content" if include_diagnostics else None)
        if include_diagnostics:
            df = df.withColumn("source_file", source_file())
        return with_delivery_columns(df).withColumnRenamed(FAULT, "fault")


def _read_staff_sheets(files: FileSet, evidence: str | None) -> DataFrame:
    sheet_df = read_sheet(files.contents(), EMPLOYEE_SHEET)
    return cells_by_position(sheet_df, EMPLOYEE_FIELDS, STAGING_WIDTH, evidence)


SALES = StagedFeed(
    "sales", "stg_sales", partial(read_by_position, layout=Layout(SALES_FIELDS, ";"))
)
GEOGRAPHY = StagedFeed(
    "geography",
    "stg_geography",
    partial(read_by_position, layout=Layout(GEOGRAPHY_FIELDS, "|")),
)
EMPLOYEES = StagedFeed("employees", "stg_employees", _read_staff_sheets)
FEEDS = (SALES, GEOGRAPHY, EMPLOYEES)


def stage_feed(feed: StagedFeed, landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Reload a feed's staging table from its latest error-free load date.

    Returns the rows for all load dates, with a per-row `fault` and a per-date `load_ok` flag.
    """
    files = landing.files(feed.name)
    df = feed.read(files)
    columns = df.drop("fault").columns
    load_dates = delivery_dates(files)
    return warehouse.reload_latest_clean(feed.table, df, columns, delivered=load_dates)
