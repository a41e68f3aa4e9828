"""Extract the supplementary feeds: dealer files, XML orders and full spreadsheets."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.names import file_format
from loadwright.functions.parsing import parse_decimal, parse_iso_date
from loadwright.functions.scalars import empty_to_null, time_literal, trim_white_space
from loadwright.operators.columns import conform_to_schema, empty_dataframe, union_all
from loadwright.operators.quality import profile
from loadwright.session import run_together
from loadwright.sources import xml
from loadwright.sources.by_extension import read_by_extension
from loadwright.sources.files import FAULT, PATH, FileSet
from loadwright.sources.landing import source_file, with_delivery_columns
from loadwright.sources.workbooks import cells_by_name, read_sheet
from loadwright.sources.xml_records import read_records
from loadwright.storage.scratch import Stored, store
from loadwright.storage.warehouse import Warehouse

# Maps order file headers to column names.
ORDER_HEADERS = {
    "OrderNumber": "order_number",
    "OrderDate": "order_date",
    "CustomerAccountNumber": "customer_account_number",
    "CustomerCity": "customer_city",
    "SubTotal": "sub_total",
}

XML_ORDER_FIELDS = {
    "number": xml.Attribute("number"),
    "day": xml.Text("OrderDate"),
    "account": xml.Attribute("account", path="Customer"),
    "city": xml.Text("Customer/City"),
    "amount": xml.Text("SubTotal"),
}

EXTRACT_SUMMARY_SCHEMA = """
    feed string, column_name string, row_count bigint, value_count bigint,
    min_value string, max_value string
"""


def read_order_files(files: FileSet, warehouse: Warehouse) -> DataFrame:
    """Read mixed-format order files as text, listing unreadable files in `skipped_order_files`."""
    scanned = store(
        read_by_extension(files, list(ORDER_HEADERS)), faults=f"count({FAULT})"
    )
    valid = _quarantine_bad_files(scanned, warehouse, "skipped_order_files")
    with_format = valid.select(
        PATH, file_format(PATH).alias("file_format"), *ORDER_HEADERS
    )
    return with_delivery_columns(with_format.withColumnsRenamed(ORDER_HEADERS))


def read_xml_orders(files: FileSet) -> DataFrame:
    """Parse XML into one typed row per order. A malformed file yields a single `malformed` row."""
    orders = read_records(files, "Order", XML_ORDER_FIELDS)
    return with_delivery_columns(orders).select(
        "file_id",
        "load_date",
        "malformed",
        empty_to_null("number").alias("order_number"),
        parse_iso_date(trim_white_space("day")).alias("order_date"),
        empty_to_null("account").alias("customer_account_number"),
        empty_to_null(trim_white_space("city")).alias("customer_city"),
        parse_decimal(trim_white_space("amount")).alias("sub_total"),
    )


def extract_sheets(
    feeds: Mapping[str, tuple[FileSet, str]], warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Overwrite `extracted_<feed>` with each feed's worksheet data and return column profiles.

    Workbooks that cannot be opened or are missing the sheet are listed in `skipped_<feed>`.
    """

    def extract_feed(feed: str, files: FileSet, sheet: str) -> DataFrame:
        scanned = store(read_sheet(files.contents(), sheet), faults=f"count({FAULT})")
        df = cells_by_name(_quarantine_bad_files(scanned, warehouse, f"skipped_{feed}"))
        audit_columns = {
            "_source_file": source_file(),
            "_sheet_name": F.lit(sheet),
            "_extraction_time": time_literal(run_time),
        }
        with_audit = df.withColumns(audit_columns).drop(PATH, FAULT)
        stored = warehouse.table(f"extracted_{feed}").replace(with_audit)
        return profile(stored.drop("_extraction_time")).withColumn("feed", F.lit(feed))

    jobs = (
        partial(extract_feed, feed, files, sheet)
        for feed, (files, sheet) in feeds.items()
    )
    empty_summary = empty_dataframe(warehouse.spark, EXTRACT_SUMMARY_SCHEMA)
    profiles = run_together(warehouse.spark, jobs)
    renames = {"min_text": "min_value", "max_text": "max_value"}
    return union_all(
        [
            empty_summary,
            *(conform_to_schema(df, empty_summary.schema, renames) for df in profiles),
        ]
    )


def _quarantine_bad_files(
    scanned: Stored, warehouse: Warehouse, table_name: str
) -> DataFrame:
    skipped_count = scanned.measures["faults"]
    table = warehouse.table(table_name)
    if skipped_count or table.exists():
        bad_files = scanned.rows.filter(f"{FAULT} IS NOT NULL")
        table.replace(
            bad_files.select(source_file(), FAULT).toDF("source_file", "fault")
        )
        warehouse.report(
            table_name,
            {"files": skipped_count},
            logging.WARNING if skipped_count else logging.INFO,
        )
    return scanned.rows.filter(f"{FAULT} IS NULL")
