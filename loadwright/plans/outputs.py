"""Output jobs that sort, route, enrich and export warehouse data."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.operators.columns import (
    conform_to_schema,
    derive_columns,
    add_audit_columns,
)
from loadwright.operators.conversions import convert_or_null
from loadwright.operators.ordering import union_sorted, sort_rows
from loadwright.operators.quality import route_rows
from loadwright.plans import model
from loadwright.sources.delimited import read_declared
from loadwright.sources.exports import write_csv, write_json
from loadwright.sources.files import FileSet
from loadwright.sources.tables import read_table
from loadwright.storage.warehouse import Warehouse

CONTACT_SCHEMA = """
    contact_id string, first_name string, last_name string, email string, address string,
    city string, country string, continent string, loaded_at timestamp_ntz
"""

SALES_ROUTES = {
    "unreadable": "sub_total IS NOT NULL AND amount IS NULL",
    "credit": "amount < 0",
    "large": "amount >= 5000",
    "unassigned": "employee_identifier = ''",
}

EMPLOYEE_DERIVATIONS = {
    "salary_band": """
        CASE WHEN salary >= 100000 THEN 'high' WHEN salary >= 50000 THEN 'middle'
             WHEN salary IS NOT NULL THEN 'low' ELSE 'unknown' END
    """,
    "name_prefix": "substring(last_name, 1, 3)",
    "birth_year": "date_part('year', birth_date)",
    "birth_quarter": "date_part('quarter', birth_date)",
    "birth_text": "date_format(birth_date, 'dd/MM/yyyy')",
    "salary_text": "CAST(salary AS string)",
    "place": "coalesce(city, country, 'unknown')",
    "email_missing": "isnull(email)",
}


def sort_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number staged sales by account, then by descending order date and subtotal."""
    sort_keys = {
        "customer_account_number": "asc",
        "order_date": "desc",
        "sub_total": "desc",
        "row_id": "asc",
    }
    columns = "row_id", "customer_account_number", "order_date", "sub_total"
    staged_df = read_table(spark, data_dir, "stg_sales", *columns)
    sales = convert_or_null(staged_df, [model.ORDER_DATE, model.SUB_TOTAL])
    return sort_rows(sales, sort_keys, position="sort_position")


def merge_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union employee dimension versions with pending ODS rows, then sort and number them."""
    dim_cols = (
        "CAST(start_date AS timestamp_ntz) AS effective_at",
        "'dimension' AS origin",
    )
    ods_cols = "loaded_at AS effective_at", "'pending' AS origin"
    dim_df = read_table(
        spark, data_dir, "dim_employee", "employee_id", *dim_cols, "salary", "city"
    )
    ods_df = read_table(
        spark, data_dir, "ods_employees", "employee_id", *ods_cols, "salary", "city"
    )
    sort_keys = dict.fromkeys(dim_df.columns, "asc")
    return union_sorted([dim_df, ods_df], sort_keys, position="sort_position")


def conditional_split(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    routes: Mapping[str, str] = SALES_ROUTES,
) -> DataFrame:
    """Write staged sales partitioned by the first matching route, defaulting to 'regular'.

    Conditions are SQL expressions over the staged columns and `amount`, the parsed subtotal.
    """
    staged_df = read_table(spark, data_dir, "stg_sales")
    parsed_df = staged_df.withColumn("amount", model.parse_amount(staged_df.sub_total))
    routed_df = route_rows(parsed_df, routes, default="regular")
    table = Warehouse(spark, warehouse).table("routed_sales", partition_by=["route"])
    return table.replace(routed_df).select("row_id", "amount", "route")


def derive_employee_columns(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = EMPLOYEE_DERIVATIONS
) -> DataFrame:
    """Derive reporting columns for pending employee rows from named SQL expressions."""
    employees = read_table(spark, data_dir, "ods_employees")
    return derive_columns(employees, rules).select("employee_id", "loaded_at", *rules)


def stamp_row_identity(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write audit columns (unique ID, load user and run time) for each staged employee."""
    employees = read_table(spark, data_dir, "stg_employees", "row_id", "employee_id")
    table = Warehouse(spark, warehouse).table("stamped_employees")
    return table.replace(add_audit_columns(employees, run_time))


def append_with_column_map(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the contact table from the customer dimension, then append all pending people."""
    customer_map = {"customer_account_number": "contact_id"}
    employee_map = {"employee_id": "contact_id", "address_line": "address"}
    contacts = Warehouse(spark, warehouse).load_table("contacts")
    seed_df = read_table(spark, data_dir, "dim_customer")
    contacts.put(
        conform_to_schema(seed_df, StructType.fromDDL(CONTACT_SCHEMA), customer_map),
        "opening",
    )
    for name, column_map in (
        ("ods_customers", customer_map),
        ("ods_employees", employee_map),
    ):
        contacts.append(read_table(spark, data_dir, name), name, column_map)
    return contacts.read()


def export_delimited(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Export the mapping sheets as CSV and read the exported files back."""
    mappings = read_table(spark, data_dir, "mapping_rows")
    folder = (
        Warehouse(spark, warehouse)
        .export("mapping_rows_csv")
        .replace(mappings, write_csv)
    )
    return read_declared(FileSet.under(spark, folder), mappings.schema)


def export_json_lines(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Export the mapping sheets as JSON Lines and read the exported files back."""
    mappings = read_table(spark, data_dir, "mapping_rows")
    folder = (
        Warehouse(spark, warehouse)
        .export("mapping_rows_json")
        .replace(mappings, write_json)
    )
    return (
        FileSet.under(spark, folder)
        .scan("json", mappings.schema, mode="FAILFAST")
        .drop("_uri")
    )
