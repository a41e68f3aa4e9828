"""Cleanse staged text data and load it into the typed operational (ODS) tables.

Rows can fail validation in two ways. A conversion error *rejects* only that row, which goes to the
reject log. An unknown country or an oversized string is a *fault*, which blocks the entire load.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.scalars import first_matching_name
from loadwright.operators.columns import derive_columns, union_all
from loadwright.operators.conversions import (
    convert_and_tag,
    first_oversized_column,
    to_reject_records,
)
from loadwright.operators.grouping import distinct_rows
from loadwright.operators.lookups import lookup
from loadwright.plans import model
from loadwright.session import run_together
from loadwright.sources.tables import read_table
from loadwright.storage.scratch import store
from loadwright.storage.warehouse import Warehouse

EMAIL_DOMAIN = "example.com"
ACCEPTED = "error_column IS NULL"

# Package names that identify employee and sales rows in the reject log.
EMPLOYEE_PACKAGE = "ODS - Employees"
SALES_PACKAGE = "ODS - Sales"

CUSTOMER_COLUMN_MAP = {
    "customer_account_number": "customer_account_number",
    "customer_first_name": "first_name",
    "customer_last_name": "last_name",
    "customer_addr": "address",
    "customer_city": "city",
    "customer_country": "country_code",
}


def validate_customers(sales: DataFrame, geography: DataFrame) -> DataFrame:
    """Return the distinct customers per staged sales load, with country, continent and `fault`."""
    return _as_customers(
        distinct_rows(sales, ["load_date", *CUSTOMER_COLUMN_MAP]), geography
    )


def with_customer_fault(sales: DataFrame, geography: DataFrame) -> DataFrame:
    """Add a `fault` column to staged sales, using the same checks as `validate_customers`."""
    staged_names = {new: old for old, new in CUSTOMER_COLUMN_MAP.items()}
    validated = _as_customers(sales, geography).withColumnsRenamed(staged_names)
    return validated.select(*sales.columns, "fault")


def _as_customers(sales: DataFrame, geography: DataFrame) -> DataFrame:
    with_country = locate(sales.withColumnsRenamed(CUSTOMER_COLUMN_MAP), geography)
    is_oversized = first_oversized_column(model.CUSTOMER_WIDTHS).isNotNull()
    return with_country.withColumn("fault", _fault(is_oversized)).drop("_located")


def validate_employees(
    staged: DataFrame, geography: DataFrame, email_domain: str = EMAIL_DOMAIN
) -> DataFrame:
    """Convert staged employees to typed rows with email, country, first error and `fault`."""
    email = F.concat("first_name", F.lit("."), "last_name", F.lit(f"@{email_domain}"))
    derived = derive_columns(
        staged, {"email": email, "salary": model.strip_salary_formatting(staged.salary)}
    )
    tagged = convert_and_tag(locate(derived, geography), model.EMPLOYEE_CONVERSIONS)
    is_oversized = (
        F.expr(ACCEPTED) & first_oversized_column(model.EMPLOYEE_WIDTHS).isNotNull()
    )
    return tagged.select(
        *staged.drop(*model.EMPLOYEE_FIELDS).columns,
        *model.EMPLOYEE.member_columns,
        "error_column",
        "error_message",
        _fault(is_oversized).alias("fault"),
    )


def with_employee_fault(staged: DataFrame, geography: DataFrame) -> DataFrame:
    """Add `fault` from `validate_employees` to staged employees, leaving their values as text."""
    validated = validate_employees(
        staged.withColumn("_staged", F.struct("*")), geography
    )
    return validated.select("_staged.*", "fault")


def validate_sales(staged: DataFrame) -> DataFrame:
    """Convert the operational columns of staged sales and tag each row with its first error."""
    projected = staged.select(
        *staged.drop(*model.SALES_FIELDS).columns, *model.OPERATIONAL_SALES_FIELDS
    )
    return cast_dates_to_timestamps(convert_and_tag(projected, model.SALES_CONVERSIONS))


def cast_dates_to_timestamps(sales: DataFrame) -> DataFrame:
    """Cast the order and ship dates to timestamps to match the operational table's schema."""
    return derive_columns(
        sales,
        {
            name: f"CAST({name} AS timestamp_ntz)"
            for name in ("order_date", "ship_date")
        },
    )


def employee_rejects(validated: DataFrame) -> DataFrame:
    return to_reject_records(
        validated, EMPLOYEE_PACKAGE, "DFT - Load ODS Employees", validated.load_date
    )


def sales_rejects(validated: DataFrame) -> DataFrame:
    return to_reject_records(
        validated, SALES_PACKAGE, "DFT - Load Sales", validated.load_date
    )


def locate(df: DataFrame, geography: DataFrame) -> DataFrame:
    """Look up country and continent by `country_code`, and by `load_date` if `geography` has it."""
    join_keys = [
        name for name in ("load_date", "country_code") if name in geography.columns
    ]
    countries = geography.selectExpr(*join_keys, "country_name AS country", "continent")
    return lookup(df, countries, join_keys, null_safe=True, found="_located")


def _fault(is_oversized: Column) -> Column:
    return first_matching_name(
        {"unknown_country": "NOT _located", "too_wide": is_oversized}
    )


def cleanse_customers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate all staged customers and reload `ods_customers` from the latest clean load."""
    geography = read_table(spark, data_dir, "stg_geography")
    validated = validate_customers(read_table(spark, data_dir, "stg_sales"), geography)
    target = Warehouse(spark, warehouse)
    return target.reload_latest_clean(
        "ods_customers", validated, model.CUSTOMER.member_columns
    )


def cleanse_employees(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate employees, log rejects and reload `ods_employees` from the latest clean load."""
    geography = read_table(spark, data_dir, "stg_geography")
    validated = validate_employees(
        read_table(spark, data_dir, "stg_employees"), geography
    )
    target = Warehouse(spark, warehouse)
    columns = model.EMPLOYEE.member_columns
    validated = target.reload_latest_clean(
        "ods_employees", validated, columns, where=ACCEPTED
    )
    target.log_rejects(employee_rejects(validated))
    return validated


def cleanse_sales(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate all staged sales, log rejects and reload `ods_sales` from the latest load."""
    staged = read_table(spark, data_dir, "stg_sales")
    stored = store(validate_sales(staged), last_load="string(max(load_date))")
    validated = stored.rows
    last_load = stored.measures["last_load"]
    accepted = validated.filter(validated.load_date == last_load).filter(ACCEPTED)
    ods_sales = accepted.select(*model.OPERATIONAL_SALES_FIELDS)
    target = Warehouse(spark, warehouse)
    reload_table = partial(target.table("ods_sales").reload, ods_sales, str(last_load))
    run_together(
        spark, [reload_table, partial(target.log_rejects, sales_rejects(validated))]
    )
    return validated


def append_reject_log(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Log the rejects from all staged employee and sales loads, and return the full log.

    Each load is appended as a separate directory, so a backlog is processed in a single pass.
    """
    employees = read_table(spark, data_dir, "stg_employees")
    employees = employees.withColumn(
        "salary", model.strip_salary_formatting(employees.salary)
    )
    rejects = [
        employee_rejects(convert_and_tag(employees, model.EMPLOYEE_CONVERSIONS)),
        sales_rejects(validate_sales(read_table(spark, data_dir, "stg_sales"))),
    ]
    target = Warehouse(spark, warehouse)
    target.log_rejects(union_all(rejects))
    return target.reject_log.read()
