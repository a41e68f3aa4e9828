"""Warehouse data model: table schemas, column widths and type conversion rules."""

from datetime import datetime

from pyspark.sql import Column, DataFrame

from loadwright.functions.parsing import parse_date, parse_decimal, parse_integer
from loadwright.functions.scalars import delete_characters
from loadwright.operators.conversions import Conversion, convert_or_reject
from loadwright.operators.dimensions import DimensionSpec

# Jobs default to a fixed timestamp so that their results are reproducible.
DEFAULT_RUN_TIME = datetime(2024, 3, 1, 6)

GEOGRAPHY_FIELDS = ("country_code", "country_name", "continent")

CUSTOMER_FIELDS = (
    "customer_first_name",
    "customer_last_name",
    "customer_addr",
    "customer_city",
    "customer_country",
)
AMOUNT_FIELDS = ("sub_total", "total_cost", "tax_amount", "freight_amount")
SALES_FIELDS = (
    "order_number",
    "order_date",
    "ship_date",
    "employee_identifier",
    "employee_first_name",
    "employee_last_name",
    "customer_account_number",
    *CUSTOMER_FIELDS,
    *AMOUNT_FIELDS,
)
OPERATIONAL_SALES_FIELDS = (
    "order_number",
    "customer_account_number",
    "employee_identifier",
    "order_date",
    "ship_date",
    "sub_total",
    "total_cost",
)

STAFF_SHEET_ATTRIBUTES = (
    "first_name",
    "last_name",
    "address_line",
    "city",
    "country_code",
    "birth_date",
    "salary",
)
EMPLOYEE_FIELDS = ("employee_id", *STAFF_SHEET_ATTRIBUTES)

# Maximum lengths, in characters, of all staging columns and of the ODS string columns.
STAGING_WIDTH = 255
CUSTOMER_WIDTHS = {
    "customer_account_number": 10,
    "first_name": 50,
    "last_name": 50,
    "address": 100,
    "city": 50,
    "country": 50,
    "continent": 50,
}
EMPLOYEE_WIDTHS = {
    "employee_id": 10,
    "first_name": 50,
    "last_name": 50,
    "email": 110,
    "address_line": 100,
    "city": 50,
    "country": 50,
}

CUSTOMER = DimensionSpec(
    surrogate_key="customer_key",
    business_key="customer_account_number",
    attributes=("first_name", "last_name", "address", "city", "country", "continent"),
)
EMPLOYEE = DimensionSpec(
    surrogate_key="employee_key",
    business_key="employee_id",
    attributes=(
        "first_name",
        "last_name",
        "email",
        "birth_date",
        "salary",
        "address_line",
        "city",
        "country",
    ),
)
VALIDITY_COLUMNS = ("current_flag", "start_date", "end_date")

CUSTOMER_SCHEMA = """
    customer_key bigint, customer_account_number string, first_name string, last_name string,
    address string, city string, country string, continent string
"""
EMPLOYEE_SCHEMA = """
    employee_key bigint, employee_id string, first_name string, last_name string, email string,
    birth_date date, salary int, address_line string, city string, country string,
    current_flag int, start_date date, end_date date
"""


def parse_amount(text: Column) -> Column:
    """Parse a sales amount with a decimal comma. The value must fit decimal(10,4)."""
    return parse_decimal(text, precision=10, scale=4, mark=",")


def strip_salary_formatting(text: Column) -> Column:
    """Remove the currency symbol and thousands separators from a salary."""
    return delete_characters(text, "$,")


def parse_salary(text: Column) -> Column:
    return parse_integer(strip_salary_formatting(text), signs="-")


ORDER_DATE = Conversion("order_date", "OrderDate", parse_date, "correct date format")
SHIP_DATE = Conversion("ship_date", "ShipDate", parse_date, "correct date format")
SUB_TOTAL = Conversion("sub_total", "SubTotal", parse_amount, "valid number")
TOTAL_COST = Conversion("total_cost", "TotalCost", parse_amount, "valid number")
TAX_AMOUNT = Conversion("tax_amount", "TaxAmount", parse_amount, "valid number")
FREIGHT_AMOUNT = Conversion(
    "freight_amount", "FreightAmount", parse_amount, "valid number"
)

# Conversions validated during cleansing, in evaluation order.
SALES_CONVERSIONS = (ORDER_DATE, SHIP_DATE, SUB_TOTAL, TOTAL_COST)
EMPLOYEE_CONVERSIONS = (
    Conversion("birth_date", "BirthDate", parse_date, "correct date"),
    Conversion("salary", "Salary", parse_salary, "valid integer"),
)


def good_sales(staged_df: DataFrame) -> DataFrame:
    """Parse the dates and amounts of staged sales and return only the valid rows."""
    return convert_or_reject(staged_df, SALES_CONVERSIONS).good
