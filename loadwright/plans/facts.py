"""Load the sales fact tables and upsert new and corrected orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.identifiers import listed
from loadwright.functions.scalars import first_matching_name
from loadwright.operators.grouping import summarize_loads
from loadwright.operators.history import join_as_of
from loadwright.operators.joins import HotKeys
from loadwright.operators.lookups import lookup
from loadwright.operators.upserts import upsert_by_key
from loadwright.plans.model import OPERATIONAL_SALES_FIELDS, good_sales
from loadwright.sources.tables import read_table
from loadwright.storage.scratch import store
from loadwright.storage.warehouse import Warehouse


def lookup_sales_keys(
    staged: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return valid sales with `customer_key` and the current `employee_key` (null if unmatched)."""
    customer_join_keys = ["customer_account_number"]
    employee_join_keys = ["employee_identifier"]
    customer_lookup = customers.select(*customer_join_keys, "customer_key")
    current = employees.filter("current_flag = 1")
    employee_lookup = current.selectExpr(
        "employee_id AS employee_identifier", "employee_key"
    )
    with_customer = lookup(
        good_sales(staged),
        customer_lookup,
        customer_join_keys,
        hot=HotKeys(staged, customer_join_keys),
    )
    return lookup(
        with_customer,
        employee_lookup,
        employee_join_keys,
        hot=HotKeys(staged, employee_join_keys),
    )


def load_fact_sales(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write valid sales with their dimension keys, overwriting only the loads present in staging.

    Reports the number of unresolved keys per load.
    """
    staged = read_table(spark, data_dir, "stg_sales")
    customers = read_table(spark, data_dir, "dim_customer")
    employees = read_table(spark, data_dir, "dim_employee")
    facts = lookup_sales_keys(staged, customers, employees).select(
        "row_id",
        "load_date",
        "order_number",
        "customer_key",
        "employee_key",
        "order_date",
        "ship_date",
        "sub_total",
        "total_cost",
    )
    target = Warehouse(spark, warehouse)
    table = target.load_table("fact_sales")
    loads = {str(day) for day in summarize_loads(staged, "load_date")}
    table.put_each(facts, facts.load_date, replacing=loads)

    unresolved = summarize_loads(
        table.read(lambda load: load in loads),
        "load_date",
        without_customer="count_if(customer_key IS NULL)",
        without_employee="count_if(employee_key IS NULL)",
    )
    target.report(
        "fact_sales unresolved keys",
        {str(day): counts for day, counts in unresolved.items()},
    )
    return table.read()


def load_fact_sales_as_of(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write each valid sale with the employee version effective on its order date."""
    staged = read_table(spark, data_dir, "stg_sales")
    join_key = "employee_identifier"
    sales = good_sales(staged).select("row_id", join_key, "order_date", "sub_total")
    versions = read_table(spark, data_dir, "dim_employee").selectExpr(
        f"employee_id AS {join_key}",
        "employee_key",
        "country",
        "start_date",
        "end_date",
    )
    hot_keys = HotKeys(staged, [join_key])
    joined = join_as_of(
        sales, versions, join_key, "order_date", "employee_key", hot_keys
    )
    unmatched_reasons = {
        "no_input": "nullif(employee_identifier, '') IS NULL OR order_date IS NULL",
        "unknown_employee": "NOT known",
        "no_version": "version IS NULL",
    }
    facts = joined.select(
        *sales.columns,
        "version.employee_key",
        F.expr("version.country AS employee_country"),
        first_matching_name(unmatched_reasons, default="matched").alias("outcome"),
    )
    return Warehouse(spark, warehouse).table("fact_sales_as_of").replace(facts)


def as_orders(sales: DataFrame) -> DataFrame:
    """Project valid sales to the orders schema, dropping rows without an order number."""
    date_exprs = "load_date AS first_load_date", "load_date AS last_load_date"
    return sales.filter("order_number != ''").selectExpr(
        *OPERATIONAL_SALES_FIELDS, "row_id", *date_exprs
    )


def deduplicate_orders(df: DataFrame, *group_columns: str) -> DataFrame:
    """Keep the latest row per order and `group_columns`, by load date and then highest `row_id`."""
    value_columns = listed(
        name for name in OPERATIONAL_SALES_FIELDS if name != "order_number"
    )
    deduplicated = df.groupBy("order_number", *group_columns).agg(
        F.expr(
            f"max_by(struct({value_columns}, row_id), struct(last_load_date, row_id)) AS latest"
        ),
        F.expr("min(first_load_date) AS first"),
        F.expr("max(last_load_date) AS last"),
    )
    return deduplicated.select("order_number", "latest.*", "first", "last").toDF(
        *df.columns
    )


def upsert_orders(orders: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the orders inserted or updated by a deduplicated, possibly late-arriving load."""
    is_newer = "struct(new.last_load_date, new.row_id) > struct(last_load_date, row_id)"
    value_columns = incoming.drop("order_number").columns
    assignments = {
        name: f"if({is_newer}, new.{name}, {name})" for name in value_columns
    }
    assignments["first_load_date"] = "least(first_load_date, new.first_load_date)"
    return upsert_by_key(orders, incoming, ["order_number"], assignments)


def upsert_resent_orders(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert pending staged sales loads into the orders table, oldest first.

    Each load writes only new or updated orders, and the existing table is not shuffled.
    """
    staged = read_table(spark, data_dir, "stg_sales")
    table = Warehouse(spark, warehouse).keyed_table("orders", ["order_number"])
    pending_dates = [
        day
        for day in summarize_loads(staged, "load_date")
        if not table.has_applied(str(day))
    ]
    pending = as_orders(good_sales(staged.filter(staged.load_date.isin(pending_dates))))
    loads = store(
        deduplicate_orders(pending, "last_load_date"), partition_by=["last_load_date"]
    )
    table.open(loads.rows.limit(0))
    for day in pending_dates:
        incoming = table.deal(loads.rows.filter(F.col("last_load_date") == day))
        table.update(upsert_orders(table.read_bucketed(), incoming), str(day))
    loads.folder.remove()
    return table.read().drop("row_id")
