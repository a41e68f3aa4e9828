"""Backfill foreign keys in sales facts for late-arriving customer and employee dimension rows."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.dimensions import scd1
from loadwright.operators.grouping import summarize_loads
from loadwright.operators.joins import HotKeys, balanced_join
from loadwright.operators.lookups import update_by_key
from loadwright.plans.dimensions import customer_dimension, employee_versions
from loadwright.plans.facts import lookup_sales_keys
from loadwright.plans.stored_dimensions import load_label
from loadwright.session import run_together
from loadwright.sources.tables import read_table
from loadwright.storage.keyed import KeyedTable
from loadwright.storage.scratch import store
from loadwright.storage.warehouse import Warehouse

# Maps each dimension to its join key in the fact table.
DIMENSION_JOIN_KEYS = {
    "customer": "customer_account_number",
    "employee": "employee_identifier",
}

_HAS_MISSING_KEY = "customer_key IS NULL OR employee_key IS NULL"


def resolve_late_fact_keys(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the sales facts, then merge each pending dimension load and backfill missing keys.

    Resolved keys never change. `fact_sales_resolved` is scanned for missing keys once per run, and
    each load writes only the rows it resolves and reports their count.
    Returns the facts joined to their dimension rows, with the resolution time of each late key.
    """
    target = Warehouse(spark, warehouse)
    init_jobs = (
        partial(job, target, data_dir)
        for job in (customer_dimension, employee_versions)
    )
    customers, employees = run_together(spark, init_jobs)
    facts = target.keyed_table("fact_sales_resolved", ["row_id"])
    _append_new_sales(
        facts,
        read_table(spark, data_dir, "stg_sales"),
        customers.read(),
        employees.read(),
    )

    ods_customers, ods_employees = (
        read_table(spark, data_dir, f"ods_{dim}s") for dim in DIMENSION_JOIN_KEYS
    )
    customer_loads, employee_loads = (
        summarize_loads(df, "loaded_at") for df in (ods_customers, ods_employees)
    )
    null_count_exprs = {
        f"without_{dim}": f"count_if({dim}_key IS NULL)" for dim in DIMENSION_JOIN_KEYS
    }
    pending = store(facts.read().filter(_HAS_MISSING_KEY))
    merges = [
        (
            partial(customers.apply_in_order, ods_customers, lambda _: scd1),
            set(customer_loads),
        ),
        (partial(employees.merge, ods_employees), set(employee_loads)),
    ]
    for loaded_at in sorted(customer_loads | employee_loads):
        run_together(
            spark,
            (partial(merge, load_times & {loaded_at}) for merge, load_times in merges),
        )
        if facts.has_applied(load := load_label(loaded_at)):
            continue
        unresolved = pending.rows.filter(_HAS_MISSING_KEY)
        filled = fill_missing_keys(
            unresolved, customers.read(), employees.read(), loaded_at
        )
        pending = pending.replaced_by(filled, **null_count_exprs)
        write_metrics = facts.update(pending.rows.filter("is_filled"), load)
        target.report(
            f"fact_sales_resolved {loaded_at}", write_metrics | pending.measures
        )
    pending.folder.remove()
    return _join_dimensions(facts.read(), customers.read(), employees.read())


def fill_missing_keys(
    facts: DataFrame, customers: DataFrame, employees: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Backfill null foreign keys from the dimensions and flag updated rows with `is_filled`."""
    current = employees.filter("current_flag = 1")
    employee_lookup = current.withColumnRenamed(
        "employee_id", DIMENSION_JOIN_KEYS["employee"]
    )
    filled = facts.withColumn("is_filled", F.lit(False))
    for (dim, join_key), members in zip(
        DIMENSION_JOIN_KEYS.items(), (customers, employee_lookup)
    ):
        key_lookup = members.groupBy(join_key).agg(F.min(f"{dim}_key").alias("key"))
        assignments = {
            f"{dim}_key": "new.key",
            f"{dim}_resolved_at": f"TIMESTAMP_NTZ '{loaded_at}'",
            "is_filled": "true",
        }
        is_key_null = f"{dim}_key IS NULL"
        hot_keys = HotKeys(facts, [join_key])
        filled = update_by_key(
            filled, key_lookup, [join_key], assignments, is_key_null, hot_keys
        )
    return filled


def _append_new_sales(
    facts: KeyedTable, staged: DataFrame, customers: DataFrame, employees: DataFrame
) -> None:
    """Append valid sales from staged loads that are not yet in the fact table."""
    if facts.exists():
        existing_loads = summarize_loads(facts.read(), "load_date")
        staged = staged.filter(~staged.load_date.isin(*existing_loads))
    resolved_at_exprs = (
        f"CAST(NULL AS timestamp_ntz) AS {dim}_resolved_at"
        for dim in DIMENSION_JOIN_KEYS
    )
    sales = lookup_sales_keys(staged, customers, employees).selectExpr(
        *("row_id", "load_date", "order_number", "order_date", "ship_date"),
        *(
            "sub_total",
            "total_cost",
            *DIMENSION_JOIN_KEYS.values(),
            "customer_key",
            "employee_key",
            *resolved_at_exprs,
        ),
    )
    if facts.exists():
        facts.update(sales, "sales")
    else:
        facts.open(sales)


def _join_dimensions(
    facts: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    dimensions_by_key = {
        "customer_key": customers.select("customer_key", "customer_account_number"),
        "employee_key": employees.select("employee_key", "employee_id", "start_date"),
    }
    joined = facts.drop(*DIMENSION_JOIN_KEYS.values())
    for key, members in dimensions_by_key.items():
        joined = balanced_join(
            joined, members, [key], "left", hot=HotKeys(facts, [key])
        )
    return joined.selectExpr(
        *("row_id", "load_date", "order_number", "sub_total"),
        *("customer_key", "customer_account_number", "customer_resolved_at"),
        *(
            "employee_key",
            "employee_id",
            "start_date AS version_start",
            "employee_resolved_at",
        ),
    )
