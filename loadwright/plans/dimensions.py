"""Loading the customer and employee dimensions.

A job first opens the stored dimension from the one in `data_dir`, unless the warehouse has it
already, and then applies the pending loads in order. `opening_key` keeps the key that a row had
on opening, and is null on rows added since. A load that is older than one already merged takes its
place in the type 2 history; the type 1 and legacy jobs refuse it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.scalars import time_literal
from loadwright.operators.columns import union_all
from loadwright.operators.conversions import convert_or_reject
from loadwright.operators.dimensions import DimensionSpec, scd0_inserts, scd1, scd2
from loadwright.operators.grouping import latest_per_key, summarize_loads
from loadwright.operators.history import build_timeline, build_versions_from_states
from loadwright.operators.joins import NO_HOT_KEYS
from loadwright.operators.lookups import find_unmatched_rows
from loadwright.operators.ordering import sort_rows
from loadwright.plans import model
from loadwright.plans.stored_dimensions import (
    Scd2Dimension,
    StoredDimension,
    with_opening_key,
)
from loadwright.sources.tables import read_table
from loadwright.storage.scratch import materialize
from loadwright.storage.warehouse import Warehouse


def customer_dimension(warehouse: Warehouse, data_dir: str) -> StoredDimension:
    dimension = StoredDimension(warehouse, "dim_customer", model.CUSTOMER)
    initial_rows = read_table(warehouse.spark, data_dir, "dim_customer")
    dimension.open(with_opening_key(initial_rows, model.CUSTOMER))
    return dimension


def employee_versions(warehouse: Warehouse, data_dir: str) -> Scd2Dimension:
    dimension = Scd2Dimension(warehouse, "dim_employee", model.EMPLOYEE)
    initial_rows = read_table(warehouse.spark, data_dir, "dim_employee")
    dimension.open(with_opening_key(initial_rows, model.EMPLOYEE))
    return dimension


def load_dim_customer(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge `ods_customers` into the type 1 customer dimension."""
    dimension = customer_dimension(Warehouse(spark, warehouse), data_dir)
    dimension.apply_in_order(
        read_table(spark, data_dir, "ods_customers"), lambda _: scd1
    )
    return dimension.read()


def load_dim_employee_scd0(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append the unseen employees of `ods_employees` to the type 0 employee dimension."""
    table = Warehouse(spark, warehouse).load_table("dim_employee_scd0")
    if not table.exists():
        table.put(_current_employees(spark, data_dir), "opening")
    last_key = _max_surrogate_key(table.read(), model.EMPLOYEE)
    batches = read_table(spark, data_dir, "ods_employees")
    for loaded_at in summarize_loads(batches, "loaded_at"):
        batch = batches.filter(batches.loaded_at == time_literal(loaded_at))
        inserts = scd0_inserts(table.read(), batch, model.EMPLOYEE, last_key)
        # Label the write by its key offset so a rerun appends instead of overwriting earlier rows.
        metrics = table.put(
            inserts, f"after key {last_key}", last_key="max(employee_key)"
        )
        last_key = last_key if metrics["last_key"] is None else metrics["last_key"]
    return table.read()


def load_dim_employee_scd1(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge `ods_employees` into the type 1 employee dimension."""
    dimension = StoredDimension(
        Warehouse(spark, warehouse), "dim_employee_scd1", model.EMPLOYEE
    )
    dimension.open(_current_employees(spark, data_dir))
    dimension.apply_in_order(
        read_table(spark, data_dir, "ods_employees"), lambda _: scd1
    )
    return dimension.read()


def load_dim_employee_scd2(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge `ods_employees` into the type 2 employee dimension, each load as of its own day."""
    dimension = employee_versions(Warehouse(spark, warehouse), data_dir)
    dimension.merge(read_table(spark, data_dir, "ods_employees"))
    return dimension.read()


def load_dim_employee_scd2_any_version(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain a second SCD Type 2 dimension using legacy change detection, for parity checks.

    The legacy logic compares each row with all of an employee's versions, not just the current one.
    """
    target = Warehouse(spark, warehouse)
    batches = read_table(spark, data_dir, "ods_employees")
    dimension = StoredDimension(target, "dim_employee_any_version", model.EMPLOYEE)
    dimension.open(
        with_opening_key(read_table(spark, data_dir, "dim_employee"), model.EMPLOYEE)
    )
    dimension.apply_in_order(
        batches, lambda ts: partial(scd2, as_of=ts.date(), compare="history")
    )
    return dimension.read()


def rebuild_employee_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill SCD Type 2 history from all staged employee loads, overwriting the stored table."""
    staged = read_table(spark, data_dir, "stg_employees").filter(
        "employee_id IS NOT NULL"
    )
    valid = convert_or_reject(staged, model.EMPLOYEE_CONVERSIONS).good
    snapshots = latest_per_key(valid, ["employee_id", "load_date"], ["row_id"])
    history = build_versions_from_states(
        snapshots, "employee_id", "load_date", model.STAFF_SHEET_ATTRIBUTES
    )
    return Warehouse(spark, warehouse).table("employee_history").replace(history)


def repair_employee_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write a copy of `dim_employee` with non-overlapping effective date ranges.

    The later version takes precedence in an overlap, and current flags are derived from end dates.
    A version split by a shorter one produces one row per segment; a version that is never effective
    is dropped. The first segment keeps the original surrogate key and later segments get new keys.
    All segments record the original in `opening_key`. Rows with a null employee ID pass through.
    """
    versions = read_table(spark, data_dir, "dim_employee")
    intervals = build_timeline(versions, "employee_id", "employee_key").filter(
        "version IS NOT NULL"
    )
    repaired = intervals.selectExpr(
        "version.employee_key",
        "employee_id",
        *(f"version.{name}" for name in model.EMPLOYEE.attributes),
        "int(next_start IS NULL) AS current_flag",
        "span_start AS start_date",
        "date_sub(next_start, 1) AS end_date",
    )
    is_first = F.expr("start_date = min(start_date) OVER (PARTITION BY opening_key)")
    segments = materialize(
        with_opening_key(repaired, model.EMPLOYEE).withColumn("_first", is_first)
    )
    later_segments = segments.filter("NOT _first").drop("employee_key")
    sort_order = {"opening_key": "asc", "start_date": "asc"}
    last_key = _max_surrogate_key(versions, model.EMPLOYEE)
    null_id_rows = with_opening_key(
        versions.filter("employee_id IS NULL"), model.EMPLOYEE
    )
    dfs = (
        segments.filter("_first"),
        sort_rows(later_segments, sort_order, "employee_key", last_key),
        null_id_rows,
    )
    table = Warehouse(spark, warehouse).table("dim_employee_repaired")
    return table.replace(union_all(dfs).drop("_first"))


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential, deterministic keys to staged accounts missing from `dim_customer`."""
    dimension = read_table(spark, data_dir, "dim_customer")
    business_key = model.CUSTOMER.business_key
    accounts = (
        read_table(spark, data_dir, "stg_sales")
        .filter(f"{business_key} != ''")
        .groupBy(business_key)
        .agg(F.expr("min(load_date) AS first_load_date"))
    )
    unmatched = find_unmatched_rows(
        accounts, dimension, [business_key], null_safe=False, hot=NO_HOT_KEYS
    )
    last_key = _max_surrogate_key(dimension, model.CUSTOMER)
    keyed = sort_rows(
        unmatched, {business_key: "asc"}, position="customer_key", start_after=last_key
    )
    return keyed.select(business_key, "customer_key", "first_load_date")


def _current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    current = read_table(spark, data_dir, "dim_employee").filter("current_flag = 1")
    return with_opening_key(current.drop(*model.VALIDITY_COLUMNS), model.EMPLOYEE)


def _max_surrogate_key(dimension: DataFrame, spec: DimensionSpec) -> int:
    return dimension.agg(F.max(spec.surrogate_key)).first()[0] or 0
