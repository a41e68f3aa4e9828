"""Reconciliation of a migrated load against the legacy load before cutover."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators.comparison import diff_tables
from loadwright.plans.dimensions import (
    load_dim_employee_scd2,
    load_dim_employee_scd2_any_version,
)
from loadwright.plans.model import EMPLOYEE
from loadwright.session import run_together
from loadwright.storage.warehouse import Warehouse

SIDES = ("legacy", "migrated")


def reconcile_parallel_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    join_keys: Sequence[str] = ("opening_key", "employee_id", "start_date"),
) -> DataFrame:
    """Run both SCD type 2 employee loads on the same input, and return the rows that differ.

    Surrogate keys are ignored, since each run generates its own. The `parallel_run_differences`
    table also stores the values from both sides.
    """
    target = Warehouse(spark, warehouse)
    loaders = load_dim_employee_scd2_any_version, load_dim_employee_scd2
    result_dfs = run_together(
        spark, (partial(loader, spark, data_dir, target.folder) for loader in loaders)
    )
    diff_df = diff_tables(*result_dfs, join_keys, [EMPLOYEE.surrogate_key], SIDES)
    return target.table("parallel_run_differences").replace(diff_df).drop(*SIDES)
