"""Atomic sales load: a single invalid row fails the load and leaves the table unchanged."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.conversions import (
    RowValidationError,
    convert_strict,
    is_rejected,
)
from loadwright.operators.grouping import summarize_loads
from loadwright.plans import model
from loadwright.plans.cleansing import CUSTOMER_COLUMN_MAP, locate
from loadwright.sources.tables import read_table
from loadwright.storage.scratch import materialize_partitioned
from loadwright.storage.tables import SnapshotTable
from loadwright.storage.warehouse import Warehouse

ATTEMPT_SCHEMA = """
    load_date date, attempt int, status string, offered_rows bigint, faulty_rows bigint,
    first_row_id bigint, first_fault string, stored_load_date date, stored_rows bigint,
    stored_countries bigint, stored_sub_total decimal(28,4)
"""

_STORED_METRICS = (
    "max(load_date)",
    "count(*)",
    "count(DISTINCT country)",
    "nvl(sum(CAST(sub_total AS decimal(18,4))), 0)",
)


def typed_sales(
    staged: DataFrame, geography: DataFrame, repeatable: bool = False
) -> DataFrame:
    """Convert the dates and amounts of staged sales, and add country and continent.

    Raises `RowValidationError` if any row has an unknown country, an invalid value or an overlong
    string. Its `example` holds the lowest failing `row_id` with that row's first `fault`, column
    and value. `repeatable` is as in `convert_strict`, and must hold for both inputs.
    """
    staged_names = {name: field for field, name in CUSTOMER_COLUMN_MAP.items()}
    widths = {
        staged_names.get(name, name): width
        for name, width in model.CUSTOMER_WIDTHS.items()
    }
    checks = [
        ("NOT _located", "unknown_country", "'customer_country'", "customer_country"),
        ("error_column IS NOT NULL", "invalid_value", "error_column", "error_message"),
        *(
            (f"length({name}) > {n}", "too_wide", f"'{name}'", name)
            for name, n in widths.items()
        ),
    ]
    when_clauses = (
        f"WHEN {condition} THEN struct(row_id, '{error_code}' AS fault, {column} AS field, {value} AS value)"
        for condition, error_code, column, value in checks
    )
    enriched_df = locate(
        staged.withColumn("country_code", F.col("customer_country")), geography
    )
    failure = F.expr(f"CASE {' '.join(when_clauses)} END")
    typed_df = convert_strict(enriched_df, model.SALES_CONVERSIONS, failure, repeatable)
    return typed_df.drop("country_code", "_located")


def load_sales_strict(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Try to write each staged load to `strict_sales` in order, and return one row per attempt.

    A failed load is retried once, without the rows that cleansing would reject. The
    `stored_` columns describe the table as read back after the attempt.
    """
    staged_df = read_table(spark, data_dir, "stg_sales")
    geography_df = read_table(spark, data_dir, "stg_geography")
    target = Warehouse(spark, warehouse)
    table = target.table("strict_sales")
    if not table.exists():
        table.replace(typed_sales(staged_df.limit(0), geography_df), "empty")

    reject_condition = is_rejected(model.SALES_CONVERSIONS)
    stored_loads = materialize_partitioned(
        staged_df.withColumn("_rejected", reject_condition), "load_date"
    )
    flagged_df, attempts = stored_loads.rows, []
    for day, load_stats in summarize_loads(
        flagged_df, "load_date", valid="count_if(NOT _rejected)"
    ).items():
        load_df = flagged_df.filter(flagged_df.load_date == day)
        candidates = (load_df, load_stats["row_count"]), (
            load_df.filter("NOT _rejected"),
            load_stats["valid"],
        )
        for attempt, (df, row_count) in enumerate(candidates, start=1):
            error = _try_load(table, df.drop("_rejected"), geography_df, day)
            stored_metrics = table.read().selectExpr(*_STORED_METRICS).first()
            if not error:
                attempts.append(
                    (
                        day,
                        attempt,
                        "accepted",
                        row_count,
                        0,
                        None,
                        None,
                        *stored_metrics,
                    )
                )
                break
            target.report(
                "strict_sales refused loads", {str(day): str(error)}, logging.WARNING
            )
            error_details = error.failures, error.example.row_id, error.example.fault
            attempts.append(
                (day, attempt, "refused", row_count, *error_details, *stored_metrics)
            )
    stored_loads.folder.remove()
    return spark.createDataFrame(attempts, ATTEMPT_SCHEMA)


def _try_load(
    table: SnapshotTable, rows: DataFrame, geography: DataFrame, day: date
) -> RowValidationError | None:
    try:
        table.reload(typed_sales(rows, geography, repeatable=True), str(day))
    except RowValidationError as error:
        return error
    return None
