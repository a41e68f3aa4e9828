"""Data quality monitoring: rules on staged sales, table row counts and column profiles."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators import quality
from loadwright.operators.columns import union_all
from loadwright.operators.conversions import convert_or_null
from loadwright.plans import model
from loadwright.sources.tables import read_table
from loadwright.storage.warehouse import Warehouse

MONITORED_TABLES = (
    "stg_sales",
    "stg_employees",
    "stg_geography",
    "ods_customers",
    "ods_employees",
    "dim_customer",
    "dim_employee",
)
GENERATED_KEYS = ("row_id", "customer_key", "employee_key")

SALES_RULES = {
    "account_present": "customer_account_number != ''",
    "order_date_valid": "order_date IS NOT NULL",
    "ships_after_order": "ship_date >= order_date",
    "sub_total_positive": "sub_total > 0",
    "cost_within_total": "total_cost <= sub_total",
}

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def expect_all(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    rules: Mapping[str, str] = SALES_RULES,
) -> DataFrame:
    """Store each staged sale's rule violations, and report the violation count per rule.

    Rules are SQL over the staged columns, with dates and amounts converted (null if invalid).
    """
    sales_df = convert_or_null(
        read_table(spark, data_dir, "stg_sales"), model.SALES_CONVERSIONS
    )
    violations_df = quality.check_rules(sales_df, rules).select("row_id", "violations")
    target = Warehouse(spark, warehouse)
    table = target.table("sales_violations")
    stored_df = table.replace(violations_df, **quality.violation_metrics(rules))
    target.report("stg_sales expectations", table.measures)
    return stored_df


def table_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    run_time: datetime = model.DEFAULT_RUN_TIME,
) -> DataFrame:
    """Store exact row and distinct-row counts of the monitored tables, ignoring generated keys."""
    tables = {
        name: read_table(spark, data_dir, name).drop(*GENERATED_KEYS)
        for name in MONITORED_TABLES
    }
    metrics_df = quality.count_rows(tables, run_time)
    return Warehouse(spark, warehouse).table("table_metrics").replace(metrics_df)


def approx_table_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct rows and business keys of the staging tables, per load and overall."""
    staging_tables = {
        "stg_sales": (model.SALES_FIELDS, "order_number"),
        "stg_employees": (model.EMPLOYEE_FIELDS, "employee_id"),
    }
    return union_all(
        quality.estimate_distinct_counts(
            read_table(spark, data_dir, name), "load_date", fields, key
        ).select(F.lit(name).alias("table_name"), "*")
        for name, (fields, key) in staging_tables.items()
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the staged sales, adding numeric statistics for amounts."""
    sales_df = read_table(spark, data_dir, "stg_sales", *model.SALES_FIELDS)
    amounts = {name: model.parse_amount(sales_df[name]) for name in model.AMOUNT_FIELDS}
    return quality.profile(sales_df, amounts).drop("row_count")


def approx_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each staged amount's quantiles per load, along with its exact count, min and max."""
    sales_df = read_table(spark, data_dir, "stg_sales")
    unpivoted_df = sales_df.unpivot(
        "load_date", list(model.AMOUNT_FIELDS), "column_name", "text"
    )
    amounts_df = unpivoted_df.withColumn(
        "amount", model.parse_amount(unpivoted_df.text)
    )
    profiles_df = amounts_df.groupBy("load_date", "column_name").agg(
        F.expr("count(amount) AS value_count"),
        F.expr("min(amount) AS min_amount"),
        F.expr("max(amount) AS max_amount"),
        F.percentile_approx(
            "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("at"),
    )
    quantile_exprs = (f"at[{index}] AS {name}" for index, name in enumerate(QUANTILES))
    return profiles_df.selectExpr("* EXCEPT (at)", *quantile_exprs)
