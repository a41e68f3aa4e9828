"""Pre-load checks that preview changes and detect conflicts, lookup misses and invalid values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.scalars import all_matching_names, first_matching_name
from loadwright.operators.columns import union_all
from loadwright.operators.joins import NO_HOT_KEYS, HotKeys
from loadwright.operators.lookups import lookup, find_unmatched_rows
from loadwright.plans import model
from loadwright.sources.tables import read_table

_STAGED_WIDTHS = {
    "customer_account_number": model.CUSTOMER_WIDTHS["customer_account_number"],
    "customer_first_name": model.CUSTOMER_WIDTHS["first_name"],
    "customer_last_name": model.CUSTOMER_WIDTHS["last_name"],
    "customer_addr": model.CUSTOMER_WIDTHS["address"],
}


def preview_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct pending customer row as new, changed or unchanged, without merging."""
    account_column = model.CUSTOMER.business_key
    member_columns = model.CUSTOMER.member_columns
    dimension_df = read_table(spark, data_dir, "dim_customer")
    pending_df = read_table(
        spark, data_dir, "ods_customers", "loaded_at", *member_columns
    )
    pending_df = pending_df.filter(f"{account_column} IS NOT NULL")
    existing_df = dimension_df.select(*member_columns)
    keys_df = dimension_df.select(account_column, "customer_key")
    compared_df = lookup(
        pending_df.distinct(),
        existing_df,
        member_columns,
        null_safe=True,
        found="_equal",
        hot=NO_HOT_KEYS,
    )
    keyed_df = lookup(
        compared_df,
        keys_df,
        [account_column],
        hot=HotKeys(pending_df, [account_column]),
    )
    change_type = first_matching_name(
        {"new": "customer_key IS NULL", "unchanged": "_equal"}, default="changed"
    )
    return keyed_df.select(
        *pending_df.columns, change_type.alias("change_type"), "customer_key"
    )


def conflicting_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with conflicting attributes within a sales load, and the columns that differ."""
    group_keys = "load_date", "customer_account_number"
    sales_df = read_table(spark, data_dir, "stg_sales").filter(
        "customer_account_number != ''"
    )
    variants_df = sales_df.groupBy(*group_keys, *model.CUSTOMER_FIELDS).count()
    # Wrap each column in a struct so that min and max do not skip nulls.
    conflict_conditions = {
        name: f"min(struct({name})) != max(struct({name}))"
        for name in model.CUSTOMER_FIELDS
    }
    accounts_df = variants_df.groupBy(*group_keys).agg(
        F.expr("count(*) AS variants"),
        F.expr("sum(count) AS line_count"),
        all_matching_names(conflict_conditions).alias("conflicting_columns"),
    )
    return accounts_df.filter("variants > 1")


def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged country, account and employee key with no match in its lookup table."""

    def read_staged_keys(table: str, *key_columns: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return df.unpivot("load_date", list(key_columns), "lookup_name", "key_value")

    def read_reference_keys(
        table: str, key: str, lookup_name: str, where: str = "true"
    ) -> DataFrame:
        df = read_table(spark, data_dir, table).filter(where)
        return df.selectExpr(f"'{lookup_name}' AS lookup_name", f"{key} AS key_value")

    account_column = "customer_account_number"
    staged_dfs = [
        read_staged_keys(
            "stg_sales", "customer_country", account_column, "employee_identifier"
        ),
        read_staged_keys("stg_employees", "country_code"),
    ]
    is_current = "current_flag = 1 AND employee_id IS NOT NULL"
    reference_dfs = [
        read_reference_keys("stg_geography", "country_code", "customer_country"),
        read_reference_keys("stg_geography", "country_code", "country_code"),
        read_reference_keys(
            "dim_customer",
            account_column,
            account_column,
            where=f"{account_column} IS NOT NULL",
        ),
        read_reference_keys(
            "dim_employee", "employee_id", "employee_identifier", where=is_current
        ),
    ]
    join_keys = ["lookup_name", "key_value"]
    key_counts = union_all(staged_dfs).groupBy(*join_keys)
    key_counts = key_counts.agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(load_date) AS first_load_date"),
        F.expr("max(load_date) AS last_load_date"),
    )
    return find_unmatched_rows(
        key_counts, union_all(reference_dfs), join_keys, hot=NO_HOT_KEYS
    )


def strict_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales load and column, count the values that would fail a strict load; show the first."""
    staged_df = read_table(spark, data_dir, "stg_sales")
    conversions = (*model.SALES_CONVERSIONS, model.TAX_AMOUNT, model.FREIGHT_AMOUNT)
    checks = {conversion.column: conversion.fails() for conversion in conversions}
    checks |= {name: F.length(name) > width for name, width in _STAGED_WIDTHS.items()}

    invalid_values = (
        F.when(condition, staged_df[name]).alias(name)
        for name, condition in checks.items()
    )
    failures_df = (
        staged_df.select("load_date", "row_id", *invalid_values)
        .unpivot(["load_date", "row_id"], list(checks), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("load_date", "column_name")
        .agg(
            F.expr("count(*) AS failed"), F.expr("min(struct(row_id, value)) AS first")
        )
    )
    row_counts_df = staged_df.groupBy("load_date").count()
    row_counts_df = row_counts_df.withColumn(
        "column_name", F.explode(F.lit(list(checks)))
    )
    return row_counts_df.join(
        failures_df, ["load_date", "column_name"], "left"
    ).selectExpr(
        "load_date",
        "column_name",
        "count AS checked_rows",
        "coalesce(failed, 0) AS failed_rows",
        "first.row_id AS first_row_id",
        "first.value AS first_bad_value",
        "failed IS NULL AS convertible",
    )
