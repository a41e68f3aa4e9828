"""Sales aggregates and load reconciliation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.scalars import first_matching_name
from loadwright.operators.grouping import aggregate, latest_per_key
from loadwright.operators.joins import NO_HOT_KEYS
from loadwright.operators.lookups import lookup
from loadwright.plans.model import SALES_CONVERSIONS, good_sales, parse_amount
from loadwright.sources.tables import read_table

# Spark adds 10 digits of precision to a decimal sum, so these sums are decimal(28,4).
SUM_INPUT_TYPE = "decimal(18,4)"


def aggregate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid sales by customer account."""
    aggregations = {
        "line_count": ("count", "*"),
        "order_count": ("count_distinct", "order_number"),
        "total_amount": ("sum", f"CAST(sub_total AS {SUM_INPUT_TYPE})"),
        "amount_count": ("count", "sub_total"),
        "min_amount": ("min", "sub_total"),
        "max_amount": ("max", "sub_total"),
        "first_order_date": ("min", "order_date"),
        "last_order_date": ("max", "order_date"),
    }
    sales_df = good_sales(read_table(spark, data_dir, "stg_sales"))
    accounts_df = aggregate(sales_df, ["customer_account_number"], aggregations)
    # Dividing the exact sum keeps the mean independent of row order.
    average_expr = "double(total_amount) / nullif(amount_count, 0) AS average_amount"
    return accounts_df.selectExpr(
        *(average_expr if c == "amount_count" else c for c in accounts_df.columns)
    )


def margin_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue, cost and margin by customer geography and month, using each order's latest row."""
    sales_df = good_sales(
        read_table(spark, data_dir, "stg_sales").filter("order_number != ''")
    )
    account_column = "customer_account_number"
    value_columns = account_column, "order_date", "sub_total", "total_cost"
    order_versions_df = sales_df.select(
        "order_number", "load_date", "row_id", *value_columns
    )
    orders_df = latest_per_key(
        order_versions_df, ["order_number"], ["load_date", "row_id"]
    )
    monthly_df = orders_df.groupBy(
        account_column, F.trunc("order_date", "month").alias("order_month")
    ).agg(
        F.expr("count(*) AS order_count"),
        F.expr(f"sum(CAST(sub_total AS {SUM_INPUT_TYPE})) AS revenue"),
        F.expr(f"sum(CAST(total_cost AS {SUM_INPUT_TYPE})) AS cost"),
        F.expr(f"sum(CAST(sub_total - total_cost AS {SUM_INPUT_TYPE})) AS margin"),
    )
    customers_df = read_table(
        spark,
        data_dir,
        "dim_customer",
        account_column,
        "customer_key",
        "continent",
        "country",
    )
    enriched_df = lookup(
        monthly_df,
        customers_df,
        [account_column],
        order_by=["customer_key"],
        hot=NO_HOT_KEYS,
    )
    amount_columns = "revenue", "cost", "margin"
    total_exprs = (
        f"CAST(sum({name}) AS decimal(28,4)) AS {name}" for name in amount_columns
    )
    return enriched_df.groupBy("continent", "country", "order_month").agg(
        F.expr("sum(order_count) AS order_count"), *map(F.expr, total_exprs)
    )


def reconcile_sales_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged row counts and amounts against loaded and rejected totals, per load."""
    staged_df = read_table(spark, data_dir, "stg_sales")
    failure = first_matching_name(
        {c.column: c.fails() for c in SALES_CONVERSIONS}
    ).alias("failure")
    outcomes_df = staged_df.groupBy("load_date", failure).agg(
        F.count("*").alias("lines"),
        F.sum(parse_amount(staged_df.sub_total).cast(SUM_INPUT_TYPE)).alias("amount"),
    )

    def count_rows_if(condition: str) -> str:
        return f"sum(if({condition}, lines, 0))"

    def sum_amount_if(condition: str) -> str:
        return f"CAST(coalesce(sum(if({condition}, amount, NULL)), 0) AS decimal(28,4))"

    metrics = {
        "staged_rows": count_rows_if("true"),
        "good_rows": count_rows_if("failure IS NULL"),
        **{
            f"rejected_{c.column}": count_rows_if(f"failure = '{c.column}'")
            for c in SALES_CONVERSIONS
        },
        "reject_rate": f"{count_rows_if('failure IS NOT NULL')} / {count_rows_if('true')}",
        "staged_amount": sum_amount_if("true"),
        "good_amount": sum_amount_if("failure IS NULL"),
        "lost_amount": sum_amount_if("failure IS NOT NULL"),
    }
    return outcomes_df.groupBy("load_date").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
    )
