"""Resolution status of orders rejected during cleansing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.scalars import first_matching_name
from loadwright.operators.joins import balanced_join
from loadwright.plans.cleansing import ACCEPTED, validate_sales
from loadwright.sources.tables import read_table
from loadwright.storage.scratch import materialize


def track_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order that has a rejected row, with its last error and days open.

    An order is 'corrected' if a valid row follows its last rejected one, 'stale' if the warehouse
    has only an earlier valid row, and otherwise 'missing'. For uncorrected orders, `days_open` runs
    to the latest staged load date. Only the rows of rejected orders are grouped.
    """
    staged_df = read_table(spark, data_dir, "stg_sales")
    orders_df = staged_df.filter("order_number != ''")
    rejected_df = (
        validate_sales(orders_df)
        .filter(f"NOT {ACCEPTED}")
        .groupBy("order_number")
        .agg(
            F.expr("count(*) AS rejected_rows"),
            F.expr("min(load_date) AS first_rejected_on"),
            F.expr(
                "max(struct(load_date, row_id, error_column, error_message)) AS last"
            ),
        )
    )
    rejected_df = materialize(rejected_df)

    order_history_df = balanced_join(
        orders_df, rejected_df.select("order_number", "last"), ["order_number"]
    )
    is_after_last_reject = (
        "struct(load_date, row_id) > struct(last.load_date, last.row_id)"
    )
    accepted_df = (
        validate_sales(order_history_df)
        .filter(ACCEPTED)
        .groupBy("order_number")
        .agg(
            F.expr(f"min(if({is_after_last_reject}, load_date, NULL)) AS corrected_on"),
            F.expr("count(*) AS good"),
        )
    )
    latest_load_date = F.lit(staged_df.agg(F.max("load_date")).first()[0]).cast("date")
    status_conditions = {"corrected": "corrected_on IS NOT NULL", "stale": "good > 0"}
    return rejected_df.join(accepted_df, "order_number", "left").select(
        "order_number",
        first_matching_name(status_conditions, default="missing").alias("status"),
        *("rejected_rows", "first_rejected_on", F.expr("last.row_id AS last_row_id")),
        *("last.error_column", "last.error_message", "corrected_on"),
        F.datediff(
            F.coalesce("corrected_on", latest_load_date), "first_rejected_on"
        ).alias("days_open"),
    )
