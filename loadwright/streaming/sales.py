"""Streaming cleansing and data quality metrics for staged sales."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.columns import union_all
from loadwright.operators.conversions import convert_or_reject, is_rejected
from loadwright.operators.grouping import distinct_rows
from loadwright.operators.joins import NO_HOT_KEYS, balanced_join
from loadwright.plans import model
from loadwright.plans.cleansing import cast_dates_to_timestamps
from loadwright.session import run_together
from loadwright.storage.scratch import store
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming.jobs import MicroBatchJob


class SalesCleansing(MicroBatchJob):
    """Appends valid sales to the typed table `name` and raw rejected rows to `<name>_rejected`."""

    def __init__(self, warehouse: Warehouse, name: str, source: str):
        super().__init__(warehouse, name, source)
        self.good = warehouse.load_table(name)
        self.rejected = warehouse.load_table(f"{name}_rejected")

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        valid_df, rejected_df = convert_or_reject(batch_df, model.SALES_CONVERSIONS)
        typed_df = cast_dates_to_timestamps(
            valid_df[["row_id", "load_date", *model.OPERATIONAL_SALES_FIELDS]]
        )
        writes = partial(self.good.put, typed_df, load_id), partial(
            self.rejected.put, rejected_df, load_id
        )
        run_together(self.spark, writes)

    def read(self) -> DataFrame:
        """Union both tables using the typed schema, with each row's `route` and `error_column`."""
        valid_df = self.good.read().withColumn("route", F.lit("good"))
        rejected_df = self.rejected.read().withColumn("route", F.lit("rejected"))
        combined_df = union_all(
            [
                valid_df,
                rejected_df.drop(*(rule.column for rule in model.SALES_CONVERSIONS)),
            ]
        )
        fields = model.OPERATIONAL_SALES_FIELDS
        return combined_df.select(
            "row_id", "load_date", "route", *fields, "error_column"
        )


class SalesQualityMetrics(MicroBatchJob):
    """Maintains exact total, distinct and rejected row counts per load date.

    Deduplication state is stored by load date, so a batch is compared only with the load dates
    that it contains.
    """

    def __init__(self, warehouse: Warehouse, name: str, source: str):
        super().__init__(warehouse, name, source)
        self.metrics = warehouse.table(name)
        self._seen = warehouse.load_table(f"{name}_seen")

    def read(self) -> DataFrame:
        return self.metrics.read()

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        if self.metrics.has_applied(load_id):
            return
        dedup_cols = ["load_date", *model.SALES_FIELDS]
        flagged_df = batch_df.withColumn(
            "rejected", is_rejected(model.SALES_CONVERSIONS)
        )
        batch_counts = store(
            flagged_df.groupBy("load_date").agg(
                F.expr("count(*) AS row_count"),
                F.expr("count_if(rejected) AS rejected_rows"),
            ),
            days="collect_set(string(load_date))",
        )
        new_df = self._remember(
            distinct_rows(batch_df, dedup_cols), batch_counts.measures["days"], load_id
        )
        count_dfs = [
            batch_counts.rows,
            new_df.selectExpr("load_date", "1 AS distinct_count"),
        ]
        if self.metrics.exists():
            count_dfs.append(self.metrics.read())
        count_cols = "row_count", "distinct_count", "rejected_rows"
        totals = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols)
        self.metrics.replace(
            union_all(count_dfs).groupBy("load_date").agg(*totals), load_id
        )
        batch_counts.folder.remove()

    def _remember(
        self, df: DataFrame, load_dates: list[str], load_id: str
    ) -> DataFrame:
        """Store and return the rows of the deduplicated `df` not seen in any earlier batch."""

        def is_current_batch(label: str) -> bool:
            return label.endswith(f" {load_id}")

        if self._seen.exists():
            seen_df = self._seen.read(
                lambda label: label.split()[0] in load_dates
                and not is_current_batch(label)
            )
            df = balanced_join(
                df, seen_df, df.columns, "left_anti", null_safe=True, hot=NO_HOT_KEYS
            )
        self._seen.put_each(df, F.concat_ws(" ", "load_date", F.lit(load_id)))
        return self._seen.read(is_current_batch)
