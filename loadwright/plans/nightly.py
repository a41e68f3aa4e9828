"""Nightly pipeline: stage and cleanse landing files, then merge them into both dimensions.

Each load date runs in stages, and a stage starts only after the previous one fully succeeds.
Completed stages are checkpointed in the warehouse, so an interrupted run resumes where it left
off. A stage interrupted before its checkpoint is safe to retry.

Late-arriving and repaired loads are applied as of their own load date. The dimensions end up with
the same data as if all dates had been loaded in order, and existing surrogate keys are preserved.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.scalars import first_matching_name, time_literal
from loadwright.operators.columns import conform_to_schema, empty_dataframe, union_all
from loadwright.plans import cleansing, model, staging
from loadwright.plans.quarantine import Quarantine
from loadwright.plans.stored_dimensions import (
    Scd2Dimension,
    Scd1Dimension,
    StoredDimension,
    load_label,
    with_opening_key,
)
from loadwright.session import run_together
from loadwright.sources.files import FileSet
from loadwright.sources.landing import Landing, delivery_dates
from loadwright.storage.records import RecordLog
from loadwright.storage.scratch import materialize, store
from loadwright.storage.warehouse import Warehouse

OK = "ok"
STAGING_FAILED = "staging_failed"
CLEANSING_FAILED = "cleansing_failed"

REPORT_SCHEMA = """
    load_date date, status string, good_sales bigint, rejected_sales bigint,
    good_employees bigint, rejected_employees bigint, customers bigint,
    dim_customer_rows bigint, dim_employee_rows bigint
"""
MEMBER_SCHEMA = """
    dimension string, business_key string, surrogate_key bigint, opening_key bigint,
    first_name string, last_name string, address string, city string, country string,
    continent string, email string, birth_date date, salary int,
    current_flag int, start_date date, end_date date, backfilled boolean
"""


class NightlyLoad:
    """Run the nightly stages, calling `after_stage(load_date, stage)` after each checkpoint."""

    def __init__(
        self,
        landing: Landing,
        warehouse: Warehouse,
        after_stage: Callable[[date, str], None] | None = None,
    ):
        self.spark = warehouse.spark
        self.landing = landing
        self.warehouse = warehouse
        self.customers = Scd1Dimension(warehouse, "dim_customer", model.CUSTOMER)
        self.employees = Scd2Dimension(warehouse, "dim_employee", model.EMPLOYEE)
        self.quarantine = Quarantine(warehouse)
        self._journal = RecordLog(self.spark, warehouse.path("journal"))
        self._after_stage = after_stage

    def open_dimensions(self, customers: DataFrame, employees: DataFrame) -> None:
        """Seed the dimensions before the first load. Unseeded dimensions start empty."""
        seeds = ((self.customers, customers), (self.employees, employees))
        jobs = (partial(dim.open, with_opening_key(df, dim.shape)) for dim, df in seeds)
        run_together(self.spark, jobs)

    def run(self, run_date: date = date.max, retry_failed: bool = False) -> DataFrame:
        """Run pending loads through `run_date` and report on every load up to that date.

        Set `retry_failed` to rerun failed loads after their source files have been corrected.
        """
        reports = []
        for load_date, state in self._resume().items():
            if load_date > run_date:
                continue
            if state is None or (retry_failed and state["status"] != OK):
                state = self._finish(load_date, {"status": OK, "stages": []})
            if state:
                reports.append({"load_date": load_date} | state)
        return self.spark.createDataFrame(reports, REPORT_SCHEMA)

    def mend(self, load_date: date) -> DataFrame:
        """Rerun a failed load without its invalid lines, files and rows, and return its report.

        Excluded data is quarantined. A load that has already succeeded is left unchanged.
        """
        state = self._resume().get(load_date)
        if state is None or state["status"] != OK:
            state = self._finish(
                load_date, {"status": OK, "stages": [], "mended": True}
            )
        if state is None:
            raise FileNotFoundError(f"nothing has landed for {load_date}")
        return self.spark.createDataFrame(
            [{"load_date": load_date} | state], REPORT_SCHEMA
        )

    def members(self) -> DataFrame:
        """Union both dimensions, flagging rows whose keys `mend` assigned as `backfilled`."""
        schema = empty_dataframe(self.spark, MEMBER_SCHEMA).schema
        repaired = [
            day for day, state in self._progress().items() if "mended" in (state or {})
        ]

        def read_members(
            name: str, dim: StoredDimension, address_col: str
        ) -> DataFrame:
            key = dim.shape.surrogate_key
            business_key = dim.shape.business_key
            key_ranges = (
                dim.keys_issued_by(load_label(_midnight(day))) for day in repaired
            )
            predicates = [
                f"{key} >= {keys.start}L AND {key} < {keys.stop}L"
                for keys in key_ranges
            ]
            exprs = (
                f"'{name}' AS dimension",
                f"{' OR '.join(predicates) or 'false'} AS backfilled",
            )
            renames = {
                key: "surrogate_key",
                business_key: "business_key",
                address_col: "address",
            }
            return conform_to_schema(
                dim.read().selectExpr("*", *exprs), schema, renames
            )

        customers = read_members("customer", self.customers, "address")
        return customers.union(read_members("employee", self.employees, "address_line"))

    def _progress(self) -> dict[date, dict | None]:
        load_dates = {
            day for feed in staging.FEEDS for day in self.landing.nights(feed.name)
        }
        return {day: self._journal.latest(str(day)) for day in sorted(load_dates)}

    def _resume(self) -> dict[date, dict | None]:
        """Complete any interrupted load before another overwrites the tables it depends on."""
        schemas = model.CUSTOMER_SCHEMA, model.EMPLOYEE_SCHEMA
        self.open_dimensions(
            *(empty_dataframe(self.spark, schema) for schema in schemas)
        )
        return {
            day: state and self._finish(day, state)
            for day, state in self._progress().items()
        }

    def _finish(self, load_date: date, state: dict) -> dict | None:
        """Run the stages not yet listed in `state`, checkpointing after each.

        Returns None if the load date has no files.
        """
        get_files = cache(partial(self._list_files, load_date))
        is_repair = "mended" in state
        if not state["stages"] and all(files.is_empty() for files in get_files()):
            return None
        stages = {
            "staging": lambda: self._stage(load_date, get_files(), is_repair),
            "cleansing": lambda: self._cleanse(load_date, is_repair),
            "customer dimension": lambda: self._merge_customers(load_date),
            "employee dimension": lambda: self._merge_employees(load_date),
        }
        for name, run_stage in stages.items():
            if state["status"] != OK or name in state["stages"]:
                continue
            state = state | run_stage()
            state["stages"] = [*state["stages"], name]
            state["dim_customer_rows"] = self.customers.row_count()
            state["dim_employee_rows"] = self.employees.row_count()
            self._journal.append(str(load_date), state)
            if self._after_stage:
                self._after_stage(load_date, name)
        return state

    def _list_files(self, load_date: date) -> list[FileSet]:
        jobs = (
            partial(self.landing.files, feed.name, load_date) for feed in staging.FEEDS
        )
        return run_together(self.spark, jobs)

    def _stage(self, load_date: date, inputs: list[FileSet], is_repair: bool) -> dict:
        reads = (
            partial(feed.read, files, is_repair)
            for feed, files in zip(staging.FEEDS, inputs)
        )
        dfs = dict(
            zip((feed.table for feed in staging.FEEDS), run_together(self.spark, reads))
        )
        if is_repair:
            dfs = self.quarantine.take_faulty(load_date, "staging", dfs)
        jobs = (
            partial(self._reload_unless_faulty, name, dfs[name], load_date)
            for name in dfs
        )
        return (
            {"status": STAGING_FAILED} if None in run_together(self.spark, jobs) else {}
        )

    def _cleanse(self, load_date: date, is_repair: bool) -> dict:
        tables = (self.warehouse.table(feed.table).read() for feed in staging.FEEDS)
        staged_sales, geography, staged_employees = tables
        if is_repair:
            flagged_dfs = {
                staging.SALES.table: cleansing.with_customer_fault(
                    staged_sales, geography
                ),
                staging.EMPLOYEES.table: cleansing.with_employee_fault(
                    staged_employees, geography
                ),
            }
            valid_dfs = self.quarantine.take_faulty(load_date, "cleansing", flagged_dfs)
            staged_sales, staged_employees = (
                df.drop("fault") for df in valid_dfs.values()
            )
        customers = cleansing.validate_customers(staged_sales, geography)
        employees = cleansing.validate_employees(staged_employees, geography)
        sales = cleansing.validate_sales(staged_sales).withColumn(
            "fault", F.expr("string(NULL)")
        )
        persist = partial(store, bad="count(error_column)")
        persisted = run_together(
            self.spark, [partial(persist, employees), partial(persist, sales)]
        )
        employees, sales = (result.rows for result in persisted)
        rejected_employees, rejected_sales = (
            result.measures["bad"] for result in persisted
        )
        rejects = union_all(
            [cleansing.employee_rejects(employees), cleansing.sales_rejects(sales)]
        )
        load_ids = (
            f"{load_date} {cleansing.EMPLOYEE_PACKAGE}",
            f"{load_date} {cleansing.SALES_PACKAGE}",
        )

        def make_job(name: str, df: DataFrame, columns: Sequence[str]) -> Callable:
            return partial(
                self._reload_unless_faulty, name, df[[*columns, "fault"]], load_date
            )

        # A `fault` fails the load even on a rejected row, so keep those rows for the audit.
        audit_filter = f"{cleansing.ACCEPTED} OR fault IS NOT NULL"
        jobs = [
            make_job("ods_customers", customers, model.CUSTOMER.member_columns),
            make_job(
                "ods_employees",
                employees.filter(audit_filter),
                model.EMPLOYEE.member_columns,
            ),
            make_job(
                "ods_sales", sales.filter(audit_filter), model.OPERATIONAL_SALES_FIELDS
            ),
            partial(self.warehouse.log_rejects, rejects, load_ids),
        ]
        customer_count, employee_count, sales_count, _ = run_together(self.spark, jobs)
        for result in persisted:
            result.folder.remove()
        if None in (customer_count, employee_count):
            return {"status": CLEANSING_FAILED}
        return {
            "good_sales": sales_count,
            "rejected_sales": rejected_sales,
            "good_employees": employee_count,
            "rejected_employees": rejected_employees,
            "customers": customer_count,
        }

    def _reload_unless_faulty(
        self, name: str, df: DataFrame, load_date: date
    ) -> int | None:
        """Publish `df` and return its row count, or skip it and return None on any `fault`."""
        table = self.warehouse.table(name)
        draft = table.draft(
            df, audit=["fault"], faults="count(fault)", example="min(fault)"
        )
        if draft.measures["faults"]:
            draft.folder.remove()
            failed_loads = {str(load_date): draft.measures}
            self.warehouse.report(
                f"{name} refused loads", failed_loads, logging.WARNING
            )
            return None
        table.publish(draft, str(load_date))
        return draft.measures["row_count"]

    def _merge_customers(self, load_date: date) -> dict:
        self.customers.merge(
            load_label(_midnight(load_date)), self._dated("ods_customers", load_date)
        )
        return {}

    def _merge_employees(self, load_date: date) -> dict:
        self.employees.merge(
            self._dated("ods_employees", load_date), [_midnight(load_date)]
        )
        return {}

    def _dated(self, table_name: str, load_date: date) -> DataFrame:
        loaded_at = time_literal(_midnight(load_date))
        return (
            self.warehouse.table(table_name).read().withColumn("loaded_at", loaded_at)
        )


def _midnight(load_date: date) -> datetime:
    return datetime.combine(load_date, time())


def refresh_warehouse(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    run_date: date,
    retry_failed: bool = False,
) -> DataFrame:
    """Load landing files into the warehouse through `run_date`. Returns one row per load date."""
    load = NightlyLoad(Landing(spark, landing), Warehouse(spark, warehouse))
    return load.run(run_date, retry_failed)


def repair_nightly_load(
    spark: SparkSession, landing: str, warehouse: str, load_date: date
) -> DataFrame:
    """Rerun a failed load with its invalid data quarantined. Returns its new status and counts."""
    return NightlyLoad(Landing(spark, landing), Warehouse(spark, warehouse)).mend(
        load_date
    )


def preflight(landing: Landing) -> DataFrame:
    """Return the expected status and error count for each load date without loading any data.

    Loads are independent until the dimension merges, so all dates are validated at once.
    """
    files_by_feed = {feed: landing.files(feed.name) for feed in staging.FEEDS}

    def read_feed(feed: staging.StagedFeed) -> DataFrame:
        return materialize(feed.read(files_by_feed[feed]))

    staged_dfs = run_together(
        landing.spark, (partial(read_feed, feed) for feed in staging.FEEDS)
    )
    sales, geography, employees = (df.drop("fault") for df in staged_dfs)
    cleansed_dfs = [
        cleansing.validate_customers(sales, geography),
        cleansing.validate_employees(employees, geography),
    ]
    load_dates = {
        (day,) for files in files_by_feed.values() for day in delivery_dates(files)
    }
    errors_df = union_all(
        [landing.spark.createDataFrame(sorted(load_dates), "load_date date")]
        + [df.selectExpr("load_date", "fault AS in_staging") for df in staged_dfs]
        + [df.selectExpr("load_date", "fault AS in_cleansing") for df in cleansed_dfs]
    )
    error_counts_df = errors_df.groupBy("load_date").agg(
        F.expr("count(in_staging) AS in_staging"),
        F.expr("count(in_cleansing) AS in_cleansing"),
    )
    failure_conditions = {
        STAGING_FAILED: "in_staging > 0",
        CLEANSING_FAILED: "in_cleansing > 0",
    }
    return error_counts_df.select(
        "load_date",
        first_matching_name(failure_conditions, default=OK).alias("status"),
        F.expr("if(in_staging > 0, in_staging, in_cleansing) AS faults"),
    )
