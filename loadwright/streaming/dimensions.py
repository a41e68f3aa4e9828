"""Streaming dimensions that handle late, duplicate and out-of-order records.

Each batch writes only the members that it changes, and reprocessing a batch is idempotent.
"""

from pyspark.sql import DataFrame

from loadwright.operators.backdating import contradicted_members
from loadwright.operators.columns import empty_dataframe
from loadwright.operators.dimensions import latest_loaded_per_key
from loadwright.operators.history import build_versions_from_states
from loadwright.operators.upserts import rows_for_changed_keys
from loadwright.plans.model import CUSTOMER, CUSTOMER_SCHEMA, EMPLOYEE, EMPLOYEE_SCHEMA
from loadwright.plans.stored_dimensions import Scd1Dimension, with_opening_key
from loadwright.storage.scratch import store
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming.jobs import MicroBatchJob


class CustomerDimension(MicroBatchJob):
    """A type 1 customer dimension in which an older row never overwrites a newer one.

    Unless the warehouse already has the table, it starts from the rows of `opening`, or empty.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        source: str,
        opening: DataFrame | None = None,
    ):
        super().__init__(warehouse, name, source)
        self._dimension = Scd1Dimension(warehouse, name, CUSTOMER)
        self.table = self._dimension.table
        opening = (
            empty_dataframe(self.spark, CUSTOMER_SCHEMA) if opening is None else opening
        )
        self._dimension.open(with_opening_key(opening, CUSTOMER))

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self._dimension.merge(load_id, batch_df)


class EmployeeHistory(MicroBatchJob):
    """An SCD Type 2 employee history that applies rows by effective date, not arrival order.

    A late-arriving row can split a version in two, which requires the snapshots of unchanged days.
    All daily snapshots are therefore retained, and histories that conflict with a batch are rebuilt
    from the batch's earliest date. Other employees' stored rows are neither shuffled nor rewritten.
    """

    def __init__(self, warehouse: Warehouse, name: str, source: str):
        super().__init__(warehouse, name, source)
        self.table = warehouse.keyed_table(name, [EMPLOYEE.business_key])
        self.table.open(
            empty_dataframe(self.spark, EMPLOYEE_SCHEMA).drop(EMPLOYEE.surrogate_key)
        )
        self._states = warehouse.load_table(f"{name}_states")

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        key = EMPLOYEE.business_key
        columns = EMPLOYEE.member_columns
        valid_df = batch_df.filter(f"{key} IS NOT NULL")
        valid_df = valid_df.selectExpr(*columns, "loaded_at", "date(loaded_at) AS day")
        daily_df = latest_loaded_per_key(valid_df, [key, "day"], EMPLOYEE)
        min_date = self._states.put(daily_df, load_id, first_day="string(min(day))")[
            "first_day"
        ]
        if min_date is None:
            return

        incoming_df = self.table.deal(self._states.read(load_id.__eq__))
        is_effective = "_seen.day BETWEEN start_date AND nvl(end_date, _seen.day)"
        affected = store(
            contradicted_members(
                self.table.read_bucketed(), incoming_df, EMPLOYEE, is_effective
            )
        )
        self.table.update(self._reworked(affected.rows, min_date), load_id)
        affected.folder.remove()

    def _reworked(self, affected_df: DataFrame, min_date: str) -> DataFrame:
        """Rebuild affected histories from `min_date`; return the versions of those that changed."""
        key = EMPLOYEE.business_key
        columns = EMPLOYEE.member_columns
        existing_df = self.table.read_bucketed().join(affected_df, key, "left_semi")
        earlier_df = existing_df.filter(existing_df.start_date < min_date).selectExpr(
            *columns, "start_date day"
        )
        states_df = (
            self._states.read()
            .filter(f"day >= '{min_date}'")
            .join(affected_df, key, "left_semi")
        )
        later_df = latest_loaded_per_key(states_df, [key, "day"], EMPLOYEE).select(
            *columns, "day"
        )
        versions_df = build_versions_from_states(
            earlier_df.union(later_df), key, "day", EMPLOYEE.attributes
        )
        return rows_for_changed_keys(existing_df, versions_df, [key])
