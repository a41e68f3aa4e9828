"""Persisted dimension tables that apply each load atomically and exactly once.

Tables are bucketed by business key. A merge shuffles the batch to match those buckets, joins once,
and writes only the changed members.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import quoted, text_literal
from loadwright.functions.scalars import time_literal
from loadwright.operators.backdating import (
    KEYED_ON,
    IS_DEFINITELY_CURRENT,
    contradicted_members,
    replay_versions,
)
from loadwright.operators.dimensions import (
    DimensionSpec,
    deduplicate_by_business_key,
    scd1_by_recency,
    scd2,
)
from loadwright.operators.grouping import smallest_per_key, summarize_loads
from loadwright.operators.ordering import fill_null_surrogate_keys
from loadwright.operators.upserts import rows_for_changed_keys
from loadwright.storage.scratch import store
from loadwright.storage.warehouse import Warehouse

Merge = Callable[[DataFrame, DataFrame, DimensionSpec], DataFrame]

# SQL equivalent of `load_label`.
_LOAD_LABEL_SQL = (
    "replace(date_format(loaded_at, 'yyyy-MM-dd HH:mm:ss.SSSSSS'), '.000000')"
)


def load_label(loaded_at: datetime) -> str:
    """Return the label that identifies a load. Labels sort chronologically."""
    return loaded_at.isoformat(" ")


def with_opening_key(dimension_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    key = spec.surrogate_key
    return dimension_df.selectExpr(key, f"{key} AS opening_key", f"* EXCEPT ({key})")


class StoredDimension:
    """A dimension whose loads take effect in the order in which they are applied."""

    def __init__(self, warehouse: Warehouse, name: str, spec: DimensionSpec):
        self.table = warehouse.keyed_table(name, [spec.business_key])
        self.shape = spec

    def open(self, rows: DataFrame, pin: bool = False) -> None:
        """Initialize the dimension from `rows`, unless it is already initialized."""
        last_key = f"nvl(max({quoted(self.shape.surrogate_key)}), 0)"
        self.table.open(
            rows, pin, row_count="count(*)", last_key=last_key, latest_load="''"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def row_count(self) -> int:
        return self.table.measures["row_count"]

    def keys_issued_by(self, label: str) -> range:
        """Return the range of surrogate keys a load assigned; empty if it was never applied."""
        metrics = self.table.measures_of(label)
        return (
            range(metrics["first_key"], metrics["last_key"] + 1)
            if metrics
            else range(0)
        )

    def changes(self, incoming_df: DataFrame, merge_fn: Merge) -> DataFrame:
        """Return the rows a merge would write. Expects one incoming row per business key."""
        bucketed_df = self.table.deal(incoming_df)
        return self._with_keys(
            merge_fn(self.table.read_bucketed(), bucketed_df, self.shape)
        )

    def apply(self, label: str, batch_df: DataFrame, merge_fn: Merge) -> None:
        """Merge a batch, unless a load with this label has already been committed."""
        if not self.table.has_applied(label):
            self._publish(
                self.changes(
                    deduplicate_by_business_key(batch_df, self.shape), merge_fn
                ),
                label,
            )

    def apply_in_order(
        self,
        batches: DataFrame,
        merge_factory: Callable[[datetime], Merge],
        load_times: Iterable[datetime] | None = None,
    ) -> None:
        """Merge the pending loads in `load_times` (default: all) in order, rejecting late loads."""
        pending = self._pending(batches, load_times)
        latest_label = self.table.measures["latest_load"]
        if not pending:
            return
        if min(pending) < latest_label:
            raise ValueError(
                f"the load of {min(pending)} comes too late: {latest_label} has been merged"
            )
        deduped_df = self._settled(batches, pending.values()).withColumn(
            "loaded_at", F.expr(_LOAD_LABEL_SQL)
        )
        stored_loads = store(deduped_df, partition_by=["loaded_at"])
        for label, loaded_at in pending.items():
            incoming_df = stored_loads.rows.filter(f"loaded_at = '{label}'")
            self._publish(self.changes(incoming_df, merge_factory(loaded_at)), label)
        stored_loads.folder.remove()

    def _pending(
        self, batches: DataFrame, load_times: Iterable[datetime] | None
    ) -> dict[str, datetime]:
        load_times = (
            summarize_loads(batches, "loaded_at")
            if load_times is None
            else sorted(load_times)
        )
        return {
            load_label(t): t
            for t in load_times
            if not self.table.has_applied(load_label(t))
        }

    def _settled(self, batches: DataFrame, load_times: Iterable[datetime]) -> DataFrame:
        """Deduplicate the given loads in one pass, keeping the smallest row per member and load."""
        key = self.shape.business_key
        df = batches.filter(batches.loaded_at.isin(*map(time_literal, load_times)))
        df = df.selectExpr(*map(quoted, self.shape.member_columns), "loaded_at")
        return smallest_per_key(
            df.filter(f"{quoted(key)} IS NOT NULL"), [key, "loaded_at"]
        )

    def _with_keys(self, members_df: DataFrame, *order: str) -> DataFrame:
        """Assign surrogate keys to new rows by bucket. `order` must break ties within a member."""
        buckets = self.table.buckets
        last_key = self.table.measures["last_key"]
        sorted_df = buckets.deal(members_df).sortWithinPartitions(
            *map(quoted, [*buckets.keys, *order])
        )
        return fill_null_surrogate_keys(
            sorted_df, self.shape.surrogate_key, last_key, buckets.count
        )

    def _publish(
        self, members_df: DataFrame, label: str, replaced_count: int | None = None
    ) -> None:
        """Upsert whole members. If any lost rows, pass the number of stored rows being replaced."""
        prev_metrics = self.table.measures
        key = quoted(self.shape.surrogate_key)
        last_key = f"{prev_metrics['last_key']}L"
        row_delta = (
            f"count_if({key} > {last_key})"
            if replaced_count is None
            else f"count(*) - {replaced_count}L"
        )
        self.table.update(
            members_df,
            label,
            row_count=f"{prev_metrics['row_count']}L + {row_delta}",
            first_key=f"{last_key} + 1",
            last_key=f"greatest(max({key}), {last_key})",
            latest_load=text_literal(max(label, prev_metrics["latest_load"])),
        )


class Scd1Dimension(StoredDimension):
    """An SCD type 1 dimension in which a late-arriving row never overwrites a newer one."""

    def open(self, rows: DataFrame, pin: bool = False) -> None:
        super().open(
            rows.withColumn("last_loaded_at", F.lit(None).cast("timestamp_ntz")), pin
        )

    def merge(self, label: str, batch_df: DataFrame) -> None:
        """Merge a batch whose rows may have any `loaded_at`."""
        self.apply(label, batch_df, scd1_by_recency)


class ObservationHistoryDimension(StoredDimension, ABC):
    """A dimension that keeps one observation per member and load, to support late-arriving loads."""

    # Passed through to `contradicted_members`.
    in_force: str

    def __init__(self, warehouse: Warehouse, name: str, spec: DimensionSpec):
        super().__init__(warehouse, name, spec)
        self.sightings = warehouse.load_table(f"{name}.sightings")

    def merge(
        self, batches: DataFrame, load_times: Iterable[datetime] | None = None
    ) -> None:
        """Merge each load in `load_times` (default: all) that has not been applied yet."""
        if not (pending := self._pending(batches, load_times)):
            return
        self.sightings.put_each(
            self._settled(batches, pending.values()), F.expr(_LOAD_LABEL_SQL), pending
        )
        for label, loaded_at in pending.items():
            incoming_df = self.table.deal(self.sightings.read(label.__eq__))
            versions_df = self.table.read_bucketed()
            latest_label = self.table.measures["latest_load"]
            if label > latest_label:
                self._publish(
                    self._extended(versions_df, incoming_df, loaded_at), label
                )
                continue
            contradicted = store(
                contradicted_members(
                    versions_df, incoming_df, self.shape, self.in_force
                )
            )
            self._splice(label, latest_label, versions_df, contradicted.rows)
            contradicted.folder.remove()

    @abstractmethod
    def _extended(
        self, versions_df: DataFrame, incoming_df: DataFrame, loaded_at: datetime
    ) -> DataFrame:
        """Return the members changed by a load newer than all others, with surrogate keys."""

    @abstractmethod
    def _splice(
        self,
        label: str,
        latest_label: str,
        versions_df: DataFrame,
        member_keys_df: DataFrame,
    ) -> None:
        """Commit a load older than `latest_label`, given the keys of the members it contradicts."""


class Scd2Dimension(ObservationHistoryDimension):
    """An SCD type 2 dimension whose history does not depend on the order in which loads arrive.

    A late-arriving load splits existing versions or backdates their start dates. Each existing
    surrogate key stays with the version that covers the date for which it was assigned.
    """

    in_force = IS_DEFINITELY_CURRENT

    def open(self, rows: DataFrame, pin: bool = True) -> None:
        super().open(rows.withColumn(KEYED_ON, F.lit(None).cast("date")), pin)

    def read(self) -> DataFrame:
        return self.table.read().drop(KEYED_ON)

    def _extended(
        self, versions_df: DataFrame, incoming_df: DataFrame, loaded_at: datetime
    ) -> DataFrame:
        return self._with_keys(
            scd2(versions_df, incoming_df, self.shape, loaded_at.date())
        )

    def _splice(
        self,
        label: str,
        latest_label: str,
        versions_df: DataFrame,
        member_keys_df: DataFrame,
    ) -> None:
        join_keys = [self.shape.business_key]
        source_dfs = (
            self.table.read_opening(),
            self.sightings.read(latest_label.__ge__),
            versions_df,
        )
        initial_df, observations_df, existing_df = (
            df.join(member_keys_df, join_keys, "left_semi") for df in source_dfs
        )
        replayed_df = replay_versions(
            initial_df, observations_df, existing_df, self.shape
        )
        changed = store(rows_for_changed_keys(existing_df, replayed_df, join_keys))
        replaced_count = versions_df.join(changed.rows, join_keys, "left_semi").count()
        self._publish(
            self._with_keys(changed.rows, "start_date"), label, replaced_count
        )
        changed.folder.remove()

    def _with_keys(self, members_df: DataFrame, *order: str) -> DataFrame:
        keyed_on = f"nvl2({quoted(self.shape.surrogate_key)}, {KEYED_ON}, start_date)"
        return super()._with_keys(
            members_df.withColumn(KEYED_ON, F.expr(keyed_on)), *order
        )
