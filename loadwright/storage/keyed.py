"""Merge-on-read tables whose upsert cost scales with the batch size rather than the table size.

Each upsert writes the rows for its changed keys to a new folder. Reads resolve each key to the
latest folder that contains it. All folders share a bucket spec, so this needs no shuffle. When
there are too many folders, the most recent are compacted into one.

Rows with a null key are only allowed in the initial load and are immutable. They would all hash to
one bucket, so they are written to the base folder without repartitioning and excluded from joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.columns import conform_to_schema
from loadwright.operators.joins import estimate_size_bytes
from loadwright.storage.buckets import Buckets
from loadwright.storage.filesystem import count_bytes, qualify_path
from loadwright.storage.scratch import observe_write
from loadwright.storage.tables import (
    NULL_KEY_METRIC,
    VERSION,
    PublishedPath,
    get_schema,
)

# Limits the number of files a reader opens per bucket.
MAX_FOLDERS = 12

# Rebucket when the table plus an incoming batch needs this multiple of the current bucket count.
MAX_GROWTH_FACTOR = 4

INITIAL_LABEL = "opening"


class KeyedTable(PublishedPath):
    """A table in which an upsert replaces all existing rows that match on the `keys` columns."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    @property
    def buckets(self) -> Buckets:
        return Buckets(*self._current()["buckets"])

    def open(self, rows: DataFrame, pin: bool = False, **measures: str) -> None:
        """Initialize the table from `rows`, unless it is already initialized.

        If a table of another type exists at this path, its rows are migrated instead. With `pin`,
        the initial snapshot is retained indefinitely and stays readable through `read_opening`.
        """
        state = self._states.latest()
        if state and "buckets" in state:
            return
        if state:
            rows = conform_to_schema(self.read(), rows.schema)
        buckets = Buckets.fitting(self.spark, self.keys, estimate_size_bytes(rows))
        state = {"schema": rows.schema.jsonValue(), "buckets": buckets}
        state |= {"folders": {}, "sizes": {}, "version": 0}
        measures |= {NULL_KEY_METRIC: f"count_if({buckets.lacks_key})"}
        state = self._write(
            rows, state, measures, keyless=rows.filter(buckets.lacks_key)
        )
        state[NULL_KEY_METRIC] = state["measures"].pop(NULL_KEY_METRIC)
        self._states.append(
            INITIAL_LABEL, state | {"pinned": [*state["folders"].values()] * pin}
        )

    def read(self) -> DataFrame:
        return self._read_parquet()

    def read_opening(self) -> DataFrame:
        return self._read_newest(self._states.latest(INITIAL_LABEL))

    def read_bucketed(self) -> DataFrame:
        """Read the table with one partition per bucket, sorted by key for a sort-merge join."""
        return self._read_newest(self._current())

    def read_last_update(self) -> DataFrame:
        """Read the rows written by the latest upsert, which must have been non-empty."""
        state = self._current()
        return self._read_newest(state | {"folders": {"last": state["last_update"]}})

    def deal(self, batch: DataFrame) -> DataFrame:
        """Repartition a batch by bucket, first rebucketing the table if it has far too few."""
        state = self._current()
        size = estimate_size_bytes(batch)
        if (
            self._fitting(state, size).count
            >= MAX_GROWTH_FACTOR * Buckets(*state["buckets"]).count
        ):
            self.compact(room=size)
            state = self._current()
        return Buckets(*state["buckets"]).deal(batch)

    def update(self, rows: DataFrame, load: str, **measures: str) -> dict:
        """Atomically upsert `rows`, replacing all rows with matching keys. Keys must be non-null.

        Returns `rows_written` and the named SQL aggregates computed over `rows`.
        """
        state = self._current()
        measures |= {
            NULL_KEY_METRIC: f"count_if({Buckets(*state['buckets']).lacks_key})"
        }
        state = self._write(conform_to_schema(rows, get_schema(state)), state, measures)
        if state["measures"].pop(NULL_KEY_METRIC):
            raise ValueError(f"an update of {self.path} has rows without a key")
        self._states.append(load, state)
        if len(state["folders"]) > MAX_FOLDERS:
            self.compact(_count_folders_to_compact(list(state["sizes"].values())))
        return state["measures"]

    def compact(self, num_folders: int | None = None, room: int = 0) -> None:
        """Compact the latest `num_folders` folders (all by default) into one.

        A full compaction also rebuckets the table for its current size plus `room` bytes.
        """
        state = self._current()
        versions = list(state["folders"])
        retained = versions[: -(num_folders or len(versions))]
        rows = self._read_newest(state, versions[len(retained) :])
        base = state | {
            key: {v: state[key][v] for v in retained} for key in ("folders", "sizes")
        }
        if not retained:
            base["buckets"] = self._fitting(state, room)
        null_key_df = None if retained else self._read_keyless(state)
        preserved = {key: state[key] for key in ("measures", "last_update")}
        self._states.append(
            "compaction", self._write(rows, base, {}, null_key_df) | preserved
        )

    def _fitting(self, state: dict, room: int) -> Buckets:
        return Buckets.fitting(
            self.spark, self.keys, sum(state["sizes"].values()) + room
        )

    def _write(
        self,
        rows: DataFrame,
        state: dict,
        measures: dict,
        keyless: DataFrame | None = None,
    ) -> dict:
        """Write the next version and return the table state with it as the latest folder.

        `keyless` is the null-key subset of `rows`, passed separately so it is not repartitioned.
        """
        version = state["version"] + 1
        folder = self._new_folder()
        buckets = Buckets(*state["buckets"])
        path = qualify_path(self.spark, folder.path)
        if keyless is None:
            bucketed_df = buckets.deal(rows)
        else:
            bucketed_df = buckets.deal(
                rows.filter(f"NOT {buckets.lacks_key}")
            ).unionByName(keyless)
        bucketed_df = bucketed_df.withColumn(VERSION, F.lit(version))
        measures = {"rows_written": "count(*)"} | measures
        metrics = observe_write(
            bucketed_df, measures, lambda rows: buckets.save(rows, path)
        )
        folders = state["folders"] | {str(version): folder.name}
        bytes_written = count_bytes(self.spark, path) if metrics["rows_written"] else 0
        sizes = state["sizes"] | {str(version): bytes_written}
        sizes = {name: size for name, size in sizes.items() if size} or {
            str(version): 0
        }
        commit_info = {
            "version": version,
            "measures": metrics,
            "last_update": folder.name,
        }
        return (
            state
            | commit_info
            | {"folders": {v: folders[v] for v in sizes}, "sizes": sizes}
        )


def _count_folders_to_compact(sizes: list[int]) -> int:
    """Count the recent folders to compact, stopping at one larger than all newer ones combined.

    A row is then rewritten only when its folder doubles, keeping write amplification logarithmic.
    """
    count = MAX_FOLDERS // 3
    while count < len(sizes) and sizes[-count - 1] <= sum(sizes[-count:]):
        count += 1
    return count
