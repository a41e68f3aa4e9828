"""Tables and exports that are safe against failed or repeated loads.

Parquet cannot be updated in place, and overwriting a folder deletes the old rows before the new
ones are committed. New rows therefore always go to a new folder, and a commit record in
`_published` lists the active folders. Writes never delete: queries may still be reading old ones.
"""

import logging
import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.functions.identifiers import listed
from loadwright.operators.columns import conform_to_schema, union_all
from loadwright.storage.buckets import Buckets
from loadwright.storage.filesystem import (
    OwnedFolder,
    create_text,
    exists,
    list_names,
    rename,
)
from loadwright.storage.records import RecordLog
from loadwright.storage.scratch import read_parquet, write_with_metrics

log = logging.getLogger(__name__)

# Metadata columns outside the table schema, identifying the load or update that wrote a row.
LOAD = "_load"
VERSION = "_version"

# Entry in a keyed table's state that holds the number of rows with a null key.
NULL_KEY_METRIC = "rows_without_key"

_EXPORT_FILES = ("part-", "_SUCCESS", "_published")

# Table folders created by this process, keyed by path.
_own_folders: dict[str, OwnedFolder] = {}


def get_schema(state: dict) -> StructType:
    return StructType.fromJson(state["schema"])


def _timestamp() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"


class PublishedPath:
    """A path whose commit log maps load IDs to the subfolders holding its current data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._states = RecordLog(spark, f"{path}/_published")

    def exists(self) -> bool:
        return self._states.latest() is not None

    @property
    def loads(self) -> list[str]:
        """The IDs of the loads in the current state, oldest first."""
        state = self._states.latest()
        return list(state["folders"]) if state else []

    def has_applied(self, load_id: str) -> bool:
        """Return whether a state was ever committed under `load_id`."""
        return self._states.latest(load_id) is not None

    @property
    def measures(self) -> dict:
        """The metrics collected when the current state was written."""
        return self._current()["measures"]

    def measures_of(self, load_id: str) -> dict | None:
        """Return the write metrics committed under `load_id`, or None if there are none."""
        return (self._states.latest(load_id) or {}).get("measures")

    def superseded(self) -> list[str]:
        """List obsolete subfolders, safe to delete once no job is reading or writing this path."""
        state = self._current()
        referenced = {name.partition("/")[0] for name in state["folders"].values()}
        referenced.update(state.get("pinned", ()))
        names = list_names(self.spark, self.path, "[0-9]*T[0-9]*-*")
        return [f"{self.path}/{name}" for name in names if name not in referenced]

    def remove_own_superseded(self) -> None:
        """Delete only the superseded folders written by the current run."""
        for path in _own_folders.keys() & self.superseded():
            _own_folders.pop(path).remove()

    def _new_folder(self) -> OwnedFolder:
        folder = OwnedFolder(self.spark, self.path, _timestamp())
        _own_folders[folder.path] = folder
        return folder

    def _current(self) -> dict:
        state = self._states.latest()
        if state is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return state

    def _read_parquet(
        self, load_filter: Callable[[str], bool] | None = None
    ) -> DataFrame:
        state = self._current()
        if "buckets" in state:
            return self._read_updated(state)
        loads = defaultdict(list)
        for load_id in filter(load_filter or (lambda _: True), state["folders"]):
            loads[state["folders"][load_id]].append(load_id)
        # A compacted folder may contain loads that were not requested or have since been rerun.
        mixed = [
            name
            for name in loads
            if len(loads[name]) < state.get("shared", {}).get(name, 0)
        ]
        full_scan_paths = (f"{self.path}/{name}" for name in loads if name not in mixed)
        dfs = [read_parquet(self.spark, get_schema(state), *full_scan_paths)]
        for name in mixed:
            read_schema = get_schema(state).add(LOAD, "string")
            df = read_parquet(self.spark, read_schema, f"{self.path}/{name}")
            dfs.append(df.filter(df[LOAD].isin(loads[name])).drop(LOAD))
        return union_all(dfs)

    def _read_updated(self, state: dict) -> DataFrame:
        """Merge a keyed table on read. Filters push down to the base, usually most of the rows."""
        base_version, *delta_versions = state["folders"]
        df = self._read_newest(state, [base_version])
        if not delta_versions:
            return df
        changes = self._read_newest(state, delta_versions)
        buckets = Buckets(*state["buckets"])
        unchanged = df.filter(f"NOT {buckets.lacks_key}").join(
            changes, buckets.keys, "left_anti"
        )
        keyless = self._read_keyless(state)
        return union_all(
            [changes, unchanged] if keyless is None else [changes, unchanged, keyless]
        )

    def _read_keyless(self, state: dict) -> DataFrame | None:
        """Read null-key rows with size-based splits, or return None if their recorded count is 0."""
        if state.get(NULL_KEY_METRIC) == 0:
            return None
        base_folder = next(iter(state["folders"].values()))
        df = read_parquet(self.spark, get_schema(state), f"{self.path}/{base_folder}")
        return df.filter(Buckets(*state["buckets"]).lacks_key)

    def _read_newest(self, state: dict, versions: Sequence[str] = ()) -> DataFrame:
        """Read the latest rows per key from the given versions of a keyed table (default: all)."""
        buckets = Buckets(*state["buckets"])
        schema = get_schema(state).add(VERSION, "integer")
        folders = [
            state["folders"][version] for version in versions or state["folders"]
        ]
        df = buckets.scan(self.spark, schema, self.path, folders)
        if len(folders) > 1:
            latest_version = F.expr(
                f"max({VERSION}) OVER (PARTITION BY {listed(buckets.keys)})"
            )
            df = df.withColumn("_newest", latest_version).filter(f"{VERSION} = _newest")
        return df.drop(VERSION, "_newest")


class Export:
    """A file export for downstream tools, with only the latest version exposed in `folder`.

    A completed write is swapped in by renaming. The previous export is archived in the sibling
    `_exports` folder. Unrelated files in `folder` are preserved.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def replace(self, rows: DataFrame, writer: Callable[[DataFrame, str], None]) -> str:
        """Write `rows` with a writer from `sources.exports` and return the output folder."""
        existing = list_names(self.spark, self.folder, "*")
        unmanaged = [name for name in existing if not name.startswith(_EXPORT_FILES)]
        if existing != unmanaged and "_published" not in existing:
            raise FileExistsError(
                f"{self.folder} holds data that no export has put there"
            )

        parent, name = posixpath.split(self.folder)
        versions_path = posixpath.join(parent, "_exports", name)
        staging = OwnedFolder(self.spark, versions_path, "pending")
        writer(rows, staging.path)
        create_text(self.spark, staging.path, "_published", _timestamp())
        archive_path = OwnedFolder(
            self.spark, versions_path, f"until-{_timestamp()}"
        ).path
        if exists(self.spark, self.folder):
            rename(self.spark, self.folder, archive_path)
        rename(self.spark, staging.path, self.folder)
        for filename in unmanaged:
            rename(
                self.spark, f"{archive_path}/{filename}", f"{self.folder}/{filename}"
            )
        log.info("exported %s", self.folder)
        return self.folder


@dataclass(frozen=True)
class PendingCommit:
    """The next state of a table: fully written, but not yet visible to readers."""

    folder: OwnedFolder
    schema: StructType
    measures: dict


class SnapshotTable(PublishedPath):
    """A table that is fully replaced by each load."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self._partition_by = partition_by

    def read(self, loads: Callable[[str], bool] | None = None) -> DataFrame:
        return self._read_parquet(loads)

    def draft(
        self, rows: DataFrame, audit: Sequence[str] = (), **measures: str
    ) -> PendingCommit:
        """Stage the next state so that its metrics can be validated before `publish`.

        `audit` lists columns used only to compute metrics and excluded from the table schema.
        """
        folder = self._new_folder()
        measures = {"row_count": "count(*)"} | measures
        metrics = write_with_metrics(rows, folder.path, measures, self._partition_by)
        return PendingCommit(folder, rows.drop(*audit).schema, metrics)

    def publish(
        self, pending: PendingCommit, load_id: str, extends: bool = False
    ) -> None:
        """Commit a staged write, replacing the table or, if `extends` is set, appending to it."""
        existing = self._current()["folders"] if extends else {}
        folders = existing | {load_id: pending.folder.name}
        schema = pending.schema.jsonValue()
        state = {"folders": folders, "schema": schema, "measures": pending.measures}
        self._states.append(load_id, state)

    def replace(
        self, rows: DataFrame, load_id: str = "full", **measures: str
    ) -> DataFrame:
        """Replace both the rows and the schema, and return the table as stored."""
        self.publish(self.draft(rows, **measures), load_id)
        return self.read()

    def reload(self, rows: DataFrame, load_id: str = "full") -> DataFrame:
        """Replace the rows but keep the schema, and return the table as stored."""
        if state := self._states.latest():
            rows = conform_to_schema(rows, get_schema(state))
        return self.replace(rows, load_id)


class LoadTable(PublishedPath):
    """An incremental table with one folder per load. Rerunning a load replaces only its own rows.

    New columns are merged into the table schema and read as null for the other loads.
    """

    @property
    def schema(self) -> StructType:
        """The stored schema, which is empty before the first load."""
        state = self._states.latest()
        return get_schema(state) if state else StructType()

    @property
    def folders(self) -> dict[str, str]:
        """The folder for each load ID. After compaction, several loads share a folder."""
        return self._current()["folders"]

    def read(self, loads: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the whole table, or only the loads whose IDs match the `loads` predicate."""
        return self._read_parquet(loads)

    def read_stored(self, folders: Sequence[str] = ()) -> DataFrame:
        """Read every row in `folders` (default: all), adding `_folder`, `_file` and `_index`.

        Rows in a compacted folder carry their `_load` and are included even if that load was rerun.
        """
        if "measures" in self._current():
            raise ValueError(f"{self.path} is not kept load by load")
        paths = {f"{self.path}/{name}" for name in folders or self.folders.values()}
        df = read_parquet(self.spark, self.schema.add(LOAD, "string"), *paths)
        path = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
        return df.select(
            "*",
            F.regexp_extract(path, rf"/([^/]+(/{LOAD}=[^/]*)?)/[^/]+\z", 1).alias(
                "_folder"
            ),
            F.expr("_metadata.file_path AS _file"),
            F.expr("_metadata.row_index AS _index"),
        )

    def put(self, rows: DataFrame, load_id: str, **measures: str) -> dict:
        """Write one load under `load_id` and return its write metrics."""
        rows = self._widen(rows)
        folder = self._new_folder()
        metrics = write_with_metrics(rows, folder.path, measures)
        self._publish(rows.schema, {load_id: folder.name})
        return metrics

    def put_each(
        self, rows: DataFrame, load: Column, replacing: Iterable[str] = ()
    ) -> None:
        """Write multiple loads in one pass, partitioned by the load ID expression `load`.

        Existing rows of the loads in `replacing` are removed even if those loads have no new rows.
        """
        rows = self._widen(rows.withColumn(LOAD, load.cast("string")))
        folder = self._new_folder()
        rows.write.partitionBy(LOAD).parquet(folder.path)
        parts = list_names(self.spark, folder.path, f"{LOAD}=*")
        folders = {
            unquote(part.partition("=")[2]): f"{folder.name}/{part}" for part in parts
        }
        self._publish(rows.drop(LOAD).schema, dict.fromkeys(replacing) | folders)

    def put_shared(self, rows: DataFrame, replacing: Sequence[str]) -> int:
        """Compact the `replacing` folders into one, keeping `_load`, and return the row count."""
        folder = self._new_folder()
        metrics = write_with_metrics(rows, folder.path, {"rows": "count(*)"})
        loads = [load_id for load_id, name in self.folders.items() if name in replacing]
        self._publish(
            self.schema, dict.fromkeys(loads, folder.name), {folder.name: len(loads)}
        )
        return metrics["rows"]

    def append(
        self, rows: DataFrame, load_id: str, column_map: dict[str, str] | None = None
    ) -> None:
        """Append a load using a source-to-target column mapping, without changing the schema."""
        self.put(
            conform_to_schema(rows, get_schema(self._current()), column_map), load_id
        )

    def _widen(self, rows: DataFrame) -> DataFrame:
        stored_schema = self.schema
        existing_names = {name.lower() for name in stored_schema.names}
        new_fields = [
            field for field in rows.schema if field.name.lower() not in existing_names
        ]
        return conform_to_schema(rows, StructType(stored_schema.fields + new_fields))

    def _publish(
        self,
        schema: StructType,
        changes: dict[str, str | None],
        shared: dict | None = None,
    ) -> None:
        prev = self._states.latest() or {"folders": {}}
        folders = {
            load_id: name
            for load_id, name in (prev["folders"] | changes).items()
            if name
        }
        shared = prev.get("shared", {}) | (shared or {})
        shared = {name: shared[name] for name in shared.keys() & folders.values()}
        state = {"folders": folders, "shared": shared, "schema": schema.jsonValue()}
        self._states.append("loads", state)
