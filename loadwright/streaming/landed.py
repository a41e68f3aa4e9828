"""Incremental file ingestion from a directory, tracked in a manifest.

On every trigger, executors list the directory and compare it with the manifest, so files are
discovered regardless of name, size or age. New files are first recorded in the manifest, which
pins them to a batch; an interrupted batch is replayed from the manifest.
"""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadwright.sources.listing import list_files
from loadwright.storage.compaction import compact
from loadwright.storage.records import RecordLog
from loadwright.storage.scratch import store
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming.jobs import MicroBatchJob

# A backlog is split into batches of roughly this many files or bytes.
BATCH_FILES = 100_000
BATCH_BYTES = 256 * 2**30

MANIFEST_FOLDERS = 32
MANIFEST_FILE_ROWS = 2_000_000


class LandedFilesJob(MicroBatchJob):
    """A streaming job whose batches contain the `path` and `size` of new files under `source`."""

    def __init__(
        self, warehouse: Warehouse, name: str, source: str, pattern: str = "*"
    ):
        super().__init__(warehouse, name, source)
        self.table = warehouse.load_table(name)
        self.manifest = warehouse.load_table(f"{name}.manifest")
        self._taken = RecordLog(self.spark, warehouse.path(f"{name}.taken"))
        self._pattern = pattern

    def exists(self) -> bool:
        return self.table.exists()

    def take_new_files(self) -> None:
        """Add new files to the manifest and process all pending batches."""
        if self.exists() and not self.manifest.exists():
            raise FileNotFoundError(
                f"{self.name} has no manifest, so every file would come again"
            )
        self._extend_manifest()
        processed_count = (self._taken.latest() or {"batches": 0})["batches"]
        for batch_number, load_id in enumerate(
            self.manifest.loads[processed_count:], start=processed_count + 1
        ):
            self.apply(self.manifest.read(load_id.__eq__), load_id)
            self._taken.append(load_id, {"batches": batch_number})

    def _listing(self) -> DataFrame:
        return list_files(self.spark, self.source, self._pattern)

    def _extend_manifest(self) -> None:
        files_df = self._listing()
        batch_count = len(self.manifest.loads)
        if batch_count:
            files_df = files_df.join(self.manifest.read(), "path", "left_anti")
        new_files = store(files_df, files="count(*)", size="sum(size)")
        if new_files.measures["files"]:
            batches_needed = (
                new_files.measures["files"] / BATCH_FILES,
                new_files.measures["size"] / BATCH_BYTES,
            )
            load_id_expr = f"'batch-{batch_count}.' || pmod(xxhash64(path), {math.ceil(max(batches_needed))})"
            self.manifest.put_each(new_files.rows, F.expr(load_id_expr))
            if len(set(self.manifest.folders.values())) > MANIFEST_FOLDERS:
                compact(self.manifest, MANIFEST_FILE_ROWS)
                self.manifest.remove_own_superseded()
        new_files.folder.remove()

    def _report_gone(self, load_id: str, files: int) -> None:
        if files:
            self.warehouse.report(
                f"{self.name} vanished files", {load_id: files}, logging.WARNING
            )

    def _writer(self) -> DataStreamWriter:
        # The rate source emits one row per trigger and is only used to drive polling.
        trigger_df = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return trigger_df.writeStream.foreachBatch(lambda *_: self.take_new_files())
