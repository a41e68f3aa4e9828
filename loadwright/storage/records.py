"""A durable, append-only log of small JSON records, for load metadata rather than table data."""

import json
from urllib.parse import quote

from pyspark.sql import SparkSession

from loadwright.storage import filesystem


class RecordLog:
    """A log of labelled records, one numbered file each. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def append(self, label: str, record: dict) -> None:
        latest_name = self._newest_name(None)
        sequence_number = int(latest_name.partition("=")[0]) + 1 if latest_name else 1
        name = f"{sequence_number:012d}={quote(label, safe='')}.json"
        filesystem.create_text(self._spark, self._folder, name, json.dumps(record))

    def latest(self, label: str | None = None) -> dict | None:
        """Return the latest record, optionally filtered by `label`, or None if there is none."""
        name = self._newest_name(label)
        if name is None:
            return None
        return json.loads(filesystem.read_text(self._spark, f"{self._folder}/{name}"))

    def _newest_name(self, label: str | None) -> str | None:
        pattern = "*" if label is None else quote(label, safe="")
        names = filesystem.list_names(
            self._spark, self._folder, f"*={pattern}.json", last=1
        )
        return names[0] if names else None
