"""Base classes for streaming jobs that read a source and checkpoint to the warehouse.

Spark may replay a batch after a restart, always with the same batch ID and the same rows. Every
job stores its results under that ID, which makes replays idempotent. No job sets a watermark,
since late data is always accepted; state is persisted in tables rather than held in memory.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadwright.sources.files import few_listing_tasks
from loadwright.sources.tables import read_table_stream
from loadwright.storage.warehouse import Warehouse


class StreamingJob(ABC):
    """Incrementally updates the warehouse table `name` from the table or directory `source`."""

    def __init__(self, warehouse: Warehouse, name: str, source: str):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.name = name
        self.source = source

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '1 minute'), or once if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = self.warehouse.path(f"{self.name}.progress")
        return (
            self._writer()
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        with few_listing_tasks(self.spark):
            self.start().awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's persisted output."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...

    def _arrivals(self) -> DataFrame:
        return read_table_stream(self.spark, self.source)


class MicroBatchJob(StreamingJob):
    """A streaming job that processes each micro-batch as a static DataFrame."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Process one micro-batch. Must be idempotent for a given `load_id`."""

    def _writer(self) -> DataStreamWriter:
        return self._arrivals().writeStream.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
        )
