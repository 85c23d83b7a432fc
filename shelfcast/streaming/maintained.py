"""Write a stream to batched tables with exactly-once semantics.

Duplicates and corrections can arrive months apart, so a watermark would drop data and Spark's state store
would grow unbounded. These streaming queries are therefore stateless. State lives in their append-only
output tables, where each micro-batch looks up only its own keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.storage.batched import (
    MAX_FOLDERS_PER_PARTITION,
    BatchedTables,
    TableLayout,
)
from shelfcast.storage.location import Location


class IncrementalTables(ABC):
    """Base class for tables updated in numbered batches, either from a stream or manually."""

    layouts: ClassVar[Mapping[str, TableLayout]]

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Location(spark, folder)

    def tables(self) -> BatchedTables:
        return BatchedTables(self.folder, self.layouts)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch to all tables atomically. Idempotent: replaying a batch is a no-op."""
        tables = self.tables()
        if not tables.is_applied(batch_id):
            self.update(tables, batch_df, batch_id)
            tables.commit(batch_id)

    def compact(self, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Compact the small per-batch directories. Run periodically; safe while the stream is active."""
        self.tables().compact(max_folders)

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger `interval` (e.g. '5 minutes'), it stops once caught up."""
        checkpoint_dir = self.folder / "_stream"
        writer = stream_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", checkpoint_dir.path
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    @abstractmethod
    def update(self, tables: BatchedTables, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch's changes, without committing them."""
