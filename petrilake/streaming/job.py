"""Base classes for streaming jobs, with one location for tables and checkpoints and two run modes.

Spark replays an interrupted micro-batch with the same id and the same input. Every job writes its
batches idempotently, so it can be stopped safely at any time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from petrilake.sources.versioned import KeyedTable


class StreamJob(ABC):
    """Updates tables from a stream. A new job at the same location resumes from the checkpoint."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location

    @abstractmethod
    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations: filters, lookups and stateful aggregations."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. A single commit that records the batch id marks it as complete."""

    @abstractmethod
    def _last_batch(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        query = self._start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def follow(
        self, stream_df: DataFrame, trigger_interval: str = "1 minute"
    ) -> StreamingQuery:
        """Process new data at each trigger interval until the returned query is stopped."""
        return self._start(stream_df, processingTime=trigger_interval)

    def _start(self, stream_df: DataFrame, **trigger: bool | str) -> StreamingQuery:
        writer = (
            self._prepare(stream_df)
            .writeStream.foreachBatch(self._apply)
            .trigger(**trigger)
        )
        return writer.start(
            outputMode="update", checkpointLocation=f"{self.location}/progress"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self._last_batch()
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the table at {self.location} is ahead of its progress folder"
            )
        batch_df.persist()
        try:
            # Stateful aggregations commit their state only when the batch is fully evaluated, so
            # count() must run for replayed batches too.
            if batch_df.count() and batch_id > last_batch_id:
                self._store(batch_df, batch_id)
        finally:
            batch_df.unpersist()


class TableJob(StreamJob):
    """A job that writes one :class:`KeyedTable`, defined by ``schema``, ``key`` and ``order``."""

    schema: StructType
    key: Sequence[str]
    order: Sequence[str] = ()

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.table = KeyedTable(
            spark, f"{location}/table", self.schema, self.key, self.order
        )

    def _last_batch(self) -> int:
        return self.table.last_batch()

    def read(self) -> DataFrame:
        return self.table.read()
