"""Base class and shared state store settings for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadrisk.runtime import session_settings

# These jobs accept arbitrarily late data, so state outgrows the heap and must be stored on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All state stores on an executor share one memory budget, regardless of partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Keep input splits small: each task sorts its rows, which are far larger in memory than on disk.
    "spark.sql.files.maxPartitionBytes": str(16 << 20),
}
STATE_PARTITIONS = 8


class StreamJob(ABC):
    """A job that stores its tables and checkpoints in ``folder`` and resumes from it on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def sinks(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self,
        *streams: DataFrame,
        state_partitions: int = STATE_PARTITIONS,
        **trigger: Any,
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime="1 minute"``.

        The checkpoint permanently fixes ``state_partitions`` on the first start, so size it for
        the job's eventual state. Session configuration can override the state store provider.
        """
        settings = {
            k: v for k, v in _STATE_SETTINGS.items() if not self.spark.conf.get(k, None)
        }
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        sinks = self.sinks(*streams)
        checkpoint_dir = f"{self.folder}/checkpoints"
        with session_settings(self.spark, settings):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, sink in sinks.items()
            ]

    def catch_up(
        self, *streams: DataFrame, state_partitions: int = STATE_PARTITIONS
    ) -> None:
        """Process all available data, then stop."""
        queries = self.start(
            *streams, state_partitions=state_partitions, availableNow=True
        )
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
