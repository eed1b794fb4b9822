"""Base class and shared helpers for streaming jobs.

Each job owns one directory for its checkpoint and tables. It can be stopped at any time and
restarted from that directory. No job uses a watermark, because late data must never be dropped.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from claimsift.sources import files
from claimsift.sources.claims import normalise
from claimsift.sources.keyed_table import KeyedTable
from claimsift.sources.scratch import materialize, scratch_scope

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_query_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    if files.is_file(spark, path):
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return normalise(
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream, assuming that rows with the same ``keys`` are identical.

    Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task. Each task therefore
    deduplicates its own Arrow batches first, to avoid shuffling a retry storm.
    """

    def distinct_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(distinct_per_batch, stream.schema).dropDuplicates(keys)


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch of new or updated rows, then delete its intermediate tables.

    The batch is materialized first so that it is evaluated exactly once. Spark's state store requires
    this even when ``handler`` detects a replay and skips the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(materialize(batch_df, "batch"), batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


@dataclass
class StreamingJob(ABC):
    """Base class for a streaming query that maintains a table in ``folder``."""

    spark: SparkSession
    folder: str

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` by default."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _default_to_rocksdb_state_store(self.spark):
            return (
                self.writer(stream)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.folder}/checkpoint")
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the :meth:`result`."""
        self.start(stream).awaitTermination()
        return self.result()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

    def table(self, name: str, *keys: str) -> KeyedTable:
        """Return one of the job's tables. Batch ids serve as table versions, so replays are idempotent."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys)


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB to keep unbounded state off the heap, unless the session already configures a provider.

    A query copies the session config when it starts, so the setting can be restored afterwards.
    """
    with _query_start_lock:
        configured_provider = spark.conf.get(STATE_STORE_SETTING, None)
        spark.conf.set(STATE_STORE_SETTING, configured_provider or ROCKSDB_STATE_STORE)
        try:
            yield
        finally:
            if configured_provider is None:
                spark.conf.unset(STATE_STORE_SETTING)
