"""Shared utilities for streaming jobs: file sources, triggers and checkpointing.

These jobs accept arbitrarily late events, so none sets a watermark. Each micro-batch is written
under its own load number, which makes Spark's at-least-once replay after a restart exactly-once.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from leadtrail.session import get_unset_defaults, with_settings
from leadtrail.sources.files import child
from leadtrail.sources.tables import Table

# State never expires, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Inbox:
    """A source folder where files arrive atomically, with a file limit per micro-batch."""

    folder: str
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession, table: Table) -> DataFrame:
        """Stream incoming Parquet files using the table's declared schema."""
        return self._reader(spark).schema(table.schema).parquet(self.folder)

    def paths(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` of each incoming file without opening it."""
        schema = "path string, modificationTime timestamp, length long, content binary"
        return (
            self._reader(spark).load(self.folder, "binaryFile", schema).select("path")
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark ignores files that are a week older than the newest one it has seen.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        )


@dataclass(frozen=True)
class RunOptions:
    """Trigger and partitioning options for a streaming job.

    ``every`` is the trigger interval, such as ``"1 minute"``. If unset, the job processes the
    available files and stops. ``partitions`` is the number of state partitions and defaults to the
    session's shuffle partitions. Each partition costs one commit per micro-batch, and the count
    cannot change after the first start.
    """

    every: str | None = None
    partitions: int | None = None


AVAILABLE_NOW = RunOptions()


def start(
    stream_df: DataFrame,
    write_batch: Callable[[int, DataFrame], None],
    table_path: str,
    run: RunOptions,
) -> StreamingQuery:
    """Pass each batch of new or updated rows to ``write_batch``, with its 1-based load number.

    The checkpoint is stored inside the table at ``table_path`` to keep the two in sync.
    """
    trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
    with _query_settings(stream_df.sparkSession, run):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_id + 1, batch_df)
            )
            .option("checkpointLocation", child(table_path, "_progress"))
            .trigger(**trigger)
            .start()
        )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait until all queries have finished. If one fails, stop the others and raise its error."""
    with ExitStack() as cleanup:
        running = []
        for query in queries:
            cleanup.callback(query.stop)
            running.append(query)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]


@contextmanager
def _query_settings(spark: SparkSession, run: RunOptions) -> Iterator[None]:
    """Override session settings only during query startup, when the query copies them."""
    with _QUERY_START_LOCK:
        settings = get_unset_defaults(spark, _STATE_SETTINGS)
        if run.partitions:
            settings["spark.sql.shuffle.partitions"] = str(run.partitions)
        with with_settings(spark, settings):
            yield
