"""Replay stored tables through the streaming jobs, to backfill or test them.

Any files a replay needs are staged once in the job's ``target`` folder, so a second replay into
the same target resumes the first without creating duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadtrail.session import run_concurrently, estimated_bytes, get_shuffle_partitions
from leadtrail.sources.archives import LINES_PER_BUNDLE, restore_bundles
from leadtrail.sources.catalog import read
from leadtrail.sources.deliveries import Delivery
from leadtrail.sources.files import Folder, TempFolder, child
from leadtrail.sources.ledger import split_into_loads
from leadtrail.sources.tables import Table
from leadtrail.streaming.runner import Inbox, RunOptions

REPLAY_BATCHES = 3

_BYTES_PER_PARTITION = 2**20
_REPLAYED = "replayed"


def get_replay_options(*dfs: DataFrame) -> RunOptions:
    """Return run options for replaying ``dfs``, with fewer partitions for small inputs."""
    partitions_by_size = 1 + sum(map(estimated_bytes, dfs)) // _BYTES_PER_PARTITION
    return RunOptions(
        partitions=min(partitions_by_size, get_shuffle_partitions(dfs[0].sparkSession))
    )


def replay(
    spark: SparkSession,
    table: Table,
    root: str,
    target: str,
    batches: int = REPLAY_BATCHES,
) -> Inbox:
    """Return an inbox that streams a stored table, unordered, in about ``batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first copied into more files.
    """
    df = table.read(spark, root)
    if (file_count := len(df.inputFiles())) >= batches:
        return _build_rate_limited_inbox(table.path(root), file_count, batches)

    def write_copy(path: str) -> None:
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )

    folder = _get_or_create_replay_folder(spark, target, table.name, write_copy)
    return _build_rate_limited_inbox(
        folder.location, folder.count("*.parquet"), batches
    )


def run_replay(
    start_query: Callable[..., StreamingQuery],
    spark: SparkSession,
    root: str,
    target: str,
    *tables: Table,
) -> None:
    """Call ``start_query`` with a :func:`replay` of each table and wait for it to terminate."""
    inboxes = run_concurrently(
        spark, [partial(replay, spark, table, root, target) for table in tables]
    )
    start_query(
        *inboxes, get_replay_options(*read(spark, root, *tables))
    ).awaitTermination()


def replay_in_order(
    feed_df: DataFrame, target: str, batches: int = REPLAY_BATCHES
) -> Iterator[Inbox]:
    """Write a feed to one inbox in consecutive ``loaded_at`` ranges, yielding after each range."""
    for load in split_into_loads(batches, feed_df):
        write_files = feed_df.filter(load.covers("loaded_at")).write.parquet
        folder = _get_or_create_replay_folder(
            feed_df.sparkSession, target, f"feed/span-{load.number}", write_files
        )
        yield Inbox(child(target, _REPLAYED, "feed"), folder.count("*.parquet"))


def replay_files(
    spark: SparkSession,
    delivery: Delivery,
    root: str,
    target: str,
    batches: int = REPLAY_BATCHES,
) -> Inbox:
    """Return an inbox that streams archived CSV bundles in about ``batches`` micro-batches."""

    def write_bundles(path: str) -> None:
        lines_per_batch = math.ceil(
            delivery.archive.read(spark, root).count() / batches
        )
        restore_bundles(
            spark, delivery, root, path, min(lines_per_batch, LINES_PER_BUNDLE)
        )

    folder = _get_or_create_replay_folder(
        spark, target, delivery.archive.name, write_bundles
    )
    return _build_rate_limited_inbox(folder.location, folder.count("*.txt"), batches)


def _build_rate_limited_inbox(path: str, file_count: int, batches: int) -> Inbox:
    """Build an inbox with a capped batch size, so very large inputs produce extra batches."""
    return Inbox(
        path, min(max(math.ceil(file_count / batches), 1), Inbox.files_per_batch)
    )


def _get_or_create_replay_folder(
    spark: SparkSession, target: str, name: str, write_files: Callable[[str], None]
) -> Folder:
    """Return a folder of replay files, creating it atomically if it does not exist."""
    folder = Folder(spark, child(target, _REPLAYED, name))
    if not folder.exists():
        staging_folder = TempFolder(spark, child(target, _REPLAYED), "draft")
        write_files(staging_folder.location)
        staging_folder.move_to(folder)
    return folder
