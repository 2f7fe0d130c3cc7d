"""Streaming ingestion: load CSV files into RAW and deduplicate redelivered feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadtrail.session import cached
from leadtrail.sources.deliveries import (
    Delivery,
    LineReader,
    accepted,
    read_lines,
    get_rejected_lines,
    validate_lines,
)
from leadtrail.sources.feeds import deduplicate_feed
from leadtrail.sources.files import escape_glob
from leadtrail.sources.tables import EventTable, LogTable, Table, load_id
from leadtrail.streaming.runner import AVAILABLE_NOW, Inbox, RunOptions, start


def ingest_csv(
    spark: SparkSession,
    delivery: Delivery,
    inbox: Inbox,
    raw_root: str,
    options: RunOptions = AVAILABLE_NOW,
    read: LineReader = read_lines,
) -> StreamingQuery:
    """Append each new CSV file to a RAW event table exactly once, quarantining invalid lines.

    The stream only discovers files. They are read and validated as in a batch load, so a large
    file is still split across tasks. A file redelivered under a new name is loaded again.
    """
    table = delivery.table
    if not isinstance(table, EventTable):
        raise ValueError(f"{table.name} is replaced whole and cannot be appended to")

    def write_batch(load: int, files: DataFrame) -> None:
        paths = [escape_glob(file.path) for file in files.collect()]
        if not paths:
            return
        with cached(validate_lines(read(spark, paths, table), table)) as validated_df:
            delivery.quarantine.append(
                get_rejected_lines(validated_df), raw_root, load_id("csv", load)
            )
            table.append(accepted(validated_df, table), raw_root, load_id("csv", load))

    table.create_if_missing(spark, raw_root)
    delivery.quarantine.create_if_missing(spark, raw_root)
    return start(inbox.paths(spark), write_batch, table.path(raw_root), options)


def drop_redeliveries(
    spark: SparkSession,
    feed: Table,
    inbox: Inbox,
    root: str,
    options: RunOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each record's first delivery to a table under ``root`` with the schema of ``feed``.

    Files must arrive in ``loaded_at`` order. Duplicates are dropped no matter how late they arrive.
    """
    deliveries = inbox.stream(spark, feed)
    # dropDuplicates keeps an arbitrary row among duplicates within a batch, so it is used only to
    # flag new ids. The earliest row for each id is then selected from the batch itself.
    new_ids = (
        deliveries.select("record_id").dropDuplicates().withColumn("mark", F.lit(True))
    )

    def write_batch(load: int, batch: DataFrame) -> None:
        records = deduplicate_feed(batch, F.bool_or("mark").alias("is_new")).filter(
            "is_new"
        )
        LogTable(feed.name, feed.schema).append(records, root, load_id("stream", load))

    flagged_df = deliveries.unionByName(new_ids, allowMissingColumns=True)
    return start(flagged_df, write_batch, feed.path(root), options)
