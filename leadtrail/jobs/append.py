"""Append the event feeds to the day-partitioned RAW tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.functions.frames import union_by_name
from leadtrail.functions.measures import MONEY, total
from leadtrail.session import run_concurrently
from leadtrail.sources.catalog import (
    MARKETING_FEED,
    PRODUCT_FEED,
    RAW_MARKETING,
    RAW_PRODUCTS,
)
from leadtrail.sources.files import Folder, child
from leadtrail.sources.ledger import LoadLedger, IncrementalLoad, Watermark
from leadtrail.sources.tables import INITIAL_LOAD, EventTable, Table, load_id

TABLE_FEED_PAIRS = ((RAW_MARKETING, MARKETING_FEED), (RAW_PRODUCTS, PRODUCT_FEED))

_COMPACTED = "_COMPACTED"


def compact_events(spark: SparkSession, raw_root: str, new_root: str) -> None:
    """Compact each event table into one day-partitioned, clustered load under ``new_root``.

    This merges the small files from many loads and makes unpartitioned tables appendable.
    Feed watermarks are copied so appends can resume at the new location; a CSV stream needs a new
    input directory. The source is preserved, and tables that are already compacted are skipped.
    """
    if child(raw_root) == child(new_root):
        raise ValueError(f"the tables in {raw_root} cannot be rewritten in place")

    def compact_table(table: EventTable, feed: Table) -> None:
        ledger = LoadLedger(spark, table.path(raw_root))
        target_dir = Folder(spark, table.path(new_root))
        if target_dir.has(_COMPACTED):
            return
        require_completed_loads(spark, raw_root)
        sized_table = table.expecting(table.row_count(spark, raw_root))
        sized_table.write(table.enforce_required(table.read(spark, raw_root)), new_root)
        LoadLedger(spark, table.path(new_root)).take_over(ledger, feed)
        target_dir.touch(_COMPACTED)

    run_concurrently(
        spark, [partial(compact_table, table, feed) for table, feed in TABLE_FEED_PAIRS]
    )


def append_new_events(
    spark: SparkSession, feed_root: str, raw_root: str, until: Watermark
) -> None:
    """Append records from both feeds between each table's watermark and ``until``.

    Late-arriving events are always added to their event date partition, without rewriting files.
    """
    run_concurrently(
        spark,
        [
            partial(_append_feed, spark, *pair, feed_root, raw_root, until)
            for pair in TABLE_FEED_PAIRS
        ],
    )


def append_load(
    spark: SparkSession,
    feed_root: str,
    raw_root: str,
    load: IncrementalLoad,
    load_offsets: Mapping[str, int],
) -> list[DataFrame]:
    """Append only the given load and return its stored marketing and product events.

    ``load_offsets`` is the result of :func:`count_completed_loads` before the caller's first load.
    """

    def append_to_table(table: EventTable, feed: Table) -> DataFrame:
        ledger = LoadLedger(spark, table.path(raw_root))
        table_load = ledger.continued_by(load, load_offsets.get(table.name, 0))

        def is_load_pending() -> bool:
            return ledger.last_load().number < table_load.number

        _append_feed(
            spark, table, feed, feed_root, raw_root, table_load.until, is_load_pending
        )
        if ledger.last_load() != table_load:
            raise ValueError(
                f"{table.path(raw_root)} was also appended to by another job"
            )
        return table.read_load(spark, raw_root, load_id("feed", table_load.number))

    return run_concurrently(
        spark, [partial(append_to_table, *pair) for pair in TABLE_FEED_PAIRS]
    )


def count_completed_loads(spark: SparkSession, raw_root: str) -> dict[str, int]:
    """Count feed loads per event table, omitting tables with none. Raise if a load is incomplete."""
    require_completed_loads(spark, raw_root)
    last_loads = {
        table.name: LoadLedger(spark, table.path(raw_root)).last_load()
        for table, _ in TABLE_FEED_PAIRS
    }
    return {name: load.number for name, load in last_loads.items() if load}


def require_completed_loads(spark: SparkSession, raw_root: str) -> None:
    """Raise ``ValueError`` if either event table may contain a partial load."""
    for table, _ in TABLE_FEED_PAIRS:
        if LoadLedger(spark, table.path(raw_root)).is_interrupted():
            raise ValueError(
                f"the last load into {table.path(raw_root)} must be finished first"
            )


def has_started_feed_load(spark: SparkSession, raw_root: str) -> bool:
    """Return whether a feed load into either event table has been started."""
    return any(
        LoadLedger(spark, table.path(raw_root)).has_loads()
        for table, _ in TABLE_FEED_PAIRS
    )


def has_stragglers(spark: SparkSession, feed_root: str, raw_root: str) -> bool:
    """Return whether either feed has records at its table's watermark that were not appended."""
    ledgers = (
        (LoadLedger(spark, table.path(raw_root)), feed)
        for table, feed in TABLE_FEED_PAIRS
    )
    return any(ledger.has_stragglers(feed_root, feed) for ledger, feed in ledgers)


def summarize_appends(spark: SparkSession, raw_root: str) -> DataFrame:
    """Return initial, appended and total row counts and the monetary total per table and day."""
    is_initial = F.col("load_id") == INITIAL_LOAD

    def summarize_table(table: EventTable) -> DataFrame:
        events = table.read_dated(spark, raw_root)
        return events.groupBy(F.lit(table.name).alias("table_name"), "event_date").agg(
            F.count_if(is_initial).alias("rows_before"),
            F.count_if(~is_initial).alias("rows_added"),
            F.count("*").alias("rows_after"),
            total(*table.columns_of(MONEY)).alias("money_total"),
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(summarize_table, table) for table, _ in TABLE_FEED_PAIRS]
        )
    )


def _append_feed(
    spark: SparkSession,
    table: EventTable,
    feed: Table,
    feed_root: str,
    raw_root: str,
    until: Watermark,
    is_due: Callable[[], bool] | None = None,
) -> None:
    def apply_load(load_number: int, records: DataFrame) -> None:
        table.append(records, raw_root, load_id("feed", load_number))

    LoadLedger(spark, table.path(raw_root)).catch_up(
        feed_root, [feed], until, apply_load, is_due
    )
