"""Erase customers from every stored version of the RAW and mart tables."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.functions.skew import lookup_join
from leadtrail.jobs.append import TABLE_FEED_PAIRS, require_completed_loads
from leadtrail.jobs.mart import build_mart
from leadtrail.operators.customers import is_delete, get_latest_changes
from leadtrail.session import Scratch, run_concurrently, time_statistics
from leadtrail.sources.catalog import MART_TABLES, RAW_TABLES
from leadtrail.sources.files import Folder
from leadtrail.sources.ledger import LoadLedger
from leadtrail.sources.tables import Table

_ERASURE_MARKER_PREFIX = "_ERASURE-"


def get_deleted_customer_ids(changes: DataFrame) -> DataFrame:
    """Return the IDs whose latest change is a delete, excluding those merged into another customer."""
    return (
        get_latest_changes(changes)
        .filter(is_delete() & F.isnull("merged_into"))
        .select("customer_id")
    )


def list_started_erasures(spark: SparkSession, raw_root: str) -> list[str]:
    """List the marker of each erasure started on RAW. Data derived before an erasure is stale."""
    return Folder(spark, raw_root).names(f"{_ERASURE_MARKER_PREFIX}*")


def erase_customers(
    spark: SparkSession, ids: DataFrame, raw_root: str, mart_root: str
) -> None:
    """Delete all RAW rows with the given ``customer_id`` values and rebuild the mart.

    Each table is replaced safely and keeps its feed watermark. Its standby copy is also refreshed
    to purge the previous version. If interrupted, rerun the same call to complete the erasure.
    Quarantined lines, exports and the state of incremental and streaming jobs are not modified.
    The incremental refresh rejects pre-erasure state, so it cannot restore erased customers.
    """
    require_completed_loads(spark, raw_root)
    feeds_by_table = {table.name: feed for table, feed in TABLE_FEED_PAIRS}
    # Erasure never adds rows, so these counts are upper bounds for sizing downstream tasks.
    row_counts = {table.name: table.row_count(spark, raw_root) for table in RAW_TABLES}

    def erase_from_table(table: Table, ids_to_erase: DataFrame) -> None:
        with table.replacement(spark, raw_root) as standby_root:
            ledger = LoadLedger(spark, table.path(raw_root))
            df = table.read(spark, raw_root)
            retained_rows = lookup_join(df, ids_to_erase, "left_anti")
            table.expecting(row_counts[table.name]).overwrite(
                retained_rows, standby_root
            )
            if table.name in feeds_by_table:
                LoadLedger(spark, table.path(standby_root)).take_over(
                    ledger, feeds_by_table[table.name]
                )
        table.renew_standby(spark, raw_root)

    with Scratch() as scratch, time_statistics(spark):
        ids_to_erase = scratch.store(ids.select("customer_id").distinct())
        Folder(spark, raw_root).touch(f"{_ERASURE_MARKER_PREFIX}{uuid.uuid4().hex}")
        run_concurrently(
            spark,
            [partial(erase_from_table, table, ids_to_erase) for table in RAW_TABLES],
        )
    build_mart(spark, raw_root, mart_root, sum(row_counts.values()))
    run_concurrently(
        spark, [partial(table.renew_standby, spark, mart_root) for table in MART_TABLES]
    )
