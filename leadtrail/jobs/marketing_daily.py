"""Maintain the daily marketing fact through incremental merges or date range backfills."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadtrail.functions.dates import utc_date
from leadtrail.functions.frames import union_by_name
from leadtrail.functions.measures import ACTIVITY_MEASURES, sum_columns
from leadtrail.operators.facts import MARKETING_GRAIN, fact_marketing_daily
from leadtrail.session import materialize_to_parquet
from leadtrail.sources.catalog import (
    FACT_MARKETING_BY_DAY,
    FACT_MARKETING_DAILY,
    MARKETING_FEED,
    RAW_MARKETING,
    TEXT,
    nullable_fields,
)
from leadtrail.sources.feeds import union_with_feed
from leadtrail.sources.ledger import LoadLedger, Watermark
from leadtrail.sources.tables import Table
from leadtrail.sources.upserts import UpsertTable


class MarketingDaily:
    """The daily fact under ``root``. Its measures are additive, so a merge never rereads RAW.

    ``status`` records how a row differs from the initial build: unchanged, updated or inserted.
    """

    _STORED = Table(
        FACT_MARKETING_DAILY.name,
        StructType(FACT_MARKETING_DAILY.schema.fields + nullable_fields(status=TEXT)),
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = UpsertTable(spark, root, self._STORED, MARKETING_GRAIN)
        self.ledger = LoadLedger(spark, self.table.path)

    def start_from(self, marketing: DataFrame) -> None:
        """Initialize the fact table from RAW events if it does not exist."""
        if not self.table.exists():
            fact = fact_marketing_daily(marketing)
            self.table.create(fact.withColumn("status", F.lit("unchanged")))

    def catch_up(self, feed_root: str, until: Watermark) -> None:
        """Merge feed records from the watermark up to ``until``. Late events update past dates."""
        self.ledger.catch_up(feed_root, [MARKETING_FEED], until, self.merge)

    def merge(self, load_number: int, events: DataFrame) -> None:
        """Add new marketing events to the daily totals as load ``load_number``."""
        in_initial_build = F.bool_or(F.col("status") != "inserted")
        status = (
            F.when(in_initial_build, "updated").otherwise("inserted").alias("status")
        )
        deltas = fact_marketing_daily(events)
        combined = union_by_name(
            [self.table.read(before=load_number, only=deltas), deltas]
        )
        self.table.write(
            load_number,
            combined.groupBy(*MARKETING_GRAIN).agg(
                *sum_columns(ACTIVITY_MEASURES), status
            ),
        )

    def read(self) -> DataFrame:
        """Return the fact table's current rows."""
        return self.table.read()


def backfill_marketing_daily(
    spark: SparkSession,
    raw_root: str,
    mart_root: str,
    start_date: date,
    end_date: date,
    feed_root: str | None = None,
) -> None:
    """Recompute the mart's daily fact from ``start_date`` to ``end_date``, inclusive.

    Only those dates are read from RAW and only their partitions are overwritten. Pass
    ``feed_root`` to include feed events that have not been appended to RAW yet. Fails if the
    fact table is not partitioned by day; see :func:`partition_marketing_daily`.
    """
    if start_date > end_date:
        raise ValueError(f"{start_date} is after {end_date}")
    events = RAW_MARKETING.read_days(spark, raw_root, start_date, end_date)
    if feed_root:
        raw_watermark = LoadLedger(spark, RAW_MARKETING.path(raw_root)).watermark()
        events = union_with_feed(
            events, MARKETING_FEED.read(spark, feed_root), raw_watermark.loaded_at
        )
    events_in_range = events.filter(utc_date("event_ts").between(start_date, end_date))
    rebuilt_fact = materialize_to_parquet(fact_marketing_daily(events_in_range))
    FACT_MARKETING_BY_DAY.replace_days(rebuilt_fact, mart_root, start_date, end_date)


def partition_marketing_daily(
    spark: SparkSession, raw_root: str, mart_root: str
) -> None:
    """Build a day-partitioned daily fact from RAW, unless it is already partitioned."""
    if not FACT_MARKETING_BY_DAY.is_partitioned(spark, mart_root):
        fact = fact_marketing_daily(RAW_MARKETING.read(spark, raw_root))
        FACT_MARKETING_BY_DAY.write(materialize_to_parquet(fact), mart_root)
