"""Streaming jobs for marketing activity: the daily fact table and click burst alerts."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadtrail.functions.measures import MONEY
from leadtrail.operators.engagement import click_bursts
from leadtrail.operators.facts import MARKETING_GRAIN, fact_marketing_daily
from leadtrail.sources.catalog import (
    FACT_MARKETING_DAILY,
    LONG,
    RAW_MARKETING,
    TEXT,
    TIME,
    nullable_fields,
)
from leadtrail.sources.tables import Table
from leadtrail.sources.upserts import UpsertTable
from leadtrail.streaming.runner import AVAILABLE_NOW, Inbox, RunOptions, start


class MarketingDailyStream:
    """Incrementally maintains the daily marketing fact under ``root``, matching a full rebuild."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.table = UpsertTable(spark, root, FACT_MARKETING_DAILY, MARKETING_GRAIN)

    def start(
        self, marketing: Inbox, options: RunOptions = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query. Each micro-batch upserts the rows that its events changed."""
        fact = fact_marketing_daily(marketing.stream(self._spark, RAW_MARKETING))
        return start(fact, self.table.write, self.table.path, options)


class ClickBurstStream:
    """Maintains a table of click burst alerts under ``root``, one per customer id and window."""

    _ALERTS = Table(
        "click_bursts",
        StructType(
            nullable_fields(
                customer_id=TEXT, window_start=TIME, clicks=LONG, cost=MONEY
            )
            + nullable_fields(first_click_ts=TIME, last_click_ts=TIME)
        ),
    )

    def __init__(self, spark: SparkSession, root: str, min_clicks: int = 5) -> None:
        self._spark = spark
        self._min_clicks = min_clicks
        self.table = UpsertTable(
            spark, root, self._ALERTS, ["customer_id", "window_start"]
        )

    def start(
        self, marketing: Inbox, options: RunOptions = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query. A late click can raise an alert or update an existing one."""
        bursts = click_bursts(
            marketing.stream(self._spark, RAW_MARKETING), self._min_clicks
        )
        return start(bursts, self.table.write, self.table.path, options)
