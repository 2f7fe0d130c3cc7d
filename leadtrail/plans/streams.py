"""Streaming jobs that replay stored tables in micro-batches and return their final state.

Rerunning a job with the same ``target`` is idempotent: it resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.functions.measures import sum_columns
from leadtrail.session import new_temp_path
from leadtrail.sources.archives import read_bundles
from leadtrail.sources.catalog import (
    MARKETING_FEED,
    RAW_CUSTOMERS,
    RAW_MARKETING,
    RAW_PRODUCTS,
)
from leadtrail.sources.deliveries import MARKETING_DELIVERY
from leadtrail.streaming.activity import ClickBurstStream, MarketingDailyStream
from leadtrail.streaming.funnel import FunnelCustomerStream, FunnelKpiStream
from leadtrail.streaming.ingest import drop_redeliveries, ingest_csv
from leadtrail.streaming.matching import AccountLeadMatchStream
from leadtrail.streaming.replay import (
    replay_files,
    replay_in_order,
    run_replay,
    get_replay_options,
)


def stream_csv_ingest(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Stream the archived marketing CSV files into RAW, then aggregate by date and event type."""
    raw_root = target or new_temp_path(spark)
    landing_dir = replay_files(spark, MARKETING_DELIVERY, data, raw_root)
    ingest_csv(
        spark, MARKETING_DELIVERY, landing_dir, raw_root, read=read_bundles
    ).awaitTermination()
    return (
        RAW_MARKETING.read_dated(spark, raw_root)
        .groupBy("event_date", "event_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
            *sum_columns(["cost"]),
        )
    )


def stream_drop_redeliveries(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the marketing feed, stopping and resuming the query between deliveries."""
    root = target or new_temp_path(spark)
    feed_df = MARKETING_FEED.read(spark, data)
    for landing_dir in replay_in_order(feed_df, root):
        drop_redeliveries(
            spark, MARKETING_FEED, landing_dir, root, get_replay_options(feed_df)
        ).awaitTermination()
    return MARKETING_FEED.read(spark, root)


def stream_marketing_daily(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the daily marketing fact table from the event stream."""
    target = target or new_temp_path(spark)
    job = MarketingDailyStream(spark, target)
    run_replay(job.start, spark, data, target, RAW_MARKETING)
    return job.table.read()


def stream_click_bursts(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Emit alerts for IDs with five or more clicks within ten minutes."""
    target = target or new_temp_path(spark)
    job = ClickBurstStream(spark, target)
    run_replay(job.start, spark, data, target, RAW_MARKETING)
    return job.table.read()


def stream_funnel_customer(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Update each customer's attribution and funnel stage dates from both event streams."""
    target = target or new_temp_path(spark)
    job = FunnelCustomerStream(RAW_CUSTOMERS.read(spark, data), target)
    run_replay(job.start, spark, data, target, RAW_MARKETING, RAW_PRODUCTS)
    return job.table.read()


def stream_funnel_kpis(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the cohort KPI table from both event streams."""
    target = target or new_temp_path(spark)
    job = FunnelKpiStream(RAW_CUSTOMERS.read(spark, data), target)
    run_replay(job.start, spark, data, target, RAW_MARKETING, RAW_PRODUCTS)
    return job.funnel.read_kpis()


def stream_account_lead_match(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Match each account opening to its preceding lead across the two event streams."""
    target = target or new_temp_path(spark)
    job = AccountLeadMatchStream(spark, target)
    run_replay(job.start, spark, data, target, RAW_MARKETING, RAW_PRODUCTS)
    return job.table.read()
