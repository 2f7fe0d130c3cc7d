"""Plans that initialize tables from RAW and update them incrementally from the feeds.

Rerunning a plan with the same ``target`` is idempotent, even after an interrupted run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.functions.keys import date_id_of
from leadtrail.functions.measures import ACTIVITY_MEASURES, sum_columns
from leadtrail.jobs import (
    append,
    dimensions,
    erasure,
    marketing_daily,
    mart,
    refresh,
    warehouse,
)
from leadtrail.jobs.funnel import Funnel, FunnelWithCohorts
from leadtrail.operators import customers
from leadtrail.session import checkpoint_dataframe, new_temp_path
from leadtrail.sources.catalog import (
    CUSTOMER_CHANGES,
    FACT_MARKETING_BY_DAY,
    FEEDS,
    MARKETING_FEED,
    PRODUCT_FEED,
    RAW_CUSTOMERS,
    RAW_MARKETING,
    RAW_TABLES,
    read,
    read_raw,
)
from leadtrail.sources.feeds import union_with_feed
from leadtrail.sources.files import Folder, child
from leadtrail.sources.ledger import get_high_watermark, split_into_loads
from leadtrail.sources.tables import replace_table, table_path

NUM_LOADS = 2
BACKFILL_DATE_RANGE = (date(2025, 3, 1), date(2025, 3, 31))


def append_new_events(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Append both event feeds to a date-partitioned copy of RAW and summarize new rows by day."""
    target = target or new_temp_path(spark)
    append.compact_events(spark, data, target)
    for load in split_into_loads(
        NUM_LOADS, *read(spark, data, MARKETING_FEED, PRODUCT_FEED)
    ):
        append.append_new_events(spark, data, target, load.until)
    return append.summarize_appends(spark, target)


def merge_dimensions(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Merge new campaigns, channels, products and dates, and return all dimension members."""
    target = target or new_temp_path(spark)
    dimensions.build_dimensions(spark, data, target)
    existing = checkpoint_dataframe(
        dimensions.read_dimension_members(spark, target)
    ).withColumn("is_new", F.lit(False))
    dimensions.merge_dimensions(
        spark, data, target, get_high_watermark(*read(spark, data, *FEEDS))
    )
    merged = dimensions.read_dimension_members(spark, target)
    return merged.join(existing, merged.columns, "left").fillna({"is_new": True})


def merge_marketing_daily(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Merge the marketing feed into the daily fact and return it with each row's status."""
    fact = marketing_daily.MarketingDaily(spark, target or new_temp_path(spark))
    fact.start_from(RAW_MARKETING.read(spark, data))
    for load in split_into_loads(NUM_LOADS, MARKETING_FEED.read(spark, data)):
        fact.catch_up(data, load.until)
    return fact.read()


def backfill_marketing_daily(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    days: tuple[date, date] = BACKFILL_DATE_RANGE,
) -> DataFrame:
    """Backfill the daily fact with late events for the ``days`` range and return daily totals."""
    target = target or new_temp_path(spark)
    marketing_daily.partition_marketing_daily(spark, data, target)
    marketing_daily.backfill_marketing_daily(spark, data, target, *days, feed_root=data)
    return (
        FACT_MARKETING_BY_DAY.read(spark, target)
        .groupBy("date_id")
        .agg(F.count("*").alias("fact_rows"), *sum_columns(ACTIVITY_MEASURES))
        .withColumn("rebuilt", F.col("date_id").between(*map(date_id_of, days)))
    )


def merge_funnel_customer(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Merge both event feeds and the customer changes into the funnel fact, and return it."""
    funnel = Funnel(spark, target or new_temp_path(spark))
    funnel.start_from(read_raw(spark, data))
    for load in split_into_loads(NUM_LOADS, *read(spark, data, *FEEDS)):
        funnel.catch_up(data, load.until)
    return funnel.read()


def restate_funnel_kpis(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Apply both event feeds to the cohort table in one load and return that load's change log."""
    funnel = FunnelWithCohorts(spark, target or new_temp_path(spark))
    funnel.start_from(read_raw(spark, data))
    funnel.catch_up(
        data, get_high_watermark(*read(spark, data, MARKETING_FEED, PRODUCT_FEED))
    )
    return (
        funnel.log.read().filter(F.col("load") == funnel.log.last_load()).drop("load")
    )


def upsert_dim_customer(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Apply the inserts, updates and deletes to the customer dimension, and return it."""
    dimension = dimensions.CustomerDimension(spark, target or new_temp_path(spark))
    dimension.start_from(RAW_CUSTOMERS.read(spark, data))
    for load in split_into_loads(NUM_LOADS, CUSTOMER_CHANGES.read(spark, data)):
        dimension.catch_up(data, load.until)
    return dimension.read()


def incremental_mart_refresh(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Apply all three feeds to a copy of RAW and all mart tables, and return a mart summary."""
    target = target or new_temp_path(spark)
    raw_root, state_root, mart_root = (
        child(target, subdir) for subdir in ("raw", "state", "mart")
    )
    append.compact_events(spark, data, raw_root)
    RAW_CUSTOMERS.write(RAW_CUSTOMERS.read(spark, data), raw_root)
    refresh.incremental_refresh(spark, data, raw_root, state_root, mart_root)
    return mart.describe_mart(spark, mart_root)


def erase_deleted_customers(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Erase deleted customers from a copy of RAW and the mart.

    Return each table's row counts before and after erasure, with its remaining totals.
    """
    target = target or new_temp_path(spark)
    roots = (child(target, "raw"), child(target, "mart"))
    counts_table = "rows_before_erasure"
    if not Folder(spark, table_path(target, counts_table)).exists():
        raw_row_counts = [table.row_count(spark, data) for table in RAW_TABLES]
        warehouse.write_warehouse(read_raw(spark, data), *roots, raw_row_counts)
        counts_before = warehouse.describe_warehouse(spark, *roots).select(
            "table_name", "row_count"
        )
        replace_table(
            counts_before.toDF("table_name", "rows_before"), target, counts_table
        )
    deleted_ids = erasure.get_deleted_customer_ids(CUSTOMER_CHANGES.read(spark, data))
    erasure.erase_customers(spark, deleted_ids, *roots)
    summary_after = warehouse.describe_warehouse(spark, *roots).select(
        "table_name",
        F.col("row_count").alias("rows_after"),
        F.col("customers").alias("customers_after"),
        F.col("leads").alias("leads_after"),
        F.col("money_total").alias("money_after"),
    )
    return spark.read.parquet(table_path(target, counts_table)).join(
        summary_after, "table_name"
    )


def dim_customer_history(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 customer history, with a validity period per version."""
    history = customers.customer_history(
        *read(spark, data, RAW_CUSTOMERS, CUSTOMER_CHANGES)
    )
    return replace_table(
        history, target or new_temp_path(spark), "dim_customer_history"
    )


def spend_by_segment_at_event(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate daily marketing volume and cost by customer segment as of event time."""
    events = union_with_feed(*read(spark, data, RAW_MARKETING, MARKETING_FEED))
    raw_customers, changes = read(spark, data, RAW_CUSTOMERS, CUSTOMER_CHANGES)
    return customers.spend_by_segment_at_event(raw_customers, changes, events)


def resolve_merged_customers(spark: SparkSession, data: str) -> DataFrame:
    """Resolve merged customer IDs to one identity per person, each with a single first lead."""
    return customers.resolve_merged_customers(
        *read(spark, data, CUSTOMER_CHANGES, RAW_MARKETING)
    )
