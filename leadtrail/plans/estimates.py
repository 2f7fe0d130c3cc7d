"""Plans for sketch-based approximate aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtrail.operators import sketches
from leadtrail.session import new_temp_path
from leadtrail.sources.catalog import (
    RAW_CUSTOMERS,
    RAW_MARKETING,
    RAW_PRODUCTS,
    RAW_TABLES,
    read,
)
from leadtrail.sources.tables import replace_table


def approx_campaign_reach(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Write an audience sketch per campaign and day, then estimate reach from the sketches."""
    daily_sketches = sketches.build_reach_sketches(RAW_MARKETING.read(spark, data))
    stored_sketches = replace_table(
        daily_sketches, target or new_temp_path(spark), "campaign_reach_daily"
    )
    return sketches.campaign_reach(stored_sketches)


def approx_rolling_reach(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct active customers per channel over rolling 7- and 28-day windows."""
    return sketches.rolling_reach(RAW_MARKETING.read(spark, data))


def approx_amount_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate quantiles of requested and approved credit amounts per product and segment."""
    return sketches.amount_quantiles(*read(spark, data, RAW_CUSTOMERS, RAW_PRODUCTS))


def approx_heavy_customers(spark: SparkSession, data: str) -> DataFrame:
    """Find heavy hitters: IDs with at least 0.1% of events, such as shared terminals or bots."""
    return sketches.find_heavy_hitters(RAW_MARKETING.read(spark, data))


def raw_column_profile(spark: SparkSession, data: str) -> DataFrame:
    """Profile each RAW column for nulls, blanks, length and distinct values."""
    return sketches.profile_columns(
        {table.name: table.read(spark, data) for table in RAW_TABLES}
    )
