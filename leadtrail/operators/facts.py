"""Daily fact tables, aggregated by event date. Events from unknown customers are included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtrail.domain import is_event_type
from leadtrail.functions.dates import utc_date
from leadtrail.functions.keys import channel_id, date_id, product_id
from leadtrail.functions.measures import ACTIVITY_MEASURES, activity_aggregates, total

MARKETING_GRAIN = ("date_id", "campaign_id", "channel_id")


def daily_activity(marketing: DataFrame, *keys: str) -> DataFrame:
    """Aggregate impressions, clicks, leads and cost by ``event_date`` and ``keys``."""
    return marketing.groupBy(utc_date("event_ts").alias("event_date"), *keys).agg(
        *activity_aggregates()
    )


def fact_marketing_daily(marketing: DataFrame) -> DataFrame:
    """Aggregate activity by day, campaign and channel. Supports batch and streaming input.

    Events of an unknown type are excluded from the counts but still produce a row and add to cost.
    """
    return with_marketing_keys(daily_activity(marketing, "campaign_id", "channel"))


def with_marketing_keys(daily: DataFrame) -> DataFrame:
    """Derive dimension keys for :func:`daily_activity` rows, once per group rather than per event."""
    return daily.select(
        date_id("event_date").alias("date_id"),
        "campaign_id",
        channel_id().alias("channel_id"),
        *ACTIVITY_MEASURES,
    )


def fact_product_daily(products: DataFrame) -> DataFrame:
    """Aggregate lifecycle events, distinct customers and credit volume by day and product family."""

    def sum_amount(event_type: str) -> Column:
        return total(F.when(is_event_type(event_type), F.col("amount"))).alias(
            f"{event_type}_amount"
        )

    event_types = ("opened", "activated", "applied", "approved")
    daily = products.groupBy(
        utc_date("event_ts").alias("event_date"), "product_family"
    ).agg(
        *[
            F.count_if(is_event_type(event_type)).alias(event_type)
            for event_type in event_types
        ],
        F.count_distinct("customer_id").alias("customers"),
        sum_amount("applied"),
        sum_amount("approved"),
    )
    keys = date_id("event_date").alias("date_id"), product_id().alias("product_id")
    return daily.select(*keys, "*").drop("event_date", "product_family")
