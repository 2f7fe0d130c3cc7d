"""Plans that build the star schema. Each single-table plan overwrites and returns its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtrail.jobs import mart
from leadtrail.operators import dimensions, facts, funnel
from leadtrail.session import new_temp_path
from leadtrail.sources import catalog
from leadtrail.sources.catalog import (
    RAW_CUSTOMERS,
    RAW_MARKETING,
    RAW_PRODUCTS,
    read_raw,
)


def build_mart(spark: SparkSession, data: str, target: str | None = None) -> DataFrame:
    """Rebuild all eight mart tables and return row, lead and opened account counts per table."""
    target = target or new_temp_path(spark)
    mart.build_mart(spark, data, target)
    return mart.describe_mart(spark, target)


def dim_customer(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Build the customer dimension from all RAW customer rows."""
    df = dimensions.dim_customer(RAW_CUSTOMERS.read(spark, data))
    return catalog.DIM_CUSTOMER.replace(df, target or new_temp_path(spark))


def dim_campaign(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Build the campaign dimension from the distinct campaigns and their traffic sources."""
    df = dimensions.dim_campaign(RAW_MARKETING.read(spark, data))
    return catalog.DIM_CAMPAIGN.replace(df, target or new_temp_path(spark))


def dim_channel(spark: SparkSession, data: str, target: str | None = None) -> DataFrame:
    """Build the channel dimension from the distinct channels in the marketing events."""
    df = dimensions.dim_channel(RAW_MARKETING.read(spark, data))
    return catalog.DIM_CHANNEL.replace(df, target or new_temp_path(spark))


def dim_product(spark: SparkSession, data: str, target: str | None = None) -> DataFrame:
    """Build the product dimension from the distinct product families in the product events."""
    df = dimensions.dim_product(RAW_PRODUCTS.read(spark, data))
    return catalog.DIM_PRODUCT.replace(df, target or new_temp_path(spark))


def dim_date(spark: SparkSession, data: str, target: str | None = None) -> DataFrame:
    """Build the date dimension from the distinct dates in RAW, with weeks starting on Sunday."""
    df = dimensions.dim_date(*read_raw(spark, data))
    return catalog.DIM_DATE.replace(df, target or new_temp_path(spark))


def fact_marketing_daily(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Aggregate impressions, clicks, leads and cost by day, campaign and channel."""
    df = facts.fact_marketing_daily(RAW_MARKETING.read(spark, data))
    return catalog.FACT_MARKETING_DAILY.replace(df, target or new_temp_path(spark))


def fact_product_daily(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Aggregate openings, applications, approvals and credit volume by day and product."""
    df = facts.fact_product_daily(RAW_PRODUCTS.read(spark, data))
    return catalog.FACT_PRODUCT_DAILY.replace(df, target or new_temp_path(spark))


def fact_funnel_customer(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Build the customer funnel fact with first-touch attribution and each stage's first date."""
    df = funnel.fact_funnel_customer(*read_raw(spark, data))
    return catalog.FACT_FUNNEL_CUSTOMER.replace(df, target or new_temp_path(spark))


def funnel_kpis_daily(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Count customers at each funnel stage by first-lead date, campaign and channel."""
    df = funnel.funnel_kpis_daily(funnel.fact_funnel_customer(*read_raw(spark, data)))
    return catalog.FUNNEL_KPIS_DAILY.replace(df, target or new_temp_path(spark))


def first_lead(spark: SparkSession, data: str) -> DataFrame:
    """Return the timestamp of each customer's first lead."""
    return funnel.get_first_lead_times(RAW_MARKETING.read(spark, data))


def first_touch(spark: SparkSession, data: str) -> DataFrame:
    """Return each customer's first lead with its attributed campaign and channel."""
    return funnel.first_touch_attribution(RAW_MARKETING.read(spark, data))


def product_milestones(spark: SparkSession, data: str) -> DataFrame:
    """Return the first date on which each customer reached each product stage."""
    return funnel.product_milestones(RAW_PRODUCTS.read(spark, data))
