"""Plans for conversion attribution, customer journeys and campaign engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtrail.operators import attribution, engagement, journeys
from leadtrail.sources.catalog import RAW_MARKETING, RAW_PRODUCTS, read


def last_touch_attribution(spark: SparkSession, data: str) -> DataFrame:
    """Attribute each opened account to the last preceding click or lead."""
    return attribution.last_touch_attribution(*_read_events(spark, data))


def multi_touch_attribution(spark: SparkSession, data: str) -> DataFrame:
    """Attribute accounts to all prior touches with linear, position-based and time-decay models."""
    return attribution.multi_touch_attribution(*_read_events(spark, data))


def markov_attribution(spark: SparkSession, data: str) -> DataFrame:
    """Attribute conversions to campaigns by their Markov chain removal effect."""
    return journeys.markov_attribution(*_read_events(spark, data))


def shapley_attribution(spark: SparkSession, data: str) -> DataFrame:
    """Attribute the conversion rate to traffic sources by their Shapley values."""
    return attribution.shapley_attribution(*_read_events(spark, data))


def attribution_model_comparison(spark: SparkSession, data: str) -> DataFrame:
    """Compare each campaign's credit across six attribution models to show model sensitivity."""
    return attribution.compare_attribution_models(*_read_events(spark, data))


def conversion_paths(spark: SparkSession, data: str) -> DataFrame:
    """Report how often each sequence of traffic sources ends in an opened account."""
    return journeys.conversion_paths(*_read_events(spark, data))


def ordered_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Count customers in the ordered impression-to-card funnel by entry channel and device."""
    return journeys.ordered_funnel(*_read_events(spark, data))


def click_impression_match(spark: SparkSession, data: str) -> DataFrame:
    """Match each click to the impression that led to it, if any."""
    return engagement.click_impression_match(RAW_MARKETING.read(spark, data))


def frequency_response(spark: SparkSession, data: str) -> DataFrame:
    """Compute the lead rate by impression frequency."""
    return engagement.frequency_response(RAW_MARKETING.read(spark, data))


def campaign_audience_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Measure audience overlap between campaigns."""
    return engagement.campaign_audience_overlap(RAW_MARKETING.read(spark, data))


def marketing_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Sessionize each customer's marketing events."""
    return engagement.marketing_sessions(RAW_MARKETING.read(spark, data))


def _read_events(spark: SparkSession, data: str) -> list[DataFrame]:
    return read(spark, data, RAW_MARKETING, RAW_PRODUCTS)
