"""Plans for product adoption, cohort analysis and customer targeting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtrail.operators import cohorts, products, targeting
from leadtrail.operators.reports import NO_FILTER, View
from leadtrail.sources.catalog import RAW_CUSTOMERS, RAW_PRODUCTS, read_raw


def cohort_conversion_curve(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Compare conversion across weekly lead cohorts at the same cohort age."""
    return cohorts.cohort_conversion_curve(*read_raw(spark, data), view=view)


def stage_durations(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Summarize the number of days between funnel stages."""
    return cohorts.stage_durations(*read_raw(spark, data), view=view)


def time_to_account_survival(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Compute per-channel survival curves: the share of leads with no account after each day."""
    return cohorts.time_to_account_survival(*read_raw(spark, data), view=view)


def mix_adjusted_channel_rates(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Compute channel conversion rates standardized to the same customer mix."""
    return cohorts.mix_adjusted_channel_rates(*read_raw(spark, data), view=view)


def application_outcomes(spark: SparkSession, data: str) -> DataFrame:
    """Match each credit application, including reapplications, to its approval, if any."""
    return products.application_outcomes(RAW_PRODUCTS.read(spark, data))


def open_application_backlog(spark: SparkSession, data: str) -> DataFrame:
    """Compute the daily backlog of credit applications pending approval."""
    return products.open_application_backlog(RAW_PRODUCTS.read(spark, data))


def cross_sell_steps(spark: SparkSession, data: str) -> DataFrame:
    """Summarize transitions from each product to the next and the time between them."""
    return products.cross_sell_steps(RAW_PRODUCTS.read(spark, data))


def follow_up_leads(spark: SparkSession, data: str) -> DataFrame:
    """Return each campaign's 50 most engaged leads with no account after two weeks."""
    return targeting.follow_up_leads(*read_raw(spark, data))


def control_group_sample(spark: SparkSession, data: str) -> DataFrame:
    """Flag a deterministic, stratified 10% sample of customers as the campaign control group."""
    return targeting.control_group_sample(RAW_CUSTOMERS.read(spark, data))
