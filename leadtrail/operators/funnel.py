"""The customer funnel: first-touch attribution and the stages each customer reached.

Customers are attributed to the campaign and channel of their first lead. Stages are computed
independently of each other and of the lead: out-of-order stages are preserved here and reported
by the quality checks. Events are aggregated to one row per customer before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtrail.domain import (
    ACCOUNT_OPENED,
    COHORT_KEYS,
    FUNNEL_COUNTS,
    STAGES,
    Stage,
    is_event_type,
)
from leadtrail.functions.dates import utc_date
from leadtrail.functions.frames import any_of
from leadtrail.functions.keys import channel_id, date_id
from leadtrail.functions.skew import HotKeys
from leadtrail.sources.catalog import FACT_FUNNEL_CUSTOMER


def lead_struct(*extra_cols: str) -> Column:
    """Build a lead struct that sorts by timestamp, breaking ties by campaign, then channel."""
    return F.struct(
        F.col("event_ts").alias("first_lead_ts"), "campaign_id", "channel", *extra_cols
    )


def get_first_leads(marketing: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each customer's first lead: first_lead_ts, campaign, channel and ``extra_cols``."""
    return (
        marketing.filter(is_event_type("lead"))
        .groupBy("customer_id")
        .agg(F.min(lead_struct(*extra_cols)).alias("lead"))
        .select("customer_id", "lead.*")
    )


def get_first_lead_times(marketing: DataFrame, *also_by: str) -> DataFrame:
    """Return ``first_lead_ts`` per customer with a lead. Cheaper than :func:`get_first_leads`."""
    leads = marketing.filter(is_event_type("lead"))
    return leads.groupBy("customer_id", *also_by).agg(
        F.min("event_ts").alias("first_lead_ts")
    )


def first_touch_attribution(marketing: DataFrame) -> DataFrame:
    """Return each customer's first lead with its mart keys, ignoring impressions and clicks."""
    return get_first_leads(marketing).select(
        "customer_id", "first_lead_ts", *lead_keys()
    )


def get_stage_times(products: DataFrame, stages: Sequence[Stage] = STAGES) -> DataFrame:
    """Return the earliest timestamp of each stage per customer who reached any of ``stages``."""
    return _earliest(
        products.filter(any_of(stage.matches() for stage in stages)), stages
    )


def conversions(products: DataFrame) -> DataFrame:
    """Return customer_id and account_opened_ts for customers who opened an account."""
    return get_stage_times(products, [ACCOUNT_OPENED])


def product_milestones(products: DataFrame) -> DataFrame:
    """Return the date keys of all six stages for each customer with a product event."""
    return _earliest(products, STAGES).select("customer_id", *stage_keys())


def with_funnel(
    customers: DataFrame, marketing: DataFrame, products: DataFrame
) -> DataFrame:
    """Add attribution and stage date columns to every row of ``customers``."""
    leads = first_touch_attribution(marketing)
    stages = product_milestones(products)
    if hot_keys := HotKeys.of(customers):
        # Each salted join needs its own shuffle, so combine the two lookups first.
        return hot_keys.join(
            customers, leads.join(stages, "customer_id", "full"), "left"
        )
    return customers.join(leads, "customer_id", "left").join(
        stages, "customer_id", "left"
    )


def fact_funnel_customer(
    customers: DataFrame, marketing: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one funnel fact row per row of ``customers``, dropping events for unknown ids."""
    return with_funnel(customers, marketing, products).select(
        *FACT_FUNNEL_CUSTOMER.columns
    )


def funnel_kpis_daily(funnel: DataFrame) -> DataFrame:
    """Count customers at each stage per lead cohort (first lead date, campaign and channel).

    Stages are counted on the lead date, not the stage date. Customers without a lead are grouped
    into one row with all three keys null.
    """
    return funnel.groupBy(*cohort_keys()).agg(*stage_counts())


def lead_keys() -> list[Column]:
    """Derive the funnel fact's attribution columns from the output of :func:`get_first_leads`."""
    return [
        date_id(utc_date("first_lead_ts")).alias("lead_date_id"),
        F.col("campaign_id").alias("first_campaign_id"),
        channel_id().alias("first_channel_id"),
    ]


def stage_keys() -> list[Column]:
    """Derive the funnel fact's stage date keys from the output of :func:`get_stage_times`."""
    return [date_id(utc_date(stage.ts)).alias(stage.date_id) for stage in STAGES]


def cohort_keys() -> list[Column]:
    """Alias the funnel fact's attribution columns as the cohort table's keys."""
    return [F.col(column).alias(key) for key, column in COHORT_KEYS.items()]


def stage_counts() -> list[Column]:
    """Return aggregate expressions for the seven funnel counts over funnel fact rows."""
    return [F.count(column).alias(metric) for metric, column in FUNNEL_COUNTS.items()]


def _earliest(products: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    return products.groupBy("customer_id").agg(
        *[
            F.min(F.when(stage.matches(), F.col("event_ts"))).alias(stage.ts)
            for stage in stages
        ]
    )
