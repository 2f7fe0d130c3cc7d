"""Scoring, segmentation, forecasting and causal inference with the current backtest periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadtrail.jobs.scoring import APPROVAL_SCORER, LEAD_SCORER, ScoringPeriods
from leadtrail.models import budget, clusters, forecast, lift, propensity, trial
from leadtrail.session import new_temp_path
from leadtrail.sources.catalog import (
    RAW_CUSTOMERS,
    RAW_MARKETING,
    RAW_PRODUCTS,
    TRIAL_ASSIGNMENTS,
    TRIAL_PRODUCTS,
    read,
    read_raw,
)
from leadtrail.sources.tables import replace_table

SCORING_PERIODS = ScoringPeriods(
    train_before=date(2025, 1, 1),
    score_from=date(2025, 2, 1),
    judge_before=date(2025, 3, 1),
)
OFFER_DATE = date(2025, 3, 1)
FORECAST_START = date(2025, 3, 18)


def lead_conversion_scores(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    periods: ScoringPeriods = SCORING_PERIODS,
) -> DataFrame:
    """Return each new lead's 30-day account opening probability and actual outcome."""
    examples = propensity.build_lead_examples(*read_raw(spark, data))
    scored = LEAD_SCORER.refresh(examples, periods, target or new_temp_path(spark))
    return scored.select("customer_id", "first_lead_ts", "converted", "score")


def approval_scores(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    periods: ScoringPeriods = SCORING_PERIODS,
) -> DataFrame:
    """Return each new first application's 30-day approval probability and actual outcome."""
    examples = propensity.build_approval_examples(
        *read(spark, data, RAW_CUSTOMERS, RAW_PRODUCTS)
    )
    scored = APPROVAL_SCORER.refresh(examples, periods, target or new_temp_path(spark))
    return scored.select(
        "customer_id", "product_family", "applied_ts", "approved", "score"
    )


def next_product_scores(
    spark: SparkSession, data: str, as_of: date = OFFER_DATE
) -> DataFrame:
    """Predict each account holder's 30-day adoption probability for products they do not hold."""
    return propensity.next_product_scores(*read_raw(spark, data), as_of)


def customer_clusters(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Assign each customer to one of six behavioural clusters and write the cluster profiles."""
    segmentation = clusters.segment_customers(
        clusters.engagement_counts(*read_raw(spark, data))
    )
    replace_table(
        segmentation.clusters, target or new_temp_path(spark), "cluster_profiles"
    )
    return segmentation.members


def daily_lead_forecast(
    spark: SparkSession, data: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Return a two-week forecast of daily leads per channel, alongside actuals."""
    return forecast.daily_lead_forecast(RAW_MARKETING.read(spark, data), start_date)


def campaign_incremental_lift(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each campaign's incremental accounts relative to similar unexposed customers."""
    return lift.campaign_incremental_lift(*read_raw(spark, data))


def holdout_trial_results(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each campaign's incremental accounts relative to a randomized holdout group."""
    return trial.holdout_trial_results(
        *read(spark, data, TRIAL_ASSIGNMENTS, TRIAL_PRODUCTS)
    )


def budget_response_model(spark: SparkSession, data: str) -> DataFrame:
    """Model accounts as a function of spend per paid source and reallocate the existing budget."""
    return budget.budget_response_model(*read(spark, data, RAW_MARKETING, RAW_PRODUCTS))
