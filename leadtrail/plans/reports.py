"""Plans for dashboard KPIs and spend reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadtrail import domain
from leadtrail.jobs import warehouse
from leadtrail.jobs.mart import refresh_dashboard
from leadtrail.jobs.view_reports import write_reports
from leadtrail.operators import dimensions, facts, funnel, reports, spend
from leadtrail.operators.reports import NO_FILTER, View
from leadtrail.plans import mart
from leadtrail.session import sized_for, materialize_to_parquet, new_temp_path
from leadtrail.sources.catalog import RAW_MARKETING, read_raw
from leadtrail.sources.files import child

# Default filter for filter_kpis: the main campaigns on online channels around New Year.
NEW_YEAR_ONLINE_FILTER = View(
    campaigns=("CMP101", "CMP102", "CMP103", "CMP105"),
    channels=("web", "app"),
    first_day=date(2024, 12, 15),
    last_day=date(2025, 1, 31),
)

FEBRUARY_DATE_RANGE = (date(2025, 2, 1), date(2025, 2, 28))

# Pre-aggregate events by customer and day so that shared customer IDs do not skew the join.
ACTIVITY_BY_FIRST_CAMPAIGN = """
    WITH events AS (
        SELECT event_date, customer_id, true AS is_marketing, cost, NULL AS amount
        FROM raw.raw_marketing_events
        UNION ALL
        SELECT event_date, customer_id, false, NULL, amount FROM raw.raw_product_events
    ), activity AS (
        SELECT event_date, customer_id, count_if(is_marketing) AS marketing_events,
               count_if(NOT is_marketing) AS product_events, sum(cost) AS cost,
               sum(amount) AS amount
        FROM events
        WHERE event_date BETWEEN :first_day AND :last_day
        GROUP BY event_date, customer_id
    ), winners AS (
        SELECT DISTINCT customer_id, first_campaign_id
        FROM mart.fact_funnel_customer
        WHERE first_campaign_id IS NOT NULL
    ), daily AS (
        SELECT event_date, first_campaign_id, sum(marketing_events) AS marketing_events,
               sum(product_events) AS product_events, coalesce(sum(cost), 0) AS cost,
               coalesce(sum(amount), 0) AS amount
        FROM activity LEFT JOIN winners USING (customer_id)
        GROUP BY event_date, first_campaign_id
    )
    SELECT event_date, first_campaign_id, week, marketing_events, product_events, cost, amount
    FROM daily JOIN mart.dim_date ON date = event_date
"""

_RATE_GRAIN = ("campaign_id", "channel_id")


def kpi_overview(spark: SparkSession, data: str, view: View = NO_FILTER) -> DataFrame:
    """Return total leads, accounts, cards, approved loans and approved mortgages."""
    return reports.kpi_overview(_build_kpis(spark, data), view)


def conversion_rates(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Compute all conversion rates, overall and by lead month."""
    return reports.conversion_rates(_build_kpis(spark, data), view)


def lead_to_account_rate(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Compute the share of leads who opened an account by first-touch campaign and channel."""
    return reports.rate_by(
        _build_kpis(spark, data), domain.LEAD_TO_ACCOUNT, _RATE_GRAIN, view
    )


def account_to_card_rate(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Compute the ratio of card holders to account holders by first-touch campaign and channel."""
    return reports.rate_by(
        _build_kpis(spark, data), domain.ACCOUNT_TO_CARD, _RATE_GRAIN, view
    )


def loan_approval_rate(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Compute the approval rate of loan applicants by first-touch campaign and channel."""
    return reports.rate_by(
        _build_kpis(spark, data), domain.LOAN_APPROVAL, _RATE_GRAIN, view
    )


def mortgage_approval_rate(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Compute the approval rate of mortgage applicants by first-touch campaign and channel."""
    return reports.rate_by(
        _build_kpis(spark, data), domain.MORTGAGE_APPROVAL, _RATE_GRAIN, view
    )


def campaign_performance(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Rank campaigns by accounts opened."""
    campaigns = dimensions.dim_campaign(RAW_MARKETING.read(spark, data))
    return reports.campaign_performance(_build_kpis(spark, data), campaigns, view)


def channel_performance(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Rank channels by conversion rate."""
    return reports.channel_performance(_build_kpis(spark, data), view)


def funnel_by_segment(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Compute funnel counts and rates by segment, age band and residency."""
    return reports.funnel_by_segment(
        funnel.with_funnel(*read_raw(spark, data)), view=view
    )


def filter_kpis(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    view: View = NEW_YEAR_ONLINE_FILTER,
) -> DataFrame:
    """Write the cohort KPI table and return the rows matching the dashboard filter."""
    return view.apply(mart.funnel_kpis_daily(spark, data, target))


def dashboard_refresh(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Write and return all counts and rates, overall and per campaign and channel selection."""
    target = target or new_temp_path(spark)
    mart.funnel_kpis_daily(spark, data, target)
    return refresh_dashboard(spark, target)


def campaign_cost_efficiency(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Compute cost per click, lead and account by campaign and channel."""
    return spend.campaign_cost_efficiency(
        _daily(spark, data), _build_kpis(spark, data), view
    )


def weekly_campaign_trend(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Compute weekly campaign metrics, including lead growth and cumulative spend."""
    return spend.weekly_campaign_trend(_daily(spark, data), view)


def campaign_spend_anomalies(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Return daily spend per campaign, flagging spikes relative to the rolling median."""
    return spend.campaign_spend_anomalies(_daily(spark, data), view=view)


def credit_volume_by_campaign(
    spark: SparkSession, data: str, view: View = NO_FILTER
) -> DataFrame:
    """Compare the approved credit volume attributed to each campaign with its cost."""
    return spend.credit_volume_by_campaign(*read_raw(spark, data), view)


def dashboard_view_reports(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    view: View = NEW_YEAR_ONLINE_FILTER,
) -> DataFrame:
    """Write twelve reports with one dashboard filter and return a row count and total for each."""
    return write_reports(spark, data, target or new_temp_path(spark), view)


def catalog_sql_report(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    days: tuple[date, date] = FEBRUARY_DATE_RANGE,
) -> DataFrame:
    """Publish RAW and the mart, then query daily activity by first-touch campaign with SQL."""
    target = target or new_temp_path(spark)
    raw_root = child(target, "raw")
    mart_root = child(target, "mart")
    raw = read_raw(spark, data)
    warehouse.write_warehouse(raw, raw_root, mart_root)
    query_params = dict(zip(("first_day", "last_day"), days))
    # Task sizing only applies to actions run inside this block, so materialize the result here.
    with sized_for(spark, *raw):
        result = warehouse.run_sql(
            spark, ACTIVITY_BY_FIRST_CAMPAIGN, mart_root, raw_root, query_params
        )
        return materialize_to_parquet(result)


def _build_kpis(spark: SparkSession, data: str) -> DataFrame:
    return funnel.funnel_kpis_daily(funnel.fact_funnel_customer(*read_raw(spark, data)))


def _daily(spark: SparkSession, data: str) -> DataFrame:
    return facts.fact_marketing_daily(RAW_MARKETING.read(spark, data))
