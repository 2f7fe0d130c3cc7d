"""Campaign spend and performance reports. ``daily`` is the daily marketing fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from leadtrail.domain import CREDIT_FAMILIES, LEAD_TO_ACCOUNT, is_event_type
from leadtrail.functions.dates import week_start
from leadtrail.functions.frames import union_by_name
from leadtrail.functions.keys import date_from_key
from leadtrail.functions.measures import (
    ACTIVITY_MEASURES,
    MONEY,
    safe_divide,
    total,
    sum_columns,
)
from leadtrail.functions.ranking import rank_report
from leadtrail.operators.customers import filter_known_customers
from leadtrail.operators.funnel import get_first_leads
from leadtrail.operators.reports import NO_FILTER, View


def campaign_ranking(
    daily: DataFrame, kpis: DataFrame, view: View = NO_FILTER
) -> DataFrame:
    """Rank campaigns by accounts opened, descending, with their lead, account and cost totals."""
    report = (
        union_by_name(
            [view.apply(daily).drop("leads"), view.apply(kpis).dropna(subset="date_id")]
        )
        .groupBy("campaign_id")
        .agg(
            *sum_columns(["leads", "accounts_opened"]),
            safe_divide(F.sum("accounts_opened"), F.sum("leads")).alias(
                LEAD_TO_ACCOUNT.column
            ),
            *sum_columns(["cost"]),
        )
    )
    return rank_report(report, F.desc("accounts_opened"), "campaign_id")


def campaign_cost_efficiency(
    daily: DataFrame, kpis: DataFrame, view: View = NO_FILTER
) -> DataFrame:
    """Compute cost per click, lead event and attributed account by campaign and channel."""
    spend = view.apply(daily).withColumnRenamed("leads", "lead_events")
    return (
        union_by_name([spend, view.apply(kpis).dropna(subset="date_id")])
        .groupBy("campaign_id", "channel_id")
        .agg(
            *sum_columns(
                ["impressions", "clicks", "lead_events", "cost", "accounts_opened"]
            )
        )
        .withColumns(
            {
                "click_rate": safe_divide("clicks", "impressions"),
                "cost_per_click": safe_divide("cost", "clicks"),
                "cost_per_lead": safe_divide("cost", "lead_events"),
                "cost_per_account": safe_divide("cost", "accounts_opened"),
            }
        )
    )


def weekly_campaign_trend(daily: DataFrame, view: View = NO_FILTER) -> DataFrame:
    """Compute weekly lead growth, rolling four-week leads and cumulative spend per campaign.

    Windows use calendar weeks starting on Sunday. A week without events has no row and counts
    as zero leads. The date range in ``view`` filters on week start after the windows are
    computed, so the metrics still use the full history.
    """
    week = week_start(date_from_key("date_id")).alias("week_start")
    weekly = (
        view.at_any_time()
        .apply(daily)
        .groupBy("campaign_id", week)
        .agg(*sum_columns(ACTIVITY_MEASURES))
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy(
        F.unix_date("week_start")
    )
    previous_leads = F.coalesce(
        F.sum("leads").over(campaign_window.rangeBetween(-7, -7)), F.lit(0)
    )
    trend = weekly.withColumns(
        {
            "previous_leads": previous_leads,
            "lead_growth": safe_divide(F.col("leads") - previous_leads, previous_leads),
            "leads_4_weeks": F.sum("leads").over(campaign_window.rangeBetween(-21, 0)),
            "cost_to_date": F.sum("cost").over(campaign_window),
        }
    )
    return view.days(trend, F.col("week_start"))


def campaign_spend_anomalies(
    daily: DataFrame,
    look_back_days: int = 28,
    min_days: int = 7,
    factor: int = 3,
    view: View = NO_FILTER,
) -> DataFrame:
    """Flag days on which a campaign's spend exceeds ``factor`` times its rolling median.

    The median covers days with events in the preceding ``look_back_days``, including those
    outside the date range in ``view``. For an even count, the lower middle value is used.
    Unlike a mean, the median is not inflated by an earlier spike.
    """
    look_back_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-look_back_days, -1)
    )
    num_days = F.size("recent_costs")
    median = F.get("recent_costs", F.floor((num_days - 1) / 2).cast("int"))
    baseline = F.col("baseline_cost")
    exceeds_threshold = (baseline > 0) & (
        F.col("cost") > _multiply_money(baseline, factor)
    )
    flagged = (
        view.at_any_time()
        .apply(daily)
        .groupBy("campaign_id", date_from_key("date_id").alias("event_date"))
        .agg(*sum_columns(["cost"]))
        .withColumn(
            "recent_costs", F.sort_array(F.collect_list("cost").over(look_back_window))
        )
        .withColumn("baseline_days", num_days.cast("long"))
        .withColumn("baseline_cost", F.when(num_days >= min_days, median))
        .withColumn("is_anomaly", F.coalesce(exceeds_threshold, F.lit(False)))
        .drop("recent_costs")
    )
    return view.days(flagged, F.col("event_date"))


def credit_volume_by_campaign(
    customers: DataFrame,
    marketing: DataFrame,
    products: DataFrame,
    view: View = NO_FILTER,
) -> DataFrame:
    """Compare approved loan and mortgage volume with cost for each first-touch campaign.

    ``view`` filters borrowers by their first lead. Campaigns and cost come from the marketing
    events that match the filter.
    """
    family = F.col("product_family")
    amount = F.col("amount")
    amounts = {
        f"{name}_amount": F.when(family == name, amount) for name in CREDIT_FAMILIES
    }
    borrowers = (
        products.filter(is_event_type("approved") & family.isin(*CREDIT_FAMILIES))
        .groupBy("customer_id")
        .agg(
            F.lit(1).alias("borrowers"),
            *[total(expr).alias(name) for name, expr in amounts.items()],
        )
    )
    leads = view.events(get_first_leads(marketing), "first_lead_ts")
    attributed = filter_known_customers(borrowers, customers).join(leads, "customer_id")
    volume = sum(F.col(name).cast("double") for name in amounts)
    return (
        union_by_name(
            [
                view.events(marketing)
                .groupBy("campaign_id")
                .agg(*sum_columns(["cost"])),
                attributed,
            ]
        )
        .groupBy("campaign_id")
        .agg(*sum_columns(["cost", "borrowers", *amounts]))
        .withColumn(
            "amount_per_cost", F.when(F.col("cost") > 0, safe_divide(volume, "cost"))
        )
    )


def _multiply_money(amount: Column, factor: int) -> Column:
    """Multiply by ``factor``, first reducing precision where possible so Spark keeps scale 9."""
    narrow_type = DecimalType(MONEY.precision - len(str(factor)) - 1, MONEY.scale)
    return F.coalesce(
        amount.try_cast(narrow_type) * factor, (amount * factor).try_cast(MONEY)
    )
