"""Dashboard reports. ``kpis`` is the cohort table, so these reports never scan raw events.

Rates are ratios of sums. They are not capped, and are null when the denominator is 0.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtrail.domain import (
    ACQUISITIONS,
    CUSTOMER_ATTRIBUTES,
    FUNNEL_COUNTS,
    LEAD_TO_ACCOUNT,
    LEAD_TO_ACCOUNT_GROSS,
    RATES,
    Rate,
)
from leadtrail.functions.dates import utc_date
from leadtrail.functions.frames import (
    aggregate_grouping_sets,
    constant_rows,
    union_by_name,
    explode_records,
)
from leadtrail.functions.keys import CHANNEL_PREFIX, date_id_of
from leadtrail.functions.measures import safe_divide, total, sum_columns
from leadtrail.functions.ranking import rank_report
from leadtrail.functions.skew import lookup_join
from leadtrail.operators.funnel import cohort_keys, stage_counts

_DASHBOARD_LEVELS = {
    "campaign": ["campaign_id"],
    "channel": ["channel_id"],
    "campaign_channel": ["campaign_id", "channel_id"],
}


@dataclass(frozen=True)
class View:
    """Dashboard filters accepted by every report. ``None`` disables a filter.

    Filters apply to each customer's first lead, so any filter excludes customers without a lead.
    Both date bounds are inclusive.
    """

    campaigns: Collection[str] | None = None
    channels: Collection[str] | None = None
    first_day: date | None = None
    last_day: date | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter a table keyed by date_id, campaign_id and channel_id."""
        if self.campaigns is not None:
            df = df.filter(F.col("campaign_id").isin(list(self.campaigns)))
        if self.channels is not None:
            channel_ids = [CHANNEL_PREFIX + channel for channel in self.channels]
            df = df.filter(F.col("channel_id").isin(channel_ids))
        if self.first_day is not None:
            df = df.filter(F.col("date_id") >= date_id_of(self.first_day))
        if self.last_day is not None:
            df = df.filter(F.col("date_id") <= date_id_of(self.last_day))
        return df

    def events(self, df: DataFrame, timestamp_col: str = "event_ts") -> DataFrame:
        """Filter a table on campaign_id, channel and ``timestamp_col``."""
        if self.campaigns is not None:
            df = df.filter(F.col("campaign_id").isin(list(self.campaigns)))
        if self.channels is not None:
            df = df.filter(F.col("channel").isin(list(self.channels)))
        return self.days(df, utc_date(timestamp_col))

    def days(self, df: DataFrame, date_col: Column) -> DataFrame:
        """Keep rows whose ``date_col`` is within the filter's date range."""
        if self.first_day is not None:
            df = df.filter(date_col >= self.first_day)
        if self.last_day is not None:
            df = df.filter(date_col <= self.last_day)
        return df

    def at_any_time(self) -> View:
        """Return a copy without date bounds, for metrics that need earlier history."""
        return View(self.campaigns, self.channels)


NO_FILTER = View()


def kpi_overview(kpis: DataFrame, view: View = NO_FILTER) -> DataFrame:
    """Return one row with the five headline totals, including customers without a lead."""
    return view.apply(kpis).agg(
        *sum_columns(["leads", *(stage.count for stage in ACQUISITIONS)])
    )


def rate_by(
    kpis: DataFrame, rate: Rate, group_cols: Sequence[str] = (), view: View = NO_FILTER
) -> DataFrame:
    """Compute a conversion rate with its numerator and denominator, overall or per cohort key."""
    totals = view.apply(kpis).groupBy(*group_cols).agg(*funnel_totals())
    return totals.select(
        *group_cols, rate.numerator, rate.denominator, *_rate_columns([rate])
    )


def conversion_rates(kpis: DataFrame, view: View = NO_FILTER) -> DataFrame:
    """Return one row per rate and cohort: ``all``, each lead month, and ``no_lead``."""
    month = F.coalesce(F.substring("date_id", 1, 6), F.lit("no_lead"))
    cohorts = view.apply(kpis).withColumn(
        "cohort", F.explode(F.array(F.lit("all"), month))
    )
    return (
        union_by_name([cohorts, constant_rows(kpis.sparkSession, "cohort", ["all"])])
        .groupBy("cohort")
        .agg(*funnel_totals())
        .select("cohort", unpivot_rates([*RATES, LEAD_TO_ACCOUNT_GROSS]))
        .withColumn("rate", safe_divide("numerator", "denominator"))
    )


def campaign_performance(
    kpis: DataFrame,
    campaigns: DataFrame,
    view: View = NO_FILTER,
    top: int | None = None,
) -> DataFrame:
    """Rank first-lead campaigns by most accounts, with counts and rates. ``top`` limits rows."""
    report = _counts_and_rates(_filter_attributed(view.apply(kpis)), "campaign_id")
    enriched = report.join(campaigns, "campaign_id", "left")
    ranked = rank_report(
        enriched.select("campaign_id", "source", *report.columns[1:]),
        F.desc("accounts_opened"),
        "campaign_id",
    )
    return ranked if top is None else ranked.limit(top)


def channel_performance(kpis: DataFrame, view: View = NO_FILTER) -> DataFrame:
    """Rank first-lead channels by highest lead-to-account rate, with counts and rates."""
    report = _counts_and_rates(_filter_attributed(view.apply(kpis)), "channel_id")
    channel = F.substr("channel_id", F.lit(len(CHANNEL_PREFIX) + 1)).alias("channel")
    return rank_report(
        report.select("channel_id", channel, *report.columns[1:]),
        F.desc(LEAD_TO_ACCOUNT.column),
        "channel_id",
    )


def dashboard(kpis: DataFrame, view: View = NO_FILTER) -> DataFrame:
    """Compute counts and rates by campaign, by channel and by both, plus a grand ``total``."""
    kpis = view.apply(kpis)
    subtotals = aggregate_grouping_sets(
        _filter_attributed(kpis), _DASHBOARD_LEVELS, funnel_totals()
    )
    grand_total = kpis.agg(F.lit("total").alias("level"), *funnel_totals())
    return union_by_name([subtotals, grand_total]).select(
        "level", "campaign_id", "channel_id", *FUNNEL_COUNTS, *_rate_columns(RATES)
    )


def funnel_by_segment(
    funnel: DataFrame,
    attributes: Sequence[str] = CUSTOMER_ATTRIBUTES,
    view: View = NO_FILTER,
) -> DataFrame:
    """Compute counts and rates per value of each customer attribute.

    ``funnel`` is the funnel fact with customer attributes, as returned by ``with_funnel``.
    """
    segment_counts = (
        view.apply(funnel.select("*", *cohort_keys()))
        .groupBy(*attributes, F.isnull("lead_date_id"))
        .agg(F.count("*").alias("customers"), *stage_counts())
    )
    attribute_values = explode_records(
        {"attribute": name, "attribute_value": F.col(name)} for name in attributes
    )
    return (
        segment_counts.select("*", attribute_values)
        .groupBy("attribute", "attribute_value")
        .agg(*sum_columns(["customers"]), *funnel_totals())
        .select(
            "attribute",
            "attribute_value",
            "customers",
            *FUNNEL_COUNTS,
            *_rate_columns(RATES),
        )
    )


def segments_of_mart(
    funnel: DataFrame, customers: DataFrame, view: View = NO_FILTER
) -> DataFrame:
    """Run :func:`funnel_by_segment` on the stored fact and dimension. Both may have duplicate ids."""
    return funnel_by_segment(lookup_join(customers, funnel.distinct()), view=view)


def funnel_totals() -> list[Column]:
    """Return the sums used in rates. No input row may mix customers with and without a lead."""
    attributed_accounts = F.when(F.col("leads") > 0, F.col("accounts_opened"))
    return [
        *sum_columns(FUNNEL_COUNTS),
        total(attributed_accounts).alias(LEAD_TO_ACCOUNT.numerator),
    ]


def unpivot_rates(rates: Iterable[Rate]) -> Column:
    """Unpivot a row of :func:`funnel_totals` into (metric, numerator, denominator) rows."""
    return explode_records(
        {
            "metric": rate.metric,
            "numerator": F.col(rate.numerator),
            "denominator": F.col(rate.denominator),
        }
        for rate in rates
    )


def _filter_attributed(kpis: DataFrame) -> DataFrame:
    return kpis.filter(F.isnotnull("date_id"))


def _counts_and_rates(kpis: DataFrame, group_col: str) -> DataFrame:
    totals = kpis.groupBy(group_col).agg(*funnel_totals())
    return totals.select(group_col, *FUNNEL_COUNTS, *_rate_columns(RATES))


def _rate_columns(rates: Iterable[Rate]) -> list[Column]:
    return [
        safe_divide(rate.numerator, rate.denominator).alias(rate.column)
        for rate in rates
    ]
