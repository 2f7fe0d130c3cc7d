"""Write all reports using a shared campaign, channel and date filter."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.functions.frames import union_by_name
from leadtrail.functions.measures import MONEY, total
from leadtrail.operators import cohorts, dimensions, facts, funnel, reports, spend
from leadtrail.operators.reports import NO_FILTER, View
from leadtrail.session import Scratch, run_concurrently
from leadtrail.sources.catalog import read_raw
from leadtrail.sources.tables import replace_table


def write_reports(
    spark: SparkSession, raw_root: str, target: str, view: View = NO_FILTER
) -> DataFrame:
    """Overwrite each report's table under ``target`` and return its row count and control total.

    The funnel and the daily fact are computed once and reused by all dependent reports.
    """
    raw = read_raw(spark, raw_root)
    with Scratch() as scratch:
        customers = scratch.store(funnel.with_funnel(*raw))
        kpis = scratch.store(funnel.funnel_kpis_daily(customers))
        marketing_daily = scratch.store(facts.fact_marketing_daily(raw.marketing))
        campaigns = dimensions.dim_campaign(raw.marketing)
        # Each entry is (report function, input DataFrames, control total column).
        report_specs = [
            (reports.kpi_overview, [kpis], "leads"),
            (reports.conversion_rates, [kpis], "numerator"),
            (reports.campaign_performance, [kpis, campaigns], "accounts_opened"),
            (reports.channel_performance, [kpis], "cards_opened"),
            (reports.funnel_by_segment, [customers], "customers"),
            (cohorts.mix_adjusted_channel_rates, raw, "leads"),
            (cohorts.cohort_conversion_curve, raw, "accounts_opened"),
            (cohorts.stage_durations, raw, "customers"),
            (cohorts.time_to_account_survival, raw, "at_risk"),
            (spend.credit_volume_by_campaign, raw, "loan_amount"),
            (spend.weekly_campaign_trend, [marketing_daily], "cost_to_date"),
            (spend.campaign_spend_anomalies, [marketing_daily], "baseline_cost"),
        ]
        return union_by_name(
            run_concurrently(
                spark, [partial(_store, *spec, view, target) for spec in report_specs]
            )
        )


def _store(
    report: Callable[..., DataFrame],
    inputs: Sequence[DataFrame],
    column: str,
    view: View,
    target: str,
) -> DataFrame:
    return replace_table(report(*inputs, view=view), target, report.__name__).agg(
        F.lit(report.__name__).alias("report"),
        F.count("*").alias("row_count"),
        total(column).cast(MONEY).alias("total"),
    )
