"""Conversion analyses that control for cohort age, observation time and customer mix.

Unlike the funnel fact, these count each known customer once, even if the id is duplicated. The
``view`` filter selects customers by their first lead. It does not filter their product events or
affect the last observed date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtrail import domain
from leadtrail.domain import ACCOUNT_OPENED, ACQUISITIONS, CUSTOMER_ATTRIBUTES
from leadtrail.functions.dates import (
    days_between,
    last_event_date,
    utc_date,
    week_start,
)
from leadtrail.functions.frames import constant_rows, union_by_name, explode_records
from leadtrail.functions.keys import channel_id
from leadtrail.functions.measures import safe_divide, sum_columns
from leadtrail.functions.ranking import summarize_histogram
from leadtrail.operators.customers import distinct_customers, filter_known_customers
from leadtrail.operators.funnel import conversions, get_first_leads, get_stage_times
from leadtrail.operators.reports import NO_FILTER, View
from leadtrail.session import checkpoint_dataframe

HORIZON_DAYS = (7, 14, 30, 60, 90, 150)

# Maps each funnel step to its start and end timestamp columns.
TIMED_STEPS = {
    "lead_to_account": ("first_lead_ts", ACCOUNT_OPENED.ts),
    "account_to_card": (ACCOUNT_OPENED.ts, domain.CARD_OPENED.ts),
    "account_to_loan": (ACCOUNT_OPENED.ts, domain.LOAN_APPLIED.ts),
    "account_to_mortgage": (ACCOUNT_OPENED.ts, domain.MORTGAGE_APPLIED.ts),
    "loan_decision": (domain.LOAN_APPLIED.ts, domain.LOAN_APPROVED.ts),
    "mortgage_decision": (domain.MORTGAGE_APPLIED.ts, domain.MORTGAGE_APPROVED.ts),
}


def cohort_conversion_curve(
    customers: DataFrame,
    marketing: DataFrame,
    products: DataFrame,
    horizons: Sequence[int] = HORIZON_DAYS,
    view: View = NO_FILTER,
) -> DataFrame:
    """Count products acquired within each horizon of the first lead, per weekly lead cohort.

    A row is ``complete`` once the whole cohort has been observed for the full horizon.
    """
    leads = filter_known_customers(_first_leads_in_view(view, marketing), customers)
    days_to_stage = leads.join(
        get_stage_times(products, ACQUISITIONS), "customer_id", "left"
    ).select(
        week_start(utc_date("first_lead_ts")).alias("week_start"),
        *[
            days_between("first_lead_ts", stage.ts).alias(stage.name)
            for stage in ACQUISITIONS
        ],
    )

    def build_horizon_record(days: int) -> dict[str, Column]:
        stage_counts = {
            s.count: F.count_if(F.col(s.name).between(0, days)) for s in ACQUISITIONS
        }
        return {
            "horizon_days": F.lit(days).cast("long"),
            "leads": F.count("*"),
            **stage_counts,
        }

    observed_days = F.datediff(
        last_event_date(marketing, products), F.date_add("week_start", 6)
    )
    return (
        days_to_stage.groupBy("week_start")
        .agg(explode_records(map(build_horizon_record, horizons)))
        .withColumn("complete", F.col("horizon_days") <= observed_days)
    )


def stage_durations(
    customers: DataFrame,
    marketing: DataFrame,
    products: DataFrame,
    view: View = NO_FILTER,
) -> DataFrame:
    """Compute the mean, median and p90 duration in calendar days for each of ``TIMED_STEPS``.

    Negative durations are counted separately as ``reversed`` and excluded from these statistics.
    """
    stage_times = filter_known_customers(get_stage_times(products), customers).join(
        _first_leads_in_view(view, marketing),
        "customer_id",
        "left" if view == NO_FILTER else "inner",
    )
    durations = stage_times.select(
        explode_records(
            {"step": step, "days": days_between(*bounds)}
            for step, bounds in TIMED_STEPS.items()
        )
    )
    days = F.col("days")
    histogram = (
        union_by_name(
            [
                durations.dropna(),
                constant_rows(stage_times.sparkSession, "step", TIMED_STEPS),
            ]
        )
        .groupBy("step", "days")
        .agg(
            F.count_if(days >= 0).alias("customers"),
            F.count_if(days < 0).alias("reversed"),
        )
    )
    mean = safe_divide(F.sum(days * F.col("customers")), F.sum("customers"))
    return summarize_histogram(
        histogram.withColumn("days", days.cast("long")),
        ["step"],
        value="days",
        weight="customers",
        percentiles={"median_days": 50, "p90_days": 90},
        others=[*sum_columns(["customers", "reversed"]), mean.alias("mean_days")],
    )


def time_to_account_survival(
    customers: DataFrame,
    marketing: DataFrame,
    products: DataFrame,
    view: View = NO_FILTER,
) -> DataFrame:
    """Compute each channel's Kaplan-Meier survival curve for days from lead to account opening.

    Leads without an account are right-censored at the last observed date. Customers whose
    account is dated before their lead are excluded.
    """
    opened_ts = F.col(ACCOUNT_OPENED.ts)
    end_date = F.coalesce(utc_date(opened_ts), last_event_date(marketing, products))
    outcome_counts = (
        filter_known_customers(_first_leads_in_view(view, marketing), customers)
        .join(conversions(products), "customer_id", "left")
        .withColumn(
            "days", F.datediff(end_date, utc_date("first_lead_ts")).cast("long")
        )
        .filter(opened_ts.isNull() | (days_between("first_lead_ts", opened_ts) >= 0))
        .groupBy(channel_id().alias("channel_id"), "days")
        .agg(
            F.count(opened_ts).alias("opened"),
            F.count_if(opened_ts.isNull()).alias("censored"),
        )
    )
    channel_window = Window.partitionBy("channel_id")
    at_risk = F.sum(F.col("opened") + F.col("censored")).over(
        channel_window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - safe_divide("opened", "at_risk")).over(
        channel_window.orderBy("days")
    )
    curve = outcome_counts.select(
        "channel_id", "days", at_risk.alias("at_risk"), "opened", "censored"
    )
    return curve.withColumn("survival", survival)


def mix_adjusted_channel_rates(
    customers: DataFrame,
    marketing: DataFrame,
    products: DataFrame,
    traits: Sequence[str] = CUSTOMER_ATTRIBUTES,
    sweeps: int = 20,
    view: View = NO_FILTER,
) -> DataFrame:
    """Compute each channel's lead-to-account rate after raking to the overall customer mix.

    Runs ``sweeps`` rounds of iterative proportional fitting. Each round rescales the weights for
    each column in ``traits`` in turn, so every channel's weighted marginals match the overall
    counts. Leads with the same channel and attributes always share a weight, so fitting runs on
    one row per such cell. ``effective_leads`` is Kish's effective sample size, which decreases as
    the weights become more uneven.
    """
    cells = (
        _first_leads_in_view(view, marketing)
        .join(distinct_customers(customers), "customer_id")
        .join(conversions(products), "customer_id", "left")
        .groupBy("channel", *traits)
        .agg(F.count("*").alias("leads"), F.count(ACCOUNT_OPENED.ts).alias("accounts"))
    )
    targets = {
        f"{name}_target": F.sum("leads").over(Window.partitionBy(name))
        for name in traits
    }
    initial_cells = cells.withColumns({**targets, "weight": F.lit(1.0)})
    weighted_cells = checkpoint_dataframe(initial_cells).repartition("channel")

    weight = F.col("weight")
    total_weight = F.sum(weight * F.col("leads"))
    weight_updates = [
        weight
        * F.col(f"{name}_target")
        / total_weight.over(Window.partitionBy("channel", name))
        for name in traits
    ]
    for updated_weight in weight_updates * sweeps:
        weighted_cells = weighted_cells.withColumn("weight", updated_weight)

    return weighted_cells.groupBy(channel_id().alias("channel_id")).agg(
        *sum_columns(["leads"]),
        safe_divide(F.sum("accounts"), F.sum("leads")).alias("plain_rate"),
        safe_divide(F.sum(weight * F.col("accounts")), total_weight).alias(
            "adjusted_rate"
        ),
        safe_divide(
            total_weight * total_weight, F.sum(weight * weight * F.col("leads"))
        ).alias("effective_leads"),
    )


def _first_leads_in_view(view: View, marketing: DataFrame) -> DataFrame:
    return view.events(get_first_leads(marketing), "first_lead_ts")
