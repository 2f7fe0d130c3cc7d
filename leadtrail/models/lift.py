"""Incremental account openings per campaign, estimated by risk-set matching.

Attribution credits all accounts, even those that would have been opened anyway. Here each
customer is matched, on the day of first exposure to a campaign, with controls who have the same
attributes and sign-up week, have no account either, and have not yet been exposed. Matching only
on what was known that day keeps early converters from biasing either group. The estimate is still
observational: targeting on any other variable is a confounder and shows up as lift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.domain import ACCOUNT_OPENED, CUSTOMER_ATTRIBUTES, is_event_type
from leadtrail.functions.dates import last_event_date, utc_date, week_start
from leadtrail.functions.frames import union_by_name, explode_records
from leadtrail.functions.measures import safe_divide, total, sum_columns
from leadtrail.operators.customers import distinct_customers
from leadtrail.operators.funnel import conversions
from leadtrail.session import checkpoint_dataframe

_COUNT_COLUMNS = ("waiting", "converting", "reached", "accounts")


def campaign_incremental_lift(
    customers: DataFrame,
    marketing: DataFrame,
    products: DataFrame,
    horizon_days: int = 30,
    covariates: Sequence[str] = CUSTOMER_ATTRIBUTES,
) -> DataFrame:
    """Estimate lift for each campaign that served an impression to a known customer without an account.

    ``reached`` counts those customers. ``matched`` counts the ones with at least one control and a
    fully observed horizon; only they contribute to the other columns. ``accounts`` is how many of
    them converted within ``horizon_days`` after the exposure date, ``expected_accounts`` how many
    would have at their control groups' rates, and ``incremental_accounts`` the difference, with an
    approximate ``standard_error``. ``lift`` is that difference divided by ``expected_accounts``.
    """
    population = checkpoint_dataframe(
        distinct_customers(customers)
        .join(conversions(products), "customer_id", "left")
        .select(
            "customer_id",
            F.struct(*covariates, week_start("created_date").alias("week")).alias(
                "stratum"
            ),
            "created_date",
            utc_date(ACCOUNT_OPENED.ts).alias("opened_on"),
        )
    )
    exposures = (
        marketing.filter(is_event_type("impression"))
        .groupBy("customer_id", "campaign_id")
        .agg(utc_date(F.min("event_ts")).alias("reached_on"))
    )
    deltas = _compute_daily_deltas(
        union_by_name([population, population.join(exposures, "customer_id")]),
        horizon_days,
    )

    stratum_window = Window.partitionBy("stratum").orderBy("day")
    campaign_window = Window.partitionBy("stratum", "campaign_id").orderBy("day")

    # Subtract exposed customers from the stratum's running total to avoid a pairwise join.
    def count_unexposed(delta_col: str) -> Column:
        stratum_total = F.sum(F.when(F.isnull("campaign_id"), F.col(delta_col))).over(
            stratum_window
        )
        return stratum_total - F.sum(delta_col).over(campaign_window)

    cohorts = deltas.withColumns(
        {
            "controls": count_unexposed("waiting"),
            "control_accounts": count_unexposed("converting"),
        }
    ).filter(F.col("reached") > 0)
    is_fully_observed = F.date_add("day", horizon_days) <= last_event_date(
        marketing, products
    )
    return _summarize_lift(
        cohorts.withColumn("usable", is_fully_observed & (F.col("controls") > 0))
    )


def _compute_daily_deltas(risk_intervals: DataFrame, horizon_days: int) -> DataFrame:
    """Compute count deltas per stratum, campaign (null for the whole stratum) and day.

    The running sum of ``waiting`` counts customers without an account, and that of ``converting``
    counts those among them who open one within the horizon. ``reached`` and ``accounts`` are the
    corresponding counts for customers first exposed on that day.
    """
    opened_on = F.col("opened_on")
    start = F.greatest("created_date", "reached_on")
    converts_from = F.when(
        opened_on.isNotNull(), F.greatest(start, F.date_sub(opened_on, horizon_days))
    )
    is_exposure = F.col("reached_on") == start

    def build_delta(day: Column, **deltas: Column | int) -> dict[str, Column]:
        return {
            "day": day,
            **{name: F.lit(deltas.get(name, 0)).cast("int") for name in _COUNT_COLUMNS},
        }

    delta_records = [
        build_delta(
            start,
            waiting=1,
            reached=is_exposure,
            accounts=is_exposure & (converts_from == start),
        ),
        build_delta(converts_from, converting=1),
        build_delta(opened_on, waiting=-1, converting=-1),
    ]
    return (
        risk_intervals.filter(opened_on.isNull() | (opened_on > start))
        .select("stratum", "campaign_id", explode_records(delta_records))
        .dropna(subset="day")
        .groupBy("stratum", "campaign_id", "day")
        .agg(*sum_columns(_COUNT_COLUMNS))
    )


def _summarize_lift(cohorts: DataFrame) -> DataFrame:
    def sum_matched(value: Column) -> Column:
        return total(F.when(F.col("usable"), value))

    reached = F.col("reached")
    accounts = F.col("accounts")
    control_rate = safe_divide("control_accounts", "controls")
    expected = sum_matched(reached * control_rate)
    incremental = sum_matched(accounts) - expected
    squared_residuals = (
        accounts * (1 - control_rate) ** 2 + (reached - accounts) * control_rate**2
    )
    return cohorts.groupBy("campaign_id").agg(
        total(reached).alias("reached"),
        sum_matched(reached).alias("matched"),
        sum_matched(accounts).alias("accounts"),
        expected.alias("expected_accounts"),
        incremental.alias("incremental_accounts"),
        F.sqrt(sum_matched(squared_residuals)).alias("standard_error"),
        safe_divide(incremental, expected).alias("lift"),
    )
