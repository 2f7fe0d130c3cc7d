"""Analysis of randomised trials with a holdout group per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtrail.domain import ACCOUNT_OPENED
from leadtrail.functions.dates import MICROS_PER_MINUTE, micros_between
from leadtrail.functions.frames import union_by_name
from leadtrail.functions.measures import safe_divide
from leadtrail.functions.skew import HotKeys
from leadtrail.functions.timeline import NextValue, with_timeline_columns, drop_repeats


def holdout_trial_results(
    assignments: DataFrame, products: DataFrame, window_hours: int = 720
) -> DataFrame:
    """Return each campaign's arm sizes, conversions per arm, lift and standard error.

    Customers are analysed in the arm of their first assignment for the campaign, to preserve
    randomisation; ``switched`` counts those also assigned to the other arm. A conversion is an
    account opening within ``window_hours`` of that assignment, bounds inclusive. The lift is the
    difference between the arms' conversion rates, or null if an arm is empty.
    """
    first_assignment = F.min(F.struct("assigned_at", "assignment_id", "held_out"))
    subjects = assignments.groupBy("customer_id", "campaign_id").agg(
        first_assignment["assigned_at"].alias("event_ts"),
        first_assignment["held_out"].alias("held_out"),
        (F.min("held_out") != F.max("held_out")).alias("switched"),
        F.lit(False).alias("is_opening"),
    )
    openings = products.filter(ACCOUNT_OPENED.matches()).select(
        "customer_id", "event_ts", F.lit(True).alias("is_opening")
    )
    timeline = with_timeline_columns(
        union_by_name([subjects, openings]),
        HotKeys.of(openings),
        order=["event_ts", "is_opening"],
        looks={"opened": NextValue(F.when(F.col("is_opening"), F.col("event_ts")))},
        condense=drop_repeats,
    )

    held_out = F.col("held_out")
    converted = (
        micros_between("event_ts", "opened") <= window_hours * 60 * MICROS_PER_MINUTE
    )
    arm_counts = (
        timeline.filter(~F.col("is_opening"))
        .groupBy("campaign_id")
        .agg(
            F.count_if(~held_out).alias("treated"),
            F.count_if(held_out).alias("held_out"),
            F.count_if(~held_out & converted).alias("treated_accounts"),
            F.count_if(held_out & converted).alias("held_out_accounts"),
            F.count_if("switched").alias("switched"),
        )
    )
    conversion_rates = {
        arm: safe_divide(f"{arm}_accounts", arm) for arm in ("treated", "held_out")
    }
    lift = conversion_rates["treated"] - conversion_rates["held_out"]
    variance = sum(
        safe_divide(rate * (1 - rate), arm) for arm, rate in conversion_rates.items()
    )
    return arm_counts.select(
        "*",
        lift.alias("lift"),
        (lift * F.col("treated")).alias("incremental_accounts"),
        F.sqrt(variance).alias("std_error"),
    )
