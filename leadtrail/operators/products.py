"""Product lifecycle analyses: credit applications and cross-selling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.domain import ACQUISITIONS, CREDIT_FAMILIES, is_event_type
from leadtrail.functions.dates import days_between, last_event_date, utc_date
from leadtrail.functions.frames import alias_columns, explode_records
from leadtrail.functions.measures import safe_divide, total, sum_columns
from leadtrail.functions.skew import HotKeys
from leadtrail.functions.timeline import NextValue, PrecedingSum, with_timeline_columns
from leadtrail.operators.funnel import get_stage_times


def application_outcomes(products: DataFrame) -> DataFrame:
    """Return each loan and mortgage application with its ``attempt`` number and approval, if any.

    An approval is matched to the customer's latest application in the same product family at or
    before the approval time. If several approvals match, the earliest is used.
    """
    current_event = F.col("now")
    next_event = F.col("next")
    approval = F.when(current_event["approved"], current_event).when(
        ~next_event["applied"], next_event
    )
    return _build_applications(products).select(
        "customer_id",
        "product_family",
        F.col("event_ts").alias("applied_ts"),
        (F.col("earlier_attempts") + 1).alias("attempt"),
        "applied_amount",
        approval["event_ts"].alias("approved_ts"),
        approval["approved_amount"].alias("approved_amount"),
    )


def open_application_backlog(products: DataFrame, expiry_days: int = 30) -> DataFrame:
    """Return the count, amount and maximum age of open applications per credit family and day.

    An application closes on the day it is approved or superseded by a new application. Rejections
    produce no event, so it otherwise expires after ``expiry_days``.
    """
    days_to_close = F.least(
        days_between("event_ts", "next.event_ts"), F.lit(expiry_days)
    )
    days_open = F.when(F.col("approved"), 0).otherwise(days_to_close)
    open_intervals = (
        _build_applications(products)
        .groupBy(
            "product_family",
            utc_date("event_ts").alias("applied_on"),
            days_open.alias("wait"),
        )
        .agg(
            F.count("*").alias("open_applications"),
            total("applied_amount").alias("open_amount"),
        )
    )
    return (
        open_intervals.filter(F.col("wait") > 0)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("wait") - 1)))
        .groupBy("product_family", F.date_add("applied_on", F.col("age")).alias("day"))
        .agg(
            *sum_columns(["open_applications", "open_amount"]),
            F.max("age").cast("long").alias("oldest_days"),
        )
        .filter(F.col("day") <= last_event_date(products))
    )


def cross_sell_steps(products: DataFrame) -> DataFrame:
    """Count transitions from each acquired product to the next (or ``none``), with mean days taken.

    Products acquired at the same timestamp are ordered account, card, loan, mortgage.
    """
    acquisition_structs = [
        F.when(
            F.isnotnull(stage.ts),
            F.struct(
                *alias_columns(
                    {"ts": F.col(stage.ts), "order": order, "family": stage.family}
                )
            ),
        ).alias(stage.family)
        for order, stage in enumerate(ACQUISITIONS)
    ]
    product_cols = [F.col(stage.family) for stage in ACQUISITIONS]
    acquisition = F.col("gain")
    steps = (
        get_stage_times(products, ACQUISITIONS)
        .select(*acquisition_structs)
        .select("*", explode_records({"gain": product} for product in product_cols))
        .dropna(subset="gain")
        .withColumn(
            "next",
            F.least(
                *[F.when(product > acquisition, product) for product in product_cols]
            ),
        )
        .groupBy(
            acquisition["family"].alias("from_family"),
            F.coalesce("next.family", F.lit("none")).alias("to_family"),
        )
        .agg(
            F.count("*").alias("customers"),
            F.avg(days_between("gain.ts", "next.ts")).alias("mean_days"),
        )
    )
    share = safe_divide(
        "customers", F.sum("customers").over(Window.partitionBy("from_family"))
    )
    return steps.select(
        "from_family", "to_family", "customers", share.alias("share"), "mean_days"
    )


def _build_applications(products: DataFrame) -> DataFrame:
    """Return one row per application with its current (``now``) and ``next`` event structs.

    Rows with the same customer, family and timestamp merge into one event, keeping the max amount.
    """

    def build_event_aggregates(event_type: str) -> list[Column]:
        amount = F.max(F.when(is_event_type(event_type), F.col("amount")))
        return alias_columns(
            {
                event_type: F.bool_or(is_event_type(event_type)),
                f"{event_type}_amount": amount,
            }
        )

    events = products.filter(
        F.col("product_family").isin(*CREDIT_FAMILIES)
        & is_event_type("applied", "approved")
    )
    merged_events = (
        events.groupBy("customer_id", "product_family", "event_ts")
        .agg(*build_event_aggregates("applied"), *build_event_aggregates("approved"))
        .withColumn(
            "now", F.struct("event_ts", "applied", "approved", "approved_amount")
        )
    )
    timeline_cols = {
        "next": NextValue(F.col("now")),
        "earlier_attempts": PrecedingSum(F.col("applied").cast("long")),
    }
    timeline = with_timeline_columns(
        merged_events,
        HotKeys.of(events),
        ["event_ts"],
        timeline_cols,
        also_by=["product_family"],
    )
    return timeline.filter("applied")
