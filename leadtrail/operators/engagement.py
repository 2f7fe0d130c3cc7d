"""Campaign engagement metrics: sessions, clicks, impression frequency and audience overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.domain import is_event_type
from leadtrail.functions.dates import (
    MICROS_PER_MINUTE,
    micros_between,
    time_bucket,
    utc_date,
)
from leadtrail.functions.measures import (
    activity_aggregates,
    safe_divide,
    total,
    sum_columns,
)
from leadtrail.functions.skew import (
    HotKeys,
    repartition_for_window,
    lookup_join,
    repeat_rows,
)
from leadtrail.functions.timeline import PreviousValue, with_timeline_columns
from leadtrail.operators.funnel import get_first_lead_times
from leadtrail.session import checkpoint_dataframe


def marketing_sessions(marketing: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize each customer's events, splitting on inactivity longer than ``gap_minutes``.

    Returns one row per session. Events in the same ``gap_minutes`` time bucket always share a
    session, so they are pre-aggregated by bucket and campaign. Hot keys are sessionized per day to
    spread them across tasks. Sessions that span midnight are then merged, from at most one row per
    bucket. All other events are shuffled once, with the partition count sized to their row count.
    """

    def aggregate_buckets(events: DataFrame) -> DataFrame:
        bucket = time_bucket("event_ts", gap_minutes * 60).alias("slot")
        return events.groupBy("customer_id", bucket, "campaign_id").agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count("*").alias("events"),
            *activity_aggregates(),
        )

    def sessionize(
        intervals: DataFrame, campaigns_agg: Column, *extra_keys: str
    ) -> DataFrame:
        window = Window.partitionBy("customer_id", *extra_keys).orderBy("session_start")
        previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            micros_between(previous_end, "session_start")
            > gap_minutes * MICROS_PER_MINUTE
        )
        return (
            intervals.withColumn("after_pause", exceeds_gap)
            .withColumn("visit", F.count_if("after_pause").over(window))
            .groupBy("customer_id", *extra_keys, "visit")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *sum_columns(["events", "clicks", "leads"]),
                campaigns_agg.alias("campaigns"),
                *sum_columns(["cost"]),
            )
            .drop(*extra_keys, "visit")
        )

    hot_keys = HotKeys.of(marketing)
    is_hot = hot_keys.matches().eqNullSafe(True)
    non_hot_events = repartition_for_window(
        marketing.filter(~is_hot), hot_keys.other_rows, ["customer_id"]
    )
    hot_buckets = aggregate_buckets(marketing.filter(hot_keys.matches())).withColumn(
        "day", utc_date("session_start")
    )
    daily_sessions = sessionize(hot_buckets, F.collect_set("campaign_id"), "day")
    hot_sessions = sessionize(
        daily_sessions, F.size(F.array_distinct(F.flatten(F.collect_set("campaigns"))))
    )
    return sessionize(
        aggregate_buckets(non_hot_events), F.count_distinct("campaign_id")
    ).unionByName(hot_sessions)


def click_impression_match(
    marketing: DataFrame, look_back_minutes: int = 120
) -> DataFrame:
    """As-of join each click to the latest impression for the same customer and campaign.

    ``impression_ts`` is null if there is no impression within the lookback window.
    """
    is_click = is_event_type("click")
    events = marketing.filter(is_event_type("impression", "click")).select(
        "customer_id",
        "campaign_id",
        "event_ts",
        is_click.alias("is_click"),
        F.when(is_click, F.col("cost")).alias("cost"),
    )
    hot_keys = HotKeys.of(events)
    timeline = with_timeline_columns(
        events.withColumn("copies", F.lit(1)),
        hot_keys,
        order=["event_ts", "is_click"],
        looks={"shown": PreviousValue(F.when(~F.col("is_click"), F.col("event_ts")))},
        also_by=["campaign_id"],
        condense=lambda df: df.groupBy(*events.columns).agg(*sum_columns(["copies"])),
    )
    is_recent = (
        micros_between("shown", "event_ts") <= look_back_minutes * MICROS_PER_MINUTE
    )
    clicks = timeline.filter("is_click").select(
        "customer_id",
        "campaign_id",
        F.col("event_ts").alias("click_ts"),
        "cost",
        F.when(is_recent, F.col("shown")).alias("impression_ts"),
        "copies",
    )
    return repeat_rows(clicks, "copies") if hot_keys else clicks.drop("copies")


def click_bursts(
    marketing: DataFrame,
    min_clicks: int = 5,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> DataFrame:
    """Find sliding windows where a customer has at least ``min_clicks`` clicks. Supports streaming."""
    windows = (
        marketing.filter(is_event_type("click"))
        .groupBy("customer_id", F.window("event_ts", length, slide))
        .agg(
            F.count("*").alias("clicks"),
            total("cost").alias("cost"),
            F.min("event_ts").alias("first_click_ts"),
            F.max("event_ts").alias("last_click_ts"),
        )
    )
    return windows.filter(F.col("clicks") >= min_clicks).select(
        "customer_id", F.col("window.start").alias("window_start"), *windows.columns[2:]
    )


def frequency_response(marketing: DataFrame, max_frequency: int = 20) -> DataFrame:
    """Compute each campaign's lead rate by the number of impressions before the first lead.

    The ``max_frequency`` bucket also includes all higher frequencies.
    """
    join_keys = ["customer_id", "campaign_id"]
    lead_ts = F.col("first_lead_ts")
    impressions = marketing.filter(is_event_type("impression")).select(
        *join_keys, "event_ts", "cost"
    )
    exposures = (
        lookup_join(
            impressions,
            get_first_lead_times(marketing, "campaign_id"),
            "left",
            join_keys,
        )
        .filter(lead_ts.isNull() | (F.col("event_ts") < lead_ts))
        .groupBy(*join_keys, lead_ts.isNotNull().alias("has_lead"))
        .agg(F.count("*").alias("exposures"), F.sum("cost").alias("cost"))
    )
    frequency = F.least("exposures", F.lit(max_frequency)).alias("frequency")
    return exposures.groupBy("campaign_id", frequency).agg(
        F.count("*").alias("customers"),
        F.count_if("has_lead").alias("lead_customers"),
        safe_divide(F.count_if("has_lead"), F.count("*")).alias("lead_rate"),
        total("cost").alias("impression_cost"),
    )


def campaign_audience_overlap(marketing: DataFrame) -> DataFrame:
    """Compute the exact shared customer count and Jaccard index for each overlapping campaign pair.

    Customers are pre-aggregated by the set of campaigns they saw before each set is exploded into
    pairs. The number of distinct sets still grows with the customer count, but more slowly.
    """
    campaigns = F.col("campaigns")
    campaign_sets = checkpoint_dataframe(
        marketing.filter(is_event_type("impression"))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("campaign_id")).alias("campaigns"))
        .groupBy("campaigns")
        .agg(F.count("*").alias("customers"))
    )
    exploded_sets = campaign_sets.select(
        "*", F.posexplode(campaigns).alias("index", "campaign_a")
    )
    audiences = exploded_sets.groupBy("campaign_a").agg(
        F.sum("customers").alias("audience_a")
    )
    remaining_campaigns = F.slice(campaigns, F.col("index") + 2, F.size(campaigns))
    overlaps = (
        exploded_sets.withColumn("campaign_b", F.explode(remaining_campaigns))
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("customers").alias("shared_customers"))
    )
    union_size = F.col("audience_a") + F.col("audience_b") - F.col("shared_customers")
    return (
        overlaps.join(audiences, "campaign_a")
        .join(audiences.toDF("campaign_b", "audience_b"), "campaign_b")
        .select(
            "campaign_a", "campaign_b", "audience_a", "audience_b", "shared_customers"
        )
        .withColumn("jaccard", safe_divide("shared_customers", union_size))
    )
