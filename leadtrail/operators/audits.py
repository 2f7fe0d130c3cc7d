"""Data quality reports on the source data: rule violations and records the mart excludes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtrail import domain
from leadtrail.domain import is_event_type
from leadtrail.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    utc_date,
)
from leadtrail.functions.frames import alias_columns, union_by_name, explode_records
from leadtrail.functions.keys import channel_id
from leadtrail.functions.measures import total, sum_columns
from leadtrail.functions.ranking import summarize_histogram
from leadtrail.functions.skew import lookup_join
from leadtrail.operators.funnel import get_first_lead_times
from leadtrail.sources.catalog import RAW_TABLES, RawTables
from leadtrail.sources.feeds import deduplicate_feed


def check_raw_rules(raw: RawTables) -> DataFrame:
    """Count total and failing rows for each rule a RAW schema documents but does not enforce."""
    results = (
        _check_customer_rules(raw.customers),
        _check_marketing_rules(raw.marketing),
        _check_product_rules(raw.products),
    )
    return union_by_name(
        result.select(
            F.lit(table.name).alias("table_name"), "rule", "total_rows", "failing_rows"
        )
        for table, result in zip(RAW_TABLES, results)
    )


def unknown_customer_events(
    customers: DataFrame, marketing: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize events and spend per id missing from ``customers``. The funnel excludes these."""
    is_marketing = F.col("is_marketing")
    events = union_by_name(
        [
            marketing.withColumn("is_marketing", F.lit(True)),
            products.withColumn("is_marketing", F.lit(False)),
        ]
    )
    activity = events.groupBy("customer_id").agg(
        F.count_if(is_marketing).alias("marketing_events"),
        F.count_if(is_marketing & is_event_type("lead")).alias("lead_events"),
        F.count_if(~is_marketing).alias("product_events"),
        total("cost").alias("cost"),
        F.min("event_ts").alias("first_seen_ts"),
        F.max("event_ts").alias("last_seen_ts"),
    )
    return activity.join(
        customers.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def ambiguous_first_touch(marketing: DataFrame) -> DataFrame:
    """Find customers whose first lead ties on timestamp with another campaign or channel.

    Their attribution depends on the tie-breaker rather than on the data.
    """
    first_lead_times = get_first_lead_times(marketing).withColumnRenamed(
        "first_lead_ts", "event_ts"
    )
    events = marketing.select(
        "customer_id", "event_ts", "campaign_id", "channel", "event_type"
    )
    candidates = (
        lookup_join(
            events, first_lead_times, "left_semi", on=["customer_id", "event_ts"]
        )
        .groupBy("customer_id", "event_ts", "campaign_id", "channel")
        .agg(F.bool_or(is_event_type("lead")).alias("is_lead"))
    )
    credited_lead = F.min(F.when(F.col("is_lead"), F.struct("campaign_id", "channel")))
    return (
        candidates.groupBy("customer_id", F.col("event_ts").alias("first_lead_ts"))
        .agg(
            F.count("*").alias("candidates"),
            F.count_if("is_lead").alias("lead_candidates"),
            credited_lead["campaign_id"].alias("first_campaign_id"),
            channel_id(credited_lead["channel"]).alias("first_channel_id"),
        )
        .filter(F.col("candidates") > 1)
    )


def late_arrival_report(
    feeds: Mapping[str, DataFrame], late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Report records, duplicates and exact delay percentiles (seconds) per feed and load date.

    Use it to decide how long to wait for late data before finalizing a day, and how far to backfill.
    """
    delay_micros = micros_between("event_ts", "loaded_at")
    floored_micros = delay_micros - F.pmod(delay_micros, F.lit(MICROS_PER_SECOND))
    records = union_by_name(
        deduplicate_feed(
            feed.select("record_id", "loaded_at", "event_ts"),
            F.count("*").alias("copies"),
        ).withColumn("feed", F.lit(name))
        for name, feed in feeds.items()
    )
    histogram = records.groupBy(
        "feed",
        utc_date("loaded_at").alias("load_date"),
        utc_date("event_ts").alias("event_date"),
        F.call_function("div", floored_micros, F.lit(MICROS_PER_SECOND)).alias("delay"),
    ).agg(
        F.count("*").alias("records"), F.sum(F.col("copies") - 1).alias("extra_copies")
    )

    late_records = F.when(F.col("delay") > late_after_seconds, F.col("records"))
    return summarize_histogram(
        histogram,
        ["feed", "load_date"],
        value="delay",
        weight="records",
        percentiles={"median_delay": 50, "p99_delay": 99, "max_delay": 100},
        others=[
            *sum_columns(["records", "extra_copies"]),
            total(late_records).alias("late_records"),
            F.count_distinct("event_date").alias("event_days"),
        ],
    )


def _check_customer_rules(customers: DataFrame) -> DataFrame:
    rules = _allowed_value_rules(
        age_band=domain.AGE_BANDS, residency=domain.RESIDENCIES, segment=domain.SEGMENTS
    )
    return union_by_name(
        [
            _check_row_rules(customers, rules),
            _check_uniqueness(customers, "repeated_row", customers.columns),
            _check_uniqueness(customers, "repeated_id", ["customer_id"]),
        ]
    )


def _check_marketing_rules(marketing: DataFrame) -> DataFrame:
    rules = _allowed_value_rules(
        source=domain.SOURCES,
        channel=domain.CHANNELS,
        device=domain.DEVICES,
        event_type=domain.TOUCH_TYPES,
    )
    source_counts = marketing.groupBy("campaign_id", "source").count()
    is_multi_source = F.count("*").over(Window.partitionBy("campaign_id")) > 1
    return union_by_name(
        [
            _check_row_rules(marketing, rules | {"negative_money": F.col("cost") < 0}),
            _check_uniqueness(marketing, "repeated_row", marketing.columns),
            _check_group_rule(
                source_counts,
                "several_sources",
                F.when(is_multi_source, F.col("count")),
            ),
        ]
    )


def _check_product_rules(products: DataFrame) -> DataFrame:
    family = F.col("product_family")
    amount = F.col("amount")
    rules = _allowed_value_rules(
        product_family=domain.PRODUCT_FAMILIES, event_type=domain.PRODUCT_EVENT_TYPES
    ) | {
        "negative_money": amount < 0,
        "missing_amount": family.isin(*domain.CREDIT_FAMILIES) & amount.isNull(),
        "unexpected_amount": family.isin("account", "card") & amount.isNotNull(),
    }
    return union_by_name(
        [
            _check_row_rules(products, rules),
            _check_uniqueness(products, "repeated_row", products.columns),
        ]
    )


def _allowed_value_rules(**allowed: Sequence[str]) -> dict[str, Column]:
    return {column: ~F.col(column).isin(*values) for column, values in allowed.items()}


def _check_row_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate row-level rules in a single scan. ``rules`` maps names to failure conditions."""
    counts = alias_columns(
        {rule: F.count_if(condition) for rule, condition in rules.items()}
    )
    return df.agg(F.count("*").alias("total_rows"), *counts).select(
        "total_rows",
        explode_records({"rule": rule, "failing_rows": F.col(rule)} for rule in rules),
    )


def _check_uniqueness(df: DataFrame, rule: str, columns: Sequence[str]) -> DataFrame:
    return _check_group_rule(df.groupBy(*columns).count(), rule, F.col("count") - 1)


def _check_group_rule(
    group_counts: DataFrame, rule: str, failure_count: Column
) -> DataFrame:
    """Sum each group's ``count`` and ``failure_count`` into the rule's total and failing rows."""
    return group_counts.withColumn("failing", failure_count).agg(
        F.lit(rule).alias("rule"),
        total("count").alias("total_rows"),
        total("failing").alias("failing_rows"),
    )
