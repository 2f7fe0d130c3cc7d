"""Approximate aggregates using mergeable sketches, where exact results would shuffle every id."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from leadtrail.domain import CREDIT_FAMILIES, is_event_type
from leadtrail.functions.dates import utc_date
from leadtrail.functions.frames import (
    aggregate_grouping_sets,
    union_by_name,
    explode_records,
)
from leadtrail.functions.keys import channel_id
from leadtrail.functions.measures import sum_columns
from leadtrail.functions.skew import lookup_join
from leadtrail.operators.customers import distinct_customers
from leadtrail.session import materialize_to_parquet

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2000

_REACH_LEVELS = {
    "campaign_month": ["campaign_id", "month"],
    "campaign": ["campaign_id"],
    "month": ["month"],
    "total": [],
}

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
_COUNTERS_PER_HEAVY_HITTER = 16
_SKETCH_MERGE_GROUPS = 256


def build_reach_sketches(marketing: DataFrame) -> DataFrame:
    """Return the impression count and an ``audience`` HLL sketch per campaign and day."""
    return (
        marketing.filter(is_event_type("impression"))
        .groupBy("campaign_id", utc_date("event_ts").alias("event_date"))
        .agg(
            F.count("*").alias("impressions"),
            _hll_sketch("customer_id").alias("audience"),
        )
    )


def campaign_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers reached by campaign, by month, by both and overall."""
    audience = F.hll_union_agg("audience")
    monthly_sketches = daily_sketches.groupBy(
        "campaign_id", F.date_format("event_date", "yyyyMM").alias("month")
    ).agg(*sum_columns(["impressions"]), audience.alias("audience"))
    reach = F.hll_sketch_estimate(audience).alias("reach")
    return aggregate_grouping_sets(
        monthly_sketches, _REACH_LEVELS, [*sum_columns(["impressions"]), reach]
    )


def rolling_reach(
    marketing: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct customers over each trailing window, per channel and day with events."""
    daily_sketches = marketing.groupBy(
        "channel", utc_date("event_ts").alias("event_date")
    ).agg(F.count("*").alias("events"), _hll_sketch("customer_id").alias("audience"))
    channel_window = Window.partitionBy("channel").orderBy(F.unix_date("event_date"))

    def estimate_reach(days: int) -> Column:
        audience = F.hll_union_agg("audience").over(
            channel_window.rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(audience).alias(f"reach_{days}_days")

    channel_key = channel_id().alias("channel_id")
    return daily_sketches.select(
        channel_key, "event_date", "events", *map(estimate_reach, window_days)
    )


def amount_quantiles(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate quantiles of requested and approved credit amounts per family and customer segment.

    Each quantile is an observed amount, with a rank error of at most 0.05% of the group size.
    """
    group_cols = ["product_family", "event_type", "segment"]
    credit_events = products.filter(
        F.col("product_family").isin(*CREDIT_FAMILIES)
        & is_event_type("applied", "approved")
        & F.isnotnull("amount")
    )
    amounts = lookup_join(credit_events.drop("event_ts"), distinct_customers(customers))
    amount_double = F.col("amount").cast("double")
    estimates = amounts.groupBy(*group_cols).agg(
        F.percentile_approx(
            amount_double, list(QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("estimates")
    )
    # The sketch stores doubles, which lose precision, so map each estimate back to its exact amount.
    return (
        amounts.join(materialize_to_parquet(estimates), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("amounts"),
            *[
                F.min(
                    F.when(amount_double >= F.col("estimates")[index], F.col("amount"))
                ).alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def find_heavy_hitters(marketing: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find customer ids with a large share of all events, in one scan with bounded memory.

    Ids with at least ``min_share`` are included, ids below ``min_share / 2`` are excluded, and the
    count error is at most ``min_share / 4`` of all events. These bounds are deterministic.
    """
    num_counters = math.ceil(_COUNTERS_PER_HEAVY_HITTER / min_share)
    num_candidates = math.ceil(2 / min_share)
    # Merge in two stages so that no single task receives the sketches of every scan task.
    partial_sketches = marketing.groupBy(
        F.spark_partition_id() % _SKETCH_MERGE_GROUPS
    ).agg(
        F.count("*").alias("total_events"),
        F.expr(f"approx_top_k_accumulate(customer_id, {num_counters})").alias("sketch"),
    )
    merge_expr = f"approx_top_k_combine(sketch, {num_counters})"
    top_k = partial_sketches.groupBy(F.lit(True)).agg(
        *sum_columns(["total_events"]),
        F.expr(f"approx_top_k_estimate({merge_expr}, {num_candidates})").alias("top"),
    )
    return top_k.select(
        F.inline("top").alias("customer_id", "estimated_events"), "total_events"
    ).filter(F.col("estimated_events") >= 0.75 * min_share * F.col("total_events"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column of ``tables``: nulls, blanks, max length and approximate distinct count.

    Each table is scanned once.
    """
    return union_by_name(
        df.agg(
            explode_records(
                {"table_name": name, **_profile_aggregates(field)}
                for field in df.schema
            )
        )
        for name, df in tables.items()
    )


def _profile_aggregates(field: StructField) -> dict[str, Column | str]:
    value = F.col(field.name)
    string_metrics = {
        "empty_count": F.count_if(value == ""),
        "padded_count": F.count_if(value.startswith(" ") | value.endswith(" ")),
        "max_length": F.max(F.length(value)).cast("long"),
    }
    if not isinstance(field.dataType, StringType):
        string_metrics = dict.fromkeys(string_metrics, F.lit(None).cast("long"))
    return {
        "column_name": field.name,
        "row_count": F.count("*"),
        "null_count": F.count_if(value.isNull()),
        **string_metrics,
        "distinct_estimate": F.hll_sketch_estimate(_hll_sketch(field.name)),
    }


def _hll_sketch(column: str) -> Column:
    """Build an HLL sketch of hashed values, as sketches accept few types and skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_LG_CONFIG_K
    )
