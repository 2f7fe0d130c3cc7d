"""The five data quality checks for RAW and the mart. Each reports results without fixing data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtrail.domain import (
    ACCOUNT_OPENED,
    CARD_OPENED,
    COHORT_KEYS,
    FUNNEL_COUNTS,
    RATES,
    STAGES,
    is_event_type,
)
from leadtrail.functions.frames import (
    aggregate_grouping_sets,
    union_by_name,
    explode_records,
)
from leadtrail.functions.keys import date_id
from leadtrail.functions.measures import MONEY, total, sum_columns
from leadtrail.functions.skew import lookup_join
from leadtrail.operators.funnel import get_stage_times
from leadtrail.operators.reports import funnel_totals, unpivot_rates
from leadtrail.sources.catalog import RawTables

# (earlier, later) stage pairs: the first must not be dated after the second.
STAGE_ORDER = (
    ("created", "lead"),
    ("created", "account_opened"),
    ("lead", "account_opened"),
    ("account_opened", "card_opened"),
    ("account_opened", "loan_applied"),
    ("account_opened", "mortgage_applied"),
    ("loan_applied", "loan_approved"),
    ("mortgage_applied", "mortgage_approved"),
)

_RATE_LEVELS = {
    "cohort": list(COHORT_KEYS),
    "campaign": ["campaign_id"],
    "channel": ["channel_id"],
}


def approvals_without_application(products: DataFrame) -> DataFrame:
    """Find approvals with no application for the same customer and family at or before them."""
    join_keys = ["customer_id", "product_family"]
    applications = products.filter(is_event_type("applied"))
    first_applications = applications.groupBy(*join_keys).agg(
        F.min("event_ts").alias("applied_ts")
    )
    return (
        lookup_join(
            products.filter(is_event_type("approved")),
            first_applications,
            "left",
            join_keys,
        )
        .filter(F.isnull("applied_ts") | (F.col("applied_ts") > F.col("event_ts")))
        .select(*join_keys, "event_ts", "amount")
    )


def cards_without_account(products: DataFrame) -> DataFrame:
    """Find customers who opened a card but never an account, with their first card timestamp."""
    return (
        get_stage_times(products, [ACCOUNT_OPENED, CARD_OPENED])
        .filter(F.isnull(ACCOUNT_OPENED.ts))
        .select("customer_id", F.col(CARD_OPENED.ts).alias("first_card_ts"))
    )


def conversions_over_100(kpis: DataFrame) -> DataFrame:
    """Find cohorts, campaigns and channels with a conversion rate above 100%.

    Comparing counts instead of dividing also catches a positive numerator with a zero denominator.
    """
    return (
        aggregate_grouping_sets(kpis, _RATE_LEVELS, funnel_totals())
        .select("level", *COHORT_KEYS, unpivot_rates(RATES))
        .filter(F.col("numerator") > F.col("denominator"))
    )


def reconcile(
    raw: RawTables, marketing_daily: DataFrame, funnel: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Reconcile twelve totals between RAW and the mart's fact tables.

    RAW counts distinct ids, whether or not they are in the customer list, while the mart counts
    rows of that list. This detects duplicate and unknown ids as well as a stale or corrupt mart.
    """
    row_count = F.count("*")
    distinct_id_count = F.count_distinct("customer_id")
    event_metrics = {
        "impressions": "impression",
        "clicks": "click",
        "lead_events": "lead",
    }
    raw_metrics = [
        _aggregate_metrics(raw.customers, {"customers": distinct_id_count}),
        _aggregate_metrics(
            raw.marketing,
            {
                name: F.count_if(is_event_type(event_type))
                for name, event_type in event_metrics.items()
            }
            | {"cost": total("cost")},
        ),
        _aggregate_metrics(
            raw.marketing.filter(is_event_type("lead")), {"leads": distinct_id_count}
        ),
        _aggregate_metrics(
            get_stage_times(raw.products),
            {stage.count: F.count(stage.ts) for stage in STAGES},
        ),
    ]
    mart_metrics = [
        _aggregate_metrics(funnel, {"customers": row_count}),
        _aggregate_metrics(
            marketing_daily.withColumnRenamed("leads", "lead_events"),
            {name: total(name) for name in [*event_metrics, "cost"]},
        ),
        _aggregate_metrics(kpis, {name: total(name) for name in FUNNEL_COUNTS}),
    ]
    sides = {
        "raw_value": union_by_name(raw_metrics),
        "mart_value": union_by_name(mart_metrics),
    }
    return (
        union_by_name(df.withColumnRenamed("value", side) for side, df in sides.items())
        .groupBy("metric")
        .agg(*sum_columns(sides))
        .withColumn("ok", F.col("raw_value") == F.col("mart_value"))
    )


def stage_dates_out_of_order(funnel: DataFrame, customers: DataFrame) -> DataFrame:
    """Find distinct ``STAGE_ORDER`` violations. Equal dates and missing stages are allowed."""
    created_dates = customers.select(
        "customer_id", date_id("created_date").alias("created_date_id")
    )
    with_any_stage = funnel.dropna(how="all", subset=list(FUNNEL_COUNTS.values()))
    stage_pairs = explode_records(
        {
            "earlier_stage": earlier,
            "later_stage": later,
            "earlier_date_id": F.col(f"{earlier}_date_id"),
            "later_date_id": F.col(f"{later}_date_id"),
        }
        for earlier, later in STAGE_ORDER
    )
    return (
        with_any_stage.dropDuplicates(["customer_id"])
        .join(created_dates.distinct(), "customer_id")
        .select("customer_id", stage_pairs)
        .filter(F.col("earlier_date_id") > F.col("later_date_id"))
        .distinct()
    )


def _aggregate_metrics(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Compute global aggregates over ``df`` and unpivot them into (metric, value) rows."""
    wide = df.agg(
        *[value.cast(MONEY).alias(name) for name, value in aggregates.items()]
    )
    return wide.unpivot([], list(aggregates), "metric", "value")
