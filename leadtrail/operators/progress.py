"""Customer funnel state that supports incremental updates.

A customer's *progress* is one row with the first lead and each stage's earliest timestamp. These
are all minimums, so stored progress and new events merge in any order, and a late-arriving earlier
lead replaces the stored one. Ids not in the customer list are tracked too, as they may be added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from leadtrail.domain import COHORT_KEYS, FUNNEL_COUNTS, STAGES, is_event_type
from leadtrail.functions.frames import any_of, union_by_name, explode_records
from leadtrail.functions.measures import total, sum_columns
from leadtrail.operators.customers import is_delete
from leadtrail.operators.funnel import cohort_keys, lead_struct, lead_keys, stage_keys
from leadtrail.sources.catalog import (
    FACT_FUNNEL_CUSTOMER,
    LONG,
    TEXT,
    TIME,
    nullable_fields,
)
from leadtrail.sources.tables import Table

FUNNEL_PROGRESS = Table(
    FACT_FUNNEL_CUSTOMER.name,
    StructType(
        nullable_fields(
            customer_id=TEXT,
            lead=StructType(
                nullable_fields(first_lead_ts=TIME, campaign_id=TEXT, channel=TEXT)
            ),
            **{stage.ts: TIME for stage in STAGES},
            listed_rows=LONG,
            last_change=StructType(
                nullable_fields(changed_at=TIME, change_id=LONG, gone=BooleanType())
            ),
        )
    ),
)

# A non-empty cohort can have all-zero funnel counts, so its size is tracked separately.
COHORT_COUNTS = ("customers", *FUNNEL_COUNTS)

_MERGE_AGGREGATES = {
    "lead": F.min,
    **{stage.ts: F.min for stage in STAGES},
    "listed_rows": F.sum,
    "last_change": F.max,
}


def progress_from_events(marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Return one progress update per lead or stage event. Accepts batch or streaming input."""
    leads = marketing.filter(is_event_type("lead")).select(
        "customer_id", lead_struct().alias("lead")
    )
    stages = products.filter(any_of(stage.matches() for stage in STAGES)).select(
        "customer_id",
        *[
            F.when(stage.matches(), F.col("event_ts")).alias(stage.ts)
            for stage in STAGES
        ],
    )
    return union_by_name([leads, stages])


def progress_from_customers(customers: DataFrame) -> DataFrame:
    """Return one progress update per row of the initial customer list."""
    return customers.select("customer_id", F.lit(1).cast("long").alias("listed_rows"))


def progress_from_feeds(
    changes: DataFrame, marketing: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the updates from :func:`progress_from_events` plus one per customer change record."""
    change = F.struct("changed_at", "change_id", is_delete().alias("gone")).alias(
        "last_change"
    )
    return union_by_name(
        [
            progress_from_events(marketing, products),
            changes.select("customer_id", change),
        ]
    )


def combine(updates: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Merge ``updates`` into one progress row per customer, adding any ``extra_aggregates``."""
    merge_cols = [name for name in _MERGE_AGGREGATES if name in updates.columns]
    return updates.groupBy("customer_id").agg(
        *[_MERGE_AGGREGATES[name](name).alias(name) for name in merge_cols],
        *extra_aggregates,
    )


def advance(stored_progress: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` and return the changed progress rows, with the old row in ``before``."""
    row_struct = F.struct(*FUNNEL_PROGRESS.columns)
    unioned = union_by_name([stored_progress.withColumn("before", row_struct), updates])
    merged = combine(unioned, F.max("before").alias("before"))
    return merged.filter(~row_struct.eqNullSafe(F.col("before")))


def fact_rows() -> Column:
    """Return a customer's funnel fact row count. The latest change overrides the initial list."""
    return F.coalesce(
        (~F.col("last_change.gone")).cast("long"), "listed_rows", F.lit(0)
    )


def to_funnel_fact(progress: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert progress rows to the funnel fact schema, appending ``extra_cols``."""
    with_keys = progress.select("*", "lead.*").select("*", *lead_keys(), *stage_keys())
    return with_keys.select(*FACT_FUNNEL_CUSTOMER.columns, *extra_cols)


def cohort_counts(progress: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Aggregate progress rows into counts per lead cohort. A ``sign`` of -1 retracts them."""
    weight = F.col("weight")
    counts = [
        total(F.when(F.isnotnull(c), weight)).alias(n) for n, c in FUNNEL_COUNTS.items()
    ]
    return (
        to_funnel_fact(progress, (fact_rows() * sign).alias("weight"))
        .filter(weight != 0)
        .groupBy(*cohort_keys())
        .agg(total(weight).alias("customers"), *counts)
    )


def restate_cohorts(cohorts: DataFrame, changed_progress: DataFrame) -> DataFrame:
    """Apply the output of :func:`advance` to ``cohorts`` and return those that changed.

    Each changed customer is retracted from their old cohort and added to their new one. Rows hold
    the new counts, the deltas in the ``change`` struct, and the ``action`` for the stored row.
    """
    versions = [
        {"row": F.col("before"), "sign": -1},
        {"row": F.struct(*FUNNEL_PROGRESS.columns), "sign": 1},
    ]
    signed_rows = changed_progress.select(explode_records(versions)).select(
        "row.*", "sign"
    )
    deltas = cohort_counts(signed_rows, F.col("sign")).withColumn(
        "is_change", F.lit(True)
    )

    delta_sums = [
        total(F.when(F.col("is_change"), F.col(name))).alias(name)
        for name in COHORT_COUNTS
    ]
    change = F.col("change")
    customers = F.col("customers")
    action = F.when(customers == 0, "delete").when(
        customers == change["customers"], "insert"
    )
    return (
        union_by_name([cohorts, deltas])
        .groupBy(*COHORT_KEYS)
        .agg(*sum_columns(COHORT_COUNTS), F.struct(*delta_sums).alias("change"))
        .filter(any_of(change[name] != 0 for name in COHORT_COUNTS))
        .withColumn("action", action.otherwise("update"))
    )


def restatement_log(restated: DataFrame) -> DataFrame:
    """Return the deltas from :func:`restate_cohorts` for rows where a published count changed."""
    deltas = restated.select(*COHORT_KEYS, "action", "change.*").drop("customers")
    return deltas.filter(any_of(F.col(name) != 0 for name in FUNNEL_COUNTS))
