"""Current state, history and identity resolution from the customer table and its change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtrail.domain import is_event_type
from leadtrail.functions.dates import utc_date
from leadtrail.functions.frames import union_by_name
from leadtrail.functions.graph import connected_components
from leadtrail.functions.keys import channel_id
from leadtrail.functions.measures import sum_columns
from leadtrail.functions.skew import HotKeys, lookup_join
from leadtrail.functions.timeline import (
    NextValue,
    PreviousValue,
    PrecedingSum,
    with_timeline_columns,
)
from leadtrail.operators.funnel import lead_struct
from leadtrail.session import checkpoint_dataframe, materialize_to_parquet

ATTRIBUTES = ("age_band", "residency", "segment", "created_date")


def is_delete() -> Column:
    """Return a predicate matching deletes. Every other op carries the full updated record."""
    return F.col("op") == "delete"


def filter_known_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter the per-customer ``df`` to ids present in the customer table."""
    return df.join(customers.select("customer_id").distinct(), "customer_id")


def distinct_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the latest created row and breaking ties by greatest attributes."""
    latest = F.max(F.struct("created_date", "age_band", "residency", "segment"))
    return (
        customers.groupBy("customer_id")
        .agg(latest.alias("row"))
        .select("customer_id", "row.*")
    )


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change per customer and ``extra_keys``.

    Changes are ordered by timestamp and then log position, regardless of arrival order.
    """
    keys = ["customer_id", *extra_keys]
    values = F.struct(*[column for column in changes.columns if column not in keys])
    latest = F.max_by(values, F.struct("changed_at", "change_id"))
    return changes.groupBy(*keys).agg(latest.alias("last")).select(*keys, "last.*")


def customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer attributes, with versions numbered from 1.

    An initial version from the customer table has a null ``valid_from``. A delete closes the
    current version without opening a new one, and no-op changes are skipped.
    """
    hot_keys = HotKeys.of(changes)
    state = F.col("state")
    previous = F.col("previous")
    states = with_timeline_columns(
        _build_state_timeline(customers, changes),
        hot_keys,
        ["at"],
        {"previous": PreviousValue(state)},
    )
    transitions = states.filter(F.coalesce(state != previous, state["exists"])).drop(
        "previous"
    )

    column_specs = {
        "valid_to": NextValue(F.col("at")),
        "earlier": PrecedingSum(state["exists"].cast("long")),
    }
    versions = with_timeline_columns(
        checkpoint_dataframe(transitions) if hot_keys else transitions,
        hot_keys,
        ["at"],
        column_specs,
    )
    return versions.filter(state["exists"]).select(
        "customer_id",
        (F.col("earlier") + 1).alias("version"),
        *[state[name].alias(name) for name in ATTRIBUTES],
        F.col("at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def spend_by_segment_at_event(
    customers: DataFrame, changes: DataFrame, marketing: DataFrame
) -> DataFrame:
    """Aggregate events, leads and cost by day and the customer's segment as of event time.

    The segment is null while the customer is unknown or deleted.
    """
    measures = ["events", "leads", "cost"]
    segments = _build_state_timeline(customers, changes).select(
        "customer_id",
        "at",
        F.lit(False).alias("is_event"),
        # The struct lets a null segment override an earlier one.
        F.struct(F.col("state.segment").alias("segment")).alias("becomes"),
    )
    events = marketing.select(
        "customer_id",
        F.col("event_ts").alias("at"),
        F.lit(True).alias("is_event"),
        F.lit(1).alias("events"),
        is_event_type("lead").cast("int").alias("leads"),
        "cost",
    )
    timeline = with_timeline_columns(
        union_by_name([segments, events]),
        HotKeys.of(
            union_by_name(
                [marketing.select("customer_id"), changes.select("customer_id")]
            )
        ),
        order=["at", "is_event"],
        looks={"then": PreviousValue(F.col("becomes"))},
        condense=lambda df: df.groupBy(*segments.columns).agg(*sum_columns(measures)),
    )
    return (
        timeline.filter("is_event")
        .groupBy(
            utc_date("at").alias("event_date"), F.col("then.segment").alias("segment")
        )
        .agg(*sum_columns(measures))
    )


def resolve_merged_customers(changes: DataFrame, marketing: DataFrame) -> DataFrame:
    """Resolve transitively merged ids to a single person and find that person's first lead.

    Returns one row per id involved in a merge. ``person_id`` is the smallest id in the component.
    """
    edges = changes.filter(F.isnotnull("merged_into"))
    components = connected_components(edges, "customer_id", "merged_into")
    members = materialize_to_parquet(
        components.withColumnRenamed("node", "customer_id")
    )
    leads = (
        marketing.filter(is_event_type("lead"))
        .groupBy("customer_id")
        .agg(F.min(lead_struct()).alias("lead"))
    )
    persons = (
        members.join(leads, "customer_id", "left")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("person_id"),
            F.count("*").alias("id_count"),
            F.min("lead").alias("lead"),
        )
    )
    return lookup_join(members, persons, on=["component"]).select(
        "customer_id",
        "person_id",
        "id_count",
        "lead.first_lead_ts",
        F.col("lead.campaign_id").alias("first_campaign_id"),
        channel_id("lead.channel").alias("first_channel_id"),
    )


def _build_state_timeline(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each customer ``state`` with its effective time ``at`` (null for the initial state)."""

    def build_state(exists: Column) -> Column:
        values = [F.when(exists, F.col(name)).alias(name) for name in ATTRIBUTES]
        return F.struct(exists.alias("exists"), *values).alias("state")

    initial_states = distinct_customers(customers).select(
        "customer_id", build_state(F.lit(True))
    )
    changed_states = get_latest_changes(changes, "changed_at").select(
        "customer_id", F.col("changed_at").alias("at"), build_state(~is_delete())
    )
    return union_by_name([initial_states, changed_states])
