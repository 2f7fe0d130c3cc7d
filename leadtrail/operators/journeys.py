"""Customer journey analyses that depend on touchpoint order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.domain import ACCOUNT_OPENED, CARD_OPENED, TOUCH_TYPES, is_event_type
from leadtrail.functions.chains import compute_absorption_probabilities
from leadtrail.functions.frames import union_by_name
from leadtrail.functions.keys import channel_id
from leadtrail.functions.measures import safe_divide, total, sum_columns
from leadtrail.functions.skew import HotKeys, lookup_join
from leadtrail.functions.timeline import (
    Condense,
    PreviousValue,
    with_timeline_columns,
    drop_repeats,
)
from leadtrail.session import checkpoint_dataframe


def build_journey_steps(
    marketing: DataFrame,
    products: DataFrame,
    state_col: str,
    reduce_steps: Condense | None = None,
) -> DataFrame:
    """Build each customer's sequence of marketing ``state_col`` values, up to conversion.

    Touches are ordered by time, then value, and consecutive equal values collapse into one step.
    A converted customer's journey ends with a step where ``won`` is true and ``state`` is null.
    Output columns are customer_id, event_ts, won, state and ``previous`` (the preceding state,
    null for the first step). If given, ``reduce_steps`` reduces each customer's steps within the
    task that produced them.
    """
    touches = marketing.filter(is_event_type(*TOUCH_TYPES)).select(
        "customer_id",
        "event_ts",
        F.lit(False).alias("won"),
        F.col(state_col).alias("state"),
    )
    account_openings = products.filter(ACCOUNT_OPENED.matches()).select(
        "customer_id", "event_ts", F.lit(True).alias("won")
    )
    events = union_by_name([touches, account_openings])
    timeline_cols = {
        "previous": PreviousValue(F.col("state")),
        "over": PreviousValue(F.when(F.col("won"), True)),
    }
    state_changed = ~F.col("state").eqNullSafe(F.col("previous"))

    def extract_steps(timeline: DataFrame) -> DataFrame:
        steps = timeline.filter(F.isnull("over") & state_changed).drop("over")
        return reduce_steps(steps) if reduce_steps else steps

    hot_keys = HotKeys.of(events)
    order_cols = ["event_ts", "won", "state"]
    return with_timeline_columns(
        events,
        hot_keys,
        order_cols,
        timeline_cols,
        condense=drop_repeats,
        finish=extract_steps,
    )


def conversion_paths(
    marketing: DataFrame, products: DataFrame, length: int = 5
) -> DataFrame:
    """Count customers and conversions per path (traffic sources of the last ``length`` steps)."""
    last_steps = build_journey_steps(
        marketing, products, "source", partial(_get_last_steps, length=length)
    )
    sources = F.reverse(F.slice(F.sort_array("steps")["state"], 1, length))
    return (
        last_steps.groupBy(F.array_join(sources, " > ").alias("path"))
        .agg(F.count("*").alias("customers"), F.count_if("won").alias("conversions"))
        .withColumn("conversion_rate", safe_divide("conversions", "customers"))
    )


def markov_attribution(marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Attribute accounts to campaigns using a first-order Markov chain of all journeys.

    A campaign's removal effect is the fraction of conversion probability lost if reaching it ends
    the journey. It equals P(visit campaign) * P(convert from campaign) / P(convert), so solving
    the chain once gives all removal effects. Accounts are allocated in proportion to them.
    """
    transitions = checkpoint_dataframe(
        _count_transitions(build_journey_steps(marketing, products, "campaign_id"))
    )
    total_conversions = (
        transitions.filter(F.isnull("state")).select(total("moves")).scalar()
    )
    campaigns = (
        transitions.dropna(subset="state")
        .groupBy("state")
        .agg(F.sum("moves").alias("visits"), *sum_columns(["customers"]))
    )
    transition_probs = (
        transitions.withColumnsRenamed({"state": "target", "previous": "state"})
        .join(campaigns.select("state", "visits"), "state")
        .select("state", "target", safe_divide("moves", "visits").alias("chance"))
    )

    effect = F.col("removal_effect")
    lost_conversions = F.col("visits") / F.col("own_visits") * F.col("success")
    effects = campaigns.join(
        compute_absorption_probabilities(transition_probs), "state", "left"
    ).select(
        F.col("state").alias("campaign_id"),
        "customers",
        F.coalesce(safe_divide(lost_conversions, total_conversions), F.lit(0.0)).alias(
            "removal_effect"
        ),
    )
    share = F.coalesce(
        safe_divide(effect, effects.select(F.sum(effect)).scalar()), F.lit(0.0)
    )
    return effects.withColumn("attributed_accounts", share * total_conversions)


def ordered_funnel(marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Count customers who reach impression, click, lead, account and card in that order.

    Customers are grouped by the channel and device of their first impression. Each step is the
    earliest matching event at or after the previous step, and a missed step ends the funnel.
    """
    later_steps = {
        "click": marketing.filter(is_event_type("click")),
        "lead": marketing.filter(is_event_type("lead")),
        "account": products.filter(ACCOUNT_OPENED.matches()),
        "card": products.filter(CARD_OPENED.matches()),
    }
    first_impression = F.min(
        F.struct(F.col("event_ts").alias("impression"), "channel", "device")
    )
    progress = (
        marketing.filter(is_event_type("impression"))
        .groupBy("customer_id")
        .agg(first_impression.alias("entry"))
        .select("customer_id", "entry.*")
    )
    steps = ["impression", *later_steps]
    for previous_step, (step, events) in zip(steps, later_steps.items()):
        eligible_ts = F.when(
            F.col("event_ts") >= F.col(previous_step), F.col("event_ts")
        )
        progress = (
            lookup_join(events.select("customer_id", "event_ts"), progress, "right")
            .groupBy(*progress.columns)
            .agg(F.min(eligible_ts).alias(step))
        )
    return progress.groupBy(channel_id().alias("channel_id"), "device").agg(
        *[F.count(step).alias(f"reached_{step}") for step in steps]
    )


def _get_last_steps(steps: DataFrame, length: int) -> DataFrame:
    """Return each customer's ``won`` flag and last ``steps``, each with its ``recency`` rank."""
    order_cols = ["event_ts", "won", "state"]
    recency_window = Window.partitionBy("customer_id").orderBy(*map(F.desc, order_cols))
    # Spark applies the row_number limit in each task before the shuffle, so even a very long
    # journey shuffles only a few rows.
    return (
        steps.withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= length + 1)
        .groupBy("customer_id")
        .agg(
            F.collect_list(F.when(~F.col("won"), F.struct("recency", "state"))).alias(
                "steps"
            ),
            F.bool_or("won").alias("won"),
        )
    )


def _count_transitions(steps: DataFrame) -> DataFrame:
    """Count state transitions as ``moves``, counting ``customers`` once per target state."""
    inbound_rank = F.row_number().over(
        Window.partitionBy("customer_id", "state").orderBy("previous")
    )
    return (
        steps.groupBy("customer_id", "previous", "state")
        .agg(F.count("*").alias("moves"))
        .withColumn("customers", (inbound_rank == 1).cast("long"))
        .groupBy("previous", "state")
        .agg(*sum_columns(["moves", "customers"]))
    )
