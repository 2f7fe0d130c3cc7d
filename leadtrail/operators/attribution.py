"""Alternatives to first-lead attribution that credit account openings to the preceding touches.

A customer converts at their first account opening. The lookback window is unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.domain import ACCOUNT_OPENED, SOURCES, TOUCH_TYPES, is_event_type
from leadtrail.functions.dates import MICROS_PER_HOUR, micros_between
from leadtrail.functions.frames import union_by_name, explode_records
from leadtrail.functions.keys import channel_id
from leadtrail.functions.measures import safe_divide, total, sum_columns
from leadtrail.functions.skew import HotKeys, lookup_join
from leadtrail.functions.timeline import PreviousValue, with_timeline_columns
from leadtrail.operators.funnel import conversions, lead_struct
from leadtrail.operators.journeys import markov_attribution
from leadtrail.session import checkpoint_dataframe

# A double underflows to 0 after about a thousand halvings.
_HALVINGS_PER_ERA = 512
_MAX_SHAPLEY_PLAYERS = 12


def last_touch_attribution(marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Return each converted customer's last click or lead up to conversion, and their first lead.

    As with first leads, timestamp ties are broken by the smallest campaign and channel.
    """
    touches = marketing.filter(is_event_type("click", "lead")).drop(
        "source", "device", "cost"
    )
    age = micros_between("event_ts", ACCOUNT_OPENED.ts)
    candidate = F.when(
        age >= 0, F.struct(age.alias("age"), "campaign_id", "channel", "event_ts")
    )
    return (
        lookup_join(touches, conversions(products), "right")
        .groupBy("customer_id", ACCOUNT_OPENED.ts)
        .agg(
            F.min(candidate).alias("last"),
            F.min(F.when(is_event_type("lead"), lead_struct())).alias("first"),
        )
        .select(
            "customer_id",
            ACCOUNT_OPENED.ts,
            F.col("last.event_ts").alias("last_touch_ts"),
            F.col("last.campaign_id").alias("last_campaign_id"),
            channel_id("last.channel").alias("last_channel_id"),
            F.col("first.campaign_id").alias("first_campaign_id"),
        )
    )


def deduplicate_leads(leads: DataFrame) -> DataFrame:
    """Deduplicate leads by customer and timestamp, keeping the smallest campaign and channel."""
    return (
        leads.groupBy("customer_id", "event_ts")
        .agg(F.min(F.struct("campaign_id", "channel")).alias("credited"))
        .select("customer_id", "event_ts", "credited.*")
    )


def match_openings_to_leads(
    openings: DataFrame, leads: DataFrame, look_back_hours: int
) -> DataFrame:
    """As-of join each account opening to the customer's latest lead within the lookback window.

    ``openings`` must be unique on customer_id and event_ts. ``leads`` is the output of
    :func:`deduplicate_leads`.
    """
    events = union_by_name(
        [
            leads.withColumn("is_opening", F.lit(False)),
            openings.select("customer_id", "event_ts", F.lit(True).alias("is_opening")),
        ]
    )
    lead = F.when(~F.col("is_opening"), F.struct("event_ts", "campaign_id", "channel"))
    timeline = with_timeline_columns(
        events,
        HotKeys.of(events),
        ["event_ts", "is_opening"],
        {"lead": PreviousValue(lead)},
    )
    is_recent = (
        micros_between("lead.event_ts", "event_ts") <= look_back_hours * MICROS_PER_HOUR
    )
    matched_lead = F.when(is_recent, F.col("lead"))
    return timeline.filter("is_opening").select(
        "customer_id",
        F.col("event_ts").alias("opened_ts"),
        matched_lead["event_ts"].alias("lead_ts"),
        matched_lead["campaign_id"].alias("campaign_id"),
        channel_id(matched_lead["channel"]).alias("channel_id"),
    )


def multi_touch_attribution(
    marketing: DataFrame,
    products: DataFrame,
    half_life_hours: float = 168,
    endpoint_share: float = 0.4,
) -> DataFrame:
    """Attribute each conversion to campaigns and channels under three multi-touch models.

    The linear model splits the credit equally. The position-based model gives ``endpoint_share``
    each to the first and last touch and splits the rest equally among the middle touches. The
    time-decay model weights touches by recency.

    Individual touches are never sorted: the models only need a count, the first and last
    timestamps and a weight per customer, campaign and channel.
    """
    events = marketing.filter(is_event_type(*TOUCH_TYPES))
    touches = lookup_join(
        events.select("customer_id", "event_ts", "campaign_id", "channel"),
        conversions(products),
    )
    half_lives = micros_between("event_ts", ACCOUNT_OPENED.ts) / (
        half_life_hours * MICROS_PER_HOUR
    )
    # Sum weights relative to their era (a bucket of half-lives) so old touches do not underflow.
    era = F.floor(half_lives / _HALVINGS_PER_ERA).alias("era")
    touch_stats = (
        touches.filter(F.col("event_ts") <= F.col(ACCOUNT_OPENED.ts))
        .groupBy("customer_id", "campaign_id", "channel", era)
        .agg(
            F.count("*").alias("touches"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.sum(F.pow(0.5, half_lives % _HALVINGS_PER_ERA)).alias("weight"),
        )
    )

    customer_window = Window.partitionBy("customer_id")
    first_touch, last_touch = (
        F.struct(ts, "campaign_id", "channel") for ts in ("first_ts", "last_ts")
    )
    era_offset = F.col("era") - F.min("era").over(customer_window)
    journey_stats = touch_stats.withColumns(
        {
            "journey_touches": F.sum("touches").over(customer_window),
            "ends": (first_touch == F.min(first_touch).over(customer_window)).cast(
                "int"
            )
            + (last_touch == F.max(last_touch).over(customer_window)).cast("int"),
            "weight": F.col("weight") * F.pow(0.5, era_offset * _HALVINGS_PER_ERA),
        }
    ).withColumn("decay", F.col("weight") / F.sum("weight").over(customer_window))

    n_touches = F.col("touches")
    n_total = F.col("journey_touches")
    n_ends = F.col("ends")
    u_shaped = n_ends * endpoint_share + (n_touches - n_ends) * (
        1 - 2 * endpoint_share
    ) / (n_total - 2)
    position_credit = F.when(n_total < 3, n_touches / n_total).otherwise(u_shaped)
    return journey_stats.groupBy("campaign_id", channel_id().alias("channel_id")).agg(
        F.sum(n_touches).alias("touches"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(n_touches / n_total).alias("linear_credit"),
        F.sum(position_credit).alias("position_credit"),
        F.sum("decay").alias("decay_credit"),
    )


def shapley_attribution(
    marketing: DataFrame, products: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Split the overall conversion rate among traffic sources by their exact Shapley values.

    A coalition's value is the conversion rate of customers whose pre-conversion touches all came
    from sources in that coalition. Source sets are encoded as bitmasks, so one pass over the
    events reduces them to at most ``2 ** len(sources)`` rows.
    """
    n_players = len(sources)
    if not 0 < n_players <= _MAX_SHAPLEY_PLAYERS:
        raise ValueError(
            f"exact Shapley values need 1 to {_MAX_SHAPLEY_PLAYERS} sources"
        )

    coalition = F.col("coalition")
    source_set = F.col("source_set")
    is_exact_match = coalition == source_set
    coalition_values = (
        _customers_by_source_set(marketing, products, sources)
        .withColumn(
            "coalition", F.explode(F.sequence(F.lit(1), F.lit(2**n_players - 1)))
        )
        .filter(source_set.bitwiseAND(coalition) == source_set)
        .groupBy("coalition")
        .agg(
            safe_divide(F.sum("conversions"), F.sum("customers")).alias("worth"),
            F.sum(F.when(is_exact_match, F.col("customers"))).alias("customers"),
            F.sum(F.when(is_exact_match, F.col("conversions"))).alias("conversions"),
        )
    )

    # Probability that exactly a given set of k other players precedes a player in a random order.
    shapley_weights = F.lit(
        [1 / (n_players * comb(n_players - 1, k)) for k in range(n_players)]
    )
    size = F.bit_count(coalition)

    def build_source_record(bit: int, source: str) -> dict[str, Column | str]:
        is_member = coalition.bitwiseAND(1 << bit) != 0
        weight = F.when(is_member, F.get(shapley_weights, size - 1)).otherwise(
            -F.get(shapley_weights, size)
        )
        return {
            "source": source,
            "customers": total(F.when(is_member, F.col("customers"))),
            "conversions": total(F.when(is_member, F.col("conversions"))),
            "shapley_value": total(weight * F.col("worth")),
        }

    return coalition_values.agg(
        explode_records(
            build_source_record(bit, source) for bit, source in enumerate(sources)
        )
    )


def compare_attribution_models(marketing: DataFrame, products: DataFrame) -> DataFrame:
    """Return the accounts credited to each campaign, with one column per attribution model.

    First-lead attribution favors campaigns that start journeys, and last-touch favors those that
    end them. Column totals differ because each model only credits customers with eligible touches.
    """
    single_touch = checkpoint_dataframe(
        last_touch_attribution(marketing, products)
        .groupBy("first_campaign_id", "last_campaign_id")
        .count()
    )
    multi_touch_columns = ["linear_credit", "position_credit", "decay_credit"]
    markov = markov_attribution(marketing, products)
    credits = [
        single_touch.select("first_campaign_id", "count").toDF(
            "campaign_id", "first_lead_credit"
        ),
        single_touch.select("last_campaign_id", "count").toDF(
            "campaign_id", "last_touch_credit"
        ),
        multi_touch_attribution(marketing, products).select(
            "campaign_id", *multi_touch_columns
        ),
        markov.select(
            "campaign_id", F.col("attributed_accounts").alias("markov_credit")
        ),
    ]
    all_credits = union_by_name(credits).dropna(subset="campaign_id")
    return all_credits.groupBy("campaign_id").agg(*sum_columns(all_credits.columns[1:]))


def _customers_by_source_set(
    marketing: DataFrame, products: DataFrame, sources: Sequence[str]
) -> DataFrame:
    source = F.col("source")
    opened_ts = F.col(ACCOUNT_OPENED.ts)
    first_touches = F.array(
        *[F.min(F.when(source == name, F.col("event_ts"))) for name in sources]
    )

    def encode_source_bit(bit: int) -> Column:
        first_ts = F.col("first_touches")[bit]
        return F.when(first_ts <= F.coalesce(opened_ts, first_ts), 1 << bit).otherwise(
            0
        )

    return (
        marketing.filter(is_event_type(*TOUCH_TYPES) & source.isin(*sources))
        .groupBy("customer_id")
        .agg(first_touches.alias("first_touches"))
        .join(conversions(products), "customer_id", "left")
        .groupBy(sum(map(encode_source_bit, range(len(sources)))).alias("source_set"))
        .agg(F.count("*").alias("customers"), F.count(opened_ts).alias("conversions"))
        .filter(F.col("source_set") > 0)
    )
