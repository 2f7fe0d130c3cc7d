"""Daily lead forecasts from a weekly level, a trend and day-of-week seasonality.

Count noise scales with the square root of the count. A high-volume channel's forecast therefore
closely follows its own recent level, trend and seasonality, while a low-volume channel's shrinks
towards its long-term average and the seasonality pooled across all channels.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.domain import is_event_type
from leadtrail.functions.dates import utc_date
from leadtrail.functions.keys import channel_id
from leadtrail.functions.measures import total, sum_columns
from leadtrail.session import checkpoint_dataframe

# Weekly exponential decay factors, applied over the full history. LEVEL_DECAY is an upper bound.
LEVEL_DECAY = 0.8
TREND_DECAY = 0.75
WEEKDAY_DECAY = 0.95

# Priors: the scale of weekly drift and trend as fractions of the true level, and the number of
# leads at which a channel's own weekday profile has the same weight as the pooled profile.
LEVEL_DRIFT = 0.02
TREND_SPREAD = 0.01
WEEKDAY_PRIOR_LEADS = 5000


def daily_lead_forecast(
    marketing: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual leads per channel for ``horizon_days`` days from ``start_date``.

    The model is fitted on earlier events only, and days without leads count as 0.
    """
    week = F.floor(F.datediff("day", F.lit(start_date)) / 7)
    daily_leads = checkpoint_dataframe(
        marketing.filter(is_event_type("lead"))
        .groupBy("channel", utc_date("event_ts").alias("day"))
        .agg(F.count("*").alias("leads"))
    )
    history = daily_leads.withColumn("week", week).filter(F.col("week") < 0)

    horizon = F.sequence(
        F.lit(start_date), F.date_add(F.lit(start_date), horizon_days - 1)
    )
    weekly_forecast = F.greatest(F.col("level") + F.col("trend") * week, F.lit(0.0))
    return (
        _fit_trends(history)
        .join(_estimate_weekday_shares(history), "channel")
        .withColumn("day", F.explode(horizon))
        .join(daily_leads, ["channel", "day"], "left")
        .select(
            channel_id().alias("channel_id"),
            "day",
            F.coalesce("leads", F.lit(0)).alias("actual_leads"),
            F.round(weekly_forecast * F.get("shares", F.weekday("day")), 6).alias(
                "forecast_leads"
            ),
        )
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Estimate each channel's ``level`` (expected leads in week 0) and weekly ``trend``."""
    week, leads = F.col("week"), F.col("leads")
    weekly_leads = history.groupBy("channel", "week").agg(*sum_columns(["leads"]))
    calendar = history.groupBy("channel").agg(
        F.sequence(F.min(week), F.lit(-1)).alias("week")
    )
    weeks = calendar.withColumn("week", F.explode(week)).join(
        weekly_leads, ["channel", "week"], "left"
    )

    # Derive the decay factor from the steady-state Kalman filter for a random-walk level.
    weighted_leads = (1 - LEVEL_DECAY) * leads * F.pow(LEVEL_DECAY, -1 - week)
    signal_to_noise = LEVEL_DRIFT**2 * F.sum(weighted_leads).over(
        Window.partitionBy("channel")
    )
    decay = 1 + (signal_to_noise - F.sqrt(signal_to_noise**2 + 4 * signal_to_noise)) / 2
    weights = {
        "for_level": F.pow(F.least(decay, F.lit(LEVEL_DECAY)), -1 - week),
        "for_trend": F.pow(TREND_DECAY, -1 - week),
    }

    def weighted_mean(value: Column, weight_col: str = "for_trend") -> Column:
        return F.sum(value * F.col(weight_col)) / F.sum(weight_col)

    ridge_penalty = 1 / (
        TREND_SPREAD**2 * (weighted_mean(leads) + 1) * F.sum("for_trend")
    )
    covariance = weighted_mean(leads * week) - weighted_mean(leads) * weighted_mean(
        week
    )
    trend = covariance / (
        weighted_mean(week * week) - weighted_mean(week) ** 2 + ridge_penalty
    )
    level = weighted_mean(leads, "for_level") - trend * weighted_mean(week, "for_level")
    return (
        weeks.fillna({"leads": 0})
        .withColumns(weights)
        .groupBy("channel")
        .agg(level.alias("level"), trend.alias("trend"))
    )


def _estimate_weekday_shares(history: DataFrame) -> DataFrame:
    """Estimate each channel's ``shares`` of weekly leads by day, from Monday to Sunday."""
    weighted_leads = F.col("leads") * F.pow(WEEKDAY_DECAY, -1 - F.col("week"))
    counts = [
        total(F.when(F.weekday("day") == day, weighted_leads)) for day in range(7)
    ]
    week_total = total(weighted_leads)
    pooled = history.select(
        F.array(*[(n + 1) / (week_total + 7) for n in counts])
    ).scalar()
    channel_counts = history.groupBy("channel").agg(
        F.array(*counts).alias("counts"), week_total.alias("all")
    )

    def shrink_to_pooled(count: Column, pooled_share: Column) -> Column:
        return (count + WEEKDAY_PRIOR_LEADS * pooled_share) / (
            F.col("all") + WEEKDAY_PRIOR_LEADS
        )

    shares = F.zip_with("counts", "pooled", shrink_to_pooled).alias("shares")
    return channel_counts.withColumn("pooled", pooled).select("channel", shares)
