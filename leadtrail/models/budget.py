"""A marketing mix model that estimates account openings from daily spend per source.

    accounts = weekday baseline + sum over sources of max effect * adstock / (adstock + half saturation)

A source's adstock is its past spend with geometric daily decay. The half-saturation point is the
adstock at which it yields half its maximum effect. Spark aggregates the events to one row per day
and computes weekly Gram matrices for every candidate curve. The last weeks are held out for
testing, and the curve with the lowest error on the preceding validation weeks is selected.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.domain import ACCOUNT_OPENED, PAID_SOURCES
from leadtrail.functions.dates import utc_date
from leadtrail.functions.frames import union_by_name
from leadtrail.functions.measures import total
from leadtrail.operators.funnel import conversions
from leadtrail.session import checkpoint_dataframe

ADSTOCK_RATES = (0.0, 0.3, 0.5, 0.7, 0.85, 0.93, 0.96, 0.98, 0.99)
HALF_SATURATION_POINTS = (0.1, 0.25, 0.5, 1.0, 2.0, 4.0, 10.0, 30.0)
_BOOTSTRAP_SAMPLES = 100
_DAYS_PER_WEEK = 7


class ResponseCurve(NamedTuple):
    """Adstock and saturation parameters. ``half_point`` is a multiple of the source's mean daily spend."""

    carry_over: float
    half_point: float

    def is_at_edge(self) -> bool:
        """Return whether the curve is on a grid boundary beyond which a better fit may exist."""
        return (
            self.carry_over == ADSTOCK_RATES[-1]
            or self.half_point not in HALF_SATURATION_POINTS[1:-1]
        )


_CANDIDATE_CURVES = [
    ResponseCurve(*params) for params in product(ADSTOCK_RATES, HALF_SATURATION_POINTS)
]


def build_daily_series(
    marketing: DataFrame, products: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Return ``spend`` (an array over ``sources``) and conversions for each day with marketing events."""
    costs = marketing.groupBy(utc_date("event_ts").alias("day"), "source").agg(
        total("cost").cast("double").alias("cost")
    )
    accounts = conversions(products).select(utc_date(ACCOUNT_OPENED.ts).alias("day"))
    is_account = F.isnull("source")
    spend = [total(F.when(F.col("source") == name, F.col("cost"))) for name in sources]
    return (
        union_by_name([costs, accounts])
        .groupBy("day")
        .agg(
            F.array(*[F.greatest(cost, F.lit(0.0)) for cost in spend]).alias("spend"),
            F.count_if(is_account).alias("accounts"),
            F.bool_or(~is_account).alias("observed"),
        )
        .where("observed")
        .drop("observed")
    )


def budget_response_model(
    marketing: DataFrame,
    products: DataFrame,
    sources: Sequence[str] = PAID_SOURCES,
    holdout_weeks: int = 4,
    max_shift: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Return each source's fitted response and proposed spend, keeping the total budget fixed.

    Spend and accounts are per day. The proposal equalises marginal returns across sources, but
    limits each change to ``max_shift`` of current spend to avoid extrapolating to unobserved levels.
    ``holdout_rmse`` is the error on the last ``holdout_weeks``, which are excluded from both the
    evaluated fit and curve selection. ``proposed_low`` and ``proposed_high`` bound a 90% bootstrap
    interval, obtained by randomly reweighting weeks and reselecting the curve. Trust a change only
    if that interval excludes the current spend, the error is well below ``baseline_rmse`` (a
    weekday-only model), and the curve is not ``at_grid_edge``.
    """
    daily_series = checkpoint_dataframe(
        build_daily_series(marketing, products, sources)
    )
    mean_exprs = [
        F.coalesce(F.avg(F.col("spend")[i]), F.lit(0.0)) for i in range(len(sources))
    ]
    spend = np.array(daily_series.agg(*mean_exprs).collect()[0])
    weekly_grams = _compute_gram_matrices(daily_series, spend)

    def fit(
        week_weights: np.ndarray,
    ) -> tuple[ResponseCurve, list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the best curve, its Gram matrices per split, max effects and half-saturation points."""
        weighted = weekly_grams * week_weights[:, None, None]
        splits = np.split(weighted, [holdout_weeks, 2 * holdout_weeks], axis=1)
        test, validation, train = (split.sum(axis=1) for split in splits)
        best = min(
            range(len(_CANDIDATE_CURVES)),
            key=lambda i: _holdout_rmse(train[i], validation[i]),
        )
        curve = _CANDIDATE_CURVES[best]
        grams = [test[best], validation[best], train[best]]
        half_saturation = np.where(spend > 0, curve.half_point * spend, 1.0)
        return (
            curve,
            grams,
            _solve_nonnegative_least_squares(sum(grams))[_DAYS_PER_WEEK:],
            half_saturation,
        )

    curve, (test, *train_val_grams), max_effect, half_saturation = fit(
        np.ones(weekly_grams.shape[1])
    )
    proposed = _reallocate_budget(spend, max_effect, half_saturation, max_shift)
    resamples = np.random.default_rng(seed).exponential(
        size=(_BOOTSTRAP_SAMPLES, weekly_grams.shape[1])
    )
    bootstrap_proposals = [
        _reallocate_budget(spend, *fit(weights)[2:], max_shift) for weights in resamples
    ]
    low, high = np.quantile(bootstrap_proposals, [0.05, 0.95], axis=0)

    def repeat_per_source(value: float) -> pa.Array:
        return pa.array([value] * len(sources), pa.float64(), from_pandas=True)

    report = {
        "source": list(sources),
        "carry_over": repeat_per_source(curve.carry_over),
        "half_point_spend": curve.half_point * spend,
        "current_spend": spend,
        "current_accounts": max_effect * spend / (spend + half_saturation),
        "marginal_accounts_per_cost": max_effect
        * half_saturation
        / (spend + half_saturation) ** 2,
        "proposed_spend": proposed,
        "proposed_accounts": max_effect * proposed / (proposed + half_saturation),
        "proposed_low": low,
        "proposed_high": high,
        "holdout_rmse": repeat_per_source(_holdout_rmse(sum(train_val_grams), test)),
        "baseline_rmse": repeat_per_source(
            _holdout_rmse(sum(train_val_grams), test, use_spend=False)
        ),
        "at_grid_edge": [curve.is_at_edge()] * len(sources),
    }
    return marketing.sparkSession.createDataFrame(pa.table(report))


def _compute_gram_matrices(
    daily_series: DataFrame, mean_spend: np.ndarray
) -> np.ndarray:
    """Compute Z'Z per curve and week, latest week first, where Z = [weekdays, sources, accounts]."""
    adstock_rate = F.col("carry_over")
    source_indices = range(len(mean_spend))

    def compute_adstock(index: int) -> Column:
        def add_decayed_spend(acc: Column, record: Column) -> Column:
            weight = (1 - adstock_rate) * F.pow(
                adstock_rate, F.datediff("day", record["day"])
            )
            return acc + weight * record["spend"][index]

        return F.aggregate("history", F.lit(0.0), add_decayed_spend)

    def compute_response(index: int) -> Column:
        adstock = F.col("stocks")[index]
        half_saturation = F.col("half_point") * float(mean_spend[index])
        return F.coalesce(F.try_divide(adstock, adstock + half_saturation), F.lit(0.0))

    weekday_indicators = [
        (F.weekday("day") == day).cast("double") for day in range(_DAYS_PER_WEEK)
    ]
    terms = [
        *weekday_indicators,
        *map(compute_response, source_indices),
        F.col("accounts").cast("double"),
    ]
    week = F.floor(F.datediff(daily_series.select(F.max("day")).scalar(), "day") / 7)
    history = F.collect_list(F.struct("day", "spend")).over(Window.orderBy("day"))
    rows = (
        daily_series.withColumn("history", history)
        .withColumn("carry_over", F.explode(F.lit(list(ADSTOCK_RATES))))
        .withColumn("stocks", F.array(*map(compute_adstock, source_indices)))
        .withColumn("half_point", F.explode(F.lit(list(HALF_SATURATION_POINTS))))
        .select(*ResponseCurve._fields, week.alias("week"), F.array(*terms).alias("z"))
        .select("*", F.posexplode("z").alias("i", "left"))
        .groupBy(*ResponseCurve._fields, "week", "i")
        .agg(
            F.array(*[F.sum(F.col("left") * F.col("z")[j]) for j in range(len(terms))])
        )
        .collect()
    )
    week_to_index = {
        week: index for index, week in enumerate(sorted({row.week for row in rows}))
    }
    grams = np.zeros(
        (len(_CANDIDATE_CURVES), len(week_to_index), len(terms), len(terms))
    )
    for carry_over, half_point, week, i, values in rows:
        grams[
            _CANDIDATE_CURVES.index(ResponseCurve(carry_over, half_point)),
            week_to_index[week],
            i,
        ] = values
    return grams


def _solve_nonnegative_least_squares(
    gram: np.ndarray, use_spend: bool = True
) -> np.ndarray:
    """Solve least squares, dropping the most negative source coefficient until none is negative."""
    num_terms = len(gram) - 1
    active_set = list(range(num_terms if use_spend else _DAYS_PER_WEEK))
    while True:
        coefs = np.zeros(num_terms)
        coefs[active_set] = np.linalg.lstsq(
            gram[np.ix_(active_set, active_set)], gram[active_set, -1], rcond=1e-12
        )[0]
        min_index = _DAYS_PER_WEEK + coefs[_DAYS_PER_WEEK:].argmin()
        if coefs[min_index] >= 0:
            return coefs
        active_set.remove(min_index)


def _holdout_rmse(
    train_gram: np.ndarray, holdout_gram: np.ndarray, use_spend: bool = True
) -> float:
    residual = np.append(_solve_nonnegative_least_squares(train_gram, use_spend), -1.0)
    days = holdout_gram.diagonal()[:_DAYS_PER_WEEK].sum()
    return (
        float(np.sqrt(max(residual @ holdout_gram @ residual, 0.0) / days))
        if days
        else float("nan")
    )


def _reallocate_budget(
    spend: np.ndarray,
    max_effect: np.ndarray,
    half_saturation: np.ndarray,
    max_shift: float,
) -> np.ndarray:
    """Reallocate spend by bisecting for the common marginal return that uses the whole budget."""
    min_spend = spend * (1 - max_shift)
    max_spend = spend * (1 + max_shift)

    def allocate(marginal: float) -> np.ndarray:
        return np.clip(
            np.sqrt(max_effect * half_saturation / marginal) - half_saturation,
            min_spend,
            max_spend,
        )

    low, high = 1e-30, 1e30
    for _ in range(100):
        mid = np.sqrt(low * high)
        low, high = (mid, high) if allocate(mid).sum() > spend.sum() else (low, mid)
    proposed = allocate(high)
    # Budget left over once effective sources are capped is returned in proportion to each source's cut.
    cuts = np.maximum(spend - proposed, 0)
    return proposed + cuts * (spend.sum() - proposed.sum()) / (cuts.sum() or 1)
