"""Score text toxicity by the likelihood ratio between toxic and non-toxic language models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtrail.llm.kneser_ney import (
    BLOCK_TERMS,
    ClassModels,
    fit_class_models,
    with_log_ratio,
)
from leadtrail.session import Scratch

THRESHOLD = 0.5

# Calibration bins log ratios at this width to bound the number of rows collected to the driver.
_RATIO_STEP = 1e-3
_L2_PENALTY = 1e-3
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits for the labelled training data.

    Each class is hash-sampled to at most about ``max_rows_per_class`` ids, so the labels can be
    broadcast-joined to the texts. The majority class is downsampled to at most ``max_imbalance``
    times the size of the minority class, but never below ``min_rows_per_class`` rows.
    """

    max_rows_per_class: int = 500_000
    min_rows_per_class: int = 5_000
    max_imbalance: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and a linear calibration from per-word log ratio to log-odds."""

    models: ClassModels | None
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null labels and ids are ignored, and an id with both labels is treated as toxic. If either
    class has no text containing words, the model is untrained and scores every text 0.
    """
    with Scratch() as scratch:
        sampled_labels = F.broadcast(_sample_labels(labels, config))
        examples = scratch.store(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        )
        models = fit_class_models(examples)
        if models is None:
            return ToxicityModel(None)
        ratio_bin = F.round(F.col("log_ratio") / _RATIO_STEP).alias("step")
        scored = with_log_ratio(examples, models)
        histogram = scored.groupBy(ratio_bin, "marked").agg(F.sum("weight")).collect()
    bins, targets, weights = np.array(
        sorted(x for x in histogram if x.step is not None)
    ).T
    return ToxicityModel(
        models, *_fit_logistic_regression(bins * _RATIO_STEP, targets, weights)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Add ``log_ratio`` (toxic minus non-toxic log-likelihood per word) and ``score`` (0 to 1).

    The score depends only on the full text, so identical texts get identical scores. Null texts
    and texts without words get a null ratio and a score of 0. The texts are scanned once per
    ``block_terms`` model terms, which limits the broadcast size without affecting scores.
    """
    if model.models is None:
        scored = docs.withColumn("log_ratio", F.lit(None).cast("double"))
    else:
        scored = with_log_ratio(docs, model.models, block_terms)
    probability = 1 / (1 + F.exp(-(model.slope * F.col("log_ratio") + model.intercept)))
    return scored.withColumn("score", F.coalesce(probability, F.lit(0.0)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("original")), model)
    return scored.filter(F.col("score") < threshold).select("original.*")


def _sample_labels(labels: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return sampled ids with their label (``marked``) and inverse-probability ``weight``."""
    classes = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("marked"))
    )
    sizes = classes.agg(
        *[F.count_if(F.col("marked") == value) for value in (0, 1)]
    ).first()
    balanced_size = max(config.max_imbalance * min(sizes), config.min_rows_per_class)
    target_size = min(balanced_size, config.max_rows_per_class)
    weight = F.lit([max(size / target_size, 1.0) for size in sizes])[F.col("marked")]
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    return classes.withColumn("weight", weight).filter(
        uniform_hash * F.col("weight") < 1
    )


def _fit_logistic_regression(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression by damped Newton steps and return slope and intercept."""
    design, coef = np.column_stack([x, np.ones_like(x)]), np.zeros(2)

    def loss(coef: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * y) * (design @ coef))
            + _L2_PENALTY * coef @ coef / 2
        )

    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design @ coef / 2)
        gradient = design.T @ (weights * (probs - y)) + _L2_PENALTY * coef
        hessian = design.T * (
            weights * probs * (1 - probs)
        ) @ design + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coef = min((coef - step / 2**halvings for halvings in range(12)), key=loss)
    return float(coef[0]), float(coef[1])
