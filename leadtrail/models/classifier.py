"""Logistic regression on hashed features, with evaluation metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.functions.frames import constant_rows, union_by_name
from leadtrail.functions.measures import safe_divide, total
from leadtrail.session import checkpoint_dataframe

_NUM_HASHED_FEATURES = 2**14
_EXAMPLES_PER_TASK = 500_000
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class Classifier:
    """Estimates the probability that the boolean column ``label`` is true.

    String and boolean ``features`` are categorical and numeric ones are continuous. Hashing needs
    no vocabulary, so unseen values and nulls carry no weight. ``prior_spread`` is the prior standard
    deviation of the log-odds coefficients; this L2 regularisation avoids overfitting rare categories.
    """

    label: str
    features: Sequence[str]
    prior_spread: float = 0.5

    def fit(self, examples: DataFrame) -> LogisticRegressionModel:
        """Train on ``examples``, aggregating duplicates into weighted rows in a deterministic order."""
        # One featureless example per class acts as a prior on the intercept. It keeps the
        # fit defined when the training set is empty or contains a single class.
        prior = constant_rows(examples.sparkSession, self.label, [False, True])
        columns = [*self.features, self.label]
        weighted_examples = checkpoint_dataframe(
            union_by_name([examples, prior]).groupBy(*columns).count()
        )
        num_rows, total_weight = weighted_examples.agg(
            F.count("*"), F.sum("count")
        ).collect()[0]
        training = (
            weighted_examples.repartition(
                math.ceil(num_rows / _EXAMPLES_PER_TASK), *columns
            )
            .sortWithinPartitions(*columns)
            .withColumn("label", F.col(self.label).cast("double"))
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=1 / (self.prior_spread**2 * total_weight),
            standardization=False,
        )
        return regression.fit(self._hashed(training))

    def score(self, model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
        """Return ``df`` with the predicted probability in a ``score`` column."""
        probability = vector_to_array(F.col("probability"))[1]
        return model.transform(self._hashed(df)).select(
            *df.columns, probability.alias("score")
        )

    def quality(self, scored: DataFrame) -> DataFrame:
        """Return one row of metrics: cases, positive_share, mean_score, brier_score and auc.

        ROC AUC is computed from a histogram of the scores to avoid sorting the full dataset.
        """
        label, score = F.col(self.label), F.col("score")
        bins = scored.groupBy(F.floor(score * _SCORE_BINS).alias("bin")).agg(
            F.count_if(label).alias("positives"),
            F.count_if(~label).alias("negatives"),
            F.sum(score).alias("scores"),
            F.sum((score - label.cast("double")) ** 2).alias("errors"),
        )
        positives = F.col("positives")
        negatives = F.col("negatives")
        negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
        num_examples = total(positives + negatives)
        num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
        return bins.withColumn("beaten", negatives_below).agg(
            num_examples.alias("cases"),
            safe_divide(F.sum(positives), num_examples).alias("positive_share"),
            safe_divide(F.sum("scores"), num_examples).alias("mean_score"),
            safe_divide(F.sum("errors"), num_examples).alias("brier_score"),
            safe_divide(F.sum(positives * F.col("beaten")), num_pairs).alias("auc"),
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        hasher = FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        return hasher.transform(df)
