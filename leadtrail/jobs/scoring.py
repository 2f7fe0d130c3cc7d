"""Train and save a propensity model, then score later records with the saved model."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtrail.functions.dates import day_start
from leadtrail.models.classifier import Classifier
from leadtrail.models.propensity import APPROVAL_CLASSIFIER, LEAD_CONVERSION_CLASSIFIER
from leadtrail.session import checkpoint_dataframe
from leadtrail.sources.files import child
from leadtrail.sources.tables import replace_table


@dataclass(frozen=True)
class ScoringPeriods:
    """Cutoff dates for the training set, the scoring set and its evaluation subset.

    To avoid label leakage, leave a full outcome window between ``train_before`` and
    ``score_from``, so that every training label is known before the scoring period starts.
    """

    train_before: date
    score_from: date
    judge_before: date


@dataclass(frozen=True)
class Scorer:
    """Trains and applies the model at ``<root>/<name>_model``. ``time`` is the event time column."""

    name: str
    classifier: Classifier
    time: str

    def train(self, dataset: DataFrame, root: str) -> None:
        """Fit the model on ``dataset`` and overwrite the saved model."""
        self.classifier.fit(dataset).write().overwrite().save(self._model_path(root))

    def score(self, dataset: DataFrame, root: str) -> DataFrame:
        """Return ``dataset`` with a ``score`` column from the saved model."""
        return self.classifier.score(
            LogisticRegressionModel.load(self._model_path(root)), dataset
        )

    def refresh(
        self, dataset: DataFrame, periods: ScoringPeriods, root: str
    ) -> DataFrame:
        """Train the model, write holdout metrics to ``<name>_quality`` and return the scores."""
        dataset = checkpoint_dataframe(dataset)
        event_time = F.col(self.time)
        self.train(dataset.filter(event_time < day_start(periods.train_before)), root)
        scored = self.score(
            dataset.filter(event_time >= day_start(periods.score_from)), root
        )
        holdout = scored.filter(event_time < day_start(periods.judge_before))
        replace_table(self.classifier.quality(holdout), root, f"{self.name}_quality")
        return scored

    def _model_path(self, root: str) -> str:
        return child(root, f"{self.name}_model")


LEAD_SCORER = Scorer(
    "lead_conversion", LEAD_CONVERSION_CLASSIFIER, time="first_lead_ts"
)
APPROVAL_SCORER = Scorer("approval", APPROVAL_CLASSIFIER, time="applied_ts")
