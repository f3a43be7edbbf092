"""A local severity model trained on logged classifications to reduce calls to the hosted model."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, lit

from issuemill.enrichment.classifiers import build_local_responses
from issuemill.enrichment.verdicts import SEVERITIES, severity_rank
from issuemill.learning.features import (
    class_probabilities,
    distinct_words,
    hashed,
    training_set,
)
from issuemill.learning.storage import load_model, save_model
from issuemill.sources.files import Folder

# Most hashed features never occur. The default smoothing of 1 would give them much of a small class's probability mass.
SMOOTHING = 0.1


@dataclass(frozen=True)
class SeverityModel:
    """Naive Bayes over title and body words. Training is a single aggregation regardless of the number of issues.

    Also implements the classifier interface used by the enrichment job.
    """

    fitted: NaiveBayesModel

    @classmethod
    def train(cls, issues: DataFrame) -> "SeverityModel":
        """Fit a model on the ``title``, ``body`` and ``severity`` columns."""
        examples = issues.select(
            distinct_words().alias("terms"), (severity_rank() - 1).alias("label")
        )
        return cls(
            NaiveBayes(smoothing=SMOOTHING).fit(training_set(examples, len(SEVERITIES)))
        )

    @classmethod
    def load(cls, folder: Folder) -> "SeverityModel":
        return cls(load_model(NaiveBayesModel, folder))

    def save(self, folder: Folder) -> None:
        save_model(self.fitted, folder)

    def predict(self, issues: DataFrame) -> DataFrame:
        """Add ``predicted_severity`` and its predicted probability as ``confidence``."""
        return self.fitted.transform(
            hashed(issues.withColumn("terms", distinct_words()))
        ).select(
            *issues.columns,
            lit(list(SEVERITIES))[col("prediction").cast("int")].alias(
                "predicted_severity"
            ),
            array_max(class_probabilities()).alias("confidence"),
        )

    def ask(self, issues: DataFrame) -> DataFrame:
        return build_local_responses(
            self.predict(issues),
            "local-naive-bayes",
            severity=col("predicted_severity"),
            confidence=col("confidence"),
            reasoning=lit(
                "The wording resembles that of earlier issues of this severity."
            ),
            evidence=lit(""),
        )
