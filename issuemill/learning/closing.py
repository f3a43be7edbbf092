"""Predict whether an issue will be closed soon, using features available when it is opened."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    lit,
    try_divide,
    unix_micros,
)

from issuemill.functions.dates import DAY_MICROS, load_time_to_timestamp
from issuemill.learning.features import (
    class_probabilities,
    distinct_words,
    hashed,
    training_set,
)
from issuemill.learning.storage import load_model, save_model
from issuemill.sources.files import Folder

# Non-text features available when an issue is opened.
CATEGORICAL_FEATURES = (
    "user_type",
    "author_association",
    "is_pull_request",
    "repository",
)

# Probabilities that are equal when rounded to this many decimals count as ties in the ROC AUC.
_ROC_DECIMALS = 5


def label_observed_outcomes(issues: DataFrame, horizon_days: int) -> DataFrame:
    """Build examples with ``terms`` and a ``label`` indicating whether the issue was closed within ``horizon_days``.

    Issues younger than the horizon at their last load are excluded. Keeping only the closed ones among them would
    bias recent issues toward fast closure.
    """
    deadline = unix_micros("created_at") + horizon_days * DAY_MICROS
    categorical_terms = array(
        *(format_string(f"{name}=%s", name) for name in CATEGORICAL_FEATURES)
    )
    return issues.filter(
        deadline <= unix_micros(load_time_to_timestamp("ingestion_timestamp"))
    ).select(
        "issue_id",
        "created_at",
        concat(categorical_terms, distinct_words()).alias("terms"),
        coalesce(unix_micros("closed_at") <= deadline, lit(False)).alias("label"),
    )


def train(examples: DataFrame, model_folder: Folder) -> None:
    """Fit and save a logistic regression. Features are unscaled, so regularization penalizes rare words the most."""
    estimator = LogisticRegression(maxIter=15, regParam=0.02, standardization=False)
    save_model(estimator.fit(training_set(examples, class_count=2)), model_folder)


def predict(examples: DataFrame, model_folder: Folder) -> DataFrame:
    predictions = load_model(LogisticRegressionModel, model_folder).transform(
        hashed(examples)
    )
    return predictions.select(
        "issue_id", "label", class_probabilities()[1].alias("probability")
    )


def compute_roc_auc(predictions: DataFrame) -> float | None:
    """Compute the area under the ROC curve, or return ``None`` if either class is absent."""
    class_counts = predictions.groupBy(
        F.round("probability", _ROC_DECIMALS).alias("step")
    ).agg(
        count_if("label").cast("double").alias("closed"),
        count_if(~col("label")).alias("open"),
    )
    negatives_below = F.sum("open").over(Window.orderBy("step")) - col("open") / 2
    auc = try_divide(
        F.sum(col("closed") * col("outranked")), F.sum("closed") * F.sum("open")
    )
    return class_counts.withColumn("outranked", negatives_below).agg(auc).first()[0]
