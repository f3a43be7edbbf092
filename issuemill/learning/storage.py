"""Persist fitted models and their evaluation scores. An interrupted save leaves the previous model usable."""

import logging
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql.functions import current_timestamp, lit

from issuemill.sources.commits import committing, read_latest_state
from issuemill.sources.files import Folder
from issuemill.sources.frames import constant_frame
from issuemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Model = TypeVar("Model", bound=MLReadable)


def save_model(model: MLWritable, folder: Folder) -> None:
    with committing(
        folder, "replace", replacing=read_latest_state(folder).live
    ) as version:
        model.save(version.folder.child("model"))


def load_model(model_class: type[Model], folder: Folder) -> Model:
    """Load the most recently saved model from ``folder``."""
    versions = read_latest_state(folder).live
    if not versions:
        raise FileNotFoundError(f"No model has been saved to {folder.uri}.")
    return model_class.load(folder.child(f"{versions[-1].folder_name}/model"))


def report_score(
    warehouse: Warehouse, model_name: str, metric: str, score: float | None
) -> None:
    """Log a model's score on held-out issues and append it to the ``model_scores`` audit table."""
    log.info("Model %s: %s is %s", model_name, metric, score)
    score_df = constant_frame(
        warehouse.spark,
        lit(model_name),
        lit(metric),
        lit(score).cast("double"),
        current_timestamp(),
    )
    warehouse.audit("model_scores").append(
        score_df.toDF("model", "metric", "score", "scored_at")
    )
