"""Train and apply each model on a dataset. Scores on later, held-out issues are logged and stored in the warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.analytics.labels import with_label_names
from issuemill.enrichment.verdicts import get_latest_severities
from issuemill.learning import closing, forecast, label_rules
from issuemill.learning.severity import SeverityModel
from issuemill.learning.storage import report_score
from issuemill.models.entities import ISSUES, LABELS
from issuemill.models.silver import current
from issuemill.sources.dataset import Dataset
from issuemill.sources.scratch import materialize, materialize_with_metrics
from issuemill.sources.warehouse import Warehouse

TRAIN_BEFORE = datetime(2024, 1, 1)


def forecast_issue_inflow(
    spark: SparkSession,
    data_dir: str,
    first_monday: date = date(2024, 1, 1),
    fitted_weeks: int = 52,
    forecast_weeks: int = 8,
) -> DataFrame:
    """Fit a linear trend to each repository's weekly new issues and return forecasts alongside actual counts."""
    issues = current(
        Dataset(spark, data_dir).bronze, ISSUES, "repository", "created_at"
    )
    return forecast.forecast_inflow(issues, first_monday, fitted_weeks, forecast_weeks)
