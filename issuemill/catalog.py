"""Registry of queries by name. Each query takes a SparkSession and a dataset directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from issuemill.analytics import queries as analytics
from issuemill.enrichment import queries as enrichment
from issuemill.history import queries as history
from issuemill.learning import queries as learning
from issuemill.models import queries as models
from issuemill.plans import queries as plans
from issuemill.quality import queries as quality
from issuemill.sources import queries as sources
from issuemill.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        sources,
        models,
        plans,
        quality,
        enrichment,
        history,
        analytics,
        learning,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
