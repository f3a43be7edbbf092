"""Helpers for expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into the filter, so a string would be reparsed for every field
    that a filter or join references. Exploding a single-element array blocks pushdown for those filters only.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
