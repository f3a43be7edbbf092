"""Helpers for writing DataFrames and creating empty or constant ones."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def write_with_metrics(
    df: DataFrame, path: str, *metrics: Column, partition_by: str | None = None
) -> tuple:
    """Append ``df`` to a Parquet folder and return the aggregate ``metrics``, computed in the same pass."""
    observation = Observation()
    metric_names = [f"measure_{i}" for i in range(len(metrics))]
    if metrics:
        df = df.observe(
            observation,
            *(metric.alias(name) for metric, name in zip(metrics, metric_names)),
        )
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.mode("append").parquet(path)
    return tuple(observation.get[name] for name in metric_names)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def constant_frame(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame from constant ``columns`` without starting a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(*columns)
