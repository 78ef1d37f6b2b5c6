"""Parquet I/O. Reads always use an explicit schema."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory."""
    return spark.read.schema(schema).parquet(path)


def write_parquet(df: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Overwrite ``path`` with ``df`` and return the given metrics over the written rows.

    The metrics are observed during the write, so they need no second pass.
    """
    if not metrics:
        df.write.parquet(path, mode="overwrite")
        return {}
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    df.observe(observation, *metric_columns).write.parquet(path, mode="overwrite")
    return observation.get


def write_and_reload(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and read the written table back."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return scan_parquet(df.sparkSession, path, df.schema).select(*df.columns)
