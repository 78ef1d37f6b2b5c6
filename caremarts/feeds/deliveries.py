"""Read and write raw tables partitioned by batch name."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caremarts.schemas import STRING, table_schema
from caremarts.sources.parquet import scan_parquet, write_parquet


def write_batch(df: DataFrame, path: str, schema: StructType, batch_name: str) -> None:
    """Write a batch to the table at ``path``, matching columns by name.

    Each batch has its own partition, so other batches are unaffected and retrying an interrupted
    write is idempotent.
    """
    if not re.fullmatch(r"[\w.-]+", batch_name):
        raise ValueError(f"{batch_name!r} cannot be part of a folder name")
    write_parquet(df.select(*schema.names), f"{path}/batch_name={batch_name}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all batches, including the ``batch_name`` partition column."""
    return scan_parquet(spark, path, table_schema(*schema, batch_name=STRING))
