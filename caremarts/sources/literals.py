"""Small constant tables, such as a job's row counts."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from rows of strings and numbers.

    Unlike ``createDataFrame``, this does not start a Python worker.
    """
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    parsed = from_json(lit(rows_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(parsed))
