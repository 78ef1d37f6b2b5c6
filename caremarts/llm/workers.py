"""Helpers for running NumPy and Arrow code in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caremarts.sources.files import hadoop_path
from caremarts.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-workers.zip"

# Intermediate arrays use roughly a dozen times the memory of the input text, so keep batches small.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size.

    A batch size already set on the session is preserved. Batch size never affects results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    # If the package is not a directory, it was already submitted to Spark as an archive.
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    file_system, path = hadoop_path(spark, f"{new_scratch_path(spark)}/{_ARCHIVE_NAME}")
    stream = file_system.create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(path).toString())


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Mapping],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to Arrow batches of ``source``.

    ``compute`` returns a mapping from column name to values. Existing columns with those names
    are overwritten, and the others stay in the JVM.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def compute_udf(batch: pa.Array) -> pa.Array:
        values = compute(batch)
        arrays = [pa.array(values[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    result = compute_udf(source)
    return df.withColumns({name: result[name] for name in schema.names})
