"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor, and tells the planner its true size.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession

from caremarts.session import defaulting_to
from caremarts.sources.files import hadoop_path
from caremarts.sources.parquet import scan_parquet, write_parquet

# Shuffle files are not needed once a table is written, but would otherwise remain until the JVM
# runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# The tables written so far by the innermost running function decorated with ``cleans_up``.
_scratch_tables: ContextVar[list["ScratchTable"]] = ContextVar("written")


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="caremarts-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage, grouped by Spark application."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark)}/caremarts-{app_id}/{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or a new scratch path otherwise."""
    return output_dir or new_scratch_path(spark)


class ScratchTable:
    """A DataFrame materialized to a new scratch directory.

    ``rows`` reads it back, and ``metrics`` holds the aggregates observed during the write.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        self._spark = df.sparkSession
        self._path = new_scratch_path(self._spark)
        _scratch_tables.get([]).append(self)
        with defaulting_to(self._spark, _SHUFFLE_CLEANUP_CONF):
            self.metrics = write_parquet(df, self._path, **metrics)
        self.rows = scan_parquet(self._spark, self._path, df.schema)

    def read_in(self, spark: SparkSession) -> DataFrame:
        """Read this table in another Spark session."""
        return scan_parquet(spark, self._path, self.rows.schema)

    def discard(self) -> None:
        """Delete this table's directory. Call only when ``rows`` is no longer needed."""
        file_system, path = hadoop_path(self._spark, self._path)
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so reusing it does not recompute it."""
    return ScratchTable(df).rows


def cleans_up(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its other scratch tables.

    They are also deleted on failure, as they may be as large as the input and hold personal data.
    """

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        tracked_tables = []
        token = _scratch_tables.set(tracked_tables)
        try:
            result = ScratchTable(build(*args, **kwargs))
            tracked_tables.remove(result)
        finally:
            _scratch_tables.reset(token)
            for table in tracked_tables:
                table.discard()
        _scratch_tables.get([]).append(result)
        return result.rows

    return wrapper
