"""Helpers for comparing Spark results with DuckDB results and with each other."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from caremarts.definitions import inline_dependencies
from caremarts.schemas import RAW_TABLES

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. It may reference the library's SQL definitions."""
    with connect(data_dir) as connection:
        return connection.sql(inline_dependencies(sql)).fetchall()


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual: DataFrame, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match those of a self-contained DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_rows(actual, expected.fetchall())


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows output by its file scans."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_rows(
                node.executedPlan() if node_type.startswith("Adaptive") else node.plan()
            )
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
