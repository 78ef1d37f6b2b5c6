"""Data lake zones: directories of Parquet tables registered in the catalog."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from caremarts.sources.files import exists, qualify_path, read_marker, write_marker
from caremarts.sources.parquet import write_parquet


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Refresh a catalog table's cached file listing and read the table."""
    spark.catalog.refreshTable(_quote_identifier(database, table))
    return spark.table(_quote_identifier(database, table))


def _get_table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """Return the storage location of a catalog table, or ``None`` for a view."""
    metadata = spark.sql(
        f"DESCRIBE TABLE EXTENDED {_quote_identifier(database, table)}"
    ).collect()
    return next(
        (row.data_type for row in reversed(metadata) if row.col_name == "Location"),
        None,
    )


def check_write_complete(spark: SparkSession, database: str, table: str) -> None:
    """Refuse a table of the catalog that lies in a zone, if a write to it has not finished."""
    location, _, name = (_get_table_location(spark, database, table) or "").rpartition(
        "/"
    )
    if location and Zone(spark, location, database).edition(name) == "":
        raise RuntimeError(f"the last refresh of {database}.{table} has not finished")


@dataclass(frozen=True)
class Zone:
    """Tables stored at ``<location>/<name>`` and readable as ``<database>.<name>``."""

    spark: SparkSession
    location: str
    database: str

    @classmethod
    def private(cls, spark: SparkSession, location: str) -> Self:
        """Create a zone with a location-derived database name, to avoid repointing other tables."""
        return cls(
            spark, location, f"caremarts_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
        )

    def path(self, name: str) -> str:
        """Return the storage path of the table or file called ``name``."""
        return f"{self.location}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read a registered table by name."""
        return scan_table(self.spark, self.database, name)

    def edition(self, name: str) -> str | None:
        """Return the ID of a table's last write: empty if incomplete, ``None`` if not recorded."""
        return read_marker(self.spark, self.path(f"_editions/{name}"))

    @contextmanager
    def writing(self, write_id: str, *names: str) -> Iterator[None]:
        """Mark tables as incomplete on entry, then record ``write_id`` if the block succeeds."""
        marker_paths = [self.path(f"_editions/{name}") for name in names]
        for marker_path in marker_paths:
            write_marker(self.spark, marker_path, "")
        yield
        for marker_path in marker_paths:
            write_marker(self.spark, marker_path, write_id)

    def replace(self, name: str, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Overwrite and register a table. Return its row count as ``rows``, plus any metrics."""
        observed = write_parquet(df, self.path(name), rows=count("*"), **metrics)
        self.register(name, df.schema)
        return observed

    def attach(self, name: str, schema: StructType) -> None:
        """Register a stored table if not in the catalog. Raise if it is registered elsewhere."""
        if not self.spark.catalog.tableExists(_quote_identifier(self.database, name)):
            self.register(name, schema)
        elif _get_table_location(self.spark, self.database, name) != qualify_path(
            self.spark, self.path(name)
        ):
            raise ValueError(
                f"{self.database}.{name} is registered, but not at {self.path(name)}"
            )

    def register(self, name: str, schema: StructType) -> None:
        """Create an external table or update its location. The catalog does not own its files."""
        if not exists(self.spark, self.path(name)):
            raise FileNotFoundError(f"missing table: {self.path(name)}")
        database = _quote_identifier(self.database)
        table = _quote_identifier(self.database, name)
        # The catalog would resolve a relative path against its own warehouse directory.
        location = qualify_path(self.spark, self.location)
        database_path = _quote_literal(location)
        table_path = _quote_literal(f"{location}/{name}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_path}"
        )
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {table_path}")
            self.spark.catalog.refreshTable(table)
        else:
            columns = schema.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet LOCATION {table_path}"
            )


def get_zones(spark: SparkSession, base_dir: str) -> tuple[Zone, Zone]:
    """Return the staging and curated zones that jobs share under ``base_dir``."""
    return Zone.private(spark, f"{base_dir}/staging"), Zone.private(
        spark, f"{base_dir}/curated"
    )
