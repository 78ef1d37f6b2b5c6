"""Reader for a directory of raw tables, each a Parquet file or directory ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from caremarts.schemas import RAW_TABLES, SNAPSHOT_TABLES
from caremarts.sources.parquet import scan_parquet
from caremarts.staging.cleaning import latest_admission, parse_dates, clean_encounters

# A backlog is processed in micro-batches of about this size, to limit the work lost on failure.
BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class RawTables:
    """Reads raw tables by name, as in ``raw["claims"]``, with their declared schemas."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return scan_parquet(
            self.spark, f"{self.data_dir}/{name}.parquet", RAW_TABLES[name]
        )

    def snapshot(self) -> dict[str, DataFrame]:
        """Return patients, providers, encounters, diagnoses and claims, keyed by table name."""
        return {name: self[name] for name in SNAPSHOT_TABLES}

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read a table as a file stream, including files that arrive later."""
        # By default Spark skips files more than a week older than the newest file.
        reader = self.spark.readStream.schema(RAW_TABLES[name]).option(
            "maxFileAge", "100000d"
        )
        # A file stream requires a directory or a glob, and the glob also matches a single file.
        pattern = f"{self.data_dir}/{{{name}}}.parquet"
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)

    def stays(self) -> DataFrame:
        """Return one row per stay, with admission and discharge dates parsed."""
        return clean_encounters(self["encounters"])

    def stay_columns(self, *columns: str) -> DataFrame:
        """Return the ID and ``columns`` of :meth:`stays`, for queries that don't join on the stay.

        Duplicates are identical, so deduplication compares whole rows, which lets downstream
        filters be pushed down to the scan.
        """
        return (
            parse_dates(self["encounters"]).select("encounter_id", *columns).distinct()
        )

    def horizon(self) -> Column:
        """Return the latest admission date, which reports use as their as-of date."""
        return latest_admission(self["encounters"])
