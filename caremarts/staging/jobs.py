"""Jobs that stage a single table."""

from pyspark.sql import DataFrame, SparkSession

from caremarts.raw import RawTables
from caremarts.sources.parquet import write_and_reload
from caremarts.sources.scratch import resolve_output_dir
from caremarts.staging import cleaning


def stage_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged patients table with ZIP codes cast to strings."""
    staged = cleaning.stage_patients(RawTables(spark, data_dir)["patients"])
    return write_and_reload(staged, f"{resolve_output_dir(spark, output_dir)}/patients")


def stage_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated encounters with the admission date parsed from either format."""
    staged = cleaning.stage_encounters(RawTables(spark, data_dir)["encounters"])
    return write_and_reload(
        staged, f"{resolve_output_dir(spark, output_dir)}/encounters"
    )


def repair_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the leading zeros of ZIP codes that were read as numbers."""
    return cleaning.repair_zip_codes(RawTables(spark, data_dir)["patients"])
