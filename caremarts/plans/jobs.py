"""Jobs that refresh whole zones, stored in ``staging`` and ``curated`` in the output directory."""

from pyspark.sql import DataFrame, SparkSession

from caremarts.plans.refresh import MART_INPUTS, run_curated, run_staging
from caremarts.plans.updates import compute_control_totals, run_updates
from caremarts.raw import RawTables
from caremarts.schemas import BIGINT, STRING, table_schema
from caremarts.sources.literals import literal_table
from caremarts.sources.scratch import resolve_output_dir
from caremarts.sources.zones import Zone, get_zones


def raw_to_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "caremarts_staging",
) -> DataFrame:
    """Refresh the five staged tables, register them in the catalog and return their row counts."""
    staging = Zone(spark, f"{resolve_output_dir(spark, output_dir)}/staging", database)
    counts = run_staging(RawTables(spark, data_dir).snapshot(), staging)
    schema = table_schema(table_name=STRING, raw_rows=BIGINT, staged_rows=BIGINT)
    return literal_table(
        spark, [(name, *rows) for name, rows in counts.items()], schema
    )


def staging_to_curated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the mart inputs, refresh the three marts from staging and return the row counts."""
    raw = RawTables(spark, data_dir)
    staging, curated = get_zones(spark, resolve_output_dir(spark, output_dir))
    run_staging({name: raw[name] for name in MART_INPUTS}, staging)
    counts = run_curated(staging.database, curated)
    return literal_table(
        spark, counts.items(), table_schema(metric=STRING, row_count=BIGINT)
    )


def refresh_with_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the snapshot, apply late feeds, rebuild marts and return totals per primary code."""
    raw = RawTables(spark, data_dir)
    staging, curated = get_zones(spark, resolve_output_dir(spark, output_dir))
    run_staging(raw.snapshot(), staging)
    run_updates(raw, staging)
    run_curated(staging.database, curated)
    return compute_control_totals(staging, curated)
