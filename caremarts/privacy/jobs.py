"""Jobs that release pseudonymized records or purge expired ones."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from caremarts.plans.refresh import run_curated, run_staging
from caremarts.privacy import release, retention
from caremarts.raw import RawTables
from caremarts.sources.parquet import scan_parquet, write_parquet
from caremarts.sources.scratch import resolve_output_dir
from caremarts.sources.zones import get_zones

_logger = logging.getLogger(__name__)

# Anyone who knows the secret can recompute the tokens, so use a unique secret for each real study.
EXAMPLE_SECRET = "study-42"


def research_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str = EXAMPLE_SECRET,
    min_patients: int = 5,
    token_map_dir: str | None = None,
) -> DataFrame:
    """Write pseudonymized stays with rare demographics suppressed, and a separate token map."""
    raw = RawTables(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    token_map = release.build_token_map(raw["encounters"], secret)
    write_parquet(token_map, f"{token_map_dir or base_dir}/research_token_map")
    stays = release.research_release(
        raw.stays(), raw["patients"], raw["diagnoses"], secret, min_patients
    )
    path = f"{base_dir}/research_release"
    metrics = {"released": count("*"), "suppressed": count_if("is_suppressed")}
    _logger.info("research release: %s", write_parquet(stays, path, **metrics))
    return scan_parquet(spark, path, stays.schema)


def purge_inactive_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = datetime.date(2024, 7, 1),
) -> DataFrame:
    """Stage the snapshot, purge patients whose care ended before ``cutoff`` and return the log."""
    base_dir = resolve_output_dir(spark, output_dir)
    staging, curated = get_zones(spark, base_dir)
    run_staging(RawTables(spark, data_dir).snapshot(), staging)
    purge_log = retention.purge_expired_records(
        staging, cutoff, f"{base_dir}/purge_log"
    )
    run_curated(staging.database, curated)
    return purge_log
