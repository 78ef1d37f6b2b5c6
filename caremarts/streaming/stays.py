"""Live tables built from the encounter and encounter update streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from caremarts.functions.text import is_blank
from caremarts.incremental.merges import SNAPSHOT, VERSION_COLUMNS
from caremarts.incremental.readmissions import ReadmissionMart
from caremarts.marts.facts import with_provider
from caremarts.marts.readmissions import STAY_DATE_COLUMNS
from caremarts.operators.joins import filter_by_keys
from caremarts.operators.pruning import build_key_range_filter
from caremarts.operators.rows import dedup_by_key
from caremarts.schemas import BIGINT, STAGED_ENCOUNTERS, STRING, table_schema
from caremarts.sources.versioned import VersionedTable
from caremarts.staging.cleaning import (
    deduplicate_encounters,
    parse_admissions,
    parse_dates,
)
from caremarts.streaming.live import LiveTable, for_each_batch

_OPEN_STAYS_SCHEMA = table_schema(
    encounter_id=BIGINT, admission_type=STRING, attending_provider_id=STRING
)
_OPEN_COUNTS_SCHEMA = table_schema(
    department=STRING, open_stays=BIGINT, emergency_stays=BIGINT
)


def stage_encounter_stream(encounters: DataFrame, table_dir: str) -> LiveTable:
    """Append each stay in the ``encounters`` stream to the staging table exactly once.

    Batches are deduplicated against the table's existing IDs, so no separate state is needed.
    """
    spark = encounters.sparkSession
    table = VersionedTable(
        spark, f"{table_dir}/staged", STAGED_ENCOUNTERS, cluster_by="encounter_id"
    )

    def append_new_stays(label: str, batch_df: DataFrame) -> None:
        stays = deduplicate_encounters(batch_df)
        if not table.is_new():
            existing = table.read().filter(
                build_key_range_filter(batch_df, "encounter_id")
            )
            stays = stays.join(
                filter_by_keys(existing, batch_df, "encounter_id"),
                "encounter_id",
                "anti",
            )
        table.append(label, stays)

    writer = for_each_batch(parse_admissions(encounters), append_new_stays)
    return LiveTable(spark, table_dir, writer, table.read)


def readmission_risk(encounters: DataFrame, table_dir: str) -> LiveTable:
    """Maintain the readmission mart. A late-arriving stay also updates the stay that follows it."""
    spark = encounters.sparkSession
    mart = ReadmissionMart(spark, table_dir)
    stay_stream = parse_dates(encounters).select(*STAY_DATE_COLUMNS)
    writer = for_each_batch(
        stay_stream,
        lambda label, batch_df: mart.add_stays(label, deduplicate_encounters(batch_df)),
    )
    return LiveTable(spark, table_dir, writer, mart.read)


def open_stays(
    updates: DataFrame, snapshot: DataFrame, providers: DataFrame, table_dir: str
) -> LiveTable:
    """Count undischarged stays per department from a snapshot and the ``updates`` stream.

    Streaming state tracks the latest version of each stay. Only open stays are stored in the
    table, so the cost of a batch scales with the number of open stays, not the full history.
    """
    spark = updates.sparkSession
    stays = VersionedTable(
        spark, f"{table_dir}/open_stays", _OPEN_STAYS_SCHEMA, ["encounter_id"]
    )
    counts = VersionedTable(spark, f"{table_dir}/counts", _OPEN_COUNTS_SCHEMA)
    is_open = is_blank("discharge_date")

    def refresh_counts(label: str) -> None:
        by_department = with_provider(stays.read(), providers, "department").groupBy(
            "department"
        )
        emergency_count = count_if(col("admission_type") == "Emergency").alias(
            "emergency_stays"
        )
        counts.replace(
            label, by_department.agg(count("*").alias("open_stays"), emergency_count)
        )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        stays.upsert(label, batch_df)
        refresh_counts(label)

    stays.replace(SNAPSHOT, deduplicate_encounters(snapshot.filter(is_open)))
    refresh_counts(SNAPSHOT)
    change_type = when(is_open & ~col("is_cancelled"), "upsert").otherwise("delete")
    changes = updates.select(
        *_OPEN_STAYS_SCHEMA.names, *VERSION_COLUMNS, change_type.alias("change_type")
    )
    writer = for_each_batch(
        dedup_by_key(changes, ["encounter_id"], VERSION_COLUMNS), process_batch
    )
    return LiveTable(spark, table_dir, writer, counts.read)
