"""Apply late-arriving feeds to the staging zone: stay updates, claim updates and coding sheets.

Each batch is first committed atomically to an update log, a versioned table next to the staged one.
The staged table is then synced with the log, once per run and only if the log has changed. The
curated job rejects the table until the sync completes, and a restart retries the sync.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from caremarts.feeds.late_coding import late_diagnoses
from caremarts.functions.money import total
from caremarts.incremental.merges import (
    StagedClaims,
    StagedEncounters,
    split_deliveries,
)
from caremarts.marts.coding import PrimaryCodings
from caremarts.plans.refresh import run_staging, get_update_log_path
from caremarts.raw import RawTables
from caremarts.schemas import DIAGNOSES, STAGED_TABLES
from caremarts.sources.parquet import scan_parquet
from caremarts.sources.scratch import ScratchTable
from caremarts.sources.versioned import VersionedTable
from caremarts.sources.zones import Zone
from caremarts.staging.cleaning import stage_encounters


def run_updates(raw: RawTables, staging: Zone) -> None:
    """Apply all three feeds. A table that is not staged yet starts from its raw snapshot."""
    update_stays(raw, staging)
    update_claims(raw, staging)
    add_late_codings(raw, staging)


def update_stays(raw: RawTables, staging: Zone, num_batches: int = 1) -> DataFrame:
    """Merge unprocessed stay updates into the staged encounters and return the merged table."""
    update_log = StagedEncounters(
        staging.spark, get_update_log_path(staging, "encounters")
    )
    snapshot = stage_encounters(raw["encounters"])
    return _merge_updates(
        staging,
        "encounters",
        update_log,
        snapshot,
        raw["encounter_updates"],
        num_batches,
    )


def update_claims(raw: RawTables, staging: Zone, num_batches: int = 1) -> DataFrame:
    """Merge unprocessed claim updates into the staged claims and return the merged table."""
    update_log = StagedClaims(staging.spark, get_update_log_path(staging, "claims"))
    return _merge_updates(
        staging, "claims", update_log, raw["claims"], raw["claim_updates"], num_batches
    )


def _stored(staging: Zone, name: str) -> DataFrame:
    return scan_parquet(staging.spark, staging.path(name), STAGED_TABLES[name])


def _merge_updates(
    staging: Zone,
    name: str,
    update_log: StagedEncounters | StagedClaims,
    snapshot: DataFrame,
    feed: DataFrame,
    num_batches: int,
) -> DataFrame:
    update_log.start_from(_stored(staging, name) if staging.edition(name) else snapshot)
    for label, updates in split_deliveries(
        feed, num_batches, update_log.table.labels()
    ).items():
        update_log.merge(label, updates)
    merged = update_log.read()
    latest_version = update_log.table.labels()[-1]
    if staging.edition(name) != latest_version:
        with staging.writing(latest_version, name):
            staging.replace(name, merged.select(*STAGED_TABLES[name].names))
    return merged


def add_late_codings(raw: RawTables, staging: Zone) -> DataFrame:
    """Append diagnoses for uncoded stays to the staged table and return the appended rows.

    Appends are not atomic, so the rows are written to the update log first. A restart appends any
    logged rows that are missing before it looks for uncoded stays again.
    """
    name = "diagnoses"

    def open_update_log() -> VersionedTable:
        return VersionedTable(
            staging.spark, get_update_log_path(staging, name), DIAGNOSES
        )

    def append_missing() -> DataFrame:
        logged = update_log.read()
        min_id = logged.agg(F.min("diagnosis_id")).first()[0]
        existing = _stored(staging, name).filter(col("diagnosis_id") >= lit(min_id))
        missing = ScratchTable(
            logged.join(existing, "diagnosis_id", "anti"), rows=count("*")
        )
        if missing.metrics["rows"]:
            missing.rows.write.parquet(staging.path(name), mode="append")
        return missing.rows

    if not staging.edition(name) and open_update_log().is_new():
        run_staging({name: raw[name]}, staging)
    update_log = open_update_log()
    was_interrupted = staging.edition(name) == ""
    label = f"late-codings{len(update_log.labels())}"
    with staging.writing(label, name):
        recovered = append_missing() if was_interrupted else update_log.read().limit(0)
        update_log.replace(
            label, late_diagnoses(_stored(staging, name), raw["coding_sheets"])
        )
        appended = recovered.union(append_missing())
        staging.register(name, DIAGNOSES)
    return appended


def compute_control_totals(staging: Zone, curated: Zone) -> DataFrame:
    """Sum stays, readmissions and exact claim amounts per primary code from the stored tables."""
    stays = curated.table("readmission_risk").selectExpr(
        "encounter_id",
        "'stay' AS kind",
        "1 AS stays",
        "int(is_30_day_readmission) AS returns",
    )
    claims = staging.table("claims").selectExpr(
        "encounter_id",
        "'claim' AS kind",
        "0 AS stays",
        "0 AS returns",
        "billed_amount",
        "paid_amount",
    )
    facts = claims.unionByName(stays, allowMissingColumns=True)
    sums = PrimaryCodings(staging.table("diagnoses")).sum_by(
        facts, "kind", facts.columns[2:]
    )
    return sums.groupBy("icd10_code").agg(
        F.sum("stays").alias("stay_count"),
        F.sum("returns").alias("readmissions"),
        total("billed_amount").alias("total_billed"),
        total("paid_amount").alias("total_paid"),
    )
