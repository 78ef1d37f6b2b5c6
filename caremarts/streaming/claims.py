"""Live tables built from the claim and claim update streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from caremarts.incremental.costs import CostTotals
from caremarts.incremental.merges import VERSION_COLUMNS
from caremarts.operators.joins import lookup, filter_by_keys
from caremarts.operators.pruning import build_key_range_filter
from caremarts.operators.rows import dedup_by_key, diff_snapshots
from caremarts.schemas import (
    AMOUNT,
    BIGINT,
    BOOLEAN,
    DATE,
    DECIDED_STATUSES,
    DOUBLE,
    STRING,
    TIMESTAMP,
    table_schema,
)
from caremarts.sources.versioned import VersionedTable
from caremarts.staging.cleaning import deduplicate_encounters, parse_admissions
from caremarts.streaming.live import LiveTable, deduplicate_stream, for_each_batch

_KNOWN_STAYS_SCHEMA = table_schema(
    encounter_id=BIGINT,
    stay_patient_id=BIGINT,
    admission_date=DATE,
    admission_type=STRING,
)
_UNMATCHED_CLAIMS_SCHEMA = table_schema(
    claim_id=BIGINT, encounter_id=BIGINT, patient_id=BIGINT, billed_amount=AMOUNT
)
_MATCHES_SCHEMA = table_schema(
    claim_id=BIGINT,
    encounter_id=BIGINT,
    billed_amount=AMOUNT,
    admission_date=DATE,
    admission_type=STRING,
    same_patient=BOOLEAN,
)
_DENIAL_WINDOWS_SCHEMA = table_schema(
    insurance_provider=STRING,
    window_start=DATE,
    decisions=BIGINT,
    denials=BIGINT,
    denial_rate=DOUBLE,
)
_PENDING_CLAIMS_SCHEMA = table_schema(
    claim_id=BIGINT,
    last_changed_at=TIMESTAMP,
    insurance_provider=STRING,
    billed_amount=AMOUNT,
)


def maintain_cost_summary(
    claims: DataFrame, diagnoses: DataFrame, table_dir: str
) -> LiveTable:
    """Update the cost mart with each micro-batch of ``claims``. ``diagnoses`` is static."""
    spark = claims.sparkSession
    totals = CostTotals(spark, f"{table_dir}/totals")
    amounts = claims.drop("claim_id", "patient_id", "claim_status")
    writer = for_each_batch(
        amounts, lambda label, batch_df: totals.add(label, batch_df, diagnoses)
    )
    return LiveTable(spark, table_dir, writer, totals.read)


def match_claims_to_stays(
    claims: DataFrame, encounters: DataFrame, table_dir: str
) -> LiveTable:
    """Join each claim to its stay, appending the match as soon as both have arrived.

    A stream-stream join without a watermark would keep every claim in state indefinitely and send
    all claims for a stay to one task. Here a claim is buffered only until its stay arrives.
    """
    spark = claims.sparkSession
    stays = VersionedTable(
        spark,
        f"{table_dir}/known_stays",
        _KNOWN_STAYS_SCHEMA,
        cluster_by="encounter_id",
    )
    unmatched = VersionedTable(
        spark, f"{table_dir}/waiting_claims", _UNMATCHED_CLAIMS_SCHEMA
    )
    matches = VersionedTable(spark, f"{table_dir}/matches", _MATCHES_SCHEMA)

    def process_batch(label: str, batch_df: DataFrame) -> None:
        new_stays = batch_df.filter("claim_id IS NULL").select(
            *_KNOWN_STAYS_SCHEMA.names
        )
        new_claims = batch_df.filter("claim_id IS NOT NULL").select(
            *_UNMATCHED_CLAIMS_SCHEMA.names
        )
        # Buffered claims can only match new stays, so prune stored stays by the new claims' keys.
        candidate_stays = new_stays
        if not stays.is_new():
            candidate_stays = candidate_stays.union(
                stays.read().filter(build_key_range_filter(new_claims, "encounter_id"))
            )
        stays.append(label, deduplicate_encounters(new_stays))
        claims_to_match = new_claims.unionByName(unmatched.read())
        matching_stays = deduplicate_encounters(
            filter_by_keys(candidate_stays, claims_to_match, "encounter_id")
        )
        joined = lookup(claims_to_match, matching_stays, ["encounter_id"]).withColumn(
            "same_patient", col("patient_id") == col("stay_patient_id")
        )
        # Write unmatched claims last so that a replayed batch still finds the claims it needs.
        matches.append(label, joined.filter("stay_patient_id IS NOT NULL"))
        unmatched.replace(label, joined.filter("stay_patient_id IS NULL"))

    stay_stream = parse_admissions(encounters).withColumnRenamed(
        "patient_id", "stay_patient_id"
    )
    combined_stream = claims.select(*_UNMATCHED_CLAIMS_SCHEMA.names).unionByName(
        stay_stream.select(*_KNOWN_STAYS_SCHEMA.names), allowMissingColumns=True
    )
    return LiveTable(
        spark, table_dir, for_each_batch(combined_stream, process_batch), matches.read
    )


def aggregate_denial_windows(
    updates: DataFrame, table_dir: str, days: int = 7
) -> LiveTable:
    """Count decisions and denials per payer in sliding ``days``-day windows from each midnight."""
    spark = updates.sparkSession
    status = col("claim_status")
    keys = ["insurance_provider", "window_start"]
    table = VersionedTable(spark, f"{table_dir}/windows", _DENIAL_WINDOWS_SCHEMA, keys)
    decisions = updates.filter(status.isin(DECIDED_STATUSES)).select(
        "update_id", "changed_at", "insurance_provider", "claim_status"
    )
    windows = (
        deduplicate_stream(decisions, "update_id")
        .groupBy("insurance_provider", window("changed_at", f"{days} days", "1 day"))
        .agg(
            count("*").alias("decisions"), count_if(status == "Denied").alias("denials")
        )
        .withColumn("window_start", col("window.start").cast("date"))
        .withColumn("denial_rate", col("denials") / col("decisions"))
    )
    return LiveTable(
        spark, table_dir, for_each_batch(windows, table.upsert), table.read
    )


def detect_stalled_claims(
    updates: DataFrame, table_dir: str, days: int = 14
) -> LiveTable:
    """Maintain alerts for pending claims last updated more than ``days`` days ago.

    The current event time is the maximum ``changed_at`` across all claims, so an alert can fire
    without a new row for its claim. A later update to the claim clears the alert.
    """
    spark = updates.sparkSession
    pending = VersionedTable(
        spark, f"{table_dir}/pending", _PENDING_CLAIMS_SCHEMA, ["claim_id"]
    )
    alerts = VersionedTable(
        spark, f"{table_dir}/alerts", _PENDING_CLAIMS_SCHEMA, ["claim_id"]
    )
    max_event_time = VersionedTable(
        spark, f"{table_dir}/clock", table_schema(now=TIMESTAMP)
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        pending.upsert(
            label, batch_df.withColumnRenamed("changed_at", "last_changed_at")
        )
        event_times = max_event_time.read().union(batch_df.select("changed_at"))
        max_event_time.replace(label, event_times.agg(F.max("now").alias("now")))
        cutoff = (
            max_event_time.read().selectExpr(f"now - INTERVAL {days} DAYS").scalar()
        )
        overdue = pending.read().filter(col("last_changed_at") < cutoff)
        alerts.upsert(label, diff_snapshots(alerts.read(), overdue, ["claim_id"]))

    change_type = when(col("claim_status") == "Pending", "upsert").otherwise("delete")
    changes = updates.withColumn("change_type", change_type).select(
        "claim_id",
        *VERSION_COLUMNS,
        "insurance_provider",
        "billed_amount",
        "change_type",
    )
    writer = for_each_batch(
        dedup_by_key(changes, ["claim_id"], VERSION_COLUMNS), process_batch
    )
    return LiveTable(spark, table_dir, writer, alerts.read)
