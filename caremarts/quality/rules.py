"""Validation rules for encounters and claims, and quarantining of invalid records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, size, when

from caremarts.functions.dates import cast_date, parse_date_any
from caremarts.functions.text import is_blank
from caremarts.marts.facts import with_patient
from caremarts.schemas import ADMISSION_TYPES, CLAIM_STATUSES, PAID_STATUSES
from caremarts.sources.parquet import write_and_reload
from caremarts.staging.cleaning import deduplicate_encounters


def _failed_rule_names(violations: Mapping[str, Column]) -> Column:
    """Return an array of violated rule names. A null condition does not count as a violation."""
    names = [when(violated, name) for name, violated in violations.items()]
    return array_compact(array(*names)).alias("broken_rules")


def _is_null_or_not_in(column: str, values: list[str]) -> Column:
    return col(column).isNull() | ~col(column).isin(values)


def validate_encounter_rules(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Return deduplicated encounters with their raw values and a ``broken_rules`` array."""
    stays = with_patient(
        deduplicate_encounters(encounters), patients, "date_of_birth"
    ).withColumns(
        {
            "admission": parse_date_any(col("admission_date")),
            "discharge": cast_date(col("discharge_date")),
        }
    )
    admission = col("admission")
    discharge = col("discharge")
    violations = {
        "bad_admission": admission.isNull(),
        "bad_discharge": discharge.isNull() & ~is_blank("discharge_date"),
        "discharge_before_admission": discharge < admission,
        "unknown_type": _is_null_or_not_in("admission_type", ADMISSION_TYPES),
        "missing_disposition": discharge.isNotNull()
        & is_blank("discharge_disposition"),
        "before_birth": admission < col("date_of_birth"),
    }
    return stays.select(*encounters.columns, _failed_rule_names(violations))


def validate_claim_rules(claims: DataFrame) -> DataFrame:
    """Return each claim with a ``broken_rules`` array of the rules it violates."""
    status = col("claim_status")
    billed = col("billed_amount")
    allowed = col("allowed_amount")
    paid = col("paid_amount")
    violations = {
        "bad_billed": billed.isNull() | (billed <= 0),
        "unknown_status": _is_null_or_not_in("claim_status", CLAIM_STATUSES),
        "allowed_over_billed": allowed > billed,
        "paid_over_allowed": paid > allowed,
        "denied_not_zero": (status == "Denied")
        & ~(allowed.eqNullSafe(0) & paid.eqNullSafe(0)),
        "pending_with_amount": (status == "Pending")
        & (allowed.isNotNull() | paid.isNotNull()),
        "paid_without_amount": status.isin(PAID_STATUSES)
        & (allowed.isNull() | paid.isNull()),
    }
    return claims.select("*", _failed_rule_names(violations))


def write_with_quarantine(df: DataFrame, key: str, path: str) -> DataFrame:
    """Write validated records and return one row per quarantined ``key`` and ``rule_name``.

    One pass writes the ``outcome=accepted`` and ``outcome=quarantined`` partitions under ``path``.
    """
    outcome = when(size("broken_rules") == 0, "accepted").otherwise("quarantined")
    stored = write_and_reload(
        df.withColumn("outcome", outcome), path, partition_by="outcome"
    )
    quarantined = stored.filter("outcome = 'quarantined'")
    return quarantined.select(key, explode("broken_rules").alias("rule_name"))
