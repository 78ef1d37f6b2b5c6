"""Incremental refresh of the readmission mart, recomputing only rows affected by changed stays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, lag, lead, lit

from caremarts.incremental.merges import (
    SNAPSHOT,
    VERSION_COLUMNS,
    VERSION_FIELDS,
    with_initial_version,
    get_newer_updates,
    split_deliveries,
)
from caremarts.marts.readmissions import STAY_DATE_COLUMNS, readmission_risk
from caremarts.operators.joins import lookup
from caremarts.operators.pruning import build_key_range_filter
from caremarts.operators.rows import diff_snapshots
from caremarts.schemas import BOOLEAN, READMISSION_RISK, table_schema
from caremarts.sources.scratch import ScratchTable
from caremarts.sources.versioned import VersionedTable
from caremarts.staging.cleaning import parse_dates

_PATIENT_DAY_KEYS = ["patient_id", "admission_date"]


class ReadmissionMart:
    """An incrementally maintained readmission mart that always matches a full rebuild.

    The mart is clustered by patient, so a refresh reads only the affected patients' key ranges.
    The latest version of each stay is stored by id to find the previous patient of a corrected stay.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        keys = ["encounter_id"]
        self._mart = VersionedTable(
            spark, f"{base_dir}/mart", READMISSION_RISK, keys, cluster_by="patient_id"
        )
        stay_fields = [READMISSION_RISK[name] for name in STAY_DATE_COLUMNS]
        stays_schema = table_schema(*stay_fields, *VERSION_FIELDS, is_cancelled=BOOLEAN)
        self._stays = VersionedTable(
            spark, f"{base_dir}/stays", stays_schema, keys, cluster_by="encounter_id"
        )

    def start_from(self, stays: DataFrame) -> None:
        """Build the mart from a snapshot for later merges, unless it is already initialized."""
        versioned_stays = with_initial_version(stays).withColumn(
            "is_cancelled", lit(False)
        )
        self._stays.replace(SNAPSHOT, versioned_stays)
        if self._mart.is_new():
            self._mart.replace(SNAPSHOT, readmission_risk(self._stays.read()))

    def add_stays(self, label: str, stays: DataFrame) -> None:
        """Load a batch of stays, which may be late or already loaded. Do not mix with merges."""
        if self._mart.is_new():
            self._mart.replace(label, readmission_risk(stays))
        elif not self._mart.has(label):
            self._revise(label, touched=stays, standing=stays)

    def merge(self, label: str, updates: DataFrame) -> DataFrame:
        """Apply one delivery of raw stay updates and return the changed mart rows."""
        if not self._stays.has(label):
            parsed = parse_dates(
                updates.select(*STAY_DATE_COLUMNS, *VERSION_COLUMNS, "is_cancelled")
            )
            self._stays.upsert(
                label, get_newer_updates(parsed, self._stays.read(), "encounter_id")
            )
        for pending_label in self._stays.upserts_missing_from(self._mart):
            changed_stays = self._stays.changes(pending_label)
            prior_stays = self._stays.read(before=pending_label).filter(
                build_key_range_filter(changed_stays, "encounter_id")
            )
            # A correction affects both the old and the new patient and admission date of a stay.
            affected_stays = prior_stays.join(
                changed_stays, "encounter_id", "left_semi"
            ).unionByName(changed_stays, True)
            self._revise(
                pending_label,
                affected_stays,
                standing=changed_stays.filter("NOT is_cancelled"),
            )
        return self._mart.changes(label)

    def merge_feed(self, updates: DataFrame) -> DataFrame:
        """Apply a feed's pending deliveries and return the changed rows.

        If none are pending, return the rows changed by the feed's last delivery.
        """
        deliveries = split_deliveries(updates, 1, self._stays.labels())
        pending_labels = [
            label for label in deliveries if not self._mart.has(label)
        ] or list(deliveries)[-1:]
        changes = [self.merge(label, deliveries[label]) for label in pending_labels]
        if len(changes) == 1:
            return changes[0]
        first_label = min(pending_labels, key=self._mart.labels().index)
        return diff_snapshots(
            self._mart.read(before=first_label), self.read(), ["encounter_id"]
        )

    def read(self) -> DataFrame:
        """Return the current version of the mart."""
        return self._mart.read()

    def _revise(self, label: str, touched: DataFrame, standing: DataFrame) -> None:
        """Replace all versions of the ``touched`` stays with ``standing`` and upsert the changes."""
        affected_keys = ScratchTable(touched.select("encounter_id", *_PATIENT_DAY_KEYS))
        affected_ids = affected_keys.rows.select("encounter_id")
        mart = self.read().filter(
            build_key_range_filter(affected_keys.rows, "patient_id")
        )
        days = ScratchTable(_expand_to_adjacent_days(mart, affected_keys.rows))
        before = ScratchTable(lookup(mart, days.rows, _PATIENT_DAY_KEYS, "left_semi"))

        unchanged_stays = before.rows.join(affected_ids, "encounter_id", "left_anti")
        after = readmission_risk(
            unchanged_stays.select(*STAY_DATE_COLUMNS).union(
                standing.select(*STAY_DATE_COLUMNS)
            )
        )
        changes = diff_snapshots(before.rows, after, ["encounter_id"])
        self._mart.upsert(
            label,
            lookup(
                changes, days.rows.filter("may_change"), _PATIENT_DAY_KEYS, "left_semi"
            ),
        )
        for table in (affected_keys, days, before):
            table.discard()


def _expand_to_adjacent_days(mart: DataFrame, affected_days: DataFrame) -> DataFrame:
    """Return each patient's affected admission days, plus the previous and next admission days.

    ``may_change`` flags an affected day and the one after it. The day before is needed only for
    the previous discharge. The rest of the patient's history is not recomputed, however long it is.
    """
    patients = affected_days.select("patient_id").distinct()
    existing_days = lookup(
        mart.select(*_PATIENT_DAY_KEYS).distinct(),
        patients,
        ["patient_id"],
        "left_semi",
    )
    days = (
        existing_days.selectExpr(*_PATIENT_DAY_KEYS, "false AS is_touched")
        .union(affected_days.selectExpr(*_PATIENT_DAY_KEYS, "true AS is_touched"))
        .groupBy(*_PATIENT_DAY_KEYS)
        .agg(bool_or("is_touched").alias("is_touched"))
    )
    patient_window = Window.partitionBy("patient_id").orderBy("admission_date")
    flagged_days = days.select(
        *_PATIENT_DAY_KEYS,
        (col("is_touched") | lag("is_touched").over(patient_window)).alias(
            "may_change"
        ),
        lead("is_touched").over(patient_window).alias("comes_before"),
    )
    return flagged_days.filter("may_change OR comes_before")
