"""Maintain the cost mart incrementally by adding new claim versions and retracting old ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from caremarts.functions.checksums import checksum
from caremarts.functions.money import CLAIM_TOTALS
from caremarts.incremental.merges import SNAPSHOT, StagedClaims
from caremarts.marts.coding import PrimaryCodings, filter_primary_diagnoses
from caremarts.marts.costs import COST_KEYS
from caremarts.operators.joins import filter_by_keys
from caremarts.operators.rows import union_batches, sum_by_key, diff_snapshots
from caremarts.schemas import BIGINT, DIAGNOSES, STRING, TOTAL, table_schema
from caremarts.sources.scratch import ScratchTable
from caremarts.sources.versioned import VersionedTable

# Each exact sum is stored with its count of non-null amounts, which determines whether the total
# is zero or null after a claim is retracted.
_MEASURES_SCHEMA = table_schema(
    claims=BIGINT,
    **{amount: TOTAL for amount in CLAIM_TOTALS},
    **{f"{amount}_count": BIGINT for amount in CLAIM_TOTALS},
)
_TOTALS_SCHEMA = table_schema(
    *table_schema(**dict.fromkeys(COST_KEYS, STRING)), *_MEASURES_SCHEMA
)


def _aggregate_deltas(
    claims: DataFrame, diagnoses: DataFrame, sign: int = 1
) -> DataFrame:
    """Aggregate claims into measure deltas per group. A ``sign`` of -1 retracts the claims."""
    deltas = claims.selectExpr(
        "encounter_id",
        "insurance_provider",
        f"{sign} AS claims",
        *(f"{sign} * {amount} AS {amount}" for amount in CLAIM_TOTALS),
        *(
            f"if({amount} IS NULL, 0, {sign}) AS {amount}_count"
            for amount in CLAIM_TOTALS
        ),
    )
    return PrimaryCodings(diagnoses).sum_by(
        deltas, "insurance_provider", _MEASURES_SCHEMA.names
    )


class CostTotals:
    """Persisted running totals of claims by payer and primary diagnosis."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _TOTALS_SCHEMA)

    def add(self, label: str, claims: DataFrame, diagnoses: DataFrame) -> None:
        """Add a batch of claims to the totals. Idempotent per label."""
        # The first batch is usually a full load, while later batches affect only a few stays.
        if not self.table.is_new():
            diagnoses = filter_by_keys(diagnoses, claims, "encounter_id")
        self.post(label, _aggregate_deltas(claims, diagnoses))

    def post(self, label: str, *deltas: DataFrame) -> None:
        """Apply signed deltas to the totals. Idempotent per label."""
        totals = sum_by_key(
            union_batches(self.table.read(), *deltas), COST_KEYS, _MEASURES_SCHEMA.names
        )
        self.table.replace(label, totals.filter("claims > 0").to(_TOTALS_SCHEMA))

    def read(self) -> DataFrame:
        """Return the current cost mart."""
        total_exprs = [
            f"if({amount}_count > 0, CAST({amount} AS DOUBLE), NULL) AS {name}"
            for amount, name in CLAIM_TOTALS.items()
        ]
        return self.table.read().selectExpr(*COST_KEYS, *total_exprs)


class CostMart:
    """The cost mart, with the claim versions and diagnoses included in its totals.

    Only the initial load aggregates all claims. Changes are persisted before being applied to the
    totals, and each step first applies any changes left pending by an interrupted run.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._claims = StagedClaims(spark, f"{base_dir}/counted_claims")
        self._diagnoses = VersionedTable(
            spark, f"{base_dir}/counted_diagnoses", DIAGNOSES, ["diagnosis_id"]
        )
        self._totals = CostTotals(spark, f"{base_dir}/totals")

    def start_from(self, claims: DataFrame, diagnoses: DataFrame) -> None:
        """Initialize the mart from a snapshot. If already initialized, apply only ``diagnoses``."""
        self._claims.start_from(claims)
        self.recode(diagnoses)

    def recode(self, diagnoses: DataFrame) -> None:
        """Reallocate the claims of stays whose primary diagnoses differ from the stored ones."""
        self._catch_up()
        primary_diagnoses = filter_primary_diagnoses(diagnoses).select(*DIAGNOSES.names)
        fingerprint = primary_diagnoses.agg(checksum(to_json(struct("*")))).first()[0]
        existing_labels = self._diagnoses.labels()
        label = f"coding{len(existing_labels)}-{fingerprint}"
        if not existing_labels:
            self._diagnoses.replace(label, primary_diagnoses)
        elif not (
            existing_labels[-1].startswith("coding")
            and existing_labels[-1].endswith(fingerprint)
        ):
            changes = diff_snapshots(
                self._diagnoses.read(), primary_diagnoses, ["diagnosis_id"]
            )
            self._diagnoses.upsert(label, changes)
        self._catch_up()

    def merge(self, label: str, updates: DataFrame) -> None:
        """Apply one batch of claim updates."""
        self._catch_up()
        self._claims.merge(label, updates)
        self._catch_up()

    def labels(self) -> list[str]:
        """Return the labels of the stored claim batches."""
        return self._claims.table.labels()

    def read(self) -> DataFrame:
        """Return the current cost mart."""
        return self._totals.read()

    def _catch_up(self) -> None:
        if self._diagnoses.is_new():
            return
        claims = self._claims.table
        totals = self._totals.table
        if totals.is_new():
            self._totals.add(SNAPSHOT, claims.read(), self._diagnoses.read())
        for label in claims.upserts_missing_from(totals):
            self._post_delivery(label)
        for label in self._diagnoses.upserts_missing_from(totals):
            self._post_recoding(label)

    def _post_delivery(self, label: str) -> None:
        claims = self._claims.table
        new_versions = claims.changes(label)
        old_versions = ScratchTable(
            claims.read(before=label).join(new_versions, "claim_id", "left_semi")
        )
        encounter_ids = new_versions.select("encounter_id").union(
            old_versions.rows.select("encounter_id")
        )
        diagnoses = ScratchTable(
            filter_by_keys(self._diagnoses.read(), encounter_ids, "encounter_id")
        )
        self._totals.post(
            label,
            _aggregate_deltas(new_versions, diagnoses.rows),
            _aggregate_deltas(old_versions.rows, diagnoses.rows, -1),
        )
        old_versions.discard()
        diagnoses.discard()

    def _post_recoding(self, label: str) -> None:
        changes = self._diagnoses.changes(label)
        previous_snapshot = self._diagnoses.read(before=label)
        superseded_diagnoses = filter_by_keys(
            previous_snapshot, changes, "diagnosis_id"
        )
        encounter_ids = changes.select("encounter_id").union(
            superseded_diagnoses.select("encounter_id")
        )
        affected_claims = ScratchTable(
            filter_by_keys(self._claims.table.read(), encounter_ids, "encounter_id")
        )
        old_diagnoses = filter_by_keys(
            previous_snapshot, affected_claims.rows, "encounter_id"
        )
        new_diagnoses = filter_by_keys(
            self._diagnoses.read(), affected_claims.rows, "encounter_id"
        )
        self._totals.post(
            label,
            _aggregate_deltas(affected_claims.rows, old_diagnoses, -1),
            _aggregate_deltas(affected_claims.rows, new_diagnoses),
        )
        affected_claims.discard()
