"""Jobs for identity resolution, provider network analysis and contact tracing."""

from pyspark.sql import DataFrame, SparkSession

from caremarts.networks import contacts, handoffs, identity, master
from caremarts.raw import RawTables
from caremarts.sources.parquet import write_and_reload
from caremarts.sources.scratch import resolve_output_dir

_HANDOFF_COLUMNS = ("patient_id", "admission_date", "attending_provider_id")


def fuzzy_patient_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate patient records by fuzzy name matching."""
    return identity.fuzzy_patient_matches(RawTables(spark, data_dir)["patients"])


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a common ``person_id`` to all patient records of the same person."""
    return identity.patient_identity_clusters(RawTables(spark, data_dir)["patients"])


def build_patient_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a golden record per person, the crosswalk, and stays and claims with ``person_id``."""
    raw = RawTables(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    crosswalk = write_and_reload(
        identity.person_crosswalk(raw["patients"]), f"{base_dir}/person_crosswalk"
    )
    stays = write_and_reload(
        master.with_person_id(raw.stays(), crosswalk), f"{base_dir}/person_stays"
    )
    claims = write_and_reload(
        master.with_person_id(raw["claims"], crosswalk), f"{base_dir}/person_claims"
    )
    golden_records = master.patient_master(
        master.with_person_id(raw["patients"], crosswalk), stays, claims
    )
    return write_and_reload(golden_records, f"{base_dir}/patient_master")


def hidden_readmissions(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Find readmissions that follow a stay recorded under another patient id of the same person."""
    raw = RawTables(spark, data_dir)
    return identity.hidden_readmissions(raw.stays(), raw["patients"], days)


def provider_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by PageRank centrality in the handoff graph."""
    return handoffs.provider_handoff_rank(
        RawTables(spark, data_dir).stay_columns(*_HANDOFF_COLUMNS)
    )


def provider_communities(
    spark: SparkSession,
    data_dir: str,
    patient_weight: float = 50.0,
    max_steps: int = 1000,
) -> DataFrame:
    """Detect communities of providers that mostly hand off patients to each other."""
    raw = RawTables(spark, data_dir)
    stays = raw.stay_columns(*_HANDOFF_COLUMNS)
    return handoffs.provider_communities(
        stays, raw["providers"], patient_weight, max_steps
    )


def contact_tracing(
    spark: SparkSession, data_dir: str, code: str = "Q59.7"
) -> DataFrame:
    """Compute hop distances in the contact graph from patients diagnosed with an infection."""
    raw = RawTables(spark, data_dir)
    return contacts.contact_tracing(raw.stays(), raw["diagnoses"], code)
