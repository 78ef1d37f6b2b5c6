"""Claim status history as validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame

from caremarts.incremental.merges import VERSION_COLUMNS, with_initial_version
from caremarts.operators.ordering import Ordering
from caremarts.sources.scratch import materialize

CLAIM_VERSION_ORDERING = Ordering(["claim_id"], VERSION_COLUMNS, row_id="update_id")


def claim_status_history(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Collapse each claim's consecutive versions with the same status into one validity period.

    ``valid_from`` is null for periods starting in the snapshot, and ``valid_to`` for current ones.
    """
    initial_versions = with_initial_version(claims.select("claim_id", "claim_status"))
    versions = initial_versions.unionByName(
        updates.select(*initial_versions.columns).distinct()
    )
    with_prev_status = CLAIM_VERSION_ORDERING.with_previous(
        versions, prev_claim_id="claim_id", prev_status="claim_status"
    )
    is_period_start = (
        "prev_claim_id IS NULL OR claim_status IS DISTINCT FROM prev_status"
    )
    period_starts = materialize(
        with_prev_status.filter(is_period_start).select(*versions.columns)
    )

    numbered_periods = CLAIM_VERSION_ORDERING.with_position(period_starts, "period_no")
    return CLAIM_VERSION_ORDERING.with_next(
        numbered_periods, valid_to="changed_at"
    ).selectExpr(
        "claim_id",
        "CAST(period_no AS INT) AS period_no",
        "claim_status",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
