"""Upserts of stay and claim updates into the staged tables.

Each update is a complete new version of a record. Stored rows track their source update, and
cancelled stays are soft-deleted, so a stale update that arrives late has no effect.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from caremarts.functions.arrays import count_below
from caremarts.functions.checksums import checksum
from caremarts.operators.joins import filter_by_keys
from caremarts.operators.rows import dedup_by_key
from caremarts.schemas import (
    BIGINT,
    BOOLEAN,
    CLAIMS,
    STAGED_ENCOUNTERS,
    TIMESTAMP,
    table_schema,
)
from caremarts.sources.versioned import VersionedTable
from caremarts.staging.cleaning import parse_admissions

# These columns order the updates of a record. Both are null for snapshot rows.
VERSION_COLUMNS = ["changed_at", "update_id"]
VERSION_FIELDS = table_schema(changed_at=TIMESTAMP, update_id=BIGINT)

SNAPSHOT = "snapshot"
_DELIVERY_LABEL_PATTERN = re.compile(r"upto(-?\d+)-\w+")


def with_initial_version(snapshot: DataFrame) -> DataFrame:
    """Add null version columns so that snapshot rows sort before every update."""
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in VERSION_FIELDS
    }
    return snapshot.withColumns(null_columns)


def get_newer_updates(updates: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the latest update for each key, if it is newer than the version in ``target``."""
    matched_rows = filter_by_keys(target.filter("update_id IS NOT NULL"), updates, key)
    stored_versions = matched_rows.select(
        key, struct(*VERSION_COLUMNS).alias("_stored")
    )
    is_newer = col("_stored").isNull() | (struct(*VERSION_COLUMNS) > col("_stored"))
    latest_updates = dedup_by_key(updates, [key], VERSION_COLUMNS)
    return (
        latest_updates.join(stored_versions, key, "left")
        .filter(is_newer)
        .drop("_stored")
    )


def split_deliveries(
    updates: DataFrame, num_deliveries: int, applied_labels: Iterable[str] = ()
) -> dict[str, DataFrame]:
    """Split a feed into deliveries by ``update_id`` range and return them keyed by label.

    A label encodes its range's upper bound and a checksum of its ids. Ranges in ``applied_labels``
    are preserved, and newer ids form up to ``num_deliveries`` additional ranges. The same feed
    therefore yields the same labels, and adding an update changes only the label of its own range.
    """
    if num_deliveries < 1:
        raise ValueError("a feed needs at least one delivery")
    upper_bounds = sorted(
        {
            int(match[1])
            for label in applied_labels
            if (match := _DELIVERY_LABEL_PATTERN.fullmatch(label))
        }
    )
    ranges = _summarize_id_ranges(updates, upper_bounds)
    if new_range := ranges.get(len(upper_bounds)):
        width = (new_range.highest - new_range.lowest) // num_deliveries + 1
        upper_bounds += [
            *range(new_range.lowest + width - 1, new_range.highest, width),
            new_range.highest,
        ]
        ranges = (
            _summarize_id_ranges(updates, upper_bounds)
            if num_deliveries > 1
            else ranges
        )
    deliveries = {
        f"upto{upper_bounds[range_index]}-{stats.checksum}": updates.filter(
            col("update_id").between(stats.lowest, stats.highest)
        )
        for range_index, stats in sorted(ranges.items())
    }
    return deliveries or {"empty": updates}


def _summarize_id_ranges(updates: DataFrame, upper_bounds: list[int]) -> dict[int, Row]:
    """Return the min id, max id and checksum of each non-empty range, keyed by range index."""
    range_index = count_below(lit(upper_bounds).cast("array<bigint>"), col("update_id"))
    bucketed_updates = updates.withColumn("place", range_index)
    ranges = bucketed_updates.groupBy("place").agg(
        F.min("update_id").alias("lowest"),
        F.max("update_id").alias("highest"),
        checksum("update_id").alias("checksum"),
    )
    return {stats.place: stats for stats in ranges.collect()}


class StagedEncounters:
    """Staging table for stays that supports inserts, corrections and cancellations."""

    def __init__(self, spark: SparkSession, path: str):
        schema = table_schema(*STAGED_ENCOUNTERS, *VERSION_FIELDS, is_cancelled=BOOLEAN)
        self.table = VersionedTable(spark, path, schema, ["encounter_id"])

    def start_from(self, encounters: DataFrame) -> None:
        """Load the staged snapshot, unless the table is already initialized."""
        staged = with_initial_version(encounters)
        self.table.replace(SNAPSHOT, staged.withColumn("is_cancelled", lit(False)))

    def merge(self, label: str, updates: DataFrame) -> None:
        """Upsert one delivery of raw updates."""
        newer_updates = get_newer_updates(updates, self.table.read(), "encounter_id")
        self.table.upsert(label, parse_admissions(newer_updates))

    def read(self) -> DataFrame:
        """Return the stays that are not cancelled."""
        return (
            self.table.read()
            .filter("NOT is_cancelled")
            .select(*STAGED_ENCOUNTERS.names)
        )


class StagedClaims:
    """Staging table for claims that supports new claims, payer decisions and appeals."""

    def __init__(self, spark: SparkSession, path: str):
        schema = table_schema(*CLAIMS, *VERSION_FIELDS)
        self.table = VersionedTable(spark, path, schema, ["claim_id"])

    def start_from(self, claims: DataFrame) -> None:
        """Load the snapshot, unless the table is already initialized."""
        self.table.replace(SNAPSHOT, with_initial_version(claims))

    def merge(self, label: str, updates: DataFrame) -> None:
        """Upsert one delivery of updates."""
        self.table.upsert(
            label, get_newer_updates(updates, self.table.read(), "claim_id")
        )

    def read(self) -> DataFrame:
        """Return all claims, with ``last_changed_at`` set for those that have been updated."""
        return self.table.read().selectExpr(
            *CLAIMS.names, "changed_at AS last_changed_at"
        )
