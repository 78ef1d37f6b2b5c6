"""Versioned tables with atomic, idempotent batch writes.

Every write goes to a new, numbered Parquet directory, which is visible only once Spark has
committed it. Every write also has a label, and each label is applied only once, so a restarted job
can safely replay its batches. An upsert stores only the changed rows, which are merged on read
with the latest full snapshot. Small versions are compacted into new ones as they accumulate, but
existing directories are never modified or deleted.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple, Self
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from caremarts.operators.rows import union_batches, dedup_by_key
from caremarts.schemas import STRING, table_schema
from caremarts.sources.files import list_committed_folders, get_size_bytes
from caremarts.sources.literals import literal_table

_FULL = "full"
_APPENDED = "appended"
_CHANGED = "changed"
_COMPACTED_PREFIX = "combined-since-"


class _Version(NamedTuple):
    number: str
    kind: str
    attempt: str
    label: str

    @property
    def folder(self) -> str:
        return "-".join(self)

    @property
    def since(self) -> str:
        """The earliest version number that this version covers; empty for a full snapshot."""
        if self.kind == _FULL:
            return ""
        is_compacted = self.label.startswith(_COMPACTED_PREFIX)
        return (
            self.label.removeprefix(_COMPACTED_PREFIX).partition("-")[0]
            if is_compacted
            else self.number
        )


class VersionedTable:
    """A versioned Parquet table. Pass ``keys`` to support upserts, or omit them for appends.

    An instance sees the snapshot it was opened at, plus its own writes; concurrent writers are not
    supported. A read opens at most ``max_change_sets`` versions in addition to the base version.
    Each is sorted by ``cluster_by`` across its files, so range filters on it skip most rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        max_change_sets: int = 16,
        cluster_by: str | None = None,
    ):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._change_schema = table_schema(*schema, change_type=STRING)
        self._keys = list(keys)
        self._max_change_sets = max_change_sets
        self._cluster_by = cluster_by
        committed = (
            _Version(*name.split("-", 3))
            for name in list_committed_folders(spark, path)
        )
        self._versions = {unquote(version.label): version for version in committed}

    def labels(self) -> list[str]:
        """Return the labels of the committed writes, oldest first."""
        return list(self._versions)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self._versions

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not self._versions

    def replace(self, label: str, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(_FULL, label, rows.select(*self._schema.names))

    def append(self, label: str, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        if self._keys:
            raise ValueError("a table with keys takes upserts, not appends")
        self._make_room(label)
        self._write(_APPENDED, label, rows.select(*self._schema.names))

    def upsert(self, label: str, changes: DataFrame) -> None:
        """Insert or replace rows, one per key. A ``change_type`` of ``delete`` removes the key."""
        if not self._keys:
            raise ValueError("a table needs keys to take upserts")
        self._make_room(label)
        if "change_type" not in changes.columns:
            changes = changes.withColumn("change_type", lit("upsert"))
        self._write(_CHANGED, label, changes.select(*self._change_schema.names))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the write labelled ``before``.

        Later writes do not affect the returned DataFrame.
        """
        active = self._live(before)
        base = self._scan(
            [version for version in active if version.kind != _CHANGED], self._schema
        )
        change_sets = [version for version in active if version.kind == _CHANGED]
        if not change_sets:
            return base
        unchanged = base.join(
            self._scan(change_sets, self._change_schema), self._keys, "left_anti"
        )
        upserted = self._last_changes(change_sets).filter("change_type != 'delete'")
        return upserted.select(*self._schema.names).unionByName(unchanged)

    def changes(self, label: str) -> DataFrame:
        """Return the rows of the upsert with this label, including their ``change_type``."""
        return self._scan([self._versions[label]], self._change_schema)

    def upserts_missing_from(self, derived: Self) -> list[str]:
        """Return the labels of this table's upserts not yet applied to ``derived``, oldest first.

        A downstream table uses them to catch up after a failure between the two writes.
        """
        return [
            label
            for label, version in self._versions.items()
            if version.kind == _CHANGED
            and not (label.startswith(_COMPACTED_PREFIX) or derived.has(label))
        ]

    def _live(self, before: str | None = None) -> list[_Version]:
        """Return the versions not yet superseded, stopping at the write labelled ``before``."""
        active = []
        for label, version in self._versions.items():
            if label == before:
                break
            active = [
                *(older for older in active if older.since < version.since),
                version,
            ]
        return active

    def _last_changes(self, change_sets: Sequence[_Version]) -> DataFrame:
        if len(change_sets) == 1:
            return self._scan(change_sets, self._change_schema)
        batches = (
            self._scan([version], self._change_schema).withColumn("_order", lit(order))
            for order, version in enumerate(change_sets)
        )
        return dedup_by_key(union_batches(*batches), self._keys, ["_order"]).drop(
            "_order"
        )

    def _make_room(self, label: str) -> None:
        """Compact the newest versions if another write would exceed ``max_change_sets``.

        An older version is included only if it is at most twice their combined size. Each row is
        thus rewritten a logarithmic number of times, and small batches don't rewrite a large table.
        """
        active = self._live()
        if len(active) <= self._max_change_sets or self.has(label):
            return
        sizes = [
            get_size_bytes(self._spark, f"{self.path}/{version.folder}")
            for version in active
        ]
        start = len(active) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_label = f"{_COMPACTED_PREFIX}{active[start].since}-before-{label}"
        if not start:
            self.replace(compacted_label, self.read())
        elif self._keys:
            self._write(_CHANGED, compacted_label, self._last_changes(active[start:]))
        else:
            self._write(
                _APPENDED, compacted_label, self._scan(active[start:], self._schema)
            )

    def _scan(self, versions: Sequence[_Version], schema: StructType) -> DataFrame:
        if not versions:
            return literal_table(self._spark, [], schema).limit(0)
        paths = [f"{self.path}/{version.folder}" for version in versions]
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(self, kind: str, label: str, rows: DataFrame) -> None:
        if self.has(label):
            return
        number = (
            max((int(version.number) for version in self._versions.values()), default=0)
            + 1
        )
        version = _Version(
            f"{number:09d}", kind, uuid.uuid4().hex[:8], quote(label, safe="")
        )
        if self._cluster_by:
            # Also sort by the keys so that a skewed value's rows can be split across files.
            rows = rows.orderBy(*dict.fromkeys([self._cluster_by, *self._keys]))
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{version.folder}")
        self._versions[label] = version
