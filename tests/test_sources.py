"""Tests for CSV I/O, versioned tables, zones and scratch storage."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from caremarts.operators.pruning import build_key_range_filter
from caremarts.schemas import INT, STRING, table_schema
from caremarts.sources.csv import scan_csv, write_csv
from caremarts.sources.literals import literal_table
from caremarts.sources.scratch import (
    ScratchTable,
    cleans_up,
    materialize,
    new_scratch_path,
)
from caremarts.sources.versioned import VersionedTable
from caremarts.sources.zones import Zone
from tests.comparison import assert_rows, count_scanned_rows
from tests.tables import create_df

NOTES_SCHEMA: StructType = table_schema(id=INT, note=STRING)

# Synthetic strings that exercise CSV quoting, escaping and encoding edge cases.
EDGE_CASE_STRINGS = [
    'a,"b"',
    '"',
    '""',
    "\\",
    '\\"',
    " x ",
    " ",
    "\n",
    "\r",
    "a\r\nb",
    "#",
    "\0",
    "é😀",
    "\t",
]


def test_csv_round_trips_and_is_readable_by_standard_parser(spark, tmp_path):
    rows = list(enumerate([*EDGE_CASE_STRINGS, "", None]))
    write_csv(create_df(spark, rows, NOTES_SCHEMA).repartition(2), str(tmp_path))
    assert_rows(
        scan_csv(spark, str(tmp_path), NOTES_SCHEMA),
        [(key, text or None) for key, text in rows],
    )

    records = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [
                (int(record["id"]), record["note"]) for record in csv.DictReader(file)
            ]
    assert sorted(records) == [(key, text or "") for key, text in rows]


def test_scan_csv_handles_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "notes.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([NOTES_SCHEMA.names, *enumerate(EDGE_CASE_STRINGS)])
    assert_rows(scan_csv(spark, str(path), NOTES_SCHEMA), enumerate(EDGE_CASE_STRINGS))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_scan_csv_handles_records_spanning_input_splits(
    spark, tmp_path, settings, line_end
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*EDGE_CASE_STRINGS, "\n7,x\n"], k=rng.randint(1, 9)))
        for _ in range(600)
    ]
    texts[300] = "a line\n\n" * 500
    quoted_records = (
        f'''{key},"{text.replace('"', '""')}"''' for key, text in enumerate(texts)
    )
    path = tmp_path / "notes.csv"
    path.write_bytes(
        line_end.join(["\N{BYTE ORDER MARK}id,note", "", *quoted_records]).encode()
    )

    notes_df = scan_csv(spark, str(path), NOTES_SCHEMA)
    assert_rows(notes_df, enumerate(texts))
    assert notes_df.select(spark_partition_id()).distinct().count() >= 20


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("note,id\n1,2\n", "wrong header in .*later.csv"),
        ("id,note\nx,y\n", "MALFORMED_RECORD"),
        ("id,note\n1,a,b\n", "MALFORMED_RECORD"),
        ('id,note\n1,"a\n2,b\n', "never closed in .*later.csv"),
    ],
)
def test_scan_csv_raises_when_later_file_is_malformed(spark, tmp_path, text, error):
    (tmp_path / "first.csv").write_text("id,note\n" + "1,sound\n" * 10)
    (tmp_path / "later.csv").write_text(text)
    with pytest.raises(Exception, match=error):
        scan_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_compaction_preserves_upserts_deletes_and_version_history(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), NOTES_SCHEMA, ["id"], max_change_sets=2
    )
    assert table.is_new() and table.read().collect() == []

    def apply_changes(label, *rows):
        table.upsert(
            label,
            create_df(spark, rows, table_schema(*NOTES_SCHEMA, change_type=STRING)),
        )

    table.replace("start", create_df(spark, [(1, "a"), (2, "b")], NOTES_SCHEMA))
    apply_changes("monday", (1, None, "update"), (3, "c", "insert"))
    apply_changes("tuesday/late [2]", (2, "b", "delete"), (3, "d", "update"))
    apply_changes("wednesday", (2, "back", "insert"))
    apply_changes("monday", (1, "replayed", "update"))

    assert_rows(table.read(), [(1, None), (2, "back"), (3, "d")])
    assert_rows(table.read(before="tuesday/late [2]"), [(1, None), (2, "b"), (3, "c")])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def _get_input_folders(table):
    return {Path(file).parent for file in table.read().inputFiles()}


def test_small_appends_are_compacted_without_rewriting_large_append(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), NOTES_SCHEMA, max_change_sets=4)
    table.append(
        "history", spark.range(-50_000, 0).selectExpr("int(id)", "md5(hex(id)) AS note")
    )
    [history_dir] = _get_input_folders(table)
    for key in range(50):
        table.append(f"day{key}", literal_table(spark, [(key, "")], NOTES_SCHEMA))
        assert (
            history_dir in _get_input_folders(table)
            and len(_get_input_folders(table)) <= 5
        )
    reloaded_df = VersionedTable(spark, str(tmp_path), NOTES_SCHEMA).read()
    assert_rows(reloaded_df.filter("id >= 0"), [(key, "") for key in range(50)])


def test_small_upserts_are_compacted_and_key_range_filter_prunes_scan(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = VersionedTable(
        spark, str(tmp_path), NOTES_SCHEMA, ["id"], max_change_sets=2, cluster_by="id"
    )
    unsorted_df = spark.range(80_000).selectExpr(
        "int(id * 7919 % 80000) id", "md5(hex(id)) note"
    )
    table.replace("start", unsorted_df)
    [snapshot_dir] = _get_input_folders(table)
    changes = [
        (5, "a", "update"),
        (6, None, "delete"),
        (5, "b", "update"),
        (7, "c", "update"),
    ]
    for day, change in enumerate(changes):
        table.upsert(
            f"day{day}",
            create_df(spark, [change], table_schema(*NOTES_SCHEMA, change_type=STRING)),
        )
    assert (
        snapshot_dir in _get_input_folders(table)
        and len(_get_input_folders(table)) == 3
    )

    batch_df = create_df(spark, [(5,), (6,), (7,), (90_000,)], "id int")
    pruned_df = table.read().filter(build_key_range_filter(batch_df, "id"))
    assert count_scanned_rows(pruned_df) < 80_000 / 6
    assert_rows(pruned_df, [(5, "b"), (7, "c")])


def test_key_range_filter_covers_batch_with_bounded_predicate_count(spark):
    batch_df = spark.range(50_000).selectExpr("xxhash64(id) AS id")
    range_filter = build_key_range_filter(batch_df, "id")
    assert (
        batch_df.filter(range_filter).count() == 50_000
        and str(range_filter).count("OR") < 300
    )
    assert batch_df.filter(build_key_range_filter(batch_df.limit(0), "id")).isEmpty()


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), NOTES_SCHEMA)
    table.append("first", create_df(spark, [(1, "a")], NOTES_SCHEMA))
    failing_df = spark.range(4).selectExpr(
        "int(id)", "if(id = 3, raise_error('lost'), '') AS note"
    )
    with pytest.raises(Exception, match="lost"):
        table.append("second", failing_df)
    reopened_table = VersionedTable(spark, str(tmp_path), NOTES_SCHEMA)
    assert_rows(reopened_table.read(), [(1, "a")])

    reopened_table.append("second", create_df(spark, [(2, "b")], NOTES_SCHEMA))
    assert_rows(
        VersionedTable(spark, str(tmp_path), NOTES_SCHEMA).read(), [(1, "a"), (2, "b")]
    )


def test_zone_name_resolves_to_latest_location_and_old_files_are_preserved(
    spark, tmp_path
):
    for key, dir_name in enumerate(["old", "it's new"]):
        zone = Zone(spark, str(tmp_path / dir_name), "moving_zone")
        assert zone.replace(
            "notes", create_df(spark, [(key, dir_name)], NOTES_SCHEMA)
        ) == {"rows": 1}
        assert_rows(spark.table("moving_zone.notes"), [(key, dir_name)])
    assert (tmp_path / "old" / "notes" / "_SUCCESS").exists()


def test_scratch_tables_are_stored_under_checkpoint_dir(spark):
    table = ScratchTable(spark.range(5), total=F.sum("id"))
    table_dir = Path(urlparse(table.rows.inputFiles()[0]).path).parent
    assert table.metrics == {"total": 10}
    assert table_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    table.discard()
    assert not table_dir.exists() and table_dir.parent.exists()


def test_cleans_up_deletes_intermediate_tables_and_keeps_result(spark):
    scratch_root = Path(new_scratch_path(spark)).parent
    scratch_root.mkdir(exist_ok=True)
    initial_paths = set(scratch_root.iterdir())

    @cleans_up
    def evaluate(expr):
        return materialize(materialize(spark.range(5))).selectExpr(expr)

    with pytest.raises(Exception, match="lost"):
        evaluate("string(raise_error('lost'))")
    assert set(scratch_root.iterdir()) == initial_paths
    assert_rows(evaluate("sum(id)"), [(10,)])
    assert len(set(scratch_root.iterdir()) - initial_paths) == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
