"""Tests for exact deduplication, using a group-by on text as the reference."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from caremarts.llm import jobs
from caremarts.llm.exact_copies import (
    drop_exact_duplicates,
    fold_case_and_space,
    mark_exact_duplicates,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    collect_column,
    run_reference_sql,
    documents,
    make_edge_case_documents,
)

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_job_matches_reference_sql(spark, medium_dir):
    assert_rows(
        jobs.exact_copies(spark, medium_dir),
        run_reference_sql(medium_dir, "exact_copies"),
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_merges_groups_split_across_partitions(spark, settings, keep, choose):
    settings({"spark.sql.shuffle.partitions": "23"})
    rng = random.Random(2)
    prefix = "one and the same long opening " * 5
    variants = ["", None, "é", "e\u0301", "a", "a\0", "A"] + [
        f"{prefix}{n}" for n in range(200)
    ]
    texts = rng.choices(variants, [30, 30, 100] + [1] * 204, k=3000)
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    expected = [
        (doc_id, choose(ids), len(ids), doc_id == choose(ids))
        for ids in groups.values()
        for doc_id in ids
    ]
    assert_rows(
        mark_exact_duplicates(documents(spark, texts), keep=keep)[DEDUP_COLUMNS],
        expected,
    )


def test_distributes_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "30"})
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', hex(id)) AS text"
    )
    hot_key_df = (
        mark_exact_duplicates(docs)
        .withColumn("task", spark_partition_id())
        .filter("group_size = 10000")
    )
    sizes = [size for _, size in hot_key_df.groupBy("task").count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 2_000


def test_matches_duplicates_on_normalized_text(spark):
    docs = documents(spark, ["Two  Words\n", "two words", "twowords"])
    assert collect_column(
        mark_exact_duplicates(docs, fold_case_and_space), "keep_id"
    ) == [0, 0, 2]


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    expected = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 3, 1, True)]
    expected += [
        (None, None, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]
    expected += [(8, 8, 2, True), (8, 8, 2, False)]
    assert_rows(mark_exact_duplicates(docs, keep="largest")[DEDUP_COLUMNS], expected)

    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated["doc_id", "kept"],
        [(doc_id, "extra") for doc_id in (1, 3, None, 5, 6, 8)],
    )
