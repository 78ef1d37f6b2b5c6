"""Tests for text statistics against brute force, and learned rules against held-out labels."""

import random

import numpy as np
from pyspark.sql.functions import col, expr

from caremarts.llm.corpus import read_table
from caremarts.llm.decision_lists import Condition, DecisionList, learn_decision_list
from caremarts.llm.quality import (
    drop_low_quality_documents,
    evaluate_quality,
    learn_quality_rules,
)
from caremarts.llm.text_statistics import COUNTS, with_statistics
from tests.comparison import assert_rows
from tests.llm.brute_force import compute_text_stats
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    collect_column,
    documents,
    make_edge_case_documents,
)
from tests.tables import create_df


def test_counts_match_brute_force(spark):
    rng = random.Random(8)
    parts = [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "\x0b",
        "é😀 ",
        "<#> ",
        "\xa0",
        "\x1c",
    ]
    texts = [
        "".join(rng.choices(parts[: rng.randint(3, 11)], k=n % 70)) for n in range(900)
    ]
    stats_df = with_statistics(documents(spark, texts)).select(
        "doc_id", *list(COUNTS)[:5]
    )
    assert_rows(
        stats_df,
        [(doc_id, *compute_text_stats(text)) for doc_id, text in enumerate(texts)],
    )


def test_computes_additional_counts(spark):
    stats_df = with_statistics(documents(spark, ["so so SO!! | 12 É", "É"]))
    assert_rows(stats_df[list(COUNTS)[5:]], [(1, 2, 2), (0, 1, 0)])


def test_base_rules_at_boundary_values(spark):
    def make_text(num_repeated, num_unique):
        return " ".join(
            map(str, [*range(num_repeated), *range(num_repeated + num_unique)])
        )

    docs = documents(
        spark, [make_text(0, 19), make_text(0, 20), make_text(9, 42), make_text(9, 41)]
    )
    assert collect_column(evaluate_quality(docs, DecisionList()), "base_failed") == [
        True,
        False,
        False,
        True,
    ]


def test_sequential_covering_recovers_known_rules_despite_label_noise(spark):
    rng = np.random.default_rng(9)
    x, y, z, noise = rng.random((4, 6000))
    labels = (x > 0.7) & (y <= 0.4) | (z > 0.9)
    train_features = {"x": x[:4000], "y": y[:4000], "z": z[:4000]}
    rules = learn_decision_list(train_features, (labels ^ (noise < 0.02))[:4000])

    rows = zip(*(values[4000:].tolist() for values in (x, y, z, labels)))
    test_df = create_df(spark, rows, "x double, y double, z double, truth boolean")
    matches_rule = rules.first_match(
        {name: col(name) for name in train_features}
    ).isNotNull()
    assert (
        len(rules.rules) <= 4
        and test_df.filter(matches_rule != test_df.truth).count() < 20
    )


def test_reports_first_matching_rule(spark):
    rules = DecisionList(((Condition("id", True, 1.5),), (Condition("id", True, 0.5),)))
    result_df = spark.range(3).withColumn("rule", rules.first_match({"id": col("id")}))
    assert collect_column(result_df, "rule") == [None, "id > 0.5", "id > 1.5"]


def test_learned_rules_generalize_to_held_out_labels(spark, large_dir):
    docs, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs, learn_quality_rules(docs, labels_df.filter("doc_id % 2 = 0"), 1500)
    )
    test_df = evaluated_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(test_df.groupBy("quality").agg(expr("avg(int(kept))")).collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.03


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = [
        (None, 0, 0),
        (1, None, 0),
        (2, 0, 0),
        (2, 1, 0),
        (3, 0, 0),
        (3, 1, 0),
        (8, 1, 0),
    ]
    rules = learn_quality_rules(docs, create_df(spark, labels, LABELS_SCHEMA))
    assert rules == DecisionList()

    expected = [
        (row[0], compute_text_stats(row[1])[0], row[0] == 5)
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(evaluate_quality(docs, rules)["doc_id", "n_words", "kept"], expected)
    assert_rows(drop_low_quality_documents(docs, rules), docs.filter("doc_id = 5"))
