"""Tests for segment search against brute force, and toxicity scores against held-out labels."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caremarts.llm import jobs, toxicity
from caremarts.llm.corpus import assign_fold, read_table
from caremarts.llm.segments import find_maximal_segments
from caremarts.llm.toxicity import fit_toxicity_model
from tests.brute_force import area_under_roc
from tests.comparison import assert_rows
from tests.llm.corpora import (
    LABELS_SCHEMA,
    documents,
    make_edge_case_documents,
    write_corpus,
)
from tests.tables import create_df

# Harmless placeholders for toxic terms.
TOXIC_PHRASE = "Grumbler, you SNARK"
WORDS = [f"{letter}{number}" for letter in "abcdefghij" for number in range(30)]


def _brute_force_max_segments(scores, low, high):
    """Find the shortest segment with the highest positive sum, then recurse on both sides."""
    spans = combinations(range(low, high + 1), 2)
    candidates = ((sum(scores[a:b]), a - b, a, b) for a, b in spans)
    total, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = _brute_force_max_segments(scores, low, start)
    right = _brute_force_max_segments(scores, end, high)
    return [*left, (start, end, total), *right]


def _generate_clean_text(rng, num_words):
    return " ".join(rng.choices(WORDS, k=num_words))


def _fit_model(spark, extra_toxic=(), extra_clean=(), **options):
    rng = random.Random(10)
    clean_texts = [*(_generate_clean_text(rng, 200) for _ in range(200)), *extra_clean]
    toxic_texts = [
        f"{_generate_clean_text(rng, 50)} {word} {_generate_clean_text(rng, 50)}"
        for word in ["grumbler", "snark"] * 15
    ]
    texts = [*clean_texts, *toxic_texts, *extra_toxic]
    labels_df = create_df(
        spark,
        [(n, 1, int(n >= len(clean_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    return fit_toxicity_model(documents(spark, texts), labels_df, **options)


def test_maximal_segments_match_brute_force_including_ties():
    rng = random.Random(11)
    for _ in range(2000):
        scores = rng.choices(
            [-4.0, -2.0, -1.0, 0.0, 1.0, 2.0, 3.0], k=rng.randint(0, 16)
        )
        assert find_maximal_segments(np.array(scores)) == _brute_force_max_segments(
            scores, 0, len(scores)
        )


def test_locates_all_toxic_passages_in_long_text(spark):
    rng = random.Random(12)
    text = f"é😀 {_generate_clean_text(rng, 3000)} {TOXIC_PHRASE} snarks. {_generate_clean_text(rng, 3000)} {TOXIC_PHRASE}, grumblers"
    docs = documents(spark, [_generate_clean_text(rng, 6000), text])
    clean_row, toxic_row = sorted(_fit_model(spark).score(docs).collect())
    passage_texts = [
        text[passage.start : passage.end] for passage in toxic_row.passages
    ]
    assert passage_texts == [f"{TOXIC_PHRASE} snarks", f"{TOXIC_PHRASE}, grumblers"]
    assert toxic_row.score > 0.9 and clean_row.score < 0.05 and not clean_row.passages


def test_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_LABELS", 0)
    model = _fit_model(spark, ["harmless meadow flowers snark"] * 300)
    assert {term[:4] for term in model.lexicon.terms.to_pylist()} == {"grum", "snar"}


def test_near_duplicates_do_not_displace_toxic_terms_from_lexicon(spark):
    rng = random.Random(16)
    base_words = rng.choices(WORDS, k=600)
    near_duplicates = []
    for _ in range(2000):
        words = base_words.copy()
        words[rng.randrange(len(words))] = rng.choice(WORDS)
        near_duplicates.append(" the ".join([*words, "snark"]))
    clean_texts = [" the ".join(rng.choices(WORDS, k=200)) for _ in range(50)]
    model = _fit_model(spark, near_duplicates, clean_texts)
    assert {term[:4] for term in model.lexicon.terms.to_pylist()} == {"grum", "snar"}


def test_counts_distinct_contexts_for_rare_and_frequent_words(spark):
    contexts_per_word = {"rare": 3, "usual": 100, "common": 3000}
    texts = [
        f"x{n} {word} y"
        for word, count in contexts_per_word.items()
        for n in range(count)
    ]
    rows = [(f"{text} {suffix}", True) for suffix in "abc" for text in texts]
    rows += [
        (text, False)
        for text in ("x rare y", "y rare x", "x rare x", "rare", "Rare", "")
    ]
    counts_df = toxicity._count_word_contexts(
        create_df(spark, rows, "text string, label boolean").repartition(5)
    )
    expected = [("rare", 3, 4), ("usual", 100, 0), ("common", 3000, 0)]
    assert_rows(counts_df.filter(col("word").isin(*contexts_per_word)), expected)


def test_duplicate_texts_do_not_skew_calibration(spark):
    rng = random.Random(15)
    model = _fit_model(spark, ["a1 b2 c3"] * 500, ["the hunting of the snark"] * 500)
    texts = [
        _generate_clean_text(rng, 100),
        f"{_generate_clean_text(rng, 50)} snark {_generate_clean_text(rng, 50)}",
    ]
    clean_row, toxic_row = sorted(model.score(documents(spark, texts)).collect())
    assert toxic_row.score > 0.7 and clean_row.score < 0.05


def test_join_based_scoring_matches_in_memory_scoring(spark):
    toxic_df = documents(
        spark,
        ["a1 grumbler b2", "a1 snark b2", TOXIC_PHRASE, TOXIC_PHRASE, "a1 snarks"],
    )
    docs = make_edge_case_documents(spark).unionByName(
        toxic_df, allowMissingColumns=True
    )
    docs = docs.withColumns({"digest": lit("extra"), "terms": lit("extra")})
    in_memory_df, joined_df = (
        _fit_model(spark, **options).score(docs) for options in ({}, {"max_terms": 1})
    )
    assert joined_df.columns == in_memory_df.columns
    expected, actual = (
        sorted(df.collect(), key=str) for df in (in_memory_df, joined_df)
    )
    assert sum(bool(row.passages) for row in actual) == 5
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[: len(docs.columns)] == expected_row[: len(docs.columns)]
        assert row.score == pytest.approx(expected_row.score)
        assert np.array(row.passages) == pytest.approx(np.array(expected_row.passages))


def test_scores_held_out_documents_without_label_leakage(spark, large_dir, tmp_path):
    docs, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    rows = jobs.toxicity_scores(spark, large_dir).drop("passages").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out_rows = [
        (true_labels[row.doc_id], *row[2:])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    y_true, y_score, y_pred = np.array(held_out_rows).T
    assert area_under_roc(y_true == 1, y_score) > 0.9
    assert y_true[y_pred == 1].mean() > 0.95 and y_pred[y_true == 1].mean() > 0.85

    flipped_labels_df = labels_df.withColumn(
        "toxic", F.abs(labels_df.toxic - (assign_fold(3) == 1).cast("int"))
    )
    flipped_report_df = jobs.toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=flipped_labels_df)
    )
    assert_rows(flipped_report_df.drop("passages"), rows)


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = [
        (None, 1, 1),
        (1, 1, 1),
        (2, 1, 0),
        (3, 1, None),
        (5, 1, 0),
        (6, 1, 0),
        (6, 1, 1),
    ]
    model = fit_toxicity_model(
        docs, create_df(spark, [*labels, (8, 1, 0)], LABELS_SCHEMA)
    )
    rows = model.score(docs).collect()
    assert sorted(row.n_tokens for row in rows) == [0, 0, 0, 0, 3, 3, 3, 3, 4, 150_000]
    assert all(
        0.2 < row.score < 0.3 and (row.passages, row.label) == ([], "extra")
        for row in rows
    )
