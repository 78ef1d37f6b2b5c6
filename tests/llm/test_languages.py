"""Tests for language identification on held-out documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import when

from caremarts.llm import jobs
from caremarts.llm.corpus import assign_fold, read_table
from caremarts.llm.languages import Ftrl, fit_language_model
from tests.comparison import assert_rows
from tests.llm.corpora import (
    collect_column,
    documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.tables import create_df

# Synthetic languages that differ by a letter or two, so that short texts are ambiguous.
ALPHABETS = {"north": "aeinrstk", "south": "aeinrstó", "east": "aeinrskж"}


def _make_short_texts(spark, seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(ALPHABETS), [3, 1, 1], k=count)
    rows = [(lang, generate_text(rng, 3, ALPHABETS[lang])) for lang in languages]
    return create_df(spark, rows, "lang string, text string")


def test_identifies_held_out_documents_without_data_leakage(
    spark, medium_dir, tmp_path
):
    docs = read_table(spark, medium_dir, "documents")
    true_langs = dict(docs.select("doc_id", "lang").collect())
    rows = jobs.languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )

    is_held_out = assign_fold(5) == 0
    masked_cols = {
        name: when(is_held_out, "zz").otherwise(docs[name]) for name in ("lang", "text")
    }
    masked_report_df = jobs.languages(
        spark, write_corpus(tmp_path, documents=docs.withColumns(masked_cols))
    )
    scores = dict(
        masked_report_df.filter("NOT held_out").select("doc_id", "score").collect()
    )
    assert scores == pytest.approx(
        {row.doc_id: row.score for row in rows if not row.held_out}
    )


def test_scores_are_calibrated(spark):
    model = fit_language_model(_make_short_texts(spark, 1, 6000), max_examples=3000)
    rows = model.identify(_make_short_texts(spark, 2, 3000)).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert 0.75 < accuracy < 0.99
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.04)


def test_duplicate_texts_do_not_skew_training_sample(spark):
    train_df = _make_short_texts(spark, 4, 600)
    test_df = _make_short_texts(spark, 5, 1000)
    duplicates_df = spark.range(30_000).selectExpr(
        "'south' AS lang", "'sónar tres' AS text"
    )

    def compute_accuracy(docs):
        rows = fit_language_model(docs, max_examples=600).identify(test_df).collect()
        return np.mean([row.lang_pred == row.lang for row in rows])

    assert (
        compute_accuracy(train_df.union(duplicates_df))
        > compute_accuracy(train_df) - 0.05
    )


def test_l1_penalty_produces_sparse_weights(spark):
    docs = _make_short_texts(spark, 3, 500)
    dense, sparse = (
        fit_language_model(docs, epochs=1, ftrl=Ftrl(l1=l1)) for l1 in (0.0, 0.5)
    )
    assert 0 < np.count_nonzero(sparse.weights) < np.count_nonzero(dense.weights) / 3


def test_language_is_undetermined_without_letters_or_training_data(spark):
    train_df = create_df(
        spark, [("el", "αβγ δε"), ("zh", "漢字")], "lang string, text string"
    )
    docs = documents(spark, ["ΑΒΓ", "字", "12 + 3 ²", "😀"])
    predictions_df = fit_language_model(train_df).identify(docs)
    assert collect_column(predictions_df, "lang_pred") == ["el", "zh", "und", "und"]
    untrained_predictions_df = fit_language_model(train_df.limit(0)).identify(docs)
    assert_rows(untrained_predictions_df["lang_pred", "score"], [("und", 0.0)] * 4)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    expected = [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, None)]
    expected += [(doc_id, "en", 1.0) for doc_id in (None, 5, 6, 7, 8, 8)]
    assert_rows(
        fit_language_model(docs).identify(docs)["doc_id", "lang_pred", "score"],
        expected,
    )
