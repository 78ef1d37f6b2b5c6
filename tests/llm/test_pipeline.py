"""Tests for the corpus pipeline, validating each stage on the previous stage's output."""

from collections import Counter
from itertools import cycle

import pytest

import corpus_pipeline
from caremarts.llm.corpus import read_table
from caremarts.sources.scratch import materialize
from tests.comparison import assert_rows
from tests.llm.brute_force import (
    find_jaccard_pairs,
    build_reference_tokenizer,
    find_components,
    shingles_of,
    compute_text_stats,
    split_words,
)
from tests.llm.corpora import make_edge_case_documents


def test_stage_outputs_and_end_to_end_run_match_reference(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    stage_outputs = []
    input_dtypes = docs.dtypes
    texts = dict(docs.select("doc_id", "text").collect())
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, medium_dir))
        stage_outputs.append(docs.collect())
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, _ = (
        [row.doc_id for row in rows] for rows in stage_outputs
    )

    for doc_id, quality, _ in read_table(spark, medium_dir, "labels").collect():
        num_words, *_, num_repeated = compute_text_stats(texts[doc_id])
        assert (doc_id in filtered_ids) == (
            quality == 1 and num_words >= 20 and num_repeated <= 0.3 * num_words
        )

    assert sorted(exact_dedup_ids) == sorted(
        {texts[doc_id]: doc_id for doc_id in sorted(filtered_ids)}.values()
    )

    shingle_sets = {doc_id: shingles_of(texts[doc_id]) for doc_id in exact_dedup_ids}
    assert sorted(near_dedup_ids) == sorted(
        set(find_components(shingle_sets, find_jaccard_pairs(shingle_sets)).values())
    )
    assert len(near_dedup_ids) < len(exact_dedup_ids) < len(filtered_ids) < len(texts)

    assert (
        set(mixed_ids) < set(near_dedup_ids)
        and 1 < max(Counter(mixed_ids).values()) <= 3
    )
    word_counts = {doc_id: len(split_words(texts[doc_id])) for doc_id in near_dedup_ids}
    weights = dict(
        zip(sorted({row.source for row in stage_outputs[2]}), cycle([1, 2, 3]))
    )
    for source, weight in weights.items():
        sampled_words = sum(
            word_counts[row.doc_id] for row in stage_outputs[3] if row.source == source
        )
        target_words = sum(word_counts.values()) * weight / sum(weights.values())
        assert abs(sampled_words - target_words) <= max(word_counts.values()) / 2 + 1

    tokenizer = build_reference_tokenizer()
    expected = [
        (doc_id, tokenizer.encode_ordinary(texts[doc_id]), True) for doc_id in mixed_ids
    ]
    assert_rows(
        corpus_pipeline.run(spark, medium_dir)["doc_id", "ids", "round_trip"], expected
    )


@pytest.mark.parametrize(("position", "rows_kept"), list(enumerate([1, 6, 8, 14, 10])))
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, position, rows_kept
):
    _, stage = corpus_pipeline.STAGES[position]
    docs = make_edge_case_documents(spark)
    result_df, empty_result_df = (
        materialize(stage(spark, df, small_dir)) for df in (docs, docs.limit(0))
    )
    assert (result_df.count(), empty_result_df.count()) == (rows_kept, 0)
    assert result_df.dtypes == empty_result_df.dtypes
    assert result_df.dtypes == docs.dtypes or stage is corpus_pipeline.tokenize
