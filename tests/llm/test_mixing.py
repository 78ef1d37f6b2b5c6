"""Tests for source mixing: targets, upsampling limits, even interleaving and reproducibility."""

import random
from collections import Counter

import pytest

from caremarts.llm import jobs
from caremarts.llm.mixing import assign_cyclic_weights, mix_sources
from tests.comparison import assert_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_documents
from tests.tables import create_df

WEIGHTS_SCHEMA = "source string, weight double"


def _make_corpus(spark, docs_per_source):
    """Create a corpus with the given number of ten-word documents for each source."""
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    random.Random(6).shuffle(sources)
    return create_df(
        spark,
        [(n, "w " * 10, "en", name) for n, name in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def _tally_sampled(rows):
    words_by_source = Counter()
    for row in rows:
        words_by_source[row.source] += row.taken
    return words_by_source


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = _make_corpus(
        spark, dict.fromkeys([None, "😀", "\uffee", "a", "B", "", "a10", "a9"], 1)
    )
    expected = zip(
        ["", "B", "a", "a10", "a9", "\uffee", "😀", None], [1.0, 2.0, 3.0] * 3
    )
    assert_rows(assign_cyclic_weights(docs, (1, 2, 3)), expected)


def test_redistributes_shortfall_from_small_sources(spark):
    docs = _make_corpus(
        spark, {"tiny": 1, "small": 9, "a": 50, "b": 30, "unwanted": 10}
    )
    weights_df = create_df(
        spark, [("tiny", 3.0), ("small", 2.0), ("a", 1.0), ("b", 3.0)], WEIGHTS_SCHEMA
    )
    rows = mix_sources(docs, weights_df, block_size=7).usage().collect()

    targets = {"tiny": 30, "small": 270, "a": 175, "b": 525, "unwanted": 0}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert _tally_sampled(rows) == targets
    sampled_word_counts = {
        source: {row.taken for row in rows if row.source == source}
        for source in targets
    }
    assert list(sampled_word_counts.values()) == [
        {30},
        {30},
        {0, 5, 10},
        {10, 15, 20},
        {0},
    ]


def test_every_schedule_prefix_matches_target_proportions(spark):
    docs = _make_corpus(spark, {"a": 600, "b": 300, None: 300})
    shares = {"a": 1 / 6, "b": 2 / 6, None: 3 / 6}
    mixture = mix_sources(
        docs, create_df(spark, shares.items(), WEIGHTS_SCHEMA), block_size=8
    )
    slots = sorted(
        mixture.pieces.groupBy("slot", "source", "block").sum("words").collect()
    )

    assert len({slot.slot for slot in slots}) == len(slots) == 1500
    block_counts = Counter()
    for count, (_, source, block, word_count) in enumerate(slots, 1):
        assert (block, word_count) == (block_counts[source], 8)
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - count * share) < 5
            for name, share in shares.items()
        )

    ordered_sources = [row.source for row in mixture.whole_documents(docs).collect()]
    assert Counter(ordered_sources) == {"a": 200, "b": 400, None: 600}
    assert Counter(ordered_sources[:120]) == pytest.approx(
        {"a": 20, "b": 40, None: 60}, abs=4
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, settings):
    docs = _make_corpus(spark, {"a": 90, "b": 10})
    weights_df = assign_cyclic_weights(docs, (1, 2))
    baseline = set(mix_sources(docs, weights_df).usage().collect())
    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        set(mix_sources(docs.repartition(5), weights_df).usage().collect()) == baseline
    )
    assert set(mix_sources(docs, weights_df, seed=1).usage().collect()) != baseline


def test_report_meets_all_source_targets(spark, medium_dir):
    rows = jobs.source_mix(spark, medium_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert _tally_sampled(rows) == pytest.approx(targets, abs=0.5)
    assert all(0 <= row.taken <= 3 * row.size for row in rows)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mixture = mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    rows = mixture.usage().collect()
    assert _tally_sampled(rows) == {"a": 30, None: 9, "b": 150_016 - 39}
    small_source_usage = Counter(
        (row.doc_id, row.size, row.taken) for row in rows if row.source != "b"
    )
    expected = [(1, 0, 0), (2, 0, 0), (3, 0, 0), (None, 0, 0), (None, 4, 12), (7, 3, 9)]
    assert small_source_usage == Counter([*expected, (8, 3, 9), (8, 3, 9)])

    mixed_df = mixture.whole_documents(docs)
    assert mixed_df.columns == docs.columns
    doc_counts = Counter(
        row.doc_id for row in mixed_df.select("doc_id").collect() if row.doc_id != 6
    )
    assert doc_counts == {None: 3, 5: 1, 7: 3, 8: 6}
