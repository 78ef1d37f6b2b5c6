"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from caremarts.llm import jobs, near_copies
from caremarts.llm.near_copies import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from caremarts.llm.shingles import Similarity, profile_shingle_sets
from tests.comparison import assert_rows
from tests.llm.brute_force import find_jaccard_pairs, find_components, shingles_of
from tests.llm.corpora import (
    run_reference_sql,
    documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)


def _apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1), "ab"
        ).split()
    return " ".join(words)


def _make_near_duplicate_texts():
    """Generate clusters, edit chains, shared passages and short texts near the Jaccard threshold."""
    rng = random.Random(3)
    passage = generate_text(rng, 50)
    texts = [f"{generate_text(rng, rng.randint(0, 14))} {passage}" for _ in range(60)]
    for length in (12, 40, 40, 90, 150):
        variants = [generate_text(rng, length)]
        for _ in range(60):
            variants.append(
                _apply_random_edits(rng, rng.choice(variants[-6:]), rng.randint(0, 3))
            )
        texts += variants
    texts += ["a b", "A\tB", "b a", "a b a", "É", "é", "x " * 9, "x " * 5, "x " * 4]
    rng.shuffle(texts)
    return texts


def test_report_matches_reference_sql(spark, medium_dir):
    assert_rows(
        jobs.near_copies(spark, medium_dir),
        run_reference_sql(medium_dir, "near_copies"),
    )


@pytest.mark.parametrize(("words", "percent", "patience"), [(5, 80, 500), (2, 50, 0)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, words, percent, patience
):
    monkeypatch.setattr(near_copies, "_OPEN_PAIRS_PER_MEMBER", patience)
    texts = _make_near_duplicate_texts()
    shingle_sets = {
        doc_id: shingles_of(text, words) for doc_id, text in enumerate(texts)
    }
    component_ids = find_components(
        shingle_sets, find_jaccard_pairs(shingle_sets, percent)
    )
    similarity = Similarity(words, percent / 100, block_bytes=10_000)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]
    assert_rows(cluster_near_duplicates(documents(spark, texts), similarity), expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = _make_near_duplicate_texts()
    shingle_sets = [shingles_of(text) for text in texts]
    pairs_df, membership_df = find_similar_pairs(documents(spark, texts))
    assert_rows(
        pairs_df,
        find_jaccard_pairs(
            {shingle_sets.index(shingles): shingles for shingles in shingle_sets}
        ),
    )
    assert_rows(membership_df, enumerate(map(shingle_sets.index, shingle_sets)))


@pytest.mark.parametrize("block_bytes", [4 * 2**20, 20_000])
def test_link_counts_match_brute_force(spark, block_bytes):
    texts = _make_near_duplicate_texts()
    shingle_sets = dict(enumerate(map(shingles_of, texts)))
    link_counts = Counter(
        doc_id for pair in find_jaccard_pairs(shingle_sets) for doc_id in pair[:2]
    )
    similarity = Similarity(block_bytes=block_bytes)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), similarity, count_links=True
    )
    assert_rows(
        clusters_df.select("doc_id", "n_links"),
        [(doc_id, link_counts[doc_id]) for doc_id in shingle_sets],
    )


def test_report_counts_links_for_edge_cases_and_pairs_at_threshold(spark, tmp_path):
    chain_texts = [
        " ".join(f"a{n}" for n in range(size + 4)) for size in (6400, 8000, 10_000)
    ]
    chain_df = documents(spark, chain_texts).selectExpr("doc_id + 10", "text")
    docs = make_edge_case_documents(spark).select("doc_id", "text").union(chain_df)
    report_df = jobs.near_copies(spark, write_corpus(tmp_path, documents=docs))
    expected = [(doc_id, 0) for doc_id in (1, 2, 3, None, 5, None)]
    expected += [(6, 1), (7, 1), (8, 1), (8, 1), (10, 1), (11, 2), (12, 1)]
    assert_rows(report_df.select("doc_id", "n_links"), expected)


def test_similarity_threshold_is_inclusive(spark):
    text_specs = zip("aabb", (12, 14, 11, 13))
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in text_specs
    ]
    expected = [(0, 8, 0), (1, 10, 0), (2, 7, 2), (3, 9, 3)]
    assert_rows(cluster_near_duplicates(documents(spark, texts)), expected)


def test_each_shingle_ordering_produces_distinct_prefix(spark):
    text = generate_text(random.Random(4), 204)
    profiles_df = profile_shingle_sets(
        documents(spark, [text, f"{text} more"]), Similarity()
    )
    profile = profiles_df.filter("key.doc_id = 0").first().profile
    prefixes = {
        frozenset(prefix) for prefix in [profile.shared[:41], *profile.other_prefixes]
    }
    assert [len(prefix) for prefix in prefixes] == [41, 41, 41]


def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(5)
    candidate_counts = []
    original_verify = near_copies._verified
    base_text = generate_text(rng, 150)
    texts = [
        f"{_apply_random_edits(rng, base_text, 1)} {number}" for number in range(3000)
    ]

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_copies, "_verified", count_and_verify)
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert_rows(clusters_df.select("component_id").distinct(), [(0,)])
    assert sum(candidate_counts) < 10 * len(texts)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (None, 1, None),
        (5, 149_996, 5),
        (6, 1, 6),
    ]
    expected += [(7, 1, 6), (8, 1, 8), (8, 1, 8), (None, 0, None)]
    assert_rows(cluster_near_duplicates(docs), expected)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, None, 5, 6, 8, None)],
    )
