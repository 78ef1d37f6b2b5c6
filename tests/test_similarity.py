"""Tests for frequent itemsets, set similarity and fuzzy matching against brute-force search."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import input_file_name

from caremarts.clinical.jobs import similar_patients
from caremarts.networks import identity
from caremarts.networks.jobs import fuzzy_patient_matches
from caremarts.operators import set_buckets
from caremarts.operators import similar_sets as set_search
from caremarts.operators.itemsets import find_frequent_itemsets, find_frequent_pairs
from caremarts.operators.similar_sets import find_similar_sets
from caremarts.operators.similar_text import find_similar_texts
from tests.brute_force import group_into_sets, edit_distance, jaccard_peers
from tests.comparison import assert_rows, query
from tests.tables import create_df


def _make_set_items_df(spark, sets, key_col):
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return create_df(spark, rows, f"{key_col} bigint, item int")


def test_frequent_pairs_count_large_baskets_without_pairwise_expansion(spark):
    all_items = range(100_000)
    baskets = {1: all_items, 2: all_items, 3: [5, 6, 7], 4: [5, 6]}
    baskets |= {10 + item: [item] for item in all_items}
    pairs_df = find_frequent_pairs(
        _make_set_items_df(spark, baskets, "basket"), min_count=3
    )
    assert_rows(pairs_df, [(5, 6, 4, 5, 5), (5, 7, 3, 5, 4), (6, 7, 3, 5, 4)])


def test_frequent_itemsets_respect_max_size(spark):
    rng = random.Random(3)
    baskets = {
        key: sorted(rng.sample(range(12), rng.randint(1, 7))) for key in range(80)
    }
    baskets |= {-key: list(range(12)) for key in range(1, 4)}
    counts = Counter(
        itemset
        for items in baskets.values()
        for size in (2, 3, 4)
        for itemset in combinations(items, size)
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 6
    ]
    assert_rows(
        find_frequent_itemsets(_make_set_items_df(spark, baskets, "basket"), 6, 4),
        expected,
    )


@pytest.mark.parametrize(
    ("threshold", "min_size", "wanted", "bucket_size"),
    [(Fraction(1, 2), 3, 3, 2), (Fraction(1, 2), 3, 3, 500), (Fraction(2, 3), 1, 1, 2)],
)
def test_each_set_gets_available_peers_up_to_limit_despite_bucket_skew(
    spark, threshold, min_size, wanted, bucket_size
):
    rng = random.Random(4)
    weights = [1 / (rank + 2) for rank in range(30)]
    sets = {
        key: set(rng.choices(range(30), weights, k=rng.randint(1, 14)))
        for key in range(250)
    }
    sets |= {300 + key: {0, 1, 2} for key in range(120)} | {-1: set(range(500))}
    peers = jaccard_peers(sets, threshold, min_size)

    items_df = _make_set_items_df(spark, sets, "id")
    matches = find_similar_sets(
        items_df, threshold, min_size, wanted, bucket_size
    ).collect()
    peer_counts = Counter(key for key, _ in peers)
    assert Counter(row.id for row in matches) == {
        key: min(n, wanted) for key, n in peer_counts.items()
    }
    assert all(peers[key, peer] == similarity for key, peer, similarity in matches)


def test_two_large_sets_match_without_further_splitting(spark, monkeypatch):
    levels = []
    original_store_level = set_search._store_level

    def store_level_spy(members):
        levels.append(original_store_level(members))
        return levels[-1]

    monkeypatch.setattr(set_search, "_store_level", store_level_spy)
    items_df = _make_set_items_df(spark, {1: range(2000), 2: range(500, 2500)}, "id")
    assert_rows(
        find_similar_sets(items_df, Fraction(1, 2), 3, 3), [(1, 2, 0.6), (2, 1, 0.6)]
    )
    assert sum(level.metrics["members"] for level in levels) < 2 * 2000


def _make_overlapping_sets(num_sets):
    rng = random.Random(8)
    return {
        key: set(rng.sample(range(20), rng.randint(3, 6))) for key in range(num_sets)
    }


def test_stored_members_scale_at_most_linearly_with_set_count(spark, monkeypatch):
    member_counts = Counter()
    original_store_level = set_search._store_level

    def store_level_spy(members):
        level = original_store_level(members)
        member_counts[num_sets] += level.metrics["members"]
        return level

    monkeypatch.setattr(set_search, "_store_level", store_level_spy)
    for num_sets in (150, 1500):
        find_similar_sets(
            _make_set_items_df(spark, _make_overlapping_sets(num_sets), "id"),
            Fraction(1, 2),
            3,
            3,
        )
    assert member_counts[1500] < 11 * member_counts[150]


def test_task_local_and_join_based_search_return_same_peers(spark, monkeypatch):
    items_df = _make_set_items_df(
        spark, _make_overlapping_sets(300) | {None: {1, 2, 3}}, "id"
    )

    def search(**options):
        return find_similar_sets(
            items_df, Fraction(1, 2), 3, 3, bucket_size=12, **options
        )

    join_matches = search(task_items=0).collect()
    monkeypatch.setattr(set_buckets, "_BATCH", 50)
    assert_rows(search(), join_matches)
    monkeypatch.setattr(set_buckets, "_MEMBERS_PER_ITEM", 0.7)
    assert_rows(search(task_items=250), join_matches)


def test_large_duplicate_sets_are_not_split_when_peers_exist_in_other_buckets(spark):
    set_a = {*range(35), *range(100, 125)}
    set_b = {*range(35), *range(200, 225)}
    sets = {key: set_a if key < 70 else set_b for key in range(140)}
    sets |= {200 + key: {*range(101, 125), *range(201, 225)} for key in range(80)}
    matches = find_similar_sets(
        _make_set_items_df(spark, sets, "id"), Fraction(1, 2), 3, 3
    ).collect()
    assert Counter(row.id for row in matches) == dict.fromkeys(sets, 3)
    assert all(sets[row.id] == sets[row.peer_id] for row in matches)


def test_similar_patients_agree_with_brute_force(spark, data_dir):
    peers = jaccard_peers(
        group_into_sets(query(data_dir, "FROM patient_codes")), 0.5, 3
    )
    matches = similar_patients(spark, data_dir).collect()
    match_counts = Counter(row.patient_id for row in matches)

    assert len(set(matches)) == len(matches)
    assert all(
        peers[patient, peer] == similarity for patient, peer, similarity in matches
    )
    peer_counts = Counter(patient for patient, _ in peers)
    assert match_counts == {
        patient: min(count, 3) for patient, count in peer_counts.items()
    }


@pytest.mark.parametrize("small_block", [0, 10**6], ids=["keyed", "direct"])
def test_finds_all_similar_texts_regardless_of_length(spark, small_block):
    rng = random.Random(5)
    alphabet = "abcé漢😀😁 "
    texts = set()
    for length in [1, 2, 3, 5, 5, 8, 45, 46, 47, 48, 49, 50, 120]:
        text = "".join(rng.choices(alphabet, k=length))
        for _ in range(6):
            texts.add(text)
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
    distances = [
        (1, a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2)
    ]

    df = create_df(
        spark, [(1, text) for text in texts] + [(2, "a")], "block int, text string"
    )
    matches_df = find_similar_texts(df, ["block"], 2, small_block)
    assert_rows(matches_df, [row for row in distances if row[3] <= 2])


def test_fuzzy_matches_agree_with_brute_force(spark, data_dir):
    pairs = query(
        data_dir,
        """WITH named AS (SELECT *, first_name || ' ' || last_name AS name FROM comparable_patients)
        SELECT a.patient_id, b.patient_id, a.name, b.name
        FROM named a JOIN named b USING (date_of_birth, zip_code)
        WHERE a.patient_id < b.patient_id AND a.name IS NOT NULL AND b.name IS NOT NULL""",
    )
    distances = [
        (a, b, edit_distance(name_a, name_b)) for a, b, name_a, name_b in pairs
    ]
    expected = [row for row in distances if row[2] <= 2]
    assert expected
    assert_rows(fuzzy_patient_matches(spark, data_dir), expected)


def test_pair_generation_for_placeholder_name_is_distributed_across_tasks(spark):
    patients_df = spark.range(3000, numPartitions=1).selectExpr(
        "id AS patient_id",
        "'Unknown' AS first_name",
        "'Patient' AS last_name",
        "DATE '1900-01-01' AS date_of_birth",
        "0 AS zip_code",
    )
    per_file_df = (
        identity.fuzzy_patient_matches(patients_df).groupBy(input_file_name()).count()
    )
    row_counts = [count for _, count in per_file_df.collect()]
    assert sum(row_counts) == 3000 * 2999 / 2 and max(row_counts) < sum(row_counts) / 4
