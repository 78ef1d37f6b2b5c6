"""Tests comparing graph algorithms and jobs with single-machine reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from caremarts.networks import jobs
from caremarts.operators import communities
from caremarts.operators.communities import find_communities, propagate_labels
from caremarts.operators.graphs import (
    connected_components,
    compute_hop_distances,
    page_rank,
)
from tests.brute_force import group_into_sets, hop_distances, exact_page_rank
from tests.comparison import assert_rows, query
from tests.tables import make_diagnosis, create_df, stay, write_tables


def test_connected_components_handles_long_chains_and_large_stars(spark):
    shuffled_nodes = random.Random(6).sample(range(100, 200), 100)
    edges = [*pairwise(range(-20, 44)), *pairwise(shuffled_nodes), (7, 7), (900, 900)]
    edges += [(500, leaf) for leaf in range(300, 500)]
    expected = [(node, -20) for node in range(-19, 44)] + [
        (node, 100) for node in range(101, 200)
    ]
    expected += [(node, 300) for node in range(301, 501)]
    assert_rows(
        connected_components(create_df(spark, edges, "source long, target long")),
        expected,
    )


def test_hop_distances_are_correct_after_pruning_visited_groups(spark):
    memberships = [
        (node, node // 3 + offset) for node in range(24) for offset in (0, 1)
    ]
    memberships_df = create_df(spark, [*memberships, (99, 50)], "node int, ward int")
    expected = [(node, max(node // 3, min(node, 1))) for node in range(24)]
    assert_rows(
        compute_hop_distances(
            create_df(spark, [(0,)], "node int"), memberships_df, ["ward"]
        ),
        expected,
    )


def test_page_rank_handles_dangling_nodes_rank_sinks_and_self_loops(spark):
    edges = [(1, 2), (1, 2), (1, 3), (3, 4), (4, 3), (5, 5), (5, 1), (6, 7)]
    edges += [(leaf, 1) for leaf in range(10, 40)]
    weighted_edges = [(*edge, weight) for edge, weight in Counter(edges).items()]
    edges_df = create_df(spark, weighted_edges, "source int, target int, weight long")
    scores = dict(page_rank(edges_df).collect())
    assert scores == pytest.approx(exact_page_rank(edges), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def _query_handoffs(data_dir):
    return query(
        data_dir,
        """SELECT patient_id, lag(attending_provider_id) OVER (
            PARTITION BY patient_id ORDER BY admission_date, encounter_id
        ) AS earlier, attending_provider_id
        FROM stays WHERE admission_date IS NOT NULL AND attending_provider_id IS NOT NULL
        QUALIFY earlier != attending_provider_id""",
    )


def test_handoff_rank_matches_exact_page_rank_within_tolerance(spark, data_dir):
    edges = [row[1:] for row in _query_handoffs(data_dir)]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    rows = jobs.provider_handoff_rank(spark, data_dir).collect()

    scores = {row.provider_id: row.score for row in rows}
    assert scores == pytest.approx(exact_page_rank(edges), rel=0.001)
    assert all(
        row[1:3] == (in_degree[row.provider_id], out_degree[row.provider_id])
        for row in rows
    )


def test_detects_planted_communities_despite_hub_and_noise_edges(spark):
    groups = [range(start, start + 8) for start in (10, 20, 30, 40)]
    edges = [(a, b, 2) for group in groups for a, b in combinations(group, 2)]
    edges += [(0, node, 3) for group in groups for node in group] + [
        (10, 20, 1),
        (21, 31, 1),
    ]
    labels = find_communities(
        create_df(spark, edges, "source int, target int, weight int")
    ).collect()
    actual = group_into_sets(
        (community, node) for node, community in labels if node != 0
    )
    assert sorted(map(sorted, actual.values())) == [list(group) for group in groups]


def test_label_propagation_converges_or_raises(spark):
    rng = random.Random(7)
    pairs = ((a, b) for a in range(300) for b in (a + 1, a + rng.randint(2, 6)))
    edges = [(a, b, rng.randint(1, 9)) for a, b in pairs]
    edges_df = create_df(spark, edges, "source int, target int, weight int")
    symmetric_edges = [*edges, *((b, a, weight) for a, b, weight in edges)]
    labels = dict(propagate_labels(edges_df).collect())
    weighted_degree = Counter()
    for node, _, weight in symmetric_edges:
        weighted_degree[node] += weight
    votes = {node: Counter() for node in labels}
    for node, neighbor, weight in symmetric_edges:
        votes[node][labels[neighbor]] += weight / weighted_degree[neighbor] ** 0.5
    assert all(
        scores[labels[node]] > max(scores.values()) - 1e-6
        for node, scores in votes.items()
    )

    with pytest.raises(RuntimeError, match="not settled in 2 steps"):
        find_communities(edges_df, max_steps=2)


def test_late_iterations_process_fewer_votes_and_yield_same_labels(spark, monkeypatch):
    rng = random.Random(9)
    pairs = ((a, b) for a in range(300) for b in (a + 1, a + rng.randint(2, 6)))
    edges = [(a, b, rng.randint(1, 9)) for a, b in pairs]
    edges += [(-1, node, 1) for node in range(0, 300, 10)] + [(5, 5, 2)]
    edges_df = create_df(spark, edges, "source int, target int, weight int")
    expected = propagate_labels(edges_df).collect()
    vote_counts, original_vote = [], communities._vote

    def record_vote_count(votes_df, *args):
        vote_counts.append(votes_df.count())
        return original_vote(votes_df, *args)

    monkeypatch.setattr(communities, "_vote", record_vote_count)
    monkeypatch.setattr(communities, "_MANY_BALLOTS", 0, raising=False)
    assert_rows(propagate_labels(edges_df), expected)
    assert vote_counts[-1] < vote_counts[0] / 10


def test_most_provider_handoffs_are_intra_community(spark, medium_dir):
    rows = jobs.provider_communities(spark, medium_dir).collect()
    members = group_into_sets((row.community_id, row.provider_id) for row in rows)
    internal_weight = sum(row.handoff_weight * (row.inside_share or 0) for row in rows)

    provider_ids = {
        provider
        for (provider,) in query(medium_dir, "SELECT provider_id FROM providers")
    }
    assert provider_ids <= {row.provider_id for row in rows}
    assert all(row.community_size == len(members[row.community_id]) for row in rows)
    assert all(
        community_id == min(providers) for community_id, providers in members.items()
    )
    assert max(map(len, members.values())) < len(rows) / 4
    assert internal_weight / sum(row.handoff_weight for row in rows) > 0.6


def test_community_metrics_match_weighted_handoffs(spark, awkward_dir):
    rows = {
        row.provider_id: row
        for row in jobs.provider_communities(spark, awkward_dir).collect()
    }
    handoffs = _query_handoffs(awkward_dir)
    handoff_counts = Counter(patient for patient, _, _ in handoffs)
    total_weight = Counter()
    internal_weight = Counter()
    for patient, *endpoints in handoffs:
        weight = 50 / (50 + handoff_counts[patient])
        for endpoint in endpoints:
            total_weight[endpoint] += weight
            internal_weight[endpoint] += weight * (
                len({rows[node].community_id for node in endpoints}) == 1
            )

    assert max(handoff_counts.values()) > 50 and total_weight.keys() < rows.keys()
    for provider, row in rows.items():
        share = (
            internal_weight[provider] / total_weight[provider]
            if provider in total_weight
            else None
        )
        assert (row.handoff_weight, row.inside_share) == pytest.approx(
            (total_weight[provider], share)
        )


def test_contact_tracing_matches_brute_force_search(spark, data_dir):
    contacts = query(
        data_dir,
        """SELECT a.patient_id, b.patient_id FROM stays a JOIN stays b USING (attending_provider_id)
        WHERE a.admission_date < a.discharge_date AND a.admission_date < b.discharge_date
            AND b.admission_date < a.discharge_date AND b.admission_date < b.discharge_date""",
    )
    sources = query(
        data_dir, "SELECT patient_id FROM patient_codes WHERE icd10_code = 'Q59.7'"
    )
    expected = hop_distances([patient for (patient,) in sources], contacts)
    assert max(expected.values()) > 0
    assert_rows(jobs.contact_tracing(spark, data_dir), expected.items())


def test_contact_tracing_requires_overnight_overlap_and_handles_very_long_stays(
    spark, tmp_path
):
    encounters = [
        stay(1, 1, "2025-01-01", "2025-01-03"),
        stay(2, 2, "2025-01-02", "2025-01-05"),
        stay(3, 3, "2025-01-03", "2025-01-04"),
        stay(4, 4, "2025-01-05", "2025-01-06"),
        stay(5, 5, "2025-01-02", "2025-01-02"),
        stay(6, 6, "2025-01-01", None),
        stay(7, 3, "0001-01-01", "9999-12-31", provider="PROV002"),
        stay(8, 7, "2030-01-01", "2030-01-02", provider="PROV002"),
    ]
    data_dir = write_tables(
        tmp_path, encounters=encounters, diagnoses=[make_diagnosis(1, 1, "X1", "no")]
    )
    assert_rows(
        jobs.contact_tracing(spark, data_dir, "X1"), [(1, 0), (2, 1), (3, 2), (7, 3)]
    )
