"""Shuffle volume of operators whose tables are too large to broadcast. All graphs are synthetic."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from colink import limits
from colink.graphs.walks import recommend_by_walks
from colink.operators import codes, minhash
from colink.operators.lists import explain_recommendations
from colink.operators.pairs import (
    count_partners,
    score_given_pairs,
    score_pairs_in_id_order,
)
from colink.operators.recommend import (
    recommend,
    recommend_other_owners,
    recommend_rescored,
)
from colink.plans.refresh import RecommendationTable
from colink.sources.scratch import scratch_scope, materialize
from tests import brute_force
from tests.helpers import create_df, create_link_graph, rows, collect_with_shuffle_bytes

HUB_LIMIT = 250


@cache
def crowded_links() -> frozenset:
    """Generate links from each site to two of ten targets, and from every second site to a hub."""
    rng = random.Random(0)
    links = {
        (site, target) for site in range(800) for target in rng.sample(range(10), 2)
    }
    return frozenset(links | {(site, -1) for site in range(0, 800, 2)})


@cache
def crowded_scores() -> dict:
    return brute_force.scores(crowded_links())


@pytest.fixture
def hub_graph(spark, monkeypatch):
    monkeypatch.setattr(limits, "HUB_REFERRERS", HUB_LIMIT)
    return create_link_graph(spark, crowded_links())


@pytest.fixture(autouse=True)
def only_tiny_broadcasts(monkeypatch):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 1000)


def test_count_partners_does_not_shuffle_pairs(spark, hub_graph):
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: count_partners(hub_graph)
    )
    assert dict(actual) == Counter(site for site, _ in crowded_scores())
    assert shuffle_bytes < 2 * len(crowded_scores())


def test_recommend_with_hubs_does_not_shuffle_pairs(spark, hub_graph):
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: recommend(hub_graph, 3)
    )
    assert actual == brute_force.select_top_k(crowded_scores(), 3)
    assert shuffle_bytes < 3 * len(crowded_scores())


def compute_rescored_top_k() -> list[tuple]:
    link_sets = brute_force.link_sets(crowded_links())
    candidate_scores = {
        (a, b): s
        for (a, b), s in crowded_scores().items()
        if link_sets[a] & link_sets[b] != {-1}
    }
    return brute_force.select_top_k(candidate_scores, 3)


def test_rescoring_does_not_shuffle_pairs(spark, hub_graph):
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: recommend_rescored(hub_graph, 3, HUB_LIMIT)
    )
    assert actual == compute_rescored_top_k()
    assert shuffle_bytes < 2 * len(crowded_scores())


def test_hub_counts_are_preserved_when_codes_reach_word_limit(
    spark, hub_graph, monkeypatch
):
    monkeypatch.setattr(codes, "LARGEST_WORD", 5000)
    assert rows(recommend_rescored(hub_graph, 3, HUB_LIMIT)) == compute_rescored_top_k()


def test_random_walks_are_computed_within_partitions(spark):
    rng, transitions = random.Random(0), np.zeros((600, 600))
    for site in range(600):
        for neighbour in rng.sample(
            [n for n in range(site % 10, 600, 10) if n != site], 10
        ):
            transitions[site, neighbour] = rng.random()
    recommendations = [
        (int(a), int(b), transitions[a, b]) for a, b in zip(*transitions.nonzero())
    ]
    recommendations_df = create_df(
        spark, recommendations, "site_id bigint, similar_site bigint, similarity double"
    )
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: recommend_by_walks(recommendations_df, 1)
    )

    transitions /= 2 * transitions.sum(axis=1, keepdims=True)
    scores = (
        transitions
        + transitions @ transitions
        + transitions @ transitions @ transitions
    )
    np.fill_diagonal(scores, 0)
    assert actual == [
        (n, row.argmax(), pytest.approx(row.max()), 1) for n, row in enumerate(scores)
    ]
    assert shuffle_bytes < 1_000_000


def test_owner_filter_does_not_shuffle_pairs(spark):
    graph = create_link_graph(spark, crowded_links())
    owners_df = spark.range(800).selectExpr(
        "id AS src_id", "concat('owner', id % 7) AS owner"
    )
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: recommend_other_owners(graph, owners_df, 3)
    )
    cross_owner_scores = {
        (a, b): score for (a, b), score in crowded_scores().items() if (a - b) % 7
    }
    assert actual == brute_force.select_top_k(cross_owner_scores, 3)
    assert shuffle_bytes < 2 * len(crowded_scores())


def test_buckets_with_identical_members_are_deduplicated(spark):
    graph = create_link_graph(spark, [(site, site // 2) for site in range(100)])
    with scratch_scope() as scope:
        assert rows(minhash.banding_report(graph, [64], 0.5)) == [
            (64, 2, 50, 50, 50, 1.0)
        ]
        assert max(table.count for table in scope.tables.values()) <= 200


def test_recommend_with_min_similarity_does_not_shuffle_pairs(spark, hub_graph):
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: recommend(hub_graph, 3, min_similarity=0.3)
    )
    assert actual == [
        row for row in brute_force.select_top_k(crowded_scores(), 3) if row[2] >= 0.3
    ]
    assert shuffle_bytes < 3 * len(crowded_scores())


def generate_string_id_links() -> list[tuple[str, str]]:
    """Generate links for fifty groups of twelve sites with long, incompressible string ids."""
    rng = random.Random(0)
    return [(rng.randbytes(250).hex(), str(site % 50)) for site in range(600)]


def test_sorted_pair_scores_shuffle_one_string_id_per_pair(spark, monkeypatch):
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 100)
    graph = create_link_graph(spark, generate_string_id_links(), "string")
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: score_pairs_in_id_order(graph)
    )
    scores = brute_force.scores(generate_string_id_links())
    assert actual == sorted((a, b, score) for (a, b), score in scores.items() if a < b)
    assert shuffle_bytes < 1250 * len(actual)


def test_signature_count_per_task_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 50 * minhash.SIGNATURE_LENGTH)
    signatures_df = materialize(
        minhash.signatures(create_link_graph(spark, crowded_links()))
    ).rows
    assert (
        max(
            count
            for _, count in rows(signatures_df.groupBy(F.input_file_name()).count())
        )
        < 100
    )


def test_only_hot_key_signatures_are_shuffled(spark, monkeypatch):
    graph = create_link_graph(
        spark, crowded_links() | {(0, target) for target in range(300)}
    )
    baseline = rows(minhash.signatures(graph))
    monkeypatch.setattr(limits, "HOT_KEY_ROWS", 100)
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: minhash.signatures(graph)
    )
    assert actual == baseline
    assert shuffle_bytes < 100 * len(actual)


def test_sorted_recommendations_shuffle_each_string_id_once(spark):
    graph = create_link_graph(spark, generate_string_id_links(), "string")
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: recommend(graph, 10, mixed_ids=True)
    )
    assert actual == brute_force.select_top_k(
        brute_force.scores(generate_string_id_links()), 10
    )
    assert shuffle_bytes < 1000 * len(actual)


def test_banding_does_not_materialize_signatures_of_unmatched_sites(spark, monkeypatch):
    monkeypatch.setattr(minhash, "CROWDED_BUCKET", 1)
    graph = create_link_graph(spark, [(site, max(site, 1)) for site in range(500)])
    with scratch_scope() as scope:
        assert rows(minhash.find_lsh_pairs(graph, 0.5)) == [(0, 1, 1, 1.0)]
        assert (
            max(table.size for table in scope.tables.values())
            < 500 * minhash.SIGNATURE_LENGTH
        )


def test_explanations_do_not_shuffle_a_row_per_pair_and_target(spark):
    graph = create_link_graph(
        spark, [(site, target) for site in range(50) for target in range(60)]
    )
    recommendations = [(a, b, b + 1) for a in range(50) for b in range(50) if a != b]
    recommendations_df = create_df(
        spark, recommendations, "site_id bigint, similar_site bigint, rank int"
    )
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: explain_recommendations(recommendations_df, graph, 3)
    )
    assert actual == [(*row, 60, [0, 1, 2]) for row in recommendations]
    assert shuffle_bytes < 150 * len(recommendations)


def test_score_given_pairs_does_not_shuffle_full_link_set_per_link(spark):
    rng = random.Random(0)
    links = [(site, rng.getrandbits(60)) for site in range(200) for _ in range(100)]
    graph = create_link_graph(spark, links)
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: score_given_pairs(graph.edges, graph, "src_id", "dst_id")
    )
    assert actual == sorted((*link, 0, 100, 0.0) for link in links)
    assert shuffle_bytes < 150 * len(links)


def test_read_after_refresh_does_not_shuffle_unchanged_recommendations(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    links = {(site, site // 12) for site in range(3000)}
    table = RecommendationTable(session, str(tmp_path), 10)
    table.rebuild(create_link_graph(session, links))
    links.remove((0, 0))
    changed_sites = materialize(create_df(session, [(0,)], "src_id bigint"))
    refreshed_sites = table.refresh(create_link_graph(session, links), changed_sites)
    actual, shuffle_bytes = collect_with_shuffle_bytes(session, table.read)
    assert actual == brute_force.select_top_k(brute_force.scores(links), 10)
    assert shuffle_bytes < len(actual)
    assert rows(refreshed_sites.rows) == [(site,) for site in range(12)]
