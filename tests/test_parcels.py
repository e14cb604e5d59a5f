"""Packed shuffles return the same rows as unpacked ones in fewer bytes. All graphs are synthetic."""

import random
from functools import cache
from itertools import permutations

import numpy as np
import pytest

from colink import limits
from colink.graphs.communities import find_communities
from colink.learning.pair_ranker import compute_overlaps_with_agreement
from colink.learning.topics import compute_topic_beliefs
from colink.operators.pairs import score_pairs_in_id_order
from colink.operators.recommend import recommend, recommend_rescored
from colink.plans.staged import run_staged_job
from colink.sources.scratch import materialize
from tests import brute_force
from tests.awkward import generate_skewed_links
from tests.helpers import (
    create_df,
    create_link_graph,
    rows,
    collect_with_shuffle_bytes,
    create_site_table,
)


@pytest.fixture(autouse=True)
def as_on_large_graphs(monkeypatch):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(limits, "PACKED_ROWS", 0)


@cache
def scattered_links() -> frozenset:
    """Generate links from each of 2000 sites to three of 200 targets, chosen at random."""
    rng = random.Random(0)
    sites = rng.sample(range(10**6), 2000)
    return frozenset(
        (site, target) for site in sites for target in rng.sample(range(200), 3)
    )


def compute_rescored_top_k(links, k: int, hub_cap: int) -> list[tuple]:
    link_sets = brute_force.link_sets(links)
    scores = brute_force.scores(links)
    hubs = {
        hub
        for hub, sites in brute_force.referrers(links).items()
        if len(sites) > hub_cap
    }
    candidate_scores = {
        (a, b): score
        for (a, b), score in scores.items()
        if link_sets[a] & link_sets[b] - hubs
    }
    return brute_force.select_top_k(candidate_scores, k)


def test_rescoring_counts_and_ranks_without_extra_shuffle(spark):
    links = scattered_links() | {
        (site, -1) for site, _ in scattered_links() if site % 2
    }
    graph = create_link_graph(spark, links)
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: recommend_rescored(graph, 40, 100)
    )
    assert actual == compute_rescored_top_k(links, 40, 100)
    assert shuffle_bytes < 10 * len(actual)


def test_rescoring_is_exact_with_large_sites_and_hub_sets(spark, monkeypatch):
    monkeypatch.setattr(limits, "SHORT_SET", 2)
    monkeypatch.setattr(limits, "MERGED_CODES", 600)
    hub_links = {
        (site, -n)
        for site, _ in scattered_links()
        for n in (2, 3, 5, 7)
        if site % n < 1
    }
    links = scattered_links() | hub_links
    assert rows(
        recommend_rescored(create_link_graph(spark, links), 3, 100)
    ) == compute_rescored_top_k(links, 3, 100)


def test_packed_recommendations_filter_by_sites_candidates_and_min_similarity(
    spark, monkeypatch
):
    monkeypatch.setattr(limits, "MERGED_CODES", 1000)
    links = generate_skewed_links()
    site_ids = sorted(brute_force.link_sets(links))
    sites = set(site_ids[::2])
    candidates = set(site_ids) - set(site_ids[::3])
    actual_df = recommend(
        create_link_graph(spark, links),
        4,
        sites=create_site_table(spark, sites),
        candidates=create_site_table(spark, candidates),
        min_similarity=0.25,
    )
    filtered_scores = {
        (a, b): score
        for (a, b), score in brute_force.scores(links).items()
        if a in sites and b in candidates and score >= 0.25
    }
    assert rows(actual_df) == brute_force.select_top_k(filtered_scores, 4)


def test_topic_beliefs_are_not_shuffled_per_pair(spark):
    rng = np.random.default_rng(0)
    sites = sorted(brute_force.link_sets(scattered_links()))
    topic_probs = {site: rng.dirichlet(np.ones(12)) * bool(site % 9) for site in sites}
    belief_rows = [
        (site, str(n), p)
        for site in sites
        for n, p in enumerate(topic_probs[site])
        if p
    ]
    beliefs_df = materialize(
        create_df(spark, belief_rows, "src_id bigint, topic string, belief double")
    ).rows
    graph = create_link_graph(spark, scattered_links())
    similarity_expr = "intersection_count / (degree_a + degree_b - intersection_count)"
    columns = "site_a", "site_b", similarity_expr, "agreement"
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark,
        lambda: compute_overlaps_with_agreement(graph, beliefs_df).selectExpr(*columns),
    )
    scores = brute_force.scores(scattered_links())
    assert [row[:3] for row in actual] == sorted(
        (a, b, s) for (a, b), s in scores.items() if a < b
    )
    assert all(
        abs(agreement - topic_probs[a] @ topic_probs[b]) < 1e-12
        for a, b, _, agreement in actual
    )
    assert shuffle_bytes < 40 * len(actual)


def test_packed_and_unpacked_topic_beliefs_match(spark, monkeypatch):
    graph = create_link_graph(spark, scattered_links())
    label_rows = {
        (site, str(target % 5)) for site, target in scattered_links() if target < 20
    }
    labels = materialize(create_df(spark, label_rows, "src_id bigint, topic string"))
    packed = rows(compute_topic_beliefs(graph, labels))
    monkeypatch.undo()
    unpacked = rows(compute_topic_beliefs(graph, labels))
    assert packed == [
        (site, topic, pytest.approx(belief)) for site, topic, belief in unpacked
    ]


@pytest.mark.parametrize(
    "id_type, name, most", [("bigint", int, 20), ("string", str, 60)]
)
def test_community_detection_iterations_do_not_shuffle_edges(
    spark, id_type, name, most
):
    groups = [
        [name(site) for site in range(offset - 99, 300, 3)] for offset in range(3)
    ]
    graph = create_link_graph(
        spark, [(site, group[0]) for group in groups for site in group], id_type
    )
    rng = random.Random(0)
    recommendations = [
        (a, b, rng.uniform(0.9, 1))
        for group in groups
        for a, b in permutations(group, 2)
    ]
    recommendations_df = create_df(
        spark,
        recommendations,
        f"site_id {id_type}, similar_site {id_type}, similarity double",
    )
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: find_communities(recommendations_df, graph)
    )
    assert actual == sorted(
        (site, min(group), len(group)) for group in groups for site in group
    )
    assert shuffle_bytes < most * len(recommendations)


def test_staged_job_ranks_stored_pairs_with_packed_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(limits, "MERGED_CODES", 1000)
    non_hub_links = scattered_links() | {(-5, target) for target in range(50)}
    links_df = create_df(
        spark,
        non_hub_links | {(site, -1) for site, _ in non_hub_links},
        "src_id int, dst_id int",
    )
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: run_staged_job(links_df, str(tmp_path), 80, 100)
    )
    assert actual == brute_force.select_top_k(brute_force.scores(non_hub_links), 80)
    assert shuffle_bytes < 8 * len(actual)


def generate_string_id_links() -> set[tuple[str, str]]:
    """Return ``scattered_links()`` with a mix of numeric and non-numeric string ids."""
    id_formats = "{}", "{}a", "+{}", "www.é{}.example"
    return {
        (id_formats[site % 4].format(site), str(target))
        for site, target in scattered_links()
    }


def test_recommendations_are_decoded_and_sorted_with_packed_shuffle(spark, monkeypatch):
    monkeypatch.setattr(limits, "HOT_KEY_ROWS", 2000)
    graph = create_link_graph(spark, generate_string_id_links(), "string")

    def recommend_with_row_ids():
        return recommend(graph, 40, mixed_ids=True).selectExpr(
            "monotonically_increasing_id()", "*"
        )

    actual, shuffle_bytes = collect_with_shuffle_bytes(spark, recommend_with_row_ids)
    top_k = brute_force.select_top_k(
        brute_force.scores(generate_string_id_links()), 40, brute_force.merged_by_text
    )
    expected = sorted(top_k, key=lambda row: (brute_force.id_key(row[0]), row[3]))
    assert [row[1:] for row in actual] == expected
    assert shuffle_bytes < 18 * len(actual)


def test_pair_scores_are_decoded_and_sorted_with_packed_shuffle(spark):
    graph = create_link_graph(spark, generate_string_id_links(), "string")
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark,
        lambda: score_pairs_in_id_order(graph).selectExpr(
            "monotonically_increasing_id()", "*"
        ),
    )
    sort_key = cache(brute_force.id_key)
    pairs = [
        (a, b, score)
        for (a, b), score in brute_force.scores(generate_string_id_links()).items()
        if (a < b if sort_key(a)[0] or sort_key(b)[0] else sort_key(a) < sort_key(b))
    ]
    assert [row[1:] for row in actual] == sorted(
        pairs, key=lambda row: (sort_key(row[0]), sort_key(row[1]))
    )
    assert shuffle_bytes < 14 * len(actual)
