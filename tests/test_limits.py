"""Size limits do not affect results, and the code paths used above them reduce work as intended."""

import random

import pytest

from colink import limits
from colink.operators import minhash, sketches
from colink.operators.recommend import recommend
from colink.operators.wide_sets import WideSetSearch
from tests import brute_force
from tests.awkward import generate_skewed_links
from tests.helpers import create_link_graph, rows


def generate_shared_target_links(count: int, own_targets: int) -> list[tuple[int, int]]:
    """Generate links for sites with one shared target and ``own_targets`` unique targets each."""
    unique_links = [
        (site, 10_000 * n + site)
        for site in range(count)
        for n in range(1, own_targets + 1)
    ]
    return unique_links + [(site, -1) for site in range(count)]


@pytest.mark.parametrize("referrers", [1000, 1001])
def test_min_similarity_is_consistent_across_hub_limit(spark, referrers):
    graph = create_link_graph(
        spark, generate_shared_target_links(referrers, own_targets=2)
    )
    assert recommend(graph, 10, min_similarity=0.2).count() == 10 * referrers
    assert recommend(graph, 10, min_similarity=0.3).count() == 0


def test_candidate_count_is_exact_for_large_bucket(spark):
    report = minhash.banding_report(
        create_link_graph(spark, generate_shared_target_links(3000, own_targets=0)),
        [16],
        0.5,
    )
    assert rows(report) == [(16, 8, 4_498_500, 4_498_500, 4_498_500, 1.0)]


def test_banding_results_are_unchanged_with_low_limits(spark, monkeypatch):
    def run_banding():
        graph = create_link_graph(spark, generate_skewed_links())
        pairs = minhash.find_lsh_pairs(graph, 0.3, band_size=8)
        return rows(pairs), rows(minhash.banding_report(graph, [16], 0.3))

    pairs, [(*_, true_pairs, found_pairs, _)] = baseline = run_banding()
    assert len(pairs) == found_pairs < true_pairs
    monkeypatch.setattr(minhash, "CROWDED_BUCKET", 1)
    monkeypatch.setattr(limits, "HUB_REFERRERS", 3)
    assert run_banding() == baseline


def test_candidate_pairs_are_pruned_for_sites_with_many_hubs(spark, monkeypatch):
    rng = random.Random(1)
    num_sites = 1200
    hubs = range(1500)
    popularity = [1 / (rank + 1) for rank in hubs]
    templates = [set(rng.choices(hubs, popularity, k=90)) for _ in range(40)]
    links = {
        (site, hub)
        for site in range(num_sites)
        for hub in templates[site % len(templates)]
        if rng.random() < 0.9
    }
    link_sets = brute_force.link_sets(links)
    assert min(map(len, link_sets.values())) > 32

    join_row_counts = []
    original_meetings = WideSetSearch.meetings

    def spy_meetings(*args):
        result = original_meetings(*args)
        join_row_counts.append(result.count())
        return result

    monkeypatch.setattr(limits, "HUB_REFERRERS", 10)
    monkeypatch.setattr(WideSetSearch, "meetings", spy_meetings)
    scores = {
        (a, b): brute_force.jaccard(link_sets[a], link_sets[b])
        for a in link_sets
        for b in link_sets
        if a != b
    }
    assert rows(
        recommend(create_link_graph(spark, links), 5)
    ) == brute_force.select_top_k(scores, 5)
    assert 0 < sum(join_row_counts) < num_sites**2 / 3


def test_partner_estimates_are_independent_of_hub_limit(spark, monkeypatch):
    links = [(site, -step) for step in (2, 3, 7, 50) for site in range(0, 4000, step)]
    links += [(site, site // 4) for site in range(3000)]
    link_sets = brute_force.link_sets(links)
    referrers = brute_force.referrers(links)
    results = []
    for limit in (3, 1000, 10**6):
        monkeypatch.setattr(limits, "HUB_REFERRERS", limit)
        results.append(
            rows(sketches.estimate_partners(create_link_graph(spark, links)))
        )
    assert results[0] == results[1] == results[2]
    assert [site for site, _ in results[0]] == sorted(link_sets)
    for site, estimate in results[0]:
        co_referrers = set().union(*(referrers[target] for target in link_sets[site]))
        assert estimate == pytest.approx(len(co_referrers) - 1, rel=0.06)
