"""Test that approximate queries stay within their error bounds on edge-case and sample data."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from colink.queries import edges, estimates
from tests import brute_force
from tests.helpers import rows, read_table_links

QUERIES = [
    estimates.banding_tuning_report,
    estimates.approx_topk,
    estimates.approx_similar_pairs,
    estimates.minhash_signatures,
    estimates.approx_in_degree,
    estimates.approx_partner_counts,
    estimates.approx_score_quantiles,
    edges.sample_sites,
]


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(spark, data_dir, background):
    futures = {
        query: background(lambda q: rows(q(spark, data_dir)), query)
        for query in QUERIES
    }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def links(data_dir):
    return read_table_links(data_dir, "crawl_links")


@pytest.fixture(scope="module")
def sets(links):
    return brute_force.link_sets(links)


@pytest.fixture(scope="module")
def scores(links):
    return brute_force.scores(links)


def test_minhash_signatures_estimate_jaccard_similarity(result, sets, scores):
    actual = result(estimates.minhash_signatures)
    assert [row[:2] for row in actual] == sorted(
        (site, len(sets[site])) for site in sets
    )
    signatures = {site: np.array(values) for site, _, values in actual}
    assert {values.shape for values in signatures.values()} == {(128,)}
    for threshold in (0.1, 0.3):
        pairs = [(a, b) for (a, b), score in scores.items() if score >= threshold]
        errors = [
            abs(np.mean(signatures[a] == signatures[b]) - scores[a, b])
            for a, b in pairs
        ]
        assert np.quantile(errors, 0.99) <= 0.17
    assert all(
        (signatures[a] <= signatures[b]).all() for a, b in pairs if sets[a] >= sets[b]
    )


def test_lsh_banding_has_high_recall(result, sets, scores):
    expected = {
        (a, b, score)
        for (a, b), score in scores.items()
        if a < b and score >= 0.5 and min(len(sets[a]), len(sets[b])) >= 5
    }
    actual = result(estimates.approx_similar_pairs)
    missed = expected - set(actual)
    assert len(actual) + len(missed) == len(expected) > 0
    assert len(missed) <= 0.05 * len(expected) and all(
        score < 1 for _, _, score in missed
    )


def test_approx_top_k_matches_exact_top_k_above_threshold(result, scores):
    expected = brute_force.select_top_k(
        {pair: score for pair, score in scores.items() if score >= 0.3}, 10
    )
    assert result(estimates.approx_topk) == expected


def test_banding_report_matches_theoretical_recall(result, data_dir):
    scores = brute_force.scores(read_table_links(data_dir, "site_links"))
    similarities = np.array([score for (a, b), score in scores.items() if a < b])
    report = result(estimates.banding_tuning_report)
    assert [row[:2] for row in report] == [(16, 8), (32, 4), (64, 2)]
    for bands, rows_per_band, candidates, true_pairs, true_positives, recall in report:
        collision_probs = 1 - (1 - similarities**rows_per_band) ** bands
        assert true_pairs == np.sum(similarities >= 0.5)
        assert recall == pytest.approx(collision_probs[similarities >= 0.5].mean())
        assert abs(true_positives / true_pairs - recall) <= 0.15
        assert (
            true_positives <= candidates
            and 0.5 <= candidates / collision_probs.sum() <= 2
        )


def test_approx_in_degree_counts_distinct_referrers_across_weeks(result, links):
    referrers = brute_force.referrers(links)
    actual = result(estimates.approx_in_degree)
    assert [target for target, _ in actual] == sorted(referrers)
    for target, estimate in actual:
        assert estimate == pytest.approx(len(referrers[target]), rel=0.05, abs=1)


def test_approx_partner_counts_are_within_tolerance(result, sets, scores):
    partner_counts = Counter(site for site, _ in scores)
    actual = result(estimates.approx_partner_counts)
    assert [site for site, _ in actual] == sorted(sets)
    for site, estimate in actual:
        assert 0 <= estimate == pytest.approx(partner_counts[site], rel=0.1, abs=2)


def test_approx_quantiles_are_observed_scores_within_rank_error(result, links):
    referrers = brute_force.referrers(links)
    non_hub_links = [
        (site, target) for site, target in links if len(referrers[target]) <= 1000
    ]
    sorted_scores = sorted(
        score for (a, b), score in brute_force.scores(non_hub_links).items() if a < b
    )
    actual = result(estimates.approx_score_quantiles)
    assert [percentile for percentile, _, _ in actual] == [10, 25, 50, 75, 90, 99]
    for percentile, score, count in actual:
        lower_rank = bisect_left(sorted_scores, score)
        upper_rank = bisect_right(sorted_scores, score)
        assert count == len(sorted_scores) and lower_rank < upper_rank
        assert (
            lower_rank - 1 - 0.001 * count
            <= percentile / 100 * count
            <= upper_rank + 1 + 0.001 * count
        )


def test_sample_contains_ten_percent_of_sites_with_all_their_links(result, links, sets):
    actual = result(edges.sample_sites)
    sampled_sites = {site for site, _ in actual}
    assert actual == sorted(link for link in links if link[0] in sampled_sites)
    assert abs(len(sampled_sites) - len(sets) / 10) <= 1 + 1.5 * len(sets) ** 0.5
