"""Test skew handling for high-degree targets and sites, triggered on a small graph by low limits."""

import math
from collections import Counter
from concurrent.futures import wait

import pytest

from colink import limits
from colink.graphs.components import find_similarity_clusters
from colink.operators import minhash
from colink.operators.lists import explain_recommendations
from colink.operators.overlap import PairSearch
from colink.operators.pairs import (
    count_search_partners,
    compute_score_frequencies,
    score_given_pairs,
    score_pairs,
    score_pairs_in_id_order,
)
from colink.operators.recommend import (
    recommend,
    recommend_by_rarity,
    recommend_other_owners,
    recommend_rescored,
)
from colink.operators.threshold import find_contained_sites, similar_pairs
from tests import brute_force
from tests.awkward import generate_skewed_links
from tests.helpers import create_df, create_link_graph, rows, create_site_table

TINY_LIMITS = {
    "HOT_KEY_ROWS": 100,
    "HUB_REFERRERS": 6,
    "MERGED_CODES": 60,
    "SHORT_SET": 5,
    "FEW_HUB_SETS": 2,
    "NARROW_HUB_SET": 4,
}
K = 3
LINKS = generate_skewed_links()
SETS = brute_force.link_sets(LINKS)
REFERRERS = brute_force.referrers(LINKS)
SCORES = brute_force.scores(LINKS)
OWNERS = {site: ("big", "big", None, f"own {site // 8}")[site % 4] for site in SETS}
CHECKS = {}


def check(function):
    CHECKS[function.__name__] = function
    return function


def filter_scores(predicate) -> dict:
    return {pair: score for pair, score in SCORES.items() if predicate(*pair)}


@check
def lists_equal_those_from_all_pairs(spark, graph):
    assert rows(recommend(graph, K)) == brute_force.select_top_k(SCORES, K)


@check
def ties_among_mixed_ids(spark, graph):
    links = [
        (("{}", "00{}", "{}.test", "s{}")[a % 4].format(a), str(b)) for a, b in LINKS
    ]
    expected = brute_force.select_top_k(
        brute_force.scores(links), K, brute_force.merged_by_text
    )
    expected.sort(key=lambda row: (brute_force.id_key(row[0]), row[3]))
    assert (
        recommend(
            create_link_graph(spark, links, "string"), K, mixed_ids=True
        ).collect()
        == expected
    )


@check
def chosen_sites_and_candidates(spark, graph):
    sites, candidates = (
        create_site_table(spark, (s for s in SETS if s % n)) for n in (2, 3)
    )
    expected = brute_force.select_top_k(filter_scores(lambda a, b: a % 2 and b % 3), K)
    assert rows(recommend(graph, K, sites=sites, candidates=candidates)) == expected


@check
def lists_end_at_the_least_similarity(spark, graph):
    expected = [row for row in brute_force.select_top_k(SCORES, K) if row[2] >= 0.4]
    assert rows(recommend(graph, K, min_similarity=0.4)) == expected


@check
def pair_files_are_in_id_order(spark, graph):
    links = [(("{}", "{}.test")[a % 2].format(a), str(b)) for a, b in LINKS]
    pairs = score_pairs_in_id_order(create_link_graph(spark, links, "string")).collect()
    sort_keys = [(brute_force.id_key(a), brute_force.id_key(b)) for a, b, _ in pairs]
    assert sort_keys == sorted(sort_keys) and 2 * len(sort_keys) == len(SCORES)


@check
def given_pairs_score_zero_too(spark, graph):
    pairs = [(5, 5), (5, 90), (5, 90), (5, 402), (5, -1), (-1, -2), (None, 5)]
    actual = rows(
        score_given_pairs(
            create_df(spark, pairs, "x bigint, y bigint"), graph, "x", "y"
        )
    )
    link_sets_by_pair = {
        (x, y): (SETS.get(x, set()), SETS.get(y, set())) for x, y in pairs[:-1]
    }
    assert actual == sorted(
        (*pair, len(a & b), len(a | b), len(a & b) / max(len(a | b), 1))
        for pair, (a, b) in link_sets_by_pair.items()
    )


@check
def rescoring_under_a_cap_above_the_hub_limit(spark, graph):
    def share_target_within_cap(a, b) -> bool:
        return any(len(REFERRERS[target]) <= 30 for target in SETS[a] & SETS[b])

    assert rows(recommend_rescored(graph, K, 30)) == brute_force.select_top_k(
        filter_scores(share_target_within_cap), K
    )


@check
def rarity_weights(spark, graph):
    weights = {
        (a, b): round(
            sum(1 / math.log(len(REFERRERS[t])) for t in SETS[a] & SETS[b]), 9
        )
        for a, b in SCORES
    }
    actual = [
        (a, b, round(score, 9), rank)
        for a, b, score, rank in rows(recommend_by_rarity(graph, K))
    ]
    assert actual == brute_force.select_top_k(weights, K)


@check
def an_owner_of_half_of_all_sites(spark, graph):
    owners_df = create_df(spark, OWNERS.items(), "src_id bigint, owner string")
    cross_owner_scores = filter_scores(
        lambda a, b: OWNERS[a] is None or OWNERS[a] != OWNERS[b]
    )
    assert rows(
        recommend_other_owners(graph, owners_df, K)
    ) == brute_force.select_top_k(cross_owner_scores, K)


@check
def all_pairs_in_tiles(spark, graph):
    assert rows(score_pairs(graph)) == sorted(
        (a, b, s) for (a, b), s in SCORES.items() if a < b
    )


@check
def partners_counted_by_hub_set(spark, graph):
    assert dict(rows(count_search_partners(PairSearch(graph)))) == Counter(
        site for site, _ in SCORES
    )


@check
def scores_counted_in_bulk(spark, graph):
    frequencies = Counter(
        (len(SETS[a] & SETS[b]), len(SETS[a] | SETS[b])) for a, b in SCORES if a < b
    )
    assert rows(compute_score_frequencies(PairSearch(graph))) == sorted(
        (*k, n) for k, n in frequencies.items()
    )


@check
def pairs_above_a_threshold(spark, graph):
    actual = {(a, b): score for a, b, _, score in rows(similar_pairs(graph, 0.4))}
    assert actual == filter_scores(lambda a, b: a < b and SCORES[a, b] >= 0.4)


@check
def crowded_buckets_go_to_the_exact_search(spark, graph):
    actual = {
        (a, b): score for a, b, _, score in rows(minhash.find_lsh_pairs(graph, 0.7))
    }
    assert actual == filter_scores(lambda a, b: a < b and SCORES[a, b] >= 0.7)


@check
def sites_contained_in_a_catalogue(spark, graph):
    def is_contained(a, b) -> bool:
        return len(SETS[a]) >= 3 and 4 * len(SETS[a] & SETS[b]) >= 3 * len(SETS[a])

    actual = [row[:2] for row in rows(find_contained_sites(graph, 0.75, 3))]
    assert actual == sorted(filter_scores(is_contained))


@check
def families_from_only_the_connecting_pairs(spark, graph):
    roots = brute_force.find_connected_components(
        list(filter_scores(lambda a, b: SCORES[a, b] >= 0.5))
    )
    actual = {
        site: cluster_id
        for site, cluster_id, _ in rows(find_similarity_clusters(graph, 0.5))
    }
    assert actual == {site: roots.get(site, site) for site in SETS}


@check
def reasons_for_two_huge_sites(spark, graph):
    links = [
        (site, target) for target in range(400) for site in range(2 + (target < 398))
    ]
    recommendations_df = create_df(
        spark, [(0, 1, 1)], "site_id bigint, similar_site bigint, rank int"
    )
    explanations_df = explain_recommendations(
        recommendations_df, create_link_graph(spark, links), 3
    )
    assert rows(explanations_df) == [(0, 1, 1, 400, [398, 399, 0])]


@pytest.fixture(scope="module")
def outcomes(request, spark, background):
    items = (item for item in request.session.items if item.module is request.module)
    with pytest.MonkeyPatch.context() as patch:
        for name, value in TINY_LIMITS.items():
            patch.setattr(limits, name, value)
        patch.setattr(minhash, "CROWDED_BUCKET", 4)
        graph = create_link_graph(spark, LINKS)
        selected_checks = (item.callspec.params["name"] for item in items)
        futures = {
            name: background(CHECKS[name], spark, graph) for name in selected_checks
        }
        wait(futures.values())
    return futures


@pytest.mark.parametrize("name", CHECKS)
def test_skew_handling_with_low_limits(outcomes, name):
    outcomes[name].result()
