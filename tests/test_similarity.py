"""Similarity scores and recommendations on small graphs whose results can be verified by hand."""

import pytest
from pyspark.sql import functions as F

from colink import limits, recommend, score_pairs, similar_pairs
from colink.operators import codes, link_sets
from tests import brute_force
from tests.awkward import generate_skewed_links
from tests.helpers import get_executed_plan, create_link_graph, rows

TARGETS = {1: [10, 11], 2: [10, 11, 12], 3: [11, 12], 4: [12, 13], 5: [13], 6: [99]}
LINKS = [(site, target) for site, targets in TARGETS.items() for target in targets]
SCORES = [
    (1, 2, 2 / 3),
    (1, 3, 1 / 3),
    (2, 3, 2 / 3),
    (2, 4, 1 / 4),
    (3, 4, 1 / 3),
    (4, 5, 1 / 2),
]


@pytest.fixture(scope="module")
def graph(spark):
    return create_link_graph(spark, [*LINKS, *LINKS, (None, 10), (1, None)], "int")


@pytest.mark.parametrize(
    "hub_cap, expected",
    [(0, SCORES), (3, SCORES), (2, [(1, 2, 1.0), (4, 5, 1.0)]), (1, [])],
)
def test_scores_exclude_targets_above_hub_cap(graph, hub_cap, expected):
    assert rows(score_pairs(graph.capped(hub_cap))) == expected


def test_top_k_breaks_ties_and_preserves_id_type(graph):
    recommendations_df = recommend(graph, 2)
    assert [dtype for _, dtype in recommendations_df.dtypes] == [
        "int",
        "int",
        "double",
        "int",
    ]
    pairs = {
        (site, similar_site) for site, similar_site, _, _ in rows(recommendations_df)
    }
    assert {(4, 3), (3, 1)} <= pairs and (3, 4) not in pairs and len(pairs) == 9


def test_plan_has_no_pair_shuffle_or_python_udfs(graph):
    plan = get_executed_plan(recommend(graph, 2))
    assert plan.count("Exchange hashpartitioning") == 2 and "WindowGroupLimit" in plan
    for operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert operator not in plan


def test_numerically_equal_string_ids_are_distinct_sites(spark):
    graph = create_link_graph(spark, [("7", "x"), ("007", "x"), ("+7", "x")], "string")
    expected = [("+7", "007", 1.0), ("+7", "7", 1.0), ("007", "7", 1.0)]
    assert rows(score_pairs(graph, mixed_ids=True)) == expected


def test_similarity_threshold_is_inclusive(graph):
    assert [row[:2] for row in rows(similar_pairs(graph, 0.5))] == [
        (1, 2),
        (2, 3),
        (4, 5),
    ]
    with pytest.raises(ValueError, match="threshold"):
        similar_pairs(graph, 0)


def test_codes_fall_back_to_decimal_on_word_overflow(spark, monkeypatch):
    monkeypatch.setattr(codes, "LARGEST_WORD", 100)
    links = generate_skewed_links()
    expected = brute_force.select_top_k(brute_force.scores(links), 3)
    assert rows(recommend(create_link_graph(spark, links), 3)) == expected


def test_large_sets_with_hash_collisions_are_not_grouped_as_mirrors(spark, monkeypatch):
    original_digest = link_sets.set_digest
    monkeypatch.setattr(limits, "SHORT_SET", 1)
    monkeypatch.setattr(
        link_sets, "set_digest", lambda n: original_digest(n) if n > 1 else F.count("*")
    )
    graph = create_link_graph(spark, [(1, 7), (1, 8), (2, 7), (2, 9), (3, 7), (3, 8)])
    assert rows(link_sets.group_mirrors(graph).rows) == [
        (1, 1, 2, 2),
        (2, 2, 1, 2),
        (3, 1, 2, 2),
    ]
