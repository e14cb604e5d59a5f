"""Tests for edge parsing, ID ordering and ranking of precomputed scores."""

import gzip
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from colink.functions.ids import id_precedes
from colink.functions.lines import format_score
from colink.operators.edges import (
    drop_hubs,
    links_from_lines,
    links_from_table,
    sample_sources,
)
from colink.operators.numbering import build_id_dictionary
from colink.operators.ranking import rank_scored_pairs, top_k_per_group
from colink.sources.paths import resolve, segment
from tests import brute_force
from tests.awkward import MALFORMED_EDGE_LINES, EDGE_CASE_STRING_IDS
from tests.helpers import create_df, rows

LINKS_SCHEMA = "src_id string, dst_id string"
PAIRS_SCHEMA = "site_a string, site_b string, similarity double"
few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def parse_edge_lines(spark, lines, **options):
    return rows(
        links_from_lines(create_df(spark, zip(lines), "value string"), **options)
    )


def test_parsing_deduplicates_and_drops_malformed_lines(spark):
    lines = [
        "1 10",
        "1 11",
        "1 11",
        "2\t10",
        "  3   12  ",
        "4\v\f4",
        *MALFORMED_EDGE_LINES,
    ]
    assert parse_edge_lines(spark, lines) == [
        ("1", "10"),
        ("1", "11"),
        ("2", "10"),
        ("3", "12"),
        ("4", "4"),
    ]


def test_comments_are_skipped_only_when_comment_prefix_is_set(spark):
    lines = [" # note", "# a longer comment", "1 #"]
    assert parse_edge_lines(spark, lines) == [("#", "note"), ("1", "#")]
    assert parse_edge_lines(spark, lines, comment_prefix="#") == [("1", "#")]


@few_examples
@given(st.lists(st.text("a1 \t\v\u00a0\u2028", max_size=6), min_size=60, max_size=80))
def test_parsing_splits_on_ascii_whitespace(spark, lines):
    fields = (tuple(re.split("[ \t\v\f]+", line.strip(" "))) for line in lines)
    links = {link for link in fields if len(link) == 2 and all(link)}
    assert parse_edge_lines(spark, lines) == sorted(links)


def test_resolve_defaults_to_file_scheme_and_preserves_uris(tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    assert resolve("a/b") == f"file://{tmp_path}/a/b"
    for uri in ("hdfs:///a", "file:/a", "s3a://bucket/a"):
        assert resolve(uri) == uri


def test_names_are_escaped_to_non_hidden_path_segments():
    names = ["web-1_a.b", "..", "a/b", "_x", "", "%"]
    assert list(map(segment, names)) == [
        "web-1_a.b",
        "%2E.",
        "a%2Fb",
        "%5Fx",
        "%",
        "%25",
    ]


def test_missing_columns_are_rejected(spark):
    with pytest.raises(ValueError, match="no column buyer"):
        links_from_table(create_df(spark, [], LINKS_SCHEMA), "buyer", "dst_id")


@pytest.mark.parametrize(
    "hub_cap, kept", [(None, 5), (0, 5), (-1, 5), (3, 5), (2, 2), (1, 0)]
)
def test_hub_cap_is_inclusive_and_can_be_disabled(spark, hub_cap, kept):
    links = [("a", "x"), ("b", "x"), ("c", "x"), ("a", "y"), ("x", "y")]
    assert drop_hubs(create_df(spark, links, LINKS_SCHEMA), hub_cap).count() == kept


def test_sampling_is_deterministic_per_site_and_keeps_all_its_links(spark):
    links_df = spark.range(30_000).selectExpr("id div 3 * 10 AS src_id", "id AS dst_id")
    sample = rows(sample_sources(links_df, 0.1))
    sites = {site for site, _ in sample}
    assert len(sample) == 3 * len(sites) and abs(len(sites) - 1000) <= 151
    subset_sample = rows(
        sample_sources(links_df.where("src_id < 50000").repartition(5), 0.1)
    )
    assert subset_sample == [link for link in sample if link[0] < 50_000]


def test_id_dictionary_orders_integer_ids_first(spark):
    dictionary = build_id_dictionary(
        create_df(
            spark,
            zip(EDGE_CASE_STRING_IDS, reversed(EDGE_CASE_STRING_IDS)),
            LINKS_SCHEMA,
        )
    )
    assert rows(dictionary.select("position", "site_id", "is_integer")) == [
        (position, site_id, brute_force.parse_integer(site_id) is not None)
        for position, site_id in enumerate(
            sorted(EDGE_CASE_STRING_IDS, key=brute_force.id_key), 1
        )
    ]


def test_ids_compare_numerically_only_when_both_are_integers(spark):
    ordered_pairs = [
        ("2", "10"),
        ("10", "1a"),
        ("1a", "2"),
        ("+7", "007"),
        ("1" + "0" * 38, "2"),
    ]
    symmetric_df = create_df(
        spark, ordered_pairs + [pair[::-1] for pair in ordered_pairs], LINKS_SCHEMA
    )
    assert rows(symmetric_df.where(id_precedes("src_id", "dst_id"))) == sorted(
        ordered_pairs
    )


def test_format_score_rounds_half_up(spark):
    formatted_df = create_df(spark, zip([1 / 2048, 2 / 3, 1.0]), "s double").select(
        format_score("s")
    )
    assert rows(formatted_df) == [
        ("0.0004882813",),
        ("0.6666666667",),
        ("1.0000000000",),
    ]


def test_scored_pairs_are_ranked_in_both_directions(spark):
    pairs = [("1", "10", 0.8), ("1", "2", 0.8), ("1", "4", 0.4), ("2", "3", 0.7)]
    assert rows(rank_scored_pairs(create_df(spark, pairs, PAIRS_SCHEMA), 2)) == [
        ("1", "10", 0.8, 2),
        ("1", "2", 0.8, 1),
        ("10", "1", 0.8, 1),
        ("2", "1", 0.8, 1),
        ("2", "3", 0.7, 2),
        ("3", "2", 0.7, 1),
        ("4", "1", 0.4, 1),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        rank_scored_pairs(create_df(spark, pairs, PAIRS_SCHEMA), 0)


@few_examples
@given(
    st.dictionaries(
        st.frozensets(st.sampled_from(EDGE_CASE_STRING_IDS), min_size=2, max_size=2),
        st.sampled_from([0.25, 0.5]),
        min_size=120,
        max_size=150,
    ),
    st.integers(2, 6),
)
def test_tie_breaking_merges_mixed_ids_lexicographically(spark, pair_scores, k):
    pairs = [(*sorted(pair), score) for pair, score in pair_scores.items()]
    directed_scores = {
        pair: score for a, b, score in pairs for pair in ((a, b), (b, a))
    }
    expected = brute_force.select_top_k(directed_scores, k, brute_force.merged_by_text)
    assert rows(rank_scored_pairs(create_df(spark, pairs, PAIRS_SCHEMA), k)) == expected


def test_top_k_per_group_handles_large_k(spark):
    numbers_df = spark.range(5000).withColumn("group", F.lit(0))
    assert rows(top_k_per_group(numbers_df, ["group"], ["id"], 1500)) == [
        (number, 0, number + 1) for number in range(1500)
    ]
