"""Models produce well-formed output on edge-case rows and are accurate on held-out data."""

import math
import random
from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from colink.learning.pair_ranker import with_topic_agreement
from tests import brute_force
from tests.awkward import generate_edge_case_tables, write_tables
from tests.helpers import create_df, rows, read_table_links, read_table_rows

CUTOFF = datetime(2025, 4, 14, tzinfo=UTC)


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with different labels and extra links at or after the cutoff."""
    tables = generate_edge_case_tables()
    tables["site_directory"] = [
        (
            *site_fields,
            "other" if labeled_at and labeled_at >= CUTOFF else topic,
            labeled_at,
        )
        for *site_fields, topic, labeled_at in tables["site_directory"]
    ]
    tables["site_links"] += [
        (site, 5000 + site % 3, CUTOFF) for site in range(8000, 8020)
    ]
    return write_tables(tmp_path_factory.mktemp("future"), tables)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_link_sets(data_dir: str) -> dict:
    return brute_force.link_sets(read_table_links(data_dir, "site_links"))


def labels(data_dir: str, held_out: bool) -> dict:
    sites = read_link_sets(data_dir)
    directory = read_table_rows(
        data_dir, "site_directory", "site_id", "topic", "labeled_at"
    )
    return {
        site: topic
        for site, topic, labeled_at in directory
        if site in sites
        and topic is not None
        and labeled_at
        and (labeled_at >= CUTOFF) == held_out
    }


def split_links_at_cutoff(data_dir: str) -> tuple[set, set]:
    timestamps = defaultdict(list)
    for site, target, seen_at in read_table_rows(
        data_dir, "site_links", "src_id", "dst_id", "seen_at"
    ):
        timestamps[site, target] += [seen_at] if seen_at else []
    links = read_table_links(data_dir, "site_links")
    held_out_links = {
        link for link in links if timestamps[link] and min(timestamps[link]) >= CUTOFF
    }
    return links - held_out_links, held_out_links


def collect_vectors(table) -> dict:
    return {
        key: np.frombuffer(vector, "<f4").astype(float)
        for key, vector in table.rows.collect()
    }


def test_topic_agreement_includes_all_topics(spark):
    beliefs = [
        (site, str(n), 1 / num_topics)
        for site, num_topics in ((1, 10), (2, 5))
        for n in range(num_topics)
    ]
    agreement_df = with_topic_agreement(
        create_df(spark, [(1, 2), (1, 3)], "site_a int, site_b int"),
        create_df(spark, beliefs, "src_id int, topic string, belief double"),
    )
    assert rows(agreement_df.select("site_b", "agreement")) == [
        (2, pytest.approx(0.1)),
        (3, 0),
    ]
