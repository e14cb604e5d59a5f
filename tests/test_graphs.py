"""Test the iterative graph algorithms against brute-force reference implementations."""

import random

import pytest
from colink.graphs import core
from colink.graphs.components import connected_components
from tests import brute_force
from tests.helpers import create_df, create_link_graph, rows, read_table_links


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def links(data_dir):
    return read_table_links(data_dir, "site_links")


def test_dense_core_prunes_long_chain(spark, monkeypatch):
    monkeypatch.setattr(core, "CHAIN_CHECK_INTERVAL", 2)
    chain = [(site, site + offset) for site in range(600) for offset in range(3)]
    ring = [
        (1000 + site, 1000 + (site + offset) % 9)
        for site in range(9)
        for offset in range(3)
    ]
    graph = create_link_graph(spark, [*chain, *ring, (1000, 601)])
    assert rows(core.find_dense_core(graph, 3, 3)) == sorted(ring)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[200:]),
    ]
    expected = [
        pair
        for pair in brute_force.find_connected_components(edges).items()
        if pair[0] != pair[1]
    ]
    actual = connected_components(create_df(spark, edges * 2, "a int, b int"))
    assert rows(actual.rows) == sorted(expected)
