"""Test that embeddings match a NumPy reference under any partitioning. All graphs are synthetic."""

import random

import numpy as np
import pytest
from colink.functions.draws import random_vector
from colink.operators.graph import LinkGraph
from colink.sources.scratch import materialize_bucketed
from tests.helpers import get_executed_plan, rows


def assert_embeddings_match(
    actual: list[tuple], graph: LinkGraph, dimensions: int
) -> None:
    def normalize(matrix: np.ndarray) -> np.ndarray:
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    random_vectors_df = graph.targets.table.rows.select(
        "dst_id", random_vector("dst_id", dimensions, 0)
    )
    initial_vectors = dict(rows(random_vectors_df))
    links = rows(graph.edges)
    site_index = {
        site: row for row, site in enumerate(sorted({site for site, _ in links}))
    }
    target_index = {target: column for column, target in enumerate(initial_vectors)}
    adjacency = np.zeros((len(site_index), len(target_index)))
    for site, target in links:
        adjacency[site_index[site], target_index[target]] = 1

    site_vectors = normalize(adjacency @ np.array(list(initial_vectors.values())))
    for _ in range(2):
        target_vectors = normalize(adjacency.T @ site_vectors)
        eigenvalues, eigenvectors = np.linalg.eigh(
            target_vectors.T @ target_vectors / len(target_vectors)
        )
        site_vectors = normalize(
            adjacency
            @ normalize(
                target_vectors
                @ eigenvectors
                / np.sqrt(eigenvalues + 1e-5)
                @ eigenvectors.T
            )
        )
    assert [site for site, _ in actual] == list(site_index)
    assert (
        np.abs(np.array([vector for _, vector in actual]) - site_vectors).max() < 1e-11
    )


def test_bucketed_table_avoids_shuffle_and_leaves_catalog_unchanged(spark):
    tables_before = spark.catalog.listTables()
    table = materialize_bucketed(
        spark.range(100).selectExpr("id % 10 AS key"), "key", 3
    )
    counts_df = table.rows.groupBy("key").count()
    assert table.count == 100 and rows(counts_df) == [(key, 10) for key in range(10)]
    assert "Exchange" not in get_executed_plan(counts_df)
    assert spark.catalog.listTables() == tables_before
