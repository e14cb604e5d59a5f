"""Tests for behavior specific to multi-node clusters."""

import pytest
from pyspark import SparkContext

from colink import limits
from colink.functions.ids import sort_by
from colink.operators.recommend import recommend
from colink.plans.staged import run_staged_job
from colink.sources import paths, scratch
from colink.sources.keyed_table import KeyedTable
from colink.sources.tables import append_new_rows
from colink.streaming.crawl import ingest_edges
from tests.awkward import generate_skewed_links
from tests.helpers import create_df, create_link_graph


def test_cluster_rejects_state_paths_without_uri_scheme(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(paths, "runs_on_one_machine", lambda spark: False)
    links_df = create_df(spark, [(1, 2)], "src_id int, dst_id int")
    local_path = str(tmp_path / "state")
    lines_df = spark.readStream.text(str(tmp_path))
    for job in (
        lambda: run_staged_job(links_df, local_path),
        lambda: KeyedTable(spark, local_path, ["src_id"]),
        lambda: append_new_rows(links_df, local_path, ["src_id"]),
        lambda: ingest_edges(lines_df, local_path, f"file://{local_path}"),
        lambda: ingest_edges(lines_df, f"file://{local_path}", local_path),
    ):
        with pytest.raises(ValueError, match="local to each machine"):
            job()
    assert not list(tmp_path.iterdir())
    assert append_new_rows(links_df, f"file://{local_path}", ["src_id"]).count() == 1


def test_checkpoint_dir_is_optional_only_on_a_single_node(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(
        type(session.conf), "get", lambda conf, key, default=None: default
    )
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda context: None)
    monkeypatch.setattr(
        SparkContext, "setCheckpointDir", lambda *_: pytest.fail("session changed")
    )
    assert scratch.scratch_path(session, "table").startswith("file:")
    monkeypatch.setattr(scratch, "runs_on_one_machine", lambda spark: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(session, "table")


def test_partition_count_is_capped_so_part_files_sort_by_name(spark, monkeypatch):
    assert len(f"{limits.MAX_TASKS - 1:05}") == 5
    monkeypatch.setattr(limits, "MAX_TASKS", 4)
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 1)
    graph = create_link_graph(
        spark, [(str(a), str(b)) for a, b in generate_skewed_links()], "string"
    )
    assert recommend(graph, 3, mixed_ids=True).rdd.getNumPartitions() == 4
    assert sort_by(graph.edges, ["src_id"]).rdd.getNumPartitions() == 4
