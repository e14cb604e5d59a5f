"""Incremental updates to stored tables are correct, idempotent and safe to interrupt."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from colink.plans.history import RecommendationHistory
from colink.plans.link_index import LinkIndex
from colink.plans.link_merge import LinkTable
from colink.plans.refresh import (
    CappedRecommendationTable,
    PairScoreTable,
    RecommendationTable,
)
from colink.sources import keyed_table
from colink.sources.keyed_table import KeyedTable
from colink.sources.tables import read_table
from tests import brute_force
from tests.awkward import generate_skewed_links
from tests.helpers import (
    get_executed_plan,
    create_df,
    create_link_graph,
    rows,
    create_site_table,
)

CHANGES_SCHEMA = "change_id bigint, src_id bigint, dst_id bigint, change_type string, changed_at timestamp"
LINKS_BEFORE = generate_skewed_links()
LINKS_AFTER = {link for link in LINKS_BEFORE if link[0] not in (7, 400)} - {(5, 1)} | {
    (9, 900),
    (999, 0),
}
CHANGED_SITES = {site for site, _ in LINKS_BEFORE ^ LINKS_AFTER}


def at(hour: int) -> datetime:
    return datetime(2025, 5, 1, hour, tzinfo=UTC)


def test_keyed_table_applies_upserts_and_deletes_and_compacts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_UPDATES", 2)
    table, expected = KeyedTable(spark, str(tmp_path), ["key"]), {}
    for changes in (
        {1: "a", 2: "b"},
        {1: None, 3: "c"},
        {1: "d", 3: "e"},
        {2: None},
        {4: "f"},
    ):
        update = [(key, value, value is None) for key, value in changes.items()]
        table.apply(create_df(spark, update, "key int, value string, deleted boolean"))
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert rows(table.read()) == sorted(expected.items())
    version_types = [folder.name.split("-")[1] for folder in sorted(tmp_path.iterdir())]
    assert version_types == ["whole", "update", "update", "whole", "update"]


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.apply(spark.range(2, 9).where(F.assert_true(F.col("id") < 8).isNull()))
    assert rows(table.read()) == [(0,), (1,)]
    table.apply(spark.range(2, 3))
    assert rows(table.read()) == [(0,), (1,), (2,)]


def test_merge_ignores_duplicate_and_stale_changes(spark, tmp_path):
    table = LinkTable(spark, str(tmp_path / "links"))
    quarantine_path = str(tmp_path / "quarantine")
    table.load(create_df(spark, [(1, 1), (1, 2)], "src_id bigint, dst_id bigint"))
    changes = [
        (5, 1, 2, "remove", at(9)),
        (6, 1, 3, "add", at(9)),
        (7, 1, 1, "REMOVE", at(9)),
    ]
    table.merge(create_df(spark, changes * 2, CHANGES_SCHEMA), quarantine_path)
    versions = set((tmp_path / "links").iterdir())

    stale_changes = [(8, 1, 2, "add", at(8)), (4, 1, 3, "remove", at(9))]
    table.merge(
        create_df(spark, changes[2:] + stale_changes, CHANGES_SCHEMA), quarantine_path
    )
    table.merge(create_df(spark, changes, CHANGES_SCHEMA), quarantine_path)
    assert rows(table.links()) == [(1, 1, None), (1, 3, 6)]
    assert set((tmp_path / "links").iterdir()) == versions
    quarantined_df = spark.read.parquet(quarantine_path).select("change_id", "reason")
    assert rows(quarantined_df) == [(7, "unknown_change_type")]


def test_refreshed_pair_scores_match_full_recompute(spark, tmp_path):
    table = PairScoreTable(spark, str(tmp_path))
    table.rebuild(create_link_graph(spark, LINKS_BEFORE))
    graph = create_link_graph(spark, LINKS_AFTER)
    changed_sites = create_site_table(spark, CHANGED_SITES)
    assert not table.refresh(graph, changed_sites).isEmpty()
    assert table.refresh(graph, changed_sites).isEmpty()
    expected = sorted(
        (a, b, score)
        for (a, b), score in brute_force.scores(LINKS_AFTER).items()
        if a < b
    )
    assert rows(table.read().select("site_a", "site_b", "similarity")) == expected
    assert len(list(tmp_path.iterdir())) == 2


def test_refreshed_recommendations_match_full_recompute(spark, tmp_path):
    table = RecommendationTable(spark, str(tmp_path), k=3)
    table.rebuild(create_link_graph(spark, LINKS_BEFORE))
    graph = create_link_graph(spark, LINKS_AFTER)
    changed_sites = create_site_table(spark, CHANGED_SITES)
    for _ in range(2):
        table.refresh(graph, changed_sites)
        assert rows(table.read()) == brute_force.select_top_k(
            brute_force.scores(LINKS_AFTER), 3
        )
    assert len(list(tmp_path.iterdir())) == 2


def test_capped_refresh_handles_targets_crossing_hub_cap_after_failure(
    spark, tmp_path, monkeypatch
):
    def compute_expected(links):
        referrers = brute_force.referrers(links)
        capped_links = [link for link in links if len(referrers[link[1]]) <= 4]
        return brute_force.select_top_k(brute_force.scores(capped_links), 3)

    before = (
        LINKS_BEFORE
        | {(n, 7001) for n in range(600, 605)}
        | {(n, 7002) for n in range(20, 24)}
    )
    after = before - {(600, 7001)} | {(24, 7002)}
    table = CappedRecommendationTable(spark, str(tmp_path), k=3, hub_cap=4)
    table.rebuild(create_link_graph(spark, before))
    assert rows(table.read()) == compute_expected(before)

    graph = create_link_graph(spark, after)
    changed_sites = create_site_table(spark, [600, 24])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "replace", lambda *_: 1 / 0)
        table.refresh(graph, changed_sites)
    table.refresh(graph, changed_sites)
    assert rows(table.read()) == compute_expected(after)
    assert [folder.name[11:] for folder in sorted(tmp_path.glob("lists/*"))] == [
        "whole",
        "update",
    ]


def test_partitioned_table_rewrites_only_changed_partitions(
    spark, tmp_path, monkeypatch
):
    def create_changes_df(*records):
        return create_df(
            spark, records, "day int, key int, value string, deleted boolean"
        )

    monkeypatch.setattr(keyed_table, "MAX_UPDATES", 1)
    table = KeyedTable(spark, str(tmp_path), ["day", "key"], divided_by="day")
    table.apply(create_changes_df())
    assert rows(table.read()) == []
    table.replace(
        create_changes_df(*((day, 1, "old", False) for day in (1, 2, 3))).drop(
            "deleted"
        )
    )
    table.apply(create_changes_df((1, 2, "late", False)))
    table.apply(create_changes_df((3, 1, None, True)))
    table.apply(create_changes_df((1, 1, "new", False)))
    assert rows(table.read()) == [(1, 1, "new"), (1, 2, "late"), (2, 1, "old")]
    assert {partition.name for partition in tmp_path.glob("*-parts/part=*")} == {
        "part=1",
        "part=3",
    }
    expired = [folder.rpartition("/000000000")[2] for folder in table.expired_folders()]
    assert expired == ["1-whole", "2-whole/part=1", "2-whole/part=3", "3-update"]


def test_index_reads_site_neighbourhood_with_partition_pruning(spark, tmp_path):
    links_df = create_df(spark, LINKS_BEFORE, "src_id bigint, dst_id bigint")
    index = LinkIndex(spark, str(tmp_path), links_df.schema, buckets=8)
    for batch_df in (links_df.where("dst_id % 2 = 0"), links_df):
        index.add(batch_df)
    assert rows(index.whole().edges) == sorted(LINKS_BEFORE)

    site_table = create_site_table(spark, [400])
    subgraph = index.around(site_table)
    assert rows(subgraph.edges) == [(400, 400), (401, 400)]
    assert rows(subgraph.sites.table.rows) == [(400, 1), (401, 2)]
    assert "PartitionFilters: [isnotnull(bucket" in get_executed_plan(
        index._links_at("src_id", site_table)
    )
    with pytest.raises(ValueError, match="9 buckets"):
        LinkIndex(spark, str(tmp_path), links_df.schema, buckets=9)


def test_incremental_history_matches_bulk_load(spark, tmp_path, awkward_dir):
    run_files = read_table(spark, awkward_dir, "run_files")
    bulk, incremental = (
        RecommendationHistory(spark, str(tmp_path / name)) for name in "ab"
    )
    bulk.add_runs(run_files)
    for day in (1, 2, 2, 3, 1):
        incremental.add_runs(run_files.where(F.col("run_id") == f"2025010{day}-000000"))
    assert rows(incremental.read()) == rows(bulk.read()) != []
    assert len(list((tmp_path / "b").iterdir())) == 3
    with pytest.raises(ValueError, match="older than a run"):
        incremental.add_runs(run_files.withColumn("run_id", F.lit("20240101-000000")))
