"""Test that all join strategies return the same rows and spread hot keys across partitions."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from colink import limits
from colink.operators.joins import (
    RepeatedLookup,
    hashable_columns,
    lookup_join,
    tiled_join,
)
from colink.sources.scratch import scratch_path, scratch_scope, materialize
from tests.helpers import get_executed_plan, rows


@pytest.fixture
def settings(spark):
    overrides = {}

    def set_aqe_conf(**options):
        for name, value in options.items():
            overrides["spark.sql.adaptive." + name.replace("_", ".")] = value
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_aqe_conf
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which 90% of the rows have key 0."""
    return spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "id"
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_broadcasts_only_when_measured_size_is_below_threshold(
    spark, facts, monkeypatch
):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 10_000)
    for length, expect_broadcast in ((10, True), (1000, False)):
        table = materialize(
            spark.range(20).selectExpr(
                "id AS key", f"array(repeat('x', {length})) AS v"
            )
        )
        assert (
            "BroadcastHashJoin" in get_executed_plan(lookup_join(facts, table, "key"))
        ) == expect_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_reduces_skew(
    facts, settings, monkeypatch, how
):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(limits, "HOT_KEY_ROWS", 100)
    settings(coalescePartitions_enabled="false")
    table = materialize(facts.groupBy("key").count().where("key < 5000"))
    joined_df = lookup_join(facts, table, "key", how, load=F.col("count"))
    assert rows(joined_df) == rows(facts.join(table.rows, "key", how))
    assert get_max_partition_fraction(joined_df) < 0.25


def test_aqe_skew_join_applies_before_group_by_on_join_key(
    facts, settings, monkeypatch
):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 0)
    settings(
        skewJoin_skewedPartitionThresholdInBytes="10k",
        advisoryPartitionSizeInBytes="10k",
    )
    joined_df = lookup_join(facts, materialize(facts.groupBy("key").count()), "key")
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").agg(F.sum("id")))


def test_repeated_lookup_shuffles_fact_table_once(facts, monkeypatch):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(limits, "HOT_KEY_ROWS", 100)
    counts = materialize(facts.groupBy("key").count())
    with RepeatedLookup(facts, counts.rows) as lookup:
        assert rows(lookup.join(counts)) == rows(facts.join(counts.rows, "key"))
        plan_sections = get_executed_plan(lookup.join(counts)).split("InMemoryRelation")
        assert len(plan_sections) > 1 and "Exchange" not in plan_sections[0]


def test_tiled_join_matches_plain_join_and_balances_partitions(spark, monkeypatch):
    monkeypatch.setattr(limits, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 3000)
    left_df = spark.range(300).selectExpr("IF(id < 200, 0, id % 7) AS key", "id AS a")
    right_df = spark.range(160).selectExpr("IF(id < 150, 0, id % 5) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, "key")
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert get_max_partition_fraction(joined_df) < 0.2


def test_tiled_join_splits_unmatched_hot_key(spark, facts, monkeypatch):
    monkeypatch.setattr(limits, "HOT_KEY_ROWS", 100)
    joined_df = tiled_join(facts, spark.range(10, 11).toDF("key"), "key")
    assert "_rows" in get_executed_plan(joined_df) and rows(joined_df) == [(10, 10)]


@pytest.mark.parametrize(
    "hashed_bytes, strategy", [(10**6, "ShuffledHash"), (0, "SortMerge")]
)
def test_shuffle_joins_match_int_and_bigint_keys(
    spark, monkeypatch, hashed_bytes, strategy
):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(limits, "HASHED_BYTES", hashed_bytes)
    joined_df = lookup_join(
        spark.range(2), materialize(spark.range(9).selectExpr("int(id) AS id")), "id"
    )
    assert strategy in get_executed_plan(joined_df) and rows(joined_df) == [(0,), (1,)]


def test_hashable_columns_excludes_floating_point_columns(spark):
    scored_df = spark.range(1).selectExpr(
        "id", "0.5D AS score", "array(1F) AS vector", "'a' AS name"
    )
    assert hashable_columns(scored_df) == ["id", "name"]


def test_scratch_scope_deletes_only_tables_materialized_within_it(spark):
    def exists_on_disk(table) -> bool:
        return Path(table.path.removeprefix("file:")).exists()

    outer_table = materialize(spark.range(3))
    with scratch_scope():
        inner_table = materialize(outer_table.rows)
        assert exists_on_disk(inner_table)
    assert exists_on_disk(outer_table) and not exists_on_disk(inner_table)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "table")
