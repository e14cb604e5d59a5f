"""Test helpers for creating small DataFrames and collecting their results."""

from collections import defaultdict
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from colink.operators.graph import LinkGraph
from colink.sources.scratch import Table, materialize
from tests import brute_force


def create_df(spark: SparkSession, data, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_link_graph(spark: SparkSession, links, id_type: str = "bigint") -> LinkGraph:
    return LinkGraph.from_table(
        create_df(spark, links, f"src_id {id_type}, dst_id {id_type}")
    )


def create_site_table(spark: SparkSession, sites) -> Table:
    return materialize(create_df(spark, [(site,) for site in sites], "src_id bigint"))


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return in_order(tuple(row) for row in df.collect())


def in_order(records) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def read_table_links(data_dir: str, name: str) -> set[tuple[int, int]]:
    return {
        link
        for link in read_table_rows(data_dir, name, "src_id", "dst_id")
        if None not in link
    }


def read_text_output(output_dir: Path) -> str:
    return b"".join(
        part.read_bytes() for part in sorted(output_dir.glob("part-*"))
    ).decode()


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_with_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Return the sorted rows of ``build_df()`` and the total shuffle bytes written by its jobs."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        result = rows(build_df())
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = map(
        scala_sc.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    )
    return result, sum(attempt.shuffleWriteBytes() for attempt in attempts)


def assert_simrank_top_k(actual: list[tuple], links, k: int) -> None:
    """Assert that the top-k lists match exact SimRank within a tolerance of 0.01.

    Scores may be at most that much too low, and omitted sites at most that far above the k-th score.
    """
    expected = brute_force.simrank(links, 0.6)
    entries_by_site = defaultdict(list)
    for site, neighbor, score, rank in actual:
        assert score > 0 and -1e-9 <= expected.pop((site, neighbor)) - score <= 0.01
        entries_by_site[site].append((-score, neighbor, rank))
    for entries in entries_by_site.values():
        assert [rank for _, _, rank in sorted(entries)] == list(
            range(1, len(entries) + 1)
        )
    kth_scores = {
        site: -max(entries)[0]
        for site, entries in entries_by_site.items()
        if len(entries) == k
    }
    assert all(
        omitted_score <= 0.01 + kth_scores.get(site, 0)
        for (site, _), omitted_score in expected.items()
    )
