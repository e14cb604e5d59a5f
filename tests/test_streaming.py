"""Streams recover from a failure between writing a micro-batch and committing it to the checkpoint."""

from datetime import UTC, date, datetime, timedelta

import pytest

from colink.plans.link_merge import LinkTable
from colink.plans.refresh import RecommendationTable
from colink.queries import streams
from colink.streaming import changes, crawl, similarity
from tests import brute_force
from tests.awkward import generate_skewed_links
from tests.helpers import create_df, create_link_graph, rows

SIGHTINGS_SCHEMA = (
    "src_id bigint, dst_id bigint, seen_at timestamp, loaded_at timestamp"
)
CHANGES_SCHEMA = "change_id bigint, src_id bigint, dst_id bigint, change_type string, changed_at timestamp"


def at(hours: float) -> datetime:
    return datetime(2025, 5, 1, tzinfo=UTC) + timedelta(hours=hours)


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def interrupted(spark, tmp_path):
    """Return a runner that feeds two batches to ``start_query(stream, checkpoint)``, replaying the first."""

    def run(
        start_query,
        schema: str,
        first_batch: list,
        second_batch: list,
        file_format: str = "parquet",
    ) -> None:
        landing_dir = str(tmp_path / "landing")
        checkpoint = tmp_path / "checkpoint"

        def process_batch(batch: list) -> None:
            create_df(spark, batch, schema).coalesce(1).write.save(
                landing_dir, file_format, "append"
            )
            stream = (
                spark.readStream.schema(schema).format(file_format).load(landing_dir)
            )
            start_query(stream, str(checkpoint)).awaitTermination()

        process_batch(first_batch)
        for commit_file in (checkpoint / "commits").iterdir():
            commit_file.unlink()
        process_batch(second_batch)

    return run


def test_each_link_is_appended_exactly_once(spark, interrupted, table):
    interrupted(
        lambda lines, checkpoint: crawl.ingest_edges(lines, table, checkpoint),
        "value string",
        [("a b",), ("junk",), ("a\tb",)],
        [(" a b ",), ("c c",)],
        file_format="text",
    )
    assert rows(spark.read.parquet(table)) == [("a", "b"), ("c", "c")]


def test_duplicate_referrers_count_once_towards_hub_cap(spark, interrupted, table):
    interrupted(
        lambda stream, checkpoint: crawl.watch_hubs(stream, table, checkpoint, 1, 2),
        "src_id bigint, dst_id bigint",
        [(1, 7), (2, 7), (1, 8), (1, 9)],
        [(2, 7), (3, 7), (2, 8), (1, 9), (None, 9)],
    )
    assert rows(crawl.watched_targets_table(spark, table).read()) == [
        (7, 3, True),
        (8, 2, False),
    ]


def test_late_rows_are_aggregated_by_event_date(spark, interrupted, table):
    interrupted(
        lambda stream, checkpoint: crawl.count_daily_referrers(
            stream, table, checkpoint
        ),
        SIGHTINGS_SCHEMA,
        [(1, 7, at(23), at(47)), (1, 7, at(240), at(240))],
        [(1, 7, at(1), at(300)), (2, 7, at(2), at(300)), (3, 7, None, at(300))],
    )
    assert rows(crawl.daily_referrers_table(spark, table).read()) == [
        (date(2025, 5, 1), 7, 3, 2, 2),
        (date(2025, 5, 11), 7, 1, 1, 0),
    ]


def test_stale_change_does_not_restore_deleted_link(spark, interrupted, table):
    quarantine_path = table + "-quarantine"
    interrupted(
        lambda stream, checkpoint: changes.track_link_states(
            stream, table, quarantine_path, checkpoint
        ),
        CHANGES_SCHEMA,
        [(1, 1, 7, "remove", at(5)), (2, 1, 8, "add", at(5)), (3, 1, 9, "add", None)],
        [(4, 1, 7, "add", at(4)), (5, 1, 8, "remove", at(5)), (3, 1, 9, "add", None)],
    )
    states_df = LinkTable(spark, table).states().drop("changed_at")
    assert rows(states_df) == [(1, 7, False, 1), (1, 8, False, 5)]
    quarantined_df = spark.read.parquet(quarantine_path).select("change_id", "reason")
    assert rows(quarantined_df) == [(3, "missing_time")]


def test_burst_detection_includes_late_additions(spark, interrupted, table):
    def create_add_events(*additions):
        return [
            (0, site, target, "add", at(hours)) for site, target, hours in additions
        ]

    interrupted(
        lambda stream, checkpoint: changes.detect_bursts(
            stream, table, table + "-adds", checkpoint
        ),
        CHANGES_SCHEMA,
        create_add_events(
            (1, 7, 50.5),
            (2, 7, 51.5),
            (3, 7, 52.6),
            (1, 8, 0.1),
            (3, 8, 1),
            (1, 9, 3.9),
        ),
        create_add_events((2, 8, 0.9), (1, 9, 3.1), (2, 9, 4.8)),
    )
    assert rows(changes.burst_pairs_table(spark, table).read()) == [(1, 2, 3)]


def test_streaming_recommendations_match_batch_run(spark, interrupted, table):
    links = sorted(generate_skewed_links())
    links_path = table + "-links"
    interrupted(
        lambda stream, checkpoint: similarity.maintain_recommendations(
            stream, table, links_path, checkpoint, k=3
        ),
        "src_id bigint, dst_id bigint",
        links[8:],
        links[:20],
    )
    expected = brute_force.select_top_k(brute_force.scores(links), 3)
    assert rows(RecommendationTable(spark, table, 3).read()) == expected


def test_last_hour_of_sample_is_applied_incrementally(spark, sample_dir):
    files = streams.stream_similar_sites(spark, sample_dir).inputFiles()
    assert {file.split("/")[-2] for file in files} == {
        "0000000001-whole",
        "0000000002-update",
    }


def test_retried_request_triggers_only_one_alert(spark, interrupted, table):
    graph = create_link_graph(
        spark, [(site, target) for site in (1, 2) for target in range(4)] + [(3, 0)]
    )
    interrupted(
        lambda stream, checkpoint: similarity.alert_on_near_duplicates(
            stream, graph, table, checkpoint
        ),
        "request_id bigint, targets array<bigint>",
        [(10, [0, 1, 2, 3, 99]), (11, [0, 1, 2])],
        [(10, [0, 1, 2, 3, 99]), (12, [3, 3, 2, None, 1, 0]), (13, [0])],
    )
    assert rows(spark.read.parquet(table)) == [(10, 1, 0.8, 2), (12, 1, 1.0, 2)]
