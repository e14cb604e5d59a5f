"""Queries that run the streaming jobs to completion over a replay of the standard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colink.plans.link_merge import LinkTable
from colink.plans.refresh import RecommendationTable
from colink.queries import sql_parts as sql
from colink.queries.inputs import HUB_CAP, TOP_K, load_site_graph
from colink.sources.scratch import scratch_path
from colink.sources.tables import read_table
from colink.streaming import changes, crawl, similarity
from colink.streaming.runtime import replay_as_stream

MICRO_BATCHES = 2


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    arrival_col: str,
    form: str = "parquet",
) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table_name), arrival_col, MICRO_BATCHES, form
    )


def _make_scratch_paths(spark: SparkSession, *labels: str) -> list[str]:
    return [scratch_path(spark, label) for label in (*labels, "checkpoint")]


def stream_clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the web graph's files as they arrive and return the resulting edge table."""
    table_path, checkpoint = _make_scratch_paths(spark, "edges")
    lines = _replay_table(spark, data_dir, "edge_lines", "file_name", form="text")
    crawl.ingest_edges(lines, table_path, checkpoint).awaitTermination()
    return spark.read.schema("src_id STRING, dst_id STRING").parquet(table_path)


STREAM_CLEAN_EDGES_SQL = f"SELECT * FROM {sql.EDGE_LINKS}"


def stream_hub_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crawl and return the targets with over 100 referrers, flagging the hubs."""
    table_path, checkpoint = _make_scratch_paths(spark, "watched")
    observations = _replay_table(spark, data_dir, "crawl_links", "loaded_at")
    crawl.watch_hubs(
        observations, table_path, checkpoint, 100, HUB_CAP
    ).awaitTermination()
    return crawl.watched_targets_table(spark, table_path).read()


STREAM_HUB_TARGETS_SQL = f"""
    SELECT *, referrer_count > 1000 AS is_hub FROM {sql.in_degrees(sql.CRAWL_LINKS)}
    WHERE referrer_count > 100"""


def stream_daily_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crawl and count link observations, referrers and late rows per target and day."""
    table_path, checkpoint = _make_scratch_paths(spark, "daily")
    observations = _replay_table(spark, data_dir, "crawl_links", "loaded_at")
    crawl.count_daily_referrers(observations, table_path, checkpoint).awaitTermination()
    return crawl.daily_referrers_table(spark, table_path).read()


STREAM_DAILY_REFERRERS_SQL = """
    SELECT make_timestamp(epoch_us(seen_at))::DATE AS seen_date, dst_id, count(*) AS sighting_count,
        count(DISTINCT src_id) AS referrer_count,
        count(*) FILTER (epoch_us(loaded_at) - epoch_us(seen_at) > 86400000000) AS late_count
    FROM crawl_links WHERE src_id IS NOT NULL AND dst_id IS NOT NULL AND seen_at IS NOT NULL
    GROUP BY ALL"""


def stream_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's latest state from a change feed with duplicate and out-of-order rows."""
    table_path, quarantine_path, checkpoint = _make_scratch_paths(
        spark, "states", "quarantine"
    )
    change_feed = _replay_table(spark, data_dir, "link_changes", "logged_at")
    changes.track_link_states(
        change_feed, table_path, quarantine_path, checkpoint
    ).awaitTermination()
    return LinkTable(spark, table_path).states()


STREAM_LINK_CHANGES_SQL = f"SELECT * FROM {sql.LATEST_CHANGES}"


def stream_similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each site's top 10, then update it incrementally with the last hour's links."""
    table_path, links_path, landing_path, checkpoint = _make_scratch_paths(
        spark, "recommendations", "links", "landing"
    )
    site_links = read_table(spark, data_dir, "site_links")
    seen_seconds = F.unix_seconds("seen_at")
    is_recent = F.coalesce(
        seen_seconds > F.lit(site_links.agg(F.max(seen_seconds)).first()[0]) - 3600,
        F.lit(False),
    )
    for batch in (site_links.where(~is_recent), site_links.where(is_recent)):
        batch.write.mode("append").parquet(landing_path)
        stream = spark.readStream.schema(site_links.schema).parquet(landing_path)
        similarity.maintain_recommendations(
            stream, table_path, links_path, checkpoint, TOP_K
        ).awaitTermination()
    return RecommendationTable(spark, table_path, TOP_K).read()


STREAM_SIMILAR_SITES_SQL = f"SELECT * FROM {sql.top_k_similar(sql.SITE_LINKS)}"


def stream_copy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submitted sites flagged on arrival as near-duplicates of a known site."""
    table_path, checkpoint = _make_scratch_paths(spark, "alerts")
    requests = _replay_table(spark, data_dir, "lookup_requests", "requested_at")
    graph = load_site_graph(spark, data_dir)
    similarity.alert_on_near_duplicates(
        requests, graph, table_path, checkpoint
    ).awaitTermination()
    return spark.read.parquet(table_path)


STREAM_COPY_ALERTS_SQL = f"""
    SELECT request_id, first(similar_site ORDER BY similarity DESC, similar_site) AS best_site,
        max(similarity) AS similarity, count(*) AS match_count
    FROM {sql.REQUEST_SCORES} WHERE size >= 3 AND similarity >= 0.8 GROUP BY request_id"""


def stream_colink_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site pairs that linked to two or more common targets within an hour of each other."""
    table_path, additions_path, checkpoint = _make_scratch_paths(
        spark, "bursts", "additions"
    )
    change_feed = _replay_table(spark, data_dir, "link_changes", "logged_at")
    changes.detect_bursts(
        change_feed, table_path, additions_path, checkpoint
    ).awaitTermination()
    return changes.burst_pairs_table(spark, table_path).read()


STREAM_COLINK_BURSTS_SQL = """
    SELECT a.src_id AS site_a, b.src_id AS site_b, count(DISTINCT dst_id) AS target_count
    FROM link_changes a JOIN link_changes b USING (dst_id, change_type)
    WHERE change_type = 'add' AND a.src_id < b.src_id
        AND abs(epoch_us(a.changed_at) - epoch_us(b.changed_at)) <= 3600000000
    GROUP BY ALL HAVING target_count >= 2"""
