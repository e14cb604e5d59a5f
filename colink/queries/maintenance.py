"""Queries that keep stored links, scores and recommendations up to date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colink.operators.edges import links_from_table
from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join
from colink.plans.backfill import backfill
from colink.plans.link_merge import LinkTable, get_changed_sites
from colink.plans.mirror_merge import merge_mirrors
from colink.plans.refresh import (
    CappedRecommendationTable,
    PairScoreTable,
    RecommendationTable,
)
from colink.queries import sql_parts as sql
from colink.queries.inputs import CRAWL_TOP_K, HUB_CAP, TOP_K
from colink.sources.scratch import Table, scratch_path
from colink.sources.tables import read_table

SNAPSHOT_DATES = (
    date(2025, 3, 17),
    date(2025, 3, 31),
    date(2025, 4, 14),
    date(2025, 4, 28),
)


def _create_link_table(spark: SparkSession, data_dir: str) -> LinkTable:
    link_table = LinkTable(spark, scratch_path(spark, "links"))
    link_table.load(links_from_table(read_table(spark, data_dir, "site_links")))
    return link_table


def _merge_change_feed(
    spark: SparkSession, data_dir: str, link_table: LinkTable
) -> DataFrame:
    changes = read_table(spark, data_dir, "link_changes")
    link_table.merge(changes, scratch_path(spark, "quarantine"))
    return changes


def _apply_change_feed(
    spark: SparkSession, data_dir: str, link_table: LinkTable
) -> tuple[LinkGraph, Table]:
    changes = _merge_change_feed(spark, data_dir, link_table)
    return LinkGraph.stored(link_table.links()), get_changed_sites(changes)


def _with_previous_ranks(
    current: DataFrame, previous: DataFrame, updated_sites: Table | None
) -> DataFrame:
    """Add ``previous_rank``. If few sites were updated, join only those, as other ranks are unchanged."""
    if updated_sites and updated_sites.is_small:
        unchanged = lookup_join(current, updated_sites, "site_id", "left_anti")
        new, old = (
            lookup_join(df, updated_sites, "site_id", "left_semi")
            for df in (current, previous)
        )
        updated = _with_previous_ranks(new, old, None)
        return updated.unionByName(unchanged.withColumn("previous_rank", F.col("rank")))
    previous_ranks = previous.select(
        "site_id", "similar_site", F.col("rank").alias("previous_rank")
    )
    return current.join(previous_ranks, ["site_id", "similar_site"], "left")


def merge_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the links, merge the change feed of inserts and deletes, and return the current links."""
    link_table = _create_link_table(spark, data_dir)
    _merge_change_feed(spark, data_dir, link_table)
    return link_table.links()


MERGE_LINK_CHANGES_SQL = f"""
    SELECT src_id, dst_id, change_id AS last_change_id
    FROM {sql.SITE_LINKS} l FULL JOIN {sql.LATEST_CHANGES} c USING (src_id, dst_id)
    WHERE present IS NOT FALSE"""


def refresh_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pair scores, refresh them from the change feed, and return the pairs that changed."""
    link_table = _create_link_table(spark, data_dir)
    score_table = PairScoreTable(spark, scratch_path(spark, "pair_scores"))
    score_table.rebuild(LinkGraph(link_table.links()))
    return score_table.refresh(*_apply_change_feed(spark, data_dir, link_table))


REFRESH_PAIR_SCORES_SQL = f"""
    SELECT site_a, site_b, was.similarity AS old_similarity, now.similarity AS new_similarity
    FROM {sql.unordered_pairs(sql.SITE_LINKS)} was
        FULL JOIN {sql.unordered_pairs(f"({MERGE_LINK_CHANGES_SQL})")} now USING (site_a, site_b)
    WHERE was.similarity IS DISTINCT FROM now.similarity"""


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the top-10 lists, refresh them from the change feed, and return them with previous ranks."""
    link_table = _create_link_table(spark, data_dir)
    table = RecommendationTable(spark, scratch_path(spark, "recommendations"), TOP_K)
    table.rebuild(LinkGraph(link_table.links()))
    previous = table.read()
    updated_sites = table.refresh(*_apply_change_feed(spark, data_dir, link_table))
    return _with_previous_ranks(table.read(), previous, updated_sites)


REFRESH_RECOMMENDATIONS_SQL = f"""
    SELECT now.*, was.rank AS previous_rank
    FROM {sql.top_k_similar(f"({MERGE_LINK_CHANGES_SQL})")} now
        LEFT JOIN {sql.top_k_similar(sql.SITE_LINKS)} was USING (site_id, similar_site)"""


def capped_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hosting provider's hub-capped top-20 lists, refresh them from its change feed, and
    return them with previous ranks.
    """
    link_table = LinkTable(spark, scratch_path(spark, "links"))
    link_table.load(links_from_table(read_table(spark, data_dir, "hosted_links")))
    table = CappedRecommendationTable(
        spark, scratch_path(spark, "lists"), CRAWL_TOP_K, HUB_CAP
    )
    table.rebuild(LinkGraph(link_table.links()))
    previous = table.read()
    changes = read_table(spark, data_dir, "hosted_changes")
    link_table.merge(changes, scratch_path(spark, "quarantine"))
    updated_sites = table.refresh(
        LinkGraph.stored(link_table.links()), get_changed_sites(changes)
    )
    return _with_previous_ranks(table.read(), previous, updated_sites)


_HOSTED_LINKS = sql.links("hosted_links")
_CURRENT_HOSTED_LINKS = f"""(SELECT src_id, dst_id
    FROM {_HOSTED_LINKS} l FULL JOIN {sql.latest_changes("hosted_changes")} c USING (src_id, dst_id)
    WHERE present IS NOT FALSE)"""
CAPPED_REFRESH_RECOMMENDATIONS_SQL = f"""
    SELECT now.*, was.rank AS previous_rank
    FROM {sql.top_k_similar(sql.capped(_CURRENT_HOSTED_LINKS, 1000), 20)} now
        LEFT JOIN {sql.top_k_similar(sql.capped(_HOSTED_LINKS, 1000), 20)} was USING (site_id, similar_site)"""


def merge_mirror_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl's links with each connected component of mirrors mapped to its smallest id."""
    crawl_links = read_table(spark, data_dir, "crawl_links")
    return merge_mirrors(
        crawl_links, scratch_path(spark, "families"), scratch_path(spark, "edges")
    )


_COMPARABLE_LINKS = (
    f"(FROM {sql.CRAWL_LINKS} QUALIFY count(*) OVER (PARTITION BY src_id) >= 5)"
)
MERGE_MIRROR_SITES_SQL = f"""
    WITH RECURSIVE mirrors AS (
        SELECT * FROM {sql.scored_pairs(_COMPARABLE_LINKS)}
        WHERE 9 * shared >= 4 * (degree_a + degree_b)),
    reached(site_id, origin) AS (
        SELECT site_id, site_id FROM mirrors
        UNION SELECT similar_site, origin FROM reached JOIN mirrors USING (site_id)),
    families AS (SELECT site_id, min(origin) AS canonical_id FROM reached GROUP BY 1)
    SELECT coalesce(a.canonical_id, l.src_id) AS src_id,
        coalesce(b.canonical_id, l.dst_id) AS dst_id, count(*) AS link_count
    FROM {sql.CRAWL_LINKS} l LEFT JOIN families a ON a.site_id = l.src_id
        LEFT JOIN families b ON b.site_id = l.dst_id
    GROUP BY 1, 2"""


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top-10 lists as of four past dates into a single snapshot table."""
    observations = read_table(spark, data_dir, "site_links")
    return backfill(
        observations, SNAPSHOT_DATES, scratch_path(spark, "snapshots"), TOP_K
    )


SNAPSHOT_BACKFILL_SQL = " UNION ALL ".join(
    f"SELECT DATE '{day}' AS as_of, * FROM "
    + sql.top_k_similar(
        sql.links("site_links", f"seen_at < TIMESTAMPTZ '{day} 00:00:00+00'")
    )
    for day in SNAPSHOT_DATES
)
