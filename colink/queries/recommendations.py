"""Variants of the top-k recommendation query, and results derived from them."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from colink.operators import domains, lists
from colink.operators.edges import select_links
from colink.operators.filling import backfill_recommendations
from colink.operators.graph import LinkGraph
from colink.operators.matching import match_requests
from colink.operators.recommend import (
    recommend,
    recommend_by_rarity,
    recommend_other_owners,
    recommend_rescored,
    recommend_without_mirrors,
    build_serving_lists,
)
from colink.queries import sql_parts as sql
from colink.queries.inputs import (
    CRAWL_TOP_K,
    HUB_CAP,
    TOP_K,
    load_crawl_graph,
    site_directory,
    load_site_graph,
)
from colink.sources.scratch import scratch_path
from colink.sources.tables import read_table, write_table

_SITE_TOP_K = sql.top_k_similar(sql.SITE_LINKS)
_OWNERS = f"""(SELECT site_id, host,
    translate(domain_name, '{ascii_uppercase}', '{ascii_lowercase}') AS owner
    FROM site_directory)"""


def neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one serving row per site, with its ranked top 10 and its total candidate count."""
    return build_serving_lists(load_site_graph(spark, data_dir), TOP_K)


NEIGHBOUR_LISTS_SQL = f"""
    SELECT site_id, count(*) AS candidate_count,
        list(struct_pack(similarity, similar_site) ORDER BY similarity DESC, similar_site)[:10]
            AS candidates
    FROM {sql.scored_pairs(sql.SITE_LINKS)} GROUP BY site_id"""


def exact_topk_with_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 for the uncapped crawl, which is skewed: half the sites share one target."""
    return recommend(load_crawl_graph(spark, data_dir), TOP_K)


EXACT_TOPK_WITH_HUBS_SQL = f"SELECT * FROM {sql.top_k_similar(sql.CRAWL_LINKS)}"


def hub_rescored_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled site's top 10, excluding hubs from candidate generation but not from scoring."""
    return recommend_rescored(load_crawl_graph(spark, data_dir), TOP_K, HUB_CAP)


_RESCORED_PAIRS = f"""(SELECT * FROM {sql.scored_pairs(sql.CRAWL_LINKS)} everything
    SEMI JOIN {sql.scored_pairs(sql.capped(sql.CRAWL_LINKS, 1000))} kept USING (site_id, similar_site))"""
HUB_RESCORED_TOPK_SQL = (
    f"SELECT {sql.RECOMMENDATION_COLUMNS} FROM {sql.ranked(_RESCORED_PAIRS, 10)}"
)


def cocitation_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled target's top 10 by referrer similarity, ignoring high out-degree referrers."""
    graph = LinkGraph.from_table(
        read_table(spark, data_dir, "crawl_links"), "dst_id", "src_id"
    )
    return recommend(graph.capped(HUB_CAP), TOP_K)


_REVERSED_LINKS = f"(SELECT dst_id AS src_id, src_id AS dst_id FROM {sql.CRAWL_LINKS})"
COCITATION_TOPK_SQL = (
    f"SELECT * FROM {sql.top_k_similar(sql.capped(_REVERSED_LINKS, 1000))}"
)


def rarity_weighted_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top 10 by Adamic-Adar score, which weights rare shared targets more heavily."""
    return recommend_by_rarity(load_site_graph(spark, data_dir), TOP_K)


_RARITY_SCORES = f"""(
    SELECT a.src_id AS site_id, b.src_id AS similar_site, sum(1 / ln(referrer_count)) AS score
    FROM {sql.SITE_LINKS} a JOIN {sql.SITE_LINKS} b USING (dst_id)
        JOIN {sql.in_degrees(sql.SITE_LINKS)} USING (dst_id)
    WHERE a.src_id <> b.src_id GROUP BY ALL)"""
RARITY_WEIGHTED_TOPK_SQL = f"""
    SELECT * FROM {sql.ranked(_RARITY_SCORES, 10, "round(score, 9) DESC, similar_site")}"""


def mutual_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of sites that appear in each other's top 10."""
    return lists.find_mutual_pairs(recommend(load_site_graph(spark, data_dir), TOP_K))


MUTUAL_RECOMMENDATIONS_SQL = f"""
    WITH listed AS {_SITE_TOP_K}
    SELECT a.site_id AS site_a, b.site_id AS site_b, a.similarity, a.rank AS rank_ab,
        b.rank AS rank_ba
    FROM listed a JOIN listed b ON a.similar_site = b.site_id AND b.similar_site = a.site_id
    WHERE a.site_id < b.site_id"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each site is recommended, to find sites that dominate or never appear."""
    graph = load_site_graph(spark, data_dir)
    return lists.compute_exposure(recommend(graph, TOP_K), graph)


RECOMMENDATION_EXPOSURE_SQL = f"""
    SELECT s.site_id, count(rank) AS times_recommended, count(*) FILTER (rank = 1) AS times_first,
        avg(similarity) AS mean_similarity
    FROM {sql.out_degrees(sql.SITE_LINKS)} s LEFT JOIN {_SITE_TOP_K} t ON t.similar_site = s.site_id
    GROUP BY s.site_id"""


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation with the three shared targets that have the lowest in-degree."""
    graph = load_site_graph(spark, data_dir)
    return lists.explain_recommendations(recommend(graph, TOP_K), graph, reason_count=3)


RECOMMENDATION_REASONS_SQL = f"""
    WITH links AS {sql.SITE_LINKS}
    SELECT site_id, similar_site, rank, count(*) AS shared_count,
        list(a.dst_id ORDER BY referrer_count, a.dst_id)[:3] AS reasons
    FROM {_SITE_TOP_K} JOIN links a ON a.src_id = site_id
        JOIN links b ON b.src_id = similar_site AND b.dst_id = a.dst_id
        JOIN {sql.in_degrees("links")} d ON d.dst_id = a.dst_id
    GROUP BY site_id, similar_site, rank"""


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest 10 new links for each site, based on the targets of its 10 most similar sites."""
    graph = load_site_graph(spark, data_dir)
    return lists.suggest_links(graph, TOP_K, neighbours=TOP_K, min_similarity=0.05)


LINK_SUGGESTIONS_SQL = f"""
    WITH votes AS {sql.votes(sql.SITE_LINKS)}
    SELECT * FROM {sql.ranked("votes", 10, "votes DESC, best_similarity DESC, dst_id")}"""


def lookup_similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 known sites most similar to the link set in each lookup request."""
    links = select_links(read_table(spark, data_dir, "site_links"))
    return match_requests(read_table(spark, data_dir, "lookup_requests"), links, TOP_K)


LOOKUP_SIMILAR_SITES_SQL = f"""
    SELECT * EXCLUDE (size) FROM {sql.ranked(sql.REQUEST_SCORES, 10, per="request_id")}"""


def similar_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the links up from sites to domains and return each domain's 10 most similar domains."""
    links = select_links(read_table(spark, data_dir, "site_links"))
    graph = LinkGraph.stored(
        domains.get_cross_domain_links(links, site_directory(spark, data_dir))
    )
    column_mapping = {"site_id": "domain_name", "similar_site": "similar_domain"}
    return recommend(graph, TOP_K).withColumnsRenamed(column_mapping)


_DOMAIN_LINKS = f"""(SELECT DISTINCT a.owner AS src_id, b.owner AS dst_id
    FROM site_links l JOIN {_OWNERS} a ON a.site_id = l.src_id
        JOIN {_OWNERS} b ON b.site_id = l.dst_id
    WHERE a.owner <> b.owner)"""
SIMILAR_DOMAINS_SQL = f"""
    SELECT site_id AS domain_name, similar_site AS similar_domain, similarity, rank
    FROM {sql.top_k_similar(_DOMAIN_LINKS)}"""


def cross_domain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's 10 most similar sites outside its own domain, with host names for display."""
    directory = site_directory(spark, data_dir)
    graph = load_site_graph(spark, data_dir)
    site_domains = domains.get_site_domains(directory)
    return domains.with_hosts(
        recommend_other_owners(graph, site_domains, TOP_K), directory
    )


_CROSS_OWNER_PAIRS = f"""(SELECT p.site_id, similar_site, b.host AS similar_host, similarity
    FROM {sql.scored_pairs(sql.SITE_LINKS)} p LEFT JOIN {_OWNERS} a ON a.site_id = p.site_id
        LEFT JOIN {_OWNERS} b ON b.site_id = similar_site
    WHERE (a.owner = b.owner) IS NOT TRUE)"""
CROSS_DOMAIN_RECOMMENDATIONS_SQL = f"SELECT * FROM {sql.ranked(_CROSS_OWNER_PAIRS, 10)}"


def mirror_free_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top 10, deduplicating each group of exact mirrors to a single entry."""
    return recommend_without_mirrors(load_site_graph(spark, data_dir), TOP_K)


MIRROR_FREE_RECOMMENDATIONS_SQL = f"""
    WITH mirrors AS {sql.mirrors(sql.SITE_LINKS)}
    SELECT member.site_id, similar_site, similarity, rank, other.group_size
    FROM {sql.top_k_similar(sql.links("site_links", "src_id IN (SELECT group_id FROM mirrors)"))} t
        JOIN mirrors member ON member.group_id = t.site_id
        JOIN mirrors other ON other.site_id = similar_site"""


def filled_recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a serving table with 20 entries per known site, backfilled with popular sites."""
    graph = load_crawl_graph(spark, data_dir)
    recommendations = recommend(graph.capped(HUB_CAP), CRAWL_TOP_K)
    backfilled = backfill_recommendations(
        recommendations, graph, site_directory(spark, data_dir), CRAWL_TOP_K
    )
    return write_table(backfilled, scratch_path(spark, "serving"))


_FALLBACK_CANDIDATES = f"""(
    WITH sources AS (
        SELECT site_id AS similar_site, topic, coalesce(referrer_count, 0) AS popularity
        FROM {sql.out_degrees(sql.CRAWL_LINKS)} s LEFT JOIN site_directory USING (site_id)
            LEFT JOIN {sql.in_degrees(sql.CRAWL_LINKS)} ON dst_id = site_id),
    sites AS (
        SELECT site_id, topic FROM site_directory UNION SELECT similar_site, topic FROM sources)
    SELECT site_id, similar_site, similarity, coalesce(similarity, popularity) AS merit,
        CASE WHEN similarity > 0 THEN 1 WHEN sites.topic = sources.topic THEN 2 ELSE 3 END AS tier
    FROM sites JOIN sources ON site_id <> similar_site
        LEFT JOIN {sql.scored_pairs(sql.capped(sql.CRAWL_LINKS, 1000))} s
            USING (site_id, similar_site))"""
FILLED_RECOMMENDATION_LISTS_SQL = f"""
    SELECT {sql.RECOMMENDATION_COLUMNS}, ['similar', 'topic', 'popular'][tier] AS origin
    FROM {sql.ranked(_FALLBACK_CANDIDATES, 20, "tier, merit DESC, similar_site")}"""
