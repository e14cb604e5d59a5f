"""Queries over site pairs: pairs with a shared target, near-duplicates and imported scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colink.operators.graph import LinkGraph
from colink.operators.link_sets import group_mirrors
from colink.operators.pairs import (
    compute_overlap_measures,
    compute_pair_overlaps,
    score_given_pairs,
    score_pairs,
)
from colink.operators.ranking import symmetrize_pairs, rank_scored_pairs
from colink.operators.threshold import find_contained_sites, similar_pairs
from colink.plans.intake import import_scored_pairs
from colink.queries import sql_parts as sql
from colink.queries.inputs import HUB_CAP, TOP_K, load_crawl_graph, load_site_graph
from colink.sources.scratch import scratch_path
from colink.sources.tables import read_table


def shared_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared targets of every site pair that has at least one."""
    pairs = compute_pair_overlaps(load_site_graph(spark, data_dir))
    return pairs.select("site_a", "site_b", "intersection_count")


SHARED_TARGET_COUNTS_SQL = f"""
    SELECT site_a, site_b, shared AS intersection_count FROM {sql.unordered_pairs(sql.SITE_LINKS)}"""


def jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's exact Jaccard similarity in the host graph, whose ids mix integers and names."""
    graph = LinkGraph.from_lines(read_table(spark, data_dir, "host_lines"))
    return score_pairs(graph, mixed_ids=True)


JACCARD_PAIRS_SQL = f"""
    SELECT site_id AS site_a, similar_site AS site_b, similarity
    FROM {sql.scored_pairs(sql.HOST_LINKS)} WHERE {sql.precedes("site_id", "similar_site")}"""


def jaccard_pairs_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's Jaccard similarity in the crawl after removing hubs."""
    return score_pairs(load_crawl_graph(spark, data_dir).capped(HUB_CAP))


JACCARD_PAIRS_CAPPED_SQL = f"""
    SELECT site_a, site_b, similarity FROM {sql.unordered_pairs(sql.capped(sql.CRAWL_LINKS, 1000))}"""


def pair_overlap_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard, cosine, Dice and overlap coefficients of every pair."""
    return compute_overlap_measures(load_site_graph(spark, data_dir))


PAIR_OVERLAP_MEASURES_SQL = f"""
    SELECT site_a, site_b, shared AS intersection_count,
        degree_a + degree_b - shared AS union_count,
        similarity AS jaccard, shared / sqrt(degree_a * degree_b) AS cosine,
        2 * shared / (degree_a + degree_b) AS dice, shared / least(degree_a, degree_b) AS overlap
    FROM {sql.unordered_pairs(sql.SITE_LINKS)}"""


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mirrors and clones: all crawled site pairs with out-degree >= 5 and similarity >= 0.8."""
    return similar_pairs(load_crawl_graph(spark, data_dir), threshold=0.8, min_degree=5)


NEAR_DUPLICATE_PAIRS_SQL = f"""
    SELECT site_a, site_b, shared AS intersection_count, similarity
    FROM {sql.unordered_pairs(sql.CRAWL_LINKS)}
    WHERE least(degree_a, degree_b) >= 5 AND 5 * shared >= 4 * (degree_a + degree_b - shared)"""


def identical_link_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawled sites whose link set is identical to another site's, with their group."""
    groups = group_mirrors(load_crawl_graph(spark, data_dir)).rows
    return groups.where(F.col("group_size") > 1).withColumnRenamed("src_id", "site_id")


IDENTICAL_LINK_SETS_SQL = (
    f"SELECT * FROM {sql.mirrors(sql.CRAWL_LINKS)} WHERE group_size > 1"
)


def contained_link_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with out-degree >= 5 whose link set is at least 90% contained in another of any size."""
    return find_contained_sites(
        load_site_graph(spark, data_dir), threshold=0.9, min_degree=5
    )


CONTAINED_LINK_SETS_SQL = f"""
    SELECT site_id, similar_site AS container_id, shared / degree_a AS containment,
        degree_b AS container_degree
    FROM {sql.scored_pairs(sql.SITE_LINKS)} WHERE degree_a >= 5 AND 10 * shared >= 9 * degree_a"""


def directed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imported pairs in both directions, without validation, for lookup by either site."""
    return symmetrize_pairs(read_table(spark, data_dir, "scored_pairs"))


DIRECTED_PAIRS_SQL = """
    SELECT site_a AS site_id, site_b AS similar_site, similarity FROM scored_pairs
    UNION ALL SELECT site_b, site_a, similarity FROM scored_pairs"""


def topk_from_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top 10, ranked by the imported scores."""
    return rank_scored_pairs(read_table(spark, data_dir, "scored_pairs"), TOP_K)


_COMPLETE_PAIRS = f"""(SELECT * FROM ({DIRECTED_PAIRS_SQL})
    WHERE site_id IS NOT NULL AND similar_site IS NOT NULL AND NOT isnan(similarity))"""
TOPK_FROM_SCORED_PAIRS_SQL = f"SELECT {sql.RECOMMENDATION_COLUMNS} FROM {sql.ranked_mixed_ids(_COMPLETE_PAIRS, 10)}"


def canonical_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid imported scores by unordered pair. Invalid rows are quarantined."""
    pairs = read_table(spark, data_dir, "scored_pairs")
    return import_scored_pairs(pairs, scratch_path(spark, "quarantine"))


CANONICAL_SCORED_PAIRS_SQL = f"""
    SELECT site_id AS site_a, similar_site AS site_b, max(similarity) AS similarity,
        count(*) AS row_count
    FROM {_COMPLETE_PAIRS}
    WHERE similarity BETWEEN 0 AND 1 AND {sql.precedes("site_id", "similar_site")} GROUP BY ALL"""


def linked_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the source-target similarity of each crawled link, to separate related links from noise."""
    graph = load_crawl_graph(spark, data_dir)
    return score_given_pairs(graph.edges, graph, "src_id", "dst_id")


LINKED_PAIR_SIMILARITY_SQL = f"""
    WITH sets AS (SELECT src_id AS id, list(dst_id) AS targets FROM {sql.CRAWL_LINKS} GROUP BY 1)
    SELECT src_id, dst_id,
        coalesce(len(list_intersect(a.targets, b.targets)), 0) AS intersection_count,
        len(a.targets) + coalesce(len(b.targets), 0) - intersection_count AS union_count,
        intersection_count / union_count AS similarity
    FROM {sql.CRAWL_LINKS} JOIN sets a ON a.id = src_id LEFT JOIN sets b ON b.id = dst_id"""
