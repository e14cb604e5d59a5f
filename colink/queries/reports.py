"""Reports for monitoring a run, tuning its parameters and evaluating its results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colink.operators import evaluation, tuning
from colink.operators.edges import in_degrees, links_from_table
from colink.operators.lists import count_neighbour_votes
from colink.operators.pairs import count_partners
from colink.operators.ranking import top_k_per_group
from colink.operators.recommend import recommend
from colink.queries import sql_parts as sql
from colink.queries.inputs import (
    CRAWL_TOP_K,
    HOLDOUT_FROM,
    HUB_CAP,
    TOP_K,
    load_crawl_graph,
    site_directory,
    load_site_graph,
)
from colink.sources.tables import read_table


def _partner_counts_sql(edges: str) -> str:
    return f"(SELECT site_id, count(*) AS partners FROM {sql.scored_pairs(edges)} GROUP BY 1)"


def _cap_metrics_sql(edges: str, hub_cap: int, k: int) -> str:
    capped_edges = sql.capped(edges, hub_cap)
    return f"""
        SELECT {hub_cap} AS hub_cap, {k} AS k,
            (SELECT count(*) FROM {sql.in_degrees(edges)} WHERE referrer_count > {hub_cap})
                AS hub_count,
            (SELECT count(*) FROM {capped_edges}) AS kept_links,
            coalesce(sum(partners) // 2, 0)::BIGINT AS pair_count, count(*) AS covered_sites,
            coalesce(sum(least(partners, {k})), 0)::BIGINT AS recommendation_count
        FROM {_partner_counts_sql(capped_edges)}"""


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input and output row counts for each stage of the capped run on the web graph."""
    return tuning.stage_counts(
        read_table(spark, data_dir, "edge_lines"), CRAWL_TOP_K, HUB_CAP
    )


RUN_STATISTICS_SQL = f"""
    WITH links AS {sql.EDGE_LINKS}
    SELECT (SELECT count(*) FROM edge_lines) AS line_count,
        (SELECT count(*) FROM edge_lines WHERE {sql.IS_LINK} IS NOT TRUE) AS bad_lines,
        (SELECT count(*) FROM edge_lines WHERE {sql.IS_LINK}) - (SELECT count(*) FROM links)
            AS repeated_lines,
        (SELECT count(*) FROM links) AS link_count,
        (SELECT count(DISTINCT src_id) FROM links) AS source_count,
        (SELECT count(DISTINCT dst_id) FROM links) AS target_count,
        hub_count, kept_links, pair_count, recommendation_count
    FROM ({_cap_metrics_sql("links", 1000, 20)})"""


def hub_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crawl's retained links and resulting co-links for every possible hub cap."""
    links = links_from_table(read_table(spark, data_dir, "crawl_links"))
    profile = tuning.cost_by_cap(in_degrees(links))
    return profile.withColumn("pair_cost", F.col("pair_cost").cast("bigint"))


HUB_COST_PROFILE_SQL = f"""
    SELECT referrer_count, count(*) AS target_count,
        sum(sum(referrer_count)) OVER so_far::BIGINT AS kept_links,
        sum(sum(referrer_count * (referrer_count - 1) // 2)) OVER so_far::BIGINT AS pair_cost
    FROM {sql.in_degrees(sql.CRAWL_LINKS)} GROUP BY 1 WINDOW so_far AS (ORDER BY referrer_count)"""


def cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl's result size and coverage for three hub caps and two values of K."""
    return tuning.sweep_caps(
        load_crawl_graph(spark, data_dir), hub_caps=(10, 100, 1000), ks=(10, 20)
    )


CAP_SWEEP_SQL = " UNION ALL ".join(
    _cap_metrics_sql(sql.CRAWL_LINKS, hub_cap, k)
    for hub_cap in (10, 100, 1000)
    for k in (10, 20)
)


def budgeted_similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled site's top 10 under the largest cap with at most 5 co-links per link."""
    return tuning.recommend_within_budget(
        load_crawl_graph(spark, data_dir), TOP_K, pairs_per_link=5
    )


BUDGETED_SIMILAR_SITES_SQL = f"""
    WITH chosen AS (
        SELECT max(referrer_count) FROM ({HUB_COST_PROFILE_SQL})
        WHERE pair_cost <= 5 * (SELECT count(*) FROM {sql.CRAWL_LINKS}))
    SELECT *, (FROM chosen) AS hub_cap
    FROM {sql.top_k_similar(sql.capped(sql.CRAWL_LINKS, "(FROM chosen)"))}"""


def cap_ranking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crawled site's top 10 under hub caps of 100 and 1000."""
    return tuning.compare_caps(load_crawl_graph(spark, data_dir), TOP_K, 100, HUB_CAP)


CAP_RANKING_AGREEMENT_SQL = f"""
    SELECT site_id, count(tight.rank)::INTEGER AS tight_count,
        count(loose.rank)::INTEGER AS loose_count,
        count(tight.rank + loose.rank)::INTEGER AS common_count,
        coalesce(bool_or(tight.rank = 1 AND loose.rank = 1), false) AS same_first
    FROM {sql.top_k_similar(sql.capped(sql.CRAWL_LINKS, 100))} tight
        FULL JOIN {sql.top_k_similar(sql.capped(sql.CRAWL_LINKS, 1000))} loose USING (site_id, similar_site)
    GROUP BY site_id"""


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each crawled site gets a full, partial or empty list in the capped run."""
    return tuning.explain_coverage(
        load_crawl_graph(spark, data_dir), CRAWL_TOP_K, HUB_CAP
    )


RECOMMENDATION_COVERAGE_SQL = f"""
    WITH kept AS {sql.capped(sql.CRAWL_LINKS, 1000)}
    SELECT site_id, whole.out_degree, coalesce(rest.out_degree, 0) AS kept_degree,
        coalesce(partners, 0) AS partner_count,
        CASE WHEN kept_degree = 0 THEN 'only_hubs' WHEN partner_count = 0 THEN 'no_partner'
            WHEN partner_count < 20 THEN 'short_list' ELSE 'full_list' END AS status
    FROM {sql.out_degrees(sql.CRAWL_LINKS)} whole LEFT JOIN {sql.out_degrees("kept")} rest
        USING (site_id) LEFT JOIN {_partner_counts_sql("kept")} USING (site_id)"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bucket histogram of all pair scores, for choosing a similarity threshold."""
    return tuning.score_distribution(load_site_graph(spark, data_dir), buckets=20)


SCORE_HISTOGRAM_SQL = f"""
    WITH pairs AS (
        SELECT site_id, (20 * shared - 1) // (degree_a + degree_b - shared) + 1 AS own
        FROM {sql.scored_pairs(sql.SITE_LINKS)})
    SELECT bucket::INTEGER AS bucket, count(*) FILTER (own = bucket) // 2 AS pair_count,
        count(own) // 2 AS pairs_from_here, count(DISTINCT site_id) AS sites_from_here
    FROM range(1, 21) buckets(bucket) LEFT JOIN pairs ON own >= bucket GROUP BY bucket"""


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at K for link suggestions on a time-based holdout set."""
    observations = read_table(spark, data_dir, "site_links")
    train_links, holdout_links = evaluation.split_by_time(observations, HOLDOUT_FROM)
    votes = count_neighbour_votes(train_links, TOP_K, min_similarity=0.05)
    suggestions = top_k_per_group(
        votes, ["site_id"], [F.desc("votes"), "dst_id"], TOP_K
    )
    return evaluation.score_suggestions(
        suggestions, train_links, holdout_links, ks=(1, 5, 10)
    )


HOLDOUT_EVALUATION_SQL = f"""
    WITH dated AS (
        SELECT src_id, dst_id, (min(seen_at) >= {sql.HOLDOUT_START}) IS TRUE AS late FROM site_links
        WHERE src_id IS NOT NULL AND dst_id IS NOT NULL GROUP BY ALL),
    known AS (SELECT src_id, dst_id FROM dated WHERE NOT late),
    outcomes AS (
        SELECT src_id, rank
        FROM dated LEFT JOIN {sql.ranked(sql.votes("known"), 10, "votes DESC, dst_id")} s
            ON s.site_id = src_id AND s.dst_id = dated.dst_id
        WHERE late AND src_id IN (SELECT src_id FROM known))
    SELECT k, count(DISTINCT src_id) AS site_count, count(src_id) AS held_out,
        count(*) FILTER (rank <= k) AS hits, hits / nullif(k * site_count, 0) AS precision_at_k,
        hits / nullif(held_out, 0) AS recall_at_k
    FROM (VALUES (1), (5), (10)) cuts(k) LEFT JOIN outcomes ON true GROUP BY k"""


def topic_precision_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per rank, how often a site and its recommendation share an editor-assigned topic."""
    recommendations = recommend(load_site_graph(spark, data_dir), TOP_K)
    return evaluation.topic_agreement(
        recommendations, site_directory(spark, data_dir), TOP_K
    )


TOPIC_PRECISION_BY_RANK_SQL = f"""
    SELECT rank::INTEGER AS rank, count(t.site_id) AS recommendation_count,
        count(a.topic = b.topic) AS judged, count(*) FILTER (a.topic = b.topic) AS same_topic,
        same_topic / nullif(judged, 0) AS topic_precision
    FROM range(1, 11) ranks(rank) LEFT JOIN {sql.top_k_similar(sql.SITE_LINKS)} t USING (rank)
        LEFT JOIN site_directory a ON a.site_id = t.site_id
        LEFT JOIN site_directory b ON b.site_id = similar_site
    GROUP BY rank"""


def exact_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled site's exact uncapped partner count, as ground truth for the estimate."""
    return count_partners(load_crawl_graph(spark, data_dir))


EXACT_PARTNER_COUNTS_SQL = f"""
    SELECT site_id, coalesce(partners, 0) AS partner_count
    FROM {sql.out_degrees(sql.CRAWL_LINKS)} s LEFT JOIN {_partner_counts_sql(sql.CRAWL_LINKS)} p
        USING (site_id)"""
