"""Metrics, explanations and link suggestions derived from recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink import limits
from colink.operators.graph import LinkGraph
from colink.operators.joins import (
    lookup_join,
    deterministic_salt,
    salt_count,
    tiled_join,
)
from colink.operators.link_sets import find_common_targets
from colink.operators.ranking import top_k_per_group
from colink.operators.recommend import recommend
from colink.sources.scratch import materialize


def compute_exposure(recommendations: DataFrame, graph: LinkGraph) -> DataFrame:
    """Return how often each site is recommended and ranked first, and its mean similarity."""
    appearances = recommendations.selectExpr(
        "similar_site AS site_id", "similarity", "rank"
    )
    all_sites = graph.sites.table.rows.select(F.col("src_id").alias("site_id"))
    return (
        appearances.unionByName(all_sites, allowMissingColumns=True)
        .groupBy("site_id")
        .agg(
            F.count("rank").alias("times_recommended"),
            F.count_if(F.col("rank") == 1).alias("times_first"),
            F.avg("similarity").alias("mean_similarity"),
        )
    )


def find_mutual_pairs(recommendations: DataFrame) -> DataFrame:
    """Return the pairs of sites that recommend each other, with the rank in each direction."""
    is_forward = F.col("site_id") < F.col("similar_site")
    return (
        recommendations.groupBy(
            F.least("site_id", "similar_site").alias("site_a"),
            F.greatest("site_id", "similar_site").alias("site_b"),
        )
        .agg(
            F.max("similarity").alias("similarity"),
            F.max(F.when(is_forward, F.col("rank"))).alias("rank_ab"),
            F.max(F.when(~is_forward, F.col("rank"))).alias("rank_ba"),
        )
        .dropna(subset=["rank_ab", "rank_ba"])
    )


def explain_recommendations(
    recommendations: DataFrame, graph: LinkGraph, reason_count: int
) -> DataFrame:
    """Add ``shared_count`` and ``reasons``, the shared targets with the fewest referrers.

    Short link sets are intersected as arrays. Pairs with a long set fall back to a link-level join.
    """
    key_cols = ["site_id", "similar_site", "rank"]
    pairs = recommendations.select(*key_cols)
    long_set_sites = graph.sites.above(limits.SHORT_SET)
    if graph.has_long_sets:
        pairs = materialize(pairs).rows
    targets_by_rarity = F.sort_array(
        F.collect_list(F.struct("referrer_count", "dst_id"))
    )["dst_id"]
    short_set_links = graph.targets.attach(
        long_set_sites.attach(graph.edges, "left_anti")
    )
    link_sets = materialize(
        short_set_links.groupBy("src_id").agg(targets_by_rarity.alias("targets"))
    )
    pairs_with_sets = pairs
    for site in ("similar_site", "site_id"):
        pairs_with_sets = lookup_join(
            pairs_with_sets, link_sets.named(site, f"{site}_targets"), site
        )
    shared_targets = F.filter(
        "site_id_targets",
        lambda target: F.array_contains("similar_site_targets", target),
    )
    explanations = pairs_with_sets.select(
        *key_cols,
        F.size(shared_targets).cast("bigint").alias("shared_count"),
        F.slice(shared_targets, 1, reason_count).alias("reasons"),
    ).where(F.col("shared_count") > 0)
    if not graph.has_long_sets:
        return explanations
    for site in ("site_id", "similar_site"):
        pairs = lookup_join(
            pairs, long_set_sites.table.named(site, f"{site}_degree"), site, "left"
        )
    pairs = pairs.where(F.coalesce("site_id_degree", "similar_site_degree").isNotNull())
    return explanations.unionByName(
        _explain_by_link_join(pairs.select(*key_cols), graph, reason_count)
    )


def _explain_by_link_join(
    pairs: DataFrame, graph: LinkGraph, reason_count: int
) -> DataFrame:
    key_cols = pairs.columns
    for site in ("site_id", "similar_site"):
        pairs = lookup_join(
            pairs, graph.sites.table.named(site, f"{site}_degree"), site
        )
    shared_targets = find_common_targets(
        materialize(pairs).rows, graph, "site_id", "similar_site"
    )

    def take_rarest(reasons: Column) -> Column:
        return F.slice(F.sort_array(reasons), 1, reason_count)

    # Two high-degree sites can share any number of targets, so take the rarest per salt, then merge.
    num_salts = salt_count(F.least("site_id_degree", "similar_site_degree"))
    return (
        graph.targets.attach(shared_targets)
        .groupBy(*key_cols, deterministic_salt(num_salts, "dst_id"))
        .agg(
            F.count("*").alias("shared_count"),
            take_rarest(F.collect_list(F.struct("referrer_count", "dst_id"))).alias(
                "reasons"
            ),
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("shared_count").alias("shared_count"),
            take_rarest(F.flatten(F.collect_list("reasons")))
            .getField("dst_id")
            .alias("reasons"),
        )
    )


def count_neighbour_votes(
    graph: LinkGraph, neighbours: int, min_similarity: float
) -> DataFrame:
    """Count how many of a site's nearest ``neighbours`` link to each target the site does not link to.

    Columns: ``site_id``, ``dst_id``, ``votes``, ``best_similarity``. A neighbour has at most
    1 / ``min_similarity`` times as many targets as the site, which bounds the join size.
    """
    nearest_sites = materialize(
        recommend(graph, neighbours, min_similarity=min_similarity).drop("rank")
    ).rows
    neighbour_links = tiled_join(
        nearest_sites, graph.edges.toDF("similar_site", "dst_id"), "similar_site"
    )
    return (
        neighbour_links.where(F.col("dst_id") != F.col("site_id"))
        .groupBy("site_id", "dst_id")
        .agg(
            F.count("*").cast("int").alias("votes"),
            F.max("similarity").alias("best_similarity"),
        )
        .join(graph.edges.toDF("site_id", "dst_id"), ["site_id", "dst_id"], "left_anti")
    )


def suggest_links(
    graph: LinkGraph, k: int, neighbours: int, min_similarity: float
) -> DataFrame:
    """Return each site's top ``k`` new links by ``count_neighbour_votes``, with their ``rank``."""
    votes = count_neighbour_votes(graph, neighbours, min_similarity)
    order_by = [F.desc("votes"), F.desc("best_similarity"), "dst_id"]
    return top_k_per_group(votes, ["site_id"], order_by, k)
