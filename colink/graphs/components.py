"""Connected components and single-linkage clustering of sites by similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink import limits
from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join, skew_splittable_join
from colink.operators.link_sets import group_mirrors, select_representatives
from colink.operators.threshold import (
    as_fraction,
    candidate_pairs,
    verify_candidate_pairs,
    select_prefix_links,
)
from colink.sources.scratch import Table, materialize


def connected_components(edges: DataFrame) -> Table:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Root nodes have no row of their own. Alternating large-star and small-star steps (Kiveris et
    al., 2014) reduce every component to a star. The number of iterations is logarithmic in the
    length of the longest path, and the edge count never increases.
    """
    id_columns = edges.columns
    oriented = edges.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("root")
    )
    stars = _store_with_checksum(oriented.where(F.col("node") != F.col("root")))
    while stars.count:
        previous = stars
        stars = _store_with_checksum(_small_star(_large_star(stars.rows)))
        previous.discard()
        if stars.stats == previous.stats and _is_star_forest(stars.rows):
            break
    return stars


def find_similarity_clusters(
    graph: LinkGraph, threshold: float | Fraction
) -> DataFrame:
    """Return ``site_id``, ``cluster_id`` (smallest member id) and ``cluster_size`` for every site.

    Two sites are connected if their Jaccard index is at least the threshold. Only enough pairs to
    preserve connectivity are generated, so neither mirrors nor hubs cause quadratic work.
    """
    groups = group_mirrors(graph)
    pairs = _find_connecting_pairs(
        graph.of_sites(select_representatives(groups)), as_fraction(threshold)
    )
    roots = connected_components(pairs.select("site_a", "site_b")).named(
        "group_id", "root"
    )
    members = lookup_join(groups.rows, roots, "group_id", "left").select(
        F.col("src_id").alias("site_id"),
        F.coalesce("root", "group_id").alias("cluster_id"),
    )
    return with_group_size(members, "cluster_id", "cluster_size")


def with_group_size(
    members: DataFrame, group_column: str, size_column: str
) -> DataFrame:
    """Add the row count of each row's group without shuffling a whole group to a single task."""
    sizes = materialize(
        members.groupBy(group_column).agg(F.count("*").alias(size_column))
    )
    return lookup_join(members, sizes, group_column, load=F.col(size_column)).select(
        *members.columns, size_column
    )


def _find_connecting_pairs(graph: LinkGraph, threshold: Fraction) -> DataFrame:
    """Return a subset of the similar pairs that yields the same connected components.

    If two sites are similar through hubs alone, each is at least as similar to the lowest-degree
    site with the other's hub set. At a hub, sites therefore only need to be paired with those
    representatives.
    """
    prefix_links = materialize(
        select_prefix_links(graph, threshold), most_referrers=F.max("referrer_count")
    )
    smaller_side = prefix_links.rows
    if (prefix_links.stats["most_referrers"] or 0) > limits.HUB_REFERRERS:
        hub_links = graph.targets.above(limits.HUB_REFERRERS).attach(
            graph.edges, "left_semi"
        )
        hub_set_groups = group_mirrors(LinkGraph.stored(hub_links)).rows.select(
            "src_id", "group_id"
        )
        representatives = materialize(
            graph.sites.attach(hub_set_groups)
            .groupBy("group_id")
            .agg(F.min_by("src_id", F.struct("out_degree", "src_id")).alias("src_id"))
        )
        is_non_hub = F.col("referrer_count") <= limits.HUB_REFERRERS
        flagged = lookup_join(smaller_side, representatives, "src_id", "left")
        smaller_side = flagged.where(is_non_hub | F.col("group_id").isNotNull())
    return verify_candidate_pairs(
        candidate_pairs(prefix_links.rows, smaller_side, threshold), graph, threshold
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_splittable_join(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_splittable_join(edges, _find_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("root"))


def _store_with_checksum(edges: DataFrame) -> Table:
    return materialize(edges.distinct(), checksum=F.bit_xor(F.xxhash64("node", "root")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    counts = endpoints.groupBy("id").agg(
        F.count("*").alias("n"), F.bool_or("has_root").alias("has_root")
    )
    return counts.where("has_root AND n > 1").isEmpty()
