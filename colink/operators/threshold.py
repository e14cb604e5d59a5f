"""Exact all-pairs similarity joins for a given threshold, without a hub cap.

These are prefix-filter joins (Bayardo et al., 2007; Xiao et al., 2008). Each site's targets are
sorted by ascending in-degree. The overlap of two sites is bounded by the number of targets either
has remaining at their first common target, so only pairs that match early in both lists can meet a
high threshold. Hubs sort last and therefore rarely generate candidates. Thresholds are fractions
compared with integer arithmetic, so a pair exactly on the threshold is included.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colink.functions.scores import jaccard, union_size
from colink.operators.graph import LinkGraph
from colink.operators.joins import deterministic_salt, salt_count, tiled_join
from colink.operators.link_sets import count_common_targets
from colink.sources.scratch import materialize


def as_fraction(threshold: float | Fraction) -> Fraction:
    """Validate a threshold and convert it to a fraction: 0.8 is 4/5, not the nearest double."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10**6)


def meets_threshold(numerator: Column, denominator: Column, ratio: Fraction) -> Column:
    """Return whether ``numerator / denominator`` is at least ``ratio``."""
    return (
        numerator.cast("bigint") * ratio.denominator
        >= denominator.cast("bigint") * ratio.numerator
    )


def order_links_by_rarity(graph: LinkGraph, min_degree: int = 1) -> DataFrame:
    """Add both degrees and ``remaining`` to the links of sites with at least ``min_degree`` targets.

    ``remaining`` is an upper bound on the number of the site's targets from this one onward, rarest
    first. It is exact except for very large sites, whose links are ranked within salted partitions.
    """
    degree = F.col("out_degree")
    links = graph.targets.attach(
        graph.sites.attach(graph.edges).where(degree >= min_degree)
    )
    salted_window = Window.partitionBy(
        "src_id", deterministic_salt(salt_count(degree), "dst_id")
    )
    position = F.row_number().over(salted_window.orderBy("referrer_count", "dst_id"))
    return links.withColumn("remaining", degree - position + 1)


def select_prefix_links(
    graph: LinkGraph, ratio: Fraction, min_degree: int = 1
) -> DataFrame:
    """Return each site's prefix: the links with at least ``ratio`` of its targets remaining."""
    links = order_links_by_rarity(graph, min_degree)
    return links.where(meets_threshold(F.col("remaining"), F.col("out_degree"), ratio))


def similar_pairs(
    graph: LinkGraph, threshold: float | Fraction, min_degree: int = 1
) -> DataFrame:
    """Return the site pairs with a Jaccard index of at least ``threshold``.

    Both sites must have at least ``min_degree`` targets.

    Columns: ``site_a`` (the smaller id), ``site_b``, ``intersection_count``, ``similarity``.
    """
    ratio = as_fraction(threshold)
    prefix_links = materialize(select_prefix_links(graph, ratio, min_degree)).rows
    return verify_candidate_pairs(
        candidate_pairs(prefix_links, prefix_links, ratio), graph, ratio
    )


def candidate_pairs(
    larger: DataFrame, smaller: DataFrame, ratio: Fraction
) -> DataFrame:
    """Join two ``select_prefix_links`` results into distinct ``site_a``, ``site_b`` candidates.

    ``larger`` supplies the higher-degree site of each pair and ``smaller`` the other. The smaller
    site must share a greater fraction of its targets, so its prefix is shorter.
    """
    overlap_ratio = ratio / (1 + ratio)
    smaller = smaller.where(
        meets_threshold(F.col("remaining"), F.col("out_degree"), 2 * overlap_ratio)
    )
    joined = tiled_join(
        _as_join_side(larger, "a"), _as_join_side(smaller, "b"), "dst_id"
    )
    return (
        joined.where(
            F.expr("degree_b < degree_a OR degree_b = degree_a AND site_b < site_a")
        )
        .where(
            meets_threshold(
                F.least("left_a", "left_b"),
                F.expr("degree_a + degree_b"),
                overlap_ratio,
            )
        )
        .select(
            F.least("site_a", "site_b").alias("site_a"),
            F.greatest("site_a", "site_b").alias("site_b"),
        )
        .distinct()
    )


def verify_candidate_pairs(
    candidates: DataFrame, graph: LinkGraph, ratio: Fraction
) -> DataFrame:
    """Score distinct candidate pairs exactly and keep those that meet the threshold."""
    sizes = F.col("common"), F.col("site_a_degree"), F.col("site_b_degree")
    is_similar = meets_threshold(F.col("common"), union_size(*sizes), ratio)
    return count_common_targets(
        candidates, graph, "site_a", "site_b", keep=is_similar
    ).select(
        "site_a",
        "site_b",
        F.col("common").alias("intersection_count"),
        jaccard(*sizes).alias("similarity"),
    )


def find_contained_sites(
    graph: LinkGraph, threshold: float | Fraction, min_degree: int = 1
) -> DataFrame:
    """Find sites whose target set has a containment of at least ``threshold`` in another site's.

    The contained site must have at least ``min_degree`` targets.

    Columns: ``site_id``, ``container_id``, ``containment``, ``container_degree``.
    """
    ratio = as_fraction(threshold)
    remaining = F.col("remaining")
    links = materialize(
        order_links_by_rarity(graph).where(
            meets_threshold(remaining, F.lit(min_degree), ratio)
        )
    ).rows
    prefix_links = links.where(
        (F.col("out_degree") >= min_degree)
        & meets_threshold(remaining, F.col("out_degree"), ratio)
    )
    candidates = (
        tiled_join(
            _as_join_side(prefix_links, "a"), _as_join_side(links, "b"), "dst_id"
        )
        .where(F.col("site_a") != F.col("site_b"))
        .where(meets_threshold(F.col("left_b"), F.col("degree_a"), ratio))
        .select("site_a", "site_b")
        .distinct()
    )
    overlap = F.col("common")
    site_degree = F.col("site_a_degree")
    is_contained = meets_threshold(overlap, site_degree, ratio)
    return count_common_targets(
        candidates, graph, "site_a", "site_b", keep=is_contained
    ).select(
        F.col("site_a").alias("site_id"),
        F.col("site_b").alias("container_id"),
        (overlap / site_degree).alias("containment"),
        F.col("site_b_degree").alias("container_degree"),
    )


def _as_join_side(links: DataFrame, suffix: str) -> DataFrame:
    selected = links.select("dst_id", "src_id", "out_degree", "remaining")
    return selected.toDF(
        "dst_id", f"site_{suffix}", f"degree_{suffix}", f"left_{suffix}"
    )
