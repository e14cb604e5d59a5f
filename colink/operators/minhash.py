"""MinHash signatures (Broder, 1997) and similar-pair search with LSH banding."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink import limits
from colink.functions.vectors import elementwise
from colink.operators.edges import LINK_COLUMNS
from colink.operators.graph import LinkGraph
from colink.operators.joins import (
    lookup_join,
    deterministic_salt,
    salt_count,
    estimate_task_count,
    tiled_join,
)
from colink.operators.link_sets import group_mirrors, select_representatives
from colink.operators.overlap import PairSearch
from colink.operators.pairs import count_search_partners
from colink.operators.threshold import (
    as_fraction,
    candidate_pairs,
    verify_candidate_pairs,
    select_prefix_links,
    meets_threshold,
    similar_pairs,
)
from colink.sources.scratch import Table, materialize

SIGNATURE_LENGTH = 128
# Buckets above this size use prefix filtering instead of a self-join. The result is the same.
CROWDED_BUCKET = 64
# Whole-stage codegen only applies to narrow aggregates, so hashes are computed in blocks.
_HASH_BLOCK_SIZE = 32


def signatures(graph: LinkGraph) -> DataFrame:
    """Return ``site_id``, ``out_degree`` and a MinHash ``signature`` that depends only on the link set.

    The fraction of matching positions in two signatures estimates the Jaccard index of their sets.
    """
    block_ids = F.sequence(F.lit(1), F.lit(SIGNATURE_LENGTH // _HASH_BLOCK_SIZE))
    salted_key = ["site_id", "slice"]
    degree = F.col("out_degree")
    # A task holds the minimum hashes of all its sites at once, so include them in the size estimate.
    num_partitions = estimate_task_count(
        graph.spark, graph.link_count + graph.sites.count * SIGNATURE_LENGTH
    )
    partial_signatures = (
        graph.sites.above(limits.HOT_KEY_ROWS)
        .attach(graph.edges, "left")
        .withColumnRenamed("src_id", "site_id")
        .withColumn(
            "slice",
            F.when(
                degree.isNotNull(), deterministic_salt(salt_count(degree), "dst_id")
            ),
        )
        .repartition(num_partitions, *salted_key)
        .withColumn("block", F.explode(block_ids))
        .withColumn("seed", F.xxhash64("dst_id", "block"))
        .groupBy(*salted_key, "block")
        .agg(
            F.count("*").alias("out_degree"),
            elementwise("min(xxhash64(seed, {i}))", _HASH_BLOCK_SIZE).alias("minima"),
        )
        .groupBy(*salted_key, "out_degree")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(block, minima))).minima) AS signature"
            )
        )
    )
    if graph.sites.largest <= limits.HOT_KEY_ROWS:
        return partial_signatures.drop("slice")
    merged_signature = elementwise("min(signature[{i}])", SIGNATURE_LENGTH).alias(
        "signature"
    )
    is_unsalted = F.col("slice").isNull()
    hot_key_signatures = (
        partial_signatures.where(~is_unsalted)
        .groupBy("site_id")
        .agg(F.sum("out_degree"), merged_signature)
    )
    return partial_signatures.where(is_unsalted).drop("slice").union(hot_key_signatures)


def find_shared_buckets(signed: DataFrame, band_size: int) -> Table:
    """Return the LSH buckets that contain at least two sites, with one row per bucket and site.

    Columns: ``bucket`` (a hash of the band), ``site_id``, ``out_degree``, ``members``.
    """
    entries = _explode_bands(signed, band_size)
    bucket_size = F.col("members")
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .where(bucket_size > 1)
    )
    return materialize(
        lookup_join(entries, shared_buckets, "bucket", load=bucket_size),
        largest=F.max(bucket_size),
    )


def find_lsh_pairs(
    graph: LinkGraph,
    threshold: float | Fraction,
    min_degree: int = 1,
    band_size: int = 3,
) -> DataFrame:
    """Return exactly the ``similar_pairs`` that match on at least one band, which is nearly all.

    With a band size of 3, a pair with similarity 0.5 is found with probability 0.996, and identical
    sets are always found. Hubs fill some buckets with dissimilar sites. Self-joining those buckets
    would be quadratic, so the checks are reversed there: the prefix filter generates candidates and
    the bands confirm them.

    A signature is larger than most link sets, so signatures are recomputed instead of materialized.
    They are joined only to similar pairs that were not already found in a small bucket.
    """
    min_similarity = as_fraction(threshold)
    site_signatures = signatures(graph).where(F.col("out_degree") >= min_degree)
    entries = find_shared_buckets(site_signatures, band_size)
    bucket_size = F.col("members")
    small_buckets = entries.rows.where(bucket_size <= CROWDED_BUCKET).select(
        "bucket", "site_id", "out_degree"
    )
    join_sides = (
        small_buckets.toDF("bucket", f"site_{side}", f"degree_{side}") for side in "ab"
    )
    candidates = (
        tiled_join(*join_sides, "bucket")
        .where(F.col("site_a") < F.col("site_b"))
        .where(
            meets_threshold(
                F.least("degree_a", "degree_b"),
                F.greatest("degree_a", "degree_b"),
                min_similarity,
            )
        )
        .select("site_a", "site_b")
    )
    if (entries.stats["largest"] or 0) <= CROWDED_BUCKET:
        return verify_candidate_pairs(candidates.distinct(), graph, min_similarity)

    pair_cols = ["site_a", "site_b"]
    band_candidates = materialize(candidates.distinct())
    large_bucket_sites = entries.rows.where(bucket_size > CROWDED_BUCKET).selectExpr(
        "site_id AS src_id"
    )
    prefix_links = materialize(
        select_prefix_links(
            graph.of_sites(materialize(large_bucket_sites.distinct())), min_similarity
        )
    ).rows
    all_candidates = band_candidates.rows.unionByName(
        candidate_pairs(prefix_links, prefix_links, min_similarity)
    ).distinct()
    band_flags = band_candidates.select(*pair_cols, F.lit(True).alias("banded"))
    verified_pairs = materialize(
        lookup_join(
            verify_candidate_pairs(all_candidates, graph, min_similarity),
            band_flags,
            pair_cols,
            "left",
        )
    ).rows
    prefix_only_pairs = _with_agreement(
        verified_pairs.where(F.col("banded").isNull()), graph
    )
    band_matches = prefix_only_pairs.where(_agrees_on_band(band_size)).select(
        *verified_pairs.columns
    )
    return verified_pairs.where("banded").union(band_matches).drop("banded")


def banding_report(
    graph: LinkGraph, band_counts: Sequence[int], threshold: float | Fraction
) -> DataFrame:
    """Report the candidate count and recall of LSH for each number of ``bands``.

    ``candidate_pairs`` match on a band, ``true_pairs`` meet the threshold and ``found_pairs`` do
    both. ``expected_recall`` is the theoretical recall over the true pairs, or null if there are none.

    All counts are exact. Sites in very large buckets are counted in groups without enumerating pairs.
    """
    site_signatures = signatures(graph)
    ground_truth = _with_agreement(
        materialize(_ground_truth_pairs(graph, threshold)).rows, graph
    )
    ground_truth = materialize(
        ground_truth.select("similarity", "pairs", "agreement")
    ).rows

    def evaluate_banding(num_bands: int) -> DataFrame:
        band_size = SIGNATURE_LENGTH // num_bands
        partner_counts = count_search_partners(
            PairSearch(_build_bucket_graph(graph, site_signatures, band_size))
        )
        is_found = _agrees_on_band(band_size)
        match_probability = 1 - F.pow(1 - F.pow("similarity", band_size), num_bands)
        outcomes = ground_truth.select(
            "pairs", is_found.alias("found"), match_probability.alias("chance")
        )
        return partner_counts.unionByName(outcomes, allowMissingColumns=True).agg(
            F.lit(num_bands).alias("bands"),
            F.lit(band_size).alias("band_size"),
            F.expr("coalesce(sum(partner_count) div 2, 0)").alias("candidate_pairs"),
            F.expr("coalesce(sum(pairs), 0)").alias("true_pairs"),
            F.expr("coalesce(sum(pairs) FILTER (WHERE found), 0)").alias("found_pairs"),
            F.expr("sum(chance * pairs) / sum(pairs)").alias("expected_recall"),
        )

    return reduce(DataFrame.unionByName, map(evaluate_banding, band_counts))


def _build_bucket_graph(
    graph: LinkGraph, signed: DataFrame, band_size: int
) -> LinkGraph:
    """Build a site-to-bucket graph in which two sites share a target if they match on a band.

    The members of a bucket share a target, so without hubs they fit in an array. In that case the
    bands are shuffled only once, and the many buckets with identical members are deduplicated.
    """
    if graph.targets.largest > limits.HUB_REFERRERS:
        entries = find_shared_buckets(signed, band_size).rows.select(
            "site_id", "bucket"
        )
        return LinkGraph(entries.toDF(*LINK_COLUMNS))
    members = F.col("members")
    return LinkGraph.stored(
        _explode_bands(signed, band_size)
        .repartition(
            estimate_task_count(graph.spark, graph.sites.count * SIGNATURE_LENGTH),
            "bucket",
        )
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("site_id")).alias("members"))
        .where(F.size(members) > 1)
        .groupBy(members)
        .agg(F.min("bucket").alias("dst_id"))
        .withColumn("src_id", F.explode(members))
    )


def _explode_bands(signed: DataFrame, band_size: int) -> DataFrame:
    starts = _band_starts(band_size)
    bucket = F.xxhash64("start", F.slice("signature", F.col("start"), band_size)).alias(
        "bucket"
    )
    return signed.withColumn("start", F.explode(starts)).select(
        bucket, "site_id", "out_degree"
    )


def _band_starts(band_size: int) -> Column:
    return F.sequence(
        F.lit(1), F.lit(SIGNATURE_LENGTH - band_size + 1), F.lit(band_size)
    )


def _with_agreement(pairs: DataFrame, graph: LinkGraph) -> DataFrame:
    """Add ``agreement``, the element-wise equality of the two signatures, to materialized pairs."""
    paired_sites = pairs.select(
        F.explode(F.array("site_a", "site_b")).alias("src_id")
    ).distinct()
    site_signatures = materialize(signatures(graph.of_sites(materialize(paired_sites))))
    for side in ("site_a", "site_b"):
        signature_lookup = site_signatures.select("site_id", "signature").named(
            side, f"{side}_signature"
        )
        pairs = lookup_join(pairs, signature_lookup, side)
    agreement = F.zip_with("site_a_signature", "site_b_signature", lambda a, b: a == b)
    return pairs.withColumn("agreement", F.explode(F.array(agreement)))


def _agrees_on_band(band_size: int) -> Column:
    starts = _band_starts(band_size)
    return F.exists(
        starts, lambda start: F.array_min(F.slice("agreement", start, band_size))
    )


def _ground_truth_pairs(graph: LinkGraph, threshold: float | Fraction) -> DataFrame:
    """Return the similar pairs collapsed by mirror group; ``pairs`` counts the site pairs per row."""
    representatives = select_representatives(group_mirrors(graph))
    cross_group_pairs = similar_pairs(graph.of_sites(representatives), threshold)
    for side in "ab":
        group_sizes = representatives.select("src_id", "group_size").named(
            f"site_{side}", f"size_{side}"
        )
        cross_group_pairs = lookup_join(cross_group_pairs, group_sizes, f"site_{side}")
    within_group_pairs = representatives.rows.where("group_size > 1").selectExpr(
        "src_id AS site_a",
        "src_id AS site_b",
        "1D AS similarity",
        "group_size * (group_size - 1) div 2 AS pairs",
    )
    return within_group_pairs.unionByName(
        cross_group_pairs.selectExpr(
            "site_a", "site_b", "similarity", "size_a * size_b AS pairs"
        )
    )
