"""Score or count all pairs of sites that share a target."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.functions import scores
from colink.functions.ids import id_precedes, sort_by
from colink.operators.edges import links_from_table
from colink.operators.graph import LinkGraph
from colink.operators.hubs import HubSplit
from colink.operators.joins import lookup_join, disable_broadcast, tiled_join
from colink.operators.link_sets import count_common_targets, with_link_set
from colink.operators.overlap import TEXT_POOL, PairSearch, count_partner_occurrences
from colink.sources.scratch import Table, materialize


def compute_pair_overlaps(
    graph: LinkGraph, mixed_ids: bool = False, touching: Table | None = None
) -> DataFrame:
    """Return ``site_a``, ``site_b``, ``intersection_count``, ``degree_a`` and ``degree_b`` per pair.

    ``site_a`` is the smaller id. With ``mixed_ids``, two integer strings compare numerically and
    any other two ids as text. ``touching`` keeps only pairs that include one of its ``src_id``.
    """
    search = PairSearch(graph, sites=touching, mixed_ids=mixed_ids)
    if touching is None:
        pairs = search.pairs(search.is_ascending(), ascending=True)
    else:
        query_sites = search.roles.select(
            F.col("site").alias("partner"), "seeks"
        ).where("seeks")
        flagged_pairs = lookup_join(
            search.pairs(F.lit(True)), query_sites, "partner", "left"
        )
        pairs = flagged_pairs.where(search.is_ascending() | F.col("seeks").isNull())
    return _orient_pairs(search, pairs, mixed_ids).drop("code_a", "code_b")


def score_pairs_in_id_order(graph: LinkGraph) -> DataFrame:
    """Return ``score_pairs`` for mixed ids, sorted by ``site_a`` and ``site_b`` as in result files.

    Without hubs, range partition boundaries are derived from the id positions. Sampling for them
    would compute every pair twice.
    """
    search = PairSearch(graph, mixed_ids=True)
    if search.has_hubs:
        pairs = _orient_pairs(
            search, search.pairs(search.is_ascending()), mixed_ids=True
        )
        score = scores.jaccard(
            F.col("intersection_count"), F.col("degree_a"), F.col("degree_b")
        )
        positions = (search.codes.position(f"code_{side}").alias(side) for side in "ab")
        pairs = pairs.select("site_a", "site_b", score.alias("similarity"), *positions)
        return sort_by(pairs, ["a", "b"]).drop("a", "b")

    site_pos, partner_pos = map(search.codes.position, ["site", "partner"])
    estimated_rows = graph.targets.listed_pairs / 2
    num_ranges = search.codes.range_count(estimated_rows)
    span = graph.sites.count + 1

    # Smaller ids are the first member of more pairs, so lower ranges are narrower to avoid skew.
    def get_range_id(second_pos: Column) -> Column:
        cumulative_fraction = 1 - F.pow(1 - (site_pos + second_pos / span) / span, 2)
        return F.least(
            F.floor(cumulative_fraction * num_ranges), F.lit(num_ranges - 1)
        ).cast("int")

    # Ordering an integer id against a text id needs the decoded ids, so emit both directions.
    num_integer_ids = search.roles.rows.where(F.col("pool") != TEXT_POOL).count()
    is_mixed = (site_pos <= num_integer_ids) != (partner_pos <= num_integer_ids)
    pairs = search.pairs(search.is_ascending() | is_mixed).drop("pool")
    pairs = search.codes.decode_pairs(pairs, estimated_rows, "partner", "site_b")
    pairs = pairs.withColumn("range", get_range_id(partner_pos))
    first_range = get_range_id(F.lit(0))
    last_range = get_range_id(F.lit(span))
    return (
        search.codes.decode_in_ranges(
            pairs, num_ranges, first_range, last_range, estimated_rows
        )
        .where(~is_mixed | (F.col("site_id") < F.col("site_b")))
        .withColumns({"a": site_pos, "b": partner_pos})
        .sortWithinPartitions("a", "b")
        .select(
            F.col("site_id").alias("site_a"),
            "site_b",
            search.similarity().alias("similarity"),
        )
    )


def score_given_pairs(
    pairs: DataFrame, graph: LinkGraph, first_col: str, second_col: str
) -> DataFrame:
    """Return the distinct pairs of two id columns with ``intersection_count``, ``union_count`` and
    ``similarity``, including pairs that score 0.

    An unknown id has no targets, and two unknown ids score 0. Pairs with a null id are dropped.
    """
    distinct_pairs = links_from_table(pairs, first_col, second_col).toDF("a", "b")
    intersection = F.col("common").cast("bigint")
    union = scores.union_size(intersection, F.col("a_degree"), F.col("b_degree"))
    # The link set joined first is shuffled with every pair. If the pairs are links, the first id
    # appears once per target, so joining its set first would be quadratic in the set size.
    return count_common_targets(
        with_link_set(distinct_pairs, graph, "b"), graph, "a", "b"
    ).select(
        F.col("a").alias(first_col),
        F.col("b").alias(second_col),
        intersection.alias("intersection_count"),
        union.alias("union_count"),
        F.coalesce(F.try_divide(intersection, union), F.lit(0.0)).alias("similarity"),
    )


def compute_overlap_measures(graph: LinkGraph, mixed_ids: bool = False) -> DataFrame:
    """Return intersection and union counts and Jaccard, cosine, Dice and overlap scores per pair."""
    sizes = F.col("intersection_count"), F.col("degree_a"), F.col("degree_b")
    return compute_pair_overlaps(graph, mixed_ids).select(
        "site_a",
        "site_b",
        "intersection_count",
        scores.union_size(*sizes).alias("union_count"),
        scores.jaccard(*sizes).alias("jaccard"),
        scores.cosine(*sizes).alias("cosine"),
        scores.dice(*sizes).alias("dice"),
        scores.overlap_coefficient(*sizes).alias("overlap"),
    )


def score_pairs(graph: LinkGraph, mixed_ids: bool = False) -> DataFrame:
    """Return ``site_a``, ``site_b`` and ``similarity``, the exact Jaccard index of the link sets."""
    measures = compute_overlap_measures(graph, mixed_ids)
    return measures.select("site_a", "site_b", F.col("jaccard").alias("similarity"))


def count_search_partners(search: PairSearch) -> DataFrame:
    """Return ``site_id`` and ``partner_count`` for each site that shares a target with another.

    Hub referrers are counted per hub set rather than enumerated.
    """
    if search.has_hubs:
        split = HubSplit(search)
        partial_counts = _count_non_hub_partners(split).unionByName(
            _count_hub_partners(split)
        )
    else:
        distinct_count = F.size(F.array_distinct("partners")).alias("found")
        partial_counts = search.partner_lists(search.links).select(
            "site", distinct_count
        )
    counts = partial_counts.groupBy("site").agg(F.sum("found").alias("partner_count"))
    counts = counts.where(F.col("partner_count") > 0)
    return search.codes.decode(counts, site_id="site").select(
        "site_id", "partner_count"
    )


def count_partners(graph: LinkGraph) -> DataFrame:
    """Return ``site_id`` and the exact ``partner_count`` of every site; 0 if it shares no target."""
    sites = graph.sites.table.rows.select(F.col("src_id").alias("site_id"))
    counts = disable_broadcast(count_search_partners(PairSearch(graph)))
    return sites.join(counts, "site_id", "left").fillna(0, ["partner_count"])


def compute_score_frequencies(search: PairSearch) -> DataFrame:
    """Return the ``pair_count`` for each combination of ``intersection_count`` and ``union_count``.

    Pairs that share hubs are first counted in bulk as if they shared no other targets. Those that
    do are then subtracted from that bucket and added to the one for their true score.
    """

    def to_weighted_counts(pairs: DataFrame, shared_col: str, weight: int) -> DataFrame:
        degree_sum = search.codes.degree("site") + search.codes.degree("partner")
        return pairs.select(
            F.col(shared_col).alias("shared"),
            degree_sum.alias("degrees"),
            F.lit(weight).alias("ordered"),
        )

    if search.has_hubs:
        split = HubSplit(search)
        partner_lists = split.with_own_hubs(search.partner_lists(split.rare_links))
        unique_pairs = count_partner_occurrences(partner_lists, search.codes).where(
            F.col("site") < F.col("partner")
        )
        pairs = split.add_shared_hubs(unique_pairs)
        partial_counts = [
            _cohort_score_frequencies(search, split),
            to_weighted_counts(pairs.where(F.col("common") > 0), "common", -2),
            to_weighted_counts(pairs, "shared", 2),
        ]
    else:
        partial_counts = [
            to_weighted_counts(search.pairs(search.is_ascending()), "shared", 2)
        ]
    return (
        reduce(DataFrame.unionByName, partial_counts)
        .groupBy(
            F.col("shared").alias("intersection_count"),
            (F.col("degrees") - F.col("shared")).alias("union_count"),
        )
        .agg(F.expr("sum(ordered) div 2").alias("pair_count"))
        .where(F.col("pair_count") > 0)
    )


def _orient_pairs(search: PairSearch, pairs: DataFrame, mixed_ids: bool) -> DataFrame:
    """Decode pairs into the ``compute_pair_overlaps`` columns, plus ``code_a`` and ``code_b``."""
    pairs = search.codes.decode(pairs, first="site", second="partner")
    should_swap = ~search.is_ascending()
    if mixed_ids:
        # Integers sort first in id order, so an ascending pair with an integer partner needs no swap.
        swap_by_text = (F.col("pool") == TEXT_POOL) & (F.col("second") < F.col("first"))
        should_swap = F.when(should_swap, id_precedes("second", "first")).otherwise(
            swap_by_text
        )
    oriented = pairs.withColumn("swap", should_swap).selectExpr(
        "IF(swap, second, first) AS site_a",
        "IF(swap, first, second) AS site_b",
        "shared AS intersection_count",
        "IF(swap, partner, site) AS code_a",
        "IF(swap, site, partner) AS code_b",
    )
    return oriented.withColumns(
        {f"degree_{side}": search.codes.degree(f"code_{side}") for side in "ab"}
    )


def _count_non_hub_partners(split: HubSplit) -> DataFrame:
    def may_share_no_hub(_: Column, site_hubs: Column, partner_hubs: Column) -> Column:
        return ~F.coalesce(F.arrays_overlap(site_hubs, partner_hubs), F.lit(False))

    unresolved_partner = F.when(F.col("common").isNull(), F.col("partner")).alias(
        "partner"
    )
    counts = (
        split.rare_pairs(wanted=may_share_no_hub)
        .groupBy("site", unresolved_partner, "common")
        .count()
    )
    return (
        split.settled(counts)
        .where(F.col("common") == 0)
        .selectExpr("site", "count AS found")
    )


def _count_hub_partners(split: HubSplit) -> DataFrame:
    members = split.members.rows.selectExpr("src_id AS site", "group_id AS hub_set")
    reachable_counts = lookup_join(
        members, materialize(split.sites_reached()), "hub_set"
    )
    return reachable_counts.selectExpr("site", "sites - 1 AS found")


def _cohort_score_frequencies(search: PairSearch, split: HubSplit) -> DataFrame:
    """Count ordered pairs by shared hubs and degree sum, using (hub set, degree) cohorts."""
    cohorts = materialize(
        split.members.rows.withColumn("degree", search.codes.degree("src_id"))
        .groupBy("group_id", "degree")
        .count()
    ).rows
    cohort_overlaps = tiled_join(
        materialize(split.set_overlaps()).rows,
        cohorts.toDF("hub_set", "degree", "sites"),
        "hub_set",
    )
    cohort_pairs = tiled_join(
        materialize(cohort_overlaps).rows,
        cohorts.toDF("other_set", "other_degree", "other_sites"),
        "other_set",
    )
    is_same_cohort = (F.col("hub_set") == F.col("other_set")) & (
        F.col("degree") == F.col("other_degree")
    )
    return cohort_pairs.select(
        "shared",
        (F.col("degree") + F.col("other_degree")).alias("degrees"),
        (F.col("sites") * (F.col("other_sites") - is_same_cohort.cast("int"))).alias(
            "ordered"
        ),
    )
