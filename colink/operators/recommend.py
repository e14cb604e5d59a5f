"""Find each site's most similar sites. Results match all-pairs scoring, with or without hubs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.functions.scores import quantize_score, rarity
from colink.operators.edges import is_hub_cap_disabled
from colink.operators.graph import LinkGraph
from colink.operators.hubs import HubSplit, shortlist_by_smallest_code
from colink.operators.joins import lookup_join, disable_broadcast
from colink.operators.link_sets import group_mirrors, select_representatives
from colink.operators.overlap import INTEGER_POOL, PairSearch, count_partner_occurrences
from colink.operators.pairs import count_search_partners
from colink.operators.ranking import (
    RECOMMENDATION_COLUMNS,
    validate_k,
    merge_tied_ids,
    nest_recommendations,
    top_k_per_group,
)
from colink.sources.scratch import Table, materialize

_PAIR_KEYS = ["site", "pool", "partner"]
# Partners up to the cutoff (`bar`) fill the top k and outrank any later one sharing only one target.
_WITHIN_CUTOFF = "bar IS NULL OR partner <= bar"


def recommend(
    graph: LinkGraph,
    k: int,
    *,
    sites: Table | None = None,
    candidates: Table | None = None,
    mixed_ids: bool = False,
    min_similarity: float = 0.0,
) -> DataFrame:
    """Return, for each site, the ``k`` others with the highest positive Jaccard index of link sets.

    Columns: ``site_id``, ``similar_site``, ``similarity``, ``rank``. Ties go to the smaller id, and
    lists are truncated at ``k`` even within a tie.

    :param sites: compute recommendations only for these sites (distinct ``src_id``).
    :param candidates: recommend only these sites (distinct ``src_id``).
    :param mixed_ids: the ids are strings, and integer strings compare numerically. The output is
        then sorted by site in id order and by rank, as in result files.
    :param min_similarity: drop neighbours with a lower similarity. Sites whose fraction of hub
        links is below this threshold are also pruned from the hub search.
    """
    validate_k(k)
    search = PairSearch(graph, sites, candidates, mixed_ids)
    top_pairs = top_k_partners(search, k, min_similarity)
    if mixed_ids:
        return _merge_pools_and_sort(search, top_pairs, k)
    estimated_rows = min((sites or graph.sites).count * k, graph.targets.listed_pairs)
    decoded = _decode_pair_ids(
        search,
        top_pairs.drop("pool", "shared"),
        estimated_rows,
        "partner",
        "similar_site",
    )
    return _decode_pair_ids(
        search, decoded.drop("partner"), estimated_rows, "site", "site_id"
    ).select(*RECOMMENDATION_COLUMNS)


def top_k_partners(
    search: PairSearch, k: int, min_similarity: float = 0.0
) -> DataFrame:
    """Return the top ``k`` partner codes per site and pool, with ``shared``, ``similarity``, ``rank``."""
    if search.has_hubs:
        split = HubSplit(search)
        rare_link_pairs = _top_k_by_rare_links(search, split, k, min_similarity)
        pairs = _merge_shortlists(
            rare_link_pairs,
            split.hub_partners(shortlist_by_smallest_code(k), k, min_similarity),
        )
    else:
        partner_lists = search.partner_lists(
            search.links, k, only_huge=search.is_packed
        )
        pairs = count_partner_occurrences(
            partner_lists, search.codes, F.expr(_WITHIN_CUTOFF)
        )
    if min_similarity:
        pairs = pairs.where(search.similarity() >= min_similarity)
    ranked = _rank(search, pairs, k)
    if search.has_hubs or not search.is_packed:
        return ranked
    top_pairs = _select_ranked_pairs(
        search, search.packed_pairs(search.links, k), min_similarity
    )
    return top_pairs.unionByName(ranked) if search.has_huge_sites else top_pairs


def build_serving_lists(graph: LinkGraph, k: int) -> DataFrame:
    """Return one row per ``site_id`` with its total ``candidate_count`` and top ``candidates``."""
    validate_k(k)
    search = PairSearch(graph)
    nested = nest_recommendations(
        _decode_recommendations(search, top_k_partners(search, k))
    )
    counts = count_search_partners(search).toDF("site_id", "candidate_count")
    return counts.join(disable_broadcast(nested), "site_id")


def recommend_rescored(graph: LinkGraph, k: int, hub_cap: int) -> DataFrame:
    """Like ``recommend``, but candidates must share a target with at most ``hub_cap`` referrers.

    Unlike on a capped graph, hubs still count towards the similarity, so scores are exact.
    """
    validate_k(k)
    if is_hub_cap_disabled(hub_cap) or graph.targets.largest <= hub_cap:
        return recommend(graph, k)
    search = PairSearch(graph, hub_limit=hub_cap)
    return _decode_recommendations(
        search, _top_k_by_rare_links(search, HubSplit(search), k)
    )


def recommend_by_rarity(graph: LinkGraph, k: int) -> DataFrame:
    """Rank by Adamic-Adar: each shared target adds 1 / ln(referrer count) to the ``score``."""
    validate_k(k)
    search = PairSearch(graph)
    order_by = [
        quantize_score(F.col("shared")).desc(),
        search.codes.position("partner"),
    ]

    def score_adamic_adar(links: DataFrame) -> DataFrame:
        weighted_links = graph.targets.attach(links).withColumn(
            "weight", rarity(F.col("referrer_count"))
        )
        return (
            search.colinks(weighted_links)
            .groupBy(*_PAIR_KEYS)
            .agg(F.sum("weight").alias("shared"))
        )

    def shortlist(df: DataFrame, group_col: str) -> DataFrame:
        return top_k_per_group(df, [group_col], order_by, k + 1).drop("rank")

    if search.has_hubs:
        split = HubSplit(search, weight=rarity)
        rare_link_pairs = shortlist(
            split.add_shared_hubs(score_adamic_adar(split.rare_links)), "site"
        )
        pairs = _merge_shortlists(rare_link_pairs, split.hub_partners(shortlist))
    else:
        pairs = score_adamic_adar(search.links)
    top_pairs = top_k_per_group(pairs, ["site"], order_by, k).withColumnRenamed(
        "shared", "similarity"
    )
    return _decode_recommendations(search, top_pairs).withColumnRenamed(
        "similarity", "score"
    )


def recommend_other_owners(graph: LinkGraph, owners: DataFrame, k: int) -> DataFrame:
    """Like ``recommend``, but exclude sites with the same owner before selecting the top ``k``.

    ``owners`` has one row per ``src_id`` with its ``owner``. A missing or null owner never matches.
    """
    validate_k(k)
    search = PairSearch(graph)
    known_owners = owners.where(F.col("owner").isNotNull())
    owners_by_code = materialize(
        lookup_join(known_owners, search.codes.table, "src_id").select("code", "owner")
    )

    def with_owner(df: DataFrame, site_col: str) -> DataFrame:
        return lookup_join(
            df, owners_by_code.named(site_col, f"{site_col}_owner"), site_col, "left"
        )

    def exclude_same_owner(pairs: DataFrame) -> DataFrame:
        is_same_owner = F.col("site_owner") == F.col("partner_owner")
        return with_owner(pairs, "partner").where(
            ~F.coalesce(is_same_owner, F.lit(False))
        )

    def null_if_same_owner(
        partner: Column, site_owner: Column, partner_owner: Column
    ) -> Column:
        return F.when(~F.coalesce(site_owner == partner_owner, F.lit(False)), partner)

    def count_cross_owner_overlaps(links: DataFrame) -> DataFrame:
        links_with_owner = with_owner(links, "site").withColumnRenamed(
            "site_owner", "trait"
        )
        single_target_filter = None if search.has_hubs else F.expr(_WITHIN_CUTOFF)
        return count_partner_occurrences(
            search.partner_lists(links_with_owner, k, null_if_same_owner),
            search.codes,
            single_target_filter,
        )

    def shortlist(df: DataFrame, group_col: str) -> DataFrame:
        # With at most k + 1 candidates per owner, keeping 2k + 1 leaves k after excluding any owner.
        keys = [group_col, "pool", "shared"]
        capped_per_owner = top_k_per_group(
            with_owner(df, "partner"), [*keys, "partner_owner"], ["partner"], k + 1
        )
        return top_k_per_group(capped_per_owner, keys, ["partner"], 2 * k + 1).select(
            *df.columns
        )

    if not search.has_hubs:
        return _decode_recommendations(
            search, _rank(search, count_cross_owner_overlaps(search.links), k)
        )
    split = HubSplit(search)
    rare_link_pairs = _rank(
        search, split.add_shared_hubs(count_cross_owner_overlaps(split.rare_links)), k
    )
    hub_pairs = exclude_same_owner(with_owner(split.hub_partners(shortlist), "site"))
    return _decode_recommendations(
        search, _rank(search, _merge_shortlists(rare_link_pairs, hub_pairs), k)
    )


def recommend_without_mirrors(graph: LinkGraph, k: int) -> DataFrame:
    """Like ``recommend``, but deduplicate exact mirrors and exclude each site's own mirror group.

    A group is represented by its smallest id, and ``group_size`` is its number of sites.
    """
    validate_k(k)
    groups = group_mirrors(graph)
    representatives = select_representatives(groups)
    group_sizes = representatives.select(
        F.col("src_id").alias("similar_site"), "group_size"
    )
    recommendations = lookup_join(
        recommend(graph.of_sites(representatives), k), group_sizes, "similar_site"
    )
    members = groups.rows.select(F.col("src_id").alias("site_id"), "group_id")
    group_recommendations = materialize(
        recommendations.withColumnRenamed("site_id", "group_id")
    )
    return lookup_join(members, group_recommendations, "group_id").select(
        *RECOMMENDATION_COLUMNS, "group_size"
    )


def _top_k_by_rare_links(
    search: PairSearch, split: HubSplit, k: int, min_similarity: float = 0.0
) -> DataFrame:
    """Return the top ``k`` partners that share a rare target, including shared hubs in the score."""

    def can_reach_min_similarity(partner: Column, *_: Column) -> Column:
        max_shared = F.least(search.codes.degree("site"), search.codes.degree(partner))
        return search.similarity(max_shared, partner) >= min_similarity

    pairs = split.rare_pairs(
        k, can_reach_min_similarity if min_similarity else None, search.is_packed
    )
    if not search.is_packed:
        return _rank_with_hubs(search, split, pairs, k, min_similarity)

    packed_pairs = search.packed_pairs(split.rare_links_with_hubs, k)
    unranked_dfs = [pairs] if search.has_huge_sites else []
    if split.hub_graph.has_long_sets:
        packed_pairs = materialize(packed_pairs).rows
        unranked_dfs.append(packed_pairs.where(F.col("rank").isNull()).drop("rank"))
    top_pairs = _select_ranked_pairs(search, packed_pairs, min_similarity)
    if not unranked_dfs:
        return top_pairs
    unranked_pairs = reduce(DataFrame.unionByName, unranked_dfs)
    return top_pairs.unionByName(
        _rank_with_hubs(search, split, unranked_pairs, k, min_similarity)
    )


def _select_ranked_pairs(
    search: PairSearch, packed_pairs: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the packed pairs that already have a rank, in the output schema of ``_rank``."""
    ranked = packed_pairs.where(F.col("rank").isNotNull()).withColumn(
        "shared", F.expr("shared + common")
    )
    scored = ranked.select(
        *_PAIR_KEYS, "shared", search.similarity().alias("similarity"), "rank"
    )
    return scored.where(F.col("similarity") >= min_similarity)


def _rank_with_hubs(
    search: PairSearch, split: HubSplit, pairs: DataFrame, k: int, min_similarity: float
) -> DataFrame:
    total_shared = F.expr("shared + coalesce(common, 0)")
    if min_similarity:
        pairs = pairs.where(
            F.col("common").isNull()
            | (search.similarity(total_shared) >= min_similarity)
        )
    if split.hub_graph.has_long_sets:
        # A pair with an unresolved hub count gets its own group, so the top-k filter keeps it.
        group_by = ["site", "pool", F.when(F.col("common").isNull(), F.col("partner"))]
        scored = pairs.withColumn("similarity", search.similarity(total_shared))
        candidates = top_k_per_group(scored, group_by, _ranking_order(search), k)
        pairs = split.settled(candidates.select(*pairs.columns))
    return _rank(search, pairs.withColumn("shared", total_shared), k)


def _rank(search: PairSearch, pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.select(
        *_PAIR_KEYS, "shared", search.similarity().alias("similarity")
    )
    return top_k_per_group(scored, ["site", "pool"], _ranking_order(search), k)


def _ranking_order(search: PairSearch) -> list[Column]:
    return [F.desc("similarity"), search.codes.position("partner")]


def _merge_shortlists(rare_link_pairs: DataFrame, hub_pairs: DataFrame) -> DataFrame:
    """Union two shortlists and deduplicate pairs, keeping the larger overlap."""
    combined = rare_link_pairs.select(*_PAIR_KEYS, "shared").unionByName(
        hub_pairs.select(*_PAIR_KEYS, "shared")
    )
    return (
        combined.repartition("site")
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("shared").alias("shared"))
    )


def _decode_recommendations(search: PairSearch, ranked: DataFrame) -> DataFrame:
    decoded = search.codes.decode(ranked, similar_site="partner", site_id="site")
    return decoded.select(*RECOMMENDATION_COLUMNS)


def _decode_pair_ids(
    search: PairSearch,
    pairs: DataFrame,
    estimated_rows: int,
    code_col: str,
    id_col: str,
) -> DataFrame:
    if search.has_hubs:
        return search.codes.decode(pairs, **{id_col: code_col})
    return search.codes.decode_pairs(pairs, estimated_rows, code_col, id_col)


def _merge_pools_and_sort(
    search: PairSearch, candidates: DataFrame, k: int
) -> DataFrame:
    """Merge both pools and sort. Positions are consecutive, so range partitioning needs no sampling."""
    num_sites = search.graph.sites.count
    position = search.codes.position("site")
    estimated_rows = num_sites * k
    num_ranges = search.codes.range_count(estimated_rows)
    range_id = F.call_function("div", position * num_ranges, F.lit(num_sites + 1)).cast(
        "int"
    )
    decoded = _decode_pair_ids(
        search,
        candidates.select(*_PAIR_KEYS, "shared"),
        estimated_rows,
        "partner",
        "similar_site",
    )
    decoded = decoded.withColumn("range", range_id)
    decoded = search.codes.decode_in_ranges(
        decoded, num_ranges, range_id, range_id, estimated_rows
    )
    scored = decoded.withColumn("similarity", search.similarity())
    is_integer_id = F.col("pool") == INTEGER_POOL
    id_order = [search.codes.position("partner")]
    return (
        merge_tied_ids(scored, ["range", "site"], is_integer_id, id_order, k)
        .select(*RECOMMENDATION_COLUMNS, position.alias("position"))
        .sortWithinPartitions("position", "rank")
        .drop("position")
    )
