"""Compute exact results on graphs with hubs without enumerating all pairs of a hub's referrers.

Two overlapping sites share either a rare (non-hub) target or only hubs. Pairs with a rare target
are few enough to enumerate, and their shared hubs are then added to the count. For hub-only pairs,
the score depends only on the two sets of hubs and the two degrees. Sites are therefore grouped by
*hub set*, groups are compared instead of individual sites, and each group is represented by the
few members that could appear in any site's top k.
"""

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink import limits
from colink.operators.codes import IdEncoder
from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join, tiled_join
from colink.operators.link_sets import (
    count_common_targets,
    group_mirrors,
    select_representatives,
    group_weight_sum,
    array_weight_sum,
    with_link_set,
)
from colink.operators.overlap import PairSearch, count_partner_occurrences
from colink.operators.ranking import explode_both_orders, top_k_per_group
from colink.operators.wide_sets import WideSetSearch
from colink.sources.scratch import Table, materialize

# Groups (pool, partner, shared) rows by the given column and keeps those that could be among a
# site's top partners. The rows may include the site itself.
ShortlistFn = Callable[[DataFrame, str], DataFrame]
# Decides whether to keep a partner, given its code, the site's hubs and the partner's hubs.
# Long hub sets are passed as null.
PairPredicate = Callable[[Column, Column, Column], Column]


def shortlist_by_smallest_code(k: int) -> ShortlistFn:
    """Build a shortlist function for scores that break overlap ties by smaller degree, then id."""

    def shortlist(df: DataFrame, group_col: str) -> DataFrame:
        return top_k_per_group(
            df, [group_col, "pool", "shared"], ["partner"], k + 1
        ).drop("rank")

    return shortlist


class HubSplit:
    """Split a pair search into ``rare_links`` and ``hub_graph`` (site codes to hub codes).

    ``weight`` maps a hub's referrer count to its contribution to the overlap, which defaults to 1.
    """

    def __init__(
        self, search: PairSearch, weight: Callable[[Column], Column] | None = None
    ):
        hub_encoder = IdEncoder(search.hubs())
        flagged_edges = lookup_join(
            search.edges,
            hub_encoder.table,
            "dst_id",
            "left",
            load=hub_encoder.degree("code"),
        )
        is_hub = F.col("code").isNotNull()
        self._rare_edges = flagged_edges.where(~is_hub).drop("code")
        hub_links = search.with_roles(flagged_edges.where(is_hub), search.roles)
        self.hub_graph = LinkGraph.stored(
            hub_links.select("site", "code").toDF("src_id", "dst_id")
        )
        self._search = search
        self._weight = (lambda hub: weight(hub_encoder.degree(hub))) if weight else None

    @cached_property
    def rare_links(self) -> DataFrame:
        links = self._search.with_roles(self._rare_edges, self._search.roles)
        return links if self._search.roles.is_small else materialize(links).rows

    @cached_property
    def members(self) -> Table:
        """Sites that link to a hub, grouped by hub set, with the schema of ``group_mirrors``."""
        return group_mirrors(self.hub_graph)

    @cached_property
    def hub_sets(self) -> Table:
        """``hub_set``, ``hub_set_degree`` and ``hub_set_targets``, sorted rarest hub first."""
        set_ids = select_representatives(self.members).rows.select(
            F.col("group_id").alias("hub_set")
        )
        return materialize(with_link_set(set_ids, self.hub_graph, "hub_set"))

    def with_own_hubs(self, df: DataFrame) -> DataFrame:
        """Add each site's hubs, needed by ``add_shared_hubs``, and their count as ``site_degree``."""
        return with_link_set(df, self.hub_graph, "site")

    def add_shared_hubs(
        self, pairs: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        """Compute the hub overlap as ``common`` and add it to ``shared`` for rare-link pairs."""
        counted_df = count_common_targets(
            pairs, self.hub_graph, "site", "partner", self._weight, condition
        )
        return counted_df.withColumn("shared", F.expr("shared + common"))

    @cached_property
    def rare_links_with_hubs(self) -> DataFrame:
        """Rare links with each site's hubs in ``trait``, which is null for long hub sets."""
        site_hubs = F.expr("IF(site_degree = 0, array(), site_targets) AS trait")
        if self._search.roles.is_small and self.hub_graph.link_sets.is_small:
            return self.with_own_hubs(self.rare_links).select(
                *self.rare_links.columns, site_hubs
            )
        roles = self._search.roles.rows
        roles_with_hubs = materialize(
            self.with_own_hubs(roles).select(*roles.columns, site_hubs)
        )
        return self._search.with_roles(self._rare_edges, roles_with_hubs)

    def rare_pairs(
        self,
        k: int | None = None,
        wanted: PairPredicate | None = None,
        only_huge: bool = False,
    ) -> DataFrame:
        """Return ``site``, ``pool``, ``partner``, ``shared`` (rare targets) and ``common`` (hubs).

        Hub sets are attached to the links to avoid shuffling the pairs. Long hub sets cannot be
        attached, so ``common`` is null for them until ``settled`` fills it in. If ``k`` is given,
        most pairs that cannot reach a site's top k by Jaccard index are pruned.
        """
        search, encoder = self._search, self._search.codes
        num_tags = 2 ** (limits.SHORT_SET + 1).bit_length()
        unknown_tag = F.lit(num_tags - 1)

        def encode_partner(
            partner: Column, site_hubs: Column, partner_hubs: Column
        ) -> Column:
            either_empty = (F.array_size(site_hubs) == 0) | (
                F.array_size(partner_hubs) == 0
            )
            overlap = F.coalesce(
                F.array_size(F.array_intersect(site_hubs, partner_hubs)), unknown_tag
            )
            tagged_code = encoder.tagged(
                partner, F.when(either_empty, 0).otherwise(overlap), num_tags
            )
            return (
                F.when(wanted(partner, site_hubs, partner_hubs), tagged_code)
                if wanted
                else tagged_code
            )

        partner_lists = search.partner_lists(
            self.rare_links_with_hubs, k or 1, encode_partner, only_huge
        )
        (partner, common), is_candidate = encoder.untagged("partner", num_tags), None
        if k:
            min_score = search.similarity(
                F.lit(1), encoder.untagged("bar", num_tags)[0]
            )
            qualifies_by_hubs = (common > 0) & (
                search.similarity(1 + common, partner) >= min_score
            )
            within_cutoff = F.expr("bar IS NULL OR partner <= bar")
            is_candidate = F.when(
                within_cutoff | (common == unknown_tag), True
            ).otherwise(qualifies_by_hubs)
        return count_partner_occurrences(
            partner_lists, encoder, is_candidate
        ).withColumns(
            {"partner": partner, "common": F.when(common != unknown_tag, common)}
        )

    def settled(self, pairs: DataFrame) -> DataFrame:
        """Fill in ``common`` where ``rare_pairs`` left it null. May materialize the input."""
        if not self.hub_graph.has_long_sets:
            return pairs
        materialized_df = materialize(pairs).rows
        is_unresolved = F.col("common").isNull()
        unresolved_df = materialized_df.where(is_unresolved).drop("common")
        resolved_df = count_common_targets(
            unresolved_df, self.hub_graph, "site", "partner"
        )
        return materialized_df.where(~is_unresolved).unionByName(
            resolved_df.select(*materialized_df.columns)
        )

    def set_overlaps(self, wider_than: int = 0) -> DataFrame:
        """Return ``hub_set``, ``other_set`` and ``shared`` for all intersecting pairs of hub sets.

        Self-pairs are included. Only sets with more than ``wider_than`` hubs appear as ``hub_set``.
        """
        set_degrees = self.hub_sets.select("hub_set", "hub_set_degree")
        links = lookup_join(
            self.hub_graph.edges.toDF("hub_set", "dst_id"), set_degrees, "hub_set"
        )
        return (
            tiled_join(
                links.where(F.col("hub_set_degree") > wider_than).select(
                    "hub_set", "dst_id"
                ),
                links.select(F.col("hub_set").alias("other_set"), "dst_id"),
                "dst_id",
            )
            .groupBy("hub_set", "other_set")
            .agg(group_weight_sum(self._weight).alias("shared"))
        )

    def sites_reached(self) -> DataFrame:
        """For each ``hub_set``, count the ``sites`` that link to any of its hubs.

        Each site is counted once, at the most popular hub it shares with the set. At a given hub,
        only each set's more popular hubs (its *tail*) matter, so sets with equal tails are
        aggregated. The most popular hubs, where most sets intersect, have the fewest distinct tails.
        """
        group_sizes = select_representatives(self.members).select(
            "group_id", "group_size"
        )
        hubs = F.col("hub_set_targets")
        tail = F.col("tail")
        tails = (
            lookup_join(
                self.hub_sets.rows, group_sizes.named("hub_set", "sites"), "hub_set"
            )
            .select("*", F.posexplode(hubs).alias("place", "hub"))
            .select(
                "hub_set",
                "sites",
                "hub",
                F.slice(hubs, F.col("place") + 2, F.size(hubs)),
            )
            .toDF("hub_set", "sites", "hub", "tail")
        )
        tail_counts = materialize(
            tails.groupBy("hub", "tail").agg(F.sum("sites").alias("sites"))
        ).rows
        disjoint_tail_counts = materialize(
            tiled_join(
                tail_counts.drop("sites"),
                tail_counts.withColumnRenamed("tail", "other"),
                "hub",
            )
            .where(~F.arrays_overlap(tail, "other"))
            .groupBy("hub", "tail")
            .agg(F.sum("sites").alias("sites"))
        )
        partial_counts = lookup_join(
            tails.drop("sites"), disjoint_tail_counts, ["hub", "tail"]
        ).drop("hub", "tail")
        if self.hub_graph.has_long_sets:
            long_set_pairs = self.set_overlaps(limits.SHORT_SET).select(
                explode_both_orders("hub_set", "other_set")
            )
            long_set_counts = lookup_join(
                long_set_pairs.distinct(),
                group_sizes.named("other_set", "sites"),
                "other_set",
            )
            partial_counts = partial_counts.unionByName(
                long_set_counts.drop("other_set")
            )
        return partial_counts.groupBy("hub_set").agg(F.sum("sites").alias("sites"))

    def hub_partners(
        self,
        shortlist: ShortlistFn,
        jaccard_top_k: int | None = None,
        min_similarity: float = 0.0,
    ) -> DataFrame:
        """Return ``site``, ``pool``, ``partner`` and ``shared`` for the top hub-only pairs.

        These pairs have their exact overlap. Other pairs may be included with an underestimated
        overlap. This is safe because any pair that belongs in the result is also found with its
        exact overlap, here or through the rare links, and the maximum is used.

        Pass ``jaccard_top_k`` (top k by Jaccard index) or ``min_similarity`` to prune most pairs
        before they are generated.
        """
        # A hub-only score cannot exceed the fraction of either site's links that point to hubs.
        hub_fraction = F.col("out_degree") / self._search.codes.degree("src_id")
        eligible_df = self.members.rows.where(hub_fraction >= min_similarity)
        members = lookup_join(
            eligible_df.select("src_id", "group_id").toDF("site", "hub_set"),
            self._search.roles.select("site", "seeks", "pool"),
            "site",
        )
        pool_members = members.where(F.col("pool").isNotNull()).select(
            "hub_set", "pool", F.col("site").alias("partner"), F.lit(0).alias("shared")
        )
        top_members = materialize(shortlist(pool_members, "hub_set"))

        narrow_limit = (
            0 if self.hub_sets.count <= limits.FEW_HUB_SETS else limits.NARROW_HUB_SET
        )
        candidate_dfs = (
            [self._offers_by_profile(members, top_members, shortlist)]
            if narrow_limit
            else []
        )
        if not narrow_limit or self.hub_graph.sites.largest > narrow_limit:
            if narrow_limit and jaccard_top_k:
                wide_search = self._wide_search(members, top_members)
                candidate_dfs.append(wide_search.offers(jaccard_top_k, min_similarity))
            else:
                candidate_dfs.append(
                    self._offers_by_comparison(top_members, wider_than=narrow_limit)
                )
        distinct_candidates = (
            reduce(DataFrame.unionByName, candidate_dfs)
            .groupBy("hub_set", "pool", "partner")
            .agg(F.max("shared").alias("shared"))
        )
        top_candidates = materialize(shortlist(distinct_candidates, "hub_set"))
        return (
            lookup_join(
                members.where("seeks").select("site", "hub_set"),
                top_candidates,
                "hub_set",
            )
            .where(F.col("site") != F.col("partner"))
            .select("site", "pool", "partner", "shared")
        )

    def _offers_by_comparison(self, top_members: Table, wider_than: int) -> DataFrame:
        overlaps = self.set_overlaps(wider_than)
        if wider_than:
            overlaps = overlaps.select(
                explode_both_orders("hub_set", "other_set"), "shared"
            )
        other_members = top_members.select(
            F.col("hub_set").alias("other_set"), "pool", "partner"
        )
        return lookup_join(overlaps, other_members, "other_set").drop("other_set")

    def _wide_search(self, members: DataFrame, top_members: Table) -> WideSetSearch:
        set_graph = self.hub_graph.of_sites(
            materialize(members.selectExpr("hub_set AS src_id").distinct())
        )
        degree = self._search.codes.degree("site").alias("degree")
        cohorts = materialize(
            members.where("seeks").select("hub_set", degree).distinct()
        )
        return WideSetSearch(
            self._search, set_graph, cohorts, top_members, limits.NARROW_HUB_SET
        )

    def _offers_by_profile(
        self, members: DataFrame, top_members: Table, shortlist: ShortlistFn
    ) -> DataFrame:
        """Match narrow hub sets without comparing every pair that shares a popular hub.

        Two sets match on the profiles prefixed by their two rarest shared hubs, or on the
        single-hub profile if they share only one. Few sets share two rare hubs, and few distinct
        profiles start with popular hubs because few hubs sort after them. In both cases the join
        groups stay small.
        """
        narrow_sets = self.hub_sets.where(
            F.col("hub_set_degree") <= limits.NARROW_HUB_SET
        )
        query_sets = materialize(members.where("seeks").select("hub_set").distinct())
        profiles = _build_hub_profiles(
            lookup_join(narrow_sets.rows, query_sets, "hub_set")
        )
        profiles = profiles.select("hub_set", "profile")
        member_profiles = _build_hub_profiles(
            lookup_join(top_members.rows, narrow_sets, "hub_set")
        )
        member_profiles = shortlist(
            member_profiles.select("profile", "pool", "partner", "shared"), "profile"
        )

        prefix = F.slice("profile", 1, 2).alias("opening")
        query_df = materialize(profiles.select("profile").distinct()).rows.select(
            prefix, "profile"
        )
        candidate_df = materialize(member_profiles).rows.select(
            prefix, F.col("profile").alias("other"), "pool", "partner"
        )
        shared = array_weight_sum(F.array_intersect("profile", "other"), self._weight)
        matches = tiled_join(query_df, candidate_df, "opening").select(
            "profile", "pool", "partner", shared.alias("shared")
        )
        return lookup_join(
            profiles, materialize(shortlist(matches, "profile")), "profile"
        ).drop("profile")


def _build_hub_profiles(hub_sets: DataFrame) -> DataFrame:
    """Explode hub sets by ``profile``: a single hub, or two hubs plus all those after the second."""
    hubs = F.col("hub_set_targets")
    first_pos = F.col("first")
    second_pos = F.col("second")
    num_hubs = F.size(hubs)
    tail = F.slice(
        hubs, second_pos, F.when(second_pos > first_pos, num_hubs).otherwise(0)
    )
    return (
        hub_sets.withColumn("first", F.explode(F.sequence(F.lit(1), num_hubs)))
        .withColumn("second", F.explode(F.sequence(first_pos, num_hubs)))
        .withColumn("profile", F.concat(F.slice(hubs, first_pos, 1), tail))
    )
