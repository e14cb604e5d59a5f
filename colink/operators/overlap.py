"""Count the targets shared by pairs of sites, the basis of every exact similarity score.

A self-join of the links would shuffle one row per pair of referrers of each target. Instead, each
target's referrers are collected into an array of codes, and the arrays of a site's targets are
concatenated and sorted so that the occurrences of each partner are adjacent. The run length is the
number of shared targets. Each pair is therefore shuffled as a single word in an array, needs no
hash table, and ends up in the partition where it will be ranked.

Both kinds of array are bounded in size. A target with too many referrers is a *hub* and is never
collected into an array (see ``hubs``). A site that would receive too many codes falls back to a
regular aggregation distributed across all tasks. For large graphs, the arrays are compressed before
the shuffle; see ``packed_overlap``.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink import limits
from colink.functions.ids import id_sort_keys, is_integer
from colink.functions.scores import jaccard
from colink.operators.codes import IdEncoder
from colink.operators.graph import Degrees, LinkGraph
from colink.operators.joins import lookup_join, estimate_task_count, tiled_join
from colink.operators.packed_overlap import NO_POOL, PackedOverlap
from colink.sources.scratch import Table, materialize

INTEGER_POOL, TEXT_POOL = 0, 1

# Maps (partner code, site trait, partner trait) to the partner's numeric entry in the partner list,
# or to null to exclude the partner. Entries must sort in the same order as the partner codes.
EntryFn = Callable[[Column, Column, Column], Column]


class PairSearch:
    """Encodes the sites of a graph and computes their pairwise overlap.

    ``sites`` restricts the query sites and ``candidates`` restricts their possible partners; both
    contain distinct ``src_id`` values. With ``mixed_ids``, positions follow the id order of text
    ids, and integer and non-integer ids form two partner *pools* that are ranked separately.
    ``hub_limit`` overrides the referrer count above which a target is treated as a hub.

    ``roles`` has ``src_id``, ``site`` (the code), ``seeks`` (true for query sites) and ``pool``
    (null for non-candidates). ``edges`` holds the links relevant to the search, and ``links`` holds
    the same links with the role columns in place of ``src_id``.
    """

    def __init__(
        self,
        graph: LinkGraph,
        sites: Table | None = None,
        candidates: Table | None = None,
        mixed_ids: bool = False,
        hub_limit: int | None = None,
    ):
        self.graph = graph
        self._hub_limit = hub_limit or limits.HUB_REFERRERS
        self.codes = IdEncoder(
            graph.sites, id_sort_keys("src_id") if mixed_ids else None
        )
        self.pools = [INTEGER_POOL, TEXT_POOL] if mixed_ids else [INTEGER_POOL]
        self.roles = self._assign_roles(sites, candidates, mixed_ids)

        edges = graph.edges
        subsets = [subset for subset in (sites, candidates) if subset is not None]
        if subsets:
            smallest_subset = min(subsets, key=lambda subset: subset.count).select(
                "src_id"
            )
            subset_targets = (
                lookup_join(edges, smallest_subset, "src_id", "left_semi")
                .select("dst_id")
                .distinct()
            )
            edges = lookup_join(
                edges, materialize(subset_targets), "dst_id", "left_semi"
            )
        self.edges = edges

    @cached_property
    def links(self) -> DataFrame:
        links = self.with_roles(self.edges, self.roles)
        return (
            materialize(links).rows
            if self.has_hubs and not self.roles.is_small
            else links
        )

    def with_roles(self, edges: DataFrame, roles: Table) -> DataFrame:
        """Replace ``src_id`` with the other columns of ``roles``, which must include ``site``."""
        return lookup_join(edges, roles, "src_id", load=self.codes.degree("site")).drop(
            "src_id"
        )

    @property
    def has_hubs(self) -> bool:
        return self.graph.targets.largest > self._hub_limit

    @property
    def is_packed(self) -> bool:
        """Whether ``packed_pairs`` is supported and there are enough pairs to justify packing."""
        can_pack = self.codes.are_words and self._longest_list <= limits.HUB_REFERRERS
        return can_pack and self.graph.targets.listed_pairs >= limits.PACKED_ROWS

    @property
    def has_huge_sites(self) -> bool:
        """Whether any site has too many targets to merge their referrer lists into one array."""
        return self.graph.sites.largest > self._most_targets

    @property
    def _longest_list(self) -> int:
        return max(1, min(self.graph.targets.largest, self._hub_limit))

    @property
    def _most_targets(self) -> int:
        return limits.MERGED_CODES // self._longest_list

    def hubs(self) -> Degrees:
        return self.graph.targets.above(self._hub_limit)

    def similarity(
        self, shared: Column | None = None, partner: Column | str = "partner"
    ) -> Column:
        """Return the Jaccard index of ``site`` and ``partner``, by default from the ``shared`` column."""
        shared = F.col("shared") if shared is None else shared
        return jaccard(shared, self.codes.degree("site"), self.codes.degree(partner))

    def is_ascending(self) -> Column:
        """Return whether ``site`` has a smaller id than ``partner``, which selects one row per pair."""
        return self.codes.position("site") < self.codes.position("partner")

    def pairs(self, condition: Column, ascending: bool = False) -> DataFrame:
        """Return ``site``, ``pool``, ``partner`` and ``shared`` for pairs whose codes meet ``condition``.

        The output is quadratic in hub size. The tiled join distributes that work evenly, but only a
        cap or ``recommend`` avoids it. Set ``ascending`` only if ``condition`` implies
        ``is_ascending``; it allows the reversed pairs to be skipped.
        """
        if not self.has_hubs:
            pairs = count_partner_occurrences(
                self.partner_lists(self.links, only_huge=self.is_packed), self.codes
            )
            if self.is_packed:
                packed_pairs = self.packed_pairs(
                    self.links, ascending=ascending
                ).select(*pairs.columns)
                pairs = (
                    packed_pairs.unionByName(pairs)
                    if self.has_huge_sites
                    else packed_pairs
                )
            return pairs.where(condition)
        colinks = self.colinks(self.links).where(condition)
        return colinks.groupBy("site", "pool", "partner").agg(
            F.count("*").alias("shared")
        )

    def colinks(self, links: DataFrame) -> DataFrame:
        """Join each link of a query site to every other candidate that links to the same target."""
        candidate_links = links.where(F.col("pool").isNotNull())
        trait_cols = (
            [F.col("trait").alias("partner_trait")] if "trait" in links.columns else []
        )
        return tiled_join(
            links.where("seeks").drop("seeks", "pool"),
            candidate_links.select(
                "dst_id", "pool", F.col("site").alias("partner"), *trait_cols
            ),
            "dst_id",
        ).where(F.col("site") != F.col("partner"))

    def packed_pairs(
        self, links: DataFrame, k: int | None = None, ascending: bool = False
    ) -> DataFrame:
        """Run ``PackedOverlap.pairs`` for all but the huge sites. ``links`` must exclude hubs."""
        num_partitions = estimate_task_count(
            self.graph.spark, self.graph.targets.listed_pairs
        )
        is_query_site = F.col("seeks") & (
            self.codes.degree("site") <= self._most_targets
        )
        pool = F.coalesce("pool", F.lit(NO_POOL))
        trait_cols = ["trait"] if "trait" in links.columns else []
        referrer = F.struct(
            "site", is_query_site.alias("seeks"), pool.alias("pool"), *trait_cols
        )
        by_target = links.repartition(num_partitions, "dst_id").groupBy("dst_id")
        referrer_lists = by_target.agg(
            F.collect_list(referrer).alias("members")
        ).select("members")
        return PackedOverlap(self.codes.span, num_partitions, k, ascending).pairs(
            referrer_lists
        )

    def partner_lists(
        self,
        links: DataFrame,
        k: int = 1,
        entry_fn: EntryFn | None = None,
        only_huge: bool = False,
    ) -> DataFrame:
        """Return ``site``, ``pool``, sorted ``partners`` and ``repeat``. ``links`` must exclude hubs.

        Each partner appears in a single row of its site, once per shared target. A site with too
        many targets has one row per partner instead, with the occurrence count in ``repeat``.
        ``bar`` is the row's ``k``-th smallest distinct partner, or null if there are fewer than ``k``.

        With ``entry_fn``, each link must have a ``trait`` column holding an attribute of its site.
        Traits are compared when links are matched by target, which avoids joining every pair to a
        site table. ``only_huge`` excludes the sites that ``packed_pairs`` covers.
        """
        targets, site = self.graph.targets, F.col("site")
        if self._longest_list > limits.HUB_REFERRERS:
            colinks = self.colinks(links)
            if entry_fn:
                partner_entry = entry_fn(
                    F.col("partner"), F.col("trait"), F.col("partner_trait")
                )
                colinks = colinks.withColumn("partner", partner_entry).dropna(
                    subset="partner"
                )
            return _aggregate_colinks(colinks)

        num_partitions = estimate_task_count(self.graph.spark, targets.listed_pairs)
        referrer = F.struct("site", "trait") if entry_fn else site
        pool_lists = [
            F.collect_list(F.when(F.col("pool") == pool, referrer))
            for pool in self.pools
        ]
        referrer_lists = (
            links.repartition(num_partitions, "dst_id")
            .groupBy("dst_id")
            .agg(
                F.collect_list(F.when(F.col("seeks"), referrer)).alias("sites"),
                F.array(*pool_lists).alias("pools"),
            )
            .select("sites", F.posexplode("pools").alias("pool", "partners"))
            .where(F.size("partners") > 0)
            .select(F.explode("sites").alias("site"), "pool", "partners")
        )
        if entry_fn:
            referrer_lists = _with_partner_entries(referrer_lists, entry_fn)

        def exclude_self(partners: Column) -> Column:
            return partners if entry_fn else F.array_remove(partners, site)

        fits_in_array = self.codes.degree("site") <= self._most_targets
        exploded_partner = F.explode(exclude_self(F.col("partners"))).alias("partner")
        huge_site_colinks = referrer_lists.where(~fits_in_array).select(
            "site", "pool", exploded_partner
        )
        if only_huge:
            return _aggregate_colinks(huge_site_colinks)
        sorted_partners = F.sort_array(
            exclude_self(F.flatten(F.collect_list("partners")))
        )
        # The k-th partner is almost always near the front, so try a prefix before the full array.
        search_arrays = (
            F.slice(sorted_partners, 1, min(4 * k, limits.MERGED_CODES)),
            sorted_partners,
        )
        merged_lists = (
            referrer_lists.where(fits_in_array)
            .repartition(num_partitions, "site")
            .groupBy("site", "pool")
            .agg(
                sorted_partners.alias("partners"),
                F.expr("1L AS repeat"),
                # Computed here because codegen would re-evaluate it per partner in a later projection.
                F.coalesce(
                    *(F.get(F.array_distinct(arr), k - 1) for arr in search_arrays)
                ).alias("bar"),
            )
        )
        return (
            merged_lists.unionByName(_aggregate_colinks(huge_site_colinks))
            if self.has_huge_sites
            else merged_lists
        )

    def _assign_roles(
        self, sites: Table | None, candidates: Table | None, mixed_ids: bool
    ) -> Table:
        pool = F.lit(INTEGER_POOL)
        if mixed_ids:
            pool = F.when(is_integer("src_id"), INTEGER_POOL).otherwise(TEXT_POOL)
        encoded_sites = self.codes.table.named("src_id", "site")
        if sites is None and candidates is None:
            return encoded_sites.select(
                "*", F.lit(True).alias("seeks"), pool.alias("pool")
            )

        roles = encoded_sites.rows
        for role, subset in (("seeks", sites), ("offered", candidates)):
            role_flag = F.lit(True).alias(role)
            if subset is None:
                roles = roles.select("*", role_flag)
            else:
                roles = lookup_join(
                    roles, subset.select("src_id", role_flag), "src_id", "left"
                )
        pool = F.when(F.col("offered"), pool).alias("pool")
        return materialize(
            roles.select("src_id", "site", F.isnotnull("seeks").alias("seeks"), pool)
        )


def _with_partner_entries(referrer_lists: DataFrame, entry_fn: EntryFn) -> DataFrame:
    """Replace the (site, trait) structs with the site's code and its partners' entries, excluding itself."""
    site, trait = F.col("site"), F.col("trait")

    def to_entry(partner: Column) -> Column:
        return F.when(
            partner["site"] != site, entry_fn(partner["site"], trait, partner["trait"])
        )

    entries = F.array_compact(F.transform("partners", to_entry)).alias("partners")
    return referrer_lists.select("site.*", "pool", "partners").select(
        "site", "pool", entries
    )


def _aggregate_colinks(colinks: DataFrame) -> DataFrame:
    counts = colinks.groupBy("site", "pool", "partner").agg(
        F.count("*").alias("repeat")
    )
    return counts.selectExpr(
        "site",
        "pool",
        "array(partner) AS partners",
        "repeat",
        "IF(false, partner, NULL) AS bar",
    )


def count_partner_occurrences(
    partner_lists: DataFrame, codes: IdEncoder, singleton_filter: Column | None = None
) -> DataFrame:
    """Explode partner lists into one row per ``partner`` with ``shared``, preserving other columns.

    Most partners appear only once. If ``singleton_filter`` is given, those are kept only if they
    satisfy it.
    """
    is_repeated_sql = "get(partners, index + 1) <=> partner"
    keep_row = F.expr("NOT get(partners, index - 1) <=> partner")
    if singleton_filter is not None:
        keep_row &= F.expr(is_repeated_sql) | singleton_filter
    max_run_length = F.least(codes.degree("site"), codes.degree("partner")).cast("int")
    run_slice = F.slice("partners", F.expr("index + 1"), max_run_length)
    run_length = F.size(run_slice) - F.size(F.array_remove(run_slice, F.col("partner")))
    return (
        partner_lists.selectExpr("*", "posexplode(partners) AS (index, partner)")
        .where(keep_row)
        .withColumn(
            "shared",
            F.when(F.expr(is_repeated_sql), run_length).otherwise(F.col("repeat")),
        )
        .drop("partners", "index", "repeat", "bar")
    )
