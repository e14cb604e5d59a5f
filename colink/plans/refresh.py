"""Incremental refresh of stored pair scores and recommendations after sites change their links.

A score depends only on the two link sets, so only pairs with a changed site can differ.
``changed_sites`` holds distinct ``src_id`` values and may include sites with no net change. Each
refresh diffs against the stored table and applies the delta in a single write, so it is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join
from colink.operators.pairs import compute_pair_overlaps
from colink.operators.ranking import RECOMMENDATION_COLUMNS, validate_k, top_k_per_group
from colink.operators.recommend import recommend
from colink.plans.link_index import LinkIndex
from colink.plans.settings import DEFAULT_K, check_settings
from colink.sources.keyed_table import DELETED, KeyedTable
from colink.sources.paths import join_path
from colink.sources.scratch import Table, materialize

_PAIR_KEYS = ["site_a", "site_b"]
_RANK_KEYS = ["site_id", "rank"]
# Above this fraction of stale lists, a full rebuild is cheaper than an incremental refresh.
REBUILD_THRESHOLD = 0.6


class PairScoreTable:
    """Stores the ``similarity``, ``intersection_count`` and ``union_count`` of each site pair."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, _PAIR_KEYS)

    def read(self) -> DataFrame:
        return self._table.read()

    def rebuild(self, graph: LinkGraph) -> None:
        self._table.replace(_score_overlaps(compute_pair_overlaps(graph)))

    def refresh(self, graph: LinkGraph, changed_sites: Table) -> DataFrame:
        """Update the table to match the new graph and return the pairs whose score changed.

        Columns: ``site_a``, ``site_b``, ``old_similarity``, ``new_similarity``. A missing score is null.
        """
        stored = self.read()
        for key_col in _PAIR_KEYS:
            change_flags = changed_sites.select("src_id", F.lit(True)).named(
                key_col, f"{key_col}_changed"
            )
            stored = lookup_join(stored, change_flags, key_col, "left")
        score = F.struct("intersection_count", "union_count", "similarity")
        old = stored.where("site_a_changed OR site_b_changed").select(
            *_PAIR_KEYS, score.alias("old")
        )
        new = _score_overlaps(
            compute_pair_overlaps(graph, touching=changed_sites)
        ).select(*_PAIR_KEYS, score.alias("new"))
        delta = materialize(old.join(new, _PAIR_KEYS, "full").where("NOT old <=> new"))
        if delta.count:
            is_deleted = F.col("new").isNull().alias(DELETED)
            self._table.apply(delta.rows.select(*_PAIR_KEYS, "new.*", is_deleted))

        is_same_similarity = F.expr(
            "CAST(old.intersection_count AS DECIMAL(18)) * new.union_count"
            " = CAST(new.intersection_count AS DECIMAL(18)) * old.union_count"
        )
        return delta.rows.where(~F.coalesce(is_same_similarity, F.lit(False))).select(
            *_PAIR_KEYS,
            F.col("old.similarity").alias("old_similarity"),
            F.col("new.similarity").alias("new_similarity"),
        )


class RecommendationTable:
    """Stores each site's top ``k`` recommendations. ``k`` must not change for the table's lifetime."""

    def __init__(self, spark: SparkSession, location: str, k: int = DEFAULT_K):
        validate_k(k)
        self._table = KeyedTable(spark, location, _RANK_KEYS, grouped_by="site_id")
        self._k = k

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read()

    def rebuild(self, graph: LinkGraph) -> None:
        self._table.replace(recommend(graph, self._k))

    def refresh(
        self, graph: LinkGraph | LinkIndex, changed_sites: Table
    ) -> Table | None:
        """Update the table so that it matches a full rebuild on the new graph.

        A list is recomputed if its site changed or if it contains a changed site, which may drop
        out of the top ``k``. Every other list already holds its best unchanged sites, so the changed
        sites only need to be merged in as candidates. Given a ``LinkIndex``, only the neighbourhood
        of the sites being recomputed is read.

        Returns the ``site_id`` of all lists that may have changed, or None after a full rebuild.
        """
        if not changed_sites.count:
            return changed_sites.named("site_id")
        stored = self.read()
        stale_entries = lookup_join(
            stored, changed_sites.named("similar_site"), "similar_site", "left_semi"
        )
        stale_sites = materialize(
            stale_entries.select("site_id").union(changed_sites.rows).distinct()
        )
        is_index = isinstance(graph, LinkIndex)
        if stale_sites.count > REBUILD_THRESHOLD * (
            graph.site_count() if is_index else graph.sites.count
        ):
            self.rebuild(graph.whole() if is_index else graph)
            return None
        if is_index:
            graph = graph.around(stale_sites.named("src_id"))

        recomputed = recommend(graph, self._k, sites=stale_sites.named("src_id"))
        new_candidates = recommend(graph, self._k, candidates=changed_sites)
        new_candidates = materialize(
            lookup_join(new_candidates, stale_sites, "site_id", "left_anti")
        )
        sites_to_rerank = materialize(new_candidates.rows.select("site_id").distinct())
        existing_entries = lookup_join(stored, sites_to_rerank, "site_id", "left_semi")
        all_candidates = existing_entries.unionByName(new_candidates.rows).drop("rank")
        sort_order = [F.desc("similarity"), "similar_site"]
        reranked = top_k_per_group(all_candidates, ["site_id"], sort_order, self._k)

        entry = F.struct("similar_site", "similarity")
        old = lookup_join(stored, stale_sites, "site_id", "left_semi").unionByName(
            existing_entries
        )
        new = recomputed.unionByName(reranked)
        delta = materialize(
            old.select(*_RANK_KEYS, entry.alias("old"))
            .join(new.select(*_RANK_KEYS, entry.alias("new")), _RANK_KEYS, "full")
            .where("NOT old <=> new")
            .select(*_RANK_KEYS, "new.*", F.col("new").isNull().alias(DELETED))
        )
        if delta.count:
            self._table.apply(delta.rows.select(*RECOMMENDATION_COLUMNS, DELETED))
        return materialize(delta.rows.select("site_id").distinct())


class CappedRecommendationTable:
    """Stores each site's top ``k`` recommendations, ignoring targets whose in-degree exceeds a hub cap.

    Link changes can move a target across the cap, so the excluded hubs are stored too. They are
    written after the lists, so an interrupted refresh can be completed by rerunning it before any
    further changes are applied.
    """

    def __init__(self, spark: SparkSession, location: str, k: int, hub_cap: int):
        check_settings(k, hub_cap)
        self._lists = RecommendationTable(spark, join_path(location, "lists"), k)
        self._hubs = KeyedTable(spark, join_path(location, "hubs"), ["dst_id"])
        self._hub_cap = hub_cap

    def read(self) -> DataFrame:
        return self._lists.read()

    def rebuild(self, graph: LinkGraph) -> None:
        self._lists.rebuild(graph.capped(self._hub_cap))
        self._hubs.replace(self._hubs_of(graph))

    def refresh(self, graph: LinkGraph, changed_sites: Table) -> Table | None:
        """Update the table so that it matches a full rebuild. ``graph`` must include the links to hubs.

        A target that crosses the cap in either direction changes the link sets of all its referrers.
        The return value is the same as for ``RecommendationTable.refresh``.
        """
        hubs = self._hubs_of(graph)
        hub_counts = hubs.union(self._hubs.read()).groupBy("dst_id").count()
        changed_hubs = materialize(hub_counts.where(F.col("count") == 1))
        referrers = lookup_join(
            graph.edges, changed_hubs, "dst_id", "left_semi"
        ).select("src_id")
        affected_sites = materialize(referrers.union(changed_sites.rows).distinct())
        updated_sites = self._lists.refresh(graph.capped(self._hub_cap), affected_sites)
        if changed_hubs.count:
            self._hubs.replace(hubs)
        return updated_sites

    def _hubs_of(self, graph: LinkGraph) -> DataFrame:
        hubs = graph.targets.above(self._hub_cap or graph.targets.largest)
        return hubs.table.rows.select("dst_id")


def _score_overlaps(overlaps: DataFrame) -> DataFrame:
    return overlaps.selectExpr(
        *_PAIR_KEYS,
        "intersection_count",
        "degree_a + degree_b - intersection_count AS union_count",
    ).withColumn("similarity", F.col("intersection_count") / F.col("union_count"))
