"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink import limits
from colink.functions.times import utc_week
from colink.operators.edges import has_both_endpoints
from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join
from colink.operators.link_sets import group_mirrors, select_representatives
from colink.sources.scratch import Table, materialize

# HyperLogLog with 2^n registers has a standard error of about 1.04 / 2^(n/2): 0.8% and 1.6%.
REFERRER_PRECISION = 14
PARTNER_PRECISION = 12
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000


def weekly_referrer_sketches(sightings: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of referrers per ``dst_id`` and ``week`` of ``loaded_at``."""
    return (
        sightings.where(has_both_endpoints())
        .groupBy(utc_week("loaded_at").alias("week"), "dst_id")
        .agg(F.hll_sketch_agg("src_id", REFERRER_PRECISION).alias("sketch"))
    )


def estimate_referrers(sketches: DataFrame) -> DataFrame:
    """Merge weekly sketches into a distinct count, ``referrer_estimate``, per ``dst_id``."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("dst_id").agg(estimate.alias("referrer_estimate"))


def estimate_partners(graph: LinkGraph) -> DataFrame:
    """Estimate how many other sites share a target with each site, including hub targets.

    Returns ``site_id`` and ``partner_estimate``. A site's partners are the union of its targets'
    referrers, so no pairs are generated. The large hub sketches are merged once per distinct hub
    set and joined after the links are aggregated by site, so they are never shuffled with the links.
    """
    hubs = graph.targets.above(limits.HUB_REFERRERS)
    hub_graph = LinkGraph.stored(hubs.attach(graph.edges, "left_semi"))
    non_hub_links = hubs.attach(graph.edges, "left_anti")
    members = group_mirrors(hub_graph)

    sites = (
        _with_referrer_sketches(non_hub_links, non_hub_links)
        .unionByName(
            members.rows.select("src_id", "group_id"), allowMissingColumns=True
        )
        .groupBy(F.col("src_id").alias("site_id"))
        .agg(*_sketch_union_aggs("rare"), F.max("group_id").alias("group_id"))
    )
    hub_sets = _build_hub_set_sketches(hub_graph, members)
    merged = F.hll_union("rare_sketch", F.coalesce("hub_sketch", "rare_sketch"), True)
    # Union the sketch with itself so that the estimate does not depend on update order.
    stable_estimate = F.hll_sketch_estimate(F.hll_union(merged, merged))
    estimate = F.greatest(stable_estimate, "rare_least", "hub_least") - 1
    return lookup_join(
        sites, hub_sets, "group_id", "left", load=F.col("group_size")
    ).select("site_id", estimate.alias("partner_estimate"))


def score_quantiles(pairs: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return an observed ``similarity`` near each ``percent``, with the exact ``pair_count``."""
    quantiles = [percent / 100 for percent in percents]
    summary = pairs.agg(
        F.lit(list(percents)).alias("percent"),
        F.percentile_approx("similarity", quantiles, QUANTILE_ACCURACY).alias(
            "similarity"
        ),
        F.count("*").alias("pair_count"),
    )
    return summary.select(F.inline(F.arrays_zip("percent", "similarity")), "pair_count")


def _build_hub_set_sketches(hub_graph: LinkGraph, members: Table) -> Table:
    """Return ``group_id``, ``group_size``, ``hub_sketch`` and ``hub_least`` for each hub set."""
    representatives = select_representatives(members).select(
        "src_id", "group_id", "group_size"
    )
    links = _with_referrer_sketches(
        lookup_join(hub_graph.edges, representatives, "src_id"), hub_graph.edges
    )
    return materialize(
        links.groupBy("group_id", "group_size").agg(*_sketch_union_aggs("hub"))
    )


def _with_referrer_sketches(links: DataFrame, all_links: DataFrame) -> DataFrame:
    """Add each target's ``referrer_count`` and the ``sketch`` of its referrers."""
    referrers = materialize(
        all_links.groupBy("dst_id").agg(
            F.hll_sketch_agg("src_id", PARTNER_PRECISION).alias("sketch"),
            F.count("*").alias("referrer_count"),
        )
    )
    return lookup_join(links, referrers, "dst_id", load=F.col("referrer_count"))


def _sketch_union_aggs(prefix: str) -> list[Column]:
    """Return aggregates for the union of a group's sketches and a lower bound on its cardinality."""
    return [
        F.hll_union_agg("sketch", True).alias(f"{prefix}_sketch"),
        F.max("referrer_count").alias(f"{prefix}_least"),
    ]
