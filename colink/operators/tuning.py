"""Reports for choosing a hub cap, K and a similarity threshold, and for monitoring a run."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colink.functions.lines import is_link, extract_link_fields
from colink.operators.edges import LINK_COLUMNS, has_both_endpoints
from colink.operators.graph import LinkGraph
from colink.operators.joins import disable_broadcast
from colink.operators.overlap import PairSearch
from colink.operators.pairs import count_search_partners, compute_score_frequencies
from colink.operators.recommend import top_k_partners, recommend
from colink.sources.scratch import materialize


def cost_by_cap(in_degrees: DataFrame) -> DataFrame:
    """Return the ``target_count`` and the cost of a hub cap at each distinct ``referrer_count``.

    ``kept_links`` is the number of links retained under that cap, and ``pair_cost`` the number of
    co-link pairs they generate. The cost is a decimal because one very large hub can overflow a
    bigint. The unpartitioned window has one row per distinct in-degree, at most sqrt(2n) for n links.
    """
    degree = F.col("referrer_count")
    link_count = degree * F.col("target_count")
    cumulative_window = Window.orderBy(degree)
    ordered_pair_count = F.sum(
        link_count.cast("decimal(19)") * (degree - 1).cast("decimal(18)")
    )
    return (
        in_degrees.groupBy(degree)
        .agg(F.count("*").alias("target_count"))
        .withColumn("kept_links", F.sum(link_count).over(cumulative_window))
        .withColumn(
            "pair_cost",
            (ordered_pair_count.over(cumulative_window) / 2).cast("decimal(38)"),
        )
    )


def find_max_cap_within_budget(graph: LinkGraph, pairs_per_link: int) -> int | None:
    """Return the largest observed in-degree whose pair cost is within the budget, or None."""
    budget = F.lit(graph.link_count).cast("decimal(19)") * pairs_per_link
    within_budget = cost_by_cap(graph.targets.table.rows).where(
        F.col("pair_cost") <= budget
    )
    return within_budget.agg(F.max("referrer_count")).first()[0]


def recommend_within_budget(graph: LinkGraph, k: int, pairs_per_link: int) -> DataFrame:
    """Recommend using the cap from ``find_max_cap_within_budget``, added as ``hub_cap``."""
    hub_cap = find_max_cap_within_budget(graph, pairs_per_link)
    capped_graph = (
        graph.capped(hub_cap) if hub_cap else LinkGraph(graph.edges.where(F.lit(False)))
    )
    return recommend(capped_graph, k).withColumn(
        "hub_cap", F.lit(hub_cap).cast("bigint")
    )


def sweep_caps(
    graph: LinkGraph, hub_caps: Sequence[int], ks: Sequence[int]
) -> DataFrame:
    """Report result size and coverage for each ``hub_cap`` and ``k``, without ranking."""

    def summarize_cap(hub_cap: int) -> DataFrame:
        capped_graph = graph.capped(hub_cap)
        per_k_aggs = [
            F.expr(
                f"struct({k} AS k, coalesce(sum(least(partner_count, {k})), 0) AS listed)"
            )
            for k in ks
        ]
        totals = count_search_partners(PairSearch(capped_graph)).agg(
            F.array(*per_k_aggs).alias("per_k"),
            F.shiftright(_sum_or_zero(F.col("partner_count")), 1).alias("pair_count"),
            F.count("*").alias("covered_sites"),
        )
        return totals.select(F.inline("per_k"), "pair_count", "covered_sites").select(
            F.lit(hub_cap).alias("hub_cap"),
            "k",
            _count(graph.targets.count - capped_graph.targets.count).alias("hub_count"),
            _count(capped_graph.link_count).alias("kept_links"),
            "pair_count",
            "covered_sites",
            F.col("listed").alias("recommendation_count"),
        )

    return reduce(DataFrame.unionByName, map(summarize_cap, hub_caps))


def stage_counts(lines: DataFrame, k: int, hub_cap: int) -> DataFrame:
    """Return a single row with the line, link, pair and recommendation counts of a run."""
    line = F.col("value")
    link = F.when(is_link(line), F.struct(*extract_link_fields(line))).alias("link")
    link_counts = materialize(
        lines.groupBy(link).count().select("link.*", "count"),
        lines=_sum_or_zero(F.col("count")),
        bad=_sum_or_zero(F.when(~has_both_endpoints(), F.col("count"))),
    )
    line_count = link_counts.stats["lines"]
    bad_line_count = link_counts.stats["bad"]
    graph = LinkGraph(
        link_counts.rows.where(has_both_endpoints()).select(*LINK_COLUMNS)
    )
    return sweep_caps(graph, [hub_cap], [k]).select(
        _count(line_count).alias("line_count"),
        _count(bad_line_count).alias("bad_lines"),
        _count(line_count - bad_line_count - graph.link_count).alias("repeated_lines"),
        _count(graph.link_count).alias("link_count"),
        _count(graph.sites.count).alias("source_count"),
        _count(graph.targets.count).alias("target_count"),
        "hub_count",
        "kept_links",
        "pair_count",
        "recommendation_count",
    )


def compare_caps(graph: LinkGraph, k: int, tight_cap: int, loose_cap: int) -> DataFrame:
    """Compare each site's lists under two caps: lengths, overlap, and whether rank 1 matches."""
    tight_recs, loose_recs = (
        recommend(graph.capped(cap), k).select(
            "site_id", "similar_site", F.col("rank").alias(name)
        )
        for name, cap in (("tight", tight_cap), ("loose", loose_cap))
    )
    ranks = (
        tight_recs.unionByName(loose_recs, allowMissingColumns=True)
        .repartition("site_id")
        .groupBy("site_id", "similar_site")
        .agg(F.min("tight").alias("tight"), F.min("loose").alias("loose"))
    )
    return ranks.groupBy("site_id").agg(
        F.count("tight").cast("int").alias("tight_count"),
        F.count("loose").cast("int").alias("loose_count"),
        F.count(F.col("tight") + F.col("loose")).cast("int").alias("common_count"),
        (F.count_if(F.expr("tight = 1 AND loose = 1")) > 0).alias("same_first"),
    )


def explain_coverage(graph: LinkGraph, k: int, hub_cap: int) -> DataFrame:
    """Return a ``status`` per site explaining why its recommendation list is full, short or empty."""
    capped_graph = graph.capped(hub_cap)
    partner_count = F.col("partner_count")
    status = (
        F.when(F.col("kept_degree") == 0, "only_hubs")
        .when(partner_count == 0, "no_partner")
        .when(partner_count < k, "short_list")
        .otherwise("full_list")
    )
    return (
        graph.sites.table.rows.toDF("site_id", "out_degree")
        .join(
            capped_graph.sites.table.rows.toDF("site_id", "kept_degree"),
            "site_id",
            "left",
        )
        .join(
            disable_broadcast(count_search_partners(PairSearch(capped_graph))),
            "site_id",
            "left",
        )
        .fillna(0, ["kept_degree", "partner_count"])
        .withColumn("status", status)
    )


def score_distribution(graph: LinkGraph, buckets: int) -> DataFrame:
    """Return a histogram of pair scores; ``bucket`` b covers ((b - 1) / buckets, b / buckets].

    ``pairs_from_here`` and ``sites_from_here`` count what a threshold at that bucket would retain.
    """

    def score_bucket(intersection_count: Column, union_count: Column) -> Column:
        return F.call_function(
            "div", intersection_count * buckets + union_count - 1, union_count
        ).alias("bucket")

    search = PairSearch(graph)
    intersection_count = F.col("shared")
    union_count = (
        search.codes.degree("site")
        + search.codes.degree("partner")
        - intersection_count
    )
    dfs = [
        graph.spark.range(1, buckets + 1, numPartitions=1).toDF("bucket"),
        compute_score_frequencies(search).select(
            score_bucket(F.col("intersection_count"), F.col("union_count")),
            "pair_count",
        ),
        top_k_partners(search, 1).select(
            score_bucket(intersection_count, union_count), F.lit(1).alias("best")
        ),
    ]
    cumulative_window = Window.orderBy(F.desc("bucket"))
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
        .groupBy(F.col("bucket").cast("int").alias("bucket"))
        .agg(
            _sum_or_zero(F.col("pair_count")).alias("pair_count"),
            F.count("best").alias("sites"),
        )
        .select(
            "bucket",
            "pair_count",
            F.sum("pair_count").over(cumulative_window).alias("pairs_from_here"),
            F.sum("sites").over(cumulative_window).alias("sites_from_here"),
        )
    )


def _sum_or_zero(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0))


def _count(value: int) -> Column:
    return F.lit(value).cast("bigint")
