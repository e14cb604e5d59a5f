"""Site importance scores from PageRank and HITS. Every source or target id is a node."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.operators.graph import LinkGraph
from colink.operators.joins import RepeatedLookup
from colink.sources.scratch import Table, materialize


def pagerank(
    graph: LinkGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``site_id`` and ``pagerank``, summing to 1. Dangling nodes spread rank uniformly."""
    degree = F.col("out_degree")
    rank = F.col("pagerank")
    sites = graph.sites.table.rows
    targets = graph.targets.table.rows.selectExpr("dst_id AS src_id")
    endpoints = sites.unionByName(targets, allowMissingColumns=True)
    nodes = materialize(
        endpoints.groupBy("src_id").agg(F.max(degree).alias("out_degree"))
    )
    uniform_rank = 1 / max(nodes.count, 1)

    def materialize_ranks(ranks: DataFrame) -> Table:
        return materialize(ranks, stranded=F.sum(F.when(degree.isNull(), rank)))

    ranks = materialize_ranks(nodes.rows.withColumn("pagerank", F.lit(uniform_rank)))
    with RepeatedLookup(graph.edges, sites) as links:
        for _ in range(iterations):
            base_rank = uniform_rank * (
                1 - damping + damping * (ranks.stats["stranded"] or 0)
            )
            contributions = (
                links.join(ranks).select("dst_id", rank / degree).toDF("src_id", "flow")
            )
            incoming_rank = F.coalesce(F.sum("flow"), F.lit(0.0))
            updated = (
                contributions.unionByName(nodes.rows, allowMissingColumns=True)
                .groupBy("src_id")
                .agg(
                    F.max(degree).alias("out_degree"),
                    (base_rank + damping * incoming_rank).alias("pagerank"),
                )
            )
            previous, ranks = ranks, materialize_ranks(updated)
            previous.discard()
    return ranks.rows.select(F.col("src_id").alias("site_id"), "pagerank")


def compute_hits(graph: LinkGraph, iterations: int = 10) -> DataFrame:
    """Return ``site_id``, ``authority`` and ``list_score`` from HITS (Kleinberg, 1999).

    ``list_score`` is the HITS hub score: a good hub links to good authorities, and a good authority
    is linked from good hubs. Each score column sums to 1.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")

    def materialize_scores(scores: DataFrame) -> Table:
        return materialize(scores, total=F.sum("score"))

    def normalize(scores: Table) -> Column:
        return F.col("score") / (scores.stats["total"] or 1)

    def propagate(links: RepeatedLookup, scores: Table, receiver_column: str) -> Table:
        score_sum = F.sum(normalize(scores)).alias("score")
        return materialize_scores(
            links.join(scores).groupBy(receiver_column).agg(score_sum)
        )

    sites = graph.sites.table.rows
    targets = graph.targets.table.rows
    hub_scores = materialize_scores(sites.select("src_id", F.lit(1.0).alias("score")))
    authority_scores = None
    with RepeatedLookup(graph.edges, sites) as out_links, RepeatedLookup(
        graph.edges, targets
    ) as in_links:
        for _ in range(iterations):
            stale_tables = filter(None, (hub_scores, authority_scores))
            authority_scores = propagate(out_links, hub_scores, "dst_id")
            hub_scores = propagate(in_links, authority_scores, "src_id")
            for table in stale_tables:
                table.discard()
    authority_df = authority_scores.rows.select(
        "dst_id", normalize(authority_scores)
    ).toDF("site_id", "authority")
    hub_df = hub_scores.rows.select("src_id", normalize(hub_scores)).toDF(
        "site_id", "list_score"
    )
    return authority_df.join(hub_df, "site_id", "full").fillna(
        0.0, ["authority", "list_score"]
    )
