"""Backfill recommendation lists for sites that have too few similar sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join, disable_broadcast
from colink.operators.ranking import nest_recommendations, top_k_per_group
from colink.sources.scratch import materialize


def backfill_recommendations(
    recommendations: DataFrame, graph: LinkGraph, topics: DataFrame, k: int
) -> DataFrame:
    """Pad each list up to ``k`` entries with the most linked sites, preferring the same topic.

    The output covers every site in the graph and every ``site_id`` in ``topics``, which must have
    one row per site. An extra ``origin`` column labels each entry as similar, topic or popular.
    Only similar entries have a similarity score.

    A list excludes only the site itself and its existing entries, so k + 1 fallbacks always suffice.
    """
    topics = topics.select("site_id", "topic")
    in_degrees = graph.targets.table.named("src_id", "referrers")
    sources = lookup_join(graph.sites.table.rows, in_degrees, "src_id", "left")
    sources = sources.selectExpr(
        "src_id AS site_id", "coalesce(referrers, 0) AS popularity"
    )
    sites = materialize(sources.join(topics, "site_id", "full")).rows

    fallback_df = sites.dropna(subset="popularity")
    popularity_order = [F.desc("popularity"), "site_id"]
    ranked_ids = F.sort_array(F.collect_list(F.struct("rank", "site_id")))["site_id"]
    topic_fallbacks = materialize(
        top_k_per_group(
            fallback_df.dropna(subset="topic"), ["topic"], popularity_order, k + 1
        )
        .groupBy("topic")
        .agg(ranked_ids.alias("of_topic"))
    )
    global_fallbacks = [
        row.site_id
        for row in fallback_df.orderBy(*popularity_order).limit(k + 1).collect()
    ]

    id_array_type = ArrayType(sites.schema["site_id"].dataType)
    tiers = [
        F.col("candidates.similar_site"),
        F.col("of_topic"),
        F.lit(global_fallbacks).cast(id_array_type),
    ]

    def merge_tiers(num_tiers: int) -> Column:
        merged_ids = F.concat(
            *(
                F.coalesce(tier, F.array().cast(id_array_type))
                for tier in tiers[:num_tiers]
            )
        )
        return F.array_remove(F.array_distinct(merged_ids), F.col("site_id"))

    position = F.col("place")
    return (
        lookup_join(sites, topic_fallbacks, "topic", "left")
        .join(
            disable_broadcast(nest_recommendations(recommendations)), "site_id", "left"
        )
        .withColumn("with_topic", F.size(merge_tiers(2)))
        .select(
            "*",
            F.posexplode(F.slice(merge_tiers(3), 1, k)).alias("place", "similar_site"),
        )
        .withColumn("similarity", F.get("candidates", position)["similarity"])
        .select(
            "site_id",
            "similar_site",
            "similarity",
            (position + 1).alias("rank"),
            F.when(F.col("similarity").isNotNull(), "similar")
            .when(position < F.col("with_topic"), "topic")
            .otherwise("popular")
            .alias("origin"),
        )
    )
