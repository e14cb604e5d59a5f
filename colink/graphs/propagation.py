"""Label propagation of editor-assigned topics over the recommendation graph."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join
from colink.sources.scratch import materialize

# Compact the accumulated topic assignments into a single table after this many steps.
_STEPS_PER_TABLE = 32


def propagate_topics(
    recommendations: DataFrame, graph: LinkGraph, directory: DataFrame
) -> DataFrame:
    """Return ``site_id``, ``topic`` and ``round_no`` (the step that assigned it) for every site.

    Editor-assigned topics are step 0. In each later step, every unlabelled site takes the most
    frequent topic among its recommendations, with ties broken by best rank. Both columns are null
    for sites that no topic reaches. A site is labelled as soon as any of its recommendations is, so
    each step only needs the frontier of sites labelled in the previous step.
    """
    sites = graph.sites.table.select(F.col("src_id").alias("site_id"))
    seed_topics = directory.where(F.col("topic").isNotNull()).select("site_id", "topic")
    frontier = materialize(lookup_join(seed_topics, sites, "site_id", "left_semi"))
    pending, assignments = None, []
    for step in count():
        assignments.append(frontier.rows.withColumn("round_no", F.lit(step)))
        if not frontier.count:
            break
        if len(assignments) == _STEPS_PER_TABLE:
            assignments = [materialize(reduce(DataFrame.unionByName, assignments)).rows]
        edges = pending.rows if pending else recommendations.drop("similarity")
        previous = pending
        pending = materialize(lookup_join(edges, frontier, "site_id", "left_anti"))
        if previous:
            previous.discard()
        frontier = materialize(
            lookup_join(
                pending.rows, frontier.named("similar_site", "topic"), "similar_site"
            )
            .repartition("site_id")
            .groupBy("site_id", "topic")
            .agg(F.struct(-F.count("*"), F.min("rank")).alias("standing"))
            .groupBy("site_id")
            .agg(F.min_by("topic", "standing").alias("topic"))
        )
    return sites.rows.join(
        reduce(DataFrame.unionByName, assignments), "site_id", "left"
    )
