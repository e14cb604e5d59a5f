"""Classify sites by topic from their links, using naive Bayes with self-training.

The model is a table of counts per target and topic. Every target is a feature, so the model grows
with the graph and is applied with a join.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colink.functions.scores import quantize_score
from colink.functions.times import utc_midnight
from colink.operators.graph import LinkGraph
from colink.operators.joins import RepeatedLookup, lookup_join, disable_broadcast
from colink.operators.parcels import pre_aggregate
from colink.operators.ranking import top_k_per_group
from colink.sources.scratch import Table, materialize


def get_labels_before(directory: DataFrame, graph: LinkGraph, cutoff: date) -> Table:
    """Return ``src_id`` and ``topic`` for the graph's sites labelled before ``cutoff`` (UTC)."""
    labelled_before_cutoff = F.col("topic").isNotNull() & (
        F.col("labeled_at") < utc_midnight(cutoff)
    )
    labels = directory.where(labelled_before_cutoff).select(
        F.col("site_id").alias("src_id"), "topic"
    )
    return materialize(graph.sites.attach(labels, "left_semi"))


def compute_topic_beliefs(
    graph: LinkGraph, labels: Table, self_training_rounds: int = 1
) -> DataFrame:
    """Return ``src_id``, ``topic`` and ``belief`` for each topic a site has evidence for.

    Beliefs are posterior probabilities and sum to 1 per site. Each self-training round
    pseudo-labels unlabelled sites with their most likely topic, which propagates labels to targets
    that no labelled site links to.
    """
    # Add self-loops so that a site's own topic counts as evidence for its referrers.
    self_loops = graph.sites.table.rows.select(
        "src_id", F.col("src_id").alias("dst_id")
    )
    features = graph.edges.where(F.col("src_id") != F.col("dst_id")).unionByName(
        self_loops
    )
    topic_counts = materialize(
        labels.rows.groupBy("topic").count(), labelled=F.sum("count")
    )
    priors = topic_counts.select(
        "topic", (F.col("count") / topic_counts.stats["labelled"]).alias("prior")
    )

    with (
        RepeatedLookup(features, graph.sites.table.rows) as src_lookup,
        RepeatedLookup(features, graph.targets.table.rows) as dst_lookup,
    ):

        def fit_predict(train_labels: Table) -> DataFrame:
            return _compute_posterior(
                src_lookup.join(train_labels), dst_lookup, priors, graph.link_count
            )

        beliefs = fit_predict(labels)
        for _ in range(self_training_rounds):
            pseudo_labels = lookup_join(
                _select_most_likely_topic(beliefs, "block"),
                labels,
                "src_id",
                "left_anti",
            )
            beliefs = fit_predict(materialize(labels.rows.unionByName(pseudo_labels)))
        return materialize(beliefs.drop("block")).rows


def predict_topics(graph: LinkGraph, labels: Table) -> DataFrame:
    """Return each ``site_id`` with its ``predicted_topic``, defaulting to the most common topic."""
    most_common = (
        labels.rows.groupBy("topic").count().orderBy(F.desc("count"), "topic").first()
    )
    fallback = F.lit(most_common.topic if most_common else None)
    predictions = disable_broadcast(
        _select_most_likely_topic(compute_topic_beliefs(graph, labels))
    )
    return graph.sites.table.rows.join(predictions, "src_id", "left").select(
        F.col("src_id").alias("site_id"),
        F.coalesce("topic", fallback).alias("predicted_topic"),
    )


def _compute_posterior(
    labelled_links: DataFrame,
    dst_lookup: RepeatedLookup,
    priors: Table,
    link_count: int,
) -> DataFrame:
    """Compute topic posteriors, smoothed with one pseudocount per target split by topic prior."""
    partial_counts = pre_aggregate(
        labelled_links.select("dst_id", "topic"), ["dst_id"], link_count
    )
    counts = partial_counts.groupBy("block", "dst_id", "topic").agg(
        F.sum("copies").alias("count")
    )
    model = materialize(counts.drop("block"))
    feature_counts = pre_aggregate(
        dst_lookup.join(model).select("src_id", "topic", "count"),
        ["src_id"],
        link_count,
    )
    log_likelihood = F.col("copies") * F.log1p(F.col("count") / F.col("prior"))
    site_window = Window.partitionBy("block", "src_id")
    score = F.col("score")
    return (
        lookup_join(feature_counts, priors, "topic")
        .groupBy("block", "src_id", "topic")
        .agg((F.sum(log_likelihood) + F.log(F.max("prior"))).alias("score"))
        .withColumn("score", F.exp(score - F.max(score).over(site_window)))
        .select(
            "block",
            "src_id",
            "topic",
            (score / F.sum(score).over(site_window)).alias("belief"),
        )
    )


def _select_most_likely_topic(beliefs: DataFrame, *partition_cols: str) -> DataFrame:
    order_by = [quantize_score(F.col("belief")).desc(), "topic"]
    return top_k_per_group(beliefs, [*partition_cols, "src_id"], order_by, 1).select(
        "src_id", "topic"
    )
