"""Predict the probability that two sites with a common link target have the same topic."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.functions.scores import jaccard
from colink.learning.topics import compute_topic_beliefs
from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join, disable_broadcast, estimate_task_count
from colink.operators.overlap import PairSearch
from colink.operators.pairs import compute_pair_overlaps
from colink.operators.parcels import pre_aggregate
from colink.sources.scratch import Table, materialize

FEATURES = [
    "similarity",
    "log_shared",
    "log_smaller",
    "log_larger",
    "agreement",
    "agreement_odds",
]


def rank_pairs(graph: LinkGraph, labels: Table) -> DataFrame:
    """Return ``site_a``, ``site_b``, Jaccard ``similarity`` and ``probability`` for each pair.

    A logistic regression combines link overlap with the agreement between the two sites' inferred
    topics. To avoid label leakage, it is trained on pairs from one half of the labels with topics
    inferred from the other half, so the agreement feature behaves as it will for unlabelled sites.
    """
    is_train = F.xxhash64("src_id") < 0
    train_labels = labels.where(is_train)
    train_df = _build_features(
        graph.of_sites(train_labels),
        compute_topic_beliefs(graph, labels.where(~is_train)),
    )
    for side in "ab":
        train_df = lookup_join(
            train_df,
            train_labels.named(f"site_{side}", f"topic_{side}"),
            f"site_{side}",
        )
    probability = _fit_probability_expr(
        train_df.withColumn("label", F.expr("double(topic_a = topic_b)"))
    )
    return _build_features(graph, compute_topic_beliefs(graph, labels)).select(
        "site_a", "site_b", "similarity", probability.alias("probability")
    )


def with_topic_agreement(pairs: DataFrame, beliefs: DataFrame) -> DataFrame:
    """Add ``agreement``: the probability that topics drawn from the two sites' beliefs match."""
    beliefs_by_site = materialize(_group_beliefs_by_site(beliefs)).select(
        "src_id", F.map_from_entries("beliefs")
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, beliefs_by_site.named(f"site_{side}", side), f"site_{side}", "left"
        )
    return _compared(pairs)


def compute_overlaps_with_agreement(graph: LinkGraph, beliefs: DataFrame) -> DataFrame:
    """Return the result of ``compute_pair_overlaps`` with the ``agreement`` of each pair.

    Beliefs are joined to the links and compared within each target's group, so only one scalar is
    shuffled per pair. Hubs have too many referrers for this, so graphs with hubs fall back to
    joining the beliefs to the pairs.
    """
    search = PairSearch(graph)
    if search.has_hubs:
        return with_topic_agreement(compute_pair_overlaps(graph), beliefs)
    codes = search.codes
    num_pairs = graph.targets.listed_pairs / 2
    sites = codes.table.rows.toDF("src_id", "site")
    sites_with_beliefs = sites.join(
        disable_broadcast(_group_beliefs_by_site(beliefs)), "src_id", "left"
    )
    belief_map = F.map_from_entries("beliefs").alias("beliefs")
    links = search.with_roles(
        graph.edges,
        materialize(sites_with_beliefs).select("src_id", "site", belief_map),
    )
    cooccurrences = (
        links.repartition(estimate_task_count(graph.spark, 2 * num_pairs), "dst_id")
        .groupBy("dst_id")
        .agg(F.collect_list(F.struct("site", "beliefs")).alias("members"))
        .select("members", F.inline("members").alias("site", "a"))
        .select("site", "a", F.inline("members").alias("partner", "b"))
        .where(search.is_ascending())
    )
    pairs = (
        pre_aggregate(_compared(cooccurrences), ["site", "partner"], num_pairs)
        .groupBy("block", "site", "partner")
        .agg(
            F.sum("copies").alias("intersection_count"),
            F.max("agreement").alias("agreement"),
        )
        .withColumns(
            {"degree_a": codes.degree("site"), "degree_b": codes.degree("partner")}
        )
    )
    return codes.decode(pairs, site_a="site", site_b="partner").drop(
        "block", "site", "partner"
    )


def _group_beliefs_by_site(beliefs: DataFrame) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("topic", "belief")))
    return beliefs.groupBy("src_id").agg(entries.alias("beliefs"))


def _compared(pairs: DataFrame) -> DataFrame:
    """Replace the belief maps ``a`` and ``b`` with their dot product, ``agreement``."""
    products = F.transform_values(
        "a", lambda topic, belief: belief * F.try_element_at("b", topic)
    )
    dot_product = F.aggregate(
        F.array_compact(F.map_values(products)), F.lit(0.0), lambda acc, x: acc + x
    )
    # Wrap the sum in a generator so the optimizer does not inline it into every dependent feature.
    agreement = F.explode(F.array(F.coalesce(dot_product, F.lit(0.0))))
    return pairs.withColumn("agreement", agreement).drop("a", "b")


def _build_features(graph: LinkGraph, beliefs: DataFrame) -> DataFrame:
    intersection_count = F.col("intersection_count")
    agreement = F.col("agreement")
    return compute_overlaps_with_agreement(graph, beliefs).withColumns(
        {
            "similarity": jaccard(
                intersection_count, F.col("degree_a"), F.col("degree_b")
            ),
            "log_shared": F.log(intersection_count),
            "log_smaller": F.log(F.least("degree_a", "degree_b")),
            "log_larger": F.log(F.greatest("degree_a", "degree_b")),
            "agreement_odds": F.log((agreement + 0.01) / (1.01 - agreement)),
        }
    )


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit the model and return its probability expression, or a constant if a class is missing."""
    train_table = materialize(
        examples.select("label", *FEATURES), same=F.count_if(F.col("label") == 1)
    )
    if train_table.stats["same"] in (0, train_table.count):
        return F.lit((train_table.stats["same"] + 1) / (train_table.count + 2))
    train_df = train_table.rows.select(
        "label", array_to_vector(F.array(*FEATURES)).alias("features")
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(train_df)
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, FEATURES)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
