"""Exact comparison of whole link sets: for given pairs, and to find equal sets."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join, tiled_join
from colink.sources.scratch import Table, materialize

# What a shared target adds to the overlap of two sites. Without one, each counts 1.
WeightFn = Callable[[Column], Column]


def array_weight_sum(targets: Column, weight: WeightFn | None) -> Column:
    """The summed weight of an array of targets."""
    if weight is None:
        return F.array_size(targets).cast("bigint")
    return F.aggregate(
        targets, F.lit(0.0), lambda total, target: total + weight(target)
    )


def group_weight_sum(weight: WeightFn | None) -> Column:
    """The summed weight of the ``dst_id`` in a group of rows."""
    return F.count("*") if weight is None else F.sum(weight(F.col("dst_id")))


def with_link_set(rows: DataFrame, graph: LinkGraph, site: str) -> DataFrame:
    """Add ``<site>_degree`` and ``<site>_targets``. The degree is 0 for a site without links."""
    sets = graph.link_sets.named(site, f"{site}_degree", f"{site}_targets")
    return lookup_join(rows, sets, site, "left").fillna(0, [f"{site}_degree"])


def count_common_targets(
    pairs: DataFrame,
    graph: LinkGraph,
    left: str,
    right: str,
    weight: WeightFn | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Add ``common``, the overlap of two sites' link sets, and the two degrees, to distinct pairs.

    Short sets are intersected as arrays. A long set is never loaded: the other site's targets are
    looked up in it. Pairs that fail the condition ``keep`` are dropped as soon as that is known.
    """
    keep = F.lit(True) if keep is None else keep
    for site in (left, right):
        if f"{site}_targets" not in pairs.columns:
            pairs = with_link_set(pairs, graph, site)
    arrays = [f"{left}_targets", f"{right}_targets"]
    either_empty = F.least(f"{left}_degree", f"{right}_degree") == 0
    common = F.when(either_empty, 0).otherwise(
        array_weight_sum(F.array_intersect(*arrays), weight)
    )
    # Behind a generator, the intersection is not copied into each later filter that uses it.
    compared = pairs.withColumn("common", F.explode(F.array(common))).drop(*arrays)
    if not graph.has_long_sets:
        return compared.where(keep)

    is_open = F.col("common").isNull()
    compared = materialize(
        compared.where(is_open | keep), open_pairs=F.count_if(is_open)
    )
    if not compared.stats["open_pairs"]:
        return compared.rows
    open_pairs = compared.rows.where(is_open).drop("common")
    counts = (
        find_common_targets(open_pairs, graph, left, right)
        .groupBy(left, right)
        .agg(group_weight_sum(weight).alias("common"))
    )
    settled = open_pairs.join(counts, [left, right], "left").fillna(0, ["common"])
    return compared.rows.where(~is_open).unionByName(settled.where(keep))


def find_common_targets(
    pairs: DataFrame, graph: LinkGraph, left: str, right: str
) -> DataFrame:
    """One row per pair and shared ``dst_id``, from stored pairs that carry both degrees.

    Only the smaller set of a pair is expanded, so a huge site costs no more than its partner.
    """
    left_is_smaller = F.col(f"{left}_degree") <= F.col(f"{right}_degree")
    sides = pairs.withColumns(
        {
            "smaller": F.when(left_is_smaller, F.col(left)).otherwise(F.col(right)),
            "larger": F.when(left_is_smaller, F.col(right)).otherwise(F.col(left)),
        }
    )
    probes = tiled_join(sides, graph.edges.toDF("smaller", "dst_id"), "smaller")
    found = probes.join(
        graph.edges.toDF("larger", "dst_id"), ["larger", "dst_id"], "left_semi"
    )
    return found.drop("smaller", "larger")


def group_mirrors(graph: LinkGraph) -> Table:
    """Group the sites with exactly equal link sets; a site without a mirror is a group of one.

    Columns: ``src_id``, ``group_id`` (the smallest member), ``group_size``, ``out_degree``.

    A short set is its own key. Long sets are keyed by a digest and then checked link by link; a
    collision only causes another attempt with another digest.
    """
    for seed in count():
        keyed = _with_digest(graph, seed).select(
            "src_id",
            "out_degree",
            F.struct("out_degree", "targets", "digest").alias("content"),
        )
        shared_contents = materialize(
            keyed.groupBy("content")
            .agg(F.min("src_id").alias("group_id"), F.count("*").alias("group_size"))
            .where(F.col("group_size") > 1),
            by_digest=F.count("content.digest"),
        )
        groups = materialize(
            lookup_join(
                keyed, shared_contents, "content", "left", load=F.col("group_size")
            ).select(
                "src_id",
                F.coalesce("group_id", "src_id").alias("group_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                "out_degree",
            )
        )
        if not shared_contents.stats["by_digest"] or _verify_mirror_groups(
            graph, groups
        ):
            return groups


def select_representatives(groups: Table) -> Table:
    """The smallest member of each group of mirrors."""
    return groups.where(F.col("src_id") == F.col("group_id"))


def set_digest(seed: int) -> Column:
    """An aggregate over ``dst_id`` that depends only on the set of its values."""
    return F.bit_xor(F.xxhash64(F.lit(seed), "dst_id"))


def _with_digest(graph: LinkGraph, seed: int) -> DataFrame:
    sets = graph.link_sets
    if not graph.has_long_sets:
        return sets.rows.withColumn("digest", F.lit(None).cast("array<bigint>"))
    is_long = F.col("targets").isNull()
    digests = (
        lookup_join(
            graph.edges, sets.where(is_long), "src_id", load=F.col("out_degree")
        )
        .groupBy("src_id", "out_degree")
        .agg(F.array(set_digest(2 * seed), set_digest(2 * seed + 1)).alias("digest"))
    )
    return sets.rows.where(~is_long).unionByName(digests, allowMissingColumns=True)


def _verify_mirror_groups(graph: LinkGraph, groups: Table) -> bool:
    """Whether every link of a member is also a link of its group's smallest member."""
    followers = groups.where(F.col("src_id") != F.col("group_id"))
    claimed = lookup_join(graph.edges, followers, "src_id", load=F.col("out_degree"))
    actual = graph.edges.toDF("group_id", "dst_id")
    return claimed.join(actual, ["group_id", "dst_id"], "left_anti").isEmpty()
