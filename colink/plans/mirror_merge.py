"""Shrink the graph for later runs by merging each cluster of mirror sites into one site."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink.graphs.components import find_similarity_clusters
from colink.operators.edges import LINK_COLUMNS
from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join
from colink.sources.scratch import scratch_scope, materialize
from colink.sources.tables import write_table


@scratch_scope()
def merge_mirrors(
    links: DataFrame,
    families_path: str,
    edges_path: str,
    threshold: float | Fraction = 0.8,
    min_targets: int = 5,
) -> DataFrame:
    """Map both endpoints of each link to their family's smallest id and return the written edges.

    Two sites are mirrors if each has at least ``min_targets`` targets and their Jaccard index is at
    least ``threshold``. A family is a connected component of mirrors. Writes ``site_id`` and
    ``canonical_id`` of every member to ``families_path``. Writes ``src_id``, ``dst_id`` and the
    ``link_count`` of distinct original links to ``edges_path``; links within a family are kept as
    self-links.
    """
    graph = LinkGraph.from_table(links)
    eligible_graph = graph.of_sites(graph.sites.above(min_targets - 1).table)
    clusters = find_similarity_clusters(eligible_graph, threshold).where(
        F.col("cluster_size") > 1
    )
    canonical_ids = materialize(
        clusters.select("site_id", F.col("cluster_id").alias("canonical_id"))
    )
    write_table(canonical_ids.rows, families_path)

    edges = graph.edges
    for endpoint in LINK_COLUMNS:
        edges = lookup_join(
            edges, canonical_ids.named(endpoint, "canonical_id"), endpoint, "left"
        )
        edges = edges.withColumn(endpoint, F.coalesce("canonical_id", endpoint)).drop(
            "canonical_id"
        )
    return write_table(
        edges.groupBy(*LINK_COLUMNS).agg(F.count("*").alias("link_count")), edges_path
    )
