"""Bipartite k-core: the subgraph whose sites and targets have enough links for reliable scores."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.graphs.components import connected_components
from colink.operators.edges import LINK_COLUMNS
from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join
from colink.sources.scratch import Table, materialize

# If pruning has not converged after this many iterations, assume removals cascade along chains.
CHAIN_CHECK_INTERVAL = 12


def find_dense_core(
    graph: LinkGraph, min_targets: int, min_referrers: int
) -> DataFrame:
    """Return the largest set of links in which every site and target meets its minimum degree.

    The edge table is never rewritten. A node table covering both sites and targets tracks each
    node's ``slack``, the number of links it can still lose. Each iteration removes the nodes with
    negative slack and decrements the slack of their neighbours.
    """
    degree = F.col("degree")
    sites = graph.sites.table.rows.toDF("src_id", "degree")
    targets = graph.targets.table.rows.toDF("dst_id", "degree")
    nodes = _store_nodes(
        sites.withColumn("slack", degree - min_targets).unionByName(
            targets.withColumn("slack", degree - min_referrers),
            allowMissingColumns=True,
        )
    )

    for iteration in count(1):
        if not nodes.stats["weak"]:
            break
        if iteration % CHAIN_CHECK_INTERVAL == 0:
            nodes = _store_nodes(_mark_cascading_removals(graph.edges, nodes))
        previous = nodes
        nodes = _store_nodes(_prune_low_degree_nodes(graph.edges, nodes))
        previous.discard()
    return _filter_links_by_nodes(graph.edges, nodes)


def _store_nodes(nodes: DataFrame) -> Table:
    return materialize(nodes, weak=F.count_if(F.col("slack") < 0))


def _links_at(edges: DataFrame, nodes: Table, end: str) -> DataFrame:
    return lookup_join(
        edges, nodes.select(end, "degree"), end, "left_semi", load=F.col("degree")
    )


def _filter_links_by_nodes(edges: DataFrame, nodes: Table) -> DataFrame:
    return _links_at(_links_at(edges, nodes, "src_id"), nodes, "dst_id").select(
        *LINK_COLUMNS
    )


def _prune_low_degree_nodes(edges: DataFrame, nodes: Table) -> DataFrame:
    pruned_nodes = nodes.where("slack < 0")
    slack_entries = nodes.rows.where("slack >= 0")
    for end, other_end in (LINK_COLUMNS, LINK_COLUMNS[::-1]):
        decrements = _links_at(edges, pruned_nodes, end).select(
            other_end, F.lit(-1).alias("slack")
        )
        slack_entries = slack_entries.unionByName(decrements, allowMissingColumns=True)
    updated_nodes = slack_entries.groupBy(*LINK_COLUMNS).agg(
        F.max("degree").alias("degree"), F.sum("slack").alias("slack")
    )
    return updated_nodes.where(F.col("degree").isNotNull())


def _mark_cascading_removals(edges: DataFrame, nodes: Table) -> DataFrame:
    """Mark whole components of zero-slack nodes for removal, since one removal cascades to all."""

    def node_key(*id_columns: str) -> Column:
        ids = (
            F.when(F.lit(end in id_columns), F.col(end)).alias(end)
            for end in LINK_COLUMNS
        )
        return F.struct(*ids)

    no_slack_links = _filter_links_by_nodes(edges, nodes.where("slack <= 0"))
    roots = connected_components(
        no_slack_links.select(node_key("src_id"), node_key("dst_id")).toDF("a", "b")
    )
    with_roots = lookup_join(
        nodes.rows.withColumn("node", node_key(*LINK_COLUMNS)), roots, "node", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    pruned_roots = materialize(
        with_roots.where("slack < 0").select("root", F.lit(-1).alias("fate")).distinct()
    )
    marked = lookup_join(with_roots, pruned_roots, "root", "left")
    return marked.select(
        *LINK_COLUMNS, "degree", F.coalesce("fate", "slack").alias("slack")
    )
