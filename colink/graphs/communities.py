"""Louvain community detection (Blondel, 2008) on the weighted recommendation graph.

Each node repeatedly moves to the neighbouring community with the highest modularity gain. Each
community is then collapsed into one node, and the process repeats on the coarsened graph.

Nodes are hash-partitioned into blocks, and each block holds all weighted edges (``ties``) of its
nodes for the duration of a level. A sweep does not shuffle edges: it only sends each node's
community label, once to each block in which the node has neighbours.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from colink.functions.draws import hash_uniform
from colink.operators import parcels
from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join, estimate_task_count
from colink.operators.numbering import add_row_numbers
from colink.operators.parcels import PACKED_SCHEMA, BlockTables, hash_to_block
from colink.operators.ranking import explode_both_orders
from colink.sources.scratch import Table, scratch_scope, materialize

# If all nodes moved at once, neighbours would oscillate between each other's communities.
MOVE_PROBABILITY = 0.7
# A sweep may make no progress by chance, so a level ends after this many consecutive idle sweeps.
MAX_IDLE_SWEEPS = 2

_NODES_SCHEMA = "block int, nodes array<bigint>, volumes array<bigint>"
_LAYOUT_SCHEMA = (
    f"{_NODES_SCHEMA}, ties binary, routes binary, volume bigint, tie_count bigint"
)
_LABELS_SCHEMA = f"{_NODES_SCHEMA}, labels array<bigint>, part double"


def find_communities(
    recommendations: DataFrame, graph: LinkGraph, tolerance: float = 0.002
) -> DataFrame:
    """Return ``site_id``, ``community_id`` (smallest member id) and ``community_size`` per site.

    An edge's weight is the sum of the similarities in both directions. Sweeps, and then levels,
    repeat until the modularity gain falls below ``tolerance``. Weights are scaled to integer
    millionths, which makes the result independent of summation order.
    """
    if tolerance <= 0:
        raise ValueError(f"the tolerance must be above 0, not {tolerance}")
    weight = F.ceil(F.col("similarity") * 1e6).alias("weight")
    weighted_pairs = materialize(
        recommendations.select("site_id", "similar_site", weight).dropna()
    )
    edges = weighted_pairs.rows.toDF("node", "other", "weight")
    members = graph.sites.table.rows.selectExpr("src_id AS site_id", "src_id AS node")
    if not isinstance(edges.schema["node"].dataType, IntegralType):
        edges, members = _encode_node_ids(edges, members)
    id_type = edges.schema["node"].dataType
    blocks = estimate_task_count(graph.spark, 2 * weighted_pairs.count)
    edges = edges.select(*(F.col(name).cast("bigint") for name in edges.columns))
    edges = edges.select(explode_both_orders("node", "other"), "weight")
    level = _Level(
        parcels.pack_by_block(edges, partial(_partition_edges, blocks)), blocks, id_type
    )

    seeds = count()
    while level and level.tie_count:
        with level:
            labels, gain = level.move_nodes(seeds, tolerance)
            node_labels = materialize(
                labels.rows.select(F.inline(F.arrays_zip("nodes", "labels")))
            )
            members = materialize(_apply_labels(members, node_labels, "node")).rows
            level = level.merged(labels) if gain >= tolerance else None

    communities = materialize(
        members.groupBy("node").agg(
            F.min("site_id").alias("community_id"), F.count("*").alias("community_size")
        )
    )
    return lookup_join(members, communities, "node", load=F.col("community_size")).drop(
        "node"
    )


class _Level:
    """The graph at one Louvain level, built from packed edges and cached inside a ``with`` block.

    The graph and its label tables have one row per block, with arrays aligned to ``nodes``.
    """

    def __init__(self, ties: DataFrame, blocks: int, id_type: DataType):
        self._blocks, self._id_type = blocks, id_type
        self._layout = materialize(
            parcels.shuffle_and_apply(
                ties, blocks, partial(_build_block_layout, blocks), _LAYOUT_SCHEMA
            ),
            total=F.sum("volume"),
            ties=F.sum("tie_count"),
        )
        self._arranged = self._layout.rows.repartition(blocks, "block")
        self.tie_count = self._layout.stats["ties"]

    def __enter__(self) -> None:
        self._arranged.persist().count()

    def __exit__(self, *exc_info) -> None:
        self._arranged.unpersist()

    def move_nodes(self, seeds: Iterator[int], tolerance: float) -> tuple[Table, float]:
        """Sweep from singleton communities and return the best labels and their modularity gain."""
        labels = self._layout.select(
            "block", "nodes", "volumes", F.col("nodes").alias("labels")
        )
        best_labels = labels
        modularities = []
        idle_sweeps = 0
        with scratch_scope() as scope:
            while idle_sweeps < MAX_IDLE_SWEEPS:
                next_labels = self._sweep(labels, next(seeds))
                modularities.append(round(next_labels.stats["modularity"], 9))
                gain = modularities[-1] - max(modularities[:-1], default=-math.inf)
                idle_sweeps = idle_sweeps + 1 if gain < tolerance else 0
                if gain > 0:
                    best_labels = labels
                labels = next_labels
            if best_labels.path in scope.tables:
                scope.keep(best_labels)
        return best_labels, max(modularities) - modularities[0]

    def merged(self, labels: Table) -> "_Level":
        """Build the next level by collapsing each community into one node."""
        blocks = estimate_task_count(self._arranged.sparkSession, self.tie_count)
        coarsen = partial(_coarsen_edges, blocks)
        edges = self._per_block(
            ["volumes", "ties"], self._announced(labels), coarsen, PACKED_SCHEMA
        )
        return _Level(edges, blocks, self._id_type)

    def _sweep(self, labels: Table, seed: int) -> Table:
        """Run one round of node moves and return the updated labels.

        The same pass computes the ``modularity`` of the input labels. It excludes self-loops,
        whose contribution is unaffected by moves.
        """
        move_mask = F.transform(
            "nodes",
            lambda node: hash_uniform(node.cast(self._id_type), seed)
            < MOVE_PROBABILITY,
        )
        columns = ["nodes", "volumes", "ties", move_mask.alias("moves")]
        select_labels = partial(_select_best_labels, self._layout.stats["total"])
        next_labels = self._per_block(
            columns, self._announced(labels), select_labels, _LABELS_SCHEMA
        )
        return materialize(next_labels, modularity=F.sum("part"))

    def _announced(self, labels: Table) -> DataFrame:
        """Return packed messages with each block's neighbour labels and those labels' volumes."""
        requests = parcels.pack_by_block(
            labels.rows.select("block", "labels", "volumes"),
            partial(_request_label_volumes, self._blocks),
        )
        volumes = parcels.shuffle_and_apply(
            requests, self._blocks, _aggregate_label_volumes, PACKED_SCHEMA
        )
        labels_and_volumes = volumes.unionByName(
            labels.rows.select("block", "labels"), allowMissingColumns=True
        )
        return self._per_block(
            ["routes"], labels_and_volumes, _send_labels, PACKED_SCHEMA
        )

    def _per_block(
        self,
        columns: list[Column | str],
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        grouped_layout = self._arranged.select("block", *columns).groupBy("block")
        grouped_messages = messages.repartition(self._blocks, "block").groupBy("block")
        return grouped_layout.cogroup(grouped_messages).applyInArrow(
            lambda left, right: func(left, right), schema
        )


def _partition_edges(blocks: int, ties: pa.Table) -> BlockTables:
    ties = _sum_edge_weights(ties)
    return parcels.split_by_block(ties, hash_to_block(ties["node"].to_numpy(), blocks))


def _build_block_layout(blocks: int, block: int, ties: pa.Table) -> Iterator[pa.Table]:
    """Build the layout row for one block.

    Each edge stores its source as ``place``, an index into the block's nodes, and its destination
    as ``slot``, an index into the received labels, which are ordered by sender and node. ``routes``
    records which blocks need which local labels. Each node gets a zero-weight self-loop, so that
    its current community is always a candidate.
    """
    src, dst, weight = _to_numpy_columns(_sum_edge_weights(ties))
    nodes, node_idx, volumes = _sum_by_key(src, weight)
    not_self_loop = src != dst
    node_idx = np.append(node_idx[not_self_loop], np.arange(len(nodes)))
    weight = np.append(weight[not_self_loop], np.zeros_like(nodes))
    neighbours, inverse = np.unique(
        np.append(dst[not_self_loop], nodes), return_inverse=True
    )
    neighbour_blocks = hash_to_block(neighbours, blocks)
    slots = np.argsort(np.argsort(neighbour_blocks, kind="stable"))
    ties = pa.table(
        {"place": node_idx, "slot": slots[inverse], "weight": weight}
    ).sort_by("place")
    routes = np.sort(neighbour_blocks[inverse] * len(nodes) + node_idx)
    yield _make_block_row(
        block,
        nodes=nodes,
        volumes=volumes,
        ties=parcels.encode(ties),
        routes=parcels.encode(pa.table({"route": routes[parcels.run_starts(routes)]})),
        volume=volumes.sum(),
        tie_count=len(ties),
    )


def _request_label_volumes(blocks: int, rows: pa.Table) -> BlockTables:
    for row in rows.to_batches(1):
        labels, _, volumes = _sum_by_key(_array(row, "labels"), _array(row, "volumes"))
        requester = np.full(len(labels), _get_block_id(row))
        partial_volumes = pa.table(
            {"label": labels, "volume": volumes, "asker": requester}
        )
        yield from parcels.split_by_block(
            partial_volumes, hash_to_block(labels, blocks)
        )


def _aggregate_label_volumes(_: int, parts: pa.Table) -> Iterator[pa.Table]:
    label, volume, requester = _to_numpy_columns(parts)
    _, inverse, volumes = _sum_by_key(label, volume)
    yield parcels.pack(
        parcels.split_by_block(
            pa.table({"label": label, "volume": volumes[inverse]}), requester
        )
    )


def _send_labels(own: pa.Table, known: pa.Table) -> pa.Table:
    labels = _array(known.select(["labels"]).drop_null(), "labels")
    sorted_labels, volumes = _to_numpy_columns(
        parcels.unpack(known["parcel"].drop_null()).sort_by("label")
    )
    volumes = volumes[np.searchsorted(sorted_labels, labels)]
    receiver, node_idx = np.divmod(
        *_to_numpy_columns(parcels.decode(own["routes"][0])), len(labels)
    )
    sender = np.full(len(node_idx), _get_block_id(own))
    messages = pa.table(
        {"sender": sender, "label": labels[node_idx], "volume": volumes[node_idx]}
    )
    return parcels.pack(parcels.split_by_block(messages, receiver))


def _select_best_labels(total: int, own: pa.Table, news: pa.Table) -> pa.Table:
    """Assign each moving node the label with the highest gain, breaking ties by largest label."""
    sender, labels, label_volumes = _to_numpy_columns(
        parcels.unpack(news["parcel"]).sort_by("sender")
    )
    label_ids, first_idx, labels = np.unique(
        labels, return_index=True, return_inverse=True
    )
    label_volumes = label_volumes[first_idx]
    local_labels = labels[sender == _get_block_id(own)]
    volumes = _array(own, "volumes")
    move_mask = _array(own, "moves")
    src_idx, slots, weights = _to_numpy_columns(parcels.decode(own["ties"][0]))

    best_labels = local_labels.copy()
    partial_modularity = 0.0
    for chunk in parcels.pieces(src_idx):
        candidates, _, label_weight = _sum_by_key(
            src_idx[chunk] * len(label_ids) + labels[slots[chunk]], weights[chunk]
        )
        node_idx, label = np.divmod(candidates, len(label_ids))
        is_current = label == local_labels[node_idx]
        volume_ratio = volumes[node_idx] / total
        partial_modularity += (
            (label_weight - volume_ratio * label_volumes[label]) / total
        )[is_current].sum()
        gain = label_weight - volume_ratio * (
            label_volumes[label] - is_current * volumes[node_idx]
        )
        group_starts = parcels.run_starts(node_idx)
        is_best = (
            gain == np.maximum.reduceat(gain, group_starts)[node_idx - node_idx[0]]
        )
        best_labels[node_idx[group_starts]] = np.maximum.reduceat(
            np.where(is_best, label, -1), group_starts
        )
    labels = label_ids[np.where(move_mask, best_labels, local_labels)]
    return _make_block_row(
        _get_block_id(own),
        nodes=_array(own, "nodes"),
        volumes=volumes,
        labels=labels,
        part=partial_modularity,
    )


def _coarsen_edges(blocks: int, own: pa.Table, news: pa.Table) -> pa.Table:
    """Return packed edges between labels. A node's remaining volume becomes a label self-loop."""
    sender, labels, _ = _to_numpy_columns(
        parcels.unpack(news["parcel"]).sort_by("sender")
    )
    local_labels = labels[sender == _get_block_id(own)]
    node_idx, slot, weight = _to_numpy_columns(parcels.decode(own["ties"][0]))
    *_, external_weight = _sum_by_key(node_idx, weight)
    edges = {
        "node": np.append(local_labels[node_idx], local_labels),
        "other": np.append(labels[slot], local_labels),
        "weight": np.append(weight, _array(own, "volumes") - external_weight),
    }
    return parcels.pack(_partition_edges(blocks, pa.table(edges)))


def _sum_edge_weights(ties: pa.Table) -> pa.Table:
    src, dst, weight = _to_numpy_columns(
        ties.sort_by([("node", "ascending"), ("other", "ascending")])
    )
    group_starts = parcels.run_starts(src, dst)
    columns = [
        src[group_starts],
        dst[group_starts],
        np.add.reduceat(weight, group_starts),
    ]
    return pa.table(columns, ties.column_names)


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, each row's index into them, and the exact integer sum per key."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(unique_keys), np.int64)
    np.add.at(sums, inverse, values)
    return unique_keys, inverse, sums


def _to_numpy_columns(rows: pa.Table) -> list[np.ndarray]:
    return [column.to_numpy() for column in rows.columns]


def _make_block_row(block: int, **values) -> pa.Table:
    columns = {name: [value] for name, value in values.items()}
    return pa.table({"block": pa.array([block], pa.int32()), **columns})


def _get_block_id(row: pa.Table) -> int:
    return row["block"][0].as_py()


def _array(row: pa.Table, name: str) -> np.ndarray:
    return row[name][0].values.to_numpy(zero_copy_only=False)


def _encode_node_ids(
    ties: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Encode node ids as integers, preserving their sort order."""
    ids = ties.select(F.explode(F.array("node", "other")).alias("node"))
    id_mapping = add_row_numbers(ids.union(members.select("node")).distinct(), ["node"])

    def encode_column(rows: DataFrame, column: str) -> DataFrame:
        numbered = lookup_join(rows, id_mapping.named(column, "number"), column)
        return numbered.withColumn(column, F.col("number")).select(*rows.columns)

    return encode_column(encode_column(ties, "node"), "other"), encode_column(
        members, "node"
    )


def _apply_labels(rows: DataFrame, labels: Table, column: str) -> DataFrame:
    labelled = lookup_join(rows, labels.named(column, "label"), column, "left")
    return labelled.withColumn(column, F.coalesce("label", column)).drop("label")
