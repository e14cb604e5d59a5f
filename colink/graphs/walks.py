"""Multi-hop recommendations from random walks on the recommendation graph.

Nearby start nodes reach many of the same sites, so they are partitioned into blocks by
neighbourhood. Each block receives one copy of the adjacency lists its walks can reach. The walks,
which far outnumber those lists, are computed within the block's task and are never shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink import limits
from colink.operators.joins import (
    lookup_join,
    deterministic_salt,
    salt_count,
    estimate_task_count,
)
from colink.operators.ranking import validate_k
from colink.sources.scratch import Table, materialize
from colink.sources.shipping import ship_package

# These settings control shuffle volume and memory use. They do not affect the results.
_LEADER_JUMPS = 2
_WALK_BATCH_SIZE = 1_000_000


def recommend_by_walks(recommendations: DataFrame, k: int, moves: int = 3) -> DataFrame:
    """Return the top ``k`` per site as ``site_id``, ``similar_site``, ``score`` and ``rank``.

    A walk moves to a recommended site with probability proportional to its similarity. The score is
    p1/2 + p2/4 + ..., where pn is the exact probability of being at that site after n moves. The
    recommendation lists are short, so each start node reaches a bounded number of sites regardless
    of their popularity.
    """
    validate_k(k)
    if moves < 1:
        raise ValueError(f"a walk needs at least one move, not {moves}")
    adjacency = materialize(
        recommendations.groupBy(F.col("site_id").alias("at")).agg(
            F.collect_list(F.struct("similar_site", "similarity")).alias("options"),
            F.sum("similarity").alias("total"),
        ),
        longest=F.max(F.size("options")),
    )
    max_degree = adjacency.stats["longest"] or 1
    members = _blocks(adjacency, rows_per_start=max_degree ** (moves - 1) + k)
    members = members.withColumn("starts", F.lit(True))
    for _ in range(moves - 1):
        self_and_neighbours = F.concat(F.array("at"), "options.similar_site")
        members = (
            lookup_join(members, adjacency, "at")
            .select(
                "block",
                "starts",
                F.posexplode(self_and_neighbours).alias("place", "at"),
            )
            .groupBy("block", "at")
            .agg(F.expr("bool_or(starts AND place = 0) AS starts"))
        )
    starts_per_batch = max(1, _WALK_BATCH_SIZE // max_degree**moves)

    def process_block(block: pa.Table) -> pa.Table:
        return _compute_block_top_k(block, k, moves, starts_per_batch)

    ship_package(recommendations.sparkSession)
    output_template = recommendations.selectExpr(
        "site_id", "similar_site", "0D AS score", "1 AS rank"
    )
    blocks = lookup_join(members, adjacency, "at").groupBy("block")
    return blocks.applyInArrow(process_block, output_template.schema.toNullable())


def _blocks(adjacency: Table, rows_per_start: int) -> DataFrame:
    """Assign a ``block`` to each site (``at``) by following the neighbour with the minimum hash."""
    self_and_neighbours = F.concat(F.array("at"), "options.similar_site")
    hashed = F.transform(
        self_and_neighbours, lambda site: F.struct(F.xxhash64(site), site.alias("site"))
    )
    leaders = materialize(
        adjacency.rows.select("at", F.array_min(hashed)["site"].alias("leader"))
    )
    for _ in range(_LEADER_JUMPS):
        next_leaders = lookup_join(
            leaders.rows, leaders.named("leader", "next"), "leader", "left"
        )
        leaders = materialize(
            next_leaders.select("at", F.coalesce("next", "leader").alias("leader"))
        )

    num_salts = salt_count(F.count("*") * rows_per_start, limits.HOT_KEY_ROWS).alias(
        "slices"
    )
    hot_leaders = materialize(
        leaders.rows.groupBy("leader").agg(num_salts).where(F.col("slices") > 1)
    )
    num_blocks = F.lit(
        estimate_task_count(
            adjacency.rows.sparkSession, adjacency.count * rows_per_start
        )
    )
    block = deterministic_salt(
        num_blocks, "leader", deterministic_salt(F.col("slices"), "at")
    )
    return lookup_join(leaders.rows, hot_leaders, "leader", "left").select(
        "at", block.alias("block")
    )


def _compute_block_top_k(
    block: pa.Table, k: int, moves: int, starts_per_batch: int
) -> pa.Table:
    """Compute the top ``k`` for a block's start nodes, encoding sites as indices of sorted ids."""
    block = block.sort_by("at")
    adjacency = block["options"].combine_chunks()
    neighbours, similarities = adjacency.flatten().flatten()
    ids = pc.unique(
        pa.chunked_array([neighbours, *block["at"].cast(neighbours.type).chunks])
    ).sort()
    sources, targets = (
        pc.index_in(sites, ids).to_numpy() for sites in (block["at"], neighbours)
    )
    degrees = np.zeros(len(ids), np.int64)
    degrees[sources] = adjacency.value_lengths().to_numpy()
    end_offsets = np.cumsum(degrees)
    discounted_probs = (
        similarities.to_numpy() / block["total"].to_numpy().repeat(degrees[sources]) / 2
    )

    def compute_batch_top_k(row_indices: np.ndarray) -> pa.Table:
        starts = sources[row_indices]
        walk_id = np.empty(0, np.int64)
        node = np.empty(0, np.int64)
        score = np.empty(0)
        # Horner's rule: starting a new walk before each move weights the n-th move by 1 / 2^n.
        for _ in range(moves):
            walk_id = np.append(walk_id, np.arange(len(starts)))
            node = np.append(node, starts)
            score = np.append(score, np.ones(len(starts)))
            fanout = degrees[node]
            edge_idx = np.arange(fanout.sum()) + (
                end_offsets[node] - np.cumsum(fanout)
            ).repeat(fanout)
            visit_keys = walk_id.repeat(fanout) * len(ids) + targets[edge_idx]
            unique_keys, inverse = np.unique(visit_keys, return_inverse=True)
            score = np.bincount(
                inverse, score.repeat(fanout) * discounted_probs[edge_idx]
            )
            walk_id, node = np.divmod(unique_keys, len(ids))

        order = np.lexsort([-np.floor(score * 1e9 + 0.5), walk_id])
        order = order[(node != starts[walk_id])[order]]
        rank = (
            np.arange(len(order)) - np.searchsorted(walk_id[order], walk_id[order]) + 1
        )
        order = order[rank <= k]
        rank = rank[rank <= k].astype(np.int32)
        columns = [
            block["at"].take(row_indices[walk_id[order]]),
            ids.take(node[order]),
            score[order],
            rank,
        ]
        return pa.table(columns, ["site_id", "similar_site", "score", "rank"])

    start_rows = np.flatnonzero(block["starts"].to_numpy())
    split_points = range(starts_per_batch, len(start_rows), starts_per_batch)
    return pa.concat_tables(
        map(compute_batch_top_k, np.split(start_rows, split_points))
    )
