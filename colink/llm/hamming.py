"""Link 64-bit fingerprints within a small Hamming distance using pivot distance tables.

Each fingerprint's table entry holds its distances to a set of reference fingerprints (the pivots).
By the triangle inequality, the difference between two entries in any coordinate is a lower bound on
their Hamming distance, which prunes most pairs. The remaining candidates are verified exactly.

The table cannot determine which fingerprints must be colocated in one task, so they are first
bucketed into cells. If the bits that vary within a cell form ``distance + 1`` groups, two close
fingerprints match exactly on at least one group. Cells are split this way until each is small,
which preserves every link and prevents a large cluster of near-duplicates from skewing one task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.operators.joins import lookup_join
from colink.sources.scratch import Table, read_union, materialize
from colink.sources.shipping import ship_package

# Cells with more fingerprints than this are split again. The value does not affect results.
CELL_SIZE = 512
MAX_DISTANCE = 6
NUM_PIVOTS = 32

_BIT_MASKS = [*(2**n for n in range(63)), -(2**63)]
_PIVOT_SEED = 5
_MEMBER_BATCH_SIZE = 200_000


def find_connecting_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``distance``.

    The input has one row per distinct ``fingerprint``. Each task reduces its edges to a spanning
    forest, so the output stays about the size of the input regardless of cluster density.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE} bits")
    ship_package(fingerprints.sparkSession)
    group_masks = _bigint_array(
        sum(_BIT_MASKS[offset :: distance + 1]) for offset in range(distance + 1)
    )
    to_split = fingerprints.select(
        "fingerprint", F.lit(0).alias("cell"), group_masks.alias("groups")
    )
    forests: list[Table] = []
    while True:
        members = materialize(_split_cells(to_split))
        oversized = materialize(_find_oversized_cells(members.rows, distance))
        flagged = lookup_join(
            members.rows, oversized, "cell", "left", load=F.col("members")
        )
        forests.append(
            materialize(
                _link_within_cells(flagged.where(F.col("members").isNull()), distance)
            )
        )
        if not oversized.count:
            return read_union(forests)
        to_split = flagged.where(F.col("members").isNotNull())


def find_close_pairs(
    fingerprints: np.ndarray, cells: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the indices of all pairs that share a cell and are within ``distance``."""
    pivots = np.random.default_rng(_PIVOT_SEED).integers(
        0, 2**64, NUM_PIVOTS, np.uint64
    )
    table = np.stack([np.bitwise_count(fingerprints ^ pivot) for pivot in pivots]).view(
        np.int8
    )
    order = np.lexsort([table[0], cells])
    fingerprints, cells, table = fingerprints[order], cells[order], table[:, order]

    # Compare each row with its successors until the cell changes or the first pivot rules them out.
    left, gap = np.arange(len(order)), 0
    while len(left):
        gap += 1
        left = left[left + gap < len(order)]
        in_range = table[0, left + gap] - table[0, left] <= distance
        left = left[in_range & (cells[left + gap] == cells[left])]
        differences = np.abs(table.take(left, axis=1) - table.take(left + gap, axis=1))
        candidates = left[differences.max(axis=0) <= distance]
        hamming_distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + gap]
        )
        verified = candidates[hamming_distances <= distance]
        yield order[verified], order[verified + gap]


def _bigint_array(values: Iterable[int]) -> Column:
    return F.array(*(F.lit(value).cast("bigint") for value in values))


def _build_bit_group_masks(varying_bits: Column, count: int) -> Column:
    """Distribute the set bits round-robin across ``count`` masks."""
    bits = F.filter(
        _bigint_array(_BIT_MASKS), lambda bit: varying_bits.bitwiseAND(bit) != 0
    )
    return F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda group: F.aggregate(
            F.filter(bits, lambda _, index: index % count == group),
            F.lit(0).cast("bigint"),
            lambda mask, bit: mask.bitwiseOR(bit),
        ),
    )


def _split_cells(members: DataFrame) -> DataFrame:
    """Assign each member to one subcell per bit group."""
    exploded = members.select("cell", "fingerprint", F.explode("groups").alias("mask"))
    cell = F.xxhash64("cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return exploded.select(cell.alias("cell"), "fingerprint")


def _find_oversized_cells(members: DataFrame, distance: int) -> DataFrame:
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    return (
        members.groupBy("cell")
        .agg(F.count("*").alias("members"), varying_bits.alias("varying"))
        .where(F.col("members") > max(CELL_SIZE, 2**distance))
        .select(
            "cell",
            "members",
            _build_bit_group_masks(F.col("varying"), distance + 1).alias("groups"),
        )
    )


def _link_within_cells(members: DataFrame, distance: int) -> DataFrame:
    """Link close fingerprints within each cell. Cells must have at most ``CELL_SIZE`` members."""
    cells_per_batch = max(1, _MEMBER_BATCH_SIZE // CELL_SIZE)

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, cells_per_batch):
                yield _build_spanning_forest(
                    batch.column(0).slice(start, cells_per_batch), distance
                )

    cells = members.groupBy("cell").agg(F.collect_list("fingerprint").alias("members"))
    multi_member_cells = cells.where(F.size("members") > 1).select("members")
    return multi_member_cells.mapInArrow(link_batches, "a bigint, b bigint")


def _build_spanning_forest(cells: pa.ListArray, distance: int) -> pa.RecordBatch:
    """Pair each non-root fingerprint with the smallest one in its component within these cells."""
    members = cells.flatten().to_numpy()
    fingerprints, nodes = np.unique(members, return_inverse=True)
    roots = np.arange(len(fingerprints))
    pairs = find_close_pairs(
        members.view(np.uint64), cells.value_parent_indices().to_numpy(), distance
    )
    for left, right in pairs:
        edges = nodes[np.stack([left, right])]
        while (roots[edges[0]] != roots[edges[1]]).any():
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )
