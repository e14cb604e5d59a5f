"""Count shared targets from referrer lists that are shuffled as packed payloads.

Sites are hash-partitioned into blocks. A target's referrer list is sent once to each block that
owns one of its sites, with the member positions delta-encoded. Each block then counts and ranks
the partners of its own sites locally, so no pairs are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from colink.operators import parcels
from colink.operators.parcels import BlockTables, hash_to_block, concat_ranges

NO_POOL = -1
_OUTPUT_SCHEMA = (
    "site bigint, pool int, partner bigint, shared bigint, common bigint, rank int"
)
# Number of pairs whose hub sets are compared per batch. Does not affect results.
_COMPARISON_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class PackedOverlap:
    """Block-local overlap counting for site codes of the form ``degree * span + position``.

    With ``ascending``, only pairs whose partner comes after the site are generated.
    """

    span: int
    blocks: int
    k: int | None = None
    ascending: bool = False

    def pairs(self, referrer_lists: DataFrame) -> DataFrame:
        """Return ``site``, ``pool``, ``partner``, ``shared``, ``common`` and ``rank`` per pair.

        ``referrer_lists`` has a ``members`` array of structs with ``site``, ``seeks``, ``pool``
        and, optionally, the site's hub set as ``trait``. ``shared`` counts the lists that contain
        both sites. ``common`` counts their shared hubs, and is null if it depends on a null hub set.

        With ``k``, only pairs that may be in the top k of their site and pool are returned.
        ``rank`` is null for the whole group if any of its pairs has a null ``common``.
        """
        packed_df = parcels.pack_by_block(referrer_lists, self._address)
        return parcels.shuffle_and_apply(
            packed_df, self.blocks, self._count, _OUTPUT_SCHEMA
        )

    def _address(self, chunk: pa.Table) -> BlockTables:
        referrer_lists = chunk["members"].combine_chunks()
        lengths = referrer_lists.value_lengths().to_numpy().astype(np.int64)
        target = np.arange(len(referrer_lists)).repeat(lengths)
        members = pa.Table.from_struct_array(referrer_lists.flatten())
        degree, position = np.divmod(members["site"].to_numpy(), self.span)
        order = np.lexsort((position, target))
        members = (
            members.drop_columns("site").append_column("degree", [degree]).take(order)
        )
        position = position[order]

        query_rows = np.flatnonzero(members["seeks"].to_numpy())
        routing_keys = (
            hash_to_block(position[query_rows], self.blocks) * len(referrer_lists)
            + target[query_rows]
        )
        routing_keys, first_query_indices = np.unique(routing_keys, return_index=True)
        dest_blocks, list_indices = np.divmod(routing_keys, len(referrer_lists))
        ends = np.cumsum(lengths)[list_indices]
        starts = (
            query_rows[first_query_indices]
            if self.ascending
            else ends - lengths[list_indices]
        )
        has_pair = ends - starts > 1
        starts, sizes = starts[has_pair], (ends - starts)[has_pair]
        for block, run in parcels.runs(dest_blocks[has_pair]):
            row_indices = concat_ranges(starts[run], sizes[run])
            is_list_start = row_indices == starts[run].repeat(sizes[run])
            deltas = position[row_indices] - np.where(
                is_list_start, 0, position[row_indices - 1]
            )
            block_table = members.take(row_indices).append_column(
                "opens", [is_list_start]
            )
            yield block, block_table.append_column("gap", [deltas])

    def _count(self, block: int, members: pa.Table) -> Iterator[pa.Table]:
        is_list_start = members["opens"].to_numpy()
        deltas = members["gap"].to_numpy()
        target = np.cumsum(is_list_start) - 1
        offsets = np.append(np.flatnonzero(is_list_start), len(members))
        position, first_rows, site_index = np.unique(
            parcels.exclusive_cumsum_by_key(target, deltas) + deltas,
            return_index=True,
            return_inverse=True,
        )
        sites = members.take(first_rows)
        degree = sites["degree"].to_numpy()
        pool = sites["pool"].to_numpy()
        code = degree * self.span + position
        hub_sets = (
            _HubSets(sites["trait"].combine_chunks())
            if "trait" in sites.column_names
            else None
        )

        is_local_query = sites["seeks"].to_numpy() & (
            hash_to_block(position, self.blocks) == block
        )
        query_rows = np.flatnonzero(is_local_query[site_index])
        query_rows = query_rows[np.argsort(site_index[query_rows])]
        starts = query_rows + 1 if self.ascending else offsets[target[query_rows]]
        query_sites = site_index[query_rows]
        sizes = offsets[target[query_rows] + 1] - starts
        for batch in parcels.pieces(query_sites, sizes):
            pair_keys = site_index[concat_ranges(starts[batch], sizes[batch])]
            pair_keys += (query_sites[batch] * len(sites)).repeat(sizes[batch])
            pair_keys, shared = np.unique(pair_keys, return_counts=True)
            site, partner = np.divmod(pair_keys, len(sites))
            selected = (site != partner) & (pool[partner] != NO_POOL)
            site = site[selected]
            partner = partner[selected]
            shared = shared[selected]
            common = (
                hub_sets.common(site, partner) if hub_sets else np.zeros_like(shared)
            )
            selected = slice(None)
            rank = np.zeros_like(shared)
            if self.k:
                group_keys = site + pool[partner].astype(np.int64) * len(sites)
                selected, rank = self._best(
                    group_keys, shared, common, degree[site], degree[partner]
                )
            yield pa.table(
                {
                    "site": code[site[selected]],
                    "pool": pool[partner[selected]],
                    "partner": code[partner[selected]],
                    "shared": shared[selected],
                    "common": pa.array(common[selected], mask=common[selected] < 0),
                    "rank": pa.array(rank.astype(np.int32), mask=rank == 0),
                }
            )

    def _best(
        self,
        group_keys: np.ndarray,
        shared: np.ndarray,
        common: np.ndarray,
        *degrees: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of the top-k candidates. Ties go to the lower index.

        A pair with an unknown shared hub count is ordered by its upper-bound score and does not
        count towards ``k``. If such a pair is selected, all ranks in its group are 0.
        """
        is_known = common >= 0
        overlap = np.where(is_known, shared + common, np.minimum(*degrees))
        order = np.lexsort((-(overlap / (sum(degrees) - overlap)), group_keys))
        rank = parcels.exclusive_cumsum_by_key(group_keys[order], is_known[order]) + 1
        selected = order[rank <= self.k]
        rank = rank[rank <= self.k]
        return selected, np.where(
            np.isin(group_keys[selected], group_keys[selected[~is_known[selected]]]),
            0,
            rank,
        )


class _HubSets:
    """Hub sets of the sites received by a block. Oversized sets are represented as null."""

    def __init__(self, hub_sets: pa.ListArray):
        self._is_long = hub_sets.is_null().to_numpy(zero_copy_only=False)
        self._sizes = hub_sets.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        self._has_hubs = self._is_long | (self._sizes > 0)
        self._starts = np.cumsum(self._sizes) - self._sizes
        distinct_hubs, self._hubs = np.unique(
            hub_sets.flatten().to_numpy(zero_copy_only=False), return_inverse=True
        )
        self._span = len(distinct_hubs)

    def common(self, site: np.ndarray, partner: np.ndarray) -> np.ndarray:
        """Return each pair's shared hub count, or -1 if it depends on an oversized set."""
        may_share = self._has_hubs[site] & self._has_hubs[partner]
        is_unknown = may_share & (self._is_long[site] | self._is_long[partner])
        counts = -is_unknown.astype(np.int64)
        comparable_indices = np.flatnonzero(may_share & ~is_unknown)
        for start in range(0, len(comparable_indices), _COMPARISON_BATCH_SIZE):
            batch = comparable_indices[start : start + _COMPARISON_BATCH_SIZE]
            distinct_sites = np.unique(site[batch])
            sizes = self._sizes[partner[batch]]
            link_keys = np.sort(self._links(distinct_sites, distinct_sites))
            probe_keys = self._links(site[batch], partner[batch])
            is_match = (
                link_keys.take(np.searchsorted(link_keys, probe_keys), mode="clip")
                == probe_keys
            )
            counts[batch] = np.add.reduceat(
                is_match, np.cumsum(sizes) - sizes, dtype=np.int64
            )
        return counts

    def _links(self, sites: np.ndarray, hub_referrers: np.ndarray) -> np.ndarray:
        """Encode an integer key for ``sites[i]`` paired with each hub of ``hub_referrers[i]``."""
        sizes = self._sizes[hub_referrers]
        hubs = self._hubs[concat_ranges(self._starts[hub_referrers], sizes)]
        return (sites * self._span).repeat(sizes) + hubs
