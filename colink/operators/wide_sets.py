"""Top-k partner search over many distinct hub sets, without comparing every overlapping pair.

A first pass compares each set with its neighbours in sort order, which share its rarest hubs. This
gives its sites a ``floor``: a lower bound on the similarity of their k-th partner. A partner above
that bound must have one of the set's rarest few hubs and a degree close to the site's, so only those
are joined. A bitmap signature filter prunes most candidates in the join (Sandes et al., 2020), and
the rest are verified by comparing arrays.

Sets drawn at random from a few dozen hubs have no rare hubs. Most of those pairs still match in the
join, at a cost of a few machine instructions per match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.functions.scores import jaccard
from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join, disable_broadcast, tiled_join
from colink.operators.link_sets import count_common_targets
from colink.operators.numbering import add_row_numbers
from colink.operators.overlap import PairSearch
from colink.operators.ranking import top_k_per_group
from colink.operators.threshold import order_links_by_rarity
from colink.sources.scratch import Table, materialize

# The first pass starts a sort key at each of a set's few rarest hubs and compares within blocks.
_PLACES = 3
_BLOCK_SETS = 32
_SORTED_BY_HUBS = 16
_SIGNATURE_COLUMNS = [f"bits{word}" for word in range(4)]
# Lower bounds are scaled by this factor so that floating-point rounding never prunes a tie.
_TOLERANCE_FACTOR = 1 - 1e-9


class WideSetSearch:
    """Compares pairs of hub sets in which at least one has more than ``wider_than`` hubs.

    ``set_graph`` links each hub set to its hubs. ``cohorts`` holds each ``hub_set`` and ``degree``
    of the query sites, and ``leaders`` each candidate ``hub_set``, ``pool`` and ``partner``.
    """

    def __init__(
        self,
        search: PairSearch,
        set_graph: LinkGraph,
        cohorts: Table,
        leaders: Table,
        wider_than: int,
    ):
        self._search = search
        self._sets = set_graph
        self._wider_than = wider_than
        self._cohorts = cohorts.rows
        self._leaders = leaders
        links = materialize(
            order_links_by_rarity(set_graph).withColumnRenamed("src_id", "hub_set")
        ).rows
        self._summaries = materialize(_summaries(links))
        with_signatures = lookup_join(
            links, self._summaries.select("hub_set", *_SIGNATURE_COLUMNS), "hub_set"
        )
        self._links = with_signatures.select(
            "dst_id",
            "hub_set",
            F.col("out_degree").alias("hubs"),
            "remaining",
            *_SIGNATURE_COLUMNS,
        )

    def offers(self, k: int, min_similarity: float) -> DataFrame:
        """Return ``hub_set``, ``pool``, ``partner`` and ``shared`` for all top-``k`` candidates."""
        hamming_distance = sum(
            F.expr(f"bit_count({bits} ^ other_{bits})") for bits in _SIGNATURE_COLUMNS
        )
        signature_bound = F.floor(
            (F.col("hubs") + F.col("other_hubs") - hamming_distance) / 2
        )
        max_overlap = F.least("remaining", "other_remaining", signature_bound)
        can_reach_top_k = jaccard(
            max_overlap, F.col("degree"), F.col("other_degree")
        ) >= F.col("floor")
        candidates = self.meetings(k, min_similarity).where(can_reach_top_k)
        return self._compared(candidates.select("hub_set", "other_hub_set").distinct())

    def meetings(self, k: int, min_similarity: float) -> DataFrame:
        """Join each cohort to the candidate sets that contain one of its rarest hubs."""
        lower_bound = F.col("floor")
        degree = F.col("degree")
        remaining = F.col("remaining")
        max_degree = F.lit(self._search.graph.sites.largest)
        max_partner_degree = F.least(
            F.try_divide(remaining, lower_bound) + remaining - degree, max_degree
        )
        is_wide = F.col("hubs") > self._wider_than
        probes = (
            tiled_join(self._floors(k, min_similarity), self._links, "hub_set")
            .where(remaining >= lower_bound * degree)
            .withColumn(
                "band",
                F.explode(
                    F.sequence(
                        _degree_bucket(lower_bound * degree),
                        _degree_bucket(max_partner_degree),
                    )
                ),
            )
            .withColumn(
                "is_wide", F.explode(F.array_distinct(F.array(F.lit(True), ~is_wide)))
            )
        )
        min_partner_degree = F.min(self._search.codes.degree("partner")).alias("degree")
        candidate_sets = self._leaders.rows.groupBy("hub_set", "pool").agg(
            min_partner_degree
        )
        set_columns = ["hub_set", "degree", "hubs", "remaining", *_SIGNATURE_COLUMNS]
        index_entries = lookup_join(
            self._links, materialize(candidate_sets), "hub_set"
        ).select(
            "dst_id",
            "pool",
            _degree_bucket(degree).alias("band"),
            is_wide.alias("is_wide"),
            *(F.col(name).alias(f"other_{name}") for name in set_columns),
        )
        return tiled_join(
            materialize(probes).rows,
            index_entries,
            ["dst_id", "pool", "band", "is_wide"],
        )

    def _floors(self, k: int, min_similarity: float) -> DataFrame:
        """Compute the similarity lower bound, ``floor``, for each cohort and pool.

        Uses the score at rank k + 1, because one candidate may be the site itself.
        """
        candidates = materialize(
            self._compared(self._neighbours(max(_BLOCK_SETS, 3 * k)))
        ).rows
        cohort_keys = ["hub_set", "degree", "pool"]
        score = jaccard(
            F.col("shared"), F.col("degree"), self._search.codes.degree("partner")
        )
        scored = tiled_join(self._cohorts, candidates, "hub_set").select(
            *cohort_keys, score.alias("score")
        )
        cutoff_scores = top_k_per_group(
            scored, cohort_keys, [F.desc("score")], k + 1
        ).where(F.col("rank") > k)
        lower_bound = F.greatest("score", F.lit(min_similarity)) * _TOLERANCE_FACTOR
        cohort_pools = self._cohorts.withColumn(
            "pool", F.explode(F.lit(self._search.pools))
        )
        with_cutoffs = cohort_pools.join(
            disable_broadcast(cutoff_scores), cohort_keys, "left"
        )
        return materialize(
            with_cutoffs.select(*cohort_keys, lower_bound.alias("floor"))
        ).rows

    def _neighbours(self, block_size: int) -> DataFrame:
        start_positions = F.sequence(
            F.lit(1), F.least(F.lit(_PLACES), F.size("opening"))
        )
        sort_keys = F.transform(
            start_positions, lambda start: F.slice("opening", start, _SORTED_BY_HUBS)
        )
        keyed_sets = self._summaries.rows.select(
            "hub_set", F.explode(sort_keys).alias("key")
        )
        numbered = add_row_numbers(keyed_sets, ["key", "hub_set"]).rows
        blocks = numbered.selectExpr("hub_set", f"position div {block_size} AS block")
        other_blocks = disable_broadcast(blocks.toDF("other_hub_set", "block"))
        return blocks.join(other_blocks, "block").drop("block").distinct()

    def _compared(self, pairs: DataFrame) -> DataFrame:
        has_overlap = F.col("common") > 0
        overlaps = count_common_targets(
            pairs, self._sets, "hub_set", "other_hub_set", keep=has_overlap
        )
        leaders = self._leaders.select(
            F.col("hub_set").alias("other_hub_set"), "pool", "partner"
        )
        return lookup_join(overlaps, leaders, "other_hub_set").select(
            "hub_set", "pool", "partner", F.col("common").alias("shared")
        )


def _summaries(links: DataFrame) -> DataFrame:
    """Return each set's rarest hubs as ``opening`` and its XOR signature (one bit flip per hub)."""
    is_in_prefix = F.col("out_degree") - F.col("remaining") < _SORTED_BY_HUBS
    prefix = F.sort_array(
        F.collect_list(F.when(is_in_prefix, F.struct("referrer_count", "dst_id")))
    )
    bit_index = f"int(pmod(xxhash64(dst_id), {64 * len(_SIGNATURE_COLUMNS)}))"
    signature = (
        F.expr(
            f"bit_xor(IF({bit_index} div 64 = {word}, shiftleft(1L, {bit_index} % 64), 0L)) AS {name}"
        )
        for word, name in enumerate(_SIGNATURE_COLUMNS)
    )
    return links.groupBy("hub_set").agg(prefix.alias("opening"), *signature)


def _degree_bucket(degree: Column) -> Column:
    """Return the log2 bucket of a degree, for use as a join key."""
    return F.floor(F.log2(F.greatest(degree, F.lit(1))))
