"""Match new sites, given as requests with ``request_id`` and ``targets``, against a known graph.

A request's link set is the distinct non-null elements of ``targets``, including targets that no
other site links to. Rows with the same ``request_id`` are retries of the same request.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink.functions.scores import jaccard, union_size
from colink.operators.edges import LINK_COLUMNS, links_from_table, out_degrees
from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join, tiled_join
from colink.operators.link_sets import group_mirrors, select_representatives
from colink.operators.recommend import recommend
from colink.operators.threshold import as_fraction, select_prefix_links, meets_threshold
from colink.sources.scratch import materialize


def match_requests(requests: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar known sites for each request.

    Columns: ``request_id``, ``similar_site``, ``similarity``, ``rank``.

    Requests are added to the graph as query sites and are never candidates. Only the links to the
    requested targets, and the out-degrees of their source sites, are taken from ``links``.
    """

    def tag_source_ids(df: DataFrame, is_request: bool) -> DataFrame:
        tagged_id = F.struct(
            F.lit(is_request).alias("is_request"), F.col("src_id").alias("id")
        )
        return df.withColumn("src_id", tagged_id)

    exploded_requests = requests.select("request_id", F.explode("targets")).toDF(
        *LINK_COLUMNS
    )
    request_links = materialize(links_from_table(exploded_requests)).rows
    request_targets = materialize(request_links.select("dst_id").distinct())
    known_links = materialize(
        links_from_table(lookup_join(links, request_targets, "dst_id", "left_semi"))
    ).rows
    referrers = materialize(known_links.select("src_id").distinct())
    referrer_links = links_from_table(
        lookup_join(links, referrers, "src_id", "left_semi")
    )
    graph = LinkGraph.excerpt(
        tag_source_ids(known_links, False).union(tag_source_ids(request_links, True)),
        out_degrees(
            tag_source_ids(referrer_links, False).union(
                tag_source_ids(request_links, True)
            )
        ),
    )
    is_request = F.col("src_id.is_request")
    all_sites = graph.sites.table
    matches = recommend(
        graph,
        k,
        sites=all_sites.where(is_request),
        candidates=all_sites.where(~is_request),
    )
    return matches.select(
        F.col("site_id.id").alias("request_id"),
        F.col("similar_site.id").alias("similar_site"),
        "similarity",
        "rank",
    )


class NearDuplicateIndex:
    """A reusable prefix index for finding known sites that are near-duplicates of a request.

    Each mirror group is indexed once, with its size. A site is indexed only under its rarest
    targets, at least one of which any near-duplicate must share. A batch of requests scans the
    index and the links without shuffling them.
    """

    def __init__(self, graph: LinkGraph, threshold: float | Fraction, min_targets: int):
        self._share = as_fraction(threshold)
        self._min_targets = min_targets
        self._edges = graph.edges
        representatives = select_representatives(group_mirrors(graph)).select(
            "src_id", "group_size"
        )
        entries = lookup_join(
            select_prefix_links(graph, self._share), representatives, "src_id"
        )
        self._entries = materialize(
            entries.select(*LINK_COLUMNS, "out_degree", "group_size")
        ).rows

    def alerts(self, requests: DataFrame) -> DataFrame:
        """Return ``request_id``, ``best_site``, ``similarity`` and ``match_count`` per matched request."""
        size, degree = F.col("size"), F.col("out_degree")
        request_links = materialize(
            requests.dropDuplicates(["request_id"])
            .select(
                "request_id",
                F.array_distinct(F.array_compact("targets")).alias("targets"),
            )
            .withColumn("size", F.array_size("targets"))
            .where(size >= self._min_targets)
            .select("request_id", "size", F.explode("targets").alias("dst_id"))
        ).rows
        request_targets = materialize(request_links.select("dst_id").distinct())
        candidates = materialize(
            tiled_join(
                request_links,
                lookup_join(self._entries, request_targets, "dst_id", "left_semi"),
                "dst_id",
            )
            .where(
                meets_threshold(
                    F.least(size, degree), F.greatest(size, degree), self._share
                )
            )
            .drop("dst_id", "size")
            .distinct()
        ).rows

        set_sizes = F.col("count"), size, degree
        matches = (
            tiled_join(candidates, request_links, "request_id")
            .join(
                lookup_join(self._edges, request_targets, "dst_id", "left_semi"),
                LINK_COLUMNS,
                "left_semi",
            )
            .groupBy("request_id", "src_id", "size", "out_degree", "group_size")
            .count()
            .where(meets_threshold(F.col("count"), union_size(*set_sizes), self._share))
            .withColumn("similarity", jaccard(*set_sizes))
        )
        return matches.groupBy("request_id").agg(
            F.min_by("src_id", F.struct(-F.col("similarity"), "src_id")).alias(
                "best_site"
            ),
            F.max("similarity").alias("similarity"),
            F.sum("group_size").alias("match_count"),
        )
