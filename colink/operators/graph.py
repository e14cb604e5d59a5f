"""A materialized link graph with degree statistics, used as input by the similarity operators."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colink import limits
from colink.operators.edges import (
    LINK_COLUMNS,
    is_hub_cap_disabled,
    links_from_lines,
    links_from_table,
)
from colink.operators.joins import lookup_join
from colink.sources.scratch import Table, materialize


@dataclass(frozen=True)
class Degrees:
    """Per-id degrees for one link endpoint. ``table`` has the columns ``(key, name)``."""

    table: Table
    key: str
    name: str
    count: int
    largest: int
    listed_pairs: float
    lowest_id: Any
    highest_id: Any

    def attach(self, links: DataFrame, how: str = "inner") -> DataFrame:
        """Join links with their degrees, salting high-degree ids."""
        return lookup_join(links, self.table, self.key, how, load=F.col(self.name))

    def above(self, threshold: int) -> "Degrees":
        """Keep ids with degree above ``threshold``. Statistics carry over and are only bounds."""
        return replace(self, table=self.table.where(F.col(self.name) > threshold))


class LinkGraph:
    """Distinct, non-null links from sites (``src_id``) to targets (``dst_id``).

    Sites are never compared with targets, so the two may be of different types, such as customers
    and products. Derived tables are computed on first use and shared by all operators.
    """

    def __init__(self, edges: DataFrame):
        """Wrap distinct links that are cheap to recompute. Otherwise, use ``stored``."""
        self.edges = edges.select(*LINK_COLUMNS)
        self._known_in_degrees: DataFrame | None = None

    @classmethod
    def stored(cls, edges: DataFrame) -> "LinkGraph":
        return cls(materialize(edges.select(*LINK_COLUMNS)).rows)

    @classmethod
    def from_table(
        cls, df: DataFrame, source_col: str = "src_id", target_col: str = "dst_id"
    ) -> "LinkGraph":
        return cls.stored(links_from_table(df, source_col, target_col))

    @classmethod
    def from_lines(
        cls, lines: DataFrame, comment_prefix: str | None = None
    ) -> "LinkGraph":
        return cls.stored(links_from_lines(lines, comment_prefix))

    @classmethod
    def excerpt(cls, edges: DataFrame, out_degrees: DataFrame) -> "LinkGraph":
        """Build a subgraph of all links to some targets, using the full graph's ``out_degree``.

        ``recommend`` scores a pair exactly if the subgraph contains all targets of either site.
        """
        graph = cls(edges)
        degrees = materialize(out_degrees, largest=F.max("out_degree"))
        graph.sites = replace(
            graph.sites, table=degrees, largest=degrees.stats["largest"] or 0
        )
        return graph

    @property
    def spark(self) -> SparkSession:
        return self.edges.sparkSession

    @property
    def link_count(self) -> int:
        return self._degrees.stats["links"] or 0

    @cached_property
    def sites(self) -> Degrees:
        return self._end("src_id", "out_degree")

    @cached_property
    def targets(self) -> Degrees:
        return self._end("dst_id", "referrer_count")

    @cached_property
    def link_sets(self) -> Table:
        """``src_id``, ``out_degree`` and sorted ``targets`` (null above ``limits.SHORT_SET``)."""
        is_short = F.col("out_degree") <= limits.SHORT_SET
        targets = F.sort_array(F.collect_list(F.when(is_short, F.col("dst_id"))))
        return materialize(
            self.sites.attach(self.edges)
            .groupBy("src_id", "out_degree")
            .agg(F.when(is_short, targets).alias("targets"))
        )

    @property
    def has_long_sets(self) -> bool:
        return self.sites.largest > limits.SHORT_SET

    def capped(self, hub_cap: int | None) -> "LinkGraph":
        """Return the graph without targets that have more than ``hub_cap`` referrers.

        Degrees count only the remaining links, so scores may rise or fall and sites may drop out.
        """
        if is_hub_cap_disabled(hub_cap) or self.targets.largest <= hub_cap:
            return self
        hubs = self.targets.above(hub_cap)
        filtered_edges = hubs.attach(self.edges, "left_anti")
        graph = (
            LinkGraph(filtered_edges)
            if hubs.table.is_small
            else LinkGraph.stored(filtered_edges)
        )
        graph._known_in_degrees = self._degrees.rows.where(
            _degree_if_present("dst_id") <= hub_cap
        )
        return graph

    def of_sites(self, sites: Table) -> "LinkGraph":
        """Return the subgraph containing all links from the given sites (``src_id``)."""
        filtered_edges = lookup_join(
            self.edges, sites.select("src_id"), "src_id", "left_semi"
        )
        return (
            LinkGraph(filtered_edges)
            if sites.is_small
            else LinkGraph.stored(filtered_edges)
        )

    @cached_property
    def _degrees(self) -> Table:
        """Out- and in-degrees computed in one pass. In each row, the other endpoint is null."""
        stats = {"links": F.sum(_degree_if_present("src_id"))}
        for endpoint in LINK_COLUMNS:
            degree = _degree_if_present(endpoint)
            stats |= {
                f"{endpoint}_count": F.count(endpoint),
                f"{endpoint}_largest": F.max(degree),
                f"{endpoint}_squares": F.sum(
                    F.when(degree <= limits.HUB_REFERRERS, degree * degree)
                ),
                f"{endpoint}_lowest": F.min(endpoint),
                f"{endpoint}_highest": F.max(endpoint),
            }
        if self._known_in_degrees is not None:
            out_degrees = self.edges.groupBy("src_id").agg(F.count("*").alias("degree"))
            all_degrees = self._known_in_degrees.unionByName(
                out_degrees, allowMissingColumns=True
            )
            return materialize(all_degrees, **stats)
        grouped_by_endpoint = self.edges.groupingSets(
            [["src_id"], ["dst_id"]], *LINK_COLUMNS
        )
        return materialize(
            grouped_by_endpoint.agg(F.count("*").alias("degree")), **stats
        )

    def _end(self, endpoint: str, degree_col: str) -> Degrees:
        stats = self._degrees.stats
        table = self._degrees.select(endpoint, F.col("degree").alias(degree_col))
        return Degrees(
            table=table.where(F.col(endpoint).isNotNull()),
            key=endpoint,
            name=degree_col,
            count=stats[f"{endpoint}_count"],
            largest=stats[f"{endpoint}_largest"] or 0,
            listed_pairs=stats[f"{endpoint}_squares"] or 0,
            lowest_id=stats[f"{endpoint}_lowest"],
            highest_id=stats[f"{endpoint}_highest"],
        )


def _degree_if_present(endpoint: str) -> Column:
    return F.when(F.col(endpoint).isNotNull(), F.col("degree"))
