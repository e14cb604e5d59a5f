"""An append-only link index for reading the neighbourhood of a few sites without a full scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colink.operators.edges import LINK_COLUMNS, out_degrees
from colink.operators.graph import LinkGraph
from colink.operators.joins import lookup_join
from colink.sources.filesystem import FileSystem
from colink.sources.keyed_table import KeyedTable
from colink.sources.paths import join_path, resolve_shared
from colink.sources.scratch import Table, materialize


class LinkIndex:
    """Stores links twice, hash-partitioned by source and by target, plus a table of out-degrees.

    A lookup scans only the buckets of the requested ids and shuffles only the matching links. Use
    more ``buckets`` for a larger graph; the number cannot change once the index is created.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, buckets: int
    ):
        self._spark = spark
        self._path = resolve_shared(spark, location)
        self._buckets = buckets
        self._schema = StructType([*schema]).add("bucket", "long")
        self._degrees = KeyedTable(spark, join_path(self._path, "degrees"), ["src_id"])
        subdirs = set(FileSystem(spark, self._path).names(self._path))
        if not subdirs <= {"degrees", *map(self._layout, LINK_COLUMNS)}:
            raise ValueError(f"{self._path} is not an index of {buckets} buckets")

    def add(self, links: DataFrame) -> Table:
        """Idempotently append deduplicated links and return their source sites."""
        incoming = materialize(links)
        ids_by_endpoint = {
            endpoint: materialize(incoming.rows.select(endpoint).distinct())
            for endpoint in LINK_COLUMNS
        }
        for endpoint, ids in ids_by_endpoint.items():
            path = join_path(self._path, self._layout(endpoint))
            new_links = incoming.rows
            if FileSystem(self._spark, path).exists(path):
                existing = materialize(
                    lookup_join(
                        self._links_at(endpoint, ids),
                        incoming,
                        LINK_COLUMNS,
                        "left_semi",
                    )
                )
                new_links = lookup_join(new_links, existing, LINK_COLUMNS, "left_anti")
            bucketed = new_links.withColumn("bucket", self._bucket(endpoint)).hint(
                "rebalance", "bucket"
            )
            bucketed.write.mode("append").partitionBy("bucket").parquet(path)
        self._degrees.apply(
            out_degrees(self._links_at("src_id", ids_by_endpoint["src_id"]))
        )
        return ids_by_endpoint["src_id"]

    def site_count(self) -> int:
        return self._degrees.read().count()

    def whole(self) -> LinkGraph:
        return LinkGraph(self._read("src_id"))

    def around(self, sites: Table) -> LinkGraph:
        """Return the subgraph of all links to these sites' targets, which suffices to score them."""
        targets = materialize(
            self._links_at("src_id", sites).select("dst_id").distinct()
        )
        edges = materialize(self._links_at("dst_id", targets)).rows
        referrers = materialize(edges.select("src_id").distinct())
        degrees = lookup_join(self._degrees.read(), referrers, "src_id", "left_semi")
        return LinkGraph.excerpt(edges, degrees)

    def _links_at(self, endpoint: str, ids: Table) -> DataFrame:
        buckets = [
            bucket
            for (bucket,) in ids.rows.select(self._bucket(endpoint))
            .distinct()
            .collect()
        ]
        pruned = self._read(endpoint).where(F.col("bucket").isin(buckets))
        return lookup_join(pruned, ids, endpoint, "left_semi").select(*LINK_COLUMNS)

    def _read(self, endpoint: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            join_path(self._path, self._layout(endpoint))
        )

    def _layout(self, endpoint: str) -> str:
        return f"by_{endpoint}_in_{self._buckets}"

    def _bucket(self, endpoint: str) -> Column:
        return F.pmod(F.xxhash64(endpoint), F.lit(self._buckets))
