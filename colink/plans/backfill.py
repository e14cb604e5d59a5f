"""Backfill point-in-time recommendations into a table partitioned by ``as_of``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink.functions.times import utc_midnight
from colink.operators.edges import LINK_COLUMNS, has_both_endpoints
from colink.operators.graph import LinkGraph
from colink.operators.ranking import RECOMMENDATION_COLUMNS
from colink.operators.recommend import recommend
from colink.plans.settings import DEFAULT_K, NO_CAP, check_settings
from colink.sources.paths import join_path, resolve
from colink.sources.scratch import scratch_scope, materialize
from colink.sources.tables import write_table


@scratch_scope()
def backfill(
    sightings: DataFrame,
    dates: Sequence[date],
    table_path: str,
    k: int = DEFAULT_K,
    hub_cap: int = NO_CAP,
) -> DataFrame:
    """Overwrite only the partitions for the given dates and return the full table.

    Each date uses the links with a ``seen_at`` before its midnight (UTC). The sightings are read
    once. Partitions are written independently, so an interrupted backfill keeps its completed dates.
    """
    check_settings(k, hub_cap)
    if not dates:
        raise ValueError("there must be at least one date")
    table_path = resolve(table_path)
    valid_sightings = sightings.where(
        has_both_endpoints() & (F.col("seen_at") < utc_midnight(max(dates)))
    )
    links = materialize(
        valid_sightings.groupBy(*LINK_COLUMNS).agg(F.min("seen_at").alias("first_seen"))
    ).rows
    for as_of in dates:
        graph = LinkGraph(links.where(F.col("first_seen") < utc_midnight(as_of)))
        partition_path = join_path(table_path, f"as_of={as_of.isoformat()}")
        written = write_table(recommend(graph.capped(hub_cap), k), partition_path)
    schema = written.withColumn("as_of", F.lit(as_of)).schema
    table = sightings.sparkSession.read.schema(schema).parquet(table_path)
    return table.select("as_of", *RECOMMENDATION_COLUMNS)
