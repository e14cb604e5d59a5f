"""Streaming jobs for link-set similarity: incremental recommendations and near-duplicate alerts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from colink.operators.edges import links_from_table
from colink.operators.graph import LinkGraph
from colink.operators.matching import NearDuplicateIndex
from colink.plans.link_index import LinkIndex
from colink.plans.refresh import RecommendationTable
from colink.plans.settings import DEFAULT_K
from colink.sources.tables import append_new_rows
from colink.streaming.runtime import start_foreach_batch_query


def maintain_recommendations(
    sightings_df: DataFrame,
    table_path: str,
    links_path: str,
    checkpoint_path: str,
    k: int = DEFAULT_K,
    trigger_interval: str | None = None,
    num_buckets: int = 16,
) -> StreamingQuery:
    """Incrementally update a ``RecommendationTable`` to match a batch run on all links so far.

    The links are stored at ``links_path`` as a ``LinkIndex`` with ``num_buckets`` buckets. Each batch
    recomputes only the degrees of its own sites and the recommendation lists it can affect.
    """
    spark = sightings_df.sparkSession
    links_df = links_from_table(sightings_df)
    table = RecommendationTable(spark, table_path, k)
    index = LinkIndex(spark, links_path, links_df.schema, num_buckets)

    def process_batch(batch_df: DataFrame) -> None:
        changed = index.add(batch_df)
        if table.exists():
            table.refresh(index, changed)
        else:
            table.rebuild(index.whole())

    return start_foreach_batch_query(
        links_df, process_batch, checkpoint_path, trigger_interval
    )


def alert_on_near_duplicates(
    requests_df: DataFrame,
    graph: LinkGraph,
    table_path: str,
    checkpoint_path: str,
    threshold: float | Fraction = 0.8,
    min_targets: int = 3,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one alert to a Parquet table per request that is a near-duplicate of a known site."""
    index = NearDuplicateIndex(graph, threshold, min_targets)

    def process_batch(batch_df: DataFrame) -> None:
        append_new_rows(index.alerts(batch_df), table_path, ["request_id"])

    return start_foreach_batch_query(
        requests_df, process_batch, checkpoint_path, trigger_interval
    )
