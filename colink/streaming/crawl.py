"""Streaming jobs over crawler output: edge-list files and link sightings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colink.functions.times import DAY_MICROS, utc_date
from colink.operators.edges import (
    LINK_COLUMNS,
    has_both_endpoints,
    links_from_lines,
    links_from_table,
)
from colink.sources.keyed_table import KeyedTable
from colink.sources.paths import resolve_shared
from colink.streaming.runtime import start, start_foreach_batch_query


def ingest_edges(
    lines_df: DataFrame,
    table_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming edge-list lines and append each link to a Parquet table exactly once."""
    writer = links_from_lines(lines_df).writeStream.format("parquet")
    writer = writer.option("path", resolve_shared(lines_df.sparkSession, table_path))
    return start(lines_df.sparkSession, writer, checkpoint_path, trigger_interval)


def watched_targets_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table of ``watch_hubs``: ``dst_id``, ``referrer_count``, ``is_hub``."""
    return KeyedTable(spark, location, ["dst_id"])


def watch_hubs(
    sightings_df: DataFrame,
    table_path: str,
    checkpoint_path: str,
    watch_threshold: int = 100,
    hub_cap: int = 1000,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact referrer counts for targets that approach or exceed the hub cap."""
    referrer_count = F.col("referrer_count")
    watched_df = (
        links_from_table(sightings_df)
        .groupBy("dst_id")
        .agg(F.count("*").alias("referrer_count"))
        .where(referrer_count > watch_threshold)
        .withColumn("is_hub", referrer_count > hub_cap)
    )
    table = watched_targets_table(sightings_df.sparkSession, table_path)
    return start_foreach_batch_query(
        watched_df, table.apply, checkpoint_path, trigger_interval, "update"
    )


def daily_referrers_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table of ``count_daily_referrers``, keyed by ``seen_date`` and ``dst_id``."""
    return KeyedTable(spark, location, ["seen_date", "dst_id"], divided_by="seen_date")


def count_daily_referrers(
    sightings_df: DataFrame,
    table_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``sighting_count``, ``referrer_count`` and ``late_count`` per UTC day and target.

    A row is late if it was loaded more than 24 hours after it was seen. Late rows still count
    towards their event date.
    """
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("seen_at")
    dated_df = sightings_df.where(
        has_both_endpoints() & F.col("seen_at").isNotNull()
    ).select(
        utc_date("seen_at").alias("seen_date"),
        *LINK_COLUMNS,
        (delay_micros > DAY_MICROS).alias("late")
    )
    # Streaming does not support distinct counts, so union in one flagged row per link and day.
    first_sightings_df = (
        dated_df.drop("late").distinct().withColumn("first", F.lit(True))
    )
    counts_df = (
        dated_df.unionByName(first_sightings_df, allowMissingColumns=True)
        .groupBy("seen_date", "dst_id")
        .agg(
            F.count_if(F.col("first").isNull()).alias("sighting_count"),
            F.count("first").alias("referrer_count"),
            F.count_if("late").alias("late_count"),
        )
    )
    table = daily_referrers_table(sightings_df.sparkSession, table_path)
    return start_foreach_batch_query(
        counts_df, table.apply, checkpoint_path, trigger_interval, "update"
    )
