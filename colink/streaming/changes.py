"""Streaming jobs over the change feed of added and removed links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from colink.operators.bursts import (
    SLOT_KEY_COLUMNS,
    bucket_additions_by_hour,
    find_coadding_pairs,
    merge_slots,
)
from colink.operators.joins import lookup_join
from colink.plans.link_merge import LinkTable
from colink.sources.keyed_table import KeyedTable
from colink.sources.scratch import materialize
from colink.streaming.runtime import start_foreach_batch_query


def track_link_states(
    changes_df: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge changes into a ``LinkTable``, tolerating out-of-order and duplicate events."""
    table = LinkTable(changes_df.sparkSession, table_path)
    return start_foreach_batch_query(
        changes_df,
        lambda batch_df: table.merge(batch_df, quarantine_path),
        checkpoint_path,
        trigger_interval,
    )


def burst_pairs_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table of ``detect_bursts``: ``site_a``, ``site_b``, ``target_count``."""
    return KeyedTable(spark, location, ["site_a", "site_b"])


def detect_bursts(
    changes_df: DataFrame,
    table_path: str,
    additions_path: str,
    checkpoint_path: str,
    min_targets: int = 2,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track site pairs that added at least ``min_targets`` common links within an hour of each other.

    The full history of additions is stored at ``additions_path``, so late events can still match.
    Each batch recounts only the pairs involving its own sites; counts never decrease.
    """
    spark = changes_df.sparkSession
    additions = KeyedTable(spark, additions_path, SLOT_KEY_COLUMNS)
    bursts = burst_pairs_table(spark, table_path)

    def process_batch(batch_df: DataFrame) -> None:
        new_slots = materialize(bucket_additions_by_hour(batch_df))
        slots_df = new_slots.rows
        if additions.exists():
            existing_df = lookup_join(
                additions.read(), new_slots, SLOT_KEY_COLUMNS, "left_semi"
            )
            slots_df = merge_slots(slots_df.unionByName(existing_df))
        additions.apply(slots_df)
        active_sites = materialize(new_slots.rows.select("src_id").distinct())
        bursts.apply(find_coadding_pairs(additions.read(), active_sites, min_targets))

    return start_foreach_batch_query(
        changes_df, process_batch, checkpoint_path, trigger_interval
    )
