"""Detect possible coordination: pairs of sites that add the same links within an hour of each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.functions.times import HOUR_MICROS, period_number
from colink.operators.edges import LINK_COLUMNS, has_both_endpoints
from colink.operators.joins import lookup_join, tiled_join
from colink.sources.scratch import Table, materialize

SLOT_KEY_COLUMNS = [*LINK_COLUMNS, "hour"]


def bucket_additions_by_hour(changes: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` addition time, in microseconds, per link and clock ``hour``."""
    ts_micros = F.unix_micros("changed_at")
    additions = changes.where("change_type = 'add'").where(
        has_both_endpoints() & ts_micros.isNotNull()
    )
    hour = period_number("changed_at", HOUR_MICROS).alias("hour")
    return merge_slots(
        additions.select(
            *LINK_COLUMNS, hour, ts_micros.alias("first"), ts_micros.alias("last")
        )
    )


def merge_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy(*SLOT_KEY_COLUMNS).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def find_coadding_pairs(slots: DataFrame, sites: Table, min_targets: int) -> DataFrame:
    """Return ``site_a``, ``site_b`` and ``target_count`` for pairs that include one of ``sites``.

    A pair must share at least two targets, so candidate generation can skip each site's hottest
    target without missing any pair. That target is then checked only for the candidate pairs. As a
    result, a single hot key (a link that many sites add at once) generates no candidates by itself.
    """
    if min_targets < 2:
        raise ValueError(f"a burst needs at least 2 targets, not {min_targets}")
    site_slots = lookup_join(slots, sites, "src_id", "left_semi")
    targets = materialize(site_slots.select("dst_id").distinct())
    target_slots = materialize(lookup_join(slots, targets, "dst_id", "left_semi")).rows
    hourly_counts = materialize(target_slots.groupBy("dst_id", "hour").count())
    hot_targets = materialize(
        lookup_join(site_slots, hourly_counts, ["dst_id", "hour"], load=F.col("count"))
        .groupBy("src_id")
        .agg(F.max_by("dst_id", F.struct("count", "dst_id")).alias("busiest"))
    )
    probe_hours = F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + 1))
    probes = materialize(
        lookup_join(site_slots, hot_targets, "src_id")
    ).rows.withColumn("hour", probe_hours)
    other_slots = target_slots.selectExpr(
        "src_id AS other",
        "dst_id",
        "hour",
        "first AS other_first",
        "last AS other_last",
    )

    is_hot_target = F.col("dst_id") == F.col("busiest")
    candidates = materialize(
        tiled_join(probes.where(~is_hot_target), other_slots, ["dst_id", "hour"])
        .where(_is_within_one_hour() & (F.col("src_id") != F.col("other")))
        .select("src_id", "other", "dst_id")
        .distinct()
    ).rows
    hot_target_matches = (
        tiled_join(
            candidates.drop("dst_id").distinct(), probes.where(is_hot_target), "src_id"
        )
        .join(other_slots, ["other", "dst_id", "hour"])
        .where(_is_within_one_hour())
    )
    return (
        candidates.unionByName(hot_target_matches.select(*candidates.columns))
        .groupBy(
            F.least("src_id", "other").alias("site_a"),
            F.greatest("src_id", "other").alias("site_b"),
        )
        .agg(F.count_distinct("dst_id").alias("target_count"))
        .where(F.col("target_count") >= min_targets)
    )


def _is_within_one_hour() -> Column:
    gap = F.greatest(
        F.col("other_first") - F.col("last"), F.col("first") - F.col("other_last")
    )
    return gap <= HOUR_MICROS
