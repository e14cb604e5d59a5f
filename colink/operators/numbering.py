"""Assign consecutive row numbers to sorted data without moving it to a single partition."""

from dataclasses import replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.functions.ids import id_sort_keys, is_integer, sort_by
from colink.sources.scratch import Table, materialize


def add_row_numbers(df: DataFrame, order_by: list[Column | str]) -> Table:
    """Add a 1-based ``position`` in ascending order of the sort keys, which must have no ties.

    Each range partition is numbered independently. Only per-partition statistics are collected.
    """
    helper_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_table = materialize(
        sort_by(df, order_by).withColumns(helper_cols), last_range=F.max("_range")
    )
    if sorted_table.stats["last_range"]:
        with_offsets = sorted_table.rows.join(
            F.broadcast(_partition_offsets(sorted_table.rows)), "_range"
        )
    else:
        with_offsets = sorted_table.rows.withColumn("_shift", F.lit(1))
    position = F.expr("_serial + _shift AS position")
    return replace(sorted_table, rows=with_offsets.select(*df.columns, position))


def build_id_dictionary(edges: DataFrame) -> DataFrame:
    """Return the distinct source and target text ids, numbered in id order.

    Columns: ``site_id``, ``is_integer``, ``position``.
    """
    ids = edges.select(
        F.explode(F.array("src_id", "dst_id")).alias("site_id")
    ).distinct()
    numbered_ids = add_row_numbers(ids, id_sort_keys("site_id")).rows
    return numbered_ids.select(
        "site_id", is_integer("site_id").alias("is_integer"), "position"
    )


def _partition_offsets(sorted_df: DataFrame) -> DataFrame:
    """Return the offset that converts each partition's ``_serial`` values to global positions."""
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    partition_ids, row_counts, min_serials = zip(*sorted(partition_stats))
    start_positions = accumulate(row_counts, initial=1)
    offsets = [start - serial for serial, start in zip(min_serials, start_positions)]
    return sorted_df.sparkSession.createDataFrame(
        pa.table({"_range": partition_ids, "_shift": offsets})
    )
