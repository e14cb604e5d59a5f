"""Equi-joins that keep partitions balanced when the join key is skewed."""

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colink import limits
from colink.sources.scratch import Table, materialize


def estimate_task_count(spark: SparkSession, rows: float) -> int:
    """Estimate the number of tasks for a stage that outputs this many rows.

    Adaptive query execution sizes tasks by input, which gives far too few for high-fan-out stages.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        min(limits.MAX_TASKS, math.ceil(rows / limits.ROWS_PER_TASK)),
    )


def salt_count(rows: Column, rows_per_salt: Column | int | None = None) -> Column:
    """Return the number of salts needed for a key with this many rows."""
    num_salts = F.ceil(
        rows / (limits.HOT_KEY_ROWS if rows_per_salt is None else rows_per_salt)
    )
    return F.least(F.greatest(num_salts, F.lit(1)), F.lit(limits.MAX_TASKS))


def deterministic_salt(num_salts: Column, *hash_cols: Column | str) -> Column:
    """Derive a row's salt by hashing its values, so that task retries produce the same salt."""
    return F.pmod(F.xxhash64(F.lit(0), *hash_cols), F.coalesce(num_salts, F.lit(1)))


def hashable_columns(rows: DataFrame) -> list[str]:
    """Return the columns to salt by, excluding floats, whose sums can vary across task retries."""
    return [
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(double|float)\b", dtype)
    ]


def explode_salts(num_salts: Column) -> Column:
    """Return a generator expression that replicates a row once per salt."""
    return F.explode(F.sequence(F.lit(0), F.coalesce(num_salts, F.lit(1)) - 1))


def lookup_join(
    rows: DataFrame,
    table: Table,
    on: str | list[str],
    how: str = "inner",
    load: Column | None = None,
) -> DataFrame:
    """Join a DataFrame of any size with a lookup table that has one or a few rows per key.

    The table is broadcast if its measured size is small. Otherwise, hot keys are salted based on
    ``load``, an expression over the table that gives the number of input rows per key. Without
    ``load``, skew is left to Spark's adaptive skew join.
    """
    if _can_broadcast(table):
        return rows.join(F.broadcast(table.rows), on, how)
    if load is None:
        return skew_splittable_join(
            rows, table.rows.hint(_choose_join_strategy(table)), on, how
        )
    salter = _KeySalter(table.rows, _as_list(on), load)
    return salter.join(
        salter.spread(rows), table.rows, how, _choose_join_strategy(table)
    )


def skew_splittable_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join so that Spark's adaptive skew join can always split the hot keys.

    Spark skips skew handling if an upstream or downstream operator shares the join's partitioning,
    such as an aggregation on the same key. Adding a synthetic join key prevents that.
    """
    keys = _as_list(on)
    key_schema = rows.select(*keys).union(lookup_df.select(*keys)).schema
    # One bit is enough. A full hash would not compress and would double the size of a narrow row.
    synthetic_key = (
        F.xxhash64(*(F.col(field.name).cast(field.dataType) for field in key_schema))
        < 0
    )
    left = rows.withColumn("_key", synthetic_key)
    right = lookup_df.withColumn("_key", synthetic_key)
    return left.join(right, [*keys, "_key"], how).drop("_key")


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side whose size Spark may underestimate, e.g. after explode."""
    return rows.hint("merge")


class RepeatedLookup:
    """Context manager for running ``lookup_join`` on the same rows against successive tables.

    For tables too large to broadcast, the rows are salted, shuffled, sorted and cached once, so
    later joins shuffle only the table. The rows should be materialized so that lost cache
    partitions are cheap to recompute. ``key_counts`` contains the join key and its row count.
    """

    def __init__(self, rows: DataFrame, key_counts: DataFrame):
        self._key, count_col = key_counts.columns
        self._rows = rows
        self._salts = _KeySalter(key_counts, [self._key], F.col(count_col))
        self._arranged = None

    def __enter__(self) -> "RepeatedLookup":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._arranged is not None:
            self._arranged.unpersist()

    def join(self, table: Table) -> DataFrame:
        if _can_broadcast(table):
            return lookup_join(self._rows, table, self._key)
        if self._arranged is None:
            num_partitions = estimate_task_count(
                self._rows.sparkSession, self._rows.count()
            )
            salted_df = self._salts.spread(self._rows).repartition(
                num_partitions, self._key, "_salt"
            )
            self._arranged = salted_df.sortWithinPartitions(
                self._key, "_salt"
            ).persist()
        return self._salts.join(self._arranged, table.rows, "inner", "merge")


class _KeySalter:
    """Salt the rows of the hottest keys and replicate the matching lookup rows for each salt."""

    def __init__(self, key_counts: DataFrame, keys: list[str], load: Column):
        self._keys = keys
        self._heavy = F.broadcast(
            key_counts.where(load > limits.HOT_KEY_ROWS)
            .groupBy(F.xxhash64(*keys).alias("_key"))
            .agg(salt_count(F.max(load)).alias("_slices"))
            .orderBy(F.desc("_slices"), "_key")
            .limit(limits.MAX_HOT_KEYS)
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        return self._salted(
            rows, deterministic_salt(F.col("_slices"), *hashable_columns(rows))
        )

    def join(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str, strategy: str
    ) -> DataFrame:
        replicated_df = self._salted(lookup_df, explode_salts(F.col("_slices")))
        return salted_df.join(
            replicated_df.hint(strategy), [*self._keys, "_salt"], how
        ).drop("_salt")

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        flagged_df = rows.withColumn("_key", F.xxhash64(*self._keys)).join(
            self._heavy, "_key", "left"
        )
        return flagged_df.select(*rows.columns, salt.alias("_salt"))


def tiled_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Run a many-to-many inner join that tolerates skew on both sides.

    Matches are counted first, so both sides are read twice and should be materialized or cheap to
    recompute. Each hot key is split into a grid of tiles: a row gets one salt for its own side and
    is replicated across all salts of the other, so every match is produced exactly once, in a tile
    of bounded size.
    """
    keys = _as_list(on)
    left_count = F.col("left_rows")
    right_count = F.col("right_rows")
    cost = left_count.cast("double") * right_count + left_count + right_count
    key_counts = (
        left.select(*keys, F.lit(True).alias("is_left"))
        .unionByName(right.select(*keys, F.lit(False).alias("is_left")))
        .groupBy(*keys)
        .agg(
            F.count_if("is_left").alias("left_rows"),
            F.count_if(~F.col("is_left")).alias("right_rows"),
        )
    )
    total_cost, max_cost = key_counts.agg(F.sum(cost), F.max(cost)).first()

    if (max_cost or 0) > limits.HOT_KEY_ROWS:
        grids = materialize(
            key_counts.where(cost > limits.HOT_KEY_ROWS).select(
                *keys,
                _tile_count(left_count, right_count).alias("_rows"),
                _tile_count(right_count, left_count).alias("_cols"),
            )
        )
        left = _replicate_to_tiles(left, grids, keys, own="_rows", other="_cols")
        right = _replicate_to_tiles(right, grids, keys, own="_cols", other="_rows")
        keys = [*keys, "_rows", "_cols"]

    num_partitions = estimate_task_count(left.sparkSession, total_cost or 0)
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left.join(disable_broadcast(right), keys).drop("_rows", "_cols")


def _tile_count(own_count: Column, other_count: Column) -> Column:
    """Count the tiles along this side. They are square unless the other side has too few rows."""
    square_side = F.lit(math.sqrt(limits.HOT_KEY_ROWS))
    return salt_count(
        own_count, F.greatest(square_side, limits.HOT_KEY_ROWS / (other_count + 1))
    )


def _replicate_to_tiles(
    df: DataFrame, grids: Table, keys: list[str], own: str, other: str
) -> DataFrame:
    """Replicate each row to its tiles, replacing the grid dimensions with tile coordinates."""
    return lookup_join(df, grids, keys, "left").select(
        *df.columns,
        deterministic_salt(F.col(own), *hashable_columns(df)).alias(own),
        explode_salts(F.col(other)).alias(other),
    )


def _can_broadcast(table: Table) -> bool:
    """Check that the table is small and broadcast joins are enabled for the session."""
    threshold = table.rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return table.is_small and not threshold.startswith("-")


def _choose_join_strategy(table: Table) -> str:
    """Prefer a shuffle hash join, which avoids a sort, if each table partition fits in memory."""
    num_partitions = int(
        table.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        "shuffle_hash"
        if table.size <= num_partitions * limits.HASHED_BYTES
        else "merge"
    )


def _as_list(on: str | list[str]) -> list[str]:
    return [on] if isinstance(on, str) else on
