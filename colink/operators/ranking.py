"""Select the top-k neighbours of each site from any table of scores."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from colink import limits
from colink.functions.ids import id_sort_keys, is_integer, with_sort_keys
from colink.operators import parcels
from colink.operators.joins import (
    hashable_columns,
    deterministic_salt,
    estimate_task_count,
)

RECOMMENDATION_COLUMNS = ["site_id", "similar_site", "similarity", "rank"]
_LARGE_K_SALT_COUNT = 256


def validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


def top_k_per_group(
    df: DataFrame, group_by: list[Column | str], order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based ``rank``.

    Spark's window group limit keeps ``k`` rows per group in each task before the shuffle, so a
    skewed group never lands whole in one task. Above a configured ``k`` that optimization is
    disabled, so groups are salted and ranked in two stages instead.
    """
    validate_k(k)

    def rank_and_limit(input_df: DataFrame, keys: list[Column | str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).where(F.col("rank") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df,
            [
                *group_by,
                deterministic_salt(F.lit(_LARGE_K_SALT_COUNT), *hashable_columns(df)),
            ],
        )
    return rank_and_limit(df, group_by)


def explode_both_orders(
    first_col: str, second_col: str, aliases: tuple[str, str] | None = None
) -> Column:
    """Return a generator expression that emits the two columns in original and swapped order."""
    first_alias, second_alias = aliases or (first_col, second_col)
    return F.inline(
        F.array(
            F.struct(
                F.col(first_col).alias(first_alias),
                F.col(second_col).alias(second_alias),
            ),
            F.struct(
                F.col(second_col).alias(first_alias),
                F.col(first_col).alias(second_alias),
            ),
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each scored pair in both directions in one pass, without validating or deduplicating."""
    return pairs.select(
        explode_both_orders("site_a", "site_b", ("site_id", "similar_site")),
        "similarity",
    )


def rank_stored_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return each site's top ``k`` neighbours from a stored ``score_pairs`` result.

    Ties go to the smaller id in its native order. For large inputs with integer ids, each task
    shuffles only its local top ``k`` per site, as packed payloads.
    """
    validate_k(k)
    directed_pairs = symmetrize_pairs(pairs)
    has_integer_ids = isinstance(
        directed_pairs.schema["site_id"].dataType, IntegralType
    )
    if not has_integer_ids or (num_pairs := pairs.count()) < limits.PACKED_ROWS:
        return top_k_per_group(
            directed_pairs, ["site_id"], [F.desc("similarity"), "similar_site"], k
        )
    num_blocks = estimate_task_count(pairs.sparkSession, num_pairs)

    def select_top_k(table: pa.Table) -> pa.Table:
        site, neighbour, score = (column.to_numpy() for column in table.columns)
        order = np.lexsort((neighbour, -score, site))
        rank = (
            parcels.exclusive_cumsum_by_key(
                site[order], np.ones(len(order), bool)
            ).astype(np.int32)
            + 1
        )
        return table.take(order[rank <= k]).append_column("rank", [rank[rank <= k]])

    def partition_chunk(chunk: pa.Table) -> parcels.BlockTables:
        candidates = select_top_k(chunk).drop_columns("rank")
        site_ids = candidates["site_id"].to_numpy().astype(np.int64)
        return parcels.split_by_block(
            candidates, parcels.hash_to_block(site_ids, num_blocks)
        )

    def rank_block(_: int, candidates: pa.Table) -> Iterator[pa.Table]:
        yield select_top_k(candidates)

    schema = directed_pairs.withColumn("rank", F.lit(1)).schema.toNullable()
    return parcels.shuffle_and_apply(
        parcels.pack_by_block(directed_pairs, partition_chunk),
        num_blocks,
        rank_block,
        schema,
    )


def rank_scored_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return each site's top ``k`` neighbours from a table of ``(site_a, site_b, similarity)``.

    Rows with a null or NaN are ignored. A duplicated pair takes two ranks, so pass input that may
    contain duplicates through ``canonicalize_pairs`` first. Ties go to the smaller id; for text
    ids, see ``merge_tied_ids``.
    """
    validate_k(k)
    directed_pairs = symmetrize_pairs(
        pairs.dropna(subset=["site_a", "site_b", "similarity"])
    )
    if not isinstance(directed_pairs.schema["similar_site"].dataType, StringType):
        return top_k_per_group(
            directed_pairs, ["site_id"], [F.desc("similarity"), "similar_site"], k
        )
    keyed_pairs, id_order = with_sort_keys(directed_pairs, id_sort_keys("similar_site"))
    keyed_pairs = keyed_pairs.withColumn("integer", is_integer("similar_site"))
    is_integer_id = F.col("integer")
    candidates = top_k_per_group(
        keyed_pairs, ["site_id", is_integer_id], [F.desc("similarity"), *id_order], k
    )
    return merge_tied_ids(candidates, ["site_id"], is_integer_id, id_order, k).select(
        *RECOMMENDATION_COLUMNS
    )


def merge_tied_ids(
    candidates: DataFrame,
    site_keys: list[str],
    is_integer_id: Column,
    id_order: list[Column | str],
    k: int,
) -> DataFrame:
    """Merge each site's top ``k`` integer and non-integer ids (``similar_site``) into one ranking.

    Two integers compare numerically and any other two ids as text, which no single sort key can
    express. Ties are therefore resolved by a two-way merge: integers and non-integers are each
    sorted by ``id_order``, and the lexicographically smaller head is taken next. This is equivalent
    to sorting each integer by the running lexicographic maximum of the tied integers up to itself.
    """
    neighbour = F.col("similar_site")
    running_window = (
        Window.partitionBy(*site_keys)
        .orderBy(F.desc("similarity"), *id_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    max_tied_id = F.max(F.struct(-F.col("similarity"), neighbour)).over(running_window)[
        "similar_site"
    ]
    keyed_candidates = candidates.withColumn(
        "turn", F.when(is_integer_id, max_tied_id).otherwise(neighbour)
    )
    return top_k_per_group(
        keyed_candidates, site_keys, [F.desc("similarity"), "turn", *id_order], k
    )


def nest_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return one row per ``site_id`` with an array of up to k ``candidates`` in rank order."""
    entry = F.struct("rank", F.struct("similarity", "similar_site").alias("candidate"))
    sorted_candidates = F.sort_array(F.collect_list(entry)).getField("candidate")
    return recommendations.groupBy("site_id").agg(sorted_candidates.alias("candidates"))
