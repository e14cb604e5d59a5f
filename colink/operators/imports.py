"""Validate and deduplicate external ``(site_a, site_b, similarity)`` scores with string ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.functions.ids import id_precedes


def pair_rejection_reason() -> Column:
    """Return the reason a row is invalid, or null if it is valid."""
    similarity = F.col("similarity")
    return (
        F.when(F.col("site_a").isNull() | F.col("site_b").isNull(), "missing_id")
        .when(F.col("site_a") == F.col("site_b"), "self_pair")
        .when(similarity.isNull() | F.isnan(similarity), "missing_score")
        .when(~similarity.between(0, 1), "score_out_of_range")
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate valid rows by unordered pair, returning the highest score and ``row_count``."""
    is_ordered = F.col("in_order")
    site_a = F.col("site_a")
    site_b = F.col("site_b")
    return (
        pairs.where(pair_rejection_reason().isNull())
        .withColumn("in_order", id_precedes("site_a", "site_b"))
        .groupBy(
            F.when(is_ordered, site_a).otherwise(site_b).alias("site_a"),
            F.when(is_ordered, site_b).otherwise(site_a).alias("site_b"),
        )
        .agg(F.max("similarity").alias("similarity"), F.count("*").alias("row_count"))
    )
