"""Set similarity metrics, computed from the sizes of two sets and of their intersection."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def union_size(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    return size_a + size_b - intersection_size


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    return intersection_size / union_size(intersection_size, size_a, size_b)


def cosine(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    return intersection_size / F.sqrt(size_a.cast("double") * size_b)


def dice(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    return 2 * intersection_size / (size_a + size_b)


def overlap_coefficient(
    intersection_size: Column, size_a: Column, size_b: Column
) -> Column:
    return intersection_size / F.least(size_a, size_b)


def rarity(referrer_count: Column) -> Column:
    """Return a target's Adamic-Adar weight, or null if it has one referrer and cannot be shared."""
    return F.try_divide(F.lit(1.0), F.log(referrer_count))


def quantize_score(score: Column) -> Column:
    """Quantize a score into a sort key, as the low bits of a double sum vary by summation order."""
    return F.floor(score * 1e9 + 0.5)
