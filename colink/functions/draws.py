"""Hash-based pseudorandom numbers that are deterministic across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from colink.functions.vectors import elementwise


def hash_uniform(column: Column | str, seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the column value and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), column), 11) / float(2**53)


def random_vector(column: str, dimensions: int, seed: int) -> Column:
    """Return a vector of values in [-1, 1] that depends only on the column value and the seed."""
    return elementwise(
        f"xxhash64({seed}, {{i}}, {column}) / {float(2**63)}D", dimensions
    )
