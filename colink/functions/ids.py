"""Sort order for string ids, which may be a mix of integer and non-integer values.

Ids are always matched as exact strings: ``7``, ``007`` and ``+7`` are three different sites. The
numeric value is used only for ordering, so that site 2 sorts before site 10.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink import limits

# An integer id is an optional sign followed by ASCII digits.
INTEGER_ID_PATTERN = r"\A[+-]?[0-9]+\z"
_INTEGER_ID_TYPE = "decimal(38,0)"


def parse_integer_id(column: str) -> Column:
    """Parse an id as an integer; return null if it is not one or exceeds 38 significant digits."""
    raw_id = F.col(column)
    return F.when(raw_id.rlike(INTEGER_ID_PATTERN), raw_id.try_cast(_INTEGER_ID_TYPE))


def is_integer(column: str) -> Column:
    """Return whether the id is sorted numerically."""
    return parse_integer_id(column).isNotNull()


def id_sort_keys(column: str) -> list[Column]:
    """Return ascending sort keys: integer ids by value and then string, then other ids by string.

    Wide decimals are slow to sort, so values are compared as doubles wherever that is exact.
    """
    approx_value = F.coalesce(
        parse_integer_id(column).cast("double"), F.lit(float("inf"))
    )
    needs_decimal = F.abs(approx_value).between(2.0**53, 1e39)
    return [
        approx_value,
        F.when(needs_decimal, F.col(column).try_cast(_INTEGER_ID_TYPE)),
        F.col(column),
    ]


def with_sort_keys(
    df: DataFrame, keys: list[Column | str]
) -> tuple[DataFrame, list[str]]:
    """Add the sort key expressions as columns and return the DataFrame and the key column names.

    Sorting directly by an expression would re-evaluate it in every comparison.
    """
    key_columns = {
        f"_key{i}": key for i, key in enumerate(keys) if isinstance(key, Column)
    }
    key_names = [
        f"_key{i}" if isinstance(key, Column) else key for i, key in enumerate(keys)
    ]
    return df.withColumns(key_columns), key_names


def sort_by(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Sort ascending into at most ``MAX_TASKS`` range partitions, computing keys once per row."""
    keyed_df, key_names = with_sort_keys(df, keys)
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > limits.MAX_TASKS:
        partitioned_df = keyed_df.repartitionByRange(limits.MAX_TASKS, *key_names)
        return partitioned_df.sortWithinPartitions(*key_names).select(*df.columns)
    return keyed_df.orderBy(*key_names).select(*df.columns)


def id_precedes(first: str, second: str) -> Column:
    """Return whether ``first`` precedes ``second``: numerically for two integers, else as strings.

    This is not a total order (2 < 10 < 1a < 2), so it can orient a pair but cannot be used to sort.
    """
    left = parse_integer_id(first)
    right = parse_integer_id(second)
    return F.when(left != right, left < right).otherwise(F.col(first) < F.col(second))
