"""Encode each id as a single number that sorts by degree, then by id.

    code = degree * span + position of the id

Pair generation processes many times more values than there are links. Encoding makes each value a
single 64-bit integer regardless of id length, and makes both degrees of a pair available without a
join. Among partners that share the same number of targets with a site, the smallest code ranks best.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from colink import limits
from colink.operators.graph import Degrees
from colink.operators.joins import (
    hashable_columns,
    lookup_join,
    deterministic_salt,
    salt_count,
    estimate_task_count,
)
from colink.operators.numbering import add_row_numbers
from colink.operators.parcels import repartition_packed

LARGEST_WORD = 2**63 - 1
# Approximate row size assumed when sizing tasks.
_NARROW_ROW_BYTES = 48


class IdEncoder:
    """Encode the ids in ``degrees``. ``table`` maps each id to its ``code``.

    Integer ids in a small enough range are used directly as positions. All other ids are assigned
    row numbers sorted by ``order_by``, which defaults to their natural order.
    """

    def __init__(self, degrees: Degrees, order_by: list[Column] | None = None):
        self._id_type = degrees.table.rows.schema[degrees.key].dataType
        self._lowest_id = None
        if isinstance(self._id_type, IntegralType) and order_by is None:
            min_id = degrees.lowest_id or 0
            max_id = degrees.highest_id or 0
            self._span = 2 ** (max_id - min_id).bit_length()
            if self._fits_word(degrees):
                self._lowest_id = min_id

        if self._lowest_id is not None:
            ids = degrees.table
            position = F.col(degrees.key).cast("bigint") - self._lowest_id
        else:
            ids = add_row_numbers(degrees.table.rows, order_by or [degrees.key])
            self._span = 2 ** ids.count.bit_length()
            position = F.col("position")

        degree = F.col(degrees.name).cast(
            "bigint" if self._fits_word(degrees) else "decimal(17)"
        )
        self.table = ids.select(
            degrees.key, (degree * self._span + position).alias("code")
        )
        self._ceiling = (degrees.largest + 1) * self._span

    @property
    def span(self) -> int:
        return self._span

    @property
    def are_words(self) -> bool:
        """Whether the codes are 64-bit integers rather than decimals."""
        return self._ceiling <= LARGEST_WORD

    def degree(self, code: str | Column) -> Column:
        return F.call_function("div", code, F.lit(self._span))

    def position(self, code_col: str) -> Column:
        """Extract the position from a code, for use as a sort key in id order."""
        return F.expr(f"bigint({code_col} % {self._span})")

    def tagged(self, code: Column, tag: Column, num_tags: int) -> Column:
        """Pack a code and a ``tag`` in ``[0, num_tags)`` into one number that sorts by code."""
        fits_bigint = self._ceiling * num_tags <= LARGEST_WORD
        return (code if fits_bigint else code.cast("decimal(28)")) * num_tags + tag

    def untagged(self, tagged_col: str, num_tags: int) -> tuple[Column, Column]:
        """Unpack a column produced by ``tagged`` into its code and tag."""
        tag = (F.col(tagged_col) % num_tags).cast("bigint")
        if self._ceiling * num_tags <= LARGEST_WORD:
            return F.expr(f"{tagged_col} div {num_tags}"), tag
        return ((F.col(tagged_col) - tag) / num_tags).cast(
            self.table.rows.schema["code"].dataType
        ), tag

    def decode(self, rows: DataFrame, **id_columns: str) -> DataFrame:
        """Add decoded id columns, e.g. ``decode(rows, site_id="site")`` decodes ``site``."""
        for name, code_col in id_columns.items():
            if self._lowest_id is None:
                rows = lookup_join(rows, self.table.named(name, code_col), code_col)
            else:
                decoded_id = self.position(code_col) + self._lowest_id
                rows = rows.withColumn(name, decoded_id.cast(self._id_type))
        return rows

    def decode_pairs(
        self, pairs: DataFrame, size: float, code_col: str, name: str
    ) -> DataFrame:
        """Decode one side of approximately ``size`` pairs from a graph without hubs.

        If the id table cannot be broadcast, the pairs are co-partitioned with it in a packed
        shuffle. A site's degree bounds its pair count, which determines how many salts it needs.
        """
        if (
            self._lowest_id is not None
            or self.table.is_small
            or size < limits.PACKED_ROWS
        ):
            return self.decode(pairs, **{name: code_col})
        num_ranges = self.range_count(size)
        num_salts = F.least(
            salt_count(self.degree(code_col) * limits.HUB_REFERRERS), F.lit(num_ranges)
        )
        first_range = deterministic_salt(num_ranges - num_salts + 1, code_col)
        row_range = (
            first_range + deterministic_salt(num_salts, *hashable_columns(pairs))
        ).cast("int")
        range_ids = F.sequence(
            first_range.cast("int"), (first_range + num_salts - 1).cast("int")
        )
        salted_df = pairs.withColumn("range", row_range)
        return self._named_in_ranges(
            salted_df, size, num_ranges, range_ids, code_col, name
        ).drop("range")

    def range_count(self, rows: float) -> int:
        """Estimate the number of tasks needed for this many rows, each containing an id."""
        avg_row_bytes = self.table.size / max(self.table.count, 1)
        return estimate_task_count(
            self.table.rows.sparkSession,
            rows * max(1, avg_row_bytes / _NARROW_ROW_BYTES),
        )

    def decode_in_ranges(
        self,
        rows: DataFrame,
        num_ranges: int,
        first: Column,
        last: Column,
        size: float = 0,
    ) -> DataFrame:
        """Move each row to the partition given by ``range`` and decode ``site`` into ``site_id``.

        Instead of being shuffled with every row, each id is replicated once to each range from
        ``first`` to ``last``, both expressions over ``site``. ``size`` is the estimated row count.
        """
        return self._named_in_ranges(
            rows, size, num_ranges, F.sequence(first, last), "site", "site_id"
        )

    def _named_in_ranges(
        self,
        rows: DataFrame,
        size: float,
        num_ranges: int,
        range_ids: Column,
        code_col: str,
        name: str,
    ) -> DataFrame:
        ids_df = self.table.rows.toDF(name, code_col)
        ids_df = ids_df.select(code_col, name, F.explode(range_ids).alias("range"))
        decoded_id = F.first(name, ignorenulls=True).over(
            Window.partitionBy("range", code_col)
        )
        return (
            repartition_packed(
                ids_df.unionByName(rows, allowMissingColumns=True),
                "range",
                num_ranges,
                size,
            )
            .withColumns({"is_row": F.isnull(name), name: decoded_id})
            .where("is_row")
            .drop("is_row")
        )

    def _fits_word(self, degrees: Degrees) -> bool:
        return (degrees.largest + 1) * self._span <= LARGEST_WORD
