"""Apply NumPy functions to a DataFrame's text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from colink.sources.shipping import ship_package

# Maximum bytes of text per batch, not counting the batch's last document.
BATCH_BYTES = 2 * 1024 * 1024

Columns = Sequence[pa.Array | np.ndarray | list]


def sanitize_text(column: str = "text") -> Column:
    """Return the text with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition. The first column must come from ``sanitize_text``."""
    ship_package(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    batch_bytes = BATCH_BYTES

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_split_batches_by_size(batches, batch_bytes)):
            arrays = [
                values if isinstance(values, pa.Array) else pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, arrow_schema.names)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    func: Callable[..., Columns],
    output_fields: str,
    keep: Sequence[Column | str] = ("doc_id",),
    inputs: Sequence[Column | str] = (),
    text: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and the per-row ``output_fields`` of ``func(texts, *inputs)``."""
    schema = StructType(
        [*rows.select(*keep).schema, *StructType.fromDDL(output_fields)]
    )
    num_args = 1 + len(inputs)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield [*batch.columns[num_args:], *func(*batch.columns[:num_args])]

    input_df = rows.select(sanitize_text(text), *inputs, *keep)
    return map_batches(
        input_df.toDF(*map(str, range(len(input_df.columns)))), process_batches, schema
    )


def to_list_array(values: pa.Array, row_indices: np.ndarray, rows: int) -> pa.ListArray:
    """Group ``values`` into one list per row. The values must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _split_batches_by_size(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.binary_length(batch.column(0)).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(lengths) - lengths) // size
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)
