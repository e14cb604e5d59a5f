"""Shuffle rows as compressed columnar payloads.

A shuffled row of two or three numbers takes about three times the size of its values. To reduce
shuffle size, rows are partitioned into numbered *blocks*, and each task sends a block its rows as
one packed payload: a small Parquet file in the binary ``parcel`` column.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from colink import limits
from colink.operators.joins import deterministic_salt, estimate_task_count
from colink.sources.shipping import ship_package

PACKED_SCHEMA = "block int, parcel binary"
# Input bytes that a task packs at a time, and rows that it processes at a time. Neither size
# affects results.
_CHUNK_BYTES = 48 * 1024 * 1024
_CHUNK_ROWS = 200_000
_PRIME, _MULTIPLIER = 2**31 - 1, 1_343_714_438
_PACKED_TYPES = (IntegerType(), LongType(), DoubleType(), StringType())
# Each block's payloads are unpacked sequentially in this many sub-blocks.
_NUM_SUB_BLOCKS = 64

# Pairs of (destination block id, table).
BlockTables = Iterable[tuple[int, pa.Table]]


def hash_to_block[Code: (Column, np.ndarray)](code: Code, num_blocks: int) -> Code:
    """Hash a code to a block id. Spark and NumPy give the same result for non-negative codes."""
    return code % _PRIME * _MULTIPLIER % _PRIME % num_blocks


def repartition_packed(
    df: DataFrame, block_col: str, num_blocks: int, estimated_rows: float
) -> DataFrame:
    """Like ``repartitionById``, but packs large inputs. Packs best if the first column repeats."""
    if not _should_pack(df, estimated_rows):
        return df.repartitionById(num_blocks, block_col)
    return _shuffle_packed(
        df, block_col, num_blocks, lambda chunk: chunk, df.drop(block_col).schema
    )


def pre_aggregate(df: DataFrame, keys: list[str], estimated_rows: float) -> DataFrame:
    """Prepare rows for aggregation. Each output row represents ``copies`` identical input rows.

    Rows with equal keys get the same ``block``, which the downstream grouping must include.
    Duplicates are combined before the shuffle, so a hot key only shuffles its distinct rows.
    """
    num_blocks = estimate_task_count(df.sparkSession, estimated_rows)
    if not _should_pack(df, estimated_rows):
        return df.withColumns({"block": F.lit(0), "copies": F.lit(1)})

    def combine_duplicates(chunk: pa.Table) -> pa.Table:
        groups = chunk.group_by(chunk.column_names, use_threads=False)
        return groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "copies"}
        )

    bucketed_df = df.withColumn(
        "block", deterministic_salt(F.lit(num_blocks), *keys).cast("int")
    )
    return _shuffle_packed(
        bucketed_df,
        "block",
        num_blocks,
        combine_duplicates,
        df.selectExpr("*", "1L AS copies").schema,
    )


def pack_by_block(
    df: DataFrame, partitioner: Callable[[pa.Table], BlockTables]
) -> DataFrame:
    """Split each size-bounded chunk into blocks with ``partitioner`` and pack them as payloads."""
    ship_package(df.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield from pack(partitioner(chunk)).to_batches()

    return df.mapInArrow(pack_partition, PACKED_SCHEMA)


def shuffle_and_apply(
    packed_df: DataFrame,
    num_blocks: int,
    func: Callable[[int, pa.Table], Iterable[pa.Table]],
    schema: StructType | str,
) -> DataFrame:
    """Shuffle payloads by block and apply ``func`` to the id and rows of each non-empty block."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            packed_table = pa.Table.from_batches(non_empty_batches)
            for result in func(
                packed_table["block"][0].as_py(), unpack(packed_table["parcel"])
            ):
                yield from result.to_batches()

    return packed_df.repartitionById(num_blocks, "block").mapInArrow(
        process_partition, schema
    )


def split_by_block(table: pa.Table, block_ids: np.ndarray) -> BlockTables:
    """Split a table by block id, preserving row order within each block."""
    order = np.argsort(block_ids, kind="stable")
    table = table.take(order)
    return ((block, table[run]) for block, run in runs(block_ids[order]))


def pack(block_tables: BlockTables) -> pa.Table:
    records = [
        {"block": block, "parcel": encode(table)} for block, table in block_tables
    ]
    return pa.Table.from_pylist(
        records, pa.schema({"block": pa.int32(), "parcel": pa.binary()})
    )


def unpack(payloads: Iterable[pa.Scalar]) -> pa.Table:
    """Decode one or more payloads into a single table."""
    return pa.concat_tables(map(decode, payloads)).combine_chunks()


def encode(table: pa.Table) -> bytes:
    encodings, dictionary_columns = {}, []
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            dictionary_columns.append(f"{name}.list.element")
        elif pa.types.is_integer(column.type):
            is_sorted = (np.diff(column.to_numpy()) >= 0).all()
            encodings[name] = (
                "DELTA_BINARY_PACKED" if is_sorted else "BYTE_STREAM_SPLIT"
            )
        elif not pa.types.is_struct(column.type) and 2 * len(column.unique()) <= len(
            column
        ):
            dictionary_columns.append(name)
        elif pa.types.is_string(column.type):
            encodings[name] = "DELTA_LENGTH_BYTE_ARRAY"
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=dictionary_columns,
        column_encoding=encodings,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def decode(parcel: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts wherever any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_run_start)


def runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the key and slice of each run of equal keys."""
    bounds = pairwise([*run_starts(keys), len(keys)])
    return ((int(keys[start]), slice(start, end)) for start, end in bounds)


def pieces(keys: np.ndarray, sizes: np.ndarray | None = None) -> Iterator[slice]:
    """Batch sorted rows without splitting a key. A batch's last key may exceed the size limit."""
    starts = run_starts(keys)
    offsets = starts if sizes is None else (np.cumsum(sizes) - sizes)[starts]
    batch_starts = starts[run_starts(offsets // _CHUNK_ROWS)]
    return (slice(start, end) for start, end in pairwise([*batch_starts, len(keys)]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + (starts - np.cumsum(lengths) + lengths).repeat(
        lengths
    )


def exclusive_cumsum_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each row, the sum of the preceding values in its run of equal keys."""
    starts = run_starts(keys)
    prefix_sums = np.cumsum(values) - values
    return prefix_sums - prefix_sums[starts].repeat(np.diff(starts, append=len(keys)))


def _should_pack(df: DataFrame, estimated_rows: float) -> bool:
    has_supported_types = all(field.dataType in _PACKED_TYPES for field in df.schema)
    return has_supported_types and estimated_rows >= limits.PACKED_ROWS


def _shuffle_packed(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    preprocess: Callable[[pa.Table], pa.Table],
    payload_schema: StructType,
) -> DataFrame:
    """Pack and shuffle rows, then unpack them in an aggregate so Spark retains the partitioning."""

    def partition_chunk(chunk: pa.Table) -> BlockTables:
        chunk = preprocess(chunk).sort_by(payload_schema.names[0])
        return split_by_block(
            chunk.select(payload_schema.names), chunk[block_col].to_numpy()
        )

    @F.arrow_udf(ArrayType(payload_schema.toNullable()))
    def unpack_payloads(payloads: pa.Array) -> pa.Scalar:
        records = unpack(payloads).to_struct_array().combine_chunks()
        return pa.ListArray.from_arrays([0, len(records)], records)[0]

    shuffled_df = (
        pack_by_block(df, partition_chunk)
        .toDF(block_col, "parcel")
        .repartitionById(num_blocks, block_col)
    )
    sub_blocks = shuffled_df.groupBy(
        block_col, (F.crc32("parcel") % _NUM_SUB_BLOCKS).alias("lot")
    )
    return sub_blocks.agg(unpack_payloads("parcel").alias("rows")).select(
        block_col, F.inline_outer("rows")
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
