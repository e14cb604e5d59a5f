"""Compressed storage for token ids, sorted by ascending ``doc_id``.

A token folder holds three Parquet tables, so every file is covered by Spark's commit protocol:

``code``
    ``id`` and ``bits``: the code lengths of a canonical Huffman code shared by the whole corpus.
``blocks``
    One file per shard and one row per block of whole documents: ``shard``, ``first`` (the block's
    token offset within its shard), ``doc_ids``, ``lengths``, ``bits`` (the encoded token ids) and
    ``checkpoints`` (the bit offset of every ``interval``-th token). Blocks are independent of each
    other, and decoding can start at any checkpoint.
``shards``
    ``shard`` and ``shard_start`` (the number of tokens in all earlier shards). This table is
    written last, so a folder without it is incomplete.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colink.llm.arrays import from_binary, lengths_to_offsets, to_binary
from colink.llm.batches import Columns, map_batches
from colink.llm.huffman import HuffmanCode, compute_code_lengths
from colink.llm.token_ids import Vocabulary, count_token_ids, tokenize
from colink.sources.paths import join_path, resolve
from colink.sources.scratch import scratch_scope, materialize

# Beyond five digits, part file names no longer sort in partition order.
MAX_SHARDS = 100_000


def write_token_files(
    documents: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    max_bits: int = 20,
    checkpoint_interval: int = 256,
    shard_tokens: int = 2**24,
) -> None:
    """Tokenize and Huffman-encode all documents, and write them to a new token folder.

    ``max_bits`` limits the codeword length, and ``shard_tokens`` is the target number of tokens per
    file. A null or empty text is stored as just the end-of-document token. Null ``doc_id`` values
    sort first, and rows with the same ``doc_id`` are ordered by their token bytes. Empty input
    produces a valid folder with no blocks. An existing folder is never overwritten.
    """
    spark = documents.sparkSession
    folder = resolve(location)
    vocab_size = vocabulary.size
    dtype = "<u2" if vocab_size <= 2**16 else "<u4"
    with scratch_scope():
        texts = documents.select(F.col("doc_id").cast("bigint"), "text")
        tokenized = materialize(tokenize(texts, vocabulary, dtype)).rows
        counts = count_token_ids(tokenized, vocab_size, dtype)
        code_lengths = compute_code_lengths(counts, max_bits)
        code_table = pa.table(
            {"id": np.arange(vocab_size), "bits": code_lengths.astype(np.int32)}
        )
        spark.createDataFrame(code_table).coalesce(1).write.parquet(
            join_path(folder, "code")
        )

        num_shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(counts.sum() / shard_tokens),
        )
        sorted_df = (
            tokenized.repartitionByRange(min(num_shards, MAX_SHARDS), "doc_id")
            .sortWithinPartitions("doc_id", "ids")
            .select("ids", "doc_id", F.spark_partition_id().alias("shard"))
        )
        blocks = _encode_blocks(sorted_df, code_lengths, dtype, checkpoint_interval)
        writer = blocks.write.option("parquet.enable.dictionary", "false")
        writer.parquet(join_path(folder, "blocks"), compression="none")
    written_blocks = spark.read.parquet(join_path(folder, "blocks"))
    _compute_shard_offsets(written_blocks).write.parquet(join_path(folder, "shards"))


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read and decode the documents in a token folder.

    Columns: ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers, including the end-of-document token).
    """
    folder = resolve(location)
    code_table = spark.read.parquet(join_path(folder, "code")).toArrow().sort_by("id")
    code_lengths = code_table["bits"].to_numpy().astype(np.uint8)
    shards = spark.read.parquet(join_path(folder, "shards"))  # At most MAX_SHARDS rows.
    blocks = spark.read.parquet(join_path(folder, "blocks")).join(
        F.broadcast(shards), "shard"
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        code = HuffmanCode(code_lengths)
        for batch in batches:
            for bits, checkpoints, interval, doc_ids, doc_lengths, block_start in zip(
                *batch.columns
            ):
                ids = code.decode(
                    bits.as_py(), checkpoints.values.to_numpy(), interval.as_py()
                )
                offsets = lengths_to_offsets(doc_lengths.values.to_numpy())
                doc_starts = block_start.as_py() + offsets[:-1]
                yield [
                    doc_ids.values,
                    doc_starts,
                    doc_lengths.values,
                    to_binary(ids, offsets),
                ]

    start_col = (F.col("shard_start") + F.col("first")).alias("start")
    return map_batches(
        blocks.select(
            "bits", "checkpoints", "interval", "doc_ids", "lengths", start_col
        ),
        decode,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _encode_blocks(
    sorted_df: DataFrame, code_lengths: np.ndarray, dtype: str, interval: int
) -> DataFrame:
    """Encode each Arrow batch of documents as one block."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        code, block_offset = HuffmanCode(code_lengths), 0
        for batch in batches:
            ids, offsets = from_binary(batch["ids"], dtype)
            bits, checkpoints = code.encode(ids, interval)
            shard = batch["shard"][0].as_py()
            doc_ids = batch["doc_id"].to_pylist()
            block = (
                shard,
                block_offset,
                len(ids),
                doc_ids,
                np.diff(offsets),
                interval,
                checkpoints,
                bits,
            )
            yield [[value] for value in block]
            block_offset += len(ids)

    return map_batches(
        sorted_df,
        encode,
        "shard int, first bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,"
        " interval int, checkpoints array<bigint>, bits binary",
    )


def _compute_shard_offsets(blocks: DataFrame) -> DataFrame:
    """Compute the global token offset of each shard.

    The unpartitioned window is safe because it processes one row per shard, at most ``MAX_SHARDS``.
    """
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shard_sizes.select(
        "shard", (running_total - F.col("n_tokens")).alias("shard_start")
    )
