"""Word embeddings by random indexing (Kanerva et al., 2000), with document-level pooling.

Every word has a sparse random index vector. Its embedding is the sum of the index vectors of its
context words over the whole corpus, so words used in similar contexts get similar embeddings. Runs
of punctuation count as words. Words are hashed into a fixed number of rows (the hashing trick), so
the model size is independent of the corpus and no vocabulary is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from colink.llm.batches import Columns, map_batches, sanitize_text
from colink.llm.words import Tokens, words_and_marks

_CONTEXT_OFFSETS = (-2, -1, 1, 2)
_NON_ZEROS = 2
_ROWS_PER_BLOCK = 64
_WORDS_AT_ONCE = 4096


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit vector per hash bucket, or zeros if it had no context words."""

    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        return 3 * self.table.shape[1] + 2

    def of(self, words: list[str]) -> np.ndarray:
        return self.table[
            _rows(Tokens(pa.array(words), words_and_marks), len(self.table))
        ]

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one pooled feature vector per text, all zeros for texts without words.

        The features are the mean and standard deviation of the word vectors, the mean element-wise
        product of adjacent vectors (which captures repetition), the norm of the mean, and the log
        word count.
        """
        tokens = Tokens(texts, words_and_marks)
        rows = _rows(tokens, len(self.table))
        pooled = np.zeros((len(texts), self.pooled_width), np.float32)
        for text_idx in np.flatnonzero(tokens.counts):
            pooled[text_idx] = self._pool(
                rows[tokens.offsets[text_idx] : tokens.offsets[text_idx + 1]]
            )
        return pooled

    def _pool(self, rows: np.ndarray) -> np.ndarray:
        sums = np.zeros((3, self.table.shape[1]))
        for start in range(0, len(rows), _WORDS_AT_ONCE):
            with_lookahead = self.table.take(
                rows[start : start + _WORDS_AT_ONCE + 1], axis=0
            )
            vectors = with_lookahead[:_WORDS_AT_ONCE]
            sums[0] += np.einsum("ij->j", vectors)
            sums[1] += np.einsum("ij,ij->j", vectors, vectors)
            sums[2] += np.einsum("ij,ij->j", with_lookahead[:-1], with_lookahead[1:])
        mean, mean_square, mean_product = sums / len(rows)
        std = np.sqrt(np.maximum(mean_square - mean**2, 0))
        scalar_features = np.sqrt(mean @ mean), np.log1p(len(rows))
        return np.concatenate([mean, std, mean_product, scalar_features])


def learn_word_vectors(
    documents: DataFrame, rows: int = 2**15, dimensions: int = 64, seed: int = 0
) -> WordVectors:
    """Learn word vectors by summing contexts over all documents. ``rows`` must be a multiple of 64.

    Each task pre-aggregates into a single table and shuffles it in blocks, so frequent words cause
    no skew. The sums are integers, so the result is independent of the partitioning.
    """
    if rows <= 0 or rows % _ROWS_PER_BLOCK:
        raise ValueError(f"rows must be a positive multiple of {_ROWS_PER_BLOCK}")

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Each context offset has its own index vectors, each with one +1 and one -1 entry.
        shape = len(_CONTEXT_OFFSETS), _NON_ZEROS, rows
        nonzero_dims = np.random.default_rng(seed).integers(
            0, dimensions, shape, np.int16
        )
        sums = np.zeros(rows * dimensions, np.int64)
        for batch in batches:
            _accumulate_contexts(
                sums, Tokens(batch.column(0), words_and_marks), nonzero_dims, dimensions
            )
        blocks = sums.reshape(-1, _ROWS_PER_BLOCK * dimensions)
        nonzero_block_ids = np.flatnonzero(blocks.any(axis=1))
        yield [
            nonzero_block_ids,
            [_compress_sums(blocks[block_id]) for block_id in nonzero_block_ids],
        ]

    def merge_partial_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block_size = _ROWS_PER_BLOCK * dimensions
        total = sum(
            _decompress_sums(sums.as_py(), block_size)
            for batch in batches
            for sums in batch["sums"]
        )
        yield pa.record_batch(
            {"block": pa.array([key[0]]), "sums": [_compress_sums(total)]}
        )

    schema = "block bigint, sums binary"
    partial_sums_df = map_batches(
        documents.select(sanitize_text()), aggregate_partition, schema
    )
    table = np.zeros((rows // _ROWS_PER_BLOCK, _ROWS_PER_BLOCK * dimensions))
    for block_id, sums in (
        partial_sums_df.groupBy(F.col("block"))
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        table[block_id] = _decompress_sums(sums, table.shape[1])
    table = table.reshape(rows, dimensions)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    return WordVectors(table.astype(np.float32))


def _rows(tokens: Tokens, count: int) -> np.ndarray:
    token_indices, distinct_tokens = tokens.encode()
    words = distinct_tokens.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxh32_intdigest, words), np.int64, len(words)) % count
    ).take(token_indices)


def _accumulate_contexts(
    sums: np.ndarray, tokens: Tokens, nonzero_dims: np.ndarray, dimensions: int
) -> None:
    rows = _rows(tokens, nonzero_dims.shape[-1])
    text_indices = tokens.owners
    for offset, (positive_dims, negative_dims) in zip(_CONTEXT_OFFSETS, nonzero_dims):
        distance = abs(offset)
        same_text = text_indices[distance:] == text_indices[:-distance]
        left_rows = rows[:-distance][same_text]
        right_rows = rows[distance:][same_text]
        target_rows, context_rows = (
            (left_rows, right_rows) if offset > 0 else (right_rows, left_rows)
        )
        np.add.at(sums, target_rows * dimensions + positive_dims.take(context_rows), 1)
        np.add.at(sums, target_rows * dimensions + negative_dims.take(context_rows), -1)


def _compress_sums(sums: np.ndarray) -> bytes:
    """Compress with zstd after grouping bytes by significance, which helps for small integers."""
    return pa.compress(
        sums.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", True
    )


def _decompress_sums(compressed: bytes, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 8 * size, "zstd"), np.uint8
    ).reshape(8, size)
    return np.ascontiguousarray(byte_planes.T).view("<i8").ravel()
