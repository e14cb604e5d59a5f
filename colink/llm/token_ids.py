"""Convert texts to token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from colink.llm.arrays import from_binary, lengths_to_offsets, expand_ranges, to_binary
from colink.llm.batches import Columns, map_batches, map_texts
from colink.llm.words import (
    GAP,
    MARK,
    Tokens,
    make_byte_classifier,
    lookup_vocabulary_indices,
)

# Approximate size limit of each worker's cache of words and their token ids.
CACHE_BYTES = 48 * 1024 * 1024

_TEXTS_PER_CALL = 256
_WORDS_PER_LINE = 100
_NON_WHITESPACE_BYTE_CLASSES = make_byte_classifier(rb"\S")
_PROBE_TEXT = " It's 42  o'clock,\tMr. X-ray.\n\nÉté, \x0b“naïve” a.b, (c)...\r\n"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition and its end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(
        cls, path: str | os.PathLike, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file, resolving a relative path against ``folder`` or $TOKENIZER_DIR.

        The file only needs to exist on the driver.
        """
        folder = os.environ.get("TOKENIZER_DIR", "") if folder is None else folder
        return cls(Path(folder, path).read_text(encoding="utf-8"), end_id)

    @property
    def size(self) -> int:
        return 1 + max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )


def tokenize(
    documents: DataFrame, vocabulary: Vocabulary, dtype: str = "<u4"
) -> DataFrame:
    """Return ``doc_id`` and ``ids``, the token ids of the full text packed as bytes of ``dtype``.

    The end-of-document token is appended, and no other special tokens are added. A null or empty
    text yields just the end-of-document token.
    """
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(
        vocabulary.definition
    )
    end_id = vocabulary.end_id

    def encode(texts: pa.Array) -> Columns:
        ids, offsets = _get_encoder(broadcast_definition.value).encode(texts)
        terminated_ids = np.insert(ids.astype(dtype, copy=False), offsets[1:], end_id)
        return [to_binary(terminated_ids, offsets + np.arange(len(offsets)))]

    return map_texts(documents, encode, "ids binary")


def count_token_ids(tokenized: DataFrame, size: int, dtype: str = "<u4") -> np.ndarray:
    """Count occurrences of each token id below ``size``, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(from_binary(batch["ids"], dtype)[0], minlength=size)
        seen_ids = np.flatnonzero(counts)
        yield [seen_ids, counts[seen_ids]]

    partial_counts = map_batches(
        tokenized.select("ids"), count_partition, "id bigint, uses bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


class _Encoder:
    """Batch text encoder with a per-worker word cache.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes each word
    independently. Such a tokenizer is only called on cache misses, which avoids most of its work.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.binary())
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(1 + max(vocab.values()), bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = 1
        probe_ids = (
            encode(pa.array([_PROBE_TEXT]))[0]
            for encode in (self._by_word, self._whole)
        )
        self._is_wordwise = bool(suffix) and np.array_equal(*probe_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        return self._by_word(texts) if self._is_wordwise else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            chunk = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), "<u4"))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def _in_lines(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words by joining them into lines and splitting the ids at word ends.

        This costs half as much as encoding each word separately.
        """
        lines = [" ".join(line) for line in batched(words.to_pylist(), _WORDS_PER_LINE)]
        ids, _ = self._whole(pa.array(lines, pa.large_string()))
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._whole(words)
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Tokens(texts, _classify_words_and_punctuation)
        indices, distinct_words = words.encode()
        ids, offsets = from_binary(self._ids_of(distinct_words), "<u4")
        lengths = np.diff(offsets)[indices]
        return (
            ids[expand_ranges(offsets[indices], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_indices = lookup_vocabulary_indices(self._words, words)
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.utf8_is_alpha(words.take(misses)).to_numpy(zero_copy_only=False)
        for subset, encode in (
            (misses[is_alpha], self._in_lines),
            (misses[~is_alpha], self._whole),
        ):
            cache_indices[subset] = len(self._words) + np.arange(len(subset))
            self._words = pa.concat_arrays([self._words, words.take(subset)])
            self._ids = pa.concat_arrays(
                [self._ids, to_binary(*encode(words.take(subset)))]
            )
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task per core.
    return _Encoder(definition)


def _classify_words_and_punctuation(data: np.ndarray) -> np.ndarray:
    """Classify bytes into whitespace-delimited words, splitting off a final period or comma after a letter."""
    classes = _NON_WHITESPACE_BYTE_CLASSES(data)
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_bytes = data[punct_indices - 1] | 0x20
    is_trailing = (
        (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
        & (classes[punct_indices + 1] == GAP)
    )
    classes[punct_indices[is_trailing]] = MARK
    return classes
