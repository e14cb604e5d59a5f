"""Vectorized tokenization of text batches, operating on their UTF-8 bytes."""

import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colink.llm.arrays import from_binary

GAP, WORD, MARK = 0, 1, 2

ByteClassifier = Callable[[np.ndarray], np.ndarray]


def make_byte_classifier(
    word_pattern: bytes, mark_pattern: bytes = rb"(?!)"
) -> ByteClassifier:
    """Build a classifier from single-byte regexes for ``WORD`` and ``MARK``; other bytes are ``GAP``."""
    table = bytes(
        (
            WORD
            if re.match(word_pattern, byte)
            else MARK if re.match(mark_pattern, byte) else GAP
        )
        for byte in (bytes([value]) for value in range(256))
    )
    return lambda data: np.frombuffer(bytearray(data).translate(table), np.uint8)


_ASCII_WORD_AND_PUNCTUATION_CLASSES = make_byte_classifier(
    rb"[0-9A-Za-z\x80-\xff]", rb"\S"
)


def words_and_marks(data: np.ndarray) -> np.ndarray:
    """Classify letters and digits as ``WORD`` and punctuation as ``MARK``.

    Punctuation includes typographic quotes and dashes.
    """
    classes = _ASCII_WORD_AND_PUNCTUATION_CLASSES(data)
    latin = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
    general = np.flatnonzero(data == 0xE2)  # U+2000 to U+2FFF
    classes[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = (
        MARK
    )
    return classes


def words_only(data: np.ndarray) -> np.ndarray:
    return words_and_marks(data) & WORD


class Tokens:
    """The tokens of a batch of texts, defined as maximal runs of bytes of one non-``GAP`` class.

    ``starts`` and ``ends`` are byte offsets into ``data``, in which each text is followed by a
    newline. The tokens of text ``i`` have indices ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, classify: ByteClassifier):
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        terminated = pc.binary_join_element_wise(texts, empty, newline)
        self.data, self.text_starts = from_binary(terminated, "u1")
        classes = classify(self.data)
        boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        self._edges = np.concatenate([[0], boundaries])
        self._runs = np.flatnonzero(classes[self._edges[:-1]])
        self.starts, self.ends = self._edges[self._runs], self._edges[self._runs + 1]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encode(self, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the tokens, returning their indices and the distinct tokens."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        runs = pa.Array.from_buffers(pa.large_string(), len(self._edges) - 1, buffers)
        encoded = runs.take(self._runs).dictionary_encode()
        indices = encoded.indices.to_numpy()
        if lower:
            encoded = pc.utf8_lower(encoded.dictionary).dictionary_encode()
            indices = encoded.indices.to_numpy()[indices]
        return indices, encoded.dictionary

    def code_points(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive token ranges to start and end code point offsets within their texts."""
        continuation_bytes = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_starts[self.owners[first]]
        byte_offsets = np.stack([text_starts, self.starts[first], self.ends[last]])
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return start - text_start, end - text_start


def lookup_vocabulary_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 if absent. Neither array may contain duplicates."""
    if len(words) >= len(vocabulary):
        return pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    reverse_indices = lookup_vocabulary_indices(
        words, vocabulary
    )  # Build the hash table on the shorter array.
    matched = np.flatnonzero(reverse_indices >= 0)
    indices = np.full(len(words), -1)
    indices[reverse_indices[matched]] = matched
    return indices
