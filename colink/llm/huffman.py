"""Length-limited canonical Huffman coding, vectorized over arrays of ids."""

from functools import cached_property

import numpy as np

from colink.llm.arrays import lengths_to_offsets

# Caps the decoding table, which has one entry per bit string of the maximum code length.
MAX_TABLE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most ``max_bits``, with 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Among ids with equal counts,
    a smaller id never gets a shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_TABLE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_TABLE_BITS} and fit {len(used_ids)} ids"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) <= 1:
        lengths[used_ids] = 1
        return lengths

    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages, leaves_by_level = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaves_by_level.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    num_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaves_by_level):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code for the given lengths, with codewords ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.int64)
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._entries = 1 << (self._width - self._lengths[self._ids])
        entry_offsets = lengths_to_offsets(self._entries)[:-1].astype(np.uint64)
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._ids] = entry_offsets << np.uint64(64 - self._width)

    def encode(self, ids: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Return the bitstream (MSB first, 32-bit padded) and every ``interval``-th id's bit offset."""
        bit_offsets = lengths_to_offsets(self._lengths.take(ids))
        num_words = -(-bit_offsets[-1] // 32)
        bit_offsets = bit_offsets[:-1]
        # A codeword spans at most two consecutive 32-bit words. Codewords are shorter than 32 bits,
        # so at least one starts in every word except possibly the last.
        shifted = self._left_aligned.take(ids) >> (bit_offsets & 31).view(np.uint64)
        first_code_indices = np.flatnonzero(np.diff(bit_offsets >> 5, prepend=-1))
        word_pairs = np.bitwise_or.reduceat(shifted, first_code_indices)
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs.astype(np.uint32)
        return words[:num_words].astype(">u4").tobytes(), bit_offsets[::interval]

    def decode(self, bits: bytes, checkpoints: np.ndarray, interval: int) -> np.ndarray:
        """Decode ``interval`` ids from each checkpoint. Ids past the end of ``bits`` are undefined.

        All checkpoints advance in lockstep, with one table lookup per id.
        """
        ids, lengths = self._table
        words = np.frombuffer(bits + bytes(4), ">u4").astype(np.uint64)
        word_pairs = (words[:-1] << np.uint64(32)) | words[1:]
        positions = np.array(checkpoints, np.int64)
        decoded = np.empty((interval, len(positions)), "<u4")
        for step in range(interval):
            lookahead = word_pairs.take(positions >> 5, mode="clip") << (
                positions & 31
            ).view(np.uint64)
            table_indices = (lookahead >> np.uint64(64 - self._width)).view(np.int64)
            decoded[step] = ids.take(table_indices)
            positions += lengths.take(table_indices)
        return decoded.T.ravel()

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding table that maps each bit string to the id and length of its leading codeword."""
        ids = np.repeat(self._ids.astype("<u4"), self._entries)
        return ids, self._lengths.astype(np.uint8)[ids]
