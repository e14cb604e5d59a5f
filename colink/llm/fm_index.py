"""An FM-index (Ferragina and Manzini, 2000) over one shard of word ids.

All methods are vectorized, so each step advances thousands of searches at once.
"""

import numpy as np

from colink.llm.arrays import lengths_to_offsets, expand_ranges

# Suffix sorting packs two ranks and a position into one 64-bit key.
_FIELD_BITS = 21
MAX_SYMBOLS = 2**_FIELD_BITS - 1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text that ends with a unique sentinel symbol.

    Uses prefix doubling. Each round sorts only the suffixes that are still tied.
    """
    suffix_array = np.empty(len(text), np.int64)
    ranks = text.astype(np.int64)
    slots = tied_suffixes = np.arange(len(text))
    prefix_length = 1
    while len(tied_suffixes):
        keys = (ranks.take(tied_suffixes) << _FIELD_BITS) | ranks.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        keys = (keys << _FIELD_BITS) | tied_suffixes
        keys.sort()
        tied_suffixes = keys & MAX_SYMBOLS
        keys >>= _FIELD_BITS
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        suffix_array[slots] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots.take(still_tied)
        tied_suffixes = tied_suffixes.take(still_tied)
        prefix_length = 2 * prefix_length
    return suffix_array


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """Answers symbol rank queries using one bit vector per level instead of one per node.

    This layout is known as a wavelet matrix (Claude and Navarro, 2012).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for level, vector in enumerate(self._levels):
            positions = self._descend(vector, positions, symbols & (1 << level) != 0)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.zeros(len(positions), np.int64)
        for level, vector in enumerate(self._levels):
            bits = vector[positions]
            symbols += bits * (1 << level)
            positions = self._descend(vector, positions, bits)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        vector: BitVector, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ones = vector.ones_before(positions)
        return np.where(bits, vector.zeros + ones, positions - ones)


class FMIndex:
    """Finds phrases in a text of positive symbols without storing the text or full suffix array.

    The suffix array is sampled at every ``sample_rate``-th text position.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        if max(len(symbols), symbols.max(initial=0)) > MAX_SYMBOLS:
            raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._smaller = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(
            text.take(suffix_array - 1), len(self._smaller) - 1
        )
        is_sampled = suffix_array // sample_rate * sample_rate == suffix_array
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        A phrase is a range of ``symbols``, each of which must occur in the text.
        """
        bounds = np.repeat([[0], [self._smaller[-1]]], len(starts), axis=1)
        active = np.arange(len(starts))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched)
                & (bounds[0, active] < bounds[1, active])
            ]
            query_symbols = symbols[starts[active] + lengths[active] - 1 - num_matched]
            ranks = self._preceding.rank(query_symbols, bounds[:, active])
            bounds[:, active] = self._smaller[query_symbols] + ranks
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, first_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the text positions of row ranges by LF-mapping each row until it hits a sample."""
        rows = expand_ranges(first_rows, counts)
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            samples = self._samples[self._is_sampled.ones_before(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
