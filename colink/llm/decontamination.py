"""Detect and remove benchmark contamination in training documents.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A
window is a word n-gram from a benchmark item; an item shorter than the window size is a single
window. A document word is a hit if it falls inside any occurrence of a window.

Each task builds an FM-index per shard of its own documents and searches it for all windows, so no
document text is shuffled and neither duplicates nor common passages cause skew.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink.llm.arrays import (
    lengths_to_offsets,
    positions_to_sequence_indices,
    expand_ranges,
    find_true_runs,
)
from colink.llm.batches import (
    Columns,
    map_texts,
    to_list_array,
    to_struct_array,
    sanitize_text,
)
from colink.llm.documents import DocumentEnvelope
from colink.llm.fm_index import FMIndex
from colink.llm.spans import replace_ranges, rewrite_spans
from colink.llm.words import Tokens, make_byte_classifier, lookup_vocabulary_indices
from colink.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = Fraction(1, 20)

# Maximum words per index. Longer documents span several shards that overlap by a window.
SHARD_WORDS = 2**20
# Target size of benchmark text per broadcast. Larger benchmarks are searched in several passes.
BLOCK_BYTES = 16 * 1024 * 1024

_WORD_BYTE_CLASSES = make_byte_classifier(rb"[0-9a-z\x80-\xff]")
_HIT_SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, words: bigint>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Returns the ``keep`` columns followed by ``n_words``, ``n_hit``, ``item_ids`` (sorted as
    strings), ``spans`` (runs of hit words, in code points and in words) and ``contaminated``, which
    is true if there are any hits and the fraction of hit words is at least ``threshold``.

    Null text in either input has no words. Duplicate items count once. Items with a null id produce
    hits but are omitted from ``item_ids``. An empty benchmark produces no hits.
    """
    if not 0 < 2 * window <= SHARD_WORDS:
        raise ValueError(f"window must be from 1 to {SHARD_WORDS // 2} words")
    keep_with_text = list(dict.fromkeys([*keep, "text"]))
    marked_df = documents.select(
        *keep_with_text,
        F.array().cast(_HIT_SPANS_SCHEMA).alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    *earlier_blocks, last_block = _blocks(benchmark)
    previous_table = None
    for block in earlier_blocks:
        current_table = materialize(
            _mark_contaminated_spans(marked_df, block, window, keep_with_text)
        )
        if previous_table:
            previous_table.discard()
        marked_df = current_table.rows
        previous_table = current_table

    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return _mark_contaminated_spans(marked_df, last_block, window, keep).withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": (n_hit > 0)
            & (n_hit * threshold.denominator >= n_words * threshold.numerator),
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    envelope = DocumentEnvelope(documents)
    contamination_df = find_contamination(
        envelope.rows, benchmark, keep=envelope.columns, **kwargs
    )
    return envelope.restore(contamination_df.where(~F.col("contaminated")))


def remove_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents with hit spans removed from the text and any ``n_chars`` updated."""

    def remove_spans(text: str, spans: list[dict]) -> str:
        return replace_ranges(
            text, (("", span["start"], span["end"]) for span in spans)
        )

    envelope = DocumentEnvelope(documents, visible=("doc_id", "text", "n_chars"))
    contamination_df = find_contamination(
        envelope.rows, benchmark, window, keep=envelope.columns
    )
    return envelope.restore(
        rewrite_spans(contamination_df, remove_spans, envelope.columns)
    )


class _BenchmarkWindows:
    """The n-gram windows of a set of benchmark items, stored as ranges of their word ids."""

    def __init__(self, items: pa.Table, window: int):
        words = Tokens(
            pc.ascii_lower(items["text"].combine_chunks()), _WORD_BYTE_CLASSES
        )
        self.words, self.vocabulary = words.encode()
        self.item_ids = items["item_id"].combine_chunks()
        windows_per_item = np.minimum(
            words.counts, np.maximum(words.counts - window + 1, 1)
        )
        self.items = np.repeat(
            np.arange(len(windows_per_item), dtype=np.int32), windows_per_item
        )
        self.starts = expand_ranges(words.offsets[:-1], windows_per_item).astype(
            np.int32
        )
        self.lengths = np.minimum(words.counts, window).astype(np.int32)[self.items]


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into blocks of about ``BLOCK_BYTES``."""
    normalized_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    )
    items = materialize(normalized_df.distinct())
    num_blocks = max(1, math.ceil(items.size / BLOCK_BYTES))
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return [items.rows.where(block_id == i) for i in range(num_blocks)]


def _mark_contaminated_spans(
    marked_df: DataFrame, items: DataFrame, window: int, keep: Sequence[str]
) -> DataFrame:
    """Merge the hits for ``items`` into the ``spans`` and ``item_ids`` from earlier passes."""
    windows = marked_df.sparkSession.sparkContext.broadcast(
        _BenchmarkWindows(items.toArrow(), window)
    )
    shard_words = SHARD_WORDS

    def mark_batch(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> Columns:
        words = Tokens(pc.ascii_lower(texts), _WORD_BYTE_CLASSES)
        word_ids, vocabulary = words.encode()
        # End each text with a separator that no window contains, so matches cannot span documents.
        stream = np.insert(word_ids, words.offsets[1:], len(vocabulary))
        text_starts = words.offsets + np.arange(len(words.offsets))
        query_word_ids = lookup_vocabulary_indices(
            vocabulary, windows.value.vocabulary
        )[windows.value.words]

        is_hit = _build_previous_hit_mask(spans, text_starts)
        matched_item_ids = [set(ids) for ids in item_ids.to_pylist()]
        for shard_start in range(0, len(stream), shard_words - window + 1):
            shard = stream[shard_start : shard_start + shard_words]
            for positions, length, ids in _find_window_occurrences(
                shard, query_word_ids, windows.value
            ):
                is_hit[shard_start + positions[:, None] + np.arange(length)] = True
                for doc_index in set(
                    positions_to_sequence_indices(
                        shard_start + positions, text_starts
                    ).tolist()
                ):
                    matched_item_ids[doc_index].update(ids)

        starts, ends = find_true_runs(is_hit)
        doc_indices = positions_to_sequence_indices(starts, text_starts)
        char_starts, char_ends = words.code_points(
            starts - doc_indices, ends - 1 - doc_indices
        )
        merged_spans = to_struct_array(
            start=char_starts,
            end=char_ends,
            first_word=starts - text_starts[doc_indices],
            words=ends - starts,
        )
        n_hit = np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64)
        return [
            words.counts,
            n_hit,
            list(map(list, matched_item_ids)),
            to_list_array(merged_spans, doc_indices, len(texts)),
        ]

    output_fields = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_HIT_SPANS_SCHEMA}"
    return map_texts(
        marked_df, mark_batch, output_fields, keep=keep, inputs=["spans", "item_ids"]
    )


def _build_previous_hit_mask(spans: pa.Array, text_starts: np.ndarray) -> np.ndarray:
    flat_spans = spans.flatten()
    doc_indices = pc.list_parent_indices(spans).to_numpy()
    span_starts = text_starts[doc_indices] + flat_spans.field("first_word").to_numpy()
    is_hit = np.zeros(text_starts[-1], bool)
    is_hit[expand_ranges(span_starts, flat_spans.field("words").to_numpy())] = True
    return is_hit


def _find_window_occurrences(
    shard: np.ndarray, wanted: np.ndarray, windows: _BenchmarkWindows
) -> Iterator[tuple[np.ndarray, int, list[str]]]:
    """Return the start positions, length and item ids of each distinct window found in the shard.

    ``wanted`` holds the windows' word ids in the shard's vocabulary, with -1 for unknown words.
    """
    is_present = np.zeros(2 + max(shard.max(), wanted.max(initial=0)), bool)
    is_present[shard] = True
    word_to_symbol = np.cumsum(is_present, dtype=np.int32) * is_present
    symbols = word_to_symbol[wanted]
    missing_cumsum = lengths_to_offsets(symbols == 0)
    candidates = np.flatnonzero(
        missing_cumsum[windows.starts + windows.lengths]
        == missing_cumsum[windows.starts]
    )

    index = FMIndex(word_to_symbol.take(shard))
    first_rows, counts = index.search(
        symbols, windows.starts[candidates], windows.lengths[candidates]
    )
    matched_windows = candidates[counts > 0]
    matches = pa.table(
        {
            "row": first_rows[counts > 0],
            "count": counts[counts > 0],
            "length": windows.lengths[matched_windows],
            "item": windows.item_ids.take(windows.items[matched_windows]),
        }
    )
    phrases = matches.group_by(["row", "count", "length"], use_threads=False).aggregate(
        [("item", "list")]
    )
    counts = phrases["count"].to_numpy()
    positions = np.split(
        index.locate(phrases["row"].to_numpy(), counts), np.cumsum(counts)[:-1]
    )
    return zip(
        positions, phrases["length"].to_pylist(), phrases["item_list"].to_pylist()
    )
