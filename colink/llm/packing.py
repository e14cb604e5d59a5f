"""Pack tokenized documents into as few fixed-capacity training sequences as possible.

Only the histogram of piece lengths is collected to the driver. The resulting plan assigns each
piece a slot by its rank in length order, so a very common length does not cause data skew.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink.llm.arrays import lengths_to_offsets, positions_to_sequence_indices
from colink.llm.batches import to_struct_array
from colink.llm.configurations import Configuration, plan_sequences
from colink.llm.documents import DocumentEnvelope
from colink.llm.token_ids import Vocabulary, tokenize
from colink.operators.joins import lookup_join
from colink.operators.numbering import add_row_numbers
from colink.sources.scratch import materialize
from colink.sources.shipping import ship_package

MAX_SEQUENCE_LENGTH = 2048

_ID_BYTES = 4


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize, split and pack documents, returning ``split_into_pieces`` rows with their placements."""
    return pack_pieces(
        split_into_pieces(tokenize(documents, vocabulary), capacity), capacity
    )


def split_into_pieces(
    tokenized: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Split the output of ``tokenize`` into pieces. Only documents over ``capacity`` yield several.

    Columns: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. A null or empty text yields one piece containing the end token id.
    """
    piece_bytes = _ID_BYTES * capacity
    slices = F.transform(
        F.sequence(F.lit(1), F.length("ids"), F.lit(piece_bytes)),
        lambda start_byte: F.col("ids").substr(start_byte, F.lit(piece_bytes)),
    )
    return tokenized.select(
        "doc_id", F.posexplode(slices).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / _ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based and contiguous.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns are preserved, except
    that any existing placement is replaced. Duplicate rows each get their own slot. Raises
    ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    envelope = DocumentEnvelope(
        pieces.drop("sequence_id", "offset"), ("doc_id", "piece", "length")
    )
    is_valid_length = F.col("length").between(1, capacity)
    with_row_ids = envelope.rows.withColumn("row", F.monotonically_increasing_id())
    materialized = materialize(with_row_ids, fitting=F.count_if(is_valid_length))
    if materialized.stats["fitting"] != materialized.count:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in materialized.rows.groupBy("length").count().collect():
        histogram[length] = count
    # Sort only the keys, so that token ids are not shuffled before their placements are known.
    sort_keys = ["length", "doc_id", "piece", "row"]
    numbered = add_row_numbers(materialized.rows.select(*sort_keys), sort_keys)

    ship_package(pieces.sparkSession)
    slot_index = pieces.sparkSession.sparkContext.broadcast(
        _SlotIndex(plan_sequences(histogram))
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(positions: pa.Array) -> pa.Array:
        return slot_index.value.of(positions.to_numpy() - 1)

    placements = materialize(
        numbered.rows.select("row", assign_slots("position").alias("place"))
    )
    numbered.discard()
    return envelope.restore(
        lookup_join(materialized.rows, placements, "row"),
        "place.sequence_id",
        "place.offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, and ``doc_ids`` with their ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class _SlotIndex:
    """A packing plan's slots, sorted by length and run-length encoded across identical sequences."""

    def __init__(self, plan: Counter[Configuration]):
        runs, first_sequence_id = [], 0
        for piece_lengths, num_sequences in sorted(plan.items(), reverse=True):
            offset = 0
            for length, num_copies in Counter(piece_lengths).items():
                runs.append(
                    (length, first_sequence_id, num_sequences, num_copies, offset)
                )
                offset += length * num_copies
            first_sequence_id += num_sequences
        columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        (
            self._lengths,
            self._first_sequences,
            num_sequences,
            self._copies,
            self._offsets,
        ) = columns
        self._first_ranks = lengths_to_offsets(num_sequences * self._copies)

    def of(self, ranks: np.ndarray) -> pa.StructArray:
        run_indices = positions_to_sequence_indices(ranks, self._first_ranks)
        sequence_indices, copy_indices = np.divmod(
            ranks - self._first_ranks[run_indices], self._copies[run_indices]
        )
        return to_struct_array(
            sequence_id=self._first_sequences[run_indices] + sequence_indices,
            offset=self._offsets[run_indices]
            + copy_indices * self._lengths[run_indices],
        )
