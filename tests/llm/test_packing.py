import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from colink.llm import queries
from colink.llm.configurations import plan_sequences, round_solution, solve_packing_lp
from colink.llm.packing import assemble_sequences, pack_pieces, pack_documents
from tests.helpers import create_df, in_order, read_table_rows
from tests.llm.corpus import documents, generate_edge_case_rows


def validate_and_count_sequences(packed_rows, capacity: int) -> int:
    """Assert that no sequence has gaps, overlaps or excess tokens, and return the sequence count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def summarize_pieces(packed_rows) -> list[tuple]:
    return in_order(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
        for row in packed_rows
    )


def compute_expected_pieces(docs, plain_ids, eos_id: int, capacity: int) -> list[tuple]:
    return in_order(
        (
            doc_id,
            piece_index,
            piece_index * capacity,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
        )
        for doc_id, text in docs
        for piece_index, token_ids in enumerate(
            batched(plain_ids(text) + [eos_id], capacity)
        )
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    plan = plan_sequences(np.array([0, *counts]))
    slot_counts = Counter()
    for piece_lengths, num_sequences in plan.items():
        assert 0 < sum(piece_lengths) <= len(counts) and num_sequences > 0
        for length in piece_lengths:
            slot_counts[length] += num_sequences
    assert [slot_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_lp_outperforms_best_fit_decreasing_on_its_worst_case():
    """Johnson's example: the optimal packing uses 9n sequences, while best-fit decreasing uses 11n."""
    histogram = np.zeros(101, int)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert round_solution({}, histogram).total() == 1100
    assert sum(solve_packing_lp(histogram, 0.02).values()) == pytest.approx(
        900, rel=0.01
    )
    assert plan_sequences(histogram).total() == 900


def test_packs_edge_cases_and_assembles_token_ids_at_assigned_offsets(
    spark, vocabulary, plain_ids
):
    packed_df = pack_documents(
        documents(spark, generate_edge_case_rows()), vocabulary, capacity=128
    )
    packed_rows = packed_df.withColumn("ids_crc32", F.crc32("ids")).collect()
    assert summarize_pieces(packed_rows) == compute_expected_pieces(
        generate_edge_case_rows(), plain_ids, 1, 128
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_rows, 128)
    for row in packed_rows:
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_document_at_exact_capacity_is_not_split(spark, vocabulary):
    docs = [(1, "a " * 7), (2, "a " * 8)]
    packed_rows = pack_documents(
        documents(spark, docs), vocabulary, capacity=8
    ).collect()
    assert sorted((row.doc_id, row.length) for row in packed_rows) == [
        (1, 8),
        (2, 1),
        (2, 8),
    ]


def test_duplicate_pieces_get_distinct_slots_and_preserve_extra_columns(spark):
    schema = "doc_id bigint, piece int, length bigint, position string, offset string"
    packed_rows = pack_pieces(
        create_df(spark, [(1, 0, 3, "mine", "old")] * 100, schema), capacity=10
    ).collect()
    assert validate_and_count_sequences(packed_rows, 10) == 34
    assert {row.position for row in packed_rows} == {"mine"}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(
            create_df(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            capacity=10,
        )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).count() == 0


def test_sample_data_packs_within_one_sequence_of_lower_bound(
    spark, sample_dir, plain_ids
):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert summarize_pieces(packed_rows) == compute_expected_pieces(
        docs, plain_ids, 0, 2048
    )
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
