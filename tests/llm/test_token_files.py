import heapq
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from colink.llm import batches, queries, token_ids
from colink.llm.huffman import HuffmanCode, compute_code_lengths
from colink.llm.token_files import read_token_files, write_token_files
from colink.llm.token_ids import Vocabulary, tokenize
from tests.helpers import in_order, rows, read_table_rows
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text

TEXT_FRAGMENTS = [*"aZé.,'1 \t\n\x0b\x1c ́Σ😀", "'s", "J̌", "<|endoftext|>", "the", "ﬁ"]


def serialize_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    ids, offsets = token_ids._get_encoder(vocabulary.definition).encode(
        pa.array(texts, pa.string())
    )
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(plain_ids, texts)
    )


def test_word_cache_overflow_does_not_change_token_ids(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(token_ids, "CACHE_BYTES", 2000)
    encoder = token_ids._Encoder(vocabulary.definition)
    for text in (generate_text(200, seed) for seed in range(6)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=50256)
    text = "Two  spaces,\n a line."
    expected = Tokenizer.from_str(vocabulary.definition).encode(text).ids + [50256]
    assert rows(tokenize(documents(spark, [(1, text)]), vocabulary)) == [
        (1, serialize_token_ids(expected))
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    valid_lengths = (
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**bits for bits in candidate) <= 1
    )
    assert lengths.max() <= max_bits and (0.5 ** lengths.astype(int)).sum() == 1
    assert lengths @ counts == min(
        sum(map(int.__mul__, candidate, counts)) for candidate in valid_lengths
    )


def test_encoded_size_matches_huffman_when_length_limit_is_not_reached():
    counts = np.random.default_rng(0).integers(50, 5000, 700)
    heap, total_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        total_bits += merged
    assert compute_code_lengths(counts, 24) @ counts == total_bits


def test_codewords_are_assigned_in_canonical_order():
    bits, _ = HuffmanCode(np.array([3, 1, 0, 3, 2])).encode(np.array([1, 4, 0, 3]), 8)
    assert f"{int.from_bytes(bits):032b}" == "".join(["0", "10", "110", "111"]).ljust(
        32, "0"
    )


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError, match="max_bits"):
        compute_code_lengths(np.ones(9, int), 3)


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=300), st.integers(1, 20))
def test_decoding_can_start_at_any_checkpoint(ids, interval):
    code = HuffmanCode(compute_code_lengths(np.bincount(ids) ** 4, 7))
    bits, checkpoints = code.encode(np.array(ids), interval)
    for checkpoint_index in {0, len(checkpoints) // 2, len(checkpoints) - 1}:
        expected = ids[checkpoint_index * interval :]
        assert (
            code.decode(bits, checkpoints[checkpoint_index:], interval)[
                : len(expected)
            ].tolist()
            == expected
        )


def test_edge_case_rows_round_trip_in_order_across_blocks(
    spark, tmp_path, vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(batches, "BATCH_BYTES", 500)
    write_token_files(
        documents(spark, generate_edge_case_rows()),
        str(tmp_path),
        vocabulary,
        shard_tokens=15_000,
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    expected = in_order(
        (doc_id, serialize_token_ids(plain_ids(text) + [1]))
        for doc_id, text in generate_edge_case_rows()
    )
    assert in_order((row.doc_id, bytes(row.ids)) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    files = sorted((tmp_path / "blocks").glob("part-*"))
    blocks = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1
    assert sum(blocks, []) == [doc_id for doc_id, _ in expected]


def test_empty_input_writes_empty_output_that_is_not_overwritten(
    spark, tmp_path, vocabulary
):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), str(tmp_path), vocabulary)


def test_sample_table_round_trip(spark, sample_dir, plain_ids):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = plain_ids(text) + [1]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(serialize_token_ids(ids)))
        )
        offset += len(ids)
    assert rows(queries.token_file_round_trip(spark, sample_dir)) == expected
