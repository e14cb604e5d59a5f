import random
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colink.llm import decontamination, queries
from colink.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from colink.llm.fm_index import FMIndex, WaveletTree, build_suffix_array
from tests.helpers import create_df, in_order, rows
from tests.llm.corpus import (
    documents,
    collect_retained_docs,
    generate_edge_case_rows,
    generate_text,
)

SYMBOL_LISTS = st.lists(st.sampled_from([1, 1, 1, 2, 3, 9]), min_size=1, max_size=200)
BENCHMARK_ITEM = " ".join(f"w{i}" for i in range(20))


def benchmark(spark, items):
    return create_df(spark, items, "item_id bigint, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, items, window):
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for item_id, item_words in (
            (item_id, split_words(text)) for item_id, text in items
        ):
            ngram_size = min(window, len(item_words))
            ngrams = set(zip(*(item_words[offset:] for offset in range(ngram_size))))
            for start in range(len(words) if ngram_size else 0):
                if tuple(words[start : start + ngram_size]) in ngrams:
                    hit_positions.update(range(start, start + ngram_size))
                    matched_item_ids.add(item_id)
        item_ids = sorted(map(str, matched_item_ids - {None}))
        yield doc_id, len(words), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def found(result_df):
    return rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )


@given(SYMBOL_LISTS)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(SYMBOL_LISTS)
def test_wavelet_tree_returns_symbols_and_ranks(symbols):
    tree = WaveletTree(np.array(symbols), 10)
    positions = np.arange(len(symbols))
    ranks = [symbols[:i].count(symbol) for i, symbol in enumerate(symbols)]
    assert [array.tolist() for array in tree.symbol_and_rank(positions)] == [
        symbols,
        ranks,
    ]
    assert tree.rank(np.array(symbols), positions).tolist() == ranks


@settings(deadline=None)
@given(SYMBOL_LISTS, st.data(), st.integers(1, 20))
def test_fm_index_locates_all_occurrences(symbols, data, sample_rate):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=5))
    index = FMIndex(np.array(symbols), sample_rate)
    matches = index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(*matches)) == expected


@pytest.mark.parametrize("limits", [{}, {"SHARD_WORDS": 37, "BLOCK_BYTES": 500}])
def test_contamination_matches_brute_force_for_any_shard_and_block_size(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(decontamination, name, value)
    rng = random.Random(1)

    def generate_random_text(max_words):
        words = ["a ", "B, ", "c\n", "é ", "É-", "7 "]
        return "".join(rng.choices(words, k=rng.randint(0, max_words)))

    docs = [(doc_id, generate_random_text(120)) for doc_id in range(40)]
    items = [
        (item_id, generate_random_text(8) + "a c b")
        for item_id in [*range(5, 25), 9, None]
    ] + [(1, None), (2, "?")]
    result_df = find_contamination(
        documents(spark, docs), benchmark(spark, items), window=5
    )
    assert found(result_df) == in_order(brute_force_contamination(docs, items, 5))


def test_edge_cases_match_brute_force(spark):
    items = [
        (1, generate_text(80, 10)[:150]),
        (1, generate_text(80, 10)[:150]),
        (2, "WORD"),
        (10, "two words!"),
    ]
    items += [
        (3, generate_text(30_000, 8)[-200:]),
        (4, "word two"),
        (5, "😀😀"),
        (6, ""),
    ]
    result_df = find_contamination(
        documents(spark, generate_edge_case_rows()), benchmark(spark, items)
    )
    assert found(result_df) == in_order(
        brute_force_contamination(generate_edge_case_rows(), items, 13)
    )


def test_drops_documents_at_five_percent_word_overlap(spark):
    ngram = BENCHMARK_ITEM[: BENCHMARK_ITEM.index(" w13")]
    docs = [(1, ngram + " x" * 247), (2, ngram + " x" * 248), (3, ngram[3:]), (4, None)]
    retained_df = drop_contaminated(
        documents(spark, docs), benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert sorted(collect_retained_docs(retained_df)) == docs[1:]


def test_overlapping_windows_are_removed_as_one_span(spark):
    docs = [
        (1, f"Été 😀: {BENCHMARK_ITEM.upper()}! Then {BENCHMARK_ITEM}."),
        (2, None),
        (3, "clean"),
    ]
    cleaned_df = remove_benchmark_passages(
        documents(spark, docs), benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert sorted(collect_retained_docs(cleaned_df)) == [
        (1, "Été 😀: ! Then ."),
        (2, None),
        (3, "clean"),
    ]


def test_passage_removal_updates_n_chars(spark):
    docs = [(1, f"a {BENCHMARK_ITEM} b", 99), (2, "clean", None), (3, None, 7)]
    docs_df = create_df(spark, docs, "doc_id bigint, text string, n_chars bigint")
    cleaned_df = remove_benchmark_passages(
        docs_df, benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert rows(cleaned_df) == [(1, "a  b", 4), *docs[1:]]


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        found(
            find_contamination(
                documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
            )
        )
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert found(result_df) == [(1, 20, 0, [], False)]


def test_contamination_report_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(table_name)
    expected = in_order(conn.sql(queries.CONTAMINATION_REPORT_SQL).fetchall())
    assert any(row[-1] for row in expected)
    assert rows(queries.contamination_report(spark, sample_dir)) == expected
