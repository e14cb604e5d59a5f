import random
import re
from functools import reduce
from operator import xor

import numpy as np
import pytest
import xxhash

from colink.llm import hamming, queries, simhash
from colink.llm.hamming import find_close_pairs, find_connecting_pairs
from colink.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.helpers import create_df, in_order, rows, read_table_rows
from tests.llm.corpus import (
    documents,
    collect_retained_docs,
    generate_edge_case_rows,
    generate_text,
)


def compute_reference_simhash(text) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_pairs_within_distance(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(docs):
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in docs
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def generate_clustered_fingerprints(size: int, seed: int) -> list[int]:
    """Generate fingerprints forming a dense cluster, a long chain of neighbours and isolated outliers."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    flip_masks = [1 << bit for bit in rng.sample(range(64), 30)]
    fingerprints = {
        reduce(xor, rng.sample(flip_masks, rng.randint(2, 6)), centre)
        for _ in range(size)
    }
    fingerprints |= {2 ** (3 * step) - 1 for step in range(22)}
    fingerprints |= {rng.getrandbits(64) for _ in range(50)}
    return sorted(fp - 2**63 for fp in fingerprints)


def test_fingerprint_matches_reference_simhash(monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 7)
    for text in [
        "a b c d",
        "a a a a a",
        *(text for _, text in generate_edge_case_rows()),
    ]:
        assert fingerprint(
            (text or "").encode()
        ) % 2**64 == compute_reference_simhash(text)


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_pivot_filtering_retains_all_close_pairs(distance):
    fingerprints = generate_clustered_fingerprints(300, distance)
    cell_ids = np.arange(len(fingerprints)) % 3
    actual_pairs = {
        tuple(sorted(pair))
        for pair_indices in find_close_pairs(
            np.array(fingerprints).view(np.uint64), cell_ids, distance
        )
        for pair in zip(*pair_indices)
    }
    index_by_fp = {fp: i for i, fp in enumerate(fingerprints)}
    close_pairs = {
        (index_by_fp[a], index_by_fp[b])
        for a, b in find_pairs_within_distance(fingerprints, distance)
        if a < b
    }
    assert actual_pairs == {
        (a, b) for a, b in close_pairs if cell_ids[a] == cell_ids[b]
    }


@pytest.mark.parametrize("cell_size", [40, 10_000])
def test_connected_components_match_brute_force_for_any_cell_size(
    spark, monkeypatch, cell_size
):
    monkeypatch.setattr(hamming, "CELL_SIZE", cell_size)
    fingerprints = generate_clustered_fingerprints(600, 0)
    edges = rows(
        find_connecting_pairs(
            create_df(spark, zip(fingerprints), "fingerprint bigint"), 3
        )
    )
    expected = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    assert max(map(len, expected.values())) > 100
    assert find_connected_components(fingerprints, edges) == expected


def test_edge_case_groups_match_brute_force(spark):
    result = rows(
        find_near_duplicate_groups(documents(spark, generate_edge_case_rows()))
    )
    unsigned_rows = [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in result]
    assert in_order(unsigned_rows) == in_order(
        brute_force_clusters(generate_edge_case_rows())
    )


def test_deduplication_keeps_one_row_per_group(spark):
    original = generate_text(3000, 1)
    docs = [
        (5, original),
        (3, original + " more"),
        (3, original + " more"),
        (4, original.upper()),
    ]
    docs += [
        (None, original),
        (7, generate_text(90, 2)),
        (7, generate_text(90, 3)),
        (8, None),
        (9, " "),
    ]
    retained_docs = collect_retained_docs(drop_near_duplicates(documents(spark, docs)))
    assert in_order(retained_docs) == in_order([docs[1], *docs[5:8]])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = sorted(
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in brute_force_clusters(docs)
    )
    assert rows(queries.simhash_groups(spark, sample_dir)) == expected
