"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colink.llm import queries
from colink.llm.identifiers import (
    RULE_KINDS,
    find_candidate_ranges,
    extract_context_patterns,
    find_rule_spans,
)
from colink.llm.personal_data import find_personal_data, redact_personal_data
from tests.helpers import create_df, in_order, rows, read_table_rows
from tests.llm.corpus import documents, collect_retained_docs, generate_edge_case_rows

TEXT_FRAGMENTS = [*"a_@@..-+ ()é", "0", "25", "256", "007", "b.c", "1.2.3"]
TEXT_FRAGMENTS += ["4111 1111", "11111111", "+1 555"]


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def find_reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def detect_pii_values(spark, texts) -> dict[int, list[str]]:
    result = find_personal_data(documents(spark, enumerate(texts))).collect()
    identifiers_by_doc = {
        doc_id: [
            texts[doc_id][start:end]
            for kind, start, end in spans
            if kind == "identifier"
        ]
        for doc_id, spans in result
    }
    return {
        doc_id: identifiers
        for doc_id, identifiers in identifiers_by_doc.items()
        if identifiers
    }


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert find_rule_spans(text) == find_reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "@", "a@", "1.", "+1", "7 ", "é1-", "@\n"])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 200_000
    start_time = time.process_time()
    list(find_candidate_ranges(text, find_rule_spans(text)))
    assert time.process_time() - start_time < 5


def test_extracts_candidates_and_context_patterns():
    text = "In 2019, ring me on (030) 555-0101 today, ask @jane_doe or a@b.org for AB-77123."
    ranges = list(find_candidate_ranges(text, find_rule_spans(text)))
    assert [text[start:end] for start, end in ranges] == [
        "(030) 555-0101",
        "@jane_doe",
        "AB-77123",
    ]
    assert extract_context_patterns(text, *ranges[0]) == [
        "on _",
        "me on _",
        "ring me on _",
        "on _ today",
    ]


def test_bootstraps_patterns_iteratively_from_seeds(spark):
    local_numbers = [f"030 5550{i:03}" for i in range(16)]
    texts = [
        "😀 Mobile 0171 4440123",
        "Written down: 0171 4440123",
        "Order 88776655 has shipped",
    ]
    texts += [f"Ring {number} tonight" for number in local_numbers]
    texts += [f"Mobile {number}" for number in local_numbers]
    texts += [f"Ring +49 30 7770{i:03} tonight" for i in range(150)]
    detected = detect_pii_values(spark, texts)
    assert detected.pop(0) == detected.pop(1) == ["0171 4440123"]
    assert detected == {3 + i: [number] for i, number in enumerate(local_numbers * 2)}


def test_learns_no_patterns_from_duplicate_seeds_or_ambiguous_contexts(spark):
    texts = ["Ring +49 30 7770123"] * 50 + ["Ring 030 5550001"]
    texts += [f"See 10.0.0.{i} and see {i}0000 units" for i in range(10, 40)]
    assert detect_pii_values(spark, texts) == {}


def test_edge_case_spans_match_reference(spark):
    docs = generate_edge_case_rows() + [
        (20, "é a@b.org"),
        (20, "é a@b.org"),
        (20, "1.2.3.4"),
        (None, "c@d.org"),
    ]
    result = find_personal_data(documents(spark, docs)).collect()
    actual = [(doc_id, [tuple(span) for span in spans]) for doc_id, spans in result]
    assert in_order(actual) == in_order(
        (doc_id, find_reference_spans(text)) for doc_id, text in docs
    )


def test_redaction_replaces_only_detected_spans(spark):
    pii_text = "😀 a@b.org, 10.0.0.1, 4111 1111 1111 1111; +4222222222222!"
    redacted_df = redact_personal_data(
        documents(spark, generate_edge_case_rows() + [(20, pii_text)] * 2)
    )
    expected = (
        generate_edge_case_rows() + [(20, "😀 [EMAIL], [IP], [CARD]; [PHONE]!")] * 2
    )
    assert in_order(collect_retained_docs(redacted_df)) == in_order(expected)


def test_redacts_learned_identifiers_and_seeds_in_duplicate_rows(spark):
    seed_docs = [
        (doc_id, f"Ring +49 30 7770{doc_id:03} tonight") for doc_id in range(20)
    ]
    docs_df = documents(
        spark, seed_docs + [(None, "Ring 030 5550001 tonight or mail a@b.org")] * 2
    )
    expected = [(doc_id, "Ring [PHONE] tonight") for doc_id, _ in seed_docs]
    expected += [(None, "Ring [IDENTIFIER] tonight or mail [EMAIL]")] * 2
    assert in_order(collect_retained_docs(redact_personal_data(docs_df))) == in_order(
        expected
    )
    expected_spans = [("email", 33, 40), ("identifier", 5, 16)]
    assert (
        rows(find_personal_data(docs_df).where("doc_id IS NULL"))
        == [(None, expected_spans)] * 2
    )


def test_redacts_number_obscured_by_adjacent_match(spark):
    text = "10.0.0.1 4111111111111111"
    assert [kind for kind, *_ in find_rule_spans(text)] == ["ip"]
    assert collect_retained_docs(
        redact_personal_data(documents(spark, [(1, text)]))
    ) == [(1, "[IP] [CARD]")]


def test_redaction_updates_n_chars(spark):
    docs = [(1, "mail jane.doe@example.org", 25), (2, "clean", None)]
    redacted_df = redact_personal_data(
        create_df(spark, docs, "doc_id bigint, text string, n_chars bigint")
    )
    assert rows(redacted_df) == [(1, "mail [EMAIL]", 12), (2, "clean", None)]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).count() == 0


def test_sample_data_report_matches_reference_spans(spark, sample_dir):
    report = {
        row.doc_id: row
        for row in queries.personal_data_report(spark, sample_dir).collect()
    }
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert len(report) == len(docs) and any(row.spans for row in report.values())
    for doc_id, text in docs:
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in RULE_KINDS]
        assert list(report[doc_id][1:6]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert report[doc_id].spans.startswith(serialized_spans)
