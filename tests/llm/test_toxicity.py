import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from colink.llm.segments import ExtremeValues, best_score, find_maximal_segments
from colink.llm.toxicity import (
    WORD_PENALTY,
    marker_log_odds,
    score_toxicity,
    train_toxicity_model,
)
from tests.helpers import in_order
from tests.llm.corpus import documents, labels, generate_edge_case_rows, generate_text

# Synthetic insults.
INSULTS = ["zorgle", "Blatherskite", "gnarfwit", "ÉCRASEUR"]


def find_segments_recursively(scores, start=0):
    """Reference implementation: take the shortest top-scoring segment, then recurse on each side."""
    ranges = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if max(scores, default=0) <= 0:
        return []
    a, b = max(ranges, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    left = find_segments_recursively(scores[:a], start)
    right = find_segments_recursively(scores[b:], start + b)
    return [*left, (start + a, start + b, sum(scores[a:b])), *right]


def example(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = generate_text(40 + doc_id % 200, doc_id).split()
    for _ in range(3 * (doc_id % 6 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [(doc_id, example(doc_id)) for doc_id in range(400)]
    texts += [(doc_id, example(6)) for doc_id in range(400, 600)]
    valid_labels = [
        (doc_id, int(doc_id % 6 == 0 or doc_id >= 400)) for doc_id in range(600)
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (6, 0), (9999, 1)]
    return train_toxicity_model(
        documents(spark, texts), labels(spark, valid_labels + edge_case_labels)
    )


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_single_pass_finds_all_maximal_segments(scores):
    expected = find_segments_recursively(scores)
    assert find_maximal_segments(np.array(scores)) == expected
    assert best_score(np.array(scores)) == max(
        (score for *_, score in expected), default=0
    )


def test_extreme_value_fit_gives_calibrated_p_values():
    rng = np.random.default_rng(0)
    lengths = rng.integers(100, 2000, 6000)
    max_scores = np.array(
        [best_score(rng.normal(-0.5, 1, length)) for length in lengths]
    )
    distribution = ExtremeValues.fit(max_scores[:3000], lengths[:3000])
    assert distribution.steepness == pytest.approx(1, abs=0.2)
    is_significant = distribution.surprise(
        max_scores[3000:], lengths[3000:]
    ) > -math.log(0.05)
    assert is_significant.mean() == pytest.approx(0.05, abs=0.02)


def test_prior_shrinks_log_odds_of_rare_words():
    rare_toxic, frequent_toxic, neutral, benign = marker_log_odds(
        np.array([1, 40, 1000, 0]), np.array([0, 0, 9000, 500]), 0.1
    )
    assert (
        frequent_toxic > 5 and 0 < rare_toxic < 0.1 and neutral < 0.001 and benign == 0
    )


@pytest.mark.parametrize("lean", [0.11, 0.15, 0.25])
def test_weakly_associated_word_is_not_a_marker_at_any_frequency(lean):
    counts = 10.0 ** np.arange(1, 10)
    assert (
        marker_log_odds(lean * counts, (1 - lean) * counts, 0.1).max()
        < WORD_PENALTY / 100
    )


def test_classifies_held_out_documents(spark, model):
    held_out_df = documents(
        spark, [(doc_id, example(doc_id)) for doc_id in range(1000, 1200)]
    )
    scores = score_toxicity(held_out_df, model).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 6 == 0) for row in scores) >= 198


def test_locates_each_toxic_passage_in_long_text(spark, model):
    insults = ["ZORGLE, you “gnarfwit", "écraseur"]
    text = f"😀 {generate_text(9000, 1)} {insults[0]}” {generate_text(9000, 2)} {insults[1]}"
    row = score_toxicity(documents(spark, [(1, text)]), model).first()
    assert row.score > 0.5
    # A passage can include words adjacent to the insult if they happen to score as slightly toxic.
    for passage, insult in zip(row.passages, insults, strict=True):
        assert (
            insult in text[passage.start : passage.end]
            and passage.end - passage.start < 50
        )
    assert row.passages[0].p_value < row.passages[1].p_value < 0.05


def test_detects_unseen_variants_of_known_insults(spark, model):
    variants = [
        "zorglers gnarfwitted",
        "écraseuse Blatherhead",
        "zorro gnat écru blank",
    ]
    texts = [
        (doc_id, f"{generate_text(90, 1)} {words} {generate_text(90, 2)}")
        for doc_id, words in enumerate(variants)
    ]
    scores = score_toxicity(documents(spark, texts), model).collect()
    assert {row.doc_id: row.score >= 0.5 for row in scores} == {
        0: True,
        1: True,
        2: False,
    }


def test_benign_words_in_one_long_toxic_document_are_not_learned_as_toxic(spark):
    jargon = [f"quux{letter}" for letter in "abcdefghijkl"]
    texts = [(doc_id, example(doc_id)) for doc_id in range(300)]
    texts.append((300, " ".join([generate_text(20_000, 3), *jargon, *INSULTS])))
    labels_df = labels(spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in texts])
    model = train_toxicity_model(documents(spark, texts), labels_df)
    benign_df = documents(spark, [(1, " ".join([generate_text(90, 1), *jargon[:4]]))])
    assert score_toxicity(benign_df, model).first().score < 0.5


def test_edge_case_rows_are_not_toxic(spark, model):
    scores = score_toxicity(
        documents(spark, generate_edge_case_rows()), model
    ).collect()
    assert in_order(row[:1] for row in scores) == in_order(
        row[:1] for row in generate_edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 for row in scores)
    assert [row[1:] for row in scores if row.doc_id in (1, 2, 3)] == [(0, [])] * 3


@pytest.mark.parametrize(
    "texts, known", [([], []), ([(1, None), (2, "calm")], [(1, 0), (2, 0)])]
)
def test_scores_are_zero_without_toxic_training_examples(spark, texts, known):
    docs_df = documents(spark, texts)
    scores_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels(spark, known))
    )
    assert [row.score for row in scores_df.collect()] == [0] * len(texts)
