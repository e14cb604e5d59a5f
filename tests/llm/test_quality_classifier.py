import random

import numpy as np
import pyarrow as pa
import pytest

from colink.llm import batches, random_indexing
from colink.llm.network import Network, fit_temperature
from colink.llm.optimizer import sigmoid
from colink.llm.quality_classifier import score_quality, train_quality_model
from colink.llm.random_indexing import WordVectors, learn_word_vectors
from tests.helpers import in_order
from tests.llm.corpus import documents, labels, generate_edge_case_rows, generate_text


def example(doc_id: int) -> str:
    """Generate a document's text, deliberately corrupting it if `doc_id` is a multiple of 3."""
    words = generate_text(60 + doc_id % 150, doc_id).split()
    corrupted_texts = {
        0: "$$$ ".join(words),
        3: " ".join(words).upper(),
        6: " ".join(word for word in words[:12] for _ in range(9)),
    }
    return corrupted_texts.get(doc_id % 9, " ".join(words))


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (doc_id, example(doc_id)) for doc_id in range(100, 700)
    ] + generate_edge_case_rows()
    train_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100, 700)]
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (4, None),
        (5, -1),
        (10, 1),
        (10, 1),
        (9999, 1),
    ]
    return train_quality_model(
        documents(spark, docs), labels(spark, train_labels + edge_case_labels), 500
    )


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(0)
    templates = ["the small {} sleeps here", "we drive a {} to work"]
    nouns = [["cat", "dog"], ["car", "van"]]
    docs = [
        (doc_id, templates[doc_id % 2].format(rng.choice(nouns[doc_id % 2])))
        for doc_id in range(100)
    ]
    vectors = learn_word_vectors(documents(spark, docs).coalesce(1))
    cat, dog, car = vectors.of(["cat", "dog", "car"])
    assert cat @ dog > 0.99 and abs(cat @ car) < 0.5

    monkeypatch.setattr(batches, "BATCH_BYTES", 100)
    assert np.array_equal(
        learn_word_vectors(documents(spark, docs)).table, vectors.table
    )


def test_batched_pooling_matches_unbatched_pooling(monkeypatch):
    vectors = WordVectors(
        np.random.default_rng(0).normal(size=(64, 8)).astype(np.float32)
    )
    texts = pa.array([generate_text(500, 1), "", "one"])
    unbatched = vectors.pool(texts)
    monkeypatch.setattr(random_indexing, "_WORDS_AT_ONCE", 7)
    assert vectors.pool(texts) == pytest.approx(unbatched, abs=1e-3)
    assert not unbatched[1].any() and unbatched[2, :8] == pytest.approx(
        vectors.of(["one"])[0]
    )


def test_network_learns_nonlinear_function_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(8000, 2))
    true_probs = sigmoid(4 * inputs[:, 0] * inputs[:, 1])
    network = Network.fit(
        inputs[:6000], (rng.random(6000) < true_probs[:6000]).astype(int)
    )
    assert (
        np.abs(network.probabilities(inputs[6000:]) - true_probs[6000:]).mean() < 0.05
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_classifies_unseen_documents(spark, model):
    unseen_df = documents(
        spark, [(doc_id, example(doc_id)) for doc_id in range(1000, 1200)]
    )
    scores = score_quality(unseen_df, model).collect()
    assert sum((row.score >= 0.3) == (row.doc_id % 3 > 0) for row in scores) >= 194


def test_scores_every_edge_case_row(spark, model):
    scores = score_quality(documents(spark, generate_edge_case_rows()), model).collect()
    assert in_order(row[:1] for row in scores) == in_order(
        row[:1] for row in generate_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (1, 2, 3)] == [0] * 3
    assert all(row.score > 0.5 for row in scores if row.doc_id in (8, 10, 11))


@pytest.mark.parametrize("texts", [[], [(1, "some words")]])
def test_score_defaults_to_one_half_without_labels(spark, texts):
    docs_df = documents(spark, texts)
    scores_df = score_quality(docs_df, train_quality_model(docs_df, labels(spark, [])))
    assert [row.score for row in scores_df.collect()] == [0.5] * len(texts)
