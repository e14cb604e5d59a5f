"""Document quality classifier: a calibrated neural network over pooled random-indexing vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink.llm.arrays import from_binary, to_binary
from colink.llm.batches import Columns, map_texts
from colink.llm.documents import sample_labelled_documents
from colink.llm.network import Network
from colink.llm.random_indexing import WordVectors, learn_word_vectors


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        features = self.vectors.pool(texts)
        return self.network.probabilities(features) * features.any(axis=1)


def train_quality_model(
    documents: DataFrame, labels: DataFrame, sample_size: int = 30_000
) -> QualityModel:
    """Train word vectors on all documents and the network on at most ``sample_size`` of them.

    ``labels`` has ``doc_id`` and ``label`` (1 for good, 0 for bad; other values are ignored).
    Examples with the same text and label are deduplicated. If either class is missing, the model
    predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    vectors = learn_word_vectors(documents)
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)

    def pool_batch(texts: pa.Array) -> Columns:
        pooled = broadcast_vectors.value.pool(texts)
        return [to_binary(pooled.ravel(), np.arange(len(texts) + 1) * pooled.shape[1])]

    sample_df = sample_labelled_documents(documents, labels, sample_size)
    deduplicated_df = map_texts(
        sample_df, pool_batch, "pooled binary", keep=["label"]
    ).distinct()
    examples = (
        deduplicated_df.orderBy(F.xxhash64("pooled"), "label")
        .limit(sample_size)
        .toArrow()
    )
    broadcast_vectors.destroy()
    features, _ = from_binary(examples["pooled"].combine_chunks(), np.float32)
    network = Network.fit(
        features.reshape(-1, vectors.pooled_width), examples["label"].to_numpy()
    )
    return QualityModel(vectors, network)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is good (0 if no words)."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        documents, lambda texts: [broadcast_model.value.score(texts)], "score double"
    )
