"""Detect toxic passages as the maximal-scoring segments of a text's per-word log-odds.

A few insults in a long text barely affect its average score, but they stand out as a segment. Each
segment's score is compared with the top score expected by chance in a clean text of the same
length. The surprise (negative log E-value) of all significant segments is then combined and
calibrated into the probability that the document is toxic.

Insults have many inflections and compounds, most of them rare. The model therefore learns word
prefixes (stems) alongside whole words, and scores a word by the maximum over itself and its stems.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    to_list_array,
    to_struct_array,
)
from colink.llm.documents import sample_labelled_documents
from colink.llm.optimizer import sigmoid, smooth_labels
from colink.llm.segments import (
    ExtremeValues,
    Segment,
    best_score,
    find_maximal_segments,
)
from colink.llm.words import Tokens, words_only
from colink.sources.scratch import scratch_scope, materialize

# The prior on a word's toxic/clean distribution is a mixture of two Dirichlet distributions. The
# component for neutral words is centered on the base rate over all words, with this pseudo-count.
# It must allow some variance, or any frequent word with a slight skew would be treated as a marker.
NEUTRAL_PRIOR_MENTIONS = 50.0
# The second component is for toxicity markers, which make up this fraction of words.
MARKER_PRIOR_PROBABILITY = 0.001
MARKER_PRIOR = (9.0, 1.0)
# Lengths of the word prefixes used as stems.
STEM_LENGTHS = (4, 5, 6, 7)
# A clean label applies to every word, but a toxic label is due to only some, and a long text can
# contain almost any word by chance. In toxic texts with more distinct words than this, the words
# are down-weighted so that their total weight equals that of this many words.
MAX_ATTRIBUTED_WORDS = 200
# Subtracted from every word's score, so that a passage ends where markers become sparse.
WORD_PENALTY = 0.03
# A passage is significant if its E-value in a clean text of the same length is below this level.
SIGNIFICANCE_LEVEL = 0.05

_NUM_FOLDS = 5
# One count column per fold and label. Counts are integers, so sums do not depend on row order.
_COUNT_COLUMNS = [f"count{i}" for i in range(2 * _NUM_FOLDS)]
_FULL_MENTION_WEIGHT = 100
_STEM_WILDCARD = "*"
_PASSAGES_SCHEMA = (
    "array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (written as ``stem*``) with their log-odds.

    Row 0 of ``log_odds`` is fitted on all examples, and row ``1 + f`` with fold f held out. The
    last column is for out-of-vocabulary entries.
    """

    entries: pa.Array
    log_odds: np.ndarray

    def scores(
        self, tokens: Tokens, row_indices: np.ndarray | int = 0
    ) -> list[np.ndarray]:
        """Return each text's word scores, using one ``log_odds`` row per word or one row for all."""
        word_indices, words = tokens.encode(lower=True)
        stems = [
            pc.utf8_replace_slice(words, n, 2**31, _STEM_WILDCARD) for n in STEM_LENGTHS
        ]
        entry_indices = pc.index_in(
            pa.concat_arrays([words, *stems]), self.entries
        ).fill_null(-1)
        max_log_odds = np.zeros((len(self.log_odds), len(words)))
        for columns in np.split(entry_indices.to_numpy(), 1 + len(stems)):
            np.maximum(
                max_log_odds, self.log_odds.take(columns, axis=1), out=max_log_odds
            )
        scores = max_log_odds[row_indices, word_indices] - WORD_PENALTY
        return np.split(scores, tokens.offsets[1:-1])


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: ExtremeValues
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> Columns:
        tokens = Tokens(texts, words_only)
        evidence, segments_by_text = zip(
            *(_search(scores, self.law) for scores in self.lexicon.scores(tokens))
        )
        text_indices = np.repeat(
            np.arange(len(texts)), [len(segments) for segments in segments_by_text]
        )
        first, end, log_odds = np.reshape(
            [seg for segments in segments_by_text for seg in segments], (-1, 3)
        ).T
        first, end = tokens.offsets[text_indices] + np.stack([first, end]).astype(
            np.int64
        )
        starts, ends = tokens.code_points(first, end - 1)
        p_values = -np.expm1(
            -np.exp(-self.law.surprise(log_odds, tokens.counts[text_indices]))
        )
        passages = to_struct_array(
            start=starts, end=ends, log_odds=log_odds, p_value=p_values
        )
        probabilities = sigmoid(self.slope * np.array(evidence) + self.intercept) * (
            tokens.counts > 0
        )
        return [probabilities, to_list_array(passages, text_indices, len(texts))]


@scratch_scope()
def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 100_000,
    max_words: int = 200_000,
) -> ToxicityModel:
    """Train on at most ``sample_size`` labelled documents, keeping at most ``max_words`` markers.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for clean; other values are ignored).
    Examples are deduplicated by text and label. The extreme value distribution and the output
    probability are calibrated on out-of-fold scores. Unless both classes are present, no word is a
    marker and every score is the fraction of toxic examples, or 0 if there are no examples.
    """
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).alias("fold")
    sample = sample_labelled_documents(documents, labels, sample_size).distinct()
    examples = materialize(sample.select("text", "label", fold)).rows
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(
        _fit_lexicon(examples, max_words)
    )

    def score_out_of_fold(texts: pa.Array, folds: pa.Array) -> list[np.ndarray]:
        tokens = Tokens(texts, words_only)
        return broadcast_lexicon.value.scores(
            tokens, 1 + folds.to_numpy()[tokens.owners]
        )

    def compute_max_scores(texts: pa.Array, folds: pa.Array) -> Columns:
        scores = score_out_of_fold(texts, folds)
        return [list(map(best_score, scores)), list(map(len, scores))]

    clean_df = examples.where(F.col("label") == 0)
    max_scores_df = map_texts(
        clean_df,
        compute_max_scores,
        "best double, words bigint",
        keep=(),
        inputs=["fold"],
    )
    null_dist = ExtremeValues.fit(*_collect_sorted_columns(max_scores_df))

    def compute_evidence(texts: pa.Array, folds: pa.Array) -> Columns:
        return [
            [
                _search(scores, null_dist)[0]
                for scores in score_out_of_fold(texts, folds)
            ]
        ]

    evidence_df = map_texts(
        examples, compute_evidence, "evidence double", keep=["label"], inputs=["fold"]
    )
    model = ToxicityModel(
        broadcast_lexicon.value,
        null_dist,
        *_fit_logistic(*_collect_sorted_columns(evidence_df)),
    )
    broadcast_lexicon.destroy()
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of being toxic) and all significant ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``. A
    text without words scores 0 and has no passages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = f"score double, passages {_PASSAGES_SCHEMA}"
    return map_texts(
        documents, lambda texts: broadcast_model.value.score(texts), schema
    )


def marker_log_odds(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Estimate each word's shift in toxicity log-odds from its document counts per label."""
    if not 0 < base_rate < 1:
        return np.zeros(len(toxic_counts))

    def log_likelihood(a: float, b: float) -> np.ndarray:
        return _log_beta(toxic_counts + a, clean_counts + b) - _log_beta(a, b)

    toxic_prior, clean_prior = MARKER_PRIOR
    neutral_loglik = log_likelihood(
        *NEUTRAL_PRIOR_MENTIONS * np.array([base_rate, 1 - base_rate])
    )
    marker_prob = sigmoid(
        log_likelihood(*MARKER_PRIOR)
        - neutral_loglik
        + _logit(MARKER_PRIOR_PROBABILITY)
    )
    posterior_mean = (toxic_counts + toxic_prior) / (
        toxic_counts + clean_counts + toxic_prior + clean_prior
    )
    shift = marker_prob * np.maximum(posterior_mean - base_rate, 0)
    return _logit(base_rate + shift) - _logit(base_rate)


def _search(
    scores: np.ndarray, null_dist: ExtremeValues
) -> tuple[float, list[Segment]]:
    """Return a text's toxicity evidence (non-negative, log scale) and its significant segments."""
    min_surprise = -math.log(SIGNIFICANCE_LEVEL)
    max_score = best_score(scores)
    if max_score <= 0:
        return 0.0, []
    if (surprise := null_dist.surprise(max_score, len(scores))) < min_surprise:
        return math.log1p(np.logaddexp(0, surprise)), []
    segments = find_maximal_segments(scores)
    surprises = null_dist.surprise(
        np.array([segment.score for segment in segments]), len(scores)
    )
    significant = np.flatnonzero(surprises >= min_surprise)
    total = np.logaddexp(0, surprises[significant]).sum()
    return math.log1p(total), [segments[i] for i in significant]


def _fit_lexicon(examples: DataFrame, max_words: int) -> Lexicon:
    """Fit a lexicon of the words and stems most strongly associated with the toxic label.

    A stem's counts are summed over all words with that prefix.
    """
    word_counts = materialize(
        _count_words(examples), **{name: F.sum(name) for name in _COUNT_COLUMNS}
    )
    totals = np.reshape(
        [word_counts.stats[name] or 0 for name in _COUNT_COLUMNS], (_NUM_FOLDS, 2)
    )

    clean, toxic = (sum(map(F.col, _COUNT_COLUMNS[label::2])) for label in (0, 1))
    base_rate = float(totals[:, 1].sum() / max(totals.sum(), 1))
    association = (toxic - base_rate * (toxic + clean)) / F.sqrt(toxic + clean)
    entries = word_counts.rows.unionByName(_count_stems(word_counts.rows))
    candidates = entries.where((toxic > _FULL_MENTION_WEIGHT) & (association > 0))
    top_entries = (
        candidates.orderBy(association.desc(), "entry").limit(max_words).toArrow()
    )

    counts = np.reshape(
        [top_entries[name].to_numpy() for name in _COUNT_COLUMNS],
        (_NUM_FOLDS, 2, len(top_entries)),
    )
    log_odds = np.zeros((1 + _NUM_FOLDS, len(top_entries) + 1))
    for row in range(1 + _NUM_FOLDS):
        train_folds = np.arange(_NUM_FOLDS) != row - 1
        clean_counts, toxic_counts = (
            counts[train_folds].sum(axis=0) / _FULL_MENTION_WEIGHT
        )
        label_totals = totals[train_folds].sum(axis=0)
        log_odds[row, :-1] = marker_log_odds(
            toxic_counts, clean_counts, label_totals[1] / max(label_totals.sum(), 1)
        )
    return Lexicon(
        top_entries["entry"].combine_chunks().cast(pa.large_string()), log_odds
    )


def _count_words(examples: DataFrame) -> DataFrame:
    """Compute the weighted document frequency of each word (``entry``) by fold and label."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokens = Tokens(batch["text"], words_only)
            labels = batch["label"].to_numpy()
            word_indices, words = tokens.encode(lower=True)
            mentions = np.sort(tokens.owners << 32 | word_indices)
            text_indices, word_indices = np.divmod(
                mentions[np.diff(mentions, prepend=-1) != 0], 2**32
            )
            num_candidates = labels * np.bincount(text_indices, minlength=len(labels))
            weights = (
                _FULL_MENTION_WEIGHT
                * MAX_ATTRIBUTED_WORDS
                / np.maximum(num_candidates, MAX_ATTRIBUTED_WORDS)
            )
            column_indices = 2 * batch["fold"].to_numpy() + labels
            counts = np.zeros((len(_COUNT_COLUMNS), len(words)), np.int32)
            np.add.at(
                counts,
                (column_indices[text_indices], word_indices),
                np.ceil(weights).astype(np.int32)[text_indices],
            )
            yield [words.cast(pa.string()), *counts]

    schema = ", ".join(["entry string", *(f"{name} int" for name in _COUNT_COLUMNS)])
    return _sum_counts_by_entry(map_batches(examples, count_partition, schema))


def _count_stems(word_counts: DataFrame) -> DataFrame:
    exploded = word_counts.withColumn("letters", F.explode(F.lit(list(STEM_LENGTHS))))
    stem = F.concat(F.left("entry", "letters"), F.lit(_STEM_WILDCARD))
    return _sum_counts_by_entry(
        exploded.where(F.length("entry") >= F.col("letters")).withColumn("entry", stem)
    )


def _sum_counts_by_entry(counts: DataFrame) -> DataFrame:
    return counts.groupBy("entry").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _fit_logistic(labels: np.ndarray, evidence: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return its slope and intercept."""
    if len(np.unique(labels)) < 2:
        return 0.0, math.inf if labels.any() else -math.inf
    features = np.column_stack([evidence, np.ones(len(labels))])
    targets = smooth_labels(labels)
    weights, l2_penalty = np.zeros(2), 0.01
    for _ in range(50):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - targets) + l2_penalty * weights
        )
    return tuple(weights.tolist())


def _collect_sorted_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect the columns to the driver, sorting rows so the order is independent of partitioning.

    Intended for narrow DataFrames with only a few numbers per example.
    """
    table = df.toArrow().sort_by([(name, "ascending") for name in df.columns])
    return [column.to_numpy() for column in table.columns]


def _log_beta(a: np.ndarray | float, b: np.ndarray | float) -> np.ndarray:
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def _logit(p: np.ndarray | float) -> np.ndarray:
    return np.log(p) - np.log1p(-p)
