"""PII detection by bootstrapped pattern extraction (Brin, 1998; Agichtein and Gravano, 2000).

Rule matches are the seeds. Each mention of a seed or candidate identifier links its value (the
instance) to the surrounding context patterns. Confidence is then propagated over this graph: a
pattern is scored from its instances of a single kind and passes that score to its other instances,
which can in turn support further patterns. Every mention of a discovered instance is tagged.

Only hashes of instances and patterns are shuffled. Rule matches stay with their row, so only the
discovered spans are joined back to the documents.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from colink.llm.batches import Columns, map_texts, sanitize_text
from colink.llm.documents import DocumentEnvelope, document_key
from colink.llm.identifiers import (
    find_candidate_ranges,
    extract_context_patterns,
    find_rule_spans,
)
from colink.llm.spans import SPANS_SCHEMA, replace_ranges, rewrite_spans
from colink.operators.joins import lookup_join
from colink.sources.scratch import Table, materialize

DISCOVERED_KIND = "identifier"

_MENTION_PREFILTER_PATTERN = "[0-9@]"
_MENTIONS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint,"
    " instance: bigint, patterns: array<bigint>>>"
)
# Use exact decimals for confidence so that results do not depend on summation order.
_CONFIDENCE_TYPE = "decimal(12, 9)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting patterns and instances."""

    # Minimum distinct trusted instances of a single kind per pattern. Duplicates count once.
    min_support: int = 3
    # Smoothing: pattern confidence = sum of their confidences / (all instances + prior_instances).
    prior_instances: int = 2
    min_confidence: float = 0.6
    # Instance confidence = best pattern confidence * decay, which limits chains of inferences.
    decay: float = 0.9

    def __post_init__(self):
        if not (0 < self.decay < 1 and 0 < self.min_confidence <= 1):
            raise ValueError("decay and min_confidence must lie between 0 and 1")


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) for every row.

    Rule spans come first, ordered by kind and then start, and may overlap each other. They are
    followed by spans of kind ``identifier``, which never overlap any span. Null text has no spans.
    """
    scanned_df = _scan_documents(documents)
    seeds = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    rule_spans = F.transform(
        seeds, lambda seed: seed.dropFields("instance", "patterns")
    )
    rule_spans_df = scanned_df.select("key", rule_spans.alias("by_rules"))
    joined_df = lookup_join(
        rule_spans_df, _find_discovered_spans(scanned_df, config), "key", "left"
    )
    spans = F.concat("by_rules", F.coalesce("spans", F.array().cast(SPANS_SCHEMA)))
    return joined_df.select("key.doc_id", spans.alias("spans"))


def redact_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return all documents with each span replaced by a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged, and no rule matches the redacted text. If there is an ``n_chars``
    column, it is updated wherever the text changes.
    """
    envelope = DocumentEnvelope(documents, visible=("doc_id", "text", "n_chars"))
    discovered = _find_discovered_spans(_scan_documents(envelope.rows), config)
    tagged_df = lookup_join(
        envelope.rows.select("*", document_key()), discovered, "key", "left"
    )
    default_spans = F.when(
        sanitize_text().rlike(_MENTION_PREFILTER_PATTERN), F.array().cast(SPANS_SCHEMA)
    )
    tagged_df = tagged_df.withColumn("spans", F.coalesce("spans", default_spans))
    return envelope.restore(rewrite_spans(tagged_df, _redact_text, envelope.columns))


def _redact_text(text: str, discovered: list[dict]) -> str:
    """Redact spans repeatedly until no rule matches.

    Inserting a placeholder can expose a number that adjacent digits previously kept from matching.
    """
    spans = find_rule_spans(text) + [
        (span["kind"], span["start"], span["end"]) for span in discovered
    ]
    while spans:
        text = replace_ranges(
            text, ((f"[{kind.upper()}]", start, end) for kind, start, end in spans)
        )
        spans = find_rule_spans(text)
    return text


def _scan_documents(documents: DataFrame) -> DataFrame:
    """Return ``key`` and ``mentions`` for every row. Only rule matches have a non-null kind."""

    def scan_batch(texts: pa.Array) -> Columns:
        prefilter_mask = pc.match_substring_regex(
            texts, _MENTION_PREFILTER_PATTERN
        ).to_pylist()
        flagged_texts = zip(texts, prefilter_mask)
        return [
            [
                _extract_mentions(text.as_py()) if is_match else []
                for text, is_match in flagged_texts
            ]
        ]

    return materialize(
        map_texts(
            documents, scan_batch, f"mentions {_MENTIONS_SCHEMA}", keep=[document_key()]
        )
    ).rows


def _extract_mentions(text: str) -> list[tuple]:
    seeds = find_rule_spans(text)
    candidates = [
        (None, start, end) for start, end in find_candidate_ranges(text, seeds)
    ]
    mentions = []
    for kind, start, end in seeds + candidates:
        pattern_hashes = [
            _hash_value(pattern)
            for pattern in extract_context_patterns(text, start, end)
        ]
        mentions.append(
            (kind, start, end, _hash_value(text[start:end]), pattern_hashes)
        )
    return mentions


def _hash_value(value: str) -> int:
    return xxh64_intdigest(value.lower().encode()) - 2**63


def _find_discovered_spans(scanned_df: DataFrame, config: BootstrapConfig) -> Table:
    """Return, per ``key``, the ``spans`` of trusted instances the rules missed in that document."""
    mentions_df = scanned_df.select("key", F.inline("mentions"))
    trusted = _bootstrap_trusted_instances(mentions_df, config).select("instance")
    candidates_df = mentions_df.where(F.col("kind").isNull()).select(
        "key", "instance", "start", "end"
    )
    matched_df = lookup_join(candidates_df, trusted, "instance", "left_semi")
    span = F.struct(F.lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    return materialize(
        matched_df.groupBy("key").agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )


def _bootstrap_trusted_instances(
    mentions_df: DataFrame, config: BootstrapConfig
) -> Table:
    """Return ``instance``, ``kind`` and ``confidence`` for all seeds and discovered instances.

    Iterates until no new instances are discovered.
    """
    edges = materialize(
        mentions_df.select(
            "instance", F.explode("patterns").alias("pattern")
        ).distinct()
    )
    trusted = materialize(
        mentions_df.where(F.col("kind").isNotNull())
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"), _cast_confidence(F.lit(1)))
    )
    while True:
        graph_df = lookup_join(edges.rows, trusted, "instance", "left")
        patterns = materialize(_select_trusted_patterns(graph_df, config))
        unlabelled_df = graph_df.where(F.col("kind").isNull()).select(
            "instance", "pattern"
        )
        best_pattern = F.max(F.struct("confidence", "kind"))
        discovered = materialize(
            lookup_join(unlabelled_df, patterns, "pattern", load=F.col("instances"))
            .groupBy("instance")
            .agg(
                best_pattern["kind"].alias("kind"),
                _cast_confidence(best_pattern["confidence"] * config.decay),
            )
        )
        if not discovered.count:
            return trusted
        previous_trusted = trusted
        trusted = materialize(trusted.rows.unionByName(discovered.rows))
        for table in (previous_trusted, patterns, discovered):
            table.discard()


def _select_trusted_patterns(graph_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each trusted ``pattern`` with its ``kind``, ``confidence`` and ``instances`` count."""
    kind_stats_df = graph_df.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("evidence"), F.count("*").alias("support")
    )
    pattern_stats_df = kind_stats_df.groupBy("pattern").agg(
        F.max(F.struct("evidence", "kind", "support")).alias("best"),
        F.sum("support").alias("instances"),
    )
    confidence = F.col("best.evidence") / (F.col("instances") + config.prior_instances)
    return (
        pattern_stats_df.where(F.col("best.support") >= config.min_support)
        .select("pattern", "best.kind", _cast_confidence(confidence), "instances")
        .where(F.col("confidence") >= config.min_confidence)
    )


def _cast_confidence(value: Column) -> Column:
    return value.cast(_CONFIDENCE_TYPE).alias("confidence")
