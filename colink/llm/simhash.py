"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from colink.graphs.components import connected_components
from colink.llm.batches import Columns, map_texts
from colink.llm.documents import DocumentEnvelope, document_key
from colink.llm.hamming import find_connecting_pairs
from colink.operators.joins import lookup_join
from colink.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a text by a bitwise majority vote of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text without words has fingerprint 0. A tied
    vote leaves the bit unset.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    votes = np.zeros(64, np.int64)
    for digests in batched(
        map(xxh64_digest, shingles, repeat(_HASH_SEED)), _SHINGLES_AT_ONCE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(digests)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, so all
    texts without words fall into one group. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and is null only if every ``doc_id`` in the component is null.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ``doc_id``, unchanged."""
    envelope = DocumentEnvelope(documents)
    # Most rows are kept as is, so the lookup table holds only the keys to drop or deduplicate.
    duplicate_keys = materialize(
        _assign_duplicate_groups(envelope.rows, shingle_words, max_distance)
        .groupBy("key")
        .agg(
            F.bool_and(F.col("key") == F.col("first")).alias("stays"),
            F.count("*").alias("rows"),
        )
        .where(~F.col("stays") | (F.col("rows") > 1)),
        repeated=F.count_if("stays"),
    )
    keyed = envelope.rows.select("*", document_key())
    flagged = lookup_join(keyed, duplicate_keys, "key", "left", load=F.col("rows"))
    deduplicated = flagged.where(F.col("stays").isNull())
    if duplicate_keys.stats["repeated"]:
        deduplicated = deduplicated.union(
            flagged.where("stays").dropDuplicates(["key"])
        )
    return envelope.restore(deduplicated)


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and the key of its group's representative (``first``).

    Fingerprints are deduplicated first, so the pair search and connected components run only on
    distinct values.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        return [[fingerprint(text, shingle_words) for text in text_bytes]]

    hashed = materialize(
        map_texts(
            documents, compute_fingerprints, "fingerprint bigint", keep=[document_key()]
        )
    ).rows
    key = F.col("key")
    min_key = F.min(F.struct(key["doc_id"].isNull(), key))["key"]
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(min_key.alias("key"), F.count("*").alias("n"))
    )

    components = connected_components(
        find_connecting_pairs(fingerprints.rows, max_distance)
    )
    with_root = lookup_join(
        fingerprints.rows,
        components.named("fingerprint", "root"),
        "fingerprint",
        "left",
    )
    with_root = materialize(
        with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    ).rows
    groups = materialize(
        with_root.groupBy("root")
        .agg(
            min_key.alias("first"),
            F.count("*").alias("classes"),
            F.sum("n").alias("size"),
        )
        .where(F.col("size") > 1)
    )
    representatives = lookup_join(
        with_root, groups, "root", load=F.col("classes")
    ).select("fingerprint", "first", "n")
    return lookup_join(
        hashed, materialize(representatives), "fingerprint", "left", load=F.col("n")
    ).select("key", "fingerprint", F.coalesce("first", "key").alias("first"))
