"""Entry points that run each operator with its production settings, given ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colink.llm import identifiers
from colink.llm.decontamination import find_contamination
from colink.llm.main_text import extract_main_text
from colink.llm.packing import split_into_pieces, pack_pieces
from colink.llm.personal_data import find_personal_data
from colink.llm.quality_classifier import score_quality, train_quality_model
from colink.llm.quality_rules import assess_quality
from colink.llm.simhash import find_near_duplicate_groups
from colink.llm.token_files import read_token_files, write_token_files
from colink.llm.token_ids import Vocabulary, tokenize
from colink.llm.toxicity import score_toxicity, train_toxicity_model
from colink.sources.scratch import scratch_path
from colink.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
FILE_END_ID = 1
PACKING_END_ID = 0
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule-based PII matches and all its spans, including learned ones."""
    spans_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, identifiers.RULE_KINDS)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Huffman-coded token files, then read back and summarize each one."""
    output_dir = scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(TOKENIZER_FILE, FILE_END_ID)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, vocabulary)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, how many words overlap benchmark passages and which items they match."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_REPORT_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([words[i + 1 : i + 13] FOR i IN range(greatest(len(words) - 12, 1))]) AS phrase
    FROM items WHERE len(words) > 0
),
phrases AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest([words[i + 1 : i + size] FOR i IN range(len(words))]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
          FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, PACKING_END_ID)
    pieces_df = split_into_pieces(
        tokenize(read_table(spark, data_dir, "documents"), vocabulary)
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out 20% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        documents, _load_training_labels(spark, data_dir, "toxic")
    )
    passage_count = F.size("passages").cast("bigint").alias("n_passages")
    return score_toxicity(documents, model).select(
        *_prediction_columns(TOXICITY_THRESHOLD), passage_count
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        documents, _load_training_labels(spark, data_dir, "quality")
    )
    return score_quality(documents, model).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def _build_span_report(spans_df: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(span_strings, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
