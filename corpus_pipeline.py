"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All but the last preserve the input columns, whatever their names. Null text is treated as empty,
long texts are never truncated, and empty input produces empty output. Each stage documents how it
handles duplicate rows and ties.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colink.llm.decontamination import drop_contaminated
from colink.llm.packing import pack_documents
from colink.llm.personal_data import redact_personal_data
from colink.llm.quality_rules import drop_low_quality
from colink.llm.queries import PACKING_END_ID, TOKENIZER_FILE
from colink.llm.simhash import drop_near_duplicates
from colink.llm.token_ids import Vocabulary
from colink.sources.scratch import scratch_scope, materialize
from colink.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, per cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row in which at least 5% of the words overlap with ``benchmark`` passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and null text stays null."""
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into sequences of at most 2048 tokens.

    Each chunk includes its token ``ids`` and their CRC32 checksum.
    """
    packed_df = pack_documents(docs, Vocabulary.load(TOKENIZER_FILE, PACKING_END_ID))
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's output is materialized as Parquet in scratch space and read by the next stage. Once
    it is written, the stage's intermediate tables and the previous output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            result = scope.keep(materialize(stage(spark, docs, sf_dir)))
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs
