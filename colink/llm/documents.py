"""Join keys, sampling and column passthrough for document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.functions.draws import hash_uniform
from colink.llm.batches import sanitize_text
from colink.operators.joins import lookup_join
from colink.sources.scratch import materialize

_SAMPLE_SEED = 11


def document_key() -> Column:
    """Return ``key``, a non-null join key that distinguishes different texts with the same id."""
    return F.struct("doc_id", F.xxhash64(sanitize_text()).alias("text_hash")).alias(
        "key"
    )


class DocumentEnvelope:
    """Wraps documents, temporarily renaming passthrough columns to avoid name collisions.

    Only the ``visible`` columns keep their names in ``rows``, so an operator can safely add columns
    to it. ``restore`` selects the original columns under their original names.
    """

    def __init__(
        self, documents: DataFrame, visible: tuple[str, ...] = ("doc_id", "text")
    ):
        self._names = documents.columns
        self.columns = [
            name if name.lower() in visible else f"_carried{index}"
            for index, name in enumerate(self._names)
        ]
        self.rows = documents.toDF(*self.columns)

    def restore(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        original_cols = (
            F.col(column).alias(name) for column, name in zip(self.columns, self._names)
        )
        return df.select(*original_cols, *extra_cols)


def sample_by_doc_id(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows deterministically by ``doc_id`` hash. Intended for narrow rows."""
    uniform_hash = hash_uniform("doc_id", _SAMPLE_SEED)
    # Pre-filter with a generous margin so that only candidate rows are sorted.
    oversample_fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.where(uniform_hash < oversample_fraction)
        .orderBy(uniform_hash, "doc_id")
        .limit(size)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``size`` documents labelled 0 or 1.

    ``labels`` has ``doc_id`` and ``label`` columns. An id with both labels resolves to 1.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    return lookup_join(
        texts, materialize(sample_by_doc_id(valid_labels, size)), "doc_id"
    ).select("text", "label")
