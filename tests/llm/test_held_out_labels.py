import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from colink.llm import queries
from tests.helpers import rows, read_table_rows


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, threshold
):
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", label))
    scores = rows(query(spark, sample_dir))
    assert len(scores) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row[1] == is_held_out(row[0]) and row[3] == (row[2] >= threshold)
        for row in scores
    )
    is_correct = [
        row[3] == true_labels[row[0]]
        for row in scores
        if row[1] and row[0] in true_labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    flipped_labels = [
        value ^ is_held_out(doc_id) for doc_id, value in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    text_only_table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(text_only_table, tmp_path / "documents.parquet")
    assert rows(query(spark, str(tmp_path))) == scores
