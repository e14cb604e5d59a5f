import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import rows
from tests.llm.corpus import (
    documents,
    collect_retained_docs,
    generate_edge_case_rows,
    generate_text,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    | {"n_chars": pa.int64()}
)
BENCHMARK_ITEM = generate_text(40, 100)


def write_tables(data_dir, docs) -> str:
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in docs]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_before_packing(spark, tmp_path, plain_ids):
    long_text = generate_text(3000, 1)
    pii_template = generate_text(100, 2) + " Write to {} today."
    docs = [
        (1, long_text),
        (2, long_text + " Again."),
        (3, pii_template.format("jane.doe@example.org")),  # Synthetic email address.
        (4, generate_text(100, 4).upper()),
        (5, f"{generate_text(100, 5)} {BENCHMARK_ITEM}"),
        (6, None),
        (7, generate_text(100, 7)),
        (7, generate_text(100, 7)),
    ]
    expected = []
    for doc_id, text in [docs[0], (3, pii_template.format("[EMAIL]")), docs[-1]]:
        token_ids = np.array(plain_ids(text) + [0], "<u4")
        expected += [
            (doc_id, start, zlib.crc32(token_ids[start : start + 2048]))
            for start in range(0, len(token_ids), 2048)
        ]
    packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, docs))
    assert rows(packed_df.select("doc_id", "start", "ids_crc32")) == expected


@pytest.mark.parametrize(
    "stage, kept", [*zip(dict(corpus_pipeline.STAGES), [9, 13, 17, 17])]
)
def test_each_stage_handles_edge_cases_and_preserves_columns(
    spark, tmp_path, stage, kept
):
    stage_fn = dict(corpus_pipeline.STAGES)[stage]
    result = collect_retained_docs(
        stage_fn(
            spark,
            documents(spark, generate_edge_case_rows()),
            write_tables(tmp_path, []),
        )
    )
    assert len(result) == kept and set(result) <= set(generate_edge_case_rows())


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).count() == 0
