"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colink.llm.languages import COMMON_WORDS
from tests.helpers import create_df

_SYLLABLES = "ba re lin tor mu sa ke vo dra pel nu chi gor ta wen fi".split()

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "key spans ids label score kept n_words item_ids fingerprint rows stays changed position"
    " length words rewritten _key _salt _carried0 0"
).split()


def generate_text(num_words: int, seed: int, language: str = "en") -> str:
    """Generate sentences of pseudo-words mixed with a language's stop words at a realistic rate."""
    rng = random.Random(seed)
    stop_words = COMMON_WORDS[language].split()
    weights = [1 / rank for rank in range(2, len(stop_words) + 2)]
    words = [
        (
            rng.choices(stop_words, weights)[0]
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
    )
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def generate_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Generate null, empty and very long texts, special characters, duplicates and edge-case ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "word"),
        (5, "Two WORDS"),
        (6, "İstanbul ΟΔΟΣ straße é J̌ 😀😀 日本語 no-break\x00nul \x1c  end."),
        (7, "<|endoftext|> a<|startoftext|>b. <|ENDOFTEXT|> it's 12.5, x.y,z. ..."),
        (8, generate_text(30_000, 8)),
        (9, "x" * 3000 + " " + "7" * 5000),
        (10, generate_text(80, 10)),
        (10, generate_text(80, 10)),
        (11, generate_text(80, 10)),
        (12, generate_text(70, 12)),
        (12, generate_text(70, 13)),
        (None, generate_text(60, 14)),
        (-(2**63), generate_text(60, 15)),
        (2**63 - 1, generate_text(60, 16)),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and extra columns that operators must ignore."""
    extra_cols = {name: F.lit(f"extra {name}") for name in CONFLICTING_COLUMNS}
    return create_df(spark, rows, "doc_id bigint, text string").withColumns(extra_cols)


def collect_retained_docs(df: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text)`` tuples, asserting that the extra columns are unchanged."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(
        list(row[2:]) == [f"extra {name}" for name in CONFLICTING_COLUMNS]
        for row in rows
    )
    return [tuple(row[:2]) for row in rows]


def labels(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, label int")
