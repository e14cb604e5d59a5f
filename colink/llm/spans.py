"""Utilities for text spans: structs with ``start`` and exclusive ``end`` offsets in code points."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink.llm.batches import Columns, map_texts

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

Span = tuple[str, int, int]


def rewrite_spans(
    df: DataFrame, edit_fn: Callable[[str, list[dict]], str], keep: Sequence[str]
) -> DataFrame:
    """Replace ``text`` with ``edit_fn(text, spans)`` and return the ``keep`` columns.

    Rows with null ``spans`` are skipped. Unchanged texts keep their original value, including null.
    If ``n_chars`` is in ``keep``, it is recomputed for the texts that changed.
    """

    def edit_or_none(text: str, row_spans: list[dict]) -> str | None:
        edited = edit_fn(text, row_spans)
        return None if edited == text else edited

    def rewrite_batch(texts: pa.Array, spans: pa.Array) -> Columns:
        rows = zip(texts, spans.to_pylist())
        return [
            [
                None if row_spans is None else edit_or_none(text.as_py(), row_spans)
                for text, row_spans in rows
            ]
        ]

    edited_df = map_texts(
        df, rewrite_batch, "rewritten string", keep=keep, inputs=["spans"]
    )
    updates = {"text": F.coalesce("rewritten", "text")}
    if "n_chars" in keep:
        length = F.length("rewritten").cast(edited_df.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return edited_df.withColumns(updates).select(*keep)


def replace_ranges(text: str, replacements: Iterable[Span]) -> str:
    """Replace each range with its string. Overlapping ranges are merged and use the first one's string."""
    parts, cursor = [], 0
    for replacement, start, end in sorted(
        replacements, key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def make_no_overlap_predicate(
    spans: list[Span], text_length: int
) -> Callable[[int, int], bool]:
    """Return a predicate that checks whether a ``(start, end)`` range overlaps none of the spans."""
    covered = bytearray(text_length if spans else 0)
    for _, start, end in spans:
        covered[start:end] = b"\x01" * (end - start)
    return lambda start, end: covered.find(1, start, end) < 0
