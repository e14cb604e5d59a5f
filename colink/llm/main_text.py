"""Extract the main text of web pages by two-pass, rule-based block classification (Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density.
The second resolves uncertain blocks using their nearest good or bad neighbours.

Markup adjusts the rules. Boilerplate such as a footer or a reader comment is often well-formed
prose, so it is labelled bad regardless of its text. Within an element marked as content, a block
without stop words may be a list, a table or another language, so it is doubtful rather than bad.
"""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame

from colink.llm.batches import Columns, map_texts
from colink.llm.html_blocks import Block, Region, split_blocks
from colink.llm.languages import STOP_WORDS


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    DOUBTFUL = auto()


@dataclass(frozen=True)
class BlockRules:
    """Block thresholds. Lengths are in characters; densities are fractions of characters or words."""

    max_link_density: float = 0.25
    max_link_density_in_content: float = 0.6
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns plus ``text``, the good blocks of the full ``html``, one per line.

    Produces one row per input row, including duplicates, and ignores other columns. The text is
    empty if the page is null, empty or has no good blocks.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        return [[extract_page_text(page, rules) for page in html_batch.to_pylist()]]

    return map_texts(pages, extract_batch, "text string", keep=keep, text="html")


def extract_page_text(page: str, rules: BlockRules = BlockRules()) -> str:
    blocks = split_blocks(page)
    labels = [classify_block(block, rules) for block in blocks]
    labels = classify_blocks_in_context(blocks, labels, rules)
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label is BlockLabel.GOOD
    )


def classify_block(block: Block, rules: BlockRules) -> BlockLabel:
    in_content = block.region is Region.CONTENT
    length = len(block.text)
    max_link_density = (
        rules.max_link_density_in_content if in_content else rules.max_link_density
    )
    if block.region is Region.FURNITURE:
        return BlockLabel.BAD
    if block.link_characters > max_link_density * length and not (
        in_content and block.is_heading
    ):
        return BlockLabel.BAD
    if "©" in block.text and not in_content:
        return BlockLabel.BAD
    if length < rules.short_length:
        return BlockLabel.DOUBTFUL

    words = block.text.lower().split()
    stop_word_count = sum(
        [word.strip(string.punctuation) in rules.stop_words for word in words]
    )
    if (
        stop_word_count >= rules.high_stop_density * len(words)
        and length > rules.long_length
    ):
        return BlockLabel.GOOD
    if stop_word_count >= rules.low_stop_density * len(words):
        return BlockLabel.NEARLY_GOOD
    return BlockLabel.DOUBTFUL if in_content or block.is_heading else BlockLabel.BAD


def classify_blocks_in_context(
    blocks: list[Block], labels: list[BlockLabel], rules: BlockRules
) -> list[BlockLabel]:
    """Resolve uncertain blocks to good or bad based on their neighbours.

    Marked content is treated as a separate sequence, so an ad does not split its paragraphs. Its
    boundaries count as good neighbours, and one good neighbour is enough within it. Page boundaries
    count as bad neighbours.
    """
    resolved = list(labels)
    content_indices = [
        index for index, block in enumerate(blocks) if block.region is Region.CONTENT
    ]
    content_labels = [labels[index] for index in content_indices]
    for index, neighbours in zip(
        content_indices, _neighbours(content_labels, BlockLabel.GOOD)
    ):
        if resolved[index] in (BlockLabel.NEARLY_GOOD, BlockLabel.DOUBTFUL):
            is_long = len(blocks[index].text) >= rules.short_length
            resolved[index] = (
                BlockLabel.GOOD
                if BlockLabel.GOOD in neighbours or is_long
                else BlockLabel.BAD
            )

    _prefer_marked_content(blocks, resolved, rules)
    # If the page has no good blocks (no long paragraphs), fall back to the nearly good ones.
    no_good_blocks = BlockLabel.GOOD not in resolved
    for index, neighbours in enumerate(_neighbours(resolved, BlockLabel.BAD)):
        if resolved[index] is BlockLabel.NEARLY_GOOD:
            is_good = no_good_blocks or BlockLabel.GOOD in neighbours
            resolved[index] = BlockLabel.GOOD if is_good else BlockLabel.BAD
    for index, (before, after) in enumerate(_neighbours(resolved, BlockLabel.BAD)):
        if resolved[index] is BlockLabel.DOUBTFUL:
            # A heading takes the label of what follows it. Other blocks need two good neighbours.
            resolved[index] = (
                after if before is after or blocks[index].is_heading else BlockLabel.BAD
            )
    return resolved


def _prefer_marked_content(
    blocks: list[Block], labels: list[BlockLabel], rules: BlockRules
) -> None:
    """Relabel unmarked non-heading blocks as bad, in place, if marked content has enough good text."""
    good_chars: Counter[Region] = Counter()
    for block, label in zip(blocks, labels):
        good_chars[block.region] += len(block.text) * (label is BlockLabel.GOOD)
    if good_chars[Region.CONTENT] > min(rules.long_length, good_chars[Region.UNMARKED]):
        for index, block in enumerate(blocks):
            if block.region is Region.UNMARKED and not block.is_heading:
                labels[index] = BlockLabel.BAD


def _neighbours(
    labels: list[BlockLabel], boundary_label: BlockLabel
) -> list[tuple[BlockLabel, BlockLabel]]:
    """Return the nearest good or bad label before and after each block."""

    def find_preceding_labels(sequence: list[BlockLabel]) -> list[BlockLabel]:
        nearest = [boundary_label]
        for label in sequence:
            nearest.append(
                label if label in (BlockLabel.GOOD, BlockLabel.BAD) else nearest[-1]
            )
        return nearest[:-1]

    return list(
        zip(find_preceding_labels(labels), find_preceding_labels(labels[::-1])[::-1])
    )
