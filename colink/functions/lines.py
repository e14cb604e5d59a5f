"""Parsing and formatting for edge-list input lines and space-separated result lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link is two tokens separated by ASCII whitespace. Only spaces may precede or follow them.
LINK_LINE_PATTERN = r"\A *+\S++\s++\S++ *+\z"
_NON_SPACE_WHITESPACE = "\t\n\v\f\r"
# A recommendation is "site neighbour score rank", with a score in [0, 1] and a 1-based rank.
RECOMMENDATION_LINE_PATTERN = (
    r"\A[^ ]++ [^ ]++ (?:0\.[0-9]{10}|1\.0{10}) [1-9][0-9]{0,8}\z"
)
# Scores are formatted to ten decimal places, rounding half up.
SCORE_FORMAT = "%.10f"

ACCEPTED_LINE_STATUSES = ("comment_as_link", "link")


def is_link(line: Column) -> Column:
    """Return whether the line is a well-formed link, or null for a null line."""
    return line.rlike(LINK_LINE_PATTERN)


def extract_link_fields(line: Column) -> list[Column]:
    """Extract ``src_id`` and ``dst_id`` from a valid link line without rerunning the regex."""
    normalized = F.trim(line)
    for separator in _NON_SPACE_WHITESPACE:
        normalized = F.replace(normalized, F.lit(separator), F.lit(" "))
    return [
        F.substring_index(normalized, " ", 1).alias("src_id"),
        F.substring_index(normalized, " ", -1).alias("dst_id"),
    ]


def classify_line(line: Column) -> Column:
    """Return an edge-list line's status: one of ``ACCEPTED_LINE_STATUSES`` or a reject reason."""
    accepted_status = F.when(
        F.ltrim(line).startswith("#"), "comment_as_link"
    ).otherwise("link")
    return (
        F.when(is_link(line), accepted_status)
        .when(line.rlike(r"\A\s*+\S++\s++\S++\s++\S"), "extra_tokens")
        .when(line.rlike(r"\A\s*+\S++\s++\S"), "outer_white_space")
        .when(line.rlike(r"\S"), "one_token")
        .otherwise("blank")
    )


def is_recommendation(line: Column) -> Column:
    """Return whether the line is a well-formed recommendation, or null for a null line."""
    return line.rlike(RECOMMENDATION_LINE_PATTERN)


def extract_recommendation_fields(line: Column) -> list[Column]:
    """Extract the typed fields from a well-formed recommendation line."""
    fields = F.split(line, " ")
    return [
        F.get(fields, 0).alias("site_id"),
        F.get(fields, 1).alias("similar_site"),
        F.get(fields, 2).try_cast("double").alias("similarity"),
        F.get(fields, 3).try_cast("int").alias("rank"),
    ]


def format_score(column: str) -> Column:
    """Format a score for output to result files."""
    return F.format_string(SCORE_FORMAT, column)
