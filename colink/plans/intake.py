"""Ingestion jobs that validate input data and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colink.functions.lines import (
    ACCEPTED_LINE_STATUSES,
    is_recommendation,
    classify_line,
)
from colink.operators.imports import canonicalize_pairs, pair_rejection_reason
from colink.operators.joins import lookup_join
from colink.operators.runs import (
    RUN,
    finished_runs,
    parse_recommendations,
    recommendation_lines,
)
from colink.sources.scratch import scratch_scope, materialize
from colink.sources.tables import overwrite_partitions, write_table


def audit_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count edge-list lines (``file_name``, ``value``) by file and ``verdict``.

    Overwrites the quarantine table with the raw rejected lines and their file and verdict.
    """
    status = classify_line(F.col("value")).alias("verdict")
    classified = lines.select("file_name", status, "value")
    write_table(
        classified.where(~F.col("verdict").isin(*ACCEPTED_LINE_STATUSES)),
        quarantine_path,
    )
    return classified.groupBy("file_name", "verdict").agg(
        F.count("*").alias("line_count")
    )


def import_scored_pairs(pairs: DataFrame, quarantine_path: str) -> DataFrame:
    """Canonicalize pairs, overwriting the quarantine table with invalid rows and their ``reason``."""
    validated = pairs.withColumn("reason", pair_rejection_reason())
    write_table(validated.where(F.col("reason").isNotNull()), quarantine_path)
    return canonicalize_pairs(pairs)


@scratch_scope()
def load_runs(run_files: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load the text recommendations of finished runs into a typed table and return that table.

    Malformed lines go to the quarantine table with their file and line number. Both tables are
    partitioned by dataset and run, and reloading a run overwrites only its partition.
    """
    runs = materialize(finished_runs(run_files))
    lines = lookup_join(recommendation_lines(run_files), runs, RUN, "left_semi")
    malformed = lines.where(~is_recommendation(F.col("value")))
    quarantined = malformed.select(*RUN, "file_name", "line_no", "value")
    overwrite_partitions(quarantined, quarantine_path, runs.rows)
    return overwrite_partitions(parse_recommendations(lines), table_path, runs.rows)
