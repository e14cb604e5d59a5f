"""Queries that export, load and validate the stored output of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from colink.operators import runs
from colink.plans.export import export_runs, read_export
from colink.plans.history import RecommendationHistory
from colink.plans.intake import load_runs
from colink.sources.scratch import scratch_path
from colink.sources.tables import read_table

_RESULT_FOLDERS = "['topk_recommendations', 'pair_similarity', 'cleaned_edges']"
_IS_DATA_LINE = "starts_with(file_name, 'part-') AND value IS NOT NULL"
_FINISHED_RUNS = """(SELECT DISTINCT dataset_name, run_id FROM run_files
    WHERE folder = 'topk_recommendations' AND file_name = '_SUCCESS')"""
_WELL_FORMED_LINES = f"""(
    SELECT dataset_name, run_id, split_part(value, ' ', 1) AS site_id,
        split_part(value, ' ', 2) AS similar_site,
        TRY_CAST(split_part(value, ' ', 3) AS DOUBLE) AS similarity,
        TRY_CAST(split_part(value, ' ', 4) AS INTEGER) AS rank
    FROM run_files
    WHERE folder = 'topk_recommendations' AND {_IS_DATA_LINE} AND similarity <= 1
        AND regexp_full_match(value, '[^ ]+ [^ ]+ [0-9][.][0-9]{{10}} [1-9][0-9]{{0,8}}'))"""


def result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each result folder of each run as one text file and return the exported lines."""
    export_root = scratch_path(spark, "export")
    export_runs(read_table(spark, data_dir, "run_files"), export_root)
    return read_export(spark, export_root)


RESULT_EXPORT_SQL = f"""
    SELECT dataset_name, run_id, folder,
        row_number() OVER (PARTITION BY dataset_name, run_id, folder ORDER BY file_name, line_no)
            AS position,
        value AS line
    FROM run_files WHERE folder IN {_RESULT_FOLDERS} AND {_IS_DATA_LINE}"""


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each of the three result folders of each run."""
    return runs.count_results(read_table(spark, data_dir, "run_files"))


RESULT_COUNTS_SQL = f"""
    SELECT dataset_name, run_id, result,
        count(*) FILTER (folder = result AND {_IS_DATA_LINE}) AS row_count
    FROM (SELECT *, unnest({_RESULT_FOLDERS}) AS result FROM run_files) GROUP BY ALL"""


def load_recommendation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recommendation text files of all finished runs into one typed table."""
    run_files = read_table(spark, data_dir, "run_files")
    return load_runs(
        run_files, scratch_path(spark, "loaded"), scratch_path(spark, "quarantine")
    )


LOAD_RECOMMENDATION_FILES_SQL = f"""
    SELECT * FROM {_WELL_FORMED_LINES} l SEMI JOIN {_FINISHED_RUNS} f USING (dataset_name, run_id)"""


def validate_recommendation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's completeness, format errors and ranking errors before publishing."""
    return runs.validate_runs(read_table(spark, data_dir, "run_files"))


VALIDATE_RECOMMENDATION_FILES_SQL = f"""
    WITH files AS (
        SELECT dataset_name, run_id, bool_or(file_name = '_SUCCESS') AS finished,
            count(*) FILTER ({_IS_DATA_LINE}) AS line_count
        FROM run_files WHERE folder = 'topk_recommendations' GROUP BY ALL),
    lines AS (
        SELECT *, min(similarity) OVER (PARTITION BY dataset_name, run_id, site_id ORDER BY rank
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lowest_before
        FROM {_WELL_FORMED_LINES}),
    sites AS (
        SELECT dataset_name, run_id, count(*) AS n, count(*) FILTER (site_id = similar_site) AS own,
            list(rank::BIGINT ORDER BY rank) <> range(1, count(*) + 1) AS bad_ranks,
            bool_or(similarity > lowest_before) AS misordered
        FROM lines GROUP BY dataset_name, run_id, site_id)
    SELECT dataset_name, run_id, finished, line_count,
        (line_count - coalesce(sum(n), 0))::BIGINT AS malformed_lines,
        coalesce(sum(own), 0)::BIGINT AS self_lines, count(*) FILTER (bad_ranks) AS bad_rank_sites,
        count(*) FILTER (misordered) AS misordered_sites
    FROM files LEFT JOIN sites USING (dataset_name, run_id)
    GROUP BY dataset_name, run_id, finished, line_count"""


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendation changes between consecutive finished runs of each dataset."""
    return runs.changes_between_runs(read_table(spark, data_dir, "run_files"))


COMPARE_RUNS_SQL = f"""
    WITH steps AS (
        SELECT *, lag(run_id) OVER (PARTITION BY dataset_name ORDER BY run_id) AS previous_run_id
        FROM {_FINISHED_RUNS} QUALIFY previous_run_id IS NOT NULL),
    entries AS (
        SELECT dataset_name, run_id, site_id, similar_site, min(rank) AS rank
        FROM {_WELL_FORMED_LINES} GROUP BY ALL),
    earlier AS (
        SELECT s.dataset_name, s.run_id, site_id, similar_site, rank AS old_rank
        FROM steps s JOIN entries e
            ON e.dataset_name = s.dataset_name AND e.run_id = previous_run_id),
    compared AS (
        SELECT * FROM entries FULL JOIN earlier USING (dataset_name, run_id, site_id, similar_site))
    SELECT dataset_name, run_id, previous_run_id,
        count(rank) FILTER (old_rank IS NULL) AS added,
        count(old_rank) FILTER (rank IS NULL) AS dropped,
        count(*) FILTER (rank <> old_rank) AS moved, count(*) FILTER (rank = old_rank) AS unmoved
    FROM steps LEFT JOIN compared USING (dataset_name, run_id) GROUP BY ALL"""


def recommendation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return an SCD Type 2 table of recommendation ranks, versioned by run ID."""
    history = RecommendationHistory(spark, scratch_path(spark, "history"))
    history.add_runs(read_table(spark, data_dir, "run_files"))
    return history.read()


RECOMMENDATION_HISTORY_SQL = f"""
    WITH entries AS (
        SELECT dataset_name, run_id, site_id, similar_site, min(rank) AS rank
        FROM {_WELL_FORMED_LINES} GROUP BY ALL),
    turns AS (
        SELECT * FROM (SELECT DISTINCT dataset_name, site_id, similar_site FROM entries) ever
            JOIN {_FINISHED_RUNS} f USING (dataset_name)
            LEFT JOIN entries USING (dataset_name, run_id, site_id, similar_site)
        QUALIFY rank IS DISTINCT FROM
            lag(rank) OVER (PARTITION BY dataset_name, site_id, similar_site ORDER BY run_id))
    SELECT dataset_name, site_id, similar_site, rank, run_id AS valid_from,
        lead(run_id) OVER (PARTITION BY dataset_name, site_id, similar_site ORDER BY run_id)
            AS valid_to
    FROM turns QUALIFY rank IS NOT NULL"""
