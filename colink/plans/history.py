"""Type 2 slowly changing dimension (SCD2) history of recommendation ranks across runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colink.operators.joins import lookup_join
from colink.operators.runs import (
    RUN,
    finished_runs,
    parse_recommendations,
    recommendation_lines,
)
from colink.sources.keyed_table import KeyedTable
from colink.sources.scratch import Table, scratch_scope, materialize

_ENTRY_KEYS = ["dataset_name", "site_id", "similar_site"]
_SCHEMA = (
    "dataset_name string, site_id string, similar_site string, rank int,"
    " valid_from string, valid_to string"
)


class RecommendationHistory:
    """Stores one row per interval of a dataset's consecutive runs in which a rank is unchanged.

    ``valid_from`` is the interval's first run and ``valid_to`` the first run after it, or null if it
    is still open. Each processed run is also recorded as a marker row with a null rank, so that the
    marker and the run's changes are committed in a single write.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._table = KeyedTable(spark, location, [*_ENTRY_KEYS, "valid_from"])

    def read(self) -> DataFrame:
        return self._rows().where(F.col("rank").isNotNull())

    @scratch_scope()
    def add_runs(self, run_files: DataFrame) -> None:
        """Process all new finished runs in a single pass, in run id order.

        Only opened or closed intervals are written. Runs already processed are skipped, and a new
        run older than its dataset's latest raises ``ValueError``.
        """
        stored = self._rows()
        new_runs = _find_new_runs(run_files, stored)
        if not new_runs.count:
            return
        # Step 0 represents all previous runs of a dataset and holds its open intervals.
        first_runs = new_runs.where("step = 1").select(
            "dataset_name", F.col("run_id").alias("next_run_id")
        )
        open_rows = stored.where("rank IS NOT NULL AND valid_to IS NULL")
        open_entries = lookup_join(open_rows, first_runs, "dataset_name").selectExpr(
            *_ENTRY_KEYS, "0 AS step", "valid_from AS run_id", "next_run_id", "rank"
        )
        new_entries = (
            lookup_join(
                parse_recommendations(recommendation_lines(run_files)), new_runs, RUN
            )
            .groupBy(*_ENTRY_KEYS, "step", "run_id", "next_run_id")
            .agg(F.min("rank").alias("rank"))
        )
        row_number = F.row_number().over(
            Window.partitionBy(*_ENTRY_KEYS, "rank").orderBy("step")
        )
        intervals = (
            new_entries.unionByName(open_entries)
            .withColumn("stretch", F.col("step") - row_number)
            .groupBy(*_ENTRY_KEYS, "rank", "stretch")
            .agg(
                F.min("run_id").alias("valid_from"),
                F.max_by("next_run_id", "step").alias("valid_to"),
                F.min("step").alias("first_step"),
            )
            .where("first_step > 0 OR valid_to IS NOT NULL")
        )
        run_markers = new_runs.rows.selectExpr(
            "dataset_name", "''", "''", "NULL", "run_id", "NULL"
        )
        self._table.apply(intervals.select(*stored.columns).union(run_markers))

    def _rows(self) -> DataFrame:
        if self._table.exists():
            return self._table.read()
        return self._spark.createDataFrame([], _SCHEMA).limit(0)


def _find_new_runs(run_files: DataFrame, stored: DataFrame) -> Table:
    """Return unprocessed finished runs with ``step`` (1-based per dataset) and ``next_run_id``."""
    processed_runs = (
        stored.where(F.col("rank").isNull())
        .select("dataset_name", "valid_from")
        .toDF(*RUN)
    )
    latest_runs = processed_runs.groupBy("dataset_name").agg(
        F.max("run_id").alias("latest")
    )
    run_window = Window.partitionBy("dataset_name").orderBy("run_id")
    new_runs = materialize(
        finished_runs(run_files)
        .join(processed_runs, RUN, "left_anti")
        .join(latest_runs, "dataset_name", "left")
        .withColumn("step", F.row_number().over(run_window))
        .withColumn("next_run_id", F.lead("run_id").over(run_window)),
        belated=F.min(
            F.when(F.col("run_id") < F.col("latest"), F.concat_ws("/", *RUN))
        ),
    )
    if new_runs.stats["belated"]:
        raise ValueError(
            f"{new_runs.stats['belated']} is older than a run in the history"
        )
    return new_runs
