"""An edge table maintained from a change data capture (CDC) feed of added and removed links."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colink.operators.edges import LINK_COLUMNS, has_both_endpoints
from colink.operators.joins import lookup_join
from colink.sources.keyed_table import KeyedTable
from colink.sources.scratch import Table, materialize
from colink.sources.tables import append_new_rows


def change_rejection_reason() -> Column:
    """Return the reason a change record is invalid, or null if it is valid."""
    return (
        F.when(~has_both_endpoints(), "missing_id")
        .when(F.col("changed_at").isNull(), "missing_time")
        .when(F.col("change_type").isin("add", "remove"), None)
        .otherwise("unknown_change_type")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return ``present``, ``change_id`` and ``changed_at`` of each link's latest valid change."""
    change = F.struct(
        "changed_at", "change_id", (F.col("change_type") == "add").alias("present")
    )
    return (
        changes.where(change_rejection_reason().isNull())
        .groupBy(*LINK_COLUMNS)
        .agg(F.max(change).alias("last"))
        .select(*LINK_COLUMNS, "last.present", "last.change_id", "last.changed_at")
    )


def get_changed_sites(changes: DataFrame) -> Table:
    """Return the sites (``src_id``) whose links the feed may have changed."""
    return materialize(
        changes.where(change_rejection_reason().isNull()).select("src_id").distinct()
    )


class LinkTable:
    """Stores each link's ``present`` flag and the latest ``change_id`` and ``changed_at``.

    Removed links are kept as tombstones, so a late-arriving older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, LINK_COLUMNS, grouped_by="src_id")

    def load(self, edges: DataFrame) -> None:
        """Overwrite the table with a snapshot of distinct links, which any change overrides."""
        self._table.replace(
            edges.selectExpr(
                *LINK_COLUMNS,
                "true AS present",
                "CAST(NULL AS BIGINT) AS change_id",
                "CAST(NULL AS TIMESTAMP_LTZ) AS changed_at",
            )
        )

    def exists(self) -> bool:
        return self._table.exists()

    def states(self) -> DataFrame:
        return self._table.read()

    def links(self) -> DataFrame:
        """Return the active links with ``last_change_id``, which is null if they never changed."""
        return (
            self.states()
            .where("present")
            .selectExpr(*LINK_COLUMNS, "change_id AS last_change_id")
        )

    def merge(self, changes: DataFrame, quarantine_path: str) -> None:
        """Idempotently upsert a change feed, regardless of its order or batching.

        Only links with a change newer than the stored one are written. Invalid changes are appended
        to the quarantine table with their ``reason``, deduplicated by ``change_id``.
        """
        invalid = changes.withColumn("reason", change_rejection_reason()).where(
            F.col("reason").isNotNull()
        )
        append_new_rows(invalid, quarantine_path, ["change_id"])
        if not self.exists():
            self._table.replace(get_latest_changes(changes))
            return

        incoming = materialize(get_latest_changes(changes))
        version = F.struct("changed_at", "change_id")
        versioned_rows = self.states().where(F.col("change_id").isNotNull())
        stored_versions = lookup_join(
            versioned_rows, incoming, LINK_COLUMNS, "left_semi"
        ).select(*LINK_COLUMNS, version.alias("stored"))
        is_newer = F.col("stored").isNull() | (version > F.col("stored"))
        upserts = materialize(
            incoming.rows.join(stored_versions, LINK_COLUMNS, "left")
            .where(is_newer)
            .drop("stored")
        )
        if upserts.count:
            self._table.apply(upserts.rows)
