"""A merge-on-read Parquet table that supports upserts and deletes by key.

Every write creates a new version folder that becomes visible only once Spark has committed it, so
an interrupted write leaves the previous state readable. An update stores only the changed rows.
After MAX_UPDATES updates the table is compacted to keep reads cheap. If the table is partitioned,
for example by day, compaction rewrites only the updated partitions. Concurrent writers are not
supported.
"""

import re
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colink import limits
from colink.sources.filesystem import FileSystem
from colink.sources.paths import join_path, resolve_shared
from colink.sources.scratch import scratch_scope, materialize

MAX_UPDATES = 16
DELETED = "deleted"
_VERSION_PATTERN = re.compile(r"(\d{10})-(whole|parts|update)")
_BYTES_PER_HASH = 24


class KeyedTable:
    """A table stored at ``location`` whose primary key is ``keys``, which must not be null.

    ``divided_by`` is a low-cardinality key column to partition the table by.
    ``grouped_by`` is a key column in which updates typically touch few distinct values. Reads then
    shuffle only the rows with those values.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: list[str],
        divided_by: str | None = None,
        grouped_by: str | None = None,
    ):
        self._spark = spark
        self._path = resolve_shared(spark, location)
        self._keys = keys
        self._divided_by = divided_by
        self._grouped_by = grouped_by
        self._files = FileSystem(spark, self._path)

    def exists(self) -> bool:
        return bool(self._current_versions())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later writes."""
        versions = self._current_versions()
        if not versions:
            raise FileNotFoundError(f"no table has been written to {self._path}")
        rows = self._spark.read.parquet(
            *self._compacted(versions), recursiveFileLookup=True
        )
        if self._divided_by:
            rows = rows.where(~F.col(DELETED)).drop(DELETED)
        if not (update_paths := _pending_updates(versions)):
            return rows
        schema = rows.withColumn(DELETED, F.lit(False)).schema
        value_struct = F.struct(
            *(name for name in schema.names if name not in self._keys)
        )
        latest_updates = (
            self._spark.read.schema(schema)
            .parquet(*update_paths)
            .groupBy(*self._keys)
            .agg(F.max_by(value_struct, "_metadata.file_path").alias("values"))
        )
        changes = latest_updates.select(*self._keys, "values.*")
        broadcast_enabled = (
            self._spark.conf.get("spark.sql.autoBroadcastJoinThreshold")[0] != "-"
        )
        if self._grouped_by and broadcast_enabled:
            group_hash = F.xxhash64(self._grouped_by)
            updates = self._spark.read.schema(schema).parquet(*update_paths)
            updated_groups = updates.select(group_hash.alias("_group")).distinct()
            if updated_groups.count() * _BYTES_PER_HASH <= limits.BROADCAST_BYTES:
                affected_rows, unaffected_rows = (
                    rows.join(
                        F.broadcast(updated_groups), group_hash == F.col("_group"), how
                    )
                    for how in ("left_semi", "left_anti")
                )
                return unaffected_rows.unionByName(self._merged(affected_rows, changes))
        return self._merged(rows, changes)

    def replace(self, rows: DataFrame) -> None:
        if self._divided_by:
            # Write a null partition to preserve the schema when the table is empty.
            self._write_parts(rows, self._spark.range(1).select(F.lit(None)), "whole")
        else:
            rows.write.parquet(self._next_folder("whole"), compression="zstd")

    def apply(self, changes: DataFrame) -> None:
        """Upsert one row per key, or delete it if the optional ``deleted`` column is true.

        This is idempotent: reapplying the same changes leaves the same rows.
        """
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        versions = self._current_versions()
        if not versions:
            self.replace(changes.where(~F.col(DELETED)).drop(DELETED))
        elif len(_pending_updates(versions)) < MAX_UPDATES:
            changes.write.parquet(self._next_folder("update"))
        elif self._divided_by:
            with scratch_scope():
                self._compact_updated_parts(
                    materialize(changes).rows, _pending_updates(versions)
                )
        else:
            self.replace(self._merged(self.read(), changes))

    def expired_folders(self) -> list[str]:
        """Return the folders that new reads do not need. Delete them after in-flight reads finish."""
        versions = self._current_versions()
        live_folders = {*versions[:1], *_pending_updates(versions)}
        live_folders |= {version for version in versions if version.endswith("parts")}
        all_folders = (join_path(self._path, match[0]) for match in self._versions())
        # A folder newer than the latest committed version may belong to a write in progress.
        older_folders = {
            folder for folder in all_folders if folder < max(versions, default="")
        }
        superseded_partitions = set(self._parts(versions)) - set(
            self._compacted(versions)
        )
        return sorted(older_folders - live_folders | superseded_partitions)

    def _compact_updated_parts(
        self, changes: DataFrame, update_paths: list[str]
    ) -> None:
        updated_partitions = (
            self._spark.read.parquet(*update_paths)
            .unionByName(changes)
            .select(self._divided_by)
        )
        partition_values = [
            value for (value,) in updated_partitions.distinct().collect()
        ]
        rows = self.read().where(F.col(self._divided_by).isin(partition_values))
        self._write_parts(
            self._merged(rows, changes), updated_partitions.distinct(), "parts"
        )

    def _write_parts(
        self, rows: DataFrame, partition_values: DataFrame, kind: str
    ) -> None:
        """Write ``rows`` with a tombstone per partition value so empty partitions are written too."""
        tombstones = partition_values.toDF(self._divided_by).withColumn(
            DELETED, F.lit(True)
        )
        with_tombstones = rows.withColumn(DELETED, F.lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
        partitioned = with_tombstones.withColumn("part", F.col(self._divided_by)).hint(
            "rebalance", "part"
        )
        partitioned.write.partitionBy("part").parquet(self._next_folder(kind))

    def _merged(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = rows.join(changes.select(*self._keys), self._keys, "left_anti")
        upserted = changes.where(~F.col(DELETED)).drop(DELETED)
        return unchanged.select(*rows.columns).unionByName(upserted)

    def _versions(self) -> list[re.Match]:
        return list(
            filter(None, map(_VERSION_PATTERN.fullmatch, self._files.names(self._path)))
        )

    def _current_versions(self) -> list[str]:
        """Return the latest full snapshot and all later versions, skipping uncommitted writes."""
        folders = []
        for match in reversed(self._versions()):
            folder = join_path(self._path, match[0])
            if self._files.is_complete(folder):
                folders.insert(0, folder)
                if match[2] == "whole":
                    break
        return folders

    def _parts(self, versions: list[str]) -> list[str]:
        """Return the partition folders of all the given versions, oldest first."""
        base_versions = [
            v for v in versions if self._divided_by and not v.endswith("update")
        ]
        entries = (
            (version, name)
            for version in base_versions
            for name in self._files.names(version)
        )
        return [
            join_path(version, name)
            for version, name in entries
            if name.startswith("part=")
        ]

    def _compacted(self, versions: list[str]) -> list[str]:
        """Return the folders that hold the base data, excluding pending updates."""
        latest_by_partition = {
            folder.rpartition("/")[2]: folder for folder in self._parts(versions)
        }
        return list(latest_by_partition.values()) if self._divided_by else versions[:1]

    def _next_folder(self, kind: str) -> str:
        next_version = max((int(match[1]) for match in self._versions()), default=0) + 1
        return join_path(self._path, f"{next_version:010d}-{kind}")


def _pending_updates(versions: list[str]) -> list[str]:
    """Return the update folders written since the last compaction, newest first."""
    return list(
        takewhile(lambda version: version.endswith("update"), reversed(versions))
    )
