"""Intermediate results, materialized as Parquet under ``spark.checkpoint.dir``.

Materializing a result truncates its lineage, so a lost executor costs a re-read instead of a
recomputation. The same pass collects size metrics, which later decide whether it can be broadcast.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    NumericType,
    StringType,
    StructType,
)

from colink import limits
from colink.sources.filesystem import FileSystem
from colink.sources.paths import join_path, resolve, runs_on_one_machine, unique_name

_WORD_BYTES = 8

_application_folders: dict[tuple[str, str], str] = {}
_current_scope: ContextVar["Scope | None"] = ContextVar("current_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access, valid until the application ends."""
    shared_dir = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_folders:
        fs = FileSystem(spark, shared_dir)
        app_dir = fs.qualified(join_path(shared_dir, unique_name("colink")))
        fs.make_temporary_folder(app_dir)
        _application_folders[key] = app_dir
    return join_path(_application_folders[key], unique_name(label))


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    A single-machine session falls back to the temp directory, without changing its configuration.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return resolve(tempfile.gettempdir())


@dataclass(frozen=True)
class Table:
    """A materialized DataFrame and the metrics collected while writing it.

    After ``select`` or ``where``, ``count`` and ``size`` (in bytes) are upper bounds.
    """

    rows: DataFrame
    count: int
    size: int
    stats: dict[str, Any]
    path: str

    @property
    def is_small(self) -> bool:
        """Whether the table is known to be within the broadcast threshold."""
        return self.size <= limits.BROADCAST_BYTES

    def select(self, *columns: Column | str) -> "Table":
        """Project the given columns. The expressions must not add rows or large values."""
        return replace(self, rows=self.rows.select(*columns))

    def named(self, *names: str) -> "Table":
        return replace(self, rows=self.rows.toDF(*names))

    def where(self, condition: Column | str) -> "Table":
        """Filter the rows. A large table is rematerialized, as the result may be broadcastable."""
        filtered_df = self.rows.where(condition)
        return (
            replace(self, rows=filtered_df)
            if self.is_small
            else materialize(filtered_df)
        )

    def discard(self) -> None:
        """Delete the files early. DataFrames that read them must not be used afterwards."""
        FileSystem(self.rows.sparkSession, self.path).remove(self.path)


def materialize(rows: DataFrame, **stats: Column) -> Table:
    """Write the rows to scratch space and, in the same pass, evaluate the given aggregates."""

    def write(observed_df: DataFrame, path: str) -> DataFrame:
        observed_df.write.parquet(path, compression="zstd")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return _materialize_with(rows, write, stats)


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> Table:
    """Materialize the rows bucketed by ``key``, so later joins and groupings on it skip a shuffle.

    Each task writes one file per bucket it sees, so the input should be partitioned by bucket.
    Spark reads the bucket spec from the catalog, so the table is registered only until it is loaded.
    """

    def write(observed_df: DataFrame, path: str) -> DataFrame:
        spark = rows.sparkSession
        table_name = f"colink_{uuid4().hex}"
        writer = observed_df.write.bucketBy(buckets, key)
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    return _materialize_with(rows, write, {})


def _materialize_with(
    rows: DataFrame,
    write_fn: Callable[[DataFrame, str], DataFrame],
    stats: dict[str, Column],
) -> Table:
    path = scratch_path(rows.sparkSession, "table")
    row_size_sql = " + ".join(
        _size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.expr("count(1) AS row_count"),
        F.expr(f"sum({_WORD_BYTES}L + {row_size_sql}) AS byte_count"),
        *(aggregate.alias(name) for name, aggregate in stats.items()),
    )
    materialized_df = write_fn(observed_df, path)
    metrics = observation.get
    table = Table(
        rows=materialized_df,
        count=metrics["row_count"],
        size=metrics["byte_count"] or 0,
        stats={name: metrics[name] for name in stats},
        path=path,
    )
    if scope := _current_scope.get():
        scope.tables[path] = table
    return table


def read_union(tables: list[Table]) -> DataFrame:
    """Read tables with the same schema in a single scan, as they were originally written."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.path for table in tables)
    )


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so that Spark cleans up shuffle files, such as those of past iterations.

    Spark only removes them after a garbage collection, which can be rare in an idle application.
    """
    spark._jvm.System.gc()


class Scope:
    """Scratch tables that are deleted together, keyed by path."""

    def __init__(self, parent: "Scope | None"):
        self.tables: dict[str, Table] = {}
        self._outer = parent

    def keep(self, table: Table) -> Table:
        """Exclude the table from this scope's cleanup and move it to the parent scope, if any."""
        del self.tables[table.path]
        if self._outer:
            self._outer.tables[table.path] = table
        return table


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete all tables materialized inside the block or decorated function on exit.

    Intended for work that writes its results elsewhere, such as a job or a micro-batch. A graph
    materializes its derived tables lazily, so it should be created in the scope that uses it.
    """
    scope = Scope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for table in scope.tables.values():
            table.discard()


def _size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of a value in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        payload_size = f"octet_length({value})"
    elif isinstance(kind, StructType):
        payload_size = " + ".join(
            _size_sql(f"{value}.`{field.name}`", field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_size = f"array_size({value}) * {_size_sql(value, kind.elementType)}"
    elif isinstance(kind, ArrayType):
        item_size = _size_sql("item", kind.elementType)
        payload_size = f"aggregate({value}, 0L, (total, item) -> total + {item_size})"
    else:
        return f"{3 * _WORD_BYTES if isinstance(kind, DecimalType) else _WORD_BYTES}L"
    return f"({_WORD_BYTES}L + coalesce({payload_size}, 0))"
