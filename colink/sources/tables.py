"""Read and write plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colink.sources.filesystem import FileSystem, parallel_map
from colink.sources.paths import join_path, percent_decode, resolve, resolve_shared
from colink.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(join_path(resolve(data_dir), f"{name}.parquet"))


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the table and read it back. Raise if the location holds unrelated data."""
    spark, path = df.sparkSession, resolve(location)
    fs = FileSystem(spark, path)
    fs.check_replaceable(path)
    if fs.is_complete(path) and spark.read.parquet(path).columns != df.columns:
        raise FileExistsError(f"{path} holds a table with other columns")
    df.write.mode("overwrite").parquet(path)
    return _read_with_schema_of(df, path)


def append_new_rows(df: DataFrame, location: str, keys: list[str]) -> DataFrame:
    """Idempotently append the rows whose key is not yet in the table.

    The incoming rows are materialized first, so that for a small batch Spark only has to scan the
    table for their keys.
    """
    path = resolve_shared(df.sparkSession, location)
    new_df = df.dropDuplicates(keys)
    if FileSystem(df.sparkSession, path).exists(path):
        incoming_df = materialize(new_df).rows
        existing_df = _read_with_schema_of(df, path).join(
            incoming_df, keys, "left_semi"
        )
        new_df = incoming_df.join(existing_df, keys, "left_anti")
    new_df.select(*df.columns).write.mode("append").parquet(path)
    return _read_with_schema_of(df, path)


def overwrite_partitions(
    df: DataFrame, location: str, partitions_df: DataFrame
) -> DataFrame:
    """Overwrite the listed partitions, keep the others, and return the full table.

    The columns of ``partitions_df`` are the partition columns and must not be null. A listed
    partition with no rows in ``df`` is truncated, which dynamic partition overwrite alone would not do.
    """
    path = resolve(location)
    partition_cols = partitions_df.columns
    if FileSystem(df.sparkSession, path).exists(path):
        partition_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        stale_partitions_df = partitions_df.join(
            df.select(*partition_cols).distinct(), partition_cols, "left_anti"
        )
        existing_df = _read_partitioned(
            df, path, partition_cols, _folder=percent_decode(partition_dir)
        )
        stale_dirs = (
            existing_df.join(stale_partitions_df, partition_cols, "left_semi")
            .select("_folder")
            .distinct()
            .collect()
        )
        empty_df = df.drop(*partition_cols).where(F.lit(False))
        parallel_map(lambda row: write_table(empty_df, row[0]), stale_dirs)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)
    return _read_partitioned(df, path, partition_cols)


def _read_with_schema_of(df: DataFrame, location: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(resolve(location))


def _read_partitioned(
    df: DataFrame, path: str, partition_cols: list[str], **extra_cols
) -> DataFrame:
    """Read a partitioned table, restoring the empty partition values that Spark stores as null."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return (
        _read_with_schema_of(df, path)
        .select(*df.columns, *aliased_cols)
        .fillna("", partition_cols)
    )
