"""Helpers for starting streaming queries and replaying batch data as a stream."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from colink.operators.joins import estimate_task_count
from colink.sources.paths import resolve_shared
from colink.sources.scratch import scratch_path, scratch_scope

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query. The state store defaults to RocksDB, because state grows with the graph."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = resolve_shared(spark, checkpoint_path)
    writer = writer.option("checkpointLocation", checkpoint_path).trigger(**trigger)
    with _query_start_lock:
        if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        # A query copies the session config when it starts, so the override can be unset afterwards.
        spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(STATE_STORE_PROVIDER_KEY)


def start_foreach_batch_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_path: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. The last batch may be replayed after a restart."""

    def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_in_scope
    )
    return start(stream_df.sparkSession, writer, checkpoint_path, trigger_interval)


def replay_as_stream(
    df: DataFrame, arrival_col: str, num_batches: int, file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` to files and stream them back in about ``num_batches`` micro-batches.

    The files are range-partitioned by ``arrival_col``. If ``file_format`` is "text", the lines must
    be in the ``value`` column.
    """
    spark = df.sparkSession
    landing_path = scratch_path(spark, "landing")
    files_per_batch = estimate_task_count(spark, df.count() / num_batches)
    partitioned_df = (
        df.withColumn("_tie_break", F.monotonically_increasing_id())
        .repartitionByRange(num_batches * files_per_batch, arrival_col, "_tie_break")
        .select(["value"] if file_format == "text" else df.columns)
    )
    partitioned_df.write.format(file_format).save(landing_path)
    reader = spark.readStream.schema(partitioned_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.format(file_format).load(landing_path)
