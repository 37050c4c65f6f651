"""Helpers for reading landed messages as a stream and starting checkpointed streaming queries."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlake.schemas import STREAM_MESSAGES, to_ddl
from marketlake.storage.lake import Lake
from marketlake.storage.locations import Location

BYTES_PER_BATCH = 256 << 20

_MIN_REPLAY_FILE_SIZE = 4_000


def read_messages(
    spark: SparkSession,
    landing_dir: str,
    file_format: str = "parquet",
    bytes_per_batch: int = BYTES_PER_BATCH,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame of the message files a collector writes to `landing_dir`.

    Regardless of backlog size, each micro-batch reads at most `bytes_per_batch`, or a single file
    if that file exceeds the limit. Set `files_per_batch` to limit the file count instead.
    """
    reader = spark.readStream.format(file_format).schema(to_ddl(STREAM_MESSAGES))
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).load(landing_dir)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).load(landing_dir)


def replay_messages(
    messages_df: DataFrame, landing_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay recorded messages as a stream of roughly `num_batches` micro-batches.

    The messages are first written unchanged to `landing_dir`, which must not exist yet.
    """
    spark = messages_df.sparkSession
    rows_per_batch = ceil(messages_df.count() / num_batches)
    num_tasks = min(
        spark.sparkContext.defaultParallelism,
        rows_per_batch // _MIN_REPLAY_FILE_SIZE + 1,
    )
    messages_df.write.option(
        "maxRecordsPerFile", ceil(rows_per_batch / num_tasks)
    ).parquet(landing_dir)
    num_files = sum(
        name.endswith(".parquet") for name in Location(spark, landing_dir).names()
    )
    return read_messages(
        spark, landing_dir, files_per_batch=ceil(num_files / num_batches)
    )


def append_to_files(
    stream_df: DataFrame, lake: Lake, name: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stream to the lake directory `name` using Spark's exactly-once file sink."""
    return (
        _build_stream_writer(stream_df, lake, name, trigger_interval)
        .format("parquet")
        .start(f"{lake.root}/{name}")
    )


def for_each_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its batch ID.

    Delivery is at-least-once: the last batch may be reprocessed after a restart.
    """
    return (
        _build_stream_writer(stream_df, lake, name, trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )


def _build_stream_writer(
    stream_df: DataFrame, lake: Lake, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed stream writer.

    With a `trigger_interval` such as '5 seconds', the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{lake.root}/checkpoints/{name}"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
