"""Helpers for moving documents between Spark and Python in bounded-size batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.arrays import Ragged, slice_by_size, run_offsets
from marketlake.session import (
    BoundedDataFrame,
    checkpoint,
    observe_row_count,
    setting,
    get_task_count,
)

Batches = Iterable[pa.RecordBatch]

BLOCK_BYTES = 1 << 20

# Join key for attaching results to their document. These columns are never null.
DOCUMENT_KEY_COLS = ["document", "version"]

_MAX_ID = 2**63 - 1
_ROWS_PER_TASK = 100_000
_SLOTS_PER_SHARD = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DIAGNOSTIC_COMMAND_MBEAN = "com.sun.management:type=DiagnosticCommand"


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Build the `DOCUMENT_KEY_COLS` columns, which distinguish rows that differ in id or text."""
    doc_id = F.col(id_col).cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("document"),
        F.xxhash64(doc_id.isNull(), text_col).alias("version"),
    ]


def text_bytes(text_col: str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_document_results(
    docs: DataFrame, results_df: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """Left join `found` onto `docs` as a temporary column; return the DataFrame and column name.

    `results_df` must have `DOCUMENT_KEY_COLS` and `found`, with at most one row per document.
    """
    result_col = temp_column_name()
    keyed_df = docs.select(*document_key(id_col, text_col), F.struct("*").alias("row"))
    return (
        keyed_df.join(results_df, DOCUMENT_KEY_COLS, "left").select(
            "row.*", F.col("found").alias(result_col)
        ),
        result_col,
    )


def checkpoint_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and return it with a dict of `metrics` and its row count (`"rows"`).

    Upstream shuffle files are released immediately. If left to garbage collection, they would
    accumulate across steps to several times the corpus size. Small results are coalesced, however
    many tasks wrote them, so that the next shuffle does not produce many tiny blocks.
    """
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        observed_df, observation = observe_row_count(rows, *metrics)
    with _gc_on_heap_growth(spark):
        checkpointed_df = checkpoint(observed_df)
    num_partitions = max(
        get_task_count(spark), observation.get["rows"] // _ROWS_PER_TASK
    )
    return checkpointed_df.coalesce(num_partitions), observation.get


@contextmanager
def _gc_on_heap_growth(spark: SparkSession) -> Iterator[None]:
    """Trigger garbage collection on the driver if its JVM heap grew during the block.

    Every task leaves garbage on the driver, and the JVM prefers growing its heap to compacting it.
    Over dozens of wide steps the heap would reach its maximum size with little of it in use.
    Spark's periodic GC only runs every 30 minutes. Freed off-heap memory is released either way.
    """
    initial_heap_bytes = _heap_bytes(spark)
    yield
    if _heap_bytes(spark) > initial_heap_bytes:
        spark._jvm.System.gc()
    _trim_native_heap(spark)
    _release_freed_memory()


def _trim_native_heap(spark: SparkSession) -> None:
    """Run `jcmd System.trim_native_heap` in the driver JVM, if it supports the command."""
    java_lang = spark._jvm.java.lang
    new_array = spark.sparkContext._gateway.new_array
    mbean_server = java_lang.management.ManagementFactory.getPlatformMBeanServer()
    # The JDK does not export the class of `mbean_server`, so Py4J must call it via its interface.
    load_class = java_lang.Class.forName
    param_types = new_array(java_lang.Class, 4)
    args = new_array(java_lang.Object, 4)
    param_types[0], param_types[1] = map(
        load_class, ["javax.management.ObjectName", "java.lang.String"]
    )
    param_types[2], param_types[3] = map(
        load_class, ["[Ljava.lang.Object;", "[Ljava.lang.String;"]
    )
    args[0] = spark._jvm.javax.management.ObjectName(_DIAGNOSTIC_COMMAND_MBEAN)
    args[1] = "systemTrimNativeHeap"
    invoke_method = load_class("javax.management.MBeanServer").getMethod(
        "invoke", param_types
    )
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, args)


def _heap_bytes(spark: SparkSession) -> int:
    return spark._jvm.Runtime.getRuntime().totalMemory()


def settled(rows: DataFrame) -> BoundedDataFrame:
    """Checkpoint a DataFrame using `checkpoint_with_metrics` and return it with its row count."""
    rows, metrics = checkpoint_with_metrics(rows)
    return BoundedDataFrame(rows, metrics["rows"])


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its code, as executors may lack this package."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


def build_and_broadcast(spark: SparkSession, build: Callable[[], object]) -> Broadcast:
    """Like `broadcast_model`, but build the model in a task so the driver only holds its pickle.

    A model made of many small objects takes several times more memory than its pickle, and a
    process rarely returns that memory to the operating system.
    """

    def build_pickled_model(batches: Batches) -> Iterator[list]:
        return ([[cloudpickle.dumps(build())]] for _ in batches)

    with _gc_on_heap_growth(spark):
        (row,) = map_batches(
            spark.range(1, numPartitions=1), build_pickled_model, "model binary"
        ).collect()
        return spark.sparkContext.broadcast(_PickledPayload(row.model))


class _PickledPayload(NamedTuple):
    """A wrapper for pickled bytes that unpickles directly to the original object."""

    data: bytes

    def __reduce__(self):
        return cloudpickle.loads, (self.data,)


def split_into_shards(
    rows: DataFrame, key: str, weight: Column, limit: int
) -> list[DataFrame]:
    """Split materialized `rows` into one or more shards with a total `weight` of at most `limit`.

    Rows are hashed by their unique `key` into small slots, and each shard is a contiguous range of
    slots. A shard can only exceed the limit if it has a row whose own weight is about that large.
    """
    total_weight = rows.agg(F.sum(weight)).first()[0] or 0
    if total_weight <= limit:
        return [rows]
    slot = F.pmod(F.xxhash64(key), F.lit(_SLOTS_PER_SHARD * total_weight // limit))
    slots, weights = np.array(sorted(rows.groupBy(slot).agg(F.sum(weight)).collect())).T
    slot_ranges = (
        slots[shard_slice].tolist() for shard_slice in slice_by_size(weights, limit)
    )
    return [
        rows.where(slot.between(slot_range[0], slot_range[-1]))
        for slot_range in slot_ranges
    ]


def map_batches(
    rows: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns in `schema` order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        results = func(batch for batch in batches if batch.num_rows)
        yield from (
            pa.record_batch(list(columns), schema=arrow_schema) for columns in results
        )
        _release_freed_memory()

    return rows.mapInArrow(process_partition, schema)


def _release_freed_memory() -> None:
    """Return memory freed by this Python process to the operating system.

    Workers and the driver outlive individual steps. Arrow's allocator and the system allocator used
    by NumPy each retain freed memory, so one step's peak usage would add to that of later steps.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def add_batch_columns(
    docs: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema`, computed by applying `func` to blocks of `input_cols`.

    The first input column must be string or binary, and determines the block size.
    """
    added_schema = StructType.fromDDL(schema)
    col_names = [name.lower() for name in docs.columns]
    input_indices = [col_names.index(name.lower()) for name in input_cols]
    replaced_cols = {name.lower() for name in added_schema.names}
    passthrough_indices = [
        index for index, name in enumerate(col_names) if name not in replaced_cols
    ]

    def append_columns(batches: Batches) -> Iterator[list]:
        for block in iter_blocks(batches, input_indices[0]):
            yield [
                *block.select(passthrough_indices).columns,
                *func(*block.select(input_indices).columns),
            ]

    output_schema = StructType(
        [*(docs.schema[index] for index in passthrough_indices), *added_schema]
    ).toNullable()
    return map_batches(
        docs.toDF(*(f"c{n}" for n in range(len(col_names)))),
        append_columns,
        output_schema,
    )


def iter_blocks(
    batches: Batches, text: str | int, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with at most `size` bytes in the `text` column, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_size(
            Ragged.of_bytes(batch.column(text)).sizes + 1, size
        ):
            yield batch[row_slice]


def repartition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` and sort within partitions, as `iter_group_batches` requires."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def iter_values_by_key(
    batches: Batches,
) -> Iterator[tuple[object, Iterator[pa.Scalar]]]:
    """Group sorted (key, value) rows by key, streaming the values because they can be large."""
    rows = chain.from_iterable(zip(batch[0].to_pylist(), batch[1]) for batch in batches)
    return (
        (key, map(itemgetter(1), group)) for key, group in groupby(rows, itemgetter(0))
    )


def iter_group_batches(
    batches: Batches, *keys: str, min_rows: int = 1
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows without splitting groups, yielding each batch with its group offsets.

    This lets many small groups be processed in one call. The caller must bound the group sizes.
    """

    def concat_with_offsets(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(chunks)
        return rows, run_offsets(*(rows[key].to_numpy() for key in keys))

    buffered = []
    for batch in batches:
        if sum(map(len, buffered)) >= min_rows:
            rows, offsets = concat_with_offsets(buffered)
            if len(offsets) > 2:
                yield rows[: offsets[-2]], offsets[:-1]
            buffered = [rows[offsets[-2] :]]
        buffered.append(batch)
    if buffered:
        yield concat_with_offsets(buffered)
