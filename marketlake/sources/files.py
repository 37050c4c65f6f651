"""Spark jobs that list, hash, copy and write files, using one row per file.

Each file row has a `path` and locates its bytes in one of two ways: `root` is the URI of the
directory containing the file, or `content` stores the bytes inline, for small files that were
packed into a table. Spark's `binaryFile` source is unsuitable here: it skips `_filled` directories
and empty files, and it cannot stream files that are too large for a row.
"""

import hashlib
import io
import shutil
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from http.client import HTTPException
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from marketlake.functions.paths import CHECKSUM_SUFFIX
from marketlake.functions.text import regexp_extract_or_null
from marketlake.schemas import FILES, conform_to_schema
from marketlake.session import get_task_count
from marketlake.sources.folders import CHUNK_BYTES, ESCAPED_DIR, Folder
from marketlake.sources.web import WebFolder

MAX_COPY_ATTEMPTS = 3

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": _TIMESTAMP_TYPE}
)
_COPY_RESULT_SCHEMA = pa.schema({"error": pa.string(), "stored_at": _TIMESTAMP_TYPE})
_WRITE_RESULT_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "stored_at": _TIMESTAMP_TYPE}
)

# The archive fans out by symbol at a depth of four or five directories. A single task lists the
# top levels, the next levels are listed per directory, and the rest are listed recursively.
_LISTING_STEPS = (3, 1, 1, None)

_TASK_INPUT_COLUMNS = ("path", "root", "size", "current_after_ms")
_BATCH_BYTES = 8 * CHUNK_BYTES


class File(NamedTuple):
    """A file within a task: its path, a subset of its row's columns, and a function to open it."""

    path: str
    row: dict
    open: Callable[[], BinaryIO]


def map_files(
    files: DataFrame,
    process_file: Callable[[File], Iterable[tuple]],
    result_schema: pa.Schema,
) -> DataFrame:
    """Apply `process_file` to each file and return one row per `result_schema` tuple it yields.

    Output rows keep all input columns except `content`. Files stored in a directory are
    repartitioned across a fixed number of tasks, because a row's size does not reflect the cost of
    processing its file. Packed files are processed in place to avoid shuffling their bytes.
    """
    passthrough_schema = files.drop("content").schema

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_folder = cache(
            lambda uri: WebFolder(uri) if uri.startswith("http") else Folder(uri)
        )
        for batch in batches:
            results = (
                (index, *values)
                for index, file in enumerate(_iter_batch_files(batch, get_folder))
                for values in process_file(file)
            )
            for chunk in _chunk_by_size(results):
                indices, *columns = zip(*chunk)
                output = batch.select(passthrough_schema.names).take(list(indices))
                for field, values in zip(result_schema, columns):
                    output = output.append_column(field, pa.array(values, field.type))
                yield output

    if "content" not in files.columns:
        files = files.repartition(get_task_count(files.sparkSession), "path")
    return files.mapInArrow(
        process_partition,
        StructType([*passthrough_schema, *from_arrow_schema(result_schema)]),
    )


def _iter_batch_files(
    batch: pa.RecordBatch, get_folder: Callable[[str], Folder]
) -> Iterator[File]:
    column_names = batch.schema.names
    rows = batch.select(
        [name for name in _TASK_INPUT_COLUMNS if name in column_names]
    ).to_pylist()
    if "content" in column_names:
        for row, content in zip(rows, batch["content"]):
            yield File(row["path"], row, partial(_open_packed, content))
    else:
        for row in rows:
            yield File(
                row["path"], row, partial(get_folder(row["root"]).open, row["path"])
            )


def _open_packed(content: pa.Scalar) -> BinaryIO:
    if not content.is_valid:
        raise FileNotFoundError("the source has no content for this file")
    return io.BytesIO(content.as_py())


def _chunk_by_size(results: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Chunk results by string and binary size, so batches stay small even for large files."""
    chunk, size = [], 0
    for result in results:
        chunk.append(result)
        size += sum(len(value) for value in result if isinstance(value, (str, bytes)))
        if size >= _BATCH_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def list_files(
    spark: SparkSession,
    root: str,
    under: Sequence[str] = ("data",),
    steps: Sequence[int | None] = _LISTING_STEPS,
) -> DataFrame:
    """List the `path`, `size`, `modified` and `root` of each file in the `under` directories.

    Directories are relative to the `root` URI, and '' means the root itself. Each value in `steps`
    repartitions the directories found so far and lists them to that depth. The last step must be
    None, which lists all remaining levels.
    """

    def list_directory(folder: Folder, path: str, depth: int | None) -> Iterator[dict]:
        for child, entry in folder.entries(path, recursive=depth is None):
            if entry.is_file:
                yield {
                    "path": child,
                    "size": entry.size,
                    "modified": entry.mtime_ns // 1000,
                }
            elif depth == 1:
                yield {"path": child}
            elif depth is not None:
                yield from list_directory(folder, child, depth - 1)

    def expand_directories(
        depth: int | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        folder = Folder(root)
        for batch in batches:
            is_file = batch["size"].is_valid()
            yield batch.filter(is_file).cast(_LISTING_SCHEMA)
            for path in batch["path"].filter(pc.invert(is_file)).to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(list_directory(folder, path, depth)), _LISTING_SCHEMA
                )

    schema = from_arrow_schema(_LISTING_SCHEMA)
    start_paths = [""] if "" in under else [*under, ESCAPED_DIR]
    folders = spark.range(1, numPartitions=1).select(F.explode(F.lit(start_paths)))
    entries = conform_to_schema(folders.toDF("path"), FILES)
    for depth in steps:
        repartitioned_df = entries.repartition(get_task_count(spark), "path")
        entries = repartitioned_df.mapInArrow(
            partial(expand_directories, depth), schema
        )
    return entries.withColumn("root", F.lit(root))


def with_digests(
    files: DataFrame, output_col: str = "digest", read_sidecars: bool = True
) -> DataFrame:
    """Add each file's SHA-256 hex digest, or null if the file no longer exists.

    With `read_sidecars`, a checksum sidecar gets the digest it declares instead: its first token,
    or null if it is blank or not valid UTF-8.
    """
    is_sidecar = F.col("path").endswith(CHECKSUM_SUFFIX) & F.lit(read_sidecars)

    def hash_or_read_file(file: File) -> Iterator[tuple]:
        try:
            with file.open() as stream:
                if read_sidecars and file.path.endswith(CHECKSUM_SUFFIX):
                    yield None, stream.read()
                else:
                    yield hashlib.file_digest(stream, "sha256").hexdigest(), None
        except FileNotFoundError:
            yield None, None

    if "content" in files.columns:
        hashed_df = files
        computed_digest = F.sha2("content", 256)
    else:
        hashed_df = map_files(
            files,
            hash_or_read_file,
            pa.schema({output_col: pa.string(), "content": pa.binary()}),
        )
        computed_digest = F.col(output_col)
    declared_digest = regexp_extract_or_null(
        F.try_validate_utf8(F.col("content").cast("string")), r"(?U)(\S+)"
    )
    return hashed_df.withColumn(
        output_col, F.when(is_sidecar, declared_digest).otherwise(computed_digest)
    ).drop("content")


def copy_files(
    files: DataFrame, target_root: str, keep_after_ms: int | None = None
) -> DataFrame:
    """Copy each file to its path under `target_root` and add `error`, which is null on success.

    `stored_at` is the target's modification time, as reported by the store after the copy.

    Interrupted or incomplete copies are retried, up to `MAX_COPY_ATTEMPTS` attempts in total. A
    failed copy leaves any existing file in place. A file is skipped if its target has the expected
    size and is newer than both `keep_after_ms` and the source. Copying is a side effect of
    evaluating the result, so write or checkpoint it exactly once.
    """
    target = Folder(target_root)
    if keep_after_ms is not None:
        freshness_cutoff = F.greatest(F.unix_millis("modified"), F.lit(keep_after_ms))
        files = files.withColumn("current_after_ms", freshness_cutoff)

    def copy_to_target(file: File) -> list[tuple]:
        return [(copy_file(file, target), target.stored_at(file.path))]

    return map_files(files.drop("stored_at"), copy_to_target, _COPY_RESULT_SCHEMA).drop(
        "root", "current_after_ms"
    )


def copy_file(file: File, target: Folder) -> str | None:
    """Copy one file within a task. Return None on success, or the last attempt's error."""
    if _is_already_copied(file, target):
        return None
    for _ in range(MAX_COPY_ATTEMPTS - 1):
        if _try_copy(file, target) is None:
            return None
    return _try_copy(file, target)


def _is_already_copied(file: File, target: Folder) -> bool:
    if "current_after_ms" not in file.row:
        return False
    target_info = target.details(file.path)
    is_complete = target_info.is_file and target_info.size == file.row["size"]
    return is_complete and target_info.mtime_ns // 10**6 > file.row["current_after_ms"]


def _try_copy(file: File, target: Folder) -> str | None:
    try:
        with file.open() as source, target.create(file.path) as sink:
            shutil.copyfileobj(source, sink, CHUNK_BYTES)
            if "root" in file.row and file.row["size"] not in (None, sink.tell()):
                raise OSError(f"received {sink.tell()} of {file.row['size']} bytes")
    except (OSError, HTTPException) as error:
        return str(error) or type(error).__name__
    return None


FileWriter = Callable[
    [Folder, str, Iterator[pa.RecordBatch]], Iterable[tuple[str, int]]
]


def write_files(
    df: DataFrame, root: str, sort_columns: Sequence[str], writer: FileWriter
) -> DataFrame:
    """Write rows to the file named by their `path`; return each file's `path`, `size`, `stored_at`.

    `writer` receives one file's rows in batches, ordered by `sort_columns`, so a file can be much
    larger than memory. It yields the path and size of each file it creates. Writing is a side
    effect of evaluating the result.
    """

    def split_batches_by_path(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            values = batch.drop_columns("path")
            run_ends = runs.run_ends.to_pylist()
            for path, start, end in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield path, values.slice(start, end - start)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(root)
        written_files = (
            (output_path, size, folder.stored_at(output_path))
            for path, slices in groupby(
                split_batches_by_path(batches), key=itemgetter(0)
            )
            for output_path, size in writer(folder, path, map(itemgetter(1), slices))
        )
        for chunk in _chunk_by_size(written_files):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=_WRITE_RESULT_SCHEMA
            )

    return (
        df.repartition(get_task_count(df.sparkSession), "path")
        .sortWithinPartitions(F.xxhash64("path"), "path", *sort_columns)
        .mapInArrow(write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA))
    )
