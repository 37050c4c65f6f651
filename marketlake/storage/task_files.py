"""Hive-partitioned Parquet files that are written, listed and read directly by Spark tasks.

On a mounted filesystem, Hadoop without its native library spawns a process for every file and
folder it creates. The Spark driver then moves the folders into place one by one, and holds all file
names in memory to read them. With one small file per symbol and day, this dominates job runtime.
Here Spark only shuffles and sorts the rows, and each task commits its own files under fixed names.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import blank_to_null
from marketlake.schemas import Schema, to_ddl
from marketlake.session import checkpoint, get_task_count
from marketlake.sources.files import File, list_files, map_files, write_files
from marketlake.sources.folders import Folder
from marketlake.storage.layouts import NULL_PARTITION
from marketlake.storage.locations import Location

_FIXED_NAMES_MARKER = "_FIXED_NAMES"
_ROWS_PER_GROUP = 125_000
_ROWS_PER_BATCH = 2_000

# Below this row count, dictionary encoding costs more than it saves.
_DICTIONARY_ROWS = 256

# Characters that are escaped in Hive-style partition folder names.
_RESERVED_CHARS_PATTERN = r"""[\x00-\x1F"#%'*/:=?\[\\\]^{\x7F]"""
_ENCODED_RESERVED_PATTERN = "%([01].|2[2357AF]|3[ADF]|5[B-E]|7[BF])"


def claim(location: Location) -> bool:
    """Mark a mounted folder with no partitions as task-written; return whether it is marked.

    Other stores may be accessible only with the session's Hadoop configuration, and files named by
    Spark's writer can be replaced only by that writer.
    """
    if location.uri.startswith("file:") and not is_claimed(location):
        if not any("=" in name for name in location.names()):
            (location / _FIXED_NAMES_MARKER).touch()
    return is_claimed(location)


def is_claimed(location: Location) -> bool:
    """Return whether the folder was marked by `claim` and is still on a mounted filesystem."""
    return (
        location.uri.startswith("file:") and (location / _FIXED_NAMES_MARKER).exists()
    )


def build_partition_path(levels: Sequence[str], name: Column) -> Column:
    """Build a file's `path` from string partition columns, matching Spark's folder naming."""

    def build_folder_name(col_name: str) -> Column:
        encoded = F.replace(F.url_encode(col_name), F.lit("*"), F.lit("%2A"))
        escaped = F.url_decode(
            F.regexp_replace(encoded, _ENCODED_RESERVED_PATTERN, "%25$1")
        )
        value = F.when(
            F.col(col_name).rlike(_RESERVED_CHARS_PATTERN), escaped
        ).otherwise(F.col(col_name))
        return F.concat(
            F.lit(f"{col_name}="),
            F.coalesce(blank_to_null(value), F.lit(NULL_PARTITION)),
        )

    return F.concat_ws("/", *map(build_folder_name, levels), name).alias("path")


def write(
    rows: DataFrame, location: Location, order: Sequence[str], compression: str
) -> DataFrame:
    """Write or overwrite one file per `path`, sorted by `order`; return each `path` and `root`.

    A file gets its final name only once it is complete, and may be far larger than task memory.
    """

    def write_file(
        folder: Folder, path: str, batches: Iterator[pa.RecordBatch]
    ) -> list[tuple]:
        row_groups = _coalesce_batches(batches, _ROWS_PER_GROUP)
        first_group = next(row_groups)
        options = {
            "compression": compression,
            "use_dictionary": len(first_group) >= _DICTIONARY_ROWS,
        }
        with folder.create(path) as sink:
            with pq.ParquetWriter(
                sink, first_group.schema, store_schema=False, **options
            ) as writer:
                for row_group in chain([first_group], row_groups):
                    writer.write_batch(row_group)
            return [(path, sink.tell())]

    written_df = write_files(rows, location.uri, order, write_file)
    return checkpoint(written_df.select("path")).withColumn("root", F.lit(location.uri))


def list_parquet_files(
    spark: SparkSession, location: Location, levels: Sequence[str]
) -> DataFrame:
    """List the `path` and `root` of each Parquet file under the given partition levels."""
    pattern = "".join(f"{level}=[^/]*/" for level in levels) + r"[^/._][^/]*\.parquet"
    files = list_files(spark, location.uri, under=[""], steps=(1, 1, None))
    return files.where(F.col("path").rlike(rf"^{pattern}\z")).select("path", "root")


def read(files: DataFrame, location: Location, schema: Schema) -> DataFrame:
    """Read the file at each `path`. Include `path` in the schema to get each row's source file."""
    root = location.uri
    data_cols = [name for name in schema if name != "path"]

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(root)
        for path in chain.from_iterable(batch["path"] for batch in batches):
            with folder.open(path.as_py()) as stream:
                parquet_file = pq.ParquetFile(stream)
                for group_index in range(parquet_file.num_row_groups):
                    rows = parquet_file.read_row_group(
                        group_index, data_cols, use_threads=False
                    )
                    if "path" in schema:
                        rows = rows.append_column("path", pa.repeat(path, len(rows)))
                    yield from rows.select(list(schema)).to_batches()

    paths_df = files.select("path").repartition(
        get_task_count(files.sparkSession), "path"
    )
    return paths_df.mapInArrow(
        lambda batches: _coalesce_batches(read_files(batches), _ROWS_PER_BATCH),
        to_ddl(schema),
    )


def read_first_rows(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-empty `files`, each with the given string columns from its first row."""

    def read_first_row(file: File) -> Iterator[tuple]:
        with file.open() as stream:
            batches = pq.ParquetFile(stream).iter_batches(
                1, columns=columns, use_threads=False
            )
            for batch in islice(batches, 1):
                yield tuple(batch[name][0].as_py() for name in columns)

    return map_files(
        files, read_first_row, pa.schema(dict.fromkeys(columns, pa.string()))
    )


def truncate_files(files: DataFrame) -> None:
    """Replace each file with an empty one that has the same schema."""

    def truncate_file(file: File) -> list[tuple]:
        with file.open() as stream:
            empty_table = pq.read_schema(stream).empty_table()
        with Folder(file.row["root"]).create(file.path) as sink:
            pq.write_table(empty_table, sink)
        return []

    map_files(files, truncate_file, pa.schema([])).write.save(
        format="noop", mode="append"
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least `min_rows` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
