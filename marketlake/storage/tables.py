"""Partitioned Parquet tables with idempotent writes.

Tables are plain Hive-style Parquet, modified by appends and by Spark's dynamic partition overwrite.
An overwrite stages all its files and then moves them into place, one partition at a time. If the
job fails midway, the next writer commits the rest. A table supports only one writer at a time.
"""

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import or_blank
from marketlake.markets import SELECT_ALL, Selection
from marketlake.operators.joins import semi_join, anti_join
from marketlake.operators.ordering import first_per_key
from marketlake.schemas import conform_to_schema, to_ddl, create_empty_df
from marketlake.session import (
    BoundedDataFrame,
    checkpoint_and_count,
    observe_row_count,
    together,
)
from marketlake.storage import catalog
from marketlake.storage.layouts import PARTITION_KEY, TableLayout, Partitions
from marketlake.storage.locations import Location

_STAGING_PREFIX = ".spark-staging-"
_TRUNCATE_CONCURRENCY = 16

# Schema of Spark's `binaryFile` source, which is used to list files without opening them.
_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "long",
    "content": "binary",
}


@dataclass(frozen=True)
class WriteBatch:
    """Checkpointed `rows` to be written to `table`, along with their `count`."""

    table: "Table"
    rows: DataFrame
    count: int

    @cached_property
    def partitions(self) -> Partitions:
        """The target partitions of the batch."""
        return self.table.partitions_of(self.rows)

    def matching(self, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows whose key is in the batch (semi join)."""
        return semi_join(stored, BoundedDataFrame(self.rows, self.count), keys)

    def untouched(self, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows whose key is not in the batch (anti join)."""
        return anti_join(stored, BoundedDataFrame(self.rows, self.count), keys)


@dataclass(frozen=True)
class TableSlice:
    """The `rows` of the partitions in `asked` (all if None), including hidden columns.

    `files` holds each row's `PARTITION_KEY` and source `file`, or is None if there are no files.
    """

    rows: DataFrame
    asked: Partitions | None = None
    files: DataFrame | None = None


class Table:
    """A partitioned table. Until the first write, reads return `initial`, or no rows.

    The first write also persists `initial`, migrating existing data in the same pass, and then
    calls `on_adoption`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        initial: DataFrame | None = None,
        on_adoption: Callable[[], object] | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.layout = layout
        self._initial = initial
        self._on_adoption = on_adoption

    def read(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Read the selected rows, scanning only the buckets of the selected symbols."""
        return self.visible(self.entries(selection))

    def visible(self, raw_df: DataFrame) -> DataFrame:
        """Return the reader-facing view of raw rows, without hidden columns."""
        return raw_df.drop(*self.layout.hidden)

    def entries(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Read the selected raw rows, including hidden columns and all row versions."""
        if not self.is_written():
            return selection.apply(self._unwritten())
        return self._selected(self._scan(), selection)

    def read_between(
        self, start: int, end: int, selection: Selection = SELECT_ALL
    ) -> DataFrame:
        """Read the time range [start, end), in microseconds, pruning partitions where possible."""
        in_range = F.col(self.layout.time).between(start, end - 1)
        # In a change log, a newer version may fall outside the range unless time is in the key.
        if (
            not self.is_written()
            or self.layout.key
            and self.layout.time not in self.layout.key
        ):
            return self.read(selection).where(in_range)
        stored = self._scan().where(self.layout.between(start, end) & in_range)
        return self.visible(self._selected(stored, selection))

    def read_outside(self, table_slice: TableSlice) -> DataFrame:
        """Read all partitions that are not in `table_slice`."""
        if table_slice.asked is None:
            return create_empty_df(self.spark, self.layout.schema)
        return self.visible(
            self._restored(self.layout.outside(self._scan(), table_slice.asked))
        )

    def follow(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Read raw rows through the session catalog, so that later queries see new writes."""
        if self._is_initial():
            return self.entries(selection)
        schema = self.layout.stored_schema
        partition_cols = self.layout.partition_by
        stored = catalog.register(self.spark, self.location, schema, partition_cols)
        return self._selected(stored, selection)

    def is_written(self) -> bool:
        """Return whether the table has any partitions of its own in storage."""
        return not self._is_initial() and bool(self._top_folders())

    def written_ms(self) -> int | None:
        """Return when the last write finished, by the storage clock, or None if never written."""
        marker = self.location / "_WRITTEN"
        return marker.modified_ms() if marker.exists() else None

    def versions(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return a `version` per `PARTITION_KEY` that may hold selected rows. No file is opened.

        The version is a hash of the partition's file names. Every write generates new file names,
        so any change to a partition changes its version, even if the writer crashes.
        """
        version = F.bit_xor(F.xxhash64(F.substring_index("path", "/", -1))).alias(
            "version"
        )
        return self.files(selection).groupBy(PARTITION_KEY).agg(version)

    def files(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """List the `PARTITION_KEY`, `path` and `length` of files that may hold selected rows."""
        if not self.is_written():
            return create_empty_df(
                self.spark,
                {PARTITION_KEY: "string", "path": "string", "length": "bigint"},
            )
        partition_schema = {
            name: self.layout.stored_schema[name] for name in self.layout.partition_by
        }
        files_df = self.spark.read.load(
            str(self.location),
            "binaryFile",
            to_ddl({**_BINARY_FILE_SCHEMA, **partition_schema}),
        )
        if selection.data_type and "data_type" in partition_schema:
            files_df = files_df.where(F.col("data_type") == selection.data_type)
        selected_df = files_df.where(self.layout.holding(selection))
        return selected_df.select(self.layout.partition_key(), "path", "length")

    def freeze(self, df: DataFrame) -> WriteBatch:
        """Checkpoint incoming rows and count them in the same pass."""
        return WriteBatch(
            self, *checkpoint_and_count(conform_to_schema(df, self.layout.full_schema))
        )

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the partitions `df` maps to. It needs only the columns that determine them."""
        keys = self.layout.to_stored(df).select(self.layout.partition_key())
        return Partitions.of(keys.distinct())

    def entries_in(self, partitions: Partitions | DataFrame) -> DataFrame:
        """Read the raw rows of the given partitions, or of those a DataFrame maps to."""
        return self._slice(partitions).rows

    def slice(self, partitions: Partitions | DataFrame | None = None) -> TableSlice:
        """Read the given partitions, those a DataFrame maps to, or all. For the writer only.

        Other partitions are not opened. An unwritten table is returned whole, as a single slice.
        """
        self.recover()
        return self._slice(partitions)

    def _slice(self, partitions: Partitions | DataFrame | None) -> TableSlice:
        if not self.is_written():
            return TableSlice(self._unwritten())
        if isinstance(partitions, DataFrame):
            partitions = self.partitions_of(partitions)
        folders = []
        if partitions is not None:
            top_folders = self._top_folders().items()
            folders = [
                folder
                for value, folder in top_folders
                if partitions.may_lie_under(value)
            ]
            if not (folders and partitions.count):
                return TableSlice(self._unwritten(), partitions)
        stored = self._scan(*folders)
        files_df = stored.select(
            *self.layout.partition_by, F.col("_metadata.file_path").alias("file")
        )
        if partitions is not None:
            stored, files_df = (
                self.layout.within(df, partitions) for df in (stored, files_df)
            )
        partition_files_df = files_df.select(self.layout.partition_key(), "file")
        return TableSlice(self._restored(stored), partitions, partition_files_df)

    def overwrite(self, table_slice: TableSlice, df: DataFrame) -> None:
        """Overwrite all partitions of `table_slice` with `df`."""
        df = self.layout.to_stored(df)
        to_truncate = self._left_empty(table_slice, df)
        self._write(df, "overwrite")
        # Dynamic partition overwrite only replaces partitions that receive at least one row.
        if to_truncate.count:
            self._write_nothing(to_truncate.rows)

    def _write_nothing(self, files_df: DataFrame) -> None:
        """Truncate the partitions that contain the given files, several in parallel."""
        empty_df = create_empty_df(self.spark, self.layout.full_schema).drop(
            *self.layout.partition_by
        )
        folders = (
            unquote(file.rpartition("/")[0]) for (file,) in files_df.toLocalIterator()
        )
        writes = (
            partial(empty_df.write.parquet, folder, "overwrite") for folder in folders
        )
        while chunk := list(islice(writes, _TRUNCATE_CONCURRENCY)):
            together(self.spark, *chunk)
        self._announce()

    def append(self, df: DataFrame) -> None:
        """Append rows without checking them against existing ones."""
        self.recover()
        if self._is_initial():
            combined_df = self._unwritten().unionByName(
                conform_to_schema(df, self.layout.full_schema)
            )
            self._write(self.layout.to_stored(combined_df), "overwrite")
        else:
            self._write(self.layout.to_stored(df), "append")

    def adopt(self) -> None:
        """Write the initial rows if they have not been written yet."""
        if self._is_initial():
            self.append(self._initial.limit(0))

    def replace(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Upsert `df`, replacing all stored rows with a matching key; return its row count.

        The keys must determine the partition.
        """
        if self._initial is None and not self.location.exists():
            return self._write(self.layout.to_stored(df), "overwrite")
        batch = self.freeze(df)
        self.upsert(batch, keys)
        return batch.count

    def upsert(
        self, batch: WriteBatch, keys: Sequence[str], replaced: WriteBatch | None = None
    ) -> None:
        """Like `replace`, for a batch that is already checkpointed.

        If the rows to replace are known, pass their keys and the columns that determine their
        partitions as `replaced`. Stored rows are then joined to those keys, not the whole batch.
        """
        self.recover()
        if replaced is not None:
            self.revise(
                replaced.rows, partial(replaced.untouched, keys=keys), batch.rows
            )
            return
        stored = self.slice(batch.partitions if self.is_written() else None).rows
        self.revise(
            batch.matching(stored, keys),
            partial(batch.untouched, keys=keys),
            batch.rows,
        )

    def revise(
        self,
        deletes_df: DataFrame,
        filter_fn: Callable[[DataFrame], DataFrame],
        df: DataFrame,
    ) -> None:
        """Insert `df` and delete `deletes_df`, which must be the stored rows `filter_fn` removes.

        Only partitions with deletes are rewritten; new rows for other partitions are appended.
        """
        df = self.layout.to_stored(df)
        affected = self.slice(deletes_df)
        if affected.asked is None:
            self.overwrite(
                affected,
                filter_fn(affected.rows).unionByName(df.select(affected.rows.columns)),
            )
            return
        if affected.asked.count:
            inserts_df = self.layout.within(df, affected.asked).select(
                affected.rows.columns
            )
            self.overwrite(affected, filter_fn(affected.rows).unionByName(inserts_df))
            df = self.layout.outside(df, affected.asked)
        if not df.isEmpty():
            self._write(df, "append")

    def replace_between(self, df: DataFrame, start: int, end: int) -> None:
        """Overwrite the time range [start, end), in microseconds, with the rows of `df` in it."""
        in_range = F.col(self.layout.time).between(start, end - 1).eqNullSafe(True)
        batch = self.freeze(df.where(in_range))
        self.recover()
        self.revise(
            self.read_between(start, end),
            lambda stored: stored.where(~in_range),
            batch.rows,
        )

    def consolidate(self, partitions: Partitions | None = None) -> None:
        """Rewrite partitions to compact the small files left by repeated appends."""
        table_slice = self.slice(partitions)
        self.overwrite(table_slice, table_slice.rows)

    def recover(self) -> None:
        """Finish any overwrite that an earlier run fully staged but did not commit.

        Only the writer may call this: a reader cannot tell a failed overwrite from a running one.
        """
        for name in self.location.names():
            if (
                name.startswith(_STAGING_PREFIX)
                and (marker := self.location / name / "_SUCCESS").exists()
            ):
                staging_dir = self.location / name
                if pending := [
                    f"{staging_dir}/{child}"
                    for child in staging_dir.names()
                    if "=" in child
                ]:
                    self._write(self._scan(*pending, root=staging_dir), "overwrite")
                marker.rename("_PUBLISHED")

    def _is_initial(self) -> bool:
        return self._initial is not None and self.written_ms() is None

    def _top_folders(self) -> dict[str, str]:
        """Map top-level partition values to their folders, using a single list request."""
        prefix = f"{self.layout.partition_by[0]}="
        root = str(self.location)
        names = (name for name in self.location.names() if name.startswith(prefix))
        return {unquote(name.removeprefix(prefix)): f"{root}/{name}" for name in names}

    def _left_empty(self, table_slice: TableSlice, df: DataFrame) -> BoundedDataFrame:
        """Return one `file` per slice partition absent from `df`. Fail on rows outside the slice."""
        if table_slice.asked is None and table_slice.files is None:
            return BoundedDataFrame(df.limit(0), 0)
        schema = {
            PARTITION_KEY: "string",
            "file": "string",
            "filled": "boolean",
            "asked": "boolean",
        }
        sources = [
            df.select(self.layout.partition_key(), F.lit(True).alias("filled")),
            table_slice.asked
            and table_slice.asked.rows.withColumn("asked", F.lit(True)),
            table_slice.files,
        ]
        union_df = reduce(
            DataFrame.union,
            (conform_to_schema(src, schema) for src in sources if src is not None),
        )
        status_df = union_df.groupBy(PARTITION_KEY).agg(
            *(F.max(name).alias(name) for name in list(schema)[1:])
        )
        error_msg = F.concat(
            F.lit("rows would wipe a partition outside their slice: "), PARTITION_KEY
        )
        in_slice = F.col("asked") | F.lit(table_slice.asked is None)
        is_empty = F.when(in_slice, F.col("filled").isNull()).otherwise(
            F.raise_error(error_msg)
        )
        return checkpoint_and_count(status_df.where(is_empty).select("file"))

    def _unwritten(self) -> DataFrame:
        if self._is_initial():
            return conform_to_schema(self._initial, self.layout.full_schema)
        return create_empty_df(self.spark, self.layout.full_schema)

    def _scan(self, *folders: str, root: Location | None = None) -> DataFrame:
        base_path = str(root or self.location)
        reader = self.spark.read.schema(to_ddl(self.layout.stored_schema)).option(
            "basePath", base_path
        )
        return reader.parquet(*(folders or [base_path]))

    def _restored(self, stored: DataFrame) -> DataFrame:
        """Select the full schema, restoring empty strings that partition folders store as null."""
        schema = self.layout.full_schema
        string_cols = [
            name for name in self.layout.partition_by if schema.get(name) == "string"
        ]
        restored_df = stored.withColumns({name: or_blank(name) for name in string_cols})
        return restored_df.selectExpr(*(f"`{name}`" for name in schema))

    def _selected(
        self, stored: DataFrame, selection: Selection = SELECT_ALL
    ) -> DataFrame:
        pruned_df = stored.where(
            self.layout.holding(selection) & self.layout.in_own_bucket()
        )
        return selection.apply(self._restored(pruned_df))

    def _write(self, df: DataFrame, mode: str) -> int:
        """Write sorted, evenly sized files: rebalancing splits big partitions, merges small ones."""
        # Otherwise Spark would commit the finished tasks of a killed append along with this write.
        if (temp_dir := self.location / "_temporary").exists():
            temp_dir.rename(f"_abandoned-{uuid.uuid4().hex}")
        partition_by = list(self.layout.partition_by)
        writes_initial = self._is_initial()
        sort_cols = [*partition_by, *self.layout.sort_by]
        if self.layout.files_in_order:
            shuffled_df, observation = observe_row_count(
                df.repartitionByRange(*sort_cols)
            )
        else:
            shuffled_df, observation = observe_row_count(
                df.hint("rebalance", *partition_by)
            )
        writer = shuffled_df.sortWithinPartitions(sort_cols).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(str(self.location), mode, partition_by)
        self._announce()
        if writes_initial and self._on_adoption:
            self._on_adoption()
        return observation.get["rows"]

    def _announce(self) -> None:
        (self.location / "_WRITTEN").stamp()
        catalog.refresh(self.spark, self.location)


class ChangeLog(Table):
    """A merge-on-read table: new row versions are appended, and deduplicated at read time.

    Appends read no data and replace no files, so their cost depends only on the new rows and they
    never disrupt readers. Adding the same rows again is idempotent.
    """

    def visible(self, raw_df: DataFrame) -> DataFrame:
        """Return the current version of each row, without hidden columns."""
        return super().visible(self.merged(raw_df))

    def merged(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the version that ranks highest by `layout.greatest`."""
        order_by = [F.expr(expr).desc() for expr in self.layout.greatest]
        return first_per_key(raw_df, self.layout.key, order_by)

    def add(self, df: DataFrame) -> None:
        """Deduplicate new row versions by key and append them."""
        self.append(self.merged(df))

    def supersede(self, df: DataFrame) -> None:
        """Append recomputed rows with the current time as `revision`, superseding earlier ones."""
        self.append(df.withColumn("revision", F.lit(time.time_ns())))

    def compact(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Rewrite the log with the current rows that `filter_fn` retains. This replaces files."""
        table_slice = self.slice()
        if table_slice.files is not None:
            self.overwrite(
                table_slice, self.freeze(filter_fn(self.merged(table_slice.rows))).rows
            )
