"""Per-job partition metadata for incremental processing of changed partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.markets import SELECT_ALL, Selection
from marketlake.operators.joins import adaptive_join
from marketlake.schemas import Schema
from marketlake.session import BoundedDataFrame
from marketlake.storage.layouts import PARTITION_KEY, Partitions
from marketlake.storage.logs import CompactedLog
from marketlake.storage.tables import Table

_PARTITION_VERSION_SCHEMA = {PARTITION_KEY: "string", "version": "bigint"}

MetadataBuilder = Callable[[DataFrame], DataFrame]


class PartitionMetadata:
    """Metadata records with a given `schema`, each valid for one version of one partition.

    A partition is dirty if its current version has no metadata. Every write creates a new version,
    so writers implicitly mark their partitions dirty for all jobs without knowing about them.

    Periodic compaction keeps only each partition's latest metadata, so read cost depends on the
    table's current size rather than its history. Concurrent jobs can share the same metadata:
    a version recorded twice is deduplicated, and metadata lost in a race is recomputed.
    """

    def __init__(self, table: Table, job: str, schema: Schema | None = None):
        self._table = table
        path = f"{table.location}/_notes/{job}"
        self._log = CompactedLog(
            table.spark, path, {**_PARTITION_VERSION_SCHEMA, **(schema or {})}
        )

    def exist(self) -> bool:
        """Return whether metadata has been recorded for any partition."""
        return bool(self._log.batches())

    def dirty(self, selection: Selection = SELECT_ALL) -> Partitions:
        """Return the partitions written since they were last processed, with their `version`."""
        return self._unnoted(
            self._table.versions(selection), self._log.current_batches()
        )

    def mark_clean(self, versions_df: DataFrame) -> None:
        """Mark the given partition versions as processed."""
        self._append(versions_df)

    def describe(
        self, dirty: Partitions, metadata: MetadataBuilder | DataFrame
    ) -> None:
        """Record metadata for dirty partitions, marking them clean.

        A builder receives the partitions' rows with a `PARTITION_KEY` column. Pass a DataFrame of
        precomputed metadata instead to avoid reading the table.
        """
        if isinstance(metadata, DataFrame):
            self._append(dirty.rows.join(metadata, PARTITION_KEY, "left"))
        else:
            self._append(self._described(dirty, metadata))

    def earlier(self, dirty: Partitions) -> DataFrame:
        """Return metadata for these partitions' prior versions, at least the last one recorded."""
        metadata_df = self._log.read(batches=self._log.current_batches())
        return adaptive_join(
            metadata_df,
            BoundedDataFrame(dirty.rows, dirty.count),
            [PARTITION_KEY],
            "left_semi",
        )

    def up_to_date(
        self, build_metadata: MetadataBuilder, selection: Selection = SELECT_ALL
    ) -> DataFrame:
        """Return metadata for partitions that may hold selected rows, refreshing the dirty ones."""
        # Pin the batch list first, so that a concurrent compaction cannot hide any metadata.
        batches = self._log.current_batches()
        current = Partitions.of(self._table.versions(selection))
        dirty = self._unnoted(current.rows, batches) if batches else current
        if dirty.count:
            batches.append(self._append(self._described(dirty, build_metadata)))
        metadata_df = self._last_notes(batches, list(_PARTITION_VERSION_SCHEMA))
        current_versions = BoundedDataFrame(current.rows, current.count)
        return adaptive_join(
            metadata_df, current_versions, list(_PARTITION_VERSION_SCHEMA), "left_semi"
        ).drop("version")

    def _described(
        self, dirty: Partitions, build_metadata: MetadataBuilder
    ) -> DataFrame:
        layout = self._table.layout
        stored_df = layout.to_stored(self._table.entries_in(dirty))
        metadata_df = build_metadata(stored_df.select("*", layout.partition_key()))
        return dirty.rows.join(metadata_df, PARTITION_KEY, "left")

    def _append(self, metadata_df: DataFrame) -> str:
        self._log.append(metadata_df, batch := self._log.next_name())
        self._log.compact_if_long(
            lambda: self._last_notes(self._log.current_batches(), [PARTITION_KEY])
        )
        return batch

    def _last_notes(self, batches: Sequence[str], keys: Sequence[str]) -> DataFrame:
        """For each key, return all metadata rows from the latest of `batches` that contains it."""
        metadata_df = self._log.read(with_batch=True, batches=batches)
        if len(batches) > 1:
            batch_rank = F.rank().over(
                Window.partitionBy(*keys).orderBy(F.desc("batch"))
            )
            metadata_df = metadata_df.withColumn("_age", batch_rank).where("_age = 1")
        return metadata_df.drop("batch", "_age")

    def _unnoted(self, versions_df: DataFrame, batches: Sequence[str]) -> Partitions:
        processed_df = (
            self._log.read(batches=batches)
            .select(*_PARTITION_VERSION_SCHEMA)
            .distinct()
        )
        return Partitions.of(
            versions_df.join(processed_df, list(_PARTITION_VERSION_SCHEMA), "left_anti")
        )
