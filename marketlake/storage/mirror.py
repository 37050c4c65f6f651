"""The archive mirror: a directory of archive files and a manifest of its contents.

Jobs read the manifest, a Parquet log, to avoid listing millions of objects; `drift` compares it
with the directory. The manifest also tracks verification state, as rows for marker files.
Discarding a file is a soft delete: it is removed from the manifest but stays in storage until a
later download overwrites it. `discarded` lists these files for external cleanup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import paths
from marketlake.markets import SELECT_ALL, MARKET_FOLDERS, Selection
from marketlake.operators import sync
from marketlake.operators.inventory import INVENTORY_SCHEMA, build_series_inventory
from marketlake.schemas import (
    FETCHED_RANGES,
    FILE_SERIES_KEY,
    FILES,
    LAKE_SERIES_KEY,
    conform_to_schema,
)
from marketlake.session import checkpoint
from marketlake.sources.files import copy_files, list_files
from marketlake.storage.locations import Location
from marketlake.storage.logs import KeyedLog

# `stored_at` is the file's timestamp as reported by the store, or the time it was discarded.
_CHANGE_SCHEMA = {**FILES, "stored_at": "timestamp"}


class Mirror:
    """A copy of the archive's `data` directory under `root`.

    `fetched` tracks the fully backfilled time ranges of each series.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).uri
        manifest_schema = {**INVENTORY_SCHEMA, **_CHANGE_SCHEMA, "present": "boolean"}
        # The path determines the series columns; they are in the key to allow predicate pushdown.
        keys = ["path", *FILE_SERIES_KEY]
        self._manifest = KeyedLog(
            spark, f"{root}/manifest", manifest_schema, keys, ties=["present"]
        )
        self.fetched = KeyedLog(
            spark, f"{root}/fetched", FETCHED_RANGES, LAKE_SERIES_KEY
        )

    def files(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return the inventory of the selected series, with the `root` to read the files from."""
        present_df = (
            self._manifest.latest().where("present").drop("present", "stored_at")
        )
        return selection.apply(present_df).withColumn("root", F.lit(self.root))

    def discarded(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return the paths of files removed from the manifest, which may still be in storage."""
        return (
            self.former_files(selection)
            .where(paths.marker_to_zip_path("path").isNull())
            .select("path")
        )

    def former_files(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return the inventory of the selected files that were discarded or found missing."""
        removed_df = (
            self._manifest.latest().where("NOT present").drop("present", "stored_at")
        )
        return selection.apply(removed_df)

    def listing(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """List the selected files directly from storage, with their sizes and timestamps."""
        subdirs = (
            [selection.frequency, selection.data_type] if selection.frequency else []
        )
        prefix_parts = (
            ["data", MARKET_FOLDERS[market], *subdirs] for market in selection.markets
        )
        prefixes = ["/".join(filter(None, parts)) for parts in prefix_parts]
        return selection.apply(
            build_series_inventory(list_files(self.spark, self.root, prefixes))
        )

    def drift(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Compare the storage listing with the manifest using `sync.drift`."""
        manifest_df = selection.apply(self._manifest.latest())
        return checkpoint(sync.drift(manifest_df, self.listing(selection)))

    def accept(self, drift_df: DataFrame) -> None:
        """Apply the detected drift to the manifest, marking drifted ZIP files as unverified."""
        changed_df = drift_df.where("drift != 'same'")
        is_lost = F.col("drift") == "lost"
        zip_paths_df = changed_df.select(
            paths.strip_checksum_suffix("path").alias("zip_path")
        )
        stale_markers_df = sync.list_verification_markers(self.files()).join(
            zip_paths_df, "zip_path", "left_semi"
        )
        removed_df = (
            changed_df.where(is_lost)
            .select("path")
            .union(stale_markers_df.select("path"))
        )
        self.record(changed_df.where(~is_lost), removed_df)

    def adopt(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Reconcile the manifest with external changes to the directory and return the changes."""
        drift_df = self.drift(selection)
        self.accept(drift_df)
        return drift_df.where("drift != 'same'").select("path", "drift")

    def record(
        self, added_df: DataFrame, discarded_df: DataFrame | None = None
    ) -> None:
        """Atomically record added files, with size and timestamp, and discarded paths."""
        changes_df = conform_to_schema(added_df, _CHANGE_SCHEMA).withColumn(
            "present", F.lit(True)
        )
        if discarded_df is not None:
            tombstones_df = discarded_df.selectExpr(
                "path", "now() AS stored_at", "false AS present"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._manifest.put(build_series_inventory(changes_df))

    def receive(self, files_df: DataFrame) -> DataFrame:
        """Copy files into the mirror with `copy_files`, without updating the manifest.

        A marker file records when the first copy since the last manifest update started. After an
        interruption, files written since then are treated as complete and not downloaded again.
        """
        start_marker = (
            self._manifest.location / f"_receiving_{len(self._manifest.batches())}"
        )
        start_marker.touch()
        return copy_files(files_df, self.root, keep_after_ms=start_marker.modified_ms())

    def restore(self, files_df: DataFrame) -> None:
        """Copy an inventory's files into the mirror, preserving their modification times."""
        failure = F.raise_error(
            F.concat_ws(": ", F.lit("cannot restore"), "path", "error")
        )
        present = F.when(F.col("error").isNull(), True).otherwise(failure)
        self._manifest.put(
            copy_files(files_df, self.root).withColumn("present", present)
        )
