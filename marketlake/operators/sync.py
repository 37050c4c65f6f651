"""Compare the remote bucket's file inventory with the local mirror's."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import paths
from marketlake.operators.inventory import begins_before
from marketlake.schemas import FILES


def plan_copies(
    remote: DataFrame, local: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Assign each remote file an `action`: 'new', 'updated' or 'skipped'.

    A file is skipped if the mirror's copy is at least as recent, or if its period ends before the
    `cutoff`. Only modification times are compared, so no file has to be read.
    """
    local_files = local.select("path", F.col("modified").alias("local_modified"))
    action = (
        F.when(begins_before("period_end", cutoff), "skipped")
        .when(F.col("local_modified").isNull(), "new")
        .when(F.col("local_modified") < F.col("modified"), "updated")
        .otherwise("skipped")
    )
    return (
        remote.join(local_files, "path", "left")
        .withColumn("action", action)
        .drop("local_modified")
    )


def list_verification_markers(local: DataFrame) -> DataFrame:
    """Return the `path` and associated `zip_path` of each verification marker in the mirror."""
    markers = local.where(F.col("path").endswith(paths.MARKER_SUFFIX))
    return markers.select(
        "path", paths.marker_to_zip_path("path").alias("zip_path")
    ).dropna()


def find_outdated_markers(plan: DataFrame, local: DataFrame) -> DataFrame:
    """Return the markers invalidated because their ZIP or its sidecar is being replaced."""
    updated_zips = plan.where(F.col("action") == "updated").select(
        paths.strip_checksum_suffix("path").alias("zip_path")
    )
    return list_verification_markers(local).join(updated_zips, "zip_path", "left_semi")


def drift(manifest: DataFrame, listed_files: DataFrame) -> DataFrame:
    """Detect drift between a `manifest` and the `listed_files` in its directory.

    Returns each file's `drift` ('lost', 'added', 'changed' in size or time, or 'same'), whether it
    `is_older` than recorded, and its listed `size`, `modified` and `stored_at`. Recorded markers
    need no backing file, and leftover data from a discarded file does not count as added.
    """
    recorded_state = F.struct("size", "modified", "stored_at", "present").alias("known")
    joined = manifest.select("path", recorded_state).join(
        listed_files.select(*FILES), "path", "full"
    )
    recorded = F.col("known")
    size = F.col("size")
    modified = F.col("modified")
    is_unchanged = (size == recorded["size"]) & (modified == recorded["stored_at"])
    drift_status = (
        F.when(recorded.isNull(), "added")
        .when(~recorded["present"], F.when(modified > recorded["stored_at"], "added"))
        .when(paths.marker_to_zip_path("path").isNotNull(), "same")
        .when(size.isNull(), "lost")
        .when(~is_unchanged, "changed")
        .otherwise("same")
    )
    return joined.select(
        *FILES,
        modified.alias("stored_at"),
        drift_status.alias("drift"),
        ((drift_status == "changed") & (modified < recorded["modified"])).alias(
            "is_older"
        ),
    ).dropna(subset="drift")


def preview_download(
    remote: DataFrame, local: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Return each remote file's action, bytes to copy, and whether its markers would be dropped."""
    plan = plan_copies(remote, local, cutoff)
    invalidated_zips = (
        find_outdated_markers(plan, local)
        .select(F.col("zip_path").alias("path"))
        .distinct()
    )
    flagged = plan.join(
        invalidated_zips.withColumn("drops_markers", F.lit(True)), "path", "left"
    )
    bytes_to_copy = F.when(F.col("action") == "skipped", 0).otherwise(F.col("size"))
    return flagged.select(
        "path", "action", bytes_to_copy.alias("bytes_to_copy"), "drops_markers"
    ).fillna({"drops_markers": False})


def find_pending_transfers(requested: DataFrame, local: DataFrame) -> DataFrame:
    """Return requested files that are 'absent', or 'unfinished' (a downloader control file exists)."""
    path = F.col("path")
    local_files = local.select("path", F.col("size").alias("local_size"))
    partial_downloads = local.where(path.endswith(paths.CONTROL_FILE_SUFFIX)).select(
        F.left(path, F.length(path) - len(paths.CONTROL_FILE_SUFFIX)).alias("path"),
        F.lit("unfinished").alias("state"),
    )
    reason = F.when(F.col("local_size").isNull(), "absent").otherwise(F.col("state"))
    return (
        requested.select("path", F.col("size").alias("remote_size"))
        .join(local_files, "path", "left")
        .join(partial_downloads, "path", "left")
        .select("path", reason.alias("reason"), "remote_size", "local_size")
        .where(F.col("reason").isNotNull())
    )
