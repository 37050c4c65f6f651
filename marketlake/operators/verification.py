"""Determine which ZIPs need hashing, and validate files against their checksum sidecars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import paths
from marketlake.functions.epochs import SECOND, floor_div
from marketlake.schemas import FILE_SERIES_KEY
from marketlake.sources.files import with_digests


def plan_verification(inventory: DataFrame) -> DataFrame:
    """Return one row per ZIP that exists or has a sidecar, with its series key and `state`.

    The state is 'orphan_checksum' or 'orphan_zip' if one of the two is missing, 'skipped' if a
    marker is at least as recent as both, and 'to_verify' otherwise. A single aggregation groups
    each ZIP with its sidecar and markers.
    """
    file_kind = F.col("file_kind")
    zip_path = F.when(file_kind == "other", paths.marker_to_zip_path("path")).otherwise(
        paths.strip_checksum_suffix("path")
    )
    # Marker timestamps are whole seconds, so round up: a file modified at 1000.9 requires 1001.
    modified_seconds = floor_div(F.unix_micros("modified") + (SECOND - 1), SECOND)
    grouped = (
        inventory.withColumn("zip_path", zip_path)
        .where(F.col("zip_path").endswith(".zip"))
        .groupBy(F.col("zip_path").alias("path"), *FILE_SERIES_KEY)
        .agg(
            F.max(F.when(file_kind == "zip", modified_seconds)).alias("zip_changed"),
            F.max(F.when(file_kind == "checksum", modified_seconds)).alias(
                "sidecar_changed"
            ),
            F.max(
                F.when(file_kind == "other", paths.parse_marker_timestamp("path"))
            ).alias("newest_stamp"),
        )
    )
    zip_missing = F.col("zip_changed").isNull()
    sidecar_missing = F.col("sidecar_changed").isNull()
    required_ts = F.when(
        ~zip_missing & ~sidecar_missing, F.greatest("zip_changed", "sidecar_changed")
    )
    state = (
        F.when(zip_missing, "orphan_checksum")
        .when(sidecar_missing, "orphan_zip")
        .when(F.col("newest_stamp") >= required_ts, "skipped")
        .otherwise("to_verify")
    )
    return grouped.where(~(zip_missing & sidecar_missing)).select(
        "path",
        *FILE_SERIES_KEY,
        state.alias("state"),
        "newest_stamp",
        required_ts.alias("required_stamp"),
    )


def audit_checksums(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Hash every data file in `files` and compare the result with the digest in its sidecar.

    Returns `path`, `actual`, `expected`, `passed` and the failure reason in `detail`, plus the
    `carry` columns, which must match between a file and its sidecar. Only digests are shuffled.
    """
    path = F.col("path")
    is_sidecar = path.endswith(paths.CHECKSUM_SUFFIX)
    files_to_audit = files.where(
        path.rlike(rf"\.(zip|csv)(\{paths.CHECKSUM_SUFFIX})?\z")
    )
    digest_pairs = (
        with_digests(files_to_audit)
        .groupBy(paths.strip_checksum_suffix(path).alias("data_path"), *carry)
        .agg(
            F.bool_or(~is_sidecar).alias("exists"),
            F.bool_or(is_sidecar).alias("has_sidecar"),
            F.max(F.when(~is_sidecar, F.col("digest"))).alias("actual"),
            F.max(F.when(is_sidecar, F.col("digest"))).alias("expected"),
        )
    )
    passed = (F.col("actual") == F.col("expected")).eqNullSafe(True)
    detail = (
        F.when(passed, "")
        .when(~F.col("has_sidecar"), "missing checksum")
        .when(F.col("expected").isNull(), "invalid checksum")
        .otherwise("checksum mismatch")
    )
    return digest_pairs.where("`exists`").select(
        F.col("data_path").alias("path"),
        *carry,
        "actual",
        "expected",
        passed.alias("passed"),
        detail.alias("detail"),
    )
