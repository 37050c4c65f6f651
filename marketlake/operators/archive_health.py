"""Completeness, freshness and integrity checks for mirrored series."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import paths
from marketlake.functions.columns import null_to_zero
from marketlake.functions.epochs import utc_date
from marketlake.operators.gaps import find_missing_days
from marketlake.operators.verification import audit_checksums
from marketlake.schemas import FILE_SERIES_KEY

MAX_STALE_DAYS = 3


def series_health(
    inventory: DataFrame,
    as_of: datetime,
    max_stale_days: int = MAX_STALE_DAYS,
    corrupt_files: DataFrame | None = None,
) -> DataFrame:
    """Return counts, staleness and health status for each series with at least one file.

    A series is healthy if it has no missing days and no corrupt files. Being more than
    `max_stale_days` behind counts as one missing day. Corrupt files are only counted if the output
    of `find_corrupt_files` is passed as `corrupt_files`.
    """
    is_sidecar = F.col("file_kind") == "checksum"
    per_file = inventory.groupBy(
        paths.strip_checksum_suffix("path"), *FILE_SERIES_KEY
    ).agg(
        F.bool_or(_is_archive_zip()).alias("is_zip"),
        F.bool_or(is_sidecar).alias("has_sidecar"),
        F.max(F.when(_is_archive_zip_or_csv(), F.col("size"))).alias("size"),
        F.max(F.when(_is_archive_zip_or_csv(), F.col("file_date"))).alias("day"),
        F.lit(False).alias("is_corrupt"),
    )
    if corrupt_files is not None:
        flagged = corrupt_files.select(
            *FILE_SERIES_KEY, F.lit(True).alias("is_corrupt")
        )
        per_file = per_file.unionByName(flagged, allowMissingColumns=True)
    totals = per_file.groupBy(FILE_SERIES_KEY).agg(
        F.count_if("is_zip").alias("zip_count"),
        F.count_if(F.col("is_zip") & F.col("has_sidecar")).alias("with_checksum"),
        F.count_if("is_corrupt").alias("corrupt_count"),
        null_to_zero(F.sum("size")).alias("total_bytes"),
        *_date_aggregates(),
    )
    # Use decimals so that ties are represented exactly and round half to even.
    present_days = F.col("date_count").cast("decimal(12,0)")
    missing_days = F.col("missing_count").cast("decimal(12,0)")
    completeness_pct = F.bround(
        F.try_divide(present_days * 100, present_days + missing_days), 1
    ).cast("double")
    return _with_coverage(totals, as_of, max_stale_days).withColumns(
        {
            "completeness_pct": F.coalesce(completeness_pct, F.lit(100.0)),
            "is_healthy": F.col("missing_count") + F.col("corrupt_count") == 0,
        }
    )


def health_summary(
    inventory: DataFrame, as_of: datetime, max_stale_days: int = MAX_STALE_DAYS
) -> DataFrame:
    """Count healthy, stale and undated series per market and data type, using file names only."""
    with_day = inventory.withColumn(
        "day", F.when(_is_archive_zip_or_csv(), F.col("file_date"))
    )
    series = _with_coverage(
        with_day.groupBy(FILE_SERIES_KEY).agg(*_date_aggregates()),
        as_of,
        max_stale_days,
    )
    return series.groupBy("trade_type", "frequency", "data_type", "bar_interval").agg(
        F.count("*").alias("total_symbols"),
        F.count_if(F.col("missing_count") == 0).alias("healthy_symbols"),
        F.count_if("is_stale").alias("stale_symbols"),
        F.count_if(F.col("date_count") == 0).alias("undated_symbols"),
        F.sum("missing_count").alias("total_missing_dates"),
    )


def health_findings(
    inventory: DataFrame, corrupt_files: DataFrame | None = None
) -> DataFrame:
    """Return one detail row per missing day and per corrupt file in each series."""
    findings = find_missing_days(
        inventory.where(_is_archive_zip_or_csv()), FILE_SERIES_KEY, "file_date"
    ).select(
        *FILE_SERIES_KEY,
        F.lit("missing_day").alias("finding"),
        F.col("missing_date").cast("string").alias("subject"),
    )
    if corrupt_files is None:
        return findings
    return findings.union(
        corrupt_files.select(*FILE_SERIES_KEY, F.lit("corrupt_file"), "path")
    )


def find_corrupt_files(inventory: DataFrame) -> DataFrame:
    """Return archive ZIPs and dated backfills whose checksum sidecar is invalid or mismatched."""
    data_path = paths.strip_checksum_suffix("path")
    is_dated_csv = data_path.endswith(".csv") & F.col("file_date").isNotNull()
    should_verify = F.when(F.col("is_backfill"), is_dated_csv).otherwise(
        data_path.endswith(".zip")
    )
    audit = audit_checksums(inventory.where(should_verify), FILE_SERIES_KEY)
    return audit.where(F.col("detail").isin("invalid checksum", "checksum mismatch"))


def _is_archive_zip() -> Column:
    return (F.col("file_kind") == "zip") & ~F.col("is_backfill")


def _is_archive_zip_or_csv() -> Column:
    return _is_archive_zip() | (F.col("file_kind") == "csv")


def _date_aggregates() -> list[Column]:
    return [
        F.count_distinct("day").alias("date_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("latest_date"),
    ]


def _with_coverage(
    totals: DataFrame, as_of: datetime, max_stale_days: int
) -> DataFrame:
    age = null_to_zero(F.datediff(F.lit(utc_date(as_of)), "latest_date")).cast("bigint")
    is_stale = age > max_stale_days
    missing_days = null_to_zero(
        F.datediff("latest_date", "first_date") + 1 - F.col("date_count")
    )
    coverage = {
        "days_since_latest": age,
        "is_stale": is_stale,
        "missing_count": missing_days + is_stale.cast("bigint"),
    }
    return totals.withColumns(coverage).drop("first_date")
