"""Queries for listing, downloading, verifying and health-checking the bucket and its mirror."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import paths
from marketlake.functions.columns import null_to_zero
from marketlake.functions.epochs import lookback_start
from marketlake.markets import Selection
from marketlake.operators import archive_health as health
from marketlake.operators import (
    gaps,
    inventory,
    listing_walks,
    listings,
    sync,
    verification,
)
from marketlake.plans import checks, discovery, mirroring
from marketlake.plans.reporting import aggregate_by_key
from marketlake.queries.snapshot import AS_OF, Snapshot, read_table
from marketlake.schemas import FILE_SERIES_KEY, LAKE_SERIES_KEY
from marketlake.sources.files import with_digests


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the published data files in each series folder, plus folders whose listing failed."""
    return discovery.list_files(read_table(spark, folder, "listing_pages"))


def parse_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the contents and pagination state of each listing page."""
    return listings.summarize_pages(read_table(spark, folder, "listing_pages"))


def follow_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each listing can be paginated from its first page to its last."""
    return listing_walks.trace_pagination(read_table(spark, folder, "listing_pages"))


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series, file kind and period of every file in the bucket."""
    return inventory.describe(read_table(spark, folder, "remote_files")).select(
        "path",
        *FILE_SERIES_KEY,
        "file_kind",
        "period_start",
        "period_end",
        "size",
        paths.series_folder().alias("series_folder"),
    )


def walk_mirror_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file count and total bytes per series from a distributed listing of the mirror."""
    files_df = Snapshot(spark, folder).mirror().listing()
    return aggregate_by_key(
        files_df, FILE_SERIES_KEY, {"file_count": F.count("*"), "bytes": F.sum("size")}
    )


def scan_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mirrored files that a load with the default lookback window would read."""
    cutoff = lookback_start(AS_OF, gaps.LOOKBACK_DAYS)
    loadable_df = inventory.select_loadable_files(
        Snapshot(spark, folder).inventory("local_files"), cutoff
    )
    return loadable_df.select("path", *LAKE_SERIES_KEY, "source", "file_date")


def download_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned action for each bucket file in a dry run of a full-history download."""
    snapshot = Snapshot(spark, folder)
    return sync.preview_download(
        snapshot.inventory("remote_files"), snapshot.table("local_files")
    )


def download_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Download the last 30 days and return each file's outcome, digest and remaining markers."""
    snapshot = Snapshot(spark, folder)
    mirror = snapshot.mirror()
    remote_files_df = snapshot.table("remote_files")
    outcomes_df = mirroring.download(
        remote_files_df, mirror, AS_OF, lookback_days=gaps.LOOKBACK_DAYS
    )

    files_df = mirror.files().select("path", "root")
    marker_counts_df = (
        sync.list_verification_markers(files_df)
        .groupBy(F.col("zip_path").alias("path"))
        .count()
    )
    return (
        outcomes_df.join(
            with_digests(files_df, "sha256", read_sidecars=False), "path", "left"
        )
        .join(marker_counts_df, "path", "left")
        .select(
            "path", "outcome", "sha256", null_to_zero("count").alias("markers_left")
        )
    )


def pending_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bucket files that an interrupted download left missing or incomplete."""
    snapshot = Snapshot(spark, folder)
    return sync.find_pending_transfers(
        snapshot.inventory("remote_files"), snapshot.table("local_files")
    )


def verify_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verification plan: which ZIPs would be hashed or skipped, and which are orphans."""
    plan_df = verification.plan_verification(
        Snapshot(spark, folder).inventory("local_files")
    )
    return plan_df.drop(*FILE_SERIES_KEY)


def verify_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Verify the entire mirror and return each ZIP's outcome and resulting state."""
    return mirroring.verify(Snapshot(spark, folder).mirror(), AS_OF).drop(
        *FILE_SERIES_KEY
    )


def discarded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Verify the mirror and return the discarded files, whose storage can be reclaimed."""
    mirror = Snapshot(spark, folder).mirror()
    mirroring.verify(mirror, AS_OF)
    return mirror.discarded()


def checksum_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check every mirrored data file against its checksum sidecar, even if already verified."""
    return verification.audit_checksums(read_table(spark, folder, "local_files"))


def mirror_usdt_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Download and verify candles and funding for plain USDT symbols; return counts per series."""
    snapshot = Snapshot(spark, folder)
    return mirroring.mirror_universe(
        snapshot.table("remote_files"), snapshot.mirror(), AS_OF
    )


def archive_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness, freshness and integrity of each mirrored series."""
    files_df = Snapshot(spark, folder).inventory("local_files")
    return checks.check_files(files_df, AS_OF, check_integrity=True).series


def archive_health_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per missing day or corrupt file in each mirrored series."""
    files_df = Snapshot(spark, folder).inventory("local_files")
    return checks.check_files(files_df, AS_OF, check_integrity=True).findings


def archive_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize mirror health by market and data type, without computing checksums."""
    return health.health_summary(
        Snapshot(spark, folder).inventory("local_files"), AS_OF
    )


def archive_gap_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time ranges with no file in each of the mirror's daily series."""
    daily_files_df = Selection(frequency="daily").apply(
        Snapshot(spark, folder).inventory("local_files")
    )
    return gaps.find_mirror_gaps(daily_files_df, AS_OF)


def archive_storage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of the bucket is mirrored and how much remains to be downloaded."""
    snapshot = Snapshot(spark, folder)
    return inventory.storage_report(
        *map(snapshot.inventory, ["remote_files", "local_files"])
    )
