"""Jobs that sync the local mirror with the bucket and verify its checksums."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import paths
from marketlake.functions.columns import null_to_zero
from marketlake.functions.epochs import SECOND, lookback_start, instant, micros
from marketlake.markets import ALL_INTERVALS, SELECT_ALL, Selection
from marketlake.operators import lineage, sync
from marketlake.operators.inventory import (
    build_series_inventory,
    is_data_file,
    select_loadable_files,
)
from marketlake.operators.symbols import PLAIN_USDT, SymbolFilter, classify_symbols
from marketlake.operators.verification import audit_checksums, plan_verification
from marketlake.plans.reporting import (
    count_by_value,
    checkpoint_and_log,
    combine_stage_counts,
    aggregate_by_key,
)
from marketlake.schemas import FILE_SERIES_KEY, LAKE_SERIES_KEY
from marketlake.session import checkpoint
from marketlake.sources.data_files import inspect_files
from marketlake.storage.mirror import Mirror

DOWNLOAD_OUTCOMES = ("new", "updated", "skipped", "failed")
VERIFY_OUTCOMES = ("verified", "failed", "skipped", "orphan_zip", "orphan_checksum")

CANDLES_AND_FUNDING = (
    Selection("spot", "daily", "klines", interval=ALL_INTERVALS),
    Selection("um", "daily", "klines", interval=ALL_INTERVALS),
    Selection("um", "monthly", "fundingRate"),
)


def download(
    bucket: DataFrame,
    mirror: Mirror,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
    lookback_days: int | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Copy new and changed files from the bucket to the mirror and return each file's `outcome`.

    A ZIP's verification is invalidated once it or its checksum file is scheduled for replacement,
    even if the copy fails. A dry run changes nothing and returns the planned action as the outcome.
    """
    local_files = mirror.files(selection)
    remote_files = selection.apply(build_series_inventory(bucket))
    plan = sync.plan_copies(
        remote_files, local_files, lookback_start(as_of, lookback_days)
    )
    if dry_run:
        return plan.drop("content", "root").withColumn("outcome", F.col("action"))

    needs_copy = F.col("action") != "skipped"
    results = mirror.receive(plan.where(needs_copy)).unionByName(
        plan.where(~needs_copy).drop("content", "root"), allowMissingColumns=True
    )
    outcome = F.when(F.col("error").isNull(), F.col("action")).otherwise("failed")
    outcomes = checkpoint_and_log(
        "download",
        results.withColumn("outcome", outcome),
        count_by_value("outcome", DOWNLOAD_OUTCOMES),
    )
    downloaded = outcomes.where(was_copied()).withColumn("modified", instant(as_of))
    mirror.record(downloaded, sync.find_outdated_markers(outcomes, local_files))
    return outcomes


def was_copied() -> Column:
    """Return a predicate that matches the download outcomes of successfully copied files."""
    return F.col("outcome").isin("new", "updated")


def verify(
    mirror: Mirror,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
    keep_failed: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Hash the ZIPs that changed since their last verification and return each ZIP's `outcome`.

    ZIPs that match their checksum get a new verification marker. Unless `keep_failed` is set, the
    others are deleted with their checksum files so that the next download fetches them again.
    Orphaned checksum files are also deleted. A dry run only returns the plan.
    """
    files = mirror.files(selection)
    plan = plan_verification(files)
    if dry_run:
        return plan

    state, outcome = F.col("state"), F.col("outcome")
    zip_and_checksum = F.explode(F.array("path", paths.to_checksum_path("path")))
    to_hash = plan.where(state == "to_verify").withColumn("path", zip_and_checksum)
    audited = audit_checksums(
        to_hash.withColumn("root", F.lit(mirror.root)), carry=plan.drop("path").columns
    )
    status = (
        F.when(F.col("passed"), "verified")
        .when(~F.col("passed"), "failed")
        .otherwise(state)
    )
    is_rejected = (outcome == "failed") & F.lit(not keep_failed)
    new_ts = F.greatest("required_stamp", F.lit(micros(as_of) // SECOND))
    previous_ts = F.col("newest_stamp")
    marker_ts = F.when(outcome == "verified", new_ts).when(
        outcome == "skipped", previous_ts
    )
    results = (
        audited.unionByName(plan.where(state != "to_verify"), allowMissingColumns=True)
        .withColumn("outcome", status)
        .select(
            "path",
            *FILE_SERIES_KEY,
            "outcome",
            (~is_rejected & (outcome != "orphan_checksum")).alias("zip_kept"),
            (~is_rejected & ~outcome.startswith("orphan")).alias("sidecar_kept"),
            marker_ts.alias("marker_stamp"),
        )
    )
    outcomes = checkpoint_and_log(
        "verify", results, count_by_value("outcome", VERIFY_OUTCOMES)
    )
    _record_verification(mirror, files, outcomes, as_of)
    return outcomes


def _record_verification(
    mirror: Mirror, files: DataFrame, outcomes: DataFrame, as_of: datetime
) -> None:
    outcome = F.col("outcome")
    checked = outcomes.where(outcome != "skipped")
    new_markers = checked.where(outcome == "verified").select(
        paths.to_marker_path("path", "marker_stamp").alias("path"),
        F.lit(0).alias("size"),
        instant(as_of).alias("modified"),
    )
    old_markers = sync.list_verification_markers(files).join(
        checked.select(F.col("path").alias("zip_path")), "zip_path", "left_semi"
    )
    paths_to_delete = F.array(
        F.when(~F.col("zip_kept") & (outcome != "orphan_checksum"), F.col("path")),
        F.when(
            ~F.col("sidecar_kept") & (outcome != "orphan_zip"),
            paths.to_checksum_path("path"),
        ),
    )
    files_to_delete = checked.select(F.explode(paths_to_delete).alias("path")).dropna()
    mirror.record(new_markers, files_to_delete.union(old_markers.select("path")))


def download_events(outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Return a 'downloaded' lineage event for each downloaded data file."""
    downloaded = outcomes.where(was_copied() & is_data_file())
    return _file_events(downloaded, F.lit("downloaded"), as_of)


def verification_events(outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Return a 'verified' or 'verification_failed' lineage event for each hashed ZIP."""
    event_type = F.when(F.col("outcome") == "failed", "verification_failed").otherwise(
        "verified"
    )
    return _file_events(
        outcomes.where("outcome IN ('verified', 'failed')"), event_type, as_of
    )


def _file_events(files: DataFrame, event_type: Column, as_of: datetime) -> DataFrame:
    dated_files = files.withColumn(
        "data_date", paths.parse_file_period("path")["file_date"]
    )
    return lineage.create_events(
        dated_files, event_type, as_of, paths.file_name("path"), ["path"]
    )


def repair(
    bucket: DataFrame,
    mirror: Mirror,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
    dry_run: bool = False,
) -> DataFrame:
    """Reconcile the manifest with the folder, refetch missing or outdated files and verify changes.

    Returns one row per ZIP with its `zip_drift` and `sidecar_drift`, how many of the two files were
    `refetched` and `discarded`, and the `outcome` of `verify` ('lost' if neither file could be
    restored). A dry run changes nothing and only returns the drift.
    """
    drift = mirror.drift(selection)
    if dry_run:
        return _aggregate_drift_per_zip(drift)

    to_refetch = drift.where("drift = 'lost' OR is_older")
    copy_results = mirror.receive(bucket.join(to_refetch, "path", "left_semi"))
    refetched = checkpoint(copy_results.where(F.col("error").isNull()))
    updates = {"modified": instant(as_of), "drift": F.lit("changed")}
    unrepaired = drift.join(refetched, "path", "left_anti")
    mirror.accept(
        unrepaired.unionByName(refetched.withColumns(updates), allowMissingColumns=True)
    )

    outcome = F.coalesce("outcome", F.lit("lost"))
    discard_count = F.when(outcome == "failed", 2).when(outcome == "orphan_checksum", 1)
    flagged_drift = drift.join(
        refetched.selectExpr("path", "true AS came"), "path", "left"
    )
    return (
        _aggregate_drift_per_zip(flagged_drift, F.count("came").alias("refetched"))
        .join(
            verify(mirror, as_of, selection).select("path", "outcome"), "path", "left"
        )
        .withColumns(
            {
                "outcome": outcome,
                "discarded": null_to_zero(discard_count).cast("bigint"),
            }
        )
    )


def _aggregate_drift_per_zip(drift: DataFrame, *extra_aggs: Column) -> DataFrame:
    is_checksum = F.col("file").endswith(paths.CHECKSUM_SUFFIX)

    def max_drift(condition: Column, name: str) -> Column:
        return F.coalesce(
            F.max(F.when(condition, F.col("drift"))), F.lit("absent")
        ).alias(name)

    return (
        drift.withColumns(
            {"file": F.col("path"), "path": paths.strip_checksum_suffix("path")}
        )
        .where(F.col("path").endswith(".zip"))
        .groupBy("path")
        .agg(
            max_drift(~is_checksum, "zip_drift"),
            max_drift(is_checksum, "sidecar_drift"),
            *extra_aggs,
        )
    )


def remove_superseded_backfills(
    mirror: Mirror,
    selection: Selection = SELECT_ALL,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Delete and return the backfill files whose date is now covered by an archive ZIP.

    The ZIP must match its checksum and be readable. Only ZIPs that would supersede a backfill are
    opened. If given, `candidates` restricts the backfills to those in its `path` column.
    """
    inventory = checkpoint(mirror.files(selection))
    files = select_loadable_files(inventory)
    join_keys = [*LAKE_SERIES_KEY, "file_date"]
    backfills = files.where("is_backfill")
    if candidates is not None:
        backfills = backfills.join(candidates, "path", "left_semi")
    epoch_days = F.sequence(F.unix_date("period_start"), F.unix_date("period_end"))
    covering_zips = checkpoint(
        files.where("file_kind = 'zip' AND NOT is_backfill")
        .withColumn("epoch_day", F.explode(epoch_days))
        .withColumn("file_date", F.date_from_unix_date("epoch_day"))
        .join(backfills, join_keys, "left_semi")
    )
    audited = audit_checksums(with_sidecars(inventory, covering_zips), carry=["root"])
    valid_zips = inspect_files(audited.where("passed").select("path", "root")).where(
        "error IS NULL"
    )
    covered_days = covering_zips.join(valid_zips, "path", "left_semi")
    superseded = checkpoint_and_log(
        "retire backfills", backfills.join(covered_days, join_keys, "left_semi")
    )
    mirror.record(superseded.limit(0), with_sidecars(inventory, superseded))
    return superseded


def with_sidecars(inventory: DataFrame, files: DataFrame) -> DataFrame:
    """Filter the inventory to the given files and their checksum sidecar files."""
    file_paths = files.select(
        F.explode(F.array("path", paths.to_checksum_path("path"))).alias("path")
    )
    return inventory.join(file_paths, "path", "left_semi")


def mirror_universe(
    bucket: DataFrame,
    mirror: Mirror,
    as_of: datetime,
    symbol_filter: SymbolFilter = PLAIN_USDT,
    scopes: Sequence[Selection] = CANDLES_AND_FUNDING,
    dry_run: bool = False,
) -> DataFrame:
    """Download and verify the full history of the matching symbols and return counts per series.

    A dry run counts the files that would be downloaded, without changing or verifying anything.
    """
    all_series = build_series_inventory(bucket).select(FILE_SERIES_KEY).distinct()
    in_scope = reduce(DataFrame.union, (scope.apply(all_series) for scope in scopes))
    series = (
        classify_symbols(in_scope, symbol_filter)
        .where("status = 'matched'")
        .select(FILE_SERIES_KEY)
    )
    selection = Selection(among=series)

    download_outcomes = download(bucket, mirror, as_of, selection, dry_run=dry_run)
    download_aggs = {
        "total_remote": F.count("*"),
        "downloaded": F.count_if(was_copied()),
        "download_failed": F.count_if(F.col("outcome") == "failed"),
    }
    download_counts = aggregate_by_key(
        download_outcomes, FILE_SERIES_KEY, download_aggs
    )
    if dry_run:
        return download_counts

    count_cols = (
        "verified",
        "verify_failed",
        "verify_skipped",
        "orphan_zips",
        "orphan_checksums",
    )
    verify_aggs = dict(
        zip(count_cols, count_by_value("outcome", VERIFY_OUTCOMES).values())
    )
    verify_aggs["total_zips"] = F.count_if(F.col("outcome") != "orphan_checksum")
    verify_counts = aggregate_by_key(
        verify(mirror, as_of, selection), FILE_SERIES_KEY, verify_aggs
    )
    return combine_stage_counts([download_counts, verify_counts], FILE_SERIES_KEY)
