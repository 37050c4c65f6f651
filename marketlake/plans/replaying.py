"""Dead-letter replay for files that failed to load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import null_to_zero
from marketlake.functions.epochs import instant, to_epoch_ms
from marketlake.markets import SELECT_ALL, Selection
from marketlake.operators.inventory import build_series_inventory, select_loadable_files
from marketlake.operators.verification import audit_checksums
from marketlake.plans import loader, mirroring
from marketlake.plans.reporting import count_by_value, checkpoint_and_log
from marketlake.schemas import LAKE_SERIES_KEY
from marketlake.session import checkpoint, workspace
from marketlake.sources.data_files import inspect_files
from marketlake.sources.files import copy_files, list_files
from marketlake.storage.lake import Lake
from marketlake.storage.mirror import Mirror

OUTCOMES = ("not_published", "fetch_failed", "unverified", "still_broken", "recovered")

_RECOVERED_FILTER = "outcome = 'recovered'"


def get_unresolved_dead_letters(
    lake: Lake, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the `path` and series key of each unrecovered file, once per `letter_batch`."""
    dead_letters = lake.dead_letters.read(with_batch=True).where(
        F.col("source") == loader.LOAD_JOB
    )
    keys_df = dead_letters.select("path", F.col("batch").alias("letter_batch"))
    unresolved = keys_df.join(
        lake.replays.read().where(_RECOVERED_FILTER), keys_df.columns, "left_anti"
    )
    return selection.apply(build_series_inventory(unresolved)).select(
        *keys_df.columns, *LAKE_SERIES_KEY
    )


def replay_dead_letters(
    bucket: DataFrame,
    mirror: Mirror,
    lake: Lake,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Refetch the files with unresolved dead letters and load those that are now valid.

    Returns each file with its series key, `rows_recovered` and the first of `OUTCOMES` that
    applies. Files are fetched into a staging directory regardless of their modification times, and
    replace the mirror's copy only if they match their checksum and are readable. Outcomes are
    appended to `Lake.replays`, and unrecovered files are retried on the next run. Repeating a
    replay adds no rows.
    """
    dead_letters = checkpoint(get_unresolved_dead_letters(lake, selection))
    failed_files = dead_letters.drop("letter_batch").distinct()
    with workspace(lake.spark) as staging_dir:
        copy_results = checkpoint(
            copy_files(mirroring.with_sidecars(bucket, failed_files), staging_dir.uri)
        )
        staged_files = checkpoint(list_files(lake.spark, staging_dir.uri))
        classified = _classify_outcomes(failed_files, copy_results, staged_files)
        outcomes = checkpoint_and_log(
            "replay", classified, count_by_value("outcome", OUTCOMES)
        )
        valid_files = mirroring.with_sidecars(
            staged_files, outcomes.where(_RECOVERED_FILTER)
        )
        mirror.restore(
            build_series_inventory(valid_files).withColumn("modified", instant(as_of))
        )

    recovered = mirror.files(selection).join(
        outcomes.where(_RECOVERED_FILTER), "path", "left_semi"
    )
    files = checkpoint(
        loader.with_recorded_options(select_loadable_files(recovered), lake)
    )
    row_counts = loader.load_files(files, lake, as_of, selection).select(
        "path", "row_count"
    )
    report = outcomes.join(row_counts, "path", "left").select(
        *outcomes.columns, null_to_zero("row_count").alias("rows_recovered")
    )
    replay_records = report.join(dead_letters.select("path", "letter_batch"), "path")
    lake.replays.append(
        replay_records.withColumn("ingested_at", F.lit(to_epoch_ms(as_of)))
    )
    return report


def _classify_outcomes(
    failed_files: DataFrame, copy_results: DataFrame, staged_files: DataFrame
) -> DataFrame:
    """Assign each file an `outcome` based on how many of the four recovery stages it passed."""
    verified = checkpoint(audit_checksums(staged_files, carry=["root"]).where("passed"))
    readable = inspect_files(verified.select("path", "root")).where("error IS NULL")
    stage_paths = failed_files.select("path")
    for stage_df in (copy_results, staged_files, verified, readable):
        stage_paths = stage_paths.union(stage_df.select("path"))
    outcome = F.element_at(F.lit(list(OUTCOMES)), F.count("*").cast("int"))
    return failed_files.join(
        stage_paths.groupBy("path").agg(outcome.alias("outcome")), "path"
    )
