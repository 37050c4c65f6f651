"""Incremental updates of a previously loaded lake.

The lake's ledger records the version of each loaded file. Only new and changed files are read, and
only the partitions affected by new, changed or deleted files are rewritten.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.markets import SELECT_ALL, Selection
from marketlake.operators.inventory import select_loadable_files
from marketlake.plans import loader, mirroring
from marketlake.plans.reporting import (
    count_by_value,
    combine_stage_counts,
    aggregate_by_key,
)
from marketlake.schemas import FILES, LAKE_SERIES_KEY
from marketlake.session import checkpoint, together
from marketlake.storage.lake import Lake
from marketlake.storage.mirror import Mirror


def update(
    bucket: DataFrame,
    mirror: Mirror,
    lake: Lake,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Download new and changed files, remove superseded backfills and load the changes.

    Returns the `new_files`, `updated_files` and `retired_files` counts per series.
    """
    downloads = mirroring.download(bucket, mirror, as_of, selection)
    _, superseded = together(
        lake.spark,
        lambda: lake.log_own_events(mirroring.download_events(downloads, as_of), as_of),
        lambda: mirroring.remove_superseded_backfills(
            mirror, selection.at_frequency(None)
        ),
    )
    load_changes(mirror, lake, as_of, selection)
    aggs = {
        f"{outcome}_files": agg
        for outcome, agg in count_by_value("outcome", ["new", "updated"]).items()
    }
    stage_counts = [
        select_loadable_files(mirror.files(selection)).select(LAKE_SERIES_KEY),
        aggregate_by_key(
            select_loadable_files(downloads.where(mirroring.was_copied())),
            LAKE_SERIES_KEY,
            aggs,
        ),
        aggregate_by_key(superseded, LAKE_SERIES_KEY, {"retired_files": F.count("*")}),
    ]
    return combine_stage_counts(stage_counts, LAKE_SERIES_KEY)


def load_changes(
    mirror: Mirror,
    lake: Lake,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
    raw_trade_sides: bool | None = None,
) -> DataFrame:
    """Incrementally sync the lake with the selected files and return a summary of the files read.

    Rows written by other jobs are preserved unless a file now contains the same event. Files are
    read with the options recorded by earlier loads unless overridden. A rerun reads no files. The
    selection's frequency is ignored, so each series is synced as a whole.
    """
    selection = selection.at_frequency(None)
    mirrored = select_loadable_files(mirror.files(selection))
    loaded = lake.loaded_files(selection)
    version = F.struct(*FILES).alias("version")
    changed = mirrored.select("*", version).join(
        loaded.select(version), "version", "left_anti"
    )
    if raw_trade_sides is None:
        changed = loader.with_recorded_options(changed, lake)
    else:
        changed = changed.withColumn("keeps_sides", F.lit(raw_trade_sides))
    deleted = (
        checkpoint(loaded.join(mirrored, "path", "left_anti"))
        if lake.ledger.batches()
        else None
    )
    files = checkpoint(changed.drop("version"))
    return loader.summarize_load(
        loader.load_files(files, lake, as_of, selection, deleted)
    )
