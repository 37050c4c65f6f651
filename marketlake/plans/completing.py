"""Incrementally backfill the mirror by missing time range rather than by whole day.

A backfill file does not indicate how much of its day it covers. The mirror therefore tracks fully
fetched ranges, and each run fetches only what neither those ranges nor the archive files cover.
A day's tracked ranges are invalidated when its backfill file is removed from the mirror.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import null_to_zero
from marketlake.functions.epochs import (
    DAY_MS,
    day_start_ms,
    lookback_start,
    instant,
    to_epoch_ms,
)
from marketlake.functions.intervals import FIXED_INTERVALS, interval_ms
from marketlake.markets import SELECT_ALL, Selection, require_one_of
from marketlake.operators import time_ranges
from marketlake.operators.inventory import is_data_file
from marketlake.plans import filling
from marketlake.plans.reporting import aggregate_by_key
from marketlake.schemas import LAKE_SERIES_KEY
from marketlake.session import checkpoint, together
from marketlake.sources.api import ENDPOINTS, Api
from marketlake.sources.data_files import ZIP_FIELDS, read_rows
from marketlake.storage.lake import Lake
from marketlake.storage.mirror import Mirror

FILLABLE_TYPES = ("klines", "aggTrades")


def fill_uncovered_ranges(
    api: Api,
    mirror: Mirror,
    lake: Lake,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
    lookback_days: int = filling.LOOKBACK_DAYS,
) -> DataFrame:
    """Backfill the uncovered ranges in the lookback window for the mirror's daily series.

    Applies to aggregate trades and to candles with intervals shorter than a month. Returns the
    ranges as in `filling.FillResult`, plus `rows_new`, the number of rows not already in a backfill
    file. Fetched rows are upserted into the file for their day.

    A range is marked as covered after its rows are stored, even if it was empty. Ranges with a
    failed API call stay uncovered, as does the last interval before `as_of`, whose candle may still
    change. A range becomes uncovered again if its backfill file is removed from the mirror, unless
    the archive has published that day by then.
    """
    require_one_of(
        "a data type to complete", selection.data_type, (None, *FILLABLE_TYPES)
    )
    data_types = [selection.data_type] if selection.data_type else FILLABLE_TYPES
    data_type_col = F.col("data_type")
    is_fixed_interval_candle = (data_type_col == "klines") & F.col("bar_interval").isin(
        *FIXED_INTERVALS
    )
    daily_files_df = mirror.files(selection.at_frequency("daily"))
    files = checkpoint(
        daily_files_df.where(is_fixed_interval_candle | (data_type_col == "aggTrades"))
    )
    _invalidate_missing_backfill_days(mirror, selection)
    tracked_ranges_df = _load_fetched_ranges(mirror, selection)
    uncovered_df = checkpoint(
        _find_uncovered_ranges(
            files, tracked_ranges_df, lookback_start(as_of, lookback_days), as_of
        )
    )

    def backfill_data_type(data_type: str) -> tuple[DataFrame, DataFrame]:
        filled = filling.fetch(
            api,
            data_type,
            uncovered_df.where(data_type_col == data_type),
            per_range=True,
        )
        range_results_df = checkpoint(_with_new_row_counts(filled, files, data_type))
        return range_results_df, checkpoint(
            filling.merge_backfills(filled.rows, mirror, data_type)
        )

    results = together(
        lake.spark,
        *(partial(backfill_data_type, data_type) for data_type in data_types),
    )
    range_results_df, written_files_df = (
        reduce(DataFrame.union, dfs) for dfs in zip(*results)
    )
    mirror.record(written_files_df.withColumn("modified", instant(as_of)))
    filling.log_ranges(range_results_df, lake, as_of)
    _remember(mirror, tracked_ranges_df, range_results_df, as_of)
    return range_results_df


def _load_fetched_ranges(mirror: Mirror, selection: Selection) -> DataFrame:
    return selection.apply(mirror.fetched.latest()).select(
        *LAKE_SERIES_KEY, F.inline("ranges")
    )


def _invalidate_missing_backfill_days(mirror: Mirror, selection: Selection) -> None:
    """Subtract the days whose backfill files were removed from the mirror from the tracked ranges.

    This is persisted before fetching, because a new file with a partial day would mask the removal.
    """
    removed_days_df = _file_day_ranges(
        mirror.former_files(selection.at_frequency("daily")).where("is_backfill")
    )
    if removed_days_df.isEmpty():
        return
    tracked_ranges_df = _load_fetched_ranges(mirror, selection)
    before_df = _collect_ranges_per_series(tracked_ranges_df).withColumnRenamed(
        "ranges", "before"
    )
    after_df = _collect_ranges_per_series(
        time_ranges.subtract_ranges(tracked_ranges_df, removed_days_df, LAKE_SERIES_KEY)
    )
    changed_df = before_df.join(after_df, LAKE_SERIES_KEY, "left").where(
        "ranges IS DISTINCT FROM before"
    )
    mirror.fetched.put(changed_df)


def _file_day_ranges(files: DataFrame) -> DataFrame:
    """Return the series key and one-day time range of each data file."""
    start_ms = day_start_ms("file_date")
    day_ranges_df = files.where(is_data_file()).select(
        *LAKE_SERIES_KEY, start_ms, start_ms + DAY_MS
    )
    return day_ranges_df.toDF(*filling.RANGE_KEY)


def _find_uncovered_ranges(
    files: DataFrame, fetched: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    bounds_ms = (
        F.lit(to_epoch_ms(timestamp)).cast("bigint") for timestamp in (start, end)
    )
    lookback_df = (
        files.select(*LAKE_SERIES_KEY, *bounds_ms).distinct().toDF(*filling.RANGE_KEY)
    )
    archive_ranges_df = _file_day_ranges(files.where("NOT is_backfill"))
    return time_ranges.subtract_ranges(
        lookback_df, fetched.union(archive_ranges_df), LAKE_SERIES_KEY
    )


def _with_new_row_counts(
    filled: filling.FillResult, files: DataFrame, data_type: str
) -> DataFrame:
    """Add `rows_new` to each range: the number of its rows not in its series' backfill files."""
    endpoint = ENDPOINTS[data_type]
    non_empty_ranges_df = filled.ranges.where("rows_filled > 0")
    backfill_files_df = files.where(is_data_file() & F.col("is_backfill"))
    files_to_read_df = backfill_files_df.join(
        non_empty_ranges_df, LAKE_SERIES_KEY, "left_semi"
    )
    existing_rows_df = read_rows(
        files_to_read_df, [endpoint.identity], ZIP_FIELDS[data_type]
    )
    existing_keys_df = existing_rows_df.select(
        *LAKE_SERIES_KEY, endpoint.identity_of(endpoint.identity).alias("event")
    )
    fetched_df = filled.rows.withColumn(
        "event", endpoint.identity_of(f"fields.{endpoint.identity}")
    )
    new_rows_df = fetched_df.join(
        existing_keys_df.distinct(), existing_keys_df.columns, "left_anti"
    )
    counts_df = aggregate_by_key(
        new_rows_df, filling.RANGE_KEY, {"rows_new": F.count("*")}
    )
    return filled.ranges.join(counts_df, filling.RANGE_KEY, "left").fillna(
        {"rows_new": 0}
    )


def _remember(
    mirror: Mirror,
    tracked_ranges_df: DataFrame,
    range_results_df: DataFrame,
    as_of: datetime,
) -> None:
    finalized_end_ms = F.least(
        "end_ms", to_epoch_ms(as_of) - null_to_zero(interval_ms())
    )
    completed_df = range_results_df.where("error IS NULL").select(
        *LAKE_SERIES_KEY, "start_ms", finalized_end_ms
    )
    merged_df = time_ranges.merge_ranges(
        tracked_ranges_df.union(completed_df), LAKE_SERIES_KEY
    )
    mirror.fetched.put(_collect_ranges_per_series(merged_df))


def _collect_ranges_per_series(ranges: DataFrame) -> DataFrame:
    sorted_ranges = F.sort_array(F.collect_list(F.struct("start_ms", "end_ms")))
    return aggregate_by_key(ranges, LAKE_SERIES_KEY, {"ranges": sorted_ranges})
