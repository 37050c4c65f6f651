"""Backfill gaps in the archive from the API, as files in the mirror or as rows in the lake."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import paths
from marketlake.functions.columns import or_blank
from marketlake.functions.epochs import (
    DAY_MS,
    day_of,
    floor_div,
    instant,
    to_epoch_ms,
    ms_to_micros,
)
from marketlake.functions.paths import CHECKSUM_SUFFIX
from marketlake.functions.text import as_number
from marketlake.markets import SELECT_ALL, FUTURES_MARKETS, Selection, require_one_of
from marketlake.operators import lineage, silver
from marketlake.operators.gaps import LOOKBACK_DAYS, find_day_gaps, find_mirror_gaps
from marketlake.operators.joins import adaptive_join, semi_join, anti_join
from marketlake.operators.ordering import first_per_key, desc_nulls_last_order
from marketlake.plans.loader import SERIES_DAY_KEY, get_target_tables
from marketlake.plans.reporting import (
    count_by_value,
    checkpoint_and_log,
    aggregate_by_key,
)
from marketlake.schemas import LAKE_SERIES_KEY, conform_to_schema, columns_of_type
from marketlake.session import checkpoint, checkpoint_and_count, together
from marketlake.sources.api import ENDPOINTS, Api, fetch_ranges, deduplicate_entries
from marketlake.sources.data_files import read_rows
from marketlake.sources.files import write_files
from marketlake.sources.folders import Folder
from marketlake.storage.lake import TABLE_BY_DATA_TYPE, Lake
from marketlake.storage.mirror import Mirror
from marketlake.storage.tables import Table

RANGE_KEY = [*LAKE_SERIES_KEY, "start_ms", "end_ms"]

# The field of each endpoint that is summed into a filled range's `value_sum`.
_SUM_COLUMN_BY_TYPE = {
    "klines": "volume",
    "aggTrades": "quantity",
    "fundingRate": "funding_rate",
}
_OUTCOME_SCHEMA = {
    **columns_of_type("string", *LAKE_SERIES_KEY),
    **columns_of_type("bigint", "start_ms", "end_ms", "rows_filled", "last_ts"),
    "value_sum": "double",
    **columns_of_type("string", "error", "status"),
}


@dataclass(frozen=True)
class FillResult:
    """The result of a backfill.

    `ranges` has one row per range with `rows_filled`, `last_ts`, `value_sum` and `status`. The
    status is 'filled' if any rows were fetched, otherwise 'failed' if an API call failed, otherwise
    'empty'. `rows` has the fetched rows, with their raw string values in the `fields` struct.
    """

    ranges: DataFrame
    rows: DataFrame


def fill_gaps(
    api: Api,
    mirror: Mirror,
    lake: Lake,
    as_of: datetime,
    selection: Selection,
    lookback_days: int = LOOKBACK_DAYS,
    expected: DataFrame | None = None,
) -> FillResult:
    """Find the days missing from the mirror for the selected series and backfill them.

    `expected` lists series to fill even if they have no files yet. Filled days no longer count as
    gaps, so a rerun writes no duplicates, but ranges with a failed API call are retried.
    """
    _validate_fill_selection(selection)
    # The lake loads funding rates from monthly and daily files, and other types from daily files.
    load_selection = selection.at_frequency(
        None if selection.data_type == "fundingRate" else "daily"
    )
    files = mirror.files(load_selection)
    failed_ranges = _FailedRanges(lake.table("unfinished_mirror_days"))
    if failed_ranges.days:
        retry_days = failed_ranges.days.selectExpr(
            "*", "ts_date AS file_date", "true AS is_backfill"
        )
        files = _nullify_matching_dates(files, retry_days, ["file_date", "is_backfill"])
    gaps = find_mirror_gaps(files, as_of, lookback_days, expected)
    result = fetch(api, selection.data_type, _filter_supported_markets(gaps))
    write_fn = merge_backfills if failed_ranges.days else _write_new_backfills
    written_files = write_fn(result.rows, mirror, selection.data_type)
    failed_ranges.around(
        partial(_persist_fill_result, result, written_files, mirror, lake, as_of),
        result.ranges,
    )
    return result


def fill_lake_gaps(
    api: Api,
    lake: Lake,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find the days missing from the lake's series and append rows for them from the API.

    Returns ranges in the format of `FillResult.ranges`, with status 'unsupported' for those the API
    does not serve. Existing rows are never modified or duplicated. A range with a failed API call is
    retried on the next run, even if it was partially filled.
    """
    tables = {name: lake.table(name) for name in get_target_tables(selection)}
    for table in tables.values():
        table.recover()
    stored_by_table = {name: table.read(selection) for name, table in tables.items()}
    days = reduce(
        DataFrame.union, (df.select(SERIES_DAY_KEY) for df in stored_by_table.values())
    )
    failed_ranges = _FailedRanges(lake.table("unfinished_lake_days"))
    if failed_ranges.days:
        days = _nullify_matching_dates(days.distinct(), failed_ranges.days, ["ts_date"])
    gaps = checkpoint(
        find_day_gaps(days, LAKE_SERIES_KEY, "ts_date", as_of, lookback_days)
    )
    type_col = F.col("data_type")
    is_supported = type_col.isin(*ENDPOINTS) & ~(
        (type_col == "fundingRate") & (F.col("trade_type") == "spot")
    )

    def fetch_new_rows(data_type: str) -> FillResult:
        stored_rows = stored_by_table[TABLE_BY_DATA_TYPE[data_type]]
        filter_new = partial(
            _find_new_entries,
            stored=stored_rows,
            data_type=data_type,
            redone=failed_ranges.days,
        )
        return fetch(
            api,
            data_type,
            gaps.where(is_supported & (type_col == data_type)),
            filter_new,
        )

    def append_rows(data_type: str, filled: FillResult) -> None:
        fields = [
            f"fields.{name}" for name in ENDPOINTS[data_type].fields if name != "symbol"
        ]
        raw_rows = filled.rows.select(
            *LAKE_SERIES_KEY, *fields, F.lit("api_filled").alias("source")
        )
        tables[TABLE_BY_DATA_TYPE[data_type]].append(
            silver.from_fields(raw_rows, data_type, as_of)
        )

    data_types = [name for name in ENDPOINTS if TABLE_BY_DATA_TYPE[name] in tables]
    results = together(
        lake.spark, *(partial(fetch_new_rows, name) for name in data_types)
    )
    unsupported = gaps.where(~is_supported).selectExpr(
        "*", "0 AS rows_filled", "'unsupported' AS status"
    )
    range_dfs = (
        conform_to_schema(df, _OUTCOME_SCHEMA)
        for df in [unsupported, *(result.ranges for result in results)]
    )
    ranges = reduce(DataFrame.union, range_dfs)
    append_tasks = [partial(append_rows, *pair) for pair in zip(data_types, results)]
    failed_ranges.around(partial(together, lake.spark, *append_tasks), ranges)
    log_ranges(ranges, lake, as_of)
    return ranges


def _find_new_entries(
    fetched: DataFrame, stored: DataFrame, data_type: str, redone: DataFrame | None
) -> DataFrame:
    """Return the fetched entries not yet stored. Trades are matched by ID across all days."""
    if data_type == "aggTrades":
        stored_keys = stored.select(
            *LAKE_SERIES_KEY, F.col("trade_id").alias("entry_id")
        )
    elif redone:
        retry_day_rows = semi_join(stored, redone, SERIES_DAY_KEY)
        stored_keys = retry_day_rows.select(
            *LAKE_SERIES_KEY, floor_div("ts_event", 1000).alias("entry_id")
        )
    else:
        return fetched
    matched = adaptive_join(
        stored_keys,
        fetched.select(stored_keys.columns),
        stored_keys.columns,
        "left_semi",
        hot_keys=False,
    )
    return checkpoint(fetched.join(matched, stored_keys.columns, "left_anti"))


class _FailedRanges:
    """Tracks the `days` of ranges left partially filled by a failed call; None if never recorded."""

    def __init__(self, table: Table):
        table.recover()
        self._table = table
        self.days = checkpoint(table.read()) if table.is_written() else None

    def around(self, write_fn: Callable[[], object], ranges: DataFrame) -> None:
        """Record partially filled ranges, call `write_fn`, then clear the ranges that succeeded."""
        day_bounds = (
            floor_div("start_ms", DAY_MS),
            floor_div(F.col("end_ms") - 1, DAY_MS),
        )
        days = ranges.withColumn(
            "epoch_day", F.explode(F.sequence(*day_bounds))
        ).withColumn("ts_date", F.date_from_unix_date(F.col("epoch_day").cast("int")))
        if not ranges.where("error IS NOT NULL AND rows_filled > 0").isEmpty():
            self._table.append(days.where("error IS NOT NULL AND rows_filled > 0"))
        write_fn()
        if self.days:
            table_slice = self._table.slice()
            pending_days = anti_join(
                table_slice.rows.distinct(), days.where("error IS NULL"), SERIES_DAY_KEY
            )
            self._table.overwrite(table_slice, pending_days)


def _nullify_matching_dates(
    rows: DataFrame, redone: DataFrame, keys: list[str]
) -> DataFrame:
    """Set the date column `keys[0]` to null in rows that match `redone` on series and `keys`."""
    join_keys = [*LAKE_SERIES_KEY, *keys]
    nullified = semi_join(rows, redone, join_keys).withColumn(
        keys[0], F.lit(None).cast("date")
    )
    return anti_join(rows, redone, join_keys).unionByName(nullified)


def fill_range(
    api: Api,
    mirror: Mirror,
    lake: Lake,
    as_of: datetime,
    selection: Selection,
    start: datetime,
    end: datetime,
) -> FillResult:
    """Backfill [start, end) for the selected symbols, regardless of which files already exist.

    If a day already has a backfill file, the fetched rows are upserted into it and its other rows
    are kept.
    """
    _validate_fill_selection(selection)
    bounds = {"start_ms": F.lit(to_epoch_ms(start)), "end_ms": F.lit(to_epoch_ms(end))}
    ranges = selection.series(mirror.spark).withColumns(bounds)
    result = fetch(api, selection.data_type, _filter_supported_markets(ranges))
    _persist_fill_result(
        result,
        merge_backfills(result.rows, mirror, selection.data_type),
        mirror,
        lake,
        as_of,
    )
    return result


def _validate_fill_selection(selection: Selection) -> None:
    require_one_of("a data type that the API serves", selection.data_type, ENDPOINTS)
    if selection.data_type == "fundingRate":
        require_one_of(
            "a market with funding", selection.market, (None, *FUTURES_MARKETS)
        )


def _filter_supported_markets(ranges: DataFrame) -> DataFrame:
    is_funding = F.col("data_type") == "fundingRate"
    return ranges.where(~is_funding | F.col("trade_type").isin(*FUTURES_MARKETS))


def fetch(
    api: Api,
    data_type: str,
    ranges: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame] = lambda fetched: fetched,
    per_range: bool = False,
) -> FillResult:
    """Fetch ranges of one data type, deduplicating per series, or per range if `per_range`."""
    requested = checkpoint_and_count(ranges.select(RANGE_KEY))
    fetched = filter_fn(
        checkpoint(
            deduplicate_entries(fetch_ranges(api, data_type, requested), per_range)
        )
    )
    endpoint = ENDPOINTS[data_type]
    fields = F.struct(
        *(or_blank(endpoint.text(name)).alias(name) for name in endpoint.fields)
    )

    aggregations = {
        "rows_filled": F.count("entry_id"),
        "last_ts": ms_to_micros(F.max("time_ms")),
        "value_sum": F.sum(as_number(endpoint.text(_SUM_COLUMN_BY_TYPE[data_type]))),
        "error": F.min("error"),
    }
    status = (
        F.when(F.col("rows_filled") > 0, "filled")
        .when(F.col("error").isNotNull(), "failed")
        .otherwise("empty")
    )
    outcomes = aggregate_by_key(
        fetched.unionByName(requested.rows, allowMissingColumns=True),
        RANGE_KEY,
        aggregations,
    )
    status_counts = count_by_value("status", ["filled", "failed", "empty"])
    return FillResult(
        ranges=checkpoint_and_log(
            f"fill {data_type}", outcomes.withColumn("status", status), status_counts
        ),
        rows=fetched.where(F.col("error").isNull()).select(
            *RANGE_KEY,
            "entry_id",
            "time_ms",
            day_of(ms_to_micros("time_ms")).alias("file_date"),
            fields.alias("fields"),
        ),
    )


def _csv_line(values: Column) -> Column:
    """Join values into a CSV line, replacing embedded delimiters because data files are unquoted."""
    return F.array_join(
        F.transform(values, lambda value: F.translate(value, ",\r\n", ";;;")), ","
    )


def _to_csv_lines(rows: DataFrame, data_type: str) -> DataFrame:
    endpoint = ENDPOINTS[data_type]
    return rows.withColumn("frequency", F.lit("daily")).select(
        paths.backfill_path("file_date").alias("path"),
        endpoint.identity_of(f"fields.{endpoint.identity}").alias("event"),
        _csv_line(F.array("fields.*")).alias("line"),
    )


def _write_new_backfills(rows: DataFrame, mirror: Mirror, data_type: str) -> DataFrame:
    return write_backfills(
        _to_csv_lines(rows, data_type), mirror.root, list(ENDPOINTS[data_type].fields)
    )


def merge_backfills(rows: DataFrame, mirror: Mirror, data_type: str) -> DataFrame:
    """Upsert fetched rows into the backfill files and return the files written."""
    endpoint = ENDPOINTS[data_type]
    new_lines = first_per_key(
        _to_csv_lines(rows, data_type), ["event", "path"], desc_nulls_last_order("line")
    )
    affected_files = semi_join(
        mirror.files().where("is_backfill"), _to_csv_lines(rows, data_type), ["path"]
    )
    # `read_rows` materializes the contents, so the source files can safely be overwritten.
    existing_lines = read_rows(
        affected_files.select("path", "root", "size"), list(endpoint.fields)
    ).select(
        "path",
        endpoint.identity_of(endpoint.identity).alias("event"),
        _csv_line(F.array(*map(or_blank, endpoint.fields))).alias("line"),
    )
    retained_lines = existing_lines.join(new_lines, ["event", "path"], "left_anti")
    return write_backfills(
        new_lines.unionByName(retained_lines), mirror.root, list(endpoint.fields)
    )


def _persist_fill_result(
    filled: FillResult, written: DataFrame, mirror: Mirror, lake: Lake, as_of: datetime
) -> None:
    mirror.record(written.withColumn("modified", instant(as_of)))
    log_ranges(filled.ranges, lake, as_of)


def log_ranges(ranges: DataFrame, lake: Lake, as_of: datetime) -> None:
    """Log a 'filled' event for each range with rows, and a dead letter for each with an error."""
    row_count = F.col("rows_filled")
    message = F.format_string("filled %d %s rows", row_count, "data_type")
    details = [
        "data_type",
        "bar_interval",
        "start_ms",
        "end_ms",
        row_count.alias("row_count"),
    ]
    first_day = day_of(ms_to_micros("start_ms"))
    filled_ranges = ranges.where(row_count > 0).withColumn("data_date", first_day)
    events = lineage.create_events(filled_ranges, "filled", as_of, message, details)

    failed_ranges = ranges.where(F.col("error").isNotNull()).withColumn(
        "frequency", F.lit("daily")
    )
    error_message = F.format_string(
        "%d to %d got %d rows: %s", "start_ms", "end_ms", row_count, "error"
    )
    dead_letters = failed_ranges.withColumns(
        {"path": paths.series_folder(), "error": error_message}
    )
    together(
        lake.spark,
        lambda: lake.log_own_events(events, as_of),
        lambda: lake.log_failures(dead_letters, "gap_fill", as_of),
    )


def write_backfills(lines: DataFrame, root: str, header: Sequence[str]) -> DataFrame:
    """Write one CSV per `path`, with a header and a SHA-256 sidecar; return the files written."""

    def write_csv(
        folder: Folder, path: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        digest = hashlib.sha256()
        with folder.create(path) as stream:
            line_batches = (batch["line"].to_pylist() for batch in batches)
            for rows in chain([[",".join(header)]], line_batches):
                chunk = "\n".join([*rows, ""]).encode()
                digest.update(chunk)
                stream.write(chunk)
            size = stream.tell()
        checksum_line = f"{digest.hexdigest()}  {path.rpartition('/')[2]}\n".encode()
        with folder.create(path + CHECKSUM_SUFFIX) as stream:
            stream.write(checksum_line)
        yield path, size
        yield path + CHECKSUM_SUFFIX, len(checksum_line)

    return write_files(lines, root, ["event"], write_csv)
