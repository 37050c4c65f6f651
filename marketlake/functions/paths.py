"""The archive's folder layout and file naming conventions.

Files are stored at ``data/{market}/{frequency}/{data type}/{symbol}/[{interval}/][_filled/]{name}``.
The prefix up to and including the interval is the series folder. Any other path is unrecognised.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.columns import ColumnOrName, as_column, blank_to_null, lookup
from marketlake.functions.text import INTEGER_PATTERN, regexp_extract_or_null
from marketlake.markets import CANDLE_TYPES, EVENT_TYPES, FREQUENCIES, MARKET_FOLDERS

BACKFILL_FOLDER = "_filled/"
CHECKSUM_SUFFIX = ".CHECKSUM"
MARKER_SUFFIX = ".verified"
CONTROL_FILE_SUFFIX = ".aria2"

_FREQUENCY_FOLDER_PATTERN = (
    f"data/(?:{'|'.join(MARKET_FOLDERS.values())})/(?:{'|'.join(FREQUENCIES)})/"
)
_CANDLE_TYPE_PATTERN = f"(?:{'|'.join(CANDLE_TYPES)})"
_EVENT_TYPE_PATTERN = f"(?:{'|'.join(EVENT_TYPES)})"

DATA_TYPE_FOLDER_PATTERN = (
    f"^{_FREQUENCY_FOLDER_PATTERN}(?:{_CANDLE_TYPE_PATTERN}|{_EVENT_TYPE_PATTERN})/"
)
SERIES_FOLDER_PATTERN = f"^{_FREQUENCY_FOLDER_PATTERN}(?:{_CANDLE_TYPE_PATTERN}/[^/]+|{_EVENT_TYPE_PATTERN})/[^/]+/"
ARCHIVE_FILE_PATTERN = f"{SERIES_FOLDER_PATTERN}(?:{BACKFILL_FOLDER})?[^/]+"

_DAILY_FILE_PATTERN = r"-([0-9]{4}-[0-9]{2}-[0-9]{2})\.(?:zip|csv)"
_MONTHLY_FILE_PATTERN = r"-([0-9]{4}-[0-9]{2})\.(?:zip|csv)"


def matches_layout(path: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire path matches `pattern`, one of the layout patterns above."""
    return as_column(path).rlike(rf"{pattern}\z")


def split_archive_path(path: ColumnOrName) -> Column:
    """Split an archive path into segments, starting at the market."""
    return F.split(F.regexp_replace(path, "^data/(futures/)?", ""), "/")


def parse_series_columns(segments: ColumnOrName) -> dict[str, Column]:
    """Extract the five series columns from the output of `split_archive_path`."""
    market, frequency, data_type, symbol, interval = (
        F.get(segments, i) for i in range(5)
    )
    default_interval = F.when(data_type.isNotNull(), "")
    return {
        "trade_type": market,
        "frequency": frequency,
        "data_type": data_type,
        "symbol": symbol,
        "bar_interval": F.when(data_type.isin(*CANDLE_TYPES), interval).otherwise(
            default_interval
        ),
    }


def series_folder() -> Column:
    """Build the series folder path, with a trailing '/', from a row's five series columns."""
    market = lookup(MARKET_FOLDERS, "trade_type")
    subpath = F.concat_ws(
        "/", "frequency", "data_type", "symbol", blank_to_null("bar_interval")
    )
    return F.concat(F.lit("data/"), market, F.lit("/"), subpath, F.lit("/"))


def backfill_path(day: ColumnOrName) -> Column:
    """Build the path of the backfill file for a row's series on `day`."""
    label = F.coalesce(blank_to_null("bar_interval"), "data_type")
    name = F.concat_ws("-", "symbol", label, as_column(day).cast("string"))
    return F.concat(series_folder(), F.lit(BACKFILL_FOLDER), name, F.lit(".csv"))


def is_backfill(path: ColumnOrName) -> Column:
    """Check whether the file was backfilled from the API rather than copied from the archive."""
    return matches_layout(path, f"{SERIES_FOLDER_PATTERN}{BACKFILL_FOLDER}[^/]+")


def file_name(path: ColumnOrName) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def file_kind(path: ColumnOrName) -> Column:
    """Classify a file by its extension as 'checksum', 'zip', 'csv' or 'other'."""
    path = as_column(path)
    return (
        F.when(path.endswith(CHECKSUM_SUFFIX), "checksum")
        .when(path.endswith(".zip"), "zip")
        .when(path.endswith(".csv"), "csv")
        .otherwise("other")
    )


def parse_file_period(path: ColumnOrName) -> dict[str, Column]:
    """Parse `file_date` (daily files only) and the period's first and last day from a file name.

    All columns are null if the name contains no date or an invalid one.
    """
    name = file_name(path)
    day = F.regexp_extract(name, _DAILY_FILE_PATTERN, 1).try_cast("date")
    month = F.when(
        ~name.rlike(_DAILY_FILE_PATTERN),
        F.regexp_extract(name, _MONTHLY_FILE_PATTERN, 1).try_cast("date"),
    )
    return {
        "file_date": day,
        "period_start": F.coalesce(day, month),
        "period_end": F.coalesce(day, F.last_day(month)),
    }


def to_checksum_path(path: ColumnOrName) -> Column:
    """Return the path of a file's checksum sidecar."""
    return F.concat(path, F.lit(CHECKSUM_SUFFIX))


def strip_checksum_suffix(path: ColumnOrName) -> Column:
    """Convert a checksum sidecar's path to its data file's path, leaving other paths unchanged."""
    return F.regexp_replace(path, rf"\{CHECKSUM_SUFFIX}\z", "")


def to_marker_path(path: ColumnOrName, verified_at: ColumnOrName) -> Column:
    """Build the path of a ZIP's verification marker. `verified_at` is in epoch seconds."""
    return F.concat(
        path, F.lit("."), as_column(verified_at).cast("string"), F.lit(MARKER_SUFFIX)
    )


def marker_to_zip_path(path: ColumnOrName) -> Column:
    """Return the ZIP path for a marker, with or without a timestamp, or null for other paths."""
    return regexp_extract_or_null(
        path, rf"(?s)^(.*\.zip)(?:\.[^./]*)?\{MARKER_SUFFIX}\z"
    )


def parse_marker_timestamp(path: ColumnOrName) -> Column:
    """Parse a marker's timestamp in epoch seconds; null if absent or the path is not a marker."""
    return regexp_extract_or_null(
        path, rf"\.zip\.({INTEGER_PATTERN})\{MARKER_SUFFIX}\z"
    ).cast("bigint")
