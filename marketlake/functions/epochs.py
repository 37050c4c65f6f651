"""UTC time arithmetic on epoch integers, independent of the session's time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.columns import ColumnOrName, as_column
from marketlake.functions.text import as_integer

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

HOUR_MS = HOUR // MILLISECOND
DAY_MS = DAY // MILLISECOND

# Source files use milliseconds or microseconds; values at or above this threshold are microseconds.
MIN_EPOCH_MICROS = 10**15

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def to_epoch_ms(moment: datetime) -> int:
    """Convert a datetime to epoch milliseconds."""
    return micros(moment) // MILLISECOND


def utc_date(moment: datetime) -> date:
    """Return the UTC date of a datetime."""
    return _EPOCH.date() + timedelta(days=micros(moment) // DAY)


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(micros(moment)))


def lookback_start(moment: datetime, days: int | None) -> datetime | None:
    """Return the start of the lookback window, or None if `days` is None."""
    return None if days is None else moment - timedelta(days=days)


def ms_to_micros(time_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to microseconds, returning null instead of failing on overflow."""
    return F.try_multiply(time_ms, F.lit(MILLISECOND))


def parse_epoch(text: ColumnOrName) -> Column:
    """Parse an epoch field to microseconds. The unit is inferred per value, as files mix both."""
    value = as_integer(text)
    return F.try_multiply(
        value, F.when(value < MIN_EPOCH_MICROS, MILLISECOND).otherwise(1)
    )


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an explicit offset, returning null for any other text."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp_ltz"))


def floor_to(value: ColumnOrName, step: Column | int) -> Column:
    """Round `value` down to a multiple of `step`."""
    value = as_column(value)
    return value - F.pmod(value, step)


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def day_of(time: ColumnOrName) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(time, DAY).cast("int"))


def day_start_ms(day: ColumnOrName) -> Column:
    """Return the start of a UTC day in epoch milliseconds."""
    return F.unix_date(day).cast("bigint") * DAY_MS


def format_iso_seconds(time: ColumnOrName) -> Column:
    """Format epoch microseconds in UTC, like 2024-01-05T03:04:05, without fraction or offset."""
    since_midnight = F.pmod(time, DAY)
    time_parts = (
        F.lpad((F.floor(since_midnight / unit) % 60).cast("string"), 2, "0")
        for unit in (HOUR, MINUTE, SECOND)
    )
    return F.concat(
        day_of(time).cast("string"), F.lit("T"), F.concat_ws(":", *time_parts)
    )


def iso_instant(time: ColumnOrName) -> Column:
    """Format epoch microseconds as ISO 8601 with an offset and, if nonzero, a 6-digit fraction."""
    fraction = F.pmod(time, SECOND)
    fraction_str = F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    return F.concat(
        format_iso_seconds(time),
        F.when(fraction > 0, fraction_str).otherwise(""),
        F.lit("+00:00"),
    )


def add_months_micros(time: ColumnOrName, months: Column | int) -> Column:
    """Add calendar months, keeping the time of day and clamping to a shorter month's last day."""
    day = F.add_months(day_of(time), months)
    return F.try_add(ms_to_micros(day_start_ms(day)), F.pmod(time, DAY))
