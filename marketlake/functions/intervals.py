"""Candle interval labels and their durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.columns import ColumnOrName, as_column, lookup
from marketlake.functions.epochs import DAY, HOUR, MILLISECOND, MINUTE, SECOND

# The monthly interval is 1M in the API and 1mo in the archive. Its nominal duration is 30 days.
API_MONTH_INTERVAL = "1M"
MONTH_INTERVALS = (API_MONTH_INTERVAL, "1mo")
FIXED_INTERVALS = tuple("1s 1m 3m 5m 15m 30m 1h 2h 4h 6h 8h 12h 1d 3d 1w".split())

_UNIT_MICROS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY, "w": 7 * DAY}

INTERVAL_MICROS = {
    **{label: int(label[:-1]) * _UNIT_MICROS[label[-1]] for label in FIXED_INTERVALS},
    **dict.fromkeys(MONTH_INTERVALS, 30 * DAY),
}


def is_known_interval(label: ColumnOrName = "bar_interval") -> Column:
    """Check whether the label is an interval that the exchange supports."""
    return as_column(label).isin(*INTERVAL_MICROS)


def interval_micros(label: ColumnOrName = "bar_interval") -> Column:
    """Return the interval's duration in microseconds, or null if the label is unknown."""
    return lookup(INTERVAL_MICROS, label)


def interval_ms(label: ColumnOrName = "bar_interval") -> Column:
    """Return the interval's duration in milliseconds, or null if the label is unknown."""
    return F.call_function("div", interval_micros(label), F.lit(MILLISECOND))
