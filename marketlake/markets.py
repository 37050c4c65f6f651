"""Exchange market and data type constants, and the `Selection` filter that scopes a job."""

from collections.abc import Collection, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.joins import adaptive_join
from marketlake.session import BoundedDataFrame, checkpoint_and_count

EXCHANGE = "exch"

# Spot, futures settled in the quote asset, and futures settled in the base asset.
MARKETS = ("spot", "um", "cm")
FUTURES_MARKETS = ("um", "cm")
MARKET_FOLDERS = {"spot": "spot", "um": "futures/um", "cm": "futures/cm"}
MARKET_LABELS = {
    "spot": EXCHANGE,
    "um": f"{EXCHANGE}-futures",
    "cm": f"{EXCHANGE}-delivery",
}

FREQUENCIES = ("daily", "monthly")
CONTRACT_TYPES = ("perpetual", "delivery")

# The archive's data types. Only the candle types are published per interval.
CANDLE_TYPES = ("klines", "indexPriceKlines", "markPriceKlines", "premiumIndexKlines")
EVENT_TYPES = (
    "aggTrades",
    "trades",
    "fundingRate",
    "bookDepth",
    "bookTicker",
    "metrics",
    "liquidationSnapshot",
)
DATA_TYPES = CANDLE_TYPES + EVENT_TYPES

# The data types that have a table in the lake. The others are only mirrored as files.
STORED_TYPES = ("klines", "aggTrades", "trades", "fundingRate")

# Sources of stored rows, in priority order (most trusted first).
TRUSTED_SOURCES = ("archive", "api_filled", "ws_stream")

ALL_INTERVALS = "*"


def require_one_of(
    name: str, value: str | None, allowed: Collection[str | None]
) -> None:
    """Raise a `ValueError` listing the valid choices if `value` is not in `allowed`."""
    if value not in allowed:
        choices = ", ".join(choice for choice in allowed if choice)
        raise ValueError(f"{name} must be one of {choices}; got {value!r}")


def create_markets_df(spark: SparkSession) -> DataFrame:
    """Return one `trade_type` row per market, for reports that must include empty markets."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(MARKETS))).alias("trade_type")
    )


@dataclass(frozen=True)
class Selection:
    """A filter on the series that a job processes. Fields set to None match everything.

    Candle data types require an `interval`, because selecting all intervals by accident is
    expensive; pass `ALL_INTERVALS` to opt in. `among` is an allowlist DataFrame of series, or just
    symbols, that is semi-joined on all of its columns.
    """

    market: str | None = None
    frequency: str | None = None
    data_type: str | None = None
    symbols: Sequence[str] | None = None
    interval: str | None = None
    among: DataFrame | None = None

    def __post_init__(self) -> None:
        require_one_of("market", self.market, (None, *MARKETS))
        require_one_of("frequency", self.frequency, (None, *FREQUENCIES))
        require_one_of("data type", self.data_type, (None, *DATA_TYPES))
        if isinstance(self.symbols, str):
            raise TypeError("symbols must be a list of names, not one string")
        if self.data_type in CANDLE_TYPES and not self.interval:
            raise ValueError(f"{self.data_type} needs an interval")
        if self.data_type in EVENT_TYPES and self.interval:
            raise ValueError(f"{self.data_type} takes no interval")

    @property
    def names_symbols(self) -> bool:
        """Whether symbols are specified explicitly, so symbol discovery can be skipped."""
        return self.symbols is not None or self.among is not None

    @property
    def markets(self) -> Sequence[str]:
        """The selected market, or all markets if none is set."""
        return [self.market] if self.market else MARKETS

    def at_frequency(self, frequency: str | None) -> "Selection":
        """Return a copy with the given file frequency (None for any), reusing a cached `listed`."""
        require_one_of("frequency", frequency, (None, *FREQUENCIES))
        updated = copy(self)
        object.__setattr__(updated, "frequency", frequency)
        return updated

    def series(self, spark: SparkSession) -> DataFrame:
        """Return one row per explicitly selected series, whether or not it has any data."""
        if self.data_type is None or self.interval == ALL_INTERVALS:
            raise ValueError("name one data type, and one interval if it has intervals")
        if self.among is not None:
            symbols_df = self.among
        elif self.symbols is not None:
            symbol_array = F.lit(list(self.symbols)).cast("array<string>")
            symbols_df = spark.range(1, numPartitions=1).select(
                F.explode(symbol_array).alias("symbol")
            )
        else:
            raise ValueError("name the symbols")
        if "trade_type" not in symbols_df.columns:
            symbols_df = symbols_df.withColumn(
                "trade_type", F.explode(F.lit(list(MARKETS)))
            )
        series = symbols_df.select(
            "trade_type",
            F.lit(self.data_type).alias("data_type"),
            "symbol",
            F.lit(self.interval or "").alias("bar_interval"),
        )
        return replace(self, among=None).apply(series).distinct()

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the selected rows. Fields with no matching column in `df` are ignored."""
        filters = {
            "trade_type": self.market,
            "frequency": self.frequency,
            "data_type": self.data_type,
            "bar_interval": None if self.interval == ALL_INTERVALS else self.interval,
        }
        input_columns = df.columns
        for column, value in filters.items():
            if value and column in input_columns:
                df = df.where(F.col(column) == value)
        if self.symbols is not None:
            df = df.where(F.col("symbol").isin(list(self.symbols)))
        if self.among is not None:
            df = adaptive_join(df, self.listed, self.among.columns, "left_semi").select(
                input_columns
            )
        return df

    @cached_property
    def listed(self) -> BoundedDataFrame:
        """The `among` DataFrame, checkpointed and counted on first access."""
        return checkpoint_and_count(self.among)


SELECT_ALL = Selection()
