"""Features for research and backtests. Only columns documented as labels use future data."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.epochs import DAY, HOUR, floor_to
from marketlake.functions.intervals import INTERVAL_MICROS
from marketlake.functions.statistics import stable_stddev
from marketlake.operators.candles import hourly_closes
from marketlake.operators.ordering import (
    asof_join,
    first_per_key,
    desc_nulls_last_order,
    with_bounded_window_columns,
)
from marketlake.schemas import CANDLE_SERIES_KEY, INSTRUMENT_KEY


def vwap_volatility(klines_df: DataFrame) -> DataFrame:
    """Compute the hourly VWAP and standard deviation of closes for each sub-hourly series."""
    sub_hourly_intervals = [
        interval for interval, duration in INTERVAL_MICROS.items() if duration < HOUR
    ]
    candles_df = with_hour_start(
        klines_df.where(F.col("bar_interval").isin(sub_hourly_intervals))
    )
    return candles_df.groupBy(*CANDLE_SERIES_KEY, "hour_start").agg(
        *price_feature_aggregates()
    )


def price_feature_aggregates() -> list[Column]:
    close, volume = F.col("close"), F.col("volume")
    priced_volume = F.sum(F.when(close.isNotNull(), volume))
    return [
        F.count("*").alias("bar_count"),
        F.try_divide(F.sum(volume * close), priced_volume).alias("vwap"),
        stable_stddev(close).alias("volatility"),
    ]


def with_hour_start(df: DataFrame) -> DataFrame:
    """Drop rows with a null `ts_event` and add `hour_start`, the time truncated to the hour."""
    timestamped_df = df.where(F.col("ts_event").isNotNull())
    return timestamped_df.withColumn("hour_start", floor_to("ts_event", HOUR))


def value_at_offset(col_name: str, window: WindowSpec, offset: int) -> Column:
    """Return the column's value at an exact range `offset` in the window, or null if absent."""
    return F.max(col_name).over(window.rangeBetween(offset, offset))


def lagged_price_features(klines_df: DataFrame) -> DataFrame:
    """Compute returns, rolling 24-hour statistics and the `next_return` label per hourly close.

    Lags are time-based, not row-based, so a missing candle yields null instead of a wrong return.
    """
    close = F.col("close")

    def build_features(window: WindowSpec) -> dict[str, Column]:
        window_24h = window.rangeBetween(1 - DAY, 0)
        return {
            "return_1h": close / value_at_offset("close", window, -HOUR) - 1,
            "return_24h": close / value_at_offset("close", window, -DAY) - 1,
            "bars_24h": F.count("*").over(window_24h),
            "mean_24h": F.avg(close).over(window_24h),
            "deviation_24h": stable_stddev(close, window_24h),
            "next_return": value_at_offset("close", window, HOUR) / close - 1,
        }

    closes_df = hourly_closes(klines_df)
    return with_bounded_window_columns(
        closes_df,
        INSTRUMENT_KEY,
        "ts_event",
        build_features,
        block=8 * DAY,
        before=DAY,
        after=HOUR,
    )


def deduplicate_funding_rates(funding_df: DataFrame) -> DataFrame:
    """Keep the most recently ingested `funding_rate` for each market, symbol and timestamp."""
    valid_df = funding_df.where("ts_event IS NOT NULL AND funding_rate IS NOT NULL")
    order_by = desc_nulls_last_order("ingested_at", "funding_rate")
    latest_df = first_per_key(valid_df, ["ts_event", *INSTRUMENT_KEY], order_by)
    return latest_df.select(*INSTRUMENT_KEY, "ts_event", "funding_rate")


def funding_features(funding_df: DataFrame, klines_df: DataFrame) -> DataFrame:
    """Compute the rolling 7-day mean rate and the payment per unit held for each funding event.

    The payment is priced at the last closed hourly candle, using an as-of join with a one-day
    tolerance.
    """
    week = 7 * DAY

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        window_7d = window.rangeBetween(1 - week, 0)
        return {
            "events_7d": F.count("*").over(window_7d),
            "mean_rate_7d": F.avg("funding_rate").over(window_7d),
        }

    rates_df = deduplicate_funding_rates(funding_df)
    events_df = with_bounded_window_columns(
        rates_df,
        INSTRUMENT_KEY,
        "ts_event",
        build_rolling_stats,
        block=4 * week,
        before=week,
    )
    closes_df = hourly_closes(klines_df).select(
        *INSTRUMENT_KEY,
        (F.col("ts_event") + HOUR).alias("ts_event"),
        F.col("ts_event").alias("candle_ts"),
        F.col("close").alias("last_close"),
    )
    priced_df = asof_join(
        events_df, closes_df, INSTRUMENT_KEY, "ts_event", tolerance=DAY
    )
    return priced_df.withColumn(
        "payment_per_unit", F.col("funding_rate") * F.col("last_close")
    )
