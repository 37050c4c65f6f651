"""Candle resampling, deduplication and point-in-time lookups."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import lookup
from marketlake.functions.epochs import DAY, day_of, floor_div, floor_to, micros
from marketlake.functions.intervals import (
    FIXED_INTERVALS,
    INTERVAL_MICROS,
    interval_micros,
)
from marketlake.markets import TRUSTED_SOURCES, require_one_of
from marketlake.operators.ordering import first_per_key, desc_nulls_last_order
from marketlake.schemas import CANDLE_SERIES_KEY, INSTRUMENT_KEY, OHLCV

CANDLE_KEY = ["ts_event", *CANDLE_SERIES_KEY]

# The Unix epoch fell on a Thursday.
_FIRST_MONDAY = 4 * DAY


def source_priority_order() -> list[Column]:
    """Return sort keys for `source` priority: archive, API, live feed, then any others by name."""
    ranks = {source: rank for rank, source in enumerate(TRUSTED_SOURCES)}
    return [F.coalesce(lookup(ranks, "source"), F.lit(len(ranks))), F.col("source")]


def filter_by_interval(klines: DataFrame, interval: str) -> DataFrame:
    """Return the candles of the given interval that have a non-null open time."""
    return klines.where(
        (F.col("bar_interval") == interval) & F.col("ts_event").isNotNull()
    )


def hourly_closes(klines: DataFrame) -> DataFrame:
    """Return the most recently ingested positive `close` per market, symbol and hour."""
    valid_candles = filter_by_interval(klines, "1h").where(F.col("close") > 0)
    order = desc_nulls_last_order("ingested_at", "close")
    latest = first_per_key(valid_candles, ["ts_event", *INSTRUMENT_KEY], order)
    return latest.select(*INSTRUMENT_KEY, "ts_event", "close")


def daily_ohlcv(klines: DataFrame, interval: str = "1h") -> DataFrame:
    """Aggregate candles of the given interval into daily candles per symbol.

    Nulls are ignored. If a candle has multiple versions, the most recently ingested one supplies
    the open or close, but every version contributes to the volume.
    """

    def last_non_null(sort_key: Column, name: str) -> Column:
        version = F.when(
            F.col(name).isNotNull(), F.struct(sort_key, "ingested_at", name)
        )
        return F.max(version)[name].alias(name)

    return (
        filter_by_interval(klines, interval)
        .groupBy(day_of("ts_event").alias("trade_date"), "symbol", "trade_type")
        .agg(
            last_non_null(-F.col("ts_event"), "open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            last_non_null(F.col("ts_event"), "close"),
            F.sum("volume").alias("volume"),
        )
    )


def get_latest_candles(klines: DataFrame) -> DataFrame:
    """Return the most recently ingested version of the latest candle in each series."""
    order = desc_nulls_last_order("ts_event", "ingested_at", "close", "volume")
    latest = first_per_key(klines, ["symbol", "trade_type", "bar_interval"], order)
    return latest.select(
        *CANDLE_SERIES_KEY, "ts_event", "close", "volume", "ingested_at"
    )


def resample(klines: DataFrame, target_intervals: Mapping[str, str]) -> DataFrame:
    """Downsample candles; `target_intervals` maps each source interval to its target interval.

    Buckets align to midnight, and weeks to Monday. Rows with a null timestamp or OHLCV value are
    dropped, and the rest are deduplicated to the most recently ingested version. `is_complete`
    indicates whether a bucket contains all expected candles.
    """
    for source, target in target_intervals.items():
        require_one_of("interval", source, FIXED_INTERVALS)
        require_one_of("target interval", target, FIXED_INTERVALS)
        if INTERVAL_MICROS[target] % INTERVAL_MICROS[source]:
            raise ValueError(f"{target} is no multiple of {source}")
    valid_candles = klines.where(F.col("bar_interval").isin(*target_intervals)).dropna(
        subset=["ts_event", *OHLCV]
    )
    bucket_widths = {
        source: INTERVAL_MICROS[target] for source, target in target_intervals.items()
    }
    bucket_width = lookup(bucket_widths, "bar_interval")
    bucket_start = (
        floor_to(F.col("ts_event") - _FIRST_MONDAY, bucket_width) + _FIRST_MONDAY
    )
    buckets = (
        first_per_key(
            valid_candles, CANDLE_KEY, desc_nulls_last_order("ingested_at", *OHLCV)
        )
        .groupBy(*CANDLE_SERIES_KEY, bucket_start.alias("bucket_start"))
        .agg(
            F.min_by("open", "ts_event").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts_event").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bar_count"),
        )
    )
    return buckets.select(
        *CANDLE_SERIES_KEY,
        lookup(target_intervals, "bar_interval").alias("target_interval"),
        "bucket_start",
        *OHLCV,
        "bar_count",
        (F.col("bar_count") * interval_micros() == bucket_width).alias("is_complete"),
    )


def get_point_in_time_candles(
    klines: DataFrame,
    start: datetime,
    end: datetime,
    step: timedelta = timedelta(days=1),
    interval: str = "1h",
) -> DataFrame:
    """Return each symbol's latest available candle as of each `decision_ts` from `start` to `end`.

    A row is available once its candle has closed and it has been ingested, so later corrections
    cannot introduce look-ahead bias. To avoid a range join, each row is assigned to the first
    decision time at which it is available, and the latest row is forward-filled until superseded.
    """
    start_micros = micros(start)
    step_micros = step // timedelta(microseconds=1)
    last_decision = (micros(end) - start_micros) // step_micros
    available_at = F.greatest(
        "ingested_at", F.col("ts_event") + INTERVAL_MICROS[interval]
    )
    first_decision = F.greatest(
        floor_div(available_at - start_micros + (step_micros - 1), step_micros),
        F.lit(0),
    )
    candidates = (
        filter_by_interval(klines, interval)
        .withColumn("decision", first_decision)
        .where(F.col("close").isNotNull() & (F.col("decision") <= last_decision))
    )
    version_cols = ["ts_event", "ingested_at", "close"]
    latest_per_decision = first_per_key(
        candidates,
        ["symbol", "trade_type", "decision"],
        desc_nulls_last_order(*version_cols),
    )
    window = Window.partitionBy(INSTRUMENT_KEY).orderBy("decision")
    valid_until = F.coalesce(F.lead("decision").over(window) - 1, F.lit(last_decision))
    return (
        latest_per_decision.withColumn(
            "best", F.max(F.struct(version_cols)).over(window)
        )
        .withColumn("until", valid_until)
        .select(
            *INSTRUMENT_KEY,
            "best",
            F.explode(F.sequence("decision", "until")).alias("decision"),
        )
        .select(
            *INSTRUMENT_KEY,
            (F.col("decision") * step_micros + start_micros).alias("decision_ts"),
            "best.ts_event",
            "best.close",
            "best.ingested_at",
        )
    )
