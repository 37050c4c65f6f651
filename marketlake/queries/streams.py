"""Queries that replay recorded messages as a stream and return the final stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators import live_rows
from marketlake.plans import serving
from marketlake.queries.snapshot import AS_OF, Snapshot
from marketlake.schemas import CANDLE_SERIES_KEY, CANDLE_VALUES, INSTRUMENT_KEY
from marketlake.session import together
from marketlake.sources import feeds
from marketlake.storage.lake import Lake
from marketlake.streaming import derived_tables, feature_store, live_tables
from marketlake.streaming.runner import append_to_files


def stream_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Decode and return every live candle update."""
    snapshot = Snapshot(spark, folder)
    updates_df = feeds.decode_candle_updates(snapshot.feed("kline")).drop(
        "received_at", "event_ms"
    )
    return _materialize_stream(updates_df, snapshot.lake(), "candle_updates")


def stream_other_venue_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candles from other venues' live batches, normalized to the common schema."""
    snapshot = Snapshot(spark, folder)
    updates_df = feeds.decode_venue_candles(snapshot.feed("ohlcv"))
    return _materialize_stream(updates_df, snapshot.lake(), "venue_candle_updates")


def stream_klines_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live candle table, which keeps the latest update for each candle."""
    lake = _run_stream_job(Snapshot(spark, folder), live_tables.keep_candles, "kline")
    candles_df = lake.table("live_klines").read()
    return candles_df.select(
        *CANDLE_SERIES_KEY, "ts_event", *CANDLE_VALUES, "source", "ts_date"
    )


def stream_trades_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated live trade table."""
    lake = _run_stream_job(Snapshot(spark, folder), live_tables.keep_trades, "aggTrade")
    value_columns = ["price", "size", "side", "is_buyer_maker", "agg_trade_id", "rtype"]
    trades_df = lake.table("live_trades").read()
    return trades_df.select(
        *INSTRUMENT_KEY, "trade_id", "ts_event", *value_columns, "source", "ts_date"
    )


def stream_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live funding table, including the live-only index price and predicted rate."""
    lake = _run_stream_job(
        Snapshot(spark, folder), live_tables.keep_funding, "markPrice"
    )
    value_columns = ["ts_event", *feeds.MARK_PRICE_KEYS, "source", "ts_date"]
    return (
        lake.table("live_funding")
        .read()
        .select("message_id", *INSTRUMENT_KEY, *value_columns)
    )


def serve_live_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each series after overlaying live candles, trades and mark prices on stored data."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("klines", "trades", "funding")
    live_tables.keep_lake(snapshot.feed(), lake).awaitTermination()
    return live_rows.summarize_series(serving.union_all_series(lake))


def live_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream and return hourly features through a view registered before it started."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("klines", "trades")
    together(spark, lake.table("klines").adopt, lake.table("trades").adopt)
    serving.register_views(lake, AS_OF)
    features_df = spark.table("hourly_features")
    feature_store.keep_features(snapshot.feed(), lake).awaitTermination()
    return features_df


def stream_funding_with_last_price(spark: SparkSession, folder: str) -> DataFrame:
    """Join each live mark price to the last traded price in the preceding minute."""
    job = derived_tables.keep_marks_with_last_price
    lake = _run_stream_job(Snapshot(spark, folder), job, "markPrice", "ticker")
    return lake.table("marks_with_last_price").read().drop("slot")


def stream_trade_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate live trades into one-minute bars."""
    lake = _run_stream_job(
        Snapshot(spark, folder), derived_tables.keep_trade_bars, "aggTrade"
    )
    return lake.table("trade_bars").read().withColumnRenamed("slot", "minute_start")


def stream_feed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uptime sessions of each live feed."""
    lake = _run_stream_job(Snapshot(spark, folder), derived_tables.keep_feed_activity)
    return derived_tables.get_feed_sessions(lake)


def _run_stream_job(
    snapshot: Snapshot, job: Callable[[DataFrame, Lake], StreamingQuery], *channels: str
) -> Lake:
    lake = snapshot.lake()
    job(snapshot.feed(*channels), lake).awaitTermination()
    return lake


def _materialize_stream(rows: DataFrame, lake: Lake, name: str) -> DataFrame:
    append_to_files(rows, lake, name).awaitTermination()
    return lake.spark.read.schema(rows.schema).parquet(f"{lake.root}/{name}")
