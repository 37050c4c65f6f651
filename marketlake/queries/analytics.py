"""Analytics queries over the lake: candles, features, market comparisons, models and exports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.markets import Selection
from marketlake.models import tiers, trade_side, volatility
from marketlake.operators import candles, cross_market, order_book, trades
from marketlake.plans import serving
from marketlake.queries.snapshot import AS_OF, Snapshot, read_table
from marketlake.schemas import OHLCV
from marketlake.session import make_scratch_path
from marketlake.sources import feeds, responses
from marketlake.storage import exports

BACKTEST_WINDOW = (
    datetime(2024, 1, 20, 6, tzinfo=UTC),
    datetime(2024, 2, 1, 18, tzinfo=UTC),
)
FIRST_DECISION = datetime(2023, 12, 1, 12, tzinfo=UTC)
RANGE_FORECAST_TRAIN_UNTIL = datetime(2024, 1, 30, tzinfo=UTC)
TRADE_SIDE_CUTOFF = datetime(2024, 2, 1, tzinfo=UTC)
RESAMPLE_INTERVALS = {"1m": "15m", "5m": "15m", "15m": "4h", "1h": "4h", "1d": "1w"}

CROSS_MARKET_REPORT_SQL = """
    WITH per_market AS (
        SELECT symbol, trade_type, avg(close) AS mean_close, count(*) AS market_rows
        FROM klines
        GROUP BY symbol, trade_type
    ),
    per_symbol AS (
        SELECT symbol, max(close) AS max_daily_close FROM daily_ohlcv GROUP BY symbol
    )
    SELECT symbol, trade_type, mean_close,
           sum(market_rows) OVER (PARTITION BY symbol) AS symbol_rows, max_daily_close
    FROM per_market LEFT JOIN per_symbol USING (symbol)
"""


def daily_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly candles into daily open, high, low, close and volume per symbol."""
    return candles.daily_ohlcv(read_table(spark, folder, "lake_klines"))


def latest_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest candle for each series."""
    return candles.get_latest_candles(read_table(spark, folder, "lake_klines"))


def lake_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run `CROSS_MARKET_REPORT_SQL` as a user query against the lake's views."""
    return serving.run_sql(
        Snapshot(spark, folder).lake("klines"), CROSS_MARKET_REPORT_SQL, AS_OF
    )


def resample_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Resample candles according to `RESAMPLE_INTERVALS` and flag whether each is complete."""
    return candles.resample(
        read_table(spark, folder, "lake_klines"), RESAMPLE_INTERVALS
    )


def klines_from_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Build hourly candles from individual trades."""
    hourly_candles = trades.candles_from_trades(
        read_table(spark, folder, "lake_trades")
    )
    return hourly_candles.withColumnRenamed("bar_start", "hour_start")


def point_in_time_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest known hourly candle as of noon each day."""
    klines = read_table(spark, folder, "lake_klines")
    return candles.get_point_in_time_candles(klines, FIRST_DECISION, AS_OF)


def vwap_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table of hourly VWAP and volatility."""
    return serving.refresh_vwap_features(Snapshot(spark, folder).lake("klines")).read()


def lagged_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table of lagged returns, rolling prices and the next hour's return."""
    return serving.refresh_price_features(Snapshot(spark, folder).lake("klines")).read()


def funding_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the funding feature table, with the weekly mean and last completed candle's close."""
    lake = Snapshot(spark, folder).lake("funding", "klines")
    return serving.refresh_funding_features(lake).read()


def spot_perpetual_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each perpetual's daily basis against spot, along with the funding paid."""
    snapshot = Snapshot(spark, folder)
    return cross_market.spot_perpetual_basis(
        *map(snapshot.table, ["lake_klines", "lake_funding"])
    )


def cross_venue_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gap between hourly close prices on other venues and on this exchange."""
    snapshot = Snapshot(spark, folder)
    venue_candles = responses.decode_venue_candles(snapshot.table("api_responses"))
    return cross_market.venue_price_gaps(venue_candles, snapshot.table("lake_klines"))


def liquid_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most traded plain USDT symbols per market and day."""
    snapshot = Snapshot(spark, folder)
    return cross_market.select_liquid_universe(
        *map(snapshot.table, ["lake_klines", "symbol_catalog"])
    )


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each symbol's hourly returns with those of the top 20 symbols in its market."""
    return cross_market.leader_correlations(read_table(spark, folder, "lake_klines"))


def spread_and_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly spread and top-of-book imbalance from the recorded best quotes."""
    quotes = feeds.decode_best_quotes(read_table(spark, folder, "stream_messages"))
    return order_book.spread_and_imbalance(quotes)


def order_book_depth_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table of levels, imbalance, slopes, prices and changes per snapshot."""
    snapshot = Snapshot(spark, folder)
    files = snapshot.inventory("depth_files")
    return serving.refresh_depth_features(files, snapshot.lake(), AS_OF).read()


def order_book_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly depth, width, concentration and imbalance from mirrored order-book files."""
    entries = order_book.depth_entries(Snapshot(spark, folder).inventory("local_files"))
    return order_book.depth_features(entries)


def order_book_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly resting notional near the mid price and its imbalance from depth snapshots."""
    bands = order_book.depth_bands(Snapshot(spark, folder).inventory("depth_files"))
    return order_book.liquidity_features(bands)


def depth_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the layout of each depth file in both mirrors, to identify files no feature uses."""
    snapshot = Snapshot(spark, folder)
    local_audit, depth_audit = (
        order_book.audit_depth_files(snapshot.inventory(name)).withColumn(
            "mirror", F.lit(name)
        )
        for name in ("local_files", "depth_files")
    )
    return local_audit.union(depth_audit)


def union_trade_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily coverage of the view that unions lake trades and vendor ticks."""
    snapshot = Snapshot(spark, folder)
    view = serving.register_trade_view(
        snapshot.lake("trades"), snapshot.table("external_ticks")
    )
    return trades.daily_coverage(view)


def trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of trade value per series."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return trades.value_quantiles(read_table(spark, folder, "lake_trades"), quantiles)


def distinct_trades_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct trade and symbol counts per market, by day and overall."""
    return trades.estimate_distinct_counts(read_table(spark, folder, "lake_trades"))


def volatility_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual hourly price ranges from `RANGE_FORECAST_TRAIN_UNTIL` onward."""
    return volatility.forecast_ranges(
        read_table(spark, folder, "lake_klines"), RANGE_FORECAST_TRAIN_UNTIL
    )


def infer_trade_side(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the side of unlabeled trades and of all trades from `TRADE_SIDE_CUTOFF` onward."""
    return trade_side.infer_sides(
        read_table(spark, folder, "lake_trades"), TRADE_SIDE_CUTOFF
    )


def cluster_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster symbols into three tiers by volatility and trading activity."""
    return tiers.cluster_symbols(read_table(spark, folder, "lake_klines"))


def export_backtest_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the hourly spot candles in `BACKTEST_WINDOW`."""
    lake = Snapshot(spark, folder).lake("klines")
    output_dir = make_scratch_path(spark, "slice")
    hourly_spot = Selection("spot", data_type="klines", interval="1h")
    exported = serving.export_slice(lake, output_dir, hourly_spot, *BACKTEST_WINDOW)
    return exported.select("symbol", "ts_event", *OHLCV, "source", "ingested_at")


def export_event_tape(spark: SparkSession, folder: str) -> DataFrame:
    """Export each symbol's candles, trades and funding events in replay order."""
    lake = Snapshot(spark, folder).lake("klines", "trades", "funding")
    return serving.export_event_tapes(lake, make_scratch_path(spark, "tapes"))


def export_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Export a candle file per symbol, interval and period, then read back and summarize each."""
    output_dir = make_scratch_path(spark, "candles")
    exports.export_candle_files(read_table(spark, folder, "lake_klines"), output_dir)
    group_cols = [
        "symbol",
        F.col("interval").alias("bar_interval"),
        F.col("date").alias("period"),
    ]
    exported = exports.read_candle_files(spark, output_dir)
    return exported.groupBy(group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("trade_type").alias("market_count"),
        F.min("ts_event").alias("first_ts"),
        F.max("ts_event").alias("last_ts"),
        F.sum("volume").alias("volume"),
    )
