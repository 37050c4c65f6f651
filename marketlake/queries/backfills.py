"""Queries that decode API responses and use them to backfill gaps."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketlake.markets import ALL_INTERVALS, Selection
from marketlake.plans import (
    backfill,
    candle_loads,
    completing,
    filling,
    request_planning,
)
from marketlake.plans.backfill import HOURLY_CANDLES, Exchange
from marketlake.queries.snapshot import AS_OF, Snapshot, read_table
from marketlake.schemas import CANDLE_SERIES_KEY, INSTRUMENT_KEY
from marketlake.session import make_scratch_path
from marketlake.sources import responses
from marketlake.storage.mirror import Mirror

FUNDING_RANGE = (datetime(2024, 1, 25, tzinfo=UTC), datetime(2024, 2, 2, 8, tzinfo=UTC))


def decode_rest_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the recorded candles with prices as strings, dead-lettering invalid responses."""
    snapshot = Snapshot(spark, folder)
    responses_df = snapshot.table("api_responses")
    snapshot.lake().log_failures(
        responses.build_dead_letters(responses_df, "klines"), "decode", AS_OF
    )
    return responses.decode_candles(responses_df).drop("fetched_at")


def decode_rest_agg_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the aggregate trades in the recorded responses into string fields."""
    return responses.decode_agg_trades(read_table(spark, folder, "api_responses"))


def decode_rest_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the funding events in the recorded responses into string fields."""
    return responses.decode_funding_rates(read_table(spark, folder, "api_responses"))


def fill_kline_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing days in the mirrored candle series and return the result for each gap."""
    selection = Selection(None, "daily", "klines", interval=ALL_INTERVALS)
    gaps_df = _fill_gaps(Snapshot(spark, folder), selection).ranges
    metric_exprs = ["rows_filled", "value_sum AS volume", "status"]
    return gaps_df.selectExpr(*CANDLE_SERIES_KEY, "start_ms", "end_ms", *metric_exprs)


def fill_lake_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing candle, trade and funding days in the lake; return each gap's result."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("klines", "trades", "funding")
    metric_exprs = ["rows_filled AS rows_added", "last_ts", "value_sum", "status"]
    return filling.fill_lake_gaps(snapshot.api(), lake, AS_OF).selectExpr(
        *filling.RANGE_KEY, *metric_exprs
    )


def fill_agg_trade_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing days in the mirrored aggregate-trade series and return the trades written."""
    fill_result = _fill_gaps(
        Snapshot(spark, folder), Selection(None, "daily", "aggTrades")
    )
    string_fields = (
        "price",
        "quantity",
        "first_trade_id",
        "last_trade_id",
        "is_buyer_maker",
    )
    return fill_result.rows.selectExpr(
        *INSTRUMENT_KEY,
        "entry_id AS agg_trade_id",
        "time_ms AS transact_time",
        "file_date",
        *(f"fields.{name}" for name in string_fields),
    )


def _fill_gaps(snapshot: Snapshot, selection: Selection) -> filling.FillResult:
    mirror = snapshot.mirror(selection)
    return filling.fill_gaps(snapshot.api(), mirror, snapshot.lake(), AS_OF, selection)


def fill_funding_range(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill `FUNDING_RANGE` for each symbol with recorded funding; return the events written."""
    snapshot = Snapshot(spark, folder)
    api = snapshot.api()
    instruments_df = (
        api.recorded.where("endpoint = 'fundingRate'").select(INSTRUMENT_KEY).dropna()
    )
    selection = Selection(data_type="fundingRate", among=instruments_df)
    mirror = Mirror(spark, make_scratch_path(spark, "mirror"))
    fill_result = filling.fill_range(
        api, mirror, snapshot.lake(), AS_OF, selection, *FUNDING_RANGE
    )
    return fill_result.rows.selectExpr(
        *INSTRUMENT_KEY,
        "time_ms AS funding_time",
        "file_date",
        "fields.symbol AS reported_symbol",
        "fields.funding_rate",
        "fields.mark_price",
    )


def complete_partial_days(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill one mirror a day before `AS_OF` and again at `AS_OF`; return the fetched ranges."""
    snapshot = Snapshot(spark, folder)
    mirror = snapshot.mirror(Selection(frequency="daily"))
    lake = snapshot.lake()
    metric_exprs = ["rows_filled AS rows_fetched", "rows_new", "value_sum AS volume"]
    first_run_df, second_run_df = (
        completing.fill_uncovered_ranges(
            snapshot.api(), mirror, lake, as_of
        ).selectExpr(
            f"{run_number} AS run",
            *filling.RANGE_KEY,
            *metric_exprs,
            "error IS NOT NULL AS failed",
        )
        for run_number, as_of in enumerate([AS_OF - timedelta(days=1), AS_OF], 1)
    )
    return first_run_df.union(second_run_df)


def plan_api_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the API requests for the lake's missing candle days, each with its scheduled minute."""
    return request_planning.plan_requests(
        Snapshot(spark, folder).lake("klines"), AS_OF
    ).requests


def heal_kline_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the lake's candle gaps from the API; report the gaps and amount filled per series."""
    snapshot = Snapshot(spark, folder)
    return candle_loads.fill_candle_gaps(snapshot.api(), snapshot.lake("klines"), AS_OF)


def historical_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job for all hourly candle series in the bucket; return results per symbol."""
    snapshot = Snapshot(spark, folder)
    mirror = snapshot.mirror(HOURLY_CANDLES)
    return backfill.backfill(_build_exchange(snapshot), mirror, snapshot.lake(), AS_OF)


def backfill_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the symbols selected for a bulk backfill: the first ten parseable ones per market."""
    return backfill.choose_symbols(
        read_table(spark, folder, "listing_pages"), HOURLY_CANDLES
    )


def bulk_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job for the first ten listed symbols per market and return their results."""
    snapshot = Snapshot(spark, folder)
    exchange = _build_exchange(snapshot)
    mirror = snapshot.mirror(HOURLY_CANDLES)
    results_df = backfill.bulk_backfill(exchange, mirror, snapshot.lake(), AS_OF)
    count_columns = ["gaps_detected", "gaps_filled", "rows_sunk"]
    return results_df.select(
        "trade_type", "position", "symbol", "status", *count_columns, "healthy"
    )


def _build_exchange(snapshot: Snapshot) -> Exchange:
    return Exchange(
        snapshot.table("listing_pages"), snapshot.table("remote_files"), snapshot.api()
    )
