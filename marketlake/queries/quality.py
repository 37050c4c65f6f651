"""Queries that check the lake and incoming data for gaps, anomalies and contract violations."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.markets import EXCHANGE
from marketlake.operators import anomalies, contracts, gaps, price_bands, silver
from marketlake.operators.contracts import DataContract, Rule
from marketlake.operators.inventory import build_series_inventory, select_loadable_files
from marketlake.plans import checks, health
from marketlake.queries.snapshot import AS_OF, Snapshot, read_table
from marketlake.schemas import CANDLE_SERIES_KEY, LAKE_SERIES_KEY, columns_of_type

VENDOR_TICK_CONTRACT = DataContract(
    source="external",
    market="spot",
    data_type="trades",
    schema={
        **columns_of_type("string", "exchange", "symbol", "tick_id", "side"),
        **columns_of_type("bigint", "tick_time", "local_tick_time", "sequence"),
        **columns_of_type("double", "price", "amount"),
    },
    keys=["exchange", "symbol", "tick_id"],
    nullable=["side", "local_tick_time", "sequence"],
    rules=[
        contracts.positive_rule("price"),
        contracts.nonnegative_rule("amount"),
        Rule("side_known", ["side"], lambda side: side.isin("buy", "sell")),
        Rule("captured_after", ["local_tick_time", "tick_time"], operator.ge),
    ],
)


def kline_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report empty prices and volumes, duplicate timestamps, missing days and outliers by series."""
    return checks.check_table(Snapshot(spark, folder).lake("klines"), "klines")


def track_health_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each candle series' issues before and after the incoming batch overwrites its days."""
    snapshot = Snapshot(spark, folder)
    return health.HealthTracker(snapshot.lake("klines")).load(
        snapshot.table("raw_klines"), AS_OF
    )


def trade_funding_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate timestamps and missing days for each trade and funding series."""
    snapshot = Snapshot(spark, folder)
    return anomalies.event_anomaly_report(
        snapshot.table("lake_trades"), snapshot.table("lake_funding")
    )


def lake_gap_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time ranges to backfill for each candle, trade and funding series."""
    return gaps.find_day_gaps(
        _get_series_days(Snapshot(spark, folder)), LAKE_SERIES_KEY, "ts_date", AS_OF
    )


def missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates with no rows between each lake series' first and last date."""
    return gaps.find_missing_days(
        _get_series_days(Snapshot(spark, folder)), LAKE_SERIES_KEY
    )


def _get_series_days(snapshot: Snapshot) -> DataFrame:
    table_dfs = map(snapshot.table, ["lake_klines", "lake_trades", "lake_funding"])
    return reduce(
        DataFrame.union, (df.select(*LAKE_SERIES_KEY, "ts_date") for df in table_dfs)
    )


def kline_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of consecutive missing candles within each series."""
    return checks.check_candle_gaps(Snapshot(spark, folder).lake("klines"), AS_OF)


def trade_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of consecutive missing IDs within each trade series."""
    return gaps.find_trade_id_gaps(read_table(spark, folder, "lake_trades"))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return candles whose close is more than three standard deviations from the series mean."""
    return anomalies.find_price_outliers(read_table(spark, folder, "lake_klines"))


def clipped_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' close price band after three-sigma clipping to convergence."""
    return price_bands.sigma_clip_bands(read_table(spark, folder, "lake_klines"))


def source_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return candles with conflicting stored versions."""
    return anomalies.find_source_conflicts(read_table(spark, folder, "lake_klines"))


def stale_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return symbols whose latest candle is more than three days old."""
    return anomalies.find_stale_symbols(read_table(spark, folder, "lake_klines"), AS_OF)


def freshness_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Return the symbols and sources whose latest candle is more than 24 hours old."""
    return checks.check_freshness(Snapshot(spark, folder).lake("klines"), AS_OF)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare row counts between the mirror's files and the lake, per candle series and day."""
    snapshot = Snapshot(spark, folder)
    files_df = select_loadable_files(
        build_series_inventory(snapshot.table("local_files"))
    )
    source_candles_df = silver.from_files(files_df, "klines", AS_OF)
    return anomalies.reconcile_counts(
        source_candles_df, snapshot.table("lake_klines"), CANDLE_SERIES_KEY
    )


def validate_spot_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all violations of the spot candle contract in the incoming batch."""
    candles_df = read_table(spark, folder, "raw_klines").where("trade_type = 'spot'")
    contract = contracts.create_default_registry().get(EXCHANGE, "spot", "klines")
    return checks.check_contract(candles_df, contract, identify_by=["row_id"])


def validate_um_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize candle contract violations for each incoming quote-settled futures series."""
    candles_df = read_table(spark, folder, "raw_klines").where("trade_type = 'um'")
    contract = contracts.create_default_registry().get(EXCHANGE, "um", "klines")
    return contracts.summarize_validation(candles_df, contract, by=CANDLE_SERIES_KEY)


def validate_custom_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Count `VENDOR_TICK_CONTRACT` violations in the vendor's ticks by check and reason."""
    registry = contracts.create_default_registry()
    registry.register(VENDOR_TICK_CONTRACT)
    ticks_df = read_table(spark, folder, "external_ticks")
    violations_df = contracts.find_violations(
        ticks_df, registry.get("external", "spot", "trades")
    )
    return violations_df.groupBy("check_name", "reason").agg(
        F.count("*").alias("error_count")
    )
