"""Data quality checks for the lake: missing values, duplicates, outliers, conflicts, staleness."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import null_to_zero
from marketlake.functions.epochs import HOUR, day_of, floor_div, micros, utc_date
from marketlake.functions.statistics import stable_stddev
from marketlake.operators.joins import adaptive_join
from marketlake.schemas import CANDLE_SERIES_KEY, INSTRUMENT_KEY, OHLC, OHLCV
from marketlake.session import BoundedDataFrame, checkpoint_and_count

OUTLIER_Z_THRESHOLD = 3.0
CHECKS = (
    "null_prices",
    "zero_volumes",
    "duplicate_timestamps",
    "missing_dates",
    "outlier_rows",
)


def find_price_outliers(
    klines: DataFrame,
    keys: Sequence[str] = CANDLE_SERIES_KEY,
    z_threshold: float = OUTLIER_Z_THRESHOLD,
) -> DataFrame:
    """Return closes more than `z_threshold` standard deviations from their series mean.

    The result has the `keys`, `ts_event`, `close` and `z_score` columns.
    """
    closes = klines.select(*keys, "ts_event", "close").where(F.col("close").isNotNull())
    close_stats = closes.groupBy(*keys).agg(*_close_stats_aggregates())
    scored = adaptive_join(closes, close_stats, keys).withColumn("z_score", _z_score())
    return scored.where(F.abs("z_score") > z_threshold).drop("_mean", "_sd")


def _close_stats_aggregates() -> list[Column]:
    return [F.avg("close").alias("_mean"), stable_stddev("close").alias("_sd")]


def _z_score() -> Column:
    return F.try_divide(F.col("close") - F.col("_mean"), "_sd")


def anomaly_report(
    df: DataFrame, keys: Sequence[str], z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return one row per key with a count of each anomaly type, and `is_clean` if all are 0.

    `duplicate_timestamps` counts timestamps that occur more than once, and `missing_dates` counts
    days with no rows in the series' date range. If the relevant columns exist, `null_prices` and
    `zero_volumes` count null or zero prices and volumes, and `outlier_rows` counts outliers as
    defined by `find_price_outliers`. Empty input yields an empty report, so nothing is flagged.
    """
    # The first scan computes per-series aggregates. The second needs only timestamps and closes.
    totals = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        *(count.alias(name) for name, count in null_or_zero_counts(df.columns).items()),
        missing_date_count(),
        *(_close_stats_aggregates() if "close" in df.columns else []),
    )
    return build_report_from_totals(checkpoint_and_count(totals), df, keys, z_threshold)


def build_report_from_totals(
    totals: BoundedDataFrame, df: DataFrame, keys: Sequence[str], z_threshold: float
) -> DataFrame:
    """Build an `anomaly_report` from per-key `totals` plus the duplicates and outliers in `df`."""
    has_close = "close" in df.columns
    with_stats = df
    if has_close:
        close_stats = BoundedDataFrame(
            totals.rows.select(*keys, "_mean", "_sd"), totals.count
        )
        with_stats = adaptive_join(df, close_stats, keys, "left")
    is_outlier = F.abs(_z_score()) > z_threshold if has_close else F.lit(False)
    findings = (
        with_stats.groupBy("ts_event", *keys)
        .agg(
            (F.count("*") > 1).cast("int").alias("duplicate_timestamps"),
            F.count_if(is_outlier).alias("outlier_rows"),
        )
        .where("duplicate_timestamps + outlier_rows > 0")
        .drop(*["outlier_rows"] * (not has_close))
    )
    counts = totals.rows.unionByName(findings, allowMissingColumns=True)
    checks = [name for name in CHECKS if name in counts.columns]
    return (
        counts.groupBy(*keys)
        .agg(
            *(null_to_zero(F.sum(name)).alias(name) for name in ["row_count", *checks])
        )
        .withColumn("is_clean", reduce(add, map(F.col, checks)) == 0)
    )


def null_or_zero_counts(columns: Sequence[str]) -> dict[str, Column]:
    """Return the `null_prices` and `zero_volumes` aggregates that apply to the given `columns`."""
    counts = {}
    if price_counts := [_count_null_or_zero(name) for name in OHLC if name in columns]:
        counts["null_prices"] = reduce(add, price_counts)
    if "volume" in columns:
        counts["zero_volumes"] = _count_null_or_zero("volume")
    return counts


def missing_date_count() -> Column:
    """Return the `missing_dates` aggregate: days with no rows between the first and last date."""
    expected_days = null_to_zero(F.datediff(F.max("ts_date"), F.min("ts_date")) + 1)
    return (expected_days - F.count_distinct("ts_date")).alias("missing_dates")


def _count_null_or_zero(name: str) -> Column:
    return F.count_if(null_to_zero(name) == 0)


def event_anomaly_report(trades: DataFrame, funding: DataFrame) -> DataFrame:
    """Build an `anomaly_report` for aggregate trades, raw trades and funding, by `record_type`."""
    columns = [*INSTRUMENT_KEY, "ts_event", "ts_date"]
    typed_trades = trades.where(F.col("rtype").isin("agg", "trade"))
    events = typed_trades.select(
        F.col("rtype").alias("record_type"), *columns
    ).unionByName(funding.select(F.lit("funding").alias("record_type"), *columns))
    return anomaly_report(events, ["record_type", *INSTRUMENT_KEY])


def find_source_conflicts(klines: DataFrame) -> DataFrame:
    """Return candles that have multiple versions with conflicting values, and their sources."""
    candle_key = [*CANDLE_SERIES_KEY, "ts_event"]
    candles = klines.where(F.col("ts_event").isNotNull()).select(
        *candle_key, *OHLCV, "source"
    )
    # Most candles have a single version, so rule those out first with a count on the keys alone.
    duplicate_keys = (
        candles.groupBy(candle_key).count().where(F.col("count") > 1).select(candle_key)
    )
    return (
        adaptive_join(candles, duplicate_keys, candle_key)
        .groupBy(candle_key)
        .agg(
            F.count("*").alias("version_count"),
            F.count_distinct(F.struct(*OHLCV)).alias("variant_count"),
            F.array_join(F.sort_array(F.collect_set("source")), ",").alias("sources"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("variant_count") > 1)
    )


def find_stale_symbols(
    klines: DataFrame, as_of: datetime, max_days: int = 3
) -> DataFrame:
    """Return symbols whose latest candle is more than `max_days` calendar days old."""
    age = F.datediff(F.lit(utc_date(as_of)), "latest_date").cast("bigint")
    return (
        klines.groupBy("symbol", "trade_type")
        .agg(F.max("ts_event").alias("latest_ts"))
        .withColumn("latest_date", day_of("latest_ts"))
        .withColumn("days_stale", age)
        .where(F.col("days_stale") > max_days)
    )


def find_freshness_breaches(
    df: DataFrame, as_of: datetime, max_hours: int = 24
) -> DataFrame:
    """Return symbols and sources whose latest row is more than `max_hours` clock hours old."""
    age = F.lit(micros(as_of) // HOUR) - floor_div("latest_ts", HOUR)
    return (
        df.groupBy("symbol", "trade_type", "source")
        .agg(F.max("ts_event").alias("latest_ts"))
        .withColumn("staleness_hours", age)
        .where(F.col("staleness_hours") > max_hours)
    )


def reconcile_counts(
    from_files: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare row counts per series and day between mirror files (bronze) and the lake (silver)."""

    def tag_layer(df: DataFrame, is_bronze: bool) -> DataFrame:
        return df.selectExpr(*keys, "ts_date AS data_date").withColumn(
            "bronze", F.lit(is_bronze)
        )

    bronze_count = F.col("bronze_rows")
    silver_count = F.col("silver_rows")
    status = (
        F.when(silver_count == 0, "bronze_only")
        .when(bronze_count == 0, "silver_only")
        .when(bronze_count == silver_count, "match")
        .otherwise("mismatch")
    )
    return (
        tag_layer(from_files, True)
        .unionByName(tag_layer(stored, False))
        .groupBy(*keys, "data_date")
        .agg(
            F.count(F.when(F.col("bronze"), F.col("data_date"))).alias("bronze_rows"),
            F.count(F.when(~F.col("bronze"), F.col("data_date"))).alias("silver_rows"),
        )
        .where(bronze_count + silver_count > 0)
        .withColumn("status", status)
    )
