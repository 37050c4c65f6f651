"""Trade deduplication, OHLCV aggregation and sketch-based statistics for the trade table."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.epochs import HOUR, day_of, floor_to
from marketlake.operators import silver
from marketlake.operators.candles import source_priority_order
from marketlake.operators.ordering import first_per_key, desc_nulls_last_order
from marketlake.schemas import TRADE_SERIES_KEY
from marketlake.session import get_task_count

TRADE_KEY = ["trade_id", *TRADE_SERIES_KEY]

# Sorting this many full rows takes about 150 MB per task.
VERSIONS_PER_TASK = 500_000

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Distinct counts are exact up to 2**SKETCH_BITS, with an error of about 0.8 percent above that.
SKETCH_BITS = 14


def repartition_by_trade(trades: DataFrame, count: int) -> DataFrame:
    """Drop rows without an id and repartition by trade key, sized for at most `count` rows.

    Few trades have multiple versions. Ranking or counting them before the shuffle would barely
    reduce its size, and would make each task hold its whole input split uncompressed in memory.
    """
    num_partitions = max(
        get_task_count(trades.sparkSession), -(-count // VERSIONS_PER_TASK)
    )
    return trades.where(F.col("trade_id").isNotNull()).repartition(
        num_partitions, *TRADE_KEY
    )


def deduplicate_by_source_priority(
    trades: DataFrame, count: int | None = None
) -> DataFrame:
    """Keep one row per trade, from its highest-priority source. Rows without an id are all kept.

    `count` is an upper bound on the row count. If it is omitted, the rows are counted.
    """
    partitioned = repartition_by_trade(
        trades, trades.count() if count is None else count
    )
    order = [
        *source_priority_order(),
        *desc_nulls_last_order("ingested_at", "ts_event", "price", "size"),
    ]
    return first_per_key(partitioned, TRADE_KEY, order).unionByName(
        trades.where("trade_id IS NULL")
    )


def deduplicate_by_load_time(trades: DataFrame) -> DataFrame:
    """Keep the latest ingested row per trade, among rows with an id, timestamp and positive price."""
    valid_trades = trades.where(
        "ts_event IS NOT NULL AND trade_id IS NOT NULL AND price > 0"
    )
    order = desc_nulls_last_order("ingested_at", "ts_event", "price", "size", "side")
    return first_per_key(valid_trades, TRADE_KEY, order)


def _time_id_sort_key() -> Column:
    """Pack time and id into one decimal. Unlike a struct, it lets Spark aggregate without sorting."""
    event_time = F.col("ts_event").cast("decimal(19)")
    id_range = F.lit(Decimal(2**64))
    return F.try_add(F.try_multiply(event_time, id_range), "trade_id")


def ohlcv_aggregates(order: Column) -> list[Column]:
    """Return OHLCV aggregates for a group of trades, using `order` to pick the open and close."""
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
    ]


def candles_from_trades(trades: DataFrame, width: int = HOUR) -> DataFrame:
    """Aggregate trades into `width`-microsecond candles by `bar_start`, with volume per taker side."""

    def sum_taker_volume(side: str) -> Column:
        size = F.when(F.col("side") == side, F.col("size")).otherwise(0.0)
        return F.sum(size).alias(f"taker_{side}_volume")

    bars = (
        deduplicate_by_load_time(trades.where(F.col("size") > 0))
        .groupBy(floor_to("ts_event", width).alias("bar_start"), *TRADE_SERIES_KEY)
        .agg(
            *ohlcv_aggregates(_time_id_sort_key()),
            F.sum(F.col("price") * F.col("size")).alias("quote_volume"),
            F.count("*").alias("trade_count"),
            sum_taker_volume("buy"),
            sum_taker_volume("sell"),
        )
    )
    return bars.select(*TRADE_SERIES_KEY, *bars.drop(*TRADE_SERIES_KEY).columns)


def union_trade_sources(trades: DataFrame, vendor_ticks: DataFrame) -> DataFrame:
    """Union the lake's trades with vendor ticks, filling missing columns with null."""
    return trades.unionByName(
        silver.from_vendor_ticks(vendor_ticks), allowMissingColumns=True
    )


def daily_coverage(all_trades: DataFrame) -> DataFrame:
    """Return row counts, non-null id counts and total size per source, exchange, symbol and day."""
    event_date = day_of("ts_event").alias("event_date")
    return all_trades.groupBy("source", "exchange", "symbol", event_date).agg(
        F.count("*").alias("row_count"),
        F.count("trade_id").alias("with_trade_id"),
        F.count("source_specific_id").alias("with_source_id"),
        F.sum("size").alias("total_size"),
    )


def value_quantiles(
    trades: DataFrame,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = TRADE_SERIES_KEY,
) -> DataFrame:
    """Compute the count, maximum and named `quantiles` of price * size, using a mergeable sketch."""
    notional = F.col("price") * F.col("size")
    estimates = F.percentile_approx(
        notional, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        trades.where("price > 0 AND size > 0")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("trade_count"),
            F.max(notional).alias("max_value"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def estimate_distinct_counts(trades: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trades and symbols per market and `period` (a day or 'all').

    The trades are scanned once; the total is the union of the daily sketches. Theta sketches depend
    only on the set of values, so duplicates and row order never affect an estimate.
    """
    hashed_keys = {
        "distinct_trades": F.xxhash64("symbol", "data_type", "trade_id"),
        "distinct_symbols": F.xxhash64("symbol"),
    }
    daily_sketches = (
        trades.where("ts_date IS NOT NULL AND trade_id IS NOT NULL")
        .groupBy("ts_date", "trade_type")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in hashed_keys.items()
            ),
        )
    )
    period = F.explode(F.array(F.col("ts_date").cast("string"), F.lit("all")))
    return (
        daily_sketches.withColumn("period", period)
        .groupBy("trade_type", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(
                    name
                )
                for name in hashed_keys
            ),
        )
    )
