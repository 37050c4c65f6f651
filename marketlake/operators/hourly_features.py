"""Price, trade and quote features aggregated to one row per symbol and hour."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.features import price_feature_aggregates, with_hour_start
from marketlake.operators.order_book import quote_feature_aggregates
from marketlake.schemas import HOURLY_FEATURES, INSTRUMENT_KEY

SYMBOL_HOUR_KEY = [*INSTRUMENT_KEY, "hour_start"]


def compute_hourly_features(
    candles_df: DataFrame,
    trades_df: DataFrame,
    quotes_df: DataFrame,
    also: DataFrame | None = None,
) -> DataFrame:
    """Compute features for each symbol and hour that has a candle, trade or quote.

    Candles and trades flagged `is_streamed` count toward `streamed_rows`. If an input has no rows
    for an hour, its count is 0 and its other features are null. `also` lists additional symbol-hour
    keys to include in the output even if they have no input rows.
    """
    streamed_count = F.count_if("is_streamed").alias("streamed_rows")
    trade_aggs = [
        F.count("*").alias("trade_count"),
        F.sum("size").alias("trade_volume"),
    ]
    feature_dfs = [
        with_hour_start(candles_df)
        .groupBy(SYMBOL_HOUR_KEY)
        .agg(*price_feature_aggregates(), streamed_count),
        with_hour_start(trades_df)
        .groupBy(SYMBOL_HOUR_KEY)
        .agg(*trade_aggs, streamed_count),
        with_hour_start(quotes_df)
        .groupBy(SYMBOL_HOUR_KEY)
        .agg(*quote_feature_aggregates()),
        *([] if also is None else [also]),
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        feature_dfs,
    )
    feature_cols = [name for name in HOURLY_FEATURES if name not in SYMBOL_HOUR_KEY]
    totals_df = union_df.groupBy(SYMBOL_HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in feature_cols)
    )
    return totals_df.fillna(
        0, [name for name in feature_cols if HOURLY_FEATURES[name] == "bigint"]
    )


def filter_active_hours(stored: DataFrame) -> DataFrame:
    """Filter out stored feature rows for hours that no longer have any input rows."""
    return stored.where("bar_count + trade_count + quote_count > 0")
