"""Merge each symbol's candles, trades and funding events into one sequence for event-driven backtests."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.epochs import add_months_micros
from marketlake.functions.intervals import (
    MONTH_INTERVALS,
    interval_micros,
    is_known_interval,
)
from marketlake.operators.ordering import (
    first_per_key,
    desc_nulls_last_order,
    add_row_numbers,
)
from marketlake.schemas import INSTRUMENT_KEY, TAPE

_EVENT_COLUMNS = ["kind", "bar_interval", "trade_id", "value", "quantity"]


def build_event_tape(
    klines: DataFrame, trades: DataFrame, funding: DataFrame
) -> DataFrame:
    """Return the events of each market and symbol, numbered by `position` in `replay_ts` order.

    `replay_ts` is when an event became available. For a candle this is its end time, which avoids
    look-ahead bias. Events are deduplicated, keeping the latest ingested version. Rows without a
    timestamp, candles with an unknown interval, raw trades and trades without an id are dropped.
    """
    sources = (
        (
            klines.where(is_known_interval()),
            "'candle', bar_interval, NULL, close, volume",
        ),
        (funding, "'funding', '', NULL, funding_rate, NULL"),
        (
            trades.where("data_type = 'aggTrades' AND trade_id IS NOT NULL"),
            "'trade', '', trade_id, price, size",
        ),
    )
    common_cols = [*INSTRUMENT_KEY, "ts_event", "ingested_at"]
    dfs = (
        df.selectExpr(*common_cols, *exprs.split(", ")).toDF(
            *common_cols, *_EVENT_COLUMNS
        )
        for df, exprs in sources
    )
    valid_events = reduce(DataFrame.union, dfs).where(F.col("ts_event").isNotNull())
    latest_events = first_per_key(
        valid_events.withColumn("event", F.coalesce("trade_id", "ts_event")),
        ["event", *INSTRUMENT_KEY, "kind", "bar_interval"],
        desc_nulls_last_order("ingested_at", "ts_event", "value", "quantity"),
    )
    replay_ts = (
        F.when(
            F.col("bar_interval").isin(*MONTH_INTERVALS),
            add_months_micros("ts_event", 1),
        )
        .when(F.col("kind") == "candle", F.try_add("ts_event", interval_micros()))
        .otherwise(F.col("ts_event"))
    )
    order = ["replay_ts", "kind", "bar_interval", "trade_id", "ts_event"]
    replay_events = latest_events.withColumn("replay_ts", replay_ts).drop(
        "event", "ingested_at"
    )
    return add_row_numbers(replay_events, INSTRUMENT_KEY, order).select(*TAPE)
