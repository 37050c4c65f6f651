"""Tables derived by aggregating or joining live messages, and corrected when late data arrives.

Each job appends its decoded messages to a log table and recomputes from that log only the time
slots affected by the batch. Results are appended too, so no file is removed while being read.
Recomputation ignores duplicates, so replaying a batch is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.columns import or_blank
from marketlake.functions.epochs import DAY, MINUTE, SECOND, floor_div, floor_to
from marketlake.operators.joins import adaptive_join
from marketlake.operators.ordering import asof_join, merge_runs
from marketlake.operators.trades import ohlcv_aggregates
from marketlake.schemas import FEED_KEY, VENUE_INSTRUMENT_KEY
from marketlake.session import together
from marketlake.sources import feeds
from marketlake.storage.lake import Lake
from marketlake.storage.layouts import TableLayout
from marketlake.streaming.runner import for_each_batch

TICKER_TOLERANCE = 60 * SECOND
SESSION_GAP = 120 * SECOND


def keep_trade_bars(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain one-minute OHLCV bars in `trade_bars`, deduplicating redelivered trades."""
    group_keys = ["slot", *VENUE_INSTRUMENT_KEY]

    def aggregate_bars(trades_df: DataFrame) -> DataFrame:
        trade_count = F.count("*").alias("trade_count")
        sort_key = F.struct("ts_event", "trade_id", "price")
        return (
            trades_df.distinct()
            .groupBy(group_keys)
            .agg(*ohlcv_aggregates(sort_key), trade_count)
        )

    trades_df = (
        feeds.decode_trades(messages)
        .where("price > 0 AND size > 0")
        .withColumn("slot", floor_to("ts_event", MINUTE))
        .select(*group_keys, "ts_event", "trade_id", "price", "size")
    )
    return _maintain_derived_table(
        trades_df, lake, "trade_bars", group_keys, aggregate_bars, every
    )


def keep_marks_with_last_price(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain `marks_with_last_price`: each mark price with the last trade of the prior minute."""
    group_keys = ["slot", *VENUE_INSTRUMENT_KEY]
    event_slot = floor_to("ts_event", TICKER_TOLERANCE)
    marks_df = feeds.decode_mark_prices(messages).withColumns(
        {"slot": event_slot, "is_mark": F.lit(True)}
    )
    # Duplicate each ticker into the next slot, so that every slot has all the tickers its marks need.
    tickers_df = feeds.decode_last_prices(messages).withColumn(
        "slot", F.explode(F.array(event_slot, event_slot + TICKER_TOLERANCE))
    )
    union_df = marks_df.unionByName(
        tickers_df.withColumn("is_mark", F.lit(False)), allowMissingColumns=True
    )
    logged = union_df.select(
        *group_keys, "is_mark", "message_id", "ts_event", "mark_price", "last_price"
    )
    return _maintain_derived_table(
        logged, lake, "marks_with_last_price", group_keys, _join_last_price, every
    )


def _join_last_price(logged: DataFrame) -> DataFrame:
    join_keys = ["ts_event", *VENUE_INSTRUMENT_KEY]
    marks_df = logged.where("is_mark").drop("last_price").distinct()
    prices_df = (
        logged.where("NOT is_mark")
        .groupBy(join_keys)
        .agg(F.max_by("last_price", "message_id").alias("last_price"))
        .withColumn("ticker_ts", F.col("ts_event"))
    )
    mark_times_df = marks_df.select(join_keys).distinct()
    asof_df = asof_join(
        mark_times_df, prices_df, VENUE_INSTRUMENT_KEY, "ts_event", TICKER_TOLERANCE
    )
    return adaptive_join(marks_df, asof_df, join_keys)


def keep_feed_activity(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain per-feed message arrival statistics in `feed_activity`, for `get_feed_sessions`.

    The slot width equals the session gap, so a slot never spans two sessions.
    """
    group_keys = ["slot", *FEED_KEY]

    def aggregate_activity(arrivals_df: DataFrame) -> DataFrame:
        return arrivals_df.groupBy(group_keys).agg(
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
            F.count_distinct("message_id").alias("count"),
        )

    arrivals_df = messages.withColumns(
        {
            "slot": floor_to("received_at", SESSION_GAP),
            "bar_interval": or_blank("bar_interval"),
        }
    ).select(*group_keys, "message_id", "received_at")
    return _maintain_derived_table(
        arrivals_df, lake, "feed_activity", group_keys, aggregate_activity, every
    )


def get_feed_sessions(lake: Lake) -> DataFrame:
    """Sessionize each feed's activity, splitting on gaps of over two minutes (outages)."""
    sessions_df = merge_runs(
        lake.table("feed_activity").read(),
        FEED_KEY,
        block=floor_div("first", DAY),
        breaks=lambda previous: F.col("first") - previous["last"] > SESSION_GAP,
    )
    return sessions_df.withColumnsRenamed(
        {"first": "session_start", "last": "session_end", "count": "message_count"}
    )


def _maintain_derived_table(
    stream_df: DataFrame,
    lake: Lake,
    table_name: str,
    group_keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Incrementally maintain a table as `transform` of all rows, computed per `group_keys` group."""
    table = lake.table(table_name)
    log = lake.table(
        f"{table_name}_log",
        TableLayout(dict(stream_df.dtypes), ["ts_hour"], group_keys, time="slot"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch = log.freeze(batch_df)
        existing_df = batch.matching(log.slice(batch.rows).rows, group_keys)
        result_df = transform(existing_df.unionByName(batch.rows))
        together(
            lake.spark,
            lambda: log.append(batch.rows),
            lambda: table.supersede(result_df),
        )

    return for_each_batch(stream_df, lake, table_name, process_batch, every)
