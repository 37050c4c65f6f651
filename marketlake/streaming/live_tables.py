"""Streaming ingestion of candles, trades, funding and quotes from the live feed.

Each live table is a change log with the columns of its lake table, plus the ordering columns used
for deduplication. Micro-batches are append-only and read no existing data, so their cost does not
depend on table size and replaying one is safe. `Lake.current` merges the logs with the stored rows
on read.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.markets import EXCHANGE, FUTURES_MARKETS
from marketlake.operators import lineage, silver
from marketlake.schemas import INSTRUMENT_KEY, conform_to_schema
from marketlake.session import checkpoint, observe_row_count, together
from marketlake.sources import feeds
from marketlake.storage.lake import Lake
from marketlake.streaming.runner import for_each_batch


def _candles(messages: DataFrame) -> DataFrame:
    updates_df = feeds.decode_candle_updates(messages).dropna(
        subset=["bar_interval", "open_time"]
    )
    return silver.from_wire_candles(updates_df, "ws_stream", F.col("received_at"))


def _trades(messages: DataFrame) -> DataFrame:
    derived_columns = {
        "side": silver.taker_side("is_buyer_maker"),
        "agg_trade_id": F.col("trade_id"),
        "rtype": F.lit("agg"),
    }
    return _add_ingest_metadata(
        feeds.decode_trades(messages).withColumns(derived_columns), "aggTrades"
    )


def _decode_mark_prices(messages: DataFrame) -> DataFrame:
    mark_prices_df = feeds.decode_mark_prices(
        messages.where(F.col("trade_type").isin(*FUTURES_MARKETS))
    )
    return _add_ingest_metadata(
        mark_prices_df.withColumn("funding_timestamp", F.col("ts_event")), "fundingRate"
    )


def _decode_quotes(messages: DataFrame) -> DataFrame:
    return _add_ingest_metadata(
        feeds.decode_best_quotes(messages.where(F.col("exchange") == EXCHANGE)),
        "bookTicker",
    )


def _add_ingest_metadata(rows: DataFrame, data_type: str) -> DataFrame:
    metadata = {"source": "ws_stream", "data_type": data_type, "bar_interval": ""}
    with_metadata_df = rows.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    )
    return silver.stamp(with_metadata_df, F.col("received_at"))


DECODERS = {
    "live_klines": _candles,
    "live_trades": _trades,
    "live_funding": _decode_mark_prices,
    "live_quotes": _decode_quotes,
}


def keep_candles(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Stream each candle's latest update into `live_klines`. Late, older updates have no effect."""
    return keep_tables(messages, lake, "live_klines", ["live_klines"], every)


def keep_trades(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Stream trades into `live_trades`. Duplicates resolve to the lowest message ID."""
    return keep_tables(messages, lake, "live_trades", ["live_trades"], every)


def keep_funding(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Stream futures mark price messages into `live_funding`, deduplicated on read."""
    return keep_tables(messages, lake, "live_funding", ["live_funding"], every)


def keep_lake(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Combine `keep_candles`, `keep_trades` and `keep_funding` in a single streaming query."""
    table_names = ["live_klines", "live_trades", "live_funding"]
    return keep_tables(messages, lake, "live_lake", table_names, every)


def keep_tables(
    messages: DataFrame,
    lake: Lake,
    stream: str,
    table_names: Sequence[str],
    every: str | None = None,
    after_batch: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Stream messages into the given tables, which must be keys of `DECODERS`.

    A query started with the same `stream` name resumes from this query's checkpoint.
    """
    change_logs = {name: lake.table(name) for name in table_names}
    table_filters = {name: F.col("log") == name for name in table_names}

    def decode_for_table(name: str) -> DataFrame:
        decoded_df = conform_to_schema(
            DECODERS[name](messages), change_logs[name].layout.schema
        )
        return decoded_df.withColumn("log", F.lit(name))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, observation = observe_row_count(
            batch_df,
            *(F.count_if(table_filters[name]).alias(name) for name in table_names),
        )
        checkpointed_df = checkpoint(batch_df)
        append_tasks = (
            partial(change_logs[name].add, checkpointed_df.where(table_filters[name]))
            for name in table_names
            if observation.get[name]
        )
        together(
            lake.spark,
            *append_tasks,
            partial(_log_stream_lineage, lake, checkpointed_df, f"{stream}_{batch_id}"),
        )
        after_batch()

    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(decode_for_table, change_logs),
    )
    return for_each_batch(combined_df, lake, stream, process_batch, every)


def _log_stream_lineage(lake: Lake, rows: DataFrame, batch_name: str) -> None:
    now = datetime.now(UTC)
    grouped_by_day = rows.groupBy(
        *INSTRUMENT_KEY, "data_type", F.col("ts_date").alias("data_date")
    )
    counts_df = grouped_by_day.agg(F.count("*").alias("row_count"))
    message = F.format_string("streamed %d %s messages", "row_count", "data_type")
    events_df = lineage.create_events(
        counts_df, "streamed", now, message, ["data_type", "row_count"]
    )
    lake.log_own_events(events_df, now, batch_name)
