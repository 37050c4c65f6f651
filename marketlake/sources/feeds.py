"""Decoders for live feed messages. Each works on both streaming and batch DataFrames.

Control messages and malformed payloads are dropped without raising an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import payloads
from marketlake.functions.columns import prevent_pushdown
from marketlake.functions.epochs import ms_to_micros
from marketlake.functions.intervals import is_known_interval
from marketlake.functions.text import parse_flag, as_integer, as_number
from marketlake.schemas import VENUE_INSTRUMENT_KEY
from marketlake.sources.responses import (
    explode_entries,
    expand_short_candles,
    parse_candle_fields,
)

# Mappings from output column name to payload key, one per channel.
CANDLE_KEYS = {
    "open_time": "t",
    "close_time": "T",
    "num_trades": "n",
    "open": "o",
    "high": "h",
    "low": "l",
    "close": "c",
    "volume": "v",
    "quote_volume": "q",
    "taker_buy_volume": "V",
    "taker_buy_quote_volume": "Q",
}
MARK_PRICE_KEYS = {
    "funding_rate": "r",
    "mark_price": "p",
    "index_price": "i",
    "predicted_funding_rate": "R",
}
QUOTE_KEYS = {"bid": "b", "ask": "a", "bid_size": "B", "ask_size": "A"}

_MESSAGE_COLUMNS = ["message_id", "received_at", *VENUE_INSTRUMENT_KEY]


def decode_candle_updates(messages_df: DataFrame) -> DataFrame:
    """Decode every live candle update, with `event_ms` for ordering. Prices remain strings."""
    fields = {name: _get_field(key) for name, key in CANDLE_KEYS.items()}
    event_ms = as_integer(payloads.document_part("document", "string", "E"))
    return _parse_objects(messages_df, "kline", "k").select(
        *_MESSAGE_COLUMNS,
        "bar_interval",
        event_ms.alias("event_ms"),
        *parse_candle_fields(fields)
    )


def decode_venue_candles(messages_df: DataFrame) -> DataFrame:
    """Decode other venues' live batches of short-format candles into one full candle per entry."""
    batches_df = _parse_documents(messages_df.where(is_known_interval()), "ohlcv")
    entries = payloads.document_part("document", payloads.NESTED_ARRAY_SCHEMA)
    return expand_short_candles(
        explode_entries(batches_df, entries), ["message_id", "position"]
    )


def decode_trades(messages_df: DataFrame) -> DataFrame:
    """Decode live aggregate trades, dropping those without an ID or timestamp."""
    value_columns = {
        "trade_id": as_integer(_get_field("a")),
        "price": as_number(_get_field("p")),
        "size": as_number(_get_field("q")),
        "is_buyer_maker": parse_flag(_get_field("m")),
    }
    return _parse_events(messages_df, "aggTrade", "T", value_columns).where(
        F.col("trade_id").isNotNull()
    )


def decode_mark_prices(messages_df: DataFrame) -> DataFrame:
    """Decode mark price updates. Missing rates and prices default to 0; invalid ones become null."""
    value_columns = {
        name: as_number(F.coalesce(_get_field(key), F.lit("0")))
        for name, key in MARK_PRICE_KEYS.items()
    }
    return _parse_events(messages_df, "markPrice", "E", value_columns)


def decode_last_prices(messages_df: DataFrame) -> DataFrame:
    """Decode ticker updates that include a last traded price."""
    tickers_df = _parse_events(
        messages_df, "ticker", "E", {"last_price": as_number(_get_field("c"))}
    )
    return tickers_df.where(F.col("last_price").isNotNull())


def decode_best_quotes(messages_df: DataFrame) -> DataFrame:
    """Decode top-of-book updates that have positive prices and non-negative sizes."""
    value_columns = {
        name: as_number(_get_field(key)) for name, key in QUOTE_KEYS.items()
    }
    quotes_df = _parse_events(messages_df, "bookTicker", "E", value_columns)
    return quotes_df.where("bid > 0 AND ask > 0 AND bid_size >= 0 AND ask_size >= 0")


def _get_field(key: str) -> Column:
    return F.col("fields")[key]


def _parse_documents(messages_df: DataFrame, channel: str) -> DataFrame:
    channel_df = messages_df.where(F.col("channel") == channel)
    return channel_df.withColumn(
        "document", prevent_pushdown(payloads.parse_document("payload"))
    )


def _parse_objects(
    messages_df: DataFrame, channel: str, key: str | None = None
) -> DataFrame:
    """Parse the channel's payloads, or their values at `key`, into `fields`; drop non-objects."""
    fields = payloads.document_part("document", payloads.OBJECT_SCHEMA, key)
    return (
        _parse_documents(messages_df, channel)
        .withColumn("fields", prevent_pushdown(fields))
        .where(F.col("fields").isNotNull())
    )


def _parse_events(
    messages_df: DataFrame,
    channel: str,
    time_key: str,
    value_columns: dict[str, Column],
) -> DataFrame:
    """Parse the channel's messages into `ts_event` and `value_columns`; drop null timestamps."""
    event_columns = {
        "ts_event": ms_to_micros(as_integer(_get_field(time_key))),
        **value_columns,
    }
    event_struct = F.struct(*(expr.alias(name) for name, expr in event_columns.items()))
    return (
        _parse_objects(messages_df, channel)
        .select(*_MESSAGE_COLUMNS, F.inline(F.array(event_struct)))
        .where(F.col("ts_event").isNotNull())
    )
