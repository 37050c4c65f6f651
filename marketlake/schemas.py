"""Schemas and key columns for the tables that the library reads and writes.

A schema is an ordered mapping from column name to Spark SQL type. Times are epoch integers, so
no result depends on the session time zone: `ts_*`, `received_at` and `ingested_at` in time series
tables are in microseconds; `*_ms`, `fetched_at` and `ingested_at` in log tables are in
milliseconds.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]


def columns_of_type(sql_type: str, *names: str) -> dict[str, str]:
    """Build a schema in which all the named columns have the same type."""
    return dict.fromkeys(names, sql_type)


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns; missing columns and failed casts become null."""
    existing_columns = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"try_cast({source_exprs[name]} AS {schema[name]}) AS `{name}`"
            for name in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the schema. The optimizer prunes it from joins and unions."""
    return conform_to_schema(spark.range(1).where("false"), schema)


INSTRUMENT_KEY = ["trade_type", "symbol"]
CANDLE_SERIES_KEY = [*INSTRUMENT_KEY, "bar_interval"]
TRADE_SERIES_KEY = [*INSTRUMENT_KEY, "data_type"]
LAKE_SERIES_KEY = ["trade_type", "data_type", "symbol", "bar_interval"]
FILE_SERIES_KEY = ["trade_type", "frequency", "data_type", "symbol", "bar_interval"]
VENUE_INSTRUMENT_KEY = ["exchange", *INSTRUMENT_KEY]
FEED_KEY = [*VENUE_INSTRUMENT_KEY, "channel", "bar_interval"]

OHLC = ["open", "high", "low", "close"]
OHLCV = [*OHLC, "volume"]

_TIMESTAMP_FIELDS = columns_of_type("bigint", "ts_event", "ts_recv")
_METADATA_FIELDS = {
    **columns_of_type(
        "string",
        "source",
        "exchange",
        "trade_type",
        "symbol",
        "bar_interval",
        "data_type",
    ),
    "ingested_at": "bigint",
    "ts_date": "date",
}

CANDLE_VALUES = {
    **columns_of_type("double", *OHLCV, "quote_volume"),
    "trade_count": "bigint",
    **columns_of_type("double", "taker_buy_volume", "taker_buy_quote_volume"),
}

KLINES = {**_TIMESTAMP_FIELDS, **CANDLE_VALUES, **_METADATA_FIELDS}

TRADES = {
    **_TIMESTAMP_FIELDS,
    **columns_of_type("double", "price", "size"),
    "side": "string",
    **columns_of_type("bigint", "trade_id", "is_buyer_maker", "agg_trade_id"),
    "rtype": "string",
    **_METADATA_FIELDS,
}

VENDOR_TRADES = {**TRADES, "source_specific_id": "string"}

FUNDING = {
    **_TIMESTAMP_FIELDS,
    **columns_of_type("double", "funding_rate", "mark_price"),
    "funding_timestamp": "bigint",
    **_METADATA_FIELDS,
}

# Candle fields as sent by the API and the live feed, with the target type of each field.
WIRE_CANDLE = {
    "open_time": "bigint",
    **columns_of_type("double", *OHLCV),
    "close_time": "bigint",
    "quote_volume": "double",
    "num_trades": "bigint",
    **columns_of_type("double", "taker_buy_volume", "taker_buy_quote_volume"),
}

VENUE_KLINES = {
    **columns_of_type("bigint", "response_id", "position"),
    **columns_of_type("string", *VENUE_INSTRUMENT_KEY, "bar_interval"),
    **columns_of_type("bigint", "open_time", "close_time"),
    **WIRE_CANDLE,
    "ts_date": "date",
}

SYMBOLS = {
    **columns_of_type("string", "symbol", "trade_type", "exchange"),
    **columns_of_type("string", "base_asset", "quote_asset", "contract_type"),
    **columns_of_type("boolean", "is_leverage", "is_stable_pair"),
    **columns_of_type("string", "source", "status"),
    "fetched_at": "bigint",
}

VENUES = {
    **columns_of_type("string", "venue", "trade_type", "exchange", "source"),
    "symbol_count": "bigint",
    "data_types": "string",
    "fetched_at": "bigint",
}

CURSORS = {**columns_of_type("string", *CANDLE_SERIES_KEY), "cursor": "bigint"}

# Rows loaded from a mirrored file are stored with a hash of the source file's path.
ROW_PROVENANCE = {"file_id": "bigint"}

# Load state per file: the version last read, how it was loaded, and the `days` it has rows for.
# `present` is false once the file's rows have been deleted from the lake.
LOADED_FILES = {
    **columns_of_type("string", *LAKE_SERIES_KEY, "path"),
    "size": "bigint",
    "modified": "timestamp",
    **columns_of_type("boolean", "keeps_sides", "present"),
    "days": "array<struct<ts_date: date, row_count: bigint>>",
}

FETCHED_RANGES = {
    **columns_of_type("string", *LAKE_SERIES_KEY),
    "ranges": "array<struct<start_ms: bigint, end_ms: bigint>>",
}

# Days that a backfill must refetch because one of its API requests failed.
INCOMPLETE_DAYS = {**columns_of_type("string", *LAKE_SERIES_KEY), "ts_date": "date"}

LINEAGE = {
    **columns_of_type(
        "string", "source", "symbol", "data_date", "event_type", "event_timestamp"
    ),
    **columns_of_type("string", "message", "metadata"),
    **columns_of_type("bigint", "ingested_at", "event_seq"),
}

DEAD_LETTERS = {
    **columns_of_type("string", "path", "symbol", "data_type", "error", "source"),
    "ingested_at": "bigint",
}

# Outcome of replaying a dead-lettered file. `letter_batch` is the load that failed to read it.
REPLAYS = {
    **columns_of_type("string", "path", "letter_batch", "outcome"),
    **columns_of_type("bigint", "rows_recovered", "ingested_at"),
}

# Tables maintained by streaming queries. `slot` is the start of a time window, in microseconds.

LIVE_KLINES = {**KLINES, **columns_of_type("bigint", "event_ms", "message_id")}

LIVE_TRADES = {**TRADES, "message_id": "bigint"}

LIVE_QUOTES = {
    **columns_of_type("bigint", "message_id", "ts_event"),
    **columns_of_type("double", "bid", "ask", "bid_size", "ask_size"),
    **columns_of_type("string", *INSTRUMENT_KEY, "data_type"),
    "ts_date": "date",
}

HOURLY_FEATURES = {
    **columns_of_type("string", *INSTRUMENT_KEY),
    **columns_of_type("bigint", "hour_start", "bar_count"),
    **columns_of_type("double", "vwap", "volatility"),
    "trade_count": "bigint",
    "trade_volume": "double",
    **columns_of_type("bigint", "streamed_rows", "quote_count"),
    **columns_of_type("double", "mean_spread_bps", "mean_imbalance"),
}

LIVE_FUNDING = {
    **FUNDING,
    **columns_of_type("double", "index_price", "predicted_funding_rate"),
    "message_id": "bigint",
}

TRADE_BARS = {
    **columns_of_type("string", *VENUE_INSTRUMENT_KEY),
    "slot": "bigint",
    **columns_of_type("double", *OHLCV),
    "trade_count": "bigint",
}

MARKS_WITH_LAST_PRICE = {
    "message_id": "bigint",
    **columns_of_type("string", *VENUE_INSTRUMENT_KEY),
    "ts_event": "bigint",
    **columns_of_type("double", "mark_price", "last_price"),
    **columns_of_type("bigint", "ticker_ts", "slot"),
}

FEED_ACTIVITY = {
    **columns_of_type("string", *FEED_KEY),
    **columns_of_type("bigint", "slot", "first", "last", "count"),
}

TAPE = {
    **columns_of_type("string", *INSTRUMENT_KEY),
    **columns_of_type("bigint", "position", "replay_ts"),
    **columns_of_type("string", "kind", "bar_interval"),
    "trade_id": "bigint",
    **columns_of_type("double", "value", "quantity"),
}

# Input schemas.

FILES = {"path": "string", "size": "bigint", "modified": "timestamp"}

PACKED_FILES = {**FILES, "content": "binary"}

_HTTP_RESULT = {"fetched_at": "bigint", "status": "int", "body": "string"}

LISTING_PAGES = {
    **columns_of_type("bigint", "page_id", "listing_id"),
    **columns_of_type("string", "prefix", "marker"),
    **_HTTP_RESULT,
}

API_RESPONSES = {
    "response_id": "bigint",
    **columns_of_type(
        "string", "exchange", "trade_type", "endpoint", "symbol", "bar_interval"
    ),
    **columns_of_type("bigint", "start_ms", "end_ms"),
    **_HTTP_RESULT,
}

STREAM_MESSAGES = {
    **columns_of_type("bigint", "message_id", "received_at"),
    **columns_of_type("string", *FEED_KEY, "payload"),
}

RAW_KLINES = {
    "row_id": "bigint",
    **columns_of_type("string", *CANDLE_SERIES_KEY, "source"),
    "received_at": "bigint",
    **columns_of_type("string", *WIRE_CANDLE),
}

VENDOR_TICKS = {
    **columns_of_type(
        "string", "exchange", "symbol", "tick_time", "local_tick_time", "tick_id"
    ),
    **columns_of_type("string", "side", "price", "amount"),
}

LINEAGE_EVENTS = {
    "event_seq": "bigint",
    **columns_of_type("string", "source", "symbol", "event_type"),
    "event_time": "timestamp",
    **columns_of_type("string", "data_date", "message", "metadata"),
}
