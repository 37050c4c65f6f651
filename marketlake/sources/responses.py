"""Decode REST API responses into one row per entry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import payloads
from marketlake.functions.columns import prevent_pushdown, or_blank
from marketlake.functions.intervals import interval_ms, is_known_interval
from marketlake.functions.text import as_integer, as_number, normalize_symbol
from marketlake.schemas import CANDLE_SERIES_KEY, INSTRUMENT_KEY, OHLCV, WIRE_CANDLE

# Mappings from field name to the corresponding JSON key in a response entry.
AGG_TRADE_KEYS = {
    "agg_trade_id": "a",
    "price": "p",
    "quantity": "q",
    "first_trade_id": "f",
    "last_trade_id": "l",
    "transact_time": "T",
    "is_buyer_maker": "m",
}
FUNDING_KEYS = {
    "symbol": "symbol",
    "funding_time": "fundingTime",
    "funding_rate": "fundingRate",
    "mark_price": "markPrice",
}
INSTRUMENT_KEYS = {
    "symbol": "symbol",
    "base_asset": "baseAsset",
    "quote_asset": "quoteAsset",
    "contract_type": "contractType",
    "status": "status",
}

# The schema of each endpoint's entry array, and the key it is nested under if the body is an object.
_ENTRY_LIST_SPECS = {
    "klines": (payloads.NESTED_ARRAY_SCHEMA, None),
    "ohlcv": (payloads.NESTED_ARRAY_SCHEMA, None),
    "aggTrades": (payloads.OBJECT_ARRAY_SCHEMA, None),
    "fundingRate": (payloads.OBJECT_ARRAY_SCHEMA, None),
    "exchangeInfo": (payloads.OBJECT_ARRAY_SCHEMA, "symbols"),
}

ENTRY_ID = ["response_id", "position"]


def parse_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Parse an endpoint's responses into `entries`, setting `error` on failed or malformed ones."""
    is_success = F.col("status") == 200
    document = F.when(is_success, payloads.parse_document("body"))
    entry_array = payloads.document_part("document", *_ENTRY_LIST_SPECS[endpoint])
    error = (
        F.when(F.col("status").isNull(), "no response")
        .when(~is_success, F.concat(F.lit("HTTP "), F.col("status").cast("string")))
        .when(F.col("entries").isNull(), "malformed body")
    )
    return (
        responses.where(F.col("endpoint") == endpoint)
        .withColumn("document", prevent_pushdown(document))
        .withColumn("entries", prevent_pushdown(entry_array))
        .withColumn("error", error)
        .drop("document", "body", "status")
    )


def entries(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return one row per `entry` in the endpoint's valid responses, with a 0-based `position`."""
    parsed_df = parse_responses(responses.where(F.col("status") == 200), endpoint)
    return explode_entries(parsed_df, F.col("entries")).drop("entries", "error")


def explode_entries(df: DataFrame, entry_array: Column) -> DataFrame:
    """Explode an array column into one row per `entry`, with a 0-based `position`."""
    exploded_df = df.select("*", F.posexplode(entry_array).alias("position", "entry"))
    return exploded_df.withColumn("position", F.col("position").cast("bigint"))


def build_dead_letters(responses: DataFrame, endpoint: str) -> DataFrame:
    """Build dead-letter records for the endpoint's failed or malformed responses.

    Candle responses from other venues are also rejected if their interval is unknown.
    """
    parsed_df = parse_responses(responses, endpoint)
    error = F.col("error")
    if endpoint == "ohlcv":
        is_unknown_interval = ~is_known_interval().eqNullSafe(True)
        error = F.coalesce(error, F.when(is_unknown_interval, "unknown interval"))
    response_label = F.concat(F.lit("response "), F.col("response_id").cast("string"))
    return parsed_df.where(error.isNotNull()).select(
        response_label.alias("path"),
        "symbol",
        F.col("endpoint").alias("data_type"),
        F.concat_ws(": ", response_label, error).alias("error"),
    )


def decode_candles(responses: DataFrame) -> DataFrame:
    """Decode `klines` responses. Timestamps and trade counts are parsed; prices remain strings."""
    fields = {name: F.get("entry", index) for index, name in enumerate(WIRE_CANDLE)}
    return entries(responses, "klines").select(
        *ENTRY_ID, "fetched_at", *CANDLE_SERIES_KEY, *parse_candle_fields(fields)
    )


def parse_candle_fields(fields: dict[str, Column]) -> list[Column]:
    """Alias a candle's string columns to their field names, parsing the integer fields."""
    return [
        (as_integer(column) if WIRE_CANDLE[name] == "bigint" else column).alias(name)
        for name, column in fields.items()
    ]


def decode_agg_trades(responses: DataFrame) -> DataFrame:
    """Decode `aggTrades` responses into string columns, using '' for missing keys."""
    fields = (
        or_blank(F.col("entry")[key]).alias(name)
        for name, key in AGG_TRADE_KEYS.items()
    )
    return entries(responses, "aggTrades").select(*ENTRY_ID, *INSTRUMENT_KEY, *fields)


def decode_funding_rates(responses: DataFrame) -> DataFrame:
    """Decode `fundingRate` responses into string columns, using '' for missing keys."""
    fields = (
        or_blank(F.col("entry")[key]).alias(
            "reported_symbol" if name == "symbol" else name
        )
        for name, key in FUNDING_KEYS.items()
    )
    return entries(responses, "fundingRate").select(*ENTRY_ID, *INSTRUMENT_KEY, *fields)


def decode_instruments(responses: DataFrame) -> DataFrame:
    """Decode `exchangeInfo` instruments that have a symbol. `status` defaults to 'trading'."""
    fields = (F.col("entry")[key].alias(name) for name, key in INSTRUMENT_KEYS.items())
    return (
        entries(responses, "exchangeInfo")
        .select(*ENTRY_ID, "fetched_at", "trade_type", *fields)
        .where(F.col("symbol") != "")
        .fillna(
            {
                "status": "trading",
                "base_asset": "",
                "quote_asset": "",
                "contract_type": "",
            }
        )
    )


def decode_venue_candles(responses: DataFrame) -> DataFrame:
    """Decode other venues' `ohlcv` responses into full candles with normalized symbols."""
    valid_df = responses.where(is_known_interval()).withColumn(
        "symbol", normalize_symbol("symbol")
    )
    return expand_short_candles(entries(valid_df, "ohlcv"), ENTRY_ID)


def expand_short_candles(df: DataFrame, id_columns: list[str]) -> DataFrame:
    """Expand each [time, open, high, low, close, volume] `entry` to the full candle schema.

    Entries without an integer timestamp are dropped. Fields these venues omit default to 0.
    """
    ohlcv_fields = {
        name: as_number(F.get("entry", index)) for index, name in enumerate(OHLCV, 1)
    }
    default_fields = {
        name: F.lit(0).cast(sql_type)
        for name, sql_type in WIRE_CANDLE.items()
        if name not in ("open_time", "close_time", *OHLCV)
    }
    return (
        df.withColumn("open_time", as_integer(F.get("entry", 0)))
        .where(F.col("open_time").isNotNull())
        .select(
            *id_columns,
            "exchange",
            *CANDLE_SERIES_KEY,
            "open_time",
            (F.col("open_time") + interval_ms() - 1).alias("close_time"),
            *(
                value.alias(name)
                for name, value in (ohlcv_fields | default_fields).items()
            ),
        )
    )
