"""Cast raw string rows to the lake's candle, trade and funding schemas.

Missing or unparsable fields become null and their rows are retained, so that health checks can
count the invalid values.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.columns import ColumnOrName, as_column, blank_to_null, lookup
from marketlake.functions.epochs import day_of, micros, ms_to_micros, parse_epoch
from marketlake.functions.text import (
    parse_flag,
    as_integer,
    as_number,
    normalize_symbol,
    parse_as,
)
from marketlake.markets import EXCHANGE, MARKET_LABELS, require_one_of
from marketlake.schemas import CANDLE_VALUES, conform_to_schema
from marketlake.sources.data_files import ZIP_FIELDS, read_rows


def stamp(df: DataFrame, loaded_at: Column) -> DataFrame:
    """Add the columns common to all time series: load timestamps, market label and event date."""
    return df.withColumns(
        {
            "ts_recv": loaded_at,
            "ingested_at": loaded_at,
            "exchange": F.coalesce(
                lookup(MARKET_LABELS, "trade_type"), F.lit(EXCHANGE)
            ),
            "ts_date": day_of("ts_event"),
        }
    )


def taker_side(is_buyer_maker: ColumnOrName) -> Column:
    """Return the taker's side: 'sell' if the buyer was the maker, 'buy' if the seller was."""
    flag = as_column(is_buyer_maker)
    return F.when(flag == 1, "sell").when(flag == 0, "buy")


def parse_candle_values(trade_count_col: str) -> dict[str, Column]:
    """Parse a candle's prices and volumes from the string columns of the same names."""
    overrides = {"trade_count": F.col(trade_count_col).cast("string")}
    return {
        name: parse_as(overrides.get(name, name), dtype)
        for name, dtype in CANDLE_VALUES.items()
    }


def _candle_columns() -> dict[str, Column]:
    return {"ts_event": parse_epoch("open_time"), **parse_candle_values("count")}


def _agg_trade_columns() -> dict[str, Column]:
    trade_id = as_integer("agg_trade_id")
    is_buyer_maker = parse_flag("is_buyer_maker")
    return {
        "ts_event": parse_epoch("transact_time"),
        "price": as_number("price"),
        "size": as_number("quantity"),
        "side": taker_side(is_buyer_maker),
        "trade_id": trade_id,
        "is_buyer_maker": is_buyer_maker,
        "agg_trade_id": trade_id,
        "rtype": F.lit("agg"),
    }


def _raw_trade_columns() -> dict[str, Column]:
    price = as_number("price")
    is_buyer_maker = parse_flag("is_buyer_maker")
    return {
        "ts_event": parse_epoch("time"),
        "price": price,
        "size": as_number("qty"),
        "side": taker_side(is_buyer_maker),
        "trade_id": as_integer("trade_id"),
        "is_buyer_maker": is_buyer_maker,
        "agg_trade_id": F.lit(None).cast("bigint"),
        "rtype": F.when(price.isNotNull(), "trade"),
    }


def _funding_columns() -> dict[str, Column]:
    event_time = parse_epoch(F.coalesce("calc_time", "funding_time"))
    return {
        "ts_event": event_time,
        "funding_timestamp": event_time,
        "funding_rate": as_number(F.coalesce("last_funding_rate", "funding_rate")),
        "mark_price": as_number("mark_price"),
    }


@dataclass(frozen=True)
class _ColumnMapping:
    fields: Sequence[str]
    columns: Callable[[], dict[str, Column]]


# Funding backfills use the API's field names rather than the archive's.
_COLUMN_MAPPINGS = {
    "klines": _ColumnMapping(ZIP_FIELDS["klines"], _candle_columns),
    "aggTrades": _ColumnMapping(ZIP_FIELDS["aggTrades"], _agg_trade_columns),
    "trades": _ColumnMapping(ZIP_FIELDS["trades"], _raw_trade_columns),
    "fundingRate": _ColumnMapping(
        [*ZIP_FIELDS["fundingRate"], "funding_time", "funding_rate", "mark_price"],
        _funding_columns,
    ),
}


def from_files(
    files: DataFrame,
    data_type: str,
    as_of: datetime,
    reader: Callable[..., DataFrame] = read_rows,
) -> DataFrame:
    """Read the loadable `files` of one data type with `reader` and add typed columns.

    For raw trades, the side and maker flag are null unless the file has `keeps_sides` set.
    """
    require_one_of("a data type with a table", data_type, _COLUMN_MAPPINGS)
    matching_files = files.where(F.col("data_type") == data_type)
    raw_df = reader(
        matching_files, _COLUMN_MAPPINGS[data_type].fields, ZIP_FIELDS[data_type]
    )
    typed_df = from_fields(raw_df, data_type, as_of)
    if data_type != "trades":
        return typed_df
    keeps_sides = (
        F.col("keeps_sides") if "keeps_sides" in files.columns else F.lit(False)
    )
    return typed_df.withColumns(
        {n: F.when(keeps_sides, F.col(n)) for n in ("side", "is_buyer_maker")}
    )


def from_fields(raw_df: DataFrame, data_type: str, as_of: datetime) -> DataFrame:
    """Add the table's typed columns to raw string rows, treating missing fields as null."""
    mapping = _COLUMN_MAPPINGS[data_type]
    existing_cols = raw_df.columns
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in mapping.fields
        if name not in existing_cols
    }
    return stamp(
        raw_df.withColumns(missing_cols).withColumns(mapping.columns()),
        F.lit(micros(as_of)),
    )


def from_raw_candles(
    raw_df: DataFrame, carry: schemas.Schema | None = None
) -> DataFrame:
    """Convert a batch of raw candles to the lake schema, using `received_at` as the load time."""
    typed_cols = {
        "ts_event": parse_epoch("open_time"),
        "data_type": F.lit("klines"),
        **parse_candle_values("num_trades"),
    }
    typed_df = stamp(raw_df.withColumns(typed_cols), F.col("received_at"))
    return conform_to_schema(typed_df, {**schemas.KLINES, **(carry or {})})


def from_wire_candles(candles: DataFrame, source: str, loaded_at: Column) -> DataFrame:
    """Add the lake's columns to candles decoded from the API or the live feed."""
    typed_cols = {
        "ts_event": ms_to_micros("open_time"),
        "source": F.lit(source),
        "data_type": F.lit("klines"),
        **parse_candle_values("num_trades"),
    }
    return stamp(candles.withColumns(typed_cols), loaded_at)


def tick_rejection_reason() -> Column:
    """Return why a vendor tick is rejected (no symbol, exchange or time), or null if it is valid."""
    return (
        F.when(blank_to_null(F.trim("symbol")).isNull(), "no symbol")
        .when(blank_to_null("exchange").isNull(), "no exchange")
        .when(as_integer("tick_time").isNull(), "no time")
    )


def from_vendor_ticks(ticks: DataFrame) -> DataFrame:
    """Map vendor ticks to the trade table's column names without filtering or cleaning rows."""
    event_time = as_integer("tick_time")
    return ticks.select(
        event_time.alias("ts_event"),
        as_integer("local_tick_time").alias("ts_recv"),
        as_number("price").alias("price"),
        as_number("amount").alias("size"),
        "side",
        F.col("tick_id").alias("source_specific_id"),
        F.lit("external").alias("source"),
        "exchange",
        F.lit("spot").alias("trade_type"),
        "symbol",
        F.lit("trades").alias("data_type"),
        day_of(event_time).alias("ts_date"),
    )


def clean_vendor_trades(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Convert valid ticks to the vendor trade schema, normalizing symbols and mapping '' to null."""
    cleaned_cols = {
        "symbol": normalize_symbol("symbol"),
        "side": blank_to_null("side"),
        "source_specific_id": blank_to_null("source_specific_id"),
        "ingested_at": F.lit(micros(as_of)),
    }
    trades = from_vendor_ticks(ticks.where(tick_rejection_reason().isNull()))
    return conform_to_schema(trades.withColumns(cleaned_cols), schemas.VENDOR_TRADES)
