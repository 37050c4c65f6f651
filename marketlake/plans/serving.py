"""Serving layer of the lake: SQL views, backtest exports and feature tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from marketlake.functions.epochs import HOUR, micros
from marketlake.markets import SELECT_ALL, STORED_TYPES, Selection, require_one_of
from marketlake.operators import (
    anomalies,
    candles,
    features,
    hourly_features,
    order_book,
    tapes,
    trades,
)
from marketlake.plans import loader
from marketlake.schemas import INSTRUMENT_KEY, LAKE_SERIES_KEY
from marketlake.storage import exports
from marketlake.storage.lake import LAYOUTS, TABLE_BY_DATA_TYPE, Lake
from marketlake.storage.layouts import TableLayout
from marketlake.storage.tables import Table

# SQL expressions for each table's value and volume.
_MEASURES_BY_TABLE = {
    "klines": ("close", "volume"),
    "trades": ("price", "size"),
    "funding": ("funding_rate", "double(NULL)"),
}


def register_views(
    lake: Lake, as_of: datetime, symbols: Sequence[str] | None = None
) -> None:
    """Register the lake's tables and standard views as temporary views, without reading any data.

    The tables are `klines`, `trades` and `funding` (including streamed rows), plus any other
    standard table that has been written. The views are `daily_ohlcv`, `latest_klines`,
    `stale_symbols` and `hourly_features`. All of them reflect later loads and streaming writes from
    this session. To pick up writes from other sessions, register again or use `storage.watching`,
    which does so continuously.

    If `symbols` is given, every view with a symbol column is filtered to those symbols and scans
    only their buckets.
    """
    symbol_selection = Selection(symbols=symbols)
    for name in dict.fromkeys([*TABLE_BY_DATA_TYPE.values(), *lake.written_tables()]):
        selection = symbol_selection if "symbol" in LAYOUTS[name].schema else SELECT_ALL
        lake.define_view(name, partial(lake.follow, name, selection))
    read_klines = partial(lake.spark.table, "klines")
    lake.define_view("daily_ohlcv", lambda: candles.daily_ohlcv(read_klines()))
    lake.define_view("latest_klines", lambda: candles.get_latest_candles(read_klines()))
    lake.define_view(
        "stale_symbols", lambda: anomalies.find_stale_symbols(read_klines(), as_of)
    )
    read_features = partial(lake.follow, "hourly_features", symbol_selection)
    lake.define_view(
        "hourly_features", lambda: hourly_features.filter_active_hours(read_features())
    )


def union_all_series(lake: Lake, selection: Selection = SELECT_ALL) -> DataFrame:
    """Union current candles, trades and funding, with `value`, `volume` and `is_streamed`."""
    common_cols = [*LAKE_SERIES_KEY, "ts_event", "ingested_at", "source", "is_streamed"]

    def read_measures(name: str, value_expr: str, volume_expr: str) -> DataFrame:
        df = lake.current(name, selection, flagged=True)
        return df.selectExpr(
            *common_cols, f"{value_expr} AS value", f"{volume_expr} AS volume"
        )

    return reduce(
        DataFrame.union,
        (read_measures(name, *exprs) for name, exprs in _MEASURES_BY_TABLE.items()),
    )


def register_trade_view(
    lake: Lake, vendor_ticks: DataFrame, name: str = "all_trades"
) -> DataFrame:
    """Register and return a view that unions stored and streamed trades with vendor ticks."""
    lake.define_view(
        name, lambda: trades.union_trade_sources(lake.follow("trades"), vendor_ticks)
    )
    return lake.spark.table(name)


def run_sql(
    lake: Lake,
    sql: str,
    as_of: datetime,
    parameters: Mapping[str, object] | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Run a SQL query, with optional `:named` parameters, against the `register_views` views."""
    register_views(lake, as_of, symbols)
    return lake.spark.sql(sql, args=dict(parameters or {}))


def export_slice(
    lake: Lake, output_dir: str, selection: Selection, start: datetime, end: datetime
) -> DataFrame:
    """Export the selected stored and streamed rows in [start, end) and read them back.

    `output_dir` must not already exist.
    """
    require_one_of("a data type with a table", selection.data_type, STORED_TYPES)
    table_name = TABLE_BY_DATA_TYPE[selection.data_type]
    if "data_type" not in LAYOUTS[table_name].partition_by:
        selection = replace(selection, data_type=None)
    df = lake.current(table_name, selection, (micros(start), micros(end)))
    df.write.parquet(output_dir, compression="zstd")
    return lake.spark.read.schema(df.schema).parquet(output_dir)


def export_event_tapes(
    lake: Lake,
    output_dir: str,
    market: str | None = None,
    symbols: Sequence[str] | None = None,
    between: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Export the `tapes.build_event_tape` output for `symbols` (default: all) and read it back.

    Only the buckets of those symbols are scanned. `between` filters the source rows by their own
    timestamp to a half-open range. Existing tapes in `output_dir` are overwritten for the selected
    symbols and preserved for all others.
    """
    selection = Selection(market, symbols=symbols)
    time_range = between and tuple(map(micros, between))
    events = tapes.build_event_tape(
        *(lake.current(name, selection, time_range) for name in _MEASURES_BY_TABLE)
    )
    return exports.export_tapes(events, output_dir, selection)


def refresh_vwap_features(
    lake: Lake, between: tuple[datetime, datetime] | None = None
) -> Table:
    """Recompute the hourly VWAP features, in full or only for the hours overlapping `between`."""
    if between is None:
        features_df = features.vwap_volatility(lake.current("klines"))
        return _rebuild_feature_table(lake, "vwap_features", features_df, "hour_start")
    start, end = map(micros, between)
    start = start - start % HOUR
    end = end + -end % HOUR
    features_df = features.vwap_volatility(lake.current("klines", between=(start, end)))
    table = _get_feature_table(lake, "vwap_features", features_df, "hour_start")
    table.replace_between(features_df, start, end)
    return table


def refresh_price_features(lake: Lake) -> Table:
    """Rebuild the table of lagged and rolling price features."""
    return _rebuild_feature_table(
        lake, "price_features", features.lagged_price_features(lake.current("klines"))
    )


def refresh_funding_features(lake: Lake) -> Table:
    """Rebuild the table of funding features."""
    features_df = features.funding_features(
        lake.current("funding"), lake.current("klines")
    )
    return _rebuild_feature_table(lake, "funding_features", features_df)


def refresh_depth_features(inventory: DataFrame, lake: Lake, as_of: datetime) -> Table:
    """Rebuild the table of order-book features from depth files, dead-lettering corrupt files."""
    log_corrupt_files = partial(
        loader.log_broken, lake=lake, as_of=as_of, job="depth_features"
    )
    bands = order_book.depth_bands(inventory, on_broken=log_corrupt_files)
    return _rebuild_feature_table(
        lake, "depth_features", order_book.snapshot_features(bands)
    )


def _get_feature_table(lake: Lake, name: str, df: DataFrame, time_col: str) -> Table:
    return lake.table(
        name,
        TableLayout(
            dict(df.dtypes), ["ts_month"], [*INSTRUMENT_KEY, time_col], time_col
        ),
    )


def _rebuild_feature_table(
    lake: Lake, name: str, df: DataFrame, time_col: str = "ts_event"
) -> Table:
    table = _get_feature_table(lake, name, df, time_col)
    table.overwrite(table.slice(), df)
    return table
