"""The data lake: a catalog of the tables and logs under one root directory."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.epochs import to_epoch_ms
from marketlake.markets import SELECT_ALL, Selection, require_one_of
from marketlake.operators import lineage, live_rows
from marketlake.schemas import (
    CANDLE_SERIES_KEY,
    INSTRUMENT_KEY,
    LAKE_SERIES_KEY,
    VENUE_INSTRUMENT_KEY,
    Schema,
)
from marketlake.storage.layouts import SYMBOL_BUCKET, TableLayout
from marketlake.storage.locations import Location
from marketlake.storage.logs import KeyedLog, AppendOnlyLog
from marketlake.storage.tables import ChangeLog, Table

SYMBOL_BUCKETS = 16

# A day of candles for thousands of symbols is under a gigabyte, and a month of funding far less.
# More buckets would only produce small files.
_MAX_BUCKETS = {"klines": 4, "funding": 4}

_BUCKETS_MARKER_PREFIX = "_BUCKETS_"

# Marks a legacy lake whose bucket hash also included the market. Reading it would miss rows.
_LEGACY_BUCKETS_MARKER_PREFIX = "_SYMBOL_BUCKETS_"


def _derived_table_layout(
    schema: Schema, key: list[str], time_partition: str = "ts_hour"
) -> TableLayout:
    """Build a change log layout where the latest revision wins. `key[0]` is the time column."""
    sort_by = [*INSTRUMENT_KEY, key[0]]
    hidden = {"revision": "bigint"}
    return TableLayout(
        schema,
        [time_partition],
        sort_by,
        key[0],
        hidden=hidden,
        key=key,
        greatest=list(hidden),
    )


def _time_series_layout(
    schema: Schema, partition_by: list[str], series_key: list[str]
) -> TableLayout:
    sort_by = [*series_key, "ts_event"]
    return TableLayout(
        schema, [*partition_by, SYMBOL_BUCKET], sort_by, hidden=schemas.ROW_PROVENANCE
    )


def _live_log_layout(schema: Schema, key: list[str], *greatest: str) -> TableLayout:
    return TableLayout(
        schema, ["ts_hour"], [*INSTRUMENT_KEY, "ts_event"], key=key, greatest=greatest
    )


# `message_id` determines the other key columns; they are included to allow predicate pushdown.
_MESSAGE_KEY = ["message_id", "ts_event", *INSTRUMENT_KEY]

# Time series are partitioned by date and symbol bucket, and sorted by series. A partition per
# symbol and day would produce millions of tiny files. Funding has only a few events a day, so it is
# partitioned by month. Tables that a stream reads in every micro-batch are partitioned by hour.
LAYOUTS = {
    "klines": _time_series_layout(schemas.KLINES, ["ts_date"], CANDLE_SERIES_KEY),
    "trades": _time_series_layout(
        schemas.TRADES, ["ts_date", "data_type"], INSTRUMENT_KEY
    ),
    "funding": _time_series_layout(schemas.FUNDING, ["ts_month"], INSTRUMENT_KEY),
    "vendor_trades": TableLayout(
        schemas.VENDOR_TRADES, ["ts_date"], [*VENUE_INSTRUMENT_KEY, "ts_event"]
    ),
    "venue_klines": TableLayout(
        schemas.VENUE_KLINES, ["ts_date"], [*VENUE_INSTRUMENT_KEY, "open_time"]
    ),
    "symbols": TableLayout(schemas.SYMBOLS, ["trade_type"], ["symbol"]),
    "venues": TableLayout(schemas.VENUES, ["trade_type"], ["venue"]),
    "cursors": TableLayout(schemas.CURSORS, ["trade_type"], ["symbol", "bar_interval"]),
    "unfinished_mirror_days": TableLayout(
        schemas.INCOMPLETE_DAYS, ["data_type"], INSTRUMENT_KEY
    ),
    "unfinished_lake_days": TableLayout(
        schemas.INCOMPLETE_DAYS, ["data_type"], INSTRUMENT_KEY
    ),
    "live_klines": _live_log_layout(
        schemas.LIVE_KLINES, ["ts_event", *CANDLE_SERIES_KEY], "event_ms", "message_id"
    ),
    "live_trades": _live_log_layout(
        schemas.LIVE_TRADES, ["trade_id", *INSTRUMENT_KEY], "-1 - message_id"
    ),
    "live_funding": _live_log_layout(schemas.LIVE_FUNDING, _MESSAGE_KEY, "message_id"),
    "live_quotes": _live_log_layout(schemas.LIVE_QUOTES, _MESSAGE_KEY, "message_id"),
    "hourly_features": _derived_table_layout(
        schemas.HOURLY_FEATURES, ["hour_start", *INSTRUMENT_KEY], "ts_month"
    ),
    "trade_bars": _derived_table_layout(
        schemas.TRADE_BARS, ["slot", *VENUE_INSTRUMENT_KEY]
    ),
    "marks_with_last_price": _derived_table_layout(
        schemas.MARKS_WITH_LAST_PRICE, ["slot", *_MESSAGE_KEY]
    ),
    "feed_activity": _derived_table_layout(
        schemas.FEED_ACTIVITY, ["slot", *schemas.FEED_KEY]
    ),
}

TABLE_BY_DATA_TYPE = {
    "klines": "klines",
    "aggTrades": "trades",
    "trades": "trades",
    "fundingRate": "funding",
}


class Lake:
    """The tables under `root`. `initial` optionally maps table names to their initial rows.

    `symbol_buckets` only applies to a new lake; an existing one keeps its original bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, DataFrame] | None = None,
        symbol_buckets: int = SYMBOL_BUCKETS,
    ):
        self.spark = spark
        self.root = str(root)
        self._initial = dict(initial or {})
        self._buckets_if_new = symbol_buckets
        self._views, self._redefining = {}, Lock()
        self.lineage = AppendOnlyLog(spark, f"{root}/lineage", schemas.LINEAGE)
        self.dead_letters = AppendOnlyLog(
            spark, f"{root}/dead_letters", schemas.DEAD_LETTERS
        )
        self.replays = AppendOnlyLog(spark, f"{root}/replays", schemas.REPLAYS)
        file_key = ["path", *LAKE_SERIES_KEY]
        self.ledger = KeyedLog(
            spark, f"{root}/loaded_files", schemas.LOADED_FILES, file_key
        )

    @cached_property
    def symbol_buckets(self) -> int:
        """The number of hash buckets that time series tables distribute symbols across."""
        root = Location(self.spark, self.root)
        for name in root.names():
            if name.startswith(_BUCKETS_MARKER_PREFIX):
                return int(name.removeprefix(_BUCKETS_MARKER_PREFIX))
            if name.startswith(_LEGACY_BUCKETS_MARKER_PREFIX):
                raise ValueError(
                    f"{root} has an old layout; let a new lake adopt its tables"
                )
        (root / f"{_BUCKETS_MARKER_PREFIX}{self._buckets_if_new}").stamp()
        return self._buckets_if_new

    def table(self, name: str, layout: TableLayout | None = None) -> Table:
        """Return a standard table, or a job-specific table if `layout` is given."""
        if layout is None:
            require_one_of("table", name, LAYOUTS)
            layout = LAYOUTS[name]
        if SYMBOL_BUCKET in layout.partition_by:
            max_buckets = _MAX_BUCKETS.get(name, self.symbol_buckets)
            layout = replace(layout, buckets=min(max_buckets, self.symbol_buckets))
        table_cls = ChangeLog if layout.key else Table
        initial = self._initial.get(name)
        return table_cls(
            self.spark, f"{self.root}/{name}", layout, initial, self._redefine_views
        )

    def current(
        self,
        name: str,
        selection: Selection = SELECT_ALL,
        between: tuple[int, int] | None = None,
        flagged: bool = False,
    ) -> DataFrame:
        """Read a table's current state, merging in streamed rows for candles, trades and funding.

        `between` is a half-open range in epoch microseconds. If `flagged`, the result includes an
        `is_streamed` column that marks the rows from the stream.
        """
        table = self.table(name)
        df = (
            table.read_between(*between, selection)
            if between
            else table.read(selection)
        )
        if (
            name in live_rows.IDENTITY_COLUMNS
            and (live_log := self.table(f"live_{name}")).is_written()
        ):
            # The stored match of a streamed trade can have any timestamp, so skip the time filter.
            candidates_df = table.read(selection) if between else df
            df = self._overlaid(name, df, candidates_df, live_log.entries(selection))
            if between:
                df = df.where(F.col("ts_event").between(between[0], between[1] - 1))
        elif flagged:
            df = df.withColumn("is_streamed", F.lit(False))
        return df if flagged else df.drop("is_streamed")

    def follow(self, name: str, selection: Selection = SELECT_ALL) -> DataFrame:
        """Like `current`, but each query on the result sees the lake's state at query time.

        This only covers writes from this session. To pick up external writes, call it again or use
        a `watching.ViewRefresher`.
        """
        table = self.table(name)
        df = table.visible(table.follow(selection))
        if name not in live_rows.IDENTITY_COLUMNS:
            return df
        live_log_df = self.table(f"live_{name}").follow(selection)
        return self._overlaid(name, df, df, live_log_df).drop("is_streamed")

    def _overlaid(
        self,
        name: str,
        stored: DataFrame,
        candidates_df: DataFrame,
        live_log_df: DataFrame,
    ) -> DataFrame:
        """Merge in the live log, shuffling only the stored rows within a streamed id range."""
        id_col = live_rows.IDENTITY_COLUMNS[name]
        streamed_df = self.table(f"live_{name}").merged(live_log_df)
        bounds = live_rows.SeriesBounds(live_log_df, id_col)
        # Raw trades are never streamed, so their partitions don't need a second scan.
        may_match = F.expr("data_type IS DISTINCT FROM 'trades'")
        probe_df = stored.withColumn("_probe", F.when(may_match, F.col(id_col)))
        unaffected_df = bounds.filter(probe_df, "left_anti", "_probe", "_probe").drop(
            "_probe"
        )
        merged_df = live_rows.merge_streamed_rows(
            bounds.around(candidates_df.where(may_match)), streamed_df, id_col
        )
        return unaffected_df.withColumn("is_streamed", F.lit(False)).union(merged_df)

    def define_view(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        """Register a temp view that is recreated when any table's initial rows are first stored."""
        self._views.pop(name, None)
        self._views[name] = build_df
        build_df().createOrReplaceTempView(name)

    def _redefine_views(self) -> None:
        with self._redefining:
            for name, build_df in list(self._views.items()):
                build_df().createOrReplaceTempView(name)

    def loaded_files(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return the selected files that have been loaded, with schema `schemas.LOADED_FILES`."""
        return selection.apply(self.ledger.latest().where("present"))

    def written_tables(self) -> list[str]:
        """Return the names of the standard tables whose directory exists."""
        return [
            name for name in Location(self.spark, self.root).names() if name in LAYOUTS
        ]

    def quarantine(self, name: str, schema: Schema) -> AppendOnlyLog:
        """Return the named log of rejected input rows, which has an extra `reason` column."""
        return AppendOnlyLog(
            self.spark, f"{self.root}/quarantine/{name}", {**schema, "reason": "string"}
        )

    def log_events(
        self, events_df: DataFrame, as_of: datetime, batch: str | None = None
    ) -> None:
        """Append provenance events to the lineage log without renumbering them."""
        self.lineage.append(lineage.to_stored(events_df, as_of), batch)

    def log_own_events(
        self,
        events_df: DataFrame,
        as_of: datetime,
        batch: str | None = None,
        amend: bool = False,
    ) -> None:
        """Log events from `lineage.create_events`, sequenced after all existing events.

        Idempotent for a named batch: the first attempt is kept unless `amend` is set.
        """
        existing_batches = self.lineage.batches()
        if amend or batch not in existing_batches:
            self.log_events(
                lineage.assign_event_seq(events_df, len(existing_batches)), as_of, batch
            )

    def events(self) -> DataFrame:
        """Read the lineage log in the format that the lineage operators expect."""
        return lineage.events_from_log(self.lineage.read())

    def log_failures(
        self,
        failures_df: DataFrame,
        job: str,
        as_of: datetime,
        batch: str | None = None,
    ) -> None:
        """Append rows of `path`, `symbol`, `data_type` and `error` to the dead-letter log."""
        dead_letters_df = failures_df.withColumns(
            {"source": F.lit(job), "ingested_at": F.lit(to_epoch_ms(as_of))}
        )
        self.dead_letters.append(dead_letters_df, batch)
