"""An incrementally maintained table of hourly price, trading and quote features.

The first run backfills from the whole lake. Later runs use the input partitions changed since, by
a stream or a batch load, to determine which hours to recompute. Results are appended to a change
log, so readers are not disrupted, and inputs are marked as processed only after that write.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.epochs import DAY, HOUR, floor_to
from marketlake.markets import Selection
from marketlake.operators import live_rows
from marketlake.operators.features import with_hour_start
from marketlake.operators.hourly_features import (
    SYMBOL_HOUR_KEY,
    filter_active_hours,
    compute_hourly_features,
)
from marketlake.operators.joins import adaptive_join
from marketlake.schemas import HOURLY_FEATURES, INSTRUMENT_KEY, LAKE_SERIES_KEY
from marketlake.session import BoundedDataFrame, checkpoint_and_count, together
from marketlake.storage.lake import Lake
from marketlake.storage.layouts import PARTITION_KEY, Partitions
from marketlake.storage.notes import PartitionMetadata
from marketlake.storage.summary_index import SummaryIndex
from marketlake.streaming import live_tables

_CANDLE_SELECTION = Selection(data_type="klines", interval="1m")
_TRADE_SELECTION = Selection(data_type="aggTrades")
_INPUT_SELECTIONS = {
    "klines": _CANDLE_SELECTION,
    "live_klines": _CANDLE_SELECTION,
    "trades": _TRADE_SELECTION,
    "live_trades": _TRADE_SELECTION,
    "live_quotes": Selection(),
}


def keep_features(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Refresh the features, then start a stream that maintains them and all live tables."""
    store = FeatureStore(lake)
    store.refresh()
    table_names = list(live_tables.DECODERS)
    return live_tables.keep_tables(
        messages, lake, "features", table_names, every, store.refresh
    )


class FeatureStore:
    """Hourly features computed from one-minute candles, aggregate trades and best quotes."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._log = lake.table("hourly_features")
        self._tables = {name: lake.table(name) for name in _INPUT_SELECTIONS}
        key_schema = {name: HOURLY_FEATURES[name] for name in SYMBOL_HOUR_KEY}
        self._notes = {
            n: PartitionMetadata(self._tables[n], "features", key_schema)
            for n in _INPUT_SELECTIONS
        }
        self._candles = SummaryIndex(
            self._tables["klines"], "ts_event", _CANDLE_SELECTION
        )
        self._trades = _TradeLookup(lake)
        self._indexes = {"klines": self._candles, "trades": self._trades.stored}
        self._dealt_with = {}

    def read(self) -> DataFrame:
        """Read the features for each symbol-hour that has a candle, a trade or a quote."""
        return filter_active_hours(self._log.read())

    def refresh(self) -> None:
        """Recompute the hours affected by writes to the lake since the last refresh."""
        spark = self._lake.spark
        together(spark, *(table.adopt for table in self._tables.values()))
        write_times = {name: table.written_ms() for name, table in self._tables.items()}
        changed = [
            name
            for name in write_times
            if write_times[name] != self._dealt_with.get(name)
        ]
        results = together(
            spark,
            *(partial(self._notes[n].dirty, _INPUT_SELECTIONS[n]) for n in changed),
        )
        if dirty_by_table := {
            name: dirty for name, dirty in zip(changed, results) if dirty.count
        }:
            self._catch_up(dirty_by_table)
            together(
                spark, *(partial(self._note, *item) for item in dirty_by_table.items())
            )
        self._dealt_with = write_times

    def _catch_up(self, dirty_by_table: Mapping[str, Partitions]) -> None:
        if self._log.is_written():
            lookups = (partial(self._hours, *item) for item in dirty_by_table.items())
            affected_dfs = together(self._lake.spark, *lookups)
            self._recompute(
                checkpoint_and_count(reduce(DataFrame.union, affected_dfs).distinct())
            )
        else:
            candles_df = self._lake.current("klines", _CANDLE_SELECTION, flagged=True)
            trades_df = self._lake.current("trades", _TRADE_SELECTION, flagged=True)
            self._log.supersede(
                compute_hourly_features(
                    candles_df, trades_df, self._tables["live_quotes"].read()
                )
            )

    def _hours(self, name: str, dirty: Partitions) -> DataFrame:
        """Return the symbol-hours whose features may depend on an input's dirty partitions."""
        if name == "live_trades":
            return self._trades.hours_of(dirty)
        affected_dfs = [
            with_hour_start(
                _INPUT_SELECTIONS[name].apply(self._tables[name].entries_in(dirty))
            )
        ]
        # A batch load can also delete rows, which may empty an hour or expose any streamed row.
        if name == "klines":
            streamed_df = with_hour_start(
                self._tables["live_klines"].entries(_CANDLE_SELECTION)
            )
            affected_dfs += [self._former_hours(name, dirty), streamed_df]
        elif name == "trades":
            affected_dfs += [self._former_hours(name, dirty), self._trades.hours_of()]
        return reduce(
            DataFrame.union, (df.select(SYMBOL_HOUR_KEY) for df in affected_dfs)
        )

    def _former_hours(self, name: str, dirty: Partitions) -> DataFrame:
        """Return hours with features on the days the partitions covered when last processed."""
        day = floor_to("hour_start", DAY).alias("day")
        join_keys = [*INSTRUMENT_KEY, "day"]
        metadata_df = self._notes[name].earlier(dirty).dropna()
        feature_hours_df = self._log.entries_in(metadata_df).select(
            *SYMBOL_HOUR_KEY, day
        )
        days_df = metadata_df.select(*INSTRUMENT_KEY, day).distinct()
        return adaptive_join(
            feature_hours_df, days_df, join_keys, "left_semi", hot_keys=False
        )

    def _note(self, name: str, dirty: Partitions) -> None:
        """Mark partitions as processed, recording the days covered by those that can lose rows.

        Days come from the summary index, so no rows are read. Each is recorded as its first hour.
        """
        if name in self._indexes:
            days_df = _with_period_start(self._indexes[name].read())
            self._notes[name].describe(
                dirty, days_df.select(PARTITION_KEY, *SYMBOL_HOUR_KEY)
            )
        else:
            self._notes[name].mark_clean(dirty.rows)

    def _recompute(self, hours: BoundedDataFrame) -> None:
        if not hours.count:
            return
        times_df = hours.rows.withColumnRenamed("hour_start", "ts_event")
        # All live change logs share the same partitioning.
        partitions = self._tables["live_klines"].partitions_of(times_df)

        def read_streamed(name: str) -> DataFrame:
            return self._tables[name].merged(self._tables[name].entries_in(partitions))

        def read_candles() -> DataFrame:
            stored_df = self._candles.rows_of(
                _get_covering_summaries(self._candles, hours)
            )
            return live_rows.merge_streamed_rows(
                stored_df,
                _CANDLE_SELECTION.apply(read_streamed("live_klines")),
                "ts_event",
            )

        readers = (
            read_candles,
            partial(self._trades.around, hours),
            partial(read_streamed, "live_quotes"),
        )
        input_dfs = together(self._lake.spark, *readers)
        filtered_dfs = (
            adaptive_join(with_hour_start(df), hours, SYMBOL_HOUR_KEY, "left_semi")
            for df in input_dfs
        )
        self._log.supersede(compute_hourly_features(*filtered_dfs, also=hours.rows))


class _TradeLookup:
    """Finds stored and streamed trades by ID range, since a trade's versions may differ in time."""

    def __init__(self, lake: Lake):
        self._log = lake.table("live_trades")
        self.stored = SummaryIndex(lake.table("trades"), "trade_id", _TRADE_SELECTION)
        self._logged = SummaryIndex(self._log, "trade_id", _TRADE_SELECTION, HOUR)
        self._indexes = [self.stored, self._logged]

    def hours_of(self, partitions: Partitions | None = None) -> DataFrame:
        """Return the symbol-hours of the trades in the given log partitions, or in the whole log.

        Hours holding other versions of these trades are included, as the current version may have
        changed. Rows are read only where ID ranges overlap those elsewhere; summaries give the rest.
        """
        summaries_df = self._logged.read()
        if partitions is None:
            selected_df = summaries_df
            other_df = summaries_df.limit(0)
            trades_df = self._log.entries()
        else:
            partition_keys = BoundedDataFrame(partitions.rows, partitions.count)
            selected_df, other_df = (
                adaptive_join(summaries_df, partition_keys, [PARTITION_KEY], how)
                for how in ("left_semi", "left_anti")
            )
            trades_df = self._log.entries_in(partitions)
        id_ranges = _get_id_spans(selected_df)
        trade_key = ["trade_id", *LAKE_SERIES_KEY]
        overlaps_by_index = {
            self.stored: self.stored.overlapping(id_ranges),
            self._logged: id_ranges.filter(
                other_df, "left_semi", "first_id", "last_id"
            ),
        }
        stored_df, streamed_df = (
            df.select(*trade_key, "ts_event")
            for df in self._read(overlaps_by_index.get)
        )
        candidates_df = stored_df.union(streamed_df)
        versions_df = candidates_df.join(
            _TRADE_SELECTION.apply(trades_df).select(trade_key), trade_key, "left_semi"
        )
        return (
            _with_period_start(selected_df)
            .select(SYMBOL_HOUR_KEY)
            .union(with_hour_start(versions_df).select(SYMBOL_HOUR_KEY))
        )

    def around(self, hours: BoundedDataFrame) -> DataFrame:
        """Return current trades for the symbol-hours, plus trades outside them that may be stale."""
        covering = {
            index: _get_covering_summaries(index, hours) for index in self._indexes
        }
        id_ranges = _get_id_spans(reduce(DataFrame.union, covering.values()))
        stored_df, streamed_df = self._read(
            lambda index: covering[index].unionByName(index.overlapping(id_ranges))
        )
        return live_rows.merge_streamed_rows(
            stored_df, self._log.merged(streamed_df), "trade_id"
        )

    def _read(
        self, select_summaries: Callable[[SummaryIndex], DataFrame]
    ) -> list[DataFrame]:
        def read_rows(index: SummaryIndex) -> DataFrame:
            return index.rows_of(select_summaries(index))

        return together(
            self._log.spark, *(partial(read_rows, index) for index in self._indexes)
        )


def _get_id_spans(summaries_df: DataFrame) -> live_rows.SeriesBounds:
    """Return the trade ID ranges covered by the summaries."""
    id_bounds = F.explode(F.array("first_id", "last_id"))
    return live_rows.SeriesBounds(
        summaries_df.withColumn("trade_id", id_bounds), "trade_id"
    )


def _with_period_start(summaries_df: DataFrame) -> DataFrame:
    """Drop summaries with a null `period`, and rename that column to `hour_start`."""
    return summaries_df.dropna(subset="period").withColumnRenamed(
        "period", "hour_start"
    )


def _get_covering_summaries(index: SummaryIndex, hours: BoundedDataFrame) -> DataFrame:
    """Return the summaries of the periods that contain the given symbol-hours."""
    periods_df = hours.rows.withColumn("period", floor_to("hour_start", index.width))
    return adaptive_join(
        index.read(),
        BoundedDataFrame(periods_df, hours.count),
        [*INSTRUMENT_KEY, "period"],
        "left_semi",
    )
