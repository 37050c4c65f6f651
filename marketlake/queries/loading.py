"""Queries that load files, batches and other venues' data into a lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import or_blank, null_to_zero
from marketlake.markets import ALL_INTERVALS, Selection
from marketlake.plans import (
    building,
    candle_loads,
    compaction,
    ingest,
    replaying,
    serving,
    updating,
)
from marketlake.plans.reporting import combine_stage_counts, aggregate_by_key
from marketlake.queries.snapshot import AS_OF, Snapshot
from marketlake.schemas import CANDLE_SERIES_KEY, LAKE_SERIES_KEY, VENUE_INSTRUMENT_KEY
from marketlake.session import make_scratch_path
from marketlake.sources import vendor
from marketlake.storage.lake import TABLE_BY_DATA_TYPE

_CANDLE_SUMMARY_COLUMNS = [*CANDLE_SERIES_KEY, "ts_event", "close", "volume"]


def ingest_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the mirror's candle files into an empty lake and return the candle table."""
    return _ingest_and_read(
        Snapshot(spark, folder), Selection(data_type="klines", interval=ALL_INTERVALS)
    )


def ingest_agg_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Load the mirror's aggregate trades into an empty lake and return the trade table."""
    return _ingest_and_read(Snapshot(spark, folder), Selection(data_type="aggTrades"))


def ingest_raw_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Load the mirror's raw trades into an empty lake and return the trade table."""
    return _ingest_and_read(Snapshot(spark, folder), Selection(data_type="trades"))


def ingest_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Load the mirror's funding files into an empty lake and return the funding table."""
    return _ingest_and_read(Snapshot(spark, folder), Selection(data_type="fundingRate"))


def _ingest_and_read(snapshot: Snapshot, selection: Selection) -> DataFrame:
    lake = snapshot.lake()
    ingest.ingest(snapshot.mirror(selection), lake, AS_OF, selection)
    return lake.table(TABLE_BY_DATA_TYPE[selection.data_type]).read()


def ingest_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the entire mirror and return file, row and 'sunk' lineage event counts per series."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    report_df = ingest.ingest(snapshot.mirror(), lake, AS_OF)
    metadata_keys = [name for name in LAKE_SERIES_KEY if name != "symbol"]
    sunk_events_df = lake.events().where("event_type = 'sunk'")
    series_df = sunk_events_df.select(
        "symbol", F.json_tuple("metadata", *metadata_keys).alias(*metadata_keys)
    )
    event_counts_df = aggregate_by_key(
        series_df, LAKE_SERIES_KEY, {"sunk_events": F.count("*")}
    )
    return combine_stage_counts([report_df, event_counts_df], LAKE_SERIES_KEY)


def load_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the mirror, update the mirror and lake from the bucket, and return changes per series."""
    snapshot = Snapshot(spark, folder)
    mirror, lake = snapshot.mirror(), snapshot.lake()
    report_df = ingest.ingest(mirror, lake, AS_OF)
    initial_counts_df = report_df.selectExpr(
        *LAKE_SERIES_KEY, "row_count AS rows_before"
    )
    changes_df = updating.update(snapshot.table("remote_files"), mirror, lake, AS_OF)
    aggregations = {
        "rows_after": F.count("*"),
        "filled_rows": F.count_if(F.col("source") == "api_filled"),
        "total_volume": F.sum("volume"),
    }
    return (
        changes_df.join(initial_counts_df, LAKE_SERIES_KEY, "left")
        .join(
            aggregate_by_key(
                serving.union_all_series(lake), LAKE_SERIES_KEY, aggregations
            ),
            LAKE_SERIES_KEY,
            "left",
        )
        .fillna(0, ["rows_before", "rows_after", "filled_rows"])
    )


def build_lake_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Load files, API data, the live feed and newer files; count each series' rows by source."""
    snapshot = Snapshot(spark, folder)
    sources = building.Sources(
        snapshot.table("remote_files"), snapshot.api(), snapshot.feed()
    )
    return building.build_lake(sources, snapshot.mirror(), snapshot.lake(), AS_OF)


def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Load the mirror, retry dead-lettered files, and return outcomes with series row counts."""
    snapshot = Snapshot(spark, folder)
    mirror, lake = snapshot.mirror(), snapshot.lake()
    ingest.ingest(mirror, lake, AS_OF)
    replayed_df = replaying.replay_dead_letters(
        snapshot.table("remote_files"), mirror, lake, AS_OF
    )
    row_counts_df = serving.union_all_series(lake).groupBy(LAKE_SERIES_KEY).count()
    return replayed_df.join(row_counts_df, LAKE_SERIES_KEY, "left").select(
        "path", "outcome", "rows_recovered", null_to_zero("count").alias("series_rows")
    )


def route_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that every loadable file is readable and return the resulting dead letters."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    ingest.validate_files(snapshot.mirror(), lake, AS_OF)
    return lake.dead_letters.read()


def ingest_other_venue_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Load other venues' recorded responses and return the venue candle table."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    ingest.ingest_venue_candles(snapshot.table("api_responses"), lake, AS_OF)
    return lake.table("venue_klines").read().drop("ts_date")


def ingest_external_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Load the vendor's ticks from CSV files and return the vendor trade table."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    ticks_path = make_scratch_path(spark, "ticks")
    vendor.write_ticks(snapshot.table("external_ticks"), ticks_path)
    ticks_df = vendor.read_ticks(spark, ticks_path, quoted_line_breaks=True)
    ingest.ingest_vendor_ticks(ticks_df, lake, AS_OF)
    value_columns = [
        "ts_event",
        "price",
        "size",
        "side",
        "source_specific_id",
        "source",
    ]
    trades_df = lake.table("vendor_trades").read()
    return trades_df.select(
        *value_columns, *VENUE_INSTRUMENT_KEY, "data_type", "ingested_at", "ts_date"
    )


def replace_kline_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the series-days present in the incoming batch and return the candle table."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("klines")
    candle_loads.replace_days(snapshot.table("raw_klines"), lake)
    return (
        lake.table("klines")
        .read()
        .select(*_CANDLE_SUMMARY_COLUMNS, "source", "ingested_at", "ts_date")
    )


def merge_klines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming batch and return the candle table with each row's merge action."""
    snapshot = Snapshot(spark, folder)
    merged_df = candle_loads.merge_batch(
        snapshot.table("raw_klines"), snapshot.lake("klines")
    )
    return merged_df.select(*_CANDLE_SUMMARY_COLUMNS, "source", "ingested_at", "action")


def incremental_api_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load API candles starting at each series' cursor and return them with the updated cursor."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("klines")
    loaded_df = candle_loads.load_from_cursors(
        snapshot.table("api_responses"), lake, AS_OF
    )
    return loaded_df.select(*_CANDLE_SUMMARY_COLUMNS, "action", "new_cursor")


def quality_gate_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load only valid series-days; return the validation result and rows loaded per series-day."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    validation_df = candle_loads.validate_and_load(
        snapshot.table("raw_klines"), lake, AS_OF
    )
    data_date = or_blank(F.col("ts_date").cast("string")).alias("data_date")
    row_counts_df = (
        lake.table("klines").read().groupBy(*CANDLE_SERIES_KEY, data_date).count()
    )
    return validation_df.join(
        row_counts_df, [*CANDLE_SERIES_KEY, "data_date"], "left"
    ).select(
        *validation_df.drop("last_event").columns,
        null_to_zero("count").alias("rows_loaded"),
        "last_event"
    )


def compact_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the trade table and return each series' totals before and after."""
    return compaction.compact_trades(Snapshot(spark, folder).lake("trades"))
