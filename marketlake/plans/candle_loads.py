"""Strategies for loading candles into an existing table."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import or_blank, null_to_zero
from marketlake.functions.epochs import (
    MILLISECOND,
    day_of,
    floor_div,
    micros,
    ms_to_micros,
    parse_epoch,
)
from marketlake.functions.intervals import FIXED_INTERVALS, interval_micros
from marketlake.functions.text import as_integer
from marketlake.markets import SELECT_ALL, EXCHANGE, Selection
from marketlake.operators import contracts, lineage, silver
from marketlake.operators.candles import CANDLE_KEY, source_priority_order
from marketlake.operators.gaps import find_candle_gaps
from marketlake.operators.joins import adaptive_join
from marketlake.operators.ordering import first_per_key, desc_nulls_last_order
from marketlake.plans.reporting import (
    count_by_value,
    log_totals,
    checkpoint_and_log,
    aggregate_by_key,
)
from marketlake.schemas import (
    CANDLE_SERIES_KEY,
    INSTRUMENT_KEY,
    KLINES,
    RAW_KLINES,
    WIRE_CANDLE,
    Schema,
)
from marketlake.session import (
    BoundedDataFrame,
    checkpoint,
    checkpoint_and_count,
    together,
)
from marketlake.sources import responses
from marketlake.sources.api import Api, fetch_ranges, deduplicate_entries
from marketlake.storage.lake import Lake
from marketlake.storage.layouts import PARTITION_KEY
from marketlake.storage.logs import compute_batch_name
from marketlake.storage.notes import PartitionMetadata
from marketlake.storage.tables import WriteBatch, TableSlice, Table

CANDLE_DAY_KEY = [*CANDLE_SERIES_KEY, "ts_date"]


def replace_days(raw_df: DataFrame, lake: Lake) -> int:
    """Overwrite only the series-days present in the batch and return the number of rows loaded."""
    batch = silver.from_raw_candles(_drop_null_timestamps(raw_df, lake))
    loaded_count = lake.table("klines").replace(batch, CANDLE_DAY_KEY)
    log_totals("replace days", {"rows": loaded_count})
    return loaded_count


def merge_batch(raw_df: DataFrame, lake: Lake) -> DataFrame:
    """Upsert a batch, keeping one row per candle, and return the full merged table.

    Duplicates are resolved by source priority, then latest ingestion time, then in favor of the
    batch. The `action` column is 'kept', 'updated' or 'inserted'. Stored rows have `ts_date`
    recomputed, and those with a null timestamp are quarantined. Only partitions affected by the
    batch and dirty partitions (written by another job since their last merge) are rewritten.
    """
    table = lake.table("klines")
    batch = silver.from_raw_candles(
        _drop_null_timestamps(raw_df, lake), carry={"row_id": "bigint"}
    )
    merge_metadata = PartitionMetadata(table, "merge")
    table_slice = (
        _get_affected_partitions(table, merge_metadata, batch)
        if merge_metadata.exist()
        else table.slice()
    )
    has_timestamp = F.col("ts_event").isNotNull()
    is_stored = F.col("row_id").isNull()
    _quarantine_null_timestamps(
        table_slice.rows.where(~has_timestamp), lake, "klines", KLINES
    )

    sort_order = [
        *source_priority_order(),
        *desc_nulls_last_order("ingested_at", "row_id", "close", "volume"),
    ]
    rank_window = Window.partitionBy(CANDLE_KEY).orderBy(sort_order)
    versions = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_stored_version = F.bool_or(is_stored).over(versions)
    action = (
        F.when(is_stored, "kept")
        .when(has_stored_version, "updated")
        .otherwise("inserted")
    )
    deduplicated_df = (
        table_slice.rows.where(has_timestamp)
        .withColumn("ts_date", day_of("ts_event"))
        .unionByName(batch, allowMissingColumns=True)
        .withColumns({"rank": F.row_number().over(rank_window), "action": action})
        .where("rank = 1")
        .select(*table_slice.rows.columns, "action")
    )
    # Checkpoint first: the actions cannot be recomputed once the old rows are overwritten.
    merged_df = checkpoint_and_log(
        "merge",
        deduplicated_df,
        count_by_value("action", ["kept", "updated", "inserted"]),
    )
    table.overwrite(table_slice, merged_df)
    versions = table.versions()
    if table_slice.asked is not None:
        versions = versions.join(table_slice.asked.rows, PARTITION_KEY, "left_semi")
    merge_metadata.mark_clean(versions)
    unaffected_df = table.read_outside(table_slice).withColumn("action", F.lit("kept"))
    return merged_df.select(unaffected_df.columns).union(unaffected_df)


def _get_affected_partitions(
    table: Table, merge_metadata: PartitionMetadata, batch: DataFrame
) -> TableSlice:
    """Return the batch's partitions, dirty partitions and target partitions of misdated rows."""
    day_key = [*INSTRUMENT_KEY, "ts_date"]
    table.recover()
    dirty_df = table.entries_in(merge_metadata.dirty())
    affected_dates_df = dirty_df.withColumn(
        "ts_date", F.explode(F.array("ts_date", day_of("ts_event")))
    )
    return table.slice(affected_dates_df.select(day_key).union(batch.select(day_key)))


def _drop_null_timestamps(raw_df: DataFrame, lake: Lake) -> DataFrame:
    is_null_timestamp = as_integer("open_time").isNull()
    _quarantine_null_timestamps(
        raw_df.where(is_null_timestamp), lake, "raw_klines", RAW_KLINES
    )
    return raw_df.where(~is_null_timestamp)


def _quarantine_null_timestamps(
    null_timestamp_df: DataFrame, lake: Lake, name: str, schema: Schema
) -> None:
    rejected_df = null_timestamp_df.withColumn("reason", F.lit("no time"))
    lake.quarantine(name, schema).append(
        rejected_df, compute_batch_name("timeless", null_timestamp_df)
    )


def validate_and_load(
    raw_df: DataFrame,
    lake: Lake,
    as_of: datetime,
    registry: contracts.ContractRegistry | None = None,
) -> DataFrame:
    """Load only the series-days that pass validation and return the result for each series-day.

    A day with an invalid row or a duplicate open time is quarantined in full, so the batch never
    loads a partial day. Markets without their own contract use the quote-settled futures contract.
    """
    series_day_key = [*CANDLE_SERIES_KEY, "data_date"]
    open_time = parse_epoch("open_time")
    rows = raw_df.withColumns(
        {"time": open_time, "data_date": or_blank(day_of(open_time).cast("string"))}
    )
    is_invalid = F.col("field_errors") + F.col("rule_errors") > 0
    passed = F.col("passed")
    results_df = checkpoint_and_log(
        "quality gate",
        _validate_by_market(rows, registry or contracts.create_default_registry())
        .groupBy("time", *series_day_key)
        .agg(F.count("*").alias("copies"), F.count_if(is_invalid).alias("bad"))
        .groupBy(series_day_key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("bad").alias("bad_rows"),
            F.count(F.when(F.col("copies") > 1, F.col("time"))).alias("duplicate_keys"),
        )
        .withColumn("passed", F.col("bad_rows") + F.col("duplicate_keys") == 0)
        .withColumn(
            "last_event", F.when(passed, "loaded").otherwise("validation_failed")
        ),
        {"passed": F.count_if(passed)},
    )
    flagged_df = adaptive_join(
        rows, results_df.select(*series_day_key, "passed"), series_day_key
    )
    valid_df = silver.from_raw_candles(flagged_df.where(passed))
    rejected_df = flagged_df.where(~passed).withColumn(
        "reason", F.lit("its day failed validation")
    )
    batch_name = compute_batch_name("gate", raw_df)
    together(
        lake.spark,
        lambda: lake.table("klines").replace(valid_df, CANDLE_DAY_KEY),
        lambda: lake.quarantine("raw_klines", RAW_KLINES).append(
            rejected_df, batch_name
        ),
    )

    steps = F.array_compact(F.array(F.when(passed, "validated"), "last_event"))
    count_columns = ["row_count", "bad_rows", "duplicate_keys"]
    message = F.format_string("%d rows, %d bad, %d repeated times", *count_columns)
    steps_df = results_df.withColumn("step", F.explode(steps))
    events_df = lineage.create_events(
        steps_df, F.col("step"), as_of, message, count_columns
    )
    lake.log_own_events(events_df, as_of, batch_name)
    return results_df


def _validate_by_market(
    rows: DataFrame, registry: contracts.ContractRegistry
) -> DataFrame:
    fallback_contract = registry.get(EXCHANGE, "um", "klines")
    market = F.col("trade_type")
    candle_contracts = (
        c for c in registry if (c.source, c.data_type) == (EXCHANGE, "klines")
    )
    market_contracts = [
        contract for contract in candle_contracts if contract is not fallback_contract
    ]
    fallback_df = rows.where(
        ~market.isin([contract.market for contract in market_contracts])
    )
    validated_df = contracts.with_error_counts(fallback_df, fallback_contract)
    for contract in market_contracts:
        market_df = rows.where(market == contract.market)
        validated_df = validated_df.unionByName(
            contracts.with_error_counts(market_df, contract)
        )
    return validated_df


def load_from_cursors(
    api_responses: DataFrame, lake: Lake, as_of: datetime
) -> DataFrame:
    """Upsert API candles at or after each series' cursor, then advance the cursors.

    The candle at the cursor is reloaded because it may have been incomplete. A series without a
    stored cursor starts at its latest stored candle. Cursors are saved last, so an interrupted run
    only causes reprocessing. Returns the loaded candles with their `action` and `new_cursor`.
    """
    table = lake.table("klines")
    cursor_table = lake.table("cursors")
    decoded_df = responses.decode_candles(
        api_responses.dropna(subset=CANDLE_SERIES_KEY)
    )
    incremental_df = adaptive_join(
        decoded_df, _load_cursors(api_responses, lake), CANDLE_SERIES_KEY, "left"
    ).where(ms_to_micros("open_time") >= null_to_zero("cursor"))
    # Parse before deduplicating: typed rows are smaller to shuffle than raw strings.
    parsed_df = silver.from_wire_candles(
        incremental_df, "api_filled", F.lit(micros(as_of))
    )
    latest_df = first_per_key(
        parsed_df, CANDLE_KEY, desc_nulls_last_order("fetched_at", *responses.ENTRY_ID)
    )
    batch = table.freeze(latest_df)
    range_aggs = (F.min("ts_event").alias("first"), F.max("ts_event").alias("cursor"))
    series_ranges = checkpoint_and_count(
        batch.rows.groupBy(CANDLE_SERIES_KEY).agg(*range_aggs)
    )
    superseded = _find_superseded_candles(batch, series_ranges)

    with_cursor_df = adaptive_join(
        batch.rows.select(*KLINES), series_ranges, CANDLE_SERIES_KEY
    ).drop("first")
    updated_df = (
        superseded.rows.select(CANDLE_KEY)
        .distinct()
        .withColumn("action", F.lit("updated"))
    )
    loaded_df = checkpoint_and_log(
        "incremental load",
        adaptive_join(
            with_cursor_df,
            BoundedDataFrame(updated_df, superseded.count),
            CANDLE_KEY,
            "left",
            hot_keys=False,
        )
        .withColumnRenamed("cursor", "new_cursor")
        .fillna({"action": "inserted"}),
        count_by_value("action", ["updated", "inserted"]),
    )
    table.upsert(batch, CANDLE_KEY, superseded)
    cursor_table.replace(series_ranges.rows.drop("first"), CANDLE_SERIES_KEY)
    return loaded_df


def _find_superseded_candles(
    batch: WriteBatch, series_ranges: BoundedDataFrame
) -> WriteBatch:
    """Return the stored candles that match a batch key, with the dates they are stored under.

    Only candles between their series' `first` and `cursor` in `series_ranges` are joined to the
    batch, so history before the cursors is not shuffled even if the batch is too large to broadcast.
    """
    table = batch.table
    stored_df = table.slice(batch.partitions).rows.select(*CANDLE_KEY, "ts_date")
    in_range_df = adaptive_join(stored_df, series_ranges, CANDLE_SERIES_KEY).where(
        "ts_event BETWEEN first AND cursor"
    )
    candidates_df = checkpoint(in_range_df.select(stored_df.columns).distinct())
    return table.freeze(batch.matching(candidates_df, CANDLE_KEY))


def _load_cursors(api_responses: DataFrame, lake: Lake) -> DataFrame:
    """Return the stored cursors, scanning the candle table only if an incoming series has none."""
    table = lake.table("klines")
    cursor_table = lake.table("cursors")
    table.recover()
    cursor_table.recover()
    cursors_df = cursor_table.read()
    incoming_series_df = (
        api_responses.where("endpoint = 'klines'")
        .select(CANDLE_SERIES_KEY)
        .dropna()
        .distinct()
    )
    if incoming_series_df.join(cursors_df, CANDLE_SERIES_KEY, "left_anti").isEmpty():
        return cursors_df
    default_cursors_df = (
        table.read().groupBy(CANDLE_SERIES_KEY).agg(F.max("ts_event").alias("cursor"))
    )
    return cursors_df.unionByName(
        default_cursors_df.join(cursors_df, CANDLE_SERIES_KEY, "left_anti")
    )


def fill_candle_gaps(
    api: Api, lake: Lake, as_of: datetime, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Backfill the missing open times within each series from the API; return a per-series report.

    Stored rows are never modified. Only missing candles are appended, so reruns add no duplicates.
    Gaps with a failed API call are written to the dead-letter log.
    """
    table = lake.table("klines")
    table.recover()
    stored_df = table.read(selection).where(
        F.col("bar_interval").isin(*FIXED_INTERVALS) & F.col("ts_event").isNotNull()
    )
    bounds_ms = {
        name: floor_div(F.col(bound) + (MILLISECOND - 1), MILLISECOND)
        for name, bound in (("start_ms", "gap_start"), ("end_ms", "gap_end"))
    }
    gaps = checkpoint_and_count(find_candle_gaps(stored_df).withColumns(bounds_ms))
    gap_key = [*CANDLE_SERIES_KEY, "gap_start", "gap_size"]
    offset = F.col("time_ms") * MILLISECOND - F.col("gap_start")
    has_error = F.col("error").isNotNull()
    is_aligned = offset % interval_micros() == 0
    fetched_df = checkpoint(
        deduplicate_entries(
            fetch_ranges(api, "klines", gaps).where(has_error | is_aligned)
        )
    )
    fields = {name: F.get("entry", index) for index, name in enumerate(WIRE_CANDLE)}
    entries_df = fetched_df.where(~has_error).select(
        *gap_key, *responses.parse_candle_fields(fields)
    )
    backfill_df = silver.from_wire_candles(
        entries_df, "api_filled", F.lit(micros(as_of))
    )
    message_columns = ("trade_type", "bar_interval", "start_ms", "end_ms", "error")
    dead_letters_df = fetched_df.where(has_error).withColumns(
        {
            "data_type": F.lit("klines"),
            "error": F.format_string("%s %s, %d to %d: %s", *message_columns),
        }
    )
    together(
        lake.spark,
        lambda: table.append(backfill_df),
        lambda: lake.log_failures(dead_letters_df, "gap_heal", as_of),
    )

    gap_stats_df = aggregate_by_key(
        backfill_df.select(*gap_key, "ts_event", "volume")
        .unionByName(gaps.rows.select(gap_key), allowMissingColumns=True)
        .unionByName(stored_df.select(CANDLE_SERIES_KEY), allowMissingColumns=True),
        gap_key,
        {"fetched": F.count("ts_event"), "volume": F.sum("volume")},
    )
    aggregations = {
        "gaps_found": F.count("gap_start"),
        "gaps_filled": F.count_if(F.col("fetched") == F.col("gap_size")),
        "klines_missing": null_to_zero(F.sum("gap_size")),
        "klines_fetched": F.sum("fetched"),
        "fetched_volume": F.sum("volume"),
    }
    status = (
        F.when(F.col("gaps_found") == 0, "complete")
        .when(F.col("gaps_filled") == F.col("gaps_found"), "healed")
        .otherwise("partial")
    )
    report_df = aggregate_by_key(
        gap_stats_df, CANDLE_SERIES_KEY, aggregations
    ).withColumn("status", status)
    return checkpoint_and_log(
        "heal gaps",
        report_df,
        count_by_value("status", ["complete", "healed", "partial"]),
    )
