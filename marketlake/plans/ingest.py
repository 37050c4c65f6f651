"""Ingest mirrored files, and data from other venues and vendors, into the lake."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.epochs import day_of, lookback_start, ms_to_micros
from marketlake.markets import SELECT_ALL, STORED_TYPES, Selection, require_one_of
from marketlake.operators import silver
from marketlake.operators.inventory import begins_before, select_loadable_files
from marketlake.plans import loader
from marketlake.plans.reporting import log_totals
from marketlake.schemas import (
    FILES,
    LAKE_SERIES_KEY,
    VENDOR_TICKS,
    VENUE_INSTRUMENT_KEY,
)
from marketlake.session import checkpoint, observe_row_count, together
from marketlake.sources import responses
from marketlake.sources.data_files import inspect_files
from marketlake.storage.lake import Lake
from marketlake.storage.logs import compute_batch_name, batch_name_expr
from marketlake.storage.mirror import Mirror


def validate_files(
    mirror: Mirror,
    lake: Lake,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
    lookback_days: int | None = None,
) -> DataFrame:
    """Check that the files a load would select are readable, and dead-letter those that are not.

    Returns every inspected file with its `row_count` or `error`.
    """
    require_one_of(
        "a data type with a table", selection.data_type, (None, *STORED_TYPES)
    )
    loadable_files = select_loadable_files(
        mirror.files(selection), lookback_start(as_of, lookback_days)
    )
    inspected, observation = observe_row_count(
        inspect_files(
            loadable_files.select(*FILES, "root", "source", *LAKE_SERIES_KEY)
        ),
        F.count("error").alias("broken"),
        batch_name_expr("load", list(FILES)),
    )
    files = checkpoint(inspected)
    log_totals("screen files", observation.get)
    if observation.get["broken"]:
        loader.log_broken(
            files.where(F.col("error").isNotNull()),
            lake,
            as_of,
            observation.get["batch"],
        )
    return files


def ingest(
    mirror: Mirror,
    lake: Lake,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
    lookback_days: int | None = None,
    raw_trade_sides: bool = False,
) -> DataFrame:
    """Load the selected files into the candle, trade and funding tables; return per-series counts.

    Every series-day with rows in the files is overwritten with the mirror's rows, so the load is
    idempotent. Corrupt files are skipped without failing the load. Days before the lookback window
    keep their other rows, because their own files are not read. Files and options are recorded in
    the ledger, so later updates read only changed files and use the same options.
    """
    cutoff = lookback_start(as_of, lookback_days)
    overwrite_condition = F.lit(True)
    if cutoff:
        overwrite_condition = F.col("ts_date").isNotNull() & ~begins_before(
            "ts_date", cutoff
        )
    loadable_files = select_loadable_files(mirror.files(selection), cutoff)
    files = loadable_files.withColumn("keeps_sides", F.lit(raw_trade_sides))
    mirror_files = mirror.files(selection.at_frequency(None))
    missing_files = lake.loaded_files(selection).join(mirror_files, "path", "left_anti")
    return loader.summarize_load(
        loader.load_files(
            files, lake, as_of, selection, missing_files, overwrite_condition
        )
    )


def ingest_venue_candles(api_responses: DataFrame, lake: Lake, as_of: datetime) -> None:
    """Load candles from other venues. Reloading a response replaces its rows."""
    candles = responses.decode_venue_candles(api_responses)
    dated_candles = candles.withColumn("ts_date", day_of(ms_to_micros("open_time")))
    dead_letters = responses.build_dead_letters(api_responses, "ohlcv")
    row_count, _ = together(
        lake.spark,
        lambda: lake.table("venue_klines").replace(
            dated_candles, ["response_id", "ts_date"]
        ),
        lambda: lake.log_failures(
            dead_letters,
            "venue_candles",
            as_of,
            compute_batch_name("venues", dead_letters),
        ),
    )
    log_totals("ingest venue candles", {"rows": row_count})


def ingest_vendor_ticks(ticks: DataFrame, lake: Lake, as_of: datetime) -> None:
    """Load vendor ticks, overwriting the symbol-days they cover, and quarantine invalid ticks."""
    trades = silver.clean_vendor_trades(ticks, as_of)
    rejected = ticks.withColumn("reason", silver.tick_rejection_reason()).dropna(
        subset="reason"
    )
    quarantine = lake.quarantine("vendor_ticks", VENDOR_TICKS)
    row_count, _ = together(
        lake.spark,
        lambda: lake.table("vendor_trades").replace(
            trades, [*VENUE_INSTRUMENT_KEY, "ts_date"]
        ),
        lambda: quarantine.append(rejected, compute_batch_name("ticks", rejected)),
    )
    log_totals("ingest vendor ticks", {"rows": row_count})
