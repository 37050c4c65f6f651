"""The end-to-end daily job: refresh metadata, download, verify, fill gaps, load and check health."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.epochs import micros
from marketlake.markets import ALL_INTERVALS, STORED_TYPES, Selection, require_one_of
from marketlake.operators.gaps import LOOKBACK_DAYS
from marketlake.operators.inventory import build_series_inventory
from marketlake.operators.listings import listed_symbols
from marketlake.operators.ordering import add_row_numbers, top_n_per_key
from marketlake.operators.symbols import parse_symbols
from marketlake.plans import discovery, filling, health, mirroring, updating
from marketlake.plans.reporting import combine_stage_counts, aggregate_by_key
from marketlake.schemas import (
    FILE_SERIES_KEY,
    INSTRUMENT_KEY,
    LAKE_SERIES_KEY,
    columns_of_type,
)
from marketlake.session import checkpoint, observe_row_count, together
from marketlake.sources.api import ENDPOINTS, Api
from marketlake.storage.lake import TABLE_BY_DATA_TYPE, Lake
from marketlake.storage.locations import Location
from marketlake.storage.logs import AppendOnlyLog
from marketlake.storage.mirror import Mirror

HOURLY_CANDLES = Selection(data_type="klines", interval="1h")
MAX_SYMBOLS = 10

_LAST_STAGE = "check"
_REPORTED_COUNTS = [
    "downloaded",
    "discarded",
    "gaps_detected",
    "gaps_filled",
    "rows_sunk",
]
_STAGE_COUNTS_SCHEMA = {
    **columns_of_type("string", *INSTRUMENT_KEY),
    **columns_of_type("bigint", *_REPORTED_COUNTS, "failures", "unclean"),
}


@dataclass(frozen=True)
class Exchange:
    """The exchange's data sources: its bucket's listing pages, the bucket's files, and its API.

    `unlisted` holds the series whose files could not be listed, if any.
    """

    pages: DataFrame
    bucket: DataFrame
    api: Api
    unlisted: DataFrame | None = None


class _BackfillRun:
    """The state of one backfill run: its series and a log of counts from completed stages.

    If the last run of the same selection did not finish, it is resumed with its original `as_of`.
    """

    def __init__(
        self,
        lake: Lake,
        selection: Selection,
        series: DataFrame,
        as_of: datetime,
        lookback_days: int,
    ):
        series, observation = observe_row_count(
            series, F.bit_xor(F.xxhash64(*LAKE_SERIES_KEY)).alias("fingerprint")
        )
        self.series, self._lake = checkpoint(series), lake
        # Discovered symbols may change on restart, so only explicitly named ones go in the run key.
        fingerprint = (
            observation.get["fingerprint"] if selection.names_symbols else None
        )
        run_key = (
            selection.market,
            selection.data_type,
            selection.interval,
            fingerprint,
            lookback_days,
        )
        digest = hashlib.sha256(repr(run_key).encode()).hexdigest()[:16]
        runs_dir = Location(lake.spark, f"{lake.root}/backfill_runs/{digest}")
        run_ts = micros(as_of)
        last_run_ts = max(map(int, runs_dir.names()), default=None)
        if (
            last_run_ts is not None
            and not (runs_dir / f"{last_run_ts}/_{_LAST_STAGE}").exists()
        ):
            run_ts = last_run_ts
        self.as_of = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=run_ts)
        self._log = AppendOnlyLog(
            lake.spark, f"{runs_dir}/{run_ts}", _STAGE_COUNTS_SCHEMA
        )

    def stage(
        self,
        name: str,
        job: Callable[[], DataFrame],
        build_events: Callable[[DataFrame, datetime], DataFrame] | None = None,
        **counts: Column,
    ) -> None:
        """Run a job and log its `counts` per symbol, unless an earlier attempt completed the stage."""
        success_marker = self._log.location / f"_{name}"
        if success_marker.exists():
            return
        result = job()
        together(
            self._lake.spark,
            lambda: counts
            and self._log.append(
                aggregate_by_key(result, INSTRUMENT_KEY, counts), name
            ),
            lambda: build_events
            and self._lake.log_own_events(build_events(result, self.as_of), self.as_of),
        )
        success_marker.touch()

    def unfailed(self) -> DataFrame:
        """Return the series whose symbol has no logged failures."""
        return self.series.join(
            self._log.read().where("failures > 0"), INSTRUMENT_KEY, "left_anti"
        )

    def report(self) -> DataFrame:
        """Return each symbol's status, counts and health."""
        succeeded = F.col("failures") == 0
        return combine_stage_counts(
            [self.series.select(INSTRUMENT_KEY), self._log.read()], INSTRUMENT_KEY
        ).select(
            *INSTRUMENT_KEY,
            F.when(succeeded, "done").otherwise("failed").alias("status"),
            *(
                F.when(succeeded, F.col(name)).otherwise(0).alias(name)
                for name in _REPORTED_COUNTS
            ),
            F.when(succeeded, F.col("unclean") == 0).alias("healthy"),
        )


def backfill(
    exchange: Exchange,
    mirror: Mirror,
    lake: Lake,
    as_of: datetime,
    selection: Selection = HOURLY_CANDLES,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Update one data type for the selected symbols and return one row per market and symbol.

    Each stage processes all symbols at once. A symbol whose listing or download fails skips the
    remaining stages and has `status` 'failed' instead of 'done'. Only new and changed files are
    loaded, and the health check reads only the days it needs. A backfill file loaded by an earlier
    run is removed once a valid ZIP covers its day.

    Completed stages are recorded in the lake. After an interruption, the next call for the same
    selection resumes that run instead of starting a new one, regardless of its own `as_of`.
    """
    selection = archive_selection(selection)
    run = _BackfillRun(
        lake, selection, _resolve_series(exchange, selection), as_of, lookback_days
    )
    as_of, failed_count = run.as_of, F.count_if(F.col("outcome") == "failed")

    def refresh_metadata() -> None:
        discovery.refresh_symbols_from_archive(
            exchange.pages, lake, as_of, selection.markets
        )
        discovery.refresh_venues(lake, as_of)

    def download() -> None:
        if exchange.unlisted is not None:
            run.stage(
                "list",
                partial(selection.apply, exchange.unlisted),
                failures=F.count("*"),
            )
        job = partial(
            mirroring.download, exchange.bucket, mirror, as_of, selection, lookback_days
        )
        counts = {
            "downloaded": F.count_if(mirroring.was_copied()),
            "failures": failed_count,
        }
        run.stage("download", job, mirroring.download_events, **counts)

    together(lake.spark, refresh_metadata, download)
    active_selection = replace(selection, among=run.unfailed())
    verify = partial(mirroring.verify, mirror, as_of, active_selection)
    run.stage("verify", verify, mirroring.verification_events, discarded=failed_count)

    # Include both frequencies: funding backfill files are daily, while the archive's are monthly.
    active_selection = active_selection.at_frequency(None)
    if selection.data_type in ENDPOINTS:
        fill = partial(
            filling.fill_gaps,
            exchange.api,
            mirror,
            lake,
            as_of,
            active_selection,
            lookback_days,
        )
        counts = {
            "gaps_detected": F.count("*"),
            "gaps_filled": F.expr("count_if(rows_filled > 0)"),
        }
        run.stage(
            "fill", lambda: fill(expected=active_selection.among).ranges, **counts
        )

    def remove_superseded() -> DataFrame:
        loaded_paths = lake.loaded_files().select("path")
        if not lake.ledger.batches():
            return loaded_paths
        return mirroring.remove_superseded_backfills(
            mirror, active_selection, loaded_paths
        )

    run.stage("retire", remove_superseded)
    load = partial(updating.load_changes, mirror, lake, as_of, active_selection)
    run.stage("load", load, rows_sunk=F.sum("row_count"))
    table = TABLE_BY_DATA_TYPE[selection.data_type]
    check = partial(health.check_incrementally, lake, table, active_selection)
    run.stage(_LAST_STAGE, check, unclean=F.count_if(~F.col("is_clean")))
    return run.report()


def _resolve_series(exchange: Exchange, selection: Selection) -> DataFrame:
    """Return the selection's explicitly named series, or else the matching series in the bucket."""
    if selection.names_symbols:
        return selection.series(exchange.bucket.sparkSession)
    series = build_series_inventory(exchange.bucket).select(FILE_SERIES_KEY)
    if exchange.unlisted is not None:
        series = series.unionByName(exchange.unlisted)
    return selection.apply(series).select(LAKE_SERIES_KEY).distinct()


def bulk_backfill(
    exchange: Exchange,
    mirror: Mirror,
    lake: Lake,
    as_of: datetime,
    selection: Selection = HOURLY_CANDLES,
    lookback_days: int = LOOKBACK_DAYS,
    max_symbols: int = MAX_SYMBOLS,
) -> DataFrame:
    """Run `backfill` for the symbols returned by `choose_symbols`, and add their `position`."""
    symbols = choose_symbols(exchange.pages, selection, max_symbols)
    symbol_selection = replace(selection, among=symbols.select(INSTRUMENT_KEY))
    return symbols.join(
        backfill(exchange, mirror, lake, as_of, symbol_selection, lookback_days),
        INSTRUMENT_KEY,
    )


def choose_symbols(
    pages: DataFrame, selection: Selection, max_symbols: int = MAX_SYMBOLS
) -> DataFrame:
    """Return the named symbols, or else each market's first `max_symbols` parsable listed symbols."""
    selection = archive_selection(selection)
    if selection.names_symbols:
        named_symbols = selection.series(pages.sparkSession).select(INSTRUMENT_KEY)
        return add_row_numbers(named_symbols, ["trade_type"], ["symbol"])
    candidates = listed_symbols(
        pages, selection.markets, selection.frequency, selection.data_type
    )
    parsed_symbols = (
        parse_symbols(candidates)
        .where(F.col("quote_asset").isNotNull())
        .select(INSTRUMENT_KEY)
    )
    return checkpoint(
        top_n_per_key(parsed_symbols, ["trade_type"], ["symbol"], max_symbols)
    )


def archive_selection(selection: Selection) -> Selection:
    """Validate the selection and set the archive frequency that the lake ingests for its data type."""
    require_one_of("a data type with a table", selection.data_type, STORED_TYPES)
    if selection.interval == ALL_INTERVALS:
        raise ValueError("a backfill takes one interval")
    frequency = "monthly" if selection.data_type == "fundingRate" else "daily"
    return replace(selection, frequency=frequency)
