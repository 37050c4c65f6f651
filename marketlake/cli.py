"""Command-line interface for running jobs from a shell or scheduler: `python -m marketlake JOB ...`."""

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketlake.markets import (
    CONTRACT_TYPES,
    DATA_TYPES,
    FREQUENCIES,
    MARKETS,
    Selection,
)
from marketlake.operators.anomalies import OUTLIER_Z_THRESHOLD
from marketlake.operators.gaps import LOOKBACK_DAYS
from marketlake.operators.symbols import SymbolFilter
from marketlake.plans import (
    backfill,
    building,
    candle_loads,
    checks,
    compaction,
    completing,
    discovery,
    filling,
    health,
    ingest,
    mirroring,
    replaying,
    request_planning,
    serving,
    small_files,
    updating,
)
from marketlake.schemas import INSTRUMENT_KEY, RAW_KLINES, to_ddl
from marketlake.session import build_session, checkpoint
from marketlake.sources.api import LiveApi
from marketlake.sources.rate_limits import REQUEST_WEIGHT, WEIGHT_BUDGET, RateLimit
from marketlake.sources.web import HttpGetter, get_once, with_retries
from marketlake.storage.lake import LAYOUTS, Lake
from marketlake.storage.mirror import Mirror
from marketlake.streaming import derived_tables, feature_store, live_tables, runner

_STREAM_JOBS = {
    "live_klines": live_tables.keep_candles,
    "live_trades": live_tables.keep_trades,
    "live_funding": live_tables.keep_funding,
    "hourly_features": feature_store.keep_features,
    "trade_bars": derived_tables.keep_trade_bars,
    "marks_with_last_price": derived_tables.keep_marks_with_last_price,
    "feed_activity": derived_tables.keep_feed_activity,
}

_OPTIONS = {
    "market": {"choices": MARKETS},
    "frequency": {"choices": FREQUENCIES},
    "type": {"choices": DATA_TYPES},
    "interval": {"help": "a candle interval, or '*' for all"},
    "symbols": {"nargs": "+"},
    "mirror": {"required": True, "help": "the mirror's folder"},
    "lake": {"required": True, "help": "the lake's folder"},
    "listing-url": {"required": True, "help": "where the bucket is listed"},
    "download-url": {"help": "where its files are served, if elsewhere"},
    "api": {"nargs": "+", "required": True, "metavar": "MARKET=URL"},
    "weight-budget": {
        "type": int,
        "default": WEIGHT_BUDGET,
        "help": "the API's limit a minute",
    },
    "request-weight": {"type": int, "default": REQUEST_WEIGHT},
    "outlier-limit": {"type": float, "default": OUTLIER_Z_THRESHOLD},
    "batch": {
        "help": "a Parquet folder of text candles to load first, in place of their days"
    },
    "folder": {"required": True, "help": "where to export"},
    "lookback-days": {"type": int},
    "lifetime-minutes": {
        "type": int,
        "default": 60,
        "help": "how long stored symbols are fresh",
    },
    "between": {
        "nargs": 2,
        "type": datetime.fromisoformat,
        "metavar": ("START", "END"),
    },
    "quotes": {"nargs": "+", "default": ()},
    "contract-type": {"choices": CONTRACT_TYPES},
    "max-symbols": {
        "type": int,
        "help": "take only each market's first listed symbols",
    },
    "table": {"choices": checks.SERIES_KEYS_BY_TABLE, "default": "klines"},
    "of": {"choices": LAYOUTS, "required": True, "help": "a table or a stream's log"},
    "min-files": {"type": int, "default": small_files.MIN_FILES},
    "small-bytes": {"type": int, "default": small_files.SMALL_FILE_BYTES},
    "into": {"choices": _STREAM_JOBS, "required": True},
    "landed": {"required": True, "help": "the folder in which messages are landed"},
    "format": {"choices": ("parquet", "json"), "default": "parquet"},
    "batch-bytes": {"type": int, "default": runner.BYTES_PER_BATCH},
    "every": {"help": "a trigger such as '1 minute'; without one, stop when caught up"},
    "sql": {"required": True},
}
_BOOLEAN_FLAG = {"action": "store_true"}
_SERIES_OPTIONS = "market frequency type symbols interval"
_BUCKET_OPTIONS = "listing-url download-url"
_API_OPTIONS = "api weight-budget"
_LANDING_OPTIONS = "landed format batch-bytes"
_SYMBOL_FILTER_OPTIONS = "quotes contract-type exclude-leveraged exclude-stable-pairs"


@dataclass
class Run:
    """Resources for a command, built lazily from its parsed options."""

    spark: SparkSession
    options: argparse.Namespace
    selection: Selection
    get: HttpGetter | None

    @cached_property
    def published(self) -> Selection:
        return replace(self.selection, frequency=self.selection.frequency or "daily")

    @cached_property
    def mirror(self) -> Mirror:
        return Mirror(self.spark, self.options.mirror)

    @cached_property
    def checked_mirror(self) -> Mirror:
        """The mirror, after reconciling its manifest with the files in its directory."""
        if not (self.options.trust_manifest or getattr(self.options, "dry_run", False)):
            self.mirror.adopt(self.selection)
        return self.mirror

    @property
    def lookback_days(self) -> int:
        return (
            LOOKBACK_DAYS
            if self.options.lookback_days is None
            else self.options.lookback_days
        )

    @property
    def wanted(self) -> SymbolFilter:
        return SymbolFilter(
            *(
                getattr(self.options, n)
                for n in _SYMBOL_FILTER_OPTIONS.replace("-", "_").split()
            )
        )

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.options.lake)

    @cached_property
    def bucket(self) -> discovery.WebBucket:
        listing_url = self.options.listing_url
        http_get = self.get or with_retries()
        return discovery.WebBucket(
            listing_url, self.options.download_url or listing_url, http_get
        )

    @cached_property
    def api(self) -> LiveApi:
        urls = dict(pair.split("=", 1) for pair in self.options.api)
        return LiveApi(
            urls, self.get or get_once, RateLimit(self.options.weight_budget)
        )

    @cached_property
    def messages(self) -> DataFrame:
        options = self.options
        return runner.read_messages(
            self.spark, options.landed, options.format, options.batch_bytes
        )


class Command(NamedTuple):
    """A job, its options, and the SQL predicate that marks a result row as a failure."""

    job: Callable[[Run, argparse.Namespace], DataFrame]
    options: str
    failure: str | None


COMMANDS: dict[str, Command] = {}


def command(options: str, failure: str | None = None) -> Callable:
    """Register a function as the command of the same name."""

    def register(job: Callable) -> Callable:
        COMMANDS[job.__name__.replace("_", "-")] = Command(job, options, failure)
        return job

    return register


@command(f"{_SERIES_OPTIONS} {_BUCKET_OPTIONS} {_SYMBOL_FILTER_OPTIONS}")
def list_symbols(run: Run, given: argparse.Namespace) -> DataFrame:
    """List the symbols in the bucket for one data type."""
    selection = run.published
    pages = run.bucket.symbol_pages(run.spark, selection)
    folders = (selection.markets, selection.frequency, selection.data_type)
    return discovery.list_symbols(pages, *folders, run.wanted)


@command(f"market {_BUCKET_OPTIONS} {_SYMBOL_FILTER_OPTIONS} lake lifetime-minutes")
def look_up_symbols(run: Run, given: argparse.Namespace) -> DataFrame:
    """List the cached symbols, first refreshing the markets whose metadata has expired."""

    def fetch_symbol_pages(markets: Sequence[str]) -> DataFrame:
        selections = (
            replace(backfill.HOURLY_CANDLES, market=m, frequency="daily")
            for m in markets
        )
        return reduce(
            DataFrame.union, (run.bucket.symbol_pages(run.spark, s) for s in selections)
        )

    filters_by_market = dict.fromkeys(run.selection.markets, run.wanted)
    ttl = timedelta(minutes=given.lifetime_minutes)
    return discovery.look_up_symbols(
        fetch_symbol_pages, run.lake, given.as_of, filters_by_market, ttl
    )


@command(f"{_SERIES_OPTIONS} {_BUCKET_OPTIONS} sidecars", failure="status = 'error'")
def list_files(run: Run, given: argparse.Namespace) -> DataFrame:
    """List the published data files, or their checksum sidecars."""
    pages = run.bucket.file_pages(run.spark, run.published)
    return discovery.list_files(pages, only="sidecars" if given.sidecars else "data")


@command(f"{_SERIES_OPTIONS} mirror")
def adopt(run: Run, given: argparse.Namespace) -> DataFrame:
    """Reconcile the mirror's manifest with its directory, and list the differences."""
    return run.mirror.adopt(run.selection)


@command(f"{_SERIES_OPTIONS} mirror")
def discarded(run: Run, given: argparse.Namespace) -> DataFrame:
    """List the files removed from the mirror that can now be deleted from storage."""
    return run.mirror.discarded(run.selection)


@command(f"{_SERIES_OPTIONS} {_BUCKET_OPTIONS} mirror dry-run")
def repair(run: Run, given: argparse.Namespace) -> DataFrame:
    """Re-download the mirror's missing and stale files, and verify those that drifted."""
    files, _ = run.bucket.list(run.spark, run.published)
    return mirroring.repair(
        files, run.mirror, given.as_of, run.published, given.dry_run
    )


@command(
    f"{_SERIES_OPTIONS} {_BUCKET_OPTIONS} mirror trust-manifest lookback-days dry-run",
    failure="outcome = 'failed'",
)
def download(run: Run, given: argparse.Namespace) -> DataFrame:
    """Download new and changed files into the mirror."""
    files, failed_listings = run.bucket.list(run.spark, run.published)
    outcomes = mirroring.download(
        files,
        run.checked_mirror,
        given.as_of,
        run.published,
        given.lookback_days,
        given.dry_run,
    )
    failed_outcomes = failed_listings.selectExpr(
        "*", "'failed' AS outcome", "'cannot be listed' AS error"
    )
    return outcomes.unionByName(failed_outcomes, allowMissingColumns=True)


@command(
    f"{_SERIES_OPTIONS} mirror trust-manifest keep-failed dry-run",
    failure="outcome = 'failed'",
)
def verify(run: Run, given: argparse.Namespace) -> DataFrame:
    """Verify the mirror's ZIP files against their checksums."""
    result = mirroring.verify(
        run.checked_mirror, given.as_of, run.selection, given.keep_failed, given.dry_run
    )
    return result.withColumnRenamed("state", "outcome")


@command(
    f"{_SERIES_OPTIONS} {_API_OPTIONS} mirror lake lookback-days between",
    failure="error IS NOT NULL",
)
def fill(run: Run, given: argparse.Namespace) -> DataFrame:
    """Backfill the mirror's missing days, or a given range, from the API."""
    common_args = (run.api, run.mirror, run.lake, given.as_of, run.selection)
    if given.between:
        return filling.fill_range(*common_args, *given.between).ranges
    expected_series = run.selection.series(run.spark) if given.symbols else None
    return filling.fill_gaps(*common_args, run.lookback_days, expected_series).ranges


@command(
    f"{_SERIES_OPTIONS} {_API_OPTIONS} mirror lake lookback-days",
    failure="error IS NOT NULL",
)
def complete(run: Run, given: argparse.Namespace) -> DataFrame:
    """Backfill the time ranges missing from the mirror, including partially filled days."""
    common_args = (run.api, run.mirror, run.lake, given.as_of, run.selection)
    return completing.fill_uncovered_ranges(*common_args, run.lookback_days)


@command("market symbols interval lake lookback-days request-weight weight-budget")
def plan_requests(run: Run, given: argparse.Namespace) -> DataFrame:
    """Schedule the API requests for the lake's missing candle days without sending them."""
    limits = (run.lookback_days, given.request_weight, given.weight_budget)
    return request_planning.plan_requests(
        run.lake, given.as_of, run.selection, *limits
    ).requests


@command(
    f"{_SERIES_OPTIONS} {_API_OPTIONS} lake lookback-days", failure="error IS NOT NULL"
)
def fill_lake(run: Run, given: argparse.Namespace) -> DataFrame:
    """Append rows from the API for the days missing from the lake's series."""
    return filling.fill_lake_gaps(
        run.api, run.lake, given.as_of, run.selection, run.lookback_days
    )


@command(f"{_SERIES_OPTIONS} {_BUCKET_OPTIONS} mirror trust-manifest lake")
def update(run: Run, given: argparse.Namespace) -> DataFrame:
    """Download new files, remove superseded backfills, and load the changes incrementally."""
    files, _ = run.bucket.list(run.spark, run.published)
    return updating.update(
        files, run.checked_mirror, run.lake, given.as_of, run.selection
    )


@command(
    f"{_SERIES_OPTIONS} mirror lake lookback-days raw-trade-sides",
    failure="failed_files > 0",
)
def load(run: Run, given: argparse.Namespace) -> DataFrame:
    """Load the mirror's files into the lake."""
    return ingest.ingest(
        run.mirror,
        run.lake,
        given.as_of,
        run.selection,
        given.lookback_days,
        given.raw_trade_sides,
    )


@command(
    f"{_SERIES_OPTIONS} {_BUCKET_OPTIONS} mirror lake", failure="outcome != 'recovered'"
)
def replay(run: Run, given: argparse.Namespace) -> DataFrame:
    """Re-download dead-lettered files, and load those that are now valid."""
    pending_instruments = (
        replaying.get_unresolved_dead_letters(run.lake, run.selection)
        .select(INSTRUMENT_KEY)
        .distinct()
    )
    files, _ = run.bucket.list(
        run.spark, replace(run.published, among=pending_instruments)
    )
    return replaying.replay_dead_letters(
        files, run.mirror, run.lake, given.as_of, run.published
    )


@command(
    f"{_SERIES_OPTIONS} {_BUCKET_OPTIONS} {_API_OPTIONS} {_LANDING_OPTIONS} mirror trust-manifest lake"
)
def build(run: Run, given: argparse.Namespace) -> DataFrame:
    """Load the mirror, fill its gaps, stream the landed messages, and update the files."""
    files, _ = run.bucket.list(run.spark, run.published)
    sources = building.Sources(files, run.api, run.messages)
    return building.build_lake(
        sources, run.checked_mirror, run.lake, given.as_of, run.selection
    )


@command(f"{_SERIES_OPTIONS} mirror check-integrity", failure="NOT is_healthy")
def check_mirror(run: Run, given: argparse.Namespace) -> DataFrame:
    """Report the completeness, freshness and integrity of the mirror."""
    return checks.check_mirror(
        run.mirror, given.as_of, run.selection, check_integrity=given.check_integrity
    ).series


@command(f"{_SERIES_OPTIONS} lake table outlier-limit", failure="NOT is_clean")
def check_lake(run: Run, given: argparse.Namespace) -> DataFrame:
    """Report the anomalies in a lake table, scanning only the days that need checking."""
    return health.check_incrementally(
        run.lake, given.table, run.selection, given.outlier_limit
    )


@command(
    "market symbols interval lake batch outlier-limit",
    failure="count_after > count_before",
)
def track_health(run: Run, given: argparse.Namespace) -> DataFrame:
    """Report changes in the candle table's anomalies since the last run, or from loading a batch."""
    tracker = health.HealthTracker(run.lake, given.outlier_limit)
    if not given.batch:
        return tracker.check(given.as_of, run.selection)
    batch = run.spark.read.schema(to_ddl(RAW_KLINES)).parquet(given.batch)
    return tracker.load(batch, given.as_of, run.selection)


@command(f"{_SERIES_OPTIONS} {_API_OPTIONS} lake")
def heal(run: Run, given: argparse.Namespace) -> DataFrame:
    """Backfill gaps within the lake's candle series from the API."""
    return candle_loads.fill_candle_gaps(run.api, run.lake, given.as_of, run.selection)


@command("lake")
def compact(run: Run, given: argparse.Namespace) -> DataFrame:
    """Deduplicate the trade table, and prune superseded rows from the live tables."""
    compaction.prune_live_tables(run.lake)
    return compaction.compact_trades(run.lake)


@command("lake of symbols min-files small-bytes")
def merge_files(run: Run, given: argparse.Namespace) -> DataFrame:
    """Compact the partitions of a table that have accumulated small files from appends."""
    thresholds = (given.min_files, given.small_bytes)
    return small_files.merge_small_files(
        run.lake.table(given.of), run.selection, *thresholds
    )


@command(f"market {_BUCKET_OPTIONS} lake")
def refresh_metadata(run: Run, given: argparse.Namespace) -> DataFrame:
    """Rebuild the symbol and venue tables from the bucket listings."""
    candle_selection = replace(
        backfill.HOURLY_CANDLES, market=given.market, frequency="daily"
    )
    pages = run.bucket.symbol_pages(run.spark, candle_selection)
    discovery.refresh_symbols_from_archive(
        pages, run.lake, given.as_of, candle_selection.markets
    )
    discovery.refresh_venues(run.lake, given.as_of)
    return run.lake.table("venues").read()


@command(f"{_API_OPTIONS} lake symbols")
def refresh_metadata_from_api(run: Run, given: argparse.Namespace) -> DataFrame:
    """Rebuild the symbol and venue tables from the API's exchange info."""
    exchange_info = run.api.exchange_info(run.spark)
    discovery.refresh_symbols_from_api(exchange_info, run.lake, allowed=given.symbols)
    discovery.refresh_venues(run.lake, given.as_of)
    return run.lake.table("venues").read()


@command(
    f"{_SERIES_OPTIONS} {_BUCKET_OPTIONS} {_API_OPTIONS} mirror trust-manifest lake lookback-days max-symbols",
    failure="status = 'failed'",
)
def daily(run: Run, given: argparse.Namespace) -> DataFrame:
    """Refresh metadata, download, verify, fill gaps, load and check."""
    selection = backfill.archive_selection(run.selection)
    pages = run.bucket.symbol_pages(run.spark, selection)
    if given.max_symbols:
        selected_symbols = backfill.choose_symbols(pages, selection, given.max_symbols)
        selection = replace(selection, among=selected_symbols.select(INSTRUMENT_KEY))
    files, failed_listings = run.bucket.list(run.spark, selection)
    exchange = backfill.Exchange(pages, files, run.api, failed_listings)
    return backfill.backfill(
        exchange,
        run.checked_mirror,
        run.lake,
        given.as_of,
        selection,
        run.lookback_days,
    )


@command(f"into {_LANDING_OPTIONS} every lake")
def stream(run: Run, given: argparse.Namespace) -> DataFrame:
    """Stream landed messages into a live table, and count its rows per symbol."""
    _STREAM_JOBS[given.into](run.messages, run.lake, given.every).awaitTermination()
    return run.lake.table(given.into).read().groupBy(INSTRUMENT_KEY).count()


@command("market symbols between lake folder")
def export_tapes(run: Run, given: argparse.Namespace) -> DataFrame:
    """Export each symbol's events in replay order, and count them."""
    filters = (given.market, given.symbols, given.between)
    return (
        serving.export_event_tapes(run.lake, given.folder, *filters)
        .groupBy(INSTRUMENT_KEY)
        .count()
    )


@command("lake sql symbols")
def query(run: Run, given: argparse.Namespace) -> DataFrame:
    """Run SQL over the lake's tables and views, optionally filtered to the given symbols."""
    return serving.run_sql(run.lake, given.sql, given.as_of, symbols=given.symbols)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="marketlake")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options, _) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS.get(option, _BOOLEAN_FLAG))
        subparser.add_argument(
            "--as-of", type=datetime.fromisoformat, default=datetime.now(UTC)
        )
        subparser.add_argument(
            "--output", help="write the result to this new folder, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, get: HttpGetter | None = None) -> int:
    """Run one command and print its result as CSV. Return exit code 1 if any row is a failure."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        selection = Selection(
            *(getattr(options, name, None) for name in _SERIES_OPTIONS.split())
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    job, _, failure_condition = COMMANDS[options.command]
    spark = SparkSession.getActiveSession() or build_session()
    result = job(Run(spark, options, selection, get), options)
    if options.output:
        result.write.parquet(options.output)
        result = spark.read.schema(result.schema).parquet(options.output)
    else:
        result = checkpoint(result)
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(result.columns)
        writer.writerows(result.toLocalIterator())
    return int(
        failure_condition is not None and not result.where(failure_condition).isEmpty()
    )
