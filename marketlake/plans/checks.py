"""Scheduled health checks for the mirror and the lake."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.markets import SELECT_ALL, Selection, require_one_of
from marketlake.operators import anomalies, archive_health, contracts, gaps
from marketlake.plans.reporting import log_totals, checkpoint_and_log
from marketlake.schemas import CANDLE_SERIES_KEY, INSTRUMENT_KEY, TRADE_SERIES_KEY
from marketlake.session import checkpoint_and_count
from marketlake.storage.lake import Lake
from marketlake.storage.mirror import Mirror

SERIES_KEYS_BY_TABLE = {
    "klines": CANDLE_SERIES_KEY,
    "trades": TRADE_SERIES_KEY,
    "funding": INSTRUMENT_KEY,
}


class MirrorHealth(NamedTuple):
    """A summary row per series, and a detail row per missing day or corrupt file."""

    series: DataFrame
    findings: DataFrame


def check_mirror(
    mirror: Mirror,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
    max_stale_days: int = archive_health.MAX_STALE_DAYS,
    check_integrity: bool = False,
) -> MirrorHealth:
    """Return a health report for the selected series in the mirror."""
    return check_files(mirror.files(selection), as_of, max_stale_days, check_integrity)


def check_files(
    inventory: DataFrame,
    as_of: datetime,
    max_stale_days: int = archive_health.MAX_STALE_DAYS,
    check_integrity: bool = False,
) -> MirrorHealth:
    """Return a health report for any inventory. Files are hashed only if `check_integrity` is set."""
    corrupt_files_df = None
    if check_integrity:
        corrupt_files_df = checkpoint_and_log(
            "corrupt files", archive_health.find_corrupt_files(inventory)
        )
    return MirrorHealth(
        archive_health.series_health(
            inventory, as_of, max_stale_days, corrupt_files_df
        ),
        archive_health.health_findings(inventory, corrupt_files_df),
    )


def check_table(
    lake: Lake,
    table: str,
    selection: Selection = SELECT_ALL,
    outlier_threshold: float = anomalies.OUTLIER_Z_THRESHOLD,
) -> DataFrame:
    """Return the anomalies per selected series. The report is empty if the table does not exist."""
    require_one_of("table", table, SERIES_KEYS_BY_TABLE)
    df = lake.current(table, selection)
    return anomalies.anomaly_report(df, SERIES_KEYS_BY_TABLE[table], outlier_threshold)


def check_freshness(
    lake: Lake, as_of: datetime, table: str = "klines", max_hours: int = 24
) -> DataFrame:
    """Return the symbols and sources that lag by more than `max_hours`, and log their count."""
    breaches_df = anomalies.find_freshness_breaches(
        lake.current(table), as_of, max_hours
    )
    return checkpoint_and_log("stale groups", breaches_df)


def check_candle_gaps(
    lake: Lake, as_of: datetime, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the ranges of missing candles. Series with an unknown interval are dead-lettered."""
    klines_df = lake.current("klines", selection)
    error_message = F.format_string(
        "%s: unknown interval '%s'", "trade_type", "bar_interval"
    )
    unknown_interval_df = gaps.find_unknown_interval_series(klines_df).withColumns(
        {"data_type": F.lit("klines"), "error": error_message}
    )
    lake.log_failures(unknown_interval_df, "gap_check", as_of)
    return gaps.find_candle_gaps(klines_df)


def check_contract(
    df: DataFrame, contract: contracts.DataContract, identify_by: Sequence[str] = ()
) -> DataFrame:
    """Return the contract violations, and log the pass/fail status with row and error counts."""
    violations_df, error_count = checkpoint_and_count(
        contracts.find_violations(df, contract, identify_by)
    )
    metrics = {
        "passed": not error_count,
        "row_count": df.count(),
        "error_count": error_count,
    }
    log_totals(
        f"{contract.source} {contract.market} {contract.data_type} contract", metrics
    )
    return violations_df
