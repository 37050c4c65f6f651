import random
import statistics
from datetime import UTC, datetime

import pytest

from marketlake.functions.epochs import micros
from marketlake.markets import Selection
from marketlake.operators import anomalies, gaps
from marketlake.operators.inventory import build_series_inventory
from marketlake.operators.price_bands import sigma_clip_bands
from marketlake.plans import checks
from tests.brute_force import clip_outliers
from tests.builders import (
    NOW,
    candle_path,
    klines,
    january_millis,
    make_files_df,
    trades,
    january_micros,
)
from tests.comparing import assert_same_rows, rows_of


def make_daily_files_df(spark, *days):
    return build_series_inventory(
        make_files_df(spark, {candle_path(day): "x" for day in days})
    )


def test_detects_leading_interior_trailing_and_no_data_gaps(spark):
    sidecar_only_df = build_series_inventory(
        make_files_df(spark, {f"{candle_path(5, 'B')}.CHECKSUM": "x"})
    )
    gaps_df = gaps.find_mirror_gaps(
        make_daily_files_df(spark, 3, 4, 7).union(sidecar_only_df), NOW, 9
    )
    assert rows_of(gaps_df, "symbol", "start_ms", "end_ms", "kind") == [
        ("AAUSDT", january_millis(1, 12), january_millis(3), "leading"),
        ("AAUSDT", january_millis(5), january_millis(7), "interior"),
        ("AAUSDT", january_millis(8), january_millis(10, 12), "trailing"),
        ("B", january_millis(1, 12), january_millis(10, 12), "no_data"),
    ]


@pytest.mark.parametrize(
    "days, is_stale, missing",
    [
        ((3, 4, 7), False, ["2024-01-05", "2024-01-06"]),
        ((3, 4, 6), True, ["2024-01-05"]),
    ],
)
def test_staleness_counts_as_one_missing_day(spark, days, is_stale, missing):
    health = checks.check_files(make_daily_files_df(spark, *days), NOW)
    assert rows_of(health.series, "is_stale", "completeness_pct") == [(is_stale, 60.0)]
    assert [day for (day,) in rows_of(health.findings, "subject")] == missing


def test_anomaly_report_counts_invalid_values_and_duplicate_timestamps(spark):
    rows = [
        {"ts_event": january_micros(1), "open": 0.0, "low": None},
        {"ts_event": january_micros(1), "high": 0.0, "volume": 0.0},
        {"ts_event": january_micros(1)},
        {"ts_event": january_micros(4)},
    ]
    report_df = anomalies.anomaly_report(klines(spark, rows), ["symbol"])
    assert rows_of(report_df) == [("AAUSDT", 4, 3, 1, 1, 2, 0, False)]


def test_check_table_ignores_missing_table_and_unselected_symbols(spark, lake):
    assert checks.check_table(lake, "trades").isEmpty()
    rows = [
        {"ts_event": january_micros(1)},
        {"ts_event": january_micros(1), "symbol": "B", "open": 0.0},
    ]
    lake.table("klines").append(klines(spark, rows))
    report_df = checks.check_table(lake, "klines", Selection(symbols=["AAUSDT"]))
    assert rows_of(report_df, "is_clean") == [(True,)]


def test_gap_check_uses_calendar_months_and_dead_letters_unknown_intervals(spark, lake):
    open_times = [micros(datetime(2024, month, 31, 6, tzinfo=UTC)) for month in (1, 5)]
    rows = [
        {"ts_event": ts, "bar_interval": interval}
        for ts in open_times
        for interval in ("1mo", "2d")
    ]
    lake.table("klines").append(klines(spark, rows))
    leap_day = micros(datetime(2024, 2, 29, 6, tzinfo=UTC))
    assert rows_of(checks.check_candle_gaps(lake, NOW), "gap_start", "gap_size") == [
        (leap_day, 3)
    ]
    assert rows_of(lake.dead_letters.read(), "error") == [
        ("spot: unknown interval '2d'",)
    ]


def test_finds_trade_id_gaps_across_bitmap_and_block_boundaries(spark):
    trade_ids = sorted(
        {*range(-70, 400), 1 << 50} - {-65, -1, 0, 63, 65, *range(128, 256)}
    )
    trades_df = trades(
        spark, [{"trade_id": n, "ts_event": n % 1000} for n in trade_ids * 2]
    )
    gaps_df = gaps.find_trade_id_gaps(trades_df, block_widths=(16, 256))
    gap_bounds = [(a, b) for a, b in zip(trade_ids, trade_ids[1:]) if b - a > 1]
    expected = [(a, b, b - a - 1, a % 1000, b % 1000) for a, b in gap_bounds]
    assert [row[3:] for row in rows_of(gaps_df)] == expected


@pytest.mark.parametrize("cells_per_series", [4, 100, 10_000])
def test_sigma_clipping_is_exact_regardless_of_cells_per_series(
    spark, cells_per_series
):
    rng = random.Random(1)
    closes = [rng.paretovariate(3) for _ in range(400)] + [1e9, 0.0]
    klines_df = klines(spark, [{"close": close} for close in closes])
    clip_count, inliers = clip_outliers(closes)
    counts = (clip_count, len(inliers), len(closes) - len(inliers))
    bands = [
        row[3:]
        for row in rows_of(
            sigma_clip_bands(klines_df, cells_per_series=cells_per_series)
        )
    ]
    assert clip_count > 3
    assert_same_rows(
        bands, [(*counts, statistics.fmean(inliers), min(inliers), max(inliers))]
    )
