import random
from datetime import date

import pytest

from marketlake.markets import Selection
from marketlake.plans import checks, health
from marketlake.storage.logs import KeyedLog
from marketlake.streaming import live_tables
from tests.builders import (
    NOW,
    klines,
    make_message,
    january_millis,
    raw_klines,
    trades,
    unreadable,
    january_micros,
)
from tests.comparing import rows_of


def make_stable_price_rows(*days):
    return [
        {"ts_event": january_micros(d, hour), "close": 10.0 + hour % 2}
        for d in days
        for hour in range(12)
    ]


def test_incremental_check_reads_only_partitions_with_changes_or_outliers(
    spark, lake, tmp_path
):
    table = lake.table("klines")
    table.append(
        klines(
            spark,
            [
                *make_stable_price_rows(1, 2, 3),
                {"ts_event": january_micros(3), "close": 12.1},
            ],
        )
    )
    assert rows_of(health.check_incrementally(lake, "klines"), "outlier_rows") == [(0,)]

    # Adding stable closes tightens the threshold, so a row in an unchanged partition becomes an outlier.
    table.append(
        klines(spark, [{**row, "close": 10.5} for row in make_stable_price_rows(5, 6)])
    )
    with unreadable(tmp_path, "lake/klines/ts_date=2024-01-0[12]/*/*.parquet"):
        report = rows_of(health.check_incrementally(lake, "klines"))
    assert report == [("spot", "AAUSDT", "1h", 61, 0, 0, 1, 1, 1, False)]
    assert report == rows_of(checks.check_table(lake, "klines"))


@pytest.mark.parametrize("table, build", [("klines", klines), ("trades", trades)])
def test_incremental_check_matches_full_check_on_misdated_and_streamed_rows(
    spark, lake, deliver, table, build
):
    rng, rows = random.Random(table), []
    for index in range(150):
        row = {
            "ts_event": rng.choice(
                [None, *[january_micros(rng.choice([1, 2, 4]), index % 24)] * 20]
            ),
            "close": rng.choice([None, 0.0, 90.0, *[rng.gauss(10, 1)] * 20]),
            "source": rng.choice(["archive", "manual"]),
            "symbol": rng.choice("AB"),
        }
        date_override = (
            {"ts_date": rng.choice([None, date(2024, 1, 7)])} if index % 9 == 0 else {}
        )
        rows.append({**row, **date_override, "trade_id": index})
    lake.table(table).append(build(spark, rows, trade_type="um"))
    messages = (
        make_message(
            n,
            ["kline", "aggTrade"][n % 2],
            k={"t": january_millis(4, n), "c": n * n},
            a=n,
            T=january_millis(9),
        )
        for n in range(20)
    )
    deliver(live_tables.keep_lake, *messages)
    for selection, threshold in [(Selection(symbols=["B"]), 3), (Selection(), 1.5)]:
        expected_df = checks.check_table(lake, table, selection, threshold)
        actual_df = health.check_incrementally(lake, table, selection, threshold)
        assert (actual_df.dtypes, rows_of(actual_df)) == (
            expected_df.dtypes,
            rows_of(expected_df),
        )


def test_incremental_check_returns_empty_report_for_missing_table(lake):
    assert health.check_incrementally(lake, "funding").isEmpty()


def test_load_reports_anomaly_changes_without_duplicate_alerts(spark, lake, stopped_at):
    existing_rows = [
        {"ts_event": january_micros(1), "volume": 0.0},
        {"ts_event": january_micros(3), "open": None},
    ]
    lake.table("klines").append(klines(spark, existing_rows))
    batch_df = raw_klines(
        spark, [{"open_time": str(january_millis(day))} for day in (1, 1, 5)]
    )
    tracker = health.HealthTracker(lake)
    with stopped_at(health.candle_loads, "replace_days"):
        tracker.load(batch_df, NOW)
    with stopped_at(KeyedLog, "put"):
        tracker.load(batch_df, NOW)
    assert [row[3:] for row in rows_of(tracker.load(batch_df, NOW))] == [
        ("duplicate_timestamps", 0, 1, "new", 2),
        ("missing_dates", 1, 2, "worse", 2),
        ("null_prices", 1, 1, "same", 2),
        ("zero_volumes", 1, 0, "resolved", 2),
    ]
    assert rows_of(tracker.load(batch_df, NOW), "status") == [("same",)] * 3
    assert rows_of(lake.events(), "event_type", "message") == [
        ("anomaly_detected", "duplicate_timestamps rose from 0 to 1"),
        ("anomaly_detected", "missing_dates rose from 1 to 2"),
    ]
