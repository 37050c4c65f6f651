import json

import pytest

from marketlake.markets import Selection
from marketlake.operators.verification import audit_checksums
from marketlake.plans import filling, ingest
from marketlake.sources.api import LiveApi, RecordedApi
from marketlake.sources.rate_limits import RateLimit
from tests.builders import (
    NOW,
    make_candle,
    make_candle_files,
    january_datetime,
    klines,
    january_millis,
    responses,
    populate_mirror,
    january_micros,
)
from tests.comparing import rows_of

HOURLY_KLINES = Selection("spot", data_type="klines", symbols=["AAUSDT"], interval="1h")
URLS = {"spot": "https://example.invalid"}
HIGH_RATE_LIMIT = RateLimit(budget=600_000)


def test_backfills_missing_days_exactly_once(spark, mirror, lake):
    populate_mirror(mirror, make_candle_files(6) | make_candle_files(8))
    revised_candles = [
        make_candle(january_millis(7), "1"),
        make_candle(january_millis(7), "12,5"),
        make_candle(january_millis(8)),
    ]
    calls = [
        {"body": revised_candles},
        {"status": 502, "start_ms": january_millis(9), "end_ms": january_millis(10)},
    ]
    api = RecordedApi(responses(spark, calls))

    result = filling.fill_gaps(api, mirror, lake, NOW, HOURLY_KLINES, lookback_days=5)
    assert rows_of(result.ranges, "start_ms", "status") == [
        (january_millis(5, 12), "empty"),
        (january_millis(7), "filled"),
        (january_millis(9), "failed"),
    ]
    assert lake.dead_letters.read().count() == 1
    assert filling.fill_gaps(
        api, mirror, lake, NOW, HOURLY_KLINES, lookback_days=5
    ).rows.isEmpty()
    assert rows_of(lake.events(), "event_type", "data_date") == [
        ("filled", "2024-01-07")
    ]
    assert rows_of(audit_checksums(mirror.files().where("is_backfill")), "passed") == [
        (True,)
    ]

    ingest.ingest(mirror, lake, NOW, HOURLY_KLINES)
    backfilled_df = lake.table("klines").read().where("source = 'api_filled'")
    assert rows_of(backfilled_df, "ts_event", "close", "volume") == [
        (january_micros(7), None, 5.0)
    ]


def test_merges_overlapping_ranges_into_one_file(spark, mirror, lake, tmp_path):
    api = RecordedApi(
        responses(
            spark,
            [{"body": [make_candle(january_millis(7, hour)) for hour in range(5)]}],
        )
    )
    for start, end in [(0, 2), (1, 3)]:
        filling.fill_range(
            api,
            mirror,
            lake,
            NOW,
            HOURLY_KLINES,
            january_datetime(7, start),
            january_datetime(7, end),
        )
    (file,) = tmp_path.rglob("*.csv")
    open_times = [line.split(",")[0] for line in file.read_text().splitlines()]
    assert open_times == [
        "open_time",
        *(str(january_millis(7, hour)) for hour in range(3)),
    ]


def test_live_candles_are_fetched_in_pages_of_at_most_1000(mirror, lake):
    def fake_get(url, query):
        open_times = range(query["startTime"], query["endTime"] + 1, 60_000)
        assert (
            url.endswith("/klines")
            and query["interval"] == "1m"
            and len(open_times) <= 1000
        )
        return 200, json.dumps([make_candle(open_time) for open_time in open_times])

    selection = Selection("spot", data_type="klines", symbols=["AAUSDT"], interval="1m")
    api = LiveApi(URLS, fake_get, HIGH_RATE_LIMIT)
    result = filling.fill_range(
        api, mirror, lake, NOW, selection, january_datetime(1), january_datetime(3)
    )
    assert rows_of(result.ranges, "rows_filled") == [(2 * 1440,)]


def test_paginates_through_all_trades_in_high_volume_hour(mirror, lake):
    all_trades = [
        {"a": trade_id, "T": january_millis(1) + trade_id // 1500, "p": "1"}
        for trade_id in range(2500)
    ]

    def fake_get(url, query):
        start = query.get("startTime", 0)
        end = query.get("endTime", january_millis(9))
        matching_trades = [trade for trade in all_trades if start <= trade["T"] <= end]
        return 200, json.dumps(
            matching_trades[query.get("fromId", 0) :][: query["limit"]]
        )

    selection = Selection("spot", data_type="aggTrades", symbols=["AAUSDT"])
    api = LiveApi(URLS, fake_get, HIGH_RATE_LIMIT)
    result = filling.fill_range(
        api, mirror, lake, NOW, selection, january_datetime(1), january_datetime(1, 2)
    )
    assert rows_of(result.rows, "entry_id") == [(trade_id,) for trade_id in range(2500)]


def test_monthly_funding_file_covers_entire_month(spark, mirror, lake):
    populate_mirror(
        mirror, {"data/futures/um/monthly/fundingRate/A/A-fundingRate-2023-12.zip": "x"}
    )
    api = RecordedApi(responses(spark, []))
    selection = Selection(data_type="fundingRate")
    gaps_df = filling.fill_gaps(api, mirror, lake, NOW, selection).ranges
    assert rows_of(gaps_df, "start_ms", "end_ms") == [
        (january_millis(1), january_millis(10, 12))
    ]


@pytest.mark.parametrize("data_type", ["fundingRate", "trades"])
def test_rejects_data_types_unsupported_by_api(mirror, lake, data_type):
    selection = Selection("spot", data_type=data_type, symbols=["AAUSDT"])
    with pytest.raises(ValueError):
        filling.fill_range(
            LiveApi(URLS),
            mirror,
            lake,
            NOW,
            selection,
            january_datetime(1),
            january_datetime(2),
        )


def make_flaky_api(spark):
    """Return two APIs: the first fails on one of a day's two candles, the second returns both."""
    failure = {
        "status": 502,
        "start_ms": january_millis(9, 1),
        "end_ms": january_millis(9, 2),
    }
    attempts = [
        [{"body": [make_candle(january_millis(9))]}, failure],
        [{"body": [make_candle(january_millis(9)), make_candle(january_millis(9, 1))]}],
    ]
    return [RecordedApi(responses(spark, calls)) for calls in attempts]


def test_refetches_mirror_range_with_failed_page(spark, mirror, lake):
    populate_mirror(mirror, make_candle_files(8) | make_candle_files(10))
    failing_api, healthy_api = make_flaky_api(spark)
    results = [
        filling.fill_gaps(api, mirror, lake, NOW, HOURLY_KLINES, 2)
        for api in (failing_api, healthy_api, healthy_api)
    ]
    assert [rows_of(result.ranges, "rows_filled") for result in results] == [
        [(1,)],
        [(2,)],
        [],
    ]


def test_refetches_lake_range_with_failed_page_without_duplicates(spark, lake):
    lake.table("klines").append(
        klines(
            spark, [{"ts_event": january_micros(8)}, {"ts_event": january_micros(10)}]
        )
    )
    failing_api, healthy_api = make_flaky_api(spark)
    results = [
        filling.fill_lake_gaps(api, lake, NOW, HOURLY_KLINES, 2)
        for api in (failing_api, healthy_api, healthy_api)
    ]
    assert [rows_of(ranges_df, "rows_filled") for ranges_df in results] == [
        [(1,)],
        [(1,)],
        [],
    ]
    backfilled_df = lake.table("klines").read().where("source = 'api_filled'")
    assert rows_of(backfilled_df, "ts_event", "trade_count") == [
        (january_micros(9), 4),
        (january_micros(9, 1), 4),
    ]


def test_maps_monthly_interval_to_api_name(mirror, lake):
    def fake_get(url, query):
        return (
            (200, json.dumps([make_candle(january_millis(1))]))
            if query["interval"] == "1M"
            else (400, None)
        )

    selection = Selection(
        "spot", data_type="klines", symbols=["AAUSDT"], interval="1mo"
    )
    api = LiveApi(URLS, fake_get, HIGH_RATE_LIMIT)
    result = filling.fill_range(
        api, mirror, lake, NOW, selection, january_datetime(1), january_datetime(3)
    )
    assert rows_of(result.ranges, "bar_interval", "status") == [("1mo", "filled")]
