import pytest

from marketlake import schemas
from marketlake.markets import Selection
from marketlake.plans import ingest
from marketlake.sources import vendor
from tests.builders import (
    NOW,
    make_candle,
    make_candle_files,
    candle_path,
    to_csv_text,
    make_df,
    january_millis,
    responses,
    populate_mirror,
    january_micros,
    make_zip,
)
from tests.comparing import rows_of

HOURLY_KLINES = Selection(data_type="klines", interval="1h")


def test_ingest_is_idempotent_and_dead_letters_corrupt_files(mirror, lake):
    # The corrupt file is synthetic.
    populate_mirror(mirror, make_candle_files(1) | {candle_path(2): "no zip"})
    for _ in range(2):
        report_df = ingest.ingest(mirror, lake, NOW, HOURLY_KLINES)
    assert rows_of(report_df, "file_count", "failed_files", "row_count") == [(2, 1, 2)]
    assert rows_of(lake.table("klines").read(), "ts_event") == [
        (january_micros(1),),
        (january_micros(1, 1),),
    ]
    dead_letters = rows_of(lake.dead_letters.read(), "path", "error")
    assert dead_letters == [
        (candle_path(2), "AAUSDT-1h-2024-01-02.zip: File is not a zip file")
    ]
    assert (
        '"row_count":2' in lake.events().where("event_type = 'sunk'").first().metadata
    )


def test_zip_without_members_is_treated_as_empty_not_corrupt(mirror, lake):
    empty_zip = b"PK\x05\x06" + bytes(18)
    populate_mirror(mirror, {candle_path(1): empty_zip})
    assert rows_of(ingest.validate_files(mirror, lake, NOW), "row_count", "error") == [
        (0, None)
    ]


def test_raw_trades_do_not_overwrite_aggregate_trades(mirror, lake):
    row_by_data_type = {
        "aggTrades": [7, 1, 1, 0, 0, january_millis(1), "True"],
        "trades": [8, 1, 1, 1, january_micros(1), "false"],
    }
    path_template = "data/spot/daily/{0}/AAUSDT/AAUSDT-{0}-2024-01-01.zip"
    populate_mirror(
        mirror,
        {
            path_template.format(data_type): make_zip(to_csv_text(row))
            for data_type, row in row_by_data_type.items()
        },
    )
    for data_type in row_by_data_type:
        ingest.ingest(
            mirror, lake, NOW, Selection(data_type=data_type), raw_trade_sides=True
        )
    stored_rows = rows_of(
        lake.table("trades").read(), "trade_id", "rtype", "side", "ts_event"
    )
    assert stored_rows == [
        (7, "agg", "sell", january_micros(1)),
        (8, "trade", "buy", january_micros(1)),
    ]


def test_late_arriving_row_does_not_overwrite_older_partition(mirror, lake):
    populate_mirror(mirror, make_candle_files(1))
    ingest.ingest(mirror, lake, NOW, HOURLY_KLINES)
    populate_mirror(
        mirror,
        {
            candle_path(9): make_zip(
                to_csv_text(
                    make_candle(january_millis(9)), make_candle(january_millis(1, 23))
                )
            )
        },
    )
    for _ in range(2):
        report_df = ingest.ingest(mirror, lake, NOW, HOURLY_KLINES, lookback_days=3)
    assert rows_of(report_df, "file_count") == [(1,)]
    event_times = [ts for (ts,) in rows_of(lake.table("klines").read(), "ts_event")]
    assert event_times == [
        january_micros(1),
        january_micros(1, 1),
        january_micros(1, 23),
        january_micros(9),
    ]


def test_rejects_data_type_without_target_table(mirror, lake):
    with pytest.raises(ValueError, match="bookDepth"):
        ingest.ingest(mirror, lake, NOW, Selection(data_type="bookDepth"))


def test_vendor_tick_ingest_is_idempotent_and_quarantines_invalid_rows(
    spark, lake, tmp_path
):
    rows = [
        {"tick_id": 'a,"b"\nc'},
        {"symbol": " "},
        {"exchange": None},
        {"tick_time": "7.5"},
    ]
    defaults = {
        "exchange": "venue",
        "symbol": " aausdt",
        "tick_time": str(january_micros(1)),
    }
    vendor.write_ticks(
        make_df(spark, schemas.VENDOR_TICKS, rows, **defaults), str(tmp_path / "csv")
    )
    ticks_df = vendor.read_ticks(spark, str(tmp_path / "csv"), quoted_line_breaks=True)
    for _ in range(2):
        ingest.ingest_vendor_ticks(ticks_df, lake, NOW)
    stored_df = lake.table("vendor_trades").read()
    assert rows_of(stored_df, "symbol", "source_specific_id") == [
        ("AAUSDT", 'a,"b"\nc')
    ]
    quarantined_df = lake.quarantine("vendor_ticks", schemas.VENDOR_TICKS).read()
    assert {row.reason for row in quarantined_df.collect()} == {
        "no symbol",
        "no exchange",
        "no time",
    }


def test_invalid_venue_responses_are_dead_lettered(spark, lake):
    rows = [
        {"body": [[january_millis(1), 1, 2]]},
        {"body": [], "bar_interval": "2d"},
        {"status": 429},
    ]
    ingest.ingest_venue_candles(responses(spark, rows, endpoint="ohlcv"), lake, NOW)
    stored_rows = rows_of(
        lake.table("venue_klines").read(), "close_time", "high", "low", "num_trades"
    )
    assert stored_rows == [(january_millis(1, 1) - 1, 2.0, None, 0)]
    errors = rows_of(lake.dead_letters.read(), "error")
    assert errors == [("response 1: unknown interval",), ("response 2: HTTP 429",)]
