"""Tests for multiple jobs writing to the same lake. All file corruption is synthetic."""

import zipfile
from collections import Counter

import pytest

from marketlake.markets import Selection
from marketlake.plans import (
    building,
    candle_loads,
    filling,
    ingest,
    replaying,
    updating,
)
from marketlake.sources.api import RecordedApi
from marketlake.sources.folders import Folder
from marketlake.storage.logs import KeyedLog
from marketlake.streaming import live_tables, runner
from tests.builders import (
    NOW,
    make_candle,
    make_candle_files,
    candle_path,
    to_csv_text,
    klines,
    make_message,
    january_millis,
    make_files_df,
    raw_klines,
    responses,
    populate_mirror,
    trades,
    january_micros,
    with_checksum_file,
    make_zip,
)
from tests.comparing import rows_of

HOURLY_KLINES = Selection(data_type="klines", interval="1h")


def make_archive_file(data_type, *rows, symbol="AAUSDT", period="2024-01-01"):
    folder = "futures/um/monthly" if data_type == "fundingRate" else "spot/daily"
    return {
        f"data/{folder}/{data_type}/{symbol}/{symbol}-{period}.zip": make_zip(
            to_csv_text(*rows)
        )
    }


@pytest.fixture
def opened(monkeypatch, tmp_path):
    """Return a function that counts how often tasks opened each ZIP since its last call."""
    access_log = tmp_path / "opened"
    original_open = Folder.open

    def spy_open(folder, path):
        with access_log.open("a") as log_file:
            log_file.write(f"{path}\n")
        return original_open(folder, path)

    def pop_open_counts():
        paths = access_log.read_text().split()
        access_log.write_text("")
        return Counter(path for path in paths if path.endswith(".zip"))

    access_log.touch()
    monkeypatch.setattr(Folder, "open", spy_open)
    return pop_open_counts


def test_ingest_opens_each_zip_once_and_loads_no_rows_from_zip_with_corrupt_tail(
    mirror, lake, opened
):
    csv_text = to_csv_text(*[make_candle(january_millis(2))] * 50_000, ["last"])
    corrupt_zip = make_zip(csv_text, method=zipfile.ZIP_STORED).replace(
        b"last\n", b"last!"
    )
    populate_mirror(mirror, make_candle_files(1) | {candle_path(2): corrupt_zip})
    report_df = ingest.ingest(mirror, lake, NOW, HOURLY_KLINES)
    assert rows_of(report_df, "failed_files", "row_count") == [(1, 2)]
    assert rows_of(lake.table("klines").read(), "ts_event") == [
        (january_micros(1),),
        (january_micros(1, 1),),
    ]
    assert opened() == {candle_path(1): 1, candle_path(2): 1}


def test_update_reads_only_changed_files_and_reuses_ingest_options(
    spark, mirror, lake, opened
):
    selection = Selection(data_type="trades")
    row = [8, 1, 1, 1, january_millis(1), "false"]
    populate_mirror(mirror, make_archive_file("trades", row))
    ingest.ingest(mirror, lake, NOW, selection, raw_trade_sides=True)
    opened()
    assert (
        updating.load_changes(mirror, lake, NOW, selection).isEmpty() and not opened()
    )

    changed_files = make_archive_file("trades", [9, *row[1:]]) | make_archive_file(
        "trades", row, symbol="NEW"
    )
    updating.update(
        make_files_df(spark, changed_files, NOW), mirror, lake, NOW, selection
    )
    assert rows_of(lake.table("trades").read(), "trade_id", "side") == [
        (8, "buy"),
        (9, "buy"),
    ]


def test_update_upserts_across_date_partitions_and_keeps_unmatched_rows(
    spark, mirror, lake
):
    api_rows = [
        {"trade_id": 1, "ts_event": january_micros(7)},
        {"trade_id": 2, "ts_event": january_micros(1)},
    ]
    lake.table("trades").append(trades(spark, api_rows, source="api_filled"))
    populate_mirror(
        mirror,
        make_archive_file("aggTrades", [1, 1, 1, 0, 0, january_millis(1), "true"]),
    )
    updating.load_changes(mirror, lake, NOW, Selection(data_type="aggTrades"))
    stored_rows = rows_of(lake.table("trades").read(), "trade_id", "source")
    assert stored_rows == [(1, "archive"), (2, "api_filled")]


def test_ingest_overwrites_whole_days_without_duplicates_after_interruption(
    spark, mirror, lake, stopped_at
):
    lake.table("klines").append(
        klines(
            spark, [{"ts_event": january_micros(1, 9)}, {"ts_event": january_micros(2)}]
        )
    )
    populate_mirror(mirror, make_candle_files(1))
    with stopped_at(KeyedLog, "put"):
        ingest.ingest(mirror, lake, NOW, HOURLY_KLINES)
    updating.load_changes(mirror, lake, NOW, HOURLY_KLINES)
    assert rows_of(lake.table("klines").read(), "ts_event") == [
        (january_micros(1),),
        (january_micros(1, 1),),
        (january_micros(2),),
    ]


def test_changed_funding_file_deletes_its_stale_rows_from_their_month(
    spark, mirror, lake
):
    selection = Selection(data_type="fundingRate")
    populate_mirror(
        mirror,
        make_archive_file(
            "fundingRate",
            [january_millis(1) - 1, 8, 1],
            [january_millis(1), 8, 2],
            period="2024-01",
        ),
    )
    ingest.ingest(mirror, lake, NOW, selection)
    changed_files_df = make_files_df(
        spark,
        make_archive_file("fundingRate", [january_millis(2), 8, 3], period="2024-01"),
        NOW,
    )
    updating.update(changed_files_df, mirror, lake, NOW, selection)
    assert rows_of(lake.table("funding").read(), "funding_rate") == [(3.0,)]


def test_all_candle_writers_can_run_sequentially_on_same_lake(
    spark, mirror, lake, opened
):
    def make_batch(*open_times):
        return raw_klines(
            spark, [{"open_time": str(open_time)} for open_time in open_times]
        )

    populate_mirror(mirror, make_candle_files(7))
    responses_df = responses(
        spark,
        [
            {
                "body": [
                    make_candle(january_millis(8, 1)),
                    make_candle(january_millis(9)),
                    make_candle(january_millis(10)),
                ]
            }
        ],
    )
    ingest.ingest(mirror, lake, NOW, HOURLY_KLINES)
    candle_loads.merge_batch(make_batch(january_millis(7, 2)), lake)
    candle_loads.replace_days(
        make_batch(january_millis(8), january_millis(8), january_millis(8, 2)), lake
    )
    candle_loads.fill_candle_gaps(RecordedApi(responses_df), lake, NOW)
    filling.fill_lake_gaps(RecordedApi(responses_df), lake, NOW, HOURLY_KLINES)
    candle_loads.load_from_cursors(responses_df, lake, NOW)
    updating.update(
        make_files_df(spark, make_candle_files(9)), mirror, lake, NOW, HOURLY_KLINES
    )
    candle_loads.merge_batch(make_batch(january_millis(6)), lake)
    hours_per_day = {6: 1, 7: 3, 8: 3, 9: 2, 10: 1}
    expected = [
        (january_micros(day, hour),)
        for day in hours_per_day
        for hour in range(hours_per_day[day])
    ]
    assert rows_of(lake.table("klines").read(), "ts_event") == expected
    assert opened() == {candle_path(7): 1, candle_path(9): 1}


def test_dead_letters_stay_unresolved_until_file_is_recovered(
    spark, mirror, lake, tmp_path
):
    def replay(bucket_files):
        result_df = replaying.replay_dead_letters(
            make_files_df(spark, bucket_files), mirror, lake, NOW, HOURLY_KLINES
        )
        return [
            row[1:] for row in rows_of(result_df, "path", "outcome", "rows_recovered")
        ]

    populate_mirror(
        mirror,
        make_candle_files(9) | {candle_path(day): "damaged" for day in range(1, 6)},
    )
    ingest.ingest(mirror, lake, NOW, HOURLY_KLINES)
    bucket_files = {
        candle_path(2): None,
        **make_candle_files(3),
        f"{candle_path(3)}.CHECKSUM": "0123",
        **with_checksum_file(candle_path(4), b"damaged there too"),
        **make_candle_files(5),
        **make_candle_files(9, close="7"),
    }
    assert replay(bucket_files) == list(zip(replaying.OUTCOMES, [0, 0, 0, 0, 2]))
    assert {(tmp_path / "mirror" / candle_path(day)).read_text() for day in (3, 4)} == {
        "damaged"
    }
    outcomes = [outcome for outcome, _ in replay(bucket_files | make_candle_files(1))]
    assert outcomes == ["recovered", "fetch_failed", "unverified", "still_broken"]
    assert rows_of(lake.table("klines").read(), "close") == [(2.0,)] * 6
    assert (lake.dead_letters.read().count(), lake.replays.read().count()) == (5, 9)
    assert lake.events().where("event_type = 'sunk'").count() == 3


def test_build_interrupted_at_each_stage_loads_each_event_exactly_once(
    spark, mirror, lake, deliver, stopped_at, tmp_path
):
    populate_mirror(mirror, make_candle_files(8))
    kline_messages = (
        make_message(hour, "kline", k={"t": january_millis(9, hour)})
        for hour in range(4)
    )
    spot_messages = [
        {**message, "trade_type": "spot", "symbol": "AAUSDT"}
        for message in kline_messages
    ]
    deliver(live_tables.keep_funding, *spot_messages)
    sources = building.Sources(
        make_files_df(spark, make_candle_files(9), NOW),
        RecordedApi(
            responses(
                spark,
                [
                    {
                        "body": [
                            make_candle(january_millis(9, 1)),
                            make_candle(january_millis(9, 2)),
                        ]
                    }
                ],
            )
        ),
        runner.read_messages(spark, str(tmp_path / "landed"), "json"),
    )
    for stage in [
        (filling, "fill_lake_gaps"),
        (live_tables, "keep_tables"),
        (updating, "update"),
    ]:
        with stopped_at(*stage):
            building.build_lake(sources, mirror, lake, NOW, HOURLY_KLINES)
    count_columns = ("file_rows", "api_rows", "streamed_rows", "api_replaced")
    for _ in range(2):
        report_df = building.build_lake(sources, mirror, lake, NOW, HOURLY_KLINES)
        assert rows_of(report_df, *count_columns) == [(4, 1, 1, 1)]
    row_sources = [
        source for _, source in rows_of(lake.current("klines"), "ts_event", "source")
    ]
    assert row_sources == [*["archive"] * 4, "api_filled", "ws_stream"]
    assert {"sunk", "filled", "streamed"} < {
        row.event_type for row in lake.events().collect()
    }
