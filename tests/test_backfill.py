import json
from datetime import timedelta

import pytest

from marketlake import cli
from marketlake.markets import Selection
from marketlake.operators import lineage
from marketlake.plans import backfill, updating
from marketlake.sources.api import RecordedApi
from tests.builders import (
    NOW,
    make_candle,
    make_candle_files,
    candle_path,
    to_csv_text,
    listing,
    january_millis,
    make_files_df,
    pages,
    responses,
    populate_mirror,
    january_micros,
    with_checksum_file,
    make_zip,
)
from tests.comparing import rows_of


def test_backfill_resumes_after_interruption_and_next_run_adds_no_duplicates(
    spark, mirror, lake, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    # The corrupt file is synthetic. Once it has been discarded and backfilled, downloading it
    # again would load the valid file alongside the backfilled data.
    populate_mirror(mirror, make_candle_files(9) | {candle_path(9): "damaged"})
    exchange = backfill.Exchange(
        pages(spark, [{"body": listing(prefixes=["x/AAUSDT/"])}]),
        make_files_df(spark, make_candle_files(9) | {candle_path(9, "BBUSDT"): None}),
        RecordedApi(responses(spark, [{"body": [make_candle(january_millis(9))]}])),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(updating, "load_changes", raise_interrupted)
        backfill.backfill(exchange, mirror, lake, NOW)

    assert rows_of(
        backfill.backfill(exchange, mirror, lake, NOW + timedelta(minutes=5))
    ) == [
        ("spot", "AAUSDT", "done", 0, 1, 1, 1, 1, True),
        ("spot", "BBUSDT", "failed", 0, 0, 0, 0, 0, None),
    ]
    assert rows_of(lake.table("klines").read(), "ts_event", "source") == [
        (january_micros(9), "api_filled")
    ]
    assert rows_of(lake.table("venues").read(), "symbol_count") == [(0,), (0,), (1,)]

    backfill.backfill(exchange, mirror, lake, NOW + timedelta(days=1))
    stored_rows = rows_of(lake.table("klines").read(), "ts_event", "source")
    assert stored_rows == [
        (january_micros(9), "archive"),
        (january_micros(9, 1), "archive"),
    ]
    provenance_rows = rows_of(
        lineage.summarize_provenance(lake.events()), "state", "downloads", "failures"
    )
    assert provenance_rows == [("loaded", 1, 1)]


def test_incremental_load_rewrites_only_affected_date_partitions(
    spark, mirror, lake, tmp_path
):
    zip_with_late_row = make_zip(
        to_csv_text(make_candle(january_millis(3)), make_candle(january_millis(2, 23)))
    )
    populate_mirror(
        mirror,
        make_candle_files(1)
        | make_candle_files(2)
        | {candle_path(3): zip_with_late_row},
    )
    updating.load_changes(mirror, lake, NOW)
    (tmp_path / "mirror" / candle_path(1)).write_text("an update must not read this")
    unaffected_files = set((tmp_path / "lake/klines").glob("ts_date=2024-01-0[13]/*/*"))

    remote_files_df = make_files_df(spark, make_candle_files(2, close="7"), NOW)
    assert rows_of(
        updating.update(remote_files_df, mirror, lake, NOW), "updated_files"
    ) == [(1,)]
    second_day_df = lake.table("klines").read_between(
        january_micros(2), january_micros(3)
    )
    assert rows_of(second_day_df, "ts_event", "close") == [
        (january_micros(2), 7),
        (january_micros(2, 1), 7),
        (january_micros(2, 23), 2),
    ]
    assert (
        set((tmp_path / "lake/klines").glob("ts_date=2024-01-0[13]/*/*"))
        == unaffected_files
    )

    files_before = set((tmp_path / "lake").rglob("*.parquet"))
    assert updating.load_changes(mirror, lake, NOW).isEmpty()
    assert set((tmp_path / "lake").rglob("*.parquet")) == files_before


def test_loads_funding_from_monthly_files_and_daily_backfills(spark, mirror, lake):
    december_zip = make_zip(to_csv_text((january_millis(1) - 1, 8, "0.1")))
    events = [
        {"fundingTime": time, "fundingRate": "0.2"}
        for time in (january_millis(1) - 1, january_millis(1))
    ]
    api_response = {
        "endpoint": "fundingRate",
        "trade_type": "um",
        "symbol": "A",
        "body": events,
    }
    files = with_checksum_file(
        "data/futures/um/monthly/fundingRate/A/A-2023-12.zip", december_zip
    )
    api = RecordedApi(responses(spark, [api_response]))
    exchange = backfill.Exchange(pages(spark, []), make_files_df(spark, files), api)
    funding_selection = Selection(data_type="fundingRate")
    result_df = backfill.backfill(exchange, mirror, lake, NOW, funding_selection)
    assert rows_of(result_df) == [("um", "A", "done", 2, 0, 1, 1, 2, True)]
    stored_rows = rows_of(lake.table("funding").read(), "source", "funding_rate")
    assert dict(stored_rows) == {"archive": 0.1, "api_filled": 0.2}


def test_explicit_symbols_override_discovery_and_max_symbols(spark):
    pages_df = pages(
        spark, [{"body": listing(prefixes=["x/CUSDT/", "x/BUSDT/", "x/A/"])}]
    )
    discovered_df = backfill.choose_symbols(
        pages_df, backfill.HOURLY_CANDLES, max_symbols=1
    )
    assert rows_of(discovered_df) == [("spot", "BUSDT", 1)]
    explicit_selection = Selection("um", data_type="trades", symbols=["Z", "Y"])
    assert rows_of(backfill.choose_symbols(pages_df, explicit_selection, 1)) == [
        ("um", "Y", 1),
        ("um", "Z", 2),
    ]


@pytest.fixture
def shell(spark, tmp_path):
    """Return a CLI runner backed by a fake exchange that lists one entry per page."""
    file_sizes = {}
    for path, content in (
        make_candle_files(8) | make_candle_files(8, "UNLISTEDUSDT")
    ).items():
        file = tmp_path / "bucket" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file_sizes[path] = file.write_bytes(
            content.encode() if isinstance(content, str) else content
        )

    def fake_http_get(url, query):
        if url.endswith("/exchangeInfo"):
            return 200, json.dumps({"symbols": [{"symbol": "AAUSDT"}]})
        if url.endswith("/klines"):
            return 200, json.dumps([make_candle(january_millis(9))])
        prefix = query["prefix"]
        depth = query["prefix"].count("/") + 1
        if "UNLISTED" in prefix:
            return 503, None
        child_paths = {
            "/".join(path.split("/")[:depth])
            for path in file_sizes
            if path.startswith(prefix)
        }
        names = sorted(
            name if name in file_sizes else f"{name}/" for name in child_paths
        )
        first, *rest = [name for name in names if name > query["marker"]]
        entry = (
            {"files": {first: file_sizes[first]}}
            if first in file_sizes
            else {"prefixes": [first]}
        )
        return 200, listing(**entry, truncated=bool(rest))

    option_groups = {
        "series": "--market spot --type klines --interval 1h",
        "bucket": f"--listing-url https://example.invalid --download-url file://{tmp_path}/bucket",
        "api": "--api spot=https://example.invalid --weight-budget 600000",
        "mirror": f"--mirror {tmp_path}/mirror",
        "lake": f"--lake {tmp_path}/lake",
        "folder": f"--folder {tmp_path}/exported",
    }

    def run_command(command):
        output_path = tmp_path / command.split()[0]
        args = [
            *command.format(**option_groups).split(),
            "--as-of",
            NOW.isoformat(),
            "--output",
            output_path,
        ]
        return cli.main(list(map(str, args)), fake_http_get), spark.read.parquet(
            str(output_path)
        )

    return run_command


def test_daily_command_end_to_end(shell):
    exit_code, result_df = shell("daily {series} {bucket} {api} {mirror} {lake}")
    assert exit_code == 1
    assert rows_of(result_df, "symbol", "status", "downloaded", "rows_sunk") == [
        ("AAUSDT", "done", 2, 3),
        ("UNLISTEDUSDT", "failed", 0, 0),
    ]
    assert rows_of(shell("query {lake} --sql SELECT(volume)FROM(daily_ohlcv)")[1]) == [
        (5,),
        (10,),
    ]
    assert shell("check-lake {lake}")[0] == 0


def test_query_output_is_not_truncated(spark, tmp_path, capsys):
    assert cli.main(["query", "--lake", str(tmp_path), "--sql", "FROM range(300)"]) == 0
    assert capsys.readouterr().out.split() == ["id", *map(str, range(300))]


def test_invalid_selection_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main("load --type klines --mirror m --lake l".split())
    assert "klines needs an interval" in capsys.readouterr().err


def test_subcommands_run_in_sequence(shell):
    expected_by_command = {
        "list-symbols {series} {bucket} --quotes usdt": (0, 2),
        "list-files {series} {bucket}": (1, 2),
        "download {series} {bucket} {mirror} --symbols AAUSDT": (0, 2),
        "verify {mirror}": (0, 1),
        "fill {series} {api} {mirror} {lake}": (0, 2),
        "load {series} {mirror} {lake}": (0, 1),
        "check-mirror {mirror} --check-integrity": (0, 1),
        "fill-lake {series} {api} {lake} --lookback-days 0": (0, 1),
        "complete {series} {api} {mirror} {lake}": (0, 2),
        "plan-requests {lake} --lookback-days 0": (0, 1),
        "replay {series} {bucket} {mirror} {lake}": (0, 0),
        "track-health {lake}": (0, 0),
        "export-tapes {lake} {folder}": (0, 1),
        "repair {series} {bucket} {mirror} --dry-run": (0, 1),
        "discarded {mirror}": (0, 0),
        "look-up-symbols --market spot {bucket} {lake} --quotes usdt": (0, 2),
        "refresh-metadata --market spot {bucket} {lake}": (0, 3),
        "refresh-metadata-from-api {api} {lake}": (0, 3),
    }
    for command, expected in expected_by_command.items():
        exit_code, result_df = shell(command)
        assert (exit_code, result_df.count()) == expected, command
