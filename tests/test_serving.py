from collections import Counter

import pyarrow.parquet as pq
import pytest

from marketlake import schemas
from marketlake.markets import Selection
from marketlake.operators import candles, order_book
from marketlake.operators.inventory import build_series_inventory
from marketlake.plans import serving
from marketlake.storage import exports, task_files
from tests.builders import (
    NOW,
    to_csv_text,
    january_datetime,
    klines,
    january_millis,
    make_files_df,
    trades,
    january_micros,
    make_zip,
)
from tests.comparing import assert_same_rows, rows_of


def test_exported_files_are_sorted_compressed_and_overwritten(spark, tmp_path):
    series = [{"symbol": symbol} for symbol in ("1d", "A/B", "A B", "A+B", "é%2F", "")]
    series += [{"bar_interval": interval} for interval in ("1m", "1M", "1d")]
    source_df = klines(
        spark,
        [
            {"ts_event": january_micros(1, hour), **overrides}
            for hour in (5, 2)
            for overrides in series
        ],
    )
    for _ in range(2):
        exports.export_candle_files(source_df, str(tmp_path))
    files = [pq.ParquetFile(file) for file in tmp_path.rglob("*.parquet")]
    timestamps = [file.read()["ts_event"].to_pylist() for file in files]
    assert timestamps == [[january_micros(1, 2), january_micros(1, 5)]] * len(series)
    assert files[0].metadata.row_group(0).column(0).compression == "ZSTD"
    exported_df = exports.read_candle_files(spark, str(tmp_path))
    assert rows_of(exported_df, *schemas.KLINES) == rows_of(source_df)
    raw_df = spark.read.parquet(str(tmp_path)).fillna("").where("symbol_name != 'é%2F'")
    assert rows_of(raw_df, "symbol", "interval") == rows_of(
        raw_df, "symbol_name", "bar_interval"
    )


def test_task_io_uses_same_partition_dirs_as_spark_writer(spark, tmp_path, monkeypatch):
    # Synthetic names covering every ASCII character that may need escaping in a partition path.
    names = [
        *("".join(map(chr, range(n, 128, 4))) for n in (1, 2, 3, 4)),
        "..",
        "%41",
        "",
        None,
    ]
    rows = [{"symbol": name} for name in names] + [
        {"bar_interval": name} for name in names
    ]
    source_df = klines(spark, rows, ts_event=january_micros(1))
    task_output_dir = tmp_path / "by tasks"
    spark_output_dir = tmp_path / "by spark"
    exports.export_candle_files(source_df, str(task_output_dir))
    with monkeypatch.context() as patch:
        patch.setattr(task_files, "claim", lambda _: False)
        exports.export_candle_files(source_df, str(spark_output_dir))
    exports.export_candle_files(source_df, str(spark_output_dir))

    def list_partition_dirs(root):
        return sorted(file.parent.relative_to(root) for file in root.rglob("*.parquet"))

    # Null and empty names share a partition directory, where Spark may write one file for each.
    assert list_partition_dirs(task_output_dir) == sorted(
        set(list_partition_dirs(spark_output_dir))
    )
    exported_df, expected_df = (
        exports.read_candle_files(spark, str(path))
        for path in (task_output_dir, spark_output_dir)
    )
    assert exported_df.dtypes == expected_df.dtypes
    assert Counter(exported_df.collect()) == Counter(expected_df.collect())
    assert exported_df.count() == len(rows)
    assert exported_df.inputFiles() == []


def test_adjacent_slices_do_not_overlap(spark, lake, tmp_path):
    lake.table("klines").append(
        klines(spark, [{"ts_event": january_micros(day, 6)} for day in (1, 2, 3)])
    )
    selection = Selection("spot", data_type="klines", interval="1h")
    for day in (1, 2):
        window = (january_datetime(day, 6), january_datetime(day + 1, 6))
        exported_df = serving.export_slice(
            lake, str(tmp_path / str(day)), selection, *window
        )
        assert rows_of(exported_df, "ts_event") == [(january_micros(day, 6),)]


def test_event_tapes_are_in_replay_order_and_overwritten_on_reexport(
    spark, lake, tmp_path
):
    lake.table("klines").append(
        klines(
            spark, [{"ts_event": january_micros(1)}, {"ts_event": january_micros(1)}]
        )
    )
    timestamps = [
        january_micros(1, 1),
        january_micros(1, 0, 59),
        january_micros(2),
        *(january_micros(3, 0, minute) for minute in range(40)),
    ]
    trade_rows = [
        {"trade_id": trade_id, "ts_event": ts} for trade_id, ts in enumerate(timestamps)
    ]
    lake.table("trades").append(
        trades(spark, [*trade_rows, {**trade_rows[0], "symbol": "é/"}])
    )
    output_dir = tmp_path / "tapes"
    tape_df = serving.export_event_tapes(lake, str(output_dir)).where(
        "symbol = 'AAUSDT'"
    )
    first_events = [
        (1, "trade", january_micros(1, 0, 59)),
        (2, "candle", january_micros(1, 1)),
        (3, "trade", january_micros(1, 1)),
    ]
    assert rows_of(tape_df, "position", "kind", "replay_ts")[:3] == first_events
    files = sorted(output_dir.glob("market=spot/tape=AAUSDT/*.parquet"))
    positions = [
        n for file in files for n in pq.ParquetFile(file).read()["position"].to_pylist()
    ]
    assert positions == list(range(1, 45))

    second_day = (january_datetime(2), january_datetime(3))
    reexported_df = serving.export_event_tapes(
        lake, str(output_dir), "spot", ["AAUSDT"], second_day
    )
    assert rows_of(reexported_df, "position", "trade_id") == [(1, 2)]
    assert spark.read.parquet(str(output_dir)).count() == 2
    assert (
        serving.export_event_tapes(lake, str(output_dir), between=second_day).count()
        == 1
    )


def test_long_tape_is_split_into_files_and_reexport_leaves_no_stale_rows(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "_EVENTS_PER_FILE", 2)
    trade_rows = [
        {"trade_id": day, "ts_event": january_micros(day)} for day in range(1, 6)
    ]
    lake.table("trades").append(
        trades(spark, [*trade_rows, {**trade_rows[4], "symbol": "B"}])
    )
    output_dir = tmp_path / "tapes"

    def read_ids_by_file(symbol):
        files = sorted(output_dir.glob(f"market=spot/tape={symbol}/*.parquet"))
        return [pq.ParquetFile(file).read()["trade_id"].to_pylist() for file in files]

    assert serving.export_event_tapes(lake, str(output_dir)).inputFiles() == []
    assert read_ids_by_file("AAUSDT") == [[1, 2], [3, 4], [5]]
    window = (january_datetime(2), january_datetime(5))
    serving.export_event_tapes(lake, str(output_dir), "spot", ["AAUSDT"], window)
    assert (read_ids_by_file("AAUSDT"), read_ids_by_file("B")) == (
        [[2, 3], [4], []],
        [[5]],
    )
    serving.export_event_tapes(lake, str(output_dir), between=window)
    stored_df = spark.read.parquet(str(output_dir))
    assert rows_of(stored_df, "position", "trade_id") == [(1, 2), (2, 3), (3, 4)]


def test_feature_refresh_preserves_rows_outside_range(spark, lake):
    def make_minute_klines(hours, close):
        rows = [{"ts_event": january_micros(1, hour, 10)} for hour in hours]
        return klines(spark, rows, bar_interval="1m", close=close)

    lake.table("klines").append(make_minute_klines([0, 1, 2, 3], 1.0))
    serving.refresh_vwap_features(lake)
    lake.table("klines").replace(make_minute_klines([0, 1, 3], 2.0), ["ts_date"])
    table = serving.refresh_vwap_features(
        lake, (january_datetime(1, 1, 30), january_datetime(1, 3))
    )
    expected = [
        (january_micros(1, 0), 1.0),
        (january_micros(1, 1), 2.0),
        (january_micros(1, 3), 1.0),
    ]
    assert rows_of(table.read(), "hour_start", "vwap") == expected


def test_run_sql_can_query_tables_and_views(spark, lake):
    lake.table("klines").append(
        klines(
            spark, [{"ts_event": january_micros(6)}, {"ts_event": january_micros(5)}]
        )
    )
    sql = """
        SELECT ts_event, days_stale, (SELECT count(*) FROM trades)
        FROM latest_klines JOIN stale_symbols USING (symbol) WHERE symbol = :wanted
    """
    assert rows_of(serving.run_sql(lake, sql, NOW, {"wanted": "AAUSDT"})) == [
        (january_micros(6), 4, 0)
    ]


def test_point_in_time_candles_exclude_corrections_until_ingested(spark):
    versions = [
        {"close": 1.0, "ingested_at": january_micros(1)},
        {"close": 2.0, "ingested_at": january_micros(3) + 1},
    ]
    klines_df = klines(
        spark, [{"ts_event": january_micros(1), **version} for version in versions]
    )
    point_in_time_df = candles.get_point_in_time_candles(
        klines_df, january_datetime(1), january_datetime(4)
    )
    actual = rows_of(point_in_time_df, "decision_ts", "close")
    assert actual == [
        (january_micros(2), 1.0),
        (january_micros(3), 1.0),
        (january_micros(4), 2.0),
    ]


def test_resample_requires_integer_multiple_of_source_interval(spark):
    with pytest.raises(ValueError):
        candles.resample(schemas.create_empty_df(spark, schemas.KLINES), {"3m": "5m"})


def test_depth_features_use_latest_quantity_per_price_level(spark):
    event_ms = january_millis(1)
    updates = [
        (9, 99, event_ms),
        (3, 99, event_ms + 1),
        (1, 101, event_ms),
        (0, 105, event_ms),
        (1, "x", event_ms),
    ]
    csv_text = to_csv_text(("quantity", "price", "event_time"), *updates)
    files_df = make_files_df(
        spark,
        {"data/futures/um/daily/bookDepth/A/A-2024-01-01.zip": make_zip(csv_text)},
    )
    features_df = order_book.depth_features(
        order_book.depth_entries(build_series_inventory(files_df))
    )
    expected = (
        "um",
        "A",
        january_micros(1),
        4,
        2,
        4.0,
        398.0,
        99.5,
        200.0,
        10 / 16,
        0.5,
    )
    assert_same_rows(features_df.collect(), [expected])


def test_liquidity_averages_snapshots_and_audit_covers_every_depth_file(spark):
    base_rows = [
        (january_millis(1), -1, 1, 30),
        (january_millis(1), -1, 1, 20),
        (january_micros(1), 1, 1, 10),
        (january_millis(1), -5, 1, 100),
    ]
    extra_rows = [
        (january_millis(1), 5, 1, 60),
        (january_millis(1, 0, 59), -1, 1, 10),
        (january_millis(1), 1, 1, -4),
        (january_millis(1), 0, 1, 1),
    ]
    contents = {
        "bands.zip": make_zip(to_csv_text(*base_rows, *extra_rows)),
        "levels.csv": to_csv_text(
            ("price", "quantity", "event_time"), (1, 1, january_millis(1))
        ),
        "unknown.csv": "a,b\n1,2\n",
        "empty.csv": "",
        "broken.zip": "made up to be no ZIP",
    }
    prefix = "data/futures/um/daily/bookDepth/A/"
    inventory_df = build_series_inventory(
        make_files_df(
            spark, {prefix + name: content for name, content in contents.items()}
        )
    )
    features_df = order_book.liquidity_features(order_book.depth_bands(inventory_df))
    assert rows_of(features_df) == [
        ("um", "A", january_micros(1), 2, 20.0, 10.0, 0.5, 0.25)
    ]
    audit_rows = order_book.audit_depth_files(inventory_df).collect()
    assert all(row.path.startswith(prefix + row.layout) for row in audit_rows)
    assert sorted(row[1:3] for row in audit_rows) == [
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 1),
        (8, 6),
    ]


def test_depth_refresh_uses_previous_snapshot_of_any_age_and_dead_letters_corrupt_files(
    spark, lake
):
    rows = [
        (january_millis(1), -1, 3, 30),
        (january_millis(1), -2, 5, 45),
        (january_millis(1), 1, 1, 11),
        (january_micros(9), -1, 4, 36),
    ]
    contents = {"a.zip": make_zip(to_csv_text(*rows)), "b.zip": "made up to be no ZIP"}
    prefix = "data/futures/um/daily/bookDepth/A/"
    files_df = make_files_df(
        spark, {prefix + name: content for name, content in contents.items()}
    )
    features_df = serving.refresh_depth_features(
        build_series_inventory(files_df), lake, NOW
    ).read()
    expected = [
        (january_micros(1), 2, 1, 0.5, None, 2.6, 1.0, 10.0, 11.0, None, None, None),
        (
            january_micros(9),
            1,
            0,
            None,
            None,
            4.0,
            None,
            9.0,
            None,
            january_micros(9) - january_micros(1),
            1.0,
            None,
        ),
    ]
    assert_same_rows(features_df.drop("trade_type", "symbol").collect(), expected)
    assert rows_of(lake.dead_letters.read(), "error") == [
        ("b.zip: File is not a zip file",)
    ]
