"""Tests for reading the lake during streaming and batch writes. All messages are synthetic."""

import json
from contextlib import ExitStack
from datetime import date

from marketlake import schemas
from marketlake.functions.epochs import HOUR
from marketlake.markets import Selection
from marketlake.plans import compaction, serving
from marketlake.storage.lake import Lake
from marketlake.storage.summary_index import SummaryIndex
from marketlake.storage.tables import ChangeLog
from marketlake.streaming import live_tables, runner
from marketlake.streaming.feature_store import FeatureStore, keep_features
from tests.builders import (
    NOW,
    january_datetime,
    klines,
    make_message,
    january_millis,
    trades,
    unreadable,
    january_micros,
)
from tests.comparing import rows_of

SERIES_FIELDS = {"trade_type": "um", "symbol": "A"}


def update(message_id, hour, close):
    return make_message(
        message_id, "kline", E=message_id, k={"t": january_millis(5, hour), "c": close}
    )


def make_trade_message(message_id, trade_id, hour, day=5):
    return make_message(
        message_id, "aggTrade", a=trade_id, T=january_millis(day, hour), q="2"
    )


def test_micro_batch_is_append_only_and_does_not_break_open_readers(
    lake, deliver, tmp_path
):
    change_log = lake.table("live_klines")
    deliver(
        live_tables.keep_candles, update(1, 0, 1), {**update(2, 0, 1), "symbol": "B"}
    )
    snapshot_df = change_log.read()
    with unreadable(tmp_path, "lake/live_klines/*/*.parquet"):
        deliver(live_tables.keep_candles, update(3, 0, 2), update(4, 0, 3))
    assert rows_of(snapshot_df, "symbol", "close") == [("A", 1.0), ("B", 1.0)]
    assert rows_of(change_log.entries(), "message_id") == [(1,), (2,), (4,)]
    compaction.prune_live_tables(lake)
    assert rows_of(change_log.entries(), "symbol", "close") == [("A", 3.0), ("B", 1.0)]


def test_backlog_is_processed_in_bounded_micro_batches(spark, lake, tmp_path):
    (landing_dir := tmp_path / "backlog").mkdir()
    for i in range(5):
        file_size = (landing_dir / f"{i}.json").write_text(json.dumps(update(i, 0, 1)))
    messages_df = runner.read_messages(spark, str(landing_dir), "json", 2 * file_size)
    batch_sizes = []
    query = runner.for_each_batch(
        messages_df,
        lake,
        "any",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    query.awaitTermination()
    assert batch_sizes == [2, 2, 1]


def test_registered_views_reflect_later_streaming_and_batch_writes(
    spark, lake, deliver, tmp_path
):
    def query_views():
        latest_closes = rows_of(spark.sql("SELECT close FROM latest_klines"))
        return (
            latest_closes,
            spark.table("trades").count(),
            spark.table("all_trades").count(),
        )

    serving.register_views(lake, NOW)
    serving.register_trade_view(
        lake, schemas.create_empty_df(spark, schemas.VENDOR_TICKS)
    )
    assert query_views() == ([], 0, 0)
    deliver(live_tables.keep_lake, update(1, 0, 5), make_trade_message(2, 1, 0))
    assert query_views() == ([(5.0,)], 1, 1)
    deliver(
        live_tables.keep_lake,
        update(3, 0, 6),
        make_trade_message(4, 1, 0),
        make_trade_message(5, 2, 7),
    )
    assert query_views() == ([(6.0,)], 2, 2)
    lake.table("klines").append(
        klines(spark, [{"ts_event": january_micros(5)}], **SERIES_FIELDS)
    )
    assert query_views() == ([(1.0,)], 2, 2)
    lake.table("klines").replace(
        klines(spark, [{"ts_event": january_micros(5)}], **SERIES_FIELDS, close=2),
        ["ts_date"],
    )
    assert query_views() == ([(2.0,)], 2, 2)
    slice_args = (
        Selection(data_type="aggTrades"),
        january_datetime(5, 1),
        january_datetime(6),
    )
    assert rows_of(
        serving.export_slice(lake, str(tmp_path / "out"), *slice_args), "trade_id"
    ) == [(2,)]


def test_register_views_triggers_no_job_and_sees_writes_from_other_sessions(
    spark, lake
):
    other_lake = Lake(spark.newSession(), lake.root)
    serving.register_views(lake, NOW)
    daily_rows = [
        {"ts_event": january_micros(1) + day * 86_400 * 10**6} for day in range(40)
    ]
    other_lake.table("klines").append(klines(other_lake.spark, daily_rows))
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    serving.register_views(lake, NOW)
    assert max(get_job_ids()) == last_job_id
    assert spark.table("daily_ohlcv").count() == 40


def test_views_over_initial_rows_reflect_first_table_write(spark, tmp_path):
    lake = Lake(
        spark, tmp_path, {"klines": klines(spark, [{"ts_event": january_micros(1)}])}
    )
    serving.register_views(lake, NOW)
    lake.table("klines").append(klines(spark, [{"ts_event": january_micros(2)}]))
    assert spark.table("daily_ohlcv").count() == 2


def test_historical_rows_are_scanned_once_and_misdated_rows_still_match(
    spark, lake, deliver
):
    def count_scanned_rows(node):
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if (
            node_type == "FileSourceScanExec"
            and "live_" not in node.relation().location().toString()
        ):
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_scanned_rows(
                node.executedPlan() if node_type.startswith("Adaptive") else node.plan()
            )
        return sum(
            count_scanned_rows(children.apply(i)) for i in range(children.size())
        )

    history_rows = [{"ts_event": january_micros(1, hour)} for hour in range(20)]
    misdated_row = {"ts_event": january_micros(5), "ts_date": date(2024, 1, 2)}
    lake.table("klines").append(
        klines(spark, [*history_rows, misdated_row], **SERIES_FIELDS)
    )
    deliver(live_tables.keep_candles, update(1, 0, 5), update(2, 1, 5))
    current_df = lake.current("klines")
    assert sorted(row.close for row in current_df.collect()) == [1.0] * 21 + [5.0]
    assert (
        count_scanned_rows(current_df._jdf.queryExecution().executedPlan())
        == len(history_rows) + 2
    )


def test_features_are_updated_by_late_messages_and_batch_loads(
    spark, lake, deliver, stopped_at, tmp_path
):
    def get_hourly_counts():
        columns = ("hour_start", "trade_count", "streamed_rows")
        return {
            hour: counts
            for hour, *counts in rows_of(spark.table("hourly_features"), *columns)
        }

    manual_row = {"trade_id": 20, "ts_event": january_micros(3), "source": "manual"}
    lake.table("trades").append(
        trades(
            spark,
            [{"trade_id": 1, "ts_event": january_micros(1)}, manual_row],
            **SERIES_FIELDS,
        )
    )
    serving.register_views(lake, NOW)
    deliver(keep_features, make_trade_message(8, 10, 1), make_trade_message(9, 21, 2))
    assert get_hourly_counts() == {
        january_micros(1): [1, 0],
        january_micros(3): [1, 0],
        january_micros(5, 1): [1, 1],
        january_micros(5, 2): [1, 1],
    }

    # One message replaces the manual row, and an out-of-order one moves a trade to another hour.
    with (
        unreadable(tmp_path, "lake/trades/*01-01/*/*/*.parquet"),
        unreadable(tmp_path, "lake/live_trades/*T01/*.parquet"),
    ):
        with stopped_at(ChangeLog, "supersede"):
            deliver(
                keep_features,
                make_trade_message(1, 20, 4),
                make_trade_message(2, 21, 4),
            )
        deliver(keep_features)
    assert get_hourly_counts() == {
        january_micros(1): [1, 0],
        january_micros(5, 1): [1, 1],
        january_micros(5, 4): [2, 2],
    }
    assert (
        lake.table("hourly_features")
        .entries()
        .where(f"hour_start = {january_micros(5, 1)}")
        .count()
        == 1
    )
    assert lake.events().count() == 2

    archive_df = trades(
        spark, [{"trade_id": 10, "ts_event": january_micros(1, 9)}], **SERIES_FIELDS
    )
    lake.table("trades").replace(archive_df, ["ts_date"])
    FeatureStore(lake).refresh()
    assert get_hourly_counts() == {
        january_micros(1, 9): [1, 0],
        january_micros(5, 4): [2, 2],
    }

    # Deleting the archive version restores the streamed version in its original hour.
    lake.table("trades").replace_between(
        archive_df.limit(0), january_micros(1), january_micros(2)
    )
    FeatureStore(lake).refresh()
    assert get_hourly_counts() == {
        january_micros(5, 1): [1, 1],
        january_micros(5, 4): [2, 2],
    }


def test_refresh_records_metadata_for_all_partitions_without_rescanning_rows(
    spark, lake, tmp_path, monkeypatch
):
    def supersede_and_block_reads(change_log, df):
        original_supersede(change_log, df)
        exit_stack.enter_context(
            unreadable(tmp_path, "lake/trades/ts_date=*/*/*/*.parquet")
        )

    def get_hourly_counts():
        return set(rows_of(store.read(), "symbol", "hour_start", "trade_count"))

    duplicate_rows = [{"trade_id": 1, "ts_event": january_micros(1, 3)}] * 2
    misdated_row = {
        "trade_id": 2,
        "ts_event": january_micros(2, 5),
        "ts_date": date(2024, 1, 1),
    }
    retained_rows = [
        {"ts_event": january_micros(2, 6)},
        {"ts_event": january_micros(3), "symbol": None},
        {"trade_id": 3},
    ]
    table = lake.table("trades")
    store = FeatureStore(lake)
    table.append(
        trades(spark, [*duplicate_rows, misdated_row, *retained_rows], **SERIES_FIELDS)
    )
    SummaryIndex(table, "trade_id").read()
    original_supersede = ChangeLog.supersede
    with ExitStack() as exit_stack, monkeypatch.context() as patch:
        patch.setattr(ChangeLog, "supersede", supersede_and_block_reads)
        store.refresh()
    unchanged_counts = {("A", january_micros(2, 6), 1), (None, january_micros(3), 1)}
    assert get_hourly_counts() == {
        ("A", january_micros(1, 3), 2),
        ("A", january_micros(2, 5), 1),
        *unchanged_counts,
    }

    table.replace(
        trades(
            spark, [{"trade_id": 1, "ts_event": january_micros(1, 4)}], **SERIES_FIELDS
        ),
        ["ts_date"],
    )
    store.refresh()
    assert get_hourly_counts() == {("A", january_micros(1, 4), 1), *unchanged_counts}
    assert lake.table("hourly_features").read().count() == 5


def test_hours_of_new_trades_are_read_from_summary_index(lake, deliver, tmp_path):
    deliver(
        live_tables.keep_trades,
        make_trade_message(1, 10, 1),
        make_trade_message(2, 10, 1),
        make_trade_message(3, 11, 2),
    )
    change_log = lake.table("live_trades")
    store = FeatureStore(lake)
    SummaryIndex(change_log, "trade_id", width=HOUR).read()
    latest_partitions = change_log.partitions_of(
        change_log.entries().where("trade_id = 11")
    )
    with unreadable(tmp_path, "lake/live_trades/ts_hour=*/*.parquet"):
        assert rows_of(store._hours("live_trades", latest_partitions)) == [
            ("um", "A", january_micros(5, 2))
        ]
