"""Streaming tests. Queries are restarted between deliveries, and all messages are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from marketlake.plans import compaction, serving
from marketlake.sources import feeds
from marketlake.storage.tables import Table
from marketlake.streaming import derived_tables, live_tables, runner
from tests.builders import NOW, klines, make_message, january_millis, january_micros
from tests.comparing import rows_of


def test_updates_are_written_exactly_once_across_restarts(spark, lake, deliver):
    def job(messages, lake):
        return runner.append_to_files(
            feeds.decode_candle_updates(messages), lake, "updates"
        )

    malformed = {**make_message(2, "kline"), "payload": '{"k":{"t":'}
    deliver(
        job,
        make_message(1, "kline", k={"t": 5, "T": 6}),
        malformed,
        make_message(3, "kline", k="{}"),
    )
    deliver(job, make_message(4, "kline", k={}))
    updates_df = spark.read.parquet(f"{lake.root}/updates")
    assert rows_of(updates_df, "message_id", "open_time", "close_time") == [
        (1, 5, 6),
        (4, None, None),
    ]


def test_out_of_order_update_does_not_overwrite_newer_candle(lake, deliver):
    def make_update(message_id, event_time, hour, close):
        return make_message(
            message_id,
            "kline",
            E=event_time,
            k={"t": january_millis(1, hour), "c": close},
        )

    deliver(
        live_tables.keep_candles,
        make_update(1, 20, 0, 1),
        make_update(2, 20, 1, 1),
        make_update(3, 20, 2, 1),
    )
    deliver(
        live_tables.keep_candles, make_update(4, 10, 0, 2), make_update(5, 30, 1, 2)
    )
    stored_rows = rows_of(lake.table("live_klines").read(), "ts_event", "close")
    assert stored_rows == [
        (january_micros(1), 1.0),
        (january_micros(1, 1), 2.0),
        (january_micros(1, 2), 1.0),
    ]


def test_streamed_candle_is_served_until_archived(spark, lake, deliver):
    def query_latest():
        return rows_of(
            serving.run_sql(lake, "SELECT ts_event, close FROM latest_klines", NOW)
        )

    def append_archived_candle(hour):
        df = klines(
            spark, [{"ts_event": january_micros(1, hour)}], trade_type="um", symbol="A"
        )
        lake.table("klines").append(df)

    append_archived_candle(0)
    deliver(
        live_tables.keep_candles,
        make_message(
            1, "kline", january_micros(2), k={"t": january_millis(1, 1), "c": 5}
        ),
    )
    compaction.prune_live_tables(lake)
    assert query_latest() == [(january_micros(1, 1), 5.0)]
    append_archived_candle(1)
    assert query_latest() == [(january_micros(1, 1), 1.0)]
    compaction.prune_live_tables(lake)
    assert lake.table("live_klines").read().isEmpty()


@pytest.mark.parametrize(
    "job, table, channel",
    [
        (live_tables.keep_candles, "live_klines", "kline"),
        (live_tables.keep_trades, "live_trades", "aggTrade"),
        (live_tables.keep_funding, "live_funding", "markPrice"),
    ],
)
def test_micro_batch_does_not_read_other_hours_of_same_day(
    tmp_path, deliver, job, table, channel
):
    def make_message_at(hour):
        return make_message(
            hour,
            channel,
            E=january_millis(1, hour),
            T=january_millis(1, hour),
            a=hour,
            k={"t": january_millis(1, hour)},
        )

    deliver(job, make_message_at(1))
    (file,) = (tmp_path / "lake" / table).rglob("*.parquet")
    file.write_text("the next batch must not read this")
    deliver(job, make_message_at(2))
    assert len(list((tmp_path / "lake" / table).rglob("*.parquet"))) == 2


def test_trade_deduplication_keeps_earliest_message_across_days(lake, deliver):
    def make_trade(message_id, trade_id, day):
        return make_message(message_id, "aggTrade", a=trade_id, T=january_millis(day))

    deliver(live_tables.keep_trades, make_trade(5, 1, day=1), make_trade(6, 2, day=2))
    deliver(live_tables.keep_trades, make_trade(4, 1, day=8), make_trade(7, 2, day=9))
    stored_rows = rows_of(lake.table("live_trades").read(), "trade_id", "ts_event")
    assert stored_rows == [(1, january_micros(8)), (2, january_micros(2))]


def test_late_trade_updates_its_bar(lake, deliver):
    def make_trade(message_id, trade_id, price, minute=0):
        return make_message(
            message_id,
            "aggTrade",
            a=trade_id,
            T=january_millis(1, 0, minute),
            p=price,
            q="1",
        )

    deliver(
        derived_tables.keep_trade_bars,
        make_trade(1, 2, "5"),
        make_trade(2, 3, "6", minute=1),
    )
    deliver(
        derived_tables.keep_trade_bars, make_trade(3, 2, "5.00"), make_trade(4, 1, "4")
    )
    bars = rows_of(
        lake.table("trade_bars").read(), "slot", "open", "close", "trade_count"
    )
    assert bars == [
        (january_micros(1), 4.0, 5.0, 2),
        (january_micros(1, 0, 1), 6.0, 6.0, 1),
    ]


def test_late_ticker_updates_next_day_marks(lake, deliver):
    job = derived_tables.keep_marks_with_last_price
    deliver(
        job,
        make_message(1, "markPrice", E=january_millis(2)),
        make_message(2, "markPrice", E=january_millis(2) + 1),
    )
    deliver(job, make_message(3, "ticker", E=january_millis(2) - 60_000, c="7"))
    stored_df = lake.table("marks_with_last_price").read()
    assert rows_of(stored_df, "message_id", "last_price") == [(1, 7.0), (2, None)]


def test_late_message_merges_sessions_across_midnight(lake, deliver):
    def make_ticker(message_id, offset_seconds):
        return make_message(
            message_id,
            "ticker",
            received_at=january_micros(2) + offset_seconds * 1_000_000,
        )

    job = derived_tables.keep_feed_activity
    deliver(job, make_ticker(1, -120), make_ticker(2, 120), make_ticker(3, 241))
    assert derived_tables.get_feed_sessions(lake).count() == 3
    deliver(job, make_ticker(4, 0), make_ticker(1, -120))
    assert rows_of(derived_tables.get_feed_sessions(lake), "message_count") == [
        (1,),
        (3,),
    ]


@pytest.mark.parametrize(
    "job, table, channel, events",
    [
        (live_tables.keep_funding, "live_funding", "markPrice", 1),
        (live_tables.keep_trades, "live_trades", "aggTrade", 1),
        (derived_tables.keep_trade_bars, "trade_bars", "aggTrade", 0),
    ],
)
def test_micro_batch_retry_after_write_is_idempotent(
    lake, deliver, monkeypatch, job, table, channel, events
):
    original_write = Table._write

    def write_then_fail(self, df, mode):
        result = original_write(self, df, mode)
        if str(self.location).endswith(table):
            raise InterruptedError
        return result

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_write", write_then_fail)
        deliver(
            job,
            make_message(
                1, channel, E=january_millis(1), T=january_millis(1), a=1, p="1", q="1"
            ),
        )
    rows_before = rows_of(lake.table(table).read())
    deliver(job)
    assert len(rows_before) == 1
    assert rows_of(lake.table(table).read()) == rows_before
    assert lake.events().count() == events
