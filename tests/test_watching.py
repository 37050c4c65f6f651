import time
from datetime import timedelta

from marketlake.plans.serving import register_views
from marketlake.storage.lake import Lake
from marketlake.storage.watching import ViewRefresher, watching
from tests.builders import NOW, klines, trades, january_micros
from tests.comparing import rows_of


def test_refreshes_only_modified_tables(spark, lake):
    writer_lake = Lake(spark.newSession(), lake.root)
    refresher = ViewRefresher(lake)
    register_views(lake, NOW)
    view_df = spark.table("latest_klines")
    assert refresher.catch_up() == []
    writer_lake.table("klines").append(
        klines(writer_lake.spark, [{"ts_event": january_micros(1)}])
    )
    writer_lake.table("trades").append(
        trades(writer_lake.spark, [{"ts_event": january_micros(1)}])
    )
    assert [refresher.catch_up() for _ in range(3)] == [["klines", "trades"]] * 2 + [[]]
    assert rows_of(view_df, "close") == [(1.0,)]

    writer_lake.table("klines").replace(
        klines(writer_lake.spark, [{"ts_event": january_micros(1)}], close=2),
        ["ts_date"],
    )
    assert refresher.catch_up() == ["klines"]
    assert rows_of(view_df, "close") == [(2.0,)]


def test_watcher_continues_after_failed_poll(spark, lake, monkeypatch, caplog):
    def fail_once():
        monkeypatch.undo()
        raise OSError("the store is away")

    writer_lake = Lake(spark.newSession(), lake.root)
    register_views(lake, NOW)
    with watching(lake, timedelta(milliseconds=50)):
        monkeypatch.setattr(lake, "written_tables", fail_once)
        writer_lake.table("klines").append(
            klines(writer_lake.spark, [{"ts_event": january_micros(1)}])
        )
        deadline = time.monotonic() + 60
        while spark.table("klines").isEmpty():
            assert time.monotonic() < deadline
    assert "the store is away" in caplog.text
