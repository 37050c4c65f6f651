from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import joins, lineage
from marketlake.operators import trades as trade_operators
from marketlake.plans import candle_loads
from marketlake.plans.compaction import compact_trades
from marketlake.sources.api import RecordedApi
from marketlake.storage.lake import Lake
from marketlake.storage.notes import PartitionMetadata
from marketlake.storage.tables import Table
from tests.builders import (
    NOW,
    make_candle,
    make_df,
    klines,
    january_millis,
    raw_klines,
    responses,
    trades,
    january_micros,
)
from tests.comparing import rows_of


def get_close_prices(lake):
    return rows_of(lake.table("klines").read(), "ts_event", "close")


def get_quarantined_ids(lake):
    return rows_of(lake.quarantine("raw_klines", schemas.RAW_KLINES).read(), "row_id")


def test_replace_days_preserves_other_markets_and_intervals(spark, lake):
    series_overrides = [{}, {"trade_type": "um"}, {"bar_interval": "1m"}]
    lake.table("klines").append(
        klines(
            spark, [{"ts_event": january_micros(1), **row} for row in series_overrides]
        )
    )
    batch_df = raw_klines(
        spark,
        [{"open_time": str(january_millis(1, 3)), "close": "7"}, {"open_time": "soon"}],
    )
    assert [candle_loads.replace_days(batch_df, lake) for _ in range(2)] == [1, 1]
    assert get_close_prices(lake) == [
        (january_micros(1), 1.0),
        (january_micros(1), 1.0),
        (january_micros(1, 3), 7.0),
    ]
    assert get_quarantined_ids(lake) == [(1,)]


def test_merge_prefers_higher_priority_source_and_is_idempotent(spark, lake):
    existing_rows = [
        {"ts_event": january_micros(1)},
        {"ts_event": january_micros(1, 1), "source": "ws_stream", "ingested_at": 9},
    ]
    lake.table("klines").append(
        klines(spark, [*existing_rows, {"ts_event": january_micros(2)}])
    )
    updated_fields = {"close": "7", "source": "api_filled"}
    incoming_rows = [
        {"open_time": str(january_micros(1, hour)), **updated_fields}
        for hour in range(3)
    ]
    batch_df = raw_klines(spark, incoming_rows)
    actions = rows_of(candle_loads.merge_batch(batch_df, lake), "ts_event", "action")
    assert [action for _, action in actions] == ["kept", "updated", "inserted", "kept"]
    assert rows_of(
        candle_loads.merge_batch(batch_df, lake), "ts_event", "close"
    ) == get_close_prices(lake)
    assert get_close_prices(lake) == [
        (january_micros(1), 1.0),
        (january_micros(1, 1), 7.0),
        (january_micros(1, 2), 7.0),
        (january_micros(2), 1.0),
    ]


def test_merge_deduplicates_rows_from_other_writers_and_skips_clean_partitions(
    spark, lake, tmp_path
):
    def merge_days(*days):
        batch_df = raw_klines(
            spark, [{"open_time": str(january_millis(day))} for day in days]
        )
        return rows_of(candle_loads.merge_batch(batch_df, lake), "ts_event")

    merge_days(1, 2, 3)
    clean_partition_files = set(
        (tmp_path / "lake/klines/ts_date=2024-01-01").rglob("*")
    )
    candle_loads.replace_days(
        raw_klines(spark, [{"open_time": str(january_millis(2))}] * 2), lake
    )
    misdated_row = {
        "ts_event": january_micros(3),
        "ts_date": date(2024, 1, 9),
        "ingested_at": 9,
        "close": 7.0,
    }
    lake.table("klines").append(klines(spark, [misdated_row, {}]))
    assert merge_days(4) == [(january_micros(day),) for day in (1, 2, 3, 4)]
    assert get_close_prices(lake) == [
        (january_micros(1), 1.0),
        (january_micros(2), 1.0),
        (january_micros(3), 7.0),
        (january_micros(4), 1.0),
    ]
    assert (
        set((tmp_path / "lake/klines/ts_date=2024-01-01").rglob("*"))
        == clean_partition_files
    )
    assert PartitionMetadata(lake.table("klines"), "merge").dirty().count == 0


def test_validate_and_load_is_all_or_nothing_per_day(spark, lake):
    open_times = [
        january_millis(1),
        january_millis(2),
        january_micros(2),
        january_millis(3),
    ]
    rows = [{"open_time": str(open_time)} for open_time in open_times] + [
        {"open_time": str(january_millis(3, 1)), "low": "2"}
    ]
    for _ in range(2):
        candle_loads.validate_and_load(raw_klines(spark, rows), lake, NOW)
    assert get_close_prices(lake) == [(january_micros(1), 1.0)]
    assert get_quarantined_ids(lake) == [(1,), (2,), (3,), (4,)]
    states = rows_of(lineage.summarize_provenance(lake.events()), "data_date", "state")
    assert [state for _, state in states] == [
        "loaded",
        "validation_failed",
        "validation_failed",
    ]
    events = rows_of(lake.events(), "event_seq", "event_type")
    assert list(dict(events).values()) == [
        "validated",
        *["validation_failed"] * 2,
        "loaded",
    ]
    assert rows_of(lineage.latest(lake.events()), "event_type") == [("loaded",)]


def merge(spark, lake):
    return candle_loads.merge_batch(
        raw_klines(spark, [{"open_time": str(january_millis(1))}]), lake
    )


def replace_days(spark, lake):
    candle_loads.replace_days(
        raw_klines(spark, [{"open_time": str(january_millis(1))}]), lake
    )
    return lake.table("klines").read()


def load_from_cursors(spark, lake):
    return candle_loads.load_from_cursors(
        responses(spark, [{"body": [make_candle(january_millis(2))]}]), lake, NOW
    )


def heal(spark, lake):
    api = RecordedApi(responses(spark, [{"body": [make_candle(january_millis(1, 1))]}]))
    return candle_loads.fill_candle_gaps(api, lake, NOW)


@pytest.mark.parametrize("job", [merge, replace_days, load_from_cursors, heal])
def test_job_result_is_same_for_initial_and_written_rows(spark, tmp_path, job):
    df = klines(
        spark,
        [
            {"ts_event": january_micros(1)},
            {"ts_event": january_micros(2)},
            {"ts_event": january_micros(2)},
            {},
        ],
    )
    seeded_lake = Lake(spark, tmp_path / "a", {"klines": df})
    written_lake = Lake(spark, tmp_path / "b")
    written_lake.table("klines").append(df)
    assert rows_of(job(spark, seeded_lake)) == rows_of(job(spark, written_lake))
    assert get_close_prices(seeded_lake) == get_close_prices(written_lake)


def test_interruption_before_cursor_commit_creates_no_duplicates(
    spark, lake, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    lake.table("klines").append(
        klines(
            spark, [{"ts_event": january_micros(1)}, {"ts_event": january_micros(1, 1)}]
        )
    )
    responses_df = responses(
        spark, [{"body": [make_candle(january_millis(1, hour)) for hour in range(3)]}]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", interrupt)
        candle_loads.load_from_cursors(responses_df, lake, NOW)
    assert lake.table("cursors").read().isEmpty()

    for _ in range(2):
        loaded_df = candle_loads.load_from_cursors(responses_df, lake, NOW)
    assert rows_of(loaded_df, "ts_event", "action") == [
        (january_micros(1, 2), "updated")
    ]
    assert rows_of(lake.table("cursors").read(), "cursor") == [(january_micros(1, 2),)]
    assert get_close_prices(lake) == [
        (january_micros(1), 1.0),
        (january_micros(1, 1), 2.0),
        (january_micros(1, 2), 2.0),
    ]


def test_batch_too_large_to_broadcast_does_not_shuffle_stored_history(
    spark, tmp_path, monkeypatch
):
    def spy_salted_join(df, *args):
        shuffled_row_counts.append(df.count())
        return original_join(df, *args)

    shuffled_row_counts = []
    original_join = joins.salted_join
    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    history_df = klines(
        spark, [{"ts_event": january_micros(1, hour)} for hour in range(10)]
    )
    lake = Lake(spark, tmp_path, {"klines": history_df})
    responses_df = responses(
        spark,
        [{"body": [make_candle(january_millis(1, hour)) for hour in range(5, 14)]}],
    )
    loaded_df = candle_loads.load_from_cursors(responses_df, lake, NOW)
    assert shuffled_row_counts == [1]
    assert rows_of(loaded_df.groupBy("action").count()) == [
        ("inserted", 4),
        ("updated", 1),
    ]
    assert get_close_prices(lake) == [
        (january_micros(1, hour), 1.0 if hour < 9 else 2.0) for hour in range(14)
    ]


@pytest.mark.parametrize("is_written", [False, True])
def test_load_from_cursors_replaces_duplicates_and_preserves_unmatched_rows(
    spark, tmp_path, is_written
):
    def make_row(hour, **overrides):
        return {"ts_event": january_micros(1, hour), **overrides}

    misdated_row = make_row(1, ts_date=date(2024, 1, 2))
    unmatched_rows = [make_row(0), make_row(2), make_row(1, symbol=None), {}]
    existing_df = klines(
        spark,
        [
            make_row(1),
            make_row(1),
            misdated_row,
            make_row(3, data_type=None),
            *unmatched_rows,
        ],
    )
    lake = Lake(spark, tmp_path, {"klines": existing_df})
    if is_written:
        lake.table("klines").adopt()
    cursor = {
        "trade_type": "spot",
        "symbol": "AAUSDT",
        "bar_interval": "1h",
        "cursor": january_micros(1, 1),
    }
    lake.table("cursors").append(make_df(spark, schemas.CURSORS, [cursor]))
    body = [
        make_candle(january_millis(1)),
        make_candle(january_millis(1, 1)),
        make_candle(january_millis(1, 1), "x"),
        make_candle(january_millis(1, 3)),
        [None],
    ]
    response_rows = [
        {"body": body},
        {"body": [make_candle(january_millis(2))]},
        {"body": body, "symbol": None},
    ]
    loaded_df = candle_loads.load_from_cursors(
        responses(spark, response_rows), lake, NOW
    )
    assert sorted(rows_of(loaded_df, "ts_event", "close", "action", "new_cursor")) == [
        (january_micros(1, 1), None, "updated", january_micros(2)),
        (january_micros(1, 3), 2.0, "updated", january_micros(2)),
        (january_micros(2), 2.0, "inserted", january_micros(2)),
    ]
    retained_df = lake.table("klines").read().where("source = 'archive'")
    assert rows_of(retained_df) == rows_of(klines(spark, unmatched_rows))
    assert candle_loads.load_from_cursors(responses(spark, []), lake, NOW).isEmpty()
    assert lake.table("klines").read().count() == len(unmatched_rows) + 3


def test_gap_fill_inserts_only_missing_open_times(spark, lake):
    lake.table("klines").append(
        klines(
            spark, [{"ts_event": january_micros(1)}, {"ts_event": january_micros(1, 3)}]
        )
    )
    api_candles = [
        make_candle(january_millis(1)),
        make_candle(january_millis(1, 1)),
        make_candle(january_millis(1, 1, 30)),
    ]
    api = RecordedApi(responses(spark, [{"body": api_candles}]))
    report_columns = ("klines_missing", "klines_fetched", "status")
    assert rows_of(candle_loads.fill_candle_gaps(api, lake, NOW), *report_columns) == [
        (2, 1, "partial")
    ]
    assert rows_of(candle_loads.fill_candle_gaps(api, lake, NOW), *report_columns) == [
        (1, 0, "partial")
    ]
    assert get_close_prices(lake) == [
        (january_micros(1), 1.0),
        (january_micros(1, 1), 2.0),
        (january_micros(1, 3), 1.0),
    ]


def test_failed_gap_fill_request_is_dead_lettered(spark, lake):
    lake.table("klines").append(
        klines(
            spark, [{"ts_event": january_micros(1)}, {"ts_event": january_micros(1, 2)}]
        )
    )
    api = RecordedApi(
        responses(
            spark,
            [
                {
                    "status": 502,
                    "start_ms": january_millis(1),
                    "end_ms": january_millis(2),
                }
            ],
        )
    )
    assert rows_of(candle_loads.fill_candle_gaps(api, lake, NOW), "status") == [
        ("partial",)
    ]
    expected_error = (
        f"spot 1h, {january_millis(1, 1)} to {january_millis(1, 2)}: HTTP 502"
    )
    assert rows_of(lake.dead_letters.read(), "source", "error") == [
        ("gap_heal", expected_error)
    ]


def test_compaction_deduplicates_across_days_and_rewrites_only_affected_partitions(
    spark, lake, tmp_path
):
    rows = [
        {
            "trade_id": 1,
            "ts_event": january_micros(1),
            "source": "ws_stream",
            "ingested_at": 9,
        },
        {"trade_id": 1, "ts_event": january_micros(2)},
        {"ts_event": january_micros(3)},
        {"ts_event": january_micros(3)},
    ]
    lake.table("trades").append(trades(spark, rows))
    clean_partition_files = set(
        (tmp_path / "lake/trades/ts_date=2024-01-03").rglob("*")
    )
    assert rows_of(compact_trades(lake), "rows_before", "rows_after") == [(4, 3)]
    assert rows_of(compact_trades(lake), "rows_before", "rows_after") == [(3, 3)]
    assert rows_of(lake.table("trades").read(), "ts_event") == [
        (january_micros(2),),
        (january_micros(3),),
        (january_micros(3),),
    ]
    assert (
        set((tmp_path / "lake/trades/ts_date=2024-01-03").rglob("*"))
        == clean_partition_files
    )


def test_compaction_scales_task_count_to_bound_task_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trade_operators, "VERSIONS_PER_TASK", 40)
    original_overwrite = Table.overwrite
    max_task_sizes = []

    def spy_overwrite(table, partitions, df):
        max_task_sizes.extend(
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
        )
        original_overwrite(table, partitions, df)

    monkeypatch.setattr(Table, "overwrite", spy_overwrite)
    rows = [{"trade_id": trade_id} for trade_id in [*range(800), 0, 1, None, None]]
    lake = Lake(
        spark, tmp_path, {"trades": trades(spark, rows, ts_event=january_micros(1))}
    )
    assert rows_of(compact_trades(lake), "rows_before", "rows_after") == [(804, 802)]
    assert max(max_task_sizes) <= 80
