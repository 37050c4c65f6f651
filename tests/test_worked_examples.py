"""Operator tests with hand-computed expected results, covering ties, nulls and boundaries."""

import math
from datetime import date

from marketlake import schemas
from marketlake.operators import (
    anomalies,
    cross_market,
    features,
    metadata,
    order_book,
    sync,
)
from marketlake.operators.trades import candles_from_trades
from marketlake.sources import feeds
from marketlake.sources import responses as decoding
from tests.builders import (
    NOW,
    make_df,
    klines,
    make_lake_df,
    make_message,
    january_millis,
    make_files_df,
    responses,
    trades,
    january_micros,
)
from tests.comparing import assert_same_rows, rows_of


def table(builder, spark, columns, *rows, **defaults):
    return builder(spark, [dict(zip(columns.split(), row)) for row in rows], **defaults)


def funding(spark, rows, **defaults):
    return make_lake_df(spark, schemas.FUNDING, rows, **defaults)


def test_candles_from_trades(spark):
    trades_df = table(
        trades,
        spark,
        "trade_id ts_event price size side ingested_at",
        (2, january_micros(1), 5.0, 1.0, "buy", 1),
        (1, january_micros(1), 4.0, 2.0, "BUY", 1),
        (3, january_micros(1, 1) - 1, 9.0, 1.0, "buy", 1),
        (3, january_micros(1, 1) - 1, 3.0, 4.0, "sell", 2),
        (3, january_micros(1, 1) - 1, 8.0, 0.0, "sell", 3),
        (None, january_micros(1), 7.0, 1.0, "buy", 1),
        (4, january_micros(1, 1), 6.0, 1.0, None, 1),
    )
    assert [row[3:] for row in rows_of(candles_from_trades(trades_df))] == [
        (january_micros(1), 4, 5, 3, 3, 7, 25, 3, 1, 4),
        (january_micros(1, 1), 6, 6, 6, 6, 1, 6, 1, 0, 0),
    ]


def test_candles_order_by_time_then_trade_id_without_sort_aggregate(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    trades_df = table(
        trades,
        spark,
        "trade_id ts_event price size",
        (max_id, january_micros(1), 2.0, 1.0),
        (max_id - 1, january_micros(1), 3.0, 1.0),
        (min_id + 1, january_micros(1) + 1, 4.0, 1.0),
        (min_id, january_micros(1) + 1, 5.0, 1.0),
    )
    candles_df = candles_from_trades(trades_df)
    assert rows_of(candles_df, "open", "close") == [(3, 4)]
    assert (
        "SortAggregate" not in candles_df._jdf.queryExecution().sparkPlan().toString()
    )


def test_lags_are_time_based_and_window_start_is_exclusive(spark):
    closes = [
        (january_micros(1), 1.0),
        (january_micros(1), 2.0),
        (january_micros(1, 1), 4.0),
        (january_micros(1, 23), 0.0),
        (january_micros(2), 8.0),
    ]
    features_df = features.lagged_price_features(
        table(klines, spark, "ts_event close", *closes)
    )
    expected = [
        (january_micros(1), 2.0, None, None, 1, 2.0, None, 1.0),
        (january_micros(1, 1), 4.0, 1.0, None, 2, 3.0, math.sqrt(2), None),
        (january_micros(2), 8.0, None, 3.0, 2, 6.0, math.sqrt(8), None),
    ]
    assert_same_rows([row[2:] for row in features_df.collect()], expected)


def test_funding_is_priced_from_candle_1_to_25_hours_earlier(spark):
    rates = [
        (january_micros(1, 1) - 1, 1.0),
        (january_micros(1, 1), 3.0),
        (january_micros(2, 1), 5.0),
        (january_micros(8, 1), 7.0),
        (january_micros(3), None),
    ]
    funding_df = table(funding, spark, "ts_event funding_rate", *rates)
    features_df = features.funding_features(
        funding_df, klines(spark, [{"ts_event": january_micros(1), "close": 10.0}])
    )
    expected = [
        (january_micros(1, 1) - 1, 1.0, 1, 1.0, None, None, None),
        (january_micros(1, 1), 3.0, 2, 2.0, january_micros(1), 10.0, 30.0),
        (january_micros(2, 1), 5.0, 3, 3.0, january_micros(1), 10.0, 50.0),
        (january_micros(8, 1), 7.0, 2, 6.0, None, None, None),
    ]
    assert_same_rows([row[2:] for row in features_df.collect()], expected)


def test_basis_joins_latest_candle_versions_on_hour(spark):
    klines_df = table(
        klines,
        spark,
        "trade_type ts_event close ingested_at",
        *[
            ("spot", ts_event, 100.0, 1)
            for ts_event in (
                january_micros(1),
                january_micros(1, 1),
                january_micros(1, 2),
                january_micros(2),
            )
        ],
        ("um", january_micros(1), 150.0, 1),
        ("um", january_micros(1), 101.0, 2),
        ("um", january_micros(1, 1), 97.0, 1),
        ("um", january_micros(1, 2), 0.0, 1),
        ("um", january_micros(2), 100.0, 1),
    )
    rates = [
        (january_micros(1), 1.0),
        (january_micros(1), 2.0),
        (january_micros(2) - 1, 4.0),
        (january_micros(3), 8.0),
    ]
    funding_df = table(funding, spark, "ts_event funding_rate", *rates, trade_type="um")
    assert rows_of(cross_market.spot_perpetual_basis(klines_df, funding_df)) == [
        ("AAUSDT", date(2024, 1, 1), 2, -100, -300, 100, 6),
        ("AAUSDT", date(2024, 1, 2), 1, 0, 0, 0, None),
    ]


def test_venue_price_gaps_use_latest_entry_and_normalized_symbol(spark):
    def make_ohlcv_response(*closes):
        return {
            "body": [
                [january_millis(1, hour), 1, 1, 1, close, 1] for hour, close in closes
            ]
        }

    response_rows = [
        make_ohlcv_response((0, 50), (1, 99), (5, 1)),
        make_ohlcv_response((0, 70), (0, 103), (1, 0)),
    ]
    responses_df = responses(
        spark, response_rows, endpoint="ohlcv", exchange="b", symbol=" aa/usdt:USDT"
    )
    klines_df = klines(
        spark, [{"ts_event": january_micros(1, hour)} for hour in range(3)], close=100.0
    )
    gaps_df = cross_market.venue_price_gaps(
        decoding.decode_venue_candles(responses_df), klines_df
    )
    assert rows_of(gaps_df) == [("b", "spot", "AAUSDT", 2, 200, 300)]


def test_universe_sums_truncated_turnover_over_seven_days_and_breaks_ties_by_symbol(
    spark,
):
    volumes = [
        ("A", january_micros(1), 5.9),
        ("A", january_micros(7), 1.9),
        ("A", january_micros(8), 1.0),
        ("B", january_micros(7), 6.0),
    ]
    volumes += [
        ("B", january_micros(8), None),
        ("FLAGGED", january_micros(7), 99.0),
        ("UNLISTED", january_micros(7), 99.0),
    ]
    daily_klines_df = table(
        klines, spark, "symbol ts_event quote_volume", *volumes, bar_interval="1d"
    )
    symbol_rows = [{"symbol": symbol} for symbol in ("A", "B", "FLAGGED")]
    symbol_rows.append({"symbol": "FLAGGED", "is_leverage": True})
    symbols_df = make_df(
        spark, schemas.SYMBOLS, symbol_rows, trade_type="spot", quote_asset="USDT"
    )
    rankings = [
        (row[1].day, *row[2:])
        for row in rows_of(
            cross_market.select_liquid_universe(daily_klines_df, symbols_df)
        )
    ]
    assert rankings == [(1, 1, "A", 5), (7, 1, "A", 6), (7, 2, "B", 6), (8, 1, "A", 2)]


def test_correlations_require_min_overlapping_hours_and_nonzero_variance(spark):
    prices = {
        "A": [1, 2, 1, 4],
        "DOWN": [4, 2, 4, 1],
        "FLAT": [3, 3, 3, 3],
        "SHORT": [1, 2, 1],
    }
    rows = [
        (symbol, january_micros(1, hour), float(close))
        for symbol in prices
        for hour, close in enumerate(prices[symbol])
    ]
    klines_df = table(klines, spark, "symbol ts_event close", *rows)
    correlations_df = cross_market.leader_correlations(
        klines_df, leaders=2, min_hours=3
    )
    expected_pairs = [
        ("A", "DOWN", -1.0),
        ("DOWN", "A", -1.0),
        ("A", "FLAT", None),
        ("DOWN", "FLAT", None),
    ]
    assert_same_rows(
        correlations_df.collect(),
        [("spot", a, b, 3, correlation) for a, b, correlation in expected_pairs],
    )


def test_source_conflicts_use_null_safe_comparison(spark):
    versions = [
        (january_micros(1), 1.0, "b"),
        (january_micros(1), 1.0, "b"),
        (january_micros(1), None, "a"),
    ]
    versions += [
        (january_micros(2), None, "a"),
        (january_micros(2), None, "b"),
        (None, 1.0, "a"),
        (None, 2.0, "a"),
    ]
    conflicts_df = anomalies.find_source_conflicts(
        table(klines, spark, "ts_event close source", *versions)
    )
    assert [row[3:] for row in rows_of(conflicts_df)] == [
        (january_micros(1), 3, 2, "a,b", 1, 1)
    ]


def test_status_interval_ends_when_status_changes(spark):
    def make_snapshot(fetched_at, *statuses):
        entries = [{"symbol": "A", "status": status} for status in statuses]
        return {"fetched_at": fetched_at, "body": {"symbols": entries}}

    snapshots = [
        make_snapshot(1, None),
        make_snapshot(january_millis(1), "Trading"),
        make_snapshot(january_millis(2), "TRADING", "halt"),
        make_snapshot(january_millis(3)),
    ]
    responses_df = responses(
        spark,
        [*snapshots, make_snapshot(january_millis(4), "trading")],
        endpoint="exchangeInfo",
    )
    history_df = metadata.status_history(decoding.decode_instruments(responses_df))
    assert [row[2:] for row in rows_of(history_df)] == [
        (1, january_millis(2), "TRADING", 2),
        (january_millis(2), january_millis(4), "HALT", 1),
        (january_millis(4), None, "TRADING", 1),
    ]


def test_crossed_quotes_are_counted_but_not_averaged(spark):
    quotes = [(1, 99, 101, 3, 1), (1, 99, 101, 3, 1), (2, 5, 5, 0, 0)]
    quotes += [(3, 6, 5, 1, 9), (4, 0, 5, 1, 1)]
    messages = [
        make_message(
            sequence,
            "bookTicker",
            E=january_millis(1),
            **dict(zip("baBA", quote_values)),
        )
        for sequence, *quote_values in quotes
    ]
    best_quotes_df = feeds.decode_best_quotes(
        make_df(spark, schemas.STREAM_MESSAGES, messages)
    )
    assert rows_of(order_book.spread_and_imbalance(best_quotes_df))[0][3:] == (
        january_micros(1),
        3,
        1,
        100,
        0.5,
    )


def test_staleness_is_measured_in_clock_hours(spark):
    event_times = [
        ("late", january_micros(9, 11, 59)),
        ("fresh", january_micros(9, 12)),
        ("fresh", january_micros(1)),
        ("timeless", None),
    ]
    breaches_df = anomalies.find_freshness_breaches(
        table(klines, spark, "source ts_event", *event_times), NOW
    )
    assert rows_of(breaches_df, "source", "staleness_hours") == [("late", 25)]


def test_transfer_is_pending_if_file_is_missing_or_has_control_file(spark):
    requested_df = make_files_df(
        spark, dict.fromkeys(["absent", "begun", "cut", "unfinished"], "abc")
    )
    local_df = make_files_df(
        spark, dict.fromkeys("begun.aria2 cut unfinished unfinished.aria2".split(), "a")
    )
    assert rows_of(sync.find_pending_transfers(requested_df, local_df)) == [
        ("unfinished", "unfinished", 3, 1),
        ("absent", "absent", 3, None),
        ("begun", "absent", 3, None),
    ]
