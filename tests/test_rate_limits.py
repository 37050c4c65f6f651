from collections import Counter
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.plans.request_planning import plan_requests
from marketlake.session import together
from marketlake.sources.api import LiveApi
from marketlake.sources.rate_limits import RateLimit
from tests.builders import NOW, klines, january_millis, responses, january_micros
from tests.comparing import rows_of


class FakeClock:
    """A clock that advances only on sleep(). Each task gets a copy, so all start at the same time."""

    now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def get_peak_weight_per_minute(calls):
    return max(
        sum(w for ts, w in calls if start <= ts < start + 60 - 1e-6)
        for start, _ in calls
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 0, 0, 1, 500]), st.integers(0, 25)), min_size=1
    )
)
def test_rate_limit_holds_after_pauses_and_with_new_buckets(steps):
    clock, calls = FakeClock(), []
    rate_limit = RateLimit(100, {"heavy": 25}, max_connections=1, clock=clock)
    bucket = rate_limit.bucket()
    for pause, weight in steps:
        clock.sleep(pause)
        bucket = bucket if weight else rate_limit.bucket()
        bucket.take(weight)
        calls.append((clock.now, weight))
    assert get_peak_weight_per_minute(calls) <= 100


def test_tasks_and_retries_share_budget_with_high_utilization(spark, tmp_path):
    clock = FakeClock()
    call_log = tmp_path / "calls"
    throttled_starts = set()

    def fake_exchange(url, query):
        with call_log.open("a") as log_file:
            log_file.write(f"{clock.now}\n")
        is_retry = query["startTime"] in throttled_starts
        throttled_starts.add(query["startTime"])
        return (200, "[]") if is_retry else (429, None)

    api = LiveApi(
        {"spot": "https://example.invalid"}, fake_exchange, RateLimit(clock=clock)
    )
    pages_df = responses(spark, [{"start_ms": n, "end_ms": n + 1} for n in range(200)])
    assert rows_of(api.responses("klines", pages_df), "status") == [(200,)] * 200
    calls = [(float(ts), 10) for ts in call_log.read_text().split()]
    assert len(calls) == 400 and 1100 <= get_peak_weight_per_minute(calls) <= 1200


def test_concurrent_jobs_do_not_interleave_api_calls(spark, tmp_path):
    def fake_exchange(url, query):
        with (tmp_path / "calls").open("a") as log_file:
            log_file.write(f"{url}\n")
        return 200, "[]"

    api = LiveApi({"spot": "x"}, fake_exchange, RateLimit(6000, max_connections=1))
    pages_df = responses(spark, [{"start_ms": 0, "end_ms": 1}] * 8)
    together(
        spark,
        *(
            partial(api.responses, endpoint, pages_df)
            for endpoint in ("klines", "aggTrades")
        ),
    )
    called_urls = (tmp_path / "calls").read_text().split()
    assert len(set(called_urls[:8])) == len(set(called_urls[8:])) == 1


def test_rejects_budget_too_small_for_one_request(lake):
    assert RateLimit(budget=50).connections == 2
    with pytest.raises(ValueError):
        RateLimit(budget=15)
    with pytest.raises(ValueError):
        plan_requests(lake, NOW, weight=11, budget=10)


def test_request_plan_fills_all_but_last_minute_and_reports_unknown_intervals(
    spark, lake
):
    stored_rows = [
        {"bar_interval": "1m"},
        {"bar_interval": "1m"},
        {"bar_interval": "7x"},
    ]
    lake.table("klines").append(
        klines(spark, [{**row, "ts_event": january_micros(5)} for row in stored_rows])
    )
    plan = plan_requests(lake, NOW, lookback_days=0, weight=10, budget=35)
    pages = rows_of(plan.requests, "start_ms", "end_ms", "max_candles", "send_minute")
    assert [page[0] for page in pages] + [january_millis(10, 12)] == [
        january_millis(6)
    ] + [page[1] for page in pages]
    assert [page[2] for page in pages] == [1000] * 6 + [480]
    assert Counter(page[3] for page in pages) == {0: 3, 1: 3, 2: 1}
    assert (plan.count, plan.minutes) == (7, 3)
    assert rows_of(plan.unknown_intervals) == [("spot", "AAUSDT", "7x")]
