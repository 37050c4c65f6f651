"""Plan the API requests for a backfill and estimate its duration under the rate limit."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.epochs import floor_div
from marketlake.functions.intervals import interval_ms, is_known_interval
from marketlake.markets import SELECT_ALL, Selection
from marketlake.operators.gaps import LOOKBACK_DAYS, find_day_gaps
from marketlake.operators.ordering import add_row_numbers
from marketlake.plans.reporting import log_totals
from marketlake.schemas import CANDLE_SERIES_KEY
from marketlake.session import checkpoint, checkpoint_and_count
from marketlake.sources.api import split_into_pages
from marketlake.sources.rate_limits import REQUEST_WEIGHT, WEIGHT_BUDGET
from marketlake.storage.lake import Lake


class RequestPlan(NamedTuple):
    """Planned requests, their count and duration, and the series skipped for unknown intervals."""

    requests: DataFrame
    count: int
    minutes: int
    unknown_intervals: DataFrame


def plan_requests(
    lake: Lake,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
    lookback_days: int = LOOKBACK_DAYS,
    weight: int = REQUEST_WEIGHT,
    budget: int = WEIGHT_BUDGET,
) -> RequestPlan:
    """Schedule paginated requests for the missing days of the selected candle series.

    Each request has its series key, `start_ms`, `end_ms`, the `max_candles` it can return and a
    zero-based `send_minute`. Every minute except the last holds as many requests as `budget`
    allows. The newest pages are scheduled first because recent data is needed most. No requests
    are sent and nothing is written.
    """
    if not 0 < weight <= budget:
        raise ValueError(
            "the weight of a request must be positive and within the budget"
        )
    klines = lake.table("klines").read(selection)
    days = checkpoint(klines.select(*CANDLE_SERIES_KEY, "ts_date").distinct())
    unknown_intervals = (
        days.where(~is_known_interval()).select(CANDLE_SERIES_KEY).distinct()
    )
    gaps = find_day_gaps(
        days.where(is_known_interval()),
        CANDLE_SERIES_KEY,
        "ts_date",
        as_of,
        lookback_days,
    )
    pages, request_count = checkpoint_and_count(split_into_pages(gaps, "klines"))

    requests_per_minute = budget // weight
    queued_pages = pages.withColumns({"queue": F.lit(0), "age": -F.col("end_ms")})
    requests = add_row_numbers(
        queued_pages, ["queue"], ["age", *CANDLE_SERIES_KEY]
    ).select(
        *pages.columns,
        (-floor_div(F.col("start_ms") - F.col("end_ms"), interval_ms())).alias(
            "max_candles"
        ),
        floor_div(F.col("position") - 1, requests_per_minute).alias("send_minute"),
    )
    plan = RequestPlan(
        requests,
        request_count,
        -(-request_count // requests_per_minute),
        unknown_intervals,
    )
    metrics = {
        "requests": request_count,
        "minutes": plan.minutes,
        "unknown_intervals": unknown_intervals.count(),
    }
    log_totals("plan requests", metrics)
    return plan
