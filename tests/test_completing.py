import random
from itertools import groupby

import pytest

from marketlake.markets import Selection
from marketlake.operators import time_ranges
from marketlake.operators.verification import audit_checksums
from marketlake.plans import completing
from marketlake.sources.api import RecordedApi
from tests.builders import (
    make_candle,
    make_candle_files,
    january_datetime,
    january_millis,
    responses,
    populate_mirror,
    january_micros,
)
from tests.comparing import rows_of

HOURLY_KLINES = Selection(data_type="klines", interval="1h")
BACKFILL_PATH = "data/spot/daily/klines/AAUSDT/1h/_filled/AAUSDT-1h-2024-01-09.csv"
RESULT_COLUMNS = ("start_ms", "end_ms", "rows_filled", "rows_new")


def test_subtract_ranges_matches_set_difference(spark):
    def make_random_ranges(count):
        starts = [(rng.randrange(30), rng.randrange(-20, 20)) for _ in range(count)]
        return [(key, start, start + rng.randint(-2, 12)) for key, start in starts]

    def expand_to_points(ranges):
        return {(key, ts) for key, start, end in ranges for ts in range(start, end)}

    rng = random.Random(0)
    requested = make_random_ranges(120)
    covered = make_random_ranges(80)
    expected = []
    uncovered = enumerate(
        sorted(expand_to_points(requested) - expand_to_points(covered))
    )
    for _, group in groupby(uncovered, lambda item: (item[1][0], item[1][1] - item[0])):
        points = [point for _, point in group]
        expected.append((*points[0], points[-1][1] + 1))
    schema = "key int, start_ms long, end_ms long"
    dfs = (spark.createDataFrame(ranges, schema) for ranges in (requested, covered))
    assert rows_of(time_ranges.subtract_ranges(*dfs, ["key"])) == expected


def test_next_run_completes_partially_backfilled_day(
    spark, mirror, lake, stopped_at, tmp_path
):
    def run_backfill(as_of, close):
        body = [make_candle(january_millis(9, hour), close) for hour in range(24)]
        api = RecordedApi(responses(spark, [{"body": body}]))
        return rows_of(
            completing.fill_uncovered_ranges(
                api, mirror, lake, as_of, HOURLY_KLINES, 1
            ),
            *RESULT_COLUMNS,
        )

    # The existing backfill has one candle timestamped in microseconds and one missing from the API.
    populate_mirror(
        mirror,
        make_candle_files(8)
        | {
            BACKFILL_PATH: f"close,open_time\n0,{january_micros(9)}\n0,{january_millis(9, 23, 30)}\n"
        },
    )
    assert run_backfill(january_datetime(9, 12), "1") == [
        (january_millis(9), january_millis(9, 12), 12, 11)
    ]
    with stopped_at(completing, "_remember"):
        run_backfill(january_datetime(10, 6), "2")
    assert run_backfill(january_datetime(10, 6), "2") == [
        (january_millis(9, 11), january_millis(10, 6), 13, 0)
    ]

    lines = (tmp_path / "mirror" / BACKFILL_PATH).read_text().splitlines()
    assert [line.split(",")[4] for line in lines] == [
        "close",
        *"1" * 11,
        *"2" * 13,
        "0",
    ]
    assert rows_of(audit_checksums(mirror.files().where("is_backfill")), "passed") == [
        (True,)
    ]
    assert mirror.fetched.latest().first().ranges == [
        (january_millis(9), january_millis(10, 5))
    ]


def test_retries_failed_range_but_not_empty_range(spark, mirror, lake):
    populate_mirror(mirror, make_candle_files(6) | make_candle_files(8))
    calls = [
        {"body": [make_candle(january_millis(7))]},
        {
            "status": 502,
            "start_ms": january_millis(7, 1),
            "end_ms": january_millis(7, 2),
        },
    ]
    args = (
        RecordedApi(responses(spark, calls)),
        mirror,
        lake,
        january_datetime(9),
        HOURLY_KLINES,
        4,
    )
    first, second = (
        rows_of(completing.fill_uncovered_ranges(*args), *RESULT_COLUMNS)
        for _ in range(2)
    )
    assert (first, second) == (
        [
            (january_millis(5), january_millis(6), 0, 0),
            (january_millis(7), january_millis(8), 1, 1),
        ],
        [(january_millis(7), january_millis(8), 1, 0)],
    )
    assert lake.dead_letters.read().count() == 2


def test_refetches_deleted_backfill_until_complete(spark, mirror, lake, tmp_path):
    def run_backfill(*calls):
        args = (
            RecordedApi(responses(spark, calls)),
            mirror,
            lake,
            january_datetime(10),
            HOURLY_KLINES,
            1,
        )
        return rows_of(completing.fill_uncovered_ranges(*args), *RESULT_COLUMNS)

    candles = [make_candle(january_millis(9, hour)) for hour in range(24)]
    populate_mirror(mirror, make_candle_files(8))
    assert run_backfill({"body": candles}) == [
        (january_millis(9), january_millis(10), 24, 24)
    ]
    (tmp_path / "mirror" / BACKFILL_PATH).unlink()
    mirror.adopt()

    # The first attempt recreates the file with only part of the day's data.
    outage = {
        "status": 502,
        "start_ms": january_millis(9, 5),
        "end_ms": january_millis(10),
    }
    assert run_backfill({"body": candles[:5]}, outage) == [
        (january_millis(9), january_millis(10), 5, 5)
    ]
    assert run_backfill({"body": candles}) == [
        (january_millis(9), january_millis(10), 24, 19)
    ]
    assert mirror.fetched.latest().first().ranges == [
        (january_millis(9), january_millis(9, 23))
    ]


def test_rejects_funding_rate_data_type(mirror, lake):
    with pytest.raises(ValueError, match="fundingRate"):
        completing.fill_uncovered_ranges(
            None, mirror, lake, january_datetime(9), Selection(data_type="fundingRate")
        )
