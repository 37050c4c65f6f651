"""Property-based tests. Each example is a small table of generated rows."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.functions import payloads
from marketlake.functions.epochs import DAY, DAY_MS, HOUR_MS, to_epoch_ms
from marketlake.functions.text import as_integer, as_number
from marketlake.operators.gaps import find_day_gaps
from marketlake.schemas import CANDLE_SERIES_KEY, columns_of_type
from marketlake.session import BoundedDataFrame
from marketlake.sources.api import RecordedApi, fetch_ranges
from marketlake.sources.data_files import inspect_files, read_rows
from tests import brute_force
from tests.builders import (
    NOW,
    make_df,
    klines,
    make_files_df,
    responses,
    january_micros,
    make_zip,
)
from tests.comparing import assert_same_rows, rows_of

spark_test_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

JSON_NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,20})(\.[0-9]+)?([eE][+-]?[0-9])?", fullmatch=True
)
JSON_STRINGS = st.text('0123.-e,]}"\\ é\n').map(json.dumps)


def make_text_df(spark, values):
    return make_df(spark, {"text": "string"}, [{"text": value} for value in values])


@spark_test_settings
@given(st.lists(st.text("019.eE+- d", max_size=4), min_size=300, max_size=300))
def test_parses_only_valid_numeric_literals(spark, values):
    parsed_df = make_text_df(spark, values).select(
        "text", as_integer("text"), as_number("text")
    )
    expected = [
        (text, brute_force.integer(text), brute_force.number(text)) for text in values
    ]
    assert_same_rows(parsed_df.collect(), expected)


@spark_test_settings
@given(
    st.lists(
        st.lists(JSON_NUMBERS | JSON_STRINGS, max_size=5), min_size=30, max_size=30
    )
)
def test_json_scalars_are_parsed_as_strings(spark, documents):
    bodies = [f"[{' ,'.join(values)}]" for values in documents]
    values_col = payloads.document_part(
        payloads.parse_document("text"), "array<string>"
    )
    for body, parsed in (
        make_text_df(spark, bodies).select("text", values_col).collect()
    ):
        assert parsed == json.loads(body, parse_int=str, parse_float=str)


@spark_test_settings
@given(st.lists(st.text("1a,\r\n é", max_size=12), min_size=60, max_size=60))
def test_row_counts_and_parsed_rows_match_non_empty_lines(spark, contents):
    files = {f"{index}.zip": make_zip(text) for index, text in enumerate(contents)}
    expected = {
        path: brute_force.file_rows(path, files[path], "trades") for path in files
    }
    fields = ["trade_id", "price"]
    counts = rows_of(inspect_files(make_files_df(spark, files)), "path", "row_count")
    assert dict(counts) == {path: len(rows) for path, rows in expected.items()}
    assert_same_rows(
        rows_of(
            read_rows(make_files_df(spark, files), fields, fields), "path", *fields
        ),
        [
            (path, *map(row.get, fields))
            for path, rows in expected.items()
            for row in rows
        ],
    )


@spark_test_settings
@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=20, max_size=20))
def test_gaps_and_present_days_cover_lookback_without_overlap(spark, ages_per_symbol):
    rows = [
        {"symbol": str(index), "ts_event": january_micros(10) - age * DAY}
        for index, ages in enumerate(ages_per_symbol)
        for age in ages
    ]
    gaps_df = find_day_gaps(
        klines(spark, rows), ["symbol"], "ts_date", NOW, lookback_days=20
    )
    present_days = [
        (row["symbol"], start := row["ts_event"] // 1000, start + DAY_MS)
        for row in rows
    ]
    intervals = sorted(rows_of(gaps_df, "symbol", "start_ms", "end_ms") + present_days)
    for symbol in {row["symbol"] for row in rows}:
        _, starts, ends = zip(
            *(interval for interval in intervals if interval[0] == symbol)
        )
        assert starts == (to_epoch_ms(NOW) - 20 * DAY_MS, *ends[:-1])
        assert ends[-1] >= to_epoch_ms(NOW)


@spark_test_settings
@given(st.sets(st.integers(0, 60), min_size=12, max_size=12))
def test_fetch_ranges_matches_entries_to_ranges_of_any_length(spark, steps):
    bounds = sorted(step**4 * HOUR_MS for step in steps)
    spans = list(zip(bounds[::2], bounds[1::2]))
    timestamps = [bound + offset for bound in bounds for offset in (-1, 0, 1)]
    schema = columns_of_type("string", *CANDLE_SERIES_KEY) | columns_of_type(
        "bigint", "start_ms", "end_ms"
    )
    ranges_df = make_df(
        spark, schema, [dict(zip(schema, ("spot", "AAUSDT", "1h", *s))) for s in spans]
    )
    api = RecordedApi(responses(spark, [{"body": [[ts] for ts in timestamps]}]))
    fetched_df = fetch_ranges(api, "klines", BoundedDataFrame(ranges_df, len(spans)))
    expected = [
        (start, ts) for start, end in spans for ts in timestamps if start <= ts < end
    ]
    assert rows_of(fetched_df, "start_ms", "time_ms") == sorted(expected)
