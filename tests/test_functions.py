from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from marketlake.functions import epochs, paths, payloads, text
from marketlake.functions.intervals import interval_ms
from marketlake.functions.statistics import safe_corr, stable_stddev
from marketlake.markets import ALL_INTERVALS, Selection
from marketlake.operators.inventory import describe
from marketlake.operators.silver import taker_side
from marketlake.schemas import FILE_SERIES_KEY, conform_to_schema
from tests.builders import make_df, make_files_df
from tests.comparing import rows_of


@pytest.fixture
def check(spark):
    def assert_column_mapping(column_fn, expected, input_type="string"):
        input_df = make_df(
            spark, {"value": input_type}, [{"value": value} for value in expected]
        )
        assert dict(input_df.select("value", column_fn("value")).collect()) == expected

    return assert_column_mapping


def test_as_integer_accepts_only_plain_ascii_literals(check):
    invalid = ["", " 1", "1\n", "+1", "7.5", "1e3", "５", "1" * 19, None]
    check(
        text.as_integer,
        {"-12": -12, "007": 7, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid)},
    )


def test_as_number_accepts_only_decimal_literals(check):
    invalid = [
        "",
        "n/a",
        "12,5",
        "NaN",
        "Infinity",
        " 1",
        "1d",
        "0x1p3",
        ".",
        "1e",
        "1-2",
        "--1",
    ]
    check(
        text.as_number, {"1.": 1.0, "+.5": 0.5, "-2E-1": -0.2, **dict.fromkeys(invalid)}
    )


def test_taker_side_is_sell_when_buyer_is_maker(check):
    expected = {
        "True": "sell",
        "false": "buy",
        "1": "sell",
        "0": "buy",
        "2": None,
        "": None,
    }
    check(lambda value: taker_side(text.parse_flag(value)), expected)


def test_parse_epoch_infers_time_unit_per_value(check):
    expected = {"1704067200000": 1704067200000000, "1704067200000000": 1704067200000000}
    check(epochs.parse_epoch, {**expected, "soon": None, "-" + "9" * 18: None})


def test_day_of_uses_utc_and_floors_negative_epochs(check):
    expected = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        epochs.DAY - 1: date(1970, 1, 1),
    }
    check(epochs.day_of, expected, "bigint")


def test_iso_instant_ignores_daylight_saving(check):
    new_york_dst_gap_ts = epochs.micros(datetime(2024, 3, 10, 2, 30, 8, tzinfo=UTC))
    expected = {
        new_york_dst_gap_ts: "2024-03-10T02:30:08+00:00",
        new_york_dst_gap_ts + 120: "2024-03-10T02:30:08.000120+00:00",
        None: None,
    }
    check(epochs.iso_instant, expected, "bigint")


def test_parse_instant_requires_utc_offset(check):
    expected = {
        "1970-01-01T01:00:01.5+01:00": 1_500_000,
        "1970-01-01T00:00:01": None,
        "2024-02-30T00:00:00Z": None,
    }
    check(lambda value: F.unix_micros(epochs.parse_instant(value)), expected)


def test_converts_intervals_to_milliseconds(check):
    month_ms = 30 * 86_400_000
    check(
        interval_ms,
        {"1s": 1000, "1m": 60_000, "1M": month_ms, "1mo": month_ms, "2d": None},
    )


def test_json_parsing_preserves_literals_and_nulls_invalid_entries_individually(check):
    # The malformed documents are synthetic.
    malformed = [
        "[[1]] x",
        "[[1]]]",
        "[[1]],[[2]]",
        "[[1]",
        "[['a']]",
        "[[01.5]]",
        "{}",
        "",
        None,
    ]
    expected = {
        "[[1.50, -0, 1e5, null, true]]": [["1.50", "-0", "1e5", None, "true"]],
        '[["a\\"1.0,", 2.0]]': [['a"1.0,', "2.0"]],
        '[5, "[1]", {"a": 1}, []] ': [None, None, None, []],
        **dict.fromkeys(malformed),
    }
    parse = payloads.parse_document
    extract = payloads.document_part
    check(lambda value: extract(parse(value), payloads.NESTED_ARRAY_SCHEMA), expected)


def test_parses_large_json_document_without_truncation(spark):
    body = F.concat(F.lit("["), F.repeat(F.lit('[1,"a"],'), 200_000), F.lit("[2.50]]"))
    entries = payloads.document_part(
        payloads.parse_document(body), payloads.NESTED_ARRAY_SCHEMA
    )
    assert spark.range(1).select(F.element_at(entries, 200_001)).first()[0] == ["2.50"]


def test_parses_zip_path_and_timestamp_from_marker(check):
    expected = {
        "a.zip.17.verified": ("a.zip", 17),
        "a.zip.verified": ("a.zip", None),
        "a.zip.old.verified": ("a.zip", None),
        "a.zip.1.5.verified": (None, None),
        "a.csv.17.verified": (None, None),
    }
    check(
        lambda value: F.struct(
            paths.marker_to_zip_path(value), paths.parse_marker_timestamp(value)
        ),
        expected,
    )


def test_parses_series_key_and_period_from_path(spark):
    day = date(2024, 1, 5)
    null_series_key = (None,) * 5
    expected = {
        "data/spot/daily/klines/A/1h/_filled/B-2024-01-05.csv.CHECKSUM": (
            ("spot", "daily", "klines", "A", "1h"),
            (day, day),
        ),
        "data/futures/cm/monthly/fundingRate/A/A-2024-02.zip": (
            ("cm", "monthly", "fundingRate", "A", ""),
            (date(2024, 2, 1), date(2024, 2, 29)),
        ),
        "data/spot/daily/klines/A/A-2024-01-05.zip": (null_series_key, (day, day)),
        "data/spot/daily/trades/A/1h/A-2024-02-30.zip": (null_series_key, (None, None)),
    }
    parsed_df = describe(make_files_df(spark, dict.fromkeys(expected, ""))).select(
        "path",
        F.struct(F.struct(*FILE_SERIES_KEY), F.struct("period_start", "period_end")),
    )
    assert dict(parsed_df.collect()) == expected


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("constant", F.lit(0.1))
    assert rows_of(df.agg(stable_stddev("constant"), safe_corr("id", "constant"))) == [
        (0.0, None)
    ]


def test_conform_to_schema_casts_adds_drops_and_reorders_columns(spark):
    df = make_df(spark, {"extra": "int", "b": "string"}, [{"b": "2"}, {"b": "x"}])
    assert rows_of(conform_to_schema(df, {"a": "date", "b": "bigint"})) == [
        (None, 2),
        (None, None),
    ]


@pytest.mark.parametrize(
    "fields",
    [
        {"data_type": "markPriceKlines"},
        {"data_type": "trades", "interval": "1h"},
        {"data_type": "trades", "interval": ALL_INTERVALS},
        {"market": "options"},
        {"frequency": "weekly"},
    ],
)
def test_selection_rejects_options_unsupported_by_archive(fields):
    with pytest.raises(ValueError):
        Selection(**fields)
