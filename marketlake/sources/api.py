"""Fetch time ranges from the exchange's REST API or from recorded responses.

A range is a series key plus a half-open interval [`start_ms`, `end_ms`). Ranges are split into
pages, which are requested from a source. The returned entries are then joined back to the ranges
on their own timestamps, since a response may contain more or less than was requested.
"""

import json
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain
from threading import Lock
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.functions.columns import prevent_pushdown
from marketlake.functions.epochs import HOUR_MS, floor_div, parse_epoch
from marketlake.functions.intervals import (
    API_MONTH_INTERVAL,
    MONTH_INTERVALS,
    interval_ms,
)
from marketlake.functions.text import as_integer
from marketlake.markets import EXCHANGE, create_markets_df, require_one_of
from marketlake.operators.joins import adaptive_join
from marketlake.operators.ordering import first_per_key, desc_nulls_last_order
from marketlake.schemas import (
    API_RESPONSES,
    CANDLE_SERIES_KEY,
    conform_to_schema,
    to_ddl,
)
from marketlake.session import BoundedDataFrame, checkpoint
from marketlake.sources.data_files import ZIP_FIELDS
from marketlake.sources.rate_limits import RateLimit
from marketlake.sources.responses import (
    AGG_TRADE_KEYS,
    ENTRY_ID,
    FUNDING_KEYS,
    parse_responses,
)
from marketlake.sources.web import HttpGetter, get_once, with_retries

# Maximum number of entries the API returns per request.
PAGE_SIZE = 1000

_BIN_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class Endpoint:
    """An endpoint's entry layout: each field's key or index, plus the time and identity fields."""

    fields: Mapping[str, str | int]
    time: str
    identity: str

    def text(self, name: str) -> Column:
        """Extract a field from the `entry` column, or null if it is missing."""
        key = self.fields[name]
        return F.get("entry", key) if isinstance(key, int) else F.col("entry")[key]

    def identity_of(self, col_name: str) -> Column:
        """Parse a string column holding the identity field as an ID or epoch microseconds."""
        return (
            parse_epoch(col_name)
            if self.identity == self.time
            else as_integer(col_name)
        )


ENDPOINTS = {
    "klines": Endpoint(
        {name: index for index, name in enumerate(ZIP_FIELDS["klines"])},
        "open_time",
        "open_time",
    ),
    "aggTrades": Endpoint(AGG_TRADE_KEYS, "transact_time", "agg_trade_id"),
    "fundingRate": Endpoint(FUNDING_KEYS, "funding_time", "funding_time"),
}


class Api(Protocol):
    """A source of API responses."""

    def responses(self, endpoint: str, pages_df: DataFrame) -> DataFrame:
        """Return responses covering the given pages. They may overlap, repeat or cover more."""


@dataclass(frozen=True)
class RecordedApi:
    """An API source backed by a table of recorded responses."""

    recorded: DataFrame

    def responses(self, endpoint: str, pages_df: DataFrame) -> DataFrame:
        """Return all recorded responses for the endpoint, as any may contain a requested entry."""
        return self.recorded.where(F.col("endpoint") == endpoint)


@dataclass(frozen=True)
class LiveApi:
    """Exchange API client. `base_urls` maps each market to the URL the endpoint is appended to.

    All requests made through one instance, including retries, share its rate `limit`: only one job
    sends requests at a time, and each of its tasks gets a share. Markets without a URL are skipped.
    Keep Spark's speculative execution disabled, as it would send duplicate requests.
    """

    base_urls: Mapping[str, str]
    get: HttpGetter = get_once
    limit: RateLimit = field(default_factory=RateLimit)
    _turn: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def responses(self, endpoint: str, pages_df: DataFrame) -> DataFrame:
        """Request each page once and checkpoint the responses so that no request is repeated."""
        schema = StructType.fromDDL(to_ddl(API_RESPONSES))
        arrow_schema = to_arrow_schema(schema)
        urls = self.base_urls
        get = self.get
        limit = self.limit

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bucket = limit.bucket()

            def rate_limited_get(url: str, query: Mapping[str, object]) -> tuple:
                bucket.take(limit.weight(endpoint))
                return get(url, query)

            retrying_get = with_retries(rate_limited_get, sleep=limit.clock.sleep)
            for request in chain.from_iterable(batch.to_pylist() for batch in batches):
                for response in _fetch_page(
                    retrying_get, urls[request["trade_type"]], request
                ):
                    yield pa.RecordBatch.from_pylist([response], arrow_schema)

        supported_df = pages_df.where(F.col("trade_type").isin(*urls))
        requests_df = supported_df.withColumns(
            {"endpoint": F.lit(endpoint), "exchange": F.lit(EXCHANGE)}
        )
        repartitioned_df = conform_to_schema(requests_df, API_RESPONSES).repartition(
            limit.connections
        )
        responses_df = repartitioned_df.mapInArrow(fetch_partition, schema)
        with self._turn:
            return checkpoint(
                responses_df.withColumn("response_id", F.monotonically_increasing_id())
            )

    def exchange_info(self, spark: SparkSession) -> DataFrame:
        """Fetch the current instrument metadata for every market that has a URL."""
        return self.responses("exchangeInfo", create_markets_df(spark))


def _fetch_page(get: HttpGetter, base_url: str, request: dict) -> Iterator[dict]:
    """Yield one page's responses, paginating by trade ID if an hour of trades needs several."""
    base_query = {"symbol": request["symbol"], "limit": PAGE_SIZE}
    if interval := request["bar_interval"]:
        base_query["interval"] = (
            API_MONTH_INTERVAL if interval in MONTH_INTERVALS else interval
        )
    query = {}
    if request["start_ms"] is not None:
        query = {
            **base_query,
            "startTime": request["start_ms"],
            "endTime": request["end_ms"] - 1,
        }
    while query is not None:
        status, body = get(f"{base_url}/{request['endpoint']}", query)
        yield {
            **request,
            "fetched_at": time.time_ns() // 10**6,
            "status": status,
            "body": body,
        }
        can_paginate = status == 200 and request["endpoint"] == "aggTrades"
        next_id = _get_next_trade_id(body, request["end_ms"]) if can_paginate else None
        cursor_advanced = next_id is not None and next_id > query.get("fromId", -1)
        query = {**base_query, "fromId": next_id} if cursor_advanced else None


def _get_next_trade_id(body: str, end_ms: int) -> int | None:
    """Return the next trade ID if the response is full and ends before `end_ms`, else None."""
    try:
        trades = json.loads(body)
        if len(trades) >= PAGE_SIZE and int(trades[-1]["T"]) < end_ms:
            return int(trades[-1]["a"]) + 1
    except (ValueError, KeyError, TypeError):
        return None
    return None


def _page_duration_ms(endpoint: str) -> Column:
    """Return a page's duration: an hour of trades, or 1000 candles or hourly funding events."""
    if endpoint == "klines":
        return F.coalesce(interval_ms(), F.lit(HOUR_MS)) * PAGE_SIZE
    return F.lit(HOUR_MS if endpoint == "aggTrades" else HOUR_MS * PAGE_SIZE).cast(
        "bigint"
    )


def _explode_bins(start: Column, end: Column, bin_size: Column) -> Column:
    """Explode a half-open range into one row per fixed-size bin that it overlaps."""
    bin_ids = F.sequence(floor_div(start, bin_size), floor_div(end - 1, bin_size))
    return F.explode(F.when(start < end, bin_ids))


def split_into_pages(ranges_df: DataFrame, endpoint: str) -> DataFrame:
    """Split each range into pages aligned to its start. The last page may be shorter."""
    start = F.col("start_ms")
    end = F.col("end_ms")
    page_start = F.col("page")
    page_ms = _page_duration_ms(endpoint)
    page_starts = F.explode(F.when(start < end, F.sequence(start, end - 1, page_ms)))
    return ranges_df.withColumn("page", page_starts).select(
        *CANDLE_SERIES_KEY,
        page_start.alias("start_ms"),
        F.least(end, page_start + page_ms).alias("end_ms"),
    )


def fetch_ranges(api: Api, endpoint: str, ranges: BoundedDataFrame) -> DataFrame:
    """Fetch the entries for each range, joined with all of that range's columns.

    Each row is either an `entry` whose `time_ms` falls in the range, with its `entry_id`,
    `response_id` and `position`, or the `error` of a failed request that overlaps the range.
    Entries that the API returned more than once are not deduplicated.
    """
    require_one_of("endpoint", endpoint, ENDPOINTS)
    responses_df = api.responses(endpoint, split_into_pages(ranges.rows, endpoint))
    if endpoint != "klines":
        responses_df = responses_df.withColumn("bar_interval", F.lit(""))
    return _range_join_responses(responses_df, endpoint, ranges)


def _range_join_responses(
    responses_df: DataFrame, endpoint: str, ranges: BoundedDataFrame
) -> DataFrame:
    """Range join entries to ranges using an equi-join on time bins, avoiding a per-series cross join.

    Short ranges use one-page bins. Longer ranges use larger bins to limit the number of bins per
    range, and each entry is matched against one bin of each size that its series uses.
    """
    start = F.col("start_ms")
    end = F.col("end_ms")
    bin_ms = F.col("cell_ms")
    page_count = F.greatest((end - start) / _page_duration_ms(endpoint), F.lit(1))
    pages_per_bin = F.pow(
        F.lit(_BIN_GROWTH_FACTOR), F.floor(F.log(float(_BIN_GROWTH_FACTOR), page_count))
    )
    sized_ranges_df = ranges.rows.withColumn(
        "cell_ms", _page_duration_ms(endpoint) * pages_per_bin.cast("bigint")
    )

    # Join on each series' overall bounds first. This avoids parsing response bodies for other series
    # and stops a failed request with an unbounded range from exploding into unrequested bins.
    bounds_aggs = {
        "low": F.min(start),
        "high": F.max(end),
        "widths": F.collect_set(bin_ms),
    }
    bounds_df = sized_ranges_df.groupBy(CANDLE_SERIES_KEY).agg(
        *(expr.alias(name) for name, expr in bounds_aggs.items())
    )
    covered_bins = _explode_bins(
        F.greatest("from_ms", "low"), F.least("to_ms", "high"), bin_ms
    )
    binned_ranges_df = sized_ranges_df.withColumn(
        "cell", _explode_bins(start, end, bin_ms)
    )
    matched_df = adaptive_join(
        responses_df, BoundedDataFrame(bounds_df, ranges.count), CANDLE_SERIES_KEY
    )
    binned_entries_df = (
        _extract_entries_and_errors(matched_df, endpoint, carry=list(bounds_aggs))
        .withColumn("cell_ms", F.explode("widths"))
        .withColumn("cell", covered_bins)
    )
    max_bins = ranges.count * (_BIN_GROWTH_FACTOR + 1)
    join_keys = ["cell", "cell_ms", *CANDLE_SERIES_KEY]
    return (
        adaptive_join(
            binned_entries_df,
            BoundedDataFrame(binned_ranges_df, max_bins),
            join_keys,
            hot_keys=False,
        )
        .where((F.col("from_ms") < end) & (F.col("to_ms") > start))
        .drop("cell", "cell_ms", "from_ms", "to_ms", *bounds_aggs)
    )


def deduplicate_entries(fetched_df: DataFrame, per_range: bool = False) -> DataFrame:
    """Keep each entry's last occurrence in its latest response, and one error per range.

    Versions of a trade may fall in several ranges. With `per_range`, each range keeps one.
    """
    range_key = F.when(F.col("error").isNotNull() | F.lit(per_range), F.col("start_ms"))
    keyed_df = fetched_df.withColumn("own_range", range_key)
    dedup_keys = ["entry_id", "own_range"]
    return first_per_key(
        keyed_df, dedup_keys + CANDLE_SERIES_KEY, desc_nulls_last_order(*ENTRY_ID)
    ).drop("own_range")


def _extract_entries_and_errors(
    responses_df: DataFrame, endpoint: str, carry: list[str]
) -> DataFrame:
    """Return one row per entry or failed request, with its time range [`from_ms`, `to_ms`)."""
    spec = ENDPOINTS[endpoint]
    has_error = F.col("error").isNotNull()
    time_ms = F.col("time_ms")
    derived_columns = {
        "entry_id": (
            time_ms
            if spec.identity == spec.time
            else as_integer(spec.text(spec.identity))
        ),
        "from_ms": F.when(has_error, F.col("start_ms")).otherwise(time_ms),
        "to_ms": F.when(has_error, F.col("end_ms")).otherwise(time_ms + 1),
    }
    return (
        parse_responses(responses_df, endpoint)
        .select("*", F.posexplode_outer("entries").alias("position", "entry"))
        .withColumn("time_ms", prevent_pushdown(as_integer(spec.text(spec.time))))
        .withColumns(derived_columns)
        .where(
            (has_error | F.col("entry_id").isNotNull())
            & (F.col("from_ms") < F.col("to_ms"))
        )
        .select(
            *CANDLE_SERIES_KEY,
            *ENTRY_ID,
            "entry",
            "time_ms",
            "error",
            *derived_columns,
            *carry,
        )
    )
