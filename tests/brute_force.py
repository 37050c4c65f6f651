"""Pure-Python reference implementations of the queries that cannot be expressed in SQL."""

import hashlib
import io
import math
import re
import statistics
import zipfile
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from json import loads
from typing import NamedTuple

import pyarrow.parquet as pq

from marketlake.queries.statements import render_sql
from tests.comparing import run_sql

NOW = datetime(2024, 2, 2, 12, tzinfo=UTC)
NOW_MS = 1706875200000
DAY_MS = 86_400_000
CUTOFF_MS = NOW_MS - 30 * DAY_MS

EXCHANGE_BY_MARKET = {"spot": "exch", "um": "exch-futures", "cm": "exch-delivery"}
CSV_HEADERS = {
    "klines": "open_time,open,high,low,close,volume,close_time,quote_volume,count,"
    "taker_buy_volume,taker_buy_quote_volume",
    "aggTrades": "agg_trade_id,price,quantity,first,last,transact_time,is_buyer_maker",
    "trades": "trade_id,price,qty,quote_qty,time",
    "fundingRate": "calc_time,hours,last_funding_rate",
    "bookDepth": "timestamp,percentage,depth,notional",
}


class Series(NamedTuple):
    market: str
    data_type: str
    symbol: str
    interval: str


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def integer(text):
    return int(text) if re.fullmatch(r"-?[0-9]{1,18}", text or "") else None


def number(text):
    match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text or ""
    )
    return float(text) if match else None


def parse_micros(text):
    value = integer(text)
    return value * 1000 if value is not None and value < 10**15 else value


def day(epoch_micros):
    return (
        None
        if epoch_micros is None
        else date(1970, 1, 1) + timedelta(days=epoch_micros // (DAY_MS * 1000))
    )


def parse_series(path):
    """Parse the series from a file path, or return None if ingestion does not scan that path."""
    match = re.fullmatch(
        r"data/(?:(spot)|futures/(um|cm))/(?:daily/(klines)/([^/]+)/([^/]+)"
        r"|(?:daily/(aggTrades|trades)|(?:daily|monthly)/(fundingRate))/([^/]+))"
        r"/(?:_filled/)?[^/]+",
        path,
    )
    return match and Series(*[*filter(None, match.groups()), ""][:4])


def file_rows(path, content, data_type):
    """Return a data file's rows as dicts, or None if the file is corrupt."""
    try:
        if path.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = [
                member
                for member in archive.infolist()
                if member.filename.endswith(".csv")
            ]
            content = archive.read(members[0]) if members else b""
        lines = [
            line.split(",") for line in re.split("\r?\n", content.decode()) if line
        ]
    except Exception:
        return None
    if path.endswith(".csv"):
        return [dict(zip(lines[0], line)) for line in lines[1:]]
    has_header = bool(lines) and integer(lines[0][0]) is None
    return [
        dict(zip(CSV_HEADERS[data_type].split(","), line))
        for line in lines[has_header:]
    ]


def iter_loadable_files(files):
    """Yield the path, series and rows of each file eligible for ingestion."""
    for file in files:
        path = file["path"]
        series = parse_series(file["path"])
        filename = path.rpartition("/")[2]
        if (
            series
            and filename.endswith((".zip", ".csv"))
            and filename.startswith(f"{series.symbol}-")
        ):
            yield path, series, file_rows(path, file["content"], series.data_type)


def parse_row_values(data_type, row):
    """Parse a raw row into its event time and table-specific column values."""
    get = row.get
    if data_type == "klines":
        prices_and_volumes = [
            number(get(name))
            for name in "open high low close volume quote_volume".split()
        ]
        taker_volumes = [
            number(get("taker_buy_volume")),
            number(get("taker_buy_quote_volume")),
        ]
        return parse_micros(get("open_time")), [
            *prices_and_volumes,
            integer(get("count")),
            *taker_volumes,
        ]
    if data_type == "fundingRate":
        event_time = parse_micros(get("calc_time", get("funding_time")))
        rate = number(get("last_funding_rate", get("funding_rate")))
        return event_time, [rate, number(get("mark_price")), event_time]
    price = number(get("price"))
    if data_type == "trades":
        record_type = None if price is None else "trade"
        values = [
            price,
            number(get("qty")),
            None,
            integer(get("trade_id")),
            None,
            None,
            record_type,
        ]
        return parse_micros(get("time")), values
    raw_flag = get("is_buyer_maker", "")
    is_buyer_maker = {"true": 1, "false": 0}.get(raw_flag.lower(), integer(raw_flag))
    side = {1: "sell", 0: "buy"}.get(is_buyer_maker)
    trade_id = integer(get("agg_trade_id"))
    values = [
        price,
        number(get("quantity")),
        side,
        trade_id,
        is_buyer_maker,
        trade_id,
        "agg",
    ]
    return parse_micros(get("transact_time")), values


def expected_ingested_rows(folder, data_type):
    now_micros = NOW_MS * 1000
    for path, series, rows in iter_loadable_files(table(folder, "local_files")):
        source = "api_filled" if "/_filled/" in path else "archive"
        metadata = (
            source,
            EXCHANGE_BY_MARKET[series.market],
            series.market,
            series.symbol,
            series.interval,
        )
        for row in rows or [] if series.data_type == data_type else []:
            event_time, values = parse_row_values(data_type, row)
            yield event_time, now_micros, *values, *metadata, data_type, now_micros, day(
                event_time
            )


def ingest_archive_report(folder):
    counts = defaultdict(lambda: [0] * 5)
    for path, series, rows in iter_loadable_files(table(folder, "local_files")):
        row_count = len(rows or [])
        increments = [
            1,
            rows is None,
            rows == [],
            row_count,
            row_count * ("/_filled/" in path),
        ]
        for index, increment in enumerate(increments):
            counts[series][index] += increment
    return [(*series, *totals, int(totals[3] > 0)) for series, totals in counts.items()]


def simulate_mirror_update(folder):
    """Return the original local files, the copied files and each loadable file's final state."""
    local_files = {file["path"]: file for file in table(folder, "local_files")}
    copied_files = {
        path: file
        for file in table(folder, "remote_files")
        if file["content"] is not None
        if (path := file["path"]) not in local_files
        or local_files[path]["modified"] < file["modified"]
    }
    merged_files = local_files | copied_files
    loadable_files, covered_days = (
        list(iter_loadable_files(merged_files.values())),
        set(),
    )
    for path, series, rows in loadable_files:
        is_verified, last_day_ms = matches_sidecar(merged_files, path), named_day_ms(
            path, months=True
        )
        if (
            is_verified
            and last_day_ms
            and rows is not None
            and re.search(r"(?<!/_filled)/[^/]*\.zip$", path)
        ):
            num_days = 1 if named_day_ms(path) else day(last_day_ms * 1000).day
            covered_days |= {
                (series, last_day_ms - offset * DAY_MS) for offset in range(num_days)
            }
    file_states = [
        (
            path,
            series,
            rows,
            "/_filled/" in path and (series, named_day_ms(path)) in covered_days,
        )
        for path, series, rows in loadable_files
    ]
    return local_files, copied_files, file_states


def matches_sidecar(files, path):
    expected_checksum = (
        files.get(f"{path}.CHECKSUM", {}).get("content") or b""
    ).split()[:1]
    return expected_checksum == [
        hashlib.sha256(files[path]["content"]).hexdigest().encode()
    ]


def load_changed_files(folder):
    local_files, copied_files, file_states = simulate_mirror_update(folder)
    counts = defaultdict(Counter)
    volumes = defaultdict(list)
    for _, series, rows in iter_loadable_files(local_files.values()):
        counts[series]["before"] += len(rows or [])
    for path, series, rows, is_retired in file_states:
        is_backfill, rows = "/_filled/" in path, [] if is_retired else rows or []
        counts[series].update(
            retired=int(is_retired), after=len(rows), filled=len(rows) * is_backfill
        )
        counts[series]["updated" if path in local_files else "new"] += (
            path in copied_files
        )
        volume_field = {
            "klines": "volume",
            "aggTrades": "quantity",
            "trades": "qty",
        }.get(series.data_type)
        volumes[series] += [
            v for row in rows if (v := number(row.get(volume_field))) is not None
        ]
    metric_names = "new updated retired before after filled".split()
    for series, series_counts in counts.items():
        total_volume = sum(volumes[series]) if volumes[series] else None
        yield *series, *(series_counts[name] for name in metric_names), total_volume


def route_dead_letters(folder):
    """Return the expected dead-letter rows, omitting the free-form `error` column."""
    return [
        (path, series.symbol, series.data_type, "sink_silver", NOW_MS)
        for path, series, rows in iter_loadable_files(table(folder, "local_files"))
        if rows is None
    ]


def reconcile_counts(folder):
    bronze_counts = Counter(
        (*row[13:16], row[-1]) for row in expected_ingested_rows(folder, "klines")
    )
    key_columns = ("trade_type", "symbol", "bar_interval", "ts_date")
    silver_counts = Counter(
        tuple(map(row.get, key_columns)) for row in table(folder, "lake_klines")
    )
    for key in filter(lambda key: key[-1], {*bronze_counts, *silver_counts}):
        match_status = (
            "match" if bronze_counts[key] == silver_counts[key] else "mismatch"
        )
        unmatched_status = "bronze_only" if key in bronze_counts else "silver_only"
        status = (
            match_status
            if key in bronze_counts and key in silver_counts
            else unmatched_status
        )
        yield *key, bronze_counts[key], silver_counts[key], status


def clip_outliers(closes, max_z_score=3):
    """Sigma-clip `closes`; return the number of passes that removed outliers, and the inliers."""
    num_passes = 0
    while len(set(closes)) > 1:
        mean, max_deviation = statistics.fmean(closes), max_z_score * statistics.stdev(
            closes
        )
        inliers = [close for close in closes if abs(close - mean) <= max_deviation]
        if len(inliers) == len(closes):
            break
        num_passes, closes = num_passes + 1, inliers
    return num_passes, closes


def clipped_price_bands(folder):
    closes_by_series = defaultdict(list)
    for row in table(folder, "lake_klines"):
        if row["close"] is not None:
            closes_by_series[
                row["trade_type"], row["symbol"], row["bar_interval"]
            ].append(row["close"])
    for series, closes in closes_by_series.items():
        num_passes, inliers = clip_outliers(closes)
        num_outliers = len(closes) - len(inliers)
        yield *series, num_passes, len(inliers), num_outliers, statistics.fmean(
            inliers
        ), min(inliers), max(inliers)


def asset_conversion_routes(folder):
    adjacency = defaultdict(list)
    for row in table(folder, "symbol_catalog"):
        base = row["base_asset"]
        quote = row["quote_asset"]
        if row["trade_type"] == "spot" and base and quote and base != quote:
            adjacency[base].append((quote, row["symbol"]))
            adjacency[quote].append((base, row["symbol"]))
    hops, queue = {"USDT": 0}, ["USDT"]
    for asset in queue:
        for neighbour, _ in adjacency.get(asset, []):
            if neighbour not in hops:
                hops[neighbour] = hops[asset] + 1
                queue.append(neighbour)
    for asset, edges in adjacency.items():
        next_hops = [
            edge for edge in edges if asset in hops and hops[edge[0]] < hops[asset]
        ]
        yield asset, hops.get(asset), *min(next_hops, default=(None, None))


def named_day_ms(path, months=False):
    """Return the start of the date in a file's name as epoch milliseconds, or None.

    With `months`, monthly files are also accepted and resolve to the last day of the month.
    """
    filename = path.rpartition("/")[2]
    try:
        if match := re.search(r"-(\d{4}-\d\d-\d\d)\.(zip|csv)", filename):
            file_date = date.fromisoformat(match[1])
        elif months and (match := re.search(r"-(\d{4}-\d\d)\.(zip|csv)", filename)):
            next_month = date.fromisoformat(f"{match[1]}-28") + timedelta(days=4)
            file_date = next_month - timedelta(days=next_month.day)
        else:
            return None
    except ValueError:
        return None
    return (file_date - date(1970, 1, 1)).days * DAY_MS


def simulate_download(remote_files, local_files):
    """Sync `local_files` in place; return the number of files copied, or None if a copy fails."""
    num_copied = 0
    for path, file in remote_files.items():
        is_before_cutoff = (named_day_ms(path, months=True) or NOW_MS) < CUTOFF_MS
        if is_before_cutoff or (
            path in local_files and local_files[path]["modified"] >= file["modified"]
        ):
            continue
        if file["content"] is None:
            return None
        if path in local_files:
            marker_pattern = (
                re.escape(path.removesuffix(".CHECKSUM")) + r"(\.[^./]*)?\.verified"
            )
            for name in [
                name for name in local_files if re.fullmatch(marker_pattern, name)
            ]:
                del local_files[name]
        local_files[path], num_copied = {**file, "modified": NOW}, num_copied + 1
    return num_copied


def simulate_verify(local_files):
    """Remove ZIPs that fail checksum verification from `local_files` and return their count."""
    failed_paths = []
    for path, file in local_files.items():
        if path.endswith(".zip") and (sidecar := local_files.get(f"{path}.CHECKSUM")):
            min_marker_time = math.ceil(
                max(file["modified"], sidecar["modified"]).timestamp()
            )
            marker_pattern = re.escape(path) + r"\.(\d{1,18})\.verified"
            marker_matches = (
                re.fullmatch(marker_pattern, name) for name in local_files
            )
            expected_checksum = sidecar["content"].split()[:1]
            actual_checksum = hashlib.sha256(file["content"]).hexdigest().encode()
            if not any(
                int(match[1]) >= min_marker_time for match in marker_matches if match
            ) and expected_checksum != [actual_checksum]:
                failed_paths.append(path)
    for path in failed_paths:
        del local_files[path]
    return len(failed_paths)


def get_latest_api_candles(folder):
    """Return the latest version of each API candle, keyed by series and then by open time."""
    candles = defaultdict(dict)
    for response in sorted(
        table(folder, "api_responses"), key=lambda row: row["response_id"]
    ):
        series = Series(
            *map(response.get, ["trade_type", "endpoint", "symbol", "bar_interval"])
        )
        try:
            entries = loads(response["body"] or "", parse_int=str, parse_float=str)
        except ValueError:
            continue
        for entry in (
            entries if response["status"] == 200 and isinstance(entries, list) else []
        ):
            values = entry if isinstance(entry, list) else []
            fields = [value if isinstance(value, str) else "" for value in values]
            if fields and integer(fields[0]) is not None:
                candles[series][int(fields[0])] = dict(
                    zip(CSV_HEADERS["klines"].split(","), fields)
                )
    return candles


def is_clean(rows):
    event_times = [event_time for event_time, _ in rows]
    days = {day(event_time) for event_time in event_times} - {None}
    return (
        all(all(values[:5]) for _, values in rows)
        and len(set(event_times)) == len(event_times)
        and (not days or (max(days) - min(days)).days + 1 == len(days))
        and clip_outliers([values[3] for _, values in rows])[0] == 0
    )


def backfilled(folder, wanted=None):
    """Yield the daily job's result for each hourly series in `wanted`.

    Defaults to every hourly series in the remote bucket.
    """
    remote_by_series = defaultdict(dict)
    local_by_series = defaultdict(dict)
    api_candles = get_latest_api_candles(folder)
    for table_name, files in (
        ("remote_files", remote_by_series),
        ("local_files", local_by_series),
    ):
        for file in table(folder, table_name):
            files[parse_series(file["path"])][file["path"]] = file
    hourly_series = [
        series for series in remote_by_series if series and series.interval == "1h"
    ]
    for series in hourly_series if wanted is None else wanted:
        files = local_by_series[series]
        if (num_copied := simulate_download(remote_by_series[series], files)) is None:
            yield series.market, series.symbol, "failed", 0, 0, 0, 0, 0, None
            continue
        num_discarded = simulate_verify(files)
        data_files = [path for path in files if path.endswith((".zip", ".csv"))]
        days = sorted(set(map(named_day_ms, data_files)) - {None})
        gap_bounds = zip(
            [CUTOFF_MS, *(start + DAY_MS for start in days)], [*days, NOW_MS]
        )
        gap_fills = [
            [
                row
                for open_time, row in api_candles[series].items()
                if start <= open_time < end
            ]
            for start, end in gap_bounds
            if start < end
        ]
        batches = [
            *(rows or [] for _, _, rows in iter_loadable_files(files.values())),
            *gap_fills,
        ]
        rows = [parse_row_values("klines", row) for batch in batches for row in batch]
        counts = (
            num_copied,
            num_discarded,
            len(gap_fills),
            sum(map(bool, gap_fills)),
            len(rows),
        )
        yield series.market, series.symbol, "done", *counts, is_clean(rows)


def bulk_backfill(folder):
    _, symbol_rows = run_sql(render_sql("list_symbols"), folder)
    for market in EXCHANGE_BY_MARKET:
        symbols = sorted(
            row[1] for row in symbol_rows if row[0] == market and row[-1] != "unmatched"
        )
        results = backfilled(
            folder, [Series(market, "klines", symbol, "1h") for symbol in symbols[:10]]
        )
        for position, (_, symbol, status, _, _, *metrics) in enumerate(results, 1):
            yield market, position, symbol, status, *metrics


REFERENCE_IMPLEMENTATIONS = {
    "ingest_klines": lambda folder: expected_ingested_rows(folder, "klines"),
    "ingest_agg_trades": lambda folder: expected_ingested_rows(folder, "aggTrades"),
    "ingest_raw_trades": lambda folder: expected_ingested_rows(folder, "trades"),
    "ingest_funding": lambda folder: expected_ingested_rows(folder, "fundingRate"),
    "ingest_archive_report": ingest_archive_report,
    "load_changed_files": load_changed_files,
    "route_dead_letters": route_dead_letters,
    "reconcile_counts": reconcile_counts,
    "clipped_price_bands": clipped_price_bands,
    "asset_conversion_routes": asset_conversion_routes,
    "historical_backfill": backfilled,
    "bulk_backfill": bulk_backfill,
}
