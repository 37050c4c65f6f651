"""Pure-Python reference implementations of the jobs that combine file, API and live feed data."""

import re
from collections import Counter, defaultdict
from itertools import pairwise
from json import loads
from typing import NamedTuple

from marketlake.queries.statements import render_sql
from tests.brute_force import (
    CUTOFF_MS,
    DAY_MS,
    NOW_MS,
    Series,
    file_rows,
    integer,
    iter_loadable_files,
    matches_sidecar,
    parse_micros,
    named_day_ms,
    number,
    parse_series,
    table,
    parse_row_values,
    simulate_mirror_update,
)
from tests.comparing import run_sql

UNIT_MS = {"s": 1000, "m": 60_000, "h": 3_600_000, "d": DAY_MS, "w": 7 * DAY_MS}
SHORT_INTERVALS = "1s 1m 3m 5m 15m 30m 1h 2h 4h 6h 8h 12h 1d 3d 1w".split()

# Keys or indexes of the ID, timestamp and volume fields in each endpoint's response entries.
ENTRY_KEYS = {
    "klines": (0, 0, 5),
    "aggTrades": "aTq",
    "fundingRate": ["fundingTime"] * 2 + [None],
}


class Event(NamedTuple):
    identity: int | None
    time: int | None
    volume: float | None


def sum_volumes(events):
    volumes = [event.volume for event in events if event.volume is not None]
    return sum(volumes) if volumes else None


def iter_file_events(series, rows):
    for row in rows or []:
        event_time, values = parse_row_values(series.data_type, row)
        volume_index = {"klines": 4, "aggTrades": 1, "trades": 1}.get(series.data_type)
        event_key = values[3] if series.data_type == "aggTrades" else event_time
        yield Event(event_key, event_time, volume_index and values[volume_index])


def load_recorded_calls(folder):
    """Return API events in response order and the time ranges of failed calls, both by series."""
    events = defaultdict(list)
    failed_ranges = defaultdict(list)
    for response in sorted(
        table(folder, "api_responses"), key=lambda row: row["response_id"]
    ):
        endpoint = response["endpoint"]
        interval = response["bar_interval"] if endpoint == "klines" else ""
        series = Series(response["trade_type"], endpoint, response["symbol"], interval)
        try:
            entries = loads(response["body"] or "", parse_int=str, parse_float=str)
        except ValueError:
            entries = None
        if response["status"] != 200 or not isinstance(entries, list):
            bounds = response["start_ms"], response["end_ms"]
            failed_ranges[series] += [bounds] * (None not in bounds)
            continue
        for entry in entries if endpoint in ENTRY_KEYS else []:
            fields = dict(enumerate(entry)) if isinstance(entry, list) else entry
            raw_values = map(
                (fields if isinstance(fields, dict) else {}).get, ENTRY_KEYS[endpoint]
            )
            entry_id, event_time, volume = (
                value if isinstance(value, str) else None for value in raw_values
            )
            if integer(entry_id) is not None and integer(event_time) is not None:
                event_key = integer(entry_id) * (1 if endpoint == "aggTrades" else 1000)
                events[series].append(
                    Event(event_key, integer(event_time) * 1000, number(volume))
                )
    return events, failed_ranges


def get_latest_in_ranges(events, ranges):
    events_in_range = (
        event
        for event in events
        if any(start <= event.time // 1000 < end for start, end in ranges)
    )
    return {event.identity: event for event in events_in_range}


def find_uncovered_ranges(start, end, covered_ranges):
    for range_start, range_end in [*sorted(covered_ranges), (end, end + 1)]:
        if range_start < range_end:
            if start < min(range_start, end):
                yield start, min(range_start, end)
            start = max(start, range_end)


def complete_partial_days(folder):
    (api_events, failed_ranges), files_by_series = load_recorded_calls(
        folder
    ), defaultdict(list)
    for file in table(folder, "local_files"):
        files_by_series[parse_series(file["path"])].append(file)
    for series in filter(None, files_by_series):
        if series.data_type != "aggTrades" and series.interval not in SHORT_INTERVALS:
            continue
        covered_ranges, stored_keys = [], set()
        for file in files_by_series[series]:
            if not (path := file["path"]).endswith((".zip", ".csv")):
                continue
            if "/_filled/" in path:
                rows = file_rows(path, file["content"], series.data_type)
                stored_keys |= {
                    event.identity for event in iter_file_events(series, rows)
                }
            elif day_start_ms := named_day_ms(path):
                covered_ranges.append((day_start_ms, day_start_ms + DAY_MS))
        interval_ms = (
            int(series.interval[:-1]) * UNIT_MS[series.interval[-1]]
            if series.interval
            else 0
        )
        for run_number, now in enumerate([NOW_MS - DAY_MS, NOW_MS], 1):
            keys_before_run = set(stored_keys)
            for start, end in list(
                find_uncovered_ranges(now - 30 * DAY_MS, now, covered_ranges)
            ):
                fetched_events = get_latest_in_ranges(
                    api_events[series], [(start, end)]
                )
                has_failure = any(
                    max(failed_start, start) < min(failed_end, end)
                    for failed_start, failed_end in failed_ranges[series]
                )
                counts = len(fetched_events), len(
                    fetched_events.keys() - keys_before_run
                )
                yield run_number, *series, start, end, *counts, sum_volumes(
                    fetched_events.values()
                ), has_failure
                covered_ranges += [(start, min(end, now - interval_ms))] * (
                    not has_failure
                )
                stored_keys |= fetched_events.keys()


def load_streamed_events(folder):
    live_tables = {
        "klines": ("live_klines", "bar_interval, ts_event, ts_event, volume"),
        "aggTrades": ("live_trades", "'', trade_id, ts_event, size"),
        "fundingRate": ("live_funding", "'', ts_event, ts_event, NULL"),
    }
    events = defaultdict(list)
    for data_type, (table_name, columns) in live_tables.items():
        sql = f"SELECT trade_type, '{data_type}', symbol, {columns} FROM {render_sql(f'shared/{table_name}')}"
        for row in run_sql(sql, folder)[1]:
            events[Series(*row[:4])].append(Event(*row[4:]))
    return events


def find_unmatched_events(events, existing_events):
    existing_keys = {event.identity for event in existing_events}
    return [event for event in events if event.identity not in existing_keys]


def build_lake_all_sources(folder):
    (local_files, _, file_states), streamed_events = simulate_mirror_update(
        folder
    ), load_streamed_events(folder)
    api_events = load_recorded_calls(folder)[0]
    initial_events = defaultdict(list)
    updated_events = defaultdict(list)
    for _, series, rows in iter_loadable_files(local_files.values()):
        initial_events[series] += iter_file_events(series, rows)
    for _, series, rows, is_retired in file_states:
        updated_events[series] += iter_file_events(series, None if is_retired else rows)
    for series in {*initial_events, *updated_events, *streamed_events}:
        fetched_events = []
        if initial_events[series] and series[:2] != ("spot", "fundingRate"):
            times_ms = (
                event.time // 1000
                for event in initial_events[series]
                if event.time is not None
            )
            days = sorted({time_ms - time_ms % DAY_MS for time_ms in times_ms})
            gaps = list(
                zip([CUTOFF_MS, *(start + DAY_MS for start in days)], [*days, NOW_MS])
            )
            fetched_events = find_unmatched_events(
                get_latest_in_ranges(api_events[series], gaps).values(),
                initial_events[series],
            )
        from_api = find_unmatched_events(fetched_events, updated_events[series])
        from_stream = find_unmatched_events(
            streamed_events[series], updated_events[series] + from_api
        )
        if rows := updated_events[series] + from_api + from_stream:
            latest_time = max(
                (event.time for event in rows if event.time is not None), default=None
            )
            counts = (
                len(updated_events[series]),
                len(from_api),
                len(from_stream),
                len(fetched_events) - len(from_api),
            )
            yield *series, *counts, latest_time, sum_volumes(rows)


def replay_dead_letters(folder):
    remote_files = {file["path"]: file for file in table(folder, "remote_files")}
    row_counts, retry_results = Counter(), []
    for path, series, rows in iter_loadable_files(table(folder, "local_files")):
        if rows is None:
            if path not in remote_files:
                outcome = "not_published"
            elif remote_files[path]["content"] is None:
                outcome = "fetch_failed"
            elif not matches_sidecar(remote_files, path):
                outcome = "unverified"
            else:
                rows = file_rows(path, remote_files[path]["content"], series.data_type)
                outcome = "still_broken" if rows is None else "recovered"
            retry_results.append((path, outcome, len(rows or []), series))
        row_counts[series] += len(rows or [])
    return [(*result, row_counts[series]) for *result, series in retry_results]


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def compute_book_features(levels):
    """Yield the features of one order book snapshot.

    `levels` maps each signed percentage distance (negative for bids) to its (notional, depth).
    """
    sides = [
        {abs(pct): levels[pct][1] for pct in levels if pct * sign > 0}
        for sign in (-1, 1)
    ]
    (bids, asks), common_levels = sides, sides[0].keys() & sides[1].keys()
    yield from map(len, sides)
    for pct in (1, 5):
        yield (
            safe_divide(bids[pct] - asks[pct], bids[pct] + asks[pct])
            if pct in common_levels
            else None
        )
    for side in sides:
        yield safe_divide(
            sum(pct * depth for pct, depth in side.items()),
            sum(pct * pct for pct in side),
        )
    yield from (safe_divide(*levels.get(pct, (0, 0))) for pct in (-1, 1))


def order_book_depth_features(folder):
    books = defaultdict(lambda: defaultdict(dict))
    path_pattern = (
        r"data/futures/(um|cm)/daily/bookDepth/([^/]+)/(?:_filled/)?[^/]*\.(?:zip|csv)"
    )
    for file in table(folder, "depth_files"):
        match = re.fullmatch(path_pattern, file["path"])
        for row in (
            match and file_rows(file["path"], file["content"], "bookDepth") or []
        ):
            event_time, pct = parse_micros(row.get("timestamp")), integer(
                row.get("percentage")
            )
            level = number(row.get("notional")), number(row.get("depth"))
            if event_time is not None and pct and None not in level and min(level) >= 0:
                levels = books[match.groups()][event_time]
                levels[pct] = max(level, levels.get(pct, level))
    for instrument, snapshots in books.items():
        for (prev_time, prev_levels), (curr_time, curr_levels) in pairwise(
            [(None, {}), *sorted(snapshots.items())]
        ):
            depth_changes = {
                pct: curr_levels[pct][1] - prev_levels[pct][1]
                for pct in curr_levels.keys() & prev_levels.keys()
            }
            yield *instrument, curr_time, *compute_book_features(
                curr_levels
            ), prev_time and curr_time - prev_time, *map(depth_changes.get, (-1, 1))


BRUTE_FORCE = {
    "build_lake_all_sources": build_lake_all_sources,
    "complete_partial_days": complete_partial_days,
    "order_book_depth_features": order_book_depth_features,
    "replay_dead_letters": replay_dead_letters,
}
