"""Builders for test snapshots: an empty snapshot and a fuzzed one with edge-case rows.

All corrupt values, unusual names and malformed payloads here are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from marketlake.queries.snapshot import TABLES

_LAKE_REQUIRED_COLUMNS = (
    "bar_interval data_type exchange ingested_at source symbol trade_type ts_recv"
)

# Table name -> (non-nullable columns, primary key column or None).
REQUIRED_COLUMNS = {
    "lake_klines": (_LAKE_REQUIRED_COLUMNS, None),
    "lake_trades": (_LAKE_REQUIRED_COLUMNS, None),
    "lake_funding": (_LAKE_REQUIRED_COLUMNS, None),
    "symbol_catalog": ("exchange fetched_at source symbol trade_type", None),
    "external_ticks": ("", None),
    "lineage_events": (
        "event_time event_type message metadata source symbol",
        "event_seq",
    ),
    "raw_klines": ("bar_interval received_at source symbol trade_type", "row_id"),
    "stream_messages": ("channel exchange received_at symbol trade_type", "message_id"),
    "listing_pages": ("fetched_at listing_id prefix", "page_id"),
    "api_responses": ("endpoint exchange fetched_at trade_type", "response_id"),
    "remote_files": ("modified size", "path"),
    "local_files": ("content modified size", "path"),
    "depth_files": ("content modified size", "path"),
}

EDGE_CASE_STRINGS = [
    "",
    " 1",
    "1\n",
    "12,5",
    "NaN",
    "1d",
    "7.5",
    "-0",
    "+.5e1",
    "５",
    'say "hi"\r\n',
    "0",
]
EDGE_CASE_VALUES = {
    "symbol": [
        "",
        " ",
        "1d",
        "a/b",
        "..",
        "é%2F=:*",
        "btcusdt ",
        "USDT",
        "ADAEUR",
        "𝔸USD_PERP",
    ],
    "bar_interval": ["", "1M", "1mo", "1m", "7x", "1H", "1w"],
    "trade_type": ["options", "SPOT"],
    "source": ["", "Archive", "manual"],
    "side": ["", "BUY"],
    "metadata": [
        "",
        "[1]",
        "null",
        '{"rule":[],"Source":{},"source":1,"a,\\"b":" ","n":null}',
    ],
    "message": ["", " ", 'a,"b"\r\nc\r', "#\\"],
    **dict.fromkeys(
        ["open_time", "close_time", "num_trades", "tick_time", "amount"],
        EDGE_CASE_STRINGS,
    ),
}
EDGE_CASE_JSON_VALUES = [
    None,
    "",
    "n/a",
    "12,5",
    7,
    -1,
    True,
    "TRUE",
    [],
    {},
    "[1]",
    [[1]],
    0,
]
EDGE_CASE_FILE_NAMES = [
    "{name}.verified",
    "{name}.1999999999.verified",
    "{name}.1.5.verified",
    "{name}.aria2",
    "{name}.CHECKSUM",
    "_filled/{name}",
    "deeper/still/{name}",
    "{stem}-02-30.zip",
    "{stem}-2024-01.zip",
    "{stem}-2024-03-01.csv",
    "{stem}.ZIP",
    "../{name}",
    "{stem} #1%20?.zip",
    ".{name}",
]


def write_empty_snapshot(source_dir, target_dir):
    """Write empty tables to `target_dir` using the schemas of the snapshot in `source_dir`."""
    for name in TABLES:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), f"{target_dir}/{name}.parquet")
    return target_dir


def write_fuzzed_snapshot(source_dir, target_dir, seed=0):
    """Copy the snapshot to `target_dir`, adding up to 50% more rows by fuzzing sampled copies."""
    rng = random.Random(seed)
    for name, (required_columns, primary_key) in REQUIRED_COLUMNS.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = source_table.to_pylist()
        fuzzed_rows = [dict(row) for row in rng.choices(rows, k=len(rows) // 2)]
        for i, row in enumerate(fuzzed_rows):
            for column in rng.sample(source_table.column_names, rng.randint(0, 2)):
                if column != primary_key:
                    row[column] = _fuzz_value(
                        column, row, rows, column in required_columns.split(), rng
                    )
            if primary_key == "path":
                row["path"] = _fuzz_path(row["path"], rng)
            elif primary_key:
                row[primary_key] = rng.choice([-1, 1]) * (10**12 + i)
        rows += fuzzed_rows
        if primary_key:
            rows = list({row[primary_key]: row for row in reversed(rows)}.values())
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            f"{target_dir}/{name}.parquet",
        )
    return target_dir


def _fuzz_value(column, row, rows, is_required, rng):
    value, random_draw = row[column], rng.random()
    if random_draw < 0.2 and not is_required:
        return None
    if random_draw < 0.4 or value is None:
        return rng.choice(rows)[column]
    if column in EDGE_CASE_VALUES:
        return rng.choice(EDGE_CASE_VALUES[column])
    if column in ("body", "payload"):
        return _fuzz_json(value, rng)
    if isinstance(value, datetime):
        return value.astimezone(UTC) + timedelta(
            microseconds=rng.choice([-1, 1, 10**6])
        )
    if isinstance(value, float):
        return rng.choice([0.0, -value, value * 1000, value + 0.5])
    if type(value) is int and column != "status":
        return value + rng.choice(
            [-1, 1, 1000, 1 << 17, 86_400_000_000 * (value > 10**15)]
        )
    return value


def _fuzz_json(text, rng):
    try:
        document = json.loads(text)
    except ValueError:
        return text[: len(text) // 2]

    def mutate(value):
        if rng.random() < 0.08:
            return rng.choice(EDGE_CASE_JSON_VALUES)
        if isinstance(value, dict):
            return {
                key: mutate(child)
                for key, child in value.items()
                if rng.random() > 0.03
            }
        if isinstance(value, list):
            return [mutate(child) for child in value]
        is_timestamp = type(value) is int and value > 10**12
        return value - rng.choice([0, 0, 0, 1, 86_400_000]) if is_timestamp else value

    suffix = rng.choice([""] * 9 + [" ", "]"])
    return json.dumps(mutate(document), separators=(",", ":")) + suffix


def _fuzz_path(path, rng):
    directory, _, name = path.rpartition("/")
    return f"{directory}/" + rng.choice(EDGE_CASE_FILE_NAMES).format(
        name=name, stem=name.split(".")[0][:-6]
    )
