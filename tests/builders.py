"""Test data builders. All symbols, prices, files and payloads are synthetic."""

import hashlib
import io
import json
import zipfile
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake import schemas
from marketlake.functions.epochs import DAY, micros
from marketlake.operators.inventory import build_series_inventory

NOW = datetime(2024, 1, 10, 12, tzinfo=UTC)
EARLIER_TIME = NOW - timedelta(hours=5)


def january_datetime(day, hour=0, minute=0):
    return datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def january_micros(day, hour=0, minute=0):
    return micros(january_datetime(day, hour, minute))


def january_millis(day, hour=0, minute=0):
    return january_micros(day, hour, minute) // 1000


def make_df(spark, schema, rows, **defaults):
    """Build a DataFrame with `schema` from dicts. Missing fields use `defaults`, or else null."""
    spark_schema = StructType.fromDDL(schemas.to_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        [{**defaults, **row} for row in rows], to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def make_lake_df(spark, schema, rows, **defaults):
    def add_event_date(row):
        event_time = row.get("ts_event")
        event_date = (
            None
            if event_time is None
            else date(1970, 1, 1) + timedelta(event_time // DAY)
        )
        return {"ts_date": event_date, **row}

    source_defaults = {
        "source": "archive",
        "exchange": "exch",
        "trade_type": "spot",
        "symbol": "AAUSDT",
    }
    ingest_defaults = {"ingested_at": 1, "ts_recv": 1}
    return make_df(
        spark,
        schema,
        map(add_event_date, rows),
        **{**source_defaults, **ingest_defaults, **defaults},
    )


def klines(spark, rows, **defaults):
    base_defaults = {
        "bar_interval": "1h",
        "data_type": "klines",
        **dict.fromkeys(schemas.OHLCV, 1.0),
    }
    return make_lake_df(spark, schemas.KLINES, rows, **{**base_defaults, **defaults})


def trades(spark, rows, **defaults):
    base_defaults = {
        "bar_interval": "",
        "data_type": "aggTrades",
        "price": 1.0,
        "size": 1.0,
    }
    return make_lake_df(spark, schemas.TRADES, rows, **{**base_defaults, **defaults})


def raw_klines(spark, rows):
    rows_with_ids = [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
    valid_candle = {
        **dict.fromkeys(schemas.WIRE_CANDLE, "1"),
        "close_time": str(10**17),
    }
    series_key = {"trade_type": "spot", "symbol": "AAUSDT", "bar_interval": "1h"}
    return make_df(
        spark,
        schemas.RAW_KLINES,
        rows_with_ids,
        **valid_candle,
        **series_key,
        source="archive",
        received_at=5,
    )


def make_candle(open_time, close="2"):
    return [
        open_time,
        "1",
        "3",
        "1",
        close,
        "5",
        open_time + 3_599_999,
        "9",
        4,
        "2",
        "3",
        "0",
    ]


def to_csv_text(*rows):
    return "".join(",".join(map(str, row)) + "\n" for row in rows)


def make_zip(text, name="data.csv", method=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(zipfile.ZipInfo(name), text, method)
    return buffer.getvalue()


def candle_path(day, symbol="AAUSDT"):
    return f"data/spot/daily/klines/{symbol}/1h/{symbol}-1h-2024-01-{day:02d}.zip"


def make_candle_files(day, symbol="AAUSDT", close="2"):
    """Build a daily ZIP containing two candles, along with its checksum file."""
    content = make_zip(
        to_csv_text(
            make_candle(january_millis(day), close),
            make_candle(january_millis(day, 1), close),
        )
    )
    return with_checksum_file(candle_path(day, symbol), content)


def with_checksum_file(path, content):
    return {
        path: content,
        f"{path}.CHECKSUM": f"{hashlib.sha256(content).hexdigest()}  x\n",
    }


def make_files_df(spark, contents, modified=EARLIER_TIME):
    """Build a DataFrame of files from a mapping of path to bytes or text (None if unreadable)."""
    encoded = {
        path: c.encode() if isinstance(c, str) else c for path, c in contents.items()
    }
    rows = [
        {"path": path, "size": len(c or b""), "content": c}
        for path, c in encoded.items()
    ]
    return make_df(spark, schemas.PACKED_FILES, rows, modified=modified)


def populate_mirror(mirror, contents):
    mirror.restore(build_series_inventory(make_files_df(mirror.spark, contents)))


def responses(spark, rows, **defaults):
    def make_response_row(response_id, row):
        body = row.get("body")
        serialized_body = (
            body if body is None or isinstance(body, str) else json.dumps(body)
        )
        return {"response_id": response_id, **row, "body": serialized_body}

    base_defaults = {
        "endpoint": "klines",
        "trade_type": "spot",
        "symbol": "AAUSDT",
        "bar_interval": "1h",
    }
    base_defaults |= {"exchange": "exch", "status": 200, "fetched_at": 1, **defaults}
    return make_df(
        spark,
        schemas.API_RESPONSES,
        [make_response_row(*row) for row in enumerate(rows)],
        **base_defaults,
    )


def make_message(message_id, channel, received_at=0, **payload):
    feed_fields = {
        "exchange": "exch",
        "trade_type": "um",
        "symbol": "A",
        "bar_interval": "1h",
    }
    message_fields = {
        "message_id": message_id,
        "received_at": received_at,
        "payload": json.dumps(payload),
    }
    return {**feed_fields, **message_fields, "channel": channel}


def listing(files=None, prefixes=(), truncated=False, next_marker=""):
    """Build the XML for a bucket listing page. `files` maps object keys to sizes."""
    entries = [
        f"<Contents><Key>{key}</Key><Size>{size}</Size>"
        "<LastModified>2024-01-09T03:04:05.678Z</LastModified></Contents>"
        for key, size in (files or {}).items()
    ]
    common_prefixes = [
        f"<CommonPrefixes><Prefix>{prefix}</Prefix></CommonPrefixes>"
        for prefix in prefixes
    ]
    pagination = (
        f"<IsTruncated>{truncated}</IsTruncated><NextMarker>{next_marker}</NextMarker>"
    )
    body = "\n  ".join([pagination, *entries, *common_prefixes])
    return f'<ListBucketResult xmlns="urn:test">\n  {body}\n</ListBucketResult>'


def pages(spark, rows):
    rows_with_ids = [{"page_id": page_id, **row} for page_id, row in enumerate(rows)]
    defaults = {
        "listing_id": 1,
        "prefix": "data/spot/daily/klines/",
        "fetched_at": 1,
        "status": 200,
    }
    return make_df(spark, schemas.LISTING_PAGES, rows_with_ids, **defaults)


@contextmanager
def unreadable(folder, pattern):
    """Temporarily corrupt the files matching `pattern`, so that any job reading them fails."""
    original_contents = {file: file.read_bytes() for file in folder.glob(pattern)}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
