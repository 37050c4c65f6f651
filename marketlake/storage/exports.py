"""Exports for external tools: candle files by symbol and date, and the lineage log as text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import payloads
from marketlake.functions.columns import prevent_pushdown, or_blank
from marketlake.functions.epochs import day_of, floor_div, iso_instant
from marketlake.markets import SELECT_ALL, Selection, require_one_of
from marketlake.schemas import (
    INSTRUMENT_KEY,
    KLINES,
    TAPE,
    conform_to_schema,
    to_ddl,
    create_empty_df,
    columns_of_type,
)
from marketlake.session import checkpoint, setting, get_task_count
from marketlake.storage import task_files
from marketlake.storage.layouts import NULL_PARTITION, TableLayout
from marketlake.storage.locations import Location
from marketlake.storage.tables import Table

LINEAGE_FORMATS = ("csv", "jsonl", "json")
LINEAGE_COLUMNS = ["source", "symbol", "date", "event_type", "timestamp", "message"]

_CANDLE_PARTITION_COLUMNS = ["symbol", "interval", "date"]
_CANDLE_FILE_NAME = "candles.zstd.parquet"
_CANDLE_EXPORT_SCHEMA = {n: KLINES[n] for n in KLINES if n != "symbol"} | {
    "symbol_name": "string"
}
_CANDLE_SORT_COLUMNS = ["ts_event", "trade_type", "ingested_at"]
_TAPE_PARTITION_COLUMNS = ["market", "tape"]
_EVENTS_PER_FILE = 500_000
_MAX_SYMBOL_LENGTH = 80
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def candle_period() -> Column:
    """Return a candle's date partition value: the month for daily candles, otherwise the day."""
    day = day_of("ts_event").cast("string")
    return F.when(F.col("bar_interval") == "1d", F.left(day, F.lit(7))).otherwise(day)


def export_candle_files(klines: DataFrame, folder: str) -> None:
    """Write one sorted zstd Parquet file per `symbol=`, `interval=` and `date=` partition.

    Re-exporting overwrites the matching partitions rather than appending files. Non-ASCII or very
    long symbols are not valid directory names on every store, so their SHA-256 is used as the
    partition value. Each file therefore also stores the original symbol in `symbol_name`.
    """
    export_columns = {
        "symbol_name": F.col("symbol"),
        "symbol": _safe_partition_value("symbol"),
        "interval": F.col("bar_interval"),
        "date": candle_period(),
    }
    candles = (
        conform_to_schema(klines, KLINES)
        .where(F.col("ts_event").isNotNull())
        .withColumns(export_columns)
    )
    location = Location(klines.sparkSession, folder)
    if task_files.claim(location):
        path = task_files.build_partition_path(
            _CANDLE_PARTITION_COLUMNS, F.lit(_CANDLE_FILE_NAME)
        )
        task_files.write(
            candles.select(path, *_CANDLE_EXPORT_SCHEMA),
            location,
            _CANDLE_SORT_COLUMNS,
            "zstd",
        )
        return
    (
        candles.repartition(
            get_task_count(klines.sparkSession), *_CANDLE_PARTITION_COLUMNS
        )
        .sortWithinPartitions(*_CANDLE_PARTITION_COLUMNS, *_CANDLE_SORT_COLUMNS)
        .write.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .parquet(folder, "overwrite", _CANDLE_PARTITION_COLUMNS, "zstd")
    )


def read_candle_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported candles, with partition columns `symbol`, `interval` and `date` as strings."""
    schema = {**KLINES, **columns_of_type("string", *_CANDLE_PARTITION_COLUMNS)}
    location = Location(spark, folder)
    if not location.exists():
        return create_empty_df(spark, schema)
    if task_files.is_claimed(location):
        files = task_files.list_parquet_files(
            spark, location, _CANDLE_PARTITION_COLUMNS
        )
        candles = task_files.read(
            files, location, {**_CANDLE_EXPORT_SCHEMA, "path": "string"}
        )
        date = F.substring_index(F.substring_index("path", "/date=", -1), "/", 1)
        candles = candles.withColumns(
            {
                "interval": F.col("bar_interval"),
                "date": F.nullif(date, F.lit(NULL_PARTITION)),
            }
        )
    else:
        candles = spark.read.schema(
            to_ddl({**schema, "symbol_name": "string"})
        ).parquet(folder)
    restored_columns = {
        "symbol": F.col("symbol_name"),
        "interval": or_blank("interval"),
    }
    return candles.withColumns(restored_columns).select(*schema)


def export_tapes(
    events: DataFrame, folder: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Overwrite the selected event tapes in `folder` and read them back.

    Tapes are partitioned by `market=` and `tape=`, with values sanitized as for candle files.
    Reading a tape's Parquet files in file name order yields its events in `position` order.
    """
    partition_columns = {
        "market": _safe_partition_value("trade_type"),
        "tape": _safe_partition_value("symbol"),
    }
    tapes = events.withColumns(partition_columns)
    location = Location(events.sparkSession, folder)
    if task_files.claim(location):
        return selection.apply(_replace_tape_files(tapes, location, selection))
    schema = {**TAPE, **columns_of_type("string", *partition_columns)}
    layout = TableLayout(
        schema, list(partition_columns), ["position"], files_in_order=True
    )
    table = Table(events.sparkSession, folder, layout)
    table.recover()
    table.overwrite(table.slice(table.read(selection).unionByName(tapes)), tapes)
    return table.read(selection).drop(*partition_columns)


def _replace_tape_files(
    tapes: DataFrame, location: Location, selection: Selection
) -> DataFrame:
    """Write one file per position range to parallelize long tapes, and read those files back.

    Stale files from existing tapes that were rewritten or selected are truncated.
    """
    spark = tapes.sparkSession
    has_existing_tapes = any("=" in name for name in location.names())
    file_index = floor_div(F.col("position") - 1, _EVENTS_PER_FILE).cast("string")
    file_name = F.concat(
        F.lit("part-"), F.lpad(file_index, 14, "0"), F.lit(".snappy.parquet")
    )
    tapes_with_path = tapes.withColumn(
        "path", task_files.build_partition_path(_TAPE_PARTITION_COLUMNS, file_name)
    )
    output_df = conform_to_schema(tapes_with_path, {**TAPE, "path": "string"})
    written_files = task_files.write(output_df, location, ["position"], "snappy")
    if has_existing_tapes:
        tape_dir = F.substring_index("path", "/", len(_TAPE_PARTITION_COLUMNS)).alias(
            "tape"
        )
        old_files = task_files.list_parquet_files(
            spark, location, _TAPE_PARTITION_COLUMNS
        ).join(written_files, "path", "left_anti")
        old_files = checkpoint(
            task_files.read_first_rows(old_files, INSTRUMENT_KEY).select("*", tape_dir)
        )
        stale_files = old_files.join(
            written_files.select(tape_dir), "tape", "left_semi"
        )
        task_files.truncate_files(
            selection.apply(old_files).unionByName(stale_files).distinct()
        )
    return task_files.read(written_files, location, TAPE)


def _safe_partition_value(column: str) -> Column:
    is_portable = F.col(column).rlike(rf"^\p{{ASCII}}{{0,{_MAX_SYMBOL_LENGTH}}}\z")
    return F.when(is_portable, F.col(column)).otherwise(F.sha2(column, 256))


def export_lineage(events: DataFrame, folder: str, file_format: str) -> list[str]:
    """Write lineage events to a new directory and return the exported column names.

    'jsonl' writes one event per line, with `metadata` as a nested object. 'json' writes the same
    objects as one array ordered by `event_seq`; concatenate its part files in name order to read
    it. 'csv' writes a header in each file and one column per metadata key.
    """
    require_one_of("format", file_format, LINEAGE_FORMATS)
    document = payloads.parse_document("metadata", numbers_as_text=False)
    records = events.select(
        "event_seq",
        "source",
        "symbol",
        F.col("data_date").alias("date"),
        "event_type",
        iso_instant(F.unix_micros("event_time")).alias("timestamp"),
        "message",
        prevent_pushdown(document).alias("document"),
    ).withColumn(
        "values",
        prevent_pushdown(payloads.document_part("document", payloads.OBJECT_SCHEMA)),
    )
    if file_format == "csv":
        return _write_csv(records, folder)

    parsed_metadata = F.when(
        F.col("values").isNotNull(), payloads.document_part("document", "variant")
    )
    metadata = F.coalesce(parsed_metadata, F.parse_json(F.lit("{}"))).alias("metadata")
    json_line = F.to_json(
        F.struct(*LINEAGE_COLUMNS, metadata), {"ignoreNullFields": "false"}
    )
    if file_format == "jsonl":
        records.select(json_line).write.text(folder)
    else:
        _write_json_array(records.select("event_seq", json_line.alias("line")), folder)
    return [*LINEAGE_COLUMNS, "metadata"]


def read_lineage_csv(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """Read a CSV export as columns c1, c2, ..., since its header names may differ only by case."""
    schema = columns_of_type("string", *(f"c{index}" for index in range(1, width + 1)))
    reader = spark.read.schema(to_ddl(schema))
    return reader.options(**_CSV_OPTIONS, multiLine=True, maxColumns=width + 1).csv(
        folder
    )


def _write_json_array(json_lines: DataFrame, folder: str) -> None:
    """Write the `line` values as one sorted JSON array, range-partitioned across text files."""
    sort_key = F.struct("event_seq", F.monotonically_increasing_id().alias("number"))
    json_lines = checkpoint(json_lines.select(sort_key.alias("place"), "line"))
    (first_id,) = json_lines.agg(F.min("place")["number"]).first()
    comma = F.when(F.col("place.number") != first_id, ",")
    body_df = json_lines.select(
        F.lit(1).alias("section"), "place", F.concat_ws("", comma, "line")
    )
    bracket_values = (
        "0, NULL, '[]'" if first_id is None else "0, NULL, '[', 2, NULL, ']'"
    )
    brackets_df = json_lines.sparkSession.sql(
        f"SELECT stack({1 if first_id is None else 2}, {bracket_values})"
    )
    body_df.union(brackets_df).orderBy("section", "place").drop(
        "section", "place"
    ).write.text(folder)


def _write_csv(records: DataFrame, folder: str) -> list[str]:
    keys_df = records.select(F.explode(F.map_keys("values")).alias("key")).distinct()
    metadata_keys = sorted(
        row.key for row in keys_df.where(~F.col("key").isin(LINEAGE_COLUMNS)).collect()
    )
    column_names = [*LINEAGE_COLUMNS, *metadata_keys]
    flattened_df = records.select(
        *LINEAGE_COLUMNS, *(F.col("values")[key] for key in metadata_keys)
    )
    # Metadata keys may differ only by case.
    with setting(records.sparkSession, "spark.sql.caseSensitive", "true"):
        flattened_df.toDF(*column_names).write.options(
            **_CSV_OPTIONS, quoteAll=True
        ).csv(folder)
    return column_names
