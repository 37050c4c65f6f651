"""The single write path from mirrored files to the lake, shared by loads, updates and replays.

Each file is read once. Its typed rows are staged with a trailer row holding the validation result,
and only rows from valid files are published. Each row is stored with its source `file_id`, and the
lake's ledger records each file's version, options and days. A file's rows can therefore be replaced
without reading any other file or affecting rows that other jobs have added to the same days.

The ledger is written last, so after an interruption the same files are reread and replace their
own rows.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import paths
from marketlake.functions.columns import blank_to_null, null_to_zero
from marketlake.functions.epochs import day_start_ms, ms_to_micros
from marketlake.markets import STORED_TYPES, Selection, require_one_of
from marketlake.operators import lineage, live_rows, silver
from marketlake.operators.joins import adaptive_join, semi_join, anti_join
from marketlake.plans.reporting import log_totals, aggregate_by_key
from marketlake.schemas import FILES, LAKE_SERIES_KEY, LOADED_FILES, conform_to_schema
from marketlake.session import (
    BoundedDataFrame,
    checkpoint,
    checkpoint_and_count,
    observe_row_count,
    together,
    workspace,
)
from marketlake.sources.data_files import scan_rows
from marketlake.storage.lake import LAYOUTS, TABLE_BY_DATA_TYPE, Lake
from marketlake.storage.locations import Location
from marketlake.storage.logs import batch_name_expr

# The `source` of the dead letters for files that could not be read.
LOAD_JOB = "sink_silver"

SERIES_DAY_KEY = [*LAKE_SERIES_KEY, "ts_date"]

# File metadata and validation result, carried by each file's trailer row.
_FILE_TRAILER_SQL = "struct(path, file_size AS size, modified, keeps_sides, verdict)"


def get_target_tables(selection: Selection) -> dict[str, list[str]]:
    """Map each table that a selection loads into to its data types."""
    require_one_of(
        "a data type with a table", selection.data_type, (None, *STORED_TYPES)
    )
    tables = {}
    for data_type in [selection.data_type] if selection.data_type else STORED_TYPES:
        tables.setdefault(TABLE_BY_DATA_TYPE[data_type], []).append(data_type)
    return tables


def with_recorded_options(files: DataFrame, lake: Lake) -> DataFrame:
    """Add each series' recorded `keeps_sides`; a new series enables it if any other series did."""
    if not lake.ledger.batches():
        return files.withColumn("keeps_sides", F.lit(False))
    trade_entries = lake.ledger.latest().where("data_type = 'trades'")
    series_options = aggregate_by_key(
        trade_entries, LAKE_SERIES_KEY, {"keeps_sides": F.bool_or("keeps_sides")}
    )
    any_keeps_sides = trade_entries.agg(F.bool_or("keeps_sides")).scalar()
    keeps_sides = F.coalesce("keeps_sides", any_keeps_sides, F.lit(False))
    return files.join(series_options, LAKE_SERIES_KEY, "left").withColumn(
        "keeps_sides", keeps_sides
    )


def load_files(
    files: DataFrame,
    lake: Lake,
    as_of: datetime,
    selection: Selection,
    missing_files: DataFrame | None = None,
    overwrite_condition: Column | None = None,
) -> DataFrame:
    """Load a selection's loadable `files` and return each with its `row_count` or `error`.

    Raw trades keep their side if their file's `keeps_sides` is set. A file's rows replace its
    previously loaded rows, and any rows from other jobs that match on time or trade ID. Rows of the
    ledger entries in `missing_files` are deleted. Corrupt files add no rows and are dead-lettered.

    `overwrite_condition` is a predicate on `ts_date`. If given, all rows from other jobs, matched or
    not, are deleted from the series-days that satisfy it and have rows in `files`. Only missing
    files with rows on those series-days are then affected.
    """
    tables = get_target_tables(selection)
    spark = lake.spark
    with workspace(spark) as folder:
        stage_table = partial(_stage_files, files, as_of, folder)
        staged_dfs = together(
            spark, *(partial(stage_table, *table) for table in tables.items())
        )
        file_results, totals = _collect_file_results(staged_dfs)
        log_totals("load files", totals)
        failed_files = file_results.where(F.col("error").isNotNull())
        loaded_days = _explode_file_days(file_results).withColumn(
            "whole",
            F.lit(False) if overwrite_condition is None else overwrite_condition,
        )
        affected_days, ledger_entries = loaded_days, conform_to_schema(
            file_results.withColumn("present", F.lit(True)), LOADED_FILES
        )
        if lake.ledger.batches():
            previous_files = lake.loaded_files(selection).join(
                file_results, "path", "left_semi"
            )
            if missing_files is not None:
                removed_files = (
                    missing_files
                    if overwrite_condition is None
                    else _filter_files_by_days(
                        missing_files, loaded_days.where("whole")
                    )
                )
                previous_files = previous_files.unionByName(removed_files)
                ledger_entries = ledger_entries.unionByName(
                    removed_files.withColumn("present", F.lit(False))
                )
            affected_days = loaded_days.union(
                _explode_file_days(previous_files).withColumn("whole", F.lit(False))
            )

        def publish_table(table_name: str, staged_rows: DataFrame) -> None:
            valid_rows = staged_rows.where("closing.verdict IS NULL").drop("closing")
            if totals["broken"]:
                failed_file_ids = BoundedDataFrame(
                    failed_files.select(_file_id()), totals["broken"]
                )
                valid_rows = adaptive_join(
                    valid_rows, failed_file_ids, ["file_id"], "left_anti"
                )
            table_days = affected_days.where(
                F.col("data_type").isin(tables[table_name])
            )
            _publish(lake, table_name, valid_rows, table_days, selection)

        together(
            spark,
            *(partial(publish_table, *pair) for pair in zip(tables, staged_dfs)),
            lambda: totals["broken"]
            and log_broken(failed_files, lake, as_of, totals["batch"]),
        )
    events = _sunk_events(summarize_load(file_results), as_of).union(
        _loaded_events(loaded_days, as_of)
    )
    lake.log_own_events(events, as_of, totals["batch"])
    lake.ledger.put(ledger_entries)
    return file_results


def summarize_load(files: DataFrame) -> DataFrame:
    """Aggregate the output of `load_files` into file and row counts per series."""
    row_count = F.col("row_count")
    aggregations = {
        "file_count": F.count("*"),
        "failed_files": F.count("error"),
        "empty_files": F.count_if(F.col("error").isNull() & (row_count == 0)),
        "row_count": F.sum(row_count),
        "filled_rows": F.sum(
            F.when(F.col("source") == "api_filled", row_count).otherwise(0)
        ),
    }
    return aggregate_by_key(files, LAKE_SERIES_KEY, aggregations)


def log_broken(
    files: DataFrame,
    lake: Lake,
    as_of: datetime,
    batch: str | None = None,
    job: str = LOAD_JOB,
) -> None:
    """Log failed files as dead letters, prefixing each `error` with the file name."""
    error_message = F.concat(paths.file_name("path"), F.lit(": "), "error")
    lake.log_failures(files.withColumn("error", error_message), job, as_of, batch)


def _file_id() -> Column:
    return F.xxhash64("path").alias("file_id")


def _stage_files(
    files: DataFrame,
    as_of: datetime,
    folder: Location,
    table: str,
    types: Sequence[str],
) -> DataFrame:
    """Stage one table's files as Parquet in `folder`: typed rows plus `closing` trailer rows."""
    required_columns = [*FILES, *LAKE_SERIES_KEY, "root", "source", "keeps_sides"]
    input_files = files.selectExpr(*required_columns, "size AS file_size")
    staging_path = str(folder / table)
    scans = (
        silver.from_files(input_files, data_type, as_of, scan_rows)
        for data_type in types
    )
    trailer = F.expr(f"if(verdict IS NULL, NULL, {_FILE_TRAILER_SQL}) AS closing")
    columns = [*LAYOUTS[table].schema, _file_id(), trailer]
    rows = reduce(DataFrame.union, (scan.select(columns) for scan in scans))
    rows.write.parquet(staging_path)
    return files.sparkSession.read.schema(rows.schema).parquet(staging_path)


def _collect_file_results(staged_dfs: Sequence[DataFrame]) -> tuple[DataFrame, dict]:
    """Return each staged file with its `error`, `row_count` and `days`, plus overall totals."""
    file_key = ["file_id", *LAKE_SERIES_KEY, "source"]
    is_data_row = F.col("closing").isNull()
    projected = reduce(
        DataFrame.union,
        (df.select(*file_key, "ts_date", "closing") for df in staged_dfs),
    )
    day_stats = F.when(
        is_data_row, F.struct("ts_date", F.col("count").alias("row_count"))
    )
    is_valid = F.col("verdict") == ""
    files, observation = observe_row_count(
        projected.groupBy(projected.columns)
        .count()
        .groupBy(file_key)
        .agg(
            F.collect_list(day_stats).alias("days"),
            F.first("closing", True).alias("closing"),
        )
        .select(*LAKE_SERIES_KEY, "source", "days", "closing.*")
        .withColumn("days", F.filter("days", lambda _: is_valid))
        .withColumn(
            "row_count",
            F.expr("aggregate(days.row_count, 0L, (sum, day) -> sum + day)"),
        )
        .withColumn("error", blank_to_null("verdict"))
        .drop("verdict"),
        F.count("error").alias("broken"),
        null_to_zero(F.sum("row_count")).alias("data_rows"),
        batch_name_expr("load", list(FILES)),
    )
    return checkpoint(files), observation.get


def _explode_file_days(files: DataFrame) -> DataFrame:
    """Return one row per file and day with data, with the columns needed to derive its partition."""
    days = files.select("path", _file_id(), *LAKE_SERIES_KEY, F.inline("days"))
    return days.withColumn("ts_event", ms_to_micros(day_start_ms("ts_date")))


def _filter_files_by_days(files: DataFrame, days: DataFrame) -> DataFrame:
    file_days, target_days = (
        df.withColumn("day", F.struct(SERIES_DAY_KEY))
        for df in (_explode_file_days(files), days)
    )
    return checkpoint(
        files.join(file_days.join(target_days, "day", "left_semi"), "path", "left_semi")
    )


def _publish(
    lake: Lake, table_name: str, rows: DataFrame, days: DataFrame, selection: Selection
) -> None:
    """Write `rows` and delete the rows they supersede. `days` lists the files' old and new days."""
    table = lake.table(table_name)
    id_column = live_rows.IDENTITY_COLUMNS[table_name]
    table.adopt()
    table.recover()
    if not table.is_written():
        table.append(rows)
        return
    days = checkpoint_and_count(days)
    if not days.count:
        return
    stored = table.slice(days.rows).rows
    delete_specs = [_DeleteSpec(stored, days, ["file_id"])]
    # Trades are matched by ID, so a duplicate written by another job can be on any day.
    candidates = table.entries(selection) if id_column == "trade_id" else stored
    if not (other_job_rows := candidates.where(F.col("file_id").isNull())).isEmpty():
        overwrite_days = days.rows.where("whole").withColumn(
            "file_id", F.lit(None).cast("bigint")
        )
        delete_specs.append(
            _DeleteSpec(
                stored,
                BoundedDataFrame(overwrite_days, days.count),
                ["file_id", *SERIES_DAY_KEY],
            )
        )
        overlapping_rows = live_rows.SeriesBounds(rows, id_column).around(
            other_job_rows
        )
        join_keys = [id_column, *LAKE_SERIES_KEY]
        matched = checkpoint_and_count(
            overlapping_rows.join(rows, join_keys, "left_semi")
        )
        delete_specs.append(_DeleteSpec(matched.rows, matched, ["file_id", *join_keys]))
    rows_to_delete = reduce(
        DataFrame.unionByName, (semi_join(*spec) for spec in delete_specs)
    )
    table.revise(rows_to_delete, partial(reduce, _apply_deletes, delete_specs), rows)


class _DeleteSpec(NamedTuple):
    """Specifies deleting stored rows that match `named` on `keys`; `among` contains all of them."""

    among: DataFrame
    named: BoundedDataFrame
    keys: Sequence[str]


def _apply_deletes(stored: DataFrame, removal: _DeleteSpec) -> DataFrame:
    return anti_join(stored, removal.named, removal.keys)


def _sunk_events(report: DataFrame, as_of: datetime) -> DataFrame:
    message = F.format_string("loaded %d %s rows", "row_count", "data_type")
    details = ["trade_type", "data_type", "bar_interval", "row_count"]
    return lineage.create_events(
        report.where("row_count > 0"), "sunk", as_of, message, details
    )


def _loaded_events(days: DataFrame, as_of: datetime) -> DataFrame:
    message = F.format_string("loaded %d %s rows", "row_count", "data_type")
    file_days = days.withColumnRenamed("ts_date", "data_date")
    return lineage.create_events(
        file_days, "loaded", as_of, message, ["path", "row_count"]
    )
