"""File inventory: the series, period and file kind parsed from each path."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import paths
from marketlake.functions.columns import prevent_pushdown, null_to_zero
from marketlake.functions.epochs import day_start_ms, to_epoch_ms
from marketlake.markets import STORED_TYPES
from marketlake.schemas import FILE_SERIES_KEY, FILES, columns_of_type

INVENTORY_SCHEMA = {
    **FILES,
    **columns_of_type("string", *FILE_SERIES_KEY, "file_kind"),
    "is_backfill": "boolean",
    **columns_of_type("date", "file_date", "period_start", "period_end"),
}


def describe(files_df: DataFrame) -> DataFrame:
    """Add inventory columns parsed from `path`. Series columns are null for unrecognized paths."""
    segments, inventory_cols = _parse_path_columns()
    return (
        files_df.withColumn("_parts", segments)
        .withColumns(inventory_cols)
        .drop("_parts")
    )


@cache
def _parse_path_columns() -> tuple[Column, dict[str, Column]]:
    """Return the path segments and the inventory columns, which read the segments as `_parts`."""
    segments = F.when(
        paths.matches_layout("path", paths.ARCHIVE_FILE_PATTERN),
        paths.split_archive_path("path"),
    )
    inventory_cols = {
        **paths.parse_series_columns("_parts"),
        "file_kind": paths.file_kind("path"),
        "is_backfill": paths.is_backfill("path"),
        **paths.parse_file_period("path"),
    }
    return prevent_pushdown(segments), inventory_cols


def build_series_inventory(files_df: DataFrame) -> DataFrame:
    """Build the inventory of files located in a series directory."""
    return describe(files_df).where(F.col("trade_type").isNotNull())


def is_data_file() -> Column:
    """Check whether an inventory row is a ZIP or CSV rather than a sidecar, marker or other file."""
    return F.col("file_kind").isin("zip", "csv")


def begins_before(date_col: str, cutoff: datetime | None) -> Column:
    """Check whether a date starts before `cutoff`; false if the date or cutoff is missing."""
    if cutoff is None:
        return F.lit(False)
    return (day_start_ms(date_col) < to_epoch_ms(cutoff)).eqNullSafe(True)


def select_loadable_files(
    inventory_df: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Select the data files to load and add the `source` to assign to their rows.

    Funding is published monthly and backfilled daily. Other data types are loaded from daily files
    only, because the monthly files duplicate them. Archive files dated before `cutoff` are skipped;
    backfills are always read, since they may fill an old gap.
    """
    is_backfill = F.col("is_backfill")
    has_table = F.col("data_type").isin(*STORED_TYPES)
    has_loadable_frequency = (F.col("frequency") == "daily") | (
        F.col("data_type") == "fundingRate"
    )
    has_symbol_prefix = paths.file_name("path").startswith(
        F.concat("symbol", F.lit("-"))
    )
    passes_cutoff = is_backfill | ~begins_before("file_date", cutoff)
    is_loadable = (
        is_data_file()
        & has_table
        & has_loadable_frequency
        & has_symbol_prefix
        & passes_cutoff
    )
    loadable_df = inventory_df.where(is_loadable)
    return loadable_df.withColumn(
        "source", F.when(is_backfill, "api_filled").otherwise("archive")
    )


def storage_report(remote_df: DataFrame, local_df: DataFrame) -> DataFrame:
    """Report remote and local file counts and sizes, and bytes to fetch, per market and data type.

    Subtotals per market and the grand total are marked with '*'.
    """
    group_cols = ["trade_type", "data_type"]

    def select_file_stats(inventory_df: DataFrame, name: str) -> DataFrame:
        file_stats = F.struct("size", "modified").alias(name)
        return inventory_df.where(is_data_file()).select(
            "path", *group_cols, file_stats
        )

    needs_download = F.col("local").isNull() | (
        F.col("local.modified") < F.col("remote.modified")
    )
    metrics = {
        "remote_count": F.count("remote"),
        "remote_bytes": F.sum("remote.size"),
        "local_count": F.count("local"),
        "local_bytes": F.sum("local.size"),
        "due_bytes": F.sum(F.when(needs_download, F.col("remote.size"))),
        "local_only_count": F.count_if(F.col("remote").isNull()),
    }
    metrics_df = (
        select_file_stats(remote_df, "remote")
        .join(select_file_stats(local_df, "local"), ["path", *group_cols], "full")
        .groupBy(group_cols)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    # A rollup over empty input produces no grand total, so add an all-null placeholder row.
    placeholder_df = remote_df.sparkSession.range(1).select()
    return (
        metrics_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(group_cols)
        .agg(
            *(null_to_zero(F.sum(name)).alias(name) for name in metrics),
            F.grouping_id().alias("level"),
        )
        .where(F.col("trade_type").isNotNull() | (F.col("level") == 3))
        .drop("level")
        .fillna("*", group_cols)
    )
