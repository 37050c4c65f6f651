"""Compact tables by dropping row versions superseded by higher-priority ones."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators import live_rows
from marketlake.operators.trades import (
    TRADE_KEY,
    repartition_by_trade,
    deduplicate_by_source_priority,
)
from marketlake.plans.reporting import checkpoint_and_log, aggregate_by_key
from marketlake.schemas import LAKE_SERIES_KEY, TRADE_SERIES_KEY
from marketlake.session import checkpoint
from marketlake.storage.lake import Lake


def compact_trades(lake: Lake) -> DataFrame:
    """Deduplicate trades by source priority and return per-series totals before and after.

    Duplicates of a trade may fall on different days, so the whole table is scanned, reading only
    the key columns. Only partitions that contain duplicates are rewritten.
    """
    table = lake.table("trades")
    table.recover()
    stored_df = table.read()
    counts_before_df = checkpoint(
        aggregate_by_key(stored_df, TRADE_SERIES_KEY, {"rows_before": F.count("*")})
    )

    row_count = counts_before_df.agg(F.sum("rows_before")).first()[0] or 0
    keys_df = repartition_by_trade(stored_df.select(*TRADE_KEY, "ts_date"), row_count)
    version_count = F.count("*").over(Window.partitionBy(TRADE_KEY))
    table_slice = table.slice(
        keys_df.withColumn("versions", version_count).where(F.col("versions") > 1)
    )
    table.overwrite(
        table_slice, deduplicate_by_source_priority(table_slice.rows, row_count)
    )

    aggregations = {
        "rows_after": F.count("*"),
        "archive_rows": F.count_if(F.col("source") == "archive"),
        "total_size": F.sum("size"),
        "notional": F.sum(F.col("price") * F.col("size")),
    }
    report_df = counts_before_df.join(
        aggregate_by_key(table.read(), TRADE_SERIES_KEY, aggregations), TRADE_SERIES_KEY
    )
    removed_count = F.sum(F.col("rows_before") - F.col("rows_after"))
    return checkpoint_and_log("compact trades", report_df, {"removed": removed_count})


def prune_live_tables(lake: Lake) -> None:
    """Prune change logs of superseded versions and rows since loaded from the archive or API.

    Query results are unchanged, but readers have fewer rows and files to merge. This replaces
    files, so run it only while no streams or queries are active.
    """
    for name in lake.written_tables():
        change_log = lake.table(name)
        base_table_name = name.removeprefix("live_")
        if change_log.layout.key and base_table_name in live_rows.IDENTITY_COLUMNS:
            change_log.compact(partial(_filter_served_rows, lake, base_table_name))
        elif change_log.layout.key:
            change_log.compact()


def _filter_served_rows(lake: Lake, table: str, streamed: DataFrame) -> DataFrame:
    served_df = lake.current(table, flagged=True).where("is_streamed")
    return streamed.join(
        served_df, [live_rows.IDENTITY_COLUMNS[table], *LAKE_SERIES_KEY], "left_semi"
    )
