"""Queries over the lineage events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import lineage
from marketlake.queries.snapshot import AS_OF, Snapshot, read_table
from marketlake.session import make_scratch_path
from marketlake.storage import exports

LINEAGE_QUERY_RANGE = (
    datetime(2024, 1, 2, 6, tzinfo=UTC),
    datetime(2024, 1, 31, 6, tzinfo=UTC),
)

_EVENT_US_EXPR = "unix_micros(event_time) AS event_us"


def append_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Append all reported events to an empty lake's lineage log and return the log."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake()
    lake.log_events(snapshot.table("lineage_events"), AS_OF)
    return lake.lineage.read().drop("event_seq")


def export_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Export events as JSON Lines and CSV, then count non-null values in each CSV column."""
    events_df = read_table(spark, folder, "lineage_events")
    export_path = make_scratch_path(spark, "lineage")
    exports.export_lineage(events_df, f"{export_path}/jsonl", "jsonl")
    column_names = exports.export_lineage(events_df, f"{export_path}/csv", "csv")
    csv_df = exports.read_lineage_csv(spark, f"{export_path}/csv", len(column_names))
    non_null_counts = F.array(*map(F.count, csv_df.columns)).alias("filled")
    counts_df = csv_df.agg(non_null_counts, F.count("*").alias("row_count"))
    return counts_df.select(
        F.posexplode("filled").alias("place", "filled_cells"), "row_count"
    ).select(
        (F.col("place") + 1).cast("bigint").alias("position"),
        F.get(F.lit(column_names), "place").alias("column_name"),
        "filled_cells",
        "row_count",
    )


def query_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spot market's 'downloaded' events within `LINEAGE_QUERY_RANGE`."""
    events_df = read_table(spark, folder, "lineage_events")
    matched_df = lineage.search(
        events_df, "exch_spot", event_type="downloaded", between=LINEAGE_QUERY_RANGE
    )
    return matched_df.selectExpr(
        "event_seq",
        "source",
        "symbol",
        "event_type",
        _EVENT_US_EXPR,
        "data_date",
        "message",
        "metadata",
    )


def latest_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest event for each source and symbol."""
    return lineage.latest(read_table(spark, folder, "lineage_events")).selectExpr(
        "source",
        "symbol",
        "event_seq",
        "event_type",
        _EVENT_US_EXPR,
        "data_date",
        "message",
    )


def lineage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and symbols, overall and by event type, source and symbol."""
    return lineage.event_statistics(read_table(spark, folder, "lineage_events"))


def partition_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Report each symbol-day's progress through the pipeline, from download to load."""
    return lineage.summarize_provenance(read_table(spark, folder, "lineage_events"))
