"""Create, serialize, query and summarize data lineage events."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import epochs, payloads
from marketlake.functions.columns import ColumnOrName, lookup, or_blank, null_to_zero
from marketlake.functions.text import as_integer
from marketlake.markets import EXCHANGE
from marketlake.operators.joins import adaptive_join
from marketlake.operators.ordering import first_per_key
from marketlake.schemas import LINEAGE, LINEAGE_EVENTS, conform_to_schema

# Event types, in pipeline stage order.
EVENT_TYPES = tuple("""
    discovered fetched downloaded verified verification_failed parsed validated validation_failed
    transformed loaded rejected filled health_checked sunk streamed anomaly_detected exported
    backtested
    """.split())

_FAILURES = ("verification_failed", "validation_failed")
_STAGES = ("downloaded", "verified", "validated", "rejected", "loaded", *_FAILURES)

# A batch's events are hashed into this many buckets, which are numbered in parallel.
_SEQUENCE_BUCKETS = 256
_EVENTS_PER_STAGE = 1 << 32


def create_events(
    df: DataFrame,
    event_type: Column | str,
    as_of: datetime,
    message: Column,
    metadata: Sequence[ColumnOrName],
) -> DataFrame:
    """Create one event per row of `df`, which needs `trade_type`, `symbol` and optional `data_date`.

    A run has a single `as_of`, so each stage's events are offset one microsecond from the previous
    stage's to preserve their order.
    """
    event_type = F.lit(event_type)
    event_cols = {
        "source": F.concat(F.lit(f"{EXCHANGE}_"), "trade_type"),
        "event_type": event_type,
        "event_time": F.timestamp_micros(
            _stage_rank(event_type) + epochs.micros(as_of)
        ),
        "message": message,
        "metadata": F.to_json(F.struct(*metadata)),
    }
    return conform_to_schema(df.withColumns(event_cols), LINEAGE_EVENTS)


def assign_event_seq(events_df: DataFrame, batch_number: int) -> DataFrame:
    """Assign each event a unique `event_seq`, ordered by batch and then by stage."""
    bucket = F.pmod(
        F.xxhash64("symbol", "data_date", "metadata"), F.lit(_SEQUENCE_BUCKETS)
    )
    row_num = F.row_number().over(
        Window.partitionBy(bucket).orderBy(*events_df.drop("event_seq").columns)
    )
    stage_index = _stage_rank(F.col("event_type")) + batch_number * len(EVENT_TYPES)
    event_seq = (
        stage_index * _EVENTS_PER_STAGE
        + row_num.cast("bigint") * _SEQUENCE_BUCKETS
        + bucket
    )
    return events_df.withColumn("event_seq", event_seq)


def _stage_rank(event_type: Column) -> Column:
    return lookup(
        {name: rank for rank, name in enumerate(EVENT_TYPES)}, event_type
    ).cast("bigint")


def to_stored(events_df: DataFrame, as_of: datetime) -> DataFrame:
    """Convert events to the log schema: ISO timestamps, '' for null dates, and `ingested_at`."""
    log_cols = {
        "data_date": or_blank("data_date"),
        "event_timestamp": _event_time_as_text(),
        "ingested_at": F.lit(epochs.to_epoch_ms(as_of)),
    }
    return conform_to_schema(events_df.withColumns(log_cols), LINEAGE)


@cache
def _event_time_as_text() -> Column:
    return epochs.iso_instant(F.unix_micros("event_time"))


def events_from_log(stored: DataFrame) -> DataFrame:
    """Convert stored log rows back to the event schema."""
    parsed_df = stored.withColumn("event_time", epochs.parse_instant("event_timestamp"))
    return conform_to_schema(parsed_df, LINEAGE_EVENTS)


def search(
    events_df: DataFrame,
    source: str | None = None,
    symbol: str | None = None,
    data_date: str | None = None,
    event_type: str | None = None,
    between: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Return the events that match all given filters. Filters set to None or '' are ignored.

    `between` is inclusive at both ends. Call `count` on the result to get the number of matches.
    """
    filters = {
        "source": source,
        "symbol": symbol,
        "data_date": data_date,
        "event_type": event_type,
    }
    for column, value in filters.items():
        if value:
            events_df = events_df.where(F.col(column) == value)
    if between:
        events_df = events_df.where(
            F.col("event_time").between(*map(epochs.instant, between))
        )
    return events_df


def latest(
    events_df: DataFrame, keys: Sequence[str] = ("source", "symbol")
) -> DataFrame:
    """Return the latest event per key (overall if no keys), breaking ties by lowest `event_seq`."""
    order_by = [F.desc("event_time"), F.asc("event_seq")]
    return (
        first_per_key(events_df, keys, order_by)
        if keys
        else events_df.orderBy(order_by).limit(1)
    )


def event_statistics(events_df: DataFrame) -> DataFrame:
    """Count events and distinct symbols overall and by event type, source and symbol."""
    dimensions = ["event_type", "source", "symbol"]
    counts_df = events_df.groupBy(dimensions).count()
    members = {"total": F.lit(""), **{name: F.col(name) for name in dimensions}}
    member_map = F.create_map(
        *(item for name in members for item in (F.lit(name), members[name]))
    )
    # An all-null placeholder row maps only to the total, so the total exists even for an empty log.
    placeholder_df = events_df.sparkSession.range(1).select()
    return (
        counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .select("symbol", "count", F.explode(member_map).alias("dimension", "member"))
        .where(F.col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(
            null_to_zero(F.sum("count")).alias("event_count"),
            F.count_distinct("symbol").alias("symbol_count"),
        )
    )


def summarize_provenance(events_df: DataFrame) -> DataFrame:
    """Summarize pipeline progress from download to load for each source, symbol and date.

    Returns the latest `state`, the `downloads` and `failures` counts, the delay from the first
    download to the first subsequent load, and the `row_count` of the latest validation.
    """
    keys = ["symbol", "data_date", "source"]
    event_type = F.col("event_type")
    sort_key = F.col("moment")
    stage_events_df = events_df.where(
        (F.col("data_date") != "") & event_type.isin(*_STAGES)
    ).withColumn(
        "moment", F.struct(F.unix_micros("event_time").alias("us"), "event_seq")
    )
    first_downloads_df = (
        stage_events_df.where(event_type == "downloaded")
        .groupBy(keys)
        .agg(F.min(sort_key).alias("downloaded"))
    )
    is_load_after_download = (event_type == "loaded") & (sort_key > F.col("downloaded"))
    load_delay = F.when(
        is_load_after_download, F.col("moment.us") - F.col("downloaded.us")
    )
    validation_doc = payloads.parse_document("validation")
    return (
        adaptive_join(stage_events_df, first_downloads_df, keys, "left")
        .groupBy("source", "symbol", "data_date")
        .agg(
            F.max_by(event_type, sort_key).alias("state"),
            F.count_if(event_type == "downloaded").alias("downloads"),
            F.count_if(event_type.isin(*_FAILURES)).alias("failures"),
            F.min(load_delay).alias("load_delay_us"),
            F.max_by("metadata", F.when(event_type == "validated", sort_key)).alias(
                "validation"
            ),
        )
        .withColumn(
            "validation", payloads.document_part(validation_doc, "string", "row_count")
        )
        .withColumn("row_count", as_integer("validation"))
        .drop("validation")
    )
