"""Merge streamed rows with stored rows and summarize the resulting series.

All operations are lazy, so their query plans can back a long-lived view.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import BROADCAST_ROWS
from marketlake.schemas import LAKE_SERIES_KEY

# The column that identifies an event within a series, used to match streamed and stored rows.
IDENTITY_COLUMNS = {"klines": "ts_event", "trades": "trade_id", "funding": "ts_event"}

_OUTRANKS_STREAM_SQL = "(source IN ('archive', 'api_filled')) IS TRUE"
_SERIES_SLOT_SQL = f"pmod(xxhash64({', '.join(LAKE_SERIES_KEY)}), {BROADCAST_ROWS})"
_MAX_BIGINT = 2**63 - 1


class SeriesBounds:
    """Per-series minimum and maximum of the `identity` column.

    Series are hashed into a fixed number of buckets to cap the broadcast size. A hash collision
    widens the bounds, so `around` may return extra rows but never misses a matching one.
    """

    def __init__(self, rows: DataFrame, identity: str):
        self._identity = identity
        bounds = map(
            F.expr, [f"min({identity}) AS _first", f"max({identity}) AS _last"]
        )
        self._spans = rows.groupBy(F.expr(f"{_SERIES_SLOT_SQL} AS _slot")).agg(*bounds)

    def around(self, rows: DataFrame) -> DataFrame:
        """Return the rows within their series' bounds.

        Filtering on the global lower bound lets Parquet statistics skip files entirely below it.
        """
        lower_bound = self._spans.selectExpr(
            f"coalesce(min(_first), {_MAX_BIGINT})"
        ).scalar()
        return self.filter(
            rows.where(F.col(self._identity) >= lower_bound), "left_semi"
        )

    def filter(
        self,
        rows: DataFrame,
        how: str,
        start_col: str | None = None,
        end_col: str | None = None,
    ) -> DataFrame:
        """Semi- or anti-join `rows` on whether [`start_col`, `end_col`] overlaps the series bounds.

        Both columns default to the identity column.
        """
        start_col = start_col or self._identity
        end_col = end_col or self._identity
        overlap = F.expr(
            f"{_SERIES_SLOT_SQL} = _slot AND {start_col} <= _last AND {end_col} >= _first"
        )
        return rows.join(F.broadcast(self._spans), overlap, how)


def merge_streamed_rows(
    stored: DataFrame, streamed: DataFrame, identity: str
) -> DataFrame:
    """Upsert streamed rows into stored rows, flagging each row's origin in `is_streamed`.

    A streamed row is dropped if it matches an archive or API row; otherwise it replaces its stored
    matches. All input rows are shuffled, so prefilter `stored` with `SeriesBounds`.
    """
    event_window = f"OVER (PARTITION BY {', '.join([identity, *LAKE_SERIES_KEY])})"
    use_streamed = f"bool_or(is_streamed) {event_window} AND NOT bool_or({_OUTRANKS_STREAM_SQL}) {event_window}"
    combined = stored.selectExpr("*", "false AS is_streamed").union(
        streamed.selectExpr(*stored.columns, "true")
    )
    flagged = combined.selectExpr("*", f"is_streamed = ({use_streamed}) AS is_shown")
    return flagged.where("is_shown").drop("is_shown")


def summarize_series(rows: DataFrame) -> DataFrame:
    """Return each series' totals and latest value from rows with `value`, `volume` and `is_streamed`.

    Ties on event time prefer a streamed row, then the most recently ingested row.
    """
    ingested_at = F.when(~F.col("is_streamed"), F.col("ingested_at"))
    latest = F.max(F.struct("ts_event", "is_streamed", ingested_at, "value", "source"))
    return rows.groupBy(LAKE_SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_if("is_streamed").alias("streamed_rows"),
        F.sum("volume").alias("total_volume"),
        latest["ts_event"].alias("latest_ts"),
        latest["value"].alias("latest_value"),
        latest["source"].alias("latest_source"),
    )
