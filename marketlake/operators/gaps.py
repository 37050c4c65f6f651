"""Gap detection for missing days, candles and trade ids in a series."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import epochs
from marketlake.functions.columns import prevent_pushdown
from marketlake.functions.epochs import (
    DAY_MS,
    day_of,
    day_start_ms,
    floor_div,
    add_months_micros,
)
from marketlake.functions.intervals import (
    MONTH_INTERVALS,
    interval_micros,
    is_known_interval,
)
from marketlake.operators.inventory import is_data_file
from marketlake.operators.joins import adaptive_join
from marketlake.operators.ordering import pair_consecutive_rows
from marketlake.schemas import CANDLE_SERIES_KEY, LAKE_SERIES_KEY, TRADE_SERIES_KEY

LOOKBACK_DAYS = 30

CANDLES_PER_BLOCK = 10_000
TRADE_ID_BLOCKS = (1 << 20, 1 << 42)


def find_day_gaps(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    as_of: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find the missing date ranges in each series, as half-open [`start_ms`, `end_ms`) intervals.

    `kind` is 'leading' from the lookback start to the first date, 'interior' between two dates
    (even before the lookback), 'trailing' up to `as_of`, and 'no_data' if all of a series' dates
    are null. Dates are deduplicated first, which bounds the size of each window partition.
    """
    as_of_ms = F.lit(epochs.to_epoch_ms(as_of))
    cutoff_ms = F.lit(epochs.to_epoch_ms(epochs.lookback_start(as_of, lookback_days)))
    day_start = F.col("begins")
    prev_start = F.col("before")
    next_start = F.col("after")

    def build_gap(condition: Column, start: Column, end: Column, kind: str) -> Column:
        bounds = F.struct(
            start.alias("start_ms"), end.alias("end_ms"), F.lit(kind).alias("kind")
        )
        return F.when(condition & (start < end), bounds)

    candidates = F.array(
        build_gap(prev_start.isNull(), cutoff_ms, day_start, "leading"),
        build_gap(next_start.isNotNull(), day_start + DAY_MS, next_start, "interior"),
        build_gap(next_start.isNull(), day_start + DAY_MS, as_of_ms, "trailing"),
        build_gap(
            day_start.isNull() & next_start.isNull(), cutoff_ms, as_of_ms, "no_data"
        ),
    )
    window = Window.partitionBy(*keys).orderBy(day_start.asc_nulls_first())
    lag_lead_cols = {
        "before": F.lag(day_start).over(window),
        "after": F.lead(day_start).over(window),
    }
    return (
        df.select(*keys, date_col)
        .distinct()
        .withColumn("begins", day_start_ms(date_col))
        .withColumns(lag_lead_cols)
        .select(*keys, F.inline(F.array_compact(candidates)))
    )


def find_mirror_gaps(
    inventory_df: DataFrame,
    as_of: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    expected_df: DataFrame | None = None,
) -> DataFrame:
    """Run `find_day_gaps` on each series in an inventory, using the dates in its data file names.

    A monthly file covers every day of its month. `expected_df` lists series to check even if they
    have no files.
    """
    is_dated_file = is_data_file() & (
        F.col("file_date").isNotNull() | (F.col("frequency") == "monthly")
    )
    covered_days = F.when(
        is_dated_file,
        F.sequence(F.unix_date("period_start"), F.unix_date("period_end")),
    )
    days_df = inventory_df.withColumn(
        "epoch_day", F.explode_outer(covered_days)
    ).select(*LAKE_SERIES_KEY, F.date_from_unix_date("epoch_day").alias("day"))
    if expected_df is not None:
        days_df = days_df.unionByName(
            expected_df.select(LAKE_SERIES_KEY), allowMissingColumns=True
        )
    return find_day_gaps(days_df, LAKE_SERIES_KEY, "day", as_of, lookback_days)


def find_missing_days(
    df: DataFrame, keys: Sequence[str], date_col: str = "ts_date"
) -> DataFrame:
    """Return one row per `missing_date` between the first and last date of each series."""
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    missing_days = F.sequence(F.unix_date(date_col) + 1, F.unix_date("following") - 1)
    return (
        df.select(*keys, date_col)
        .where(F.col(date_col).isNotNull())
        .distinct()
        .withColumn("following", next_date)
        .where(F.datediff("following", date_col) > 1)
        .select(*keys, F.explode(missing_days).alias("epoch_day"))
        .select(*keys, F.date_from_unix_date("epoch_day").alias("missing_date"))
    )


def find_candle_gaps(
    klines_df: DataFrame, candles_per_block: int = CANDLES_PER_BLOCK
) -> DataFrame:
    """Find ranges of missing candles within each series, based on its bar interval.

    `gap_start` is the first missing open time, `gap_end` the next stored one, and `gap_size` the
    number of missing candles. Monthly series step by calendar months. Series with an unknown
    interval are skipped; `find_unknown_interval_series` lists them.
    """
    open_ts = F.col("ts_event")
    next_open_ts = F.col("next")
    step = F.col("step")
    is_monthly = F.col("bar_interval").isin(*MONTH_INTERVALS)
    open_times_df = (
        klines_df.where(is_known_interval() & open_ts.isNotNull())
        .select("ts_event", *CANDLE_SERIES_KEY)
        .distinct()
        .withColumn("step", interval_micros())
    )
    pairs_df = pair_consecutive_rows(
        open_times_df,
        CANDLE_SERIES_KEY,
        "ts_event",
        blocks=[floor_div(open_ts, step * candles_per_block)],
        keep=is_monthly | (next_open_ts - open_ts > step),
    )
    gap_start = F.when(is_monthly, add_months_micros(open_ts, 1)).otherwise(
        open_ts + step
    )
    gap_size = F.when(is_monthly, _months_between(open_ts, next_open_ts)).otherwise(
        floor_div(next_open_ts - open_ts - 1, step)
    )
    gaps_df = pairs_df.select(
        *CANDLE_SERIES_KEY,
        gap_start.alias("gap_start"),
        next_open_ts.alias("gap_end"),
        prevent_pushdown(gap_size).alias("gap_size"),
    )
    return gaps_df.where(F.col("gap_size") > 0)


def _months_between(start: Column, end: Column) -> Column:
    """Count the calendar months that can be added to `start` while staying before `end`."""
    start_date, end_date = day_of(start), day_of(end)
    months = (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )
    return F.when(add_months_micros(start, months) < end, months).otherwise(months - 1)


def find_unknown_interval_series(klines_df: DataFrame) -> DataFrame:
    """Return row counts for series that cannot be checked for gaps due to an unknown interval."""
    unknown_df = klines_df.where(~is_known_interval())
    return unknown_df.groupBy(CANDLE_SERIES_KEY).agg(F.count("*").alias("row_count"))


def find_trade_id_gaps(
    trades_df: DataFrame, block_widths: Sequence[int] = TRADE_ID_BLOCKS
) -> DataFrame:
    """Find ranges of missing trade ids in each series, with the adjacent ids and timestamps.

    The first scan packs the ids into bitmaps to detect the gaps. The second looks up the timestamps
    of the trades adjacent to each gap; it shuffles the trades, once, only if there are too many
    gaps to broadcast.
    """
    trade_id, after_id, before_id = map(F.col, ["trade_id", "after_id", "before_id"])
    valid_trades_df = trades_df.where(trade_id.isNotNull()).select(
        *TRADE_SERIES_KEY, trade_id, "ts_event"
    )
    gaps_df = pair_consecutive_rows(
        _find_run_boundaries(valid_trades_df),
        TRADE_SERIES_KEY,
        "trade_id",
        blocks=[floor_div(trade_id, width) for width in block_widths],
        keep=F.col("ends_run") & (F.col("next") - trade_id > 1),
    ).selectExpr(*TRADE_SERIES_KEY, "trade_id AS after_id", "next AS before_id")
    gap_bounds_df = gaps_df.withColumn(
        "trade_id", F.explode(F.array(after_id, before_id))
    )
    return (
        adaptive_join(
            valid_trades_df,
            gap_bounds_df,
            ["trade_id", *TRADE_SERIES_KEY],
            hot_keys=False,
        )
        .groupBy(*gaps_df.columns, (before_id - after_id - 1).alias("missing_count"))
        .agg(
            F.max(F.when(trade_id == after_id, F.col("ts_event"))).alias("after_ts"),
            F.min(F.when(trade_id == before_id, F.col("ts_event"))).alias("before_ts"),
        )
    )


def _find_run_boundaries(trades_df: DataFrame) -> DataFrame:
    """Return the ids that start or end (`ends_run`) a consecutive run within a 64-id bitmap."""
    bitmaps_df = trades_df.groupBy(
        F.expr("trade_id & ~63L AS first_id"), *TRADE_SERIES_KEY
    ).agg(F.expr("bit_or(shiftleft(1L, int(trade_id & 63))) AS present"))
    return (
        bitmaps_df.selectExpr(
            *TRADE_SERIES_KEY,
            "first_id",
            "present & ~shiftleft(present, 1) AS begins",
            "present & ~shiftrightunsigned(present, 1) AS ends",
            "explode(sequence(0, 63)) AS place",
        )
        .where("getbit(begins | ends, place) = 1")
        .selectExpr(
            *TRADE_SERIES_KEY,
            "first_id + place AS trade_id",
            "getbit(ends, place) = 1 AS ends_run",
        )
    )
