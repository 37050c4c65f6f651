"""Compute each series' price band by removing outliers with iterative sigma clipping.

Clipping only narrows a series to an interval, so its state is a lower and an upper bound. Each
Spark pass aggregates the close prices within those bounds into histogram cells (bins). Clipping
then iterates over the cells as long as the bounds fall between them. If a bound splits a cell, the
series gets another pass with its new bounds, so the result is exact and no task ever holds a whole
series.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.functions.statistics import stable_stddev
from marketlake.operators.anomalies import OUTLIER_Z_THRESHOLD
from marketlake.operators.joins import adaptive_join
from marketlake.schemas import CANDLE_SERIES_KEY
from marketlake.session import BoundedDataFrame, checkpoint, observe_row_count

CELLS_PER_SERIES = 250_000

_SERIES_STATE_COLUMNS = [*CANDLE_SERIES_KEY, "total", "clips"]
_CELL_STATS = ["count", "mean", "variance", "least", "greatest"]
_BAND_SCHEMA = pa.schema(
    {
        **dict.fromkeys(CANDLE_SERIES_KEY, pa.string()),
        **dict.fromkeys(["total", "clips", "kept_count"], pa.int64()),
        **dict.fromkeys(["mean", "low", "high"], pa.float64()),
        "settled": pa.bool_(),
    }
)


def sigma_clip_bands(
    klines: DataFrame,
    z_threshold: float = OUTLIER_Z_THRESHOLD,
    cells_per_series: int = CELLS_PER_SERIES,
) -> DataFrame:
    """Sigma-clip each series' close prices at `z_threshold` standard deviations until convergence.

    Returns the number of clipping rounds, the kept and removed counts, and the mean, minimum and
    maximum of the remaining closes.
    """
    if z_threshold < 1:
        raise ValueError("a limit below one deviation could drop every close")
    close = F.col("close")
    closes = klines.select(*CANDLE_SERIES_KEY, close).where(close.isNotNull())
    mean = F.avg(close)
    max_deviation = z_threshold * stable_stddev(close)
    low, high = F.min(close), F.max(close)
    bands = closes.groupBy(CANDLE_SERIES_KEY).agg(
        F.count("*").alias("total"),
        F.lit(0).cast("bigint").alias("clips"),
        F.count("*").alias("kept_count"),
        mean.alias("mean"),
        low.alias("low"),
        high.alias("high"),
        (
            (low == high)
            | ((low >= mean - max_deviation) & (high <= mean + max_deviation))
        ).alias("settled"),
    )
    converged_bands = []
    while True:
        bands, observation = observe_row_count(
            bands, F.count_if(~F.col("settled")).alias("unsettled")
        )
        bands = checkpoint(bands)
        pending_count = observation.get["unsettled"]
        converged_bands.append(bands.where("settled"))
        if not pending_count:
            break
        pending_closes = adaptive_join(
            closes,
            BoundedDataFrame(bands.where("NOT settled"), pending_count),
            CANDLE_SERIES_KEY,
        )
        cells = _aggregate_cells(
            pending_closes.where(close.between(F.col("low"), F.col("high"))),
            cells_per_series,
        )
        bands = cells.groupBy(CANDLE_SERIES_KEY).applyInArrow(
            lambda series_cells: _sigma_clip_series(series_cells, z_threshold),
            from_arrow_schema(_BAND_SCHEMA),
        )

    return reduce(DataFrame.unionByName, converged_bands).selectExpr(
        *CANDLE_SERIES_KEY,
        "clips AS rounds",
        "kept_count",
        "total - kept_count AS removed_count",
        "mean AS mean_close",
        "low AS min_close",
        "high AS max_close",
    )


def _aggregate_cells(closes: DataFrame, cells_per_series: int) -> DataFrame:
    close = F.col("close")
    low = F.col("low")
    high = F.col("high")
    cell_index = F.floor(F.try_divide(close - low, high - low) * cells_per_series)
    agg_fns = (F.count, F.avg, F.var_pop, F.min, F.max)
    return (
        closes.groupBy(cell_index, *_SERIES_STATE_COLUMNS)
        .agg(*(agg_fn(close).alias(name) for agg_fn, name in zip(agg_fns, _CELL_STATS)))
        .select(*_SERIES_STATE_COLUMNS, *_CELL_STATS)
    )


def _sigma_clip_series(series_cells: pa.Table, z_threshold: float) -> pa.Table:
    """Sigma-clip one series' histogram until it converges or a bound splits a cell."""
    (band,) = series_cells.slice(0, 1).select(_SERIES_STATE_COLUMNS).to_pylist()
    cells = np.array([series_cells[name].to_numpy() for name in _CELL_STATS])
    while True:
        counts, means, variances, mins, maxs = cells
        kept_count = int(counts.sum())
        low = mins.min()
        high = maxs.max()
        mean = low if low == high else counts @ means / kept_count
        if low < high:
            max_deviation = z_threshold * np.sqrt(
                counts @ (variances + (means - mean) ** 2) / (kept_count - 1)
            )
            low = max(low, mean - max_deviation)
            high = min(high, mean + max_deviation)
        has_outliers = (mins < low) | (maxs > high)
        band["clips"] += int(has_outliers.any())
        if (
            not has_outliers.any()
            or (has_outliers & (maxs >= low) & (mins <= high)).any()
        ):
            band.update(
                kept_count=kept_count,
                mean=mean,
                low=low,
                high=high,
                settled=not has_outliers.any(),
            )
            return pa.Table.from_pylist([band], _BAND_SCHEMA)
        cells = cells[:, ~has_outliers]
