"""Numerically stable aggregates for cases where floating-point error would change a decision."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import ColumnOrName


def stable_stddev(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Compute the sample standard deviation: null for fewer than two values, exactly 0 if constant.

    Merging partial aggregates can leave a tiny positive deviation for a constant column, which
    would turn every row into an outlier.
    """
    aggs = [F.stddev_samp(value), F.min(value), F.max(value)]
    stddev, min_value, max_value = (
        agg if window is None else agg.over(window) for agg in aggs
    )
    return F.when(stddev.isNotNull() & (min_value == max_value), 0.0).otherwise(stddev)


def safe_corr(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant."""
    return F.try_divide(
        F.covar_samp(left, right), stable_stddev(left) * stable_stddev(right)
    )
