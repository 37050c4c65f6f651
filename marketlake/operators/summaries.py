"""Per-period summaries of a series that can be merged into statistics for its full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.epochs import floor_to
from marketlake.operators import anomalies
from marketlake.schemas import LAKE_SERIES_KEY, columns_of_type

# The grain of a summary. `period` is derived from event time, which may not match the stored date.
SUMMARY_KEY = [*LAKE_SERIES_KEY, "ts_date", "period"]

SUMMARY_SCHEMA = {
    **columns_of_type("string", *LAKE_SERIES_KEY),
    "ts_date": "date",
    **columns_of_type("bigint", "period", "first_id", "last_id"),
    **columns_of_type(
        "bigint", "row_count", "null_prices", "zero_volumes", "repeated_times", "closes"
    ),
    **columns_of_type(
        "double", "mean_close", "squared_deviations", "least_close", "greatest_close"
    ),
}


def with_period(rows: DataFrame, width: int) -> DataFrame:
    """Add `period`: the start of the `width`-microsecond time bucket that contains each row."""
    return rows.withColumn("period", floor_to("ts_event", width))


def summarise(
    rows: DataFrame, identity: str, width: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `SUMMARY_SCHEMA` metrics that the input supports, per `SUMMARY_KEY` and `by`."""
    metrics = {
        "row_count": F.count("*"),
        "first_id": F.min(identity),
        "last_id": F.max(identity),
        **anomalies.null_or_zero_counts(rows.columns),
    }
    if "close" in rows.columns:
        metrics |= {
            "closes": F.count("close"),
            "mean_close": F.avg("close"),
            "squared_deviations": F.var_pop("close") * F.count("close"),
            "least_close": F.min("close"),
            "greatest_close": F.max("close"),
        }
    period_df = with_period(rows, width)
    group_keys = [*SUMMARY_KEY, *by]
    totals = period_df.groupBy(group_keys).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    duplicates = (
        period_df.groupBy("ts_event", *group_keys).count().where(F.col("count") > 1)
    )
    grouped = totals.unionByName(duplicates, allowMissingColumns=True).groupBy(
        group_keys
    )
    passthrough_aggs = (F.max(name).alias(name) for name in metrics)
    return grouped.agg(*passthrough_aggs, F.count("count").alias("repeated_times"))


def flag_suspect_summaries(
    summaries: DataFrame, keys: Sequence[str], outlier_limit: float
) -> DataFrame:
    """Add the mean and standard deviation of close per key, and an `is_doubtful` flag per summary.

    A flagged summary's rows must be read to count their anomalies: either its closes exceed the
    outlier limit, or another summary has the same period, so timestamps may be duplicated across them.
    """
    series_window = Window.partitionBy(*keys)
    count = F.col("closes")
    period_mean = F.col("mean_close")
    series_mean = F.col("_mean")
    total_count = F.sum(count).over(series_window)
    sum_squares = F.sum(
        F.col("squared_deviations") + count * (period_mean - series_mean) ** 2
    ).over(series_window)
    has_variance = F.min("least_close").over(series_window) < F.max(
        "greatest_close"
    ).over(series_window)
    max_deviation = F.greatest(
        series_mean - F.col("least_close"), F.col("greatest_close") - series_mean
    )
    shares_period = F.count("*").over(Window.partitionBy(*keys, "period")) > 1
    may_have_outliers = (F.try_divide(max_deviation, "_sd") > outlier_limit).eqNullSafe(
        True
    )
    return (
        summaries.withColumn(
            "_mean",
            F.try_divide(F.sum(count * period_mean).over(series_window), total_count),
        )
        .withColumn(
            "_sd",
            F.when(has_variance, F.sqrt(F.try_divide(sum_squares, total_count - 1))),
        )
        .withColumn("is_doubtful", shares_period | may_have_outliers)
    )


def aggregate_anomaly_totals(
    summaries: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Aggregate the totals that `anomalies.build_report_from_totals` combines with suspect rows.

    `summaries` is the output of `flag_suspect_summaries` for a table with the given `columns`.
    """
    unflagged_duplicates = F.sum(F.when(~F.col("is_doubtful"), F.col("repeated_times")))
    return summaries.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ["row_count", *anomalies.null_or_zero_counts(columns)]
        ),
        unflagged_duplicates.alias("duplicate_timestamps"),
        anomalies.missing_date_count(),
        *(F.max(name).alias(name) for name in ("_mean", "_sd")),
    )
