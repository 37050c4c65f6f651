"""Forecast each hourly candle's price range from the preceding ranges.

The model is a heterogeneous autoregression (Corsi, 2009): a weighted sum of the mean range over
the last hour, the last six hours and the last day. It has no intercept, so the same weights apply
to both low- and high-volatility symbols.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import null_to_zero
from marketlake.functions.epochs import DAY, HOUR, micros
from marketlake.operators.candles import filter_by_interval
from marketlake.operators.features import value_at_offset
from marketlake.operators.ordering import (
    first_per_key,
    desc_nulls_last_order,
    with_bounded_window_columns,
)
from marketlake.schemas import INSTRUMENT_KEY
from marketlake.session import checkpoint

FEATURES = ["previous", "mean_6h", "mean_24h"]


def build_training_examples(klines: DataFrame) -> DataFrame:
    """Return the `actual` log range and `FEATURES` for hourly candles with a prior-hour candle."""
    valid_candles = filter_by_interval(klines, "1h").where("high >= low AND low > 0")
    ranges = first_per_key(
        valid_candles,
        ["ts_event", *INSTRUMENT_KEY],
        desc_nulls_last_order("ingested_at", "high", "low"),
    ).select(
        *INSTRUMENT_KEY, "ts_event", F.log(F.col("high") / F.col("low")).alias("actual")
    )

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": value_at_offset("actual", window, -HOUR),
            "mean_6h": F.avg("actual").over(window.rangeBetween(-6 * HOUR, -1)),
            "mean_24h": F.avg("actual").over(window.rangeBetween(-DAY, -1)),
        }

    features_df = with_bounded_window_columns(
        ranges,
        INSTRUMENT_KEY,
        "ts_event",
        build_lag_features,
        block=8 * DAY,
        before=DAY,
    )
    return features_df.where(F.col("previous").isNotNull())


def fit(training_df: DataFrame) -> list[float]:
    """Fit least-squares weights for `FEATURES`, computing the cross products in one aggregation.

    A ridge penalty with the strength of one example shrinks the solution towards equal weights.
    This also keeps the system solvable when there is little or no training data.
    """
    columns = [F.col(name) for name in [*FEATURES, "actual"]]
    cross_products = [
        F.array(*(null_to_zero(F.sum(x * y)) for y in columns)) for x in columns[:-1]
    ]
    count, *matrix_rows = training_df.agg(F.count("*"), *cross_products).first()
    gram = np.array(matrix_rows)[:, :-1]
    moments = np.array(matrix_rows)[:, -1]
    num_features = len(FEATURES)
    penalty = np.trace(gram) / (num_features * max(count, 1)) or 1.0
    weights = np.linalg.solve(
        gram + penalty * np.eye(num_features), moments + penalty / num_features
    )
    # Round to six decimals so floating-point summation order across tasks cannot change a forecast.
    return np.around(weights, 6).tolist()


def forecast_ranges(klines: DataFrame, train_until: datetime) -> DataFrame:
    """Train on candles before `train_until` and return the `predicted` range for the rest."""
    examples = checkpoint(build_training_examples(klines))
    is_training = F.col("ts_event") < micros(train_until)
    weighted_sum = sum(
        F.col(name) * weight
        for name, weight in zip(FEATURES, fit(examples.where(is_training)))
    )
    predicted = F.greatest(weighted_sum, F.lit(0.0)).alias("predicted")
    return examples.where(~is_training).select(
        *INSTRUMENT_KEY, "ts_event", "actual", "previous", predicted
    )
