"""Infer the taker side of a trade from the prices of neighbouring trades.

Buyers lift the ask and sellers hit the bid, so a buy tends to be priced above its neighbours. This
generalises the tick test (Lee and Ready, 1991): a trade's `pattern` encodes whether its price is
above, equal to or below each of the three preceding and three following trades, and their midrange.
The model is a majority vote per pattern, trains in one aggregation and has at most 3^7 entries.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import null_to_zero
from marketlake.functions.epochs import micros
from marketlake.operators.ordering import add_row_numbers, with_bounded_window_columns
from marketlake.operators.trades import deduplicate_by_load_time
from marketlake.schemas import TRADE_SERIES_KEY
from marketlake.session import checkpoint

_NEIGHBOUR_RADIUS = 3
_OFFSETS = [
    offset for offset in range(-_NEIGHBOUR_RADIUS, _NEIGHBOUR_RADIUS + 1) if offset
]
_TRADES_PER_BLOCK = 1 << 15


def add_price_patterns(trades: DataFrame) -> DataFrame:
    """Return each trade with `known_side`, `pattern` and `lean` (the sum of the comparison signs).

    Neighbours are determined by row position in the series, regardless of gaps in trade ids. A
    missing neighbour is treated as having the same price as the trade.
    """
    price, side = F.col("price"), F.col("side")
    known_side = F.when(side.isin("buy", "sell"), side).alias("known_side")
    deduplicated = deduplicate_by_load_time(trades).select(
        *TRADE_SERIES_KEY, "trade_id", "ts_event", price, known_side
    )
    neighbour_cols = [f"neighbour_{i}" for i in range(len(_OFFSETS))]

    def build_neighbour_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lead(price, offset).over(window)
            for name, offset in zip(neighbour_cols, _OFFSETS)
        }

    numbered = add_row_numbers(checkpoint(deduplicated), TRADE_SERIES_KEY, ["trade_id"])
    window_options = {
        "block": _TRADES_PER_BLOCK,
        "before": _NEIGHBOUR_RADIUS,
        "after": _NEIGHBOUR_RADIUS,
    }
    with_neighbours = with_bounded_window_columns(
        numbered, TRADE_SERIES_KEY, "position", build_neighbour_prices, **window_options
    ).drop("position")
    midrange = (
        F.least(price, *neighbour_cols) + F.greatest(price, *neighbour_cols)
    ) / 2
    reference_prices = [*map(F.col, neighbour_cols), midrange]
    signs = [
        null_to_zero(F.signum(price - reference).cast("int"))
        for reference in reference_prices
    ]
    pattern = sum(sign * 3**i for i, sign in enumerate(signs))
    return with_neighbours.withColumns({"pattern": pattern, "lean": sum(signs)}).drop(
        "price", *neighbour_cols
    )


def infer_sides(trades: DataFrame, train_until: datetime) -> DataFrame:
    """Train on labelled trades before `train_until` and return the rest with a `predicted_side`.

    A trade's `lean` is added to its pattern's votes as a fallback for rare or unseen patterns.
    """
    features_df = checkpoint(add_price_patterns(trades))
    is_training = (F.col("ts_event") < micros(train_until)) & F.col(
        "known_side"
    ).isNotNull()
    vote = F.when(F.col("known_side") == "buy", 1).otherwise(-1)
    model = (
        features_df.where(is_training)
        .groupBy("pattern")
        .agg(F.sum(vote).alias("votes"))
    )
    predicted = F.when(null_to_zero("votes") + F.col("lean") >= 0, "buy").otherwise(
        "sell"
    )
    return (
        features_df.where(~is_training)
        .join(F.broadcast(model), "pattern", "left")
        .withColumn("predicted_side", predicted)
        .drop("pattern", "lean", "votes")
    )
