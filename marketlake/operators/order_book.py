"""Microstructure features from best quotes and from archived order-book depth."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import null_to_zero
from marketlake.functions.epochs import DAY, HOUR, floor_div, floor_to, parse_epoch
from marketlake.functions.text import as_integer, as_number
from marketlake.operators.cross_market import BASIS_POINTS
from marketlake.operators.inventory import is_data_file
from marketlake.operators.joins import adaptive_join
from marketlake.operators.ordering import (
    first_per_key,
    desc_nulls_last_order,
    pair_consecutive_rows,
)
from marketlake.schemas import INSTRUMENT_KEY, VENUE_INSTRUMENT_KEY
from marketlake.session import checkpoint
from marketlake.sources.data_files import inspect_files, read_rows

_BAND_FIELDS = ["timestamp", "percentage", "depth", "notional"]


def spread_and_imbalance(quotes: DataFrame) -> DataFrame:
    """Compute the mean spread and size imbalance of non-crossed quotes per feed and clock hour.

    Quotes are deduplicated first, so a redelivered message counts once.
    """
    hour = floor_to("ts_event", HOUR).alias("hour_start")
    return (
        quotes.distinct()
        .groupBy(*VENUE_INSTRUMENT_KEY, hour)
        .agg(*quote_feature_aggregates())
    )


def quote_feature_aggregates() -> list[Column]:
    """Return the aggregates used by `spread_and_imbalance`, for any grouping of distinct quotes."""
    bid, ask, bid_size, ask_size = map(F.col, ["bid", "ask", "bid_size", "ask_size"])
    is_crossed = bid > ask
    spread = 2 * BASIS_POINTS * (ask - bid) / (ask + bid)
    imbalance = F.try_divide(bid_size - ask_size, bid_size + ask_size)
    return [
        F.count("*").alias("quote_count"),
        F.count_if(is_crossed).alias("crossed_count"),
        F.avg(F.when(~is_crossed, spread)).alias("mean_spread_bps"),
        F.avg(F.when(~is_crossed, imbalance)).alias("mean_imbalance"),
    ]


def depth_entries(inventory: DataFrame) -> DataFrame:
    """Read the valid `ts_event`, `price` and `quantity` rows from the daily depth files.

    These files have no fixed schema, so columns are resolved by header name.
    """
    raw_rows = read_rows(_depth_files(inventory), ["event_time", "price", "quantity"])
    return raw_rows.select(
        "path",
        *INSTRUMENT_KEY,
        parse_epoch("event_time").alias("ts_event"),
        as_number("price").alias("price"),
        as_number("quantity").alias("quantity"),
    ).where("ts_event IS NOT NULL AND price > 0 AND quantity >= 0")


def depth_features(entries: DataFrame) -> DataFrame:
    """Compute book features per symbol and clock hour from the latest quantity at each price level.

    - `depth` and `notional`: the total resting quantity, in the base and quote asset respectively.
    - `weighted_price`: the quantity-weighted mean price; `range_bps`: the resting price range.
    - `concentration`: the Herfindahl index of level quantities; 1 if there is only one level.
    - `imbalance`: the depth below the range midpoint minus the depth above it, normalized to
      [-1, 1]. The files have no side column, so the lower half is a proxy for the bids.
    """
    book_key = [*INSTRUMENT_KEY, "hour_start"]
    price = F.col("price")
    quantity = F.col("quantity")
    levels = checkpoint(
        entries.groupBy(
            price, *INSTRUMENT_KEY, floor_to("ts_event", HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("updates"),
            F.max(F.struct("ts_event", "quantity"))["quantity"].alias("quantity"),
        )
    )
    resting_price = F.when(quantity > 0, price)
    min_price = F.min(resting_price)
    max_price = F.max(resting_price)
    midpoints = levels.groupBy(book_key).agg(
        ((min_price + max_price) / 2).alias("middle")
    )
    depth = F.sum(quantity)
    notional = F.sum(price * quantity)
    net_depth = F.sum(F.signum(F.col("middle") - price) * quantity)
    return (
        adaptive_join(levels, midpoints, book_key)
        .groupBy(book_key)
        .agg(
            F.sum("updates").alias("update_count"),
            F.count(resting_price).alias("level_count"),
            depth.alias("depth"),
            notional.alias("notional"),
            F.try_divide(notional, depth).alias("weighted_price"),
            (
                2 * BASIS_POINTS * (max_price - min_price) / (max_price + min_price)
            ).alias("range_bps"),
            F.try_divide(F.sum(quantity * quantity), depth * depth).alias(
                "concentration"
            ),
            F.try_divide(net_depth, depth).alias("imbalance"),
        )
    )


def depth_bands(
    inventory: DataFrame, on_broken: Callable[[DataFrame], object] | None = None
) -> DataFrame:
    """Read the valid rows from the daily depth files that report cumulative depth per band.

    `percentage` is the band's distance from the mid price, negative for bids. Corrupt files yield
    no rows and are passed to `on_broken`.
    """
    raw_rows = read_rows(
        _depth_files(inventory), _BAND_FIELDS, _BAND_FIELDS, on_broken=on_broken
    )
    return raw_rows.select(
        "path",
        *INSTRUMENT_KEY,
        parse_epoch("timestamp").alias("ts_event"),
        as_integer("percentage").alias("percentage"),
        as_number("depth").alias("depth"),
        as_number("notional").alias("notional"),
    ).where("ts_event IS NOT NULL AND percentage != 0 AND depth >= 0 AND notional >= 0")


def liquidity_features(
    bands: DataFrame, near_pct: int = 1, far_pct: int = 5
) -> DataFrame:
    """Compute liquidity near the mid price, averaged over snapshots per symbol and clock hour.

    - `bid_notional` and `ask_notional`: the notional within `near_pct` percent of the mid price.
    - `imbalance`: that bid notional minus that ask notional, normalized to [-1, 1].
    - `near_share`: the notional within `near_pct` as a fraction of the notional within `far_pct`.

    Duplicate rows for a snapshot and band resolve to the largest notional. A snapshot is excluded
    from any mean that needs a band it lacks.
    """

    def notional_within(percentage: int) -> Column:
        return F.max(F.when(F.col("percentage") == percentage, F.col("notional")))

    bid, ask = F.col("bid"), F.col("ask")
    far_notional = (notional_within(-far_pct) + notional_within(far_pct)).alias("wide")
    return (
        bands.groupBy("ts_event", *INSTRUMENT_KEY)
        .agg(
            notional_within(-near_pct).alias("bid"),
            notional_within(near_pct).alias("ask"),
            far_notional,
        )
        .groupBy(*INSTRUMENT_KEY, floor_to("ts_event", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("snapshots"),
            F.avg(bid).alias("bid_notional"),
            F.avg(ask).alias("ask_notional"),
            F.avg(F.try_divide(bid - ask, bid + ask)).alias("imbalance"),
            F.avg(F.try_divide(bid + ask, "wide")).alias("near_share"),
        )
    )


def snapshot_features(bands: DataFrame) -> DataFrame:
    """Compute book features per snapshot, including changes since the symbol's previous snapshot.

    - `bid_levels`, `ask_levels`: the number of bands on each side.
    - `imbalance_1`, `imbalance_5`: the bid/ask depth imbalance within 1% and 5%, in [-1, 1].
    - `bid_slope`, `ask_slope`: depth per percent of distance, by least squares through the origin.
    - `bid_vwap`, `ask_vwap`: the volume-weighted average price of resting orders within 1%.
    - `elapsed_us`, `bid_change`, `ask_change`: the time since the previous snapshot, however old,
      and the change in depth within 1%.

    Duplicate rows for a snapshot and band resolve to the largest notional, as in
    `liquidity_features`. A feature is null if it needs a missing band or would divide by zero. No
    feature looks ahead to a later snapshot.
    """
    percentage = F.col("percentage")
    depth = F.col("depth")
    snapshot_key = [*INSTRUMENT_KEY, "ts_event"]

    def value_at(distance: int, column: str = "depth") -> Column:
        return F.max(F.when(percentage == distance, F.col(column)))

    def slope(sign: int) -> Column:
        distance = F.when(sign * percentage > 0, F.abs(percentage).cast("double"))
        return F.try_divide(F.sum(distance * depth), F.sum(distance * distance))

    def bid_ask_columns(name: str, feature_fn: Callable[[int], Column]) -> list[Column]:
        return [feature_fn(-1).alias(f"bid_{name}"), feature_fn(1).alias(f"ask_{name}")]

    band_key = ["ts_event", *INSTRUMENT_KEY, "percentage"]
    deduped = first_per_key(bands, band_key, desc_nulls_last_order("notional", "depth"))
    features = checkpoint(
        deduped.groupBy(snapshot_key).agg(
            *bid_ask_columns("levels", lambda sign: F.count_if(sign * percentage > 0)),
            *(
                F.try_divide(
                    value_at(-n) - value_at(n), value_at(-n) + value_at(n)
                ).alias(f"imbalance_{n}")
                for n in (1, 5)
            ),
            *bid_ask_columns("slope", slope),
            *bid_ask_columns(
                "vwap",
                lambda sign: F.try_divide(value_at(sign, "notional"), value_at(sign)),
            ),
            *bid_ask_columns("near", value_at),
        )
    )
    near_depth = features.select(*snapshot_key, "bid_near", "ask_near")
    day_blocks = [floor_div("ts_event", DAY)]
    has_next = F.col("next").isNotNull()
    previous = pair_consecutive_rows(
        near_depth, INSTRUMENT_KEY, "ts_event", day_blocks, has_next
    ).selectExpr(
        *INSTRUMENT_KEY,
        "struct(ts_event, bid_near, ask_near) AS previous",
        "next AS ts_event",
    )
    return features.join(previous, snapshot_key, "left").selectExpr(
        *features.drop("bid_near", "ask_near").columns,
        "ts_event - previous.ts_event AS elapsed_us",
        "bid_near - previous.bid_near AS bid_change",
        "ask_near - previous.ask_near AS ask_change",
    )


def audit_depth_files(inventory: DataFrame) -> DataFrame:
    """Return each daily depth file's `row_count`, `usable_rows` and detected `layout`.

    The layout is 'bands' for files read by `depth_bands` and 'levels' for files read by
    `depth_entries`. Files with no usable rows are 'broken', 'empty' or 'unknown'.
    """
    usable_counts = [
        reader(inventory).groupBy("path").agg(F.count("*").alias(name))
        for name, reader in (("bands", depth_bands), ("levels", depth_entries))
    ]
    layout = (
        F.when(F.col("error").isNotNull(), "broken")
        .when(F.col("row_count") == 0, "empty")
        .when(F.col("levels") > 0, "levels")
        .when(F.col("bands") > 0, "bands")
        .otherwise("unknown")
    )
    files = inspect_files(_depth_files(inventory))
    file_counts = files.join(usable_counts[0], "path", "left").join(
        usable_counts[1], "path", "left"
    )
    usable_rows = null_to_zero(F.coalesce("levels", "bands")).alias("usable_rows")
    return file_counts.select("path", "row_count", usable_rows, layout.alias("layout"))


def _depth_files(inventory: DataFrame) -> DataFrame:
    is_depth = (F.col("data_type") == "bookDepth") & (F.col("frequency") == "daily")
    return inventory.where(is_depth & is_data_file())
