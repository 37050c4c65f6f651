"""Cross-symbol, cross-market and cross-venue comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import null_to_zero
from marketlake.functions.epochs import DAY, HOUR, day_of, ms_to_micros
from marketlake.functions.statistics import safe_corr
from marketlake.operators.candles import hourly_closes, filter_by_interval
from marketlake.operators.features import deduplicate_funding_rates, value_at_offset
from marketlake.operators.joins import adaptive_join
from marketlake.operators.ordering import (
    first_per_key,
    desc_nulls_last_order,
    with_bounded_window_columns,
    top_n_per_key,
)
from marketlake.schemas import INSTRUMENT_KEY, VENUE_INSTRUMENT_KEY
from marketlake.session import checkpoint
from marketlake.sources.responses import ENTRY_ID

BASIS_POINTS = 10_000


def spot_perpetual_basis(klines_df: DataFrame, funding_df: DataFrame) -> DataFrame:
    """Compute the spot-perpetual basis and the sum of funding rates per symbol and day."""
    market = F.col("trade_type")
    trade_date = day_of("ts_event").alias("trade_date")

    def latest_close(market_name: str) -> Column:
        versioned_close = F.when(
            market == market_name, F.struct("ingested_at", "close")
        )
        return F.max(versioned_close)["close"].alias(market_name)

    # A single aggregation picks the latest close per market and pivots the markets into columns.
    closes_df = (
        filter_by_interval(klines_df, "1h")
        .where(market.isin("spot", "um") & (F.col("close") > 0))
        .groupBy("ts_event", "symbol")
        .agg(latest_close("spot"), latest_close("um"))
        .dropna()
    )
    basis_bps = BASIS_POINTS * (F.col("um") - F.col("spot")) / F.col("spot")
    rates_df = deduplicate_funding_rates(funding_df.where(market == "um")).select(
        "symbol", trade_date, "funding_rate"
    )
    return (
        closes_df.select("symbol", trade_date, basis_bps.alias("basis"))
        .unionByName(rates_df, allowMissingColumns=True)
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("basis").alias("hours"),
            F.avg("basis").alias("mean_basis_bps"),
            F.min("basis").alias("min_basis_bps"),
            F.max("basis").alias("max_basis_bps"),
            F.sum("funding_rate").alias("funding_sum"),
        )
        .where(F.col("hours") > 0)
    )


def venue_price_gaps(venue_candles_df: DataFrame, klines_df: DataFrame) -> DataFrame:
    """Compute the deviation of other venues' hourly closes from this exchange's, per instrument.

    Base-settled futures are excluded because no rule maps their symbols to the exchange's.
    """
    is_comparable = (F.col("bar_interval") == "1h") & F.col("trade_type").isin(
        "spot", "um"
    )
    exchange_symbol = F.translate(F.substring_index("symbol", ":", 1), "/", "")
    venue_closes_df = first_per_key(
        venue_candles_df.where(is_comparable & (F.col("close") > 0)).withColumns(
            {"symbol": exchange_symbol, "ts_event": ms_to_micros("open_time")}
        ),
        ["ts_event", *VENUE_INSTRUMENT_KEY],
        desc_nulls_last_order(*ENTRY_ID),
    ).select(*VENUE_INSTRUMENT_KEY, "ts_event", F.col("close").alias("venue_close"))
    gap_bps = (
        BASIS_POINTS * F.abs(F.col("venue_close") - F.col("close")) / F.col("close")
    )
    return (
        venue_closes_df.join(
            hourly_closes(klines_df.where(is_comparable)), ["ts_event", *INSTRUMENT_KEY]
        )
        .groupBy(VENUE_INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("hours"),
            F.avg(gap_bps).alias("mean_gap_bps"),
            F.max(gap_bps).alias("max_gap_bps"),
        )
    )


def select_liquid_universe(
    klines_df: DataFrame,
    catalog_df: DataFrame,
    quote_asset: str = "USDT",
    top_n: int = 10,
) -> DataFrame:
    """Select the `top_n` symbols by trailing 7-day turnover for each market and day.

    Leveraged tokens and stablecoin pairs are excluded. Current listing status is ignored to avoid
    survivorship bias.
    """
    is_excluded = F.col("is_leverage").eqNullSafe(True) | F.col(
        "is_stable_pair"
    ).eqNullSafe(True)
    eligible_df = (
        catalog_df.groupBy(INSTRUMENT_KEY)
        .agg(
            (
                F.bool_or(F.col("quote_asset") == quote_asset) & ~F.bool_or(is_excluded)
            ).alias("eligible")
        )
        .where("eligible")
    )
    candles_df = (
        filter_by_interval(klines_df, "1d")
        .where(F.col("quote_volume").isNotNull())
        .withColumn("trade_date", day_of("ts_event"))
    )
    # Deduplicating to one row per day bounds the rows per window partition and per join key.
    daily_df = first_per_key(
        candles_df,
        ["symbol", "trade_type", "trade_date"],
        desc_nulls_last_order("ingested_at", "quote_volume"),
    ).join(eligible_df, INSTRUMENT_KEY, "left_semi")
    date_window = Window.partitionBy(INSTRUMENT_KEY).orderBy(F.unix_date("trade_date"))
    window_7d = date_window.rangeBetween(-6, 0)
    turnover_df = daily_df.withColumn(
        "turnover_7d", F.sum(F.floor("quote_volume")).over(window_7d)
    )
    order_by = [F.desc("turnover_7d"), "symbol"]
    ranked_df = top_n_per_key(
        turnover_df, ["trade_date", "trade_type"], order_by, top_n
    )
    return ranked_df.select(
        "trade_type", "trade_date", "position", "symbol", "turnover_7d"
    )


def leader_correlations(
    klines_df: DataFrame, leaders: int = 20, min_hours: int = 24
) -> DataFrame:
    """Correlate each symbol's hourly log returns with those of its market's most traded symbols.

    Each return joins to at most `leaders` rows, so the cost is linear in the input size. A pair of
    two leaders is computed once and reported in both directions.
    """
    trade_counts_df = (
        klines_df.where(F.col("bar_interval") == "1h")
        .groupBy(INSTRUMENT_KEY)
        .agg(null_to_zero(F.sum("trade_count")).alias("trades"))
    )
    leaders_df = top_n_per_key(
        trade_counts_df, ["trade_type"], [F.desc("trades"), "symbol"], leaders, "rank"
    )
    returns_df = checkpoint(
        adaptive_join(
            _log_returns(klines_df), leaders_df.drop("trades"), INSTRUMENT_KEY, "left"
        )
    )
    is_leader = F.col("rank").isNotNull()
    leader_returns_df = returns_df.where(is_leader).selectExpr(
        "trade_type", "ts_event", "symbol AS leader", "log_return AS leader_return"
    )
    pairs_df = (
        returns_df.join(leader_returns_df, ["ts_event", "trade_type"])
        .where(~is_leader | (F.col("leader") < F.col("symbol")))
        .groupBy("trade_type", "leader", "symbol", "rank")
        .agg(
            F.count("*").alias("hours"),
            safe_corr("leader_return", "log_return").alias("correlation"),
        )
        .where(F.col("hours") >= min_hours)
    )
    directions = F.stack(
        F.lit(2), "leader", "symbol", F.lit(True), "symbol", "leader", is_leader
    )
    return (
        pairs_df.select(
            "trade_type",
            directions.alias("leader", "symbol", "wanted"),
            "hours",
            "correlation",
        )
        .where("wanted")
        .drop("wanted")
    )


def _log_returns(klines_df: DataFrame) -> DataFrame:
    returns_df = with_bounded_window_columns(
        hourly_closes(klines_df),
        INSTRUMENT_KEY,
        "ts_event",
        lambda window: {
            "log_return": F.log(
                F.col("close") / value_at_offset("close", window, -HOUR)
            )
        },
        block=8 * DAY,
        before=HOUR,
    )
    return returns_df.drop("close").where(F.col("log_return").isNotNull())
