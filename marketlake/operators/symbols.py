"""Parse symbol names into base and quote assets, and filter symbols by the parsed attributes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import prevent_pushdown, lookup
from marketlake.functions.text import regexp_extract_or_null, normalize_symbol
from marketlake.markets import CONTRACT_TYPES, require_one_of
from marketlake.schemas import INSTRUMENT_KEY

# Valid quote assets for spot and quote-settled symbols.
QUOTE_ASSETS = """
    AEUR ARS AUD BIDR BKRW BNB BRL BTC BUSD BVND COP CZK DAI DOGE DOT ETH EUR EURI FDUSD GBP GYEN
    IDR IDRT JPY MXN NGN PAX PLN RLUSD RON RUB SOL TRX TRY TUSD U UAH USD USD1 USDC USDP USDS
    USDSOLD USDT UST VAI XRP ZAR
""".split()

# Pairs for which the longest suffix match picks the wrong quote, as correct quote -> base assets.
SHORTER_QUOTE_BASES = {
    "EUR": ("ADA", "ENA", "GALA", "LUNA", "THETA"),
    "IDR": ("ARB", "BNB"),
    "USD": ("BNB", "USDT"),
}

# Assets pegged to a currency.
STABLECOINS = """
    AEUR BIDR BKRW BUSD BVND DAI EURI FDUSD GYEN IDRT PAX RLUSD SUSD TUSD U USD1 USDC USDP USDS
    USDSB USDSOLD USDT UST VAI
""".split()

# Suffixes of leveraged tokens, and the ordinary assets that happen to share them.
LEVERAGED_SUFFIXES = ("UP", "DOWN", "BULL", "BEAR")
NOT_LEVERAGED = ("JUP", "SYRUP")

# Quote assets recognized by the market-agnostic heuristic.
COMMON_QUOTES = (
    "AUD BNB BTC BUSD CAD DAI ETH EUR GBP JPY SUSD TUSD USD USDC USDT".split()
)


def parse_symbols(symbols: DataFrame) -> DataFrame:
    """Parse each `symbol` according to the naming rules of its `trade_type`.

    Adds `base_asset`, `quote_asset`, `contract_type` ('' for spot), `is_leverage` and
    `is_stable_pair`. The assets are null if the name cannot be parsed.
    """
    market = F.col("trade_type")
    name = F.col("_name")
    pair = F.col("_pair")
    base = F.col("base_asset")
    quote = F.col("quote_asset")
    is_spot = market == "spot"
    is_um = market == "um"
    is_cm = market == "cm"

    parsed_pair = (
        F.when(is_spot, name)
        .when(is_um, F.substring_index(name, "_", 1))
        .when(is_cm, regexp_extract_or_null(name, r"^([^_]+USD)_(?:PERP|[0-9]+)\z"))
    )
    quote_overrides = {
        b + q: q for q, bases in SHORTER_QUOTE_BASES.items() for b in bases
    }
    matched_quote = F.coalesce(
        lookup(quote_overrides, pair), _longest_suffix(pair, QUOTE_ASSETS, 1)
    )
    quote_suffix = F.when(is_cm, F.right(pair, F.lit(3))).otherwise(matched_quote)
    is_delivery = F.when(is_um, name.contains("_")).otherwise(~name.endswith("_PERP"))
    is_leveraged = base.rlike(rf"(?:{'|'.join(LEVERAGED_SUFFIXES)})\z") & ~base.isin(
        *NOT_LEVERAGED
    )
    return (
        symbols.withColumn(
            "_name", F.regexp_replace("symbol", r"_?SETTLED[0-9]*\z", "")
        )
        .withColumn("_pair", parsed_pair)
        .withColumn("_quote", prevent_pushdown(quote_suffix))
        .withColumn("base_asset", _strip_suffix(pair, "_quote"))
        .withColumn("quote_asset", F.col("_quote"))
        .withColumns(
            {
                "contract_type": F.when(is_spot, "")
                .when(is_delivery, "delivery")
                .otherwise("perpetual"),
                "is_leverage": is_spot & is_leveraged,
                "is_stable_pair": ~is_cm
                & base.isin(STABLECOINS)
                & quote.isin(STABLECOINS),
            }
        )
        .drop("_name", "_pair", "_quote")
    )


def parse_symbols_heuristically(symbols: DataFrame) -> DataFrame:
    """Parse each distinct `symbol` using a market-agnostic heuristic.

    `method` is 'suffix' if a common quote asset matches, 'length' if a seven-character name was
    split into a three-character base and a four-character quote, and 'none' otherwise.
    """
    pair, suffix = F.col("rest"), F.col("suffix")
    has_seven_chars = F.length(pair) == 7
    quote = F.coalesce(suffix, F.when(has_seven_chars, F.right(pair, F.lit(4))))
    method = (
        F.when(suffix.isNotNull(), "suffix")
        .when(has_seven_chars, "length")
        .otherwise("none")
    )
    return (
        symbols.select("symbol")
        .where(F.col("symbol").isNotNull())
        .distinct()
        .withColumn("rest", F.regexp_replace("symbol", r"_[^_]*\z", ""))
        .withColumn("suffix", _longest_suffix(pair, COMMON_QUOTES, 2))
        .select(
            "symbol",
            _strip_suffix(pair, quote).alias("base_asset"),
            quote.alias("quote_asset"),
            method.alias("method"),
        )
    )


def add_unified_names(symbols: DataFrame) -> DataFrame:
    """Return the cross-venue `unified` name for each distinct market and normalized symbol.

    The format is BASE/QUOTE, followed for futures by a colon and the settlement asset.
    """
    normalized = symbols.select(
        "trade_type", normalize_symbol("symbol").alias("symbol")
    )
    market = F.col("trade_type")
    base = F.col("base_asset")
    quote = F.col("quote_asset")
    settlement_asset = F.when(market == "um", quote).when(market == "cm", base)
    pair = F.concat("base_asset", F.lit("/"), "quote_asset")
    unified = F.when(pair.isNotNull(), F.concat_ws(":", pair, settlement_asset))
    distinct_symbols = normalized.distinct().where(F.col("symbol") != "")
    return parse_symbols(distinct_symbols).select(
        *INSTRUMENT_KEY, unified.alias("unified")
    )


def _longest_suffix(
    name: Column, suffixes: Sequence[str], min_prefix_length: int
) -> Column:
    return regexp_extract_or_null(
        name, rf"(?s)^.{{{min_prefix_length},}}?({'|'.join(suffixes)})\z"
    )


def _strip_suffix(name: Column, suffix: Column | str) -> Column:
    return F.left(name, F.length(name) - F.length(suffix))


@dataclass(frozen=True)
class SymbolFilter:
    """Criteria for selecting symbols. Options left at their default exclude nothing."""

    quotes: Sequence[str] = ()
    contract_type: str | None = None
    exclude_leveraged: bool = False
    exclude_stable_pairs: bool = False

    def __post_init__(self) -> None:
        require_one_of("contract type", self.contract_type, (None, *CONTRACT_TYPES))

    def matches(self, market: str | None = None) -> Column:
        """Build the filter predicate over the parsed symbol columns. Null flags count as false.

        If `market` is given, options that do not apply to it are ignored: spot has no contract
        types, and base-settled futures all have the same quote.
        """
        conditions = [F.lit(True)]
        if self.quotes and market != "cm":
            conditions.append(
                F.col("quote_asset").isin([quote.upper() for quote in self.quotes])
            )
        if self.contract_type and market != "spot":
            conditions.append(F.col("contract_type") == self.contract_type)
        if self.exclude_leveraged:
            conditions.append(~F.col("is_leverage").eqNullSafe(True))
        if self.exclude_stable_pairs:
            conditions.append(~F.col("is_stable_pair").eqNullSafe(True))
        return reduce(and_, conditions)


PLAIN_USDT = SymbolFilter(
    ["USDT"], "perpetual", exclude_leveraged=True, exclude_stable_pairs=True
)


def classify_symbols(symbols: DataFrame, symbol_filter: SymbolFilter) -> DataFrame:
    """Parse the symbols and add `status`: 'unmatched', 'filtered_out' or 'matched'."""
    market = F.col("trade_type")
    matches_filter = (
        F.when(market == "spot", symbol_filter.matches("spot"))
        .when(market == "um", symbol_filter.matches("um"))
        .otherwise(symbol_filter.matches("cm"))
    )
    status = (
        F.when(F.col("base_asset").isNull(), "unmatched")
        .when(matches_filter, "matched")
        .otherwise("filtered_out")
    )
    return parse_symbols(symbols).withColumn("status", status)


def filter_catalog(
    catalog: DataFrame, market_filters: Mapping[str, SymbolFilter]
) -> DataFrame:
    """Return catalog symbols that match their market's filter. Every option applies in every market."""
    market = F.col("trade_type")
    conditions = (
        (market == name) & symbol_filter.matches()
        for name, symbol_filter in market_filters.items()
    )
    return catalog.where(reduce(or_, conditions, F.lit(False)))
