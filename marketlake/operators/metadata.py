"""Build and validate the symbol and venue dimension tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from marketlake.functions.columns import null_to_zero
from marketlake.functions.epochs import DAY_MS, floor_div, to_epoch_ms
from marketlake.markets import EXCHANGE, MARKETS, STORED_TYPES, create_markets_df
from marketlake.operators.ordering import (
    first_per_key,
    desc_nulls_last_order,
    merge_runs,
    pair_consecutive_rows,
)
from marketlake.operators.symbols import parse_symbols
from marketlake.schemas import INSTRUMENT_KEY, SYMBOLS, VENUES, conform_to_schema
from marketlake.sources.responses import ENTRY_ID

METADATA_TTL = timedelta(hours=1)


def symbols_from_names(names: DataFrame, as_of: datetime) -> DataFrame:
    """Infer symbol rows from distinct market and symbol names, dropping unparseable names."""
    constants = {
        "exchange": F.lit(EXCHANGE),
        "source": F.lit("archive"),
        "status": F.lit("trading"),
        "fetched_at": F.lit(to_epoch_ms(as_of)),
    }
    parsed = parse_symbols(names).where(F.col("quote_asset").isNotNull())
    return conform_to_schema(parsed.withColumns(constants), SYMBOLS)


def symbols_from_instruments(instruments: DataFrame) -> DataFrame:
    """Build symbol rows from the latest record of each instrument.

    The API does not provide `is_leverage` or `is_stable_pair`, so both are set to false.
    """
    constants = {
        "exchange": F.lit(EXCHANGE),
        "source": F.lit("api"),
        "is_leverage": F.lit(False),
        "is_stable_pair": F.lit(False),
    }
    return conform_to_schema(
        _get_latest_instruments(instruments).withColumns(constants), SYMBOLS
    )


def build_venues(catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Build one venue row per market, with its count of distinct symbols in the catalog."""
    counts = _group_by_market(catalog.select(INSTRUMENT_KEY)).agg(
        F.count_distinct("symbol").alias("symbol_count")
    )
    venue_columns = {
        "venue": F.concat(F.lit(f"{EXCHANGE}_"), "trade_type"),
        "exchange": F.lit(EXCHANGE),
        "source": F.lit("archive"),
        "data_types": F.lit(",".join(STORED_TYPES)),
        "fetched_at": F.lit(to_epoch_ms(as_of)),
    }
    return conform_to_schema(counts.withColumns(venue_columns), VENUES)


def catalog_freshness(
    catalog: DataFrame, as_of: datetime, ttl: timedelta = METADATA_TTL
) -> DataFrame:
    """Return the age of each market's latest symbol row and whether it exceeds `ttl`."""
    age_ms = F.lit(to_epoch_ms(as_of)) - F.col("last_fetched_at")
    return (
        _group_by_market(catalog.select("trade_type", "fetched_at"))
        .agg(null_to_zero(F.max("fetched_at")).alias("last_fetched_at"))
        .withColumns(
            {"age_ms": age_ms, "is_stale": age_ms > ttl // timedelta(milliseconds=1)}
        )
    )


def audit_symbol_parsing(instruments: DataFrame) -> DataFrame:
    """Compare the assets parsed from each symbol name with those reported by the exchange."""
    base = F.col("base_asset")
    quote = F.col("quote_asset")
    with_assets = instruments.where(
        F.col("trade_type").isin(*MARKETS) & (base != "") & (quote != "")
    )
    api_assets = _get_latest_instruments(with_assets).select(
        *INSTRUMENT_KEY, base.alias("api_base"), quote.alias("api_quote")
    )
    verdict = (
        F.when(base.isNull(), "unparsed")
        .when((base == F.col("api_base")) & (quote == F.col("api_quote")), "agree")
        .otherwise("differ")
    )
    return parse_symbols(api_assets).select(
        *api_assets.columns,
        base.alias("inferred_base"),
        quote.alias("inferred_quote"),
        verdict.alias("verdict"),
    )


def status_history(instruments: DataFrame) -> DataFrame:
    """Build each symbol's status history as SCD Type 2 rows.

    Consecutive observations of the same status form one row, valid until the next status change.
    """
    observations = first_per_key(
        instruments,
        ["symbol", "trade_type", "fetched_at"],
        desc_nulls_last_order(*ENTRY_ID),
    ).select(
        *INSTRUMENT_KEY,
        F.upper("status").alias("status"),
        F.col("fetched_at").alias("first"),
        F.col("fetched_at").alias("last"),
        F.lit(1).alias("count"),
    )
    day = floor_div("first", DAY_MS)
    runs = merge_runs(
        observations,
        INSTRUMENT_KEY,
        day,
        breaks=lambda previous: previous["status"] != F.col("status"),
        state=["status"],
    )
    return pair_consecutive_rows(
        runs, INSTRUMENT_KEY, "first", [day], keep=F.lit(True)
    ).select(
        *INSTRUMENT_KEY,
        F.col("first").alias("valid_from"),
        F.col("next").alias("valid_to"),
        "status",
        F.col("count").alias("observations"),
    )


def _get_latest_instruments(instruments: DataFrame) -> DataFrame:
    order = desc_nulls_last_order("fetched_at", *ENTRY_ID)
    return first_per_key(instruments, ["symbol", "trade_type"], order)


def _group_by_market(rows: DataFrame) -> GroupedData:
    """Group by market, including supported markets with no rows and excluding unsupported ones."""
    supported = rows.where(F.col("trade_type").isin(*MARKETS))
    padded = supported.unionByName(
        create_markets_df(rows.sparkSession), allowMissingColumns=True
    )
    return padded.groupBy("trade_type")
