"""Queries for symbol discovery, metadata and name parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import metadata, routes, symbols
from marketlake.operators.ordering import add_row_numbers
from marketlake.operators.symbols import PLAIN_USDT, SymbolFilter
from marketlake.plans import discovery
from marketlake.queries.snapshot import AS_OF, Snapshot, read_table
from marketlake.schemas import INSTRUMENT_KEY
from marketlake.sources import responses

TRADING_UNIVERSE = {
    "spot": SymbolFilter(
        ["usdt", "fdusd"], exclude_leveraged=True, exclude_stable_pairs=True
    ),
    "um": PLAIN_USDT,
    "cm": SymbolFilter(["usd"], "delivery"),
}


def list_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return every listed symbol, classified as plain USDT, other or unparseable."""
    symbols_df = discovery.list_symbols(
        read_table(spark, folder, "listing_pages"), wanted=PLAIN_USDT
    )
    return symbols_df.select(*INSTRUMENT_KEY, "base_asset", "quote_asset", "status")


def refresh_symbols_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the symbol dimension from the bucket listing and return it."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("symbols")
    discovery.refresh_symbols_from_archive(snapshot.table("listing_pages"), lake, AS_OF)
    return lake.table("symbols").read()


def refresh_symbols_from_api(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the symbol dimension from the exchange's instrument metadata and return it."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lake("symbols")
    discovery.refresh_symbols_from_api(snapshot.table("api_responses"), lake)
    return lake.table("symbols").read()


def refresh_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the venue dimension from the stored symbols and return it."""
    lake = Snapshot(spark, folder).lake("symbols")
    discovery.refresh_venues(lake, AS_OF)
    return lake.table("venues").read()


def query_symbol_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored symbols in `TRADING_UNIVERSE`, numbered in name order within each market."""
    universe_df = symbols.filter_catalog(
        read_table(spark, folder, "symbol_catalog"), TRADING_UNIVERSE
    )
    numbered_df = add_row_numbers(
        universe_df.select(INSTRUMENT_KEY), ["trade_type"], ["symbol"]
    )
    return numbered_df.select("trade_type", "position", "symbol")


def lookup_symbols_with_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh markets whose stored symbols have expired; return the `TRADING_UNIVERSE` symbols."""
    snapshot = Snapshot(spark, folder)
    universe_df = discovery.look_up_symbols(
        lambda _: snapshot.table("listing_pages"),
        snapshot.lake("symbols"),
        AS_OF,
        TRADING_UNIVERSE,
    )
    output_columns = ["symbol", "fetched_at", "refreshed"]
    numbered_df = add_row_numbers(
        universe_df.select("trade_type", *output_columns),
        ["trade_type"],
        output_columns,
    )
    return numbered_df.select("trade_type", "position", *output_columns)


def metadata_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each market's stored symbols are more than an hour old."""
    return metadata.catalog_freshness(
        read_table(spark, folder, "symbol_catalog"), AS_OF
    )


def split_symbols_loose(spark: SparkSession, folder: str) -> DataFrame:
    """Parse catalog and vendor symbols using a market-agnostic heuristic."""
    return symbols.parse_symbols_heuristically(
        _get_all_symbols(Snapshot(spark, folder))
    )


def unify_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return catalog and vendor symbols with a unified name for matching across venues."""
    return symbols.add_unified_names(_get_all_symbols(Snapshot(spark, folder)))


def symbol_split_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare parsed base and quote assets with those reported by the exchange."""
    return metadata.audit_symbol_parsing(
        responses.decode_instruments(read_table(spark, folder, "api_responses"))
    )


def symbol_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's trading status history as validity intervals."""
    instruments_df = responses.decode_instruments(
        read_table(spark, folder, "api_responses")
    )
    return metadata.status_history(instruments_df)


def asset_conversion_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shortest conversion path from each asset to USDT through spot pairs."""
    return routes.find_conversion_routes(read_table(spark, folder, "symbol_catalog"))


def _get_all_symbols(snapshot: Snapshot) -> DataFrame:
    vendor_symbols_df = snapshot.table("external_ticks").select(
        F.lit("spot").alias("trade_type"), "symbol"
    )
    return (
        snapshot.table("symbol_catalog")
        .select(INSTRUMENT_KEY)
        .unionByName(vendor_symbols_df)
    )
