"""Discover available symbols and files, and maintain the related dimension tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import paths
from marketlake.markets import (
    SELECT_ALL,
    FREQUENCIES,
    MARKETS,
    Selection,
    require_one_of,
)
from marketlake.operators import listings, metadata
from marketlake.operators.symbols import SymbolFilter, classify_symbols, filter_catalog
from marketlake.plans.reporting import count_by_value, checkpoint_and_log
from marketlake.schemas import FILES
from marketlake.sources import responses
from marketlake.sources.listings import fetch_pages
from marketlake.sources.web import HttpGetter
from marketlake.storage.lake import Lake


def list_symbols(
    pages: DataFrame,
    markets: Sequence[str] = MARKETS,
    frequency: str = "daily",
    data_type: str = "klines",
    wanted: SymbolFilter = SymbolFilter(),
) -> DataFrame:
    """Return the bucket's symbols, parsed into assets, with a `status` from the `wanted` filter."""
    symbols_df = classify_symbols(
        listings.listed_symbols(pages, markets, frequency, data_type), wanted
    )
    status_counts = count_by_value("status", ["matched", "filtered_out", "unmatched"])
    return checkpoint_and_log("list symbols", symbols_df, status_counts)


def list_files(
    pages: DataFrame, selection: Selection = SELECT_ALL, only: str | None = "data"
) -> DataFrame:
    """Return the published files of the selected series, plus an error row per failed listing."""
    files_df = listings.format_file_report(
        listings.listed_files(pages, selection), only
    )
    return checkpoint_and_log(
        "list files", files_df, count_by_value("status", ["listed", "error"])
    )


class BucketListing(NamedTuple):
    """The bucket's downloadable files and the series whose listing failed."""

    files: DataFrame
    unlisted: DataFrame


@dataclass(frozen=True)
class WebBucket:
    """The archive bucket served over HTTP, with separate listing and download URLs."""

    listing_url: str
    download_url: str
    get: HttpGetter | None = None

    def symbol_pages(self, spark: SparkSession, selection: Selection) -> DataFrame:
        """Fetch the symbol listing pages for the selected data type and for daily candles."""
        markets = selection.markets
        folders = listings.data_type_folders(
            markets, selection.frequency, selection.data_type
        )
        folders |= listings.data_type_folders(markets, "daily", "klines")
        prefixes_df = spark.range(1).select(
            F.explode(F.lit(list(folders))).alias("prefix")
        )
        return fetch_pages(prefixes_df, self.listing_url, self.get)

    def file_pages(self, spark: SparkSession, selection: Selection) -> DataFrame:
        """Fetch the file listing pages of the selected series, discovering symbols if unspecified."""
        require_one_of("frequency", selection.frequency, FREQUENCIES)
        if not selection.names_symbols:
            listing_args = (selection.markets, selection.frequency, selection.data_type)
            symbols_df = listings.listed_symbols(
                self.symbol_pages(spark, selection), *listing_args
            )
            selection = replace(selection, among=symbols_df)
        series_df = selection.series(spark).withColumn(
            "frequency", F.lit(selection.frequency)
        )
        prefixes_df = series_df.select(paths.series_folder().alias("prefix"))
        return fetch_pages(prefixes_df, self.listing_url, self.get)

    def list(self, spark: SparkSession, selection: Selection) -> BucketListing:
        """List the files of the selected series. A failed listing does not affect other series."""
        listing_df = listings.listed_files(self.file_pages(spark, selection))
        listing_df = checkpoint_and_log(
            "list bucket", listing_df, count_by_value("status", ["listed", "error"])
        )
        has_error = F.col("status") == "error"
        series_columns = paths.parse_series_columns(paths.split_archive_path("prefix"))
        return BucketListing(
            files=listing_df.where(~has_error).select(
                *FILES, F.lit(self.download_url).alias("root")
            ),
            unlisted=listing_df.where(has_error)
            .withColumns(series_columns)
            .select(*series_columns),
        )


def save_dimension(
    lake: Lake, name: str, df: DataFrame, only_if_empty: bool = False
) -> None:
    """Overwrite a dimension table's rows for the markets in `df`, optionally only if it is empty."""
    table = lake.table(name)
    if not only_if_empty or table.read().isEmpty():
        table.replace(df, ["trade_type"])


def refresh_symbols_from_archive(
    pages: DataFrame,
    lake: Lake,
    as_of: datetime,
    markets: Sequence[str] = MARKETS,
    only_if_empty: bool = False,
) -> None:
    """Rebuild the markets' symbols from the archive listing, skipping markets with none listed."""
    symbols_df = metadata.symbols_from_names(
        listings.listed_symbols(pages, markets), as_of
    )
    save_dimension(lake, "symbols", symbols_df, only_if_empty)


def refresh_symbols_from_api(
    exchange_info: DataFrame,
    lake: Lake,
    markets: Sequence[str] | None = None,
    allowed: Sequence[str] | None = None,
) -> None:
    """Rebuild the markets' symbols from exchange info, optionally limited to `allowed` symbols."""
    if markets is not None:
        exchange_info = exchange_info.where(F.col("trade_type").isin(*markets))
    instruments_df = Selection(symbols=allowed).apply(
        responses.decode_instruments(exchange_info)
    )
    save_dimension(lake, "symbols", metadata.symbols_from_instruments(instruments_df))


def refresh_venues(lake: Lake, as_of: datetime, only_if_empty: bool = False) -> None:
    """Rebuild the venues dimension from the stored symbols."""
    venues_df = metadata.build_venues(lake.table("symbols").read(), as_of)
    save_dimension(lake, "venues", venues_df, only_if_empty)


def look_up_symbols(
    fetch_market_pages: Callable[[Sequence[str]], DataFrame],
    lake: Lake,
    as_of: datetime,
    filters_by_market: Mapping[str, SymbolFilter],
    ttl: timedelta = metadata.METADATA_TTL,
) -> DataFrame:
    """Return the stored symbols that match their market's filter, with a `refreshed` flag.

    Markets with no symbols, or only symbols older than `ttl`, are first rebuilt from the listing
    pages returned by `fetch_market_pages`. A market with no valid listed symbols keeps its rows.
    """
    table = lake.table("symbols")
    refreshed_markets = []
    table.recover()
    stale_df = metadata.catalog_freshness(table.read(), as_of, ttl).where("is_stale")
    if stale_markets := [
        row.trade_type
        for row in stale_df.collect()
        if row.trade_type in filters_by_market
    ]:
        symbol_names_df = listings.listed_symbols(
            fetch_market_pages(stale_markets), stale_markets
        )
        batch = table.freeze(metadata.symbols_from_names(symbol_names_df, as_of))
        if refreshed_markets := [
            row[0] for row in batch.rows.select("trade_type").distinct().collect()
        ]:
            table.upsert(batch, ["trade_type"])
            venues_df = metadata.build_venues(table.read(), as_of)
            save_dimension(
                lake,
                "venues",
                venues_df.where(F.col("trade_type").isin(*refreshed_markets)),
            )
    matched_df = filter_catalog(table.read(), filters_by_market)
    return matched_df.withColumn(
        "refreshed", F.col("trade_type").isin(*refreshed_markets)
    )
