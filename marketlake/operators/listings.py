"""Extract the archive's symbols and files from recorded bucket listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import paths
from marketlake.functions.columns import lookup, or_blank, null_to_zero
from marketlake.functions.epochs import format_iso_seconds, parse_instant
from marketlake.functions.text import as_integer, regexp_extract_or_null
from marketlake.markets import (
    DATA_TYPES,
    SELECT_ALL,
    FREQUENCIES,
    MARKET_FOLDERS,
    MARKETS,
    Selection,
    require_one_of,
)
from marketlake.operators.joins import adaptive_join
from marketlake.operators.ordering import first_per_key, desc_nulls_last_order
from marketlake.session import checkpoint, checkpoint_and_count
from marketlake.sources.listings import decode_pages


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return each page's validity, entry counts, total file size and pagination state."""
    total_bytes = F.aggregate(
        "files.Size",
        F.lit(0).cast("bigint"),
        lambda acc, size: acc + null_to_zero(as_integer(size)),
    )
    return decode_pages(pages).select(
        "page_id",
        "is_good",
        F.array_size("files").cast("bigint").alias("file_count"),
        F.array_size("prefixes").cast("bigint").alias("prefix_count"),
        total_bytes.alias("total_bytes"),
        "is_truncated",
        "next_marker",
    )


def data_type_folders(
    markets: Sequence[str], frequency: str, data_type: str
) -> dict[str, str]:
    """Map each data type folder (the parent of the symbol folders) to its market."""
    require_one_of("frequency", frequency, FREQUENCIES)
    require_one_of("data type", data_type, DATA_TYPES)
    for market in markets:
        require_one_of("market", market, MARKETS)
    return {f"data/{MARKET_FOLDERS[m]}/{frequency}/{data_type}/": m for m in markets}


def listed_symbols(
    pages: DataFrame,
    markets: Sequence[str] = MARKETS,
    frequency: str = "daily",
    data_type: str = "klines",
) -> DataFrame:
    """Return the distinct `trade_type` and `symbol` pairs that have a folder under `data_type`."""
    folders = data_type_folders(markets, frequency, data_type)
    return (
        decode_pages(pages.where(F.col("prefix").isin(*folders)))
        .select(
            lookup(folders, "prefix").alias("trade_type"),
            F.explode("prefixes").alias("child"),
        )
        .select(
            "trade_type",
            regexp_extract_or_null("child", r"([^/]++)/*+\z").alias("symbol"),
        )
        .dropna()
        .distinct()
    )


def listed_files(pages: DataFrame, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return the files in the latest listing of each selected series folder.

    Columns are `prefix`, `status`, `path`, `size` and `modified`. A listing is incomplete if any
    marker has no valid page; it yields a single 'error' row instead of its 'listed' rows.
    """
    folder_pages = pages.where(
        paths.matches_layout("prefix", paths.SERIES_FOLDER_PATTERN)
    )
    selected = selection.apply(
        folder_pages.withColumns(
            paths.parse_series_columns(paths.split_archive_path("prefix"))
        )
    )
    latest_listings = selected.groupBy("prefix").agg(
        F.max("listing_id").alias("listing_id")
    )
    latest_pages = checkpoint(
        decode_pages(
            adaptive_join(folder_pages, latest_listings, ["prefix", "listing_id"])
        ).select("prefix", "marker", "page_id", "is_good", "files")
    )
    failed_prefixes = checkpoint_and_count(
        latest_pages.groupBy("prefix", "marker")
        .agg(F.bool_or("is_good").alias("answered"))
        .where("NOT answered")
        .select("prefix", F.lit("error").alias("status"))
        .distinct()
    )
    entries = (
        adaptive_join(latest_pages, failed_prefixes, ["prefix"], "left")
        .where(F.col("status").isNull())
        .select("prefix", "page_id", F.posexplode("files").alias("position", "file"))
        .withColumn("path", F.col("file.Key"))
        .where(F.col("path").startswith(F.col("prefix")))
    )
    deduped = first_per_key(
        entries, ["path", "prefix"], desc_nulls_last_order("page_id", "position")
    )
    return deduped.select(
        "prefix",
        F.lit("listed").alias("status"),
        "path",
        as_integer("file.Size").alias("size"),
        parse_instant("file.LastModified").alias("modified"),
    ).unionByName(failed_prefixes.rows, allowMissingColumns=True)


def format_file_report(files: DataFrame, only: str | None = "data") -> DataFrame:
    """Format `listed_files` output for display.

    Paths start at the symbol folder, and timestamps are ISO strings with second precision. `only`
    filters to 'data' files or checksum 'sidecars'. Error rows are always included.
    """
    require_one_of("only", only, (None, "data", "sidecars"))
    if only:
        matches_type = F.col("path").endswith(paths.CHECKSUM_SUFFIX) == (
            only == "sidecars"
        )
        files = files.where(matches_type | (F.col("status") == "error"))
    return files.select(
        "prefix",
        or_blank(F.regexp_replace("path", paths.DATA_TYPE_FOLDER_PATTERN, "")).alias(
            "relative_path"
        ),
        "status",
        "size",
        F.concat(format_iso_seconds(F.unix_micros("modified")), F.lit("Z")).alias(
            "modified"
        ),
    )
