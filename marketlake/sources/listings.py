"""Fetch and parse the paginated XML bucket listings of the archive's prefixes and files."""

import time
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.functions.columns import blank_to_null, prevent_pushdown
from marketlake.schemas import LISTING_PAGES, conform_to_schema
from marketlake.session import checkpoint, get_task_count
from marketlake.sources.web import HttpGetter, with_retries

PAGE_SCHEMA = """
    IsTruncated string,
    NextMarker string,
    CommonPrefixes array<struct<Prefix: array<string>>>,
    Contents array<struct<Key: string, Size: string, LastModified: string>>,
    _malformed string
"""

_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_malformed",
}

# `from_xml` ignores the root element's name and any trailing content, so regexes validate both.
_XML_MISC_PATTERN = r"(?:\s++|<\?.*?\?>|<!--.*?-->)*+"
_XML_PROLOG_PATTERN = (
    rf"\uFEFF?{_XML_MISC_PATTERN}(?:<!DOCTYPE[^>]*>{_XML_MISC_PATTERN})?"
)
_LISTING_ROOT_PATTERN = rf"(?s)^{_XML_PROLOG_PATTERN}<ListBucketResult[\s/>]"
_TRAILING_CONTENT_PATTERN = (
    rf"(?s)<(?:/ListBucketResult\s*|ListBucketResult[^<>]*/)>(?!{_XML_MISC_PATTERN}\z)"
)

_FETCHED_PAGE_SCHEMA = pa.schema(
    {
        "listing_id": pa.int64(),
        "prefix": pa.string(),
        "marker": pa.string(),
        "fetched_at": pa.int64(),
        "status": pa.int32(),
        "body": pa.string(),
    }
)


def decode_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's `body` with its parsed fields and an `is_good` validity flag.

    A page is valid if it has status 200 and is a well-formed listing. Valid pages have `files` and
    child `prefixes` in document order, `is_truncated`, and the `next_marker` from which a truncated
    listing resumes. These columns are null for invalid pages.
    """
    body = F.col("body")
    is_listing = (
        (F.col("status") == 200)
        & body.rlike(_LISTING_ROOT_PATTERN)
        & ~body.rlike(_TRAILING_CONTENT_PATTERN)
    )
    xml = F.regexp_replace(body, r"^\uFEFF", "")
    page = F.when(is_listing, F.from_xml(xml, PAGE_SCHEMA, _XML_OPTIONS))

    is_valid = F.col("is_good")
    prefixes = F.flatten(F.array_compact("page.CommonPrefixes.Prefix"))
    is_truncated = F.col("page.IsTruncated").rlike(r"(?i)^true\z")
    next_marker = F.coalesce(
        blank_to_null("page.NextMarker"),
        F.try_element_at("prefixes", F.lit(-1)),
        F.try_element_at("files.Key", F.lit(-1)),
    )
    return (
        pages.withColumn("page", prevent_pushdown(page))
        .withColumn(
            "is_good", F.col("page").isNotNull() & F.col("page._malformed").isNull()
        )
        .withColumns(
            {
                "files": F.when(is_valid, F.coalesce("page.Contents", F.array())),
                "prefixes": F.when(is_valid, F.coalesce(prefixes, F.array())),
                "is_truncated": F.when(is_valid, is_truncated.eqNullSafe(True)),
            }
        )
        .withColumn("next_marker", F.when(F.col("is_truncated"), next_marker))
        .drop("page", "body")
    )


def fetch_pages(
    folders: DataFrame, bucket_url: str, http_get: HttpGetter | None = None
) -> DataFrame:
    """Fetch the listing of each `prefix` in `folders` over HTTP, returning one row per page.

    Prefixes are listed in parallel. Pages within a prefix are fetched sequentially, as each depends
    on the previous one. Pagination stops at the first invalid page, which is still recorded.
    """
    http_get = http_get or with_retries()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prefix in batch["prefix"].to_pylist():
                listing_id = time.time_ns()
                marker = None
                seen_markers = set()
                while marker not in seen_markers:
                    seen_markers.add(marker)
                    query = {"delimiter": "/", "prefix": prefix, "marker": marker or ""}
                    status, body = http_get(bucket_url, query)
                    page = (
                        listing_id,
                        prefix,
                        marker,
                        time.time_ns() // 10**6,
                        status,
                        body,
                    )
                    yield pa.record_batch(
                        [[value] for value in page], schema=_FETCHED_PAGE_SCHEMA
                    )
                    marker = _get_next_marker(body) if status == 200 else None

    prefixes = folders.select("prefix").repartition(
        get_task_count(folders.sparkSession), "prefix"
    )
    pages = prefixes.mapInArrow(
        fetch_partition, from_arrow_schema(_FETCHED_PAGE_SCHEMA)
    )
    pages_with_id = pages.withColumn("page_id", F.monotonically_increasing_id())
    return checkpoint(conform_to_schema(pages_with_id, LISTING_PAGES))


def _get_next_marker(body: str) -> str | None:
    """Return the pagination marker for the next page, using the same rule as `decode_pages`."""
    try:
        page = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return None
    if page.findtext("{*}IsTruncated", "").lower() != "true":
        return None
    xpaths = ("{*}NextMarker", "{*}CommonPrefixes/{*}Prefix", "{*}Contents/{*}Key")
    candidates = (
        elements[-1].text for xpath in xpaths if (elements := page.findall(xpath))
    )
    return next(filter(None, candidates), None)
