from marketlake.markets import Selection
from marketlake.operators import listings
from marketlake.operators.listing_walks import trace_pagination
from marketlake.plans import discovery
from marketlake.sources.listings import decode_pages
from tests.builders import listing, pages
from tests.comparing import rows_of


def test_only_well_formed_listings_are_valid(spark):
    valid_xml = listing(prefixes=["a/"])
    # The malformed pages are synthetic.
    validity_by_body = {
        valid_xml: True,
        f'<?xml version="1.0"?>\n<!-- note -->{valid_xml}\n': True,
        f"\ufeff<!DOCTYPE ListBucketResult>{valid_xml}": True,
        "<ListBucketResult/>": True,
        valid_xml[:-3]: False,
        valid_xml + valid_xml: False,
        valid_xml.replace("</Prefix>", "</Prefi>"): False,
        valid_xml.replace("a/", "a&b/"): False,
        valid_xml.replace("ListBucketResult", "Error"): False,
        None: False,
    }
    decoded_df = decode_pages(
        pages(spark, [{"body": body} for body in validity_by_body])
    )
    assert rows_of(decoded_df, "page_id", "is_good") == list(
        enumerate(validity_by_body.values())
    )


def test_next_marker_falls_back_to_last_prefix_then_last_key(spark):
    files = {"k2": 5, "k&amp;1": "x"}
    bodies = [
        listing(files, ["p2", "p1"], True, "next"),
        listing(files, ["p2", "p1"], True),
        listing(files, [], True),
        listing(files, ["p1"], False, "next"),
    ]
    summaries_df = listings.summarize_pages(
        pages(spark, [{"body": body} for body in bodies])
    )
    actual = rows_of(summaries_df, "page_id", "total_bytes", "next_marker")
    assert actual == [(0, 5, "next"), (1, 5, "p1"), (2, 5, "k&1"), (3, 5, None)]


def test_failed_prefix_listing_does_not_affect_other_prefixes(spark):
    ok_prefix = "data/spot/daily/trades/A/"
    failed_prefix = "data/spot/daily/trades/B/"
    pages_df = pages(
        spark,
        [
            {
                "prefix": ok_prefix,
                "listing_id": 0,
                "body": listing({f"{ok_prefix}old.zip": 1}),
            },
            {"prefix": ok_prefix, "status": 503},
            {
                "prefix": ok_prefix,
                "body": listing(
                    {f"{ok_prefix}a.zip": 7, f"{ok_prefix}a.zip.CHECKSUM": 8}
                ),
            },
            {
                "prefix": failed_prefix,
                "body": listing({f"{failed_prefix}b.zip": 1}, truncated=True),
            },
            {
                "prefix": failed_prefix,
                "marker": f"{failed_prefix}b.zip",
                "status": None,
            },
        ],
    )
    assert rows_of(discovery.list_files(pages_df)) == [
        (ok_prefix, "A/a.zip", "listed", 7, "2024-01-09T03:04:05Z"),
        (failed_prefix, "", "error", None, None),
    ]
    sidecars_df = discovery.list_files(
        pages_df, Selection(symbols=["A"]), only="sidecars"
    )
    assert rows_of(sidecars_df, "relative_path") == [("A/a.zip.CHECKSUM",)]


def test_pagination_is_broken_by_missing_page_or_cycle(spark):
    markers = [None, *(f"m{i}" for i in range(1, 12))]
    links_by_listing = {
        1: list(zip(markers, [*markers[1:], None])),
        2: [(None, "a"), ("a", "b"), ("b", "c"), ("c", "a"), ("unreached", None)],
        3: [(None, "lost"), ("later", None)],
        4: [("no start", None)],
    }
    rows = [
        {
            "listing_id": listing_id,
            "marker": marker,
            "body": listing({"k": 1}, [], bool(next_marker), next_marker or ""),
        }
        for listing_id, links in links_by_listing.items()
        for marker, next_marker in links
    ]
    pages_df = pages(spark, [*rows, {"listing_id": 5, "status": 503}])
    traces_df = trace_pagination(pages_df).drop("prefix")
    assert sorted(map(tuple, traces_df.collect())) == [
        (1, "complete", 12, 12, 0, None),
        (2, "broken", 4, 4, 1, "a"),
        (3, "broken", 1, 1, 1, "lost"),
        (4, "broken", 0, 0, 1, None),
        (5, "broken", 0, 0, 0, None),
    ]
