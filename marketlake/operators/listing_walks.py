"""Validate that paginated bucket listings are complete.

The pages of a listing form a linked list. It is traversed with pointer doubling, so the number of
joins is logarithmic in the number of pages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import null_to_zero
from marketlake.operators.ordering import first_per_key, desc_nulls_last_order
from marketlake.session import checkpoint, observe_row_count
from marketlake.sources.listings import decode_pages

LISTING_KEY = ["listing_id", "prefix"]

# A page's address is its marker prefixed with '/', which reserves '' for the first page.
_START_MARKER = ""


def trace_pagination(pages: DataFrame) -> DataFrame:
    """Return each listing's pagination status ('complete' or 'broken') and progress.

    If a marker has several valid pages, the latest is used. A listing is broken if the next page is
    missing or was already visited; `resume_marker` is the marker to retry from.
    """
    pages_with_steps = _assign_page_steps(checkpoint(_links(pages)))
    is_visited = F.col("step").isNotNull()
    listing_stats = pages_with_steps.groupBy(LISTING_KEY).agg(
        F.count("step").alias("pages_followed"),
        null_to_zero(F.sum(F.when(is_visited, F.col("entries")))).alias("entry_count"),
        F.count_if(F.col("is_good") & ~is_visited).alias("pages_unreached"),
        F.max_by("is_truncated", "step").alias("ends_truncated"),
        F.max_by("next", "step").alias("ends_at"),
    )
    return listing_stats.select(
        *LISTING_KEY,
        F.when(~F.col("ends_truncated"), "complete")
        .otherwise("broken")
        .alias("status"),
        "pages_followed",
        "entry_count",
        "pages_unreached",
        F.substr("ends_at", F.lit(2)).alias("resume_marker"),
    )


def _links(pages: DataFrame) -> DataFrame:
    """Return one page per marker, with its `address` (null if invalid) and the `next` address."""
    decoded = decode_pages(pages).select(
        *LISTING_KEY,
        "marker",
        "page_id",
        "is_good",
        "is_truncated",
        F.concat(F.lit("/"), "next_marker").alias("next"),
        (F.array_size("files") + F.array_size("prefixes")).alias("entries"),
    )
    deduped = first_per_key(
        decoded, [*LISTING_KEY, "marker"], desc_nulls_last_order("is_good", "page_id")
    )
    address = F.coalesce(F.concat(F.lit("/"), "marker"), F.lit(_START_MARKER))
    return deduped.withColumn("address", F.when(F.col("is_good"), address)).drop(
        "marker", "page_id"
    )


def _assign_page_steps(links: DataFrame) -> DataFrame:
    """Add `step`, each page's distance from the first page, or null if it is unreachable.

    Each page points to the page `stride` steps ahead. Every iteration propagates `step` along these
    pointers and doubles the stride, stopping once it reaches fewer than `stride` new pages.
    """
    page_key, stride = [*LISTING_KEY, "address"], 1
    first_step = F.when(F.col("address") == _START_MARKER, 0).cast("bigint")
    state = links.withColumns({"ahead": F.col("next"), "step": first_step})
    while True:
        propagated_steps = (
            state.dropna(subset=["step", "ahead"])
            .groupBy(*LISTING_KEY, F.col("ahead").alias("address"))
            .agg((F.min("step") + stride).alias("arrival"))
        )
        next_pointers = state.selectExpr(
            *LISTING_KEY, "address AS ahead", "ahead AS twice_ahead"
        )
        next_state = (
            state.join(propagated_steps, page_key, "left")
            .join(next_pointers, [*LISTING_KEY, "ahead"], "left")
            .selectExpr(
                *links.columns,
                "twice_ahead AS ahead",
                "coalesce(step, arrival) AS step",
            )
        )
        next_state, observation = observe_row_count(
            next_state, F.max("step").alias("farthest")
        )
        state, stride = checkpoint(next_state), stride * 2
        if observation.get["farthest"] != stride - 1:
            return state.drop("ahead")
