"""Prefix filtering: bucket candidate near-duplicate lines by their rarest shingles.

Lines generated from the same template collide in MinHash bands even when they are not similar.
With shingles in a global order, rarest first, two similar lines overlap enough that their first
shared shingle falls in the prefix of both, while template shingles sort last. Joining on prefix
shingles alone therefore finds every similar pair. This is the prefix and positional filter from
Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.arrays import run_start_mask, segment_ids
from marketlake.llm.frames import (
    BLOCK_BYTES,
    Batches,
    iter_blocks,
    map_batches,
    settled,
)
from marketlake.llm.minhash import LineSimilarity, shingle_hashes
from marketlake.operators.joins import adaptive_join

_SHINGLES_SCHEMA = "hash long, size long, shingle long"

# Prevents floating-point rounding from excluding a pair that is exactly at the threshold.
_EPSILON = 1e-6


def prefix_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return (`bucket`, `hash`) rows such that any two similar lines share a bucket.

    `lines` must have one row per distinct `line`, with its `hash`. Each bucket is identified by the
    hash of its shortest line. Lines that cannot be similar to any other line are omitted.
    """
    size, remaining = F.col("size"), F.col("rest")

    def can_reach_threshold(other_size: Column) -> Column:
        min_overlap = (
            similarity.threshold / (1 + similarity.threshold) * (size + other_size)
        )
        return remaining + _EPSILON >= min_overlap

    ranked_df = _rank_shingles_by_rarity(lines, similarity.shingle_size)
    prefix_df = settled(
        ranked_df.where(can_reach_threshold(similarity.threshold * size))
    ).rows
    # In the shorter line of a similar pair, the first shared shingle also satisfies the stricter
    # overlap bound for a line of equal size.
    representatives_df = prefix_df.groupBy("shingle").agg(
        F.min(F.when(can_reach_threshold(size), F.struct("size", "hash"))).alias(
            "host"
        ),
        F.count("*").alias("lines"),
    )
    joined_df = adaptive_join(
        prefix_df,
        settled(representatives_df.where("host IS NOT NULL AND lines > 1")),
        ["shingle"],
    )
    candidates_df = joined_df.where("hash != host.hash").where(
        can_reach_threshold(F.col("host.size"))
    )
    member_hash = F.explode(F.array("hash", "host.hash")).alias("hash")
    return candidates_df.select(
        F.col("host.hash").alias("bucket"), member_hash
    ).distinct()


def _rank_shingles_by_rarity(lines: DataFrame, shingle_size: int) -> DataFrame:
    """Return one row per distinct shingle of each line, ranked by rarity.

    `size` is the line's number of distinct shingles, and `rest` is the number at or after this
    shingle in rarest-first order.
    """
    extract_shingles = partial(_distinct_shingles, shingle_size=shingle_size)
    shingles_df = map_batches(
        lines.select("hash", "line"), extract_shingles, _SHINGLES_SCHEMA
    )
    shared_counts = settled(shingles_df.groupBy("shingle").count().where("count > 1"))
    frequency_window = Window.partitionBy("hash").orderBy(
        F.desc_nulls_last("count"), "shingle"
    )
    counted_df = adaptive_join(shingles_df, shared_counts, ["shingle"], "left")
    return counted_df.withColumn("rest", F.row_number().over(frequency_window)).drop(
        "count"
    )


def _distinct_shingles(batches: Batches, shingle_size: int) -> Iterator[list]:
    for block in iter_blocks(batches, "line", BLOCK_BYTES // 4):
        shingles = shingle_hashes(block["line"], shingle_size)
        line_idx = segment_ids(shingles.sizes)
        sorted_hashes = shingles.values[np.lexsort([shingles.values, line_idx])].view(
            np.int64
        )
        is_first = run_start_mask(line_idx, sorted_hashes)
        line_idx = line_idx[is_first]
        yield [
            block["hash"].to_numpy()[line_idx],
            np.bincount(line_idx)[line_idx],
            sorted_hashes[is_first],
        ]
