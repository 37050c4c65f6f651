"""Exact substring deduplication using a bucketed suffix array.

A suffix's *window* is its first `min_length` bytes. Its *anchor* (minimizer) is the minimum hash
over the window's substrings of a fixed, shorter length. Equal windows have equal anchors, so
suffixes can be bucketed by anchor and each bucket sorted independently. Anchors that occur only
once are skipped. Consecutive suffixes usually share an anchor and are shuffled as one *segment*.

Skewed buckets are salted into parts that are sorted separately. Each part then forwards its
distinct segments to another pass with longer, more selective anchors. Once anchors span the whole
window, each pass shrinks a bucket by a factor of the part size. No matches are lost across passes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    Ragged,
    run_start_mask,
    segment_ids,
    slice_by_size,
    ranges,
    run_offsets,
    mix64,
)
from marketlake.llm.components import explode_salts, salt_buckets
from marketlake.llm.frames import (
    DOCUMENT_KEY_COLS,
    Batches,
    repartition_and_sort,
    document_key,
    map_batches,
    checkpoint_with_metrics,
    settled,
    text_bytes,
    iter_group_batches,
)
from marketlake.llm.spans import remove_spans, group_spans_by_document
from marketlake.llm.suffix_sort import Suffixes
from marketlake.session import BoundedDataFrame

# A piece is a contiguous slice of a document, starting at byte offset `origin`.
_PIECE_KEY_COLS = [*DOCUMENT_KEY_COLS, "origin"]
_SEGMENTS_SCHEMA = "document long, version long, origin int, start int, windows int, bucket long, hits int"
_RESULTS_SCHEMA = "document long, version long, start int, end int, unsettled binary"

_POSITION_BITS = 20
_WINDOWS_PER_SCAN = 1 << 15
_WINDOWS_PER_SORT = 1 << 17
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = 200,
    as_bytes: bool = False,
    suffixes_per_part: int = 400_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once.

    All occurrences are removed, including those within the same document, overlapping ones, and
    those in duplicate rows. Matches never cross document boundaries.

    Adds `removed_spans` (the merged byte ranges removed from the input) and `n_removed`. The text
    column is replaced by the remaining text, dropping any partially removed characters; null, empty
    and short texts are unchanged. With `as_bytes`, `kept_bytes` holds the exact remaining bytes
    instead. `suffixes_per_part` limits memory per task and does not affect the result.
    """
    if not 0 < min_length <= 1 << (_POSITION_BITS - 1) or suffixes_per_part < 2:
        raise ValueError(
            "min_length must be 1 to 524,288, and suffixes_per_part at least 2"
        )
    pieces = docs.select(
        *document_key(id_col, text_col),
        F.lit(0).alias("origin"),
        text_bytes(text_col).alias("text"),
    )
    span_dfs = []
    for anchor_length in chain(
        [min_length // 3, min_length * 7 // 8], repeat(min_length)
    ):
        results, metrics = checkpoint_with_metrics(
            _sort_pass(pieces, min_length, max(1, anchor_length), suffixes_per_part),
            F.count("unsettled").alias("unsettled"),
        )
        span_dfs.append(results.where(F.col("unsettled").isNull()))
        if not metrics["unsettled"]:
            break
        pieces = results.where(F.col("unsettled").isNotNull()).select(
            *DOCUMENT_KEY_COLS,
            F.col("start").alias("origin"),
            F.col("unsettled").alias("text"),
        )
    spans_by_doc = group_spans_by_document(reduce(DataFrame.union, span_dfs))
    return remove_spans(docs, spans_by_doc, id_col, text_col, as_bytes=as_bytes)


def _sort_pass(
    pieces: DataFrame, window: int, anchor_length: int, suffixes_per_part: int
) -> DataFrame:
    """Return the spans of duplicate windows and, in `unsettled`, segments needing another pass."""
    find_segments = partial(_find_segments, window=window, anchor_length=anchor_length)
    segments = settled(map_batches(pieces, find_segments, _SEGMENTS_SCHEMA)).rows
    is_split = F.col("parts") > 1
    buckets, metrics = checkpoint_with_metrics(
        segments.groupBy("bucket")
        .agg(F.sum("hits").alias("hits"), F.sum("windows").alias("windows"))
        .where(F.col("hits") > 1)
        .select(
            "bucket",
            F.ceil(F.col("windows") / suffixes_per_part).cast("int").alias("parts"),
        ),
        F.count_if(is_split).alias("crowded"),
    )
    skewed_buckets = BoundedDataFrame(buckets.where(is_split), metrics["crowded"])
    location = F.struct(
        "start", "windows", "bucket", "part", is_split.alias("is_split")
    )
    candidates = settled(
        salt_buckets(segments, skewed_buckets, *_PIECE_KEY_COLS, "start")
        .join(
            buckets.select("bucket", explode_salts().alias("part")),
            ["bucket", "part"],
            "left_semi",
        )
        .groupBy(_PIECE_KEY_COLS)
        .agg(F.collect_set(location).alias("places"))
    ).rows
    segment_text = F.col("text").substr(
        F.col("start") + 1, F.col("windows") + (window - 1)
    )
    with_text = (
        pieces.join(candidates, _PIECE_KEY_COLS)
        .select(*_PIECE_KEY_COLS, "text", F.inline("places"))
        .withColumns({"text": segment_text, "start": F.col("origin") + F.col("start")})
        .drop("origin", "windows")
    )
    return map_batches(
        repartition_and_sort(with_text, "bucket", "part"),
        partial(_sort_batches, window=window),
        _RESULTS_SCHEMA,
    )


def _find_segments(batches: Batches, window: int, anchor_length: int) -> Iterator[list]:
    """Yield each segment's location, anchor (`bucket`) and anchor count (`hits`, capped at 2)."""
    for batch in batches:
        if scans := list(_scan(Ragged.of_bytes(batch["text"]), window, anchor_length)):
            row, *segment_columns = map(np.concatenate, zip(*scans))
            yield [*batch.select(_PIECE_KEY_COLS).take(row).columns, *segment_columns]


def _scan(
    texts: Ragged, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield segments, scanning the bytes in chunks small enough to fit in the CPU cache."""
    data, offsets = texts
    max_windows = 2 * (window - anchor_length) + 1
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_SCAN):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_SCAN + window - 1]
        hashes, anchor_pos = _find_minimizers(chunk, window, anchor_length)
        lo, hi = offsets.searchsorted(
            [chunk_start, chunk_start + len(anchor_pos) - 1], "right"
        )
        text_starts = np.maximum(offsets[lo - 1 : hi] - chunk_start, 0)
        sizes = (
            np.clip(
                offsets[lo : hi + 1] - chunk_start - window + 1,
                text_starts,
                len(anchor_pos),
            )
            - text_starts
        )
        starts = ranges(text_starts, sizes)
        row = segment_ids(sizes) + (lo - 1)
        anchor_pos = anchor_pos[starts]
        anchors = hashes[anchor_pos].view(np.int64)
        run_starts = _split_long_runs(
            np.flatnonzero(run_start_mask(row, anchors)), len(starts), max_windows
        )
        n_windows = np.diff(run_starts, append=len(starts))
        hits = 1 + (anchor_pos[run_starts] != anchor_pos[run_starts + n_windows - 1])
        yield row[run_starts], starts[run_starts] + chunk_start - offsets[
            row[run_starts]
        ], n_windows, anchors[run_starts], hits


def _split_long_runs(
    run_starts: np.ndarray, total_length: int, max_length: int
) -> np.ndarray:
    """Split runs longer than `max_length` and return the resulting start offsets."""
    n_splits = -(-np.diff(run_starts, append=total_length) // max_length)
    return np.repeat(run_starts, n_splits) + max_length * ranges(
        np.zeros_like(n_splits), n_splits
    )


def _find_minimizers(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all `anchor_length`-byte hashes and each window's leftmost minimizer position."""
    hashes, width = _BYTE_HASHES[data], 1
    while width < anchor_length:
        step = min(width, anchor_length - width)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    minima = (hashes << _POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    n_candidates = window - anchor_length + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return hashes, minima.view(np.int64) & ((1 << _POSITION_BITS) - 1)


def _sort_batches(batches: Batches, window: int) -> Iterator[list]:
    for batch, offsets in iter_group_batches(batches, "bucket", "part"):
        sizes = Ragged.of_bytes(batch["text"]).sizes
        batch = batch.take(np.lexsort([sizes, segment_ids(np.diff(offsets))]))
        n_windows = np.add.reduceat(sizes - window + 1, offsets[:-1])
        for bucket_slice in slice_by_size(n_windows, _WINDOWS_PER_SORT):
            bounds = offsets[bucket_slice.start : bucket_slice.stop + 1]
            yield from _sort_buckets(
                batch[bounds[0] : bounds[-1]], np.diff(bounds), window
            )


def _sort_buckets(
    segments: pa.RecordBatch, bucket_sizes: np.ndarray, window: int
) -> Iterator[list]:
    """Yield the duplicate spans and unresolved segments of consecutive buckets.

    Segments must be ordered by length within each bucket. Whole segments are sorted first to find
    exact duplicates, then all suffixes of each distinct segment are sorted.
    """
    texts = Ragged.of_bytes(segments["text"])
    bucket = segment_ids(bucket_sizes)
    sizes = texts.sizes
    document, version, start = (
        segments[name].to_numpy() for name in (*DOCUMENT_KEY_COLS, "start")
    )

    def build_result(
        rows: np.ndarray, span_start, span_end, unresolved: pa.Array | None = None
    ) -> list:
        unresolved = (
            pa.nulls(len(rows), pa.binary()) if unresolved is None else unresolved
        )
        return [
            document[rows],
            version[rows],
            start[rows] + span_start,
            start[rows] + span_end,
            unresolved,
        ]

    group_sizes = np.diff(run_offsets(bucket, sizes))
    has_duplicate, equals_previous = _find_adjacent_duplicates(
        texts.values, texts.offsets[:-1], sizes, group_sizes
    )
    yield build_result(np.flatnonzero(has_duplicate), 0, sizes[has_duplicate])

    next_pass_rows = np.flatnonzero(
        ~equals_previous & segments["is_split"].to_numpy(zero_copy_only=False)
    )
    yield build_result(
        next_pass_rows, 0, sizes[next_pass_rows], segments["text"].take(next_pass_rows)
    )

    needs_suffix_sort = (
        np.bincount(bucket[~has_duplicate], minlength=len(bucket_sizes)) > 0
    )
    distinct_rows = np.flatnonzero(~equals_previous & needs_suffix_sort[bucket])
    n_windows = sizes[distinct_rows] - window + 1
    row = np.repeat(distinct_rows, n_windows)
    positions = ranges(texts.offsets[distinct_rows], n_windows)
    depths = np.full(len(row), window)
    is_repeated, _ = _find_adjacent_duplicates(
        texts.values, positions, depths, np.bincount(bucket[row])
    )
    run_starts = np.flatnonzero(run_start_mask(row, is_repeated))
    run_lengths = np.diff(run_starts, append=len(row))[is_repeated[run_starts]]
    run_starts = run_starts[is_repeated[run_starts]]
    span_start = positions[run_starts] - texts.offsets[row[run_starts]]
    yield build_result(
        row[run_starts], span_start, span_start + run_lengths + window - 1
    )


def _find_adjacent_duplicates(
    data: np.ndarray, starts: np.ndarray, depths: np.ndarray, bucket_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: suffixes equal to either sorted neighbour, and to the previous one."""
    order, lcp = Suffixes(data, starts, depths).sort(bucket_sizes)
    matches = np.flatnonzero(lcp == depths[order])
    equals_previous = np.zeros(len(order), bool)
    equals_previous[order[matches]] = True
    has_duplicate = equals_previous.copy()
    has_duplicate[order[matches - 1]] = True
    return has_duplicate, equals_previous
