"""MinHash LSH banding and exact Jaccard similarity over the character shingles of lines."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from marketlake.llm.arrays import (
    Ragged,
    as_binary,
    run_start_mask,
    sizes_to_offsets,
    segment_ids,
    iter_segment_pairs,
    ranges,
    run_offsets,
    mix64,
)

_BITMAP_BITS = 1024
_SKETCH_BITS = 64
_MAX_MATRIX_CELLS = 1 << 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH banding parameters for near-duplicate line detection.

    A pair with similarity s shares a band with probability `1 - (1 - s**rows)**bands`. With the
    defaults, that is 0.998 at the threshold and 0.9999 at 0.85.
    """

    threshold: float = 0.8
    shingle_size: int = 5
    bands: int = 16
    rows: int = 5

    @property
    def sketch_radius(self) -> float:
        """Maximum Hamming distance allowed between the sketches of similar lines.

        This is five standard deviations above the mean distance at the threshold, which misses
        about one in 100,000 such pairs.
        """
        num_bits = min(_SKETCH_BITS, self.bands * self.rows)
        mismatch_prob = (1 - self.threshold) / 2
        return (
            num_bits * mismatch_prob
            + 5 * (num_bits * mismatch_prob * (1 - mismatch_prob)) ** 0.5
        )


def shingle_hashes(lines: pa.Array, size: int, dtype: type = np.uint64) -> Ragged:
    """Hash every `size`-character shingle of each line. Shorter lines are padded to one shingle."""
    texts = as_binary(lines).to_numpy(False)
    padded = [line.decode(errors="replace").ljust(size, "\n") for line in texts]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        dtype, copy=False
    )
    hashes = np.zeros(len(code_points) - size + 1, dtype)
    multiplier = _HASH_MULTIPLIER.astype(dtype)
    for shift in range(size):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= multiplier
    hashes ^= hashes >> (4 * hashes.itemsize)
    cross_line_idx = ranges(
        sizes_to_offsets(lengths)[1:-1] - size + 1, np.full(len(padded) - 1, size - 1)
    )
    return Ragged(
        np.delete(hashes, cross_line_idx), sizes_to_offsets(lengths - size + 1)
    )


def compute_signatures(
    lines: pa.Array, similarity: LineSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (bands x lines) matrix of band hashes, and each line's sketch.

    A sketch holds one bit per MinHash value. It filters out most chance band collisions.
    """
    shingles, offsets = shingle_hashes(lines, similarity.shingle_size, np.uint32)
    seeds = mix64(np.arange(1, similarity.bands * similarity.rows + 1, dtype=np.uint64))
    signature = np.empty((len(seeds), len(lines)), np.uint32)
    permuted = np.empty_like(shingles)
    for min_hashes, multiplier in zip(signature, seeds.astype(np.uint32) | 1):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted),
            offsets[:-1],
            out=min_hashes,
        )
    bands = seeds[: similarity.bands, None]
    for min_hashes in signature.reshape(similarity.rows, similarity.bands, -1):
        bands = mix64(bands + min_hashes)
    bits = (signature[:_SKETCH_BITS] * _HASH_MULTIPLIER) >> 63
    sketches = (bits << np.arange(len(bits), dtype=np.uint64)[:, None]).sum(axis=0)
    return bands.view(np.int64), sketches.view(np.int64)


def find_similar_pairs(
    lines: pa.Array, offsets: np.ndarray, similarity: LineSimilarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs that meet the Jaccard threshold within each `offsets` group of `lines`.

    A pair is omitted if both lines have the same first match, since that already connects them.
    """
    shingles = shingle_hashes(lines, similarity.shingle_size)
    candidates = np.flatnonzero(
        _bitmap_prefilter(shingles, offsets, similarity.threshold)
    )
    if not len(candidates):
        return
    counts = shingles.sizes[candidates]
    offsets = run_offsets(segment_ids(np.diff(offsets))[candidates])
    values = shingles.values[ranges(shingles.offsets[candidates], counts)]
    line_idx, col_idx, sizes, entry_offsets = _shared_shingle_matrix(
        values, counts, np.diff(offsets)
    )
    offsets = offsets.tolist()
    entry_offsets = entry_offsets.tolist()
    for line_start, line_end, start, end in zip(
        offsets, offsets[1:], entry_offsets, entry_offsets[1:]
    ):
        if start < end:
            intersection = _intersection_counts(
                line_idx[start:end] - line_start,
                col_idx[start:end],
                line_end - line_start,
            )
            union = (
                sizes[line_start:line_end, None]
                + sizes[line_start:line_end]
                - intersection
            )
            is_similar = intersection / union >= similarity.threshold
            np.fill_diagonal(is_similar, True)
            first_match = is_similar.argmax(axis=1)
            edge_mask = np.tril(is_similar & (first_match[:, None] != first_match), -1)
            edge_mask[np.arange(len(first_match)), first_match] = True
            left, right = np.nonzero(edge_mask)
            yield candidates[line_start + left], candidates[line_start + right]


def _bitmap_prefilter(
    shingles: Ragged, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask that is False for lines that cannot be similar to any other in their group.

    Each line's shingles are hashed into a short bitmap. The Hamming distance between two bitmaps is
    a lower bound on the number of differing shingles, and similar lines differ in at most
    `(1 - threshold) / (1 + threshold)` of their combined shingle count.
    """
    sizes = shingles.sizes
    bit_idx = shingles.values.view(np.int64) & (_BITMAP_BITS - 1)
    bits = np.zeros(len(sizes) * _BITMAP_BITS, bool)
    bits[segment_ids(sizes) * _BITMAP_BITS + bit_idx] = True
    bitmaps = np.packbits(bits).view(np.uint64).reshape(len(sizes), -1)
    is_candidate = np.zeros(len(sizes), bool)
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    for left, right in iter_segment_pairs(offsets):
        needs_check = ~(is_candidate[left] & is_candidate[right])
        left = left[needs_check]
        right = right[needs_check]
        hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(axis=1)
        is_close = hamming_distance <= np.ceil(
            (sizes[left] + sizes[right]) * max_diff_ratio
        )
        is_candidate[left[is_close]] = is_candidate[right[is_close]] = True
    return is_candidate


def _shared_shingle_matrix(
    shingles: np.ndarray, counts: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a sparse line-by-shingle matrix of the shingles shared by multiple lines in a group.

    Returns the entries' line and column indices sorted by column, each line's distinct shingle
    count, and the offsets of each group's entries.
    """
    codes, vocabulary = pd.factorize(shingles)
    line_idx = segment_ids(counts)
    group_idx = segment_ids(group_sizes)
    line_bits = len(group_idx).bit_length()
    entries = np.sort(
        (group_idx[line_idx] * len(vocabulary) + codes) << line_bits | line_idx
    )
    entries = entries[run_start_mask(entries)]
    line_idx = entries & ((1 << line_bits) - 1)
    is_col_start = run_start_mask(entries >> line_bits)
    sizes = np.bincount(line_idx)
    is_shared = ~(is_col_start & np.append(is_col_start[1:], True))
    line_idx = line_idx[is_shared]
    col_idx = np.cumsum(is_col_start[is_shared])
    return (
        line_idx,
        col_idx,
        sizes,
        np.searchsorted(group_idx[line_idx], np.arange(len(group_sizes) + 1)),
    )


def _intersection_counts(
    line_idx: np.ndarray, col_idx: np.ndarray, num_lines: int
) -> np.ndarray:
    """Count the sparse matrix columns shared by each pair of lines."""
    intersection = np.zeros((num_lines, num_lines))
    start = 0
    while start < len(line_idx):
        end = col_idx.searchsorted(col_idx[start] + _MAX_MATRIX_CELLS // num_lines + 1)
        block_cols = col_idx[start:end] - col_idx[start]
        matrix = np.zeros((num_lines, block_cols[-1] + 1), np.float32)
        matrix[line_idx[start:end], block_cols] = 1
        intersection += matrix @ matrix.T
        start = end
    return intersection
