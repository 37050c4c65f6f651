"""Single-pass index of a corpus's exact duplicate lines and lines that share a MinHash band.

Each line has many bands and few are shared, so digests and bands are shuffled as packed arrays of
64-bit records, across enough shards to keep each one small. A record's first field is a hash that
determines its shard. Duplicates and skewed bands that a task detects in its own few megabytes go to
a dedicated shard instead, so even a line or band covering a third of the corpus skews no shard.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    Ragged,
    as_binary,
    run_start_mask,
    iter_segment_pairs,
    slice_by_size,
    ranges,
    run_offsets,
)
from marketlake.llm.frames import (
    DOCUMENT_KEY_COLS,
    Batches,
    iter_blocks,
    repartition_and_sort,
    map_batches,
    settled,
    iter_group_batches,
)
from marketlake.llm.minhash import LineSimilarity, compute_signatures

LOCATION_COLS = [*DOCUMENT_KEY_COLS, "number"]

# Record types. A line record holds both halves of its digest, its `LOCATION_COLS` and its size. A
# band record holds the band hash, the first half of the line's digest, and the line's sketch.
_LINES, _REPEATS, _BANDS = range(3)
_LINE_FIELDS, _BAND_FIELDS = 6, 3

# Sentinel sketch value: the band has more lines in other shards, so none may be pruned here.
_SKEWED_KIND = 0
_SKEWED_BAND_LINES = 32

_RECORDS_PER_SHARD = 500_000
_COMBINE_BLOCK_BYTES = 8 << 20
_SIGNATURE_BLOCK_BYTES = 1 << 17
_INDEX_SCHEMA = (
    "hash long, document long, version long, number int, size int, is_first boolean,"
    " band long, hashes array<long>"
)


class LineIndex(NamedTuple):
    """Index of the non-blank lines in a corpus.

    `firsts` holds the `hash`, `size` and `LOCATION_COLS` of each distinct line's first occurrence,
    and `repeats` holds the locations of all other occurrences. `bands` holds the `hashes` of the
    near-duplicate candidates that share each `band`; a skewed band spans multiple rows.
    """

    firsts: DataFrame
    repeats: DataFrame
    bands: DataFrame


def index_lines(texts: DataFrame, similarity: LineSimilarity) -> LineIndex:
    """Build a line index from a DataFrame with `DOCUMENT_KEY_COLS` and a `text` column."""
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    line_count = texts.agg(F.sum(newline_count + 1)).first()[0] or 1
    shards = -(-line_count * similarity.bands // _RECORDS_PER_SHARD)
    pack_records = partial(_pack_line_records, similarity=similarity, shards=shards)
    packed_df = map_batches(texts, pack_records, "kind int, shard long, records binary")
    read_shards = partial(_read_shards, similarity=similarity)
    index = settled(
        map_batches(
            repartition_and_sort(packed_df, "kind", "shard"), read_shards, _INDEX_SCHEMA
        )
    )
    return LineIndex(
        index.rows.where("is_first").select("hash", "size", *LOCATION_COLS),
        index.rows.where("NOT is_first").select(LOCATION_COLS),
        index.rows.where("band IS NOT NULL").select("band", "hashes"),
    )


def _pack_line_records(
    batches: Batches, similarity: LineSimilarity, shards: int
) -> Iterator[list]:
    chunk_size = _RECORDS_PER_SHARD // similarity.bands + 1
    for block in iter_blocks(batches, "text", _COMBINE_BLOCK_BYTES):
        all_lines, metadata = _extract_lines(block)
        for start in range(0, len(metadata), chunk_size):
            lines = all_lines[start : start + chunk_size]
            digests = b"".join(map(xxhash.xxh3_128_digest, lines.to_numpy(False)))
            digests = np.frombuffer(digests, np.int64).reshape(-1, 2)
            records = np.hstack([digests, metadata[start : start + chunk_size]])
            first_idx, repeat_idx = _split_first_and_repeats(records)
            yield _to_shard_rows(_LINES, records[first_idx], shards)
            yield from _to_dedicated_shard(_REPEATS, records[repeat_idx])
            regular_records, skewed_records = _band_records(
                lines.take(first_idx), records[first_idx, 0], similarity
            )
            yield _to_shard_rows(_BANDS, regular_records, shards)
            yield from _to_dedicated_shard(_BANDS, skewed_records)


def _extract_lines(block: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines, along with each line's `LOCATION_COLS` and size."""
    lines_per_doc = pc.split_pattern(as_binary(block["text"]), "\n")
    lines = lines_per_doc.flatten()
    counts = lines_per_doc.value_lengths().to_numpy()
    sizes = pc.binary_length(lines).to_numpy()
    is_space = pc.ascii_is_space(lines.view(pa.large_string())).to_numpy(False)
    keys = (np.repeat(block[name].to_numpy(), counts) for name in DOCUMENT_KEY_COLS)
    metadata = np.column_stack([*keys, ranges(np.zeros_like(counts), counts), sizes])
    has_content = (sizes > 0) & ~is_space
    return lines.filter(has_content), metadata[has_content]


def _split_first_and_repeats(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the record indices of each digest's first location and of its other locations."""
    order = np.lexsort(records.T[::-1])
    columns = records.take(order, axis=0).T
    is_first = run_start_mask(*columns[:2])
    return order[is_first], order[run_start_mask(*columns) & ~is_first]


def _band_records(
    lines: pa.Array, hashes: np.ndarray, similarity: LineSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the band records for regular shards and those of skewed bands, sorted by band."""
    sizes = pc.binary_length(lines).to_numpy()
    signatures = [
        compute_signatures(lines[chunk], similarity)
        for chunk in slice_by_size(sizes, _SIGNATURE_BLOCK_BYTES)
    ]
    bands, sketches = (np.concatenate(parts, axis=-1) for parts in zip(*signatures))
    order = np.argsort(bands, axis=None)
    line_idx = order % len(lines)
    records = np.column_stack([bands.take(order), hashes[line_idx], sketches[line_idx]])
    counts = np.diff(run_offsets(records[:, 0]))
    is_skewed = np.repeat(counts >= _SKEWED_BAND_LINES, counts)
    records[is_skewed, 2] = _SKEWED_KIND
    return (
        records.compress(~is_skewed | run_start_mask(records[:, 0]), axis=0),
        records[is_skewed],
    )


def _to_shard_rows(kind: int, records: np.ndarray, shards: int) -> list:
    """Range-partition records, which must be sorted by hash, into one packed row per shard."""
    shard_ids = ((records[:, 0] >> 32) + 2**31) * shards >> 32
    offsets = run_offsets(shard_ids)
    packed = Ragged(records.ravel(), offsets * records.shape[1]).to_binary()
    return [np.full(len(packed), kind), shard_ids[offsets[:-1]], packed]


def _to_dedicated_shard(kind: int, records: np.ndarray) -> Iterator[list]:
    if packed := records.tobytes():
        yield [[kind], [~(xxhash.xxh3_64_intdigest(packed) >> 1)], [packed]]


def _read_shards(batches: Batches, similarity: LineSimilarity) -> Iterator[list]:
    blocks = iter_blocks(batches, "records", 2 * _COMBINE_BLOCK_BYTES)
    for batch, offsets in iter_group_batches(blocks, "kind", "shard"):
        data, byte_offsets = Ragged.of_bytes(batch["records"])
        for start, end in zip(offsets, offsets[1:]):
            kind = batch["kind"][start].as_py()
            payload = data[byte_offsets[start] : byte_offsets[end]]
            num_fields = _BAND_FIELDS if kind == _BANDS else _LINE_FIELDS
            records = payload.view(np.int64).reshape(-1, num_fields)
            if kind == _BANDS:
                yield _find_band_candidates(records, similarity)
            elif kind == _REPEATS:
                yield _line_rows(records, is_first=False)
            else:
                first_idx, repeat_idx = _split_first_and_repeats(records)
                yield _line_rows(records[first_idx], is_first=True)
                yield _line_rows(records[repeat_idx], is_first=False)


def _line_rows(records: np.ndarray, is_first: bool) -> list:
    hashes, _, *metadata = records.T
    return [
        hashes,
        *metadata,
        np.full(len(hashes), is_first),
        *[pa.nulls(len(hashes))] * 2,
    ]


def _find_band_candidates(records: np.ndarray, similarity: LineSimilarity) -> list:
    """Return each band's lines whose sketch is within the Hamming radius of another line in it."""
    order = np.argsort(records[:, 0])
    counts = np.diff(run_offsets(records[:, 0].take(order)))
    records = records[order[np.repeat(counts > 1, counts)]]
    records = records[np.lexsort(records.T[::-1])]
    skewed_bands = records[records[:, 2] == _SKEWED_KIND, 0]
    bands, hashes, sketches = records[run_start_mask(*records.T[:2])].T
    is_candidate = np.isin(bands, skewed_bands)
    sketches = sketches.astype(np.uint64)
    for left, right in iter_segment_pairs(
        run_offsets(bands, np.where(is_candidate, hashes, 0))
    ):
        is_close = (
            np.bitwise_count(sketches[left] ^ sketches[right])
            <= similarity.sketch_radius
        )
        is_candidate[left[is_close]] = is_candidate[right[is_close]] = True
    offsets = run_offsets(bands[is_candidate])
    band_columns = [
        bands[is_candidate][offsets[:-1]],
        Ragged(hashes[is_candidate], offsets).to_lists(),
    ]
    return [*[pa.nulls(len(offsets) - 1)] * _LINE_FIELDS, *band_columns]
