"""Substring deduplication using content-defined chunking.

A gear rolling hash determines chunk boundaries. Each boundary depends only on the surrounding
bytes, so a passage produces the same chunks wherever it appears, and an insertion affects only the
adjacent chunks. Chunks are then compared by digest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    Ragged,
    run_start_mask,
    sizes_to_offsets,
    segment_ids,
    ranges,
    mix64,
)
from marketlake.llm.frames import (
    BLOCK_BYTES,
    DOCUMENT_KEY_COLS,
    Batches,
    iter_blocks,
    document_key,
    map_batches,
    settled,
    text_bytes,
)
from marketlake.llm.spans import remove_spans, group_spans_by_document

GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

_GEAR_WINDOW = 16

# Added to a position's hash so that boundaries follow whitespace when there is any nearby, and
# never split a multi-byte character.
_MID_WORD_PENALTY = 1 << 16
_MID_CHARACTER_PENALTY = 1 << 17

_CHUNKS_SCHEMA = "high long, low long, document long, version long, start int, end int, repeat boolean"
_COMBINE_BLOCK_BYTES = 8 << 20


def remove_repeated_chunks(
    docs: DataFrame,
    min_chunk: int = 16,
    min_repeat: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, including in the same document.

    Chunks are longer than `min_chunk` bytes and average twice that, except at the ends of a text
    and in periodic text with a shorter period, where each period is one chunk. A chunk is a
    duplicate if an earlier chunk has the same 128-bit digest. Consecutive duplicates are removed
    only if they total at least `min_repeat` bytes, which preserves common phrases. A chunk's first
    occurrence is always kept, but a long run of one word duplicates itself and is shortened even
    on its first occurrence.

    Overwrites the text column and adds `removed_spans` and `n_removed`, measured in input bytes.
    Null and empty texts are unchanged. Rows with the same id and text are treated as one document
    and all receive the same result.
    """
    texts_df = docs.select(
        *document_key(id_col, text_col), text_bytes(text_col).alias("text")
    )
    chunks_df = map_batches(
        texts_df, partial(_chunk_and_combine, min_chunk=min_chunk), _CHUNKS_SCHEMA
    )
    is_duplicate = (
        F.rank().over(
            Window.partitionBy("high", "low").orderBy(*DOCUMENT_KEY_COLS, "start")
        )
        > 1
    )
    duplicates_df = chunks_df.withColumn(
        "repeat", F.col("repeat") | is_duplicate
    ).where("repeat")
    return remove_spans(
        docs,
        settled(group_spans_by_document(duplicates_df)).rows,
        id_col,
        text_col,
        min_repeat,
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the 16-bit rolling hash `hash = (hash << 1) + GEAR_TABLE[byte]` after each byte."""
    hashes, window_size = GEAR_TABLE[data], 1
    while window_size < _GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunk_offsets(texts: Ragged, min_chunk: int) -> np.ndarray:
    """Return the chunk boundaries as offsets into `texts.values`.

    A boundary is placed wherever the hash is a local minimum within `min_chunk` bytes. Tied minima
    are all boundaries; otherwise a repeated word would never be split. Unlike a mask test with a
    minimum chunk size, this rule does not depend on the previous boundary.
    """
    # Pad with spaces between texts so each text's boundaries are independent of its neighbours.
    margin = _GEAR_WINDOW + min_chunk + 1
    sizes = texts.sizes
    positions = ranges(
        texts.offsets[:-1] + margin * np.arange(1, len(sizes) + 1), sizes
    )
    padded = np.full(len(texts.values) + margin * (len(sizes) + 1), ord(" "), np.uint8)
    padded[positions] = texts.values
    is_chunk_end = np.zeros(len(padded), bool)
    for start in range(margin, len(padded) - margin, BLOCK_BYTES):
        block = padded[start - margin : start + BLOCK_BYTES + margin]
        block_minima = _local_minima(block, min_chunk)[margin:-margin]
        is_chunk_end[start : start + len(block_minima)] = block_minima
    return np.union1d(np.flatnonzero(is_chunk_end[positions]) + 1, texts.offsets)


def _local_minima(data: np.ndarray, radius: int) -> np.ndarray:
    scores = gear_hashes(data) + (data > ord(" ")) * np.int32(_MID_WORD_PENALTY)
    scores[:-1] += (data[1:] & 0xC0 == 0x80) * np.int32(_MID_CHARACTER_PENALTY)
    is_minimum = scores < _MID_CHARACTER_PENALTY
    for distance in range(1, radius + 1):
        is_minimum[distance:] &= scores[distance:] <= scores[:-distance]
        is_minimum[:-distance] &= scores[:-distance] <= scores[distance:]
    return is_minimum


def _chunk_block(block: pa.RecordBatch, min_chunk: int) -> list[np.ndarray]:
    """Return each chunk's digest, document key, and start and end offsets.

    Consecutive copies directly after a chunk are all duplicates, so they are collapsed into a
    single row with that chunk's digest.
    """
    texts = Ragged.of_bytes(block["text"])
    offsets = chunk_offsets(texts, min_chunk)
    row_ids = segment_ids(np.diff(np.searchsorted(offsets, texts.offsets)))
    is_copy = _equals_previous_chunk(Ragged(texts.values, offsets), row_ids)
    keep_idx = np.flatnonzero(~(is_copy & np.roll(is_copy, 1)))
    data = texts.values.tobytes()
    bounds = zip(offsets[keep_idx].tolist(), offsets[keep_idx + 1].tolist())
    digests = b"".join(
        [xxhash.xxh3_128_digest(data[start:end]) for start, end in bounds]
    )
    row_ids, offsets = row_ids[keep_idx], np.append(offsets[keep_idx], offsets[-1])
    return [
        *np.frombuffer(digests, np.int64).reshape(-1, 2).T,
        *(block[name].to_numpy()[row_ids] for name in DOCUMENT_KEY_COLS),
        offsets[:-1] - texts.offsets[row_ids],
        offsets[1:] - texts.offsets[row_ids],
    ]


def _equals_previous_chunk(chunks: Ragged, row_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the chunks that are identical to the previous chunk in the same text."""
    is_copy = ~run_start_mask(row_ids, chunks.sizes)
    sizes = chunks.sizes[is_copy]
    positions = ranges(chunks.offsets[:-1][is_copy], sizes)
    bytes_equal = (
        chunks.values[positions] == chunks.values[positions - np.repeat(sizes, sizes)]
    )
    is_copy[np.flatnonzero(is_copy)] = np.logical_and.reduceat(
        bytes_equal, sizes_to_offsets(sizes)[:-1]
    )
    return is_copy


def _chunk_and_combine(batches: Batches, min_chunk: int) -> Iterator[list]:
    """Chunk the texts and flag duplicates within each block of a few megabytes (map-side combine).

    Flagged chunks no longer need to be shuffled by digest, so they are keyed by document instead.
    This prevents partition skew even when one digest accounts for a third of the corpus.
    """
    for batch in iter_blocks(batches, "text", _COMBINE_BLOCK_BYTES):
        parts = [
            _chunk_block(block, min_chunk)
            for block in iter_blocks([batch], "text", BLOCK_BYTES // 8)
        ]
        columns = [np.concatenate(column) for column in zip(*parts)]
        order = np.lexsort(columns[4::-1])
        high, low, document, version, start, end = (column[order] for column in columns)
        is_distinct, is_repeat = run_start_mask(
            high, low, document, version, start
        ), ~run_start_mask(high, low)
        high, low = np.where(is_repeat, document, high), np.where(
            is_repeat, version, low
        )
        yield [
            column[is_distinct]
            for column in (high, low, document, version, start, end, is_repeat)
        ]
