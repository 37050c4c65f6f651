"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

`chunk_documents` tokenizes texts into chunks, and `assign_sequence_offsets` assigns each chunk a
sequence and offset. Assignment depends only on chunk lengths, so only those are passed to
`bin_search`. It runs on pools of bounded size, each a random subset of the corpus. Packing pools
independently wastes less than one sequence per pool.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm import bin_search
from marketlake.llm.arrays import Ragged, sizes_to_offsets, segment_ids, ranges
from marketlake.llm.bpe import load_codec
from marketlake.llm.frames import (
    Batches,
    iter_blocks,
    repartition_and_sort,
    map_batches,
    settled,
    text_bytes,
    iter_group_batches,
)

CAPACITY = 4096
PIECES_PER_POOL = 20_000

_TOKENIZED_BYTES = 4 << 20
_SEQUENCES_PER_POOL = 1 << 32


def pack_documents(
    docs: DataFrame,
    separator: int,
    capacity: int = CAPACITY,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a sequence and offset."""
    return assign_sequence_offsets(
        chunk_documents(docs, separator, capacity, vocabulary), capacity
    )


def chunk_documents(
    docs: DataFrame,
    separator: int,
    capacity: int = CAPACITY,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into chunks of `capacity` tokens, plus any remainder.

    `separator` is appended to each document, so a null or empty text yields that single token. Each
    input row is a separate document, even if its id is null or duplicated. Returns one row per
    chunk with only the id, `piece` (zero-based chunk index), `start` (token offset in the
    document), `length` and `token_ids`.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    codec = load_codec(docs.sparkSession, vocabulary)

    def chunk_batches(batches: Batches) -> Iterator[list]:
        for block in iter_blocks(batches, "text", _TOKENIZED_BYTES):
            encoded = codec.value.encode(block["text"])
            token_ids = np.insert(encoded.values, encoded.offsets[1:], separator)
            doc_lengths = encoded.sizes + 1
            chunk_counts = encoded.sizes // capacity + 1
            doc_idx = segment_ids(chunk_counts)
            chunk_idx = ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(doc_lengths[doc_idx] - chunk_idx * capacity, capacity)
            tokens = Ragged(token_ids, sizes_to_offsets(lengths)).to_binary()
            yield [
                block["id"].take(doc_idx),
                chunk_idx,
                chunk_idx * capacity,
                lengths,
                tokens,
            ]

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text")
    )
    schema = f"`{id_col}` long, piece int, start long, length long, token_ids binary"
    return map_batches(texts, chunk_batches, schema)


def assign_sequence_offsets(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    pool_size: int = PIECES_PER_POOL,
    length_col: str = "length",
) -> DataFrame:
    """Add `sequence_id` and `offset`, packing rows contiguously from 0 to at most `capacity`.

    Rows of equal length are interchangeable, and duplicate rows are each assigned a position. Both
    columns are null if the length is null, below 1 or above `capacity`. Pools are assigned by
    hashing a generated row id, so each holds about `pool_size` rows regardless of data skew.
    """
    length = F.col(length_col).cast("long")
    valid_length = F.when(length.between(1, capacity), length).alias("length")
    payload = chunks.drop("sequence_id", "offset")
    indexed, row_count = settled(
        payload.select(
            F.monotonically_increasing_id().alias("n"),
            valid_length,
            F.struct("*").alias("row"),
        )
    )
    pool = F.pmod(F.xxhash64("n"), F.lit(max(1, -(-row_count // pool_size))))
    pooled = indexed.where(F.col("length").isNotNull()).select(
        pool.alias("pool"), "n", "length"
    )

    def pack_pools(batches: Batches) -> Iterator[list]:
        for batch, group_offsets in iter_group_batches(batches, "pool"):
            pool_ids, row_ids, lengths = (column.to_numpy() for column in batch.columns)
            for group in map(slice, group_offsets, group_offsets[1:]):
                sequence_ids, offsets = _pack_by_length(lengths[group], capacity)
                sorted_row_ids = row_ids[group][
                    np.lexsort((row_ids[group], lengths[group]))
                ]
                yield [
                    sorted_row_ids,
                    pool_ids[group] * _SEQUENCES_PER_POOL + sequence_ids,
                    offsets,
                ]

    assignments = map_batches(
        repartition_and_sort(pooled, "pool"),
        pack_pools,
        "n long, sequence_id long, offset long",
    )
    return indexed.join(assignments, "n", "left").select(
        "row.*", "sequence_id", "offset"
    )


def _pack_by_length(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack chunk lengths and return sequence ids and offsets, ordered by ascending length."""
    bins = bin_search.pack_bins(lengths.tolist(), capacity)
    counts = [len(items) for items in bins]
    packed_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    sequence_ids = segment_ids(counts)
    prefix_sums = sizes_to_offsets(packed_lengths)
    offsets = prefix_sums[:-1] - prefix_sums[sizes_to_offsets(counts)[sequence_ids]]
    order = packed_lengths.argsort(kind="stable")
    return sequence_ids[order], offsets[order]
