"""Pack documents into training sequences of several context sizes (tiers).

Documents are hash-partitioned into pools, and each pool is packed independently:

1. Each document is assigned to the smallest tier it fits in. Documents that exceed the largest
   tier are first split into chunks of that size.
2. Tiers are packed from largest to smallest. A sequence starts with the tier's longest document,
   and the remaining space is filled from the smaller tiers: with an exact fit of one or two
   documents if possible, otherwise with the longest that fits. A document is split only if none
   fits.
3. Each tier's sequences are grouped into training steps with equal token counts, balancing the
   attention cost (the sum of squared piece lengths) across steps.

As a result, only the last sequence and the last step of a pool can be partially filled.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    slice_by_size,
    ranges,
    run_offsets,
)
from marketlake.llm.bpe import Codec, load_codec
from marketlake.llm.frames import Batches, iter_blocks, map_batches, text_bytes

TIERS = (512, 1024, 2048, 4096)

_PIECES_SCHEMA = (
    "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long,"
    " tier int, step_id long"
)

# Fixed per-row overhead, so that empty texts also count towards the pool size.
_ROW_BYTES = 64
_IDS_PER_POOL = 1 << 32
_IDS_PER_BATCH = 1 << 18


class Piece(NamedTuple):
    """A slice of `length` tokens from the document in row `row`, beginning at token `start`."""

    row: int
    start: int
    length: int


def pack_sequences(
    docs: DataFrame,
    separator: int,
    vocabulary: str | None = None,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = 32_768,
    pool_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    Each document is encoded as its token ids followed by `separator`, so a null or empty text
    yields only the separator. Duplicate rows are treated as separate documents, and every token
    belongs to exactly one piece.

    The output contains the document id (other input columns are dropped); the piece's `start`
    within the document, `length` and `token_ids`; the document's token count, `doc_tokens`; the
    `sequence_id` and the piece's `offset` in that sequence; and the sequence's `tier` (context
    size) and `step_id`. The result does not depend on the ordering or partitioning of `docs`.
    """
    tiers = sorted(tiers)
    if not tiers or tiers[0] < 1 or any(step_tokens % tier for tier in tiers):
        raise ValueError("each tier must be a positive divisor of step_tokens")
    codec = load_codec(docs.sparkSession, vocabulary)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 1
    pooled_df = (
        texts.withColumn("draw", F.xxhash64("id", "text"))
        .withColumn("pool", F.pmod("draw", F.lit(-(-total_bytes // pool_bytes))))
        .repartition("pool")
        .sortWithinPartitions("pool", "draw", "id")
    )

    def pack_partition(batches: Batches) -> Iterator[list]:
        for pool, parts in groupby(
            _split_by_pool(batches), lambda part: part["pool"][0].as_py()
        ):
            next_sequence_id = next_step_id = pool * _IDS_PER_POOL
            for batch in _iter_pool_batches(parts, 2 * pool_bytes):
                token_ids = _tokenize(batch, codec.value, separator)
                plan = plan_steps(token_ids.sizes, tiers, step_tokens)
                yield from _piece_columns(
                    plan, batch["id"], token_ids, next_sequence_id, next_step_id
                )
                next_sequence_id += sum(len(step) for _, step in plan)
                next_step_id += len(plan)
                # Free this memory before the next pool is read and tokenized.
                del batch, token_ids

    return map_batches(pooled_df, pack_partition, f"`{id_col}` long, {_PIECES_SCHEMA}")


def plan_steps(
    lengths: Sequence[int], tiers: Sequence[int], step_tokens: int
) -> list[tuple[int, list[list[Piece]]]]:
    """Pack documents by length into ascending `tiers`, returning each step's tier and sequences."""
    pending = _PendingPieces(tiers[-1])
    for row, length in enumerate(map(int, lengths)):
        for start in range(0, length, tiers[-1]):
            pending.put(Piece(row, start, min(tiers[-1], length - start)))
    steps = []
    for tier, lower_tier in reversed(list(zip(tiers, [0, *tiers]))):
        per_step, sequences = step_tokens // tier, []
        # Use documents from smaller tiers to complete this tier's last step.
        while (longest := pending.longest(tier)) > lower_tier or (
            longest and len(sequences) % per_step
        ):
            sequences.append(pending.fill([pending.take(longest)], tier - longest))
        steps += [(tier, step) for step in _balance_steps(sequences, per_step)]
    return steps


class _PendingPieces:
    """Pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self, max_length: int):
        self._pieces = defaultdict(list)
        self._counts = np.zeros(max_length + 1, np.int64)

    def put(self, piece: Piece) -> None:
        self._pieces[piece.length].append(piece)
        self._counts[piece.length] += 1

    def take(self, length: int) -> Piece:
        self._counts[length] -= 1
        return self._pieces[length].pop()

    def longest(self, limit: int) -> int:
        """Return the largest pending length up to `limit`, or 0 if there is none."""
        return int(np.flatnonzero(self._counts[: limit + 1]).max(initial=0))

    def fill(self, sequence: list[Piece], gap: int) -> list[Piece]:
        """Extend `sequence` in place by `gap` tokens, or until no pieces remain, and return it."""
        while gap and (length := self._best_filler(gap)):
            sequence.append(self.take(length))
            gap -= length
        if gap and self._counts.any():
            row, start, length = self.take(int(np.flatnonzero(self._counts)[0]))
            sequence.append(Piece(row, start, gap))
            self.put(Piece(row, start + gap, length - gap))
        return sequence

    def _best_filler(self, gap: int) -> int:
        if self._counts[gap]:
            return gap
        counts = self._counts[: gap + 1]
        has_complement = (counts > 0) & (counts[::-1] > 0)
        if gap % 2 == 0:
            has_complement[gap // 2] = counts[gap // 2] > 1
        # Prefer the most balanced pair, saving short pieces to fill the last gaps without a split.
        pair_offsets = np.flatnonzero(has_complement[(gap + 1) // 2 :])
        return (
            int(pair_offsets[0]) + (gap + 1) // 2
            if len(pair_offsets)
            else self.longest(gap)
        )


def attention_cost(sequence: Sequence[Piece]) -> int:
    """Return the cost of attention restricted to each piece: the sum of squared piece lengths."""
    return sum(piece.length**2 for piece in sequence)


def _balance_steps(
    sequences: list[list[Piece]], per_step: int
) -> list[list[list[Piece]]]:
    """Greedily assign sequences, highest cost first, to the lowest-cost step with capacity.

    Any remainder forms a final partial step.
    """
    n_full_steps = len(sequences) // per_step
    steps = [[] for _ in range(n_full_steps)]
    open_steps = [(0, step_idx) for step_idx in range(n_full_steps)]
    for sequence in sorted(
        sequences[: n_full_steps * per_step], key=attention_cost, reverse=True
    ):
        cost, step_idx = heapq.heappop(open_steps)
        steps[step_idx].append(sequence)
        if len(steps[step_idx]) < per_step:
            heapq.heappush(open_steps, (cost + attention_cost(sequence), step_idx))
    remainder = sequences[n_full_steps * per_step :]
    return [*steps, remainder] if remainder else steps


def _split_by_pool(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = run_offsets(batch["pool"].to_numpy())
        yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))


def _iter_pool_batches(parts: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield a pool as one batch, or as several if duplicate rows push it past `max_bytes`."""

    def assign_batch_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for part in parts:
            byte_offsets = bytes_seen + sizes_to_offsets(
                Ragged.of_bytes(part["text"]).sizes + _ROW_BYTES
            )
            batch_ids, bytes_seen = byte_offsets[:-1] // max_bytes, byte_offsets[-1]
            offsets = run_offsets(batch_ids)
            yield from (
                (batch_ids[start], part[start:end])
                for start, end in zip(offsets, offsets[1:])
            )

    for _, group in groupby(assign_batch_ids(), lambda item: item[0]):
        yield pa.concat_batches([part for _, part in group])


def _tokenize(batch: pa.RecordBatch, codec: Codec, separator: int) -> Ragged:
    token_ids, sizes = [], []
    for block in iter_blocks([batch], "text"):
        encoded = codec.encode(block["text"])
        token_ids.append(np.insert(encoded.values, encoded.offsets[1:], separator))
        sizes.append(encoded.sizes + 1)
    return Ragged(np.concatenate(token_ids), sizes_to_offsets(np.concatenate(sizes)))


def _piece_columns(
    plan: list,
    doc_ids: pa.Array,
    token_ids: Ragged,
    first_sequence_id: int,
    first_step_id: int,
) -> Iterator[list]:
    """Yield a plan's output columns in small batches to avoid copying all `token_ids` at once."""
    records, sequence_id = [], first_sequence_id
    for step_id, (tier, step) in enumerate(plan, first_step_id):
        for sequence in step:
            offset = 0
            for piece in sequence:
                records.append((*piece, sequence_id, offset, tier, step_id))
                offset += piece.length
            sequence_id += 1
    columns = np.array(records).T
    doc_lengths = token_ids.sizes
    for batch_slice in slice_by_size(columns[2], _IDS_PER_BATCH):
        row, start, length, *placement = columns[:, batch_slice]
        tokens = Ragged(
            token_ids.values[ranges(token_ids.offsets[row] + start, length)],
            sizes_to_offsets(length),
        )
        yield [
            doc_ids.take(row),
            start,
            length,
            tokens.to_binary(),
            doc_lengths[row],
            *placement,
        ]
