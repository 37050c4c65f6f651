"""Document fingerprints that support paragraph-level diffs between versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of the text's paragraphs. Each paragraph is
hashed to one cell in each of four sections, and a cell stores the sums of its paragraphs' count,
digest, checksum and size. Subtracting two tables cancels the paragraphs the texts share. A pure
cell, one with a single paragraph left, can be decoded, and removing that paragraph from its other
cells may make those pure too. If this peeling stalls, the sketches are rebuilt with twice the cells.
"""

import base64
import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from marketlake.llm.arrays import Ragged, as_binary, segment_ids, mix64
from marketlake.llm.frames import add_batch_columns

NUM_SECTIONS = 4
CELLS_PER_SECTION = 6

# Longer lines are split into sentences, so that texts without line breaks can still be diffed.
# Sentences over the limit are split further.
MAX_PARAGRAPH_BYTES = 512

_SENTENCE_END = re.compile(rb"([.!?]) ")
_BOUNDED_PART_PATTERN = re.compile(rb".{1,%d}" % MAX_PARAGRAPH_BYTES)
_WORDS_PER_CUT = 16
_COUNT, _DIGEST = 0, 1
_SECTION_SEEDS = mix64(np.arange(1, NUM_SECTIONS + 1, dtype=np.uint64))

# Serialized cell layout. Sums wrap around, so the low 32 bits suffice for all but the digest.
_CELL_DTYPE = np.dtype(
    [("count", "<u4"), ("digest", "<u8"), ("checksum", "<u4"), ("size", "<u4")]
)


class Paragraphs(NamedTuple):
    """Paragraphs of a batch of texts, as parallel arrays of text index, digest and byte size."""

    text: np.ndarray
    digest: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Paragraphs":
        """Extract the non-empty paragraphs of `texts`, giving each duplicate a distinct digest."""
        counts, digests, sizes = [], [], []
        for text in as_binary(texts).to_pylist():
            # Prefix the occurrence number rather than use it as the hash seed: for short inputs,
            # different seeds produce colliding digests.
            size_by_digest = {
                xxhash.xxh3_64_intdigest(b"%d\n%b" % (occurrence, paragraph)): len(
                    paragraph
                )
                for paragraph, num_occurrences in Counter(
                    split_paragraphs(text)
                ).items()
                for occurrence in range(num_occurrences)
            }
            counts.append(len(size_by_digest))
            digests += size_by_digest
            sizes += size_by_digest.values()
        text_ids = segment_ids(np.array(counts, np.int64))
        return cls(text_ids, np.array(digests, np.uint64), np.array(sizes, np.uint64))

    def where(self, selector: np.ndarray) -> "Paragraphs":
        """Return the paragraphs selected by a boolean mask or an index array."""
        return Paragraphs(*(column[selector] for column in self))


def add_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a column with the text's sketch, encoded as 640 Base64 characters.

    Texts with the same paragraphs have the same fingerprint; null and empty texts have no
    paragraphs. `subtract_fingerprints` can recover small diffs from two fingerprints alone.
    """
    return add_batch_columns(
        docs,
        [text_col],
        lambda texts: [compute_fingerprints(texts)],
        f"`{output_col}` string",
    )


def compare_versions(
    docs: DataFrame, *other_cols: str, text_col: str = "text"
) -> DataFrame:
    """Add the text's `fingerprint` and diff the text against each column in `other_cols`.

    For a column `x`, the struct `x_change` holds the other text's `fingerprint`, the digests of its
    `removed` and `added` paragraphs, the number of `cells` needed to decode them, and `likeness`:
    the Jaccard similarity of the two texts' paragraphs, weighted by byte size.
    Null texts are treated as empty, and two texts without paragraphs have a `likeness` of 1.
    """

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> list:
        paragraphs = Paragraphs.of(texts)
        num_texts = len(texts)
        changes = [
            _build_change_struct(paragraphs, Paragraphs.of(other), num_texts)
            for other in other_texts
        ]
        return [_encode(build_sketches(paragraphs, num_texts)), *changes]

    change_type = (
        "struct<fingerprint: string, likeness: double, removed: array<long>, added: array<long>,"
        " cells: long>"
    )
    output_fields = [
        "fingerprint string",
        *(f"`{name}_change` {change_type}" for name in other_cols),
    ]
    return add_batch_columns(
        docs, [text_col, *other_cols], compare_batch, ", ".join(output_fields)
    )


def split_paragraphs(text: bytes) -> list[bytes]:
    """Split a text into non-empty lines, subdividing any longer than `MAX_PARAGRAPH_BYTES`."""
    parts = []
    for line in text.split(b"\n"):
        is_long = len(line) > MAX_PARAGRAPH_BYTES
        for part in (
            _SENTENCE_END.sub(rb"\1\n", line).split(b"\n") if is_long else [line]
        ):
            parts += (
                _split_by_word_hash(part) if len(part) > MAX_PARAGRAPH_BYTES else [part]
            )
    return [part for part in parts if part]


def _split_by_word_hash(sentence: bytes) -> list[bytes]:
    """Split using content-defined chunking, so that an edit only shifts nearby boundaries."""
    words = sentence.split(b" ")
    delimited_words = (
        word + (b" " if zlib.crc32(word) % _WORDS_PER_CUT else b"\n") for word in words
    )
    return _BOUNDED_PART_PATTERN.findall(b"".join(delimited_words))


def compute_fingerprints(texts: pa.Array) -> list[str]:
    """Return the fingerprint of each text."""
    return _encode(build_sketches(Paragraphs.of(texts), len(texts)))


def subtract_fingerprints(old: str, new: str) -> tuple[list[int], list[int]] | None:
    """Return the removed and added paragraph digests, or None if there are too many to decode."""
    cells = np.frombuffer(base64.b64decode(old) + base64.b64decode(new), _CELL_DTYPE)
    tables = np.stack([cells[name] for name in _CELL_DTYPE.names], axis=1).reshape(
        2, -1, 4
    )
    decoded, is_removed, is_complete = peel_sketches(tables[:1] - tables[1:])
    digests = decoded.digest.view(np.int64)
    diff = sorted(digests[is_removed].tolist()), sorted(digests[~is_removed].tolist())
    return diff if is_complete[0] else None


def build_sketches(
    paragraphs: Paragraphs, num_texts: int, width: int = CELLS_PER_SECTION
) -> np.ndarray:
    """Build one IBLT per text, with `width` cells per section."""
    tables = np.zeros((num_texts, NUM_SECTIONS * width, 4), np.uint64)
    _update_sketches(tables, paragraphs, np.ones(len(paragraphs.text), np.uint64))
    return tables


def peel_sketches(tables: np.ndarray) -> tuple[Paragraphs, np.ndarray, np.ndarray]:
    """Decode sketch differences in place by peeling pure cells until none remain.

    Returns the decoded paragraphs, whether each came from the first sketch, and whether each table
    was fully decoded.
    """
    width = tables.shape[1] // NUM_SECTIONS
    recovered = []
    # Each paragraph permanently empties a cell, so only a false positive could need more rounds.
    for _ in range(NUM_SECTIONS * width + 1):
        counts = tables[:, :, _COUNT].astype(np.int32)
        text_ids, cell_ids = np.nonzero(np.abs(counts) == 1)
        signs = counts[text_ids, cell_ids].astype(np.uint64)
        _, digest, checksum, size = (tables[text_ids, cell_ids] * signs[:, None]).T
        is_pure = (mix64(~digest) - checksum).astype(np.uint32) == 0
        is_pure &= (_cell_indices(digest, width) == cell_ids[:, None]).any(axis=1)
        _, first_indices = np.unique(
            mix64(digest[is_pure]) + text_ids[is_pure].view(np.uint64), True
        )
        selected = np.flatnonzero(is_pure)[first_indices]
        decoded = Paragraphs(text_ids, digest, size & np.uint64(0xFFFFFFFF)).where(
            selected
        )
        recovered.append((*decoded, signs[selected] == 1))
        if not len(selected):
            break
        _update_sketches(tables, decoded, -signs[selected])
    *columns, is_from_first = map(np.concatenate, zip(*recovered))
    is_incomplete = tables[:, :, _DIGEST].any(axis=1) | tables[:, :, _COUNT].astype(
        np.uint32
    ).any(axis=1)
    return Paragraphs(*columns), is_from_first, ~is_incomplete


def _cell_indices(digests: np.ndarray, width: int) -> np.ndarray:
    local_indices = mix64(digests[:, None] ^ _SECTION_SEEDS) % np.uint64(width)
    return local_indices.astype(np.int64) + np.arange(NUM_SECTIONS) * width


def _update_sketches(
    tables: np.ndarray, paragraphs: Paragraphs, signs: np.ndarray
) -> None:
    text_ids, digest, size = paragraphs
    cells = text_ids[:, None] * tables.shape[1] + _cell_indices(
        digest, tables.shape[1] // NUM_SECTIONS
    )
    for field, values in enumerate([np.uint64(1), digest, mix64(~digest), size]):
        np.add.at(
            tables.ravel(),
            4 * cells.ravel() + field,
            np.repeat(values * signs, NUM_SECTIONS),
        )


def _encode(tables: np.ndarray) -> list[str]:
    packed = np.empty(tables.shape[:2], _CELL_DTYPE)
    for field, name in enumerate(_CELL_DTYPE.names):
        packed[name] = tables[:, :, field]
    return [base64.b64encode(table.tobytes()).decode() for table in packed]


def _build_change_struct(
    old: Paragraphs, new: Paragraphs, num_texts: int
) -> pa.StructArray:
    changed, is_removed, cell_counts = _diff_paragraphs(old, new, num_texts)
    order = np.lexsort([changed.digest.view(np.int64), changed.text])
    removed, added = (
        changed.where(order[is_removed[order] == flag]) for flag in (True, False)
    )
    old_bytes, removed_bytes, added_bytes = (
        np.bincount(p.text, p.size, num_texts) for p in (old, removed, added)
    )
    similarity = np.divide(
        old_bytes - removed_bytes,
        old_bytes + added_bytes,
        np.ones(num_texts),
        where=old_bytes + added_bytes > 0,
    )
    digests = [
        Ragged(
            side.digest.view(np.int64), side.text.searchsorted(np.arange(num_texts + 1))
        ).to_lists()
        for side in (removed, added)
    ]
    return pa.StructArray.from_arrays(
        [_encode(build_sketches(new, num_texts)), similarity, *digests, cell_counts],
        ["fingerprint", "likeness", "removed", "added", "cells"],
    )


def _diff_paragraphs(
    old: Paragraphs, new: Paragraphs, num_texts: int
) -> tuple[Paragraphs, np.ndarray, np.ndarray]:
    """Return the changed paragraphs, whether each was removed, and the cells needed per text."""
    pending = np.arange(num_texts)
    width = CELLS_PER_SECTION
    recovered = []
    cell_counts = np.zeros(num_texts, np.int64)
    while len(pending):
        tables = build_sketches(old, len(pending), width) - build_sketches(
            new, len(pending), width
        )
        decoded, is_removed, is_complete = peel_sketches(tables)
        is_valid = is_complete[decoded.text]
        text_ids, digest, size = decoded.where(is_valid)
        recovered.append((pending[text_ids], digest, size, is_removed[is_valid]))
        cell_counts[pending] = NUM_SECTIONS * width
        retry_ids = np.cumsum(~is_complete) - 1
        old, new = (
            side._replace(text=retry_ids[side.text]).where(~is_complete[side.text])
            for side in (old, new)
        )
        pending, width = pending[~is_complete], 2 * width
    *columns, is_removed = map(np.concatenate, zip(*recovered))
    return Paragraphs(*columns), is_removed, cell_counts
