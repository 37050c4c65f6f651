"""Utilities for removing byte ranges from documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import Ragged, as_binary, sizes_to_offsets, segment_ids
from marketlake.llm.frames import (
    DOCUMENT_KEY_COLS,
    add_batch_columns,
    join_document_results,
)

_REMOVED_SPANS_SCHEMA = (
    "removed_spans array<struct<start: long, end: long>>, n_removed long"
)


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct (`start`, `end`) spans as input for `remove_spans`."""
    return spans.groupBy(DOCUMENT_KEY_COLS).agg(
        F.collect_set(F.struct("start", "end")).alias("found")
    )


def remove_spans(
    docs: DataFrame,
    spans_by_doc: DataFrame,
    id_col: str,
    text_col: str,
    min_bytes: int = 1,
    as_bytes: bool = False,
) -> DataFrame:
    """Merge adjacent or overlapping spans, then remove those at least `min_bytes` long.

    Adds `removed_spans` (byte offsets into the input) and `n_removed` (total bytes removed). The
    text column is replaced by the remaining text, dropping any partially removed characters; nulls
    are preserved. With `as_bytes`, the text column is left unchanged and `kept_bytes` holds the
    exact remaining bytes.
    """

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> list:
        starts, ends, offsets = _merge_spans(
            span_lists, Ragged.of_bytes(texts).sizes, min_bytes
        )
        retained = _iter_retained_segments(
            texts, starts.tolist(), ends.tolist(), offsets.tolist()
        )
        if as_bytes:
            cleaned = [b"".join(parts) for parts in retained]
        else:
            cleaned = [
                (
                    "".join(part.decode(errors="ignore") for part in parts)
                    if is_valid
                    else None
                )
                for parts, is_valid in zip(retained, texts.is_valid().to_pylist())
            ]
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        n_removed = np.diff(sizes_to_offsets(ends - starts)[offsets])
        return [
            cleaned,
            pa.ListArray.from_arrays(offsets.astype(np.int32), spans),
            n_removed,
        ]

    joined, spans_col = join_document_results(docs, spans_by_doc, id_col, text_col)
    output_field = "kept_bytes binary" if as_bytes else f"`{text_col}` string"
    return add_batch_columns(
        joined,
        [text_col, spans_col],
        remove_from_batch,
        f"{output_field}, {_REMOVED_SPANS_SCHEMA}",
    ).drop(spans_col)


def _merge_spans(
    span_lists: pa.Array, text_sizes: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the starts and ends of the merged spans, and each text's offset into those arrays."""
    spans = span_lists.flatten()
    row = segment_ids(span_lists.value_lengths().fill_null(0).to_numpy())
    # Convert to batch-wide offsets, with a one-byte gap so spans never merge across texts.
    base = sizes_to_offsets(text_sizes + 1)[row]
    starts, ends = (spans.field(name).to_numpy() + base for name in ("start", "end"))
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = (starts - base)[is_gap[:-1]]
    ends = (ends - base)[is_gap[1:]]
    row = row[is_gap[:-1]]
    is_long = ends - starts >= min_bytes
    return (
        starts[is_long],
        ends[is_long],
        np.searchsorted(row[is_long], np.arange(len(text_sizes) + 1)),
    )


def _iter_retained_segments(
    texts: pa.Array, starts: list, ends: list, offsets: list
) -> Iterator[list[bytes]]:
    for text, lo, hi in zip(as_binary(texts).to_pylist(), offsets, offsets[1:]):
        bounds = zip([0, *ends[lo:hi]], [*starts[lo:hi], len(text)])
        yield [text[start:end] for start, end in bounds]
