"""Detect and collapse periodic runs: spans of text that repeat the same sequence of words.

A run with period q and at least 3q words contains an aligned block of 2**k words, where
2**k <= q < 2**(k+1), and a copy of that block q words later. For each aligned block, the
`TextIndex` is queried for occurrences in the following window. These form an arithmetic
progression, which leaves at most four candidate periods, each of which is extended in both
directions to find its run. A text of n words has fewer than n blocks, so the cost after sorting is
O(n log n) regardless of how repetitive the text is.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import as_binary, run_start_mask, sizes_to_offsets
from marketlake.llm.frames import add_batch_columns
from marketlake.llm.text_index import TextIndex

MIN_WORDS = 24
MIN_REPEATS = 3

_RUNS_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>,"
    " n_words long, n_dropped long, collapsed_text string"
)


class Runs(NamedTuple):
    """Parallel arrays holding the start, length and smallest period of each run."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def collapse_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's `runs` and a `collapsed_text` that keeps only the first period of each run.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    periodic span of at least `min_words` words and at least `min_repeats` times its smallest
    period. Runs may overlap or nest; they are sorted by `start`, then `period`, and include their
    `length`. Words after the first period of any run are removed, and the rest are joined with
    single spaces. `n_words` is the original word count and `n_dropped` is the number removed.

    A null or blank text has no runs and collapses to ''. Each row is processed in full and
    independently, so duplicate rows give the same result and no shuffle is needed.
    """
    if min_words < 1 or min_repeats < MIN_REPEATS:
        raise ValueError(f"a run needs at least one word and {MIN_REPEATS} repeats")

    def collapse_batch(texts: pa.Array) -> list:
        words, row_idx = _split(texts)
        # Include the row index in each symbol so that matches cannot cross text boundaries.
        symbols = row_idx << 32 | words.dictionary_encode().indices.to_numpy()
        runs = find_runs(symbols, min_words, min_repeats)
        keep_mask = ~_repeated_word_mask(runs, len(words))
        n_words, n_kept, n_runs = (
            np.bincount(rows, minlength=len(texts))
            for rows in (row_idx, row_idx[keep_mask], row_idx[runs.start])
        )
        relative_runs = runs._replace(
            start=runs.start - sizes_to_offsets(n_words)[row_idx[runs.start]]
        )
        run_structs = pa.StructArray.from_arrays(relative_runs, Runs._fields)
        kept_words = pa.LargeListArray.from_arrays(
            sizes_to_offsets(n_kept), words.filter(keep_mask)
        )
        return [
            pa.ListArray.from_arrays(sizes_to_offsets(n_runs), run_structs),
            n_words,
            n_words - n_kept,
            pc.binary_join(kept_words, pa.scalar(" ", words.type)),
        ]

    return add_batch_columns(docs, [text_col], collapse_batch, _RUNS_SCHEMA)


def most_repeated_run(runs_col: str = "runs") -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties resolve to the first run.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_higher_ratio, run).otherwise(best)

    return F.aggregate(runs_col, F.get(runs_col, 0), pick_more_repeated)


def find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> Runs:
    """Return all runs in `symbols`, sorted by start, then period."""
    index = TextIndex(symbols)
    run_batches = [np.empty((3, 0), np.int64)]
    for position, period in _run_candidates(index, min_length):
        start, end = index.stretch(position, period)
        is_run = end - start >= np.maximum(min_length, min_repeats * period)
        run_batches.append(np.stack([start, end - start, period])[:, is_run])
    # A run is also detected at multiples of its period. Among runs with the same start, the longer
    # one has the larger period, so a single sort handles both deduplication and output order.
    all_runs = np.concatenate(run_batches, axis=1)
    all_runs = all_runs[:, np.lexsort(all_runs[::-1])]
    return Runs(*all_runs[:, run_start_mask(all_runs[0], all_runs[1])])


def _run_candidates(
    index: TextIndex, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate positions and periods.

    For every run, at least one candidate pairs a position inside it with its smallest period.
    """
    # Even the shortest run contains a block of this level and its copy, for any period below the
    # block width. Such a block spans a full period, so the copy is its next occurrence.
    min_level = ((min_length + 2) // 3).bit_length() - 1
    for level in range(min_level, index.levels):
        blocks = index.repeated_blocks(level)
        if level == min_level:
            distance = index.next_occurrence(level, blocks, blocks + 1) - blocks
            is_short_period = distance < 1 << level
            yield blocks[is_short_period], distance[is_short_period]
        yield from _window_candidates(index, level, blocks)


def _window_candidates(
    index: TextIndex, level: int, blocks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidates whose period is at least one block width and less than two."""
    width = 1 << level
    previous = current = blocks + width - 1
    for term in range(3):
        next_match = index.next_occurrence(level, blocks, current + 1)
        in_window = next_match < blocks + 2 * width
        blocks = blocks[in_window]
        previous = current[in_window]
        current = next_match[in_window]
        if not len(blocks):
            return
        if term < 2:
            yield blocks, current - blocks
    # With three or more terms, the block and its occurrences lie in spans whose period is the
    # progression's step. A longer period must align an end of the first span with the same end of
    # the second.
    step = current - previous
    for block_bound, match_bound in zip(
        index.stretch(blocks, step), index.stretch(previous, step)
    ):
        period = match_bound - block_bound
        is_valid = (
            (period >= width) & (period < 2 * width) & (blocks + period < index.size)
        )
        yield blocks[is_valid], period[is_valid]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` on whitespace, returning the flattened words and each word's row index."""
    word_lists = pc.ascii_split_whitespace(as_binary(texts).view(pa.large_string()))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), word_lists.value_parent_indices().to_numpy()[is_word]


def _repeated_word_mask(runs: Runs, n_words: int) -> np.ndarray:
    """Return a mask of the words that lie in a run, after that run's first period."""
    start_counts = np.bincount(runs.start + runs.period, minlength=n_words + 1)
    end_counts = np.bincount(runs.start + runs.length, minlength=n_words + 1)
    return np.cumsum(start_counts - end_counts)[:n_words] > 0
