"""Aggregation of per-task partial counts without shuffling one row per counter."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from marketlake.llm.arrays import Ragged, run_offsets
from marketlake.llm.frames import (
    Batches,
    repartition_and_sort,
    map_batches,
    checkpoint_with_metrics,
    iter_values_by_key,
)

_COUNTER_DTYPE = np.dtype([("counter", "<u4"), ("count", "<i8")])


def aggregate_counters(
    df: DataFrame,
    count_partition: Callable[[Batches], Iterable[tuple[np.ndarray, np.ndarray]]],
    range_bits: int,
    min_count: int = 1,
) -> DataFrame:
    """Eagerly compute each `counter`'s total `count`, keeping totals of at least `min_count`.

    `count_partition` reads a partition's batches and yields arrays of ascending counter ids and
    their counts. These are shuffled as one packed row per range of 2**`range_bits` counters, and
    each range is summed in a dense array, so hot counters do not skew the shuffle.
    """

    def pack_counts(batches: Batches) -> Iterator[list]:
        for counters, counts in count_partition(batches):
            range_ids, local_ids = np.divmod(counters, 1 << range_bits)
            offsets = run_offsets(range_ids)
            records = np.rec.fromarrays([local_ids, counts], _COUNTER_DTYPE)
            packed = Ragged(records.view(np.uint8), offsets * _COUNTER_DTYPE.itemsize)
            yield [range_ids[offsets[:-1]], packed.to_binary()]

    def sum_counts(batches: Batches) -> Iterator[list]:
        for range_id, packed_values in iter_values_by_key(batches):
            totals = np.zeros(1 << range_bits, np.int64)
            for packed in packed_values:
                records = np.frombuffer(packed.as_buffer(), _COUNTER_DTYPE)
                totals[records["counter"]] += records["count"]
            frequent_ids = np.flatnonzero(totals >= min_count)
            yield [(range_id << range_bits) + frequent_ids, totals[frequent_ids]]

    partial_counts = repartition_and_sort(
        map_batches(df, pack_counts, "range long, tallies binary"), "range"
    )
    return checkpoint_with_metrics(
        map_batches(partial_counts, sum_counts, "counter long, count long")
    )[0]
