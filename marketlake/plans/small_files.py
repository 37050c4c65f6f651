"""Compaction of the small files created by appends.

Loads, gap fills and streams append whenever possible, so each write adds a file to a partition and
readers eventually spend more time opening files than reading them. This job identifies fragmented
partitions from the file listing alone and rewrites only those.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.markets import SELECT_ALL, Selection
from marketlake.plans.reporting import checkpoint_and_log, aggregate_by_key
from marketlake.storage.layouts import PARTITION_KEY, Partitions, partition_label
from marketlake.storage.notes import PartitionMetadata
from marketlake.storage.tables import Table

MIN_FILES = 2
SMALL_FILE_BYTES = 8 << 20


def merge_small_files(
    table: Table,
    selection: Selection = SELECT_ALL,
    min_files: int = MIN_FILES,
    small_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Compact partitions with at least `min_files` files and an average size below `small_bytes`.

    Using the average bounds the bytes rewritten per file. `selection` only prunes partitions: all
    rows of a compacted partition are preserved, including hidden columns and superseded versions.
    A compacted partition is skipped until another job writes to it.

    Returns each rewritten `partition` with its file count and size before and after. This job
    replaces files, so do not run it concurrently with loads, streams or queries on the table.
    """
    if min_files < MIN_FILES:
        raise ValueError(f"merging takes at least {MIN_FILES} files")
    table.recover()
    metadata = PartitionMetadata(table, "small_files")
    file_count = F.col("files_before")
    total_bytes = F.col("bytes_before")
    sizes = _get_partition_sizes(table, selection, "before")
    fragmented = sizes.where(
        (file_count >= min_files) & (total_bytes / file_count < small_bytes)
    )
    if metadata.exist():
        fragmented = fragmented.join(
            metadata.dirty(selection).rows, PARTITION_KEY, "left_semi"
        )
    to_compact = Partitions.of(fragmented)
    if to_compact.count:
        table.consolidate(to_compact)
        metadata.mark_clean(
            table.versions(selection).join(to_compact.rows, PARTITION_KEY, "left_semi")
        )
    stats = to_compact.rows.join(
        _get_partition_sizes(table, selection, "after"), PARTITION_KEY
    )
    metric_cols = ["files_before", "files_after", "bytes_before", "bytes_after"]
    report = stats.select(partition_label().alias("partition"), *metric_cols)
    return checkpoint_and_log(
        "merge small files", report, {name: F.sum(name) for name in metric_cols}
    )


def _get_partition_sizes(table: Table, selection: Selection, suffix: str) -> DataFrame:
    aggs = {f"files_{suffix}": F.count("*"), f"bytes_{suffix}": F.sum("length")}
    return aggregate_by_key(table.files(selection), [PARTITION_KEY], aggs)
