"""Skew-resistant ordered operations that never process a whole series in one task.

One symbol may account for a large share of a table, so a window partitioned by series would not
scale. These helpers either reduce rows before the shuffle, or split each series into blocks and
exchange only the rows at block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import ColumnOrName
from marketlake.functions.epochs import floor_div
from marketlake.operators.joins import adaptive_join
from marketlake.session import checkpoint


def desc_nulls_last_order(*columns: str) -> list[Column]:
    """Return descending, nulls-last sort expressions for `columns`."""
    return [F.desc(column) for column in columns]


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit
    before the shuffle, so each input task emits at most `limit` rows even for a hot key. List the
    highest-cardinality key first: sorting is fastest when the first column decides the order.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = rows.withColumn(rank_col, rank).where(F.col(rank_col) <= limit)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_n_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `position`, a 1-based row number per key in ascending `order_by` order.

    Rows are range-partitioned, sorted and numbered within each partition, so they are shuffled only
    once. The numbers are then offset by the key's row count in earlier partitions. Keys must not be
    null.
    """
    # These IDs are consecutive within a partition.
    id_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    partitioned = checkpoint(
        rows.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*keys, *order_by, "_tie")
        .drop("_tie")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(id_columns)
    )
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_size"), F.max("_row").alias("_last"))
        .select(*keys, "_range", (running_count - F.col("_last")).alias("_shift"))
    )
    return adaptive_join(
        partitioned, offsets, [*keys, "_range"], hot_keys=False
    ).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("position"))


def pair_consecutive_rows(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    blocks: Sequence[Column],
    keep: Column,
) -> DataFrame:
    """Pair each row with the next row of the same key, and return the pairs that satisfy `keep`.

    Rows must be unique by `keys` and `position_col`. The next row's position is added as `next`,
    which `keep` may reference. It is null for the last row of a key.

    `blocks` are nested bucketing expressions over the position, finest first. Rows are paired
    within their finest block, and only each block's first and last rows move to the next level.
    """
    block_window = Window.partitionBy("_block", *keys).orderBy(position_col)
    pairs = rows.withColumn("_block", blocks[0]).withColumns(
        {
            "next": F.lead(position_col).over(block_window),
            "_first": F.row_number().over(block_window) == 1,
        }
    )
    is_boundary = F.col("_first") | F.col("next").isNull()
    for coarser_block in [*blocks[1:], F.lit(0)]:
        # Keep resolved pairs in their finest block so they do not skew the coarser partitions.
        group = F.when(is_boundary, coarser_block).otherwise(F.col("_block"))
        boundary_window = Window.partitionBy("_group", "_edge", *keys).orderBy(
            position_col
        )
        pairs = (
            pairs.where(is_boundary | keep)
            .withColumns({"_group": group, "_edge": is_boundary})
            .withColumns(
                {
                    "next": F.coalesce(
                        "next", F.lead(position_col).over(boundary_window)
                    ),
                    "_first": F.col("_first")
                    & (F.row_number().over(boundary_window) == 1),
                }
            )
        )
    return pairs.where(keep).select(*rows.columns, "next")


def with_bounded_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    block: int,
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window `columns` that look at most `before` back and `after` ahead on `position_col`.

    Each key is split into blocks of width `block`. Rows near a boundary are replicated into
    neighbouring blocks, so every block contains the full frames of its own rows. `columns` receives
    the ordered window spec and defines the frames.
    """
    position = F.col(position_col)
    target_blocks = F.sequence(
        floor_div(position - after, block), floor_div(position + before, block)
    )
    window = Window.partitionBy("_block", *keys).orderBy(position_col)
    return (
        rows.withColumn("_block", F.explode(target_blocks))
        .withColumns(dict(columns(window)))
        .where(F.col("_block") == floor_div(position, block))
        .drop("_block")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its `time_col`.

    The right-side columns are null if that row is more than `tolerance` older. Both sides must be
    unique by key and time, which bounds the number of rows in each time block.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    candidates = right.select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_offer")
    )

    def forward_fill(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {"_match": F.last("_offer", ignorenulls=True).over(running_window)}

    combined = left.unionByName(candidates, allowMissingColumns=True)
    matched = with_bounded_window_columns(
        combined,
        keys,
        time_col,
        forward_fill,
        block=16 * (tolerance + 1),
        before=tolerance,
    )
    valid_match = F.when(
        F.col(time_col) - F.col("_match")[time_col] <= tolerance, F.col("_match")
    )
    return matched.where(F.col("_offer").isNull()).select(
        *left.columns, *(valid_match[name].alias(name) for name in value_cols)
    )


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    block: Column,
    breaks: Callable[[Column], Column],
    state: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's consecutive intervals into runs (gaps and islands).

    Intervals have `first`, `last` and `count` columns and must not overlap. `breaks` receives the
    previous interval as a struct and returns whether the current one starts a new run. `state`
    lists the columns that are constant within a run. Runs are built per `block`, then only the
    first and last runs of each block are compared across blocks.
    """

    def merge_within_groups(
        df: DataFrame, group_cols: list[str], force_break: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys, *group_cols).orderBy("first")
        previous = F.col("_previous")
        is_run_start = previous.isNull() | force_break | breaks(previous)
        return (
            df.withColumn(
                "_previous", F.lag(F.struct("last", "_block", *state)).over(window)
            )
            .withColumn("_run", F.count_if(is_run_start).over(window))
            .groupBy(*keys, *group_cols, "_run", *state)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("count").alias("count"),
            )
        )

    runs = merge_within_groups(
        intervals.withColumn("_block", block), ["_block"], F.lit(False)
    )
    last_run = F.max("_run").over(Window.partitionBy(*keys, "_block"))
    interior_block = F.when(
        (F.col("_run") > 1) & (F.col("_run") < last_run), F.col("_block")
    )
    same_block = F.col("_previous._block") == F.col("_block")
    return merge_within_groups(
        runs.withColumn("_inner", interior_block), ["_inner"], same_block
    ).drop("_inner", "_run")
