"""Per-key set operations on half-open time ranges, [`start_ms`, `end_ms`).

All ranges for a key are processed in one task, so they should be coarse, such as days or other
calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def subtract_ranges(
    requested: DataFrame, covered: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximal ranges that are inside `requested` and outside `covered`.

    Input ranges may be overlapping, adjacent, duplicated or empty. A sweep line over their
    endpoints keeps a running count of the open ranges from each input.
    """

    def explode_endpoints(ranges: DataFrame, is_requested: int) -> DataFrame:
        stack_args = f"start_ms, {is_requested}, {1 - is_requested}, end_ms, {-is_requested}, {is_requested - 1}"
        non_empty_ranges = ranges.where("start_ms < end_ms")
        return non_empty_ranges.selectExpr(
            *keys, f"stack(2, {stack_args}) AS (at, wanted, covered)"
        )

    window = Window.partitionBy(*keys).orderBy("at")
    is_uncovered = (F.sum("wanted").over(window) > 0) & (
        F.sum("covered").over(window) == 0
    )
    return (
        explode_endpoints(requested, 1)
        .union(explode_endpoints(covered, 0))
        .groupBy(*keys, "at")
        .agg(F.sum("wanted").alias("wanted"), F.sum("covered").alias("covered"))
        .withColumn("is_open", is_uncovered)
        .withColumn(
            "turns", F.col("is_open") != F.lag("is_open", default=False).over(window)
        )
        .where("turns")
        .withColumn("end_ms", F.lead("at").over(window))
        .where("is_open")
        .select(*keys, F.col("at").alias("start_ms"), "end_ms")
    )


def merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent ranges for each key."""
    return subtract_ranges(ranges, ranges.limit(0), keys)
