"""Helpers for logging job metrics without an extra pass over the result."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import null_to_zero
from marketlake.session import checkpoint, observe_row_count

logger = logging.getLogger("marketlake")


def count_by_value(column: str, values: Iterable[str]) -> dict[str, Column]:
    """Map each value to an aggregate expression that counts the rows where `column` equals it."""
    return {value: F.count_if(F.col(column) == value) for value in values}


def checkpoint_and_log(
    job: str, df: DataFrame, metrics: Mapping[str, Column] | None = None
) -> DataFrame:
    """Checkpoint a job's result and log its row count and any additional `metrics`."""
    df, observation = observe_row_count(
        df, *(agg.alias(name) for name, agg in (metrics or {}).items())
    )
    result = checkpoint(df)
    log_totals(job, observation.get)
    return result


def log_totals(job: str, metrics: Mapping[str, object]) -> None:
    """Log a job's metrics as one line of `name=value` pairs."""
    logger.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    return df.groupBy(*keys).agg(*(agg.alias(name) for name, agg in aggs.items()))


def combine_stage_counts(
    stage_dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Combine the counts of several stages into one row per key, filling missing counts with 0."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), stage_dfs
    )
    count_cols = [name for name in combined.columns if name not in keys]
    return aggregate_by_key(
        combined, keys, {name: null_to_zero(F.sum(name)) for name in count_cols}
    )
