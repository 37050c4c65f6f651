"""Join helpers that handle data skew by broadcasting or salting."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import BoundedDataFrame, checkpoint, checkpoint_and_count

# Lookup rows hold only a key and a few numbers, so this limits a broadcast to tens of megabytes.
BROADCAST_ROWS = 250_000
ROWS_PER_TASK = 2_000_000

# Any key outside the top 10,000 accounts for less than 0.01% of the rows.
MAX_SALTED_KEYS = 10_000


def adaptive_join(
    rows: DataFrame,
    per_key: DataFrame | BoundedDataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: bool = True,
) -> DataFrame:
    """Join a large table to a narrow lookup table that has only a few rows per join key.

    Unless `per_key` is known to be small, it is checkpointed and counted. If it is small, it is
    broadcast and `rows` is not shuffled. Otherwise both sides are shuffled and hot keys are salted.
    Detecting hot keys costs an extra pass over `rows`, so disable `hot_keys` if the join key is too
    granular to be skewed. `how` may be any join type that drops unmatched rows of `per_key`.
    """
    lookup_df, row_count = (
        per_key if isinstance(per_key, BoundedDataFrame) else (per_key, math.inf)
    )
    if row_count > BROADCAST_ROWS:
        lookup_df, row_count = checkpoint_and_count(lookup_df)
    if row_count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return (
        salted_join(rows, lookup_df, keys, how)
        if hot_keys
        else rows.join(lookup_df, list(keys), how)
    )


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join with salting, splitting each hot key of `rows` across tasks based on its row count."""
    keys = list(keys)
    hot_keys_df = checkpoint(
        rows.groupBy(keys)
        .agg(F.ceil(F.count("*") / rows_per_task).alias("_parts"))
        .where(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"))
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce("_parts", F.lit(1))
    # Salting by input partition id also spreads exact duplicates and is stable across task retries.
    row_salt = F.pmod(F.spark_partition_id(), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left_df, right_df = (
        df.join(F.broadcast(hot_keys_df), keys, "left")
        .withColumn("_salt", salt)
        .drop("_parts")
        for df, salt in ((rows, row_salt), (per_key, all_salts))
    )
    return left_df.join(right_df, [*keys, "_salt"], how).drop("_salt")


def semi_join(
    rows: DataFrame, other: DataFrame | BoundedDataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def anti_join(
    rows: DataFrame, other: DataFrame | BoundedDataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def _filter_by_keys(
    rows: DataFrame, other: DataFrame | BoundedDataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_key = F.struct(*keys).alias("_key")
    if isinstance(other, BoundedDataFrame):
        distinct_keys = BoundedDataFrame(
            other.rows.select(join_key).distinct(), other.count
        )
    else:
        distinct_keys = other.select(join_key).distinct()
    return adaptive_join(rows.select("*", join_key), distinct_keys, ["_key"], how).drop(
        "_key"
    )
