"""Table partitioning layouts and partition sets."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import ColumnOrName, blank_to_null
from marketlake.functions.epochs import day_of, format_iso_seconds
from marketlake.markets import Selection
from marketlake.operators.joins import adaptive_join
from marketlake.schemas import Schema, conform_to_schema
from marketlake.session import BoundedDataFrame, checkpoint, observe_row_count

SYMBOL_BUCKET = "symbol_bucket"

# The column that identifies a partition by concatenating all of its partition values.
PARTITION_KEY = "partition_key"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_LEVEL_SEPARATOR = "\N{INFORMATION SEPARATOR ONE}"

# Supported time partition transforms. Each produces strings that sort chronologically.
_TIME_PARTITION_TRANSFORMS = {
    "ts_month": lambda ts: F.left(day_of(ts).cast("string"), F.lit(len("2024-01"))),
    "ts_date": lambda ts: day_of(ts).cast("string"),
    "ts_hour": lambda ts: F.substring_index(format_iso_seconds(ts), ":", 1),
}


class Partitions(NamedTuple):
    """A set of table partitions, identified by the `PARTITION_KEY` column of checkpointed `rows`.

    Only the row `count` and the non-null bounds of the top-level partition column reach the driver.
    """

    rows: DataFrame
    count: int
    first: str | None
    last: str | None

    @classmethod
    def of(cls, df: DataFrame) -> "Partitions":
        """Checkpoint a DataFrame of partition keys and collect its row count and bounds."""
        top_level_expr = f"nullif(substring_index({PARTITION_KEY}, '{_LEVEL_SEPARATOR}', 1), '{NULL_PARTITION}') AS top"
        bounds = map(F.expr, ["min(top) AS first", "max(top) AS last"])
        observed_df, observation = observe_row_count(
            df.selectExpr("*", top_level_expr), *bounds
        )
        checkpointed_df = checkpoint(observed_df).drop("top")
        metrics = observation.get
        return cls(checkpointed_df, metrics["rows"], metrics["first"], metrics["last"])

    def may_lie_under(self, value: str) -> bool:
        """Return whether any partition in the set could have this top-level partition value."""
        return (
            value == NULL_PARTITION
            or self.first is not None
            and self.first <= value <= self.last
        )


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning and sort order.

    Files are sorted by `sort_by`, so Parquet statistics can skip other markets and symbols. With
    `files_in_order`, the sort order also holds across a partition's files, in file name order.

    `ts_month`, `ts_date` and `ts_hour` can be partition columns without being in the schema, in
    which case they are derived from the `time` column. Likewise, `symbol_bucket` hashes symbols
    into `buckets`, so reading or updating a few symbols skips the files of most others.

    `hidden` columns are stored and preserved by all writers, but not exposed to readers. Setting
    `key` makes the table a change log, where the row with the highest values of the `greatest`
    expressions wins for each key.
    """

    schema: Schema
    partition_by: Sequence[str]
    sort_by: Sequence[str]
    time: str = "ts_event"
    buckets: int = 1
    hidden: Schema = field(default_factory=dict)
    key: Sequence[str] = ()
    greatest: Sequence[str] = ()
    files_in_order: bool = False

    @property
    def full_schema(self) -> Schema:
        """The schema including the hidden columns."""
        return {**self.schema, **self.hidden}

    @property
    def stored_schema(self) -> Schema:
        """The full schema including the derived partition columns."""
        derived_cols = [name for name in self.partition_by if name not in self.schema]
        return self.full_schema | {
            n: "bigint" if n == SYMBOL_BUCKET else "string" for n in derived_cols
        }

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the full schema and add the derived partition columns."""
        derived_cols = {
            name: (
                self._bucket("symbol")
                if name == SYMBOL_BUCKET
                else _time_partition_value(name, self.time)
            )
            for name in self.partition_by
            if name not in self.schema
        }
        return conform_to_schema(df, self.full_schema).withColumns(derived_cols)

    def partition_key(self) -> Column:
        """Return the `PARTITION_KEY` expression for stored rows."""
        return _build_partition_key(*self.partition_by)

    def within(self, stored: DataFrame, partitions: Partitions) -> DataFrame:
        """Return the stored rows in `partitions`, pruning all other partitions from the scan."""
        return self._join(stored, partitions, "left_semi")

    def outside(self, stored: DataFrame, partitions: Partitions) -> DataFrame:
        """Return the stored rows that are not in `partitions`."""
        return self._join(stored, partitions, "left_anti")

    def _join(self, stored: DataFrame, partitions: Partitions, how: str) -> DataFrame:
        # Dynamic partition pruning requires a comparison predicate on the other side of the join.
        keys_df = partitions.rows.select(PARTITION_KEY).where(F.col(PARTITION_KEY) > "")
        keyed_df = stored.select("*", self.partition_key())
        bounded_keys = BoundedDataFrame(keys_df, partitions.count)
        return adaptive_join(keyed_df, bounded_keys, [PARTITION_KEY], how).drop(
            PARTITION_KEY
        )

    def between(self, start: int, end: int) -> Column:
        """Return a partition filter that covers the time range [start, end)."""
        predicate = F.lit(True)
        for name in filter(_TIME_PARTITION_TRANSFORMS.get, self.partition_by):
            first, last = (
                _TIME_PARTITION_TRANSFORMS[name](F.lit(ts)) for ts in (start, end - 1)
            )
            predicate &= F.col(name).between(first, last) | F.col(name).isNull()
        return predicate

    def holding(self, selection: Selection) -> Column:
        """Return a partition filter that matches the buckets of the selected symbols."""
        if SYMBOL_BUCKET not in self.partition_by or not selection.names_symbols:
            return F.lit(True)
        if selection.symbols is not None:
            return F.col(SYMBOL_BUCKET).isin(
                [self._bucket(F.lit(s)) for s in selection.symbols]
            )
        buckets_df = selection.listed.rows.agg(F.collect_set(self._bucket("symbol")))
        return F.array_contains(buckets_df.scalar(), F.col(SYMBOL_BUCKET))

    def in_own_bucket(self) -> Column:
        """Return an always-true predicate that lets Spark prune buckets for any `symbol = ...`."""
        if SYMBOL_BUCKET not in self.partition_by:
            return F.lit(True)
        return F.col(SYMBOL_BUCKET) == self._bucket("symbol")

    def _bucket(self, symbol: ColumnOrName) -> Column:
        return F.pmod(F.xxhash64(symbol), F.lit(self.buckets))


def partition_label() -> Column:
    """Format `PARTITION_KEY` for display, with slashes between the partition values."""
    return F.translate(PARTITION_KEY, _LEVEL_SEPARATOR, "/")


@cache
def _time_partition_value(name: str, time: str) -> Column:
    return _TIME_PARTITION_TRANSFORMS[name](time)


@cache
def _build_partition_key(*levels: str) -> Column:
    values = (blank_to_null(F.col(name).cast("string")) for name in levels)
    non_null_values = (F.coalesce(value, F.lit(NULL_PARTITION)) for value in values)
    return F.concat_ws(_LEVEL_SEPARATOR, *non_null_values).alias(PARTITION_KEY)
