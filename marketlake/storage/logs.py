"""Append-only logs with atomic batch writes."""

import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.ordering import first_per_key, desc_nulls_last_order
from marketlake.schemas import Schema, conform_to_schema, to_ddl, create_empty_df
from marketlake.storage.locations import Location

# After this many batches a `CompactedLog` writes a full snapshot, which readers then start from.
BATCHES_PER_COMPACTION = 16

_COMPACTED_SUFFIX = "-whole"


class AppendOnlyLog:
    """An append-only table with one partition per appended batch."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema

    def batches(self) -> list[str]:
        """Return the names of the batches appended so far."""
        names = self.location.names()
        return [
            unquote(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]

    def read(
        self, with_batch: bool = False, batches: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the full log or only the given `batches`, optionally with the `batch` column."""
        schema = {**self.schema, "batch": "string"}
        root = str(self.location)
        if self.batches() if batches is None else batches:
            reader = self.spark.read.schema(to_ddl(schema)).option("basePath", root)
            df = reader.parquet(
                *([f"{root}/batch={name}" for name in batches or ()] or [root])
            )
        else:
            df = create_empty_df(self.spark, schema)
        return df if with_batch else df.drop("batch")

    def next_name(self) -> str:
        """Generate a unique batch name that sorts after earlier generated names."""
        return f"{len(self.batches()):010d}-{uuid.uuid4().hex}"

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append a batch. An empty batch writes no files.

        Unnamed batches get generated names that sort in append order. Appending a named batch
        again overwrites the previous attempt, so job reruns are idempotent.
        """
        name = batch or self.next_name()
        rows = (
            conform_to_schema(rows, self.schema)
            .hint("rebalance")
            .withColumn("batch", F.lit(name))
        )
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(str(self.location), "overwrite", ["batch"])


class CompactedLog(AppendOnlyLog):
    """A log that is periodically compacted to limit the number of batches that readers scan.

    Compaction appends a snapshot batch and overwrites nothing, so concurrent reads are safe.
    """

    def current_batches(self) -> list[str]:
        """Return the names of the latest snapshot batch and all later batches."""
        names = self.batches()
        snapshot_indices = [
            i for i, name in enumerate(names) if name.endswith(_COMPACTED_SUFFIX)
        ]
        return names[max(snapshot_indices, default=0) :]

    def compact_if_long(self, build_snapshot: Callable[[], DataFrame]) -> None:
        """Append a snapshot that supersedes the current batches if there are too many of them."""
        if len(self.current_batches()) > BATCHES_PER_COMPACTION:
            self.append(build_snapshot(), self.next_name() + _COMPACTED_SUFFIX)


class KeyedLog(CompactedLog):
    """A log where the latest row per key wins. Within a batch, the highest `ties` values win."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        ties: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._keys, self._ties = keys, ties

    def latest(self) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to the scan."""
        batches = self.current_batches()
        df = self.read(with_batch=True, batches=batches)
        if len(batches) > 1:
            df = first_per_key(
                df, self._keys, desc_nulls_last_order("batch", *self._ties)
            )
        return df.drop("batch")

    def put(self, rows: DataFrame) -> None:
        """Upsert `rows` by key, compacting the log if needed."""
        self.append(rows)
        self.compact_if_long(self.latest)


def batch_name_expr(job: str, columns: Sequence[str]) -> Column:
    """Build an aggregate that names a batch by its job and an order-independent input hash."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(38)"))
    return F.concat_ws(
        "-", F.lit(job), F.count("*"), F.hex(F.xxhash64(hash_sum))
    ).alias("batch")


def compute_batch_name(job: str, rows: DataFrame) -> str:
    """Evaluate `batch_name_expr` on `rows`, so a rerun on the same input overwrites its batch."""
    return rows.agg(batch_name_expr(job, rows.columns)).first()[0]
