"""Interpolated Kneser-Ney models of arbitrary size, stored as shards of sorted hash arrays.

4-grams are sharded by their two middle characters. Both belong to the 4-gram's context and its
3-gram suffix, and one is the context of its 2-gram suffix, so a shard can score its 4-grams locally
once the few lower-order n-grams are replicated to it. Scores for the most frequent 4-grams are
precomputed into a broadcast lookup table. Only each text's counts of the remaining 4-grams are
shuffled to the shards.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import Ragged, sizes_to_offsets, run_offsets, mix64
from marketlake.llm.character_grams import (
    SYMBOL_BITS,
    NGRAM_ORDER,
    iter_char_ngrams,
    last,
)
from marketlake.llm.frames import (
    Batches,
    iter_blocks,
    map_batches,
    settled,
    broadcast_model,
    iter_values_by_key,
)

_SYMBOL_MASK = (1 << SYMBOL_BITS) - 1

# Record layouts for shard entries and queries. A query is a 4-gram's count in the text `digest`.
_ENTRY_DTYPE = np.dtype(
    [("lang", "<i4"), ("order", "<i4"), ("gram", "<u8"), ("count", "<i8")]
)
_QUERY_DTYPE = np.dtype([("digest", "V16"), ("gram", "<u8"), ("count", "<i8")])
_PACKED_SCHEMA = "shard long, pack binary"


class _HashTable(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "_HashTable":
        hashes = mix64(ngrams)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        hashes = mix64(ngrams)
        result = np.full((len(ngrams), *self.values.shape[1:]), default, float)
        positions = self.hashes.searchsorted(hashes)
        matches = np.flatnonzero(positions < len(self.hashes))
        matches = matches[self.hashes[positions[matches]] == hashes[matches]]
        result[matches] = self.values[positions[matches]]
        return result


class KneserNey:
    """A single-language model, or a shard of one that holds all n-grams for some contexts."""

    def __init__(self, levels: Iterable[tuple[np.ndarray, np.ndarray, float]]):
        """Build the model from (distinct n-grams, counts, discount) for each order from 1 up."""
        self._levels = []
        for ngrams, counts, discount in levels:
            contexts, context_ids, num_successors = np.unique(
                ngrams >> SYMBOL_BITS, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, counts)
            discounted_probs = _HashTable.of(
                ngrams, (counts - discount) / totals[context_ids]
            )
            self._levels.append(
                (
                    discounted_probs,
                    _HashTable.of(contexts, discount * num_successors / totals),
                )
            )

    def probabilities(self, ngrams: np.ndarray, order: int = NGRAM_ORDER) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding ones."""
        if not order:
            return np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        discounted_probs, backoff_weights = self._levels[order - 1]
        suffix_ids, suffixes = pd.factorize(last(ngrams, order - 1))
        lower_order_probs = self.probabilities(suffixes, order - 1)[suffix_ids]
        return (
            discounted_probs.get(ngrams, 0)
            + backoff_weights.get(ngrams >> SYMBOL_BITS, 1) * lower_order_probs
        )


class ShardedModels:
    """Sharded per-language models that score 4-grams by surprisal (negative log probability)."""

    def __init__(self, counts_df: DataFrame, num_languages: int, shard_ngrams: int):
        """Build the models from the `count` of each 4-`gram` per `lang`, an index below `num_languages`."""
        levels = [
            counts_df.select("lang", F.lit(NGRAM_ORDER).alias("order"), "gram", "count")
        ]
        for order in range(NGRAM_ORDER - 1, 0, -1):
            # Lower orders use continuation counts: the number of distinct preceding characters.
            suffix = (
                F.col("gram").bitwiseAND((1 << (SYMBOL_BITS * order)) - 1).alias("gram")
            )
            levels.append(
                levels[-1].groupBy("lang", F.lit(order).alias("order"), suffix).count()
            )
        entries_df, num_entries = settled(reduce(DataFrame.union, levels))
        self._discounts = np.zeros((num_languages, NGRAM_ORDER))
        self._side = isqrt(num_entries // shard_ngrams) + 1
        count_of_counts = (
            F.count_if(F.col("count") == frequency) for frequency in (1, 2)
        )
        for lang, order, num_singletons, num_doubletons in (
            entries_df.groupBy("lang", "order").agg(*count_of_counts).collect()
        ):
            self._discounts[lang, order - 1] = _estimate_discount(
                num_singletons, num_doubletons
            )
        self._shards = settled(
            _pack_rows(entries_df.withColumn("shard", self._homes()), _ENTRY_DTYPE)
        ).rows

        ranked_df = (
            counts_df.groupBy("gram")
            .agg(F.sum("count").alias("n"))
            .orderBy(F.desc("n"), "gram")
        )
        self._frequent = self._table(
            ranked_df.limit(max(1, shard_ngrams // num_languages))
        )

    def cross_entropies(self, texts_df: DataFrame) -> DataFrame:
        """Return the `text`'s `length` and `entropies` (nats per character) for each 16-byte `digest`."""
        frequent_broadcast = broadcast_model(texts_df.sparkSession, self._frequent)
        grid_size = self._side
        schema = (
            f"digest binary, length long, surprises array<double>, {_PACKED_SCHEMA}"
        )
        partial_df = settled(
            map_batches(
                texts_df,
                lambda batches: _read(batches, frequent_broadcast.value, grid_size),
                schema,
            )
        ).rows
        shard_scores_df = self._ask(
            partial_df.where(F.col("shard").isNotNull()).select("shard", "pack")
        )
        scored_df = partial_df.where(F.col("shard").isNull()).unionByName(
            shard_scores_df, allowMissingColumns=True
        )
        # Duplicate texts share a digest and scale both sums equally, so the ratio is unaffected.
        total_length = F.greatest(F.sum("length"), F.lit(1))
        entropies = (
            F.sum(F.get("surprises", lang)) / total_length
            for lang in range(len(self._discounts))
        )
        aggregations = F.array(*entropies).alias("entropies"), F.max("length").alias(
            "length"
        )
        return settled(scored_df.groupBy("digest").agg(*aggregations)).rows

    def _homes(self) -> Column:
        """Explode an n-gram into one row per shard that needs it. Shards form a square grid."""

        def axis_coords(offset_from_end: int) -> Column:
            coord = (
                F.shiftrightunsigned("gram", SYMBOL_BITS * offset_from_end).bitwiseAND(
                    _SYMBOL_MASK
                )
                % self._side
            )
            all_coords = F.sequence(F.lit(0), F.lit(self._side - 1))
            return F.when(F.col("order") > offset_from_end, F.array(coord)).otherwise(
                all_coords
            )

        def shards_in_row(row: Column) -> Column:
            return F.transform(axis_coords(2), lambda column: row * self._side + column)

        return F.explode(F.flatten(F.transform(axis_coords(1), shards_in_row)))

    def _table(self, ngrams_df: DataFrame) -> _HashTable:
        """Build a surprisal lookup table for a bounded set of 4-grams, querying each as a text."""
        digest = F.unhex(F.lpad(F.hex("gram"), 32, "0"))
        queries_df = ngrams_df.withColumns(
            {"digest": digest, "count": F.lit(1), "order": F.lit(NGRAM_ORDER)}
        )
        scores = self._ask(
            _pack_rows(queries_df.withColumn("shard", self._homes()), _QUERY_DTYPE)
        ).toArrow()
        ngrams = Ragged.of_bytes(scores["digest"].combine_chunks()).values.view(">u8")[
            1::2
        ]
        surprisals = Ragged.of_lists(scores["surprises"].combine_chunks()).values
        return _HashTable.of(
            ngrams.astype(np.uint64), surprisals.reshape(len(ngrams), -1)
        )

    def _ask(self, queries_df: DataFrame) -> DataFrame:
        """Score packed queries on their shards, returning partial `surprises` sums per `digest`."""
        discounts = self._discounts

        def score_partition(batches: Batches) -> Iterator[list]:
            for key, packs in iter_values_by_key(batches):
                if not key["asks"]:
                    models = _build_models(
                        np.concatenate(
                            [_unpack_records(p, _ENTRY_DTYPE) for p in packs]
                        ),
                        discounts,
                    )
                    continue
                for queries in (_unpack_records(pack, _QUERY_DTYPE) for pack in packs):
                    group_starts = run_offsets(queries["digest"])[:-1]
                    surprisals = [
                        -np.log(model.probabilities(queries["gram"]))
                        for model in models
                    ]
                    sums = np.add.reduceat(
                        surprisals * queries["count"], group_starts, axis=1
                    )
                    yield [
                        queries["digest"][group_starts].tolist(),
                        _matrix_to_list_array(sums.T),
                    ]

        combined_df = self._shards.selectExpr("*", "false asks").union(
            queries_df.selectExpr("*", "true")
        )
        partitioned_df = combined_df.repartition("shard").sortWithinPartitions(
            "shard", "asks"
        )
        keyed_df = partitioned_df.select(F.struct("shard", "asks").alias("key"), "pack")
        return map_batches(
            keyed_df, score_partition, "digest binary, surprises array<double>"
        )


def _read(
    batches: Batches, frequent_table: _HashTable, grid_size: int
) -> Iterator[list]:
    """Yield each text's length and frequent 4-gram surprisals, and packed queries for the rest."""
    for block in iter_blocks(batches, "text"):
        num_rows = len(block)
        encoded_digests = block["digest"].dictionary_encode()
        digests = Ragged.of_bytes(encoded_digests.dictionary).values.view(
            _QUERY_DTYPE["digest"]
        )
        totals = np.zeros((num_rows, frequent_table.values.shape[1]))
        lengths = np.zeros(num_rows, np.int64)
        for rows, sizes, ngrams in iter_char_ngrams(block["text"]):
            ngram_ids, distinct_ngrams = pd.factorize(ngrams)
            cached_surprisals = frequent_table.get(distinct_ngrams, np.nan)
            starts = sizes_to_offsets(sizes)[:-1]
            lengths[rows] += sizes
            for total, surprisals in zip(
                totals.T, np.nan_to_num(cached_surprisals).T.copy()
            ):
                total[rows] += np.add.reduceat(surprisals[ngram_ids], starts)
            misses = np.flatnonzero(np.isnan(cached_surprisals[:, 0])[ngram_ids])
            digest_ids = encoded_digests.indices.to_numpy()[
                rows[starts.searchsorted(misses, "right") - 1]
            ]
            pairs, counts = np.unique(
                digest_ids.astype(np.int64) << 32 | ngram_ids[misses],
                return_counts=True,
            )
            query_ngrams = distinct_ngrams[pairs & 0xFFFFFFFF]
            grid_row, grid_col = (
                (query_ngrams >> SYMBOL_BITS * offset_from_end & _SYMBOL_MASK)
                % grid_size
                for offset_from_end in (1, 2)
            )
            queries = np.rec.fromarrays(
                [digests[pairs >> 32], query_ngrams, counts], _QUERY_DTYPE
            )
            shards, packs = _pack_records(grid_row * grid_size + grid_col, queries)
            yield [*[[None] * len(shards)] * 3, shards, packs]
        yield [
            block["digest"],
            lengths,
            _matrix_to_list_array(totals),
            *[[None] * num_rows] * 2,
        ]


def _build_models(entries: np.ndarray, discounts: np.ndarray) -> list[KneserNey]:
    def iter_levels(lang: int) -> Iterator[tuple]:
        lang_entries = entries[entries["lang"] == lang]
        for order, discount in enumerate(discounts[lang], 1):
            order_entries = lang_entries[lang_entries["order"] == order]
            yield order_entries["gram"], order_entries["count"], discount

    return [KneserNey(iter_levels(lang)) for lang in range(len(discounts))]


def _pack_rows(df: DataFrame, record_dtype: np.dtype) -> DataFrame:
    """Serialize the `record_dtype` fields of `df` into one binary `pack` per `shard` and batch."""

    def pack_partition(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            shard_ids, *fields = (column.to_numpy(False) for column in batch.columns)
            yield _pack_records(shard_ids, np.rec.fromarrays(fields, record_dtype))

    return map_batches(
        df.select("shard", *record_dtype.names), pack_partition, _PACKED_SCHEMA
    )


def _pack_records(
    shard_ids: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    order = shard_ids.argsort(kind="stable")
    offsets = run_offsets(shard_ids[order])
    packs = Ragged(records[order].view(np.uint8), offsets * records.itemsize)
    return shard_ids[order[offsets[:-1]]], packs.to_binary()


def _unpack_records(pack: pa.Scalar, record_dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(pack.as_buffer(), record_dtype)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def _estimate_discount(num_singletons: int, num_doubletons: int) -> float:
    """Estimate the absolute discount from the number of n-grams with counts of one and two."""
    return min(
        0.9, max(0.1, num_singletons / max(1, num_singletons + 2 * num_doubletons))
    )
