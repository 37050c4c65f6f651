"""Generate candidate frequent phrases from a corpus, with no false negatives.

Phrases are hashed into counters, about two counters per word in the corpus. A counter is an upper
bound on the frequency of each of its phrases, so phrases in low-count counters can be pruned.
Bigrams are filtered first. By the Apriori principle, a longer phrase can be frequent only if all
its bigrams are, so few longer phrases need to be counted. Only the remaining candidates are
materialized as text.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import mix64
from marketlake.llm.clauses import Clauses, read_clauses
from marketlake.llm.frames import (
    Batches,
    repartition_and_sort,
    map_batches,
    checkpoint_with_metrics,
    split_into_shards,
    broadcast_model,
    iter_values_by_key,
)
from marketlake.llm.tallies import aggregate_counters

_TEXT_BYTES_PER_COUNTER = 4
_RANGE_BITS = 22
_NUM_PACKS = 64

# A `CounterSet` allocates two to four 64-bit words per member.
_BYTES_PER_MEMBER = 32
_BITS_PER_MEMBER = 4


class CounterSet(NamedTuple):
    """A blocked Bloom filter over counter ids, storing each member's bits in one 64-bit word."""

    words: np.ndarray

    @classmethod
    def of(cls, counters_df: DataFrame, max_bytes: int) -> "CounterSet":
        """Build a filter from the `counter` column.

        The false positive rate increases if `max_bytes` is too small for the number of counters.
        """
        max_slots = max(1, min(counters_df.count() * _BYTES_PER_MEMBER, max_bytes) // 8)
        n_slots = 1 << (max_slots.bit_length() - 1)

        def compute_masks(batches: Batches) -> Iterator[list]:
            for batch in batches:
                slots, masks = _bloom_slots_and_masks(
                    batch["counter"].to_numpy(), n_slots
                )
                yield [slots, masks.view(np.int64)]

        masks_df = map_batches(counters_df, compute_masks, "word long, bits long")
        merged_masks = (
            masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(n_slots, np.int64)
        words[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, counters: np.ndarray) -> np.ndarray:
        """Test each counter for membership, with rare false positives and no false negatives."""
        slots, masks = _bloom_slots_and_masks(counters, len(self.words))
        return self.words.take(slots) & masks == masks


def _bloom_slots_and_masks(
    counters: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(counters.view(np.uint64))
    bit_masks = (
        np.uint64(1) << (hashes >> 6 * n & 63) for n in range(_BITS_PER_MEMBER)
    )
    return counters & (n_slots - 1), reduce(np.bitwise_or, bit_masks)


class _PhraseFilter(NamedTuple):
    """Hashes phrases of the given `lengths` into 2**`bits` counters.

    If `pairs`, a broadcast `CounterSet` of frequent bigrams, is set, only phrases whose bigrams are
    all in it are kept.
    """

    bits: int
    lengths: range
    pairs: Broadcast | None = None

    def phrases(self, clauses: Clauses) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each phrase length with its phrases' starting word indices and counter ids."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, clauses.vocabulary.to_numpy(False))
        word_hashes = np.fromiter(vocab_hashes, np.uint64).take(clauses.codes)
        can_extend = clauses.goes_on
        starts = np.flatnonzero(clauses.goes_on)
        hashes = mix64(
            word_hashes[starts] ^ np.uint64(xxhash.xxh3_64_intdigest(clauses.language))
        )
        for length in range(2, self.lengths.stop):
            hashes = mix64(hashes + word_hashes[starts + length - 1])
            if length == 2 and self.pairs is not None:
                frequent_idx = np.flatnonzero(
                    self.pairs.value.may_hold(self._counters(hashes))
                )
                starts = starts[frequent_idx]
                hashes = hashes[frequent_idx]
                can_extend = np.zeros_like(can_extend)
                can_extend[starts] = True
            if length in self.lengths:
                yield length, starts, self._counters(hashes)
            extendable_idx = np.flatnonzero(can_extend[starts + length - 1])
            starts = starts[extendable_idx]
            hashes = hashes[extendable_idx]

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.bits)).view(np.int64)


def candidate_phrases(
    texts: DataFrame, min_count: int, max_words: int, shard_bytes: int
) -> DataFrame:
    """Return every (`lang`, `phrase`) of 2 to `max_words` words seen at least `min_count` times.

    The result may include a few rarer phrases as false positives. Both columns are binary, like
    `lang` and `text` in `texts`. Each broadcast filter is limited to `shard_bytes`.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(_RANGE_BITS, (total_bytes // _TEXT_BYTES_PER_COUNTER).bit_length())
    heavy_counters_df = _find_heavy_counters(
        texts, _PhraseFilter(bits, range(2, 3)), min_count
    )
    bigram_bloom = broadcast_model(spark, CounterSet.of(heavy_counters_df, shard_bytes))
    if max_words > 2:
        long_phrase_filter = _PhraseFilter(bits, range(3, max_words + 1), bigram_bloom)
        heavy_counters_df = heavy_counters_df.union(
            _find_heavy_counters(texts, long_phrase_filter, min_count)
        )
    phrase_filter = _PhraseFilter(bits, range(2, max_words + 1), bigram_bloom)
    candidate_dfs = []
    for shard in split_into_shards(
        heavy_counters_df, "counter", F.lit(_BYTES_PER_MEMBER), shard_bytes
    ):
        shard_bloom = broadcast_model(spark, CounterSet.of(shard, shard_bytes))
        candidate_dfs.append(
            _extract_matching_phrases(texts, phrase_filter, shard_bloom)
        )
        shard_bloom.unpersist()
    bigram_bloom.unpersist()
    return reduce(DataFrame.union, candidate_dfs).distinct()


def _find_heavy_counters(
    texts: DataFrame, phrase_filter: _PhraseFilter, min_count: int
) -> DataFrame:
    def count_phrases(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for clauses in read_clauses(batches):
            counter_ids = np.concatenate(
                [counters for _, _, counters in phrase_filter.phrases(clauses)]
            )
            yield np.unique(counter_ids, return_counts=True)

    return aggregate_counters(texts, count_phrases, _RANGE_BITS, min_count).select(
        "counter"
    )


def _extract_matching_phrases(
    texts: DataFrame, phrase_filter: _PhraseFilter, shard_bloom: Broadcast
) -> DataFrame:
    """Return the distinct phrases that pass `phrase_filter` and have a counter in `shard_bloom`.

    Almost every task sees almost every phrase, so phrases, like counters, are shuffled in packs
    rather than one per row. Packs are newline-delimited, as a phrase cannot contain a newline.
    """

    def pack_phrases(batches: Batches) -> Iterator[list]:
        phrases_by_lang = defaultdict(set)
        for clauses in read_clauses(batches):
            for length, starts, counters in phrase_filter.phrases(clauses):
                phrases = clauses.spell(
                    starts[shard_bloom.value.may_hold(counters)], length
                )
                phrases_by_lang[clauses.language].update(phrases.to_numpy(False))
        for language, phrases in phrases_by_lang.items():
            buckets = defaultdict(list)
            for phrase in phrases:
                buckets[zlib.crc32(phrase) % _NUM_PACKS].append(phrase)
            keys = [{"lang": language, "part": bucket} for bucket in buckets]
            yield [keys, [b"\n".join(lines) for lines in buckets.values()]]

    def deduplicate_phrases(batches: Batches) -> Iterator[list]:
        for key, packs in iter_values_by_key(batches):
            phrases = {line for pack in packs for line in pack.as_py().split(b"\n")}
            yield [[key["lang"]] * len(phrases), list(phrases)]

    packs_df = map_batches(
        texts, pack_phrases, "pack struct<lang: binary, part: int>, lines binary"
    )
    return checkpoint_with_metrics(
        map_batches(
            repartition_and_sort(packs_df, "pack"),
            deduplicate_phrases,
            "lang binary, phrase binary",
        )
    )[0]
