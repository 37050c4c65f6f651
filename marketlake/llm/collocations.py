"""Collocation mining: find phrases that occur far more often than their parts would by chance.

`phrase_candidates` generates the potentially frequent phrases. These are sharded into double-array
tries of bounded size, and each trie is broadcast in turn to count its phrases exactly: a search
starts at every word in the corpus, all searches advance in lockstep one word at a time, and the
accepting states they reach are counted. Only per-task partial counts are shuffled, never the text.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import Ragged, sizes_to_offsets
from marketlake.llm.clauses import Clauses, read_clauses
from marketlake.llm.double_array import DEAD, ROOT, DoubleArray
from marketlake.llm.frames import (
    Batches,
    checkpoint_with_metrics,
    settled,
    split_into_shards,
    broadcast_model,
    text_bytes,
)
from marketlake.llm.phrase_candidates import candidate_phrases
from marketlake.llm.tallies import aggregate_counters
from marketlake.operators.joins import adaptive_join
from marketlake.operators.ordering import first_per_key, add_row_numbers
from marketlake.session import BoundedDataFrame

MIN_COUNT = 100
MAX_WORDS = 5
SHARD_BYTES = 64 << 20
UNKNOWN_LANGUAGE = "und"

# Approximate trie overhead per phrase, excluding its text.
_BYTES_PER_PHRASE = 48
_ID_RANGE_BITS = 14


class PhraseTrie:
    """Trie for counting phrases, keyed by language and then words, each as a fixed-width id."""

    def __init__(self, phrases: pa.Table):
        """Build the trie from distinct pairs of binary `lang` and `phrase`, each with an `id`."""
        phrases = phrases.sort_by("id")
        self.ids = phrases["id"].to_numpy()
        self._numbers = {}
        symbols = []
        sizes = []
        for language, phrase in zip(
            phrases["lang"].to_numpy(), phrases["phrase"].to_numpy()
        ):
            terms = [language, *phrase.split()]
            symbols += [
                self._numbers.setdefault(term, len(self._numbers) + 1) for term in terms
            ]
            sizes.append(len(terms))
        self._width = -(-len(self._numbers).bit_length() // 8)
        keys = self._digits(np.array(symbols, np.int64)).T.ravel()
        self._trie = DoubleArray(Ragged(keys, sizes_to_offsets(sizes) * self._width))

    def count(self, clauses: Clauses) -> np.ndarray:
        """Count the occurrences of each phrase. The empty phrase is counted once per word."""
        terms = chain([clauses.language], clauses.vocabulary.to_numpy(False))
        id_bytes = self._digits(
            np.fromiter(map(self._numbers.get, terms, repeat(0)), np.int64)
        )
        language_key = id_bytes[:, :1]
        word_keys = id_bytes[:, 1:]
        next_word = np.arange(len(clauses.codes))
        states = reduce(self._trie.advance, language_key, np.array([ROOT])).repeat(
            len(next_word)
        )
        visited_states = [states]
        while len(states):
            states = reduce(
                self._trie.advance, word_keys.take(clauses.codes[next_word], 1), states
            )
            visited_states.append(states)
            active = np.flatnonzero((states != DEAD) & clauses.goes_on[next_word])
            states = states[active]
            next_word = next_word[active] + 1
        matches = self._trie.accepts.take(np.concatenate(visited_states))
        return np.bincount(matches, minlength=len(self.ids) + 1)[1:]

    def _digits(self, term_ids: np.ndarray) -> np.ndarray:
        """Split ids into big-endian bytes, with one row per byte position."""
        return (term_ids >> 8 * np.arange(self._width)[::-1, None]).astype(np.uint8)


def count_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    shard_bytes: int = SHARD_BYTES,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Count phrases of 2 to `max_words` words that occur at least `min_count` times per language.

    Returns `lang`, `phrase` and an exact `count`. ASCII letters are lowercased. Words are split on
    spaces and tabs, and phrases never span a line break or any of `.,;:!?`. Overlapping occurrences
    and those in duplicate rows are all counted. The result also includes the individual words of
    these phrases, and the empty phrase '', whose count is the language's total word count. A null
    language is treated as 'und' and a null text as empty. No other columns are read.

    The corpus is scanned five times, plus about twice for each additional `shard_bytes` of
    candidates (about a million candidates by default). `shard_bytes` bounds every broadcast.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("a phrase has at least two words and occurs at least once")
    language = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts_df = docs.select(
        language.cast("binary").alias("lang"), text_bytes(text_col).alias("text")
    )
    phrase = F.col("phrase").cast("string")
    phrase_and_parts = F.concat(F.array(phrase, F.lit("")), F.split(phrase, " "))
    candidates_df, _ = checkpoint_with_metrics(
        candidate_phrases(texts_df, min_count, max_words, shard_bytes)
        .select(
            "lang", F.explode(phrase_and_parts.cast("array<binary>")).alias("phrase")
        )
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    row_bytes = F.length("lang") + F.length("phrase") + _BYTES_PER_PHRASE
    shard_counts = [
        _count(texts_df, shard)
        for shard in split_into_shards(candidates_df, "id", row_bytes, shard_bytes)
    ]
    frequent_df = reduce(DataFrame.union, shard_counts).where(
        F.col("count") >= min_count
    )
    joined_df = candidates_df.join(frequent_df, "id")
    return joined_df.select(F.col("lang").cast("string"), phrase, "count")


def _count(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the occurrence `count` for each candidate `id` in one shard."""
    trie = broadcast_model(texts.sparkSession, PhraseTrie(candidates.toArrow()))

    def count_partition(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        totals = np.zeros(len(trie.value.ids), np.int64)
        for clauses in read_clauses(batches):
            totals += trie.value.count(clauses)
        yield trie.value.ids[totals > 0], totals[totals > 0]

    counts_df = aggregate_counters(
        texts, count_partition, _ID_RANGE_BITS
    ).withColumnRenamed("counter", "id")
    trie.unpersist()
    return counts_df


def top_collocations(
    counts_df: DataFrame, limit: int = 2000, subsumption_pct: int = 100
) -> DataFrame:
    """Return the `limit` highest-scoring phrases per language from the output of `count_phrases`.

    For a phrase that occurs `a` times in `n` words, a split into parts that occur `l` and `r` times
    scores floor(1000 * a * n / (l * r)), in exact arithmetic. The phrase's `score` is the minimum
    over its splits, with ties going to the leftmost. A phrase is dropped if a longer phrase that
    contains it has at least `subsumption_pct` percent of its count. `rank` starts at 1 and is
    ordered by score and count descending, then by the phrase's UTF-8 bytes. Languages without
    phrases produce no rows.
    """
    counts_df, size = settled(counts_df)
    key_cols = ["lang", "phrase"]
    phrases_df = counts_df.where(F.col("phrase").contains(" ")).select(
        *key_cols,
        F.col("count").alias("a"),
        F.size(F.split("phrase", " ")).alias("words"),
    )
    # A phrase is never more frequent than its subphrases, so only check phrases one word longer.
    subphrase = F.explode(
        F.array(_first(F.col("words") - 1), _last(F.col("words") - 1))
    )
    subphrases_df = phrases_df.where("words > 2").withColumn("phrase", subphrase)
    unsubsumed_df = phrases_df.join(
        subphrases_df.groupBy(key_cols).agg(F.max("a").alias("outer")), key_cols, "left"
    ).where(
        F.col("outer").isNull() | (100 * F.col("outer") < subsumption_pct * F.col("a"))
    )

    splits_df = unsubsumed_df.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    )
    parts = {
        "l": _first(F.col("k")),
        "r": _last(F.col("words") - F.col("k")),
        "n": F.lit(""),
    }
    for name, part in parts.items():
        part_counts = BoundedDataFrame(
            counts_df.selectExpr("lang", "phrase AS part", f"count AS {name}"), size
        )
        splits_df = adaptive_join(
            splits_df.withColumn("part", part), part_counts, ["lang", "part"]
        ).drop("part")
    decimals = {name: F.col(name).cast("decimal(19)") for name in ("a", "l", "r", "n")}
    score = F.call_function(
        "div", decimals["a"] * decimals["n"] * 1000, decimals["l"] * decimals["r"]
    )
    scored_df = first_per_key(
        splits_df.withColumn("score", score), key_cols[::-1], ["score", "k"]
    )

    # Phrases may be skewed toward one language, so rank by range partition instead of one window.
    negated_df = scored_df.withColumns(
        {"less_score": -F.col("score"), "less_a": -F.col("a")}
    )
    numbered_df = add_row_numbers(
        negated_df, ["lang"], ["less_score", "less_a", "phrase"]
    )
    ranked_df = numbered_df.withColumnRenamed("position", "rank").where(
        F.col("rank") <= limit
    )
    return ranked_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _first(num_words: Column) -> Column:
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), num_words)


def _last(num_words: Column) -> Column:
    return _first(-num_words)
