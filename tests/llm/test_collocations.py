import random
from functools import reduce

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import collocations, queries
from marketlake.llm.arrays import Ragged
from marketlake.llm.collocations import count_phrases, top_collocations
from marketlake.llm.double_array import ROOT, DoubleArray
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMNS, prose

COUNTS_SCHEMA = "lang string, phrase string, count long"


def corpus(spark, rows):
    extra_columns = (
        f"'x' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "phrase", "counter"]
    )
    return spark.createDataFrame(rows, "lang string, text string").selectExpr(
        "*", *extra_columns
    )


def generate_text(seed, length):
    """Generate synthetic text with recurring phrases, mixed case and every separator type."""
    rng = random.Random(seed)
    phrases = [
        "New York",
        "new york city hall",
        "É é",
        "a a a",
        "one two three four five six",
        "ß\0",
    ]
    words = [*phrases, *prose("rare", 25).split(), "the", "of", "a\xa0b"]
    separators = [*" " * 30, "\t", "  ", *".,;:!?\n\x0b\x0c\r"]
    return "".join(rng.choice(words) + rng.choice(separators) for _ in range(length))


ROWS = [
    (["aa", "bb", None, "und", ""][n % 5], generate_text(n, 60 + n)) for n in range(40)
]
EDGE_CASE_ROWS = [
    ROWS[0],
    ("aa", None),
    ("cc", ""),
    ("cc", "too rare"),
    (None, None),
    ("dd", "x " * 50),
]


@given(
    st.sets(
        st.binary(max_size=3) | st.text("abc", max_size=6).map(str.encode), max_size=300
    )
)
@settings(deadline=None)
def test_trie_accepts_only_its_keys(keys):
    key_ids = {key: key_id for key_id, key in enumerate(keys, 1)}
    trie = DoubleArray(Ragged.of_bytes(pa.array(key_ids, pa.binary())))
    for lookup_key in {
        b"",
        b"\xff",
        *keys,
        *(k[:-1] for k in keys),
        *(k + b"\0" for k in keys),
    }:
        (state,) = reduce(trie.advance, lookup_key, np.array([ROOT]))
        assert trie.accepts[state] == key_ids.get(lookup_key, 0)


def test_large_trie_uses_few_cells_per_node():
    keys = np.unique(
        np.random.default_rng(0).zipf(1.3, (200_000, 5)).astype(np.uint8), axis=0
    )
    trie = DoubleArray(Ragged(keys.ravel(), 5 * np.arange(len(keys) + 1)))
    states = reduce(trie.advance, keys.T, np.full(len(keys), ROOT))
    assert (trie.accepts[states] == np.arange(len(keys)) + 1).all()
    assert len(trie.check) < 3 * (trie.check >= 0).sum()


@pytest.mark.parametrize("shard_bytes, tries", [(1 << 20, [1]), (4_000, range(3, 9))])
def test_counts_are_exact_regardless_of_trie_sharding(
    spark, monkeypatch, shard_bytes, tries
):
    shard_sizes = []
    original_count = collocations._count

    def count_spy(texts, candidates):
        shard_sizes.append(sum(len(row.phrase) + 48 for row in candidates.collect()))
        return original_count(texts, candidates)

    monkeypatch.setattr(collocations, "_count", count_spy)
    rows = count_phrases(
        corpus(spark, ROWS + EDGE_CASE_ROWS), 4, shard_bytes=shard_bytes
    ).collect()
    actual_counts = {
        (row.lang, tuple(filter(None, row.phrase.split(" ")))): row[2] for row in rows
    }
    all_counts = brute_force.phrase_counts(ROWS + EDGE_CASE_ROWS)
    assert (
        len(actual_counts) == len(rows) and actual_counts.items() <= all_counts.items()
    )
    frequent = {
        key for key, count in all_counts.items() if len(key[1]) > 1 and count >= 4
    }
    assert {key for key in actual_counts if len(key[1]) > 1} == frequent
    assert len(shard_sizes) in tries and max(shard_sizes) <= shard_bytes


@pytest.mark.parametrize("limit, absorbed_at", [(7, 100), (2000, 60)])
def test_ranking_matches_brute_force(spark, limit, absorbed_at):
    rows = ROWS + EDGE_CASE_ROWS
    ranked_df = top_collocations(
        count_phrases(corpus(spark, rows), 3), limit, absorbed_at
    )
    assert sorted(ranked_df.collect()) == brute_force.find_collocations(
        rows, 3, limit, absorbed_at
    )


def test_scores_stay_exact_beyond_64_bits(spark):
    n = 10**15 + 37
    left = 10**13 + 7
    right = 3 * 10**12 + 1
    a = 10**12 + 3
    rows = [("aa", "", n), ("aa", "x", left), ("aa", "y", right), ("aa", "x y", a)]
    (row,) = top_collocations(spark.createDataFrame(rows, COUNTS_SCHEMA)).collect()
    assert row == ("aa", 1, "x y", a, left, right, n, 1000 * a * n // (left * right))


@pytest.mark.parametrize("rows", [[], [("aa", None), (None, "one")]])
def test_corpus_without_phrases_returns_no_rows(spark, rows):
    assert top_collocations(count_phrases(corpus(spark, rows))).collect() == []


def test_report_does_not_truncate_long_texts(spark, tmp_path):
    rows = [
        *ROWS,
        ("aa", generate_text("long", 330_000)),
        ("bb", f"{prose(1, 400)}. " * 100),
    ]
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.collocations(spark, str(tmp_path))
    assert report_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {dtype for _, dtype in report_df.dtypes} == {"string", "bigint"}
    assert sorted(report_df.collect()) == brute_force.find_collocations(rows)
    conn = duckdb.connect()
    conn.execute(
        f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
    )
    assert sorted(report_df.collect()) == sorted(
        conn.sql(queries.COLLOCATIONS_SQL).fetchall()
    )
