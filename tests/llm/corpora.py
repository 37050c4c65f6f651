"""Small test corpora. All words, languages and junk text are synthetic."""

import os
import random
from pathlib import Path

import pytest

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri on en al ve do".split(),
    "bb": "sch ung ä ber ein tz ach pf heit ü ge st".split(),
    "cc": "при ве то ска ни ло да ст ом ю".split(),
}

# Column names that deliberately collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "document version row found node hash bucket count first part start line id".split()
)


def prose(seed, words, language="aa"):
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    generated_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(generated_words)


def junk(seed, words):
    parts = prose(seed, words).split()
    return "!! ".join(parts).upper() if seed % 2 else "### ".join(parts)


def make_documents_df(spark, texts, ids=None):
    """Build a multi-partition DataFrame of `doc_id`, `text` and `CONFLICTING_COLUMNS` (all 'x')."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    extra_columns = (f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", *extra_columns
    )


def collect_sorted_rows(df):
    """Collect rows sorted by id, nulls last, and assert the conflicting columns are unchanged."""
    rows = sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    assert all(row[name] == "x" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def get_vocabulary_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
