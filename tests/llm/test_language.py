from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm.character_grams import iter_char_ngrams
from marketlake.llm.kneser_ney import KneserNey
from marketlake.llm.language import identify_language, train_language_models
from tests.llm.corpora import SYLLABLES, make_documents_df, collect_sorted_rows, prose

LABELLED_SCHEMA = "text string, lang string"


def extract_ngrams(*texts, at_once=1000):
    return np.concatenate(
        [ngrams for _, _, ngrams in iter_char_ngrams(pa.array(texts), at_once)]
    )


def spelled(gram):
    return int(gram).to_bytes(8, "big").decode("utf-16-be")


@pytest.mark.parametrize("at_once", [1, 2, 5, 1000])
def test_ngrams_are_normalized_and_do_not_span_texts(at_once):
    ngrams = map(spelled, extract_ngrams("Ab, 1 c", "?", None, " É", at_once=at_once))
    assert list(ngrams) == [
        "\0\0 a",
        "\0 ab",
        " ab ",
        "ab c",
        "b c ",
        "\0\0 é",
        "\0 é ",
    ]


def reference_discount(counts):
    count_of_counts = Counter(counts)
    return min(
        0.9,
        max(
            0.1,
            count_of_counts[1] / max(1, count_of_counts[1] + 2 * count_of_counts[2]),
        ),
    )


def reference_probability(counts, gram):
    if not gram:
        return 2.0**-16
    backoff_prob = reference_probability(Counter(seen[1:] for seen in counts), gram[1:])
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == gram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    discount = reference_discount(counts.values())
    return (
        max(counts[gram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_and_sum_to_one():
    train_ngrams = extract_ngrams(prose(0, 150))
    test_ngrams = extract_ngrams(prose(1, 10), "xyz")
    levels = [np.unique(train_ngrams, return_counts=True)]
    for order in (3, 2, 1):
        levels.insert(
            0, np.unique(levels[0][0] % (1 << 16 * order), return_counts=True)
        )
    model = KneserNey((*level, reference_discount(level[1])) for level in levels)
    counts = Counter(map(spelled, train_ngrams))
    expected = [reference_probability(counts, spelled(gram)) for gram in test_ngrams]
    assert model.probabilities(test_ngrams) == pytest.approx(expected, rel=1e-5)
    for gram in (train_ngrams[9], test_ngrams[-1]):
        continuations = (gram >> 16 << 16) + np.arange(1 << 16, dtype=np.uint64)
        assert model.probabilities(continuations).sum() == pytest.approx(1, rel=1e-5)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (prose(n, 5 + n % 60, lang), lang) for n in range(300) for lang in SYLLABLES
    ]
    edge_case_rows = [
        (None, "aa"),
        ("unlabelled", None),
        ("123", "no letters"),
        rows[0],
    ]
    return train_language_models(
        spark.createDataFrame(rows + edge_case_rows, LABELLED_SCHEMA)
    )


def test_classifies_unseen_texts_with_few_rejections(spark, models):
    languages = [*SYLLABLES] * 50
    texts = [prose(1000 + n, 4 + n, lang) for n, lang in enumerate(languages)]
    rows = collect_sorted_rows(
        identify_language(make_documents_df(spark, texts), models)
    )
    assert [row.lang_pred for row in rows] == languages
    assert (
        sum(row.rejected for row in rows) <= 8 and min(row.score for row in rows) > 0.9
    )


def test_handles_empty_unknown_and_mixed_language_texts(spark, models):
    mostly_bb_text = prose(0, 500) + prose(0, 200_000, "bb")
    texts = [None, "", "12 😀", "the quick brown fox jumps", "𠀀", mostly_bb_text]
    rows = collect_sorted_rows(
        identify_language(make_documents_df(spark, texts), models)
    )
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert all(row.lang_pred in SYLLABLES and row.rejected for row in rows[3:5])
    assert rows[5].lang_pred == "bb"
    assert identify_language(make_documents_df(spark, []), models).isEmpty()


def test_predictions_match_reference_regardless_of_sharding(spark):
    rows = [
        (prose(n, 5 + n % 30, lang), lang) for n in range(100) for lang in SYLLABLES
    ]
    training_df = spark.createDataFrame(
        [*rows, ("語言", "dd"), ("123", "no letters")], LABELLED_SCHEMA
    )
    texts = [prose(1000 + n, 4 + n, lang) for n, lang in enumerate([*SYLLABLES] * 5)]
    texts += [
        texts[0],
        prose(0, 200_000),
        None,
        "",
        "12 😀",
        "the quick fox",
        "한국어 𠀀",
        "語言",
    ]
    docs_df = make_documents_df(spark, texts).selectExpr("*", "'replaced' AS Score")
    unsharded = train_language_models(training_df)
    sharded = train_language_models(training_df, shard_ngrams=200)
    expected, actual = (
        identify_language(docs_df, models) for models in (unsharded, sharded)
    )
    assert actual.dtypes == expected.dtypes
    expected = collect_sorted_rows(expected)
    actual = collect_sorted_rows(actual)
    assert actual[-1].lang_pred == "dd"
    for row, expected_row in zip(actual, expected, strict=True):
        assert all(
            row[name] == expected_row[name]
            for name in ("doc_id", "text", "lang_pred", "rejected")
        )
        for name in ("score", "cross_entropy"):
            assert row[name] == (
                expected_row[name] and pytest.approx(expected_row[name], rel=1e-5)
            )
    for row in (actual[0], actual[1], actual[-3]):
        entropies = {}
        for lang in SYLLABLES:
            counts = Counter(
                map(
                    spelled,
                    extract_ngrams(*(text for text, label in rows if label == lang)),
                )
            )
            probabilities = [
                reference_probability(counts, spelled(gram))
                for gram in extract_ngrams(row.text)
            ]
            entropies[lang] = -np.log(probabilities).mean()
        assert row.cross_entropy <= min(entropies.values()) + 1e-5
        assert row.lang_pred == "dd" or row.cross_entropy == pytest.approx(
            entropies[row.lang_pred]
        )
    assert sharded.usual == pytest.approx(unsharded.usual, rel=1e-5)
    assert sharded.tolerance == pytest.approx(unsharded.tolerance, rel=1e-5)
    assert identify_language(make_documents_df(spark, []), sharded).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    models = train_language_models(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        identify_language(make_documents_df(spark, ["text"]), models).first().lang_pred
        == "und"
    )


def test_breaks_ties_by_language_name(spark):
    identical_texts_df = spark.createDataFrame(
        [(prose(0, 50), lang) for lang in "ba"], LABELLED_SCHEMA
    )
    models = train_language_models(identical_texts_df)
    row = identify_language(make_documents_df(spark, [prose(1, 9)]), models).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)
