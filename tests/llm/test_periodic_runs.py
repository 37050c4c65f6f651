import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm.periodic_runs import collapse_runs, find_runs, most_repeated_run
from marketlake.llm.text_index import NOT_FOUND, TextIndex, WaveletTree
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, collect_sorted_rows, prose


def find_run_tuples(symbols, *thresholds):
    return list(
        zip(
            *(
                array.tolist()
                for array in find_runs(np.array(symbols, np.int64), *thresholds)
            )
        )
    )


def generate_nested_repeats(rng, depth):
    """Generate a symbol sequence with periodic runs nested `depth` levels deep."""
    if depth == 0:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = [
        s
        for _ in range(rng.randint(1, 2))
        for s in generate_nested_repeats(rng, depth - 1)
    ]
    repeated = unit * rng.randint(1, 14 if depth == 1 else 4)
    return (
        repeated
        + unit[: rng.randrange(len(unit))]
        + generate_nested_repeats(rng, 0)[1:]
    )


@given(st.integers(1, 40).flatmap(lambda size: st.permutations(range(size))))
@settings(max_examples=40, deadline=None)
def test_wavelet_tree_range_successor_matches_brute_force(values):
    size = len(values)
    queries = [
        (a, b, x)
        for a in range(size)
        for b in range(a, size + 1)
        for x in range(0, 70, 3)
    ]
    actual = WaveletTree(np.array(values)).successor(*np.array(queries).T).tolist()
    assert actual == [
        min([v for v in values[a:b] if v >= x] + [NOT_FOUND]) for a, b, x in queries
    ]


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(deadline=None)
def test_text_index_builds_suffix_array(symbols):
    expected = sorted(range(len(symbols) + 1), key=lambda start: symbols[start:])
    assert TextIndex(np.array(symbols, np.int64)).suffixes.tolist() == expected


@pytest.mark.parametrize("limits", [(24, 3), (22, 3), (1, 3), (10, 5)])
def test_finds_all_nested_runs(limits):
    rng = random.Random(str(limits))
    for _ in range(250):
        symbols = generate_nested_repeats(rng, rng.randint(1, 3))[rng.randrange(20) :][
            :400
        ]
        assert find_run_tuples(symbols, *limits) == brute_force.find_periodic_runs(
            symbols, *limits
        )


def test_finds_three_repeats_of_near_constant_unit_at_every_alignment():
    for period in [*range(7, 19), 31, 32, 33]:
        for outlier_pos in range(period):
            repeated = [int(pos == outlier_pos) for pos in range(period)] * 3
            for prefix_length in range(0, period, 3):
                symbols = [*range(2, 2 + prefix_length), *repeated, 99]
                assert find_run_tuples(
                    symbols, 24, 3
                ) == brute_force.find_periodic_runs(symbols)


def test_collapse_runs_keeps_only_first_period(spark):
    unit = prose("loop", 9)
    texts = [
        f"{prose(1, 30)} {unit}\n{unit}\t {unit}\x0b{unit[:12]}",
        "é x " * 24,
        "a " * 23,
        "a " * 23,
        "a A " * 12,
        None,
        "",
        " \r\n",
        prose(2, 300),
    ]
    rows = collect_sorted_rows(
        collapse_runs(make_documents_df(spark, texts).selectExpr("*", "1 AS runs"))
    )
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force.find_periodic_runs(words)
        assert (row.text, row.runs, row.n_words) == (text, runs, len(words))
        assert row.collapsed_text == brute_force.collapsed(words, runs)
    assert [row.n_dropped > 0 for row in rows] == [True, True, False, False, True] + [
        False
    ] * 4


def test_long_text_is_searched_without_truncation(spark):
    unit = prose("long", 70_000)
    (row,) = collapse_runs(
        make_documents_df(spark, [f"{unit} " * 3 + "z " * 200_000])
    ).collect()
    assert row.runs == [(0, 210_000, 70_000), (210_000, 200_000, 1)]
    assert row.collapsed_text == f"{unit} z"


def test_most_repeated_run_counts_partial_repeats_and_breaks_ties_by_position(spark):
    texts = ["a b " * 24 + "c " * 24, "a b " * 24 + "c d " * 24 + "c", "none"]
    result_df = collapse_runs(make_documents_df(spark, texts)).withColumn(
        "worst", most_repeated_run()
    )
    assert [row.worst for row in collect_sorted_rows(result_df)] == [
        (0, 48, 2),
        (48, 49, 2),
        None,
    ]


def test_handles_empty_input_and_rejects_min_repeats_of_two(spark):
    assert collapse_runs(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(make_documents_df(spark, []), min_repeats=2)
