from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm.suffix_dedup import remove_repeated_strings
from marketlake.llm.suffix_sort import Suffixes
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import make_documents_df, collect_sorted_rows, prose

REPETITIVE_FRAGMENTS = st.lists(
    st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 9, b"a" * 230]), max_size=9
)


@settings(deadline=None)
@given(REPETITIVE_FRAGMENTS.map(b"".join), st.integers(1, 300))
def test_deep_shallow_sort_builds_suffix_and_lcp_arrays(text, depth):
    padded = text + bytes(depth)
    suffixes = [padded[start : start + depth] for start in range(len(text))]
    starts = np.arange(len(text))
    sorter = Suffixes(
        np.frombuffer(padded, np.uint8), starts, np.full_like(starts, depth)
    )
    suffix_array, lcp = sorter.sort(np.array([len(text)]))
    sorted_suffixes = [suffixes[i] for i in suffix_array]
    assert sorted_suffixes == sorted(suffixes) and len(set(suffix_array)) == len(text)
    assert lcp.tolist() == [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]


def assert_matches_brute_force(spark, texts, min_length, ids=None, **options):
    result_df = remove_repeated_strings(
        make_documents_df(spark, texts, ids), min_length, True, **options
    )
    expected = dict(zip(texts, remove_repeated_spans(texts, min_length)))
    rows = collect_sorted_rows(result_df)
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.kept_bytes, row.removed_spans) == expected[row.text]
        assert row.n_removed == len((row.text or "").encode()) - len(row.kept_bytes)


def test_removes_exactly_the_repeated_bytes(spark):
    passage = prose(1, 80)
    duplicate_text = prose(2, 60, "cc")
    text_to_split = prose(3, 60)[:300]
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:199]}]",
        prose(4, 30_000) + passage + prose(5, 200),
        f"{prose(6, 50)} and again {prose(6, 50)}",
        "z" * 200,
        "y" * 201,
        "was " * 500,
        text_to_split,
        text_to_split[:150],
        text_to_split[150:],
        None,
        "",
        duplicate_text,
        duplicate_text,
        f"é{duplicate_text}",
        prose(7, 100),
    ]
    assert_matches_brute_force(spark, texts, 200, [*range(12), 12, 12, None, None])


def test_splitting_oversized_buckets_preserves_all_matches(spark):
    texts = [
        f"{prose(n // 2, 6)} {prose(-1, 7)} {prose(n // 3 + 50, 6)}" for n in range(45)
    ]
    assert_matches_brute_force(spark, texts, 32, suffixes_per_part=40)


def test_output_has_no_partial_utf8_characters(spark):
    texts = ["äshared endé", "Ĥshared endè", None, "", "alone"]
    result_df = remove_repeated_strings(make_documents_df(spark, texts), 10)
    assert [row.text for row in collect_sorted_rows(result_df)] == [
        "",
        "",
        None,
        "",
        "alone",
    ]


def test_empty_input_returns_empty_result(spark):
    assert (
        remove_repeated_strings(make_documents_df(spark, []))
        .select("n_removed")
        .isEmpty()
    )
