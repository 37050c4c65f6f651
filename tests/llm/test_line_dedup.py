import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm.line_dedup import remove_similar_lines
from marketlake.llm.minhash import (
    LineSimilarity,
    compute_signatures,
    find_similar_pairs,
)
from tests.llm.brute_force import components, without_similar_lines
from tests.llm.corpora import make_documents_df, collect_sorted_rows, prose


def make_distinct_characters(offset, count):
    return "".join(map(chr, range(0x4E00 + offset, 0x4E00 + offset + count)))


def test_similarity_threshold_is_inclusive():
    lines = pa.array([make_distinct_characters(0, length) for length in (104, 84, 83)])
    ((left, right),) = find_similar_pairs(lines, np.array([0, 3]), LineSimilarity())
    assert [(a, b) for a, b in zip(right, left) if a != b] == [(0, 1), (1, 2)]


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=60), min_size=1, max_size=12, unique=True
    )
)
def test_similar_pairs_form_same_components_as_brute_force(lines):
    edge_batches = find_similar_pairs(
        pa.array(lines), np.array([0, len(lines)]), LineSimilarity()
    )
    roots = components(
        range(len(lines)), [pair for edges in edge_batches for pair in zip(*edges)]
    )
    deduplicated = [line if roots[i] == i else "" for i, line in enumerate(lines)]
    assert deduplicated == without_similar_lines(lines)


def test_lsh_banding_has_high_recall_at_threshold():
    line_sets = (
        [make_distinct_characters(9 * n, size) for n in range(2000)]
        for size in (54, 44)
    )
    similarity = LineSimilarity()
    (full_bands, full_sketches), (prefix_bands, prefix_sketches) = (
        compute_signatures(pa.array(lines), similarity) for lines in line_sets
    )
    within_radius = (
        np.bitwise_count((full_sketches ^ prefix_sketches).view(np.uint64))
        <= similarity.sketch_radius
    )
    assert ((full_bands == prefix_bands).any(axis=0) & within_radius).mean() >= 0.99


def test_keeps_one_line_per_component_when_buckets_are_split(spark):
    rng = random.Random(0)
    base_words = prose(0, 60).split()

    def make_variant(num_edits):
        words = list(base_words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = prose(rng.random(), 1)
        return " ".join(words)

    chain = [make_distinct_characters(start, 104) for start in range(0, 60, 5)]
    lines = [*(make_variant(num_edits) for num_edits in [1, 1, 1, 2, 12] * 15), *chain]
    lines += ["ab", "abc", "", " "] * 3
    lines += [prose(seed, 30) for seed in range(1, 40)] + [
        prose(-1, 3000),
        prose(-1, 2950),
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    result_df = remove_similar_lines(make_documents_df(spark, texts), lines_per_part=6)
    assert [
        row.text for row in collect_sorted_rows(result_df)
    ] == without_similar_lines(texts)


def test_handles_null_empty_and_duplicate_rows(spark):
    repeated_lines = "\n".join(["again"] * 5000)
    docs_df = make_documents_df(
        spark,
        [None, "", "a\n\na", "a\n\na", repeated_lines, "b\na"],
        [1, 2, 3, 3, 4, None],
    )
    rows = collect_sorted_rows(remove_similar_lines(docs_df))
    assert [(row.text, row.n_lines, row.n_removed_lines) for row in rows] == [
        (None, 0, 0),
        ("", 0, 0),
        ("a\n", 2, 1),
        ("a\n", 2, 1),
        ("again", 5000, 4999),
        ("b", 2, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(make_documents_df(spark, [])).isEmpty()
