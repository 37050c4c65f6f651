"""Prefix filter tests on templated lines. The template and its fill values are synthetic."""

import random
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase

from marketlake.llm import line_dedup
from marketlake.llm.minhash import LineSimilarity
from marketlake.llm.prefix_filter import prefix_buckets
from tests.llm.brute_force import without_similar_lines
from tests.llm.corpora import make_documents_df, collect_sorted_rows, prose

TEMPLATE = prose(0, 30)[:120]


def generate_templated_lines(count, min_suffix_length=20, max_suffix_length=26):
    """Generate templated lines where every tenth is a near-duplicate of the previous line."""
    rng, lines = random.Random(0), []
    for i in range(count):
        suffix = "".join(
            rng.choices(
                ascii_lowercase, k=rng.randint(min_suffix_length, max_suffix_length)
            )
        )
        lines.append(f"{lines[-1]}!" if i % 10 == 9 else TEMPLATE + suffix)
    return lines


def get_candidate_pairs(spark, lines):
    lines_df = spark.createDataFrame(list(enumerate(lines)), "hash long, line string")
    buckets = defaultdict(list)
    for bucket, line_id in sorted(prefix_buckets(lines_df, LineSimilarity()).collect()):
        buckets[bucket].append(line_id)
    assert all(bucket in members for bucket, members in buckets.items())
    return [pair for members in buckets.values() for pair in combinations(members, 2)]


def test_candidates_include_all_pairs_at_or_above_similarity_threshold(spark):
    distinct_chars = "".join(map(chr, range(0x4E00, 0x4E00 + 104)))
    lines = [
        distinct_chars,
        distinct_chars[:84],
        "ab",
        *dict.fromkeys(generate_templated_lines(200, 1, 45)),
    ]
    shingles = [
        {line[pos : pos + 5] for pos in range(max(1, len(line) - 4))} for line in lines
    ]
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    }
    assert (0, 1) in similar_pairs and similar_pairs <= set(
        get_candidate_pairs(spark, lines)
    )


def test_candidate_pair_count_scales_roughly_linearly(spark):
    small_count, large_count = (
        len(get_candidate_pairs(spark, generate_templated_lines(count)))
        for count in (1000, 4000)
    )
    assert small_count >= 100 and large_count <= 5 * small_count


def test_regrouping_oversized_buckets_matches_brute_force(spark, monkeypatch):
    def spy_regroup(self, diverse):
        regroup_results.append(original_regroup(self, diverse))
        return regroup_results[-1]

    regroup_results = []
    original_regroup = line_dedup._CandidateVerifier._regrouped
    monkeypatch.setattr(line_dedup._CandidateVerifier, "_regrouped", spy_regroup)
    texts = generate_templated_lines(300, 17, 20)
    result_df = line_dedup.remove_similar_lines(
        make_documents_df(spark, texts), lines_per_part=8
    )
    assert [
        row.text for row in collect_sorted_rows(result_df)
    ] == without_similar_lines(texts)
    assert len(regroup_results) == 1 and regroup_results[0] is not None
