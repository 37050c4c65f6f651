import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlake.llm import fingerprints
from tests.llm.corpora import make_documents_df, collect_sorted_rows, prose


def get_digest_sizes(text):
    paragraph_counts = Counter(fingerprints.split_paragraphs((text or "").encode()))
    return {
        int.from_bytes(
            xxhash.xxh3_64_digest(b"%d\n%b" % (occurrence, paragraph)), signed=True
        ): len(paragraph)
        for paragraph, count in paragraph_counts.items()
        for occurrence in range(count)
    }


def test_small_diffs_are_recovered_from_fingerprints_alone():
    lines = [prose(n, 8) for n in range(500)]
    texts = [
        "\n".join(version)
        for version in (lines, [*lines[2:], "new"], lines[100:], lines[::-1])
    ]
    old, edited, truncated, reordered = fingerprints.compute_fingerprints(
        pa.array(texts)
    )
    expected_diff = sorted(get_digest_sizes("\n".join(lines[:2]))), sorted(
        get_digest_sizes("new")
    )
    assert fingerprints.subtract_fingerprints(old, edited) == expected_diff
    assert fingerprints.subtract_fingerprints(old, truncated) is None
    assert reordered == old


def test_long_line_is_split_into_sentences():
    sentences = [f"{prose(n, 50)}.".encode() for n in range(3)]
    paragraphs = fingerprints.split_paragraphs(b"One. Two.\n\n" + b" ".join(sentences))
    assert paragraphs == [b"One. Two.", *sentences]


def test_large_enough_sketch_recovers_any_diff(spark):
    rng = random.Random(0)

    def generate_text(num_lines):
        return "\n".join(
            f"line {rng.randrange(2 * num_lines)}" for _ in range(num_lines)
        )

    pairs = [(generate_text(n), generate_text(n + 3)) for n in [*range(1, 60), 20_000]]
    pairs += [
        (None, ""),
        ("a", None),
        ("a\na", "a"),
        ("same", "same"),
        ("same", "same"),
    ]
    pairs.append(
        ("\n".join([f"ab{chr(codepoint)}" for codepoint in range(33, 127)] * 2), "b")
    )
    versions_df = spark.createDataFrame(pairs, "text string, other string")
    rows = fingerprints.compare_versions(versions_df, "other").collect()
    for row in rows:
        old, new, change = (
            get_digest_sizes(row.text),
            get_digest_sizes(row.other),
            row.other_change,
        )
        assert change.removed == sorted(old.keys() - new)
        assert change.added == sorted(new.keys() - old)
        shared_bytes = sum(old[d] for d in old.keys() & new)
        union_bytes = sum((old | new).values())
        assert change.likeness == pytest.approx(
            shared_bytes / union_bytes if union_bytes else 1
        )
        assert (row.fingerprint == change.fingerprint) == (old == new)
    assert len(rows) == len(pairs) and len({row.other_change.cells for row in rows}) > 3


def test_add_fingerprints_overwrites_existing_column(spark):
    docs_df = make_documents_df(spark, [None, "", "a"]).withColumn(
        "Fingerprint", F.lit(1)
    )
    null_row, empty_row, text_row = collect_sorted_rows(
        fingerprints.add_fingerprints(docs_df)
    )
    assert null_row.fingerprint == empty_row.fingerprint != text_row.fingerprint
    assert len(null_row) == len(docs_df.columns)
    assert fingerprints.add_fingerprints(make_documents_df(spark, [])).isEmpty()


def test_compare_versions_handles_empty_input_and_overwrites_only_output_columns(spark):
    def compare_with_self(texts):
        docs_df = make_documents_df(spark, texts).selectExpr(
            "*", "text AS other", "1 AS other_change"
        )
        return collect_sorted_rows(fingerprints.compare_versions(docs_df, "other"))

    assert compare_with_self([]) == []
    assert [row.other_change.likeness for row in compare_with_self(["a\nb", None])] == [
        1,
        1,
    ]


def test_similarity_reflects_partial_overlap_in_long_text_without_breaks(spark):
    halves = [prose(1, 3000), "word " * 3000, "x" * 20_000]
    docs_df = make_documents_df(spark, [f"{half} {half}" for half in halves])
    edited_df = docs_df.withColumn(
        "other", F.expr("left(text, length(text) div 2) || upper(text)")
    )
    rows = collect_sorted_rows(fingerprints.compare_versions(edited_df, "other"))
    assert [row.other_change.likeness for row in rows] == pytest.approx(
        [0.25] * 3, abs=0.02
    )
