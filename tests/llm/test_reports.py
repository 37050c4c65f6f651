"""Compare the built-in reports, column by column, with independent reference implementations."""

import struct
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from marketlake.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, prose

PASSAGE = prose("passage", 70)
TEXTS = [
    *(f"{prose(n, 20)}\n{prose(-n, 9 * n, 'bb')}" for n in range(1, 9)),
    f"{prose(9, 30)} {PASSAGE}",
    f"{PASSAGE} {prose(10, 200)}",
    f"{prose(1, 20)}!\nКороткая строка, it's 12",
    prose(11, 2500),
    "",
    None,
]


@pytest.fixture(scope="module")
def vectors():
    return dict(
        enumerate(np.random.default_rng(0).normal(size=(150, 8)).astype(np.float32))
    )


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory, vectors):
    """Return a function that runs a report, checks the `schema` columns and returns sorted rows."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, TEXTS).write.parquet(str(corpus_dir / "documents.parquet"))
    embedding_rows = [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()]
    embeddings_df = spark.createDataFrame(
        embedding_rows, "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(str(corpus_dir / "embeddings.parquet"))

    def run_report(query, schema):
        expected_dtypes = [tuple(column.split()) for column in schema.split(", ")]
        result_df = query(spark, str(corpus_dir)).select(*dict(expected_dtypes))
        assert result_df.dtypes == expected_dtypes
        return sorted(result_df.collect())

    return run_report


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def test_simhash_groups(report):
    rows = report(
        queries.simhash_groups, "doc_id bigint, fingerprint string, component_id bigint"
    )
    expected = brute_force.simhash_groups(list(enumerate(TEXTS)))
    assert rows == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]


def test_repeated_chunks_keeps_first_occurrence(report):
    rows = report(
        queries.repeated_chunks, "doc_id bigint, n_removed bigint, text string"
    )
    assert rows[9].n_removed > len(PASSAGE) / 2 and rows[9].text.endswith(
        prose(10, 200)
    )
    assert all(
        row[1:] == (0, TEXTS[row.doc_id]) for row in rows if row.doc_id not in (9, 10)
    )


def test_repeated_strings(report):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    sizes = [len((text or "").encode()) for text in TEXTS]
    assert report(queries.repeated_strings, schema) == [
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for n, (kept_bytes, spans) in enumerate(
            brute_force.remove_repeated_spans(TEXTS, 200)
        )
    ]


def test_similar_lines(report):
    expected = [*brute_force.without_similar_lines(TEXTS[:-1]), None]
    assert expected != TEXTS
    assert report(queries.similar_lines, "doc_id bigint, text string") == list(
        enumerate(expected)
    )


def test_packed_sequences(report, tokenizer):
    columns = "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    rows = report(
        queries.packed_sequences, ", ".join(f"{name} bigint" for name in columns)
    )
    token_ids = [[*encode_text(tokenizer, text), 2] for text in TEXTS]
    doc_offsets = {}
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in rows:
        assert (start, doc_tokens) == (
            doc_offsets.get(doc_id, 0),
            len(token_ids[doc_id]),
        )
        assert checksum == zlib.crc32(
            pack_token_ids(token_ids[doc_id][start : start + length])
        )
        doc_offsets[doc_id] = start + length
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        list(doc_offsets.values()) == list(map(len, token_ids))
        and max(sequence_lengths.values()) <= 4096
    )


def test_token_digests(report, tokenizer):
    def make_expected_row(doc_id, token_ids):
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        return (
            doc_id,
            len(token_ids),
            sha256(pack_token_ids(token_ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    rows = report(queries.token_digests, schema)
    assert rows == [
        make_expected_row(doc_id, encode_text(tokenizer, text))
        for doc_id, text in enumerate(TEXTS)
    ]


def test_embedding_neighbours(report, vectors):
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    rows = report(queries.embedding_neighbours, schema)
    query_ids = range(0, len(vectors), 20)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    ground_truth = {
        query_id: dict(brute_force.find_nearest_neighbours(vectors, query_id, 20))
        for query_id in query_ids
    }
    hits = [
        row
        for row in rows
        if row.score == pytest.approx(ground_truth[row.query_id].get(row.vec_id))
    ]
    assert len(hits) >= 0.9 * len(rows)
