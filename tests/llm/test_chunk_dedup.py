import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm.arrays import Ragged
from marketlake.llm.chunk_dedup import (
    GEAR_TABLE,
    _chunk_block,
    chunk_offsets,
    gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.corpora import make_documents_df, collect_sorted_rows, prose


def chunks(*texts):
    data = Ragged.of_bytes(pa.array(texts, pa.string()))
    offsets = chunk_offsets(data, 16)
    return [
        data.values[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
    ]


def remove_duplicate_chunks(texts):
    seen = set()
    for text in texts:
        retained, duplicate_run = [], []
        for chunk in [*chunks(text), None]:
            if chunk in seen:
                duplicate_run.append(chunk)
                continue
            retained += duplicate_run if sum(map(len, duplicate_run)) < 100 else []
            duplicate_run = []
            if chunk:
                retained.append(chunk)
                seen.add(chunk)
        yield b"".join(retained).decode()


@settings(deadline=None)
@given(st.binary(max_size=80))
def test_gear_hashes_match_rolling_hash_recurrence(data):
    state = 0
    expected = [state := (2 * state + int(GEAR_TABLE[byte])) % 2**16 for byte in data]
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text(max_size=200), max_size=4))
def test_chunks_are_valid_utf8_and_independent_of_other_texts(texts):
    assert chunks(*texts) == [chunk for text in texts for chunk in chunks(text)]
    assert "".join(chunk.decode() for chunk in chunks(*texts)) == "".join(texts)


def test_insertion_changes_only_adjacent_chunks():
    text = prose(0, 200_000)
    edited = f"{text[:5000]}something new{text[5000:]}"
    assert 1 <= len(set(chunks(text)) - set(chunks(edited))) <= 4


def test_removes_duplicate_passages_and_preserves_unique_texts(spark):
    passages = [prose(-n, 51) for n in range(1, 21)]
    texts_with_passages = [
        f"{prose(100 + n, 20 + n)} {passages[n % 20]} {prose(200 + n, 30)}"
        for n in range(60)
    ]
    texts = [*texts_with_passages, prose(300, 40_000), prose(301, 60) * 3]
    rows = collect_sorted_rows(remove_repeated_chunks(make_documents_df(spark, texts)))
    assert [row.text for row in rows] == list(remove_duplicate_chunks(texts))
    assert [row.n_removed > 0 for row in rows] == [False] * 20 + [True] * 40 + [
        False,
        True,
    ]


def test_removes_repeated_word_runs_in_any_context(spark):
    units = ["kalo ", "ka lo mi ", "привет ", "====", "語語", "    "]
    passages = [unit * 51 for unit in units] * 2
    contexts = [
        (prose(400 + n, 20 + n), prose(500 + n, 30)) for n in range(len(passages))
    ]
    texts = [
        f"{prefix} {passage} {suffix}"
        for passage, (prefix, suffix) in zip(passages, contexts)
    ]
    rows = collect_sorted_rows(remove_repeated_chunks(make_documents_df(spark, texts)))
    assert [row.text for row in rows] == list(remove_duplicate_chunks(texts))
    for row, passage, (prefix, suffix) in zip(rows, passages, contexts):
        assert row.n_removed >= len(passage.encode()) - 80
        assert row.text.startswith(f"{prefix} ") and row.text.endswith(suffix)
    assert all(unit in row.text for row, unit in zip(rows, units))


@pytest.mark.parametrize("unit", ["a", " ", "é", "kalo "])
def test_long_run_is_covered_by_few_chunk_rows(unit):
    text = (unit * 100_000).encode()
    batch = pa.record_batch(
        {"document": [1, 2, 3], "version": [0] * 3, "text": [text, b"", text]}
    )
    _, _, doc_ids, _, starts, ends = _chunk_block(batch, 16)
    for doc_mask in (doc_ids == 1, doc_ids == 3):
        assert 2 <= doc_mask.sum() <= 8
        assert [*starts[doc_mask], len(text)] == [0, *ends[doc_mask]]


def test_handles_null_empty_and_duplicate_rows(spark):
    text = prose(0, 60)
    docs_df = make_documents_df(spark, [None, "", text, text, text], [1, 2, 3, 3, None])
    rows = collect_sorted_rows(remove_repeated_chunks(docs_df))
    assert [row.text for row in rows] == [None, "", text, text, ""]
    assert remove_repeated_chunks(make_documents_df(spark, [])).isEmpty()
