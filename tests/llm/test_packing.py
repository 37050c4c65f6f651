import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import packing
from marketlake.llm.bpe import TOKEN_ID_DTYPE, Codec
from marketlake.llm.packing import TIERS, attention_cost, pack_sequences, plan_steps
from tests.llm.corpora import make_documents_df, prose, get_vocabulary_path


def get_sequence_length(sequence):
    return sum(piece.length for piece in sequence)


@settings(deadline=None)
@given(st.lists(st.integers(1, 80)))
def test_packs_each_token_once_with_at_most_one_partial_sequence_and_step(lengths):
    steps = plan_steps(lengths, [4, 8, 32], 64)
    pieces = [piece for _, step in steps for sequence in step for piece in sequence]
    packed_positions = sorted(
        (row, start + n) for row, start, length in pieces for n in range(length)
    )
    assert packed_positions == [
        (row, n) for row, length in enumerate(lengths) for n in range(length)
    ]
    padding = [
        tier - get_sequence_length(sequence)
        for tier, step in steps
        for sequence in step
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1
    assert sum(tier * len(step) != 64 for tier, step in steps) <= 1


def test_splits_few_documents_and_balances_step_costs():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 4000).astype(int) + 1
    steps = plan_steps(lengths, TIERS, 32_768)
    num_pieces = sum(len(sequence) for _, step in steps for sequence in step)
    assert num_pieces < 1.1 * np.ceil(lengths / TIERS[-1]).sum()
    assert {tier for tier, _ in steps} == set(TIERS)
    costs = [
        sum(map(attention_cost, step)) for tier, step in steps if tier == TIERS[-1]
    ]
    assert max(costs) < 1.1 * min(costs)


def test_documents_can_be_reconstructed_from_pieces(spark, tokenizer):
    texts = [None, "", prose(0, 9000), *(prose(n, 7 * n) for n in range(60))]
    texts += [*["again"] * 700, "no id"]
    doc_ids = [*range(63), *[63] * 700, None]
    docs_df = make_documents_df(spark, texts, doc_ids)
    pieces = pack_sequences(docs_df, 2, pool_bytes=20_000).collect()

    expected = Counter()
    actual = Counter()
    sequences = defaultdict(list)
    for doc_id, text in zip(doc_ids, texts):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(tokens), *indexed_token) for indexed_token in enumerate(tokens)
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        tokens = enumerate(
            np.frombuffer(piece.token_ids, TOKEN_ID_DTYPE).tolist(), piece.start
        )
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token) for indexed_token in tokens
        )
        assert (
            piece.offset
            == get_sequence_length(sequences[piece.sequence_id])
            <= piece.tier - piece.length
        )
        sequences[piece.sequence_id].append(piece)
    assert actual == expected
    assert set(
        pack_sequences(docs_df.repartition(3), 2, pool_bytes=20_000).collect()
    ) == set(pieces)


def test_handles_empty_input_and_requires_tiers_to_divide_step_size(spark, tokenizer):
    assert pack_sequences(make_documents_df(spark, []), 2).isEmpty()
    with pytest.raises(ValueError, match="divisor"):
        pack_sequences(make_documents_df(spark, []), 2, tiers=[1000])


def test_streams_large_pool_without_copying_all_token_ids(tokenizer):
    texts = [prose(n, 150 * n) for n in range(20)]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    input_batch = pa.record_batch({"id": np.arange(1000), "text": texts * 50})
    token_ids = packing._tokenize(
        input_batch, Codec(get_vocabulary_path().read_text(encoding="utf-8")), 2
    )
    plan = plan_steps(token_ids.sizes, TIERS, 32_768)
    num_packed_tokens = 0
    tracemalloc.start()
    try:
        batches = packing._piece_columns(plan, input_batch["id"], token_ids, 0, 0)
        for columns in batches:
            assert tracemalloc.get_traced_memory()[1] < token_ids.values.nbytes / 2
            for doc_id, start, length, tokens in zip(*columns[:4]):
                expected_tokens = expected[doc_id.as_py() % len(texts)][
                    start : start + length
                ]
                assert (
                    tokens.as_py()
                    == np.array(expected_tokens, TOKEN_ID_DTYPE).tobytes()
                )
                num_packed_tokens += length
    finally:
        tracemalloc.stop()
    assert num_packed_tokens == 50 * sum(map(len, expected))
