import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import bpe
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    collect_sorted_rows,
    prose,
    get_vocabulary_path,
)

FRAGMENTS = "<|endoftext|> <|ENDOFTEXT|> <| </w> 's 'LL ΣΑΣ İ aaaa ha the ing !!! 😀 12 ß".split()
FRAGMENTS += [" ", "\x1c", "\x85", "\N{EM SPACE}", "e\N{COMBINING ACUTE ACCENT}"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(get_vocabulary_path().read_text(encoding="utf-8"))


def assert_matches_reference_tokenizer(codec, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == expected
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert codec.decode(ids).to_pylist() == decoded


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_encode_and_decode_match_reference_tokenizer(codec, tokenizer, texts):
    assert_matches_reference_tokenizer(codec, tokenizer, texts)


def test_encodes_all_latin_characters_and_ascii_tokens(codec, tokenizer):
    assert_matches_reference_tokenizer(
        codec, tokenizer, [f"a{chr(n)}b {chr(n)}!" for n in range(0x250)]
    )
    words = [
        token.removesuffix("</w>")
        for token in sorted(tokenizer.get_vocab())
        if token.isascii()
    ]
    assert_matches_reference_tokenizer(
        codec, tokenizer, [" ".join(words), "".join(words)]
    )


def test_backtracking_stays_linear_on_very_long_words(codec, tokenizer):
    assert_matches_reference_tokenizer(
        codec, tokenizer, ["a" * 50_001, "ha" * 20_000, "!" * 30_000]
    )


def test_full_caches_and_small_batches_do_not_change_token_ids(tokenizer, monkeypatch):
    for limit_name in ("_CACHED_WORDS", "_CACHED_PAIRS", "_SYMBOLS_AT_ONCE"):
        monkeypatch.setattr(bpe, limit_name, 20)
    limited_codec = bpe.Codec(get_vocabulary_path().read_text(encoding="utf-8"))
    for seed in (0, 0, 1):
        assert_matches_reference_tokenizer(
            limited_codec, tokenizer, [prose(seed, 200, lang) for lang in SYLLABLES]
        )


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="ends of words"):
        bpe.Codec(
            get_vocabulary_path()
            .with_name("byte_bpe_50k.json")
            .read_text(encoding="utf-8")
        )


def test_encodes_and_decodes_each_dataframe_row(spark, tokenizer):
    texts = [None, "", " \n", "It's twice", "It's twice", prose(0, 30_000, "bb")]
    rows = collect_sorted_rows(
        bpe.decode(bpe.encode(make_documents_df(spark, texts, [0, 1, 2, 3, 3, None])))
    )
    for text, row in zip(texts, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, bpe.TOKEN_ID_DTYPE).tolist() == ids
        assert row.decoded_text == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(make_documents_df(spark, [])).isEmpty()


def test_codec_is_built_in_separate_process(spark, tokenizer, monkeypatch):
    codec_cls = bpe.Codec
    monkeypatch.setattr(
        bpe, "Codec", lambda definition: (os.getpid(), codec_cls(definition))
    )
    pid, codec = bpe.load_codec(spark, str(get_vocabulary_path())).value
    assert pid != os.getpid()
    assert_matches_reference_tokenizer(codec, tokenizer, ["It's ΣΑΣ twice"])
    with pytest.raises(ValueError, match="ends of words"):
        bpe.load_codec(spark, str(get_vocabulary_path().with_name("byte_bpe_50k.json")))


def make_counting_cache(**limits):
    """Return a cache over an identity encoder and a list of the strings-per-call counts."""
    counts = []

    def encode(strings):
        counts.append(len(strings))
        return strings

    return bpe._EncodingCache(encode, **limits), counts


def test_cache_has_low_memory_overhead():
    words = pa.array([b"%08d" % n for n in range(100_000)], pa.large_binary())
    cache, counts = make_counting_cache()
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for start in range(0, len(words), 10_000):
            cache.encode(words[start : start + 15_000])
        used_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert used_bytes < 3 * words.nbytes
    sample = words.take(np.random.default_rng(0).integers(len(words), size=50_000))
    assert cache.encode(sample).equals(sample)
    assert sum(counts) == len(words)


def test_words_exceeding_cache_capacity_are_reencoded():
    words = pa.array([b"%040d" % n for n in range(100)], pa.large_binary())
    cache, counts = make_counting_cache(room=1000)
    for _ in range(3):
        assert cache.encode(words).equals(words)
    assert counts == [100, 90, 90]
