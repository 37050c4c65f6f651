import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from marketlake.llm import bin_search, queries
from marketlake.llm.tight_packing import pack_documents, assign_sequence_offsets
from tests.llm.corpora import make_documents_df, prose


def has_improving_swap(fuller_bin, lighter_bin, capacity):
    return any(
        0 < sum(incoming) - sum(outgoing) <= capacity - sum(fuller_bin)
        for num_outgoing, num_incoming in [(0, 1), (1, 1), (2, 1), (1, 2)]
        for outgoing in combinations(fuller_bin, num_outgoing)
        for incoming in combinations(lighter_bin, num_incoming)
    )


def get_sequence_lengths(rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


def get_expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 60) | st.integers(12, 30), max_size=40))
@example([5, 9, 9, 12, 26, 26, 30])
def test_pack_bins_preserves_items_and_reaches_local_optimum(sizes):
    bins = bin_search.pack_bins(sizes, 60)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= 60 for items in bins)
    assert len(bins) <= len(bin_search.best_fit_decreasing(sizes, 60))
    if len(bins) > -(-sum(sizes) // 60):
        pairs = (pair for pair in permutations(bins, 2) if sum(pair[0]) >= sum(pair[1]))
        assert not any(has_improving_swap(*pair, 60) for pair in pairs)


def test_swap_uses_one_fewer_bin_than_best_fit():
    sizes = [4, 4, 3, 3, 3, 3]
    assert len(bin_search.best_fit_decreasing(sizes, 10)) == 3
    assert list(map(sorted, bin_search.pack_bins(sizes, 10))) == [[3, 3, 4], [3, 3, 4]]


def test_swaps_eliminate_most_excess_bins_on_triplet_instances():
    rng, sizes = random.Random(1), []
    for _ in range(1000):
        first = rng.randint(1500, 1900)
        second = rng.randint(1050, 1150)
        sizes += [first, second, 4096 - first - second]
    excess_bins = len(bin_search.best_fit_decreasing(sizes, 4096)) - 1000
    assert (
        excess_bins > 100
        and len(bin_search.pack_bins(sizes, 4096)) - 1000 < excess_bins / 3
    )


def test_splits_only_oversized_documents_and_preserves_ids(spark, tokenizer):
    texts = [prose(n, n * 7 % 45) for n in range(200)] + [
        None,
        "",
        "same",
        "same",
        prose(0, 900),
    ]
    ids = [*range(200), None, None, 7, 7, 300]
    rows = pack_documents(
        make_documents_df(spark, texts, ids), separator=1, capacity=64
    ).collect()
    pieces = Counter((*row[:4], bytes(row.token_ids)) for row in rows)
    assert pieces == Counter(get_expected_pieces(tokenizer, zip(ids, texts), 64))
    sequence_lengths = get_sequence_lengths(rows)
    assert (
        max(sequence_lengths) <= 64
        and len(sequence_lengths) <= 1.02 * sum(sequence_lengths) / 64 + 1
    )


def test_distributes_identical_rows_across_pools_and_leaves_invalid_lengths_unassigned(
    spark,
):
    lengths = [5] * 600 + [None, 0, 11]
    pieces_df = spark.createDataFrame([(length,) for length in lengths], "length long")
    conflicting_columns = ["n", "pool", "row", "offset"]
    assigned_df = assign_sequence_offsets(
        pieces_df.selectExpr("*", *(f"'x' AS `{n}`" for n in conflicting_columns)),
        10,
        100,
    )
    assert assigned_df.columns == [
        "length",
        "n",
        "pool",
        "row",
        "sequence_id",
        "offset",
    ]
    rows = assigned_df.collect()
    assert {row[1:4] for row in rows} == {("x", "x", "x")}
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 11}
    sequence_lengths = get_sequence_lengths(row for row in rows if row.length == 5)
    assert (
        sum(sequence_lengths) == 3000
        and max(sequence_lengths) == 10
        and len(sequence_lengths) <= 303
    )
    assert (
        max(Counter(row.sequence_id >> 32 for row in rows if row.length == 5).values())
        < 130
    )


def test_handles_empty_input_and_rejects_zero_capacity(spark, tokenizer):
    assert pack_documents(make_documents_df(spark, []), separator=1).collect() == []
    with pytest.raises(ValueError):
        pack_documents(make_documents_df(spark, []), separator=1, capacity=0)


def test_report_lists_each_piece_with_token_id_checksum(spark, tokenizer, tmp_path):
    texts = [prose(n, 90 * n) for n in range(40)] + ["a " * 4095, "a " * 4096, None]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.tightly_packed_sequences(spark, str(tmp_path))
    columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert report_df.dtypes == [
        (name, "int" if name == "piece" else "bigint") for name in columns
    ]
    rows = report_df.collect()
    expected = get_expected_pieces(tokenizer, enumerate(texts), 4096)
    assert sorted(row[:5] for row in rows) == [
        (*p[:4], zlib.crc32(p[4])) for p in expected
    ]
    assert max(get_sequence_lengths(rows)) == 4096
