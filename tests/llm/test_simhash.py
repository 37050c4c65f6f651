import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import bk_trees, simhash
from marketlake.llm.arrays import Ragged, sizes_to_offsets
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, collect_sorted_rows, prose


@settings(deadline=None)
@given(st.text("aB É\t\n\x0b\x1c\xa0\x85", max_size=40))
def test_fingerprints_match_reference_implementation(text):
    assert simhash.simhash(text.encode(), 4) % 2**64 == brute_force.simhash(text)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=1), st.integers(0, 5)
)
def test_bk_tree_search_finds_exactly_the_pairs_within_hamming_radius(groups, radius):
    values = np.array([value for group in groups for value in group])
    trees = Ragged(values, sizes_to_offsets([len(group) for group in groups]))
    edge_batches = bk_trees.search(trees, bk_trees.build_trees(trees), trees, radius)
    pairs = ((a, b) for group in groups for a in group for b in group)
    expected = [(a, b) for a, b in pairs if 0 < ((a ^ b) % 2**64).bit_count() <= radius]
    assert Counter(pair for edges in edge_batches for pair in zip(*edges)) == Counter(
        expected
    )


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**7, 10**9, 10**12])
)
def test_fingerprints_within_radius_share_a_bucket(flipped_bits, count):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in simhash.bucket_masks(count, 4)
    )


@pytest.mark.parametrize("broadcast_nodes", [25, simhash.BROADCAST_NODES])
def test_clustering_finds_edges_across_bucket_shards(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(simhash, "BROADCAST_NODES", broadcast_nodes)
    rng = random.Random(0)
    variable_bits = [bit for bit in range(20) if bit % 5]
    nodes = {sum(rng.getrandbits(1) << bit for bit in variable_bits) for _ in range(60)}
    edges = [(a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= 4]
    roots = brute_force.components(nodes, edges)
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    clusters_df = simhash.cluster_fingerprints(
        nodes_df, len(nodes), radius=4, shard_size=8
    )
    assert dict(clusters_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


@pytest.fixture(scope="module")
def rows():
    long_text = prose(0, 40_000)
    texts = [
        f"{long_text} more",
        long_text,
        prose(1, 50),
        prose(1, 50).upper(),
        prose(2, 50),
    ]
    texts += [None, " ", "a b"]
    return [*enumerate(texts), (4, texts[4]), (None, "A  B"), (None, "alone")]


def test_near_duplicate_groups_match_brute_force(spark, rows):
    ids, texts = zip(*rows)
    groups = simhash.near_duplicate_groups(
        make_documents_df(spark, texts, ids)
    ).collect()
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert Counter(actual) == Counter(brute_force.simhash_groups(rows))


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    ids, texts = zip(*rows)
    deduplicated_rows = collect_sorted_rows(
        simhash.drop_near_duplicates(make_documents_df(spark, texts, ids))
    )
    assert [(row.doc_id, row.text) for row in deduplicated_rows] == [
        rows[n] for n in (0, 2, 4, 5, 7, 10)
    ]


def test_empty_input_returns_empty_result(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
