import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import components
from marketlake.llm.frames import iter_group_batches
from marketlake.session import setting
from tests.llm import brute_force


def get_non_root_labels(edges):
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    return {node: root for node, root in roots.items() if node != root}


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_union_find_maps_each_node_to_smallest_in_component(edges):
    nodes, roots = components.union_find(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == get_non_root_labels(edges)


def test_merges_chain_and_star_components_across_partitions(spark):
    chain = random.Random(0).sample(range(-100, 100), 60)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 800)), (2000, 2000)]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        labels_df = components.connected_components(
            spark.createDataFrame(edges, components.EDGES_SCHEMA)
        )
    assert sorted(labels_df.collect()) == sorted(get_non_root_labels(edges).items())


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4), st.integers(1, 9))
def test_groups_are_not_split_across_batches(keys, batch_size, min_rows):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in iter_group_batches(batches, "key", min_rows=min_rows)
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]
