"""Connected components using distributed union-find, plus salting helpers for skewed buckets."""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import (
    Batches,
    repartition_and_sort,
    map_batches,
    settled,
    iter_group_batches,
)
from marketlake.operators.joins import adaptive_join
from marketlake.session import BoundedDataFrame

EDGES_SCHEMA = "node long, root long"
EDGES_PER_UNION = 500_000

Edges = tuple[np.ndarray, np.ndarray]


def union_find(left: np.ndarray, right: np.ndarray) -> Edges:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = parent != np.arange(len(nodes))
    return nodes[has_parent], nodes[parent[has_parent]]


def streaming_union_find(edge_batches: Iterable[Edges]) -> Edges:
    """Run `union_find` over a stream of edges without holding them all in memory."""
    buffered = [(np.empty(0, np.int64),) * 2]
    num_new_edges = 0
    for edges in edge_batches:
        buffered.append(edges)
        num_new_edges += len(edges[0])
        if num_new_edges > EDGES_PER_UNION:
            buffered = [union_find(*map(np.concatenate, zip(*buffered)))]
            num_new_edges = 0
    return union_find(*map(np.concatenate, zip(*buffered)))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges_df` holds undirected edges with schema `EDGES_SCHEMA`. Each iteration runs union-find
    within every partition, then repoints each edge from its root to that root's parent (pointer
    jumping). The number of iterations is logarithmic in the component size. Edges are partitioned
    by their larger endpoint, so the children of one root never have to fit in a single task.
    """

    def union_partition(batches: Batches) -> Iterator[Edges]:
        for batch, _ in iter_group_batches(batches, "node", min_rows=EDGES_PER_UNION):
            yield union_find(batch["node"].to_numpy(), batch["root"].to_numpy())

    edges_df = edges_df.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    while True:
        forest_df, num_edges = settled(
            map_batches(
                repartition_and_sort(edges_df, "node"), union_partition, EDGES_SCHEMA
            )
        )
        if not num_edges or not (inner_nodes := settled(_inner_nodes(forest_df))).count:
            return forest_df
        joined_df = forest_df.join(inner_nodes.rows, "root", "left")
        edges_df = joined_df.select("node", F.coalesce("parent", "root").alias("root"))


def _inner_nodes(forest_df: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge. A star forest has none."""
    as_child = F.struct(F.col("node").alias("root"), F.col("root").alias("parent"))
    as_parent = F.struct("root", F.lit(None).cast("long").alias("parent"))
    return (
        forest_df.select(F.inline(F.array(as_child, as_parent)))
        .groupBy("root")
        .agg(F.min("parent").alias("parent"), F.count("*").alias("links"))
        .where(F.col("parent").isNotNull() & (F.col("links") > 1))
        .drop("links")
    )


def find_skewed_buckets(
    members_df: DataFrame, weight: Column, max_weight: int
) -> BoundedDataFrame:
    """Return each `bucket` whose total `weight` exceeds `max_weight`, with its salt count, `parts`."""
    num_salts = F.ceil(F.sum(weight) / max_weight).cast("int").alias("parts")
    return settled(
        members_df.groupBy("bucket").agg(num_salts).where(F.col("parts") > 1)
    )


def salt_buckets(
    members_df: DataFrame, skewed_buckets: BoundedDataFrame, *id_cols: str
) -> DataFrame:
    """Add the bucket's salt count (`parts`) and each row's salt (`part`), hashed from `id_cols`."""
    if skewed_buckets.count:
        members_df = adaptive_join(
            members_df, skewed_buckets, ["bucket"], "left"
        ).fillna({"parts": 1})
    else:
        members_df = members_df.withColumn("parts", F.lit(1))
    return members_df.withColumn(
        "part", F.pmod(F.xxhash64("bucket", *id_cols), "parts").cast("int")
    )


def explode_salts(num_salts_col: str = "parts") -> Column:
    """Return an expression that replicates a row once for each salt of its bucket."""
    return F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1))


def exclude_dominant_component(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Drop rows whose `node` belongs to the most common component in their `bucket`.

    Any edge that could still merge two components of a bucket has an endpoint outside the dominant
    one. A large cluster of near-duplicates has few such nodes, so this avoids comparing all pairs.
    """
    labeled_df = members_df.join(components_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    dominant_df = (
        labeled_df.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "root"))["root"].alias("root"))
    )
    return labeled_df.join(dominant_df, ["bucket", "root"], "left_anti").select(
        members_df.columns
    )
