"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

The 64 bits are split into more blocks than the Hamming radius, so any two fingerprints within the
radius match on some blocks. Fingerprints are bucketed by each combination of blocks and compared
only within a bucket. Buckets are split into shards of bounded size, with one BK-tree per shard.
Each shard first queries its own tree locally. For buckets with multiple shards, the trees are then
broadcast in bounded batches and joined to the fingerprints that may still match across shards.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm import bk_trees
from marketlake.llm.arrays import Ragged, as_binary
from marketlake.llm.components import (
    EDGES_SCHEMA,
    Edges,
    connected_components,
    find_skewed_buckets,
    salt_buckets,
    exclude_dominant_component,
    streaming_union_find,
)
from marketlake.llm.frames import (
    DOCUMENT_KEY_COLS,
    Batches,
    iter_blocks,
    repartition_and_sort,
    document_key,
    map_batches,
    settled,
    split_into_shards,
    iter_group_batches,
)
from marketlake.operators.joins import salted_join

SEED = 42

# Number of tree nodes per broadcast, at 12 bytes per node.
BROADCAST_NODES = 2_000_000

_SHINGLES_PER_BATCH = 1 << 15
_TARGET_BUCKET_SIZE = 64
_MAX_MATCHING_BLOCKS = 4
_TREES_SCHEMA = "bucket long, parts int, fingerprints array<long>, parents array<int>"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    shard_size: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` (a signed long) and `component_id`.

    Documents are connected if their fingerprints differ in at most `radius` bits. The component id
    is the minimum id in the row's connected component, and is null only if all of its ids are
    null. A text with no words has fingerprint zero and is matched like any other. `shard_size`
    limits the size of each tree and does not affect the result.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, radius, shard_size, id_col, text_col
    )
    return grouped.select(
        F.col("id").alias(id_col),
        F.col("node").alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    shard_size: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the first row of each group from `near_duplicate_groups`, unchanged.

    Ties between rows with the same id and text are broken by the other columns, cast to a string.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, radius, shard_size, id_col, text_col
    )
    canonical_keys = grouped.where(F.col("own") == F.col("first")).select("own.*")
    tiebreak_window = Window.partitionBy(DOCUMENT_KEY_COLS).orderBy(
        F.col("others").cast("string")
    )
    keyed_docs = docs.select(
        *document_key(id_col, text_col), F.struct("*").alias("row")
    )
    return (
        keyed_docs.join(canonical_keys, DOCUMENT_KEY_COLS, "left_semi")
        .withColumn("others", F.col("row").dropFields(text_col))
        .withColumn("copy", F.row_number().over(tiebreak_window))
        .where(F.col("copy") == 1)
        .select("row.*")
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the 64-bit SimHash of the text's word shingles as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "big", signed=True)


def bucket_masks(count: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one.

    The width and number of masks grow with the fingerprint `count` to keep buckets small.
    """
    if not 0 <= radius < 64 - _MAX_MATCHING_BLOCKS:
        raise ValueError(f"radius must be 0 to {63 - _MAX_MATCHING_BLOCKS}")
    for n_matching in range(1, _MAX_MATCHING_BLOCKS + 1):
        n_blocks = radius + n_matching
        if count <= _TARGET_BUCKET_SIZE * 2 ** (64 * n_matching / n_blocks):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    shard_size: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's `id`, fingerprint (`node`), key (`own`) and group minimum key (`first`)."""

    def compute_fingerprints(batches: Batches) -> Iterator[list]:
        for block in iter_blocks(batches, "text"):
            texts = as_binary(block["text"]).to_pylist()
            yield [*block.columns[:3], [simhash(text, shingle_words) for text in texts]]

    texts = docs.select(
        *document_key(id_col, text_col),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
    )
    hashed = map_batches(
        texts, compute_fingerprints, "document long, version long, id long, node long"
    )
    hashed = settled(hashed).rows.withColumn("own", F.struct(*DOCUMENT_KEY_COLS, "id"))
    nodes, count = settled(hashed.groupBy("node").agg(F.min("own").alias("first")))
    components = cluster_fingerprints(nodes.select("node"), count, radius, shard_size)
    clustered = nodes.join(components, "node", "left")
    clustered = clustered.withColumn("root", F.coalesce("root", "node"))
    canonical_keys = clustered.groupBy("root").agg(F.min("first").alias("first"))
    return salted_join(
        hashed, clustered.drop("first").join(canonical_keys, "root"), ["node"]
    )


def cluster_fingerprints(
    nodes: DataFrame, count: int, radius: int, shard_size: int
) -> DataFrame:
    """Compute the connected components of the `count` distinct fingerprints in column `node`."""
    masks = bucket_masks(count, radius)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = nodes.select("node", F.explode(F.array(*bucket_keys)).alias("bucket"))
    skewed_buckets = find_skewed_buckets(bucketed, F.lit(1), shard_size)
    sharded = repartition_and_sort(
        salt_buckets(bucketed, skewed_buckets, "node"), "bucket", "part"
    )
    is_split = F.col("parts") > 1
    all_trees = map_batches(sharded, _build_bk_trees, _TREES_SCHEMA)
    trees = settled(all_trees.where(is_split | (F.size("fingerprints") > 1))).rows
    search = partial(_search_bk_trees, radius=radius)
    local_queries = trees.withColumn("probes", F.col("fingerprints"))
    components = connected_components(map_batches(local_queries, search, EDGES_SCHEMA))
    if not skewed_buckets.count:
        return components

    trees = trees.where(is_split)
    skewed_nodes = trees.select(
        "bucket", "parts", F.explode("fingerprints").alias("node")
    )
    probes, n_probe_groups = settled(
        exclude_dominant_component(skewed_nodes, components)
        .groupBy("bucket", F.pmod(F.xxhash64("node"), "parts").alias("wave"))
        .agg(F.collect_list("node").alias("probes"))
    )
    if not n_probe_groups:
        return components
    keyed_trees = trees.withColumn(
        "tree", F.xxhash64("bucket", F.get("fingerprints", 0))
    )
    for tree_batch in split_into_shards(
        keyed_trees, "tree", F.size("fingerprints"), BROADCAST_NODES
    ):
        queries = probes.join(F.broadcast(tree_batch), "bucket").repartition(
            "wave", "tree"
        )
        components = components.union(
            settled(map_batches(queries, search, EDGES_SCHEMA)).rows
        )
    return connected_components(components)


def _build_bk_trees(batches: Batches) -> Iterator[list]:
    for batch, offsets in iter_group_batches(batches, "bucket", "part"):
        shards = Ragged(batch["node"].to_numpy(), offsets)
        shard_starts = pa.array(offsets[:-1])
        metadata = batch.select(["bucket", "parts"]).take(shard_starts)
        yield [
            *metadata.columns,
            shards.to_lists(),
            bk_trees.build_trees(shards).to_lists(),
        ]


def _search_bk_trees(batches: Batches, radius: int) -> Iterator[Edges]:
    for batch in batches:
        columns = (
            Ragged.of_lists(batch[name])
            for name in ("fingerprints", "parents", "probes")
        )
        yield streaming_union_find(bk_trees.search(*columns, radius))
