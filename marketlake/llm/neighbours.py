"""Batch approximate nearest neighbour search by inner product.

A random-projection forest is fitted to a sample and broadcast. Each vector is assigned to one leaf
per tree, and each query selects leaves to probe using a priority queue. Vectors and queries are
then cogrouped by buckets of adjacent leaves, where the vectors in probed leaves are scored exactly.

The number of leaves to probe depends on the data: few if it is clustered, many if it is uniformly
distributed. It is therefore tuned against the exact neighbours of a sample of the queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    Ragged,
    run_start_mask,
    sizes_to_offsets,
    segment_ids,
    ranges,
    run_offsets,
)
from marketlake.llm.components import find_skewed_buckets, explode_salts, salt_buckets
from marketlake.llm.frames import (
    Batches,
    repartition_and_sort,
    map_batches,
    checkpoint_with_metrics,
    settled,
    broadcast_model,
    iter_group_batches,
)
from marketlake.llm.projection_forest import ProjectionForest
from marketlake.session import get_task_count

NEIGHBOURS_SCHEMA = "query_id long, rank int, neighbour_id long, score double"

_CANDIDATES_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_MAX_SAMPLE_ELEMENTS = 1 << 23
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class ForestSettings:
    """Index parameters and limits on the data collected to the driver to build the index.

    The trees are fitted to at most `sample_size` vectors and 8 million elements, and are split
    until each leaf holds about `leaf_size` sampled vectors. Exact search on `calibration_queries`
    queries determines how many leaves to probe to reach `recall`. Each task holds at most about
    `bucket_size` vectors and as many queries.
    """

    trees: int = 8
    leaf_size: int = 32
    sample_size: int = 32_768
    recall: float = 0.96
    calibration_queries: int = 128
    bucket_size: int = 16_384


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: ForestSettings = ForestSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` vectors (all, if fewer) as `NEIGHBOURS_SCHEMA` rows.

    The score is the double-precision inner product, with ties broken by the smaller id. A query
    never matches its own id. Rows are ignored if their id is null, or if their vector is null, all
    zeros, or contains a null or non-finite element. Shorter vectors are zero-padded. Rows that
    share an id are deduplicated, keeping the highest score.
    """
    spark = vectors.sparkSession
    queries = _select_valid_vectors(queries, id_col, vector_col)
    # Identical vectors tie on score, so only the first k + 1 of them can appear in any result.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    vectors, metrics = checkpoint_with_metrics(
        _select_valid_vectors(vectors, id_col, vector_col)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
        .drop("copy"),
        F.max(F.size("vector")).alias("dimensions"),
        F.max(norm).alias("longest"),
    )
    if not metrics["rows"]:
        return spark.createDataFrame([], NEIGHBOURS_SCHEMA)

    dimensions = metrics["dimensions"]
    sample = _collect_sample(
        vectors, min(settings.sample_size, _MAX_SAMPLE_ELEMENTS // dimensions + 1)
    )
    # Keep one vector per id so that a leaf's sample count is a lower bound on its distinct ids.
    points = _to_matrix(sample["vector"], dimensions)[
        run_start_mask(sample["id"].to_numpy())
    ]
    forest = ProjectionForest(
        points, metrics["longest"], settings.trees, settings.leaf_size
    )
    sample_queries = _collect_sample(queries, settings.calibration_queries)
    num_probes = _tune_leaf_count(
        forest, vectors, sample_queries, dimensions, k, settings.recall
    )

    leaves_per_bucket = max(
        1, settings.bucket_size // 2 * forest.width // metrics["rows"]
    )
    shift = min(forest.depth, leaves_per_bucket.bit_length() - 1)
    index = _ForestIndex(broadcast_model(spark, forest), dimensions, shift)
    routed_queries = index.route(queries, num_probes, k + 1)
    return _merge_top_k(
        index.rerank(index.file(vectors), routed_queries, settings.bucket_size, k), k
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    def is_finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))

    is_float32 = df.select(vector_col).dtypes[0][1] == "array<float>"
    vector = F.col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    df = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    is_valid = F.forall("vector", is_finite) & F.exists("vector", lambda x: x != 0)
    return df.where(F.col("id").isNotNull() & is_valid).distinct()


def _collect_sample(df: DataFrame, size: int) -> pa.Table:
    return df.orderBy(F.xxhash64("id"), "id", "vector").limit(size).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to `dimensions`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    ragged = Ragged.of_lists(vectors)
    has_value = np.arange(ragged.sizes.max(initial=dimensions)) < ragged.sizes[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = ragged.values
    return matrix[:, :dimensions]


def _tune_leaf_count(
    forest: ProjectionForest,
    vectors: DataFrame,
    sample_queries: pa.Table,
    dimensions: int,
    k: int,
    recall: float,
) -> int:
    """Return how many leaves must be probed to reach the target `recall` on `sample_queries`."""
    query_ids = sample_queries["id"].to_numpy()
    points = _to_matrix(sample_queries["vector"], dimensions)

    def brute_force_search(batches: Batches) -> Iterator[list]:
        for batch in batches:
            ids, scores = (
                batch["id"].to_numpy(),
                points @ _to_matrix(batch["vector"], dimensions).T,
            )
            results = [
                _top_k(ids, row, query_id, k)
                for query_id, row in zip(query_ids, scores)
            ]
            yield _to_candidate_columns(query_ids, results)

    ground_truth = _merge_top_k(
        map_batches(vectors, brute_force_search, _CANDIDATES_SCHEMA), k
    )
    # Safe to broadcast: there are at most k rows per sampled query.
    ground_truth = F.broadcast(
        ground_truth.select("query_id", F.col("neighbour_id").alias("id"))
    )
    ground_truth = (
        vectors.join(ground_truth, "id")
        .groupBy("query_id", "id")
        .agg(F.min("vector").alias("vector"))
    )
    ground_truth = ground_truth.toArrow()
    truth_query_ids = ground_truth["query_id"].to_numpy()
    truth_leaves = forest.leaves(_to_matrix(ground_truth["vector"], dimensions))
    probe_counts = [1]
    for query_id, point in zip(query_ids, points):
        remaining = truth_leaves[truth_query_ids == query_id]
        target_leaves = set(remaining.ravel().tolist())
        for num_probes, leaf in enumerate(forest.visit(point), 1):
            if leaf in target_leaves:
                is_hit = (remaining == leaf).any(axis=1)
                probe_counts += [num_probes] * int(is_hit.sum())
                remaining = remaining[~is_hit]
            if not len(remaining):
                break
    return int(np.quantile(probe_counts, recall, method="higher"))


@dataclass(frozen=True)
class _ForestIndex:
    """Index backed by a broadcast forest. Each bucket is a subtree with `2**shift` leaves."""

    forest: Broadcast
    dimensions: int
    shift: int

    def file(self, vectors: DataFrame) -> DataFrame:
        """Assign vectors to a `leaf` and `bucket`, returning one row per vector and tree."""

        def assign_leaves(batches: Batches) -> Iterator[list]:
            for batch in batches:
                leaves = self.forest.value.leaves(
                    _to_matrix(batch["vector"], self.dimensions)
                )
                yield [*batch.columns, list(leaves)]

        assigned_df = map_batches(
            vectors, assign_leaves, f"{vectors.schema.toDDL()}, leaves array<long>"
        )
        exploded_df = settled(assigned_df).rows.select(
            "id", "vector", F.explode("leaves").alias("leaf")
        )
        return exploded_df.withColumn("bucket", F.shiftright("leaf", self.shift))

    def route(self, queries: DataFrame, num_probes: int, min_vectors: int) -> DataFrame:
        """Return one row per query and `bucket`, with the `leaves` to probe in that bucket."""

        def select_leaves(batches: Batches) -> Iterator[list]:
            for batch in batches:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    chunk = batch[start : start + _QUERY_BATCH_SIZE]
                    points = _to_matrix(chunk["vector"], self.dimensions)
                    probes = [
                        sorted(self.forest.value.search(p, num_probes, min_vectors))
                        for p in points
                    ]
                    query_idx = segment_ids([len(leaves) for leaves in probes])
                    leaf_ids = np.concatenate(probes)
                    offsets = run_offsets(query_idx, leaf_ids >> self.shift)
                    starts = offsets[:-1]
                    bucket_leaves = Ragged(
                        leaf_ids.astype(np.int32), offsets
                    ).to_lists()
                    yield [
                        *chunk.take(query_idx[starts]).columns,
                        leaf_ids[starts] >> self.shift,
                        bucket_leaves,
                    ]

        schema = f"{queries.schema.toDDL()}, bucket long, leaves array<int>"
        repartitioned_df = queries.repartition(
            get_task_count(queries.sparkSession), "id"
        )
        return settled(map_batches(repartitioned_df, select_leaves, schema)).rows

    def rerank(
        self,
        indexed_vectors: DataFrame,
        routed_queries: DataFrame,
        bucket_size: int,
        k: int,
    ) -> DataFrame:
        """Return each query's top `k` candidates from each bucket.

        Skewed buckets are salted, and every vector part is paired with every query part.
        """
        skewed = [
            find_skewed_buckets(df, F.lit(1), bucket_size)
            for df in (indexed_vectors, routed_queries)
        ]
        group_cols = ["bucket", "vector_part", "query_part"]

        def salt_and_group(df: DataFrame, side: int) -> GroupedData:
            df = salt_buckets(df, skewed[side], "id").withColumnRenamed(
                "part", group_cols[1 + side]
            )
            df = salt_buckets(df.drop("parts"), skewed[1 - side], "id")
            return (
                df.withColumn(group_cols[2 - side], explode_salts())
                .drop("part", "parts")
                .groupBy(group_cols)
            )

        def score_group(vectors: pa.Table, queries: pa.Table) -> pa.Table:
            return _score_leaves(vectors, queries, self.dimensions, k)

        return (
            salt_and_group(indexed_vectors, 0)
            .cogroup(salt_and_group(routed_queries, 1))
            .applyInArrow(score_group, _CANDIDATES_SCHEMA)
        )


def _score_leaves(
    vectors: pa.Table, queries: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top `k` vectors among those in its probed leaves."""
    vectors = vectors.sort_by("leaf")
    ids = vectors["id"].to_numpy()
    vector_leaves = vectors["leaf"].to_numpy()
    matrix = _to_matrix(vectors["vector"], dimensions)
    query_ids = queries["id"].to_numpy()
    probed_leaves, offsets = Ragged.of_lists(queries["leaves"].combine_chunks())
    leaf_starts = vector_leaves.searchsorted(probed_leaves)
    leaf_sizes = vector_leaves.searchsorted(probed_leaves, "right") - leaf_starts
    points = _to_matrix(queries["vector"], dimensions)
    results = []
    for query_id, point, start, end in zip(query_ids, points, offsets, offsets[1:]):
        rows = ranges(leaf_starts[start:end], leaf_sizes[start:end])
        # Unlike matmul, einsum sums every row in the same order, so identical vectors tie exactly.
        results.append(
            _top_k(
                ids[rows],
                np.einsum("ij,j->i", matrix.take(rows, 0), point),
                query_id,
                k,
            )
        )
    return pa.table(
        _to_candidate_columns(query_ids, results), ["query_id", "ids", "scores"]
    )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, query_id: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` distinct ids and their scores, highest first, excluding `query_id`."""
    not_self = ids != query_id
    ids = ids[not_self]
    scores = scores[not_self]
    num_candidates = k
    while True:
        min_score = (
            np.partition(scores, -num_candidates)[-num_candidates]
            if num_candidates < len(ids)
            else -np.inf
        )
        rows = np.flatnonzero(scores >= min_score)
        rows = rows[np.lexsort([ids[rows], -scores[rows]])]
        rows = rows[np.sort(np.unique(ids[rows], return_index=True)[1])][:k]
        if len(rows) == k or num_candidates >= len(ids):
            return ids[rows], scores[rows]
        num_candidates *= 4


def _to_candidate_columns(
    query_ids: np.ndarray, results: list[tuple[np.ndarray, np.ndarray]]
) -> list:
    offsets = sizes_to_offsets([len(ids) for ids, _ in results])
    columns = zip((np.empty(0, np.int64), np.empty(0)), *results)
    return [
        query_ids,
        *(Ragged(np.concatenate(parts), offsets).to_lists() for parts in columns),
    ]


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists into its global top `k`, as `NEIGHBOURS_SCHEMA` rows."""

    def merge_candidates(batches: Batches) -> Iterator[list]:
        for batch, offsets in iter_group_batches(batches, "query_id"):
            ids, scores = Ragged.of_lists(batch["ids"]), Ragged.of_lists(
                batch["scores"]
            )
            query_ids, value_offsets = (
                batch["query_id"].to_numpy()[offsets[:-1]],
                ids.offsets[offsets],
            )
            results = [
                _top_k(ids.values[start:end], scores.values[start:end], query_id, k)
                for query_id, start, end in zip(
                    query_ids, value_offsets, value_offsets[1:]
                )
            ]
            sizes = np.array([len(neighbour_ids) for neighbour_ids, _ in results])
            ranks = ranges(np.ones_like(sizes), sizes)
            yield [
                np.repeat(query_ids, sizes),
                ranks,
                *map(np.concatenate, zip(*results)),
            ]

    return map_batches(
        repartition_and_sort(candidates, "query_id"),
        merge_candidates,
        NEIGHBOURS_SCHEMA,
    )
