from collections import defaultdict

import numpy as np
import pytest

from marketlake.llm.neighbours import ForestSettings, nearest_neighbours
from marketlake.llm.projection_forest import ProjectionForest
from tests.llm import brute_force

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_searching_few_leaves_gives_high_recall_on_clustered_data():
    rng = np.random.default_rng(0)
    points = np.tile(rng.normal(size=(128, 16)), (32, 1)) + rng.normal(
        0, 0.05, (4096, 16)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = ProjectionForest(points, 1.0, trees=4, leaf_size=16)
    assert sorted(forest.visit(points[0])) == list(range(4 * 256))
    leaf_hits = []
    for query in points[:50]:
        nearest = points[np.argsort(points @ query)[-10:]]
        leaf_hits.append(np.isin(forest.leaves(nearest), forest.search(query, 16, 1)))
    assert np.mean(np.any(leaf_hits, axis=2)) > 0.95


def test_recall_holds_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2400, 12)) * rng.uniform(0.2, 3, (2400, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points))
    vectors_df = spark.createDataFrame(
        [(n, v.tolist()) for n, v in vectors.items()], VECTORS_SCHEMA
    )
    settings = ForestSettings(
        4, 8, sample_size=1000, calibration_queries=50, bucket_size=100
    )
    queries_df = vectors_df.where("vec_id % 10 = 0")
    results = defaultdict(list)
    for row in sorted(
        nearest_neighbours(vectors_df, queries_df, 10, settings).collect()
    ):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.neighbour_id], 1e-12
        )
        results[row.query_id].append((-row.score, row.neighbour_id))
        assert row.rank == len(results[row.query_id])
    hits = 0
    for query_id in range(0, 2400, 10):
        assert len(results[query_id]) == 10 and results[query_id] == sorted(
            set(results[query_id])
        )
        exact_neighbours = dict(
            brute_force.find_nearest_neighbours(vectors, query_id, 10)
        )
        hits += sum(
            neighbour_id in exact_neighbours for _, neighbour_id in results[query_id]
        )
    assert hits >= 0.9 * 2400


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (4, [-1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0, 9.0])]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 id", "0 vector", "0 score"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id > 4")
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("vectors, queries", [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_candidates(spark, vectors, queries):
    vectors_df = spark.createDataFrame([(1, [1.0])], VECTORS_SCHEMA)
    assert nearest_neighbours(
        vectors_df.limit(vectors), vectors_df.limit(queries)
    ).isEmpty()
