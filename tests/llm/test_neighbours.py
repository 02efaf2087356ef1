"""Test the forest index's approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from clipyard.llm import neighbours
from clipyard.llm.neighbours import Forest, ForestIndex
from tests.llm.corpus import read_sample_rows, write_table
from tests.model.basics import group_rows
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def cosine_similarity(a: list[float], b: list[float]) -> float:
    return math.fsum(x * y for x, y in zip(a, b)) / (math.hypot(*a) * math.hypot(*b))


def brute_force_neighbours(rows: list[tuple]) -> list[tuple]:
    results = []
    for query_id, query in rows:
        if query_id % 50 == 0:
            scored = sorted(
                (-cosine_similarity(query, vector), n)
                for n, vector in rows
                if n != query_id
            )
            results += [
                (query_id, rank, n, -score)
                for rank, (score, n) in enumerate(scored[:5], 1)
            ]
    return results


def validate_and_compute_recall(results: list, rows: list[tuple]) -> float:
    """Check the length, scores and order of each query's results, then return the recall."""
    vectors = dict(rows)
    true_pairs = {(row[0], row[2]) for row in brute_force_neighbours(rows)}
    assert len(results) == len(true_pairs)
    for query_id, top_k in group_rows(sorted(results), "query_id").items():
        assert [row.rank for row in top_k] == [1, 2, 3, 4, 5]
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert len({query_id, *[row.vec_id for row in top_k]}) == 6
        exact_scores = [
            cosine_similarity(vectors[query_id], vectors[row.vec_id]) for row in top_k
        ]
        assert [row.score for row in top_k] == pytest.approx(exact_scores, abs=1e-14)
    return len(true_pairs & {(row.query_id, row.vec_id) for row in results}) / len(
        true_pairs
    )


def make_clustered_vectors(n_rows: int, spread: float) -> list[tuple]:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))[rng.integers(40, size=n_rows)]
    vectors = np.float32(centres + spread * rng.normal(size=centres.shape))
    return list(enumerate(vectors.tolist()))


def test_recall_on_sample_table(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert (
        validate_and_compute_recall(
            neighbours.neighbour_report(spark, sample_dir).collect(), rows
        )
        >= 0.95
    )


def test_search_budget_adapts_to_data_and_keeps_recall_on_held_out_queries(spark):
    budgets = []
    for spread in (0.2, 20):
        rows = make_clustered_vectors(5_000, spread)
        embeddings = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
        index = ForestIndex.build(embeddings, sample_bytes=1_500 * 24 * 8)
        assert index.leaf_sizes.sum() == index.n_trees * len(rows)
        budgets.append(index.budget_for(embeddings.filter("vec_id % 50 != 0")))
        results = index.search(
            embeddings.filter("vec_id % 50 = 0"), budgets[-1]
        ).collect()
        assert validate_and_compute_recall(results, rows) >= 0.93
    assert budgets[0] < 750 < budgets[1] / 2


def test_duplicate_and_near_duplicate_vectors_are_tiled_with_ties_broken_by_id(spark):
    rows = make_clustered_vectors(1_500, 1)
    rng = np.random.default_rng(1)
    for n in range(0, len(rows), 3):
        rows[n] = n, rows[0][1]
        rows[n + 1] = (
            n + 1,
            np.float32(rows[2][1] + 1e-3 * rng.normal(size=24)).tolist(),
        )
    embeddings = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    index = ForestIndex.build(embeddings)
    queries = embeddings.filter("vec_id % 50 = 0")
    assert index.rows.count() == 1_000 + 6
    assert_same_rows(index.search(queries, budget=10**9), brute_force_neighbours(rows))
    assert_same_rows(
        index.search(queries, 300, tile_rows=8), index.search(queries, 300).collect()
    )


VALID_ROWS = [
    (0, [1.0, 0.0]),
    (-50, [2.0**127, 2.0**127]),
    (3, [2.0**-140]),
    (4, [-1.0, 0.0, 0.5]),
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


@pytest.mark.parametrize(
    "usable", [VALID_ROWS, VALID_ROWS[:1], []], ids=["few", "one", "none"]
)
def test_ignores_invalid_and_duplicate_rows(spark, tmp_path, usable):
    invalid_rows = [
        (None, [1.0, 1.0]),
        *[(50 * n, vector) for n, vector in enumerate(INVALID_VECTORS, 1)],
    ]
    data_dir = write_table(
        tmp_path, "embeddings", EMBEDDINGS_SCHEMA, usable and usable * 8 + invalid_rows
    )
    assert_same_rows(
        neighbours.neighbour_report(spark, data_dir), brute_force_neighbours(usable)
    )


def test_traversal_visits_each_leaf_once_starting_with_query_leaves():
    unit_vectors = np.array([vector for _, vector in make_clustered_vectors(600, 1)])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    forest = Forest.grow(unit_vectors[:500], n_trees=3, leaf_rows=20)
    for query, query_leaves in zip(
        unit_vectors[500:], forest.leaves_of(unit_vectors[500:])
    ):
        leaves, n_before = zip(*forest.walk(query, np.ones(forest.n_leaves)))
        assert set(leaves[:3]) == set(query_leaves)
        assert sorted(leaves) == list(n_before) == list(range(forest.n_leaves))


@pytest.mark.parametrize("n_rows", [1_000, 0])
def test_index_save_load_round_trip_preserves_results(spark, tmp_path, n_rows):
    rows = make_clustered_vectors(n_rows, 1)
    embeddings = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    built = ForestIndex.build(embeddings)
    queries = embeddings.filter("vec_id % 50 = 0")
    built.save(str(tmp_path))
    loaded = ForestIndex.load(spark, str(tmp_path))
    assert_same_rows(loaded.search(queries, 100), built.search(queries, 100).collect())
    assert_same_rows(loaded.search(queries, budget=10**9), brute_force_neighbours(rows))
