"""Test projection-based nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedmart.llm.jobs import embedding_neighbours
from feedmart.llm.kd_tree import build_kd_tree
from feedmart.llm.neighbours import build_index, find_nearest_neighbours
from feedmart.llm.projected_search import BlockSearch, Projection, chi_square_quantile
from tests.llm.corpus import with_clashing_columns
from tests.tables import create_df, rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(40, size=count)] + 0.05 * rng.normal(
        size=(count, 24)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(
    results: list[tuple], vectors: np.ndarray, queries: range, k: int
) -> float:
    """Validate the (query_id, rank, vec_id, score) rows and return recall@k."""
    assert [row[:2] for row in results] == [
        (query, rank) for query in queries for rank in range(1, k + 1)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    scores = {query: np.cumsum(vectors * vectors[query], 1)[:, -1] for query in queries}
    assert all(score == scores[query][vec_id] for query, _, vec_id, score in results)
    rankings = {
        query: np.argsort(-query_scores, kind="stable")
        for query, query_scores in scores.items()
    }
    true_neighbours = {
        query: ranking[ranking != query][:k] for query, ranking in rankings.items()
    }
    return np.mean(
        [vec_id in true_neighbours[query] for query, _, vec_id, _ in results]
    )


@pytest.mark.parametrize(
    "probability, degrees, value",
    [(0.95, 8, 15.507), (0.99, 1, 6.635), (0.5, 7, 6.346)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=0.002)


def test_bounding_box_distance_is_lower_bound_on_point_distance():
    points = np.random.default_rng(2).normal(size=(300, 4))
    tree, leaf_members = build_kd_tree(points, 4)
    bounds = tree.squared_distances(points)
    exact = ((points[:, None] - points) ** 2).sum(2)
    for leaf, members in enumerate(leaf_members):
        assert (tree.leaves_of(points[members]) == leaf).all() and (
            bounds[:, leaf] <= exact[:, members].min(1)
        ).all()


def test_search_stops_early_on_clustered_vectors():
    vectors = make_clustered_vectors(8000)
    ids = np.arange(8000)
    search = BlockSearch(
        Projection(24, 1.0, 8, 0.95, 0),
        ids[:100],
        vectors[:100],
        np.full(100, -np.inf),
        10,
    )
    search.search(ids, vectors)
    results = [
        (q, rank + 1, search.ids[q, rank], search.scores[q, rank])
        for q in range(100)
        for rank in range(10)
    ]
    assert (
        compute_recall(results, vectors, range(100), 10) >= 0.95
        and search.verified < 0.15 * 100 * 8000
    )


def test_recall_with_many_cells_varying_norms_and_duplicate_vectors(spark):
    vectors = make_clustered_vectors(900) * np.random.default_rng(3).uniform(
        0.9, 1, (900, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index = build_index(vectors_df, block_rows=100, sample_rows=400)
    assert index.rows.count() == 900 and max(rows(index.cells, "shards")) >= (3,)
    results = rows(
        find_nearest_neighbours(index, vectors_df.filter("vec_id % 5 = 0"), 8)
    )
    assert compute_recall(results, vectors, range(0, 900, 5), 8) >= 0.95


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [(1, [1, 0]), (2, [3]), (3, [3, -2]), (3, [3, -2]), (4, [-1, 1])]
    invalid = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    vectors_df = with_clashing_columns(
        create_df(
            spark, [*valid, *enumerate(invalid, 5), (None, [1, 1])], EMBEDDINGS_SCHEMA
        )
    )
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (2, 4)"), 5
    )
    assert rows(neighbours_df) == [
        (1, 1, 2, 3),
        (1, 2, 3, 3),
        (1, 3, 4, -1),
        (3, 1, 2, 9),
        (3, 2, 1, 3),
        (3, 3, 4, -5),
    ]
    assert (
        rows(
            find_nearest_neighbours(
                build_index(create_df(spark, [], EMBEDDINGS_SCHEMA)), vectors_df, 5
            )
        )
        == []
    )


def test_job_meets_recall_target(spark, sample):
    vectors = np.array(
        pq.read_table(f"{sample}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            rows(embedding_neighbours(spark, sample)),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.95
    )
