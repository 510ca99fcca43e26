"""Tests for nearest-neighbour search: recall against brute force, distances and tie-breaking."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.neighbours import find_nearest_neighbours
from footfall.llm.queries import hilbert_neighbours
from footfall.sources.tables import create_local_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, read_table_rows

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: dict, query_ids, k=10) -> list[tuple]:
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[ids == query_id], axis=1)
        nearest = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(nearest, 1)
        ]
    return rows


def assert_recall(result_df, vectors: dict, query_step: int):
    actual = sorted(collect_rows(result_df))
    expected = brute_force_knn(vectors, [n for n in vectors if n % query_step == 0])
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbour_id, score in actual:
        difference = np.array(vectors[query_id], float) - np.array(
            vectors[neighbour_id], float
        )
        assert score == pytest.approx(np.linalg.norm(difference), rel=1e-12)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.92 * len(expected)


def test_recall_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_dir, "embeddings")
    }
    assert_recall(hilbert_neighbours(spark, sample_dir), vectors, 100)


@pytest.mark.parametrize("cluster_spread", [0, 3])
def test_recall_holds_for_unprobed_queries(spark, cluster_spread):
    rng = np.random.default_rng(1)
    centres = cluster_spread * rng.standard_normal((60, 32))
    points = centres[rng.integers(0, 60, 6000)] + rng.standard_normal((6000, 32))
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    df = create_local_table(spark, vectors.items(), SCHEMA)
    assert_recall(
        find_nearest_neighbours(df, F.col("vec_id") % 10 == 0, probes=100), vectors, 10
    )


def test_duplicates_and_ties_prefer_smaller_ids(spark, nothing_fits):
    vectors = {
        n: [1.0, 1.0] if n % 3 == 0 else [n % 4 + 1.0, n % 2 + 0.5] for n in range(900)
    }
    df = create_local_table(spark, vectors.items(), SCHEMA)
    result_df = find_nearest_neighbours(df, F.col("vec_id") % 50 == 0)
    assert_rows_equal(result_df, brute_force_knn(vectors, range(0, 900, 50)))


def test_ignores_invalid_vectors(spark):
    valid = {0: [1.0, 0.0], 1: [0.0, 2.0], 3: [-1.0, -0.0], 5: [3e38, 3e38]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [-float("inf"), 1.0],
        [1.0],
    ]
    rows = [*valid.items(), *valid.items(), *enumerate(invalid, 10), (None, [1.0, 0.0])]
    df = with_conflicting_columns(
        create_local_table(spark, rows, SCHEMA), "score", "vector", "is_query"
    )
    assert_rows_equal(
        find_nearest_neighbours(df, F.col("vec_id") % 2 == 0),
        brute_force_knn(valid, [0]),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [2.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    result_df = find_nearest_neighbours(
        create_local_table(spark, rows, SCHEMA), F.col("vec_id") == 0
    )
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_rows_equal(result_df, [])
