"""Test embedding near-duplicate edges and components against an all-pairs comparison."""

import math

import numpy as np
import pytest

from footfall.llm.hyperplanes import find_near_duplicate_vectors, choose_lsh_params
from footfall.llm.queries import embedding_dedup
from footfall.llm.tables import SCHEMAS
from footfall.sources.tables import create_local_table, table_path
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import assert_rows_equal


def brute_force_dedup(rows, threshold: float) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    component = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (n, degree, component[n], component[n] == n)
        for n, degree in zip(ids.tolist(), degrees)
    ]


def test_clusters_and_chains_near_threshold_match_brute_force(spark, either_plan):
    rng = np.random.default_rng(1)

    def make_cluster(count, noise):
        return rng.standard_normal(24) + noise * rng.standard_normal((count, 24))

    chain = rng.standard_normal(24) + np.cumsum(
        0.2 * rng.standard_normal((60, 24)), axis=0
    )
    loose = make_cluster(200, 0.19)
    vectors = np.vstack(
        [
            make_cluster(150, 0),
            make_cluster(200, 0.07),
            loose,
            loose[:30],
            chain,
            make_cluster(200, 9),
        ]
    )
    ids = rng.permutation(len(vectors)) - 50
    labels = rng.random(len(vectors)) < 0.2
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.astype(int).tolist()))
    df = create_local_table(spark, rows, SCHEMAS["embeddings"])
    assert_rows_equal(
        find_near_duplicate_vectors(df, 0.98, "label", block_rows=32),
        brute_force_dedup(rows, 0.98),
    )


def test_handles_edge_case_rows(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (vector_id, vector, 1) for vector_id, vector in enumerate(invalid_vectors, 10)
    ]
    rows += [
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], None),
        (8, [1.0, 0.0], 2),
        (9, [1.0, 0.0, 0.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows] + [(None, 0, None, True)]
    rows += [
        (None, [1.0, 0.0], 1),
        (1, [3e38, -0.0], 1),
        (2, [1e-40, 0.0], 1),
        (2, [1e-40, 0.0], 1),
    ]
    df = with_conflicting_columns(
        create_local_table(spark, rows, SCHEMAS["embeddings"]), "vector", "scope"
    )
    df.write.parquet(table_path(str(tmp_path), "embeddings"))
    duplicates = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)]
    assert_rows_equal(embedding_dedup(spark, str(tmp_path)), singletons + duplicates)


def test_handles_empty_input(spark):
    assert_rows_equal(
        find_near_duplicate_vectors(
            create_local_table(spark, [], SCHEMAS["embeddings"]), 0.9
        ),
        [],
    )


@pytest.mark.parametrize("rows", [10, 10**6, 10**10])
def test_false_negative_rate_is_independent_of_row_count(rows):
    tables, bits = choose_lsh_params(rows, 0.98, 1e-6)
    assert 2**bits >= rows
    assert 5e-7 < (1 - (1 - math.acos(0.98) / math.pi) ** bits) ** tables <= 1e-6
