from collections import Counter
from itertools import combinations
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import queries, sql
from smeltery.llm.embedding_dedup import (
    CosineEstimator,
    find_embedding_duplicates,
    encode,
    rotation,
)
from tests.llm.support import (
    find_connected_components,
    query_duckdb_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_row_counts

COLUMNS = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def build_estimator(vectors: np.ndarray, seed: int) -> CosineEstimator:
    rotated = vectors @ rotation(vectors.shape[1], seed)
    codes = pa.table(
        encode(rotated, np.random.default_rng(seed).random(rotated.shape[1]))
    )
    return CosineEstimator(codes, codes)


@pytest.mark.parametrize("dimensions, tile_rows", [(64, 40), (100, 2048)])
def test_degrees_and_components_match_brute_force(
    spark, at_scale, dimensions, tile_rows
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, dimensions))[rng.integers(6, size=300)]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.25, 0.3, 0.4], size=(300, 1)
    )
    labels = rng.choice([0, 0, 1], size=300).tolist()
    cosines = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    edges = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if labels[a] == labels[b] and cosines[a, b] >= 0.93
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(range(300), edges)

    embeddings_df = create_df(spark, COLUMNS, zip(range(300), vectors.tolist(), labels))
    expected = Counter(
        (i, degrees[i], min(components[i]), i == min(components[i])) for i in range(300)
    )
    assert (
        collect_row_counts(
            find_embedding_duplicates(embeddings_df, 0.93, tile_rows=tile_rows)
        )
        == expected
    )


def test_counts_each_edge_once_when_label_is_partitioned_into_cells(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(1000, 64)), 3, axis=0) + 0.27 * rng.normal(
        size=(3000, 64)
    )
    degrees = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93).sum(
        axis=1
    ) - 1
    embeddings_df = create_df(
        spark,
        COLUMNS,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
    )
    result_df = find_embedding_duplicates(embeddings_df, 0.93, tile_rows=60).select(
        "vec_id", "n_links"
    )
    assert dict(result_df.collect()) == dict(enumerate(degrees)) and set(degrees) == {
        0,
        1,
        2,
    }


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_connected(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ] + [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None)]
    isolated_rows += [
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
        (24, [-1.0, 0.0], 1),
    ]
    connected_rows = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (30, [1e300, 1e299], 1),
        (None, [1e-300, 0.0], 1),
    ]
    actual = collect_row_counts(
        find_embedding_duplicates(
            with_conflicting_columns(
                create_df(spark, COLUMNS, isolated_rows + connected_rows)
            ),
            0.93,
        )
    )
    assert actual == Counter(
        [(row[0], 0, row[0], True) for row in isolated_rows]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, *_ in connected_rows]
    )


def test_cosine_estimate_is_unbiased_and_within_predicted_deviation():
    rng = np.random.default_rng(1)
    pair = normalize_vectors(rng.normal(size=64) + 0.4 * rng.normal(size=(2, 64)))
    cosine = pair[0] @ pair[1]
    estimators = [build_estimator(pair, seed) for seed in range(400)]
    errors = np.array(
        [estimator.estimate(slice(0, 1))[0, 1] - cosine for estimator in estimators]
    )
    assert abs(errors.mean()) < 3 * errors.std() / np.sqrt(len(errors))
    assert errors.std() < 1.1 * np.mean(
        [estimator.deviation(slice(0, 1), cosine)[0, 1] for estimator in estimators]
    )


def test_error_bound_prunes_nearly_all_unrelated_pairs():
    estimator = build_estimator(
        normalize_vectors(np.random.default_rng(2).normal(size=(500, 64))), 0
    )
    all_rows = slice(None)
    candidate_mask = (
        estimator.estimate(all_rows) + 6 * estimator.deviation(all_rows, 0.93) >= 0.93
    )
    assert candidate_mask.diagonal().all() and np.triu(candidate_mask, 1).mean() < 0.001


def test_query_matches_reference_sql(spark, small_dir):
    expected = query_duckdb_rows(sql.EMBEDDING_GROUPS, small_dir, "embeddings")
    assert (
        collect_row_counts(queries.embedding_near_dedup(spark, small_dir)) == expected
    )


def test_empty_table_produces_no_components(spark):
    assert (
        find_embedding_duplicates(create_df(spark, COLUMNS, []), 0.93).collect() == []
    )
