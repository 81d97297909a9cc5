from collections import Counter

import numpy as np
import pytest

from tallyweave.llm.embeddings import GraphSearchConfig, near_duplicate_vectors
from tallyweave.llm.vector_graph import build_graph, range_search, robust_prune
from tallyweave.llm.vector_shards import build_overlapping_shards
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector in a random direction so its cosine similarity to the original is ``cosine``."""
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Generate random points, neighbors just inside and outside the threshold, and a dense cluster (1/3 of the total)."""
    rng = np.random.default_rng(0)
    base_points = l2_normalize(rng.standard_normal((600, 48)))
    near = rotate_to_cosine(rng, base_points[:200], 0.9301)
    far = rotate_to_cosine(rng, base_points[200:300], 0.9299)
    return rng.permutation(
        np.vstack(
            [
                base_points,
                near,
                far,
                rotate_to_cosine(rng, base_points[[599] * 450], 0.995),
            ]
        )
    )


def test_robust_prune_drops_candidate_occluded_by_closer_neighbor():
    circle = np.array(
        [[np.cos(angle), np.sin(angle)] for angle in (0, 0.1, 0.2, -0.15)], np.float32
    )
    assert robust_prune(
        circle, np.array([0]), np.array([[2, 0, 3, -1, 1, 1]]), 3
    ).tolist() == [[1, 3, -1]]


def test_single_graph_range_search_has_high_recall(points):
    points = points.astype(np.float32)
    actual = range_search(points, build_graph(points, 16, 24), 0.93, 24)
    expected = points @ points.T >= 0.93
    assert not (actual & ~expected).any()
    assert (actual == expected).all(axis=1)[expected.sum(axis=1) == 2].mean() > 0.97
    assert (
        actual[expected.sum(axis=1) > 400].sum()
        == expected[expected.sum(axis=1) > 400].sum()
    )


def test_sharded_search_has_high_recall_and_no_false_positives(
    spark, points, as_if_large
):
    rows = [(vec_id, point.tolist(), 1) for vec_id, point in enumerate(points)]
    actual = sorted(
        near_duplicate_vectors(
            embeddings(spark, rows), GraphSearchConfig(shard_rows=300)
        ).collect()
    )
    expected = sorted(brute_force.near_duplicate_vectors(rows))
    assert all(
        row.n_links <= expected[row.vec_id][1]
        and expected[row.component_id][2] == expected[row.vec_id][2]
        for row in actual
    )
    assert all(
        row[:4] == expected[row.vec_id]
        for row in actual
        if expected[row.vec_id][1] > 400
    )
    assert (
        np.mean([row.n_links for row in actual if expected[row.vec_id][1] == 1]) >= 0.9
    )
    recall = np.mean(
        [
            row.n_links / expected[row.vec_id][1]
            for row in actual
            if expected[row.vec_id][1]
        ]
    )
    assert actual[0].recall == pytest.approx(recall)


def test_shard_size_is_bounded_with_large_cluster(spark, points):
    rows = [(0, vec_id, 1, point.tolist()) for vec_id, point in enumerate(points)]
    vectors = spark.createDataFrame(
        rows, "space long, vec_id long, copies long, embedding array<float>"
    )
    members, cliques = build_overlapping_shards(vectors, 200, 0.93)
    assert max(dict(members.groupBy("shard").count().collect()).values()) < 260
    assert members.select("vec_id").union(
        cliques.select("vec_id")
    ).distinct().count() == len(points)
    assert cliques.count() == 451 and members.join(cliques, "vec_id").count() <= 3 * 451


def test_dense_cluster_with_partial_clique_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = l2_normalize(np.ones((150, 16)))
    cluster_points = np.vstack(
        [rotate_to_cosine(rng, centre, cosine) for cosine in (0.999, 0.985, 0.97, 0.96)]
    )
    rows = [
        (vec_id, point.tolist(), 1)
        for vec_id, point in enumerate([*cluster_points, *cluster_points[::50]])
    ]
    actual = near_duplicate_vectors(
        embeddings(spark, rows), GraphSearchConfig(shard_rows=200)
    )
    assert sorted(actual.drop("recall").collect()) == sorted(
        brute_force.near_duplicate_vectors(rows)
    )


def test_search_raises_when_recall_is_too_low(spark, points):
    rows = [(vec_id, point.tolist(), 1) for vec_id, point in enumerate(points)]
    with pytest.raises(RuntimeError, match="recall is"):
        near_duplicate_vectors(
            embeddings(spark, rows),
            GraphSearchConfig(shard_rows=2_000, degree=1, beam=1, attempts=2),
        )


def test_handles_edge_case_vectors_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    vectors = [
        *invalid_vectors,
        *[[1.0, 0.0]] * 3,
        [3e38, 1e38],
        [1e-40, 7e-41],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [(50, [1.0, 0.0], 2), (51, [1.0, 0.0], None), (52, [1.0, 0.0], None)]
    actual = (
        near_duplicate_vectors(
            embeddings(spark, [*rows, rows[13], (None, [1.0, 0.0], 1)])
        )
        .drop("recall")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        [*brute_force.near_duplicate_vectors(rows), (None, 0, None, True)]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).isEmpty()
