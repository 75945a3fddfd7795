"""Test the multi-index against a full sort of its cells, and near-duplicate vectors against pairwise comparison."""

import math

import numpy as np
import pytest

from martwright.llm.multi_index import MultiIndex
from martwright.llm.near_vectors import find_near_duplicate_vectors, measure_recall
from tests.comparing import assert_rows_equal
from tests.feeds import create_df
from tests.llm.corpora import find_connected_components, with_conflicting_columns


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<double>", list(rows))
    )


@pytest.fixture(scope="module")
def cloud():
    """Return vectors (pairs straddling the threshold, a dense cluster, exact duplicates) and their adjacency matrix."""
    rng = np.random.default_rng(0)
    bases = rng.normal(size=(900, 32))
    cluster = bases[0] + 0.2 * rng.normal(size=(250, 32))
    vectors = rng.permutation(
        np.vstack(
            [
                bases,
                bases + 0.3 * rng.normal(size=bases.shape),
                cluster,
                cluster[[0] * 250],
            ]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors.tolist(), (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_nearest_cells_are_ordered_by_distance():
    rng = np.random.default_rng(0)
    codebook_a = rng.normal(size=(5, 3))
    codebook_b = rng.normal(size=(5, 2))
    points = rng.normal(size=(40, 5))
    centroids = np.array([[*a, *b] for a in codebook_a for b in codebook_b])
    order = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(axis=1)
    for probes in (1, 3, 25):
        assert (
            MultiIndex(codebook_a, codebook_b, probes).nearest_cells(points)
            == order[:, :probes]
        ).all()


def test_single_cell_with_multiple_tiles_matches_brute_force(spark, cloud):
    vectors, adjacency = cloud
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_near_duplicate_vectors(
        create_vectors_df(spark, enumerate(vectors)), cell_rows=10_000, tile_rows=500
    )
    assert_rows_equal(
        result_df,
        [
            (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
            for vec_id, root in roots.items()
        ],
    )


def test_fine_grid_meets_recall_target_without_false_positives(spark, cloud):
    vectors, adjacency = cloud
    vectors_df = create_vectors_df(spark, enumerate(vectors))
    result_df = find_near_duplicate_vectors(vectors_df, cell_rows=4, sample_rows=1000)
    counts = np.array([row.n_links for row in sorted(result_df.collect())])
    exact_counts = adjacency.sum(axis=1)
    assert (counts <= exact_counts).all()
    assert (
        counts.sum() >= 0.95 * exact_counts.sum()
        and counts[exact_counts == 1].mean() >= 0.95
    )
    assert measure_recall(
        vectors_df, result_df, query_every=3, tile_rows=600
    ) == pytest.approx(counts[::3].sum() / exact_counts[::3].sum())


def test_recall_at_threshold_holds_when_table_is_much_larger_than_sample(spark):
    bases, orthogonal = np.random.default_rng(2).normal(size=(2, 6000, 64))
    bases /= np.linalg.norm(bases, axis=1, keepdims=True)
    orthogonal -= (orthogonal * bases).sum(axis=1, keepdims=True) * bases
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    unit_vectors = np.vstack(
        [bases, 0.9501 * bases + math.sqrt(1 - 0.9501**2) * orthogonal]
    )
    result_df = find_near_duplicate_vectors(
        create_vectors_df(spark, enumerate(unit_vectors.tolist())),
        cell_rows=4,
        sample_rows=600,
    )
    matched = result_df.filter("n_links > 0").collect()
    assert all(
        (row.n_links, row.component_id) == (1, row.vec_id % len(bases))
        for row in matched
    )
    assert len(matched) / len(unit_vectors) >= 0.95


def test_byte_quantization_does_not_change_matches(spark):
    rng = np.random.default_rng(1)
    # One large component forces coarse quantization of the others.
    bases, orthogonal = (
        rng.normal(size=(2, 200, 48)) + 9 * np.eye(48)[rng.integers(48, size=(2, 200))]
    )
    bases /= np.linalg.norm(bases, axis=1, keepdims=True)
    orthogonal -= (orthogonal * bases).sum(axis=1, keepdims=True) * bases
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = 0.95 + np.resize([1e-10, -1e-10], (200, 1))
    unit_vectors = np.vstack(
        [bases, cosines * bases + np.sqrt(1 - cosines**2) * orthogonal]
    )
    exact_counts = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    assert exact_counts.tolist() == [1, 0] * 200
    result_df = find_near_duplicate_vectors(
        create_vectors_df(spark, enumerate(unit_vectors.tolist())),
        cell_rows=10_000,
        tile_rows=150,
    )
    assert [row.n_links for row in sorted(result_df.collect())] == exact_counts.tolist()


def test_vectors_without_candidates_are_singletons(spark):
    result_df = find_near_duplicate_vectors(
        create_vectors_df(spark, enumerate(np.eye(4).tolist()))
    )
    assert_rows_equal(result_df, [(vec_id, 0, vec_id, True) for vec_id in range(4)])


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [-1.0, -1.0]),
    ]
    edge_case_rows = [
        (24, [1.0, 1.0, 0.0]),
        (25, [2.0]),
        (26, [3.0]),
        (None, [1.0, 1.0]),
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 23, 24)
    ]
    matched = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (25, 1, 25, True),
        (26, 1, 25, False),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            create_vectors_df(
                spark, [*enumerate(invalid_vectors), *valid_rows, *edge_case_rows]
            )
        ),
        singletons + matched,
    )
