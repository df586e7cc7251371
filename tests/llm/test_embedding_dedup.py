import numpy as np
import pytest

from formguide.llm import embedding_dedup
from formguide.llm.bunches import NO_CLUSTER, find_dense_clusters
from formguide.llm.embedding_dedup import near_duplicate_vectors
from formguide.llm.subspaces import Subspaces, unit_vectors
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, make_df


def make_clustered_vectors(seed, dimensions, num_clusters, cluster_size, noise=0.24):
    """Generate clustered vectors with varying norms. By default, intra-cluster cosine similarities straddle 0.95."""
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        rng.normal(size=(num_clusters, dimensions)), cluster_size, axis=0
    )
    vectors = (centroids + noise * rng.normal(size=centroids.shape)) * rng.uniform(
        0.01, 100, (len(centroids), 1)
    )
    return vectors.astype(np.float32)


def clusters_by_brute_force(rows):
    vectors = [np.array(vector or [], float) for _, vector in rows]
    normalized = [
        (i, vector / np.linalg.norm(vector))
        for i, vector in enumerate(vectors)
        if np.isfinite(vector).all() and vector.any()
    ]
    edges = [
        (a, b)
        for a, x in normalized
        for b, y in normalized
        if a != b and len(x) == len(y) and x @ y >= 0.95
    ]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    components = reference_connected_components(
        dict(rows), [(rows[a][0], rows[b][0]) for a, b in edges]
    )
    return [
        (vec_id, degree, components[vec_id], vec_id == components[vec_id])
        for (vec_id, _), degree in zip(rows, degrees)
    ]


def table(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>")
    )


@pytest.mark.usefixtures("as_if_large")
def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_SHARD_VALUES", 64 * 100)
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [0.0, 1.0],
        [-0.0, 1.0],
        [2.0],
    ]
    vectors = [
        *make_clustered_vectors(1, 64, 40, 5).tolist(),
        *make_clustered_vectors(2, 64, 1, 150).tolist(),
        *make_clustered_vectors(3, 11, 8, 4).tolist(),
    ]
    vectors += edge_cases * 2 + vectors[:1] * 30 + vectors[200:203]
    rows = list(
        zip((np.random.default_rng(0).permutation(len(vectors)) - 9).tolist(), vectors)
    )
    rows += rows[5:7]
    result_df = near_duplicate_vectors(
        table(spark, [*rows, (None, [2.0])]), cell_rows=64
    )
    assert_same_rows(result_df, clusters_by_brute_force(rows))


@pytest.mark.usefixtures("as_if_large")
def test_dense_clusters_preserve_edges_to_outliers_and_other_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_SHARD_VALUES", 16 * 60)
    concentric_clusters = [
        make_clustered_vectors(5, 16, 1, 100, noise) for noise in (0.01, 0.15, 0.3)
    ]
    angles = np.radians(np.linspace(0, 80, 150))
    arc_vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    vectors = [*np.concatenate(concentric_clusters).tolist(), *arc_vectors.tolist()]
    rows = list(enumerate(vectors + vectors[::40]))
    assert_same_rows(
        near_duplicate_vectors(table(spark, rows), cell_rows=64),
        clusters_by_brute_force(rows),
    )


def test_large_dense_cluster_skips_self_join(spark, monkeypatch):
    def spy_tiles(assigned_df):
        captured_tiles.append(original_tiles(assigned_df))
        return captured_tiles[-1]

    captured_tiles = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    monkeypatch.setattr(embedding_dedup, "_SHARD_VALUES", 8 * 100)
    dense_cluster = make_clustered_vectors(6, 8, 1, 3_000, noise=0.01)
    rows = list(enumerate([*dense_cluster.tolist(), (-dense_cluster[0]).tolist()]))
    expected = [(vec_id, 2_999, 0, vec_id == 0) for vec_id in range(3_000)] + [
        (3_000, 0, 3_000, True)
    ]
    assert_same_rows(near_duplicate_vectors(table(spark, rows)), expected)

    # Cluster members are not replicated. The outlier is sent to its own shard and to each of the cluster's 30 shards.
    assert captured_tiles[0].count() == 3_000 + 31


def test_dense_cluster_radius_keeps_all_pairs_within_threshold(spark):
    sample_df = make_df(
        spark, [(i, [1.0, 0.0]) for i in range(4)], "id long, vector array<double>"
    )
    angles = np.arccos(0.95) / 2 * np.array([-1.001, -1, -0.999, 0.999, 1, 1.001])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    assert find_dense_clusters(sample_df, 0.95, 2).of(vectors).tolist() == [
        NO_CLUSTER,
        NO_CLUSTER,
        0,
        0,
        NO_CLUSTER,
        NO_CLUSTER,
    ]


@pytest.mark.parametrize(
    ("dimensions", "grid_bits"), [(64, 0), (64, 5), (64, 13), (20, 9), (3, 7)]
)
def test_pairs_share_a_cell_in_each_block_where_they_are_close(dimensions, grid_bits):
    subspaces = Subspaces(dimensions, 0.95, 8, grid_bits)
    normalized = unit_vectors(make_clustered_vectors(4, dimensions, 30, 6))
    codes = subspaces.codes(normalized)
    close_in_any_block = False
    for block in subspaces.blocks:
        row_indices, cell_ids, is_primary = subspaces.cells(codes, block)
        primary_cells, assignments = cell_ids[is_primary], set(
            zip(row_indices.tolist(), cell_ids.tolist())
        )
        is_close = subspaces.are_close(codes, codes, block)
        assert all(
            (a, max(primary_cells[a], primary_cells[b])) in assignments
            for a, b in zip(*np.nonzero(is_close))
        )
        close_in_any_block |= is_close
    assert (
        close_in_any_block[normalized @ normalized.T >= 0.95].all()
        and close_in_any_block.mean() < 0.1
    )


@pytest.mark.parametrize("dimensions", [64, 11, 2])
def test_sweep_returns_exactly_the_rows_within_distance_threshold(dimensions):
    subspaces = Subspaces(dimensions, 0.95, 8, 0)
    codes = subspaces.codes(unit_vectors(make_clustered_vectors(7, dimensions, 200, 5)))
    is_probe = np.arange(1_000) % 3 == 0
    for block in subspaces.blocks:
        is_close, batches = subspaces.are_close(codes, codes, block), list(
            subspaces.sweep(codes, is_probe, block)
        )
        assert sorted(
            np.concatenate([probe_indices for probe_indices, _ in batches])
        ) == list(np.flatnonzero(is_probe))
        assert all(
            sorted(candidates)
            == list(np.flatnonzero(is_close[probe_indices].any(axis=0)))
            for probe_indices, candidates in batches
        )


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(table(spark, [])).collect() == []
