"""Tests for the inverted multi-index and embedding deduplication against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import documents, component_roots
from tests.support import read_input_rows, collect_sorted_tuples
from wardlens.llm import queries
from wardlens.llm.multi_index import MultiIndex, multi_sequence, l2_normalize
from wardlens.llm.near_vectors import SearchConfig, measure_recall, near_vectors

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_clusters(vectors, labels):
    unit_vectors = l2_normalize(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    roots = component_roots(adjacency)
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]


@pytest.fixture(scope="module")
def cloud():
    """Return labelled vectors: noisy pairs, a dense cluster, duplicates and a transitive chain."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 16))
    angles = np.arange(30)[:, None] * 0.15
    chain = np.eye(16)[0] * np.cos(angles) + np.eye(16)[9] * np.sin(angles)
    noisy = [
        base + rng.normal(0, 0.18, base.shape),
        base[0] + rng.normal(0, 0.13, (250, 16)),
    ]
    vectors = np.vstack(
        [
            base,
            *noisy,
            np.tile(base[1], (200, 1)),
            1e200 * base[:5],
            rng.permutation(chain),
        ]
    )
    labels = np.zeros(len(vectors), int)
    labels[100:150] = 1
    return vectors, labels


def create_embeddings_df(spark, vectors, labels):
    return documents(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )


def test_multi_sequence_visits_cells_in_distance_order():
    row_distances = [0, 1, 1, 4, 9]
    column_distances = [0, 2, 3, 3]
    query_ids, *indices = multi_sequence(
        np.array([[9] * 5, row_distances]), np.array([column_distances] * 2), 7
    )
    visited_cells = list(zip(*indices))
    assert set(query_ids) == {1}
    cell_distances = [
        row_distances[row] + column_distances[column] for row, column in visited_cells
    ]
    assert cell_distances == sorted(
        a + b for a, b in product(row_distances, column_distances) if a + b <= 7
    )
    assert len(set(visited_cells)) == len(visited_cells)


@pytest.mark.parametrize("recall, codewords", [(0.92, 16), (0.999, 16), (0.92, 300)])
def test_search_stops_at_target_recall(recall, codewords):
    rng = np.random.default_rng(1)
    sample, vectors, noise = (
        l2_normalize(rng.normal(size=(3000, 64))) for _ in range(3)
    )
    index = MultiIndex.fit(sample, codewords, 0.98, recall, seed=0)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )

    def get_probed_cells(query_vectors):
        query_ids, cells = index.visits(query_vectors)
        return np.split(cells, np.flatnonzero(np.diff(query_ids)) + 1)

    neighbor_cells = [
        cells[0]
        for cells in get_probed_cells(
            0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal
        )
    ]
    probed_cells = get_probed_cells(vectors)
    hits = [
        neighbor_cell in cells
        for neighbor_cell, cells in zip(neighbor_cells, probed_cells)
    ]
    assert np.mean(hits) == pytest.approx(recall, abs=0.02)
    assert np.mean([len(cells) for cells in probed_cells]) < 0.15 * codewords**2


def test_clusters_match_brute_force_with_small_tiles(spark, cloud):
    config = SearchConfig(recall=1.0, cell_rows=16, tile_rows=64)
    assert collect_sorted_tuples(
        near_vectors(create_embeddings_df(spark, *cloud), config)
    ) == brute_force_clusters(*cloud)


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    base, noise = (l2_normalize(rng.normal(size=(2000, 64))) for _ in range(2))
    orthogonal = l2_normalize(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    cosines = np.tile([[0.98 + 1e-9], [0.98 - 1e-9]], (1000, 1))
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    result_df = near_vectors(
        create_embeddings_df(spark, vectors, np.zeros(4000, int)),
        SearchConfig(tile_rows=500),
    )
    link_counts = np.array(collect_sorted_tuples(result_df, "vec_id", "n_links"))[:, 1]
    assert (
        link_counts.max() == 1
        and link_counts[::2].mean() >= 0.99
        and not link_counts[1::2].any()
    )


def test_measured_recall_is_at_least_99_percent(spark, cloud):
    assert 0.99 <= measure_recall(create_embeddings_df(spark, *cloud), every=5) <= 1


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [2.0, 0.1], 1),
        (None, [1.0, 0.01], 1),
    ]
    expected_cluster = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert (
        collect_sorted_tuples(near_vectors(documents(spark, rows, EMBEDDINGS_SCHEMA)))
        == expected_singletons + expected_cluster
    )


def test_empty_input_returns_empty_result(spark):
    assert near_vectors(documents(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()


def test_embedding_dedup_query_matches_brute_force(spark, small_dir):
    rows = sorted(
        read_input_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    columns = (np.array([row[name] for row in rows]) for name in ("embedding", "label"))
    assert collect_sorted_tuples(
        queries.embedding_dedup(spark, small_dir)
    ) == brute_force_clusters(*columns)
