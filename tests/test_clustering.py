"""Test k-means, silhouette scores and cluster labels against brute-force references."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    collect_by_key,
    query_duckdb,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)
from wardlens.models import kmeans, profiles
from wardlens.models.features import Z_SCORE_COLUMNS, standardize
from wardlens.models.kmeans import KMeansConfig
from wardlens.models.point_cloud import PointCloud
from wardlens.models.silhouette import compute_silhouettes
from wardlens.plans import checks, modelling, modelling_sql, star_schema_sql

OCCUPANCY = profiles.OCCUPANCY
SUPPLY = profiles.SUPPLY


def create_point_cloud(spark, points, num_partitions=3):
    rows = [(f"{i:05d}", *map(float, point)) for i, point in enumerate(points)]
    df = create_df(spark, f"codigo string, {OCCUPANCY} double, y double", rows)
    return PointCloud(df.repartition(num_partitions), [OCCUPANCY, "y"], "codigo")


def to_array_sorted_by_code(rows, *columns):
    sorted_rows = sorted(rows, key=lambda row: row["codigo"])
    return np.array(
        [[row[column] for column in columns] for row in sorted_rows]
    ).squeeze()


@pytest.fixture(scope="module")
def points(medium_dir):
    return to_array_sorted_by_code(
        query_duckdb(medium_dir, modelling_sql.STANDARDIZE_FEATURES), *Z_SCORE_COLUMNS
    )


@pytest.fixture(scope="module")
def clusters(spark, medium_dir):
    return collect_dicts(modelling.kmeans_clusters(spark, medium_dir))


def test_kmeans_converges_with_inertia_close_to_best_restart(points, clusters):
    labels = to_array_sorted_by_code(clusters, "cluster")
    nearest = brute_force.pairwise_distances(
        points, brute_force.cluster_centroids(points, labels)
    ).argmin(axis=1)
    assert set(labels) == {0, 1, 2, 3}
    assert (nearest == labels).mean() >= 0.99
    assert brute_force.inertia(points, labels) <= 1.01 * brute_force.best_inertia(
        points, 4, 25
    )


def test_silhouettes_are_close_to_exact_scores(spark, medium_dir, points, clusters):
    rows = collect_dicts(modelling.silhouette_score(spark, medium_dir))
    labels = to_array_sorted_by_code(rows, "cluster")
    scores = to_array_sorted_by_code(rows, "silhueta")
    assert (labels == to_array_sorted_by_code(clusters, "cluster")).all()
    assert np.abs(scores - brute_force.silhouette_scores(points, labels)).mean() < 0.002
    assert {row["silhueta_media"] for row in rows} == {round(scores.mean(), 4)}


def test_k_sweep_inertia_is_close_to_brute_force(spark, medium_dir, points):
    rows_by_k = collect_by_key(modelling.k_sweep(spark, medium_dir), "k")
    assert list(rows_by_k) == [2, 3, 4, 5, 6, 7]
    for k, row in rows_by_k.items():
        assert row["municipios"] == len(points) and 0 < row["silhueta"] < 1
        assert row["inercia"] == pytest.approx(
            brute_force.best_inertia(points, k, 10), rel=0.05
        )


def test_fixed_init_matches_reference_lloyd(spark, medium_dir, points, clusters):
    ranks = np.argsort(
        np.argsort(to_array_sorted_by_code(clusters, OCCUPANCY), kind="stable")
    )
    initial_centroids = brute_force.cluster_centroids(points, 4 * ranks // len(points))
    centroids, iterations = brute_force.run_lloyd(
        points, initial_centroids, tolerance=1e-4
    )
    distances = brute_force.pairwise_distances(points, centroids)
    rows = collect_dicts(modelling.kmeans_fixed_start(spark, medium_dir))
    assert {row["rodadas"] for row in rows} == {iterations}
    assert (to_array_sorted_by_code(rows, "cluster") == distances.argmin(axis=1)).all()
    assert to_array_sorted_by_code(rows, "distancia") == pytest.approx(
        distances.min(axis=1)
    )


def test_cluster_summaries_match_assignments(spark, medium_dir, clusters):
    labels = collect_by_key(
        modelling.cluster_labels(spark, medium_dir), "perfil_cluster"
    )
    summary = collect_by_key(
        modelling.q7_cluster_profiles(spark, medium_dir), "perfil_cluster"
    )
    assert set(labels) == set(summary) == {row["perfil_cluster"] for row in clusters}
    median_supply = np.median(to_array_sorted_by_code(clusters, SUPPLY))
    for name, label in labels.items():
        members = [row for row in clusters if row["perfil_cluster"] == name]
        mean_occupancy, mean_supply = (
            np.mean([row[c] for row in members]) for c in (OCCUPANCY, SUPPLY)
        )
        assert label["municipios"] == summary[name]["municipios"] == len(members)
        assert label["ocupacao_media"] == pytest.approx(mean_occupancy)
        assert label["corte_oferta"] == pytest.approx(1.6 * median_supply)
        assert summary[name]["leitos_10k_hab_media"] == pytest.approx(
            mean_supply, abs=0.05
        )
        assert summary[name]["internacoes_12m"] == sum(
            row["internacoes_12m"] for row in members
        )


def test_scatter_data(spark, medium_dir, clusters):
    points_by_code = collect_by_key(modelling.cluster_scatter_data(spark, medium_dir))
    cluster_names = [row["perfil_cluster"] for row in clusters]
    limit_x = np.quantile(to_array_sorted_by_code(clusters, SUPPLY), 0.97)
    limit_y = max(
        120, 8 + np.quantile(to_array_sorted_by_code(clusters, OCCUPANCY), 0.99)
    )
    assert len(points_by_code) == len(clusters)
    for row in clusters:
        point = points_by_code[row["codigo"]]
        assert point["tamanho_grupo"] == cluster_names.count(row["perfil_cluster"])
        assert point["peso"] == np.clip(row["internacoes_12m"] / 90, 12, 320)
        assert (point["limite_x"], point["limite_y"]) == pytest.approx(
            (limit_x, limit_y)
        )


def test_domain_check_flags_unaccented_label(spark, medium_dir, clusters):
    rows = collect_dicts(checks.domain_check(spark, medium_dir))
    cluster_rows = [row for row in rows if row["coluna"] == "perfil_cluster"]
    invalid_values = {
        row["valor"] for row in rows if not row["permitido"] and row not in cluster_rows
    }
    assert invalid_values == {"Estavel"}
    assert sum(row["municipios"] for row in cluster_rows) == len(clusters)
    sql_by_column = {
        "alerta_capacidade": star_schema_sql.MUNICIPALITY_INDICATORS,
        "perfil_permanencia": star_schema_sql.MUNICIPALITY_INDICATORS,
        "classificacao": modelling_sql.DEMAND_TRENDS,
    }
    for column, sql in sql_by_column.items():
        counts = {
            row["valor"]: row["municipios"] for row in rows if row["coluna"] == column
        }
        assert counts == Counter(row[column] for row in query_duckdb(medium_dir, sql))


def test_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    sizes = [1000, 1000, 990, 10]
    centroids = [(0, 0), (3, 0), (0, 3), (30, 30)]
    true_labels = np.repeat(range(4), sizes)
    # The first cluster consists of duplicates of one point and holds a third of all rows.
    points = (
        np.array(centroids)[true_labels]
        + rng.normal(0, 0.3, (3000, 2)) * (true_labels > 0)[:, None]
    )
    runs = [
        collect_dicts(
            profiles.build_silhouette_table(
                create_point_cloud(spark, points, num_partitions)
            )
        )
        for num_partitions in (1, 7)
    ]
    labels = to_array_sorted_by_code(runs[0], "cluster")
    assert len(set(zip(true_labels, labels))) == len(set(labels)) == 4
    assert (labels == to_array_sorted_by_code(runs[1], "cluster")).all()
    error = to_array_sorted_by_code(
        runs[1], "silhueta"
    ) - brute_force.silhouette_scores(points, labels)
    assert np.abs(error).mean() < 0.005


def test_k_sweep_reports_inertia_and_silhouette_per_model(spark):
    points = np.random.default_rng(4).lognormal(0, 1, (1500, 2))
    cloud = create_point_cloud(spark, points)
    models = kmeans.fit_kmeans(cloud, profiles.SWEEP_KMEANS_CONFIGS)
    for row, model in zip(
        collect_dicts(profiles.build_sweep_table(cloud)), models, strict=True
    ):
        labels = brute_force.pairwise_distances(points, model.centres).argmin(axis=1)
        exact_silhouette = brute_force.silhouette_scores(points, labels).mean()
        assert len(set(labels)) == row["k"]
        assert row["inercia"] == pytest.approx(brute_force.inertia(points, labels))
        assert row["silhueta"] == pytest.approx(exact_silhouette, abs=0.005)


def test_large_input_with_many_duplicates_is_clustered_and_scored_within_error_bound(
    spark,
):
    rng = np.random.default_rng(5)
    distinct_points = rng.lognormal(0, 0.8, (2500, 2))
    point_indices = np.concatenate(
        [np.arange(2500), np.zeros(8000, int), rng.integers(0, 50, 13_500)]
    )
    points = distinct_points[point_indices]
    weights = np.bincount(point_indices)
    cloud = create_point_cloud(spark, points)
    (model,) = kmeans.fit_kmeans(cloud, [profiles.PROFILE_KMEANS_CONFIG])
    assert cloud.count_distinct() == 2500 and model.groups.sizes.sum() == 24_000
    assert model.groups.inertia <= 1.02 * brute_force.best_inertia(points, 4, 10)

    cluster_mask = brute_force.pairwise_distances(
        distinct_points, model.centres
    ).argmin(axis=1)[:, None] == np.arange(4)
    member_weights = cluster_mask * weights[:, None]
    distance_sums = (
        brute_force.pairwise_distances(distinct_points, distinct_points)
        @ member_weights
    )
    sizes = member_weights.sum(axis=0)
    intra_distance = distance_sums[cluster_mask] / (cluster_mask @ sizes - 1)
    inter_distance = np.where(cluster_mask, np.inf, distance_sums / sizes).min(axis=1)
    expected = (
        (inter_distance - intra_distance) / np.maximum(intra_distance, inter_distance)
    )[point_indices]
    for max_error in (0.02, 0.0001):
        (scores,) = compute_silhouettes(cloud, [model], max_error)
        actual = to_array_sorted_by_code(
            collect_dicts(cloud.table.withColumn("score", scores.column)), "score"
        )
        assert (
            np.abs(actual - expected).mean() - 1e-6 <= scores.error_bound <= max_error
        )


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(
        kmeans, "_seed_centres", lambda *_: [np.array([(0.0, 0.0), (1.0, 0.0)])]
    )
    with pytest.raises(RuntimeError, match="has not settled"):
        kmeans.fit_kmeans(
            create_point_cloud(spark, [(x, 0) for x in range(100)]),
            [KMeansConfig(2, 1)],
        )


def test_fewer_distinct_points_than_k_get_one_cluster_each(spark):
    cloud = create_point_cloud(spark, [(0, 0), (0, 0), (1, 1), (5, 5)])
    scores_df = profiles.build_silhouette_table(cloud)
    assert collect_sorted_tuples(scores_df, "cluster", "silhueta") == [
        (0, 1.0),
        (0, 1.0),
        (1, 0.0),
        (2, 0.0),
    ]
    assert collect_sorted_tuples(profiles.build_sweep_table(cloud), "k") == [(2,)]


def test_single_cluster_has_null_silhouette(spark):
    scores_df = profiles.build_silhouette_table(create_point_cloud(spark, [(0, 0)] * 3))
    assert set(
        collect_sorted_tuples(scores_df, "cluster", "silhueta", "silhueta_media")
    ) == {(0, None, None)}


def test_fixed_init_preserves_quantile_bucket_ids_and_breaks_ties_by_lowest_id(spark):
    two_points_df = profiles.fit_clusters_from_fixed_init(
        create_point_cloud(spark, [(1, 0), (0, 0)])
    )
    assert collect_sorted_tuples(two_points_df, "codigo", "cluster", "rodadas") == [
        ("00000", 2, 1),
        ("00001", 0, 1),
    ]
    identical_points_df = profiles.fit_clusters_from_fixed_init(
        create_point_cloud(spark, [(0.1, 0.7)] * 13)
    )
    assert set(collect_sorted_tuples(identical_points_df, "cluster")) == {(0,)}


def test_empty_cluster_is_reinitialized(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_seed_centres", lambda *_: [np.array([(0.0, 0.0), (99.0, 99.0)])]
    )
    cloud = create_point_cloud(spark, [(0, 0), (0, 1), (8, 8), (8, 9)])
    (model,) = kmeans.fit_kmeans(cloud, [KMeansConfig(2, 1)])
    assert list(model.groups.sizes) == [2, 2] and model.groups.inertia == pytest.approx(
        1
    )


def test_cluster_labels_follow_thresholds_and_duplicates_get_numeric_suffix(spark):
    expected_labels = {
        (10.0, 50.0): "Sede de hospital regional",
        (70.0, 16.0): "Polo regional sob pressão",
        (70.0, 10.0): "Rede local pressionada (2)",
        (90.0, 10.0): "Rede local pressionada",
        (44.9, 16.0): "Capacidade ociosa",
        (44.9, 10.0): "Rede com folga",
        (45.0, 10.0): "Rede local equilibrada",
    }
    schema = f"cluster int, {OCCUPANCY} double, {SUPPLY} double, internacoes_12m bigint"
    members_df = create_df(
        spark,
        schema,
        [(cluster_id, *means, 1) for cluster_id, means in enumerate(expected_labels)],
    )
    labels_df = profiles.build_cluster_labels(members_df)
    assert collect_sorted_tuples(labels_df, "cluster", "perfil_cluster") == list(
        enumerate(expected_labels.values())
    )


def test_constant_features_standardize_to_zero_and_null_counts_as_zero(spark):
    df = create_df(spark, "a double, b double", [(0.1, None), (0.1, 2.0)] * 3)
    assert set(collect_sorted_tuples(standardize(df, ["a", "b"]), "z_a", "z_b")) == {
        (0.0, -1.0),
        (0.0, 1.0),
    }
