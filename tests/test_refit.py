"""Tests for refitting the models on a stored warehouse with a different number of clusters."""

from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    query_duckdb,
    read_json_document,
    collect_dicts,
    collect_sorted_tuples,
)
from wardlens import cli
from wardlens.models.run import CLUSTER_TABLE
from wardlens.plans.refresh import model_refit
from wardlens.plans.serving_sql import ENRICHED_WITHOUT_CLUSTER
from wardlens.warehouse import TABLE_NAMES


def test_refit_with_new_k_overwrites_cluster_table_metrics_and_payload(
    spark, small_dir, tmp_path
):
    def verify_and_get_cluster_sizes():
        clusters_df = spark.read.parquet(f"{tmp_path}/armazem/{CLUSTER_TABLE}")
        dashboard_df = spark.read.json(f"{tmp_path}/painel/municipios").dropna(
            subset="perfil_cluster"
        )
        assignments = collect_sorted_tuples(clusters_df, "perfil_cluster", "codigo")
        metrics = read_json_document(tmp_path / "armazem/modelo_metricas")
        assert assignments == collect_sorted_tuples(
            dashboard_df, "perfil_cluster", "codigo"
        )
        assert metrics == read_json_document(tmp_path / "painel/resumo")["modelos"]
        clustering_metrics = metrics["clusterizacao"]
        assert clustering_metrics["perfis"] == Counter(name for name, _ in assignments)
        assert list(clustering_metrics["silhueta_por_k"]) == list("234567")
        return clustering_metrics["k_escolhido"], clustering_metrics["perfis"]

    def get_warehouse_mtimes():
        table_dirs = (tmp_path / "armazem" / name for name in TABLE_NAMES.values())
        return {
            file: file.stat().st_mtime_ns
            for table_dir in table_dirs
            for file in table_dir.iterdir()
        }

    refit_df = model_refit(spark, small_dir, str(tmp_path))
    unchanged_cols = ["codigo", "indice_criticidade", "variacao_anualizada_pct"]
    sql = f"SELECT {', '.join(unchanged_cols)} FROM ({ENRICHED_WITHOUT_CLUSTER}) WHERE posicao > 0"
    assert_same_rows(
        collect_dicts(refit_df.select(unchanged_cols)), query_duckdb(small_dir, sql)
    )
    clusters = collect_sorted_tuples(refit_df.drop(*unchanged_cols).distinct())
    assert [cluster[0] for cluster in clusters] == list(range(6))
    assert verify_and_get_cluster_sizes() == (
        6,
        {cluster[1]: cluster[2] for cluster in clusters},
    )
    ((k, clustered_count, inertia, silhouette),) = {cluster[3:] for cluster in clusters}
    assert (
        (k, clustered_count) == (6, refit_df.count())
        and 0 < inertia < 5 * clustered_count
        and 0 < silhouette < 1
    )

    mtimes_before = get_warehouse_mtimes()
    assert cli.main(["refit", "--output", str(tmp_path), "--groups", "2"]) == 0
    k, sizes = verify_and_get_cluster_sizes()
    assert k == len(sizes) == 2 and get_warehouse_mtimes() == mtimes_before
    with pytest.raises(ValueError, match="at least one group"):
        model_refit(spark, "unread", str(tmp_path), f"{tmp_path}/armazem", k=0)
