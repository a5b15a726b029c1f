"""Fit all three models and build their evaluation metrics document."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.models import criticality, profiles
from wardlens.models.features import FEATURE_COLUMNS, build_cohort_point_cloud
from wardlens.models.kmeans import KMeansConfig, fit_kmeans
from wardlens.models.silhouette import compute_silhouettes
from wardlens.operators.quantiles import exact_quantiles
from wardlens.runtime import cached, run_concurrently
from wardlens.warehouse import TableStore

CLUSTER_TABLE = "mv_clusters_municipio"
RANKING_TABLE = "mv_ranking_criticidade"
TREND_TABLE = "mv_tendencia_municipio"

# Minimum R-squared for a rising or falling regression line to count as a trend rather than noise.
MIN_CONSISTENT_R2 = 0.5


class ModelOutputs(NamedTuple):
    """The three model tables and the one-row metrics document."""

    clusters: DataFrame
    ranking: DataFrame
    trends: DataFrame
    metrics: DataFrame


def build_model_tables(
    indicators: DataFrame, trends: DataFrame
) -> dict[str, DataFrame]:
    """Return the cluster, ranking and trend tables by name, fitted concurrently, unevaluated."""
    clusters, ranking = run_concurrently(
        indicators.sparkSession,
        lambda: profiles.build_cluster_table(
            profiles.fit_clusters(build_cohort_point_cloud(indicators))
        ),
        lambda: criticality.ranking(indicators),
    )
    return {CLUSTER_TABLE: clusters, RANKING_TABLE: ranking, TREND_TABLE: trends}


def fit_models(
    indicators: DataFrame,
    trends: DataFrame,
    store: TableStore,
    k: int = profiles.PROFILE_KMEANS_CONFIG.k,
) -> ModelOutputs:
    """Fit, store and evaluate the models with `k` clusters. `indicators` should be materialized."""
    if k < 1:
        raise ValueError("there has to be at least one group")
    spark = indicators.sparkSession
    results = run_concurrently(
        spark,
        lambda: _fit_profiles(indicators, store, k),
        lambda: _fit_criticality_index(indicators, store),
        lambda: _fit_trends(trends, store),
    )
    tables, metric_structs = zip(*results)
    return ModelOutputs(
        *tables, metrics=spark.range(0, 1, numPartitions=1).select(*metric_structs)
    )


def flatten_metrics(metrics: DataFrame) -> DataFrame:
    """Flatten the scalar fields of a metrics document into a single row."""
    return metrics.selectExpr(
        "clusterizacao.k_escolhido",
        "clusterizacao.n_municipios AS n_agrupados",
        "clusterizacao.inercia",
        "clusterizacao.silhueta",
        "indice_criticidade.n_municipios AS n_indice",
        "tendencia.n_municipios AS n_tendencia",
        "tendencia.r2_mediano",
        "tendencia.n_tendencia_consistente",
        "tendencia.r2_mediano_consistentes",
    )


def _fit_profiles(
    indicators: DataFrame, store: TableStore, k: int
) -> tuple[DataFrame, Column]:
    cloud = build_cohort_point_cloud(indicators)
    with cached(cloud.points):
        sweep_configs = profiles.filter_nontrivial_configs(
            cloud, profiles.SWEEP_KMEANS_CONFIGS
        )
        clusterings = fit_kmeans(
            cloud,
            [KMeansConfig(k, profiles.PROFILE_KMEANS_CONFIG.starts), *sweep_configs],
        )
        selected_clustering = clusterings[0]
        assignments = profiles.assign_clusters(cloud, selected_clustering)
        table, (silhouette, *sweep_scores) = run_concurrently(
            indicators.sparkSession,
            lambda: store(profiles.build_cluster_table(assignments), CLUSTER_TABLE),
            lambda: [scores.mean for scores in compute_silhouettes(cloud, clusterings)],
        )
    cluster_sizes = dict(sorted(table.groupBy("perfil_cluster").count().collect()))
    return table, _named_struct(
        "clusterizacao",
        algoritmo=F.lit("K-Means"),
        k_escolhido=F.lit(k),
        n_municipios=_bigint_literal(sum(cluster_sizes.values())),
        inercia=_double_literal(
            selected_clustering.groups.inertia if cluster_sizes else None, 2
        ),
        silhueta=_double_literal(silhouette, 4),
        silhueta_por_k=_map_literal(
            {config.k: score for config, score in zip(sweep_configs, sweep_scores)},
            "double",
        ),
        atributos=F.lit(list(FEATURE_COLUMNS)),
        perfis=_map_literal(cluster_sizes, "bigint"),
    )


def _fit_criticality_index(
    indicators: DataFrame, store: TableStore
) -> tuple[DataFrame, Column]:
    table = store(criticality.ranking(indicators), RANKING_TABLE)
    return table, _named_struct(
        "indice_criticidade",
        n_municipios=_bigint_literal(table.count()),
        percentis=F.lit(list(criticality.BOUND_PERCENTILES)),
        pesos=_map_literal(criticality.WEIGHTS, "double"),
    )


def _fit_trends(trends: DataFrame, store: TableStore) -> tuple[DataFrame, Column]:
    table = store(trends, TREND_TABLE)
    r2_scores = table.selectExpr(
        "r2", f"if(r2 >= {MIN_CONSISTENT_R2}, r2, NULL) AS consistent"
    )
    fitted_count, consistent_count = r2_scores.selectExpr(
        "count(r2)", "count(consistent)"
    ).first()
    medians = exact_quantiles(r2_scores, r2_scores.columns, [0.5])
    return table, _named_struct(
        "tendencia",
        n_municipios=_bigint_literal(fitted_count),
        r2_mediano=_double_literal(*medians["r2"], 3),
        r2_minimo_consistente=F.lit(MIN_CONSISTENT_R2),
        n_tendencia_consistente=_bigint_literal(consistent_count),
        r2_mediano_consistentes=_double_literal(*medians["consistent"], 3),
    )


def _named_struct(name: str, **fields: Column) -> Column:
    return F.struct(*(value.alias(field) for field, value in fields.items())).alias(
        name
    )


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _double_literal(value: float | None, digits: int) -> Column:
    return F.lit(None if value is None else float(round(value, digits))).cast("double")


def _map_literal(values: dict, value_type: str) -> Column:
    entries = (
        F.lit(part) for key, value in values.items() for part in (str(key), value)
    )
    return F.create_map(*entries).cast(f"map<string,{value_type}>")
