"""Capacity pressure profiles: clusters of similar municipalities with business labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens import rules
from wardlens.functions.numbers import Rounding, as_decimal, clip, exact_ratio
from wardlens.models.features import CONTEXT_COLUMNS, FEATURE_COLUMNS
from wardlens.models.kmeans import KMeansConfig, Clustering, fit_kmeans, run_lloyd
from wardlens.models.point_cloud import PointCloud
from wardlens.models.silhouette import compute_silhouettes
from wardlens.operators.quantiles import exact_quantiles
from wardlens.operators.ranking import number_rows
from wardlens.runtime import create_local_relation

OCCUPANCY = "ocupacao_estimada_pct"
SUPPLY = "leitos_sus_10k_hab"

PROFILE_KMEANS_CONFIG = KMeansConfig(k=4, starts=25)
SWEEP_KMEANS_CONFIGS = tuple(KMeansConfig(k, starts=10) for k in range(2, 8))


@dataclass(frozen=True)
class ClusterNamingRule:
    """Thresholds on a cluster's mean occupancy (percent) and supply (beds per 10,000 residents)."""

    pressured_from: float = 70
    slack_below: float = 45
    regional_supply_from: float = 50
    ample_supply_in_medians: float = 1.6


def fit_clusters(
    cloud: PointCloud, config: KMeansConfig = PROFILE_KMEANS_CONFIG
) -> DataFrame:
    """Fit k-means and return the point cloud's rows with their assigned `cluster`."""
    (clustering,) = fit_kmeans(cloud, [config])
    return assign_clusters(cloud, clustering)


def assign_clusters(cloud: PointCloud, clustering: Clustering) -> DataFrame:
    """Assign each row to the `cluster` with the nearest centroid in a fitted clustering."""
    return cloud.table.withColumn("cluster", cloud.nearest(clustering.centres))


def fit_clusters_from_fixed_init(
    cloud: PointCloud, k: int = PROFILE_KMEANS_CONFIG.k
) -> DataFrame:
    """Fit k-means without a seed, initializing from `k` equal-sized occupancy buckets.

    Like `fit_clusters`, but also adds each row's distance to its centroid (`distancia`) and the
    iteration count (`rodadas`).
    """
    points = cloud.table.select("codigo", OCCUPANCY, *cloud.columns)
    bucket_id = F.expr(f"{k} * (posicao - 1) div {max(1, points.count())}")
    buckets = number_rows(points, OCCUPANCY, "codigo").groupBy(bucket_id)
    means = dict(
        sorted((row[0], row[1:]) for row in buckets.avg(*cloud.columns).collect())
    )
    centroids, iterations = run_lloyd(cloud, np.array(list(means.values())))
    # With fewer rows than buckets, some buckets are empty. The rest keep their original IDs.
    cluster_ids = F.lit(list(means)).cast("array<int>")
    return cloud.table.withColumns(
        {
            "cluster": F.get(cluster_ids, cloud.nearest(centroids)),
            "distancia": cloud.distance_to_nearest(centroids),
            "rodadas": F.lit(iterations),
        }
    )


def describe_clusters(
    assignments: DataFrame, rule: ClusterNamingRule = ClusterNamingRule()
) -> DataFrame:
    """Return one row per `cluster` with its name, size, sums and the supply threshold used.

    Names depend on both occupancy and supply: many beds at high occupancy indicate a regional
    hub, while many beds at low occupancy indicate idle capacity. Duplicate names get a numeric
    suffix.
    """
    (median_supply,) = exact_quantiles(assignments, [SUPPLY], [0.5])[SUPPLY]
    supply_threshold = as_decimal(rule.ample_supply_in_medians) * (median_supply or 0)
    cluster_stats = _aggregate_clusters(assignments, "cluster")
    is_regional = F.expr(f"soma_oferta >= {rule.regional_supply_from} * municipios")
    has_ample_supply = F.expr(f"soma_oferta >= {supply_threshold:f} * municipios")
    is_pressured = F.expr(f"soma_ocupacao >= {rule.pressured_from} * municipios")
    is_underused = F.expr(f"soma_ocupacao < {rule.slack_below} * municipios")
    name = (
        F.when(is_regional, rules.REGIONAL_HOSPITAL_SEAT)
        .when(is_pressured & has_ample_supply, rules.PRESSURED_HUB)
        .when(is_pressured, rules.PRESSURED_NETWORK)
        .when(is_underused & has_ample_supply, rules.IDLE_CAPACITY)
        .when(is_underused, rules.SLACK_NETWORK)
        .otherwise(rules.BALANCED_NETWORK)
    )
    rank = F.row_number().over(
        Window.partitionBy(name).orderBy(F.desc("ocupacao_media"), "cluster")
    )
    return cluster_stats.selectExpr(
        "*",
        "double(soma_ocupacao * 100) / (municipios * 100) AS ocupacao_media",
        "double(soma_oferta * 100) / (municipios * 100) AS leitos_10k_hab_media",
        f"{supply_threshold:f}D AS corte_oferta",
    ).withColumn(
        "perfil_cluster",
        F.when(rank == 1, name).otherwise(F.format_string("%s (%d)", name, rank)),
    )


def with_cluster_names(
    assignments: DataFrame, rule: ClusterNamingRule = ClusterNamingRule()
) -> DataFrame:
    """Add `perfil_cluster` and `tamanho_grupo` by broadcast-joining one row per cluster."""
    names = describe_clusters(assignments, rule).selectExpr(
        "cluster AS _named", "perfil_cluster", "municipios AS tamanho_grupo"
    )
    return assignments.join(F.broadcast(names), F.expr("cluster <=> _named")).drop(
        "_named"
    )


def build_cluster_table(assignments: DataFrame) -> DataFrame:
    """Build the output table with each municipality's cluster and unscaled features."""
    return with_cluster_names(assignments).select(
        "codigo",
        "municipio",
        "cluster",
        "perfil_cluster",
        *FEATURE_COLUMNS,
        *CONTEXT_COLUMNS,
    )


def build_cluster_labels(assignments: DataFrame) -> DataFrame:
    """Return each cluster's name and the statistics used to choose it."""
    return describe_clusters(assignments).select(
        "cluster",
        "perfil_cluster",
        "municipios",
        "ocupacao_media",
        "leitos_10k_hab_media",
        "corte_oferta",
    )


def summarize_profiles(assignments: DataFrame) -> DataFrame:
    """Summarize each named cluster's size, occupancy, supply and demand, rounded for display."""
    return _format_summary(describe_clusters(assignments))


def summarize_stored_profiles(clusters: DataFrame) -> DataFrame:
    """Summarize stored `build_cluster_table` output, keeping its existing cluster names."""
    return _format_summary(_aggregate_clusters(clusters, "perfil_cluster"))


def _aggregate_clusters(assignments: DataFrame, key: str) -> DataFrame:
    return assignments.groupBy(key).agg(
        F.expr("count(*) AS municipios"),
        F.expr(f"sum(cast({OCCUPANCY} AS decimal(18,2))) AS soma_ocupacao"),
        F.expr(f"sum(cast({SUPPLY} AS decimal(18,2))) AS soma_oferta"),
        F.expr("sum(internacoes_12m) AS internacoes_12m"),
    )


def _format_summary(cluster_stats: DataFrame) -> DataFrame:
    mean_sources = {
        "ocupacao_media": "soma_ocupacao",
        "leitos_10k_hab_media": "soma_oferta",
    }
    return cluster_stats.select(
        "perfil_cluster",
        "municipios",
        *(
            exact_ratio(sum_column, "municipios", 1, rounding=Rounding.HALF_AWAY).alias(
                name
            )
            for name, sum_column in mean_sources.items()
        ),
        "internacoes_12m",
    )


def build_scatter_data(assignments: DataFrame) -> DataFrame:
    """Build the supply vs. occupancy scatter plot data, with axis limits that ignore outliers.

    The x axis ends at the 97th percentile. The y axis is padded above the 99th and always includes
    100% occupancy. Marker size scales with admissions and is clipped for legibility.
    """
    percentiles = exact_quantiles(assignments, [SUPPLY, OCCUPANCY], [0.97, 0.99])
    supply_limit = percentiles[SUPPLY][0] or 0
    occupancy_limit = percentiles[OCCUPANCY][1] or 0
    return with_cluster_names(assignments).select(
        "codigo",
        "perfil_cluster",
        "tamanho_grupo",
        SUPPLY,
        OCCUPANCY,
        clip(F.col("internacoes_12m") / 90, 12.0, 320.0).alias("peso"),
        F.lit(float(supply_limit)).alias("limite_x"),
        F.lit(float(max(120, occupancy_limit + 8))).alias("limite_y"),
    )


def build_silhouette_table(
    cloud: PointCloud, config: KMeansConfig = PROFILE_KMEANS_CONFIG
) -> DataFrame:
    """Fit k-means and return each municipality's silhouette score and the overall mean."""
    (clustering,) = fit_kmeans(cloud, [config])
    (scores,) = compute_silhouettes(cloud, [clustering])
    return assign_clusters(cloud, clustering).select(
        "codigo",
        "cluster",
        scores.column.alias("silhueta"),
        F.lit(scores.mean).cast("double").alias("silhueta_media"),
    )


def build_sweep_table(
    cloud: PointCloud, configs: Sequence[KMeansConfig] = SWEEP_KMEANS_CONFIGS
) -> DataFrame:
    """Report inertia and mean silhouette for several values of k, without selecting one."""
    configs = filter_nontrivial_configs(cloud, configs)
    rows = []
    if configs:
        clusterings = fit_kmeans(cloud, configs)
        rows = [
            (
                config.k,
                int(clustering.groups.sizes.sum()),
                clustering.groups.inertia,
                scores.mean,
            )
            for config, clustering, scores in zip(
                configs, clusterings, compute_silhouettes(cloud, clusterings)
            )
        ]
    schema = "k int, municipios bigint, inercia double, silhueta double"
    return create_local_relation(cloud.table.sparkSession, rows, schema)


def filter_nontrivial_configs(
    cloud: PointCloud, configs: Sequence[KMeansConfig]
) -> list[KMeansConfig]:
    """Keep configs with fewer clusters than distinct points; the rest have a trivial solution."""
    distinct_count = cloud.count_distinct()
    return [config for config in configs if config.k < distinct_count]
