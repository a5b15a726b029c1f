"""Pressure profile clustering, the criticality index and demand trends."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.models import criticality, profiles, trends
from wardlens.models.features import Z_SCORE_COLUMNS, build_cohort_point_cloud
from wardlens.models.point_cloud import PointCloud
from wardlens.models.run import ModelOutputs, fit_models, flatten_metrics
from wardlens.operators.indicators import cohort_membership
from wardlens.operators.views import monthly_series
from wardlens.runtime import resolve_output_dir
from wardlens.sources.files import write_json
from wardlens.warehouse import Warehouse, in_scratch, make_parquet_store

METRICS_DOCUMENT = "modelo_metricas"


def model_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the municipalities in the model cohort and give the exclusion reason for the rest."""
    return cohort_membership(Warehouse.open(spark, data_dir).capacity)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores used as clustering features, one row per modelled municipality."""
    return _load_cohort_points(spark, data_dir).table.select("codigo", *Z_SCORE_COLUMNS)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each modelled municipality a pressure profile, using the best of 25 k-means runs.

    Profiles let managers compare municipalities by behaviour rather than by size.
    """
    return profiles.build_cluster_table(
        profiles.fit_clusters(_load_cohort_points(spark, data_dir))
    )


def cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's label, with the means and supply threshold used to assign it."""
    return profiles.build_cluster_labels(
        profiles.fit_clusters(_load_cohort_points(spark, data_dir))
    )


def q7_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row for each of the four hospital network profiles."""
    return profiles.summarize_profiles(
        profiles.fit_clusters(_load_cohort_points(spark, data_dir))
    )


def cluster_scatter_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for the clusters: bed density (x) against occupancy (y)."""
    return profiles.build_scatter_data(
        profiles.fit_clusters(_load_cohort_points(spark, data_dir))
    )


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four k-means clusters initialized from occupancy quartiles, reproducible in any tool."""
    assignments = profiles.with_cluster_names(
        profiles.fit_clusters_from_fixed_init(_load_cohort_points(spark, data_dir))
    )
    return assignments.select(
        "codigo", "cluster", "perfil_cluster", "distancia", "rodadas"
    )


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's silhouette coefficient (-1 to 1) and the mean score."""
    return profiles.build_silhouette_table(_load_cohort_points(spark, data_dir))


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inertia and silhouette score for k from 2 to 7, to justify the choice of k=4."""
    return profiles.build_sweep_table(_load_cohort_points(spark, data_dir))


def criticality_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four components that explain each municipality's criticality index."""
    return criticality.compute_components(Warehouse.open(spark, data_dir).capacity)


def criticality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all modelled municipalities by criticality index, with the underlying indicators."""
    return criticality.ranking(Warehouse.open(spark, data_dir).indicators)


def approx_criticality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cheaper criticality index based on quantile sketches, with the bounds used."""
    return criticality.approximate_score(Warehouse.open(spark, data_dir).capacity)


def demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend slope, relative change and fit for municipalities with 600+ admissions/year."""
    return Warehouse.open(spark, data_dir).trends


def trend_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and fitted admissions per high-volume municipality, to expose outlier months."""
    warehouse = Warehouse.open(spark, data_dir)
    return trends.fitted_values(
        warehouse.raw("ibge_municipios"), warehouse.monthly_fact
    )


def trend_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the municipalities in each of the five trend classes."""
    return trends.count_trend_classes(demand_trends(spark, data_dir))


def overall_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state's monthly admissions with their least-squares trend line."""
    return trends.fit_overall_trend(
        monthly_series(Warehouse.open(spark, data_dir).monthly_fact)
    )


def model_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the profile, ranking and trend tables, and a JSON document of evaluation metrics.

    Returns the main metrics as a single row.
    """
    folder = resolve_output_dir(spark, output_dir, "model_run")
    models = store_models(Warehouse.open(spark, data_dir, in_scratch), folder)
    return flatten_metrics(models.metrics)


def store_models(
    warehouse: Warehouse, folder: str, k: int = profiles.PROFILE_KMEANS_CONFIG.k
) -> ModelOutputs:
    """Write the three model tables and the JSON metrics document into `folder`."""
    models = fit_models(
        warehouse.indicators, warehouse.trends, make_parquet_store(folder), k
    )
    return models._replace(
        metrics=write_json(models.metrics, f"{folder}/{METRICS_DOCUMENT}")
    )


def _load_cohort_points(spark: SparkSession, data_dir: str) -> PointCloud:
    return build_cohort_point_cloud(Warehouse.open(spark, data_dir).capacity)
