"""Analytical views and reports that answer the business questions."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.models import criticality
from wardlens.operators import questions, views
from wardlens.plans.modelling import demand_trends
from wardlens.sources.registry import build_facility_table
from wardlens.sources.tables import read_registry_pages
from wardlens.warehouse import Warehouse, in_scratch


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statewide admissions, total amount and cost per admission for each month."""
    return views.monthly_series(Warehouse.open(spark, data_dir).monthly_fact)


def diagnosis_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state's case mix: admission count and percentage per ICD-10 chapter."""
    return views.diagnosis_share(Warehouse.open(spark, data_dir).diagnosis_fact)


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by admissions, with each state's share of the national total."""
    return views.state_ranking(Warehouse.open(spark, data_dir).state_fact)


def network_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's occupancy alongside its hospital and specialised unit counts."""
    indicators = Warehouse.open(spark, data_dir).capacity_view
    facilities = build_facility_table(
        read_registry_pages(spark, data_dir), views.NETWORK_FIELDS
    )
    return views.network_capacity(indicators, facilities)


def regional_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the indicators by intermediate region, the level at which care is planned."""
    return views.regional_panel(Warehouse.open(spark, data_dir).capacity_view)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of control totals to reconcile the indicator view with the monthly fact.

    The two differ by the admissions of codes missing from the municipality dimension.
    """
    warehouse = Warehouse.open(spark, data_dir, in_scratch)
    return views.control_totals(warehouse.capacity_view, warehouse.monthly_fact)


def q1_over_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten critical municipalities with the highest occupancy."""
    return questions.over_capacity(Warehouse.open(spark, data_dir).capacity_view)


def q2_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six ICD-10 chapters by admissions, with their cumulative share."""
    return questions.top_diagnoses(diagnosis_share(spark, data_dir))


def q3_fastest_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight fastest-growing demand trends that meet the minimum R-squared."""
    return questions.fastest_growth(demand_trends(spark, data_dir))


def q4_bed_scarcity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight municipalities of 100,000+ inhabitants with the lowest bed density."""
    return questions.bed_scarcity(Warehouse.open(spark, data_dir).capacity_view)


def q5_highest_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight municipalities by cost per admission, given 2,000+ admissions."""
    return questions.highest_cost(Warehouse.open(spark, data_dir).capacity_view)


def q6_critical_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by number of critical municipalities."""
    return questions.critical_regions(regional_panel(spark, data_dir))


def q8_alerted_infrastructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility counts for the fifteen alerted municipalities with the highest occupancy."""
    return questions.alerted_infrastructure(network_capacity(spark, data_dir))


def top_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen municipalities in the criticality ranking."""
    indicators = Warehouse.open(spark, data_dir).capacity
    display_columns = ("municipio", "ocupacao_estimada_pct", "alerta_capacidade")
    return questions.most_critical(criticality.score(indicators, *display_columns))


def top_growth_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve trends by growth regardless of fit; check `r2` before using them."""
    return questions.steepest_trends(demand_trends(spark, data_dir))
