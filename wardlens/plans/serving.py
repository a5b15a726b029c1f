"""Serving layer: dashboard tables and the JSON payload."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.models.run import ModelOutputs, fit_models, build_model_tables
from wardlens.operators import dashboard
from wardlens.rules import EVALUATED_ALERTS, STATE_CODE
from wardlens.runtime import run_concurrently, resolve_output_dir
from wardlens.sources.files import write_csv, write_json
from wardlens.warehouse import TABLE_NAMES, Warehouse, in_scratch

PAYLOAD_FOLDER = "painel"


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of state totals and alert counts for the dashboard header."""
    return dashboard.headline_kpis(Warehouse.open(spark, data_dir).capacity)


def enriched_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's main table: municipality indicators joined to all three models."""
    warehouse = Warehouse.open(spark, data_dir, in_scratch)
    model_tables = build_model_tables(warehouse.indicators, warehouse.trends)
    return dashboard.enrich_municipalities(warehouse.indicators, *model_tables.values())


def municipality_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's sparkline data as JSON arrays of months and admissions."""
    series = dashboard.municipality_series(Warehouse.open(spark, data_dir).monthly_fact)
    return series.withColumns(
        {name: F.to_json(name) for name in ("periodos", "internacoes")}
    )


def top_diagnoses_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ICD-10 chapters per municipality, ranked by admissions."""
    return dashboard.top_diagnoses(Warehouse.open(spark, data_dir).diagnosis_fact)


def municipality_search(
    spark: SparkSession,
    data_dir: str,
    name: str | None = "são",
    region: str | None = "vale",
    alerts: Sequence[str] | None = EVALUATED_ALERTS,
    sort_by: str = "ocupacao_estimada_pct",
) -> DataFrame:
    """Return the municipalities matching the dashboard's search filters, sorted by `sort_by`.

    Pass None to disable a filter.
    """
    return dashboard.search(
        Warehouse.open(spark, data_dir).capacity, name, region, alerts, sort_by
    )


def dashboard_payload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = STATE_CODE,
) -> DataFrame:
    """Write the dashboard payload as JSON: a summary and per-municipality documents.

    Returns the main value of each entry, read back from the written files.
    """
    warehouse = Warehouse.open(spark, data_dir, in_scratch)
    folder = resolve_output_dir(spark, output_dir, "dashboard_payload")
    return dashboard.flatten_payload(
        _fit_models_and_write_payload(warehouse, folder, state)
    )


def delivery_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = STATE_CODE,
) -> DataFrame:
    """Export the indicator table as CSV alongside the dashboard payload.

    Returns the rows read back from the CSV, with the payload's state, months and sources appended.
    """
    warehouse = Warehouse.open(spark, data_dir, in_scratch)
    folder = resolve_output_dir(spark, output_dir, "delivery_export")
    meta = (
        _fit_models_and_write_payload(warehouse, folder, state)
        .resumo.select("meta")
        .scalar()
    )
    exported = write_csv(
        warehouse.indicators.replace("", None), f"{folder}/{TABLE_NAMES['indicators']}"
    )
    with_metadata = exported.withColumn("meta", meta).select(
        *exported.columns, "meta.*"
    )
    return with_metadata.withColumn("fontes", F.array_join("fontes", "|"))


def write_payload(
    warehouse: Warehouse, models: ModelOutputs, folder: str, state: str = STATE_CODE
) -> dashboard.Payload:
    """Write each payload section as JSON under `folder` and return DataFrames over the files."""
    municipalities = dashboard.enrich_municipalities(
        warehouse.indicators, models.clusters, models.ranking, models.trends
    )
    payload = dashboard.build_payload(
        municipalities,
        warehouse.indicators,
        warehouse.monthly_fact,
        warehouse.diagnosis_fact,
        warehouse.state_fact,
        models.metrics,
        state,
    )
    write_tasks = (
        partial(write_json, section_df, f"{folder}/{PAYLOAD_FOLDER}/{name}")
        for name, section_df in payload._asdict().items()
    )
    return dashboard.Payload(*run_concurrently(warehouse.spark, *write_tasks))


def _fit_models_and_write_payload(
    warehouse: Warehouse, folder: str, state: str
) -> dashboard.Payload:
    warehouse.build()
    models = fit_models(warehouse.indicators, warehouse.trends, in_scratch)
    return write_payload(warehouse, models, folder, state)
