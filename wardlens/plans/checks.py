"""Data quality checks to run before publishing."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.numbers import format_br_integer
from wardlens.functions.periods import normalize_period
from wardlens.functions.text import strip
from wardlens.glossary import DECLARED_DOMAINS
from wardlens.models import profiles
from wardlens.models.features import build_cohort_point_cloud
from wardlens.operators import quality
from wardlens.operators.conform import diagnosis_counts
from wardlens.operators.dashboard import headline_kpis
from wardlens.operators.indicators import VIEW_DEFINITION, derive_indicators
from wardlens.operators.views import combine_summary_rows
from wardlens.plans.modelling import METRICS_DOCUMENT
from wardlens.plans.refresh import RAW_FOLDER, WAREHOUSE_FOLDER, full_refresh
from wardlens.plans.serving import PAYLOAD_FOLDER
from wardlens.rules import STATE_CODE
from wardlens.runtime import materialize, resolve_output_dir
from wardlens.sources.files import read_csv
from wardlens.sources.tables import SCHEMAS, read_table
from wardlens.warehouse import TABLE_NAMES, Warehouse, in_scratch

log = logging.getLogger(__name__)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with admissions but no matching municipality; the indicators exclude them."""
    warehouse = Warehouse.open(spark, data_dir)
    return quality.orphan_keys(warehouse.monthly_fact, warehouse.raw("ibge_municipios"))


def reconcile_totals(
    spark: SparkSession, data_dir: str, state: str = STATE_CODE
) -> DataFrame:
    """Run four checks that reconcile admission counts across the sources and the indicators."""
    warehouse = Warehouse.open(spark, data_dir, in_scratch)
    return _run_source_checks(warehouse, warehouse.capacity, state)


def indicator_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seven sanity checks on the indicator table and report the violation count for each."""
    warehouse = Warehouse.open(spark, data_dir)
    return quality.check_indicator_invariants(
        warehouse.capacity, warehouse.raw("ibge_municipios")
    )


def published_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight checks that the published metrics match the indicator table.

    `formatted` holds the correct value, formatted for display.
    """
    warehouse = Warehouse.open(spark, data_dir, in_scratch)
    checks = _run_published_checks(
        materialize(warehouse.capacity), warehouse.capacity_view
    )
    return checks.withColumn("formatted", format_br_integer(F.col("observed")))


def definition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List borderline municipalities that the dashboard and the SQL view classify differently."""
    warehouse = Warehouse.open(spark, data_dir)
    return quality.find_classification_mismatches(
        warehouse.capacity, warehouse.capacity_view
    )


def quality_report(
    spark: SparkSession, data_dir: str, state: str = STATE_CODE
) -> DataFrame:
    """Run all nineteen checks as a pre-publish quality gate, with the outcome in `run_passed`.

    Failed checks are logged as errors or warnings; only errors fail the run.
    """
    warehouse = Warehouse.open(spark, data_dir, in_scratch)
    warehouse.tables("dimension", "monthly_fact", "state_fact")
    indicators = materialize(warehouse.capacity)
    return _build_report(
        sources=_run_source_checks(warehouse, indicators, state),
        indicators=quality.check_indicator_invariants(
            indicators, warehouse.raw("ibge_municipios")
        ),
        published=_run_published_checks(indicators, warehouse.capacity_view),
    )


def delivery_check(
    spark: SparkSession,
    data_dir: str,
    stored_run: str | None = None,
    state: str = STATE_CODE,
) -> DataFrame:
    """Validate the output of a full refresh against `numeros_publicados` before release.

    If no `stored_run` directory is given, a refresh is run first. See `check_delivery`.
    """
    if stored_run is None:
        stored_run = resolve_output_dir(spark, None, "delivery_check")
        full_refresh(spark, data_dir, stored_run, state=state)
    return check_delivery(
        spark, stored_run, read_table(spark, data_dir, "numeros_publicados"), state
    )


def check_delivery(
    spark: SparkSession,
    output_dir: str,
    claims: DataFrame | None = None,
    state: str = STATE_CODE,
) -> DataFrame:
    """Run the `quality_report` checks on the existing output of a full refresh in `output_dir`.

    This detects a stale table, metrics document or payload. `claims` holds the published metrics
    in `nome` and `valor` columns; if omitted, the view's metrics are used instead.
    """
    dimension, fact, diagnoses, state_fact, indicators = (
        spark.read.parquet(f"{output_dir}/{WAREHOUSE_FOLDER}/{TABLE_NAMES[name]}")
        for name in (
            "dimension",
            "monthly_fact",
            "diagnosis_fact",
            "state_fact",
            "indicators",
        )
    )
    municipalities = read_csv(
        spark, f"{output_dir}/{RAW_FOLDER}/ibge_municipios", SCHEMAS["ibge_municipios"]
    )
    summary_reader = spark.read.schema("kpis struct<internacoes_12m: bigint>")
    kpis = summary_reader.json(f"{output_dir}/{PAYLOAD_FOLDER}/resumo").select("kpis.*")
    metrics_reader = spark.read.schema("clusterizacao struct<n_municipios: bigint>")
    cluster_metrics = metrics_reader.json(
        f"{output_dir}/{WAREHOUSE_FOLDER}/{METRICS_DOCUMENT}"
    )
    observed = combine_summary_rows(
        quality.headline_figures(indicators).drop("cluster_n"),
        cluster_metrics.selectExpr("clusterizacao.n_municipios AS cluster_n"),
    )
    if claims is None:
        expected = quality.headline_figures(
            derive_indicators(dimension, fact, definition=VIEW_DEFINITION)
        )
    else:
        expected = quality.pivot_claimed_metrics(claims)
    return _build_report(
        sources=quality.reconcile_totals(
            fact, diagnoses, state_fact, indicators, dimension, state
        ),
        indicators=quality.check_indicator_invariants(indicators, municipalities),
        published=quality.check_published(observed, expected, kpis),
    )


def key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, primary key and foreign key violations in each raw admission table."""
    read_raw = Warehouse.open(spark, data_dir).raw
    code = F.col("codigo")
    month = normalize_period(F.col("periodo"))
    constraints = {
        name: quality.KeyConstraint(read_raw(name), code, month)
        for name in ("sih_internacoes_mes", "sih_valor_mes", "sih_permanencia_mes")
    } | {
        "sih_cid_capitulo": quality.KeyConstraint(
            read_raw("sih_cid_capitulo"), code, strip(F.col("capitulo_cid10"))
        ),
        "sih_uf_mes": quality.KeyConstraint(
            read_raw("sih_uf_mes"), F.col("uf"), month, place_is_municipality=False
        ),
    }
    return quality.count_key_violations(constraints, read_raw("ibge_municipios"))


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every label in use and flag whether it is in the domain declared to consumers."""
    warehouse = Warehouse.open(spark, data_dir, in_scratch)
    indicators = materialize(warehouse.capacity)
    clusters = profiles.with_cluster_names(
        profiles.fit_clusters_from_fixed_init(build_cohort_point_cloud(indicators))
    )
    return quality.check_label_domains(
        [indicators, warehouse.trends, clusters], DECLARED_DOMAINS
    )


def _build_report(**results_by_family: DataFrame) -> DataFrame:
    report = materialize(quality.combine_check_results(results_by_family))
    for row in report.filter("NOT passed").collect():
        level = logging.ERROR if row.severity == quality.ERROR else logging.WARNING
        log.log(
            level,
            "%s: found %s, expected %s",
            row.check_name,
            row.observed,
            row.expected,
        )
    return report


def _run_source_checks(
    warehouse: Warehouse, indicators: DataFrame, state: str
) -> DataFrame:
    return quality.reconcile_totals(
        warehouse.monthly_fact,
        diagnosis_counts(warehouse.raw("sih_cid_capitulo")),
        warehouse.state_fact,
        indicators,
        warehouse.raw("ibge_municipios"),
        state,
    )


def _run_published_checks(table: DataFrame, view: DataFrame) -> DataFrame:
    observed, published = map(quality.headline_figures, (table, view))
    return quality.check_published(observed, published, headline_kpis(table))
