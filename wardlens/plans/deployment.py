"""Deploy the full SQL layer and reconcile it against the dashboard."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wardlens.models.profiles import summarize_stored_profiles
from wardlens.models.run import CLUSTER_TABLE, TREND_TABLE
from wardlens.operators import dashboard, questions, views
from wardlens.plans.publishing import create_views, load_warehouse_tables
from wardlens.runtime import run_concurrently, create_local_relation
from wardlens.sources import catalog
from wardlens.sources.files import write_parquet, write_scratch
from wardlens.warehouse import TABLE_NAMES, Warehouse, in_scratch

log = logging.getLogger(__name__)

ANSWER_FOLDER = "respostas"

# SQL expressions for the key, rank and primary metric of each query result. The clusters in q7
# have no stable names or order, so their counts are summed.
ANSWER_FIGURES = {
    "q1": ("codigo", "posicao", "ocupacao_estimada_pct"),
    "q2": ("capitulo_cid10", "posicao", "internacoes"),
    "q3": ("codigo", "posicao", "variacao_anualizada_pct"),
    "q4": ("codigo", "posicao", "leitos_sus_10k_hab"),
    "q5": ("codigo", "posicao", "custo_medio_internacao"),
    "q6": ("regiao", "posicao", "municipios_criticos"),
    "q7": ("'TOTAL'", "NULL", "coalesce(sum(municipios), 0)"),
    "q8": ("codigo", "posicao", "ocupacao_estimada_pct"),
}

# Maps each control total to the dashboard KPI it must match.
CONTROLS = {
    "municipios": "municipios",
    "leitos_sus": "leitos_sus",
    "criticos": "criticos",
    "atencao": "atencao",
    "internacoes_12m": "internacoes_12m",
    "internacoes_fato": "internacoes_12m",
    "recurso_executado": "valor_total_12m",
}

# Indicator view columns required by the business queries and control totals.
ASKED_INDICATORS = (
    "codigo",
    "municipio",
    "populacao",
    "leitos_sus",
    "leitos_sus_10k_hab",
    "internacoes_12m",
    "valor_total_12m",
    "ocupacao_estimada_pct",
    "custo_medio_internacao",
    "perfil_permanencia",
    "alerta_capacidade",
)

_REPORT = "secao string, chave string, posicao int, valor double, esperado double, confere boolean"


def warehouse_deploy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports, create the views, run the eight business queries and reconcile totals.

    Full query results are written under `respostas`. Returns the primary metric of each result
    row, plus one `controle` row per control total. Rejected rows cause a mismatch with the
    dashboard, which is logged and flagged in `confere` but does not fail the deployment.
    """
    table_dir = catalog.resolve_table_dir(spark, output_dir, "warehouse_deploy")
    warehouse = Warehouse.open(spark, data_dir, in_scratch)
    load_warehouse_tables(warehouse, data_dir, table_dir)
    create_views(spark, warehouse.thresholds)
    # The view aggregates the entire monthly fact on every read, so materialize it once for reuse.
    view = spark.table(TABLE_NAMES["indicators"])
    indicators = write_scratch(view.select(*ASKED_INDICATORS), "indicadores")

    def write_and_summarize(name: str, result: DataFrame) -> DataFrame:
        key, rank, metric = ANSWER_FIGURES[name]
        stored = write_parquet(result, f"{table_dir}/{ANSWER_FOLDER}/{name}")
        return stored.selectExpr(
            f"'{name}'", key, rank, f"double({metric})", "NULL", "NULL"
        )

    results = run_business_queries(spark, indicators)
    summaries = run_concurrently(
        spark, *(partial(write_and_summarize, *item) for item in results.items())
    )
    reconciliation = compare_totals(
        spark, dashboard.headline_kpis(warehouse.indicators), indicators
    )
    return reduce(DataFrame.union, summaries, reconciliation)


def run_business_queries(
    spark: SparkSession, indicators: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Run the eight business queries using only the current database's views and tables.

    Pass `indicators` to reuse the indicator view if it has already been read.
    """
    if indicators is None:
        indicators = spark.table(TABLE_NAMES["indicators"])
    return {
        "q1": questions.over_capacity(indicators),
        "q2": questions.top_diagnoses(spark.table("vw_perfil_assistencial")),
        "q3": questions.fastest_growth(spark.table(TREND_TABLE)),
        "q4": questions.bed_scarcity(indicators),
        "q5": questions.highest_cost(indicators),
        "q6": questions.critical_regions(spark.table("vw_painel_regional")),
        "q7": summarize_stored_profiles(spark.table(CLUSTER_TABLE)),
        "q8": questions.alerted_infrastructure(spark.table("vw_capacidade_rede")),
    }


def compare_totals(
    spark: SparkSession, kpis: DataFrame, indicators: DataFrame | None = None
) -> DataFrame:
    """Compare the published control totals with the dashboard `kpis`, exact to the cent.

    Pass `indicators` to reuse the indicator view if it has already been read.
    """
    if indicators is None:
        indicators = spark.table(TABLE_NAMES["indicators"])
    totals = views.control_totals(indicators, spark.table(TABLE_NAMES["monthly_fact"]))
    totals_row, kpis_row = run_concurrently(spark, totals.first, kpis.first)
    rows = []
    for name, kpi in CONTROLS.items():
        observed = totals_row[name] or 0
        expected = kpis_row[kpi] or 0
        if observed != expected:
            log.warning(
                "%s is %s as loaded, but %s on the dashboard", name, observed, expected
            )
        rows.append(
            (
                "controle",
                name,
                None,
                float(observed),
                float(expected),
                observed == expected,
            )
        )
    return create_local_relation(spark, rows, _REPORT)
