"""End-to-end refresh from landed files to the dashboard, and a model-only refit."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.models.profiles import PROFILE_KMEANS_CONFIG
from wardlens.plans.extraction import extract_all, read_extracted_tables
from wardlens.plans.facilities import collect_priority_facilities
from wardlens.plans.modelling import store_models
from wardlens.plans.serving import write_payload
from wardlens.plans.star_schema import warehouse_refresh
from wardlens.rules import STATE_CODE
from wardlens.runtime import run_concurrently, resolve_output_dir
from wardlens.sources.tables import read_table, read_registry_pages
from wardlens.warehouse import Warehouse, make_parquet_store

log = logging.getLogger(__name__)

RAW_FOLDER, WAREHOUSE_FOLDER = "bruto", "armazem"

OVERVIEW_COLUMNS = (
    "codigo",
    "municipio",
    "populacao",
    "leitos_sus",
    "internacoes_12m",
    "valor_total_12m",
    "media_permanencia",
    "ocupacao_estimada_pct",
    "alerta_capacidade",
    "perfil_dominante",
    "indice_criticidade",
    "posicao",
    "variacao_anualizada_pct",
    "r2",
    "perfil_cluster",
)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_extracted: bool = False,
    state: str = STATE_CODE,
) -> DataFrame:
    """Run the monthly pipeline: build the warehouse, models and dashboard data from landed files.

    Each stage overwrites its own tables and the next reads them from storage, so a rerun recovers
    from partial writes. `reuse_extracted` starts from the raw tables of a previous run in
    `output_dir`. Returns one overview row per municipality.
    """
    folder = resolve_output_dir(spark, output_dir, "full_refresh")
    warehouse_folder = f"{folder}/{WAREHOUSE_FOLDER}"
    raw_tables = get_raw_tables(
        spark, data_dir, f"{folder}/{RAW_FOLDER}", reuse_extracted, state
    )

    log.info("building the star schema in %s", warehouse_folder)
    warehouse = Warehouse(
        spark, raw_tables.__getitem__, make_parquet_store(warehouse_folder)
    )
    warehouse.build()

    log.info("fitting the models and collecting priority facilities")
    pages = read_registry_pages(spark, data_dir)
    models, facilities = run_concurrently(
        spark,
        lambda: store_models(warehouse, warehouse_folder),
        lambda: collect_priority_facilities(
            pages, warehouse.indicators, warehouse_folder
        ),
    )

    log.info("writing the payload")
    municipalities = write_payload(warehouse, models, folder, state).municipios
    facility_counts = facilities.groupBy("codigo").agg(
        F.count("*").alias("estabelecimentos")
    )
    overview = municipalities.select(*OVERVIEW_COLUMNS).join(
        facility_counts, "codigo", "left"
    )
    return overview.fillna(0, ["estabelecimentos"])


def model_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_warehouse: str | None = None,
    k: int = 6,
) -> DataFrame:
    """Refit the models with a finer clustering (six clusters by default) and rewrite the payload.

    Builds a warehouse first if no `stored_warehouse` path is given. See `refit_models`.
    """
    folder = resolve_output_dir(spark, output_dir, "model_refit")
    if stored_warehouse is None:
        stored_warehouse = f"{folder}/{WAREHOUSE_FOLDER}"
        warehouse_refresh(spark, data_dir, stored_warehouse)
    return refit_models(Warehouse.reopen(spark, stored_warehouse), folder, k)


def refit_models(
    warehouse: Warehouse,
    output_dir: str,
    k: int = PROFILE_KMEANS_CONFIG.k,
    state: str = STATE_CODE,
) -> DataFrame:
    """Refit with `k` clusters and overwrite the model tables, metrics and payload in `output_dir`.

    Output paths match those of a full refresh, and the warehouse is not modified. Returns one row
    per clustered municipality, combining all three outputs as read back from storage.
    """
    models = store_models(warehouse, f"{output_dir}/{WAREHOUSE_FOLDER}", k)
    municipalities = write_payload(warehouse, models, output_dir, state).municipios
    return (
        models.clusters.select("codigo", "cluster")
        .join(municipalities, "codigo")
        .withColumn("grouping", models.metrics.select("clusterizacao").scalar())
        .selectExpr(
            "codigo",
            "cluster",
            "perfil_cluster",
            "indice_criticidade",
            "variacao_anualizada_pct",
            "grouping.perfis[perfil_cluster] AS tamanho_grupo",
            "grouping.k_escolhido",
            "grouping.n_municipios AS n_agrupados",
            "grouping.inercia",
            "grouping.silhueta",
        )
    )


def get_raw_tables(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    reuse: bool = False,
    state: str = STATE_CODE,
) -> dict[str, DataFrame]:
    """Return the raw tables by name, first extracting them into `folder` unless `reuse` is set."""
    if not reuse:
        log.info("extracting landed files into %s", folder)
        extract_all(spark, data_dir, folder, state)
    return read_extracted_tables(spark, folder) | {
        "vocabulario": read_table(spark, data_dir, "vocabulario")
    }
