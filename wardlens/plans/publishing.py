"""Publish the warehouse to the session's current database for SQL users."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.models.run import RANKING_TABLE, TREND_TABLE, build_model_tables
from wardlens.operators import questions, views
from wardlens.operators.indicators import VIEW_DEFINITION, derive_indicators
from wardlens.operators.lookups import LookupFilter, look_up
from wardlens.plans.facilities import (
    DOCUMENT_TABLE,
    load_documents,
    select_priority_documents,
)
from wardlens.plans.refresh import get_raw_tables
from wardlens.plans.view_definitions import build_view_definitions
from wardlens.rules import Thresholds
from wardlens.runtime import run_concurrently, create_local_relation, materialize
from wardlens.sources import catalog, registry, territory
from wardlens.sources.files import create_scratch_dir, write_csv, write_parquet
from wardlens.sources.loader import (
    RowConstraints,
    LoadResult,
    read_and_validate_csv,
    write_validated_rows,
)
from wardlens.sources.tables import read_landed_files, read_table, read_registry_pages
from wardlens.warehouse import TABLE_NAMES, TableStore, Warehouse, in_scratch

EXTERNAL_TERRITORY = "ext_ibge_municipios"
EXTERNAL_POPULATION = "ext_ibge_populacao"

DIMENSION = TABLE_NAMES["dimension"]
CONSTRAINTS = {
    DIMENSION: RowConstraints(required=("codigo", "municipio")),
    TABLE_NAMES["state_fact"]: RowConstraints(lengths={"uf": 60}),
}
REFER_TO_DIMENSION = (TABLE_NAMES["monthly_fact"], TABLE_NAMES["diagnosis_fact"])

# Composite keys of the loaded tables that are not keyed by `codigo` alone.
ROW_KEYS = {
    TABLE_NAMES["monthly_fact"]: ("codigo", "periodo"),
    TABLE_NAMES["diagnosis_fact"]: ("codigo", "codigo_capitulo"),
    TABLE_NAMES["state_fact"]: ("uf", "periodo"),
}

# Sort keys of the serving tables. The dashboard filters each table on its leading sort column.
SERVED_ORDER = {
    DIMENSION: ("regiao_intermediaria", "codigo"),
    TABLE_NAMES["monthly_fact"]: ("periodo", "codigo"),
    RANKING_TABLE: ("indice_criticidade", "codigo"),
    TREND_TABLE: ("variacao_anualizada_pct", "codigo"),
}
SAMPLE_QUARTER = ("2025-04", "2025-05", "2025-06")

# Key column and primary metric of each view.
VIEW_FIGURES = {
    "mv_indicadores_municipio": ("codigo", "ocupacao_estimada_pct"),
    "vw_serie_estado": ("periodo", "internacoes"),
    "vw_perfil_assistencial": ("capitulo_cid10", "participacao_pct"),
    "vw_capacidade_rede": ("codigo", "estabelecimentos_hospitalares"),
    "vw_painel_regional": ("regiao", "internacoes_12m"),
    "vw_cnes_estabelecimentos": ("codigo_cnes", "tem_centro_cirurgico"),
}


def catalog_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the analytic views in the catalog with comments, and return a data dictionary.

    The star schema, the facility documents and the trends are published as tables. The views are
    not materialized, so they reflect any later load of those tables.
    """
    store = _make_catalog_store(
        catalog.resolve_table_dir(spark, output_dir, "catalog_publish") + "/catalogo"
    )
    warehouse = _publish_views(spark, data_dir, store)
    store(warehouse.trends, TREND_TABLE)
    return catalog.build_data_dictionary(spark, [*VIEW_FIGURES, TREND_TABLE])


def served_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookups: Sequence[LookupFilter] | None = None,
) -> DataFrame:
    """Publish the dimension and monthly fact tables, and query them by month and region.

    The tables are sorted by `SERVED_ORDER`, so data skipping avoids reading most other rows. If
    `lookups` is omitted, runs the dashboard's default lookups: the latest month, the region with
    the most critical municipalities, and that region's latest quarter.
    """
    store = _make_catalog_store(
        catalog.resolve_table_dir(spark, output_dir, "served_lookups") + "/catalogo"
    )
    tables = Warehouse.open(spark, data_dir, store).tables("dimension", "monthly_fact")
    if lookups is None:
        panel = views.regional_panel(
            derive_indicators(*tables.values(), definition=VIEW_DEFINITION)
        )
        top_regions = [
            row.regiao for row in questions.critical_regions(panel, count=1).collect()
        ]
        lookups = [
            LookupFilter(SAMPLE_QUARTER[-1:]),
            LookupFilter(None, top_regions),
            LookupFilter(SAMPLE_QUARTER, top_regions),
        ]
    return answer_lookups(spark, lookups)


def answer_lookups(spark: SparkSession, lookups: Sequence[LookupFilter]) -> DataFrame:
    """Run lookups against the current database and union the results, numbered in `pedido`."""
    dimension = spark.table(DIMENSION)
    fact = spark.table(TABLE_NAMES["monthly_fact"])
    results = (
        look_up(dimension, fact, lookup).select(F.lit(lookup_id).alias("pedido"), "*")
        for lookup_id, lookup in enumerate(
            lookups or [LookupFilter(months=())], start=1
        )
    )
    return reduce(DataFrame.union, results)


def views_after_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the views, then reload their four base tables from the landed files.

    Returns the key and primary metric of every row of every view, before (`antes`) and after
    (`depois`) the reload. The views are defined only once.
    """
    folder = (
        catalog.resolve_table_dir(spark, output_dir, "views_after_reload") + "/catalogo"
    )

    def query_view_metrics(stage: str) -> DataFrame:
        queries = (
            f"SELECT :stage AS etapa, '{view}' AS objeto, string({key}) AS chave,"
            f" double({metric}) AS valor FROM {view}"
            for view, (key, metric) in VIEW_FIGURES.items()
        )
        return spark.sql(" UNION ALL ".join(queries), args={"stage": stage})

    def overwrite_table(table: DataFrame, name: str) -> DataFrame:
        written_df = _write_serving_table(table, folder, name)
        spark.catalog.refreshTable(name)
        return written_df

    def publish_and_snapshot() -> DataFrame:
        _publish_views(spark, data_dir, _make_catalog_store(folder))
        return materialize(query_view_metrics("antes"))

    before_df, raw_tables = run_concurrently(
        spark,
        publish_and_snapshot,
        lambda: get_raw_tables(spark, data_dir, create_scratch_dir(spark, "bruto")),
    )
    reloaded_warehouse = Warehouse(spark, raw_tables.__getitem__, overwrite_table)
    reloaded_warehouse.tables("dimension", "monthly_fact", "diagnosis_fact")
    documents = select_priority_documents(
        read_registry_pages(spark, data_dir), reloaded_warehouse.capacity
    )
    overwrite_table(registry.build_document_table(documents), DOCUMENT_TABLE)
    return before_df.union(query_view_metrics("depois"))


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the warehouse as CSV and JSON, and load it into catalog tables with constraint checks.

    Rows with over-length strings, empty keys or an unknown municipality go to a reject log. Returns
    the loaded and rejected row counts per table.
    """
    folder = catalog.resolve_table_dir(spark, output_dir, "warehouse_load")
    return load_warehouse_tables(
        Warehouse.open(spark, data_dir, in_scratch), data_dir, folder
    )


def load_warehouse_tables(
    warehouse: Warehouse, data_dir: str, folder: str
) -> DataFrame:
    """Run the `warehouse_load` steps on a warehouse already opened over `data_dir`."""
    spark = warehouse.spark
    load_results, documents, (_, population) = run_concurrently(
        spark,
        lambda: _load_warehouse(warehouse, folder),
        lambda: _load_facilities(read_registry_pages(spark, data_dir), folder),
        lambda: _register_external_csv_tables(spark, data_dir, folder),
    )
    counts = [(name, *result.counts) for name, result in load_results.items()]
    validated_counts = create_local_relation(
        spark, counts, "tabela string, registros bigint, rejeitados bigint"
    )
    unvalidated_tables = {DOCUMENT_TABLE: documents, EXTERNAL_POPULATION: population}
    return validated_counts.union(_count_rows(unvalidated_tables))


def load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse's CSV exports and return the rows in the reject log.

    `motivo` is `tamanho` for an over-length string, `obrigatorio` for an empty required field and
    `orfao` for a municipality missing from the loaded dimension. `registro` is the full row as JSON.
    """
    folder = catalog.resolve_table_dir(spark, output_dir, "load_rejects")
    load_results = _load_warehouse(Warehouse.open(spark, data_dir, in_scratch), folder)

    def select_rejects(name: str, result: LoadResult) -> DataFrame:
        key, subkey = ROW_KEYS.get(name, ("codigo", "NULL"))
        return result.rejected.selectExpr(
            f"'{name}' AS tabela",
            f"coalesce({key}, '') AS chave",
            f"coalesce({subkey}, '') AS subchave",
            "substring_index(motivo, ':', 1) AS motivo",
            "texto AS registro",
        )

    return reduce(
        DataFrame.union, (select_rejects(*item) for item in load_results.items())
    )


def external_reference_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register external territory and population CSV tables, then overwrite them with landed data.

    Returns the same join before (`antes`) and after (`depois`) the files are overwritten. No load
    step is needed.
    """
    folder = catalog.resolve_table_dir(spark, output_dir, "external_reference_tables")

    def join_reference_tables(stage: str) -> DataFrame:
        query = f"""
            SELECT :stage AS etapa, codigo, place.municipio, regiao_intermediaria, populacao, ano
            FROM {EXTERNAL_TERRITORY} AS place LEFT JOIN {EXTERNAL_POPULATION} USING (codigo)"""
        return spark.sql(query, args={"stage": stage})

    def overwrite_files(name: str, df: DataFrame) -> None:
        write_csv(df, f"{folder}/{name}")
        spark.catalog.refreshTable(name)

    _register_external_csv_tables(spark, data_dir, folder)
    before_df = materialize(join_reference_tables("antes"))
    parse_landed_json = partial(
        territory.json_arrays, read_landed_files(spark, data_dir)
    )
    replacements = {
        EXTERNAL_TERRITORY: territory.territory_table(
            parse_landed_json(territory.TERRITORY_KIND)
        ),
        EXTERNAL_POPULATION: territory.build_population_table(
            parse_landed_json(territory.POPULATION_KIND)
        ),
    }
    run_concurrently(
        spark, *(partial(overwrite_files, *item) for item in replacements.items())
    )
    return before_df.union(join_reference_tables("depois"))


def create_views(spark: SparkSession, thresholds: Thresholds = Thresholds()) -> None:
    """Create or replace the six views, with comments, over the tables in the current database."""
    for name, query in build_view_definitions(thresholds).items():
        catalog.register_view(spark, name, query)


def _write_serving_table(table: DataFrame, folder: str, name: str) -> DataFrame:
    return write_parquet(table, f"{folder}/{name}", sort_by=SERVED_ORDER.get(name, ()))


def _make_catalog_store(folder: str) -> TableStore:
    def store(table: DataFrame, name: str) -> DataFrame:
        written_df = _write_serving_table(table, folder, name)
        catalog.register_table(
            table.sparkSession, name, f"{folder}/{name}", written_df.schema
        )
        return written_df

    return store


def _publish_views(spark: SparkSession, data_dir: str, store: TableStore) -> Warehouse:
    warehouse = Warehouse.open(spark, data_dir, store)
    documents = registry.deduplicate_documents(
        registry.extract_page_documents(read_registry_pages(spark, data_dir))
    )
    run_concurrently(
        spark,
        lambda: warehouse.tables("dimension", "monthly_fact", "diagnosis_fact"),
        lambda: store(registry.build_document_table(documents), DOCUMENT_TABLE),
    )
    create_views(spark, warehouse.thresholds)
    return warehouse


def _load_warehouse(warehouse: Warehouse, folder: str) -> dict[str, LoadResult]:
    def load_star_schema() -> dict[str, LoadResult]:
        dimension = _export_and_load({DIMENSION: warehouse.dimension}, folder)
        facts = warehouse.tables("monthly_fact", "diagnosis_fact", "state_fact")
        return dimension | _export_and_load(
            facts, folder, dimension[DIMENSION].accepted
        )

    def load_models() -> dict[str, LoadResult]:
        return _export_and_load(
            build_model_tables(warehouse.indicators, warehouse.trends), folder
        )

    warehouse.build()
    star_schema, models = run_concurrently(
        warehouse.spark, load_star_schema, load_models
    )
    return star_schema | models


def _export_and_load(
    tables: Mapping[str, DataFrame], folder: str, dimension: DataFrame | None = None
) -> dict[str, LoadResult]:
    spark = next(iter(tables.values())).sparkSession

    def load_via_csv(name: str, table: DataFrame) -> LoadResult:
        export_path = f"{folder}/exportacao/{name}"
        write_csv(table, export_path)
        constraints = CONSTRAINTS.get(name, RowConstraints())
        parent_df = dimension if name in REFER_TO_DIMENSION else None
        validated_df = read_and_validate_csv(
            spark, export_path, table.schema, constraints, parent_df
        )
        result = write_validated_rows(
            validated_df, f"{folder}/carga/{name}", SERVED_ORDER.get(name, ())
        )
        catalog.register_table(spark, name, result.accepted_path, table.schema)
        return result

    load_results = run_concurrently(
        spark, *(partial(load_via_csv, *item) for item in tables.items())
    )
    return dict(zip(tables, load_results))


def _load_facilities(pages: DataFrame, folder: str) -> DataFrame:
    written_df = load_documents(
        registry.deduplicate_documents(registry.extract_page_documents(pages)), folder
    )
    path = f"{folder}/{DOCUMENT_TABLE}"
    return catalog.register_table(
        pages.sparkSession, DOCUMENT_TABLE, path, written_df.schema
    )


def _register_external_csv_tables(
    spark: SparkSession, data_dir: str, folder: str
) -> list[DataFrame]:
    def export_and_register(name: str, source_table: str) -> DataFrame:
        schema = write_csv(
            read_table(spark, data_dir, source_table), f"{folder}/{name}"
        ).schema
        return catalog.register_table(spark, name, f"{folder}/{name}", schema, "csv")

    return run_concurrently(
        spark,
        lambda: export_and_register(EXTERNAL_TERRITORY, "ibge_municipios"),
        lambda: export_and_register(EXTERNAL_POPULATION, "ibge_populacao"),
    )


def _count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = (
        table.selectExpr(
            f"'{name}' AS tabela", "count(*) AS registros", "0L AS rejeitados"
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, counts)
