"""Extract and load hospital facilities from the landed registry pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.indicators import select_priority_municipalities
from wardlens.runtime import run_concurrently, materialize, resolve_output_dir
from wardlens.sources import registry
from wardlens.sources.files import (
    write_json_arrays,
    write_lines,
    write_parquet,
    write_scratch,
)
from wardlens.sources.tables import read_registry_pages
from wardlens.warehouse import Warehouse

DOCUMENT_TABLE = "cnes_estabelecimentos"


def facility_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the registry documents of the hospitals in the priority municipalities.

    Returns one row per exported facility, with the source page of its document.
    """
    return collect_priority_facilities(
        read_registry_pages(spark, data_dir),
        Warehouse.open(spark, data_dir).capacity,
        resolve_output_dir(spark, output_dir, "facility_extract"),
    )


def facility_collection_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one raw JSON document per hospital into the document table.

    Only the facility code is parsed, so the load tolerates schema changes in the registry. The
    result also includes each document's source page.
    """
    folder = resolve_output_dir(spark, output_dir, "facility_collection_load")
    pages = read_registry_pages(spark, data_dir)
    documents = write_scratch(
        registry.deduplicate_documents(registry.extract_page_documents(pages)),
        "documents",
    )
    lineage_df = documents.select("codigo_cnes", "pagina_id", "posicao")
    return (
        load_documents(documents, folder)
        .join(lineage_df, "codigo_cnes")
        .select("codigo_cnes", "id", "pagina_id", "posicao", "campos", "documento")
    )


def facility_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per hospital: names, location, type, care centres and coordinates."""
    return registry.build_facility_table(read_registry_pages(spark, data_dir))


def select_priority_documents(pages: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the facility documents for the priority municipalities derived from `indicators`."""
    # The priority list is bounded by a limit, so it is small enough to broadcast.
    priority_df = F.broadcast(materialize(select_priority_municipalities(indicators)))
    return registry.get_priority_documents(pages, priority_df)


def collect_priority_facilities(
    pages: DataFrame, indicators: DataFrame, folder: str
) -> DataFrame:
    """Write the priority facilities as JSON Lines and as JSON arrays, and return their index."""
    path = f"{folder}/estabelecimentos_prioritarios"
    documents = write_parquet(select_priority_documents(pages, indicators), path)
    run_concurrently(
        pages.sparkSession,
        lambda: write_lines(documents, "documento", f"{path}_jsonl"),
        lambda: write_json_arrays(documents, "documento", f"{path}_json"),
    )
    return documents.select(
        "codigo_cnes", "codigo", "tipo_unidade", "pagina_id", "posicao", "nome_fantasia"
    )


def load_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Export documents as JSON Lines, and load those lines into the document table."""
    lines = write_lines(documents, "documento", f"{folder}/{DOCUMENT_TABLE}_jsonl")
    return write_parquet(
        registry.build_document_table(lines), f"{folder}/{DOCUMENT_TABLE}"
    )
