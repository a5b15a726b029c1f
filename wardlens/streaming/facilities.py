"""Deduplicate a stream of registry pages into one record per hospital facility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.sources.registry import FETCH_ORDER, extract_page_documents

FACILITY_SCHEMA = (
    "codigo_cnes bigint, codigo string, tipo_unidade int, pagina_id bigint, nome_fantasia string,"
    " ocorrencias bigint"
)


def aggregate_facility_records(pages_df: DataFrame) -> DataFrame:
    """Return the first document and the occurrence count for each facility.

    Min and count do not depend on arrival order, so this runs as a plain streaming aggregation
    with one narrow state row per facility.
    """
    facility_record = F.struct("codigo", *FETCH_ORDER, "nome_fantasia")
    return (
        extract_page_documents(pages_df, "nome_fantasia", exact=False)
        .groupBy("codigo_cnes")
        .agg(F.min(facility_record).alias("first"), F.count("*").alias("ocorrencias"))
        .select(
            "codigo_cnes",
            "first.codigo",
            "first.tipo_unidade",
            "first.pagina_id",
            "first.nome_fantasia",
            "ocorrencias",
        )
    )
