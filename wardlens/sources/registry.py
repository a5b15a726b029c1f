"""Parse facility registry pages: JSON objects that each hold an array of facility documents."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numbers import parse_double, parse_whole
from wardlens.functions.payloads import exact_json_elements, json_elements
from wardlens.operators.ranking import first_per_key

# Registry unit types that admit patients.
HOSPITAL_TYPES = (5, 7, 20, 21, 73)

# The order in which a municipality's documents are requested and listed.
FETCH_ORDER = ("tipo_unidade", "deslocamento", "pagina_id", "posicao")

FACILITY_KEY = "codigo_cnes"

# Maps each output column, other than the facility key, to its source JSON key and type.
FACILITY_FIELDS = {
    "nome_fantasia": ("nome_fantasia", "text"),
    "razao_social": ("nome_razao_social", "text"),
    "codigo": ("codigo_municipio", "digits"),
    "codigo_tipo_unidade": ("codigo_tipo_unidade", "int"),
    "turno_atendimento": ("descricao_turno_atendimento", "text"),
    "esfera_administrativa": ("descricao_esfera_administrativa", "text"),
    "tem_centro_cirurgico": ("estabelecimento_possui_centro_cirurgico", "int"),
    "tem_centro_obstetrico": ("estabelecimento_possui_centro_obstetrico", "int"),
    "tem_centro_neonatal": ("estabelecimento_possui_centro_neonatal", "int"),
    "tem_atend_hospitalar": ("estabelecimento_possui_atendimento_hospitalar", "int"),
    "latitude": ("latitude_estabelecimento_decimo_grau", "double"),
    "longitude": ("longitude_estabelecimento_decimo_grau", "double"),
}

_TYPE_CONVERTERS = {
    "text": lambda text: text,
    "int": lambda text: parse_whole(text).try_cast("int"),
    "digits": lambda text: parse_whole(text).cast("string"),
    "double": parse_double,
}


def extract_page_documents(
    pages: DataFrame, *json_keys: str, exact: bool = True
) -> DataFrame:
    """Explode hospital pages into one row per document that has a valid facility code.

    Any `json_keys` are extracted as string columns. Malformed pages yield no rows. With `exact`,
    decimals keep their original precision, which takes two extra steps and only matters when
    storing the documents; otherwise they have double precision.
    """
    elements = (exact_json_elements if exact else json_elements)(
        F.col("corpo"), "estabelecimentos"
    )
    documents = pages.filter(F.col("tipo_unidade").isin(*HOSPITAL_TYPES)).select(
        "codigo",
        "tipo_unidade",
        "deslocamento",
        "pagina_id",
        F.posexplode(elements).alias("posicao", "documento"),
    )
    indexed_df = documents.withColumn("posicao", F.col("posicao") + 1)
    return _with_facility_code(indexed_df, *json_keys).filter(
        f"{FACILITY_KEY} IS NOT NULL"
    )


def deduplicate_documents(
    documents: DataFrame, municipality_order: str = "codigo"
) -> DataFrame:
    """Keep the first `extract_page_documents` row per facility, by municipality and fetch order."""
    return first_per_key(documents, [FACILITY_KEY], municipality_order, *FETCH_ORDER)


def get_priority_documents(
    pages: DataFrame, priority: DataFrame, max_offset: int = 400
) -> DataFrame:
    """Return the documents of the `priority` municipalities, deduplicated in priority order.

    `max_offset` is the exclusive pagination limit for each municipality and unit type.
    """
    priority_pages = pages.filter(F.col("deslocamento") < max_offset).join(
        priority, "codigo", "left_semi"
    )
    ranks = priority.selectExpr("codigo", "posicao AS prioridade")
    documents = extract_page_documents(priority_pages, "nome_fantasia").join(
        ranks, "codigo"
    )
    return deduplicate_documents(documents, "prioridade")


def build_document_table(lines: DataFrame) -> DataFrame:
    """Return each raw `documento` keyed by its content hash, which is stable across reloads."""
    return _with_facility_code(lines.select("documento")).selectExpr(
        FACILITY_KEY,
        "sha2(documento, 256) AS id",
        "size(array_distinct(json_object_keys(documento))) AS campos",
        "documento",
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents into the facility code and typed `FACILITY_FIELDS`. Bad values are null."""
    extracted_df = _with_facility_code(
        documents.select("documento"), *_get_json_keys(FACILITY_FIELDS)
    )
    return extracted_df.select(*_build_typed_columns(FACILITY_FIELDS))


def build_facility_table(
    pages: DataFrame, fields: Sequence[str] = tuple(FACILITY_FIELDS)
) -> DataFrame:
    """Return one typed row per hospital facility, with its code and the requested `fields`.

    Equivalent to flattening `deduplicate_documents`, but parses and shuffles only these columns.
    """
    sort_key = F.struct("codigo", *FETCH_ORDER).alias("_order")
    facilities = extract_page_documents(
        pages, *_get_json_keys(fields), exact=False
    ).select(*_build_typed_columns(fields), sort_key)
    return first_per_key(facilities, [FACILITY_KEY], "_order").drop("_order")


def _with_facility_code(documents: DataFrame, *json_keys: str) -> DataFrame:
    """Extract the facility code (an integer or all-digit string) and `json_keys` in one parse."""
    extracted_df = documents.select(
        "*",
        F.json_tuple("documento", FACILITY_KEY, *json_keys).alias(
            FACILITY_KEY, *json_keys
        ),
    )
    raw_code = F.col(FACILITY_KEY)
    # A second, typed parse is needed to tell a negative integer from a string that looks like one.
    signed_code = F.from_json("documento", f"{FACILITY_KEY} bigint")[FACILITY_KEY]
    code = F.when(raw_code.rlike(r"\A[0-9]+\z"), raw_code.try_cast("bigint")).otherwise(
        signed_code
    )
    return extracted_df.withColumn(FACILITY_KEY, code)


def _get_json_keys(fields: Iterable[str]) -> list[str]:
    return [FACILITY_FIELDS[name][0] for name in fields]


def _build_typed_columns(fields: Iterable[str]) -> list[Column]:
    field_specs = ((name, *FACILITY_FIELDS[name]) for name in fields)
    return [
        F.col(FACILITY_KEY),
        *(
            _TYPE_CONVERTERS[type_name](F.col(key)).alias(name)
            for name, key, type_name in field_specs
        ),
    ]
