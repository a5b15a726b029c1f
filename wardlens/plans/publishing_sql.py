"""DuckDB cross-check SQL for `publishing`."""

from wardlens.plans.facilities_sql import DEDUPLICATED_DOCUMENTS
from wardlens.plans.modelling_sql import COHORT, DEMAND_TRENDS
from wardlens.plans.reports_sql import Q6_CRITICAL_REGIONS
from wardlens.plans.star_schema_sql import (
    DIAGNOSIS_FACT,
    MONTHLY_FACT,
    MUNICIPALITY_DIMENSION,
    STATE_MONTH_FACT,
)


def text_length_predicate(columns: str) -> str:
    """Return a SQL predicate checking that no listed column exceeds the maximum string length."""
    return f"coalesce(list_max([length(text) FOR text IN [{columns}]]), 0) <= 120"


_VALID_MUNICIPALITY_PREDICATE = "codigo <> '' AND municipio <> '' AND " + text_length_predicate(
    "codigo, codigo_ibge, municipio, regiao_imediata, regiao_intermediaria, mesorregiao"
)
LOADED_MUNICIPALITY_PREDICATE = f"codigo IN (SELECT codigo FROM ({MUNICIPALITY_DIMENSION}) WHERE {_VALID_MUNICIPALITY_PREDICATE})"

WAREHOUSE_LOAD = " UNION ALL ".join(
    f"""SELECT '{name}' AS tabela, count(*) FILTER (accepted) AS registros,
               count(*) FILTER (NOT accepted) AS rejeitados
        FROM (SELECT {predicate} AS accepted FROM ({table}))"""
    for name, table, predicate in (
        ("dim_municipio", MUNICIPALITY_DIMENSION, _VALID_MUNICIPALITY_PREDICATE),
        (
            "fato_internacao_mes",
            MONTHLY_FACT,
            f"{LOADED_MUNICIPALITY_PREDICATE} AND {text_length_predicate('periodo')}",
        ),
        (
            "fato_cid_capitulo",
            DIAGNOSIS_FACT,
            f"{LOADED_MUNICIPALITY_PREDICATE} AND {text_length_predicate('codigo_capitulo, capitulo_cid10')}",
        ),
        (
            "fato_uf_mes",
            STATE_MONTH_FACT,
            f"length(uf) <= 60 AND {text_length_predicate('codigo, periodo')}",
        ),
        ("mv_clusters_municipio", COHORT, text_length_predicate("codigo, municipio")),
        (
            "mv_tendencia_municipio",
            DEMAND_TRENDS,
            text_length_predicate("codigo, municipio"),
        ),
        (
            "mv_ranking_criticidade",
            COHORT,
            text_length_predicate("codigo, municipio, perfil_dominante"),
        ),
        ("cnes_estabelecimentos", DEDUPLICATED_DOCUMENTS, "true"),
        ("ext_ibge_populacao", "SELECT * FROM ibge_populacao", "true"),
    )
)

SERVED_LOOKUPS = f"""
WITH served AS (
    SELECT fact.*, municipio, regiao_intermediaria, leitos_sus
    FROM ({MONTHLY_FACT}) AS fact LEFT JOIN ({MUNICIPALITY_DIMENSION}) USING (codigo)
), in_worst_region AS (
    SELECT * FROM served
    WHERE regiao_intermediaria = (SELECT regiao FROM ({Q6_CRITICAL_REGIONS}) WHERE posicao = 1)
)
SELECT 1 AS pedido, * FROM served WHERE periodo = '2025-06'
UNION ALL SELECT 2, * FROM in_worst_region
UNION ALL SELECT 3, * FROM in_worst_region WHERE periodo IN ('2025-04', '2025-05', '2025-06')"""
