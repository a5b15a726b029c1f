"""DuckDB cross-check SQL for `deployment`."""

from wardlens.plans import reports_sql
from wardlens.plans.deployment import ANSWER_FIGURES, CONTROLS
from wardlens.plans.modelling_sql import COHORT, DEMAND_TRENDS
from wardlens.plans.publishing_sql import (
    LOADED_MUNICIPALITY_PREDICATE,
    text_length_predicate,
)
from wardlens.plans.serving_sql import HEADLINE_KPIS

_MODEL_ROW_LOAD_FILTER = text_length_predicate("codigo, municipio")
_LOAD_FILTERS = {
    "ibge_municipios": "true",
    "sih_internacoes_mes": text_length_predicate("periodo"),
    "sih_valor_mes": text_length_predicate("periodo"),
    "sih_permanencia_mes": text_length_predicate("periodo"),
    "sih_cid_capitulo": text_length_predicate("capitulo_cid10"),
}


def _apply_load_filters(query: str) -> str:
    """Wrap a query so that its raw tables exclude the rows the load would reject."""
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM main.{name} WHERE codigo IN (FROM loaded) AND {predicate})"
        for name, predicate in _LOAD_FILTERS.items()
    )
    return f"""WITH loaded AS (SELECT codigo FROM ibge_municipios WHERE {LOADED_MUNICIPALITY_PREDICATE})
               SELECT * FROM (WITH {ctes} SELECT * FROM ({query}))"""


_BUSINESS_QUERIES = {
    "q1": _apply_load_filters(reports_sql.Q1_OVER_CAPACITY),
    "q2": _apply_load_filters(reports_sql.Q2_TOP_DIAGNOSES),
    "q3": f"""
        SELECT *, row_number() OVER (ORDER BY variacao_anualizada_pct DESC, codigo) AS posicao
        FROM ({DEMAND_TRENDS})
        WHERE {_MODEL_ROW_LOAD_FILTER} AND internacoes_12m >= 600 AND variacao_anualizada_pct > 0
          AND r2 >= 0.4
        QUALIFY posicao <= 8""",
    "q4": _apply_load_filters(reports_sql.Q4_BED_SCARCITY),
    "q5": _apply_load_filters(reports_sql.Q5_HIGHEST_COST),
    "q6": _apply_load_filters(reports_sql.Q6_CRITICAL_REGIONS),
    "q7": f"SELECT count(*) AS municipios FROM ({COHORT}) WHERE {_MODEL_ROW_LOAD_FILTER}",
    "q8": _apply_load_filters(reports_sql.Q8_ALERTED_INFRASTRUCTURE),
}

_CONTROL_TOTALS = ", ".join(
    f"{{chave: '{name}', loaded: coalesce(totals.{name}, 0), shown: coalesce(kpis.{kpi}, 0)}}"
    for name, kpi in CONTROLS.items()
)

WAREHOUSE_DEPLOY = " UNION ALL ".join(
    [
        f"""SELECT 'controle' AS secao, chave, NULL AS posicao, loaded::DOUBLE AS valor,
                   shown::DOUBLE AS esperado, loaded = shown AS confere
            FROM (SELECT unnest([{_CONTROL_TOTALS}], recursive := true)
                  FROM ({_apply_load_filters(reports_sql.CONTROL_TOTALS)}) AS totals
                  POSITIONAL JOIN ({HEADLINE_KPIS}) AS kpis)""",
        *(
            f"SELECT '{name}', {key}, {rank}, {metric}, NULL, NULL FROM ({_BUSINESS_QUERIES[name]})"
            for name, (key, rank, metric) in ANSWER_FIGURES.items()
        ),
    ]
)
