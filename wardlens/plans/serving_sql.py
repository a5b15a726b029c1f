"""DuckDB cross-check SQL for `serving`."""

from wardlens.plans.modelling_sql import CRITICALITY_RANKING, DEMAND_TRENDS
from wardlens.plans.reports_sql import DIAGNOSIS_SHARE, MONTHLY_SERIES, STATE_RANKING
from wardlens.plans.star_schema_sql import (
    DIAGNOSIS_FACT,
    MONTHLY_FACT,
    MUNICIPALITY_INDICATORS,
)

HEADLINE_KPIS = f"""
SELECT sum(internacoes_12m)::BIGINT AS internacoes_12m, sum(valor_total_12m) AS valor_total_12m,
       sum(valor_total_12m) / nullif(sum(internacoes_12m), 0) AS custo_medio,
       sum(leitos_sus)::BIGINT AS leitos_sus, sum(leitos_existentes)::BIGINT AS leitos_existentes,
       sum(populacao)::BIGINT AS populacao, count(*) AS municipios,
       count(*) FILTER (leitos_sus > 0) AS municipios_com_rede,
       count(*) FILTER (alerta_capacidade = 'Crítico') AS criticos,
       count(*) FILTER (alerta_capacidade = 'Atenção') AS atencao,
       count(*) FILTER (alerta_capacidade = 'Adequado') AS adequado,
       sum(media_permanencia * internacoes_12m) / nullif(sum(internacoes_12m), 0)
           AS permanencia_media
FROM ({MUNICIPALITY_INDICATORS})"""

# The dashboard's municipality table, excluding the cluster label.
ENRICHED_WITHOUT_CLUSTER = f"""
SELECT i.* EXCLUDE (codigo_ibge, regiao_imediata, mesorregiao, ano, tem_rede_hospitalar,
                    internacoes_ult_trim, internacoes_prim_trim),
       variacao_mensal_pct, variacao_anualizada_pct, r2, indice_criticidade, posicao
FROM ({MUNICIPALITY_INDICATORS}) AS i
LEFT JOIN ({DEMAND_TRENDS}) USING (codigo)
LEFT JOIN ({CRITICALITY_RANKING}) USING (codigo)"""

MUNICIPALITY_SERIES = f"""
SELECT codigo, count(*)::INT AS meses, to_json(list(periodo ORDER BY periodo))::VARCHAR AS periodos,
       to_json(list(internacoes ORDER BY periodo))::VARCHAR AS internacoes
FROM ({MONTHLY_FACT}) GROUP BY codigo HAVING sum(internacoes) > 0"""

TOP_DIAGNOSES_PER_MUNICIPALITY = f"""
SELECT codigo,
       row_number() OVER (PARTITION BY codigo ORDER BY internacoes DESC, codigo_capitulo)::INT
           AS posicao,
       capitulo_cid10, internacoes
FROM ({DIAGNOSIS_FACT}) QUALIFY posicao <= 5"""

MUNICIPALITY_SEARCH = f"""
SELECT row_number() OVER (ORDER BY ocupacao_estimada_pct DESC, codigo) AS posicao, codigo,
       municipio, regiao_intermediaria, alerta_capacidade, ocupacao_estimada_pct
FROM ({MUNICIPALITY_INDICATORS})
WHERE strip_accents(municipio) ILIKE '%sao%' AND strip_accents(regiao_intermediaria) ILIKE '%vale%'
  AND alerta_capacidade IN ('Crítico', 'Atenção', 'Adequado')"""

DASHBOARD_PAYLOAD = f"""
SELECT 'kpis' AS secao, rotulo, NULL::INT AS posicao, valor
FROM (SELECT COLUMNS(*)::DOUBLE FROM ({HEADLINE_KPIS}))
    UNPIVOT INCLUDE NULLS (valor FOR rotulo IN (COLUMNS(*)))
UNION ALL
SELECT 'serie_estado', periodo, row_number() OVER (ORDER BY periodo)::INT, internacoes
FROM ({MONTHLY_SERIES})
UNION ALL
SELECT 'cid_estado', capitulo_cid10,
       row_number() OVER (ORDER BY internacoes DESC, capitulo_cid10)::INT, internacoes
FROM ({DIAGNOSIS_SHARE})
UNION ALL
SELECT 'ranking_uf', uf, posicao, internacoes FROM ({STATE_RANKING})
UNION ALL
SELECT 'municipios', codigo, NULL, ocupacao_estimada_pct FROM ({MUNICIPALITY_INDICATORS})
UNION ALL
SELECT 'series_municipio', codigo, NULL, (internacoes::BIGINT[])[-1] FROM ({MUNICIPALITY_SERIES})
UNION ALL
SELECT 'cid_municipio', codigo, NULL, sum(internacoes)
FROM ({TOP_DIAGNOSES_PER_MUNICIPALITY}) GROUP BY codigo"""
