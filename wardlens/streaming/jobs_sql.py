"""DuckDB cross-check SQL for `jobs`: each stream's expected output after processing all input."""

from wardlens.plans.admissions_sql import CURRENT_RECORDS, INDICATORS_OVER_RECORDS
from wardlens.plans.facilities_sql import DEDUPLICATED_DOCUMENTS

STREAM_MONTHLY_ADMISSIONS = f"""
SELECT place AS codigo, month AS periodo, count(*) AS internacoes,
       coalesce(sum(valor_total), 0) AS valor_total,
       coalesce(sum(dias_permanencia), 0)::BIGINT AS dias_permanencia
FROM ({CURRENT_RECORDS}) WHERE month IS NOT NULL GROUP BY place, month"""

STREAM_CAPACITY_ALERTS = f"""
SELECT codigo, municipio, leitos_sus, internacoes_12m, media_permanencia, ocupacao_estimada_pct,
       alerta_capacidade
FROM ({INDICATORS_OVER_RECORDS}) WHERE alerta_capacidade IN ('Crítico', 'Atenção')"""

STREAM_FACILITY_REGISTRY = f"""
SELECT codigo_cnes, codigo, tipo_unidade, pagina_id, document ->> 'nome_fantasia' AS nome_fantasia,
       ocorrencias
FROM ({DEDUPLICATED_DOCUMENTS})"""
