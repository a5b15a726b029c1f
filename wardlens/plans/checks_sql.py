"""DuckDB cross-check SQL for `checks`."""

from wardlens.plans.star_schema_sql import (
    DIAGNOSIS_FACT,
    ISO_PERIOD,
    MONTHLY_FACT,
    MUNICIPALITY_INDICATORS,
    MUNICIPALITY_INDICATORS_VIEW,
    STATE_MONTH_FACT,
    strip_whitespace_sql,
)

ORPHAN_KEYS = f"""
SELECT codigo, count(*) AS meses, sum(internacoes)::BIGINT AS internacoes
FROM ({MONTHLY_FACT}) WHERE codigo NOT IN (SELECT codigo FROM ibge_municipios) GROUP BY codigo"""

RECONCILE_TOTALS = f"""
WITH found (check_name, figure) AS (
    SELECT 'national_total', sum(internacoes) FROM ({STATE_MONTH_FACT}) WHERE codigo = '35'
    UNION ALL SELECT 'indicator_total', sum(internacoes_12m) FROM ({MUNICIPALITY_INDICATORS})
    UNION ALL SELECT 'diagnosis_total', sum(internacoes) FROM ({DIAGNOSIS_FACT})
    UNION ALL SELECT 'orphan_codes', count(*) FROM ({ORPHAN_KEYS})
), compared AS (
    SELECT check_name, if(check_name = 'diagnosis_total', 'warning', 'error') AS severity,
           coalesce(figure, 0)::BIGINT AS observed,
           if(check_name = 'orphan_codes', 0,
              (SELECT coalesce(sum(internacoes), 0) FROM ({MONTHLY_FACT})))::BIGINT AS expected
    FROM found
)
SELECT *, if(severity = 'error', observed = expected, 1000 * abs(observed - expected) < expected)
              AS passed
FROM compared"""

INDICATOR_INVARIANTS = f"""
WITH counts AS (
    SELECT count(*) AS municipality_count,
        count(*) FILTER (populacao < 0) AS negative_population,
        count(*) FILTER (internacoes_12m < 0) AS negative_admissions,
        count(*) FILTER (leitos_sus > leitos_existentes) AS public_beds_exceed_total,
        count(ocupacao_estimada_pct) FILTER (leitos_sus = 0) AS occupancy_without_beds,
        count(*) FILTER (perfil_permanencia = 'Longa permanência'
            AND alerta_capacidade IN ('Crítico', 'Atenção', 'Adequado')) AS long_stay_alerted,
        count(*) FILTER (internacoes_12m >= 100
            AND (custo_medio_internacao < 100 OR custo_medio_internacao > 50000))
            AS implausible_cost
    FROM ({MUNICIPALITY_INDICATORS})
)
SELECT *, observed = expected AS passed
FROM (
    SELECT check_name, if(check_name = 'implausible_cost', 'warning', 'error') AS severity,
           observed,
           if(check_name = 'municipality_count', (SELECT count(*) FROM ibge_municipios), 0)
               AS expected
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE observed)
)"""


def _build_metrics_sql(indicators_sql: str, value_column: str) -> str:
    return f"""
    UNPIVOT (
        SELECT coalesce(sum(internacoes_12m), 0)::BIGINT AS internacoes,
               coalesce(sum(i.leitos_sus), 0)::BIGINT AS leitos_sus,
               coalesce(sum(i.populacao), 0)::BIGINT AS populacao, count(*) AS municipios,
               count(*) FILTER (alerta_capacidade = 'Crítico') AS criticos,
               count(*) FILTER (alerta_capacidade = 'Atenção') AS atencao,
               count(*) FILTER (i.leitos_sus > 0 AND internacoes_12m > 0
                                AND perfil_permanencia <> 'Longa permanência') AS cluster_n,
               internacoes AS payload
        FROM ({indicators_sql}) AS i
    ) ON COLUMNS(*) INTO NAME check_name VALUE {value_column}"""


PUBLISHED_TOTALS_CHECK = f"""
SELECT check_name, 'error' AS severity, observed, expected, observed = expected AS passed,
       replace(format('{{:,}}', observed), ',', '.') AS formatted
FROM ({_build_metrics_sql(MUNICIPALITY_INDICATORS, "observed")})
JOIN ({_build_metrics_sql(MUNICIPALITY_INDICATORS_VIEW, "expected")}) USING (check_name)"""

DEFINITION_GAPS = f"""
SELECT codigo, t.municipio, t.media_permanencia, t.ocupacao_estimada_pct, t.perfil_permanencia,
       t.alerta_capacidade, v.media_permanencia AS media_permanencia_visao,
       v.ocupacao_estimada_pct AS ocupacao_estimada_pct_visao,
       v.perfil_permanencia AS perfil_permanencia_visao,
       v.alerta_capacidade AS alerta_capacidade_visao
FROM ({MUNICIPALITY_INDICATORS}) AS t JOIN ({MUNICIPALITY_INDICATORS_VIEW}) AS v USING (codigo)
WHERE (t.perfil_permanencia, t.alerta_capacidade) <> (v.perfil_permanencia, v.alerta_capacidade)"""

QUALITY_REPORT = f"""
SELECT *, bool_and(passed) FILTER (severity = 'error') OVER () AS run_passed
FROM (
    SELECT 'sources' AS family, * FROM ({RECONCILE_TOTALS})
    UNION ALL SELECT 'indicators', * FROM ({INDICATOR_INVARIANTS})
    UNION ALL SELECT 'published', * EXCLUDE (formatted) FROM ({PUBLISHED_TOTALS_CHECK})
)"""

KEY_CONSTRAINTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS tabela, restricao, registros, violacoes, violacoes = 0 AS passed
    FROM (UNPIVOT (
        SELECT count(*) AS registros, count(*) - count(*) FILTER (keyed) AS not_null,
               count(*) FILTER (keyed AND nth > 1) AS primary_key,
               count(*) FILTER (keyed AND NOT known) AS foreign_key
        FROM (
            SELECT {location_key} <> '' AND {category_key} <> '' AS keyed,
                   row_number() OVER (PARTITION BY {location_key}, {category_key}) AS nth,
                   {location_key} IN (SELECT codigo FROM ibge_municipios) AS known
            FROM {table}
        )
    ) ON not_null, primary_key, foreign_key INTO NAME restricao VALUE violacoes)
    WHERE restricao <> 'foreign_key' OR '{location_key}' = 'codigo'"""
    for table, location_key, category_key in (
        ("sih_internacoes_mes", "codigo", ISO_PERIOD),
        ("sih_valor_mes", "codigo", ISO_PERIOD),
        ("sih_permanencia_mes", "codigo", ISO_PERIOD),
        ("sih_cid_capitulo", "codigo", strip_whitespace_sql("capitulo_cid10")),
        ("sih_uf_mes", "uf", ISO_PERIOD),
    )
)
