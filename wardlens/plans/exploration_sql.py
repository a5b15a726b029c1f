"""DuckDB cross-check SQL for `exploration`."""

from wardlens.plans.arithmetic_sql import to_cents, ranked
from wardlens.plans.modelling_sql import DEMAND_TRENDS
from wardlens.plans.star_schema_sql import (
    DIAGNOSIS_FACT,
    MONTHLY_FACT,
    MUNICIPALITY_INDICATORS,
    STATE_MONTH_FACT,
)

_ACTIVE_MUNICIPALITIES = f"SELECT * FROM ({MUNICIPALITY_INDICATORS}) WHERE leitos_sus > 0 AND internacoes_12m > 0"

ALERT_DISTRIBUTION = f"""
SELECT ordem, alerta_capacidade, count(codigo) AS municipios,
       100 * count(codigo) / nullif(sum(count(codigo)) OVER (), 0) AS participacao_pct
FROM (VALUES (1, 'Crítico'), (2, 'Atenção'), (3, 'Adequado')) AS alerts (ordem, alerta_capacidade)
LEFT JOIN ({MUNICIPALITY_INDICATORS}) USING (alerta_capacidade) GROUP BY ordem, alerta_capacidade"""

NETWORK_COVERAGE = f"""
SELECT count(*) AS municipios,
       count(*) FILTER (leitos_sus > 0) AS com_leitos_sus,
       100 * com_leitos_sus / nullif(municipios, 0) AS com_leitos_sus_pct,
       count(*) FILTER (internacoes_12m > 0) AS com_internacoes,
       100 * com_internacoes / nullif(municipios, 0) AS com_internacoes_pct
FROM ({MUNICIPALITY_INDICATORS})"""

PARETO_CONCENTRATION = f"""
SELECT count(*) AS municipios, sum(internacoes_12m)::BIGINT AS internacoes,
       if(internacoes > 0, 1 + count(*) FILTER (2 * running <= total), NULL) AS municipios_metade
FROM (
    SELECT internacoes_12m, sum(internacoes_12m) OVER () AS total,
           sum(internacoes_12m) OVER (ORDER BY internacoes_12m DESC, codigo) AS running
    FROM ({MUNICIPALITY_INDICATORS})
)"""

DESCRIBE_METRICS = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metrica, count({metric}) AS n, avg({metric}) AS media, stddev_samp({metric}) AS desvio,
               min({metric}) AS minimo, quantile_cont({metric}, 0.25) AS p25, quantile_cont({metric}, 0.5) AS p50,
               quantile_cont({metric}, 0.75) AS p75, max({metric}) AS maximo
        FROM ({_ACTIVE_MUNICIPALITIES})"""
    for metric in ("ocupacao_estimada_pct", "media_permanencia")
)

CLIPPED_HISTOGRAM = " UNION ALL ".join(
    f"""(
    WITH points AS (SELECT {to_cents(f"least(greatest({metric}, 0), {cap})")} AS x FROM ({_ACTIVE_MUNICIPALITIES})),
    bins AS (
        SELECT min(x) - if(min(x) = max(x), 50, 0) AS low,
               if(min(x) = max(x), 100, max(x) - min(x)) AS width,
               unnest(range(1, {bins} + 1))::INT AS faixa
        FROM points HAVING count(*) > 0
    )
    SELECT '{metric}' AS metrica, faixa, (low + (faixa - 1) * width / {bins}) / 100 AS inicio,
           (low + faixa * width / {bins}) / 100 AS fim, count(x) AS municipios
    FROM bins LEFT JOIN points ON (x - low) * {bins} >= (faixa - 1) * width
                              AND ((x - low) * {bins} < faixa * width OR faixa = {bins})
    GROUP BY faixa, low, width)"""
    for metric, cap, bins in (
        ("ocupacao_estimada_pct", 200, 45),
        ("media_permanencia", 30, 60),
    )
)

THRESHOLD_COUNTS = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metrica, {cutoff}::DOUBLE AS corte, count(*) AS avaliados,
               count(*) FILTER ({metric} >= {cutoff}) AS municipios
        FROM ({table})"""
    for table, metric, cutoffs in (
        (_ACTIVE_MUNICIPALITIES, "media_permanencia", (8, 20)),
        (DEMAND_TRENDS, "r2", (0.4, 0.5)),
    )
    for cutoff in cutoffs
)

SUPPLY_PRESSURE_CORR = f"""
SELECT count(*) AS municipios,
       nullif(corr(leitos_sus_10k_hab, ocupacao_estimada_pct), 'NaN') AS correlacao
FROM ({_ACTIVE_MUNICIPALITIES})"""

LONGEST_STAY = ranked(
    _ACTIVE_MUNICIPALITIES,
    """codigo, municipio, populacao, leitos_sus, internacoes_12m, media_permanencia,
       ocupacao_estimada_pct""",
    order="media_permanencia DESC, codigo",
    count=6,
)

FACT_PROFILE = f"""
SELECT 'fato_internacao_mes' AS tabela, count(*) AS registros,
       count(DISTINCT codigo) AS territorios,
       count(DISTINCT periodo) AS meses, NULL::BIGINT AS capitulos,
       min(periodo) AS periodo_inicio, max(periodo) AS periodo_fim
FROM ({MONTHLY_FACT})
UNION ALL
SELECT 'fato_cid_capitulo', count(*), count(DISTINCT codigo), NULL, count(DISTINCT capitulo_cid10),
       NULL, NULL
FROM ({DIAGNOSIS_FACT})
UNION ALL
SELECT 'fato_uf_mes', count(*), count(DISTINCT uf), count(DISTINCT periodo), NULL,
       min(periodo), max(periodo)
FROM ({STATE_MONTH_FACT})"""
