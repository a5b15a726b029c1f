"""DuckDB cross-check SQL for `modelling`. Clustering results are tested by their properties."""

from wardlens.plans.arithmetic_sql import to_cents, ratio_half_even
from wardlens.plans.star_schema_sql import MONTHLY_FACT, MUNICIPALITY_INDICATORS

COHORT = f"""
SELECT * FROM ({MUNICIPALITY_INDICATORS})
WHERE leitos_sus > 0 AND internacoes_12m > 0 AND perfil_permanencia <> 'Longa permanência'"""

MODEL_COHORT = f"""
SELECT codigo, municipio, least(leitos_sus, internacoes_12m) > 0 AS ativo,
       codigo IN (SELECT codigo FROM ({COHORT})) AS modelado,
       CASE WHEN leitos_sus <= 0 THEN 'Sem leitos SUS'
            WHEN internacoes_12m <= 0 THEN 'Sem internações'
            WHEN media_permanencia >= 20 THEN 'Longa permanência' END AS motivo_exclusao
FROM ({MUNICIPALITY_INDICATORS})"""

_Z_SCORES = ", ".join(
    f"coalesce(({feature} - avg({feature}) OVER ()) / nullif(stddev_pop({feature}) OVER (), 0), 0) AS z_{feature}"
    for feature in (
        "internacoes_mil_hab",
        "leitos_sus_10k_hab",
        "ocupacao_estimada_pct",
        "media_permanencia",
        "custo_medio_internacao",
    )
)

STANDARDIZE_FEATURES = f"SELECT codigo, {_Z_SCORES} FROM ({COHORT})"

# Each component is the exact integer ratio above / span, both in units of 1/2000 of the input.
_EXACT_COMPONENTS = f"""
WITH inputs AS (
    SELECT codigo, unnest(['ocupacao', 'demanda', 'escassez', 'variacao']) AS input,
           unnest([40, 25, 20, 15]) AS weight,
           unnest([{to_cents("ocupacao_estimada_pct")}, {to_cents("internacoes_mil_hab")},
                   -{to_cents("leitos_sus_10k_hab")},
                   {to_cents("coalesce(variacao_trimestral_pct, 0)")}]) AS x
    FROM ({COHORT})
), bounds AS (
    SELECT input, [xs[p * last // 20 + 1] * (20 - p * last % 20)
                   + coalesce(xs[p * last // 20 + 2], 0) * (p * last % 20) FOR p IN [1, 19]] AS ends
    FROM (SELECT input, list(x ORDER BY x) AS xs, count(*) - 1 AS last FROM inputs GROUP BY input)
)
SELECT codigo, input, weight, least(greatest(20 * x, ends[1]), ends[2]) - ends[1] AS above,
       greatest(ends[2] - ends[1], 1) AS span
FROM inputs JOIN bounds USING (input)"""

CRITICALITY_COMPONENTS = f"""
SELECT codigo,
       max(above / span) FILTER (input = 'ocupacao') AS n_ocupacao,
       max(above / span) FILTER (input = 'demanda') AS n_demanda,
       max(above / span) FILTER (input = 'escassez') AS n_escassez,
       max(above / span) FILTER (input = 'variacao') AS n_variacao
FROM ({_EXACT_COMPONENTS}) GROUP BY codigo"""

CRITICALITY_RANKING = f"""
WITH parts AS (
    SELECT *, list_reduce(list(span) OVER (PARTITION BY codigo), lambda a, b: a * b) AS common
    FROM ({_EXACT_COMPONENTS})
), scores AS (
    SELECT codigo, {ratio_half_even("sum(weight * above * (common // span))", "common", 1)}
                       AS indice_criticidade
    FROM parts GROUP BY codigo, common
)
SELECT row_number() OVER (ORDER BY indice_criticidade DESC, codigo) AS posicao, codigo, municipio,
       indice_criticidade, ocupacao_estimada_pct, internacoes_mil_hab, leitos_sus_10k_hab,
       coalesce(variacao_trimestral_pct, 0) AS variacao_trimestral_pct, internacoes_12m, leitos_sus,
       populacao, perfil_dominante, alerta_capacidade
FROM scores JOIN ({COHORT}) USING (codigo)"""

# Deviations from the mean are scaled to integers: dx by 2 and dy by n.
DEMAND_TRENDS = f"""
WITH points AS (
    SELECT codigo, count(*) OVER series AS n, sum(internacoes) OVER series AS total,
           2 * row_number() OVER (series ORDER BY periodo) - n - 1 AS dx,
           n * internacoes - total AS dy
    FROM ({MONTHLY_FACT}) WINDOW series AS (PARTITION BY codigo)
), sums AS (
    SELECT codigo, n, total, sum(dx * dx) AS xx, sum(dx * dy) AS xy, sum(dy * dy) AS yy
    FROM points WHERE n >= 6 GROUP BY ALL
)
SELECT codigo,
       {ratio_half_even("total", "n", 1)} AS media_mensal,
       {ratio_half_even("2 * xy", "n * xx", 2)} AS inclinacao_mes,
       {ratio_half_even("200 * xy", "total * xx", 2)} AS variacao_mensal_pct,
       {ratio_half_even("2400 * xy", "total * xx", 1)} AS variacao_anualizada_pct,
       coalesce({ratio_half_even("xy * xy", "xx * yy", 3)}, 0) AS r2,
       CASE WHEN variacao_mensal_pct <= -1 THEN 'Queda forte'
            WHEN variacao_mensal_pct <= -0.25 THEN 'Queda'
            WHEN variacao_mensal_pct <= 0.25 THEN 'Estavel'
            WHEN variacao_mensal_pct <= 1 THEN 'Alta' ELSE 'Alta forte' END AS classificacao,
       municipio, populacao, internacoes_12m, ocupacao_estimada_pct, alerta_capacidade
FROM sums JOIN ({MUNICIPALITY_INDICATORS}) USING (codigo) WHERE internacoes_12m >= 600"""

TREND_FITTED_VALUES = f"""
WITH points AS (
    SELECT codigo, periodo, (rank() OVER (PARTITION BY codigo ORDER BY periodo) - 1)::INT AS x,
           internacoes
    FROM ({MONTHLY_FACT}) SEMI JOIN ({DEMAND_TRENDS}) USING (codigo)
), lines AS (
    SELECT codigo, avg(x) AS middle, avg(internacoes) AS level,
           covar_pop(internacoes, x) / var_pop(x) AS slope
    FROM points GROUP BY codigo
)
SELECT points.*, level + slope * (x - middle) AS ajustado, internacoes - ajustado AS residuo
FROM points JOIN lines USING (codigo)"""

TREND_CLASS_COUNTS = f"""
SELECT ordem, classificacao, count(codigo) AS municipios
FROM (VALUES (1, 'Alta forte'), (2, 'Alta'), (3, 'Estavel'), (4, 'Queda'), (5, 'Queda forte'))
    AS classes (ordem, classificacao)
LEFT JOIN ({DEMAND_TRENDS}) USING (classificacao) GROUP BY ALL"""

OVERALL_TREND_LINE = f"""
WITH months AS (
    SELECT periodo, (row_number() OVER (ORDER BY periodo) - 1)::INT AS x,
           sum(internacoes)::BIGINT AS internacoes
    FROM ({MONTHLY_FACT}) GROUP BY periodo
)
SELECT *, covar_pop(internacoes, x) OVER () / nullif(var_pop(x) OVER (), 0) AS inclinacao,
       avg(internacoes) OVER () - inclinacao * avg(x) OVER () AS intercepto,
       intercepto + inclinacao * x AS ajustado
FROM months"""
