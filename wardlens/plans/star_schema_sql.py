"""DuckDB cross-check SQL for `star_schema`."""

from wardlens.plans.arithmetic_sql import (
    to_cents,
    ratio_half_away,
    ratio_half_even,
    ranked,
)
from wardlens.plans.extraction_sql import CSV_BULK_LOAD


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from `expr`."""
    return rf"regexp_replace({expr}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


ISO_PERIOD = f"""
    CASE WHEN contains(periodo, '/') THEN split_part(periodo, '/', 1) || printf('-%02d', coalesce(
        list_position(
            ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'],
            lower(left({strip_whitespace_sql("substr(periodo, strpos(periodo, '/') + 1)")}, 3))), 1))
    ELSE periodo END"""

_MAX_ADMISSIONS = "trunc(max(internacoes) FILTER (isfinite(internacoes)))::BIGINT"
_MONTHLY_COST = f"if(internacoes > 0, {ratio_half_even(to_cents('valor_total'), 'internacoes * 100', 2)}, 0)"

MUNICIPALITY_DIMENSION = f"""
SELECT *,
       if(populacao > 0, {ratio_half_even("leitos_sus * 10000", "populacao", 2)}, 0)
           AS leitos_sus_10k_hab,
       leitos_existentes > 0 AS tem_rede_hospitalar
FROM (
    SELECT m.* REPLACE ({strip_whitespace_sql("m.municipio")} AS municipio),
           coalesce(p.populacao, 0) AS populacao, p.ano,
           coalesce(b.leitos_existentes, 0) AS leitos_existentes,
           coalesce(b.leitos_sus, 0) AS leitos_sus
    FROM ibge_municipios AS m
    LEFT JOIN ibge_populacao AS p ON p.codigo = m.codigo
    LEFT JOIN cnes_leitos AS b ON b.codigo = m.codigo
)"""

MONTHLY_FACT = f"""
WITH admissions AS (
    SELECT codigo, {ISO_PERIOD} AS month, {_MAX_ADMISSIONS} AS admitted
    FROM sih_internacoes_mes WHERE codigo <> '' GROUP BY ALL
), amounts AS (
    SELECT codigo, {ISO_PERIOD} AS month, max(valor_total) AS amount
    FROM sih_valor_mes WHERE codigo <> '' GROUP BY ALL
), stays AS (
    SELECT codigo, {ISO_PERIOD} AS month, max(media_permanencia) AS stay
    FROM sih_permanencia_mes WHERE codigo <> '' GROUP BY ALL
)
SELECT codigo, month AS periodo, coalesce(admitted, 0) AS internacoes,
       coalesce(amount, 0) AS valor_total, coalesce(stay, 0) AS media_permanencia,
       {_MONTHLY_COST} AS custo_medio_internacao
FROM admissions FULL JOIN amounts USING (codigo, month) FULL JOIN stays USING (codigo, month)"""

DIAGNOSIS_FACT = f"""
SELECT codigo, codigo_capitulo, coalesce(rotulo, codigo_capitulo) AS capitulo_cid10, internacoes
FROM (
    SELECT codigo, {strip_whitespace_sql("capitulo_cid10")} AS codigo_capitulo, {_MAX_ADMISSIONS} AS internacoes
    FROM sih_cid_capitulo GROUP BY ALL
) LEFT JOIN vocabulario ON lista = 'capitulo' AND chave = codigo_capitulo
WHERE codigo <> '' AND lower(codigo_capitulo) NOT IN ('', 'total', 'nan') AND internacoes > 0"""

STATE_MONTH_FACT = f"""
SELECT min(codigo) AS codigo, uf, month AS periodo, coalesce({_MAX_ADMISSIONS}, 0) AS internacoes
FROM (SELECT *, {ISO_PERIOD} AS month FROM sih_uf_mes WHERE uf <> '') GROUP BY uf, month"""

DOMINANT_DIAGNOSIS = f"""
SELECT codigo, codigo_capitulo, capitulo_cid10 AS perfil_dominante, internacoes
FROM ({DIAGNOSIS_FACT})
QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY internacoes DESC, codigo_capitulo) = 1"""


def _annual_totals_sql(fact_sql: str) -> str:
    return f"""
    SELECT codigo, sum(internacoes)::BIGINT AS admitted, sum(valor_total) AS amount,
           {to_cents("sum(media_permanencia)")} AS stay_cents, count(*) AS months,
           coalesce(sum(internacoes) FILTER (from_end <= 3), 0)::BIGINT AS late,
           coalesce(sum(internacoes) FILTER (from_start <= 3), 0)::BIGINT AS early
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY periodo) AS from_start,
               dense_rank() OVER (ORDER BY periodo DESC) AS from_end
        FROM ({fact_sql})
    ) GROUP BY codigo"""


def _annual_rollup_sql(fact_sql: str) -> str:
    return f"""
    SELECT codigo, admitted AS internacoes_12m, amount AS valor_total_12m,
           {ratio_half_even("stay_cents", "months * 100", 2)} AS media_permanencia,
           late AS internacoes_ult_trim, early AS internacoes_prim_trim,
           if(early > 0, {ratio_half_even("(late - early) * 100", "early", 1)}, NULL)
               AS variacao_trimestral_pct
    FROM ({_annual_totals_sql(fact_sql)})"""


def build_indicators_sql(fact_sql: str) -> str:
    """Build the indicator query over `fact_sql`, which must have the monthly fact's schema."""
    bed_days = f"internacoes_12m * {to_cents('media_permanencia')}"
    cost_per_admission = ratio_half_even(
        to_cents("valor_total_12m"), "internacoes_12m * 100", 2
    )
    return f"""
    SELECT *,
        if(populacao > 0, {ratio_half_even("internacoes_12m * 1000", "populacao", 2)}, 0)
            AS internacoes_mil_hab,
        if(leitos_sus > 0, {ratio_half_even("internacoes_12m", "leitos_sus", 1)}, NULL) AS giro_leito_ano,
        if(leitos_sus > 0, {ratio_half_even(bed_days, "leitos_sus * 365", 1)}, NULL)
            AS ocupacao_estimada_pct,
        if(internacoes_12m > 0, {cost_per_admission}, 0) AS custo_medio_internacao,
        CASE WHEN internacoes_12m = 0 THEN 'Sem internações'
             WHEN media_permanencia >= 20 THEN 'Longa permanência'
             WHEN media_permanencia >= 8 THEN 'Permanência elevada'
             ELSE 'Agudos' END AS perfil_permanencia,
        CASE WHEN internacoes_12m = 0 OR media_permanencia >= 20 THEN 'Não aplicável'
             WHEN ocupacao_estimada_pct IS NULL THEN 'Sem leitos SUS'
             WHEN ocupacao_estimada_pct >= 100 THEN 'Crítico'
             WHEN ocupacao_estimada_pct >= 85 THEN 'Atenção'
             ELSE 'Adequado' END AS alerta_capacidade
    FROM (
        SELECT d.*, coalesce(r.internacoes_12m, 0) AS internacoes_12m,
               coalesce(r.valor_total_12m, 0) AS valor_total_12m,
               coalesce(r.media_permanencia, 0) AS media_permanencia,
               internacoes_ult_trim, internacoes_prim_trim, variacao_trimestral_pct,
               perfil_dominante
        FROM ({MUNICIPALITY_DIMENSION}) AS d
        LEFT JOIN ({_annual_rollup_sql(fact_sql)}) AS r USING (codigo)
        LEFT JOIN ({DOMINANT_DIAGNOSIS}) USING (codigo)
    )"""


ANNUAL_ROLLUP = _annual_rollup_sql(MONTHLY_FACT)

MUNICIPALITY_INDICATORS = build_indicators_sql(MONTHLY_FACT)

MUNICIPALITY_INDICATORS_VIEW = f"""
SELECT codigo, municipio, regiao_imediata, regiao_intermediaria, populacao, leitos_existentes,
    leitos_sus, leitos_sus_10k_hab, admitted AS internacoes_12m, amount AS valor_total_12m,
    {ratio_half_away("stay_cents", "months * 100", 2)} AS media_permanencia, perfil_dominante,
    if(populacao > 0, {ratio_half_away("admitted * 1000", "populacao", 2)}, NULL) AS internacoes_mil_hab,
    if(leitos_sus > 0, {ratio_half_away("admitted", "leitos_sus", 1)}, NULL) AS giro_leito_ano,
    if(leitos_sus > 0, {ratio_half_away("admitted * stay_cents", "leitos_sus * 365 * months", 1)}, NULL)
        AS ocupacao_estimada_pct,
    if(admitted > 0, {ratio_half_away(to_cents("amount"), "admitted * 100", 2)}, NULL)
        AS custo_medio_internacao,
    if(early > 0, {ratio_half_away("(late - early) * 100", "early", 1)}, NULL) AS variacao_trimestral_pct,
    CASE WHEN admitted = 0 THEN 'Sem internações'
         WHEN stay_cents >= 2000 * months THEN 'Longa permanência'
         WHEN stay_cents >= 800 * months THEN 'Permanência elevada'
         ELSE 'Agudos' END AS perfil_permanencia,
    CASE WHEN admitted = 0 OR stay_cents >= 2000 * months THEN 'Não aplicável'
         WHEN leitos_sus <= 0 THEN 'Sem leitos SUS'
         WHEN admitted * stay_cents >= 100 * leitos_sus * 365 * months THEN 'Crítico'
         WHEN admitted * stay_cents >= 85 * leitos_sus * 365 * months THEN 'Atenção'
         ELSE 'Adequado' END AS alerta_capacidade
FROM (
    SELECT * REPLACE (coalesce(admitted, 0) AS admitted, coalesce(amount, 0) AS amount,
                      coalesce(stay_cents, 0) AS stay_cents, coalesce(months, 1) AS months)
    FROM ({MUNICIPALITY_DIMENSION})
    LEFT JOIN ({_annual_totals_sql(MONTHLY_FACT)}) USING (codigo)
    LEFT JOIN ({DOMINANT_DIAGNOSIS}) USING (codigo)
)"""

PRIORITY_MUNICIPALITIES = ranked(
    f"""SELECT *, alerta_capacidade IN ('Crítico', 'Atenção') AS alerted
        FROM ({MUNICIPALITY_INDICATORS})""",
    "codigo, if(alerted, 'alerta', 'volume') AS motivo, internacoes_12m",
    order="alerted DESC, if(alerted, 0, internacoes_12m) DESC, codigo",
    count=45,
)

WAREHOUSE_REFRESH = " UNION ALL ".join(
    f"""SELECT '{name}' AS tabela, count(*) AS registros, count(DISTINCT codigo) AS codigos,
               sum({admissions_col})::BIGINT AS internacoes, sum({amount_col})::DECIMAL(26,2) AS valor_total
        FROM ({table_sql})"""
    for name, table_sql, admissions_col, amount_col in (
        ("dim_municipio", MUNICIPALITY_DIMENSION, "NULL", "NULL"),
        ("fato_internacao_mes", MONTHLY_FACT, "internacoes", "valor_total"),
        ("fato_cid_capitulo", DIAGNOSIS_FACT, "internacoes", "NULL"),
        ("fato_uf_mes", STATE_MONTH_FACT, "internacoes", "NULL"),
        (
            "mv_indicadores_municipio",
            MUNICIPALITY_INDICATORS,
            "internacoes_12m",
            "valor_total_12m",
        ),
    )
)

MONTHLY_FACT_REVISION_MERGE = f"""
WITH stored AS ({MONTHLY_FACT}), changes AS (
    SELECT * FROM ({CSV_BULK_LOAD}) WHERE motivo IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY codigo, periodo ORDER BY arquivo_id DESC, linha DESC) = 1
), merged AS (
    SELECT codigo, periodo, internacoes, valor_total, media_permanencia, 'mantido' AS origem
    FROM stored ANTI JOIN changes USING (codigo, periodo)
    UNION ALL
    SELECT codigo, periodo, coalesce(c.internacoes, 0), coalesce(c.valor_total, 0),
           coalesce(c.media_permanencia, 0), if(s.internacoes IS NULL, 'inserido', 'atualizado')
    FROM changes AS c LEFT JOIN stored AS s USING (codigo, periodo)
)
SELECT * EXCLUDE (origem), {_MONTHLY_COST} AS custo_medio_internacao, origem
FROM merged QUALIFY dense_rank() OVER (ORDER BY periodo DESC) <= 12"""

ALERT_CHANGES_AFTER_REVISION = f"""
SELECT codigo, old.municipio,
       old.alerta_capacidade AS alerta_antes, new.alerta_capacidade AS alerta_depois,
       old.ocupacao_estimada_pct AS ocupacao_antes, new.ocupacao_estimada_pct AS ocupacao_depois,
       alerta_depois IN ('Crítico', 'Atenção') AND alerta_antes NOT IN ('Crítico', 'Atenção')
           AS notificar
FROM ({MUNICIPALITY_INDICATORS}) AS old
JOIN ({build_indicators_sql(MONTHLY_FACT_REVISION_MERGE)}) AS new USING (codigo)
WHERE alerta_antes <> alerta_depois"""
