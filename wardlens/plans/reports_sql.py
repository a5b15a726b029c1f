"""DuckDB cross-check SQL for `reports`."""

from wardlens.plans.arithmetic_sql import (
    to_cents,
    ratio_half_away,
    ratio_half_even,
    ranked,
)
from wardlens.plans.facilities_sql import FACILITY_FLATTEN
from wardlens.plans.modelling_sql import CRITICALITY_RANKING, DEMAND_TRENDS
from wardlens.plans.star_schema_sql import (
    DIAGNOSIS_FACT,
    MONTHLY_FACT,
    MUNICIPALITY_INDICATORS_VIEW,
    STATE_MONTH_FACT,
)

_YEARLY_CENTS = to_cents("sum(valor_total_12m)")

MONTHLY_SERIES = f"""
SELECT periodo, sum(internacoes)::BIGINT AS internacoes, sum(valor_total) AS valor_total,
       {ratio_half_away(to_cents("sum(valor_total)"), "sum(internacoes) * 100", 2)} AS custo_medio
FROM ({MONTHLY_FACT}) GROUP BY periodo"""

DIAGNOSIS_SHARE = f"""
SELECT capitulo_cid10, sum(internacoes)::BIGINT AS internacoes,
       {ratio_half_away("100 * sum(internacoes)", "sum(sum(internacoes)) OVER ()", 1)} AS participacao_pct
FROM ({DIAGNOSIS_FACT}) GROUP BY capitulo_cid10"""

STATE_RANKING = f"""
SELECT row_number() OVER (ORDER BY internacoes DESC, uf)::INT AS posicao, *,
       (sum(internacoes) OVER ())::BIGINT AS total_nacional,
       {ratio_half_even("100 * internacoes", "total_nacional", 1)} AS participacao_pct
FROM (SELECT uf, sum(internacoes)::BIGINT AS internacoes FROM ({STATE_MONTH_FACT}) GROUP BY uf)"""

NETWORK_CAPACITY = f"""
SELECT codigo, municipio, regiao_intermediaria, populacao, leitos_sus, ocupacao_estimada_pct,
       alerta_capacidade, count(codigo_cnes) AS estabelecimentos_hospitalares,
       coalesce(sum(tem_centro_cirurgico), 0)::BIGINT AS unidades_com_centro_cirurgico,
       coalesce(sum(tem_centro_obstetrico), 0)::BIGINT AS unidades_com_centro_obstetrico,
       coalesce(sum(tem_centro_neonatal), 0)::BIGINT AS unidades_com_centro_neonatal
FROM ({MUNICIPALITY_INDICATORS_VIEW}) LEFT JOIN ({FACILITY_FLATTEN}) USING (codigo) GROUP BY ALL"""

REGIONAL_PANEL = f"""
SELECT regiao_intermediaria AS regiao, count(*) AS municipios, sum(populacao)::BIGINT AS populacao,
       sum(leitos_sus)::BIGINT AS leitos_sus, sum(internacoes_12m)::BIGINT AS internacoes_12m,
       {ratio_half_away(_YEARLY_CENTS, "100_000_000", 1)} AS recurso_milhoes,
       {ratio_half_away(_YEARLY_CENTS, "sum(internacoes_12m) * 100", 2)} AS custo_medio,
       {ratio_half_away("sum(leitos_sus) * 10000", "sum(populacao)", 2)} AS leitos_10k_hab,
       count(*) FILTER (alerta_capacidade = 'Crítico') AS municipios_criticos,
       count(*) FILTER (alerta_capacidade = 'Atenção') AS municipios_atencao
FROM ({MUNICIPALITY_INDICATORS_VIEW}) WHERE regiao_intermediaria <> '' GROUP BY regiao"""

CONTROL_TOTALS = f"""
WITH fact AS ({MONTHLY_FACT})
SELECT count(*) AS municipios, sum(internacoes_12m)::BIGINT AS internacoes_12m,
       {ratio_half_away(_YEARLY_CENTS, "100_000_000_000", 2)} AS recurso_bilhoes,
       sum(leitos_sus)::BIGINT AS leitos_sus,
       count(*) FILTER (alerta_capacidade = 'Crítico') AS criticos,
       count(*) FILTER (alerta_capacidade = 'Atenção') AS atencao,
       (SELECT sum(internacoes)::BIGINT FROM fact) AS internacoes_fato,
       (SELECT sum(valor_total) FROM fact) AS recurso_executado
FROM ({MUNICIPALITY_INDICATORS_VIEW})"""

Q1_OVER_CAPACITY = ranked(
    MUNICIPALITY_INDICATORS_VIEW,
    "codigo, municipio, leitos_sus, internacoes_12m, ocupacao_estimada_pct",
    where="alerta_capacidade = 'Crítico'",
    order="ocupacao_estimada_pct DESC, codigo",
    count=10,
)

Q2_TOP_DIAGNOSES = ranked(
    DIAGNOSIS_SHARE,
    r"""capitulo_cid10,
        left(regexp_replace(capitulo_cid10, '^.*?\. ', '', 's'), 44) AS rotulo_curto,
        internacoes, participacao_pct,
        round(sum(participacao_pct) OVER (ORDER BY internacoes DESC, capitulo_cid10), 1)
            AS acumulado_pct""",
    order="internacoes DESC, capitulo_cid10",
    count=6,
)

Q3_FASTEST_GROWTH = ranked(
    DEMAND_TRENDS,
    "codigo, municipio, internacoes_12m, variacao_anualizada_pct, r2",
    where="variacao_anualizada_pct > 0 AND r2 >= 0.4",
    order="variacao_anualizada_pct DESC, codigo",
    count=8,
)

Q4_BED_SCARCITY = ranked(
    MUNICIPALITY_INDICATORS_VIEW,
    "codigo, municipio, populacao, leitos_sus, leitos_sus_10k_hab, ocupacao_estimada_pct",
    where="leitos_sus > 0 AND populacao >= 100000 AND perfil_permanencia <> 'Longa permanência'",
    order="leitos_sus_10k_hab, codigo",
    count=8,
)

Q5_HIGHEST_COST = ranked(
    MUNICIPALITY_INDICATORS_VIEW,
    f"""codigo, municipio, internacoes_12m,
        {ratio_half_away(to_cents("valor_total_12m"), "100_000_000", 1)} AS recurso_milhoes,
        custo_medio_internacao""",
    where="internacoes_12m >= 2000",
    order="custo_medio_internacao DESC, codigo",
    count=8,
)

Q6_CRITICAL_REGIONS = ranked(
    REGIONAL_PANEL,
    "regiao, municipios, municipios_criticos, municipios_atencao, leitos_10k_hab, internacoes_12m",
    order="municipios_criticos DESC, internacoes_12m DESC, regiao",
    count=10,
)

Q8_ALERTED_INFRASTRUCTURE = ranked(
    NETWORK_CAPACITY,
    """codigo, municipio, leitos_sus, ocupacao_estimada_pct, estabelecimentos_hospitalares,
       unidades_com_centro_cirurgico, unidades_com_centro_obstetrico""",
    where="alerta_capacidade IN ('Crítico', 'Atenção')",
    order="ocupacao_estimada_pct DESC, codigo",
    count=15,
)

TOP_CRITICALITY = f"""
SELECT posicao, codigo, municipio, indice_criticidade, ocupacao_estimada_pct, alerta_capacidade
FROM ({CRITICALITY_RANKING}) WHERE posicao <= 15"""

TOP_GROWTH_UNFILTERED = ranked(
    DEMAND_TRENDS,
    "codigo, municipio, variacao_mensal_pct, variacao_anualizada_pct, r2",
    order="variacao_mensal_pct DESC, codigo",
    count=12,
)
