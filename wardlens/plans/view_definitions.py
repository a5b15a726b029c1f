"""Spark SQL definitions of the published views over the stored star schema and facility documents.

Persistent catalog views must be defined in SQL. These return the same rows as the equivalent
DataFrame operators and reflect any reload of the underlying tables.
"""

from wardlens import rules
from wardlens.functions.numbers import SCIENTIFIC_NUMBER_PATTERN, Rounding, ratio_sql
from wardlens.operators.indicators import QUARTER_MONTHS
from wardlens.operators.views import CENTRES
from wardlens.rules import Thresholds
from wardlens.sources.registry import FACILITY_KEY, FACILITY_FIELDS


def build_view_definitions(thresholds: Thresholds = Thresholds()) -> dict[str, str]:
    """Return each view's SQL keyed by view name, in dependency order."""
    return {
        "mv_indicadores_municipio": _indicators_view_sql(thresholds),
        "vw_cnes_estabelecimentos": _facilities_view_sql(),
        "vw_serie_estado": f"""
            SELECT periodo, sum(internacoes) AS internacoes, sum(valor_total) AS valor_total,
                   {_ratio_sql("sum(valor_total)", "sum(internacoes)", 2)} AS custo_medio
            FROM fato_internacao_mes GROUP BY periodo""",
        "vw_perfil_assistencial": f"""
            SELECT capitulo_cid10, internacoes,
                   {_ratio_sql("internacoes", "total", 1, per=100)} AS participacao_pct
            FROM (SELECT *, sum(internacoes) OVER () AS total
                  FROM (SELECT capitulo_cid10, sum(internacoes) AS internacoes
                        FROM fato_cid_capitulo GROUP BY capitulo_cid10))""",
        "vw_capacidade_rede": _network_capacity_view_sql(),
        "vw_painel_regional": f"""
            SELECT regiao_intermediaria AS regiao, count(*) AS municipios,
                   sum(populacao) AS populacao, sum(leitos_sus) AS leitos_sus,
                   sum(internacoes_12m) AS internacoes_12m,
                   {_ratio_sql("sum(valor_total_12m)", "1000000", 1)} AS recurso_milhoes,
                   {_ratio_sql("sum(valor_total_12m)", "sum(internacoes_12m)", 2)} AS custo_medio,
                   {_ratio_sql("sum(leitos_sus)", "sum(populacao)", 2, per=10_000)} AS leitos_10k_hab,
                   count_if(alerta_capacidade = '{rules.CRITICAL}') AS municipios_criticos,
                   count_if(alerta_capacidade = '{rules.ATTENTION}') AS municipios_atencao
            FROM mv_indicadores_municipio WHERE regiao_intermediaria != ''
            GROUP BY regiao_intermediaria""",
    }


def _ratio_sql(
    numerator: str,
    denominator: str,
    digits: int,
    per: int = 1,
    rounding: Rounding = Rounding.HALF_AWAY,
) -> str:
    return ratio_sql(numerator, denominator, digits, per, rounding)


def _nullable_ratio_sql(
    numerator: str, denominator: str, digits: int, **options
) -> str:
    return f"if({denominator} > 0, {_ratio_sql(numerator, denominator, digits, **options)}, NULL)"


def _indicators_view_sql(thresholds: Thresholds) -> str:
    def quarter_flag_sql(flag_col: str, direction: str) -> str:
        # Group by the join key only, so Spark can prune the join and scan if the flag is unused.
        return f"""(SELECT periodo, true AS {flag_col} FROM fato_internacao_mes GROUP BY periodo
                    ORDER BY periodo {direction} NULLS LAST LIMIT {QUARTER_MONTHS})"""

    occupancy_operands = (
        "internacoes_12m * stays",
        f"{thresholds.days_in_window}BD * leitos_sus * months",
    )
    return f"""
        WITH totals AS (
            SELECT codigo, sum(internacoes) AS admissions, sum(valor_total) AS amount,
                   sum(media_permanencia) AS summed_stays, count(*) AS counted_months,
                   sum(if(in_first, internacoes, 0)) AS first_quarter,
                   sum(if(in_last, internacoes, 0)) AS last_quarter
            FROM fato_internacao_mes
            LEFT JOIN {quarter_flag_sql("in_first", "ASC")} USING (periodo)
            LEFT JOIN {quarter_flag_sql("in_last", "DESC")} USING (periodo)
            GROUP BY codigo
        ), dominant AS (
            SELECT codigo,
                   min_by(capitulo_cid10, (-internacoes, codigo_capitulo)) AS perfil_dominante
            FROM fato_cid_capitulo GROUP BY codigo
        ), places AS (
            SELECT *, coalesce(admissions, 0) AS internacoes_12m,
                   cast(coalesce(amount, 0) AS decimal(26,2)) AS valor_total_12m,
                   coalesce(summed_stays, 0) AS stays, coalesce(counted_months, 1) AS months
            FROM dim_municipio LEFT JOIN totals USING (codigo) LEFT JOIN dominant USING (codigo)
        ), graded AS (
            SELECT *, {_ratio_sql("stays", "months", 2, rounding=Rounding.FLOOR)} AS stay,
                   {_nullable_ratio_sql(*occupancy_operands, 1, per=100, rounding=Rounding.FLOOR)} AS occupancy
            FROM places
        )
        SELECT codigo, municipio, regiao_imediata, regiao_intermediaria, populacao,
               leitos_existentes, leitos_sus, leitos_sus_10k_hab, internacoes_12m, valor_total_12m,
               {_ratio_sql("stays", "months", 2)} AS media_permanencia, perfil_dominante,
               {_nullable_ratio_sql("internacoes_12m", "populacao", 2, per=1000)} AS internacoes_mil_hab,
               {_nullable_ratio_sql("internacoes_12m", "leitos_sus", 1)} AS giro_leito_ano,
               {_nullable_ratio_sql(*occupancy_operands, 1, per=100)} AS ocupacao_estimada_pct,
               {_nullable_ratio_sql("valor_total_12m", "internacoes_12m", 2)} AS custo_medio_internacao,
               {_nullable_ratio_sql("last_quarter - first_quarter", "first_quarter", 1, per=100)}
                   AS variacao_trimestral_pct,
               CASE WHEN internacoes_12m = 0 THEN '{rules.NO_ADMISSIONS}'
                    WHEN stay >= {thresholds.long_stay} THEN '{rules.LONG_STAY}'
                    WHEN stay >= {thresholds.elevated_stay} THEN '{rules.ELEVATED_STAY}'
                    ELSE '{rules.ACUTE}' END AS perfil_permanencia,
               CASE WHEN internacoes_12m = 0 OR stay >= {thresholds.long_stay}
                        THEN '{rules.NOT_APPLICABLE}'
                    WHEN occupancy IS NULL THEN '{rules.NO_PUBLIC_BEDS}'
                    WHEN occupancy >= {thresholds.critical_occupancy} THEN '{rules.CRITICAL}'
                    WHEN occupancy >= {thresholds.attention_occupancy} THEN '{rules.ATTENTION}'
                    ELSE '{rules.ADEQUATE}' END AS alerta_capacidade
        FROM graded"""


def _facilities_view_sql() -> str:
    def cast_field_sql(key: str, field_type: str) -> str:
        as_double = f"try_cast({key} AS double)"
        is_finite = f"{key} RLIKE r'{SCIENTIFIC_NUMBER_PATTERN}' AND abs({as_double}) < double('inf')"
        bigint_from_double = f"if({is_finite} AND {as_double} % 1 = 0, try_cast({as_double} AS bigint), NULL)"
        as_bigint = f"coalesce(try_cast({key} AS bigint), {bigint_from_double})"
        conversions = {
            "text": key,
            "int": f"try_cast({as_bigint} AS int)",
            "digits": f"string({as_bigint})",
            "double": f"if({is_finite}, {as_double}, NULL)",
        }
        return conversions[field_type]

    json_keys = tuple(key for key, _ in FACILITY_FIELDS.values())
    columns = ", ".join(
        f"{cast_field_sql(*field)} AS {name}" for name, field in FACILITY_FIELDS.items()
    )
    return f"""
        SELECT {FACILITY_KEY}, {columns} FROM cnes_estabelecimentos
        LATERAL VIEW json_tuple(documento, {", ".join(map(repr, json_keys))}) AS {", ".join(json_keys)}"""


def _network_capacity_view_sql() -> str:
    count_exprs = {"estabelecimentos_hospitalares": "count(*)"}
    count_exprs |= {
        f"unidades_com_{centre}": f"sum(tem_{centre})" for centre in CENTRES
    }
    return f"""
        SELECT codigo, municipio, regiao_intermediaria, populacao, leitos_sus,
               ocupacao_estimada_pct, alerta_capacidade,
               {", ".join(f"coalesce({name}, 0) AS {name}" for name in count_exprs)}
        FROM mv_indicadores_municipio
        LEFT JOIN (SELECT codigo, {", ".join(f"{sql} AS {name}" for name, sql in count_exprs.items())}
                   FROM vw_cnes_estabelecimentos GROUP BY codigo) USING (codigo)"""
