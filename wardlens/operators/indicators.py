"""Demand, bed turnover, occupancy, cost and alert indicators per municipality.

The indicators have two definitions that share the same derivation logic. The *table* definition
feeds the models and the dashboard; the *view* definition feeds SQL users and the business questions.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens import rules
from wardlens.functions.numbers import Rounding, exact_ratio, positive_ratio
from wardlens.operators.months import first_months, last_months
from wardlens.operators.ranking import first_per_key, top_n
from wardlens.rules import Thresholds

QUARTER_MONTHS = 3

IS_ACTIVE = "leitos_sus > 0 AND internacoes_12m > 0"
IS_MODELLED = f"{IS_ACTIVE} AND perfil_permanencia != '{rules.LONG_STAY}'"


@dataclass(frozen=True)
class IndicatorDefinition:
    """Settings that differ between the table and view definitions of the indicators."""

    shown: Rounding
    """Rounding mode for output values."""
    classified: Rounding
    """Rounding mode applied to stay and occupancy before threshold comparison. Rounding down never
    crosses a threshold, so `FLOOR` is equivalent to classifying by the exact value."""
    mean_stay: tuple[str, str]
    """SQL numerator and denominator of the mean stay used to compute occupancy."""
    undefined_rate: float | None
    """Fallback value for demand when population is zero, and for cost when admissions are zero."""
    columns: tuple[str, ...]


TABLE_DEFINITION = IndicatorDefinition(
    shown=Rounding.HALF_EVEN,
    classified=Rounding.HALF_EVEN,
    mean_stay=("cast(media_permanencia AS decimal(12,2))", "1"),
    undefined_rate=0.0,
    columns=(
        "codigo",
        "codigo_ibge",
        "municipio",
        "regiao_imediata",
        "regiao_intermediaria",
        "mesorregiao",
        "populacao",
        "ano",
        "leitos_existentes",
        "leitos_sus",
        "leitos_sus_10k_hab",
        "tem_rede_hospitalar",
        "internacoes_12m",
        "valor_total_12m",
        "media_permanencia",
        "internacoes_ult_trim",
        "internacoes_prim_trim",
        "variacao_trimestral_pct",
        "perfil_dominante",
        "internacoes_mil_hab",
        "giro_leito_ano",
        "ocupacao_estimada_pct",
        "custo_medio_internacao",
        "perfil_permanencia",
        "alerta_capacidade",
    ),
)

VIEW_DEFINITION = IndicatorDefinition(
    shown=Rounding.HALF_AWAY,
    classified=Rounding.FLOOR,
    mean_stay=("coalesce(soma_permanencia, 0)", "coalesce(meses, 1)"),
    undefined_rate=None,
    columns=(
        "codigo",
        "municipio",
        "regiao_imediata",
        "regiao_intermediaria",
        "populacao",
        "leitos_existentes",
        "leitos_sus",
        "leitos_sus_10k_hab",
        "internacoes_12m",
        "valor_total_12m",
        "media_permanencia",
        "perfil_dominante",
        "internacoes_mil_hab",
        "giro_leito_ano",
        "ocupacao_estimada_pct",
        "custo_medio_internacao",
        "variacao_trimestral_pct",
        "perfil_permanencia",
        "alerta_capacidade",
    ),
)


def annual_rollup(fact: DataFrame) -> DataFrame:
    """Aggregate totals, unweighted mean stay and first-to-last-quarter change per municipality.

    Covers all months present in the fact table. The first and last quarters are determined from
    the whole table, not per municipality.
    """
    return _rollup(fact, Rounding.HALF_EVEN).drop("soma_permanencia", "meses")


def dominant_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """Return each municipality's top ICD-10 chapter by admissions; ties go to the smallest code."""
    top_chapters = first_per_key(
        diagnoses, ["codigo"], -F.col("internacoes"), "codigo_capitulo"
    )
    return top_chapters.withColumnRenamed("capitulo_cid10", "perfil_dominante")


def derive_indicators(
    dimension: DataFrame,
    fact: DataFrame,
    diagnoses: DataFrame | None = None,
    definition: IndicatorDefinition = TABLE_DEFINITION,
    thresholds: Thresholds = Thresholds(),
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute indicators for every municipality in the dimension, even those without admissions.

    Occupancy is an estimate: bed-days used (admissions times mean stay) over bed-days available.
    Facts are aggregated to one row per municipality before joining to avoid skew from hot keys.
    If `diagnoses` is None, `perfil_dominante` is omitted. `also` maps column names to additional
    aggregates of the fact table, which are computed in the same pass and appended.
    """
    also = also or {}
    output_columns = (*definition.columns, *also)
    ratio = partial(positive_ratio, rounding=definition.shown)
    rate = partial(ratio, otherwise=definition.undefined_rate)
    stay_numerator, stay_denominator = definition.mean_stay
    occupancy = partial(
        positive_ratio,
        f"internacoes_12m * {stay_numerator}",
        f"{thresholds.days_in_window}BD * leitos_sus * {stay_denominator}",
        digits=1,
        per=100,
    )
    totals = _rollup(fact, definition.shown, **also).withColumn(
        "_stay",
        exact_ratio("soma_permanencia", "meses", 2, rounding=definition.classified),
    )
    admissions = F.col("internacoes_12m")
    mean_stay = F.col("_stay")
    indicators = (
        dimension.join(totals, "codigo", "left")
        .fillna(0, ["internacoes_12m", "valor_total_12m", "media_permanencia"])
        .withColumns(
            {
                "internacoes_mil_hab": rate(
                    "internacoes_12m", "populacao", 2, per=1000
                ),
                "giro_leito_ano": ratio("internacoes_12m", "leitos_sus", 1),
                "ocupacao_estimada_pct": occupancy(rounding=definition.shown),
                "custo_medio_internacao": rate("valor_total_12m", "internacoes_12m", 2),
                "_occupancy": occupancy(rounding=definition.classified),
            }
        )
        .withColumns(
            {
                "perfil_permanencia": classify_stay_profile(
                    admissions, mean_stay, thresholds
                ),
                "alerta_capacidade": classify_capacity_alert(
                    admissions, mean_stay, F.col("_occupancy"), thresholds
                ),
            }
        )
    )
    if diagnoses is None:
        return indicators.selectExpr(
            *(name for name in output_columns if name != "perfil_dominante")
        )
    top_chapters = dominant_diagnosis(diagnoses).select("codigo", "perfil_dominante")
    return indicators.join(top_chapters, "codigo", "left").selectExpr(*output_columns)


def classify_stay_profile(
    admissions: Column, mean_stay: Column, thresholds: Thresholds = Thresholds()
) -> Column:
    """Classify mean stay to separate acute care from municipalities with long-stay hospitals."""
    return (
        F.when(admissions == 0, rules.NO_ADMISSIONS)
        .when(mean_stay >= thresholds.long_stay, rules.LONG_STAY)
        .when(mean_stay >= thresholds.elevated_stay, rules.ELEVATED_STAY)
        .otherwise(rules.ACUTE)
    )


def classify_capacity_alert(
    admissions: Column,
    mean_stay: Column,
    occupancy: Column,
    thresholds: Thresholds = Thresholds(),
) -> Column:
    """Map occupancy to an alert level. Long-stay hospitals are full by design and never alert."""
    return (
        F.when(
            (admissions == 0) | (mean_stay >= thresholds.long_stay),
            rules.NOT_APPLICABLE,
        )
        .when(occupancy.isNull(), rules.NO_PUBLIC_BEDS)
        .when(occupancy >= thresholds.critical_occupancy, rules.CRITICAL)
        .when(occupancy >= thresholds.attention_occupancy, rules.ATTENTION)
        .otherwise(rules.ADEQUATE)
    )


def is_alerted(column: str = "alerta_capacidade") -> Column:
    """Return a predicate that is true when the alert level in `column` requires action."""
    return F.col(column).isin(*rules.RAISED_ALERTS)


def count_alert(alert_level: str) -> Column:
    """Return an aggregate expression that counts municipalities with the given alert level."""
    return F.count_if(F.col("alerta_capacidade") == alert_level)


def filter_active_municipalities(indicators: DataFrame) -> DataFrame:
    """Return municipalities that have both public beds and admissions."""
    return indicators.filter(IS_ACTIVE)


def model_cohort(indicators: DataFrame) -> DataFrame:
    """Return active municipalities, excluding long-stay outliers that would dominate any model."""
    return indicators.filter(IS_MODELLED)


def cohort_membership(indicators: DataFrame) -> DataFrame:
    """Flag whether each municipality is active and modelled, with the first exclusion reason."""
    return indicators.selectExpr(
        "codigo",
        "municipio",
        f"{IS_ACTIVE} AS ativo",
        f"{IS_MODELLED} AS modelado",
        f"""CASE WHEN leitos_sus <= 0 THEN '{rules.NO_PUBLIC_BEDS}'
                 WHEN internacoes_12m <= 0 THEN '{rules.NO_ADMISSIONS}'
                 WHEN NOT ({IS_MODELLED}) THEN '{rules.LONG_STAY}' END AS motivo_exclusao""",
    )


def select_priority_municipalities(indicators: DataFrame, count: int = 45) -> DataFrame:
    """Select municipalities for facility data collection: alerted ones by code, then by volume."""
    reason = F.when(is_alerted(), "alerta").otherwise("volume")
    candidates = indicators.select("codigo", reason.alias("motivo"), "internacoes_12m")
    volume = F.expr("CASE WHEN motivo = 'volume' THEN internacoes_12m END")
    return top_n(candidates, count, volume.desc_nulls_first(), "codigo")


def _rollup(fact: DataFrame, rounding: Rounding, **also: Column) -> DataFrame:
    first_quarter = first_months(fact, QUARTER_MONTHS).selectExpr(
        "periodo", "true AS in_first"
    )
    last_quarter = last_months(fact, QUARTER_MONTHS).selectExpr(
        "periodo", "true AS in_last"
    )
    totals = (
        fact.join(F.broadcast(first_quarter), "periodo", "left")
        .join(F.broadcast(last_quarter), "periodo", "left")
        .groupBy("codigo")
        .agg(
            F.expr("sum(internacoes) AS internacoes_12m"),
            F.expr("cast(sum(valor_total) AS decimal(26,2)) AS valor_total_12m"),
            exact_ratio(
                "sum(media_permanencia)", "count(*)", 2, rounding=rounding
            ).alias("media_permanencia"),
            F.expr("sum(if(in_last, internacoes, 0)) AS internacoes_ult_trim"),
            F.expr("sum(if(in_first, internacoes, 0)) AS internacoes_prim_trim"),
            F.expr("sum(media_permanencia) AS soma_permanencia"),
            F.expr("count(*) AS meses"),
            *(aggregate.alias(name) for name, aggregate in also.items()),
        )
    )
    delta_sql = "internacoes_ult_trim - internacoes_prim_trim"
    change_pct = positive_ratio(
        delta_sql, "internacoes_prim_trim", 1, per=100, rounding=rounding
    )
    return totals.withColumn("variacao_trimestral_pct", change_pct)
