"""Analytic views over the star schema and the indicators."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens import rules
from wardlens.functions.numbers import Rounding, exact_ratio
from wardlens.operators.indicators import count_alert

# Metrics exposed to SQL users round half away from zero to match SQL rounding.
sql_ratio = partial(exact_ratio, rounding=Rounding.HALF_AWAY)

CENTRES = ("centro_cirurgico", "centro_obstetrico", "centro_neonatal")

# Facility columns required by `network_capacity`.
NETWORK_FIELDS = ("codigo", *(f"tem_{centre}" for centre in CENTRES))


def combine_summary_rows(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a cross join."""
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def monthly_series(fact: DataFrame) -> DataFrame:
    """Aggregate statewide admissions, spending and average cost by month."""
    return fact.groupBy("periodo").agg(
        F.sum("internacoes").alias("internacoes"),
        F.sum("valor_total").alias("valor_total"),
        sql_ratio("sum(valor_total)", "sum(internacoes)", 2).alias("custo_medio"),
    )


def diagnosis_share(diagnoses: DataFrame) -> DataFrame:
    """Return admissions per ICD-10 chapter and each chapter's share of the total.

    The unpartitioned window only processes one row per chapter.
    """
    chapter_totals = diagnoses.groupBy("capitulo_cid10").agg(
        F.sum("internacoes").alias("internacoes")
    )
    return (
        chapter_totals.selectExpr("*", "sum(internacoes) OVER () AS total")
        .withColumn("participacao_pct", sql_ratio("internacoes", "total", 1, per=100))
        .drop("total")
    )


def state_ranking(state_fact: DataFrame) -> DataFrame:
    """Rank all states by admissions and add their share of the national total.

    The unpartitioned windows only process one row per state.
    """
    state_totals = state_fact.groupBy("uf").agg(
        F.sum("internacoes").alias("internacoes")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("internacoes"), "uf"))
    return state_totals.select(
        rank.alias("posicao"), "*", F.expr("sum(internacoes) OVER () AS total_nacional")
    ).withColumn(
        "participacao_pct", exact_ratio("internacoes", "total_nacional", 1, per=100)
    )


def network_capacity(indicators: DataFrame, facilities: DataFrame) -> DataFrame:
    """Join each municipality's beds and occupancy to its facility and centre counts.

    Facilities are aggregated before the join, so the capital's many rows do not skew it.
    """
    facility_counts = facilities.groupBy("codigo").agg(
        F.count("*").alias("estabelecimentos_hospitalares"),
        *(F.sum(f"tem_{centre}").alias(f"unidades_com_{centre}") for centre in CENTRES),
    )
    capacity = indicators.select(
        "codigo",
        "municipio",
        "regiao_intermediaria",
        "populacao",
        "leitos_sus",
        "ocupacao_estimada_pct",
        "alerta_capacidade",
    )
    return capacity.join(facility_counts, "codigo", "left").fillna(
        0, facility_counts.columns[1:]
    )


def regional_panel(indicators: DataFrame) -> DataFrame:
    """Aggregate supply, demand, spending and alerts by intermediate region.

    Rates are computed as ratios of sums.
    """
    return (
        indicators.filter("regiao_intermediaria != ''")
        .groupBy(F.col("regiao_intermediaria").alias("regiao"))
        .agg(
            F.count("*").alias("municipios"),
            *(
                F.sum(name).alias(name)
                for name in ("populacao", "leitos_sus", "internacoes_12m")
            ),
            sql_ratio("sum(valor_total_12m)", "1000000", 1).alias("recurso_milhoes"),
            sql_ratio("sum(valor_total_12m)", "sum(internacoes_12m)", 2).alias(
                "custo_medio"
            ),
            sql_ratio("sum(leitos_sus)", "sum(populacao)", 2, per=10_000).alias(
                "leitos_10k_hab"
            ),
            count_alert(rules.CRITICAL).alias("municipios_criticos"),
            count_alert(rules.ATTENTION).alias("municipios_atencao"),
        )
    )


def control_totals(indicators: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute the control totals used to reconcile the loaded warehouse with the dashboard."""
    indicator_totals = indicators.agg(
        F.count("*").alias("municipios"),
        F.sum("internacoes_12m").alias("internacoes_12m"),
        sql_ratio("sum(valor_total_12m)", "1000000000", 2).alias("recurso_bilhoes"),
        F.sum("leitos_sus").alias("leitos_sus"),
        count_alert(rules.CRITICAL).alias("criticos"),
        count_alert(rules.ATTENTION).alias("atencao"),
    )
    fact_totals = fact.selectExpr(
        "sum(internacoes) AS internacoes_fato", "sum(valor_total) AS recurso_executado"
    )
    return combine_summary_rows(indicator_totals, fact_totals)
