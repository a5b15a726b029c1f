"""Top-N queries that answer health managers' business questions.

Every sort order ends with a unique key, so tie-breaking never depends on partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens import rules
from wardlens.functions.text import short_chapter_label
from wardlens.operators.indicators import filter_active_municipalities, is_alerted
from wardlens.operators.ranking import top_n
from wardlens.operators.views import sql_ratio


def over_capacity(indicators: DataFrame, count: int = 10) -> DataFrame:
    """Return the critical municipalities with the highest occupancy."""
    critical = indicators.filter(F.col("alerta_capacidade") == rules.CRITICAL).select(
        "codigo", "municipio", "leitos_sus", "internacoes_12m", "ocupacao_estimada_pct"
    )
    return top_n(critical, count, F.desc("ocupacao_estimada_pct"), "codigo")


def top_diagnoses(diagnosis_shares: DataFrame, count: int = 6) -> DataFrame:
    """Return the top diagnoses by admissions. `acumulado_pct` accumulates the rounded shares."""
    cumulative_share = (
        "sum(cast(participacao_pct AS decimal(4,1))) OVER (ORDER BY posicao)"
    )
    return top_n(
        diagnosis_shares, count, F.desc("internacoes"), "capitulo_cid10"
    ).select(
        "posicao",
        "capitulo_cid10",
        short_chapter_label(F.col("capitulo_cid10")).alias("rotulo_curto"),
        "internacoes",
        "participacao_pct",
        F.expr(f"double({cumulative_share}) AS acumulado_pct"),
    )


def fastest_growth(
    trends: DataFrame, count: int = 8, min_admissions: int = 600, min_r2: float = 0.4
) -> DataFrame:
    """Return the municipalities with the fastest admissions growth, dropping poor fits as noise."""
    growing = trends.filter(
        f"internacoes_12m >= {min_admissions} AND variacao_anualizada_pct > 0 AND r2 >= {min_r2}"
    ).select("codigo", "municipio", "internacoes_12m", "variacao_anualizada_pct", "r2")
    return top_n(growing, count, F.desc("variacao_anualizada_pct"), "codigo")


def steepest_trends(trends: DataFrame, count: int = 12) -> DataFrame:
    """Return the steepest demand trends, regardless of goodness of fit."""
    growth_rates = trends.select(
        "codigo", "municipio", "variacao_mensal_pct", "variacao_anualizada_pct", "r2"
    )
    return top_n(growth_rates, count, F.desc("variacao_mensal_pct"), "codigo")


def bed_scarcity(
    indicators: DataFrame, count: int = 8, min_population: int = 100_000
) -> DataFrame:
    """Return the large acute-care municipalities with the fewest public beds per capita."""
    large_municipalities = indicators.filter(
        f"leitos_sus > 0 AND populacao >= {min_population}"
        f" AND perfil_permanencia != '{rules.LONG_STAY}'"
    ).select(
        "codigo",
        "municipio",
        "populacao",
        "leitos_sus",
        "leitos_sus_10k_hab",
        "ocupacao_estimada_pct",
    )
    return top_n(large_municipalities, count, "leitos_sus_10k_hab", "codigo")


def highest_cost(
    indicators: DataFrame, count: int = 8, min_admissions: int = 2000
) -> DataFrame:
    """Return the high-volume municipalities with the highest average cost per admission."""
    high_volume = indicators.filter(f"internacoes_12m >= {min_admissions}").select(
        "codigo",
        "municipio",
        "internacoes_12m",
        sql_ratio("valor_total_12m", "1000000", 1).alias("recurso_milhoes"),
        "custo_medio_internacao",
    )
    return top_n(high_volume, count, F.desc("custo_medio_internacao"), "codigo")


def critical_regions(panel: DataFrame, count: int = 10) -> DataFrame:
    """Return the regions with the most municipalities at the critical alert level."""
    regions = panel.select(
        "regiao",
        "municipios",
        "municipios_criticos",
        "municipios_atencao",
        "leitos_10k_hab",
        "internacoes_12m",
    )
    return top_n(
        regions,
        count,
        F.desc("municipios_criticos"),
        F.desc("internacoes_12m"),
        "regiao",
    )


def alerted_infrastructure(network: DataFrame, count: int = 15) -> DataFrame:
    """Return facility counts for the alerted municipalities with the highest occupancy."""
    alerted = network.filter(is_alerted()).select(
        "codigo",
        "municipio",
        "leitos_sus",
        "ocupacao_estimada_pct",
        "estabelecimentos_hospitalares",
        "unidades_com_centro_cirurgico",
        "unidades_com_centro_obstetrico",
    )
    return top_n(alerted, count, F.desc("ocupacao_estimada_pct"), "codigo")


def most_critical(scored: DataFrame, count: int = 15) -> DataFrame:
    """Return the municipalities with the highest criticality index, avoiding a full sort."""
    scores = scored.select(
        "codigo",
        "municipio",
        "indice_criticidade",
        "ocupacao_estimada_pct",
        "alerta_capacidade",
    )
    top_ranked = top_n(scores, count, F.desc("indice_criticidade"), "codigo")
    return top_ranked.withColumn("posicao", F.col("posicao").cast("bigint"))


def longest_stay(indicators: DataFrame, count: int = 6) -> DataFrame:
    """Return the active municipalities with the longest mean stay (long-stay hospital sites)."""
    active = filter_active_municipalities(indicators).select(
        "codigo",
        "municipio",
        "populacao",
        "leitos_sus",
        "internacoes_12m",
        "media_permanencia",
        "ocupacao_estimada_pct",
    )
    return top_n(active, count, F.desc("media_permanencia"), "codigo")
