"""Build the dashboard datasets.

The payload is one small summary document plus three collections with one document per municipality,
so no single task becomes a bottleneck as the number of municipalities grows.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens import rules
from wardlens.functions.text import contains_normalized
from wardlens.operators import views
from wardlens.operators.indicators import count_alert
from wardlens.operators.ranking import number_rows, top_n_per_key

# Public data sources credited in the payload.
SOURCES = (
    "SIH/SUS: internações hospitalares",
    "CNES: leitos e estabelecimentos",
    "IBGE: território e população",
)

MUNICIPALITY_COLUMNS = (
    "codigo",
    "municipio",
    "regiao_intermediaria",
    "populacao",
    "leitos_sus",
    "leitos_existentes",
    "internacoes_12m",
    "valor_total_12m",
    "media_permanencia",
    "ocupacao_estimada_pct",
    "giro_leito_ano",
    "internacoes_mil_hab",
    "leitos_sus_10k_hab",
    "custo_medio_internacao",
    "variacao_trimestral_pct",
    "variacao_mensal_pct",
    "variacao_anualizada_pct",
    "r2",
    "indice_criticidade",
    "posicao",
    "alerta_capacidade",
    "perfil_permanencia",
    "perfil_cluster",
    "perfil_dominante",
)


class Payload(NamedTuple):
    """The dashboard datasets. Field names are also the output names."""

    resumo: DataFrame
    municipios: DataFrame
    series_municipio: DataFrame
    cid_municipio: DataFrame


def headline_kpis(indicators: DataFrame) -> DataFrame:
    """Compute the twelve headline KPIs. Mean length of stay is weighted by admissions."""
    bed_days = "sum(internacoes_12m * cast(media_permanencia AS decimal(12,2)))"
    return indicators.agg(
        F.expr("sum(internacoes_12m) AS internacoes_12m"),
        F.expr("cast(sum(valor_total_12m) AS decimal(26,2)) AS valor_total_12m"),
        F.expr(
            "try_divide(double(sum(valor_total_12m)), sum(internacoes_12m)) AS custo_medio"
        ),
        *(
            F.sum(name).alias(name)
            for name in ("leitos_sus", "leitos_existentes", "populacao")
        ),
        F.expr("count(*) AS municipios"),
        F.expr("count_if(leitos_sus > 0) AS municipios_com_rede"),
        count_alert(rules.CRITICAL).alias("criticos"),
        count_alert(rules.ATTENTION).alias("atencao"),
        count_alert(rules.ADEQUATE).alias("adequado"),
        F.expr(
            f"try_divide(double({bed_days}), sum(internacoes_12m)) AS permanencia_media"
        ),
    )


def enrich_municipalities(
    indicators: DataFrame, clusters: DataFrame, ranking: DataFrame, trends: DataFrame
) -> DataFrame:
    """Left-join each municipality's cluster, rank and trend to its indicators."""
    trend_metrics = trends.select(
        "codigo", "variacao_mensal_pct", "variacao_anualizada_pct", "r2"
    )
    return (
        indicators.join(clusters.select("codigo", "perfil_cluster"), "codigo", "left")
        .join(
            ranking.select("codigo", "indice_criticidade", "posicao"), "codigo", "left"
        )
        .join(trend_metrics, "codigo", "left")
        .selectExpr(*MUNICIPALITY_COLUMNS)
    )


def municipality_series(fact: DataFrame) -> DataFrame:
    """Collect months and admissions into parallel arrays for each municipality with admissions.

    Missing months are not filled in, so the array of months is needed to index the values.
    """
    return (
        fact.groupBy("codigo")
        .agg(
            F.expr("sort_array(collect_list(struct(periodo, internacoes))) AS points"),
            F.expr("sum(internacoes) AS total"),
        )
        .filter("total > 0")
        .selectExpr(
            "codigo",
            "size(points) AS meses",
            "points.periodo AS periodos",
            "points.internacoes",
        )
    )


def top_diagnoses(diagnoses: DataFrame, count: int = 5) -> DataFrame:
    """Return each municipality's top chapters by admissions, breaking ties by lowest code."""
    ranked = top_n_per_key(
        diagnoses, "codigo", count, F.desc("internacoes"), "codigo_capitulo"
    )
    return ranked.select("codigo", "posicao", "capitulo_cid10", "internacoes")


def search(
    municipalities: DataFrame,
    name: str | None = None,
    region: str | None = None,
    alerts: Sequence[str] | None = None,
    sort_by: str = "ocupacao_estimada_pct",
    descending: bool = True,
) -> DataFrame:
    """Return all municipalities that match the filters, ranked by `sort_by`.

    `name` and `region` are case- and accent-insensitive substring matches.
    """
    output_columns = (
        "codigo",
        "municipio",
        "regiao_intermediaria",
        "alerta_capacidade",
        sort_by,
    )
    matches = municipalities.select(*dict.fromkeys(output_columns))
    if alerts is not None:
        matches = matches.filter(F.col("alerta_capacidade").isin(list(alerts)))
    for column, substring in (("municipio", name), ("regiao_intermediaria", region)):
        if substring is not None:
            matches = matches.filter(contains_normalized(F.col(column), substring))
    order = F.desc_nulls_last(sort_by) if descending else F.asc_nulls_last(sort_by)
    return number_rows(matches, order, "codigo")


def build_payload(
    municipalities: DataFrame,
    indicators: DataFrame,
    fact: DataFrame,
    diagnoses: DataFrame,
    state_fact: DataFrame,
    metrics: DataFrame,
    state: str = rules.STATE_CODE,
) -> Payload:
    """Build the payload. The summary's arrays have one element per month, chapter or state."""
    admissions_desc = -F.col("internacoes")
    sections = headline_kpis(indicators).select(
        F.struct("*").alias("kpis"),
        _collect_sorted_array(views.monthly_series(fact), "periodo").alias(
            "serie_estado"
        ),
        _collect_sorted_array(views.diagnosis_share(diagnoses), admissions_desc).alias(
            "cid_estado"
        ),
        _collect_sorted_array(views.state_ranking(state_fact), "posicao").alias(
            "ranking_uf"
        ),
        metrics.select(F.struct("*")).scalar().alias("modelos"),
    )
    months = F.col("serie_estado.periodo")
    meta = F.struct(
        F.lit(state).alias("uf"),
        F.array_min(months).alias("periodo_inicio"),
        F.array_max(months).alias("periodo_fim"),
        F.lit(list(SOURCES)).alias("fontes"),
    )
    summary = sections.select(meta.alias("meta"), months.alias("periodos"), "*")
    chapters = "sort_array(collect_list(struct(posicao, capitulo_cid10, internacoes))) AS capitulos"
    drill_down = top_diagnoses(diagnoses).groupBy("codigo").agg(F.expr(chapters))
    return Payload(summary, municipalities, municipality_series(fact), drill_down)


def flatten_payload(payload: Payload) -> DataFrame:
    """Flatten a payload into rows of section, label, array position and main value."""

    def select_section(
        section: str, df: DataFrame, label: str, value: str, position: str = "NULL"
    ) -> DataFrame:
        return df.selectExpr(
            f"'{section}' AS secao",
            f"{label} AS rotulo",
            f"int({position}) AS posicao",
            f"double({value}) AS valor",
        )

    def explode_section(section: str, label: str) -> DataFrame:
        exploded = payload.resumo.selectExpr(f"posexplode({section}) AS (place, item)")
        return select_section(
            section, exploded, f"item.{label}", "item.internacoes", "place + 1"
        )

    kpis = payload.resumo.select("kpis.*").unpivot([], None, "name", "figure")
    last_month = "element_at(internacoes, -1)"
    chapter_total = "aggregate(capitulos.internacoes, 0L, (total, n) -> total + n)"
    sections = (
        select_section("kpis", kpis, "name", "figure"),
        explode_section("serie_estado", "periodo"),
        explode_section("cid_estado", "capitulo_cid10"),
        explode_section("ranking_uf", "uf"),
        select_section(
            "municipios", payload.municipios, "codigo", "ocupacao_estimada_pct"
        ),
        select_section(
            "series_municipio", payload.series_municipio, "codigo", last_month
        ),
        select_section("cid_municipio", payload.cid_municipio, "codigo", chapter_total),
    )
    return reduce(DataFrame.union, sections)


def _collect_sorted_array(df: DataFrame, order: Column | str) -> Column:
    """Collect a small DataFrame into an array of structs, sorted by `order`, then its columns."""
    rows = F.collect_list(F.struct(order, F.struct(*df.columns).alias("row")))
    return df.agg(F.sort_array(rows)["row"]).scalar()
