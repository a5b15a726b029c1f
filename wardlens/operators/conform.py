"""Conform raw tables to a star schema with one municipality dimension and three fact tables.

Sources are joined on municipality code, never on name. Raw tables contain duplicate keys, so each
fact table keeps the maximum value per key. This is independent of row order and allows partial
aggregation before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numbers import positive_ratio, truncated_count
from wardlens.functions.periods import normalize_period
from wardlens.functions.text import strip
from wardlens.runtime import broadcast_if_small

MONTHLY_FACT_SCHEMA = (
    "codigo string, periodo string, internacoes bigint, valor_total decimal(16,2),"
    " media_permanencia decimal(8,2), custo_medio_internacao double"
)
MONTHLY_KEY = ("codigo", "periodo")
MONTHLY_MEASURES = ("internacoes", "valor_total", "media_permanencia")


def build_municipality_dimension(
    territory: DataFrame, population: DataFrame, beds: DataFrame
) -> DataFrame:
    """Return one row per municipality in `territory` with its population, beds and bed density."""
    bed_density = positive_ratio(
        "leitos_sus", "populacao", 2, per=10_000, otherwise=0.0
    )
    return (
        territory.join(
            population.select("codigo", "populacao", "ano"), "codigo", "left"
        )
        .join(
            beds.select("codigo", "leitos_existentes", "leitos_sus"), "codigo", "left"
        )
        .fillna(0, ["populacao", "leitos_existentes", "leitos_sus"])
        .withColumns(
            {
                "municipio": strip(F.col("municipio")),
                "leitos_sus_10k_hab": bed_density,
                "tem_rede_hospitalar": F.expr("leitos_existentes > 0"),
            }
        )
    )


def monthly_fact(
    admissions: DataFrame, amounts: DataFrame, stays: DataFrame
) -> DataFrame:
    """Merge the three tables into one row per municipality and month. Missing measures are 0.

    A union followed by one aggregation gives their full outer join in a single shuffle.
    """
    unioned = admissions.unionByName(amounts, allowMissingColumns=True).unionByName(
        stays, allowMissingColumns=True
    )
    deduplicated = (
        unioned.filter("codigo != ''")
        .groupBy("codigo", normalize_period(F.col("periodo")).alias("periodo"))
        .agg(
            F.max(truncated_count(F.col("internacoes"))).alias("internacoes"),
            F.max("valor_total").alias("valor_total"),
            F.max("media_permanencia").alias("media_permanencia"),
        )
    )
    return with_average_cost(deduplicated.fillna(0, MONTHLY_MEASURES))


def with_average_cost(fact: DataFrame) -> DataFrame:
    """Add the average cost per admission, or 0 for months with no admissions."""
    cost = positive_ratio("valor_total", "internacoes", 2, otherwise=0.0)
    return fact.withColumn("custo_medio_internacao", cost)


def diagnosis_counts(diagnoses: DataFrame) -> DataFrame:
    """Return positive admission counts by municipality and chapter code, excluding summary rows."""
    return (
        diagnoses.withColumn("codigo_capitulo", strip(F.col("capitulo_cid10")))
        .filter("codigo != '' AND lower(codigo_capitulo) NOT IN ('', 'total', 'nan')")
        .groupBy("codigo", "codigo_capitulo")
        .agg(F.max(truncated_count(F.col("internacoes"))).alias("internacoes"))
        .filter("internacoes > 0")
    )


def diagnosis_fact(diagnoses: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join chapter names to `diagnosis_counts`, falling back to the code when there is no name."""
    chapter_names = vocabulary.filter("lista = 'capitulo'").selectExpr(
        "chave AS codigo_capitulo", "rotulo"
    )
    return (
        diagnosis_counts(diagnoses)
        .join(broadcast_if_small(chapter_names), "codigo_capitulo", "left")
        .selectExpr(
            "codigo",
            "codigo_capitulo",
            "coalesce(rotulo, codigo_capitulo) AS capitulo_cid10",
            "internacoes",
        )
    )


def state_month_fact(national: DataFrame) -> DataFrame:
    """Return admissions by state and month from the national tabulation."""
    return (
        national.filter("uf != ''")
        .groupBy("uf", normalize_period(F.col("periodo")).alias("periodo"))
        .agg(
            F.min("codigo").alias("codigo"),
            F.max(truncated_count(F.col("internacoes"))).alias("internacoes"),
        )
        .selectExpr(
            "codigo", "uf", "periodo", "coalesce(internacoes, 0) AS internacoes"
        )
    )
