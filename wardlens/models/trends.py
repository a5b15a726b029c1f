"""Least-squares linear trends for monthly admissions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens import rules
from wardlens.functions.numbers import exact_ratio
from wardlens.operators.indicators import derive_indicators
from wardlens.operators.profiling import label_counts
from wardlens.rules import Thresholds

TREND_CONTEXT_COLUMNS = (
    "municipio",
    "populacao",
    "internacoes_12m",
    "ocupacao_estimada_pct",
    "alerta_capacidade",
)


def with_month_index(fact: DataFrame) -> DataFrame:
    """Add a zero-based month index `x` per municipality. Missing months leave no gaps in it.

    The fact table has one row per municipality and month, so the number of months bounds the size
    of each window partition.
    """
    return fact.selectExpr(
        "*", "row_number() OVER (PARTITION BY codigo ORDER BY periodo) - 1 AS x"
    )


def demand_trends(
    dimension: DataFrame,
    fact: DataFrame,
    thresholds: Thresholds = Thresholds(),
    min_admissions: int = 600,
    min_months: int = 6,
) -> DataFrame:
    """Fit and classify a linear trend for each municipality with enough admissions and months.

    The regression sums are computed in the same pass over the fact table as the indicators. Since
    x ranges over 0..n-1, every metric is a ratio of integers and is rounded exactly.
    """
    y = "cast(internacoes AS decimal(18,0))"
    regression_aggs = {
        "n": F.expr("count(*)"),
        # `tilt` is 2n * cov(x, y) and `scatter` is n^2 * var(y).
        "tilt": F.expr(f"2 * sum(x * {y}) - (count(*) - 1) * sum({y})"),
        "scatter": F.expr(f"count(*) * sum({y} * {y}) - sum({y}) * sum({y})"),
    }
    eligible = derive_indicators(
        dimension, with_month_index(fact), thresholds=thresholds, also=regression_aggs
    ).filter(f"internacoes_12m >= {min_admissions} AND n >= {min_months}")
    relative_slope = partial(exact_ratio, "6 * tilt", "(n * n - 1) * internacoes_12m")
    r2 = exact_ratio("3 * tilt * tilt", "(n * n - 1) * scatter", 3)
    metrics = {
        "media_mensal": exact_ratio("internacoes_12m", "n", 1),
        "inclinacao_mes": exact_ratio("6 * tilt", "(n * n - 1) * n", 2),
        "variacao_mensal_pct": relative_slope(digits=2, per=100),
        "variacao_anualizada_pct": relative_slope(digits=1, per=12 * 100),
        "r2": F.coalesce(r2, F.lit(0.0)),
    }
    trend_class = classify_trend(F.col("variacao_mensal_pct")).alias("classificacao")
    return eligible.withColumns(metrics).select(
        "codigo", *metrics, trend_class, *TREND_CONTEXT_COLUMNS
    )


def classify_trend(
    monthly_change: Column, edges: Sequence[float] = rules.TREND_CLASS_EDGES
) -> Column:
    """Bin a monthly change into a trend class. A value on a bin edge falls in the lower class."""
    class_index = sum((monthly_change > edge).cast("int") for edge in edges)
    return F.get(F.lit(list(rules.TREND_CLASSES)), class_index)


def fitted_values(
    territory: DataFrame,
    fact: DataFrame,
    min_admissions: int = 600,
    min_months: int = 6,
) -> DataFrame:
    """Return the monthly rows used by `demand_trends` with unrounded predictions and residuals."""
    window = "OVER (PARTITION BY codigo)"
    prediction = f"regr_intercept(internacoes, x) {window} + x * regr_slope(internacoes, x) {window}"
    is_eligible = f"count(*) {window} >= {min_months} AND sum(internacoes) {window} >= {min_admissions}"
    return (
        with_month_index(fact.join(territory, "codigo", "left_semi"))
        .select("codigo", "periodo", "x", "internacoes")
        .selectExpr("*", f"{prediction} AS ajustado", f"{is_eligible} AS busy")
        .filter("busy")
        .selectExpr("* EXCEPT (busy)", "internacoes - ajustado AS residuo")
    )


def count_trend_classes(trends: DataFrame) -> DataFrame:
    """Count municipalities per trend class, from strongest increase to strongest decrease."""
    return label_counts(trends, "classificacao", rules.TREND_CLASSES[::-1])


def fit_overall_trend(series: DataFrame) -> DataFrame:
    """Fit a single linear trend to a monthly series and add the fitted values.

    The unpartitioned windows are safe because the input has only one row per month.
    """
    return (
        series.selectExpr(
            "periodo", "row_number() OVER (ORDER BY periodo) - 1 AS x", "internacoes"
        )
        .selectExpr(
            "*",
            "regr_slope(internacoes, x) OVER () AS inclinacao",
            "regr_intercept(internacoes, x) OVER () AS intercepto",
        )
        .selectExpr("*", "intercepto + inclinacao * x AS ajustado")
    )
