"""Feature preparation for clustering municipalities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlens.models.point_cloud import PointCloud
from wardlens.operators.indicators import model_cohort
from wardlens.runtime import materialize

# Demand, bed supply, occupancy, length of stay and cost.
FEATURE_COLUMNS = (
    "internacoes_mil_hab",
    "leitos_sus_10k_hab",
    "ocupacao_estimada_pct",
    "media_permanencia",
    "custo_medio_internacao",
)
Z_SCORE_COLUMNS = tuple(f"z_{name}" for name in FEATURE_COLUMNS)
CONTEXT_COLUMNS = ("internacoes_12m", "leitos_sus", "populacao", "alerta_capacidade")


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `z_` score column per feature, using the population standard deviation.

    Nulls are treated as 0. Constant features get a z-score of 0 and are detected by comparing min
    and max, since floating-point error can make their standard deviation nonzero.
    """
    value_exprs = [f"coalesce({name}, 0D)" for name in columns]
    column_stats = df.selectExpr(
        *(
            f"if(min({v}) < max({v}), array(avg({v}), stddev_pop({v})), NULL)"
            for v in value_exprs
        )
    ).first()
    z_score_exprs = (
        (
            f"({value} - ({stats[0]}D)) / {stats[1]}D AS z_{name}"
            if stats
            else f"0D AS z_{name}"
        )
        for name, value, stats in zip(columns, value_exprs, column_stats)
    )
    return df.selectExpr("*", *z_score_exprs)


def build_cohort_point_cloud(indicators_df: DataFrame, seed: int = 42) -> PointCloud:
    """Return the cohort as standardized points, materialized because fitting scans it repeatedly."""
    cohort_df = model_cohort(indicators_df).select(
        "codigo", "municipio", *FEATURE_COLUMNS, *CONTEXT_COLUMNS
    )
    return PointCloud(
        standardize(materialize(cohort_df), FEATURE_COLUMNS),
        Z_SCORE_COLUMNS,
        "codigo",
        seed,
    )
