"""Exploratory summary statistics used to choose thresholds and models."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens import rules
from wardlens.functions.numbers import clip
from wardlens.operators.quantiles import quantile, value_counts, with_running_total
from wardlens.runtime import create_local_relation, materialize


class Binning(NamedTuple):
    """Histogram settings: clip a measure to `low..high`, then use `bins` equal-width bins."""

    low: float
    high: float
    bins: int


def label_counts(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Count rows per label, numbered in the order of `labels`. Absent labels get a count of 0."""
    count_structs = [
        F.struct(
            F.lit(position).alias("ordem"),
            F.lit(label).alias(column),
            F.count_if(F.col(column) == label).alias("municipios"),
        )
        for position, label in enumerate(labels, start=1)
    ]
    return df.agg(F.array(*count_structs).alias("counts")).select(F.inline("counts"))


def alert_distribution(indicators: DataFrame) -> DataFrame:
    """Return the count and share of evaluated municipalities per alert level, most severe first."""
    return label_counts(
        indicators, "alerta_capacidade", rules.EVALUATED_ALERTS
    ).selectExpr(
        "*", "try_divide(100 * municipios, sum(municipios) OVER ()) AS participacao_pct"
    )


def network_coverage(indicators: DataFrame) -> DataFrame:
    """Return the count and share of municipalities with public beds, and with admissions."""
    return indicators.selectExpr(
        "count(*) AS municipios",
        "count_if(leitos_sus > 0) AS com_leitos_sus",
        "try_divide(100 * count_if(leitos_sus > 0), count(*)) AS com_leitos_sus_pct",
        "count_if(internacoes_12m > 0) AS com_internacoes",
        "try_divide(100 * count_if(internacoes_12m > 0), count(*)) AS com_internacoes_pct",
    )


def pareto_concentration(indicators: DataFrame) -> DataFrame:
    """Find the minimum number of municipalities that account for over half of all admissions.

    Operates on distinct admission volumes, highest first. For the `n` municipalities tied at a
    volume, integer division gives how many fit before the cumulative total exceeds half.
    """
    volumes = with_running_total(
        value_counts(indicators, ["internacoes_12m"]), "valor * n"
    )
    total_above = "(total - below - valor * n)"
    count_within_half = f"if(valor > 0, least(n, greatest(0, (total - 2 * {total_above}) div (2 * valor))), 0)"
    return volumes.selectExpr(
        "coalesce(sum(n), 0) AS municipios",
        "max(total) AS internacoes",
        f"CASE WHEN max(total) > 0 THEN 1 + sum({count_within_half}) END AS municipios_metade",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each rounded measure."""
    decimal_value = "cast(valor AS decimal(18,3))"
    value_sum = f"sum({decimal_value} * n)"
    sum_of_squares = f"sum({decimal_value} * {decimal_value} * n)"
    # Subtract as decimals to avoid catastrophic cancellation in floating point.
    squared_deviations = (
        f"double(sum(n) * {sum_of_squares} - {value_sum} * {value_sum}) / sum(n)"
    )
    stats = (
        with_running_total(value_counts(df, columns))
        .groupBy("metrica")
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"double({value_sum}) / sum(n) AS media"),
            F.expr(f"sqrt(try_divide({squared_deviations}, sum(n) - 1)) AS desvio"),
            F.min("valor").alias("minimo"),
            *(quantile(p / 100).cast("double").alias(f"p{p}") for p in (25, 50, 75)),
            F.max("valor").alias("maximo"),
        )
    )
    requested_metrics = create_local_relation(
        df.sparkSession, [(name,) for name in columns], "metrica string"
    )
    return requested_metrics.join(F.broadcast(stats), "metrica", "left").fillna(
        0, ["n"]
    )


def clipped_histogram(df: DataFrame, binnings: Mapping[str, Binning]) -> DataFrame:
    """Build an equal-width histogram, including empty bins, over each clipped measure's range.

    Binning uses decimal arithmetic, so a value on an edge always falls in the next bin; only the
    last bin includes its upper edge. A constant measure gets a unit range centred on its value.
    """
    clipped = df.select(
        *(
            clip(F.col(name), binning.low, binning.high)
            .cast("decimal(18,4)")
            .alias(name)
            for name, binning in binnings.items()
        )
    )
    counts = materialize(value_counts(clipped, list(binnings)))
    bin_count_cases = " ".join(
        f"WHEN '{name}' THEN {binning.bins}" for name, binning in binnings.items()
    )
    padding = "if(min(valor) = max(valor), 0.5, 0)"
    ranges = counts.groupBy("metrica").agg(
        F.expr(f"min(valor) - {padding} AS low"),
        F.expr(f"max(valor) + {padding} AS high"),
        F.expr(f"CASE metrica {bin_count_cases} END AS bins"),
    )
    binned_counts = counts.join(F.broadcast(ranges), "metrica").selectExpr(
        *ranges.columns,
        "int(least((valor - low) * bins div (high - low) + 1, bins)) AS faixa",
        "n",
    )
    all_bins = ranges.selectExpr("*", "explode(sequence(1, bins)) AS faixa", "0 AS n")
    return (
        binned_counts.unionByName(all_bins)
        .groupBy(*ranges.columns, "faixa")
        .agg(F.sum("n").alias("municipios"))
        .selectExpr(
            "metrica",
            "faixa",
            "double(low * bins + (faixa - 1) * (high - low)) / bins AS inicio",
            "double(low * bins + faixa * (high - low)) / bins AS fim",
            "municipios",
        )
    )


def threshold_counts(df: DataFrame, column: str, cutoffs: Sequence[float]) -> DataFrame:
    """Count the rows at or above each candidate cutoff in a single pass."""
    count_structs = [
        F.struct(
            F.lit(column).alias("metrica"),
            F.lit(float(cutoff)).alias("corte"),
            F.count("*").alias("avaliados"),
            F.count_if(F.col(column) >= cutoff).alias("municipios"),
        )
        for cutoff in cutoffs
    ]
    return df.agg(F.array(*count_structs).alias("counts")).select(F.inline("counts"))


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Compute Pearson correlation; null if either column is constant, where `corr` would fail."""
    return df.selectExpr(
        "count(*) AS municipios",
        f"""CASE WHEN min({x}) < max({x}) AND min({y}) < max({y})
                 THEN covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y})) END AS correlacao""",
    )


def fact_profile(
    fact: DataFrame, location_column: str, category_column: str
) -> DataFrame:
    """Profile a fact table with a two-column key: row count, distinct counts and category range.

    Grouping sets count rows per location and per category in one pass; each distinct count is the
    number of groups in its set.
    """
    group_counts = fact.groupingSets(
        [[location_column], [category_column]], location_column, category_column
    ).count()
    return group_counts.selectExpr(
        f"coalesce(sum(count) FILTER (WHERE {location_column} IS NOT NULL), 0) AS registros",
        f"count({location_column}) AS territorios",
        f"count({category_column}) AS categorias",
        f"min({category_column}) AS primeira",
        f"max({category_column}) AS ultima",
    )
