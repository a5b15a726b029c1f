"""Distributed computation of exact order statistics.

Spark's `percentile` collects every distinct value in a single task. This module instead counts
duplicate values first, computes running totals within narrow value buckets, and combines the
buckets using only one summary row each.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numbers import as_decimal

# Log-scale buckets have a relative width of about 1 / this; all doubles fit in under 100,000.
_RANGES_PER_LOG_UNIT = 64


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (`n`) of each non-null value (`valor`) in each column (`metrica`)."""
    unpivoted = df.unpivot([], list(columns), "metrica", "valor").filter(
        "valor IS NOT NULL"
    )
    return unpivoted.groupBy("metrica", "valor").agg(F.count("*").alias("n"))


def with_running_total(counts: DataFrame, weight: str = "n") -> DataFrame:
    """Add per-metric running and grand totals of `weight` to the output of `value_counts`.

    `below` sums over all smaller values and `total` over all values; `weight` is a SQL expression.
    """
    bucketed = counts.selectExpr(
        "*",
        f"floor(signum(valor) * log1p(abs(valor)) * {_RANGES_PER_LOG_UNIT}) AS _range",
    )
    bucket_offsets = (
        bucketed.groupBy("metrica", "_range")
        .agg(F.expr(f"sum({weight}) AS _weight"))
        .selectExpr(
            "metrica AS _metric",
            "_range AS _offset_range",
            "sum(_weight) OVER (PARTITION BY metrica ORDER BY _range) - _weight AS _offset",
            "sum(_weight) OVER (PARTITION BY metrica) AS total",
        )
    )
    bucket_running_total = (
        f"sum({weight}) OVER (PARTITION BY metrica, _range ORDER BY valor) - {weight}"
    )
    # Null-safe equality adds no not-null filters, so both sides reuse the same scan and shuffle.
    join_condition = F.expr("metrica <=> _metric AND _range <=> _offset_range")
    return (
        bucketed.selectExpr("*", f"{bucket_running_total} AS _inside")
        .join(F.broadcast(bucket_offsets), join_condition)
        .selectExpr(*counts.columns, "_offset + _inside AS below", "total")
    )


def quantile(probability: float) -> Column:
    """Return an aggregate expression that computes a quantile from `with_running_total` output.

    Interpolates linearly at rank `probability * (total - 1)`, weighting each value by how much its
    rows overlap the unit interval starting at that rank. The result is a decimal, exact for values
    with up to four decimal places.
    """
    rank = f"{as_decimal(probability)}BD * (total - 1)"
    overlap = f"least({rank} + 1, below + n) - greatest({rank}, below)"
    weighted_value = f"cast(valor AS decimal(24,4)) * cast({overlap} AS decimal(7,6))"
    return F.expr(f"sum(CASE WHEN {overlap} > 0 THEN {weighted_value} END)")


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, tuple[Decimal | None, ...]]:
    """Return linearly interpolated quantiles per rounded measure; None if it has no values."""
    distribution = with_running_total(value_counts(df, columns))
    quantile_rows = (
        distribution.groupBy("metrica").agg(*map(quantile, probabilities)).collect()
    )
    defaults = dict.fromkeys(columns, (None,) * len(probabilities))
    return defaults | {name: tuple(values) for name, *values in quantile_rows}
