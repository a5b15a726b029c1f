"""Criticality index: an auditable 0-100 score for prioritizing municipalities.

The index is a fixed-weight sum of four inputs. Each is scaled to 0..1 between its 5th and 95th
percentiles so that outliers cannot dominate.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numbers import as_decimal, clip, exact_ratio
from wardlens.operators.indicators import model_cohort
from wardlens.operators.quantiles import exact_quantiles
from wardlens.operators.ranking import number_rows
from wardlens.runtime import materialize

# SQL expressions and weights for the inputs: occupancy, demand, bed scarcity and quarterly change.
INPUT_EXPRESSIONS = {
    "ocupacao": "ocupacao_estimada_pct",
    "demanda": "internacoes_mil_hab",
    "escassez": "0 - leitos_sus_10k_hab",
    "variacao": "coalesce(variacao_trimestral_pct, 0)",
}
WEIGHTS = {"ocupacao": 0.40, "demanda": 0.25, "escassez": 0.20, "variacao": 0.15}
BOUND_PERCENTILES = (0.05, 0.95)

RANKING_CONTEXT_COLUMNS = (
    "ocupacao_estimada_pct",
    "internacoes_mil_hab",
    "leitos_sus_10k_hab",
    "variacao_trimestral_pct",
    "internacoes_12m",
    "leitos_sus",
    "populacao",
    "perfil_dominante",
    "alerta_capacidade",
)

# Radix for long division, chosen so that remainder * _BASE fits in a 38-digit decimal.
_BASE = 10**12

Bound = Decimal | float | None
Bounds = Mapping[str, Sequence[Bound]]


def compute_components(
    indicators_df: DataFrame, percentiles: tuple[float, float] = BOUND_PERCENTILES
) -> DataFrame:
    """Return the four scaled, unrounded inputs for each municipality in the cohort."""
    inputs_df = _materialize_inputs(indicators_df)
    bounds = exact_quantiles(inputs_df, list(INPUT_EXPRESSIONS), percentiles)
    return inputs_df.select(
        "codigo",
        *(
            robust_scale(F.col(name), *bounds[name]).alias(f"n_{name}")
            for name in INPUT_EXPRESSIONS
        ),
    )


def score(
    indicators_df: DataFrame,
    *extra_columns: str,
    weights: Mapping[str, float] = WEIGHTS,
    percentiles: tuple[float, float] = BOUND_PERCENTILES,
) -> DataFrame:
    """Score the cohort and return `codigo`, any `extra_columns` and `indice_criticidade`."""
    inputs_df = _materialize_inputs(indicators_df, *extra_columns)
    bounds = exact_quantiles(inputs_df, list(INPUT_EXPRESSIONS), percentiles)
    index_col = exact_ratio("_fortieths", "40", 1).alias("indice_criticidade")
    return _with_fortieths(inputs_df, _build_score_terms(bounds, weights)).select(
        "codigo", *extra_columns, index_col
    )


def ranking(
    indicators_df: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Rank the full cohort by descending index, breaking ties by municipality code."""
    scored_df = score(
        indicators_df, "municipio", *RANKING_CONTEXT_COLUMNS, weights=weights
    )
    output_df = scored_df.fillna(0, ["variacao_trimestral_pct"]).select(
        "codigo", "municipio", "indice_criticidade", *RANKING_CONTEXT_COLUMNS
    )
    return number_rows(output_df, F.desc("indice_criticidade"), "codigo")


def approximate_score(
    indicators_df: DataFrame,
    weights: Mapping[str, float] = WEIGHTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the unrounded index and its approximate scaling bounds (rank error `1 / accuracy`)."""
    inputs_df = _materialize_inputs(indicators_df)
    percentile_exprs = (
        F.percentile_approx(name, BOUND_PERCENTILES, accuracy)
        for name in INPUT_EXPRESSIONS
    )
    estimates = inputs_df.agg(*percentile_exprs).first()
    bounds = {
        name: quantiles or (None, None)
        for name, quantiles in zip(INPUT_EXPRESSIONS, estimates)
    }
    index_col = sum(
        100 * weights[name] * robust_scale(F.col(name), *bounds[name])
        for name in weights
    )
    return inputs_df.select(
        "codigo",
        index_col.alias("indice_criticidade"),
        *(
            F.lit(bound).cast("double").alias(f"{prefix}_{name}")
            for name in INPUT_EXPRESSIONS
            for prefix, bound in zip(("lo", "hi"), bounds[name])
        ),
    )


def robust_scale(value: Column, low: Bound, high: Bound) -> Column:
    """Scale `low..high` to 0..1, clipping values outside it. Return 0 if the bounds are equal."""
    if low == high:
        return F.lit(0.0)
    return clip((value - float(low)) / (float(high) - float(low)), 0.0, 1.0)


def _materialize_inputs(indicators_df: DataFrame, *extra_columns: str) -> DataFrame:
    input_exprs = (
        f"{expression} AS {name}" for name, expression in INPUT_EXPRESSIONS.items()
    )
    return materialize(
        model_cohort(indicators_df).selectExpr("codigo", *extra_columns, *input_exprs)
    )


def _build_score_terms(
    bounds: Bounds, weights: Mapping[str, float]
) -> list[tuple[str, int]]:
    """Return (SQL numerator, integer denominator) fractions that sum to 20 times the index.

    With doubles, an index exactly on a rounding tie could round either way and change rank. Each
    input is therefore expressed as an integer number of steps above its lower bound.
    """
    terms = []
    for name, weight in weights.items():
        if bounds[name][0] != bounds[name][1]:
            low, high = map(Fraction, bounds[name])
            scale = math.lcm(100, low.denominator, high.denominator)
            span = (high - low) * scale
            offset_sql = f"cast({name} AS decimal(20,2)) * {scale} - ({low * scale})"
            steps_sql = (
                f"least(greatest(cast({offset_sql} AS decimal(38,0)), 0), {span})"
            )
            step_weight = 2000 * Fraction(as_decimal(weight)) / span
            terms.append(
                (f"{step_weight.numerator}BD * {steps_sql}", step_weight.denominator)
            )
    return terms


def _with_fortieths(df: DataFrame, terms: Sequence[tuple[str, int]]) -> DataFrame:
    """Add a `_fortieths` column equal to floor(sum of terms) + ceil(sum of terms).

    Divided by 40, it rounds to one decimal place just as the exact index does. The common
    denominator can overflow any decimal type, so each term is expanded by long division, with
    enough digits that truncation error cannot affect the floor or ceiling.
    """
    resolution = (len(terms) + 1) * math.lcm(*(denominator for _, denominator in terms))
    num_places = next(
        count for count in itertools.count(1) if _BASE**count > resolution
    )
    remainders = {
        f"_rest{i}": F.expr(numerator) for i, (numerator, _) in enumerate(terms)
    }
    divisors = {
        name: f"{denominator}BD" for name, (_, denominator) in zip(remainders, terms)
    }
    for place in range(num_places + 1):
        digit_sum_sql = " + ".join(
            f"{name} div {divisor}" for name, divisor in divisors.items()
        )
        df = df.withColumns(remainders).withColumn(
            f"_place{place}", F.expr(digit_sum_sql or "0L")
        )
        remainders = {
            name: F.expr(f"{name} % {divisor} * {_BASE}")
            for name, divisor in divisors.items()
        }
    floor_carry, ceil_carry = str(len(terms)), "0"
    for place in range(num_places, 0, -1):
        floor_carry = f"(_place{place} + {floor_carry}) div {_BASE}"
        ceil_carry = f"(_place{place} + {ceil_carry} + {_BASE - 1}) div {_BASE}"
    return df.withColumn(
        "_fortieths", F.expr(f"2 * _place0 + {floor_carry} + {ceil_carry}")
    )
