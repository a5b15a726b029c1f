"""Tests for the criticality index, demand trends and the model run."""

import random
import statistics
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_within_rank_error,
    collect_by_key,
    query_duckdb,
    create_df,
    read_json_document,
    collect_dicts,
    collect_sorted_tuples,
    write_inputs,
)
from wardlens.models import criticality, trends
from wardlens.models.features import Z_SCORE_COLUMNS
from wardlens.operators.conform import MONTHLY_FACT_SCHEMA, build_municipality_dimension
from wardlens.plans import modelling, modelling_sql

COHORT_SCHEMA = (
    "codigo string, leitos_sus bigint, internacoes_12m bigint, perfil_permanencia string,"
    " ocupacao_estimada_pct double, internacoes_mil_hab double, leitos_sus_10k_hab double,"
    " variacao_trimestral_pct double"
)


def create_cohort_df(spark, inputs):
    rows = [
        (f"{i:03d}", 1, 1, "Agudos", *map(float, values))
        for i, values in enumerate(inputs)
    ]
    return create_df(spark, COHORT_SCHEMA, rows)


def compute_exact_indexes(inputs):
    indexes = [Fraction(0)] * len(inputs)
    for weight, sign, column in zip((40, 25, 20, 15), (1, 1, -1, 1), zip(*inputs)):
        values = [sign * Fraction(value) for value in column]
        low, *_, high = statistics.quantiles(values, n=20, method="inclusive")
        for i, value in enumerate(values):
            indexes[i] += (
                weight * min(max((value - low) / (high - low), 0), 1)
                if high > low
                else 0
            )
    return indexes


@pytest.mark.parametrize(
    "choices",
    [(0, 0, 1, 3, 5, 8, 11, 20, 20), range(10**13), (7,)],
    ids=["ties", "huge", "constant"],
)
def test_index_is_rounded_from_exact_value(spark, choices):
    rng = random.Random(5)
    inputs = [[Fraction(rng.choice(choices), 10) for _ in range(4)] for _ in range(200)]
    expected = [float(round(index, 1)) for index in compute_exact_indexes(inputs)]
    assert [
        index
        for _, index in collect_sorted_tuples(
            criticality.score(create_cohort_df(spark, inputs))
        )
    ] == expected


def test_index_rounds_half_to_even_on_large_ranges(spark):
    spans = [400 * (10**11 + offset) for offset in (3, 19, 57, 63)]
    tie_inputs = [[span * step // 400 for span in spans] for step in range(1, 40, 2)]
    inputs = [[0] * 4] * 3 + [spans] * 3 + tie_inputs
    indexes = compute_exact_indexes(inputs)
    assert all(index * 20 % 2 == 1 for index in indexes[6:])
    actual = [
        index
        for _, index in collect_sorted_tuples(
            criticality.score(create_cohort_df(spark, inputs))
        )
    ]
    assert actual == [float(round(index, 1)) for index in indexes]


def test_approximate_index_is_consistent_with_reported_bounds(spark, medium_dir):
    rows_by_code = collect_by_key(modelling.approx_criticality_index(spark, medium_dir))
    select_list = ", ".join(
        f"{sql} AS {name}" for name, sql in criticality.INPUT_EXPRESSIONS.items()
    )
    input_rows = query_duckdb(
        medium_dir, f"SELECT codigo, {select_list} FROM ({modelling_sql.COHORT})"
    )
    bounds = next(iter(rows_by_code.values()))
    assert len(rows_by_code) == len(input_rows)
    for name in criticality.INPUT_EXPRESSIONS:
        values = [row[name] for row in input_rows]
        assert_within_rank_error(bounds[f"lo_{name}"], values, 0.05, 0.001)
        assert_within_rank_error(bounds[f"hi_{name}"], values, 0.95, 0.001)
    for row in input_rows:
        index = 0
        for name, weight in criticality.WEIGHTS.items():
            low = bounds[f"lo_{name}"]
            high = bounds[f"hi_{name}"]
            index += 100 * weight * min(max((row[name] - low) / (high - low), 0), 1)
        assert rows_by_code[row["codigo"]]["indice_criticidade"] == pytest.approx(
            index, abs=1e-9
        )


def test_trends_ignore_month_gaps_and_skip_short_series(spark):
    series = {
        "rising": [100, 110, 120, 130, 140, 150],
        "flat": [7] * 6,
        "huge": [10**12 + 10**11 * step for step in range(6)],
        "short": [1, 2, 3, 4, 5],
        "zero": [0] * 6,
    }
    months = ["2024-07", "2024-08", "2024-12", "2025-01", "2025-05", "2025-06"]
    rows = [
        (name, *point)
        for name, values in series.items()
        for point in zip(months, values)
    ]
    dimension_df = build_municipality_dimension(
        create_df(spark, "ibge_municipios", [(name,) for name in series]),
        create_df(spark, "ibge_populacao", []),
        create_df(spark, "cnes_leitos", []),
    )
    fact_df = create_df(spark, MONTHLY_FACT_SCHEMA, rows)
    trends_df = trends.demand_trends(dimension_df, fact_df, min_admissions=1)
    assert collect_sorted_tuples(trends_df, *trends_df.columns[:6]) == [
        ("flat", 7.0, 0.0, 0.0, 0.0, 0.0),
        ("huge", 1.25e12, 1e11, 8.0, 96.0, 1.0),
        ("rising", 125.0, 10.0, 8.0, 96.0, 1.0),
    ]


def test_trend_class_upper_bounds_are_inclusive(spark):
    classes = {-1.0: "Queda forte", -0.25: "Queda", 0.25: "Estavel"}
    classes |= {1.0: "Alta", 1.01: "Alta forte"}
    df = create_df(spark, "change double", [(change,) for change in classes])
    assert (
        dict(
            collect_sorted_tuples(
                df.withColumn("name", trends.classify_trend(df.change))
            )
        )
        == classes
    )


@pytest.mark.parametrize("size, silhouette", [(1, None), (3, 0.0)])
def test_model_run_handles_cohort_smaller_than_k(spark, tmp_path, size, silhouette):
    codes = [f"35{i}" for i in range(size)]
    data_dir = write_inputs(
        tmp_path,
        ibge_municipios=[(code, code, code) for code in codes],
        ibge_populacao=[(code, code, code, 1000) for code in codes],
        cnes_leitos=[(code, code, 5, 5) for code in codes],
        sih_internacoes_mes=[
            (code, code, "2025/Jan", 2.0 * int(code)) for code in codes
        ],
    )
    metrics = collect_sorted_tuples(modelling.model_run(spark, data_dir))
    assert metrics == [(4, size, 0.0, silhouette, size, 0, None, 0, None)]


def test_model_run_writes_consistent_tables_and_metrics(spark, small_dir, tmp_path):
    (metrics,) = collect_dicts(modelling.model_run(spark, small_dir, str(tmp_path)))
    stored_metrics = read_json_document(tmp_path / "modelo_metricas")
    cohort_size = len(query_duckdb(small_dir, modelling_sql.COHORT))
    r2_values = [
        Decimal(str(row["r2"]))
        for row in query_duckdb(small_dir, modelling_sql.DEMAND_TRENDS)
    ]
    consistent_r2_values = [r2 for r2 in r2_values if r2 >= 0.5]
    clusters_df = spark.read.parquet(f"{tmp_path}/mv_clusters_municipio")
    grouped_by_profile = clusters_df.groupBy("perfil_cluster")
    cluster_by_code = dict(collect_sorted_tuples(clusters_df, "codigo", "cluster"))
    features = query_duckdb(small_dir, modelling_sql.STANDARDIZE_FEATURES)
    points = np.array([[row[name] for name in Z_SCORE_COLUMNS] for row in features])
    inertia = brute_force.inertia(
        points, np.array([cluster_by_code[row["codigo"]] for row in features])
    )
    assert metrics == {
        "k_escolhido": 4,
        "n_agrupados": cohort_size,
        "inercia": round(inertia, 2),
        "silhueta": modelling.silhouette_score(spark, small_dir).first().silhueta_media,
        "n_indice": cohort_size,
        "n_tendencia": len(r2_values),
        "r2_mediano": float(round(statistics.median(r2_values), 3)),
        "n_tendencia_consistente": len(consistent_r2_values),
        "r2_mediano_consistentes": float(
            round(statistics.median(consistent_r2_values), 3)
        ),
    }
    assert stored_metrics["clusterizacao"]["perfis"] == dict(
        grouped_by_profile.count().collect()
    )
    assert list(stored_metrics["clusterizacao"]["silhueta_por_k"]) == list("234567")
    assert stored_metrics["indice_criticidade"]["pesos"] == criticality.WEIGHTS
