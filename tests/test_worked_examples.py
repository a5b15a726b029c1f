"""Test queries against hand-calculated results for a synthetic state of five municipalities.

code  region  people   beds  admissions  stay  occupancy
1     North   100,000   10   3 x 365     4      120.0%  critical
2     North    99,999   20   3 x 365     6       90.0%  attention
3     South   200,000   40   2,000       3.65    50.0%  adequate
4     South   150,000    1   10          20      54.8%  long stay
5     none          0    0   none
"""

from concurrent.futures import ThreadPoolExecutor
from json import dumps

import pytest

from tests.support import (
    RECEIVED_AT,
    create_df,
    landed,
    collect_sorted_tuples,
    write_inputs,
)
from wardlens.cli import available_queries
from wardlens.models import criticality, trends
from wardlens.operators import dashboard, quality, questions
from wardlens.operators.conform import MONTHLY_FACT_SCHEMA

MUNICIPALITY_NAMES = dict(zip("12345", "abcde"))
MONTHLY_ROWS = [
    *(
        (code, month, 365, 1000, stay)
        for code, stay in (("1", 4), ("2", 6))
        for month in ("Jan", "Fev", "Mar")
    ),
    ("3", "Jan", 2000, 2_500_000, 3.65),
    ("4", "Fev", 10, 50, 20),
    ("9", "Mar", 800, 0, 1),
]
HEART, LUNGS = "IX. Coração", "X. Pulmões"

EXPECTED = {
    "diagnosis_fact": [
        ("1", "Cap 09", HEART, 30),
        ("1", "Cap 10", LUNGS, 30),
        ("2", "Cap 10", LUNGS, 15),
        ("2", "Cap 22", "Cap 22", 5),
    ],
    "dominant_diagnosis": [("1", "Cap 09", HEART, 30), ("2", "Cap 10", LUNGS, 15)],
    "top_diagnoses_per_municipality": [
        ("1", 1, HEART, 30),
        ("1", 2, LUNGS, 30),
        ("2", 1, LUNGS, 15),
        ("2", 2, "Cap 22", 5),
    ],
    "diagnosis_share": [("Cap 22", 5, 6.3), (HEART, 30, 37.5), (LUNGS, 45, 56.3)],
    "q2_top_diagnoses": [
        (1, LUNGS, "Pulmões", 45, 56.3, 56.3),
        (2, HEART, "Coração", 30, 37.5, 93.8),
        (3, "Cap 22", "Cap 22", 5, 6.3, 100.1),
    ],
    "state_month_fact": [
        ("33", "Rio", "2025-01", 15),
        ("35", "Sul", "2025-01", 15),
        ("35", "Sul", "2025-02", 0),
        ("41", "Alto", "2025-01", 2),
    ],
    "state_ranking": [
        (1, "Rio", 15, 32, 46.9),
        (2, "Sul", 15, 32, 46.9),
        (3, "Alto", 2, 32, 6.2),
    ],
    "monthly_series": [
        ("2025-01", 2730, 2_502_000, 916.48),
        ("2025-02", 740, 2050, 2.77),
        ("2025-03", 1530, 2000, 1.31),
    ],
    "overall_trend_line": [
        ("2025-01", 0, 2730, -600, 6800 / 3, 6800 / 3),
        ("2025-02", 1, 740, -600, 6800 / 3, 5000 / 3),
        ("2025-03", 2, 1530, -600, 6800 / 3, 3200 / 3),
    ],
    "municipality_series": [
        *(
            (code, 3, '["2025-01","2025-02","2025-03"]', "[365,365,365]")
            for code in "12"
        ),
        ("3", 1, '["2025-01"]', "[2000]"),
        ("4", 1, '["2025-02"]', "[10]"),
        ("9", 1, '["2025-03"]', "[800]"),
    ],
    "orphan_keys": [("9", 1, 800)],
    "model_cohort": [
        *((code, MUNICIPALITY_NAMES[code], True, True, None) for code in "123"),
        ("4", "d", True, False, "Longa permanência"),
        ("5", "e", False, False, "Sem leitos SUS"),
    ],
    "q1_over_capacity": [(1, "1", "a", 10, 1095, 120)],
    "q4_bed_scarcity": [
        (1, "1", "a", 100_000, 10, 1, 120),
        (2, "3", "c", 200_000, 40, 2, 50),
    ],
    "q5_highest_cost": [(1, "3", "c", 2000, 2.5, 1250)],
    "regional_panel": [
        ("North", 2, 199_999, 30, 2190, 0, 2.74, 1.5, 1, 1),
        ("South", 2, 350_000, 41, 2010, 2.5, 1243.81, 1.17, 0, 0),
    ],
    "q6_critical_regions": [
        (1, "North", 2, 1, 1, 1.5, 2190),
        (2, "South", 2, 0, 0, 1.17, 2010),
    ],
    "network_capacity": [
        ("1", "a", "North", 100_000, 10, 120, "Crítico", 2, 2, 1, 0),
        ("2", "b", "North", 99_999, 20, 90, "Atenção", 0, 0, 0, 0),
        ("3", "c", "South", 200_000, 40, 50, "Adequado", 0, 0, 0, 0),
        ("4", "d", "South", 150_000, 1, 54.8, "Não aplicável", 0, 0, 0, 0),
        ("5", "e", None, 0, 0, None, "Não aplicável", 0, 0, 0, 0),
    ],
    "q8_alerted_infrastructure": [
        (1, "1", "a", 10, 120, 2, 2, 1),
        (2, "2", "b", 20, 90, 0, 0, 0),
    ],
    "control_totals": [(5, 4200, 0, 71, 1, 1, 5000, 2_506_050)],
    "headline_kpis": [
        (
            4200,
            2_506_050,
            2_506_050 / 4200,
            71,
            76,
            549_999,
            5,
            4,
            1,
            1,
            1,
            18_450 / 4200,
        )
    ],
    "alert_distribution": [
        (1, "Crítico", 1, 100 / 3),
        (2, "Atenção", 1, 100 / 3),
        (3, "Adequado", 1, 100 / 3),
    ],
    "network_coverage": [(5, 4, 80, 4, 80)],
    "longest_stay": [
        (1, "4", "d", 150_000, 1, 10, 20, 54.8),
        (2, "2", "b", 99_999, 20, 1095, 6, 90),
        (3, "1", "a", 100_000, 10, 1095, 4, 120),
        (4, "3", "c", 200_000, 40, 2000, 3.65, 50),
    ],
    "threshold_counts": [
        ("media_permanencia", 8, 4, 1),
        ("media_permanencia", 20, 4, 1),
        ("r2", 0.4, 0, 0),
        ("r2", 0.5, 0, 0),
    ],
    "fact_profile": [
        ("fato_cid_capitulo", 4, 2, None, 3, None, None),
        ("fato_internacao_mes", 9, 5, 3, None, "2025-01", "2025-03"),
        ("fato_uf_mes", 4, 3, 2, None, "2025-01", "2025-02"),
    ],
    # The revision doubles January admissions for municipalities 2 and 3. Only 3 had no prior alert.
    "alert_changes_after_revision": [
        ("2", "b", "Atenção", "Crítico", 90, 120, False),
        ("3", "c", "Adequado", "Crítico", 50, 100, True),
    ],
    # Of the three records, one is a duplicate and one is superseded (municipality 1 corrected to 4).
    "indicators_from_admissions": [
        *(
            (code, beds, 0, 0, 0, None, 0, 0, 0, 0, "Sem internações", "Não aplicável")
            for code, beds in (("1", 10), ("2", 20), ("3", 40))
        ),
        ("4", 1, 1, 7, 11, 0, 0.01, 1, 3, 7, "Permanência elevada", "Adequado"),
        ("5", 0, 0, 0, 0, None, 0, None, None, 0, "Sem internações", "Não aplicável"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    code_regions = zip("12345", ("North", "North", "South", "South", None))
    base_facility = {
        "codigo_municipio": 1,
        "estabelecimento_possui_centro_cirurgico": 1,
    }
    facilities = [
        base_facility
        | {"codigo_cnes": n, "estabelecimento_possui_centro_obstetrico": n}
        for n in (0, 1, 1)
    ]
    header = b"codigo,periodo,internacoes,valor_total,media_permanencia\n"
    revision_csv = header + b"2,2025-01,730,0,6\n3,2025-01,4000,0,3.65"
    chapter_rows = [
        ("1", "Cap 10", 30.0),
        ("1", " Cap 09 ", 30.9),
        ("1", "Total", 60.0),
        ("2", "Cap 10", 15.0),
        ("2", "Cap 10", 2.0),
        ("2", "Cap 22", 5.0),
        ("3", "Cap 09", 0.0),
    ]
    admission_rows = [(1, "1", 3), (2, "4", 11), (2, "4", 11)]
    return write_inputs(
        tmp_path_factory.mktemp("worked"),
        ibge_municipios=[
            (code, code, MUNICIPALITY_NAMES[code], None, region)
            for code, region in code_regions
        ],
        ibge_populacao=zip("1234", "1234", "abcd", (100_000, 99_999, 200_000, 150_000)),
        cnes_leitos=zip("12345", "abcde", (10, 20, 40, 1, 5), (10, 20, 40, 1, 0)),
        sih_internacoes_mes=[
            (code, "", f"2025/{m}", float(n)) for code, m, n, _, _ in MONTHLY_ROWS
        ],
        sih_valor_mes=[
            (code, "", f"2025/{m}", amount) for code, m, _, amount, _ in MONTHLY_ROWS
        ],
        sih_permanencia_mes=[
            (code, "", f"2025/{m}", stay) for code, m, _, _, stay in MONTHLY_ROWS
        ],
        sih_cid_capitulo=[
            (code, "", chapter, count) for code, chapter, count in chapter_rows
        ],
        sih_uf_mes=[
            ("35", "Sul", "2025/Jan", 15.0),
            ("35", "Sul", "2025/jan", 9.0),
            ("35", "Sul", "2025/Fev", None),
            ("33", "Rio", "2025/Jan", 15.0),
            ("41", "Alto", "2025/Jan", 2.0),
        ],
        sih_aih=[
            (1, version, "a2501.dbf", code, None, None, None, None, days, 7)
            for version, code, days in admission_rows
        ],
        vocabulario=[("Cap 09", "capitulo", HEART), ("Cap 10", "capitulo", LUNGS)],
        cnes_paginas=[
            (1, "1", 5, 0, RECEIVED_AT, dumps({"estabelecimentos": facilities}))
        ],
        arquivos_brutos=[landed(1, "csv", "fato_mensal", revision_csv)],
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_query(name):
        return collect_sorted_tuples(available_queries()[name](spark, data_dir))

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in (*EXPECTED, "key_constraints")
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == [pytest.approx(row) for row in EXPECTED[name]]


def test_key_constraints_reports_violations(results):
    violations = {
        row[:2]: row[2:4] for row in results["key_constraints"].result() if not row[4]
    }
    assert violations == {
        ("sih_internacoes_mes", "foreign_key"): (9, 1),
        ("sih_valor_mes", "foreign_key"): (9, 1),
        ("sih_permanencia_mes", "foreign_key"): (9, 1),
        ("sih_cid_capitulo", "primary_key"): (7, 1),
        ("sih_uf_mes", "primary_key"): (5, 1),
    }


def create_tied_municipalities(spark, count=20):
    """Create municipalities with distinct keys and identical metrics that pass every ranking filter."""
    metric_columns = (
        *dashboard.MUNICIPALITY_COLUMNS[3:19],
        "municipios",
        "municipios_criticos",
        "municipios_atencao",
        "leitos_10k_hab",
        "estabelecimentos_hospitalares",
        "unidades_com_centro_cirurgico",
        "unidades_com_centro_obstetrico",
    )
    return spark.range(count, numPartitions=3).selectExpr(
        *(f"string(30 - id) AS {name}" for name in ("codigo", "regiao", "municipio")),
        *(f"100000 AS {name}" for name in metric_columns),
        "'Crítico' AS alerta_capacidade",
        "'Agudos' AS perfil_permanencia",
    )


@pytest.mark.parametrize(
    "question, length",
    [
        (questions.over_capacity, 10),
        (questions.fastest_growth, 8),
        (questions.steepest_trends, 12),
        (questions.bed_scarcity, 8),
        (questions.highest_cost, 8),
        (questions.critical_regions, 10),
        (questions.alerted_infrastructure, 15),
        (questions.most_critical, 15),
        (questions.longest_stay, 6),
    ],
)
def test_rankings_apply_limit_and_break_ties_by_smallest_key(spark, question, length):
    assert [
        row[:2]
        for row in collect_sorted_tuples(question(create_tied_municipalities(spark)))
    ] == [(n, str(10 + n)) for n in range(1, length + 1)]


def test_fastest_growth_requires_min_admissions_positive_slope_and_min_r2(spark):
    schema = (
        "codigo string, internacoes_12m int, variacao_anualizada_pct double, r2 double"
    )
    rows = [
        ("edge", 600, 0.1, 0.4),
        ("few", 599, 36, 1),
        ("flat", 600, 0, 1),
        ("noisy", 600, 24, 0.399),
        ("steep", 600, 12, 1),
    ]
    trends_df = create_df(spark, schema, rows).selectExpr(
        "*", "'' AS municipio", "variacao_anualizada_pct / 12 AS variacao_mensal_pct"
    )
    assert collect_sorted_tuples(
        questions.fastest_growth(trends_df), "posicao", "codigo"
    ) == [(1, "steep"), (2, "edge")]
    assert collect_sorted_tuples(
        questions.steepest_trends(trends_df, 2), "posicao", "codigo"
    ) == [(1, "few"), (2, "noisy")]


def test_highest_cost_requires_2000_admissions(spark):
    municipalities_df = (
        create_tied_municipalities(spark, 2)
        .drop("internacoes_12m")
        .selectExpr("*", "1970 + int(codigo) AS internacoes_12m")
    )
    assert collect_sorted_tuples(
        questions.highest_cost(municipalities_df), "internacoes_12m"
    ) == [(2000,)]


def test_trend_requires_600_admissions_and_six_months_and_counts_include_empty_classes(
    spark,
):
    series = {
        "edge": [75, 85, 95, 105, 115, 125],
        "few": [99] + [100] * 5,
        "short": [500] * 5,
    }
    rows = [
        (code, f"2025-0{x + 1}", y)
        for code, ys in series.items()
        for x, y in enumerate(ys)
    ]
    fact_df = create_df(spark, MONTHLY_FACT_SCHEMA, rows)
    fitted_rows = collect_sorted_tuples(
        trends.fitted_values(fact_df.select("codigo"), fact_df),
        "codigo",
        "x",
        "ajustado",
    )
    assert fitted_rows == [pytest.approx(("edge", x, 75 + 10 * x)) for x in range(6)]
    classes_df = create_df(
        spark, "classificacao string", [("Alta",), ("Alta",), ("Queda forte",)]
    )
    assert collect_sorted_tuples(trends.count_trend_classes(classes_df)) == [
        (1, "Alta forte", 0),
        (2, "Alta", 2),
        (3, "Estavel", 0),
        (4, "Queda", 0),
        (5, "Queda forte", 1),
    ]


def test_components_are_scaled_between_the_5th_and_95th_percentile(spark):
    cohort_df = spark.range(21).selectExpr(
        "id AS codigo",
        "1 AS leitos_sus",
        "1 AS internacoes_12m",
        "'Agudos' AS perfil_permanencia",
        *(
            f"double(id) AS {name}"
            for name in ("ocupacao_estimada_pct", "leitos_sus_10k_hab")
        ),
        "5D AS internacoes_mil_hab",
        "double(NULL) AS variacao_trimestral_pct",
    )
    scaled_rows = collect_sorted_tuples(
        criticality.compute_components(cohort_df).filter("codigo IN (0, 1, 10, 19, 20)")
    )
    assert scaled_rows == [
        (0, 0, 0, 1, 0),
        (1, 0, 0, 1, 0),
        (10, 0.5, 0, 0.5, 0),
        (19, 1, 0, 0, 0),
        (20, 1, 0, 0, 0),
    ]


def test_enrichment_keeps_municipalities_without_model_output(spark):
    model_columns = (
        "variacao_mensal_pct",
        "variacao_anualizada_pct",
        "r2",
        "indice_criticidade",
    )
    municipalities_df = create_tied_municipalities(spark, 2).selectExpr(
        "*", "'' AS regiao_intermediaria", "'' AS perfil_dominante"
    )
    model_df = municipalities_df.filter("codigo = 30").selectExpr(
        "*", "'hub' AS perfil_cluster", "1 AS posicao"
    )
    enriched_df = dashboard.enrich_municipalities(
        municipalities_df.drop(*model_columns), model_df, model_df, model_df
    )
    assert collect_sorted_tuples(
        enriched_df, "codigo", "perfil_cluster", "posicao", "r2"
    ) == [("29", None, None, None), ("30", "hub", 1, 100_000)]


def test_classification_mismatches_exclude_matching_rows(spark):
    table_df = create_tied_municipalities(spark, 2)
    view_df = table_df.drop("alerta_capacidade").selectExpr(
        "*", "if(codigo = 30, 'Atenção', 'Crítico') AS alerta_capacidade"
    )
    mismatches_df = quality.find_classification_mismatches(table_df, view_df)
    assert collect_sorted_tuples(
        mismatches_df, "codigo", "alerta_capacidade", "alerta_capacidade_visao"
    ) == [("30", "Crítico", "Atenção")]
