"""Tests for boundary conditions in the indicator rules."""

import pytest

from tests.support import collect_by_key, create_df, collect_sorted_tuples
from wardlens.operators import conform, indicators
from wardlens.rules import Thresholds

# Case name -> (population, public beds, [(admissions, mean length of stay) per month]).
MUNICIPALITY_CASES = {
    "almost full": (1000, 100, [(7297, 5)]),
    "exactly full": (1000, 100, [(7300, 5)]),
    "exactly 85": (1000, 100, [(6205, 5)]),
    "tie down": (1000, 1, [(1, 4.02), (1, 4.03)]),
    "tie up": (1000, 1, [(1, 4.07), (1, 4.08)]),
    "stay 8": (1000, 1, [(1, 8)]),
    "stay almost 20": (1000, 1, [(50, 20), (50, 19.99)]),
    "no beds": (0, 0, [(5, 3)]),
    "no facts": (0, 0, []),
}


@pytest.fixture(scope="module")
def inputs(spark):
    dimension_df = conform.build_municipality_dimension(
        create_df(
            spark,
            "ibge_municipios",
            [(name, name, name) for name in MUNICIPALITY_CASES],
        ),
        create_df(
            spark,
            "ibge_populacao",
            [(n, n, n, p) for n, (p, _, _) in MUNICIPALITY_CASES.items()],
        ),
        create_df(
            spark,
            "cnes_leitos",
            [(n, n, b, b) for n, (_, b, _) in MUNICIPALITY_CASES.items()],
        ),
    )
    fact_rows = [
        (name, f"2025-{month:02d}", admissions, 100, mean_stay)
        for name, (_, _, series) in MUNICIPALITY_CASES.items()
        for month, (admissions, mean_stay) in enumerate(series, start=1)
    ]
    return dimension_df, create_df(spark, conform.MONTHLY_FACT_SCHEMA, fact_rows)


@pytest.fixture(scope="module")
def both(inputs):
    return [
        collect_by_key(indicators.derive_indicators(*inputs, definition=definition))
        for definition in (indicators.TABLE_DEFINITION, indicators.VIEW_DEFINITION)
    ]


@pytest.mark.parametrize(
    "place, column, in_table, in_view",
    [
        ("almost full", "ocupacao_estimada_pct", 100.0, 100.0),
        ("almost full", "alerta_capacidade", "Crítico", "Atenção"),
        ("exactly full", "alerta_capacidade", "Crítico", "Crítico"),
        ("exactly 85", "alerta_capacidade", "Atenção", "Atenção"),
        ("exactly 85", "giro_leito_ano", 62.0, 62.1),
        ("tie down", "media_permanencia", 4.02, 4.03),
        ("tie up", "media_permanencia", 4.08, 4.08),
        ("stay 8", "perfil_permanencia", "Permanência elevada", "Permanência elevada"),
        (
            "stay almost 20",
            "perfil_permanencia",
            "Longa permanência",
            "Permanência elevada",
        ),
        ("stay almost 20", "alerta_capacidade", "Não aplicável", "Crítico"),
        ("no beds", "alerta_capacidade", "Sem leitos SUS", "Sem leitos SUS"),
        ("no beds", "internacoes_mil_hab", 0.0, None),
        ("no facts", "custo_medio_internacao", 0.0, None),
        ("no facts", "perfil_permanencia", "Sem internações", "Sem internações"),
        ("no facts", "alerta_capacidade", "Não aplicável", "Não aplicável"),
        ("no facts", "variacao_trimestral_pct", None, None),
    ],
)
def test_table_and_view_definitions_at_boundary_values(
    both, place, column, in_table, in_view
):
    assert [rows[place][column] for rows in both] == [in_table, in_view]


def test_indicators_match_worked_example(spark):
    admissions = [1388, 0, 0, 2627, 0, 0, 1345]
    fact_rows = [
        ("1", f"2025-{month:02d}", count, 8_103_843.44 if month == 1 else 0, 8.8)
        for month, count in enumerate(admissions, start=1)
    ]
    dimension_df = conform.build_municipality_dimension(
        create_df(spark, "ibge_municipios", [("1",)]),
        create_df(spark, "ibge_populacao", [{"codigo": "1", "populacao": 35_673}]),
        create_df(spark, "cnes_leitos", [{"codigo": "1", "leitos_sus": 133}]),
    )
    fact_df = create_df(spark, conform.MONTHLY_FACT_SCHEMA, fact_rows)
    expected = {
        "leitos_sus_10k_hab": 37.28,
        "internacoes_mil_hab": 150.25,
        "giro_leito_ano": 40.3,
        "ocupacao_estimada_pct": 97.2,
        "custo_medio_internacao": 1511.91,
        "variacao_trimestral_pct": -3.1,
        "perfil_permanencia": "Permanência elevada",
        "alerta_capacidade": "Atenção",
    }
    assert (
        expected.items()
        <= collect_by_key(indicators.derive_indicators(dimension_df, fact_df))[
            "1"
        ].items()
    )


def test_thresholds_are_configurable(inputs):
    thresholds = Thresholds(long_stay=30, critical_occupancy=85)
    rows = collect_by_key(indicators.derive_indicators(*inputs, thresholds=thresholds))
    for name in ("exactly 85", "stay almost 20"):
        assert rows[name]["alerta_capacidade"] == "Crítico"


def test_quarters_are_derived_from_full_fact_table_and_may_overlap(spark):
    fact_rows = [("early", "2025-01", 10), ("late", "2025-09", 10)]
    fact_rows += [("both", "2025-02", 4), ("both", "2025-05", 6)]
    rollup_df = indicators.annual_rollup(
        create_df(spark, conform.MONTHLY_FACT_SCHEMA, fact_rows)
    )
    columns = (
        "codigo",
        "internacoes_prim_trim",
        "internacoes_ult_trim",
        "variacao_trimestral_pct",
    )
    assert collect_sorted_tuples(rollup_df, *columns) == [
        ("both", 10, 10, 0.0),
        ("early", 10, 0, -100.0),
        ("late", 0, 10, None),
    ]


def test_priority_ranks_alerts_by_code_then_others_by_volume(spark):
    schema = "codigo string, alerta_capacidade string, internacoes_12m bigint"
    rows = [
        ("4", "Crítico", 9),
        ("3", "Atenção", 1),
        ("1", "Adequado", 5),
        ("2", "Adequado", 7),
    ]
    priority_df = indicators.select_priority_municipalities(
        create_df(spark, schema, rows), count=3
    )
    assert collect_sorted_tuples(priority_df) == [
        (1, "3", "alerta", 1),
        (2, "4", "alerta", 9),
        (3, "2", "volume", 7),
    ]
