"""Test that data quality checks catch injected defects and only errors block a delivery."""

import pytest

from tests.support import collect_by_key, create_df, collect_sorted_tuples, write_inputs
from wardlens import cli
from wardlens.operators import quality

VALID_INDICATOR_ROW = {
    "populacao": 10,
    "internacoes_12m": 100,
    "leitos_sus": 1,
    "leitos_existentes": 1,
    "ocupacao_estimada_pct": 50.0,
    "custo_medio_internacao": 100.0,
    "perfil_permanencia": "Agudos",
    "alerta_capacidade": "Adequado",
}
INDICATOR_SCHEMA = ", ".join(
    f"{name} { {int: 'bigint', float: 'double', str: 'string'}[type(value)] }"
    for name, value in VALID_INDICATOR_ROW.items()
)


def write_consistent_inputs(folder, national=1000.0, diagnosed=1000.0):
    return write_inputs(
        folder,
        ibge_municipios=[("351", "3511", "A")],
        sih_internacoes_mes=[("351", "A", "2025/Jan", 1000.0)],
        sih_valor_mes=[("351", "A", "2025/Jan", 500_000)],
        sih_cid_capitulo=[("351", "A", "Cap 01", diagnosed)],
        sih_uf_mes=[("35", "X", "2025/Jan", national)],
    )


@pytest.mark.parametrize(
    "defect, status, logged",
    [
        ({}, 0, []),
        (
            {"diagnosed": 999.0},
            0,
            [("WARNING", "diagnosis_total: found 999, expected 1000")],
        ),
        (
            {"national": 1001.0},
            1,
            [("ERROR", "national_total: found 1001, expected 1000")],
        ),
    ],
)
def test_check_command_fails_only_on_errors(
    spark, tmp_path, caplog, defect, status, logged
):
    assert (
        cli.main(["check", "--data", write_consistent_inputs(tmp_path, **defect)])
        == status
    )
    wardlens_logs = [
        record for record in caplog.records if record.name.startswith("wardlens")
    ]
    assert [(record.levelname, record.message) for record in wardlens_logs] == logged


def test_check_command_respects_state_option(spark, tmp_path):
    assert (
        cli.main(
            ["check", "--data", write_consistent_inputs(tmp_path), "--state", "33"]
        )
        == 1
    )


@pytest.mark.parametrize(
    "check, defect",
    [
        ("negative_population", {"populacao": -1}),
        ("negative_admissions", {"internacoes_12m": -1}),
        ("public_beds_exceed_total", {"leitos_sus": 2}),
        ("occupancy_without_beds", {"leitos_sus": 0}),
        ("long_stay_alerted", {"perfil_permanencia": "Longa permanência"}),
        ("implausible_cost", {"custo_medio_internacao": 50_000.01}),
    ],
)
def test_each_invariant_catches_its_defect(spark, check, defect):
    indicators_df = create_df(
        spark, INDICATOR_SCHEMA, [VALID_INDICATOR_ROW, VALID_INDICATOR_ROW | defect]
    )
    failed_df = quality.check_indicator_invariants(
        indicators_df, spark.range(3)
    ).filter("NOT passed")
    assert dict(collect_sorted_tuples(failed_df, "check_name", "observed")) == {
        check: 1,
        "municipality_count": 2,
    }


def test_detects_stale_published_figures(spark):
    current_df = create_df(
        spark,
        INDICATOR_SCHEMA,
        [VALID_INDICATOR_ROW | {"alerta_capacidade": "Crítico"}],
    )
    published_df = quality.headline_figures(
        create_df(spark, INDICATOR_SCHEMA, [VALID_INDICATOR_ROW])
    )
    kpis_df = create_df(spark, "internacoes_12m bigint", [(99,)])
    observed_df = quality.headline_figures(current_df)
    failed_df = quality.check_published(observed_df, published_df, kpis_df).filter(
        "NOT passed"
    )
    assert set(collect_by_key(failed_df, "check_name")) == {"criticos", "payload"}
