"""End-to-end tests for deploying the SQL layer."""

from tests.support import collect_sorted_tuples, write_inputs
from wardlens.operators.views import control_totals
from wardlens.plans.deployment import CONTROLS, run_business_queries, warehouse_deploy
from wardlens.plans.publishing import VIEW_FIGURES
from wardlens.sources.files import write_parquet


def test_deploy_is_idempotent_and_control_totals_flag_rejected_rows(
    own_database, tmp_path, caplog
):
    municipalities = {
        "1": ("Kept", 730.0),
        "2": ("x" * 121, 800.0),
        "3": ("Calm", 100.0),
    }
    data_dir = write_inputs(
        tmp_path / "data",
        ibge_municipios=[
            (code, code, name, "", "Vale") for code, (name, _) in municipalities.items()
        ],
        ibge_populacao=[(code, code, "", 1000) for code in municipalities],
        cnes_leitos=[(code, "", 1, 1) for code in municipalities],
        sih_internacoes_mes=[
            (code, "", "2025/Jan", count) for code, (_, count) in municipalities.items()
        ],
        sih_permanencia_mes=[(code, "", "2025/Jan", 1) for code in municipalities],
        sih_valor_mes=[
            (code, "", "2025/Jan", amount) for code, amount in zip("139", (0.1, 0.2, 5))
        ],
    )
    first_report = collect_sorted_tuples(
        warehouse_deploy(own_database, data_dir, str(tmp_path / "out"))
    )
    assert first_report == [
        ("controle", "atencao", None, 0, 0, True),
        ("controle", "criticos", None, 1, 2, False),
        ("controle", "internacoes_12m", None, 830, 1630, False),
        ("controle", "internacoes_fato", None, 830, 1630, False),
        ("controle", "leitos_sus", None, 2, 3, False),
        ("controle", "municipios", None, 2, 3, False),
        ("controle", "recurso_executado", None, 0.3, 0.3, True),
        ("q1", "1", 1, 200, None, None),
        ("q6", "Vale", 1, 1, None, None),
        ("q7", "TOTAL", None, 2, None, None),
        ("q8", "1", 1, 200, None, None),
    ]
    logged_controls = {message.split()[0] for message in caplog.messages} & set(
        CONTROLS
    )
    assert logged_controls == set(CONTROLS) - {"atencao", "recurso_executado"}

    assert (
        collect_sorted_tuples(
            warehouse_deploy(own_database, data_dir, str(tmp_path / "out"))
        )
        == first_report
    )
    assert set(VIEW_FIGURES) < {
        table.name for table in own_database.catalog.listTables()
    }
    cluster_profiles_df = own_database.read.parquet(str(tmp_path / "out/respostas/q7"))
    assert collect_sorted_tuples(cluster_profiles_df.drop("perfil_cluster")) == [
        (1, 27.4, 10, 100),
        (1, 200, 10, 730),
    ]


def test_materialized_indicator_view_is_shared_and_matches_direct_queries_on_edge_cases(
    own_database, tmp_path, monkeypatch
):
    municipalities = [
        ("1", "Twice"),
        ("1", "Twice"),
        ("2", "No beds"),
        ("3", "Idle"),
        ("4", None),
    ]
    municipalities += [(None, "No code"), ("", "Empty code")]
    monthly_keys = [
        (code, "", "2025/Jan") for code in ("1", "1", "2", "4", None, "")
    ] + [("1", "", None)]
    data_dir = write_inputs(
        tmp_path / "data",
        ibge_municipios=[
            (code, code, name, None, "Vale") for code, name in municipalities
        ],
        ibge_populacao=[("1", "1", "", 200_000), ("3", "3", "", 100_000)],
        cnes_leitos=[("1", "", 1, 1), ("3", "", 2, 2)],
        sih_internacoes_mes=[(*key, 2500.0) for key in monthly_keys],
        sih_permanencia_mes=[(*key, 1) for key in monthly_keys],
        sih_valor_mes=[(*key, 100) for key in monthly_keys],
    )
    input_files = {}

    def spy_write_parquet(df, path):
        input_files[path.rpartition("/")[2]] = " ".join(df.inputFiles())
        return write_parquet(df, path)

    def spy_control_totals(indicators_df, fact_df):
        input_files["controle"] = " ".join(indicators_df.inputFiles())
        return control_totals(indicators_df, fact_df)

    monkeypatch.setattr("wardlens.plans.deployment.write_parquet", spy_write_parquet)
    monkeypatch.setattr("wardlens.operators.views.control_totals", spy_control_totals)
    report_df = warehouse_deploy(own_database, data_dir, str(tmp_path / "out"))
    (shared_files,) = {input_files[name] for name in ("q1", "q4", "q5", "controle")}
    assert "fato_internacao_mes" not in shared_files

    direct_results = {
        name: collect_sorted_tuples(df)
        for name, df in run_business_queries(own_database).items()
    }
    assert [len(direct_results[name]) for name in ("q1", "q4", "q5")] == [2, 3, 3]
    for name, rows in direct_results.items():
        assert (
            collect_sorted_tuples(
                own_database.read.parquet(str(tmp_path / "out/respostas" / name))
            )
            == rows
        )
    published_dfs = map(
        own_database.table, ("mv_indicadores_municipio", "fato_internacao_mes")
    )
    expected = control_totals(*published_dfs).first()
    actual = dict(
        collect_sorted_tuples(report_df.filter("secao = 'controle'"), "chave", "valor")
    )
    assert actual == {name: expected[name] for name in CONTROLS}
