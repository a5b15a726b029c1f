"""Tests for the full refresh, the dashboard tables and the CLI."""

import json
import shutil

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    query_duckdb,
    create_df,
    read_input_rows,
    read_json_document,
    collect_dicts,
    collect_sorted_tuples,
    write_inputs,
)
from wardlens import cli
from wardlens.operators import dashboard
from wardlens.operators.quality import PUBLISHED_METRIC_EXPRESSIONS
from wardlens.plans import (
    checks,
    facilities_sql,
    modelling,
    refresh,
    serving,
    serving_sql,
)
from wardlens.plans.star_schema_sql import MUNICIPALITY_INDICATORS


@pytest.fixture(scope="module")
def first_run(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refresh")
    return output_dir, collect_dicts(
        refresh.full_refresh(spark, medium_dir, str(output_dir))
    )


def drop_cluster_profile(rows):
    assert all(
        (row["perfil_cluster"] is None) == (row["posicao"] is None) for row in rows
    )
    return [
        {name: row[name] for name in row if name != "perfil_cluster"} for row in rows
    ]


def test_full_refresh_matches_brute_force_extraction_and_sql(
    first_run, medium_dir, tmp_path
):
    extracted_dir = write_inputs(tmp_path, **brute_force.build_raw_tables(medium_dir))
    sql = f"""
        SELECT {", ".join(refresh.OVERVIEW_COLUMNS[:-1])}, coalesce(n, 0) AS estabelecimentos
        FROM ({serving_sql.ENRICHED_WITHOUT_CLUSTER})
        LEFT JOIN (SELECT codigo, count(*) AS n FROM ({facilities_sql.FACILITY_EXTRACT}) GROUP BY 1)
        USING (codigo)"""
    assert_same_rows(
        drop_cluster_profile(first_run[1]), query_duckdb(extracted_dir, sql)
    )


def test_summary_document(first_run):
    output_dir, rows = first_run
    summary = read_json_document(output_dir / "painel/resumo")
    assert [source.split(":")[0] for source in summary["meta"].pop("fontes")] == [
        "SIH/SUS",
        "CNES",
        "IBGE",
    ]
    assert summary["meta"] == {
        "uf": "35",
        "periodo_inicio": "2024-07",
        "periodo_fim": "2025-06",
    }
    assert summary["periodos"] == sorted(
        month["periodo"] for month in summary["serie_estado"]
    )
    assert all(month["valor_total"] > 0 for month in summary["serie_estado"])
    assert summary["kpis"]["municipios"] == len(rows)
    assert summary["ranking_uf"][0]["posicao"] == 1 and summary["cid_estado"]
    assert summary["modelos"]["clusterizacao"]["k_escolhido"] == 4


def test_check_delivery_validates_stored_output(spark, first_run):
    output_dir, rows = first_run
    report = collect_by_key(checks.check_delivery(spark, str(output_dir)), "check_name")
    assert len(report) == 19 and report["payload"]["passed"]
    assert report["payload"]["expected"] == sum(row["internacoes_12m"] for row in rows)
    published_metrics = {
        name: report[name]["observed"] for name in PUBLISHED_METRIC_EXPRESSIONS
    } | {"municipios": 1}
    published_df = create_df(spark, "numeros_publicados", published_metrics.items())
    stale_report_df = checks.check_delivery(
        spark, str(output_dir), published_df
    ).filter("family = 'published'")
    assert collect_sorted_tuples(
        stale_report_df.filter("NOT passed"), "check_name"
    ) == [("municipios",)]


def test_delivery_check_reads_published_metrics_from_input_table(
    spark, medium_dir, first_run
):
    report = collect_by_key(
        checks.delivery_check(spark, medium_dir, str(first_run[0])), "check_name"
    )
    published_metrics = {
        row["nome"]: row["valor"]
        for row in read_input_rows(medium_dir, "numeros_publicados")
    }
    assert all(
        report[name]["expected"] == published_metrics.get(name)
        for name in PUBLISHED_METRIC_EXPRESSIONS
    )
    assert report["cluster_n"]["observed"] == sum(
        row["posicao"] is not None for row in first_run[1]
    )
    exit_code = cli.main(
        ["check", "--delivery", str(first_run[0]), "--data", medium_dir]
    )
    assert exit_code == any(
        row["severity"] == "error" and not row["passed"] for row in report.values()
    )


@pytest.mark.parametrize(
    "folder, section, figure, check",
    [
        ("armazem/modelo_metricas", "clusterizacao", "n_municipios", "cluster_n"),
        ("painel/resumo", "kpis", "internacoes_12m", "payload"),
    ],
)
def test_stale_document_fails_delivery_check(
    spark, first_run, tmp_path, folder, section, figure, check
):
    baseline_report_df = checks.check_delivery(spark, str(first_run[0]))
    copy_dir = tmp_path / "copy"
    shutil.copytree(
        first_run[0],
        copy_dir,
        ignore=lambda directory, names: names if directory.endswith(folder) else [],
    )
    document = read_json_document(first_run[0] / folder)
    document[section][figure] -= 1
    (copy_dir / folder / "part-0.json").write_text(json.dumps(document))
    published_df = baseline_report_df.selectExpr(
        "check_name AS nome", "observed AS valor"
    )
    failed_df = checks.check_delivery(spark, str(copy_dir), published_df).filter(
        "family = 'published' AND NOT passed"
    )
    assert collect_sorted_tuples(failed_df, "check_name", "run_passed") == [
        (check, False)
    ]


def test_exported_indicators_round_trip_with_source_metadata(
    spark, awkward_dir, tmp_path
):
    exported_df = serving.delivery_export(spark, awkward_dir, str(tmp_path), state="33")
    expected = query_duckdb(awkward_dir, MUNICIPALITY_INDICATORS)
    expected_with_nulls = [
        {name: None if v == "" else v for name, v in row.items()} for row in expected
    ]
    assert_same_rows(
        collect_dicts(exported_df.select(*exported_df.columns[:25])),
        expected_with_nulls,
    )
    meta = read_json_document(tmp_path / "painel/resumo")["meta"]
    assert set(collect_sorted_tuples(exported_df, *meta)) == {
        ("33", meta["periodo_inicio"], meta["periodo_fim"], "|".join(meta["fontes"]))
    }


def test_rerun_with_reuse_extracted_repairs_partial_output(
    spark, medium_dir, first_run
):
    output_dir, rows = first_run
    # Simulate a corrupt part file left by an interrupted write.
    (output_dir / "armazem/dim_municipio/part-99999.parquet").write_text("half a file")
    rerun_df = refresh.full_refresh(
        spark, medium_dir, str(output_dir), reuse_extracted=True
    )
    assert_same_rows(collect_dicts(rerun_df), rows)


def test_reuse_extracted_requires_complete_extraction(spark, medium_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete extraction"):
        cli.main(
            [
                "refresh",
                "--data",
                medium_dir,
                "--output",
                str(tmp_path),
                "--reuse-extracted",
            ]
        )


def test_enriched_municipalities(spark, small_dir):
    enriched_df = serving.enriched_municipalities(spark, small_dir)
    expected = query_duckdb(small_dir, serving_sql.ENRICHED_WITHOUT_CLUSTER)
    assert_same_rows(drop_cluster_profile(collect_dicts(enriched_df)), expected)
    expected_profiles = collect_sorted_tuples(
        modelling.kmeans_clusters(spark, small_dir), "codigo", "perfil_cluster"
    )
    assert (
        collect_sorted_tuples(
            enriched_df.filter("posicao > 0"), "codigo", "perfil_cluster"
        )
        == expected_profiles
    )


def test_search_ignores_case_and_accents_in_query_and_data(spark):
    schema = (
        "codigo string, municipio string, regiao_intermediaria string, alerta_capacidade string,"
        " populacao bigint"
    )
    rows = [
        ("1", "ÁGUAS", "Vale", "x", 9),
        ("2", "Paraguaçu", "vale", "x", 3),
        ("3", "Agua", None),
    ]
    matches_df = dashboard.search(
        create_df(spark, schema, rows),
        "a\N{COMBINING ACUTE ACCENT}GUA",
        "",
        None,
        "populacao",
        False,
    )
    assert collect_sorted_tuples(matches_df, "posicao", "codigo") == [
        (1, "2"),
        (2, "1"),
    ]


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "q1_over_capacity" in capsys.readouterr().out
    output_path = str(tmp_path / "ranking")
    assert (
        cli.main(["run", "state_ranking", "--data", small_dir, "--save", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 27
