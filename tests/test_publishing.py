"""Tests for catalog publishing, external tables and the warehouse load."""

import json
import os

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    query_duckdb,
    read_input_rows,
    collect_dicts,
    collect_sorted_tuples,
    write_inputs,
)
from wardlens import glossary
from wardlens.plans import (
    facilities_sql,
    modelling_sql,
    publishing,
    reports_sql,
    star_schema_sql,
)
from wardlens.runtime import get_shared_dir
from wardlens.sources.catalog import register_table
from wardlens.sources.files import write_parquet

PUBLISHED_VIEW_SQL = {
    "mv_indicadores_municipio": star_schema_sql.MUNICIPALITY_INDICATORS_VIEW,
    "vw_serie_estado": reports_sql.MONTHLY_SERIES,
    "vw_perfil_assistencial": reports_sql.DIAGNOSIS_SHARE,
    "vw_capacidade_rede": reports_sql.NETWORK_CAPACITY,
    "vw_painel_regional": reports_sql.REGIONAL_PANEL,
    "vw_cnes_estabelecimentos": facilities_sql.FACILITY_FLATTEN,
    "mv_tendencia_municipio": modelling_sql.DEMAND_TRENDS,
}


def test_catalog_publish_matches_sql_and_is_idempotent(
    own_database, small_dir, tmp_path
):
    first_result = collect_dicts(
        publishing.catalog_publish(own_database, small_dir, str(tmp_path))
    )
    data_dictionary = collect_dicts(
        publishing.catalog_publish(own_database, small_dir, str(tmp_path))
    )
    assert_same_rows(data_dictionary, first_result)
    other_session = own_database.newSession()
    database = own_database.catalog.currentDatabase()
    for name, sql in PUBLISHED_VIEW_SQL.items():
        df, expected = other_session.table(f"{database}.{name}"), query_duckdb(
            small_dir, sql
        )
        entries = [entry for entry in data_dictionary if entry["objeto"] == name]
        assert_same_rows(collect_dicts(df), expected)
        assert [(entry["coluna"], entry["tipo"]) for entry in entries] == df.dtypes
        assert all(
            entry["descricao"] and entry["registros"] == len(expected)
            for entry in entries
        )
        assert (
            own_database.catalog.getTable(name).description
            == glossary.TABLE_DESCRIPTIONS[name]
        )
    assert {
        entry["coluna"]: entry["dominio"]
        for entry in data_dictionary
        if entry["dominio"]
    } == {
        "alerta_capacidade": "Adequado|Atenção|Crítico|Não aplicável|Sem leitos SUS",
        "perfil_permanencia": "Agudos|Longa permanência|Permanência elevada|Sem internações",
        "classificacao": "Alta|Alta forte|Estavel|Queda|Queda forte",
    }


def test_views_match_sql_on_edge_cases_and_use_persistent_storage(
    own_database, awkward_dir
):
    publishing.catalog_publish(own_database, awkward_dir)
    for name in publishing.VIEW_FIGURES:
        assert_same_rows(
            collect_dicts(own_database.table(name)),
            query_duckdb(awkward_dir, PUBLISHED_VIEW_SQL[name]),
        )
    files = own_database.table("vw_serie_estado").inputFiles()
    assert files and not any(
        get_shared_dir(own_database).removeprefix("file:") in path for path in files
    )


def test_views_reflect_reloaded_base_tables(own_database, small_dir, tmp_path):
    pages = read_input_rows(small_dir, "cnes_paginas")
    landed_dir = write_inputs(
        tmp_path / "landed", **brute_force.build_raw_tables(small_dir)
    )
    extracted_positions = [
        (row["pagina_id"], row["posicao"])
        for row in query_duckdb(landed_dir, facilities_sql.FACILITY_EXTRACT)
    ]
    pages_by_id = {page["pagina_id"]: page for page in pages}
    documents = [
        json.loads(pages_by_id[page_id]["corpo"])["estabelecimentos"][position - 1]
        for page_id, position in extracted_positions
    ]
    merged_page = pages[0] | {
        "tipo_unidade": 5,
        "corpo": json.dumps({"estabelecimentos": documents}),
    }
    reloaded_dir = write_inputs(
        tmp_path / "reloaded",
        **brute_force.build_raw_tables(small_dir) | {"cnes_paginas": [merged_page]},
    )
    expected = [
        {
            "etapa": stage,
            "objeto": view,
            "chave": str(row[key_col]),
            "valor": row[metric_col],
        }
        for stage, data_dir in (("antes", small_dir), ("depois", reloaded_dir))
        for view, (key_col, metric_col) in publishing.VIEW_FIGURES.items()
        for row in query_duckdb(data_dir, PUBLISHED_VIEW_SQL[view])
    ]
    assert_same_rows(
        collect_dicts(publishing.views_after_reload(own_database, small_dir)), expected
    )


def test_quarter_lookup_is_pruned_unless_quarterly_change_is_selected(
    own_database, tmp_path, capsys
):
    admissions = {
        "2025/Jan": 1.0,
        "2025/Fev": 2.0,
        "2025/Mar": 5.0,
        "2025/Abr": 9.0,
        None: 100.0,
    }
    codes = ("1", "1", "2", None)
    data_dir = write_inputs(
        tmp_path,
        ibge_municipios=[(code, code, None, "", "Vale") for code in codes],
        sih_internacoes_mes=[
            (code, "", *item) for code in ("1", None) for item in admissions.items()
        ],
    )
    publishing.catalog_publish(own_database, data_dir)

    def count_fact_scans(view: str, *columns: str) -> int:
        own_database.table(view).select(*columns).explain()
        plan_lines = capsys.readouterr().out.splitlines()
        return sum(
            "FileScan" in line and ".fato_internacao_mes[" in line
            for line in plan_lines
        )

    for view in ("mv_indicadores_municipio", "vw_painel_regional"):
        assert count_fact_scans(view, *publishing.VIEW_FIGURES[view]) == 1
    indicators_df = own_database.table("mv_indicadores_municipio")
    assert collect_sorted_tuples(
        indicators_df, "codigo", "internacoes_12m", "variacao_trimestral_pct"
    ) == [
        ("1", 117, 100),
        ("1", 117, 100),
        ("2", 0, None),
        (None, 0, None),
    ]
    assert collect_sorted_tuples(indicators_df, "internacoes_12m") == [
        (0,),
        (0,),
        (117,),
        (117,),
    ]


def test_rejected_rows_report_first_violation(own_database, tmp_path):
    oversized_value = "x" * 121
    data_dir = write_inputs(
        tmp_path,
        ibge_municipios=[
            ("1", "10", "x" * 120),
            ("2", "20", "", oversized_value),
            ("3", "30", " "),
        ],
        sih_internacoes_mes=[("1", "", "2025/Jan", 1.0), ("2", "", "2025/Jan", 1.0)],
        sih_cid_capitulo=[("9", "", oversized_value, 1.0), ("9", "", "Cap 01", 1.0)],
        sih_uf_mes=[("9", "x" * 60, "2025/Jan", 1.0), ("9", "x" * 61, "", 1.0)],
    )
    rejected_df = publishing.load_rejects(own_database, data_dir)
    assert collect_sorted_tuples(
        rejected_df.filter("registro LIKE '{_%}'").drop("registro")
    ) == [
        ("dim_municipio", "2", "", "tamanho"),
        ("dim_municipio", "3", "", "obrigatorio"),
        ("fato_cid_capitulo", "9", "Cap 01", "orfao"),
        ("fato_cid_capitulo", "9", oversized_value, "tamanho"),
        ("fato_internacao_mes", "2", "2025-01", "orfao"),
        ("fato_uf_mes", "x" * 61, "", "tamanho"),
    ]


def test_loaded_and_rejected_rows_are_counted_without_rescanning(
    own_database, tmp_path
):
    municipalities = [
        ("1", "Twice"),
        ("1", "Twice"),
        ("2", None),
        (None, "No code"),
        ("", "Empty code"),
    ]
    data_dir = write_inputs(
        tmp_path,
        ibge_municipios=[(code, code, name) for code, name in municipalities],
        sih_internacoes_mes=[
            (code, "", "2025/Jan", 1.0) for code in ("1", "1", "2", None)
        ],
        sih_cid_capitulo=[("9", "", "Cap 01", 1.0)],
    )
    counts_df = publishing.warehouse_load(own_database, data_dir)
    assert not any("/carga/" in path for path in counts_df.inputFiles())
    assert counts_df.dtypes[1:] == [("registros", "bigint"), ("rejeitados", "bigint")]
    assert collect_sorted_tuples(counts_df) == [
        ("cnes_estabelecimentos", 0, 0),
        ("dim_municipio", 2, 3),
        ("ext_ibge_populacao", 0, 0),
        ("fato_cid_capitulo", 0, 1),
        ("fato_internacao_mes", 2, 1),
        ("fato_uf_mes", 0, 0),
        ("mv_clusters_municipio", 0, 0),
        ("mv_ranking_criticidade", 0, 0),
        ("mv_tendencia_municipio", 0, 0),
    ]


def test_register_table_does_not_replace_managed_table(own_database, tmp_path):
    own_database.range(3).write.saveAsTable("dim_municipio")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(
            own_database, "dim_municipio", str(tmp_path), own_database.range(1).schema
        )
    assert own_database.table("dim_municipio").count() == 3


def test_writer_and_catalog_resolve_relative_paths_consistently(own_database, tmp_path):
    path = os.path.relpath(tmp_path / "my table")
    stored_df = write_parquet(own_database.range(3), path)
    assert register_table(own_database, "numbers", path, stored_df.schema).count() == 3


def test_external_tables_reflect_updated_files(own_database, medium_dir):
    def build_expected_rows(stage, territory, population):
        population_by_code = {row["codigo"]: row for row in population}
        return [
            {"etapa": stage, "codigo": municipality["codigo"]}
            | {
                name: municipality[name] or None
                for name in ("municipio", "regiao_intermediaria")
            }
            | {
                name: population_by_code.get(municipality["codigo"], {}).get(name)
                for name in ("populacao", "ano")
            }
            for municipality in territory
        ]

    input_tables = (
        read_input_rows(medium_dir, name)
        for name in ("ibge_municipios", "ibge_populacao")
    )
    extracted_tables = brute_force.territory(medium_dir), brute_force.population(
        medium_dir
    )
    assert_same_rows(
        collect_dicts(publishing.external_reference_tables(own_database, medium_dir)),
        build_expected_rows("antes", *input_tables)
        + build_expected_rows("depois", *extracted_tables),
    )


def test_reload_overwrites_catalog_tables(own_database, awkward_dir, tmp_path):
    first_counts = collect_sorted_tuples(
        publishing.warehouse_load(own_database, awkward_dir, str(tmp_path))
    )
    counts_df = publishing.warehouse_load(own_database, awkward_dir, str(tmp_path))
    assert collect_sorted_tuples(counts_df) == first_counts
    for name, row in collect_by_key(counts_df, "tabela").items():
        df = own_database.table(name)
        assert df.count() == row["registros"] > 0
        assert all(field.metadata["comment"] for field in df.schema)
    where_clause = "WHERE length(municipio) BETWEEN 1 AND 120"
    select_list = "* REPLACE (nullif(regiao_intermediaria, '') AS regiao_intermediaria)"
    sql = f"SELECT {select_list} FROM ({star_schema_sql.MUNICIPALITY_DIMENSION}) {where_clause}"
    assert_same_rows(
        collect_dicts(own_database.table("dim_municipio")),
        query_duckdb(awkward_dir, sql),
    )
