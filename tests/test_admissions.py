"""Tests for upserting, tabulating and profiling admission records."""

import re

import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    assert_within_rank_error,
    collect_by_key,
    query_duckdb,
    create_df,
    read_input_rows,
    landed,
    collect_dicts,
    collect_sorted_tuples,
    write_inputs,
)
from wardlens import cli
from wardlens.operators import requests
from wardlens.operators.admissions import CURRENT_RECORD_SCHEMA, tabulate
from wardlens.operators.labels import UnknownName, resolve_name
from wardlens.operators.requests import Request, run_request, run_requests
from wardlens.plans import admissions, admissions_sql, star_schema, star_schema_sql
from wardlens.rules import TOTAL, UNKNOWN
from wardlens.sources.crosstab import unpivot_admission_cells, build_raw_table
from wardlens.sources.keyed_table import KeyedTable


def test_upsert_keeps_highest_version_and_replay_writes_no_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), CURRENT_RECORD_SCHEMA, ["n_aih"])
    first_batch = [(1, 1, "a2501.dbf", "35"), (2, 2, "a2501.dbf", "35")]
    second_batch = [
        (1, 2, "other", None),
        (2, 1, "a2502.dbf", "old"),
        *[(3, 1, "a2502.dbf", "33")] * 2,
    ]
    for batch in (first_batch, second_batch, second_batch):
        admissions.upsert_delivery(table, create_df(spark, "sih_aih", batch))
    assert collect_sorted_tuples(
        table.read(), "n_aih", "versao", "periodo", "codigo"
    ) == [
        (1, 2, "other", None),
        (2, 2, "2025-01", "35"),
        (3, 1, "2025-02", "33"),
    ]
    assert spark.read.parquet(str(max(tmp_path.iterdir()))).isEmpty()


@pytest.mark.parametrize(
    "job, sql",
    [
        (admissions.admissions_upsert, admissions_sql.ADMISSIONS_UPSERT),
        (
            star_schema.monthly_fact_revision_merge,
            star_schema_sql.MONTHLY_FACT_REVISION_MERGE,
        ),
    ],
    ids=["admissions", "monthly fact"],
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, job, sql):
    job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        collect_dicts(job(spark, awkward_dir, str(tmp_path))),
        query_duckdb(awkward_dir, sql),
    )


def test_revision_merge_rebuilds_from_raw_tables_unless_reusing_stored_fact(
    spark, tmp_path
):
    def run_merge(**options):
        merged_df = star_schema.monthly_fact_revision_merge(
            spark, data_dir, str(output_dir), **options
        )
        return collect_sorted_tuples(merged_df, "codigo", "internacoes", "origem")

    revision_csv = (
        b"codigo,periodo,internacoes,valor_total,media_permanencia\n22,2025-01,7,1,1"
    )
    output_dir = tmp_path / "out"
    data_dir = write_inputs(
        tmp_path,
        sih_internacoes_mes=[("11", "A", "2025/Jan", 5.0)],
        arquivos_brutos=[landed(1, "csv", "fato_mensal", revision_csv)],
    )
    assert run_merge() == [("11", 5, "mantido"), ("22", 7, "inserido")]
    append_parquet_file(tmp_path, "sih_internacoes_mes", [("11", "A", "2025/Jan", 9.0)])
    assert run_merge(reuse_stored=True) == [("11", 5, "mantido"), ("22", 7, "inserido")]
    assert spark.read.parquet(str(max(output_dir.glob("*/*")))).count() == 1
    assert run_merge() == [("11", 9, "mantido"), ("22", 7, "inserido")]


def test_code_colliding_with_total_label_maps_to_unknown(spark):
    rows = [
        (admission_id, 1, "a2501.dbf", code)
        for admission_id, code in enumerate(["TOTAL", "", "total"])
    ]
    result_df = tabulate(create_df(spark, "sih_aih", rows), ["codigo"], ["2025-01"])
    assert collect_sorted_tuples(result_df, "codigo", "internacoes") == [
        (UNKNOWN, 2),
        (TOTAL, 3),
        ("total", 1),
    ]


def test_resolve_name_prefers_exact_match_over_earlier_substring_match():
    assert resolve_name("VALOR", ["Valor_total", "Valor"]) == "Valor"
    assert resolve_name("válo", ["Valor_total", "Valor"]) == "Valor_total"
    with pytest.raises(UnknownName, match="'--' matches none of: Valor_total, Valor"):
        resolve_name("--", ["Valor_total", "Valor"])


def test_request_allows_same_dimension_for_rows_and_columns(spark):
    records_df = create_df(
        spark, "sih_aih", [(1, 1, "a2501.dbf", "11"), (2, 1, "a2501.dbf", "22")]
    )
    result_df = run_request(
        records_df, Request("munic", "Município", "intern", filters={"MUNICIPIO": "11"})
    )
    expected = [
        (row, column, "Internações", 1)
        for row in ("11", TOTAL)
        for column in ("11", TOTAL)
    ]
    assert collect_sorted_tuples(result_df) == expected


def test_sample_requests_match_hand_computed_results(spark, tmp_path):
    columns = "n_aih versao arquivo codigo capitulo_cid10 faixa_etaria sexo".split()
    columns += ["dias_permanencia", "valor_total"]
    rows = [
        (1, 1, "a2411.dbf", "11", "Cap 01", "young", "F", 3, 1000),
        *[(2, 1, "a2412.dbf", "11", "Cap 01", "young", "F", 4, 10)] * 2,
        (3, 1, "a2412.dbf", "11", "Cap 01", "old", "F", 90, 999),
        (3, 2, "a2501.dbf", "22", "Cap 01", "old", "M", 1, 20.5),
        (4, 1, "a2412.dbf", "11", None, "TOTAL", "F", None, None),
        (5, 1, "undated", "11", "Cap 01", "young", "F", 9, 5000),
        *(
            (n, 1, f"a{n}.dbf", "22", "Cap 02", "old", "", 1, 1)
            for n in range(2502, 2506)
        ),
    ]
    data_dir = write_inputs(tmp_path, sih_aih=[dict(zip(columns, row)) for row in rows])
    result_df = admissions.tabulate_requests(spark, data_dir)
    assert collect_sorted_tuples(
        result_df.select("pedido", "medida", "erro").distinct()
    ) == [
        (1, "Valor_total", None),
        (2, "Média_permanência", None),
        (3, "Internações", None),
        (4, None, "hospital"),
    ]
    assert collect_sorted_tuples(result_df, "pedido", "linha", "coluna", "valor") == [
        *[(1, "11", UNKNOWN, 0), (1, "11", TOTAL, 10), (1, "11", "young", 10)],
        *[(1, "22", TOTAL, 24.5), (1, "22", "old", 24.5)],
        *[(1, TOTAL, UNKNOWN, 0), (1, TOTAL, TOTAL, 34.5)],
        *[(1, TOTAL, "old", 24.5), (1, TOTAL, "young", 10)],
        *[
            (2, "Cap 01", "2024-11", 3),
            (2, "Cap 01", "2024-12", 4),
            (2, "Cap 01", TOTAL, 3.5),
        ],
        *[(2, UNKNOWN, "2024-12", 0), (2, UNKNOWN, TOTAL, 0)],
        *[(2, TOTAL, "2024-11", 3), (2, TOTAL, "2024-12", 2), (2, TOTAL, TOTAL, 2.3)],
        *[
            (3, "F", TOTAL, 2),
            (3, UNKNOWN, TOTAL, 4),
            (3, "M", TOTAL, 1),
            (3, TOTAL, TOTAL, 7),
        ],
        (4, "", "", None),
    ]
    assert admissions.tabulate_requests(spark, data_dir, []).isEmpty()


@pytest.mark.parametrize(
    "months", [2, ("2025-01", "2025-03")], ids=["latest", "listed"]
)
def test_batched_requests_match_individual_requests(spark, small_dir, months):
    records_df = spark.read.parquet(f"{small_dir}/sih_aih.parquet")
    requests_by_id = {
        1: Request("sexo", "sexo", "valor", months, {"cid": ["Cap 09", "Cap 10"]}),
        5: Request("mes", None, "permanencia", ("2024-07",), {"sexo": "M"}),
    }
    expected = [
        (request_id, *row)
        for request_id in requests_by_id
        for row in collect_sorted_tuples(
            run_request(records_df, requests_by_id[request_id])
        )
    ]
    assert (
        collect_sorted_tuples(run_requests(records_df, requests_by_id)) == expected
        and len(expected) > 8
    )


def test_batched_requests_shuffle_records_once(spark, small_dir, monkeypatch, capsys):
    original_materialize = requests.materialize
    monkeypatch.setattr(
        requests, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    admissions.tabulate_requests(
        spark, small_dir, admissions.SAMPLE_REQUESTS * 5
    ).explain()
    plans = capsys.readouterr().out
    assert plans.count("FileScan") == plans.count("hashpartitioning(n_aih") == 1
    assert plans.count("Exchange") == 3


def test_cli_tabulate_resolves_partial_names(spark, small_dir, capsys):
    command = [
        "tabulate",
        "--data",
        small_dir,
        "--months",
        "2025-01",
        "--only",
        "sexo",
        "F",
        "M",
    ]
    assert cli.main([*command, "--rows", "faixa", "--measure", "permanencia"]) == 0
    assert "Média_permanência" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="'hospital' matches none of: Município"):
        cli.main([*command, "--rows", "hospital"])


def test_filters_do_not_shift_month_window(spark):
    rows = [
        {"n_aih": 1, "versao": 1, "arquivo": "a2501.dbf", "sexo": "F"},
        {
            "n_aih": 2,
            "versao": 1,
            "arquivo": "a2502.dbf",
            "sexo": "I",
            "dias_permanencia": 3,
        },
        {"n_aih": 3, "versao": 1, "arquivo": "a2509.dbf", "sexo": "F"},
        {"n_aih": 3, "versao": 2, "arquivo": "a2503.dbf", "sexo": "M"},
    ]
    result_df = tabulate(
        create_df(spark, "sih_aih", rows), ["sexo"], 2, {"sexo": ["F", "I"]}
    )
    assert collect_sorted_tuples(result_df) == [("I", 1, 0, 3.0), ("TOTAL", 1, 0, 3.0)]


def test_tabulation_round_trips_through_html(spark, small_dir):
    tabulation_df = admissions.tabulate_municipality_month(spark, small_dir)
    amounts = {
        (row["codigo"], row["periodo"]): row["valor_total"]
        for row in collect_dicts(tabulation_df)
    }
    codes, months = (sorted(set(key_values)) for key_values in zip(*amounts))

    def format_cell(code: str, month: str) -> str:
        amount = amounts.get((code, month))
        return (
            "-"
            if amount is None
            else f"{amount:,}".translate(str.maketrans(",.", ".,"))
        )

    html_rows = [
        f"<tr><td>{c} NAME<td>" + "<td>".join(format_cell(c, m) for m in months)
        for c in codes
    ]
    html = "<tr><th>Place<th>" + "<th>".join(months) + "".join(html_rows)
    files_df = create_df(
        spark, "arquivos_brutos", [landed(1, "html", "valor_mes", html.encode())]
    )
    fact_df = build_raw_table(unpivot_admission_cells(files_df), "valor_mes").drop(
        "municipio"
    )
    expected = [
        (*key, value)
        for key, value in amounts.items()
        if not {TOTAL, UNKNOWN} & set(key)
    ]
    assert collect_sorted_tuples(fact_df) == sorted(expected)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_admission_profile_is_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records_by_month = {}
    for record in read_input_rows(data_dir, "sih_aih"):
        month = re.sub(r"(?i).*(\d\d)(\d\d)\.dbf$", r"20\1-\2", record["arquivo"])
        records_by_month.setdefault(month, []).append(record)
    profile = collect_by_key(
        admissions.approx_admission_profile(spark, data_dir), "periodo"
    )
    assert set(profile) == set(records_by_month)
    for month, records in records_by_month.items():
        row = profile[month]
        non_null_values = {
            column: [r[column] for r in records if r[column] is not None]
            for column in records[0]
        }
        assert row["registros"] == len(records)
        assert row["internacoes"] == pytest.approx(
            len(set(non_null_values["n_aih"])), rel=0.03
        )
        assert row["municipios"] == pytest.approx(
            len(set(non_null_values["codigo"])), rel=0.03
        )
        for prefix, column in (("dias", "dias_permanencia"), ("valor", "valor_total")):
            for percentile in (50, 95):
                assert_within_rank_error(
                    row[f"{prefix}_p{percentile}"],
                    non_null_values[column],
                    percentile / 100,
                    0.005,
                )
