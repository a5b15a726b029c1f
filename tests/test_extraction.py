"""Tests for extraction from raw HTML, JSON and CSV files. All pages and responses are synthetic."""

import csv
import gzip
import io
import json
import logging
import random

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    read_input_rows,
    landed,
    collect_dicts,
    collect_sorted_tuples,
    write_inputs,
)
from wardlens.plans import extraction
from wardlens.sources import crosstab, monthly_csv, territory
from wardlens.sources.files import read_csv
from wardlens.sources.tables import read_table


def pages(spark, *bodies, kind="internacoes_mes"):
    encoded = [body and body.encode("latin-1") for body in bodies]
    rows = [landed(file_id, "html", kind, body) for file_id, body in enumerate(encoded)]
    return create_df(spark, "arquivos_brutos", rows)


@pytest.mark.parametrize(
    "job, expected",
    [
        (extraction.crosstab_cells, brute_force.page_cells),
        (extraction.admissions_extract, brute_force.admission_cells),
        (extraction.beds_extract, brute_force.beds),
        (extraction.territory_extract, brute_force.territory),
        (extraction.population_extract, brute_force.population),
    ],
)
def test_extraction_matches_brute_force(spark, medium_dir, job, expected):
    assert_same_rows(collect_dicts(job(spark, medium_dir)), expected(medium_dir))


def test_unreadable_files_match_brute_force(spark, medium_dir):
    is_unreadable = {
        "html": lambda body: 1 not in brute_force.parse_page_rows(body),
        "json": lambda body: brute_force.parse_json_array(body) is None,
        "csv": lambda body: body is None,
    }
    files = read_input_rows(medium_dir, "arquivos_brutos")
    expected = sorted(
        (f["arquivo_id"],) for f in files if is_unreadable[f["formato"]](f["corpo"])
    )
    assert expected
    assert (
        collect_sorted_tuples(
            extraction.unreadable_files(spark, medium_dir), "arquivo_id"
        )
        == expected
    )


def test_reads_raw_files_partitioned_by_type(spark, small_dir, tmp_path):
    files_df = read_table(spark, small_dir, "arquivos_brutos")
    files_df.write.partitionBy("tipo").parquet(f"{tmp_path}/arquivos_brutos.parquet")
    beds_df = extraction.beds_extract(spark, str(tmp_path))
    assert_same_rows(collect_dicts(beds_df), brute_force.beds(small_dir))


def test_header_row_detection(spark):
    page = """<table><tr><td>menu</table><TABLE><thead>
        <tr><td><td>before<Tr><th>&nbsp;<tr><th> <TH>Município</th><th>Jan
        <tr><td>a</td><td></td><td>1</td><tr><th>second header<tr>
        <tr><td CLASS="Rodape1">note<tr><td></table><tr><td>after"""
    assert collect_sorted_tuples(
        crosstab.extract_page_cells(pages(spark, page)), "linha", "posicao", "texto"
    ) == [
        (0, 1, "Município"),
        (0, 2, "Jan"),
        (1, 1, "before"),
        (2, 1, "a"),
        (2, 2, ""),
        (2, 3, "1"),
        (3, 1, ""),
    ]


def test_malformed_html_parsing_matches_brute_force(spark):
    table_tags = [
        "<tr>",
        '<TR align="x">',
        "<td>",
        "<td>",
        "<Td a=1>",
        "</td>",
        "<th>",
    ] * 3
    edge_case_tags = [
        "</TH>",
        "</tr>",
        "<thead>",
        "</table>",
        '<td class="rodape">',
        "<b>",
    ]
    texts = [
        "&nbsp;",
        "&eacute;",
        "&amp;",
        "&lt;td&gt;",
        "\n",
        " ",
        "\xa0",
        "1.234",
        "11 ÁGUA",
    ]
    rng = random.Random(2)
    bodies = [
        "".join(rng.choices(table_tags + edge_case_tags + texts, k=40))
        for _ in range(2000)
    ]
    expected = [
        (file_id, row_number, position, text)
        for file_id, body in enumerate(bodies)
        for row_number, cells in brute_force.parse_page_rows(
            body.encode("latin-1")
        ).items()
        for position, text in enumerate(cells, start=1)
    ]
    assert collect_sorted_tuples(
        crosstab.extract_page_cells(pages(spark, *bodies))
    ) == sorted(expected)


def test_handles_pages_missing_header_table_or_body(spark):
    files_df = pages(spark, "<tr><td><td>x<tr><td>", "<h1>error</h1>", None)
    assert collect_sorted_tuples(crosstab.extract_page_cells(files_df)) == [
        (0, 1, 1, "x")
    ]


def test_large_page_is_not_truncated(spark):
    rows_html = "".join(f"<tr><td>{code} X<td>1" for code in range(100, 60_100))
    cells_df = crosstab.unpivot_admission_cells(
        pages(spark, f"<tr><th>M<th>2025/Jan{rows_html}")
    )
    assert cells_df.selectExpr("count(DISTINCT codigo)", "sum(valor)").first() == (
        60_000,
        60_000,
    )


def test_unpivot_skips_totals_invalid_rows_and_cells_without_header(spark):
    page = """<tr><th>M<th>TOTAL<th>2025/Jan<th>2025/Fev
        <tr><td>Total geral<td>9<td>9<td>9 <tr><td>10 ignorado<td>9<td>9<td>9
        <tr><td>Morbidade Hospitalar<td>9<td>9 <tr><td>11 A<td>3<td>1.234,5<td>-<td>7
        <tr><td>Sem código<td>2<td>2 <tr><td>12 B"""
    cells_df = crosstab.unpivot_admission_cells(pages(spark, page))
    assert collect_sorted_tuples(
        cells_df, "linha", "posicao", "codigo", "nome", "coluna", "valor"
    ) == [
        (4, 3, "11", "A", "2025/Jan", 1234.5),
        (5, 3, "", "Sem código", "2025/Jan", 2.0),
    ]


def test_bed_table_uses_first_name_and_last_value_of_latest_month(spark):
    files = [
        landed(
            1, "html", "leitos_sus", b"<tr><td>11 SUS NAME<td>5<tr><td>12 B<td>1<td>7,9"
        ),
        landed(
            2, "html", "leitos_existentes", b"<tr><td>11 FIRST<td>8<tr><td>no code<td>3"
        ),
        landed(
            3, "html", "leitos_existentes", b"<tr><td>11 LATER<td>-<tr><td>13 CNES<td>3"
        ),
        landed(4, "html", "leitos_sus", b"<tr><td>11 OLD<td>99", month="2025-05"),
        landed(5, "html", "valor_mes", None, month="2025-09"),
    ]
    beds_df = crosstab.build_bed_table(create_df(spark, "arquivos_brutos", files))
    assert collect_sorted_tuples(beds_df) == [("11", "FIRST", 0, 5), ("12", "B", 0, 7)]


def test_territory_tolerates_malformed_elements_and_reports_unreadable_files(
    spark, tmp_path
):
    first = [
        {"id": 111, "nome": "old"},
        {"id": 121, "nome": " B\n", "microrregiao": "x"},
        3,
        None,
    ]
    region = {"nome": "R", "regiao-intermediaria": None}
    second = [
        {"id": 112, "nome": "x"},
        {"id": 113, "regiao-imediata": region},
        {"nome": "no id"},
    ]
    bodies = [json.dumps(first).encode(), gzip.compress(json.dumps(second).encode())]
    bodies += [
        b'[{"id": 991, "nome": "cut"}, {"id"',
        b'{"id": 981}',
        bodies[1][:-9],
        None,
    ]
    files = [landed(i, "json", "municipios", body) for i, body in enumerate(bodies)]
    data_dir = write_inputs(tmp_path / "in", arquivos_brutos=files)
    assert collect_sorted_tuples(
        extraction.territory_extract(spark, data_dir, str(tmp_path))
    ) == [
        ("11", "113", None, "R", "", ""),
        ("12", "121", " B\n", "", "", ""),
    ]
    schema = "arquivo_id bigint, tipo string, motivo string"
    report_df = read_csv(spark, f"{tmp_path}/ibge_municipios_ilegiveis", schema)
    assert dict(collect_sorted_tuples(report_df, "arquivo_id", "motivo")) == {
        2: "json_invalido",
        3: "json_invalido",
        4: "bytes_invalidos",
        5: "sem_corpo",
    }


def test_population_skips_header_other_states_and_non_integer_values(spark):
    elements = [
        {"D1C": "3500", "V": "1"},
        {"D1C": "3511", "D1N": "A (XA) (b)", "V": "007", "D3N": "2024"},
        {"D1C": "3512", "D1N": "unusable", "V": "1.5"},
        {"D1C": "3521", "V": "5", "D3N": "n/d"},
        {"D1C": "3331", "V": "5"},
    ]
    body = json.dumps(elements).encode()
    files_df = create_df(
        spark, "arquivos_brutos", [landed(1, "json", "populacao", body)]
    )
    population_df = territory.build_population_table(
        territory.json_arrays(files_df, "populacao")
    )
    assert collect_sorted_tuples(population_df) == [
        ("351", "3511", "A", 7, 2024),
        ("352", "3521", "", 5, None),
    ]


def test_csv_validation_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        ' 2025-07 ,"0,1""x",12.0': None,
        "2025-07,02": None,
        "2025-07,03,1,1,": "campos",
        "2025/Jul,,x,x,x": "campos",
        "2025/Jul,04,x": "chave",
        "2025-07, ,1": "chave",
        " ": "chave",
        "2025-07,05,12.5": "numero",
        "2025-07,06,12345678901": "numero",
        '2025-07,07,,"1.234,5"': "numero",
    }
    header = "\N{BYTE ORDER MARK}periodo,codigo,internacoes,valor_total"
    body = "\r\n".join([header, "", *expected_reasons, ""]).encode()
    files_df = create_df(
        spark, "arquivos_brutos", [landed(1, "csv", "fato_mensal", body)]
    )
    lines_df = monthly_csv.validate_lines(files_df)
    assert dict(collect_sorted_tuples(lines_df, "texto", "motivo")) == expected_reasons
    assert lines_df.filter(
        "motivo IS NOT NULL AND coalesce(codigo, periodo) IS NOT NULL"
    ).isEmpty()
    assert collect_sorted_tuples(monthly_csv.get_valid_lines(files_df)) == [
        (1, 3, '0,1"x', "2025-07", 12, None, None),
        (1, 4, "02", "2025-07", None, None, None),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_parsing_supports_standard_quoting_modes(spark, quoting):
    rng, buffer = random.Random(3), io.StringIO()
    codes = ["".join(rng.choices('",; \\é1', k=rng.randrange(6))) for _ in range(1000)]
    rows = [("codigo", "periodo"), *((code, "2025-07") for code in codes)]
    csv.writer(buffer, quoting=quoting).writerows(rows)
    file = landed(1, "csv", "fato_mensal", buffer.getvalue().encode())
    lines_df = monthly_csv.get_valid_lines(create_df(spark, "arquivos_brutos", [file]))
    expected = [
        (line_number, code.strip())
        for line_number, code in enumerate(codes, start=2)
        if code.strip()
    ]
    assert collect_sorted_tuples(lines_df, "linha", "codigo") == expected


def test_rerun_overwrites_admission_tables_and_logs_row_counts(
    spark, small_dir, tmp_path, caplog
):
    extraction.admissions_extract(spark, small_dir, str(tmp_path))
    page = landed(1, "html", "uf_mes", b"<tr><th>UF<th>2025/Jan<tr><td>35 X<td>4")
    data_dir = write_inputs(tmp_path / "in", arquivos_brutos=[page])
    with caplog.at_level(logging.INFO, "wardlens"):
        cells_df = extraction.admissions_extract(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(cells_df) == [
        (1, 1, 2, "uf_mes", "35", "X", "2025/Jan", 4.0)
    ]
    assert "'uf_mes': 1" in caplog.text and "'valor_mes': 0" in caplog.text


def test_csv_bulk_load_is_idempotent(spark, small_dir, tmp_path):
    first_run_rows = collect_sorted_tuples(
        extraction.csv_bulk_load(spark, small_dir, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(extraction.csv_bulk_load(spark, small_dir, str(tmp_path)))
        == first_run_rows
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/carga_fato_mensal/situacao=rejeitada")
    assert (
        rejected_df.count()
        == rejected_df.filter("texto != '' AND motivo != ''").count()
        > 0
    )


def test_json_with_trailing_data_is_reported_as_unreadable(spark, tmp_path):
    bodies = [b'[{"id": 351}]' + suffix for suffix in (b"", b',"x":1', b"}] junk")]
    files = [
        landed(file_id, "json", "municipios", body)
        for file_id, body in enumerate(bodies)
    ]
    data_dir = write_inputs(tmp_path, arquivos_brutos=files)
    unreadable_df = extraction.unreadable_files(spark, data_dir)
    assert collect_sorted_tuples(unreadable_df, "arquivo_id", "motivo") == [
        (1, "json_invalido"),
        (2, "json_invalido"),
    ]


def test_uncommon_html_entities_do_not_drop_values(spark):
    page = "<tr><th>M<th>2025/Jan<tr><td>350010&nbsp;S&Atilde;O X&#99999999;<td>1&period;234"
    cells_df = crosstab.unpivot_admission_cells(pages(spark, page))
    assert collect_sorted_tuples(cells_df, "codigo", "valor") == [("350010", 1234)]


def test_reports_values_that_overflow_column_type(spark, tmp_path, caplog):
    page = b"<tr><th>M<th>2025/Jan<tr><td>11 A<td>999.999,99<tr><td>12 B<td>1.000.000"
    population_body = json.dumps(
        [{}, {"D1C": "351", "V": "1" + "0" * 20, "D3N": "2024"}]
    ).encode()
    files = [
        landed(1, "html", "permanencia_mes", page),
        landed(2, "json", "populacao", population_body),
    ]
    data_dir = write_inputs(tmp_path, arquivos_brutos=files)
    assert collect_sorted_tuples(extraction.oversized_figures(spark, data_dir)) == [
        (1, "permanencia_mes", "12", "2025/Jan", 1e6),
        (2, "populacao", "35", "2024", 1e20),
    ]
    extraction.admissions_extract(spark, data_dir)
    extraction.population_extract(spark, data_dir)
    assert caplog.text.count("1 figures are too large") == 2
