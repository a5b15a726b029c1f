"""Tests for extracting facility documents from registry pages. All pages are synthetic."""

import json
from decimal import Decimal

from tests.support import (
    RECEIVED_AT,
    assert_same_rows,
    collect_by_key,
    query_duckdb,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)
from wardlens.plans import facilities, facilities_sql
from wardlens.sources import registry


def page(spark, *documents):
    body = json.dumps({"estabelecimentos": documents}, indent=1)
    return create_df(spark, "cnes_paginas", [(1, "35", 5, 0, RECEIVED_AT, body)])


def exactly(document):
    return json.loads(document, parse_float=Decimal)


def test_preserves_json_number_literals(spark):
    document = (
        '{"codigo_cnes":7,"a":-23.12345678901234567891,"b":[12345678901234567.89,1e400,-0.10],'
        '"c":"2.50 \\" 1.5","d":123456789012345678901234567890}'
    )
    body = f'{{"estabelecimentos": [\n{document}\n]}}'
    rows = [
        (n, "35", 5, 0, RECEIVED_AT, body + suffix)
        for n, suffix in enumerate(["", ',"x":1', "}] junk"])
    ]
    documents_df = registry.extract_page_documents(
        create_df(spark, "cnes_paginas", rows)
    )
    assert collect_sorted_tuples(
        registry.build_document_table(documents_df), "documento", "campos"
    ) == [(document, 5)]


def test_decimal_regex_appears_once_in_plan_and_corrupt_pages_are_skipped(
    spark, capsys
):
    document = '{"codigo_cnes":7,"a":0.10}'
    body = f'{{"estabelecimentos":[{document},null]}}'
    # Deliberately corrupted for the test.
    corrupt_bodies = [None, "", "{}", body[:-1], f"{body},{body}"]
    rows = [(1, code, 5, 0, RECEIVED_AT, body) for code in ("35", "35", None)]
    rows += [(2, "35", 5, 0, RECEIVED_AT, text) for text in corrupt_bodies]
    documents_df = registry.extract_page_documents(
        create_df(spark, "cnes_paginas", rows)
    )
    documents_df.explain()
    assert capsys.readouterr().out.count("regexp_replace(corpo") == 1
    assert collect_sorted_tuples(documents_df, "codigo", "documento") == [
        ("35", document)
    ] * 2 + [(None, document)]


def test_facility_code_must_be_integer_or_digit_string(spark):
    codes = [7, "007", -3, "-3", 7.0, " 7", "7a", "", True, None, [7], 10**30]
    elements = [None, 5, {}, *({"codigo_cnes": code} for code in codes)]
    documents_df = registry.extract_page_documents(page(spark, *elements))
    assert collect_sorted_tuples(documents_df, "posicao", "codigo_cnes") == [
        (4, 7),
        (5, 7),
        (6, -3),
    ]


def test_failed_cast_nulls_only_affected_column(spark):
    document = {
        "codigo_cnes": "12",
        "codigo_municipio": "0350001",
        "nome_fantasia": ' "Casa"\n',
        "codigo_tipo_unidade": 2**40,
        "estabelecimento_possui_centro_cirurgico": "1",
        "estabelecimento_possui_centro_obstetrico": "SIM",
        "estabelecimento_possui_centro_neonatal": 1.0,
        "estabelecimento_possui_atendimento_hospitalar": {"valor": 1},
        "latitude_estabelecimento_decimo_grau": "-20.5",
        "longitude_estabelecimento_decimo_grau": "NaN",
    }
    (row,) = collect_dicts(registry.build_facility_table(page(spark, document)))
    assert {name: value for name, value in row.items() if value is not None} == {
        "codigo_cnes": 12,
        "codigo": "350001",
        "nome_fantasia": ' "Casa"\n',
        "tem_centro_cirurgico": 1,
        "tem_centro_neonatal": 1,
        "latitude": -20.5,
    }


def test_collection_load_stores_complete_documents_without_duplicates(
    spark, medium_dir, tmp_path
):
    facilities.facility_collection_load(spark, medium_dir, str(tmp_path))
    collection_df = facilities.facility_collection_load(
        spark, medium_dir, str(tmp_path)
    )
    stored = collect_by_key(collection_df, "codigo_cnes")
    expected = query_duckdb(medium_dir, facilities_sql.DEDUPLICATED_DOCUMENTS)
    assert len({row["id"] for row in stored.values()}) == len(stored) == len(expected)
    for expected_row in expected:
        row, document = stored[expected_row["codigo_cnes"]], exactly(
            expected_row["document"]
        )
        assert exactly(row["documento"]) == document
        assert (row["pagina_id"], row["posicao"]) == (
            expected_row["pagina_id"],
            expected_row["posicao"],
        )
        assert row["campos"] == len(document)
    flattened_rows = collect_dicts(registry.flatten_documents(collection_df))
    assert_same_rows(
        flattened_rows, query_duckdb(medium_dir, facilities_sql.FACILITY_FLATTEN)
    )


def test_extract_writes_same_documents_as_jsonl_and_json_arrays(
    spark, small_dir, tmp_path
):
    index = collect_by_key(
        facilities.facility_extract(spark, small_dir, str(tmp_path)), "codigo_cnes"
    )

    def read_part_files(suffix):
        part_files = tmp_path.glob(f"estabelecimentos_prioritarios_{suffix}/part-*")
        return [path.read_text("utf-8") for path in part_files]

    def index_by_code(documents):
        return {int(document["codigo_cnes"]): document for document in documents}

    jsonl_docs = [
        json.loads(line)
        for text in read_part_files("jsonl")
        for line in text.splitlines()
    ]
    array_docs = [
        document for text in read_part_files("json") for document in json.loads(text)
    ]
    assert len(jsonl_docs) == len(array_docs) == len(index) > 0
    assert index_by_code(jsonl_docs) == index_by_code(array_docs) and set(
        index_by_code(jsonl_docs)
    ) == set(index)
