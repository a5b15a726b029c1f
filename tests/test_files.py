"""Tests for file sinks, readers and the validating loader."""

import json

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_df, collect_sorted_tuples
from wardlens.sources import files
from wardlens.sources.loader import (
    RowConstraints,
    read_and_validate_csv,
    write_validated_rows,
)
from wardlens.sources.tables import read_landing_folder, read_table

edge_case_text = st.none() | st.text(" \t\r\n\xa0,;\"'\\#0aé𝄞", max_size=8)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(edge_case_text, edge_case_text), min_size=20, max_size=60))
@example(
    [("a\r\nb", "c\rd"), ("", None), (None, None), ("007", '"\0'), ("first", "second")]
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    df = create_df(spark, "first string, second string", rows)
    assert collect_sorted_tuples(
        files.write_csv(df, str(tmp_path_factory.mktemp("csv")))
    ) == collect_sorted_tuples(df)


def test_read_table_supports_csv_and_preserves_leading_zeros(spark, tmp_path):
    text = 'codigo,uf,periodo,internacoes\r\n07,"Alto, Baixo",2025/Jul,12610.0\r\n'
    (tmp_path / "sih_uf_mes.csv").write_bytes(text.encode())
    df = read_table(spark, str(tmp_path), "sih_uf_mes")
    assert collect_sorted_tuples(df) == [("07", "Alto, Baixo", "2025/Jul", 12610.0)]
    with pytest.raises(
        FileNotFoundError, match="neither sih_aih.parquet nor sih_aih.csv"
    ):
        read_table(spark, str(tmp_path), "sih_aih")


def test_read_landing_folder_parses_metadata_from_paths(spark, tmp_path):
    downloads = {
        "uf_mes/2025-06/7.html": b"<tr>\xe9",
        "populacao/2025-05/8.json.gz": b"x",
    }
    for name, body in downloads.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(body)
    assert collect_sorted_tuples(
        read_landing_folder(spark, str(tmp_path)).drop("recebido_em")
    ) == [
        (7, "html", "uf_mes", "2025-06", b"<tr>\xe9"),
        (8, "json", "populacao", "2025-05", b"x"),
    ]


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            files.write_parquet(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_removes_stale_partitions_in_dynamic_overwrite_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for partition in ("old", "new"):
        df = create_df(session, "n int, part string", [(1, partition)])
        assert collect_sorted_tuples(
            files.write_parquet(df, f"{tmp_path}/table", "part")
        ) == [(1, partition)]
    assert files.list_committed_tables(session, str(tmp_path)) == ["table"]


def test_write_json_preserves_nulls_and_accents(spark, tmp_path):
    files.write_json(
        create_df(spark, "a string, b double", [("ação", None)]), str(tmp_path)
    )
    written = "".join(path.read_text("utf-8") for path in tmp_path.glob("part-*"))
    assert written == '{"a":"ação","b":null}\n'


def test_write_json_arrays_writes_one_array_per_file(spark, tmp_path):
    documents_df = spark.range(100).select(F.to_json(F.struct("id")).alias("document"))
    files.write_json_arrays(documents_df, "document", str(tmp_path), per_array=20)
    arrays = [json.loads(path.read_text()) for path in tmp_path.glob("part-*")]
    assert len(arrays) == 5
    assert sorted(item["id"] for array in arrays for item in array) == list(range(100))


def test_loader_maps_columns_by_header_and_logs_rejection_reasons(spark, tmp_path):
    lines = [
        "n,nome,codigo",
        '1,"a,b",01',
        ",,01",
        "x,a,01",
        "1,long,01",
        "1,a,",
        "1,a,02",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    validated_df = read_and_validate_csv(
        spark,
        str(tmp_path / "in.csv"),
        StructType.fromDDL("codigo string, nome string, n int"),
        RowConstraints(required=["codigo"], lengths={"nome": 3}),
        parent=create_df(spark, "codigo string", [("01",)]),
    )
    result = write_validated_rows(validated_df, str(tmp_path / "out"))
    assert collect_sorted_tuples(result.accepted) == [
        ("01", "a,b", 1),
        ("01", None, None),
    ]
    rejected_by_reason = dict(collect_sorted_tuples(result.rejected, "motivo", "texto"))
    assert set(rejected_by_reason) == {
        "tipo: n",
        "tamanho: nome",
        "obrigatorio: codigo",
        "orfao: codigo",
    }
    assert json.loads(rejected_by_reason["tipo: n"])["n"] == "x"


@pytest.mark.parametrize("size, counts", [(0, (0, 0)), (100, (90, 10))])
def test_sorted_load_counts_each_row_once_and_writes_in_order(
    spark, tmp_path, size, counts
):
    validated_df = spark.range(size, numPartitions=4).selectExpr(
        "id * 37 % 100 AS n", "if(id < 10, 'tipo: n', NULL) AS motivo", "'{}' AS texto"
    )
    result = write_validated_rows(validated_df, str(tmp_path), sort_by=["n"])
    assert result.counts == counts == (result.accepted.count(), result.rejected.count())
    part_files = sorted(tmp_path.glob("situacao=aceita/part-*"))
    stored = [
        row.n for path in part_files for row in spark.read.parquet(str(path)).collect()
    ]
    assert stored == sorted(
        row.n for row in validated_df.filter("motivo IS NULL").collect()
    )
