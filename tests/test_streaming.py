"""Tests that streams match the batch result regardless of arrival order, batching and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    query_duckdb,
    read_input_rows,
    landed,
    collect_dicts,
    collect_sorted_tuples,
    write_inputs,
)
from wardlens.plans.star_schema_sql import MONTHLY_FACT
from wardlens.sources import keyed_table
from wardlens.sources.tables import read_table_stream
from wardlens.streaming import jobs, jobs_sql
from wardlens.streaming.admissions import MonthlyTotals, select_admission_state


def fail_after_nth_write(monkeypatch, nth: int) -> None:
    """Inject a failure right after the `nth` table write, before the batch is committed."""
    original_write = keyed_table.write_parquet
    write_results = []

    def write_then_fail(*args):
        write_results.append(original_write(*args))
        if len(write_results) == nth:
            raise RuntimeError("planned stop")
        return write_results[-1]

    monkeypatch.setattr(keyed_table, "write_parquet", write_then_fail)


def run_batches_with_restart(
    spark, tmp_path, monkeypatch, job, table, source_dir, writes_before_failure=1
):
    """Stream a table as three shuffled files, failing during the second batch and restarting."""
    rows = read_input_rows(source_dir, table)
    random.Random(1).shuffle(rows)
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    append_parquet_file(data_dir, table, rows[0::3])
    job(spark, str(data_dir), output_dir)
    append_parquet_file(data_dir, table, rows[1::3])
    append_parquet_file(data_dir, table, rows[2::3])
    fail_after_nth_write(monkeypatch, writes_before_failure)
    with pytest.raises(StreamingQueryException, match="planned stop"):
        job(spark, str(data_dir), output_dir, files_per_batch=1)
    return collect_dicts(job(spark, str(data_dir), output_dir, files_per_batch=1))


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (jobs.stream_monthly_admissions, "sih_aih", jobs_sql.STREAM_MONTHLY_ADMISSIONS),
        (
            jobs.stream_facility_registry,
            "cnes_paginas",
            jobs_sql.STREAM_FACILITY_REGISTRY,
        ),
    ],
    ids=["admissions", "facilities"],
)
def test_stream_resumes_without_data_loss_or_double_counting(
    spark, awkward_dir, tmp_path, monkeypatch, job, table, sql
):
    rows = run_batches_with_restart(
        spark, tmp_path, monkeypatch, job, table, awkward_dir
    )
    assert_same_rows(rows, query_duckdb(awkward_dir, sql))


def test_alerts_resume_after_totals_and_months_are_written(
    spark, medium_dir, tmp_path, monkeypatch
):
    for name in ("ibge_municipios", "ibge_populacao", "cnes_leitos"):
        append_parquet_file(tmp_path / "in", name, read_input_rows(medium_dir, name))
    job = jobs.stream_capacity_alerts
    rows = run_batches_with_restart(
        spark, tmp_path, monkeypatch, job, "sih_aih", medium_dir, 3
    )
    assert rows
    assert_same_rows(rows, query_duckdb(medium_dir, jobs_sql.STREAM_CAPACITY_ALERTS))


def test_landed_pages_stream_matches_monthly_fact(
    spark, medium_dir, tmp_path, monkeypatch
):
    job = jobs.stream_landed_pages
    table = "arquivos_brutos"
    rows = run_batches_with_restart(
        spark, tmp_path, monkeypatch, job, table, medium_dir
    )
    extracted_dir = write_inputs(
        tmp_path / "expected", **brute_force.build_raw_tables(medium_dir)
    )
    assert_same_rows(rows, query_duckdb(extracted_dir, MONTHLY_FACT))


def test_newer_page_overwrites_value_and_older_page_is_ignored(spark, tmp_path):
    for file_id, admission_count in [(2, 50), (3, 20), (1, 90)]:
        page = f"<tr><th>M<th>2025/Jan<tr><td>11 A<td>{admission_count}".encode()
        append_parquet_file(
            tmp_path,
            "arquivos_brutos",
            [landed(file_id, "html", "internacoes_mes", page)],
        )
    fact_df = jobs.stream_landed_pages(spark, str(tmp_path), files_per_batch=1)
    assert collect_sorted_tuples(fact_df) == [("11", "2025-01", 20, 0, 0, 0.0)]


def test_each_batch_is_read_once(spark, tmp_path):
    for batch in range(3):
        append_parquet_file(
            tmp_path,
            "sih_aih",
            [(admission_id, batch, "a2501.dbf", "35") for admission_id in range(10)],
        )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    records_df = select_admission_state(
        read_table_stream(spark, str(tmp_path), "sih_aih", files_per_batch=1)
    )
    totals = MonthlyTotals(spark, str(tmp_path / "out"))
    jobs.process_available_batches(
        records_df.mapInArrow(count_rows, records_df.schema),
        totals.apply,
        str(tmp_path / "out"),
    )
    assert rows_read.value == 30 and collect_sorted_tuples(
        totals.read(), "internacoes"
    ) == [(10,)]


def test_late_file_with_old_mtime_is_processed(spark, tmp_path):
    for admission_id in (0, 1):
        append_parquet_file(tmp_path, "sih_aih", [(admission_id, 1, "a2501.dbf", "35")])
        if admission_id:
            os.utime(tmp_path / "sih_aih.parquet/1.parquet", (10**9, 10**9))
        totals_df = jobs.stream_monthly_admissions(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert collect_sorted_tuples(totals_df, "internacoes") == [(2,)]


def test_alerts_clear_after_corrections_and_rolling_window_expiry(spark, tmp_path):
    def build_admissions(admission_ids, version, code, month="2401"):
        common_fields = {"versao": version, "arquivo": f"a{month}.dbf", "codigo": code}
        return [
            {"n_aih": admission_id, "dias_permanencia": 10, **common_fields}
            for admission_id in admission_ids
        ]

    def run_alerts_job():
        alerts_df = jobs.stream_capacity_alerts(spark, data_dir, str(tmp_path / "out"))
        return dict(collect_sorted_tuples(alerts_df, "codigo", "alerta_capacidade"))

    data_dir = write_inputs(
        tmp_path,
        ibge_municipios=[(code, code, code) for code in "AB"],
        cnes_leitos=[(code, code, 1, 1) for code in "AB"],
        sih_aih=build_admissions(range(40), 1, "A")
        + build_admissions(range(100, 133), 1, "B"),
    )
    assert run_alerts_job() == {"A": "Crítico", "B": "Atenção"}
    append_parquet_file(
        tmp_path, "sih_aih", build_admissions(range(20), 2, "elsewhere")
    )
    assert run_alerts_job() == {"B": "Atenção"}
    next_year_rows = [
        row
        for m in range(1, 13)
        for row in build_admissions([200 + m], 1, None, f"25{m:02d}")
    ]
    append_parquet_file(tmp_path, "sih_aih", next_year_rows)
    assert run_alerts_job() == {}
