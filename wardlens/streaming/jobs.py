"""Entry points for the streaming jobs.

Each job processes all input that has arrived since its last run with the same `output_dir`, then
returns the stored table. `files_per_batch` splits a large backlog into several micro-batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.runtime import cached, resolve_output_dir
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.tables import read_table_stream
from wardlens.streaming.admissions import (
    CapacityAlerts,
    MonthlyTotals,
    select_admission_state,
)
from wardlens.streaming.facilities import FACILITY_SCHEMA, aggregate_facility_records
from wardlens.streaming.pages import IncrementalMonthlyFact, filter_monthly_pages
from wardlens.warehouse import Warehouse, in_scratch


def stream_monthly_admissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the stored totals per municipality and month from new admission files."""
    folder = (
        resolve_output_dir(spark, output_dir, "stream_monthly_admissions")
        + "/fluxo_totais"
    )
    totals = MonthlyTotals(spark, folder)
    records_df = read_table_stream(spark, data_dir, "sih_aih", files_per_batch)
    process_available_batches(select_admission_state(records_df), totals.apply, folder)
    return totals.read()


def stream_capacity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the stored critical and attention-level alerts from new admission files."""
    folder = (
        resolve_output_dir(spark, output_dir, "stream_capacity_alerts")
        + "/fluxo_alertas"
    )
    alerts = CapacityAlerts(
        spark, folder, Warehouse.open(spark, data_dir, in_scratch).dimension
    )
    records_df = read_table_stream(spark, data_dir, "sih_aih", files_per_batch)
    process_available_batches(select_admission_state(records_df), alerts.apply, folder)
    return alerts.read()


def stream_landed_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the stored monthly fact from newly landed pages, using each cell's latest fetch."""
    folder = (
        resolve_output_dir(spark, output_dir, "stream_landed_pages") + "/fluxo_paginas"
    )
    fact = IncrementalMonthlyFact(spark, folder)
    files_df = read_table_stream(spark, data_dir, "arquivos_brutos", files_per_batch)
    process_available_batches(filter_monthly_pages(files_df), fact.apply, folder)
    return fact.read()


def stream_facility_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the stored hospital facilities and their occurrence counts from new registry pages."""
    folder = (
        resolve_output_dir(spark, output_dir, "stream_facility_registry")
        + "/fluxo_cadastro"
    )
    facilities = KeyedTable(
        spark, f"{folder}/estabelecimentos", FACILITY_SCHEMA, ["codigo_cnes"]
    )
    pages_df = read_table_stream(spark, data_dir, "cnes_paginas", files_per_batch)
    process_available_batches(
        aggregate_facility_records(pages_df), facilities.upsert, folder
    )
    return facilities.read()


def process_available_batches(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], object], folder: str
) -> None:
    """Call `batch_fn` on each micro-batch not yet checkpointed in `folder`, blocking until done."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_fn(batch_df, batch_id)

    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_cached_batch)
        .option("checkpointLocation", f"{folder}/progresso")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
