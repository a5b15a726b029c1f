"""Dimension, fact and indicator tables, and the jobs that persist and update them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import indicators, labels, merging
from wardlens.operators.conform import MONTHLY_FACT_SCHEMA, MONTHLY_KEY
from wardlens.runtime import resolve_output_dir
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.monthly_csv import get_valid_lines
from wardlens.sources.tables import read_landed_files, read_table
from wardlens.warehouse import Warehouse, in_scratch, make_parquet_store


def municipality_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per municipality with regions, population, beds and public beds per 10,000."""
    return Warehouse.open(spark, data_dir).dimension


def monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three monthly measures in one table, deduplicated and with normalised periods.

    Codes missing from the municipality dimension are kept so that `orphan_keys` can report them.
    """
    return Warehouse.open(spark, data_dir).monthly_fact


def diagnosis_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual admissions per municipality and ICD-10 chapter, with the chapter name."""
    return Warehouse.open(spark, data_dir).diagnosis_fact


def state_month_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly admissions per state, used as the national benchmark for the target state."""
    return Warehouse.open(spark, data_dir).state_fact


def annual_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual totals, mean length of stay and first-to-last-quarter change for each code."""
    return indicators.annual_rollup(monthly_fact(spark, data_dir))


def dominant_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ICD-10 chapter with the most admissions in each municipality."""
    return indicators.dominant_diagnosis(diagnosis_fact(spark, data_dir))


def municipality_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supply, demand, occupancy, cost and capacity alert for each municipality.

    This table feeds the models and the dashboard. Classifications use its rounded values.
    """
    return Warehouse.open(spark, data_dir).indicators


def municipality_indicators_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators for SQL users, classified on exact values; undefined rates are null."""
    return Warehouse.open(spark, data_dir).indicators_view


def priority_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 45 municipalities for detailed facility collection: alerted first, then by volume."""
    return indicators.select_priority_municipalities(
        Warehouse.open(spark, data_dir).capacity
    )


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display and search variants of each municipality's name."""
    return labels.display_names(read_table(spark, data_dir, "ibge_municipios"))


def warehouse_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension, the three fact tables and the indicators as Parquet.

    Sources revise past months, so every table is fully overwritten. Returns row counts and totals
    for the stored tables.
    """
    store = make_parquet_store(
        resolve_output_dir(spark, output_dir, "warehouse_refresh")
    )
    tables = Warehouse.open(spark, data_dir, store).build()
    return reduce(
        DataFrame.union,
        (_summarize_table(table, name) for name, table in tables.items()),
    )


def monthly_fact_revision_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_stored: bool = False,
) -> DataFrame:
    """Upsert the landed CSV revisions into the stored monthly fact, retaining the latest 12 months.

    The fact is first loaded from the raw tables, unless `reuse_stored` is set and it already
    exists. Only changed rows are written, except when a month expires: the merge and retention are
    then applied in a single write so that readers never see 13 months. `origem` marks each row as
    unchanged, updated or inserted.
    """
    path = (
        resolve_output_dir(spark, output_dir, "monthly_fact_revision_merge")
        + "/fato_revisado"
    )
    table = KeyedTable(
        spark, path, f"{MONTHLY_FACT_SCHEMA}, origem string", MONTHLY_KEY
    )
    if not (reuse_stored and table.exists()):
        table.replace(merging.with_revision_columns(monthly_fact(spark, data_dir)))
    stored = table.read()
    changes = merging.build_revised_rows(
        stored, get_valid_lines(read_landed_files(spark, data_dir))
    )
    if merging.find_expired_months(stored, changes).isEmpty():
        table.upsert(changes)
    else:
        table.replace(merging.revise_monthly_fact(stored, changes))
    return table.read()


def alert_changes_after_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipalities whose alert the CSV revisions would change, flagging whom to notify."""
    warehouse = Warehouse.open(spark, data_dir, in_scratch)
    stored = merging.with_revision_columns(warehouse.monthly_fact)
    changes = merging.build_revised_rows(
        stored, get_valid_lines(read_landed_files(spark, data_dir))
    )
    revised_fact = merging.revise_monthly_fact(stored, changes)
    revised_indicators = indicators.derive_indicators(warehouse.dimension, revised_fact)
    return merging.find_alert_changes(warehouse.capacity, revised_indicators)


def _summarize_table(table: DataFrame, name: str) -> DataFrame:
    def sum_sql(measure: str, data_type: str) -> str:
        column = next(
            (c for c in (measure, f"{measure}_12m") if c in table.columns), "NULL"
        )
        return f"cast(sum({column}) AS {data_type}) AS {measure}"

    return table.selectExpr(
        f"'{name}' AS tabela",
        "count(*) AS registros",
        "count(DISTINCT codigo) AS codigos",
        sum_sql("internacoes", "bigint"),
        sum_sql("valor_total", "decimal(26,2)"),
    )
