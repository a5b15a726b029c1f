"""Extract raw tables from landed HTML, JSON and CSV files."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlens.rules import STATE_CODE
from wardlens.runtime import cached, run_concurrently, resolve_output_dir
from wardlens.sources import crosstab, monthly_csv, territory
from wardlens.sources.files import list_committed_tables, read_csv, write_csv
from wardlens.sources.loader import write_validated_rows
from wardlens.sources.tables import SCHEMAS, read_landed_files

log = logging.getLogger(__name__)

# Extraction output directories. The admissions directory is partitioned by `tipo`.
ADMISSION_TABLES = "sih_tabulacoes"
PLACE_TABLES = ("cnes_leitos", "ibge_municipios", "ibge_populacao")


def crosstab_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the landed HTML tables as plain text, keyed by file, row and column.

    Row 0 is the header. Use this to debug extracted values that look wrong.
    """
    return crosstab.extract_page_cells(read_landed_files(spark, data_dir))


def admissions_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the admission page values as long-format CSV, partitioned by page type.

    Totals and placeholders are dropped; repeated fetches of a page are not deduplicated. Logs the
    row count per table and warns about out-of-range values (see `oversized_figures`).
    """
    folder = resolve_output_dir(spark, output_dir, "admissions_extract")
    observation = Observation()
    count_exprs = (
        F.count_if(F.col("tipo") == kind).alias(kind)
        for kind in crosstab.ADMISSION_KINDS
    )
    cells = crosstab.unpivot_admission_cells(
        read_landed_files(spark, data_dir)
    ).observe(
        observation,
        F.count_if(crosstab.is_out_of_range()).alias("oversized"),
        *count_exprs,
    )
    written_df = write_csv(cells, f"{folder}/{ADMISSION_TABLES}", "tipo")
    row_counts = dict(observation.get)
    _warn_of_oversized(row_counts.pop("oversized"))
    log.info("rows written per admission table: %s", row_counts)
    return written_df


def beds_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write total and public bed counts per municipality as CSV, from the latest month's pages."""
    folder = resolve_output_dir(spark, output_dir, "beds_extract")
    return write_csv(
        crosstab.build_bed_table(read_landed_files(spark, data_dir)),
        f"{folder}/cnes_leitos",
    )


def territory_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write municipalities and their regions as CSV, keeping the latest response for each.

    Unreadable responses are listed in a sibling table.
    """
    path = (
        resolve_output_dir(spark, output_dir, "territory_extract") + "/ibge_municipios"
    )
    arrays = territory.json_arrays(
        read_landed_files(spark, data_dir), territory.TERRITORY_KIND
    )
    return _extract_json(arrays, territory.territory_table, path)


def population_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = STATE_CODE,
) -> DataFrame:
    """Write the latest valid population of each municipality in one state as CSV.

    Unreadable responses are listed in a sibling table.
    """
    path = (
        resolve_output_dir(spark, output_dir, "population_extract") + "/ibge_populacao"
    )
    arrays = territory.json_arrays(
        read_landed_files(spark, data_dir), territory.POPULATION_KIND
    )

    def flatten(parsed_df: DataFrame) -> DataFrame:
        _warn_of_oversized(
            territory.find_out_of_range_populations(parsed_df, state).count()
        )
        return territory.build_population_table(parsed_df, state)

    return _extract_json(arrays, flatten, path)


def csv_bulk_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the monthly CSV files, casting valid lines and writing invalid ones to a reject log.

    Returns one row per line. `motivo` is null for accepted lines.
    """
    folder = resolve_output_dir(spark, output_dir, "csv_bulk_load")
    lines = monthly_csv.validate_lines(read_landed_files(spark, data_dir))
    return write_validated_rows(lines, f"{folder}/carga_fato_mensal").rows.drop(
        "texto", "situacao"
    )


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that yield no data and must be refetched, with the reason."""
    files = read_landed_files(spark, data_dir)
    files_with_body = files.filter("corpo IS NOT NULL")
    arrays = territory.json_arrays(
        files_with_body, territory.TERRITORY_KIND, territory.POPULATION_KIND
    )
    files_without_body = files.filter("corpo IS NULL")
    error_pages = crosstab.parse_pages(files_with_body).filter("size(linhas) = 0")
    return (
        territory.find_unreadable_files(arrays)
        .union(files_without_body.selectExpr("arquivo_id", "tipo", "'sem_corpo'"))
        .union(error_pages.selectExpr("arquivo_id", "tipo", "'sem_tabela'"))
    )


def oversized_figures(
    spark: SparkSession, data_dir: str, state: str = STATE_CODE
) -> DataFrame:
    """List the landed values that overflow their column type and are treated as missing."""
    files = read_landed_files(spark, data_dir)
    populations = territory.json_arrays(files, territory.POPULATION_KIND)
    cells = crosstab.find_out_of_range_cells(crosstab.unpivot_admission_cells(files))
    return cells.union(territory.find_out_of_range_populations(populations, state))


def extract_all(
    spark: SparkSession, data_dir: str, folder: str, state: str = STATE_CODE
) -> None:
    """Run the four extraction jobs concurrently, writing to the same directory."""
    extract_state_population = partial(population_extract, state=state)
    jobs = (
        admissions_extract,
        beds_extract,
        territory_extract,
        extract_state_population,
    )
    run_concurrently(spark, *(partial(job, spark, data_dir, folder) for job in jobs))


def read_extracted_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read `extract_all` output as raw tables by name, taking each cell from its latest file."""
    if missing := {ADMISSION_TABLES, *PLACE_TABLES} - set(
        list_committed_tables(spark, folder)
    ):
        raise FileNotFoundError(
            f"{folder} holds no complete extraction of {sorted(missing)}"
        )
    cells = read_csv(spark, f"{folder}/{ADMISSION_TABLES}", crosstab.CELL_SCHEMA)
    latest_cells = crosstab.get_latest_cells(cells)
    return {
        **{
            f"sih_{kind}": crosstab.build_raw_table(latest_cells, kind)
            for kind in crosstab.ADMISSION_KINDS
        },
        **{
            name: read_csv(spark, f"{folder}/{name}", SCHEMAS[name])
            for name in PLACE_TABLES
        },
    }


def _warn_of_oversized(count: int) -> None:
    if count:
        log.warning(
            "%d figures are too large for their column; oversized_figures lists them",
            count,
        )


def _extract_json(
    arrays: DataFrame, flatten: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    with cached(arrays):
        table = write_csv(flatten(arrays), path)
        unreadable_count = write_csv(
            territory.find_unreadable_files(arrays), f"{path}_ilegiveis"
        ).count()
    if unreadable_count:
        log.warning(
            "%d unreadable files are listed in %s_ilegiveis", unreadable_count, path
        )
    return table
