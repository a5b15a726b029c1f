"""Queries and jobs on admission records, a finer grain than the pre-aggregated source tables."""

import logging
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import admissions
from wardlens.operators.conform import MONTHLY_KEY
from wardlens.operators.indicators import derive_indicators
from wardlens.operators.labels import UnknownName, resolve_labels
from wardlens.operators.merging import select_rows_to_upsert
from wardlens.operators.requests import Request, run_requests
from wardlens.runtime import create_local_relation, resolve_output_dir
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.tables import read_table
from wardlens.warehouse import Warehouse

log = logging.getLogger(__name__)

# Sample requests with free-form names. The last one references a dimension that does not exist.
SAMPLE_REQUESTS = (
    Request("MUNICIPIO", "faixa", "valor total"),
    Request("cid 10", "mês", "permanencia", ("2024-11", "2024-12"), {"sexo": "F"}),
    Request("sexo", None, "INTERNAÇÕES"),
    Request("hospital", None, "valor"),
)


def admissions_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_delivery_from: str = "2025-05-01",
) -> DataFrame:
    """Upsert the records in two deliveries, keeping the latest version of each admission.

    The second delivery contains records received on or after `second_delivery_from`. The cutoff
    does not affect the final table. Use `upsert_delivery` to load further deliveries.
    """
    path = resolve_output_dir(spark, output_dir, "admissions_upsert") + "/aih_vigentes"
    table = KeyedTable(spark, path, admissions.CURRENT_RECORD_SCHEMA, ["n_aih"])
    records = _read_records(spark, data_dir)
    before_cutoff = F.col("recebido_em") < F.lit(second_delivery_from).cast(
        "timestamp_ntz"
    )
    for delivery in (records.filter(before_cutoff), records.filter(~before_cutoff)):
        upsert_delivery(table, delivery)
    return table.read()


def upsert_delivery(table: KeyedTable, delivery: DataFrame) -> None:
    """Insert new admissions and update corrected ones, writing only those rows."""
    existing = table.lookup(delivery.select("n_aih"))
    changes = select_rows_to_upsert(
        existing, admissions.with_record_period(delivery), ["n_aih"], "versao"
    )
    table.upsert(changes.drop("anterior"))


def tabulate_municipality_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the last twelve months by municipality and month, with `TOTAL` margins."""
    return admissions.tabulate(_read_records(spark, data_dir), MONTHLY_KEY)


def tabulate_municipality_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the last twelve months of admissions per municipality, pivoted by ICD-10 chapter."""
    return admissions.pivot_by_chapter(_read_records(spark, data_dir))


def tabulate_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the last twelve months of admissions by state and month, with `TOTAL` margins."""
    dimensions = ("codigo_uf", "periodo")
    table = admissions.tabulate(_read_records(spark, data_dir), dimensions)
    return table.select(*dimensions, "internacoes")


def tabulate_filtered(
    spark: SparkSession,
    data_dir: str,
    rows: str = "faixa_etaria",
    months: int | Sequence[str] = ("2025-04", "2025-05", "2025-06"),
    filters: Mapping[str, str] = MappingProxyType(
        {"capitulo_cid10": "Cap 10", "sexo": "F"}
    ),
) -> DataFrame:
    """Run an ad hoc tabulation over the given months and filters.

    Defaults to women with chapter 10 diagnoses in one quarter, grouped by age band.
    """
    return admissions.tabulate(_read_records(spark, data_dir), [rows], months, filters)


def tabulate_requests(
    spark: SparkSession, data_dir: str, requests: Sequence[Request] = SAMPLE_REQUESTS
) -> DataFrame:
    """Run a list of free-form tabulation requests, numbered in `pedido`.

    A request with an unrecognized name produces one row with that name in `erro`, and the valid
    options are logged.
    """
    valid_requests, error_rows = {}, []
    for number, request in enumerate(requests, start=1):
        try:
            valid_requests[number] = request.resolved()
        except UnknownName as exc:
            log.warning("request %d: %s", number, exc)
            error_rows.append((number, "", "", None, None, exc.name))
    schema = "pedido int, linha string, coluna string, medida string, valor double, erro string"
    errors = create_local_relation(spark, error_rows, schema)
    if not valid_requests:
        return errors
    results = run_requests(_read_records(spark, data_dir), valid_requests)
    return results.unionByName(errors, allowMissingColumns=True)


def indicators_from_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the capacity indicators from a monthly fact aggregated from admission records.

    The indicators are available as soon as records arrive, without waiting for the source's
    pre-aggregated tables.
    """
    cells = admissions.tabulate_records(_read_records(spark, data_dir), MONTHLY_KEY)
    dimension = Warehouse.open(spark, data_dir).dimension
    return derive_indicators(dimension, admissions.cells_to_monthly_fact(cells)).select(
        "codigo",
        "leitos_sus",
        "internacoes_12m",
        "valor_total_12m",
        "media_permanencia",
        "variacao_trimestral_pct",
        "internacoes_mil_hab",
        "giro_leito_ano",
        "ocupacao_estimada_pct",
        "custo_medio_internacao",
        "perfil_permanencia",
        "alerta_capacidade",
    )


def label_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ward specialty spelling in the records to its canonical label, if there is one."""
    vocabulary = read_table(spark, data_dir, "vocabulario").filter(
        "lista = 'especialidade'"
    )
    return resolve_labels(_read_records(spark, data_dir), "especialidade", vocabulary)


def approx_admission_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each month's records in a single pass, using approximate counts and percentiles."""
    return admissions.profile_delivery(_read_records(spark, data_dir))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sih_aih")
