"""Incrementally build the monthly fact table from a stream of landed cross-tab pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.periods import normalize_period
from wardlens.operators.conform import MONTHLY_FACT_SCHEMA, MONTHLY_KEY, monthly_fact
from wardlens.operators.ranking import last_per_key
from wardlens.runtime import cached, repartition_for_parallelism
from wardlens.sources.crosstab import (
    MONTHLY_KINDS,
    unpivot_admission_cells,
    build_raw_table,
)
from wardlens.sources.keyed_table import KeyedTable

CELL_KEY = (*MONTHLY_KEY, "tipo", "coluna")
LATEST_CELL_SCHEMA = (
    "codigo string, periodo string, tipo string, coluna string, nome string, arquivo_id bigint,"
    " valor double"
)


def filter_monthly_pages(files_df: DataFrame) -> DataFrame:
    """Filter to the files that feed the monthly fact. Apply to the stream to prune the scan."""
    return files_df.filter(F.col("tipo").isin(*MONTHLY_KINDS)).drop(
        "competencia", "recebido_em"
    )


class IncrementalMonthlyFact:
    """The monthly fact table, backed by a state table with the latest value of each page cell.

    A fact row's three measures arrive on separate pages at arbitrary times, and a refetched page
    can lower a value. Each batch therefore rebuilds the affected rows from all of their cells.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._cells = KeyedTable(
            spark, f"{folder}/celulas", LATEST_CELL_SCHEMA, CELL_KEY
        )
        self._fact = KeyedTable(
            spark, f"{folder}/fato_internacao_mes", MONTHLY_FACT_SCHEMA, MONTHLY_KEY
        )

    def apply(self, files_df: DataFrame, batch_id: int) -> None:
        """Parse a batch of landed files and upsert the affected fact rows."""
        cells_df = (
            unpivot_admission_cells(
                repartition_for_parallelism(files_df, "arquivo_id"), MONTHLY_KINDS
            )
            .filter("codigo != ''")
            .withColumn("periodo", normalize_period(F.col("coluna")))
            .select(*self._cells.columns)
        )
        with cached(cells_df):
            existing_df = self._cells.lookup(
                cells_df.select(*MONTHLY_KEY), before=batch_id
            )
            latest_df = last_per_key(
                existing_df.union(cells_df), CELL_KEY, "arquivo_id", "valor"
            )
            upserted_df = self._cells.upsert(latest_df, batch_id)
        measure_dfs = (build_raw_table(upserted_df, kind) for kind in MONTHLY_KINDS)
        self._fact.upsert(monthly_fact(*measure_dfs), batch_id)

    def read(self) -> DataFrame:
        """Return the current monthly fact table."""
        return self._fact.read()
