"""Build the star schema and indicators from a set of raw tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.models.trends import demand_trends
from wardlens.operators import conform
from wardlens.operators.indicators import (
    TABLE_DEFINITION,
    VIEW_DEFINITION,
    IndicatorDefinition,
    derive_indicators,
)
from wardlens.rules import Thresholds
from wardlens.runtime import run_concurrently
from wardlens.sources.files import write_parquet, write_scratch
from wardlens.sources.tables import read_table

TableStore = Callable[[DataFrame, str], DataFrame]
"""Persists a table under a name and returns the DataFrame that downstream steps should read."""

# Maps each Warehouse attribute to the table name it is stored and published under.
TABLE_NAMES = {
    "dimension": "dim_municipio",
    "monthly_fact": "fato_internacao_mes",
    "diagnosis_fact": "fato_cid_capitulo",
    "state_fact": "fato_uf_mes",
    "indicators": "mv_indicadores_municipio",
}


def unstored(table: DataFrame, name: str) -> DataFrame:
    """Skip persistence so that Catalyst can prune and optimize a single query across tables."""
    return table


def in_scratch(table: DataFrame, name: str) -> DataFrame:
    """Write to scratch storage, for jobs that repeatedly read a few columns without publishing."""
    return write_scratch(table, name)


def make_parquet_store(folder: str) -> TableStore:
    """Return a store that writes each table as Parquet to `<folder>/<name>`, overwriting it."""
    return lambda table, name: write_parquet(table, f"{folder}/{name}")


@dataclass(frozen=True)
class Warehouse:
    """Lazily derives each table from only the raw tables it needs, then passes it to `store`."""

    spark: SparkSession
    raw: Callable[[str], DataFrame]
    store: TableStore = unstored
    thresholds: Thresholds = Thresholds()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        store: TableStore = unstored,
        thresholds: Thresholds = Thresholds(),
    ) -> "Warehouse":
        """Create a warehouse over the raw tables in `data_dir`."""
        return cls(spark, partial(read_table, spark, data_dir), store, thresholds)

    @classmethod
    def reopen(
        cls, spark: SparkSession, folder: str, thresholds: Thresholds = Thresholds()
    ) -> "Warehouse":
        """Load the tables written to `folder` by `make_parquet_store`; raw tables are unavailable."""
        warehouse = cls(spark, {}.__getitem__, thresholds=thresholds)
        for attribute, name in TABLE_NAMES.items():
            vars(warehouse)[attribute] = spark.read.parquet(f"{folder}/{name}")
        return warehouse

    def build(self) -> dict[str, DataFrame]:
        """Build and return the dimension, three facts and indicators, keyed by table name."""
        star_tables = self.tables(
            "dimension", "monthly_fact", "diagnosis_fact", "state_fact"
        )
        return star_tables | self.tables("indicators")

    def tables(self, *attributes: str) -> dict[str, DataFrame]:
        """Build independent tables concurrently and return them keyed by table name."""
        table_dfs = run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in attributes)
        )
        return {TABLE_NAMES[name]: table for name, table in zip(attributes, table_dfs)}

    @cached_property
    def dimension(self) -> DataFrame:
        """Territory, population and beds per municipality."""
        source_dfs = map(self.raw, ("ibge_municipios", "ibge_populacao", "cnes_leitos"))
        return self.store(
            conform.build_municipality_dimension(*source_dfs), TABLE_NAMES["dimension"]
        )

    @cached_property
    def monthly_fact(self) -> DataFrame:
        """Admissions, total amount and mean length of stay per municipality and month."""
        source_dfs = map(
            self.raw, ("sih_internacoes_mes", "sih_valor_mes", "sih_permanencia_mes")
        )
        return self.store(
            conform.monthly_fact(*source_dfs), TABLE_NAMES["monthly_fact"]
        )

    @cached_property
    def diagnosis_fact(self) -> DataFrame:
        """Admissions per municipality and diagnosis chapter."""
        source_dfs = map(self.raw, ("sih_cid_capitulo", "vocabulario"))
        return self.store(
            conform.diagnosis_fact(*source_dfs), TABLE_NAMES["diagnosis_fact"]
        )

    @cached_property
    def state_fact(self) -> DataFrame:
        """Admissions per state and month."""
        national_df = self.raw("sih_uf_mes")
        return self.store(
            conform.state_month_fact(national_df), TABLE_NAMES["state_fact"]
        )

    @cached_property
    def indicators(self) -> DataFrame:
        """The indicator table used by the models and the dashboard."""
        return self.store(
            self._derive(TABLE_DEFINITION, with_diagnosis=True),
            TABLE_NAMES["indicators"],
        )

    @cached_property
    def indicators_view(self) -> DataFrame:
        """The indicator view used by SQL users and the business queries."""
        return self._derive(VIEW_DEFINITION, with_diagnosis=True)

    @cached_property
    def capacity(self) -> DataFrame:
        """`indicators` without the dominant diagnosis, which avoids reading the diagnosis table."""
        return self._derive(TABLE_DEFINITION, with_diagnosis=False)

    @cached_property
    def capacity_view(self) -> DataFrame:
        """`indicators_view` without the dominant diagnosis."""
        return self._derive(VIEW_DEFINITION, with_diagnosis=False)

    @cached_property
    def trends(self) -> DataFrame:
        """The demand trend for each high-volume municipality."""
        return demand_trends(self.dimension, self.monthly_fact, self.thresholds)

    def _derive(
        self, definition: IndicatorDefinition, with_diagnosis: bool
    ) -> DataFrame:
        required_tables = [
            "dimension",
            "monthly_fact",
            *(["diagnosis_fact"] if with_diagnosis else []),
        ]
        input_dfs = self.tables(*required_tables).values()
        return derive_indicators(
            *input_dfs, definition=definition, thresholds=self.thresholds
        )
